"""Searches over a few records with the expected hits written out."""

from __future__ import annotations

from litsieve.functions.patterns import Term, strategy_from_terms
from litsieve.operators import search as S

SCHEMA = ("source_id string, source string, harvested_at timestamp, title string, abstract string, year int, "
          "keywords array<string>")


def _records(spark, *rows):
    return spark.createDataFrame([(i, s, None, t, a, y, k) for i, s, t, a, y, k in rows], SCHEMA)


def _screening(spark):
    return _records(
        spark,
        ("hit", "DBLP", "Screening abstracts", "text mining", 2020, None),
        ("not", "DBLP", "Screening of patients", "mining", 2020, None),
        ("first", "DBLP", "Learning", "mining", 2020, None),
        ("old", "DBLP", "Screening", "mining", 2010, None),
        ("second", "DBLP", None, "screening by determination", 2021, None),
        ("undated", "DBLP", "Screening", "mining", None, None),
    )


def _strategy(spark):
    return strategy_from_terms("test", [
        Term(1, 0, "title", "regex", "patients"),
        Term(2, 1, "tiabs", "regex", "[Ss]creening"),
        Term(3, 2, "abstract", "wildcard", "min*"),
        Term(4, 2, "title", "regex", "machine"),
    ], spark)


def _ids(df):
    return {r["source_id"] for r in df.select("source_id").collect()}


def test_search_funnel_and_dropped_records(spark):
    records, strategy = _screening(spark), _strategy(spark)
    assert _ids(S.systematic_search(records, strategy, 2015, 2025)) == {"hit"}
    funnel = S.search_funnel(records, strategy, 2015, 2025).collect()
    assert [tuple(r) for r in funnel] == [
        (1, "date", 2, 4), (2, "not", 1, 3), (3, "cluster_1", 1, 2), (4, "cluster_2", 1, 1)]
    dropped = {r["source_id"]: r["stage"] for r in S.excluded_records(records, strategy, 2015, 2025).collect()}
    assert dropped == {"old": "date", "undated": "date", "not": "not", "first": "cluster_1", "second": "cluster_2"}
    assert _ids(S.exclude_patterns(records, strategy)) == {"hit", "first", "old", "second", "undated"}
    assert _ids(S.match_cluster(records, strategy, 2)) == {"hit", "not", "first", "old", "undated"}


def test_groups_may_match_in_different_fields(spark):
    records = _records(
        spark,
        ("split", "ACL", "models", "of text", 2020, None),
        ("case", "ACL", "Models", "of text", 2020, None),
        ("barred", "ACL", "models of text", "for images", 2020, None),
        ("half", "ACL", "models", "models", 2020, None),
    )
    strategy = strategy_from_terms("test", [
        Term(1, 0, "title", "regex", "images"), Term(2, 1, "title", "regex", "models"), Term(3, 2, "title", "regex", "text"),
    ], spark)
    assert _ids(S.boolean_search(records, strategy)) == {"split"}


def test_words_near_each_other(spark):
    records = _records(
        spark,
        ("one between", "ACL", "deep models learn slowly", None, 2020, None),
        ("turned", "ACL", "learn deep things", None, 2020, None),
        ("part of a word", "ACL", "indeep learn", None, 2020, None),
        ("none", "ACL", None, "deep learn", 2020, None),
    )
    assert _ids(S.match_near(records, "title", "deep", "learn", 1)) == {"one between"}
    assert _ids(S.match_near(records, "title", "deep", "learn", 0)) == set()
    assert _ids(S.match_near(records, "title", "deep", "learn", 1, ordered=False)) == {"one between", "turned"}


def test_phrases_with_wildcards(spark):
    records = _records(
        spark,
        ("title", "DBLP", "Machine Learning for colour", None, 2020, None),
        ("keyword", "DBLP", "Color", None, 2021, ["machine learners"]),
        ("bound", "DBLP", "machine learning color", None, 2019, None),
        ("source", "ACL", "machine learning color", None, 2020, None),
        ("one group", "DBLP", "machine learning", None, 2020, None),
    )
    found = S.term_search(records, [["machine learn*"], ["colo?r", "color"]], ["title", "keywords"], 2019, ["DBLP"])
    assert _ids(found) == {"title", "keyword"}
