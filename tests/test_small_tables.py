"""Cleaning, summaries and exports on a few rows with expected results written by hand.

All records are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from litsieve.operators import clean as C
from litsieve.operators import records as R
from litsieve.operators import reporting as RP
from litsieve.operators import synthesis as SY
from litsieve.sources import payloads as P

BIB = ("source_id string, source string, harvested_at timestamp, title string, abstract string, link string, doi string, "
       "pub_date string, year int, month string, subject string")


def _bib(spark, **columns):
    """Rows with the given columns, numbered by ``source_id``; all others are null."""
    names = [c.split()[0] for c in BIB.split(", ")]
    n = len(next(iter(columns.values())))
    rows = [[str(k) if c == "source_id" else columns.get(c, [None] * n)[k] for c in names] for k in range(n)]
    return spark.createDataFrame(rows, BIB)


def _column(df, name):
    return [r[name] for r in df.orderBy("source_id").collect()]


def test_clean_text(spark):
    got = C.clean_text(_bib(spark, abstract=["Abstract  A  b\n\nc ", "Abstraction is kept", None], subject=["*x; y*", "z", None]))
    assert _column(got, "abstract")[:2] == ["A b c", "Abstraction is kept"]
    assert _column(got, "subject")[:2] == ["x; y", "z"]


def test_match_keys(spark):
    got = C.match_keys(_bib(spark, title=[" A.I. Title. ", "NA", None], abstract=[" ABC ", "x" * 600, "n/a"]))
    assert _column(got, "t") == ["ai title", "", ""]
    assert _column(got, "a") == ["abc", "x" * 495, ""]


def test_dates_of_every_layout(spark):
    dates = ["2020-03-05", "05/03/2020", "20200305", "2020-3-5", "2020-03-05T10:00:00"]
    assert _column(C.normalize_dates(_bib(spark, pub_date=dates)), "date_norm") == ["20200305"] * 5


def test_dates_that_are_no_day(spark):
    dates = ["2020", "31/02/2020", "spring 2020", "NA", None, ""]
    assert _column(C.normalize_dates(_bib(spark, pub_date=dates)), "date_norm") == ["2020", None, None, None, None, None]


def test_month_keys(spark):
    df = _bib(spark, pub_date=["2020-3-05", "05/11/2020", "2020", "2020//", "2020", "2020", "soon"],
              source=["arXiv", "WHO", "PubMed", "PubMed", "ACL", "ACL", "ACL"], month=[None, None, "May", None, "jun", "July", "5"])
    assert _column(C.month_keys(df), "ym") == [202003, 202011, 202013, 202000, 202006, 202007, None]
    assert _column(C.filter_month_window(df, 202003, 202006), "source_id") == ["0", "4"]


def test_day_window(spark):
    df = _bib(spark, pub_date=["2020-03-05", "06/03/2020", "20200307T1", "2020", None])
    assert _column(C.filter_day_window(df, dt.date(2020, 3, 5), dt.date(2020, 3, 6)), "source_id") == ["0", "1"]
    assert len(C.filter_day_window(df).collect()) == 5


def test_doi_links(spark):
    df = _bib(spark, doi=[" 10.1/a ", "https://doi.org/10.1/b", "x", None, None, None],
              link=["https://l", "https://l", "https://l", "https://l", "n/a", None])
    assert _column(C.doi_links(df), "doi_link") == [
        "https://doi.org/10.1/a", "https://doi.org/10.1/b", "https://l", "https://l", "", ""]


def test_latest_version_of_each_preprint(spark):
    links = ["https://p/1v2", "https://p/1v10?versioned=TRUE", "https://p/1v9", "https://p/2", None]
    got = R.latest_version(_bib(spark, link=links, source=["medRxiv"] * 5))
    assert {(r["base_link"], r["version"], r["source_id"]) for r in got.collect()} == {
        ("https://p/1", 10, "1"), ("https://p/2", None, "3"), (None, None, "4")}


QUESTIONS = [f"q{k}" for k in range(61)]


@pytest.fixture(scope="module")
def master(spark):
    def row(number, decision="Include", reason="", **answers):
        return [number, f"Title {number}", "First line\nsecond;", "Roe, J.", f"https://doi.org/10.1/{number}", "2020", "s", "arXiv",
                "Include", decision, reason, *[answers.get(q, "") for q in QUESTIONS]]

    names = ["title", "abstract", "authors", "link", "date", "subject", "source", "initial_decision", "expert_decision",
             "exclusion_reason", *QUESTIONS]
    return spark.createDataFrame([
        row(1, q1="beta, alpha", q14="Yes", q2="good", q48="2021"),
        row(2, q1="beta, beta", q14="No", q48=" 2019 "),
        row(3, q1="", q14=" Yes ", q2=" fine ", q48="2019"),
        row(4, q1="gamma", q14="Unclear/NA", q48="n.d."),
        row(5, "Exclude", "off topic", q1="delta", q14="Yes", q48="2021"),
        row(6, "Exclude", " off topic "), row(7, "Exclude", "language"), row(8, "Exclude", ""), row(9, "", "language"),
    ], "ID long, " + ", ".join(f"{c} string" for c in names))


def test_labels_by_year_with_empty_cells(master):
    got = {(r["year"], r["label"]): r["n"] for r in SY.tag_by_year(master, "q1").collect()}
    assert got == {(2021, "alpha"): 1, (2021, "beta"): 1, (2021, "gamma"): 0, (2019, "alpha"): 0, (2019, "beta"): 1, (2019, "gamma"): 0}
    assert SY.tag_by_year(master.where("ID = 4"), "q1").collect() == []


def test_gaps_between_labels_of_two_questions(master):
    rows = master.where("ID <= 3 or ID = 5").withColumn("q3", F.expr("decode(ID, 1, 'x, y, x', 3, 'z', '')"))
    got = SY.evidence_gap_map(rows, SY.label_combinations(rows, ["q1", "q3", "q5"]), ["q1", "q3", "q5"])
    assert {tuple(r) for r in got.collect()} == {
        ("q1", a, "q3", b, int(b != "z")) for a in ("alpha", "beta") for b in "xyz"}


def test_yes_shares(master):
    got = {r["question"]: tuple(r)[1:] for r in SY.positive_share(master, ["q14", "q16"]).collect()}
    assert got == {"q14": (2, 3, pytest.approx(2 / 3)), "q16": (0, 0, None)}


def test_comments_in_order_of_years(master):
    got = {r["question"]: (r["n"], r["comments"]) for r in SY.collect_comments(master, ["q2", "q4"]).collect()}
    assert got == {"q2": (2, " -;- fine (3) -;- good (1)"), "q4": (0, "")}


def test_exclusion_reasons_are_ranked(master):
    got = [(r["rank"], r["reason"], r["n"]) for r in SY.exclusion_reason_counts(master).orderBy("rank").collect()]
    assert got == [(1, "off topic", 2), (2, "language", 1)]


def test_evidence_map_has_the_exchange_layout(spark, master, tmp_path):
    RP.export_evidence_map(master.where("ID <= 2"), ["q1"], str(tmp_path))
    tree = json.loads(spark.read.text(str(tmp_path / "codesets")).first()[0])
    (code_set,) = tree["CodeSets"]
    (question,) = code_set["Attributes"]["AttributesList"]
    assert question == {"AttributeId": 3, "AttributeName": "q1", "Attributes": {"AttributesList": [
        {"AttributeId": 1, "AttributeName": "beta"}, {"AttributeId": 2, "AttributeName": "alpha"}]}}
    first, second = sorted((json.loads(r[0]) for r in spark.read.text(str(tmp_path / "references")).collect()), key=lambda r: r["ItemId"])
    assert first["Codes"] == [{"AttributeId": k, "ItemAttributeFullTextDetails": []} for k in (1, 2)]
    assert (first["ItemId"], first["Abstract"], first["DOI"], first["Outcomes"]) == ("0", "First line; second", "10.1/1", [])
    assert [c["AttributeId"] for c in second["Codes"]] == [1, 1]


def _landed(spark, kind, body):
    return spark.createDataFrame([(1, "x", kind, None, "f", body), (2, "x", kind, None, "f", body[:-9])],
                                 "payload_id long, source string, format string, landed_at timestamp, file_name string, body string")


def test_subjects_keep_the_order_of_the_file(spark):
    body = ('<response><result><doc><str name="id">w1</str><arr name="ti"><str>T</str><str>U</str></arr><arr name="db"><str>D</str></arr>'
            '<arr name="mh"><str>*M</str></arr><arr name="cp"><str>C</str></arr><str name="da">202001</str></doc></result></response>')
    rows, rejects = P.read_solr(_landed(spark, "solr_xml", body))
    (row,) = rows.collect()
    assert (row["source_id"], row["title"], row["abstract"], row["subject"]) == ("w1", "T; U", "", "db: D; M; cp: C")
    assert [r["payload_id"] for r in rejects.collect()] == [2]


def test_atom_entries(spark):
    body = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><id>a1</id><title>T</title><link href="https://o/1"/><author><name>Roe</name>'
            '</author><author><name>Poe</name></author><published>2021-02-03T04:05</published><category term="x"/><category term="y"/>'
            '</entry></feed>')
    rows, rejects = P.read_atom(_landed(spark, "atom", body))
    (row,) = rows.collect()
    assert [row[c] for c in ("source_id", "title", "abstract", "link", "authors", "publication_date", "subject")] == [
        "a1", "T", "Not available", "https://o/1", "Roe", "2021-02-03", "x; y"]
    assert rejects.count() == 1


def test_browse_table_escapes_links(spark, master):
    odd = master.where("ID = 1").withColumn("link", F.lit('https://x/?a=1&b="><script>'))
    assert "https://x/?a=1&amp;b=&quot;&gt;&lt;script&gt;" in str(RP.record_view(odd).first())
