"""Search jobs over a folder of review tables.

Each job takes ``(spark, root)``: ``root`` is the folder holding the Parquet
tables.  Parameters default to the review's standing configuration and can be
overridden by keyword.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.functions.patterns import load_strategy
from litsieve.operators import search as S
from litsieve.session import cut_lineage, fresh_dir
from litsieve.sinks.files import write_results_csv
from litsieve.tables import read_table

# Standing configuration of the review's search.
DEFAULT_STRATEGY = "main"
DEFAULT_YEARS = (2019, 2025)


def _inputs(spark: SparkSession, root: str, strategy: str):
    bib = read_table(spark, root, "bib_records")
    st = load_strategy(read_table(spark, root, "search_terms"), strategy)
    return bib, st


def systematic_search_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY,
                          years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """The search's hits, which are also written as CSV: one per source and one for all."""
    bib, st = _inputs(spark, root, strategy)
    # Searched once; the files and the returned rows are read from the hits.
    hits = cut_lineage(S.systematic_search(bib, st, *years))
    write_results_csv(hits, fresh_dir(spark, "search-hits"))
    return hits


def search_funnel_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY,
                      years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    bib, st = _inputs(spark, root, strategy)
    return S.search_funnel(bib, st, *years)


def term_yield_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY,
                   years: tuple[int, int] = (2018, 2026)) -> DataFrame:
    bib, st = _inputs(spark, root, strategy)
    return S.term_yield(bib, st, *years)


def excluded_records_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY,
                         years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    bib, st = _inputs(spark, root, strategy)
    return S.excluded_records(bib, st, *years)


def exclude_patterns_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY) -> DataFrame:
    bib, st = _inputs(spark, root, strategy)
    return S.exclude_patterns(bib, st)


def match_cluster_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY, cluster: int = 2) -> DataFrame:
    bib, st = _inputs(spark, root, strategy)
    return S.match_cluster(bib, st, cluster)


def match_near_job(spark: SparkSession, root: str, field: str = "tiabs", a: str = "systematic",
                   b: str = "review", max_gap: int = 2, ordered: bool = False,
                   ignore_case: bool = True) -> DataFrame:
    bib = read_table(spark, root, "bib_records")
    return S.match_near(bib, field, a, b, max_gap, ordered, ignore_case)


def boolean_search_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY,
                       years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    bib, st = _inputs(spark, root, strategy)
    return S.boolean_search(bib, st, *years)


def contains_all_job(spark: SparkSession, root: str, field: str = "tiabs",
                     patterns: tuple[str, ...] = (r"\bextraction\b", r"\b[Ss]creening\b")) -> DataFrame:
    bib = read_table(spark, root, "bib_records")
    return S.contains_all(bib, field, list(patterns))


def keyword_filter_job(spark: SparkSession, root: str, title_words: tuple[str, ...] = ("Mining", "pico"),
                       keywords: tuple[str, ...] = ("classifier", "Review")) -> DataFrame:
    bib = read_table(spark, root, "bib_records")
    return S.keyword_filter(bib, list(title_words), list(keywords))


def term_search_job(spark: SparkSession, root: str,
                    groups: tuple[tuple[str, ...], ...] = (("text mining", "entity recogni*", "automat?on"),
                                                           ("systematic review*", "random*")),
                    fields: tuple[str, ...] = ("title", "abstract", "keywords"), after_year: int = 2019,
                    sources: tuple[str, ...] = ("PubMed", "Scopus", "arXiv", "medRxiv", "bioRxiv")) -> DataFrame:
    bib = read_table(spark, root, "bib_records")
    return S.term_search(bib, [list(g) for g in groups], list(fields), after_year, list(sources))


def build_search_text_job(spark: SparkSession, root: str) -> DataFrame:
    return S.search_text(read_table(spark, root, "bib_records"))


def combine_hits_from_flags(flags: DataFrame, cluster_ids: list[int]) -> DataFrame:
    """IDs in every cluster's hit set and not in the NOT set, as set operations."""
    sets = [flags.filter(F.col(f"hit_{c}")).select("ID") for c in cluster_ids]
    inter = sets[0]
    for s in sets[1:]:
        inter = inter.intersect(s)
    not_set = flags.filter(F.col("hit_not")).select("ID")
    return inter.subtract(not_set)
