"""Record cleaning: whole-table projections made of built-in expressions.

Each function maps a DataFrame of harvested records to a DataFrame with the
same number of rows (or a filtered subset); none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.functions import dates as D
from litsieve.functions import links as L
from litsieve.functions import text as T

ID_COLS = ["source_id", "source", "harvested_at"]

# Source priority of the review when records are stacked.
SOURCE_RANK = {"DBLP": 1, "arXiv": 2, "PubMed": 3, "ACL": 4}
OTHER_SOURCE_RANK = 5

# Servers whose records are told apart by their link host.
PREPRINT_SOURCES = ["medRxiv", "bioRxiv"]


def _ws_class() -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in T.WHITESPACE) + "]"


WS_RUN = _ws_class() + "{2,}"
LEADING_ABSTRACT = "^" + _ws_class() + "*(?i:abstract)(?![\\p{L}\\p{N}_])" + _ws_class() + "*"


def extract_dois(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, L.extract_doi("link").alias("doi_found"))


def doi_links(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, L.doi_link("doi", "link").alias("doi_link"))


def strip_latex_col(c):
    c = T.col_(c)
    return F.regexp_replace(F.replace(c, F.lit("{\\"), F.lit("")), r"[{}]", "")


def strip_latex(df: DataFrame) -> DataFrame:
    """Braces out of title, abstract and authors; ' and ' between authors becomes '; '."""
    return df.select(
        *ID_COLS,
        strip_latex_col("title").alias("title"),
        strip_latex_col("abstract").alias("abstract"),
        F.replace(strip_latex_col("authors"), F.lit(" and "), F.lit("; ")).alias("authors"),
    )


def clean_abstract(c):
    c = T.col_(c)
    no_label = F.regexp_replace(c, LEADING_ABSTRACT, "")
    return T.strip_edges(F.regexp_replace(no_label, WS_RUN, " "))


def clean_text(df: DataFrame) -> DataFrame:
    return df.select(
        *ID_COLS,
        clean_abstract("abstract").alias("abstract"),
        F.replace(F.col("subject"), F.lit("*"), F.lit("")).alias("subject"),
    )


def match_keys(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, T.title_key("title").alias("t"), T.abstract_key("abstract").alias("a"))


def normalize_dates(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, D.normalize_date("pub_date").alias("date_norm"))


def month_keys(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, D.month_key("pub_date", "source", "month").alias("ym"))


def label_preprint_server(df: DataFrame) -> DataFrame:
    server = F.when(
        F.col("source").isin(PREPRINT_SOURCES),
        F.when(F.coalesce(F.col("link").contains("medrxiv.org"), F.lit(False)), F.lit("medRxiv")).otherwise(
            F.lit("bioRxiv")
        ),
    )
    return df.select(*ID_COLS, server.alias("server"))


def normalize_missing(df: DataFrame) -> DataFrame:
    cols = ["title", "abstract", "authors", "link", "subject"]
    return df.select(*ID_COLS, *[T.blank_na_exact(c).alias(c) for c in cols])


def join_lists(df: DataFrame) -> DataFrame:
    return df.select(*ID_COLS, T.join_keywords("keywords").alias("keywords_text"))


def harmonize_records(df: DataFrame) -> DataFrame:
    """Canonical seven-field record, missing values made ''."""
    return df.select(
        "source_id",
        "harvested_at",
        T.blank_missing("title").alias("title"),
        T.blank_missing("abstract").alias("abstract"),
        T.blank_missing("authors").alias("authors"),
        T.blank_missing("link").alias("link"),
        T.blank_missing("pub_date").alias("date"),
        T.blank_missing("subject").alias("subject"),
        T.blank_missing("source").alias("source"),
    )


def source_rank(c):
    out = None
    for name, rank in SOURCE_RANK.items():
        out = F.when(T.col_(c) == F.lit(name), F.lit(rank)) if out is None else out.when(
            T.col_(c) == F.lit(name), F.lit(rank)
        )
    return out.otherwise(F.lit(OTHER_SOURCE_RANK)).cast("int")


def union_sources(df: DataFrame) -> DataFrame:
    h = harmonize_records(df)
    return h.withColumn("source_rank", source_rank(F.col("source")))


def normalize_links(df: DataFrame) -> DataFrame:
    return df.select(
        *ID_COLS,
        T.blank_null("title").alias("title"),
        L.normalize_link("link", "title").alias("link_norm"),
    )


def filter_month_window(df: DataFrame, lo: int, hi: int) -> DataFrame:
    ym = D.month_key("pub_date", "source", "month")
    cond = ym.isNotNull() & (ym >= F.lit(lo)) & (ym <= F.lit(hi))
    cond = cond & (F.col("year").isNull() | (F.col("year") >= F.lit(lo // 100)))
    return df.filter(cond)


def filter_day_window(df: DataFrame, lo=None, hi=None) -> DataFrame:
    if lo is None and hi is None:
        return df
    day = D.parse_day("pub_date")
    cond = day.isNotNull()
    if lo is not None:
        cond = cond & (day >= F.lit(lo))
    if hi is not None:
        cond = cond & (day <= F.lit(hi))
    return df.filter(cond)


def filter_recent(df: DataFrame, cutoff_year: int, cutoff_month: int) -> DataFrame:
    """DBLP from a year on, ACL after a month; other sources pass."""
    m = F.coalesce(D.month_number("month"), F.lit(13))
    acl_ym = F.col("year") * 100 + m
    cond = (
        F.when(F.col("source") == "DBLP", F.coalesce(F.col("year") >= F.lit(cutoff_year), F.lit(False)))
        .when(F.col("source") == "ACL", F.coalesce(acl_ym > F.lit(cutoff_month), F.lit(False)))
        .otherwise(F.lit(True))
    )
    return df.filter(cond)
