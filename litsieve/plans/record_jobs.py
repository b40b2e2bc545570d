"""Record cleaning and link jobs over a folder of review tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from litsieve.operators import clean as C
from litsieve.operators import records as R
from litsieve.tables import read_table


def _bib(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bib_records")


def extract_dois_job(spark, root):
    return C.extract_dois(_bib(spark, root))


def doi_links_job(spark, root):
    return C.doi_links(_bib(spark, root))


def strip_latex_job(spark, root):
    return C.strip_latex(_bib(spark, root))


def clean_text_job(spark, root):
    return C.clean_text(_bib(spark, root))


def match_keys_job(spark, root):
    return C.match_keys(_bib(spark, root))


def normalize_dates_job(spark, root):
    return C.normalize_dates(_bib(spark, root))


def month_keys_job(spark, root):
    return C.month_keys(_bib(spark, root))


def label_preprint_server_job(spark, root):
    return C.label_preprint_server(_bib(spark, root))


def normalize_missing_job(spark, root):
    return C.normalize_missing(_bib(spark, root))


def join_lists_job(spark, root):
    return C.join_lists(_bib(spark, root))


def harmonize_records_job(spark, root):
    return C.harmonize_records(_bib(spark, root))


def union_sources_job(spark, root):
    return C.union_sources(_bib(spark, root))


def normalize_links_job(spark, root):
    return C.normalize_links(_bib(spark, root))


# Standing windows of the review's ingest filters.
MONTH_WINDOW = (202001, 202306)
DAY_WINDOW = (dt.date(2020, 3, 1), dt.date(2024, 6, 30))
RECENT_CUTOFF = (2021, 202106)


def filter_month_window_job(spark, root, lo: int = MONTH_WINDOW[0], hi: int = MONTH_WINDOW[1]):
    return C.filter_month_window(_bib(spark, root), lo, hi)


def filter_day_window_job(spark, root, lo=DAY_WINDOW[0], hi=DAY_WINDOW[1]):
    return C.filter_day_window(_bib(spark, root), lo, hi)


def filter_recent_job(spark, root, cutoff_year: int = RECENT_CUTOFF[0], cutoff_month: int = RECENT_CUTOFF[1]):
    return C.filter_recent(_bib(spark, root), cutoff_year, cutoff_month)


def first_per_link_job(spark, root):
    df = R.first_per_link(_bib(spark, root))
    return df.withColumn("abstract", C.T.blank_null("abstract"))


def drop_known_links_job(spark, root):
    master = read_table(spark, root, "master_records")
    return R.drop_known_links(_bib(spark, root), master).select(
        "source_id", "source", "harvested_at", "title", "link_norm"
    )


def assign_ids_job(spark, root):
    master = read_table(spark, root, "master_records")
    return R.new_records(_bib(spark, root), master).select(
        "ID", "link_norm", "source_id", "source", "harvested_at", "title"
    )


RUN_DATE = dt.date(2026, 6, 1)


def init_screening_columns_job(spark, root, run_date: dt.date = RUN_DATE):
    master = read_table(spark, root, "master_records")
    return R.init_screening_columns(R.new_records(_bib(spark, root), master), run_date)


def latest_version_job(spark, root):
    return R.latest_version(_bib(spark, root))


def enrich_abstracts_job(spark, root):
    return R.enrich_abstracts(_bib(spark, root), read_table(spark, root, "abstract_lookup"))


def complete_records_job(spark: SparkSession, root: str) -> DataFrame:
    return R.complete_records(read_table(spark, root, "master_records"), read_table(spark, root, "bib_records"))
