"""Loading the review's tables from a folder of Parquet files.

Every job reads its inputs through :func:`read_table`, so that a caller can
point the whole library at another folder (a dated staging, a test copy).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The thirteen columns of a harvested bibliographic record, in stored order.
BIB_COLUMNS = [
    "source_id", "source", "harvested_at", "title", "abstract", "authors", "link",
    "doi", "pub_date", "year", "month", "subject", "keywords",
]

# Question columns of the screening form, q0 to q60.
QUESTIONS = [f"q{i}" for i in range(61)]

# Master columns in stored order: record, decisions, answers, IDs.
MASTER_COLUMNS = (
    ["ID", "title", "abstract", "authors", "link", "date", "subject", "source", "initial_decision"]
    + QUESTIONS
    + ["exclusion_reason", "extraction_date", "expert_decision", "o1"]
)

# Order that decides which harvested copy comes first (file order of a harvest).
HARVEST_ORDER = ["harvested_at", "source", "source_id", "title", "abstract", "authors", "link", "pub_date"]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
