"""Reader of exported reviewer stores.

A reviewer store export is JSON Lines, one document per (reviewer, record):
``reviewer, ID, initial_decision, expert_decision, exclusion_reason`` and an
``answers`` object of question to answer.  Documents written by older forms
lack fields; the explicit schema reads those as NULL, and the reader fills the
screening defaults so every row has the full shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_SCHEMA = (
    "reviewer string, ID long, initial_decision string, expert_decision string, "
    "exclusion_reason string, answers map<string, string>"
)
DEFAULTS = {"initial_decision": "Undecided", "expert_decision": "", "exclusion_reason": ""}


def read_review_store(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Documents with defaults filled, and the lines that do not parse."""
    raw = (
        spark.read.schema(STORE_SCHEMA + ", _corrupt_record string")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    bad = raw.filter(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")
    good = raw.filter(F.col("_corrupt_record").isNull() & F.col("reviewer").isNotNull() & F.col("ID").isNotNull())
    out = good.select(
        "reviewer", "ID",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in DEFAULTS.items()],
        F.coalesce(F.col("answers"), F.create_map().cast("map<string,string>")).alias("answers"),
    )
    return out, bad


def write_review_store(state: DataFrame, path: str) -> None:
    """Export reviewer documents as JSON Lines; NULL fields are left out."""
    state.write.mode("overwrite").json(path)
