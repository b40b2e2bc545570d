"""Screening and synthesis jobs over the master table and reviewer events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.operators import screening as SC
from litsieve.operators import synthesis as SY
from litsieve.session import cut_lineage, fresh_dir
from litsieve.tables import QUESTIONS, read_table

# Standing parameters of the review's summaries.
RATING_QUESTION = "q14"
TAG_QUESTION = "q1"
CODEBOOK_VARIABLES = ["q1", "q3", "q6"]
LOOKUP_IDS = [1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 10_000_000, 3, 5]
SNAPSHOT_DATE = dt.date(2024, 1, 1)
STREAM_REVIEWER = "rv_birch"


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "master_records")


def count_by_year_job(spark, root):
    return SY.count_by_year(_master(spark, root))


def cumulative_by_year_job(spark, root):
    return SY.cumulative_by_year(_master(spark, root))


def rating_by_year_job(spark, root, question: str = RATING_QUESTION):
    return SY.rating_by_year(_master(spark, root), question)


def explode_answers_job(spark, root):
    return SY.explode_answers(_master(spark, root)).select("ID", "question", "position", "label")


def tag_counts_job(spark, root, question: str = TAG_QUESTION):
    return SY.tag_counts(_master(spark, root), question)


def tag_by_year_job(spark, root, question: str = TAG_QUESTION):
    return SY.tag_by_year(_master(spark, root), question)


def positive_share_job(spark, root):
    return SY.positive_share(_master(spark, root))


def collect_comments_job(spark, root):
    return SY.collect_comments(_master(spark, root))


def exclusion_reason_counts_job(spark, root):
    return SY.exclusion_reason_counts(_master(spark, root))


def prisma_flow_job(spark, root, duplicates: int = 0, other_sources: int = 0):
    return SY.prisma_flow(_master(spark, root), duplicates, other_sources)


def order_records_job(spark, root):
    return SY.order_records(_master(spark, root))


def record_labels_job(spark, root):
    return SY.record_labels(_master(spark, root))


def build_codebook_job(spark, root, variables: list[str] | None = None):
    return SY.build_codebook(_master(spark, root), variables or CODEBOOK_VARIABLES)


def encode_codes_job(spark, root, variables: list[str] | None = None):
    variables = variables or CODEBOOK_VARIABLES
    master = _master(spark, root)
    return SY.encode_codes(master, SY.build_codebook(master, variables), variables)


def apply_corrections_job(spark, root):
    return SC.apply_corrections(_master(spark, root))


def audit_missing_reasons_job(spark, root):
    return SC.audit_missing_reasons(_master(spark, root))


def patch_reasons_job(spark, root):
    return SC.patch_reasons(_master(spark, root), read_table(spark, root, "reason_patches"))


def screening_queue_job(spark, root, stage: str = "expert", only_incomplete: bool = True):
    return SC.screening_queue(_master(spark, root), stage, only_incomplete)


def lookup_records_job(spark, root, ids: list[int] | None = None):
    return SC.lookup_records(_master(spark, root), ids or LOOKUP_IDS)


def _events(spark, root):
    return read_table(spark, root, "review_events")


def apply_decisions_job(spark, root):
    return SC.apply_decisions(_events(spark, root), _master(spark, root))


def apply_answers_job(spark, root):
    return SC.apply_answers(_events(spark, root), _master(spark, root))


def screening_progress_job(spark, root):
    master, events = _master(spark, root), _events(spark, root)
    return SC.screening_progress(SC.apply_decisions(events, master), SC.apply_answers(events, master))


def decisions_before(events: DataFrame, master: DataFrame, run_date: dt.date) -> DataFrame:
    cutoff = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc)
    return SC.apply_decisions(events.filter(F.col("received_at") < F.lit(cutoff)), master)


def screening_priority_job(spark: SparkSession, root: str) -> DataFrame:
    return SC.screening_priority(_master(spark, root))


def reviewer_agreement_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Agreement of every two reviewers; the records that they dispute are written to ``out``."""
    state = SC.apply_decisions(read_table(spark, root, "review_events"), _master(spark, root))
    shared = cut_lineage(SC.shared_decisions(state))
    shared.filter("decision_a <> decision_b").write.parquet(out or fresh_dir(spark, "disputed-records"))
    return SC.reviewer_agreement(shared)


def evidence_gap_map_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Included studies per combination of labels; the studies behind each one are written to ``out``."""
    master, path = _master(spark, root), out or fresh_dir(spark, "combined-studies")
    found = SY.label_combinations(master)
    found.write.parquet(path)
    return SY.evidence_gap_map(master, spark.read.schema(found.schema).parquet(path))


def consolidate_screening_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the merged master and the table of disputed values under ``out``; returns what was merged."""
    out = out or fresh_dir(spark, "screening-round")
    master, events = _master(spark, root), _events(spark, root)
    values = cut_lineage(SC.reviewer_values(SC.apply_decisions(events, master), SC.apply_answers(events, master)))
    SC.consolidate_screening(master, values).write.parquet(f"{out}/master")
    merged = spark.read.parquet(f"{out}/master")
    SC.disputed_values(values, merged).write.parquet(f"{out}/conflicts")
    answers = F.create_map(*[x for q in QUESTIONS for x in (F.lit(q), F.col(q))])
    return merged.select("ID", *SC.DECISION_FIELDS, answers.alias("answers"), "conflicts")
