"""Export and staging jobs: results CSVs, the screened table, the staged corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litsieve.functions.patterns import load_strategy
from litsieve.operators.search import systematic_search
from litsieve.plans.search_jobs import DEFAULT_STRATEGY, DEFAULT_YEARS
from litsieve.session import fresh_dir
from litsieve.sinks import files as K
from litsieve.tables import read_table


def write_results_csv_job(spark: SparkSession, root: str, strategy: str = DEFAULT_STRATEGY,
                          years=DEFAULT_YEARS) -> DataFrame:
    st = load_strategy(read_table(spark, root, "search_terms"), strategy)
    hits = systematic_search(read_table(spark, root, "bib_records"), st, *years)
    return K.write_results_csv(hits, fresh_dir(spark, "results"))


def export_screened_job(spark: SparkSession, root: str) -> DataFrame:
    return K.export_screened(read_table(spark, root, "master_records"), fresh_dir(spark, "screened"))


def stage_corpus_job(spark: SparkSession, root: str, reuse: bool = True) -> DataFrame:
    path = fresh_dir(spark, "staged")
    bib = read_table(spark, root, "bib_records")
    K.stage_corpus(bib, path, reuse=False)
    return K.stage_corpus(bib, path, reuse=reuse)
