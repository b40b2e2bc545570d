"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.session import cut_lineage


def free_finished_steps(spark: SparkSession) -> None:
    """Lets Spark delete shuffle files and checkpoints that nothing refers to any more.

    Spark does so when the driver's JVM collects garbage, which the small driver
    objects of many short steps may not bring about before the disks are full.
    """
    gc.collect()
    spark._jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that each linked node reaches.

    ``links`` has columns ``a, b``.  Every round points each node's larger
    neighbours, then its smaller ones, at the smallest node around it; long
    chains halve each time, so rounds grow with the logarithm of their length.
    Rounds end when every node has one label, itself or a node that is its own
    label.  Only grouped minima and joins on nodes are used, and each round is
    checkpointed.
    """
    edges = cut_lineage(_ordered(links.select("a", "b")))
    while True:
        labels = edges.union(edges.select(F.col("b").alias("a"), "b")).distinct()
        if (labels.groupBy("a").count().agg(F.max("count")).first()[0] or 1) == 1:
            return labels.toDF("node", "component")
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        wide = _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(_ordered(near))
        del labels, both, least, wide, near
        free_finished_steps(edges.sparkSession)


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its larger node first."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
