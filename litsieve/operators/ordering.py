"""Gap-free positions in a global order without a single-partition window.

The rows are range-partitioned and sorted by the order keys, checkpointed so
the sampled range bounds cannot change between evaluations, and then each
row's position is its partition's offset (from a per-partition count, one
small row per partition) plus its index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from litsieve.session import cut_lineage

_PART_BITS = 33


def global_positions(df: DataFrame, order: list[Column], out_col: str = "pos", start: Column | int = 1) -> DataFrame:
    """Adds ``out_col`` = start + 0-based position of the row in ``order``.

    ``order`` must be a total order on the rows for the result to be
    deterministic.  ``start`` may be a literal or a one-row scalar column.
    """
    spark = df.sparkSession
    ordered = cut_lineage(df.orderBy(*order))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = tagged.groupBy("_pid").count().collect()  # one row per partition
    offsets, acc = [], 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(r["_pid"]), acc))
        acc += int(r["count"])
    schema = StructType([StructField("_pid", LongType()), StructField("_off", LongType())])
    off_df = spark.createDataFrame(offsets, schema).withColumn("_pid", F.col("_pid").cast("int"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _PART_BITS)
    start_col = F.lit(start) if isinstance(start, int) else start
    return (
        tagged.join(F.broadcast(off_df), "_pid")
        .withColumn(out_col, (start_col + F.col("_off") + local).cast("long"))
        .drop("_pid", "_mid", "_off")
    )
