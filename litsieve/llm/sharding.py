"""Shards of near-equal size by sampled splitters.

A sample of keys, drawn with a chance that grows with a document's size, gives
splitters at its quantiles.  They cut the key order into ranges; a range that
still holds too many rows is sampled again and subdivided.  Running sums inside
the ranges, on top of the ranges' totals, give every document its exact offset
in the whole order, and equal stretches of bytes are the shards.  So two shards
differ by no more than the two documents at their edges.

Everything is built from DataFrame functions.  The text is read once, for its
size and checksum; what follows works on about 40 bytes for each document.  A
key is the document id followed by a row number, so even an id that a third of
all rows share is spread over ranges.

Defined results: a null or empty text has size 1 and checksum 0; rows without
an id come first; repeated rows are separate documents; other columns are not
read; an empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from litsieve.session import cut_lineage

RANGE_ROWS = 500_000
LEAST_RANGES = 64
SAMPLE_PER_RANGE = 40


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every document.

    ``size`` is the text's UTF-8 length plus one; ``slot`` counts a shard's
    documents from 0 without gaps, in the order of their ids.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("crc")).withColumn("row", F.monotonically_increasing_id()))
    ranged, before = _ranges(rows)
    total = before[-1][1]
    if not total:
        return rows.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
                           F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    order = Window.partitionBy("range").orderBy("id", "row")
    above = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    offset = _at(before, 1, F.col("range")) + above
    placed = cut_lineage(ranged.select(
        "id", "size", "crc",
        F.floor((offset * 2 + F.col("size")) * shards / F.lit(2 * total)).cast("int").alias("shard"),
        (_at(before, 0, F.col("range")) + F.row_number().over(order) - 1).alias("place")))
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    starts = F.lit([first.get(k, 0) for k in range(shards)])
    return placed.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("place") - F.element_at(starts, F.col("shard") + 1)).cast("long").alias("slot"))


def _at(before: list[tuple[int, int]], part: int, index: Column) -> Column:
    return F.element_at(F.lit([b[part] for b in before]).cast("array<bigint>"), index + 1)


def _ranges(rows: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """``rows`` with their ``range``, and the rows and bytes before each range (and behind the last)."""
    count = rows.count()
    wanted = max(LEAST_RANGES, -(-count // RANGE_ROWS))
    splitters: list[tuple] = []
    part, pieces = rows, wanted
    while True:
        splitters = sorted({*splitters, *_sampled(part, pieces)}, key=lambda s: (s[0] is not None, s))
        ranged = rows.withColumn("range", _range_of(rows, splitters))
        sums = {r["range"]: (r["n"], r["size"]) for r in ranged.groupBy("range").agg(
            F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
        overfull = [k for k, (n, _) in sums.items() if n > 3 * max(RANGE_ROWS, count // wanted)]
        if not overfull:
            break
        part, pieces = ranged.where(F.col("range").isin(overfull)).drop("range"), 4 * len(overfull)
    before = [(0, 0)]
    for k in range(len(splitters) + 1):
        n, size = sums.get(k, (0, 0))
        before.append((before[-1][0] + n, before[-1][1] + size))
    return ranged, before


def _sampled(rows: DataFrame, pieces: int) -> list[tuple]:
    """Keys at the quantiles of a size-weighted sample of about ``pieces * SAMPLE_PER_RANGE`` rows.

    Each row is drawn by itself, so only the sample leaves the executors.
    """
    total = rows.agg(F.sum("size")).first()[0] or 1
    chance = (F.xxhash64("row", F.lit(pieces)).bitwiseAND((1 << 52) - 1) + 1) / F.lit(float(1 << 52))
    drawn = rows.where(-F.log(chance) / F.col("size") < pieces * SAMPLE_PER_RANGE / total).select("id", "row")
    keys = sorted((tuple(r) for r in drawn.collect()), key=lambda s: (s[0] is not None, s))
    return [keys[len(keys) * k // pieces] for k in range(1, pieces)] if len(keys) >= pieces else keys


def _range_of(rows: DataFrame, splitters: list[tuple]) -> Column:
    """How many splitters are at or below a row's key.

    Every ``step``-th splitter is compared first, then those behind the last
    one found: twice the square root of their number instead of all.
    """
    if not splitters:
        return F.lit(0)
    kind = rows.schema["id"].dataType.simpleString()
    keys = [F.struct(F.lit(i).cast(kind).alias("id"), F.lit(r).cast("long").alias("row")) for i, r in splitters]
    step = math.isqrt(len(keys) - 1) + 1

    def passed(some: Column) -> Column:
        return F.size(F.filter(some, lambda key: key <= F.struct("id", "row")))

    coarse = passed(F.array(*keys[step - 1::step])) * step
    return coarse + passed(F.slice(F.array(*keys), coarse + 1, step))
