"""Near-duplicate documents: a Hamming join over b-bit MinHash signatures.

A document is the set of its distinct word shingles.  Each of ``HASHES`` hash
functions contributes the low ``16`` bits of its minimum, a symbol.  Documents
whose signatures differ in at most ``RADIUS`` symbols are candidates.  By the
pigeonhole principle, cutting a signature into ``CHUNKS`` chunks leaves one with
at most ``RADIUS // CHUNKS`` errors, so each document enters every chunk's
buckets once for each choice of symbols to leave out, and no candidate is
missed.  A pair at the similarity threshold differs in 6.4 of 32 symbols on
average and in more than 15 about once in 10,000.  Candidates are confirmed on
their full shingle sets.

Large groups: equal sets are first reduced to one representative.  A bucket's
members are then compared with one of them, the pivot, instead of with each
other: first the smallest id, then the member with the most common shingles,
which stands in the middle of its group.  Links inside a component change
nothing, so only buckets that still hold several components need more.  There,
a pair can reach the threshold only with enough common shingles, or with shared
rare ones; the first are few after the pivots, and the second are found by
joining on the rare shingles, each of which at most ``RARE`` documents hold.
Both bounds are exact.

Defined results: null, empty and blank texts have an empty set and are linked
with nothing; rows that share an id count as one document; a row without an id
is linked with nothing and kept; an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from litsieve.llm.components import connected_components, free_finished_steps
from litsieve.llm.text_blocks import Block, blocks, mix, windows, words
from litsieve.session import cut_lineage

HASHES, CHUNKS, RADIUS = 32, 8, 15
RARE = 16
_SLICE = 1 << 14
_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of each document; a shorter text is one shingle."""
    found = words(block, fold=True)
    codes, begin = windows(found, width)
    bounds = np.searchsorted(begin, found.first)
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            yield np.unique(codes[a:b])
        else:
            whole = found.code[found.first[k]:found.first[k + 1]]
            powers = mix(np.arange(len(whole), dtype=np.uint64) + np.uint64(len(whole) << 8)) | np.uint64(1)
            yield mix((whole * powers).sum(keepdims=True)) if len(whole) else whole


def signature(codes: np.ndarray) -> np.ndarray:
    """16-bit symbols of the minima of ``HASHES`` hash functions over a set."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(codes), _SLICE):
        np.minimum(low, (codes[None, at:at + _SLICE] * _FACTORS[:, None]).min(axis=1), out=low)
    return mix(low).astype(np.uint16)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of every chunk with each allowed error left out, one row per signature."""
    if RADIUS // CHUNKS != 1:
        raise ValueError("keys are made for one error in a chunk")
    wide = HASHES // CHUNKS
    parts = signatures.reshape(-1, CHUNKS, wide).astype(np.uint64)
    keys = []
    for left_out in range(wide):
        key = np.arange(CHUNKS, dtype=np.uint64)[None, :] * np.uint64(wide) + np.uint64(left_out)
        for k in range(wide):
            if k != left_out:
                key = mix(key ^ parts[:, :, k] << np.uint64(40))
        keys.append(key)
    return np.concatenate(keys, axis=1)


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """``id, n, set_a, set_b, signature``: set size, a 128-bit digest of the set and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                size, one, two, marks = [], [], [], []
                for codes in shingle_sets(block, width):
                    size.append(len(codes))
                    one.append(int(mix(codes).sum(dtype=np.uint64)))
                    two.append(int(mix(codes ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                    marks.append(signature(codes).tobytes() if len(codes) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(size, pa.int64()),
                     pa.array(np.array(one, dtype=np.uint64).view(np.int64)),
                     pa.array(np.array(two, dtype=np.uint64).view(np.int64)), pa.array(marks, pa.binary())],
                    ["id", "n", "set_a", "set_b", "signature"])

    longs = [StructField(c, LongType()) for c in ("n", "set_a", "set_b")]
    return docs.mapInArrow(run, StructType([docs.schema["id"], *longs, StructField("signature", BinaryType())]))


def _keyed(kept: DataFrame) -> DataFrame:
    """``key, id`` for every bucket of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
            keys = bucket_keys(marks.reshape(-1, HASHES))
            rows = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), batch.column("id").take(rows)], ["key", "id"])

    return kept.select("id", "signature").mapInArrow(run, StructType([StructField("key", LongType()), kept.schema["id"]]))


def _within_radius(pairs: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of the pairs whose signatures differ in at most ``RADIUS`` symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16).reshape(-1, HASHES)
                        for c in ("signature", "other"))
            close = (one != two).sum(axis=1) <= RADIUS
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(close))

    sized = pairs.where(f"least(n, m) * 100 >= greatest(n, m) * {percent}").select("a", "b", "signature", "other")
    return sized.mapInArrow(run, sized.select("a", "b").schema).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the similarity threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, two))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "two"), "b").select("a", "b", "one", "two")
    return joined.mapInArrow(run, pairs.schema)


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``id, codes``: the shingle sets themselves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                codes = [c.tobytes() for c in shingle_sets(block, width)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(codes, pa.binary())], ["id", "codes"])

    return docs.mapInArrow(run, StructType([docs.schema["id"], StructField("codes", BinaryType())]))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` of every document.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more.  ``component_id`` is the smallest
    id that links reach, and the document with that id is ``kept``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketch = cut_lineage(_sketch(texts, width))
    equal = ["set_a", "set_b", "n"]
    kept = sketch.where("n > 0 and id is not null").groupBy(*equal).agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"))
    kept = cut_lineage(kept)
    # Signatures join only the rows of buckets that documents share.
    keyed = cut_lineage(_shared(_keyed(kept)).join(kept.select("id", "n", "signature"), "id"))
    suspects = keyed.select("id").distinct()
    sets = cut_lineage(_full_sets(texts.join(suspects, "id", "left_semi"), width).dropDuplicates(["id", "codes"]))
    links = _linked(keyed.withColumn("component", F.col("id")), -F.col("id"), sets, percent)
    labels = connected_components(links)
    rows = cut_lineage(_open(keyed, labels))
    del keyed, suspects, links
    free_finished_steps(docs.sparkSession)
    if not rows.isEmpty():
        rare = cut_lineage(_rare_shingles(sets.join(rows.select("id").distinct(), "id")))
        counts = rare.groupBy("id").agg(F.count("*").alias("rare"))
        rows = cut_lineage(rows.join(counts, "id", "left").withColumn(
            "common", F.col("n") - F.coalesce("rare", F.lit(0))).drop("rare"))
        middle = F.struct(F.col("common") / F.col("n"), -F.col("id"))
        labels = connected_components(labels.union(_linked(rows, middle, sets, percent)).toDF("a", "b"))
        free_finished_steps(docs.sparkSession)
        last = cut_lineage(_possible_pairs(_open(rows.drop("component"), labels), rare, percent))
        free_finished_steps(docs.sparkSession)
        if not last.isEmpty():
            labels = connected_components(labels.union(_confirmed(last, sets, percent)).toDF("a", "b"))
    joined = kept.join(labels, kept["id"] == labels["node"], "left").select(
        *equal, F.coalesce("component", "id").alias("component"))
    return sketch.join(joined, equal, "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def _shared(keyed: DataFrame) -> DataFrame:
    """Rows whose bucket holds another document."""
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return keyed.join(shared.select("key"), "key")


def _open(keyed: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows, with their component, of buckets that still hold several components."""
    rows = keyed.join(labels, keyed["id"] == labels["node"], "left").select(
        *keyed.columns, F.coalesce("component", "id").alias("component"))
    several = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return rows.join(several.where("low < high").select("key"), "key")


def _linked(rows: DataFrame, order: Column, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between the members of open buckets and their pivots."""
    return _confirmed(_within_radius(_with_pivot(rows, order), percent), sets, percent)


def _with_pivot(rows: DataFrame, order: Column) -> DataFrame:
    """Each row with its bucket's member of the highest ``order``, if that is in another component."""
    pivot = rows.groupBy("key").agg(F.max_by(F.struct("id", "n", "signature", "component"), order).alias("p"))
    return rows.join(pivot, "key").where("component <> p.component").select(
        F.col("id").alias("a"), F.col("p.id").alias("b"), "n", F.col("p.n").alias("m"), "signature",
        F.col("p.signature").alias("other"))


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """``code, id, holders`` of the shingles that at most ``RARE`` of these documents hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = batch.column(0), batch.column(1)
            for at in range(0, len(ids), 256):
                part = [np.frombuffer(c.as_buffer(), dtype=np.int64) for c in codes.slice(at, 256)]
                rows = np.repeat(np.arange(at, at + len(part)), [len(c) for c in part])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(part)), ids.take(pa.array(rows))], ["code", "id"])

    rows = sets.select("id", "codes").mapInArrow(run, StructType([StructField("code", LongType()), sets.schema["id"]]))
    few = rows.groupBy("code").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    return rows.join(few, "code")


def _possible_pairs(rows: DataFrame, rare: DataFrame, percent: int) -> DataFrame:
    """``a, b``: pairs between components whose shared shingles could reach the threshold.

    Of two sets of sizes n and m, at least ``percent * (n + m) / (100 + percent)``
    shingles must be shared: common ones, of which each has a number, or rare ones.
    """
    enough = f"{100 + percent} * (least(x.common, y.common) + {{}}) >= {percent} * (x.n + y.n)"
    facts = rows.select("id", "n", "common", "component").distinct()
    shared = rare.where("holders > 1").join(facts.select("id", "component"), "id")
    pairs = shared.alias("x").join(shared.alias("y"), "code").where("x.component < y.component").groupBy(
        F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(F.count("*").alias("both"))
    by_rare = pairs.join(facts.alias("x"), F.col("a") == F.col("x.id")).join(
        facts.alias("y"), F.col("b") == F.col("y.id")).where(enough.format("both")).select("a", "b")
    full = rows.where(f"100 * common >= {percent} * n").drop("low", "high")
    several = full.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    full = full.join(several.where("low < high").select("key"), "key")
    full = cut_lineage(full.join(full.groupBy("id").agg(F.collect_set("key").alias("keys")), "id"))
    # A pair that shares several buckets comes from the first of them only.
    by_common = full.alias("x").join(full.alias("y"), "key").where("x.component < y.component").where(
        enough.format(0)).where("key = array_min(array_intersect(x.keys, y.keys))").select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    return by_rare.union(by_common).distinct()


def keep_one_per_group(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: one document of each group stays."""
    groups = near_duplicate_groups(docs, width, percent, id_col, text_col)
    removed = groups.where("not kept").select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(removed, docs[id_col] == removed["_copy"], "left_anti")
