"""A quality classifier: kernel ridge scores over document statistics, calibrated.

Random Fourier features approximate a Gaussian kernel over about twenty
statistics of a whole text.  Each partition sums its share of the normal
equations; the driver solves one small system whatever the number of
documents.  Isotonic calibration over fixed score bins turns the ridge scores
into probabilities that never fall as the score rises.

Defined results: null and empty texts are scored like any other, from zero
statistics; repeated rows get the same score; without a labelled document every
score is 0.5; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField, StructType

from litsieve.llm.measures import byte_groups, duplicate_lines, repeated_words
from litsieve.llm.text_blocks import Block, blocks, per_document, words
from litsieve.session import cut_lineage

FEATURES = 256
KERNEL_WIDTH = 8.0
RIDGE = 1e-3
BINS = 2000


class QualityModel(NamedTuple):
    """Everything a task needs to score statistics."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return self.calibrated[_bin(_fourier(stats, self.mean, self.scale) @ self.weights)]


def statistics(block: Block) -> np.ndarray:
    """One row of statistics for each document of a block."""
    found = words(block)
    n = np.diff(found.first)
    size = np.maximum(np.diff(block.edges), 1)
    some = np.maximum(n, 1)
    length = found.end - found.start
    head, tail = block.data[found.start], block.data[found.end - 1]
    follows = np.zeros(len(found.code), dtype=bool)
    follows[1:] = found.code[1:] == found.code[:-1]
    lines, copies = duplicate_lines(block, found)
    distinct = [len(np.unique(found.code[a:b])) for a, b in zip(found.first[:-1], found.first[1:])]
    mean = per_document(length, found.first) / some
    shares = [
        per_document(length == 1, found.first), per_document(length > 20, found.first),
        per_document((head >= 0x41) & (head <= 0x5A), found.first),
        per_document((tail >= 0x41) & (tail <= 0x5A), found.first),
        per_document((tail < 0x30) & (tail != 0x2E) & (tail != 0x2C), found.first),
        per_document(follows, found.first), np.array(distinct), repeated_words(found),
    ]
    spread = np.sqrt(np.maximum(per_document(length * length, found.first) / some - mean * mean, 0))
    return np.column_stack([
        np.log1p(n), np.log1p(lines), mean, np.log1p(spread), copies / np.maximum(lines, 1),
        *(s / some for s in shares), np.sqrt(byte_groups(block) / size[:, None]),
    ]).astype(np.float32)


def _fourier(stats: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(11)
    turns = rng.normal(size=(stats.shape[1], FEATURES)) / KERNEL_WIDTH
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip((stats - mean) / scale, -8, 8) @ turns + shift) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(stats))])


def _bin(scores: np.ndarray) -> np.ndarray:
    return np.clip((scores + 0.5) * (BINS / 2), 0, BINS - 1).astype(np.int64)


def _isotonic(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pools adjacent bins until the share of ones never falls; empty bins take the value before them."""
    pools: list[list[float]] = []
    for k in np.flatnonzero(rows):
        pools.append([ones[k], rows[k], k])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            one, row, _ = pools.pop()
            pools[-1][0] += one
            pools[-1][1] += row
    out = np.full(len(rows), 0.5)
    for one, row, start in pools:
        out[int(start):] = (one + 0.5) / (row + 1)
    if pools:
        out[:int(pools[0][2])] = (pools[0][0] + 0.5) / (pools[0][1] + 1)
    return np.maximum.accumulate(out)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, stats``: the statistics of every whole text."""
    rows = docs.select(id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                stats = statistics(block)
                bounds = np.arange(0, stats.size + 1, stats.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)),
                     pa.ListArray.from_arrays(bounds, stats.reshape(-1))], [id_col, "stats"])

    return rows.mapInArrow(run, StructType([rows.schema[id_col], StructField("stats", ArrayType(FloatType()))]))


def fit(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> QualityModel:
    """Fits on every document of ``labels`` (``id_col, label`` of 0 or 1)."""
    rows = cut_lineage(stats.join(labels.where("label is not null"), id_col).select("stats", "label"))
    sums = rows.select(F.posexplode("stats").alias("k", "x")).groupBy("k").agg(
        F.count("*").alias("n"), F.avg("x").alias("mean"), F.stddev_pop("x").alias("scale")).orderBy("k").collect()
    if not sums:
        return QualityModel(np.zeros(1), np.ones(1), np.zeros(FEATURES + 1), np.full(BINS, 0.5))
    mean = np.array([r["mean"] for r in sums])
    scale = np.maximum([r["scale"] for r in sums], 1e-3)
    size = FEATURES + 2
    upper = np.triu_indices(size)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([_fourier(_matrix(batch.column(0)), mean, scale), batch.column(1).to_numpy()])
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "v"])

    cells = rows.mapInArrow(equations, "cell long, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    total = np.zeros((size, size))
    for cell, value in cells.collect():  # one row for each cell of the small system
        total[upper[0][cell], upper[1][cell]] = value
    total = total + np.triu(total, 1).T
    n = total[-2, -2]
    weights = np.linalg.solve(total[:-1, :-1] + np.eye(size - 1) * (RIDGE * n + 0.1), total[:-1, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _fourier(_matrix(batch.column(0)), mean, scale) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(_bin(scores)), batch.column(1)], ["bin", "label"])

    by_bin = rows.mapInArrow(binned, StructType().add("bin", "long").add(rows.schema["label"]))
    ones, count = np.zeros(BINS), np.zeros(BINS)
    for row in by_bin.groupBy("bin").agg(F.sum("label").alias("ones"), F.count("*").alias("rows")).collect():
        ones[row["bin"]], count[row["bin"]] = row["ones"], row["rows"]
    return QualityModel(mean, scale, weights, _isotonic(ones, count))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def score_statistics(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``stats`` with a ``score`` from 0 to 1 in place of the statistics."""
    kept = [c for c in stats.columns if c != "stats"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(_matrix(batch.column("stats")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    return stats.mapInArrow(run, StructType([*(stats.schema[c] for c in kept), StructField("score", DoubleType())]))


def keep_good(docs: DataFrame, model: QualityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(at)):
                good = pa.array(model.scores(statistics(block)) >= least)
                yield batch.slice(block.first, len(block)).filter(good)

    return docs.mapInArrow(run, docs.schema)
