"""Importance resampling: draws the documents of a corpus that look most like a target collection.

Words and pairs of neighbouring words are hashed into buckets and counted over
the whole corpus and the whole target.  A bucket's gain is the logarithm of its
target share over its corpus share; a document's weight is the mean gain of its
features.  Gumbel noise from a digest of its id is added, and the highest sums
are drawn, which equals drawing without replacement in proportion to the weights.

Corpora repeat lines, so texts are cut at newlines.  The features of each
distinct line are hashed once and count as often as the line occurs; a pair of
words across a line break belongs to no line and is added for each document.  This
happens in parts of ``PART_BYTES`` within a task.  Equal lines of different parts
are hashed again, as bringing them together would shuffle the whole corpus.  Only
bucket counts are summed across tasks.

Defined results: null and empty texts, and texts without words, have no features
and weight 0; repeated rows are separate documents with equal scores; a null id
counts as an empty one; other columns are not read; an empty table stays empty;
an empty target is smoothed like any other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from litsieve.llm.text_blocks import blocks
from litsieve.operators.ordering import global_positions
from litsieve.session import cut_lineage

BUCKETS = 10_000
PART_BYTES = 8 << 20
_STEPS = 32
_ONES = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 steps for each byte, A-Z folded to a-z, and which folded bytes belong to words."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    folded = np.arange(256, dtype=np.uint8)
    folded[ord("A"):ord("Z") + 1] += 32
    letters = np.zeros(256, dtype=bool)
    letters[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
    return steps, folded, letters


_CRC, _FOLDED, _LETTERS = _tables()


def _read(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 registers after each has read its span of bytes, all spans side by side."""
    state, rows = state.copy(), np.flatnonzero(end > start)
    for k in range(_STEPS):
        now = state[rows]
        state[rows] = _CRC[(now ^ data[start[rows] + k]) & 255] ^ now >> 8
        rows = rows[end[rows] - start[rows] > k + 1]
        if not len(rows):
            return state
    for row in rows:  # the rest of long words
        state[row] = zlib.crc32(data[start[row] + _STEPS:end[row]], int(state[row] ^ _ONES)) ^ 0xFFFFFFFF
    return state


class Lines:
    """The distinct lines of some texts, and where these texts hold them."""

    def __init__(self, texts: pa.Array, buckets: int) -> None:
        cut = pc.split_pattern(texts.fill_null(""), "\n")
        coded = cut.flatten().dictionary_encode()
        self.buckets = buckets
        self.document = np.repeat(np.arange(len(texts)), pc.list_value_length(cut).to_numpy())
        self.line = coded.indices.to_numpy()
        self.distinct = coded.dictionary
        self.copies = np.bincount(self.line, minlength=len(self.distinct))
        self._first = np.zeros((2, len(self.distinct)), dtype=np.int64)
        self._behind_last = np.zeros(len(self.distinct), dtype=np.uint32)

    def _bucket(self, state: np.ndarray) -> np.ndarray:
        return ((state ^ _ONES) % np.uint32(self.buckets)).astype(np.int64)

    def inside(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``line, bucket`` of the words and word pairs of each distinct line, block by block."""
        base = 0
        for block in blocks(self.distinct):
            data = _FOLDED[block.data]
            letters, edge = np.zeros(len(data) + 2, dtype=bool), np.zeros(len(data) + 1, dtype=bool)
            letters[1:-1], edge[block.edges] = _LETTERS[data], True
            start = np.flatnonzero(letters[1:-1] & (edge[:-1] | ~letters[:-2]))
            end = np.flatnonzero(letters[1:-1] & (edge[1:] | ~letters[2:])) + 1
            line = np.searchsorted(block.edges, start, side="right") - 1
            word = _read(np.full(len(start), _ONES), data, start, end)
            behind = _CRC[(word ^ 0x20) & 255] ^ word >> 8
            near = np.flatnonzero(line[1:] == line[:-1])
            pair = _read(behind[near], data, start[near + 1], end[near + 1])
            # Later values of a line overwrite earlier ones: read backwards, the first word stays.
            self._first[:, block.first + line[::-1]] = base + np.stack([start, end])[:, ::-1]
            self._behind_last[block.first + line] = behind
            base += len(data)
            yield block.first + np.concatenate([line, line[near]]), self._bucket(np.concatenate([word, pair]))

    def across(self) -> tuple[np.ndarray, np.ndarray]:
        """``document, bucket`` of the word pairs that span line breaks; call it after ``inside``."""
        worded = self._first[1, self.line] > 0
        line, document = self.line[worded], self.document[worded]
        near = np.flatnonzero(document[1:] == document[:-1])
        data = np.concatenate([_FOLDED[b.data] for b in blocks(self.distinct, PART_BYTES)] or [np.zeros(0, np.uint8)])
        return document[near], self._bucket(_read(self._behind_last[line[near]], data, *self._first[:, line[near + 1]]))


def _parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Rows of at most ``PART_BYTES`` of text, or one longer document."""
    for batch in batches:
        for block in blocks(batch.column(column), PART_BYTES):
            yield batch.slice(block.first, len(block))


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in _parts(batches, 0):
            lines = Lines(part.column(0), buckets)
            for line, bucket in lines.inside():
                total += np.bincount(bucket, lines.copies[line], buckets).astype(np.int64)
            total += np.bincount(lines.across()[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = docs.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()  # at most one row for each bucket
    counts = np.zeros(buckets, dtype=np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of target to corpus share, one count added to every bucket."""
    above, below = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * above / ((s + 1) * below)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id, n_features, weight`` of every document."""
    rows = docs.select(F.col(id_col).alias("id"), text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, 1):
            lines = Lines(part.column(1), len(gains))
            n, gain = (np.zeros(len(lines.distinct)) for _ in range(2))
            for line, bucket in lines.inside():
                n += np.bincount(line, minlength=len(n))
                gain += np.bincount(line, gains[bucket], len(n))
            document, bucket = lines.across()
            size = part.num_rows
            features = np.bincount(lines.document, n[lines.line], size) + np.bincount(document, minlength=size)
            total = np.bincount(lines.document, gain[lines.line], size) + np.bincount(document, gains[bucket], size)
            features, total = features.astype(np.int64), total.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(features), pa.array(total // np.maximum(features, 1))], ["id", "n_features", "weight"])

    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("n_features", LongType()), StructField("weight", LongType())]))


def importance_resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                        id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """``id_col, n_features, weight, score, rank`` of every document; ``rank`` is null where it isn't drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn,
    highest scores first and equal scores by id.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    # Sorting samples its input first; the checkpoint keeps that from reading all texts twice.
    scored = cut_lineage(_weighed(docs, gains, id_col, text_col).select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score"),
        # n words make n words and n - 1 pairs.
        (F.col("n_features") >= 2 * least_words - 1).alias("able"), F.monotonically_increasing_id().alias("row")))
    placed = global_positions(scored, [F.desc("able"), F.desc("score"), F.asc("id"), F.asc("row")])
    able = placed.agg(F.count_if("able")).first()[0]
    rank = F.when(F.col("able") & (F.col("pos") <= percent * able // 100), F.col("pos"))
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
