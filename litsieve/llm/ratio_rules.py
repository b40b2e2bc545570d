"""Rules on whole texts: counts first, then a hashed n-gram likelihood ratio.

Words and pairs of neighbouring words are hashed into ``BUCKETS`` buckets.  Two
multinomials over them are counted: one over all documents, one over trusted
documents.  A document's score is the mean, over its n-grams, of the logarithm
of the trusted probability over the raw one.  It is kept if the score reaches a
fixed threshold; nothing is drawn at random.

Both passes are narrow maps; only bucket counts are summed across partitions.

Defined results: null and empty texts have zero counts and fail the rules;
repeated rows are judged alike; without trusted documents the score is 0 and
the counts alone decide; other columns are not read; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from litsieve.llm.measures import duplicate_lines, repeated_words, symbols, word_chars
from litsieve.llm.text_blocks import Block, Words, blocks, mix, per_document, words

BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
TRUSTED_SAMPLE = 50_000
THRESHOLD = -0.2
PRIOR = 20.0
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def _ngrams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, and of each word with the next (-1 at a document's end)."""
    one = (found.code >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    two = np.full(len(one), -1)
    two[:-1] = (mix(found.code[:-1] * np.uint64(3) + found.code[1:]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    two[found.first[1:][found.first[1:] > 0] - 1] = -1
    return one, two


def learn_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """Log-ratios of all buckets, from all documents and a bounded sample of trusted ids.

    Up to ``TRUSTED_SAMPLE`` ids are taken from ``trusted`` in the order of
    their hashes; that bound is what allows them to be broadcast.
    """
    sample = trusted.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    sample = sample.orderBy(F.xxhash64(id_col), id_col).limit(TRUSTED_SAMPLE).select(F.col(id_col).alias("_trusted"))
    rows = docs.join(F.broadcast(sample), docs[id_col] == sample["_trusted"], "left").select(
        text_col, F.col("_trusted").isNotNull().alias("_is"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block)
                known = batch.column(1).slice(block.first, len(block)).to_numpy(zero_copy_only=False)[found.document()]
                for grams in _ngrams(found):
                    total[0] += np.bincount(grams[grams >= 0], minlength=BUCKETS)
                    total[1] += np.bincount(grams[(grams >= 0) & known], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], ["cell", "raw", "good"])

    counts = rows.mapInArrow(run, "cell long, raw long, good long").groupBy("cell").agg(
        F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow()  # one row for each bucket
    raw, good = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["cell"].to_numpy()] = counts["raw"].to_numpy()
    good[counts["cell"].to_numpy()] = counts["good"].to_numpy()
    return log_ratio(raw, good)


def log_ratio(raw: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log of trusted over raw probability, smoothed so that rare buckets say little.

    Both multinomials get ``PRIOR`` raw n-grams in each bucket, so a bucket must
    be frequent in one and not in the other to weigh.
    """
    share = good.sum() / max(raw.sum(), 1)
    return np.log((good + PRIOR * share) / ((raw + PRIOR) * share)) if share else np.zeros(BUCKETS)


def ratio_scores(found: Words, ratio: np.ndarray) -> np.ndarray:
    """Mean log-ratio over the n-grams of each document."""
    one, two = _ngrams(found)
    total = per_document(ratio[one] + np.where(two >= 0, ratio[two], 0), found.first)
    return total / np.maximum(2 * np.diff(found.first) - 1, 1)


def _measure(block: Block, ratio: np.ndarray) -> list[np.ndarray]:
    found = words(block)
    return [np.diff(found.first), word_chars(block, found), symbols(block), duplicate_lines(block, found)[1],
            repeated_words(found), ratio_scores(found, ratio)]


def apply_rules(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Counts, ratio score and verdict for every document."""
    rows = docs.select(id_col, text_col)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = StructType([rows.schema[id_col], *(StructField(c, LongType()) for c in counts),
                         StructField("ratio_score", DoubleType()), StructField("base_failed", BooleanType()),
                         StructField("kept", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                *measured, score = _measure(block, ratio)
                failed = (measured[0] < MIN_WORDS) | (100 * measured[4] > MAX_REPEAT_PERCENT * measured[0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), *(pa.array(m.astype(np.int64)) for m in measured),
                     pa.array(score), pa.array(failed), pa.array(~failed & (score >= threshold))], schema.names)

    return rows.mapInArrow(run, schema)
