"""Language proportions of whole texts, inferred by expectation-maximisation.

Each language has a distribution over hashed letter trigrams, counted over all
training documents.  A document is a mixture of languages: every word's
likelihood is the product of its trigrams', and expectation-maximisation finds
the proportions.  A further language is accepted only if it raises the
log-likelihood by more than half the logarithm of the number of words, so the
set of languages is the one with the best penalised likelihood.

Counting sums small tables per partition; inference is a narrow map.  The model
holds ``BUCKETS`` numbers for each language and is sent to the tasks; languages
are a closed set of codes, so its size does not grow with the documents.

Defined results: a text that is null or has no letter is ``und`` with score 0;
so is every text when nothing was learned; training rows without a text or
language are skipped; repeated rows are judged alike; other columns are not
read; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType

from litsieve.llm.text_blocks import BLOCK_BYTES, Block, blocks, words

BUCKETS = 1 << 15
UNKNOWN = "und"
ROUNDS = 30
WORD_CLIP = 12.0  # one word weighs at most this much against a language
_PLAIN = np.full(256, 0x20, dtype=np.uint64)
_PLAIN[0x61:0x7B] = np.arange(0x61, 0x7B)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)
_PLAIN[0x80:] = np.arange(0x80, 0x100)


class LanguageModel(NamedTuple):
    names: list[str]
    log_p: np.ndarray  # one row of BUCKETS values for each language


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that begin at each position; digits and marks read as spaces."""
    plain = _PLAIN[np.append(data, np.zeros(2, dtype=np.uint8))]
    packed = plain[:-2] << np.uint64(16) | plain[1:-1] << np.uint64(8) | plain[2:]
    return (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def learn(training: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts the trigrams of every training document for its language."""
    rows = training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in blocks(batch.column(1)):
                langs = batch.column(0).slice(block.first, len(block)).dictionary_encode()
                names, index = langs.dictionary.to_pylist(), langs.indices.to_numpy()
                cell = np.repeat(index, np.diff(block.edges)) * BUCKETS + _trigrams(block.data)
                counts = np.bincount(cell, minlength=len(names) * BUCKETS).reshape(len(names), BUCKETS)
                for name, row in zip(names, counts):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(row[used])], ["lang", "cell", "n"])

    counts = rows.mapInArrow(run, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    table = counts.toArrow()  # at most BUCKETS rows for each language
    names = sorted(set(table["lang"].to_pylist()))
    total = np.zeros((len(names), BUCKETS))
    where = {name: k for k, name in enumerate(names)}
    total[[where[n] for n in table["lang"].to_pylist()], table["cell"].to_numpy()] = table["n"].to_numpy()
    total += 0.5
    return LanguageModel(names, np.log(total / total.sum(axis=1, keepdims=True)).astype(np.float32))


def _proportions(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximum-likelihood proportions of the columns, and the log-likelihood they reach."""
    n, k = likelihood.shape
    share, before = np.full(k, 1 / k), -np.inf
    for _ in range(ROUNDS):
        total = likelihood @ share
        reached = float(np.log(total).sum())
        if reached - before < 1e-3:
            break
        before = reached
        share = share * (likelihood.T @ (1 / total)) / n
    return share, reached


def mixture(log_words: np.ndarray) -> tuple[dict[int, float], float]:
    """The languages of one document with their proportions, and the largest one's score."""
    top = log_words.max(axis=1, keepdims=True)
    logs = np.maximum(log_words - top, -WORD_CLIP)
    alone = logs.sum(axis=0)
    best = int(alone.argmax())
    penalty = 0.5 * np.log(len(logs) + 1)
    likelihood = np.exp(logs)
    chosen, share, reached = [best], np.ones(1), float(alone[best])
    if len(alone) > 1 and -reached > penalty:
        everything, bound = _proportions(likelihood)
        for further in np.argsort(-everything):
            if bound - reached <= penalty:
                break  # no larger set can pay for another language
            if further not in chosen:
                trial, gained = _proportions(likelihood[:, [*chosen, further]])
                if gained - reached <= penalty:
                    break
                chosen, share, reached = [*chosen, int(further)], trial, gained
    sure = 1 / np.exp(np.clip(alone - alone[best], -50, 0)).sum() if len(chosen) == 1 else 1.0
    return dict(zip(chosen, share.tolist())), float(share.max() * sure)


def word_likelihoods(block: Block, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each word under each language, and where each document's words begin."""
    found, grams = words(block), _trigrams(block.data)
    out = np.empty((len(found.code), len(model.names)), dtype=np.float64)
    if len(found.code):
        for k, log_p in enumerate(model.log_p):
            sums = np.zeros(len(grams) + 1)
            np.cumsum(log_p[grams], out=sums[1:])
            out[:, k] = sums[found.end] - sums[found.start]
    return out, found.first


def infer(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, languages`` of every document."""
    rows = docs.select(id_col, text_col, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_letter"))
    schema = StructType([rows.schema[id_col], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("languages", MapType(StringType(), DoubleType()))])
    limit = max(1 << 16, BLOCK_BYTES * 8 // max(8, len(model.names)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1), limit):
                letter = batch.column(2).slice(block.first, len(block)).to_pylist()
                names, scores, shares = [], [], []
                likelihoods, first = word_likelihoods(block, model)
                for known, a, b in zip(letter, first[:-1], first[1:]):
                    if known and model.names:
                        found, score = mixture(likelihoods[a:b])
                        names.append(model.names[max(found, key=found.get)])
                        scores.append(min(score, 1.0))
                        shares.append([(model.names[k], v) for k, v in found.items()])
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        shares.append([])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(names), pa.array(scores, pa.float64()),
                     pa.array(shares, pa.map_(pa.string(), pa.float64()))], schema.names)

    return rows.mapInArrow(run, schema)
