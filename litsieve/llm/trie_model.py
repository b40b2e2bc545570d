"""A word-pair language model in Elias-Fano tries, learned and applied shard by shard.

A token's probability is that of its pair with the token before, smoothed
towards its own frequency: ``(pairs + PRIOR * p(token)) / (context + PRIOR)``.

The text is shuffled once, into blocks of about ``BLOCK_BYTES``.  Each block
asks for its distinct words and pairs and gives its training counts; both go to
the shard that owns the first word.  Pairs of a frequent first word go to the
shard of their second word instead, and every shard gets that word's count.  A shard sums the counts and builds a trie:
sorted words with Elias-Fano pointers to their successors, the successors'
codes, and quantised probabilities.  Its levels lie in one memory-mapped
temporary file.  A pair is found by searching the successors of its context
only.  The answers return to their blocks, which add up their documents.  So no
task ever holds the whole model, and its size follows the corpus.

A third of all pairs may share a context.  Words that make up more than a
shard's share of one block, which is a random sample of the documents, count as
frequent.  That list decides only where pairs are counted, never a score.

Defined results: a null or empty text has only its end token; repeated rows are
scored alike; without training documents every word has an equal, unknown
probability; other columns are not read; an empty table stays empty.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from litsieve.llm.text_blocks import blocks, words
from litsieve.session import cut_lineage

BLOCK_BYTES = 16 << 20
SHARD_BYTES = 32 << 20
PRIOR = 100.0
STEPS = 4000  # quantised steps for each power of ten
END = np.uint64(0xE2D0F7E57A11C0DE)


class Pointers(NamedTuple):
    """A rising sequence in Elias-Fano form: whole low bytes, and the rest in unary."""

    low: np.ndarray
    high: np.ndarray
    n: int

    @classmethod
    def build(cls, values: np.ndarray) -> Pointers:
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = min(range(8), key=lambda b: 8 * b * n + (top >> 8 * b))
        low = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        unary = np.zeros((top >> 8 * width) + n + 1, dtype=bool)
        unary[(values >> 8 * width) + np.arange(n)] = True
        return cls(np.ascontiguousarray(low), np.packbits(unary), n)

    def values(self) -> np.ndarray:
        wide = np.zeros((self.n, 8), dtype=np.uint8)
        wide[:, :self.low.shape[1]] = self.low
        high = np.flatnonzero(np.unpackbits(self.high)) - np.arange(self.n)
        return wide.reshape(-1).view("<u8").astype(np.int64) + (high << 8 * self.low.shape[1])


class Trie:
    """Words, their counts, and the successors of each with quantised probabilities."""

    def __init__(self, word: np.ndarray, count: np.ndarray, context: np.ndarray, successor: np.ndarray,
                 pairs: np.ndarray) -> None:
        """``context`` (a place in ``word``) and ``successor`` are sorted together."""
        logs = -np.log10(pairs / (count[context] + PRIOR))
        fan_out = np.bincount(context, minlength=len(word))
        pointers = Pointers.build(np.concatenate([[0], np.cumsum(fan_out)]))
        levels = [word, count, successor.astype(np.uint32), (np.rint(logs * STEPS) + 1).astype(np.uint16),
                  pointers.low, pointers.high]
        file = tempfile.TemporaryFile()  # without a name: gone with its task, however that ends
        spots = []
        for level in levels:
            spots.append((file.tell() + -file.tell() % 8, level.dtype, level.shape))
            file.write(b"\0" * (-file.tell() % 8) + level.tobytes())
        file.flush()
        mapped = [np.memmap(file, kind, "r", at, shape) if np.prod(shape) else np.zeros(shape, kind)
                  for at, kind, shape in spots]
        self.word, self.count, self.successor, self.quantised = mapped[:4]
        self._edges = Pointers(mapped[4], mapped[5], pointers.n).values()

    def find(self, words_asked: np.ndarray) -> np.ndarray:
        """The places of some words, or -1."""
        at = np.searchsorted(self.word, words_asked)
        at[at == len(self.word)] = 0
        return np.where(self.word[at] == words_asked, at, -1) if len(self.word) else np.full(len(at), -1)

    def pair_codes(self, place: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """Quantised probabilities of successors of known contexts; 0 if a pair is unknown.

        Halves the range of each context's successors until the first one that
        is not smaller is found.
        """
        low, last = np.where(place >= 0, self._edges[place], 0), np.where(place >= 0, self._edges[place + 1], 0)
        high, live = last.copy(), np.flatnonzero(low < last)
        while len(live):
            middle = (low[live] + high[live]) >> 1
            less = self.successor[middle] < successor[live]
            low[live[less]], high[live[~less]] = middle[less] + 1, middle[~less]
            live = live[low[live] < high[live]]
        out, inside = np.zeros(len(place), dtype=np.uint16), np.flatnonzero(low < last)
        same = self.successor[low[inside]] == successor[inside]
        out[inside[same]] = self.quantised[low[inside[same]]]
        return out


class _Tokens(NamedTuple):
    """A block's tokens: ``word`` is sorted; pairs are sorted by context, then by token."""

    word: np.ndarray
    token: np.ndarray  # place in ``word`` of every token
    first: np.ndarray  # bounds of each document's tokens
    context: np.ndarray
    successor: np.ndarray
    pair: np.ndarray  # place of every token's pair


def _tokens(texts: pa.ChunkedArray) -> _Tokens:
    codes, sizes = [], []
    for chunk in texts.chunks:
        for block in blocks(chunk):
            found = words(block, fold=True)
            codes.append(np.insert(found.code, found.first[1:], END))
            sizes.append(np.diff(found.first) + 1)
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    word, token = np.unique(np.concatenate(codes), return_inverse=True)
    before = np.empty_like(token)
    before[1:] = token[:-1]  # a document's first token follows the end of another
    before[0] = np.searchsorted(word, END)
    pairs, pair = np.unique(before * len(word) + token, return_inverse=True)
    return _Tokens(word, token, first, pairs // len(word), pairs % len(word), pair)


def _owner(word: np.ndarray, shards: int) -> np.ndarray:
    return (word & np.uint64(0xFFFFFFFF)).astype(np.int64) % shards


def _parts(found: _Tokens, frequent: np.ndarray, shards: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each shard, the places of its words and of its pairs in a block."""
    def split(owner: np.ndarray) -> list[np.ndarray]:
        return np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner, minlength=shards))[:-1])

    owner, spread = _owner(found.word, shards), np.isin(found.word, frequent)
    pairs = split(np.where(spread[found.context], owner[found.successor], owner[found.context]))
    return [(np.union1d(own, np.flatnonzero(spread)), inside) for own, inside in zip(split(owner), pairs)]


def _frequent(rows: DataFrame, shards: int) -> np.ndarray:
    """Words that make up more than one part in ``shards`` of the first block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = words(block, fold=True)
                word, times = np.unique(np.insert(found.code, found.first[1:], END), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)], ["word", "times"])

    if shards == 1:
        return np.zeros(0, dtype=np.uint64)
    counts = cut_lineage(rows.where("block = 0").select("text").mapInArrow(count, "word long, times long")
                         .groupBy("word").agg(F.sum("times").alias("times")))
    total = counts.agg(F.sum("times")).first()[0] or 0
    return np.array([r[0] for r in counts.where(F.col("times") * shards > total).collect()], dtype=np.int64).view(np.uint64)


def trie_scores(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every document by a model of those for which ``learn`` holds.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``: the
    last two are log10 probabilities of the text by single tokens and by pairs.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n_blocks, shards = size // BLOCK_BYTES + 1, size // SHARD_BYTES + 1
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(n_blocks)).alias("block"))
    frequent = _frequent(rows, shards)
    rows = rows.repartition(n_blocks, "block")

    def ask(table: pa.Table) -> pa.Table:
        found = _tokens(table["text"])
        learned = np.repeat(table["learn"].to_numpy(), np.diff(found.first))
        seen = np.bincount(found.token[learned], minlength=len(found.word))
        pairs = np.bincount(found.pair[learned], minlength=len(found.context)).astype(np.uint32)
        after = (found.word >> np.uint64(32)).astype(np.uint32)[found.successor]
        out = {c: [] for c in ("word", "seen", "fan_out", "successor", "pairs")}
        for own, inside in _parts(found, frequent, shards):
            context = found.context[inside]
            fan_out = np.searchsorted(context, own, side="right") - np.searchsorted(context, own)
            for name, values in (("word", found.word[own]), ("seen", seen[own]), ("fan_out", fan_out.astype(np.uint32)),
                                 ("successor", after[inside]), ("pairs", pairs[inside])):
                out[name].append(values.tobytes())
        block = table["block"][0].as_py()
        return pa.table({"shard": pa.array(range(shards), pa.int64()), "block": pa.array([block] * shards, pa.int64()),
                         **{k: pa.array(v, pa.binary()) for k, v in out.items()}})

    def answer(table: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> list[np.ndarray]:
            return [np.frombuffer(x.as_buffer(), dtype=kind) for x in table[name]]

        asked, seen, successor = column("word", np.uint64), column("seen", np.int64), column("successor", np.uint32)
        word, place = np.unique(np.concatenate(asked), return_inverse=True)
        count = np.bincount(place, np.concatenate(seen), len(word)).astype(np.int64)
        contexts = np.repeat(place, np.concatenate(column("fan_out", np.uint32)))
        key = contexts.astype(np.uint64) << np.uint64(32) | np.concatenate(successor)
        pairs = np.concatenate(column("pairs", np.uint32))
        learned = pairs > 0
        known, where = np.unique(key[learned], return_inverse=True)
        trie = Trie(word, count, (known >> np.uint64(32)).astype(np.int64), known.astype(np.uint32),
                    np.bincount(where, pairs[learned], len(known)))
        del key, known, where, pairs, learned
        counts, codes, at = [], [], 0
        for one, next_words in zip(asked, successor):
            counts.append(trie.count[trie.find(one)].tobytes())
            codes.append(trie.pair_codes(contexts[at:at + len(next_words)], next_words).tobytes())
            at += len(next_words)
        n, own = len(asked), count[_owner(word, shards) == table["shard"][0].as_py()]
        return pa.table({"block": table["block"], "shard": table["shard"], "counts": pa.array(counts, pa.binary()),
                         "codes": pa.array(codes, pa.binary()), "tokens": pa.array([int(own.sum())] * n),
                         "distinct": pa.array([int((own > 0).sum())] * n)})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = _tokens(table["text"])
        parts = _parts(found, frequent, shards)
        count, code = np.zeros(len(found.word), dtype=np.int64), np.zeros(len(found.context), dtype=np.uint16)
        for shard, counts, codes in zip(answers["shard"].to_pylist(), answers["counts"], answers["codes"]):
            count[parts[shard][0]] = np.frombuffer(counts.as_buffer(), dtype=np.int64)
            code[parts[shard][1]] = np.frombuffer(codes.as_buffer(), dtype=np.uint16)
        total, distinct = (sum(answers[c].to_pylist()) for c in ("tokens", "distinct"))
        single = (count + 0.5) / (total + 0.5 * (distinct + 1))
        pair = np.where(code > 0, 10.0 ** ((1.0 - code) / STEPS), 0.0)
        pair += PRIOR / (count[found.context] + PRIOR) * single[found.successor]
        first, n = found.first[:-1], np.diff(found.first)
        return pa.table({
            id_col: table["id"], "n_tokens": n, "n_known": np.add.reduceat((count > 0)[found.token].astype(np.int64), first),
            "train_tokens": np.full(len(n), total), "base_score": np.add.reduceat(np.log10(single)[found.token], first),
            "score": np.add.reduceat(np.log10(pair)[found.pair], first)})

    asked = rows.groupBy("block").applyInArrow(
        ask, "shard long, block long, word binary, seen binary, fan_out binary, successor binary, pairs binary")
    answers = asked.groupBy("shard").applyInArrow(
        answer, "block long, shard long, counts binary, codes binary, tokens long, distinct long")
    longs = [StructField(c, LongType()) for c in ("n_tokens", "n_known", "train_tokens")]
    schema = StructType([docs.schema[id_col], *longs, StructField("base_score", DoubleType()),
                         StructField("score", DoubleType())])
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)
