"""Passages that documents share, found by content-defined chunks.

A gear hash rolls over the words: each step shifts it by 16 bits and adds the
next word's 64-bit code, so it depends on the last ``GEAR_WORDS`` words alone.
Where it is the smallest of ``NEAR`` neighbouring values, there is a boundary,
on average at every fourth word; a document's first and last words are
boundaries too.  A chunk runs from a boundary to the nearest one that makes it
at least ``MIN_WORDS`` words long, and each boundary begins one chunk and ends
one.  Words inserted or deleted before a passage move its boundaries along with
it, so its chunks stay the same.

Chunks are compared by a 64-bit digest of all their words.  For each digest the
smallest document id is its first holder, and every other document loses the
chunk.  So text goes only if a document with a smaller id holds it in a run of
at least ``MIN_WORDS`` words; a passage that consists of parts known from
different places stays.  A repeated passage of ``MIN_WORDS + 3 * NEAR`` words or
more is always found and keeps at most ``NEAR - 1`` words at each end; shared
headings and short lines stay.

Digest rows are grouped with partial aggregation, and the join that follows can
split a frequent digest.  A document's own text is read once more at the end.

Defined results: null and empty texts have no chunks and stay as they are; a
document without an id is left alone; rows with the same id count as one
document, so they take nothing from each other; an empty table stays empty;
other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from litsieve.llm.text_blocks import Words, blocks, mix, words

MIN_WORDS = 24
NEAR = 7
GEAR_WORDS = 4
_GEAR_SHIFT = np.uint64(64 // GEAR_WORDS)
_BASE = 0x9E3779B97F4A7C15


class Chunks(NamedTuple):
    """Digests of a block's chunks, the words ``[start, stop)`` of each, and its document."""

    digest: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    document: np.ndarray


def boundaries(code: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Positions of the words that end a boundary's ``GEAR_WORDS`` words, in ascending order."""
    n = len(code) - GEAR_WORDS + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    gear = code[:n].copy()
    for k in range(1, GEAR_WORDS):
        gear = (gear << _GEAR_SHIFT) + code[k:n + k]
    owner = document[GEAR_WORDS - 1:]
    whole = document[:n] == owner  # all words of the hash lie in one document
    edge = np.ones(n + 1, dtype=bool)
    edge[1:-1] = (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    cut = edge[:-1] | edge[1:]
    spans = n - NEAR + 1
    if spans > 0:
        least = np.zeros(n + NEAR - 1, dtype=np.uint64)
        together = document[:spans] == owner[NEAR - 1:]
        least[NEAR - 1:n] = np.where(together, reduce(np.minimum, (gear[k:spans + k] for k in range(NEAR))), np.uint64(0))
        cut |= reduce(np.maximum, (least[k:n + k] for k in range(NEAR))) == gear
    return np.flatnonzero(cut & whole) + GEAR_WORDS - 1


def chunks(found: Words) -> Chunks:
    """All chunks of a block's words."""
    owner = found.document()
    at = boundaries(found.code, owner)
    document, number, reach = owner[at], np.arange(len(at)), MIN_WORDS - GEAR_WORDS
    after = np.searchsorted(at, at + reach)
    begins = np.flatnonzero(document[np.minimum(after, len(at) - 1)] == document) if len(at) else number
    begins = begins[after[begins] < len(at)]
    before = np.searchsorted(at, at - reach, side="right") - 1
    ends = np.flatnonzero((before >= 0) & (document[before] == document) & (after[before] != number))
    first, last = np.concatenate([begins, before[ends]]), np.concatenate([after[begins], ends])
    start, stop = at[first] - GEAR_WORDS + 1, at[last] + 1
    return Chunks(_run_digests(found.code, start, stop), start, stop, document[first])


def _run_digests(code: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Polynomial digests of the word codes in ``[start, stop)``."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(len(code) + 1, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    sums = np.zeros(len(code) + 1, dtype=np.uint64)
    np.cumsum(code * powers(_BASE)[:-1], out=sums[1:])
    return mix((sums[stop] - sums[start]) * powers(pow(_BASE, -1, 1 << 64))[start])


def _chunk_rows(docs: DataFrame) -> DataFrame:
    """``digest, id`` of every chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                digest, _, _, document = chunks(words(block))
                new = np.ones(len(digest), dtype=bool)  # words that repeat over and over give the same chunk each time
                new[1:] = (digest[1:] != digest[:-1]) | (document[1:] != document[:-1])
                ids = batch.column(0).slice(block.first, len(block)).take(pa.array(document[new]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest[new].view(np.int64)), ids],
                    ["digest", "id"])

    return docs.mapInArrow(run, StructType([StructField("digest", LongType()), docs.schema["id"]]))


def _seen_before(docs: DataFrame) -> DataFrame:
    """``id, seen``: the chunks of each document that a smaller id holds, with that id."""
    rows = _chunk_rows(docs.where("id is not null"))
    shared = rows.groupBy("digest").agg(F.min("id").alias("holder"), F.max("id").alias("last"))
    shared = shared.where("holder < last").select("digest", "holder")
    return rows.join(shared, "digest").where("holder < id").groupBy("id").agg(
        F.collect_list(F.struct("digest", "holder")).alias("seen"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", report: bool = False) -> DataFrame:
    """``docs`` with every repeated passage taken out of all documents but its first holder.

    With ``report``, returns ``id_col, text_col, removed_words, first_seen_in``
    instead: the new text, how many words went, and the ids that hold them.
    """
    seen = _seen_before(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    rows = docs.select(id_col, text_col) if report else docs
    columns, at = rows.columns, rows.columns.index(text_col)
    packed = rows.select(F.col(id_col).alias("id"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"))
    joined = packed.join(seen, "id", "left").select("row", "seen")
    schema = StructType(list(rows.schema.fields))
    if report:
        schema = schema.add("removed_words", LongType()).add("first_seen_in", ArrayType(rows.schema[id_col].dataType))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_columns, marks = batch.column(0).flatten(), batch.column(1)
            ids, texts = row_columns[columns.index(id_col)], row_columns[at]
            changed, removed, holders = {}, np.zeros(len(texts), dtype=np.int64), [[] for _ in range(len(texts))]
            for row in np.flatnonzero(marks.is_valid().to_numpy(zero_copy_only=False)):
                seen = marks[row].values
                digest = seen.field("digest").to_numpy().view(np.uint64)
                text, gone, inside = _without(texts.slice(row, 1), digest)
                if gone:
                    changed[row], removed[row] = text, gone
                    holders[row] = sorted(set(seen.field("holder").filter(pa.array(inside)).to_pylist()))
            if changed:
                mask = np.zeros(len(texts), dtype=bool)
                mask[list(changed)] = True
                new = pa.array([changed[r] for r in sorted(changed)], texts.type)
                texts = pa.compute.replace_with_mask(texts, pa.array(mask), new)
            out = [texts if k == at else column for k, column in enumerate(row_columns)]
            if report:
                out += [pa.array(removed), pa.array(holders, pa.list_(ids.type))]
            yield pa.RecordBatch.from_arrays(out, schema.names)

    return joined.mapInArrow(run, schema)


def _without(column: pa.Array, seen: np.ndarray) -> tuple[str, int, np.ndarray]:
    """A text without the chunks of the given digests, the words removed, and which digests it has."""
    block = next(blocks(column))
    found = words(block)
    digest, start, stop, _ = chunks(found)
    known = np.isin(digest, seen)
    n = len(found.code) + 1
    change = np.bincount(start[known], minlength=n) - np.bincount(stop[known], minlength=n)
    turns = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    starts, stops = turns[::2], turns[1::2]
    data, kept, at = block.data.tobytes(), [], 0
    edge = np.append(found.start, len(data))
    for a, b in zip(edge[starts].tolist(), edge[stops].tolist()):
        kept.append(data[at:a])
        at = b
    kept.append(data[at:])
    return b"".join(kept).decode(), int((stops - starts).sum()), np.isin(seen, digest)
