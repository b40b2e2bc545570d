"""Benchmark passages inside documents, found by greedy string tiling.

Words are compared in lower case and without punctuation.  A document and a
benchmark item that share runs of ``MIN_TILE`` words, the seeds, are compared
further if those seeds could cover enough of the item.  Tiling then marks the
longest common run of unmarked words, found by comparing Karp-Rabin hashes of
all runs of a length, and goes on with ever shorter runs.  The share of the
item's words under tiles is its coverage, so a passage counts even if its
sentences stand in another order or apart from each other.

Documents are read in one narrow map.  The benchmark is a given query set: it
is sent to the tasks in blocks of ``BLOCK_ITEMS_BYTES`` of text, and a larger
benchmark takes one pass over the documents for each block.

An item of fewer than ``MIN_TILE`` words, such as a short answer, occurs in
ordinary text as well.  It is matched as a whole run of words and reported apart
from the others, and a document that holds only such items is not removed.

Defined results: null and empty texts match nothing, nor do items without
words; repeated rows are judged alike; a null id is kept;
an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from litsieve.llm.text_blocks import Block, Words, blocks, windows, words

MIN_TILE = 3
COVERAGE = 0.6
BLOCK_ITEMS_BYTES = 8 << 20
_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0x20


class Items(NamedTuple):
    """Benchmark items ready for search: seeds sorted by code, each with its item and place."""

    names: list
    codes: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray
    width: int


def _plain_words(block: Block) -> Words:
    return words(Block(block.first, _PLAIN[block.data], block.edges), fold=True)


def _index(names: list, texts: list[str], width: int) -> Items:
    codes, seeds, item, place = [], [], [], []
    for block in blocks(pa.array(texts, pa.string())):
        found = _plain_words(block)
        seed, begin = windows(found, width)
        owner = found.document()[begin] if len(begin) else begin
        codes += [found.code[a:b] for a, b in zip(found.first[:-1], found.first[1:])]
        seeds.append(seed)
        item.append(owner + block.first)
        place.append(begin - found.first[owner])
    order = np.argsort(np.concatenate(seeds), kind="stable")
    return Items(names, codes, *(np.concatenate(x)[order] for x in (seeds, item, place)), width)


def query_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[Items]:
    """The benchmark in blocks of bounded size; short items have an index of their own."""
    found: list[Items] = []
    groups: dict[int, tuple[list, list, list]] = {}
    for name, text in benchmark.select(id_col, text_col).where(f"`{text_col}` is not null").toLocalIterator():
        plain = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text)
        width = min(MIN_TILE, len(plain.split()))
        if not width:
            continue
        names, texts, size = groups.setdefault(width, ([], [], [0]))
        names.append(name)
        texts.append(text)
        size[0] += len(text.encode())
        if size[0] >= BLOCK_ITEMS_BYTES:
            found.append(_index(names, texts, width))
            del groups[width]
    return found + [_index(names, texts, width) for width, (names, texts, _) in groups.items()]


def tile(document: np.ndarray, item: np.ndarray, least: int) -> np.ndarray:
    """Marks the item's words that lie under tiles of at least ``least`` words."""
    free_doc, free_item = np.ones(len(document), dtype=bool), np.ones(len(item), dtype=bool)

    def sums(codes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(codes) + 1, dtype=np.uint64)
        for k, code in enumerate(codes):
            out[k + 1] = out[k] * _FACTOR + code
        return out

    with np.errstate(over="ignore"):
        doc_sums, item_sums = sums(document), sums(item)
        powers = np.multiply.accumulate(np.full(len(item) + 1, _FACTOR)) * np.uint64(pow(int(_FACTOR), -1, 1 << 64))
    size = min(len(document), len(item))
    while size >= least:
        ones, twos = (_open_runs(free, size) for free in (free_doc, free_item))
        if not len(twos) or not len(ones):
            size -= 1
            continue
        hashes = doc_sums[ones + size] - doc_sums[ones] * powers[size]
        wanted = item_sums[twos + size] - item_sums[twos] * powers[size]
        at = {}
        for place, code in zip(ones.tolist(), hashes.tolist()):
            at.setdefault(code, []).append(place)
        for place, code in zip(twos.tolist(), wanted.tolist()):
            for start in at.get(code, ()):
                if free_item[place:place + size].all() and free_doc[start:start + size].all():
                    free_item[place:place + size] = free_doc[start:start + size] = False
                    break
        size -= 1
    return ~free_item


def _open_runs(free: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` unmarked words in a row begin."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[:-size])


def overlaps(block: Block, items: Items, coverage: float) -> list[list[tuple]]:
    """For each document, the items it covers and how far."""
    found = _plain_words(block)
    code, begin = windows(found, items.width)
    low = np.searchsorted(items.seeds, code)
    hit = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == code)
    result: list[list[tuple]] = [[] for _ in range(len(block))]
    if not len(hit):
        return result
    high = np.searchsorted(items.seeds, code[hit], side="right")
    times = high - low[hit]
    entry = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
    where = np.repeat(begin[hit], times)
    owner = found.document()[where]
    pair = owner * len(items.names) + items.item[entry]
    order = np.argsort(pair, kind="stable")
    cuts = np.flatnonzero(np.diff(pair[order], prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        rows = order[a:b]
        document, k = divmod(int(pair[rows[0]]), len(items.names))
        wanted = items.codes[k]
        if (b - a) * items.width < coverage * len(wanted):
            continue
        covered = np.zeros(len(wanted), dtype=bool)
        spots = np.unique(where[rows])
        for step in range(items.width):
            covered[items.place[entry[rows]] + step] = True
        if covered.mean() < coverage:
            continue  # tiles can't cover more than the seeds do
        near = np.unique(np.concatenate([spots + step for step in range(items.width)]))
        # A word that occurs nowhere keeps runs from joining across the gaps.
        gaps = np.flatnonzero(np.diff(near) > 1) + 1
        share = float(tile(np.insert(found.code[near], gaps, np.uint64(0)), wanted, items.width).mean())
        if share >= coverage:
            result[document].append((items.names[k], share))
    return result


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``id_col, matches, short_matches``: for every document, the items it holds (``item``, ``coverage``).

    Items of fewer than ``MIN_TILE`` words are in ``short_matches`` only.
    """
    queries = query_blocks(benchmark, item_col, "text")
    rows = docs.select(id_col, text_col)
    entry = StructType([StructField("item", benchmark.schema[item_col].dataType), StructField("coverage", DoubleType())])
    schema = StructType([*rows.schema.fields, *(StructField(c, ArrayType(entry)) for c in ("matches", "short_matches"))])
    arrow = pa.list_(pa.struct([("item", _arrow_type(benchmark, item_col)), ("coverage", pa.float64())]))

    def run(items: Items | None):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(1)):
                    part = batch.slice(block.first, len(block))
                    found = overlaps(block, items, coverage) if items else [[] for _ in range(len(block))]
                    lists = [_pairs(c) for c in part.columns[2:]] or [[[] for _ in found], [[] for _ in found]]
                    kind = int(items is not None and items.width < MIN_TILE)
                    lists[kind] = [a + b for a, b in zip(lists[kind], found)]
                    listed = [[[{"item": i, "coverage": c} for i, c in m] for m in rows] for rows in lists]
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), part.column(1), *(pa.array(x, arrow) for x in listed)], schema.names)
        return search

    for items in queries or [None]:
        rows = rows.mapInArrow(run(items), schema)
    return rows.drop(text_col)


def _pairs(column: pa.Array) -> list[list[tuple]]:
    return [[(m["item"], m["coverage"]) for m in row or []] for row in column.to_pylist()]


def _arrow_type(table: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(table.schema[column].dataType)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text_col: str = "text",
                      item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item of ``MIN_TILE`` words or more, with all their columns."""
    at = docs.columns.index(text_col)

    def run(items: Items):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(at)):
                    clean = [not found for found in overlaps(block, items, coverage)]
                    yield batch.slice(block.first, len(block)).filter(pa.array(clean, pa.bool_()))
        return search

    for items in query_blocks(benchmark, item_col, "text"):
        if items.width == MIN_TILE:
            docs = docs.mapInArrow(run(items), docs.schema)
    return docs
