"""Words, lines and shingles of whole texts as 64-bit codes, block by block.

The operators of this package read documents as Arrow batches.  A block is a
run of documents whose UTF-8 bytes lie together in one array; a word is a
maximal run of bytes other than ASCII white space.  Every word, line or passage
gets a 64-bit polynomial code of its bytes, so that texts are compared by
numbers and never become Python strings.  Two different words share a code with
a probability of about 2**-60.

Memory: a block holds about ``BLOCK_BYTES`` of text, or one longer document;
hashing walks over it in windows of fixed length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_WINDOW = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    letters = mix(np.arange(1, 257, dtype=_U) * _U(0xD1342543DE82EF95))
    folded = letters.copy()
    folded[0x41:0x5B] = letters[0x61:0x7B]
    powers = np.full(_WINDOW, _BASE, dtype=_U)
    powers[0] = 1
    inverse = np.full(_WINDOW, pow(_BASE, -1, 1 << 64), dtype=_U)
    inverse[0] = 1
    return letters, folded, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


_LETTERS, _FOLDED, _POWERS, _INVERSE = _tables()


class Block(NamedTuple):
    """Documents side by side: ``data[edges[i]:edges[i + 1]]`` is text ``i``."""

    first: int  # row number of the first document in its batch
    data: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.edges) - 1


class Words(NamedTuple):
    """Codes and byte spans of a block's words; ``first[i]`` starts document ``i``."""

    code: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cuts a text column into blocks; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    edges = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(edges, edges[row] + limit, side="right")) - 1)
        stop = min(stop, len(column))
        yield Block(row, data[edges[row]:edges[stop]], edges[row:stop + 1] - edges[row])
        row = stop


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """Codes of byte spans; both bounds ascend.  ``fold`` reads A-Z as a-z."""
    letters = _FOLDED if fold else _LETTERS
    before, after = np.zeros(len(start), dtype=_U), np.zeros(len(end), dtype=_U)
    power, inverse, total = 1, 1, _U(0)
    step, back = pow(_BASE, _WINDOW, 1 << 64), pow(_BASE, -_WINDOW, 1 << 64)
    shift = np.ones(len(start), dtype=_U)
    for at in range(0, len(data), _WINDOW):
        part = letters[data[at:at + _WINDOW]]
        part *= _POWERS[:len(part)]
        sums = np.empty(len(part) + 1, dtype=_U)
        sums[0] = 0
        np.cumsum(part, out=sums[1:])
        lo, hi = np.searchsorted(start, [at, at + len(part)])
        before[lo:hi] = sums[start[lo:hi] - at] * _U(power) + total
        shift[lo:hi] = _INVERSE[start[lo:hi] - at] * _U(inverse)
        lo, hi = np.searchsorted(end, [at + 1, at + len(part) + 1])
        after[lo:hi] = sums[end[lo:hi] - at] * _U(power) + total
        total = total + sums[-1:] * _U(power)
        power, inverse = power * step & _MASK, inverse * back & _MASK
    codes = (after - before) * shift
    codes[start == end] = 0
    return mix(codes)


def words(block: Block, fold: bool = False) -> Words:
    """All words of a block, in order."""
    data, edges = block.data, block.edges
    inside = ~_SPACES[data]
    head, tail = inside.copy(), inside.copy()
    head[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    cuts = edges[(edges > 0) & (edges < len(data))]
    head[cuts] = inside[cuts]
    tail[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(head), np.flatnonzero(tail) + 1
    return Words(span_codes(data, start, end, fold), start, end, np.searchsorted(start, edges))


def windows(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``width`` words inside one document, and where each begins."""
    n = len(found.code) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=_U), np.zeros(0, dtype=np.int64)
    codes = found.code[:n].copy()
    for k in range(1, width):
        codes *= _U(_BASE)
        codes += found.code[k:n + k]
    last = np.repeat(found.first[1:], np.diff(found.first))[:n]
    begin = np.flatnonzero(np.arange(width, n + width) <= last)
    return mix(codes[begin]), begin


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive values; ``first`` holds the bounds of each document."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
