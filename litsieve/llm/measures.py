"""Counts over whole texts: characters, symbols, repeated lines and repeated word windows."""

from __future__ import annotations

import numpy as np

from litsieve.llm.text_blocks import Block, Words, mix, per_document, span_codes, windows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
_GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", SYMBOLS, ".,;:'\"-()", "!?", "\n",
           "@/\\{}[]=+_~^`", " \t\r\v\f"]


def byte_groups(block: Block) -> np.ndarray:
    """Bytes of each document by kind: the groups above, then non-ASCII first and later bytes."""
    kinds = np.zeros((256, len(_GROUPS) + 2))
    for k, group in enumerate(_GROUPS):
        kinds[[ord(c) for c in group], k] = 1
    kinds[0xC0:, -2] = 1
    kinds[0x80:0xC0, -1] = 1
    counts = [np.bincount(block.data[a:b], minlength=256) for a, b in zip(block.edges[:-1], block.edges[1:])]
    return np.array(counts) @ kinds


def word_chars(block: Block, found: Words) -> np.ndarray:
    """Code points inside each document's words."""
    later = np.zeros(len(block.data) + 1, dtype=np.int64)
    np.cumsum(block.data & 0xC0 == 0x80, out=later[1:])
    return per_document(found.end - found.start - later[found.end] + later[found.start], found.first)


def symbols(block: Block) -> np.ndarray:
    """Characters of ``SYMBOLS`` in each document."""
    return byte_groups(block)[:, _GROUPS.index(SYMBOLS)].astype(np.int64)


def _repeated(codes: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their document, and which of them are not the first."""
    keys = codes ^ mix(document.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, any_copy = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    any_copy[order[1:][same]] = any_copy[order[:-1][same]] = True
    return any_copy, again


def duplicate_lines(block: Block, found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each document, and how many of them equal an earlier line."""
    breaks = np.flatnonzero(block.data == 0x0A)
    start = np.sort(np.concatenate([block.edges[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([block.edges[1:], breaks]), kind="stable")
    has_word = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[has_word], end[has_word]
    document = np.searchsorted(block.edges, start, side="right") - 1
    _, again = _repeated(span_codes(block.data, start, end), document)
    return np.bincount(document, minlength=len(block)), np.bincount(document[again], minlength=len(block))


def repeated_words(found: Words, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words of each document inside a window of ``width`` words that its text holds twice or more."""
    codes, begin = windows(found, width)
    copies, _ = _repeated(codes, found.document()[begin])
    change = np.zeros(len(found.code) + 1, dtype=np.int64)
    np.add.at(change, begin[copies], 1)
    np.add.at(change, begin[copies] + width, -1)
    return per_document(np.cumsum(change[:-1]) > 0, found.first)
