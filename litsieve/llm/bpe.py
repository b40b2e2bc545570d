"""Byte-pair encoding of whole texts, and decoding back to vocabulary strings.

A word's symbols form a doubly linked list; a priority queue holds the ranks of
the merges that its neighbours allow.  The lowest rank is applied first, the
leftmost on a tie, and queue entries whose symbols have changed meanwhile are
skipped.  A word of n symbols thus takes O(n log n) steps, however long it is.

Merges never cross white space, so each task encodes a distinct word once and
looks up its repeats.  The work is a narrow map over the documents: there is no
shuffle, and a lost task only repeats its own rows.

Defined results: a null or empty text has no ids and decodes to an empty text;
repeated rows are encoded alike; columns other than the two named ones are not
read; a null id is kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from litsieve.llm.text_blocks import blocks

WORD_CACHE_ENTRIES = 500_000
DECODE_ROWS = 512


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word's UTF-8 bytes to its ids; words are encoded when first asked for.

    ``spec`` is a tokenizer file's text.  It must describe what this class does:
    NFC, lower case, a split pattern whose matches are the pieces, byte-level
    letters and an end-of-word suffix.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        rules = json.loads(spec)
        model = rules["model"]
        kinds = [n["type"] for n in rules["normalizer"]["normalizers"]]
        split = rules["pre_tokenizer"]["pretokenizers"][0]
        if (model["type"], kinds, split["behavior"], split["invert"], rules["decoder"]) != (
                "BPE", ["NFC", "Replace", "Lowercase"], "Removed", True, None):
            raise ValueError("the tokenizer file asks for steps that this encoder does not have")
        if max(model["vocab"].values()) >= 1 << 16:
            raise ValueError("ids must fit 16 bits")
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        letters = _byte_letters()
        self._pieces = regex.compile(split["pattern"]["Regex"]).findall
        self._inner = [ids[c] for c in letters]
        self._last = [ids[c + suffix] for c in letters]
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        self._pair = [a << 16 | b for a, b, _ in pairs]
        self._rank = {pair: rank for rank, pair in enumerate(self._pair)}
        self._merged = [c for _, _, c in pairs]
        self._special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self._special_parts = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")").split
        self._spec = spec
        self._byte = {letter: byte for byte, letter in enumerate(letters)}
        self._known: dict[bytes, list[int]] = {}
        self.strings = {i: s for s, i in (ids | self._special).items()}

    @cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._spec)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= WORD_CACHE_ENTRIES:
            self.clear()
            self._known.clear()
        found: list[int] = []
        for part in self._special_parts(word.decode()):
            found += [self._special[part]] if part in self._special else self._encode(part)
        self[word] = out = np.array(found, dtype=np.int32).tobytes()
        return out

    def ids(self, text: bytes) -> bytes:
        """All ids of a text as 32-bit integers."""
        return b"".join(map(self.__getitem__, text.split()))

    def _encode(self, text: str) -> list[int]:
        if text.isascii():
            pieces = map(str.encode, self._pieces(text.lower()))
        else:  # the library's own tables say which characters are letters, and how they are folded
            split = self._rules.pre_tokenizer.pre_tokenize_str(self._rules.normalizer.normalize_str(text))
            pieces = (bytes(map(self._byte.__getitem__, letters)) for letters, _ in split)
        found: list[int] = []
        for piece in pieces:
            ids = self._known.get(piece)
            if ids is None:
                ids = self._known[piece] = self.merge(piece)
            found += ids
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: ranked merges over a linked list of symbols."""
        rank_of, merged, pair_of = self._rank.get, self._merged, self._pair
        symbols = [self._inner[b] for b in piece]
        symbols[-1] = self._last[piece[-1]]
        n = len(symbols)
        bits = n.bit_length()  # a queue entry is a rank followed by a position
        queue = []
        for i in range(n - 1):
            rank = rank_of(symbols[i] << 16 | symbols[i + 1])
            if rank is not None:
                queue.append(rank << bits | i)
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue:
            entry = heappop(queue)
            rank, i = entry >> bits, entry & (1 << bits) - 1
            j = after[i]
            if j == n or symbols[i] << 16 | symbols[j] != pair_of[rank]:
                continue  # stale: one of the two symbols has been merged since
            symbols[i] = left = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                rank = rank_of(left << 16 | symbols[k])
                if rank is not None:
                    heappush(queue, rank << bits | i)
            h = before[i]
            if h >= 0:
                rank = rank_of(symbols[h] << 16 | left)
                if rank is not None:
                    heappush(queue, rank << bits | h)
        return [s for s in symbols if s >= 0]


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of every whole text."""
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(spec)
        for batch in batches:
            for block in blocks(batch.column(1)):
                data, edges = block.data.tobytes(), block.edges
                found = [encoder.ids(data[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                bounds = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(bounds.astype(np.int32), np.frombuffer(b"".join(found), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), ids], [id_col, "ids"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, StructType([rows.schema[id_col], StructField("ids", ArrayType(IntegerType()))]))


def decode(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids, decoded``: the vocabulary strings of the ids, special ones included.

    A tokenizer without a decoder of its own puts one space between them.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string = WordEncoder(spec).strings.__getitem__
        for batch in batches:
            ids = batch.column(1)
            flat, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
            for at in range(0, len(ids), DECODE_ROWS):
                part = bounds[at:at + DECODE_ROWS + 1]
                texts = [" ".join(map(string, flat[a:b].tolist())) for a, b in zip(part[:-1], part[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), ids.slice(at, len(texts)), pa.array(texts, pa.string())],
                    [id_col, "ids", "decoded"])

    rows = encoded.select(id_col, "ids")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("decoded", StringType())]))
