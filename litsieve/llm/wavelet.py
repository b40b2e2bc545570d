"""Token ids of a corpus in wavelet-matrix shards.

Documents are encoded with the tokenizers library, each followed by an end id,
and written in ascending order of their id.  A shard holds up to
``SHARD_TOKENS`` tokens (or one longer document) as a wavelet matrix: one
bit-plane for each bit of an id, highest first, each plane over the tokens as
the planes before it have stably sorted them.  The file also holds the ones
before every 512 bits of a plane.  With them, rank reads eight words and select
adds a binary search, so one compressed file answers which token stands at a
position, how often a token occurs in a range, and where.

The text is shuffled once, by ranges of document ids; encoding and writing then
stream through each range.  Shards are rows of a Parquet table in the shared
folder, so any executor can read them again.

Defined results: a null or empty text is a document of just the end id; rows
with the same id stand next to each other, those without an id come first; an
empty table gives an empty table; other columns are not read.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from litsieve.llm.text_blocks import blocks

SHARD_TOKENS = 1 << 20
WORD_CACHE_ENTRIES = 800_000
_WORDS = 8  # 64-bit words between two stored counts
_MAGIC = b"WMX2"
_HEAD = struct.Struct("<4sIQQ")  # magic, planes, tokens, documents
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
_KIND = np.zeros(256, dtype=np.uint8)  # 1: ASCII letter, 2: ASCII sign that always stands apart from letters
_KIND[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_KIND[[*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = 2


class WaveletMatrix:
    """Rank, select and access over a sequence of ids below ``2 ** planes``."""

    def __init__(self, n: int, zeros: np.ndarray, planes: list[np.ndarray], ones: list[np.ndarray]) -> None:
        self.n, self.zeros, self.planes = n, zeros, planes
        self.ones = ones  # of each plane: ones before every block of words, and in all

    @classmethod
    def build(cls, ids: np.ndarray, planes: int) -> WaveletMatrix:
        rows, ones, zeros = [], [], np.zeros(planes, dtype=np.int64)
        ids = ids.astype(_narrow(planes))
        for level in range(planes):
            bit = (ids & ids.dtype.type(1 << (planes - 1 - level))) != 0
            rows.append(_words_of(bit))
            counts = np.bitwise_count(rows[-1]).reshape(-1, _WORDS).sum(axis=1, dtype=np.int64)
            ones.append(np.concatenate([[0], np.cumsum(counts)]))
            low = ids[~bit]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[bit]])
        return cls(len(ids), zeros, rows, ones)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane."""
        block, inside = at // (64 * _WORDS), at % (64 * _WORDS)
        before = self.ones[level][block]
        for k in range(_WORDS):
            bits = np.clip(inside - 64 * k, 0, 64)
            some = np.flatnonzero(bits)
            mask = ~np.uint64(0) >> (64 - bits[some]).astype(np.uint64)
            before[some] += np.bitwise_count(self.planes[level][block[some] * _WORDS + k] & mask)
        return before

    def _select(self, level: int, bit: int, order: np.ndarray) -> np.ndarray:
        """Where the ones or zeros of a plane stand that have the given numbers, counted from 0."""
        counts = self.ones[level]
        if not bit:
            counts = np.arange(len(counts)) * (64 * _WORDS) - counts
        block = np.searchsorted(counts, order, side="right") - 1
        left, word = order - counts[block], block * _WORDS
        plane = self.planes[level] if bit else ~self.planes[level]
        for _ in range(_WORDS - 1):
            held = np.bitwise_count(plane[word])
            further = left >= held
            left, word = left - np.where(further, held, 0), word + further
            if not further.any():
                break
        low = np.zeros(len(order), dtype=np.uint64)  # halve the word until one bit is left
        for width in (32, 16, 8, 4, 2, 1):
            held = np.bitwise_count(plane[word] >> low & np.uint64((1 << width) - 1))
            further = left >= held
            left, low = left - np.where(further, held, 0), low + np.where(further, width, 0).astype(np.uint64)
        return word * 64 + low.astype(np.int64)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, found = np.asarray(at, dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for level, plane in enumerate(self.planes):
            ones = self._rank(level, at)
            bit = (plane[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            at = np.where(bit == 1, self.zeros[level] + ones, at - ones)
            found = found << 1 | bit
        return found

    def _interval(self, token: int, start: int, stop: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            ones = self._rank(level, np.array([start, stop]))
            if token >> (len(self.planes) - 1 - level) & 1:
                start, stop = (int(self.zeros[level] + x) for x in ones)
            else:
                start, stop = start - int(ones[0]), stop - int(ones[1])
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs in ``[start, stop)``."""
        first, last = self._interval(token, start, self.n if stop is None else stop)
        return last - first

    def occurrences(self, token: int) -> np.ndarray:
        """All positions of a token: select, walked back from the last plane to the first."""
        at = np.arange(*self._interval(token, 0, self.n))
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the planes' sorts from the last to the first."""
        ids = np.zeros(self.n, dtype=_narrow(len(self.planes)))
        for level in reversed(range(len(self.planes))):
            bit = _bits_of(self.planes[level], self.n)
            back = np.empty_like(ids)
            back[~bit] = ids[:self.zeros[level]]
            back[bit] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = back
        return ids.astype(np.uint32)

    def to_bytes(self, ends: np.ndarray) -> bytes:
        """The file: header, zeros per plane, document ends, counts of ones, then every plane, compressed."""
        codec = pa.Codec("zstd")
        parts = [np.asarray(ends, dtype=np.int64).tobytes(), np.concatenate(self.ones).tobytes(),
                 *(plane.tobytes() for plane in self.planes)]
        packed = [codec.compress(part, asbytes=True) for part in parts]
        sizes = np.array([len(part) for part in packed], dtype=np.int64)
        head = _HEAD.pack(_MAGIC, len(self.planes), self.n, len(ends))
        return b"".join([head, self.zeros.tobytes(), sizes.tobytes(), *packed])

    @classmethod
    def from_bytes(cls, file: bytes) -> tuple[WaveletMatrix, np.ndarray]:
        """The matrix and the position behind each document."""
        magic, planes, n, documents = _HEAD.unpack_from(file)
        if magic != _MAGIC:
            raise ValueError("not a wavelet-matrix file")
        zeros = np.frombuffer(file, dtype=np.int64, count=planes, offset=_HEAD.size)
        sizes = np.frombuffer(file, dtype=np.int64, count=planes + 2, offset=_HEAD.size + 8 * planes)
        at, codec, parts = _HEAD.size + 8 * (2 * planes + 2), pa.Codec("zstd"), []
        counted = -(-n // (64 * _WORDS))
        for size, length in zip(sizes.tolist(), [documents, planes * (counted + 1), *[counted * _WORDS] * planes]):
            data = codec.decompress(file[at:at + size], 8 * length, asbytes=True) if length else b""
            parts.append(np.frombuffer(data, dtype=np.uint64))
            at += size
        ends, ones = (part.view(np.int64) for part in parts[:2])
        return cls(n, zeros, parts[2:], list(ones.reshape(planes, -1))), ends


def _narrow(planes: int) -> type:
    """The type for ids while planes are built or read: half as wide is half the memory to move."""
    return np.uint16 if planes <= 16 else np.uint32


def _words_of(bit: np.ndarray) -> np.ndarray:
    packed = np.packbits(bit, bitorder="little")
    return np.pad(packed, (0, -len(packed) % (8 * _WORDS))).view(np.uint64)


def _bits_of(plane: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(plane.view(np.uint8), count=n, bitorder="little").view(bool)


class LibraryWords(dict):
    """Numbers white-space separated words and keeps the ids that the tokenizers library gives each.

    The tokenizer must drop white space and merge only within words.  New words
    are then encoded side by side, each with a control character behind it whose
    id shows where the word ends.  A word of plain letters is never cut before it
    is merged, and its last token carries the end-of-word mark, so such words need
    neither the search for cuts nor a character between them.
    """

    _GROUP = 100  # words encoded as one text

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.library = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        suffix = rules["model"]["end_of_word_suffix"]
        if [n["type"] for n in rules["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"] or not suffix:
            raise ValueError("the tokenizer file asks for steps that this encoder does not have")
        self._steps = self.library.normalizer, self.library.pre_tokenizer
        self._spaces = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.library.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._last[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True
        self.library.no_padding()
        self.library.no_truncation()
        self._mark, = self.library.encode("\x01", add_special_tokens=False).ids
        # In any case of letters: another case must not become a special token when case is dropped.
        self._special = [t["content"].encode().lower() for t in rules["added_tokens"]]
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._new: list[bytes] = []
        self._ids = np.zeros(0, dtype=np.uint32)
        self._first = self._size = np.zeros(0, dtype=np.int64)  # where each word's ids stand

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self._new.append(word)
        return number

    def encode_block(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What ``encode`` returns for texts that stand side by side.

        Case is dropped and signs are parted from letters first, as the tokenizer
        would do later, so that far fewer words differ.
        """
        plain = _LOWER[data]
        composed = np.flatnonzero(data[1:] >= 128)  # a letter may become one with the accent behind it
        plain[composed] = data[composed]
        whole = plain.tobytes()
        if not any(s in whole for s in self._special):
            kind = _KIND[plain]
            cuts = np.flatnonzero((kind[1:] ^ kind[:-1]) == 3) + 1
            data, edges = np.insert(plain, cuts, 32), edges + np.searchsorted(cuts, edges)
        whole = data.tobytes()
        return self.encode([whole[a:b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and ends in them."""
        if len(self) > WORD_CACHE_ENTRIES:
            self._forget()
        split = [text.split() for text in texts]
        bounds = np.cumsum([0, *map(len, split)])
        number = np.fromiter(map(self.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=bounds[-1])
        if self._new:
            self._learn()
        first, size = self._first[number], self._size[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        return self._ids[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])], ends[bounds]

    def _learn(self) -> None:
        """Encodes the words that are new since the last call."""
        new, self._new = self._new, []
        together = b" ".join(new).lower()
        odd = [s for s in (b"\x01", *self._special) if s in together]
        letters, plain, other, parts = [], [], [], [self._ids]
        first, size, at = np.zeros(len(new), dtype=np.int64), np.zeros(len(new), dtype=np.int64), len(self._ids)
        for k, word in enumerate(new):
            if odd and any(s in word.lower() for s in odd):
                parts.append(np.array(self.library.encode(word.decode(), add_special_tokens=False).ids, dtype=np.uint32))
                first[k], size[k] = at, len(parts[-1])
                at += len(parts[-1])
            else:
                (letters if word.isalpha() else plain if word.isascii() else other).append(k)
        for chosen in (letters, plain, other):
            if not chosen:
                continue
            ids = self._encode_groups([new[k] for k in chosen], chosen is letters, chosen is not other)
            ends = np.flatnonzero(self._last[ids] if chosen is letters else ids == self._mark)
            if len(ends) != len(chosen):
                raise ValueError("the tokenizer does not keep words apart")
            starts = np.concatenate([[0], ends[:-1] + 1])
            first[chosen], size[chosen] = at + starts, ends - starts + (chosen is letters)
            parts.append(ids)
            at += len(ids)
        self._ids = np.concatenate(parts)
        self._first, self._size = np.concatenate([self._first, first]), np.concatenate([self._size, size])

    def _encode_groups(self, words: list[bytes], letters: bool, plain: bool) -> np.ndarray:
        """The ids of all words in a row, with a mark behind each unless they are of letters only."""
        between, behind = (b" ", b"") if letters else (b" \x01 ", b" \x01")
        texts = [between.join(words[at:at + self._GROUP]) + behind for at in range(0, len(words), self._GROUP)]
        if plain:  # of the normaliser's steps, only lower case changes an ASCII word
            texts = [text.lower() for text in texts]
            self.library.normalizer = None
        if letters:
            self.library.pre_tokenizer = self._spaces
        coded = self.library.encode_batch_fast([text.decode() for text in texts], add_special_tokens=False)
        self.library.normalizer, self.library.pre_tokenizer = self._steps
        return np.concatenate([np.array(code.ids, dtype=np.uint32) for code in coded])


@lru_cache(maxsize=1)
def _library(spec: str) -> LibraryWords:
    """One encoder for all tasks of a Python worker, which meet many words again."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and every thread keeps memory of its own
    return LibraryWords(spec)


def write_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Writes all documents' ids to ``path`` in ascending order of ``id_col``.

    A row is a shard: the range ``part`` it belongs to, ``before`` (tokens of
    that range in earlier shards), its ``n_tokens``, the ids of its documents
    and ``file``, the wavelet matrix.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype=np.uint32).tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"part int, before long, n_tokens long, ids array<{kind}>, file binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, part, before = _library(spec), TaskContext.get().partitionId(), 0
        planes = max(end_id, library.library.get_vocab_size() - 1).bit_length()

        def shard(names: list[pa.Array], texts: list[bytes]) -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), dtype=np.uint32)
            file = WaveletMatrix.build(ids, planes).to_bytes(np.cumsum([len(t) // 4 for t in texts]))
            names = pa.concat_arrays(names)
            listed = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([before]), pa.array([len(ids)]), listed,
                 pa.array([file], pa.binary())], ["part", "before", "n_tokens", "ids", "file"])

        names, texts, size = [], [], 0
        for batch in batches:
            for block in blocks(batch.column(1)):
                ids, cuts = library.encode_block(block.data, block.edges)
                coded = [ids[a:b].tobytes() + end for a, b in zip(cuts[:-1], cuts[1:])]
                names.append(batch.column(0).slice(block.first, len(block)))
                texts += coded
                size += sum(map(len, coded)) // 4
                if size >= shard_tokens:
                    yield shard(names, texts)
                    before += size
                    names, texts, size = [], [], 0
        if texts:
            yield shard(names, texts)

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(path)


def read_documents(shards: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, ids``: every document's ids from its shard, and how many precede them all."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # a row per range
    starts, so_far = {}, 0
    for row in totals:
        starts[row["part"]] = so_far
        so_far += row["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, before, file = (batch.column(c)[k].as_py() for c in ("part", "before", "file"))
                matrix, ends = WaveletMatrix.from_bytes(file)
                ids = matrix.tokens().view(np.int32)
                names, begin = batch.column("ids")[k].values, np.concatenate([[0], ends])
                for at in range(0, len(ends), 1000):
                    cut = begin[at:at + 1001]
                    listed = pa.ListArray.from_arrays((cut - cut[0]).astype(np.int32), ids[cut[0]:cut[-1]])
                    yield pa.RecordBatch.from_arrays(
                        [names.slice(at, len(cut) - 1), pa.array(cut[:-1] + before + starts[part]), listed],
                        [id_col, "start", "ids"])

    kind = shards.schema["ids"].dataType.elementType
    schema = StructType([StructField(id_col, kind), StructField("start", LongType()),
                         StructField("ids", ArrayType(IntegerType()))])
    return shards.select("part", "before", "ids", "file").mapInArrow(run, schema)


def id_checksums(documents: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32``: checksums over little-endian 32-bit ids."""
    import zlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat, cuts = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column("start"), pa.array(np.diff(cuts).astype(np.int64)),
                 pa.array(sums, pa.int64())], [id_col, "start", "n_tokens", "ids_crc32"])

    schema = StructType([documents.schema[id_col]])
    for name in ("start", "n_tokens", "ids_crc32"):
        schema.add(name, LongType())
    return documents.select(id_col, "start", "ids").mapInArrow(run, schema)
