"""Packs tokenized documents into training sequences of a fixed length, with as few sequences as can be found.

A document is its token ids and an end id.  Only a longer one than a sequence is
cut: its last pieces are full, the first may be shorter.

Pieces of equal length are interchangeable, so the packing is worked out on the
number of pieces of each length, a table that the sequence length bounds, however
large the corpus is.  ``bin_completion`` turns it into groups of equal sequences.
Then the pieces of each length are numbered, by a count inside each task and the
counts of the tasks before it, and a piece's number says which place it takes.

Defined results: a null or empty text is a piece with the end id alone; repeated
rows are packed one by one; a null id is kept; other columns are not read; an
empty table stays empty.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from litsieve.llm.bin_completion import Bins, pack_lengths
from litsieve.llm.bpe import _byte_letters
from litsieve.llm.text_blocks import blocks
from litsieve.session import fresh_dir

# How byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelEncoder:
    """Token ids of texts as 32-bit integers, for a byte-level tokenizer.

    ``spec`` is a tokenizer file's text.  Its vocabulary and merges are run by
    ``tiktoken``, which gives the same ids as ``tokenizers`` in a fraction of the
    time; texts that it refuses, such as a million spaces in a row, go to the latter.
    """

    def __init__(self, spec: str) -> None:
        rules = json.loads(spec)
        model, split = rules["model"], rules["pre_tokenizer"]
        vocabulary = model["vocab"]
        special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        made = [vocabulary[a + b] for a, b in model["merges"]]
        if (model["type"], rules["normalizer"], split["type"], split["add_prefix_space"], split["use_regex"]) != (
                "BPE", None, "ByteLevel", False, True) or made != sorted(made):
            raise ValueError("the tokenizer file asks for steps that this encoder does not have")
        bytes_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        ranks = {bytes(map(bytes_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self._merges = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._library = Tokenizer.from_str(spec)
        self._library.no_padding()
        self._library.no_truncation()

    def ids(self, text: str) -> bytes:
        try:
            found = self._merges.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            found = np.array(self._library.encode(text, add_special_tokens=False).ids)
        return found.astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(spec: str) -> ByteLevelEncoder:
    """A Python worker's encoder, kept from task to task."""
    return ByteLevelEncoder(spec)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _pieces(docs: DataFrame, spec: str, capacity: int, end_id: int) -> DataFrame:
    """``id, piece, start, length, ids`` and ``part, number``: the task, and the piece's number among its equals there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(spec), np.array([end_id], dtype="<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(1)):
                row, piece, start, length, ids, number = [], [], [], [], [], []
                for at, text in enumerate(batch.column(1).slice(block.first, len(block)), block.first):
                    coded = encoder.ids(text.as_py() or "") + end
                    total = len(coded) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        row.append(at)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        ids.append(coded[4 * a:4 * b])
                        number.append(seen[b - a])
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(row), pa.int32()),
                     pa.array(number, pa.int64())], ["id", "piece", "start", "length", "ids", "part", "number"])

    kinds = {"piece": IntegerType(), "start": LongType(), "length": LongType(), "ids": BinaryType(), "part": IntegerType(),
             "number": LongType()}
    return docs.mapInArrow(run, StructType([docs.schema["id"], *(StructField(c, t) for c, t in kinds.items())]))


def _places(packed: list[Bins]) -> np.ndarray:
    """Runs of equal places as columns: piece length, first piece number, first sequence, copies in a sequence, offset."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, items in packed:
        offset = 0
        for length, copies in items:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, copies, offset))
            taken[length] = first + times * copies
            offset += copies * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T


def _placed(numbered: DataFrame, packed: list[Bins]) -> DataFrame:
    """``numbered`` with each piece's ``sequence_id`` and ``offset``."""
    length, first, sequence, copies, offset = _places(packed)
    keys = length << 48 | first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.searchsorted(keys, size << 48 | number, side="right") - 1
            turn = number - first[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence[at] + turn // copies[at]), pa.array(offset[at] + turn % copies[at] * size)],
                [*batch.schema.names, "sequence_id", "offset"])

    return numbered.mapInArrow(run, StructType([*numbered.schema.fields, StructField("sequence_id", LongType()),
                                                StructField("offset", LongType())]))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col, piece, start, length, ids, sequence_id, offset`` of every piece.

    ``ids`` are little-endian 32-bit integers; ``start`` counts the document's
    ids before the piece, ``offset`` those before it in its sequence.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "token-pieces")
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    _pieces(texts, spec, capacity, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    held = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in held.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(held, ["length", "part"]).select(
        "id", "piece", "start", "length", "ids", (F.col("number") + F.col("earlier")).alias("number"))
    return _placed(numbered, pack_lengths(counts, capacity)).drop("number").withColumnRenamed("id", id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces put together, at most one sequence length in a row."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
