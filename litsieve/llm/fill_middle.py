"""Fill-in-the-middle examples: each text is cut in three, and the middle is moved to the end.

Two cuts fall on units, lines or single characters, chosen by a digest of the
document's id, so a rerun makes the same examples.  A text becomes ``psm``
(prefix, suffix, middle) or ``spm`` (suffix, prefix, middle), each part behind
its marker, or stays ``plain``.

Texts are handled as UTF-8 bytes, many documents at a time.  A sparse index
lists only the characters of several bytes: where each begins, and how many
bytes all of them up to there have in excess of one.  A binary search in it turns
byte positions into characters and back; between its entries the two differ by
a constant, so ASCII text costs nothing.

Defined results: a null or empty text, or one that holds a marker, is plain; a
null id counts as an empty one; repeated rows give equal examples; other columns
are not read; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from litsieve.llm.text_blocks import Block, blocks


class Markers(NamedTuple):
    """Texts that open the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def checked(self) -> Markers:
        """Markers that can be found again: none can begin inside another one."""
        heads = {m[:1] for m in self}
        if len(set(self)) < 3 or "" in heads or any(c in heads for m in self for c in m[1:]):
            raise ValueError("markers must differ, and their first characters must occur nowhere else in them")
        return self


class WideCharacters:
    """The index of a block's characters that take more than one byte."""

    def __init__(self, data: np.ndarray) -> None:
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.zeros(len(self.at) + 1, dtype=np.int64)
        np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0), out=self.excess[1:])

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """How many characters begin before each byte position; positions lie between characters."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        """Where each character begins."""
        return character + self.excess[np.searchsorted(self.at - self.excess[:-1], character)]


def _with_marker(block: Block, markers: Markers) -> np.ndarray:
    """Documents that hold a marker."""
    found, data = np.zeros(len(block), dtype=bool), block.data.tobytes()
    for marker in (m.encode() for m in markers):
        at = data.find(marker)
        while at >= 0:
            document = int(np.searchsorted(block.edges, at, side="right")) - 1
            # A match across two documents is none.
            found[document] |= at + len(marker) <= block.edges[document + 1]
            at = data.find(marker, at + 1)
    return found


def _units(block: Block, wide: WideCharacters, unit: str) -> np.ndarray:
    """Lines (with their newline) or characters in each document."""
    begin, end = block.edges[:-1], block.edges[1:]
    if unit == "character":
        return np.diff(wide.characters(block.edges))
    breaks = np.flatnonzero(block.data == 0x0A)
    open_end = (end > begin) & (block.data[end - 1] != 0x0A) if len(block.data) else np.zeros(len(block), dtype=bool)
    return np.searchsorted(breaks, end) - np.searchsorted(breaks, begin) + open_end


def _cut(block: Block, wide: WideCharacters, unit: str, after: np.ndarray) -> np.ndarray:
    """The byte position behind the first ``after`` units of each document."""
    begin, end = block.edges[:-1], block.edges[1:]
    if unit == "character":
        return wide.bytes(wide.characters(begin) + after)
    breaks = np.append(np.flatnonzero(block.data == 0x0A), len(block.data))
    last = np.searchsorted(breaks, begin) + after - 1
    return np.where(after > 0, np.minimum(breaks[np.minimum(last, len(breaks) - 1)] + 1, end), begin)


def fill_in_middle(docs: DataFrame, unit: str = "line", percent: int = 100, spm_percent: int = 50, seed: int = 7,
                   markers: Markers = Markers(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n, form, prefix_chars, middle_chars, output``: one example of each document.

    ``n`` counts the text's units.  ``percent`` of the documents are rearranged,
    ``spm_percent`` of these with the suffix first.  Lengths are null for plain
    examples.
    """
    markers = markers.checked()
    if unit not in ("line", "character"):
        raise ValueError("unit must be line or character")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *draws)
    open_prefix, open_suffix, open_middle = (m.encode() for m in markers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                one, two, form, order = (batch.column(k).slice(block.first, len(block)).to_numpy() for k in range(2, 6))
                wide = WideCharacters(block.data)
                n = _units(block, wide, unit)
                one, two = one % (n + 1), two % (n + 1)
                begin, end = block.edges[:-1], block.edges[1:]
                low = _cut(block, wide, unit, np.minimum(one, two))
                high = _cut(block, wide, unit, np.maximum(one, two))
                plain = (begin == end) | (form % 100 >= percent) | _with_marker(block, markers)
                spm = order % 100 < spm_percent
                data, texts = block.data.tobytes(), []
                for a, b, c, d, as_is, suffix_first in zip(*(x.tolist() for x in (begin, low, high, end, plain, spm))):
                    if as_is:
                        texts.append(data[a:d])
                    elif suffix_first:
                        texts.append(b"".join((open_suffix, data[c:d], open_prefix, data[a:b], open_middle, data[b:c])))
                    else:
                        texts.append(b"".join((open_prefix, data[a:b], open_suffix, data[c:d], open_middle, data[b:c])))
                at_low = wide.characters(low)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(n),
                     pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                     pa.array(at_low - wide.characters(begin), mask=plain), pa.array(wide.characters(high) - at_low, mask=plain),
                     pa.array(texts, pa.binary()).cast(pa.string())], names)

    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "output"]
    kinds = [rows.schema["id"].dataType, LongType(), StringType(), LongType(), LongType(), StringType()]
    return rows.mapInArrow(run, StructType([StructField(c, t) for c, t in zip(names, kinds)]))


def restore_texts(examples: DataFrame, markers: Markers = Markers()) -> DataFrame:
    """``examples`` with ``restored``, the text that each ``output`` was made from, read from it and its ``form``."""
    names = markers.checked()

    def parts(first: str, second: str) -> list:
        """What stands behind each of three markers, in the order of an example."""
        rest = F.substring("output", len(first) + 1, 2**31 - 1)
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.char_length(one) + len(second) + 1)
        two = F.substring_index(rest, names.middle, 1)
        return [one, two, F.substr(rest, F.char_length(two) + len(names.middle) + 1)]

    prefix, suffix, middle = parts(names.prefix, names.suffix)
    psm = F.concat(prefix, middle, suffix)
    suffix, prefix, middle = parts(names.suffix, names.prefix)
    spm = F.concat(prefix, middle, suffix)
    return examples.withColumn("restored", F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(
        F.col("output")))
