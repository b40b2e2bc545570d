"""Packing: token ids against the library, whole sequences, and bins against all possible ones."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from litsieve.llm.bin_completion import least_bins, pack_lengths
from litsieve.llm.packing import default_tokenizer, pack_documents, sequences


def _fewest(lengths, capacity):
    """The true optimum, by trying every bin for every item."""

    @lru_cache(None)
    def search(left, rooms):
        if not left:
            return len(rooms)
        item, rest = left[0], left[1:]
        options = {tuple(sorted((*rooms[:k], r - item, *rooms[k + 1:]))) for k, r in enumerate(rooms) if r >= item}
        return min(search(rest, r) for r in options | {tuple(sorted((*rooms, capacity - item)))})

    return search(tuple(sorted(lengths, reverse=True)), ())


def test_bins_are_as_few_as_possible():
    rng = random.Random(2)
    for _ in range(60):
        capacity = rng.choice([10, 17, 30])
        lengths = [rng.randrange(1, capacity + 1) for _ in range(rng.randrange(9))]
        counts = np.bincount(lengths, minlength=capacity + 1)
        bins = pack_lengths(counts, capacity)
        packed = np.zeros(capacity + 1, dtype=int)
        for times, items in bins:
            assert sum(x * k for x, k in items) <= capacity
            for x, k in items:
                packed[x] += times * k
        assert packed.tolist() == counts.tolist()
        assert least_bins(counts, capacity) <= sum(b.times for b in bins) == _fewest(lengths, capacity)


def test_many_documents_reach_the_lower_bound():
    lengths = np.minimum(2048, np.random.default_rng(1).lognormal(5.8, 1.2, 50_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=2049)
    assert sum(b.times for b in pack_lengths(counts, 2048)) == -(-int(lengths.sum()) // 2048)


TEXTS = ["The cat sat.", "", None, " lead  two\n\n three \t", "it's we'll 'quoted' x'd", "é 漢字  x  y　", "don't " * 90,
         "a\x1c b\x85 \x85c", "<|endoftext|>x <|endoftext|> y", "word" * 60, "The cat sat.", "trailing   ", "\n", "１２3 ٣x_y--z!"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_pieces_hold_the_library_ids_and_fill_sequences(spark, library):
    rows = [(10 * j + k, text, "x") for j in range(20) for k, text in enumerate(TEXTS[:10])]
    rows += [(900 + k, text, "x") for k, text in enumerate(TEXTS)] + [(900, TEXTS[0], "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(4)
    packed = pack_documents(docs, default_tokenizer(), capacity=50)
    pieces = packed.collect()
    got = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"] or -1, r["piece"])):
        ids = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert len(ids) == r["length"] <= 50 and (r["piece"] == 0 or r["length"] == 50)
        got.setdefault(r["doc_id"], []).extend(ids)
    for doc_id, text, _ in rows:
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[doc_id] == want * (2 if doc_id == 900 else 1), text
    held = {r["sequence_id"]: np.frombuffer(r["ids"], dtype="<u4") for r in sequences(packed).collect()}
    total = sum(r["length"] for r in pieces)
    assert sum(map(len, held.values())) == total and max(map(len, held.values())) <= 50
    assert len(held) == -(-total // 50)
    for r in pieces:
        place = held[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert place.tobytes() == bytes(r["ids"])


def test_ids_equal_the_library_on_odd_characters(library):
    from litsieve.llm.packing import ByteLevelEncoder

    rng, encoder = random.Random(6), ByteLevelEncoder(library.to_str())
    signs = "ab'sétZ1٣.-_ \n\t\r\x0b\x1c\x1f\x85\xa0  ​　漢𝒳"
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(3000)]
    for text in [*texts, " " * 1_500_000 + "x", "a" * 300_000]:
        assert np.frombuffer(encoder.ids(text), dtype="<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text[:20])


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_tokenizer()).collect() == []
