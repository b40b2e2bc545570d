"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from litsieve.llm.components import connected_components
from litsieve.llm.near_duplicates import keep_one_per_group, near_duplicate_groups


def _set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _brute(rows, width):
    sets = {i: _set(t, width) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def _rows():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one  TWO"), (5, "two one"), (6, "word " * 4000)]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 40) + 1)):
                text[rng.randrange(len(text))] = word()
            rows.append((len(rows), " ".join(text)))
            base = text if rng.random() < 0.5 else base  # chains of edits drift away from their start
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_brute_force(spark, width):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int")
    got = {r[0]: (r[1], r[2], r[3]) for r in near_duplicate_groups(docs, width).collect()}
    assert got == _brute(rows, width)


def test_one_document_of_each_group_stays(spark):
    text = "a b c d e f g h i j"
    docs = spark.createDataFrame([(2, text), (1, text), (None, text), (3, None), (4, None)], "doc_id long, text string")
    assert sorted(str(r[0]) for r in keep_one_per_group(docs).collect()) == ["1", "3", "4", "None"]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_large_group_of_unequal_copies(spark):
    """Copies of one text, made here by replacing words: some stay close to it, some only to each other."""
    rng = random.Random(9)
    start = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    rows = []
    for i in range(150):
        text = list(start)
        for _ in range(rng.choice([1, 4, 7, 9, 12])):
            text[rng.randrange(len(text))] = rng.choice(["the", "of", "and", f"w{rng.randrange(10**6)}"])
        rows.append((i * 2, " ".join(text)))
        if i % 10 == 0:
            text[rng.randrange(len(text))] = "again"
            rows.append((i * 2 + 1, " ".join(text)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r[0]: (r[1], r[2], r[3]) for r in near_duplicate_groups(docs, 4).collect()}
    want = _brute(rows, 4)
    assert len({c for _, c, _ in want.values()}) > 10
    assert got == want
