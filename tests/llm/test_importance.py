"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from litsieve.llm.importance import importance_resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "\n\n", "?!", "A\nb\n\n?\nC", "É é\n漢字", "x" * 5000 + "\n" + "y" * 40 + " Z", "\nlead", "trail\n"]


def _buckets(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(f.encode()) % 10_000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]


def _expected(rows, target, percent):
    s, t = Counter(), Counter()
    for _, text in rows:
        s.update(_buckets(text))
    for text in target:
        t.update(_buckets(text))
    above, below = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    scored = []
    for doc_id, text in rows:
        found = _buckets(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * above / ((s[b] + 1) * below))) for b in found]
        weight = sum(gains) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[:percent * len(able) // 100])}
    return {r[0]: (*r, rank.get(r[0])) for r in scored}


def test_draw_equals_plain_python(spark):
    rng = random.Random(4)
    common = ["The same line stands everywhere.", "", "another one, 12 times"]
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(k, "\n".join(rng.choice(common) if rng.random() < 0.4 else " ".join(rng.choices(vocabulary, k=rng.randrange(9)))
                          for _ in range(rng.randrange(1, 14)))) for k in range(400)]
    rows += [(1000 + k, text) for k, text in enumerate(ODD)]
    target = [" ".join(rng.choices(vocabulary[:40], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int").repartition(4)
    found = importance_resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: tuple(r) for r in found.collect()} == _expected(rows, target, 25)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_resample(none, none).collect() == []
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(3, text)] * 8 + [(None, text)], "doc_id long, text string")
    found = importance_resample(docs, none, percent=50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]
    assert len({r["score"] for r in found if r["doc_id"] == 3}) == 1
