"""Language, quality, rule, tiling, sharding and model operators on small built tables."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from litsieve.llm import languages, quality, ratio_rules, sharding, tiling, trie_model
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"aa": ["the", "of", "ing", "wh", "th"], "bb": ["der", "sch", "ung", "ö", "ei"], "cc": ["qui", "eau", "é", "les"]}
ODD = [None, "", " \n\t", "123 ## !!", "x" * 70_000, "a\n\na\nb\na", "Word", "é漢字 " * 30]


def _prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = [(k, _prose(rng, lang, rng.randrange(15, 120)), lang, "x") for k, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(1000 + k, text, None, "x") for k, text in enumerate(ODD)] + [(5, rows[5][1], "cc", "x"), (None, "the of", "aa", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(5).cache()


def test_languages_of_held_out_texts(spark, documents):
    rows, docs = documents
    model = languages.learn(docs.where("doc_id % 4 <> 2"))
    got = {r["doc_id"]: r for r in languages.infer(docs, model).collect()}
    assert all(got[k]["lang_pred"] == lang for k, _, lang, _ in rows if k is not None and k < 1000)
    assert [got[1000 + k]["lang_pred"] for k in range(4)] == ["und"] * 4
    assert all(0 <= r["score"] <= 1 for r in got.values())
    rng = random.Random(8)
    mixed = spark.createDataFrame([(1, _prose(rng, "aa", 150) + " " + _prose(rng, "bb", 50))], "doc_id int, text string")
    shares = languages.infer(mixed, model).first()["languages"]
    assert set(shares) == {"aa", "bb"} and abs(shares["aa"] - 0.75) < 0.08
    nothing = languages.learn(docs.where("false"))
    assert {r["lang_pred"] for r in languages.infer(docs, nothing).collect()} == {"und"}


def _counts(text):
    text = text or ""
    found = WORD.findall(text)
    lines, seen, repeated = [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeated += line in seen
        seen.add(line)
    grams = Counter(tuple(found[i:i + 8]) for i in range(len(found) - 7))
    marked = {i + k for i in range(len(found) - 7) if grams[tuple(found[i:i + 8])] > 1 for k in range(8)}
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), repeated, len(marked)


def test_rule_counts_equal_plain_python(spark, documents):
    rows, docs = documents
    junk = spark.createDataFrame([(2000 + k, "the&&& of%%% " * 3 + f"q{k}### " * 20, None, "x") for k in range(9)], docs.schema)
    docs = docs.union(junk)
    ratio = ratio_rules.learn_ratio(docs, docs.where("doc_id < 100"))
    got = {r["doc_id"]: r for r in ratio_rules.apply_rules(docs, ratio).collect()}
    for doc_id, text, _, _ in rows:
        r, want = got[doc_id], _counts(text)
        assert tuple(r)[1:6] == want, text
        assert r["base_failed"] == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r["kept"] <= (not r["base_failed"])
    assert all(got[k]["kept"] or got[k]["base_failed"] for k in range(180))
    assert min(got[k]["ratio_score"] for k in range(180)) > max(got[2000 + k]["ratio_score"] for k in range(9))


def test_quality_separates_held_out_junk(spark, documents):
    rows, docs = documents
    rng = random.Random(5)
    junk = [(3000 + k, _prose(rng, "aa", 60).upper().replace(" ", "!! "), None, "x") for k in range(90)]
    docs = docs.union(spark.createDataFrame(junk, docs.schema))
    labels = docs.where("doc_id < 180 or doc_id >= 3000").select("doc_id", (F.col("doc_id") < 180).cast("int").alias("label"))
    stats = quality.document_statistics(docs)
    model = quality.fit(stats, labels.where("doc_id % 4 <> 0").distinct())
    got = {r["doc_id"]: r["score"] for r in quality.score_statistics(stats, model).collect()}
    assert len(got) == len({r[0] for r in rows}) + 90 and all(0 <= s <= 1 for s in got.values())
    assert sum(got[k] >= 0.3 for k in range(0, 180, 4)) >= 43
    assert sum(got[k] < 0.3 for k in range(3000, 3090, 4)) >= 22
    kept = quality.keep_good(docs, model, 0.3)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {k for k, s in got.items() if s >= 0.3}
    assert quality.fit(stats, labels.where("false")).scores(np.zeros((1, 24)))[0] == 0.5


def test_benchmark_items_in_any_order(spark, documents):
    rows, docs = documents
    rng = random.Random(6)
    items = [(k, " ".join(f"u{rng.randrange(10**5)}" for _ in range(30))) for k in range(20)] + [(90, None), (91, "!"), (92, "so so")]
    planted = []
    for k, item in items[:20]:
        parts = [" ".join(item.split()[i:i + 6]) for i in range(0, 30, 6)]
        rng.shuffle(parts)
        planted.append((5000 + k, rows[k][1] + " " + " and then, ".join(p.upper() + "." for p in parts), None, "x"))
        planted.append((6000 + k, rows[k][1] + " " + " ".join(item.split()[:12]), None, "x"))
    all_docs = docs.union(spark.createDataFrame(planted, docs.schema))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: [m["item"] for m in r["matches"]] for r in tiling.benchmark_matches(all_docs, benchmark).collect()}
    assert {k: v for k, v in got.items() if v} == {5000 + k: [k] for k in range(20)}
    clean = tiling.without_benchmark(all_docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == all_docs.count() - 20
    assert tiling.without_benchmark(all_docs, benchmark.where("false")).count() == all_docs.count()


def test_short_benchmark_items_remove_no_document(spark):
    # Made up for the test: short answers that ordinary text holds as well.
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "the river"), (3, "which river flows through the old town")],
                                      "item_id long, text string")
    docs = spark.createDataFrame([(1, "We went to Paris and saw the river."), (2, "Nothing of that."),
                                  (3, "Q: Which river flows through the old town?")], "doc_id long, text string")
    got = {r["doc_id"]: tuple([m["item"] for m in r[c]] for c in ("matches", "short_matches"))
           for r in tiling.benchmark_matches(docs, benchmark).collect()}
    assert {k: (a, sorted(b)) for k, (a, b) in got.items()} == {1: ([], [1, 2]), 2: ([], []), 3: ([3], [])}
    assert sorted(r["doc_id"] for r in tiling.without_benchmark(docs, benchmark).collect()) == [1, 2]


def test_tiles_do_not_overlap():
    document, item = (np.array([hash(c) for c in text], dtype=np.int64).view(np.uint64) for text in ("abcdeXfgh", "fghabcdeabc"))
    assert tiling.tile(document, item, 3).tolist() == [True] * 8 + [False] * 3


def test_shards_are_even_and_gapless(spark, documents):
    rows, docs = documents
    docs = docs.union(spark.createDataFrame([(7, "hot " * 20, None, "x")] * 400, docs.schema))  # one id with most rows
    got = sharding.assign_shards(docs, 8).collect()
    texts = [r[1] or "" for r in rows] + ["hot " * 20] * 400
    want = Counter((len(t.encode()) + 1, zlib.crc32(t.encode())) for t in texts)
    assert Counter((r["size"], r["text_crc32"]) for r in got) == want
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = sharding.assign_shards(docs.where("length(text) < 1000 or text is null"), 8)
    sizes = [r["n"] for r in small.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 2 * 1000
    assert sharding.assign_shards(docs.where("false")).collect() == []


def test_model_probabilities(spark, documents, monkeypatch):
    rows, docs = documents
    monkeypatch.setattr(trie_model, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(trie_model, "SHARD_BYTES", 30_000)
    got = {r["doc_id"]: r for r in trie_model.trie_scores(docs, F.col("doc_id") % 5 != 1).collect()}
    fold = lambda t: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)})) + [None]
    single, pairs = Counter(), Counter()
    for doc_id, text, _, _ in rows:
        if doc_id is not None and doc_id % 5 != 1:
            single.update(fold(text))
            pairs.update(zip([None, *fold(text)], fold(text)))
    total, kinds = sum(single.values()), len(single)
    p = lambda w: (single[w] + 0.5) / (total + 0.5 * (kinds + 1))
    for doc_id, text, _, _ in rows:
        r, tokens = got[doc_id], fold(text)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(single[w] > 0 for w in tokens), total)
        assert math.isclose(r["base_score"], sum(math.log10(p(w)) for w in tokens), rel_tol=1e-9)
        prior = trie_model.PRIOR
        want = sum(math.log10((pairs[c, w] + prior * p(w)) / (single[c] + prior)) for c, w in zip([None, *tokens], tokens))
        assert math.isclose(r["score"], want, rel_tol=1e-3)


def test_pointers_round_trip():
    for values in ([0], [0, 0, 3, 3, 1000, 10**6, 10**6], list(range(5000))):
        assert trie_model.Pointers.build(np.array(values)).values().tolist() == values


def test_rows_fall_between_their_splitters(spark):
    keys = [(None, 3), (-2, 0), (4, 1), (4, 5), (9, 9), (12, 0), (12, 2)]
    rows = spark.createDataFrame([(i, r) for i in (None, -3, -2, 4, 8, 12, 13) for r in range(0, 10, 2)], "id long, row long")
    order = lambda key: (key[0] is not None, key)
    for n in range(1, len(keys) + 1):
        for row in rows.withColumn("range", sharding._range_of(rows, keys[:n])).collect():
            at = (row["id"], row["row"])
            assert row["range"] == sum(order(key) < order(at) or key == at for key in keys[:n])


def test_pairs_of_a_frequent_word_are_spread_over_shards(spark):
    text, shards = " ".join(f"the w{k}" for k in range(8000)), 8
    rows = spark.createDataFrame([(text, 0), ("other " * 20_000, 1)], "text string, block long")
    frequent = trie_model._frequent(rows, shards)
    assert len(frequent) == 1
    found = trie_model._tokens(pa.chunked_array([[text]]))
    parts = trie_model._parts(found, frequent, shards)
    pairs = np.concatenate([inside for _, inside in parts])
    assert sorted(pairs.tolist()) == list(range(len(found.context)))
    assert max(len(inside) for _, inside in parts) < 1.5 * len(found.context) / shards


def test_empty_tables(spark, documents):
    none = documents[1].where("false")
    assert trie_model.trie_scores(none, F.lit(True)).collect() == []
    assert tiling.benchmark_matches(none, none.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert ratio_rules.apply_rules(none, ratio_rules.learn_ratio(none, none)).collect() == []
