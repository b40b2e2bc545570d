"""Repeated passages: planted ones go, everything else stays byte for byte."""

from __future__ import annotations

import random

from litsieve.llm.passages import MIN_WORDS, NEAR, remove_repeats


def test_planted_passages_are_removed_once(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijé") for _ in range(rng.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    heading = text(12)
    rows, planted = [(-5, None, 1), (-4, "", 1), (-3, " \n ", 1)], []
    for k in range(30):
        passage = text(rng.randrange(51, 90))
        planted.append((passage, [10 * k, 10 * k + 1, 10 * k + 2]))
        rows += [(i, f"{heading}\n{text(rng.randrange(0, 40))}  {passage}\n{text(rng.randrange(1, 60))}", 1)
                 for i in planted[-1][1]]
    clean = [(1000 + k, f"{heading}\n{text(100)} {'again ' * k}", 1) for k in range(20)]
    docs = spark.createDataFrame([*rows, *clean, (None, rows[5][1], 1), (1000, clean[0][1], 1)],
                                 "doc_id long, text string, holder int")
    got = {r["doc_id"]: r for r in remove_repeats(docs.repartition(4), report=True).collect()}
    before = {i: t for i, t, _ in [*rows, *clean]}
    for passage, ids in planted:
        assert got[ids[0]]["text"] == before[ids[0]]
        middle = " ".join(passage.split()[20:-20])
        for i in ids[1:]:
            assert middle not in got[i]["text"]
            assert ids[0] in got[i]["first_seen_in"]
            assert got[i]["removed_words"] == len(before[i].split()) - len(got[i]["text"].split())
            assert got[i]["text"].startswith(heading)
    for i, text_before, _ in [*clean, *rows[:3]]:
        assert (got[i]["text"], got[i]["removed_words"], got[i]["first_seen_in"]) == (text_before, 0, [])
    assert got[None]["text"] == rows[5][1]
    assert remove_repeats(docs).columns == docs.columns
    assert remove_repeats(docs).count() == docs.count()


def test_no_passage_of_over_50_words_is_missed(spark):
    rng = random.Random(11)
    text = lambda n: " ".join(f"{rng.randrange(1 << 40):x}" for _ in range(n))
    rows = []
    for k in range(4000):
        passage = text(51)
        rows += [(2 * k + i, f"{text(rng.randrange(1, 12))} {passage} {text(rng.randrange(1, 12))}") for i in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {r["doc_id"]: r["removed_words"] for r in remove_repeats(docs, report=True).collect()}
    assert all(removed[2 * k] == 0 and 39 <= removed[2 * k + 1] <= 51 for k in range(4000))


def test_text_made_of_known_parts_stays(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    clean = [word() for _ in range(60)]
    # Made up for the test: each earlier document holds 15 words in a row of the last one, or a short run of one word.
    rows = [(k, " ".join([word(), *clean[k:k + 15], word()])) for k in range(46)]
    rows += [(50, "so " * 20), (60, " ".join(clean)), (61, "so " * 40)]
    got = dict(remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == dict(rows)


def test_rows_of_one_id_lose_only_their_own_repeats(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(40))
    rows = [(1, text("a")), (2, text("a")), (2, text("b"))]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, text("a")), (2, ""), (2, text("b"))]


def test_removals_equal_a_comparison_of_all_runs(spark):
    rng = random.Random(5)
    fresh = lambda n: [f"{rng.randrange(1 << 40):x}" for _ in range(n)]
    passages = [fresh(90) for _ in range(12)]
    texts = []
    for _ in range(150):
        parts = []
        for passage in rng.sample(passages, 3):
            start = rng.randrange(60)
            parts += [*fresh(rng.randrange(4)), *passage[start:start + rng.randrange(10, 90)]]
        texts.append(parts)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    got = dict(remove_repeats(docs.repartition(5)).collect())
    runs = lambda words, n: [(k, tuple(words[k:k + n])) for k in range(len(words) - n + 1)]
    long = MIN_WORDS + 3 * NEAR
    short_seen, long_seen = set(), set()
    for k, text in enumerate(texts):
        gone = set(text) - set(got[k].split())
        allowed = {w for _, run in runs(text, MIN_WORDS) if run in short_seen for w in run}
        wanted = {w for _, run in runs(text, long) if run in long_seen for w in run[NEAR - 1:1 - NEAR]}
        assert wanted <= gone <= allowed
        short_seen |= {run for _, run in runs(text, MIN_WORDS)}
        long_seen |= {run for _, run in runs(text, long)}


def test_insertions_leave_the_rest_of_a_copy_recognisable(spark):
    text = [f"w{k * k}" for k in range(400)]
    edited = ["new", "start", *text[:150], "inserted", *text[150:300], *text[303:]]
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(edited))], "doc_id long, text string")
    left = dict(remove_repeats(docs).collect())[2].split()
    assert {"new", "start", "inserted"} <= set(left)
    assert len(left) <= 3 + 6 * (NEAR - 1)


def test_other_columns_may_have_any_name(spark):
    names = ["doc_id", "text", "id", "seen", "_id", "_seen", "row", "digest", "a.b"]
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, text, *range(7)), (2, text, *range(7))], names)
    got = sorted(map(tuple, remove_repeats(docs).collect()))
    assert got == [(1, text, *range(7)), (2, "", *range(7))]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), report=True).collect() == []
