"""Term yield, screening priority, reviewer agreement and source yield against plain Python.

All records and decisions are made up for the test.
"""

from __future__ import annotations

import math
import re

import pytest

from litsieve.functions.patterns import InvalidPattern, Term, strategy_from_terms
from litsieve.operators import screening as SC
from litsieve.operators import search as S

BIB = "title string, abstract string, year int"
TITLES = ["cats and dogs", "cats", "dogs erratum", "cats dogs birds", "birds", "Cats erratum retracted", None, "fish dogs", "cats"]


def _terms(*patterns):
    return [Term(k, cluster, "title", "regex", p, None, None, None, False) for k, (cluster, p) in enumerate(patterns)]


def _yield(terms, titles):
    """Matched and decisive counts by trying every term on every title."""
    out = {}
    for t in terms:
        matched = decisive = 0
        for title in titles:
            hits = {u.term_id: bool(re.search(u.pattern, title or "")) for u in terms}
            of = {c: [u.term_id for u in terms if u.cluster == c] for c in {u.cluster for u in terms}}
            found = all(any(hits[k] for k in of[c]) for c in of if c)
            alone = hits[t.term_id] and sum(hits[k] for k in of[t.cluster]) == 1
            matched += hits[t.term_id]
            decisive += alone and found and (t.cluster == 0 or not any(hits[k] for k in of.get(0, [])))
        out[t.term_id] = (t.cluster, t.pattern, matched, decisive)
    return out


@pytest.mark.parametrize("patterns", [
    [(0, "erratum"), (0, "retracted"), (1, "cats"), (1, "dogs"), (1, "dogs"), (2, "s"), (2, "nothing")],
    [(1, "cats"), (1, "birds")],
])
def test_term_yield_equals_brute_force(spark, patterns):
    terms = _terms(*patterns)
    df = spark.createDataFrame([(t, "", 2020) for t in TITLES] + [("cats", "", 1999), ("cats", "", None)], BIB)
    got = S.term_yield(df, strategy_from_terms("x", terms, spark), 2018, 2026)
    assert {r["term_id"]: tuple(r)[1:] for r in got.collect()} == _yield(terms, TITLES)


def test_a_bad_pattern_is_named_before_the_scan(spark):
    with pytest.raises(InvalidPattern, match="term 0"):
        strategy_from_terms("x", _terms((1, "(cats")), spark)


def _words(title, abstract):
    return {w.lower() for w in re.findall(r"[^\W_]+", f"{title or ''} {abstract or ''}")}


def test_priority_equals_plain_python(spark):
    rows = [(1, "Deep learning", "for trials", "Include"), (2, "Deep sea", None, "Exclude"), (3, "TRIALS trials", "", "Undecided"),
            (4, "sea, deep-sea!", None, "Undecided"), (5, "nothing known", "", "Undecided"), (6, "Trials", None, "Undecided"),
            (7, "", None, "Undecided"), (8, "étude ÉTUDE 12", "", "Include"), (9, "Étude_12", "", "Undecided")]
    got = SC.screening_priority(spark.createDataFrame(rows, "ID long, title string, abstract string, initial_decision string"))
    index = [(_words(t, a), d) for _, t, a, d in rows if d != "Undecided"]
    kept, dropped = (sum(d == x for _, d in index) for x in ("Include", "Exclude"))
    want = []
    for number, title, abstract, decision in rows:
        if decision == "Undecided":
            score = 0.0
            for word in sorted(_words(title, abstract)):
                i, e = (sum(word in w and d == x for w, d in index) for x in ("Include", "Exclude"))
                score += math.log((i + 1) / (kept + 2)) - math.log((e + 1) / (dropped + 2)) if i + e else 0
            want.append((number, score))
    want.sort(key=lambda r: (-round(r[1], 9), r[0]))
    rows = sorted(got.collect(), key=lambda r: r["priority"])
    assert [(r["ID"], r["priority"]) for r in rows] == [(number, k + 1) for k, (number, _) in enumerate(want)]
    assert [r["score"] for r in rows] == pytest.approx([score for _, score in want])


def test_agreement_of_reviewers(spark):
    state = [("ann", k, d) for k, d in enumerate(["Include", "Include", "Exclude", "Exclude", "Undecided"])]
    state += [("bob", k, d) for k, d in enumerate(["Include", "Exclude", "Exclude", "Exclude", "Include"])]
    state += [("cat", 0, "Include"), ("dan", 9, "Include")]
    shared = SC.shared_decisions(spark.createDataFrame(state, "reviewer string, ID long, initial_decision string"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in SC.reviewer_agreement(shared).collect()}
    assert got == {("ann", "bob"): (1, 1, 0, 2, 0.5), ("ann", "cat"): (1, 0, 0, 0, None), ("bob", "cat"): (1, 0, 0, 0, None)}
    assert [tuple(r) for r in shared.where("decision_a <> decision_b").collect()] == [("ann", "bob", 1, "Include", "Exclude")]
