"""Completing records, finding published versions and closing a screening round.

All records and reviewers' entries are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from litsieve.operators import records as R
from litsieve.operators import screening as SC
from litsieve.tables import QUESTIONS

DAY = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def test_gaps_are_filled_from_the_earliest_copy_that_has_a_value(spark):
    master = spark.createDataFrame([
        (1, "A", "10.5/a", " NA ", None, "kept"), (2, "B", "http://b", "", "x", "n/a"),
        (3, "C", None, None, "x", "y"), (4, "D", "http://d", "na", "x", "y"), (5, "A", "10.5/a", "own", "", ""),
    ], "ID long, title string, link string, abstract string, authors string, subject string")
    bib = spark.createDataFrame([
        (DAY[1], "S", "2", "A", "https://doi.org/10.5/a", "late", "Li", "s"),
        (DAY[0], "S", "1", "A", "https://www.doi.org/10.5/a", "nan", "Wu ", None),
        (DAY[1], "R", "9", "A", "10.5/a", "from R", "Xu", ""), (DAY[1], "R", "9", "A", "10.5/a", "from R", "Xu", ""),
        (DAY[0], "S", "3", "C", None, "other work of that name", "q", "q"), (DAY[0], "S", "4", "D", "http://d", "z", "z", "z"),
    ], "harvested_at timestamp, source string, source_id string, title string, link string, abstract string, "
       "authors string, subject string")
    done = R.complete_records(master, bib)
    assert sorted(map(tuple, done.collect())) == [
        (1, "from R", "Wu ", "kept", ["abstract", "authors"]), (2, "", "x", "", []), (3, "", "x", "y", []),
        (4, "na", "x", "y", []), (5, "own", "Wu ", "s", ["authors", "subject"]),
    ]
    again = R.complete_records(done.drop("filled").join(master.select("ID", "title", "link"), "ID"), bib)
    assert sorted(map(tuple, again.drop("filled").collect())) == sorted(map(tuple, done.drop("filled").collect()))
    assert again.where("size(filled) > 0").count() == 0


def test_only_agreed_values_enter_the_master(spark):
    blank = {q: None for q in QUESTIONS}
    master = spark.createDataFrame(
        [(k, "Undecided", "old", "old reason", *(blank | {"q1": "master"}).values()) for k in (1, 2, 3)],
        "ID long, initial_decision string, expert_decision string, exclusion_reason string, "
        + ", ".join(f"{q} string" for q in QUESTIONS))
    decisions = spark.createDataFrame([
        ("a", 1, "Include", "Exclude", "off topic"), ("b", 1, "Include", "Include", ""), ("c", 1, "Undecided", "", ""),
        ("a", 2, "Exclude", "Exclude", "off topic"), ("b", 2, "Include", "Exclude", "off topic"),
    ], "reviewer string, ID long, initial_decision string, expert_decision string, exclusion_reason string")
    answers = spark.createDataFrame([
        ("a", 1, "q1", ["y", "x", None, "", "y"], False), ("b", 1, "q1", ["x", "y"], False), ("a", 1, "q12", ["true"], True),
        ("b", 1, "q12", ["no"], False), ("a", 2, "q1", [], False), ("b", 2, "q2", None, False), ("a", 2, "q2", ["z"], False),
    ], "reviewer string, ID long, question string, answer array<string>, complete boolean")
    values = SC.reviewer_values(decisions, answers)
    merged = SC.consolidate_screening(master, values)
    assert merged.columns == [*master.columns, "conflicts"]
    got = merged.select("ID", *SC.DECISION_FIELDS, "q1", "q2", "q12", "conflicts").orderBy("ID").collect()
    by_id = {r["ID"]: r.asDict() for r in got}
    assert by_id[1] == {"ID": 1, "initial_decision": "Include", "expert_decision": "old", "exclusion_reason": "old reason",
                        "q1": "x, y", "q2": "", "q12": "", "conflicts": ["expert_decision", "q12"]}
    assert by_id[2] == {"ID": 2, "initial_decision": "Undecided", "expert_decision": "Exclude", "exclusion_reason": "off topic",
                        "q1": "", "q2": "", "q12": "", "conflicts": ["initial_decision", "q2"]}
    assert by_id[3]["q1"] == "master" and by_id[3]["conflicts"] == []
    disputed = {tuple(r) for r in SC.disputed_values(values, merged).where("ID = 2").select("field", "reviewer", "value").collect()}
    assert disputed == {("initial_decision", "a", "Exclude"), ("initial_decision", "b", "Include"), ("q2", "a", "z"), ("q2", "b", "")}
