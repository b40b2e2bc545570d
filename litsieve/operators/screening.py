"""Screening state: master-table queues and corrections, and the fold of
reviewer events into current decisions and answers.

Events are folded with last-write-wins per ``(reviewer, ID, field)`` using
``max(struct(ts, event_id, value))``.  That aggregate is associative,
commutative and idempotent, so redelivered events, any arrival order and a
replayed micro-batch all give the same state, and it has a map-side partial
aggregate, so a reviewer who makes a third of all events does not make a hot
task: the grouping key includes the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import blank_null, strip_edges
from litsieve.operators.ordering import global_positions
from litsieve.tables import QUESTIONS

DECISION_FIELDS = ["initial_decision", "expert_decision", "exclusion_reason"]
DECISION_DEFAULTS = {"initial_decision": "Undecided", "expert_decision": "", "exclusion_reason": ""}
# Exclusion reasons that are typing noise rather than reasons.
JUNK_REASONS = ["x", "test", "tbd", "-"]


# ---------------------------------------------------------------- master-table jobs

def apply_corrections(master: DataFrame, junk: list[str] = JUNK_REASONS) -> DataFrame:
    reason = strip_edges(blank_null(F.col("exclusion_reason")))
    return master.select(
        "ID",
        strip_edges(blank_null(F.col("initial_decision"))).alias("initial_decision"),
        strip_edges(blank_null(F.col("expert_decision"))).alias("expert_decision"),
        F.when(reason.isin(list(junk)), F.lit("")).otherwise(reason).alias("exclusion_reason"),
    )


def audit_missing_reasons(master: DataFrame) -> DataFrame:
    reason = strip_edges(F.col("exclusion_reason"))
    return master.filter(
        (F.col("expert_decision") == F.lit("Exclude")) & (reason.isNull() | (reason == F.lit("")))
    ).select("ID", "title")


def patch_reasons(master: DataFrame, patches: DataFrame) -> DataFrame:
    """Master decisions with the hand patches marked Exclude applied."""
    q = patches.filter(F.col("expert_decision") == F.lit("Exclude")).select(
        "ID", F.col("exclusion_reason").alias("patch_reason")
    )
    return master.select("ID", "expert_decision", "exclusion_reason").join(q, "ID", "left").select(
        "ID", "expert_decision", F.coalesce("patch_reason", "exclusion_reason").alias("exclusion_reason")
    )


def drop_ids(master: DataFrame, ids: DataFrame) -> DataFrame:
    return master.join(ids.select("ID"), "ID", "left_anti").select("ID", "title")


def screening_queue(master: DataFrame, stage: str, only_incomplete: bool = False) -> DataFrame:
    init = blank_null(F.col("initial_decision"))
    expert = blank_null(F.col("expert_decision"))
    if stage == "initial":
        cond = init == F.lit("Undecided")
    elif stage == "expert":
        cond = init == F.lit("Include")
        if only_incomplete:
            cond = cond & (F.lower(blank_null(F.col("q12"))) != F.lit("true"))
    elif stage == "assessed":
        cond = expert != F.lit("")
    elif stage == "included":
        cond = expert == F.lit("Include")
    else:
        raise ValueError(f"unknown stage {stage!r}")
    return master.filter(cond).select("ID", "title")


def lookup_records(master: DataFrame, ids: list[int]) -> DataFrame:
    wanted = sorted({int(i) for i in ids})
    return master.filter(F.col("ID").isin(wanted)).select("ID", "title", "authors", "link", "abstract")


# ---------------------------------------------------------------- event folding

def _first_value(i: int) -> Column:
    return F.try_element_at(F.col("values"), F.lit(i + 1))


def decision_writes(events: DataFrame) -> DataFrame:
    """Field writes of decision events: (reviewer, ID, field, win) with
    win = struct(ts, event_id, value).  Unusable events write nothing."""
    v0 = F.lower(strip_edges(_first_value(0)))
    v1 = _first_value(1)
    has_reason = v1.isNotNull() & (strip_edges(v1) != F.lit(""))
    act = F.col("action")

    def w(f: str, v: Column) -> Column:
        return F.struct(F.lit(f).alias("field"), v.alias("value"))

    inc, exc = F.lit("Include"), F.lit("Exclude")
    writes = (
        F.when((act == "initial_decision") & (v0 == "include"), F.array(w("initial_decision", inc)))
        .when((act == "initial_decision") & (v0 == "exclude"), F.array(w("initial_decision", exc)))
        .when((act == "expert_decision") & (v0 == "include"), F.array(w("expert_decision", inc)))
        .when(
            (act == "expert_decision") & (v0 == "exclude") & has_reason,
            F.array(w("expert_decision", exc), w("initial_decision", exc), w("exclusion_reason", v1)),
        )
    )
    return (
        events.filter(act.isin("initial_decision", "expert_decision"))
        .select("reviewer", F.col("record_id").alias("ID"), "ts", "event_id", F.explode(writes).alias("w"))
        .select("reviewer", "ID", "w.field",
                F.struct("ts", "event_id", F.col("w.value").alias("value")).alias("win"))
    )


def answer_writes(events: DataFrame) -> DataFrame:
    return events.filter((F.col("action") == "answer") & F.col("field").isNotNull()).select(
        "reviewer", F.col("record_id").alias("ID"), "field",
        F.struct("ts", "event_id", F.col("values").alias("value")).alias("win"),
    )


def winning_writes(writes: DataFrame) -> DataFrame:
    """Last write per (reviewer, ID, field); idempotent, order-free."""
    return writes.groupBy("reviewer", "ID", "field").agg(F.max("win").alias("win"))


def only_master_ids(df: DataFrame, master: DataFrame) -> DataFrame:
    return df.join(master.select("ID"), "ID", "left_semi")


def decisions_from_wins(wins: DataFrame) -> DataFrame:
    """Pivot winning decision writes to one row per (reviewer, ID)."""
    aggs = [
        F.coalesce(F.max(F.when(F.col("field") == f, F.col("win.value"))), F.lit(DECISION_DEFAULTS[f])).alias(f)
        for f in DECISION_FIELDS
    ]
    return wins.groupBy("reviewer", "ID").agg(*aggs)


def apply_decisions(events: DataFrame, master: DataFrame) -> DataFrame:
    wins = winning_writes(only_master_ids(decision_writes(events), master))
    return decisions_from_wins(wins)


def answers_from_wins(wins: DataFrame) -> DataFrame:
    first = F.lower(strip_edges(F.try_element_at(F.col("answer"), F.lit(1))))
    return wins.select(
        "reviewer", "ID", F.col("field").alias("question"), F.col("win.value").alias("answer")
    ).withColumn("complete", F.coalesce((F.col("question") == "q12") & (first == "true"), F.lit(False)))


def apply_answers(events: DataFrame, master: DataFrame) -> DataFrame:
    return answers_from_wins(winning_writes(only_master_ids(answer_writes(events), master)))


def screening_progress(decisions: DataFrame, answers: DataFrame) -> DataFrame:
    done = answers.filter((F.col("question") == "q12") & F.col("complete")).select(
        "reviewer", "ID", F.lit(True).alias("done")
    )
    d = decisions.join(done, ["reviewer", "ID"], "left")
    sent = F.col("initial_decision") == F.lit("Include")
    return d.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("initial_decision") == F.lit("Undecided")).alias("undecided"),
        F.count_if(sent).alias("sent"),
        F.count_if(sent & F.col("done").isNull()).alias("incomplete"),
    )


def overlay_decisions(master: DataFrame, state: DataFrame) -> DataFrame:
    """Master decisions replaced by one reviewer's state where it has a row."""
    s = state.select("ID", *[F.col(f).alias(f"s_{f}") for f in DECISION_FIELDS], F.lit(True).alias("_has"))
    m = master.join(s, "ID", "left")
    for f in DECISION_FIELDS:
        m = m.withColumn(f, F.when(F.col("_has"), F.col(f"s_{f}")).otherwise(F.col(f)))
    return m.drop("_has", *[f"s_{f}" for f in DECISION_FIELDS])


# ---------------------------------------------------------------- priorities and agreement

def record_words(master: DataFrame) -> DataFrame:
    """``ID, word``: the distinct lower-cased runs of letters and digits in title and abstract."""
    text = F.concat_ws(" ", blank_null(F.col("title")), blank_null(F.col("abstract")))
    runs = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return master.select("ID", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))


def screening_priority(master: DataFrame) -> DataFrame:
    """Undecided records by how much their words resemble included rather than excluded records.

    An inverted index of the decided records gives each word its log-likelihood
    ratio.  A record's words are summed in a fixed order, so records with equal
    words have equal scores.  Ranks come from a distributed sort.
    """
    decided = master.filter(F.col("initial_decision").isin("Include", "Exclude"))
    included = F.col("initial_decision") == F.lit("Include")
    kept, dropped = decided.agg(F.count_if(included), F.count_if(~included)).first()
    index = record_words(decided).join(decided.select("ID", included.alias("included")), "ID").groupBy("word").agg(
        F.count_if("included").alias("i"), F.count_if(~F.col("included")).alias("e"))
    ratio = F.log((F.col("i") + 1) / F.lit(kept + 2)) - F.log((F.col("e") + 1) / F.lit(dropped + 2))
    gains = index.select("word", ratio.alias("gain"))
    waiting = master.filter(F.col("initial_decision") == F.lit("Undecided"))
    sums = record_words(waiting).join(gains, "word").groupBy("ID").agg(
        F.aggregate(F.array_sort(F.collect_list(F.struct("word", "gain"))), F.lit(0.0), lambda total, w: total + w["gain"])
        .alias("score"))
    scored = waiting.select("ID").join(sums, "ID", "left").select("ID", F.coalesce("score", F.lit(0.0)).alias("score"))
    return global_positions(scored, [F.desc("score"), F.asc("ID")], "priority")


def shared_decisions(state: DataFrame) -> DataFrame:
    """Records that two reviewers both decided: ``reviewer_a, reviewer_b, ID, decision_a, decision_b``.

    A reviewer has one row for a record, so a record's pairs are bounded by the
    review's team.
    """
    decided = state.filter(F.col("initial_decision").isin("Include", "Exclude"))
    one = decided.select("ID", F.col("reviewer").alias("reviewer_a"), F.col("initial_decision").alias("decision_a"))
    two = decided.select("ID", F.col("reviewer").alias("reviewer_b"), F.col("initial_decision").alias("decision_b"))
    return one.join(two, "ID").filter("reviewer_a < reviewer_b").select(
        "reviewer_a", "reviewer_b", "ID", "decision_a", "decision_b")


def reviewer_agreement(shared: DataFrame) -> DataFrame:
    """How often every two reviewers agree, with Cohen's kappa."""
    a, b = F.col("decision_a") == F.lit("Include"), F.col("decision_b") == F.lit("Include")
    counts = shared.groupBy("reviewer_a", "reviewer_b").agg(
        F.count_if(a & b).alias("both_include"), F.count_if(a & ~b).alias("only_a_includes"),
        F.count_if(~a & b).alias("only_b_includes"), F.count_if(~a & ~b).alias("both_exclude"))
    p, q, r, s = (F.col(c).cast("double") for c in counts.columns[2:])
    return counts.withColumn("kappa", F.try_divide(2 * (p * s - q * r), (p + q) * (q + s) + (p + r) * (r + s)))


# ---------------------------------------------------------------- closing a screening round

def reviewer_values(decisions: DataFrame, answers: DataFrame) -> DataFrame:
    """``ID, field, reviewer, value``: what every reviewer has entered, answers as sorted labels in one text."""
    made = decisions.select("ID", "reviewer", F.explode(F.create_map(
        *[x for f in DECISION_FIELDS for x in (F.lit(f), F.col(f))])).alias("field", "value"))
    labels = F.filter("answer", lambda label: label != "")
    given = F.when(F.col("question") == "q12", F.when(F.col("complete"), "True").otherwise("False")).otherwise(
        F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ", "), F.lit("")))
    return made.where("value not in ('', 'Undecided')").select("ID", "field", "reviewer", "value").unionByName(
        answers.where(F.col("question").isin(QUESTIONS)).select(
            "ID", F.col("question").alias("field"), "reviewer", given.alias("value")))


def consolidate_screening(master: DataFrame, values: DataFrame) -> DataFrame:
    """The master in its own layout with every value that all reviewers agree on, and ``conflicts``.

    Where reviewers differ or have entered nothing, the master's value stays.
    So does an exclusion reason while the exclusion itself is disputed.
    ``conflicts`` names the fields in dispute.
    """
    fields = values.groupBy("ID", "field").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    differ = F.col("low") != F.col("high")
    merged = fields.groupBy("ID").agg(  # at most one entry for each field of the form
        F.map_from_entries(F.collect_list(F.when(~differ, F.struct("field", "low")))).alias("agreed"),
        F.array_sort(F.collect_list(F.when(differ, F.col("field")))).alias("conflicts"))
    rows = master.join(merged, "ID", "left").withColumn("conflicts", F.coalesce("conflicts", F.array().cast("array<string>")))
    new = {f: F.coalesce(F.col("agreed")[f], F.col(f), F.lit("")) for f in [*DECISION_FIELDS, *QUESTIONS]}
    new["exclusion_reason"] = F.when(
        F.array_contains("conflicts", "expert_decision"), F.coalesce("exclusion_reason", F.lit(""))
    ).otherwise(new["exclusion_reason"])
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in master.columns], "conflicts")


def disputed_values(values: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Every reviewer's value of each field in dispute."""
    return values.join(consolidated.select("ID", F.explode("conflicts").alias("field")), ["ID", "field"])
