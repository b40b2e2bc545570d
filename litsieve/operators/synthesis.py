"""Summaries of the screened master table: yearly series, label counts,
shares, comments, exclusion reasons, the PRISMA flow and the evidence-map
code tree.

All counts are exact aggregates with map-side partial aggregation.  Answers of
several questions are unpivoted into long rows so one aggregate serves every
question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litsieve.functions.text import blank_null, strip_edges
from litsieve.operators.ordering import global_positions

# Multi-choice questions of the screening form.
MULTI_CHOICE = ["q1", "q3", "q5", "q6", "q7", "q8", "q9", "q11", "q30", "q41"]
# Yes/no questions of the screening form.
YES_NO = ["q14", "q16", "q17", "q19", "q21", "q23", "q24", "q26", "q28", "q31", "q33", "q35", "q37", "q39",
          "q42", "q45", "q46"]
# Free-text questions of the screening form.
FREE_TEXT = ["q2", "q4", "q10", "q13", "q15", "q18", "q20", "q22", "q25", "q27", "q29", "q32", "q34", "q36",
             "q38", "q40", "q43", "q44"]

CHOICE_SEP = ", "


def pub_year(c: str = "q48") -> Column:
    s = strip_edges(F.col(c))
    return F.when(s.rlike(r"^\d{4}$"), s.cast("int")).cast("int")


def included(master: DataFrame) -> DataFrame:
    """Base rows of the synthesis: expert Include, year from q48."""
    return master.filter(F.col("expert_decision") == F.lit("Include")).withColumn("year", pub_year())


def count_by_year(master: DataFrame) -> DataFrame:
    return (
        included(master).filter(F.col("year").isNotNull())
        .groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    )


def cumulative_by_year(master: DataFrame) -> DataFrame:
    # The window runs over the aggregated series (one row per year), not records.
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_by_year(master).withColumn("cumulative", F.sum("n").over(w).cast("bigint"))


def rating_by_year(master: DataFrame, question: str) -> DataFrame:
    ans = strip_edges(F.col(question))
    return (
        included(master).filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count_if(ans == F.lit("Yes")).alias("yes"),
            F.count_if(ans == F.lit("No")).alias("no"),
        )
    )


def split_labels(cell: Column) -> Column:
    """Labels of a multi-choice cell: split on ', ', edges stripped, empties dropped."""
    parts = F.transform(F.split(cell, CHOICE_SEP), lambda p: strip_edges(p))
    return F.filter(parts, lambda p: p != F.lit(""))


def _long_answers(df: DataFrame, questions: list[str], keep: list[str]) -> DataFrame:
    stack = F.explode(
        F.array(*[F.struct(F.lit(q).alias("question"), F.lit(i).alias("q_idx"), F.col(q).alias("cell"))
                  for i, q in enumerate(questions)])
    ).alias("qa")
    return df.select(*keep, stack).select(*keep, "qa.question", "qa.q_idx", "qa.cell")


def explode_answers(master: DataFrame, questions: list[str] = MULTI_CHOICE, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["ID"]
    long = _long_answers(master, questions, keep)
    return long.select(
        *keep, "question", "q_idx", F.posexplode(split_labels(F.col("cell"))).alias("position", "label")
    ).withColumn("position", F.col("position").cast("int"))


def tag_counts(master: DataFrame, question: str) -> DataFrame:
    labels = explode_answers(included(master), [question])
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def tag_by_year(master: DataFrame, question: str) -> DataFrame:
    """Every (year, label) of the base grid with the number of records having it."""
    base = included(master)
    labels = explode_answers(base, [question], keep=["ID", "year"])
    counts = (
        labels.filter(F.col("year").isNotNull())
        .select("ID", "year", "label").distinct()
        .groupBy("year", "label").agg(F.count(F.lit(1)).alias("n"))
    )
    years = base.filter(F.col("year").isNotNull()).agg(F.collect_set("year")).scalar()
    grid = labels.select("label").distinct().withColumn("year", F.explode(years))
    return (
        grid.join(counts, ["year", "label"], "left")
        .select(F.col("year").cast("int"), "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def label_combinations(master: DataFrame, questions: list[str] = MULTI_CHOICE) -> DataFrame:
    """Each included study once for every two labels that it has for two questions."""
    labels = explode_answers(included(master), questions).select("ID", "question", "label").distinct()
    one, two = (labels.select("ID", F.col("question").alias(f"question_{x}"), F.col("label").alias(f"label_{x}")) for x in "ab")
    return one.join(_question_pairs(master, questions), "question_a").join(two, ["ID", "question_b"]).select(
        "question_a", "label_a", "question_b", "label_b", "ID")


def evidence_gap_map(master: DataFrame, combinations: DataFrame, questions: list[str] = MULTI_CHOICE) -> DataFrame:
    """How many included studies have each combination of two questions' labels, also where none has.

    ``combinations`` are those of ``label_combinations``.  Labels meet through
    the table of question pairs, so the grid holds only what is returned.
    """
    labels = explode_answers(included(master), questions).select("question", "label").distinct()
    grid = (
        _question_pairs(master, questions)
        .join(labels.toDF("question_a", "label_a"), "question_a").join(labels.toDF("question_b", "label_b"), "question_b")
    )
    cell = ["question_a", "label_a", "question_b", "label_b"]
    counts = combinations.groupBy(*cell).agg(F.count("*").alias("studies"))
    return grid.join(counts, cell, "left").select(*cell, F.coalesce("studies", F.lit(0)).cast("bigint").alias("studies"))


def _question_pairs(master: DataFrame, questions: list[str]) -> DataFrame:
    pairs = [(a, b) for k, a in enumerate(questions) for b in questions[k + 1:]]
    return master.sparkSession.createDataFrame(pairs, "question_a string, question_b string")


def positive_share(master: DataFrame, questions: list[str] = YES_NO) -> DataFrame:
    long = _long_answers(included(master), questions, ["ID"])
    ans = strip_edges(F.col("cell"))
    agg = long.groupBy("question").agg(
        F.count_if(ans == F.lit("Yes")).alias("yes"),
        F.count_if(ans.isin("Yes", "No")).alias("answered"),
    )
    # Questions nobody answered still get a row.
    qs = master.sparkSession.createDataFrame([(q,) for q in questions], "question string")
    return (
        qs.join(agg, "question", "left")
        .select(
            "question",
            F.coalesce("yes", F.lit(0)).cast("bigint").alias("yes"),
            F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"),
        )
        .withColumn("share", F.try_divide(F.col("yes").cast("double"), F.col("answered").cast("double")))
    )


def collect_comments(master: DataFrame, questions: list[str] = FREE_TEXT) -> DataFrame:
    long = _long_answers(included(master), questions, ["ID", "year"])
    ans = strip_edges(F.col("cell"))
    used = long.filter(ans != F.lit("")).withColumn(
        "piece", F.concat(F.lit(" -;- "), ans, F.lit(" ("), F.col("ID").cast("string"), F.lit(")"))
    )
    key = F.struct(F.col("year").isNull().alias("k0"), F.col("year").alias("k1"), F.col("ID").alias("k2"),
                   F.col("piece").alias("piece"))
    agg = used.groupBy("question").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.sort_array(F.collect_list(key)), lambda s: s["piece"]), "").alias("comments"),
    )
    qs = master.sparkSession.createDataFrame([(q,) for q in questions], "question string")
    return qs.join(agg, "question", "left").select(
        "question", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.coalesce("comments", F.lit("")).alias("comments")
    )


def exclusion_reason_counts(master: DataFrame) -> DataFrame:
    reason = strip_edges(F.col("exclusion_reason"))
    counts = (
        master.filter((F.col("expert_decision") == F.lit("Exclude")) & reason.isNotNull() & (reason != F.lit("")))
        .groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    )
    # Reasons are free text, so there may be many.
    return global_positions(counts, [F.desc("n"), F.asc("reason")], "rank").withColumn("rank", F.col("rank").cast("int"))


PRISMA_STEPS = ["identified", "screened", "abstract_excluded", "full_text", "full_text_excluded", "included"]


def prisma_flow(master: DataFrame, duplicates: int = 0, other_sources: int = 0) -> DataFrame:
    if duplicates < 0 or other_sources < 0:
        raise ValueError("offsets must be non-negative")
    ed = F.col("expert_decision")
    blank = ed.isNull() | (ed == F.lit(""))
    one = master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("abstract_excluded"),
        F.count_if(~blank).alias("full_text"),
        F.count_if(ed == F.lit("Exclude")).alias("full_text_excluded"),
        F.count_if(ed == F.lit("Include")).alias("included"),
    )
    values = [
        F.col("rows") + F.lit(duplicates + other_sources),
        F.col("rows"),
        F.col("abstract_excluded"),
        F.col("full_text"),
        F.col("full_text_excluded"),
        F.col("included"),
    ]
    return one.select(
        F.inline(F.array(*[
            F.struct(F.lit(i + 1).cast("int").alias("step_no"), F.lit(s).alias("step"), v.cast("bigint").alias("n"))
            for i, (s, v) in enumerate(zip(PRISMA_STEPS, values))
        ]))
    )


def order_records(master: DataFrame) -> DataFrame:
    base = included(master).select("ID", "year")
    order = [F.col("year").isNull(), F.col("year"), F.col("ID")]
    return global_positions(base, order, "pos").select("ID", "year", "pos")


def record_labels(master: DataFrame) -> DataFrame:
    first = F.replace(F.substring_index(blank_null(F.col("authors")), " ", 1), F.lit(","), F.lit(""))
    return master.select("ID", F.concat(F.col("ID").cast("string"), F.lit(" - "), first).alias("label"))


def build_codebook(master: DataFrame, variables: list[str]) -> DataFrame:
    """Code IDs for every (variable, label) by first visit, then the variables."""
    labels = explode_answers(master, variables)
    first = labels.groupBy(F.col("question").alias("variable"), "label").agg(
        F.min(F.struct("ID", "q_idx", "position")).alias("first")
    )
    numbered = global_positions(first, [F.col("first")], "code_id").select(
        "code_id", "variable", "label"
    )
    numbered = numbered.cache()
    k = numbered.count()
    var_codes = master.sparkSession.createDataFrame(
        [(k + i + 1, v) for i, v in enumerate(variables)], "code_id long, variable string"
    ).select(
        "code_id", "variable", F.lit(None).cast("string").alias("label"), F.lit(None).cast("long").alias("parent_id")
    )
    label_codes = numbered.join(
        var_codes.select(F.col("variable"), F.col("code_id").alias("parent_id")), "variable"
    ).select("code_id", "variable", "label", "parent_id")
    return label_codes.unionByName(var_codes)


def encode_codes(master: DataFrame, codebook: DataFrame, variables: list[str]) -> DataFrame:
    labels = explode_answers(master, variables)
    coded = labels.join(
        codebook.filter(F.col("label").isNotNull()).select(
            F.col("variable").alias("question"), "label", "code_id"
        ),
        ["question", "label"],
    )
    per_id = coded.groupBy("ID").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("q_idx", "position", "code_id"))), lambda s: s["code_id"]
        ).alias("codes")
    )
    return master.select("ID").join(per_id, "ID", "left").select(
        "ID", F.coalesce("codes", F.array().cast("array<bigint>")).alias("codes")
    )
