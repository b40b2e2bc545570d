"""Boolean, proximity and wildcard search over harvested records.

Every search is a single ``filter`` built from ``rlike`` predicates, so a search
is one narrow stage: no shuffle, no Python, and the year bound is pushed into
the Parquet scan.  Counting jobs (funnel, excluded rows) label each row with
the first stage it fails and aggregate that label in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.patterns import (
    Strategy,
    Term,
    any_hit,
    escape_literal,
    field_columns,
    near_regex,
    term_hit,
    validate_terms,
    year_in,
)
from litsieve.functions.text import stripped_field, tiabs

STAGE_COL = "stage"


def stage_names(strategy: Strategy) -> list[str]:
    return ["date", "not"] + [f"cluster_{c}" for c in strategy.cluster_ids]


def _stage_tests(df: DataFrame, strategy: Strategy, lo: int | None, hi: int | None) -> list[tuple[str, Column]]:
    """(stage, passes) in order; a row is charged to the first stage it fails."""
    fields = field_columns()
    tests = [("date", year_in(F.col("year"), lo, hi))]
    if strategy.has_match_all or not strategy.not_terms:
        tests.append(("not", F.lit(True)))
    else:
        tests.append(("not", ~any_hit(strategy.not_terms, fields)))
    for c in strategy.cluster_ids:
        tests.append((f"cluster_{c}", any_hit(strategy.clusters[c], fields)))
    return tests


def systematic_search(df: DataFrame, strategy: Strategy, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows inside the year window that hit no NOT term and every cluster."""
    out = df
    for _, passes in _stage_tests(df, strategy, lo, hi):
        out = out.filter(passes)
    return out


def label_stages(df: DataFrame, strategy: Strategy, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Adds ``stage``: the first stage the row fails, NULL for a hit."""
    label = None
    for name, passes in _stage_tests(df, strategy, lo, hi):
        label = F.when(~passes, F.lit(name)) if label is None else label.when(~passes, F.lit(name))
    return df.withColumn(STAGE_COL, label.otherwise(F.lit(None).cast("string")))


def search_funnel(df: DataFrame, strategy: Strategy, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """One row per stage: rows dropped there and rows remaining after it.

    One scan with one partial aggregate of ``count_if`` per stage; the stage
    table is assembled from that single row with ``stack``.
    """
    labelled = label_stages(df, strategy, lo, hi)
    names = stage_names(strategy)
    aggs = [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col(STAGE_COL) == F.lit(n)).alias(f"d{i}") for i, n in enumerate(names)
    ]
    one = labelled.agg(*aggs)
    cols = []
    for i, n in enumerate(names):
        dropped = F.col(f"d{i}")
        upto = F.col("total")
        for j in range(i + 1):
            upto = upto - F.col(f"d{j}")
        cols += [F.lit(i + 1), F.lit(n), dropped, upto]
    stacked = one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        cols[4 * i].cast("int").alias("stage_no"),
                        cols[4 * i + 1].alias("stage"),
                        cols[4 * i + 2].cast("bigint").alias("dropped"),
                        cols[4 * i + 3].cast("bigint").alias("remaining"),
                    )
                    for i in range(len(names))
                ]
            )
        )
    )
    return stacked


def term_yield(df: DataFrame, strategy: Strategy, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """For each term, the rows that it matches and the results that depend on it alone.

    A cluster's term is decisive for a hit that no other term of its cluster
    matches; a NOT term is decisive for a row that only it keeps out.  All terms
    are tried in one scan, and all counts come from one aggregate.
    """
    fields, terms = field_columns(), strategy.all_terms()
    if not terms:
        return df.sparkSession.createDataFrame([], "term_id int, cluster int, pattern string, matched long, decisive long")
    tried = df.filter(year_in(F.col("year"), lo, hi)).select(F.array(*[
        F.coalesce(term_hit(t, fields), F.lit(False)).cast("int") for t in terms]).alias("hits"))

    def matching(cluster: int) -> Column:
        """How many of a cluster's terms match the row."""
        return F.expr("+".join(f"hits[{k}]" for k, t in enumerate(terms) if t.cluster == cluster) or "0")

    clusters = sorted({t.cluster for t in terms} | {0})
    counted = tried.select("hits", *[matching(c).alias(f"in_{c}") for c in clusters])
    found = F.lit(True)
    for c in strategy.cluster_ids:
        found = found & (F.col(f"in_{c}") > 0)
    hit = found if strategy.has_match_all else found & (F.col("in_0") == 0)
    counts = [F.struct(
        F.lit(t.term_id).alias("term_id"), F.lit(t.cluster).alias("cluster"), F.lit(t.pattern).alias("pattern"),
        F.count_if(F.col("hits")[k] == 1).alias("matched"),
        F.count_if((F.col("hits")[k] == 1) & (F.col(f"in_{t.cluster}") == 1) & (hit if t.cluster else found)).alias("decisive"),
    ) for k, t in enumerate(terms)]
    return counted.agg(F.array(*counts).alias("terms")).select(F.inline("terms"))


def excluded_records(df: DataFrame, strategy: Strategy, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Each dropped row with the stage that dropped it (the funnel's rows)."""
    return (
        label_stages(df, strategy, lo, hi)
        .filter(F.col(STAGE_COL).isNotNull())
        .select("source_id", "source", "harvested_at", "title", STAGE_COL)
    )


def exclude_patterns(df: DataFrame, strategy: Strategy) -> DataFrame:
    """Drops rows that hit any NOT term of the strategy."""
    if not strategy.not_terms:
        return df
    return df.filter(~any_hit(strategy.not_terms, field_columns()))


def match_cluster(df: DataFrame, strategy: Strategy, cluster: int) -> DataFrame:
    """Keeps rows that hit at least one term of one cluster."""
    return df.filter(any_hit(strategy.clusters.get(cluster, []), field_columns()))


def match_near(
    df: DataFrame, field: str, a: str, b: str, max_gap: int, ordered: bool = True, ignore_case: bool = False
) -> DataFrame:
    """Keeps rows where whole word ``a`` is followed by ``b`` within ``max_gap`` words."""
    if max_gap < 0:
        raise ValueError("max_gap must be >= 0")
    term = Term(0, 1, field, "near", escape_literal(a), escape_literal(b), max_gap, ordered, ignore_case)
    validate_terms(df.sparkSession, [term])
    return df.filter(term_hit(term, field_columns()))


def boolean_search(df: DataFrame, strategy: Strategy, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Every group must hit title or abstract (groups may use different fields);
    a NOT hit in either field drops the row.  Case-sensitive throughout."""
    fields = field_columns()
    both = ("title", "abstract")

    def hit_any_field(t: Term) -> Column:
        if t.match_all:
            return F.lit(True)
        on_title = term_hit(Term(**{**t.__dict__, "field": both[0]}), fields, ignore_case=False)
        on_abstract = term_hit(Term(**{**t.__dict__, "field": both[1]}), fields, ignore_case=False)
        return on_title | on_abstract

    cond = year_in(F.col("year"), lo, hi)
    for c in strategy.cluster_ids:
        group = strategy.clusters[c]
        g = None
        for t in group:
            h = hit_any_field(t)
            g = h if g is None else (g | h)
        cond = cond & g
    if strategy.not_terms and not strategy.has_match_all:
        bad = None
        for t in strategy.not_terms:
            h = hit_any_field(t)
            bad = h if bad is None else (bad | h)
        cond = cond & ~bad
    return df.filter(cond)


def contains_all(df: DataFrame, field: str, patterns: list[str]) -> DataFrame:
    """Keeps rows whose field matches every pattern (case-sensitive, Unicode classes)."""
    terms = [Term(i, 1, field, "regex", p) for i, p in enumerate(patterns)]
    validate_terms(df.sparkSession, terms)
    fields = field_columns()
    out = df
    for t in terms:
        out = out.filter(term_hit(t, fields))
    return out


def keyword_filter(df: DataFrame, title_words: list[str], keywords: list[str]) -> DataFrame:
    """Title contains a word (case ignored), or the keyword list holds a keyword exactly."""
    cond = F.lit(False)
    low = F.lower(F.col("title"))
    for w in title_words:
        cond = cond | F.coalesce(low.contains(w.lower()), F.lit(False))
    if keywords:
        cond = cond | F.coalesce(
            F.exists(F.col("keywords"), lambda x: x.isin(list(keywords))), F.lit(False)
        )
    return df.filter(cond)


def phrase_regex(phrase: str) -> str:
    """A phrase as a case-insensitive whole-word regex with '*' and '?' wildcards."""
    words = phrase.split()
    parts = []
    for w in words:
        p = []
        for c in w:
            if c == "*":
                p.append("\\w*")
            elif c == "?":
                p.append(".")
            else:
                p.append(escape_literal(c))
        parts.append("".join(p))
    return "(?iU)(?<!\\w)" + " ".join(parts) + "(?!\\w)"


def term_search(
    df: DataFrame,
    groups: list[list[str]],
    fields: list[str],
    after_year: int,
    sources: list[str],
) -> DataFrame:
    """Phrase groups (AND of ORs) over chosen fields, strict year bound, source list."""
    cols = {
        "title": F.coalesce(F.col("title"), F.lit("")),
        "abstract": F.coalesce(F.col("abstract"), F.lit("")),
        "keywords": F.coalesce(F.array_join(F.col("keywords"), " "), F.lit("")),
    }
    for f in fields:
        if f not in cols:
            raise ValueError(f"unknown field {f!r}")
    cond = F.col("year").isNotNull() & (F.col("year") > F.lit(after_year)) & F.col("source").isin(list(sources))
    for g in groups:
        gc = F.lit(False)
        for ph in g:
            rx = phrase_regex(ph)
            for f in fields:
                gc = gc | cols[f].rlike(rx)
        cond = cond & gc
    return df.filter(cond)


def search_text(df: DataFrame) -> DataFrame:
    """tiabs and tiabskw: title, abstract and keywords joined so phrases can span fields."""
    t = tiabs("title", "abstract")
    kw = F.coalesce(F.array_join(F.col("keywords"), " "), F.lit(""))
    return df.select(
        "source_id", "source", "harvested_at",
        t.alias("tiabs"),
        F.concat(t, F.lit(" "), kw).alias("tiabskw"),
    )


def hit_flags(df: DataFrame, strategy: Strategy, title: str = "title", abstract: str = "abstract") -> DataFrame:
    """Per row, whether it hits the NOT list and each cluster (for saved hit sets)."""
    fields = field_columns(title, abstract)
    cols = [F.coalesce(any_hit(strategy.not_terms, fields), F.lit(False)).alias("hit_not")]
    for c in strategy.cluster_ids:
        cols.append(any_hit(strategy.clusters[c], fields).alias(f"hit_{c}"))
    return df.select("*", *cols)


def validation_hits(df: DataFrame, strategy: Strategy, text_col: str) -> Column:
    """Strategy test (NOT and clusters, no dates) with every term on one text column."""
    text = stripped_field(F.col(text_col))
    fields = {"title": text, "abstract": text, "tiabs": text}
    cond = F.lit(True)
    if strategy.not_terms and not strategy.has_match_all:
        cond = cond & ~any_hit(strategy.not_terms, fields)
    for c in strategy.cluster_ids:
        cond = cond & any_hit(strategy.clusters[c], fields)
    return cond
