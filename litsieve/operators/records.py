"""Record-level keys across the corpus: first copy per link, links already in
the master, stable gap-free IDs, latest preprint versions and abstract
enrichment.

"First per group" uses ``min(struct(order..., payload...))`` in a
``groupBy``: it has a map-side partial aggregate, so a link shared by a third
of all rows (a placeholder search link, say) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litsieve.functions.links import SEARCH_PREFIX, normalize_link
from litsieve.functions.text import blank_null, is_missing, strip_edges
from litsieve.operators.ordering import global_positions
from litsieve.tables import HARVEST_ORDER, QUESTIONS

VERSIONED_SUFFIX = "?versioned=TRUE"


def with_link_norm(df: DataFrame) -> DataFrame:
    return df.withColumn("link_norm", normalize_link("link", "title"))


def first_per_link(df: DataFrame, order: list[str] = HARVEST_ORDER, keep: list[str] | None = None) -> DataFrame:
    """The first row (in ``order``) for each normalized link."""
    keep = keep or ["source_id", "source", "harvested_at", "title", "abstract"]
    rows = with_link_norm(df)
    payload = [c for c in keep if c not in order]
    first = rows.groupBy("link_norm").agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("f")
    )
    return first.select("link_norm", *[F.col(f"f.{c}").alias(c) for c in keep])


def master_links(master: DataFrame) -> DataFrame:
    return master.select(normalize_link("link", "title").alias("link_norm")).distinct()


def drop_known_links(df: DataFrame, master: DataFrame) -> DataFrame:
    """Rows whose normalized link is not already in the master."""
    return with_link_norm(df).join(master_links(master), "link_norm", "left_anti")


def assign_ids(new: DataFrame, master: DataFrame, order: list[str] = HARVEST_ORDER) -> DataFrame:
    """Gap-free IDs continuing after the master's highest ID, in ``order``."""
    base = master.agg(F.coalesce(F.max("ID"), F.lit(0)).cast("long").alias("m")).collect()[0]["m"]
    ranked = global_positions(new, [F.col(c) for c in order] + [F.col("link_norm")], "ID", start=int(base) + 1)
    return ranked


def new_records(bib: DataFrame, master: DataFrame) -> DataFrame:
    """First row per new link (a link not in the master), with its ID."""
    first = first_per_link(bib, keep=["source_id", "source", "harvested_at", "title", "abstract", "authors",
                                      "link", "pub_date", "subject"])
    fresh = first.join(master_links(master), "link_norm", "left_anti")
    return assign_ids(fresh, master)


def latest_version(df: DataFrame) -> DataFrame:
    """Highest version per base link; unversioned rows pass through."""
    link = F.col("link")
    trimmed = F.when(link.endswith(VERSIONED_SUFFIX), F.expr(f"left(link, char_length(link) - {len(VERSIONED_SUFFIX)})")
                     ).otherwise(link)
    rx = r"^(.*)v(\d+)$"
    version = F.when(trimmed.rlike(rx), F.regexp_extract(trimmed, rx, 2).try_cast("int"))
    base = F.when(version.isNotNull(), F.regexp_extract(trimmed, rx, 1)).otherwise(trimmed)
    rows = df.select(
        base.alias("base_link"), version.alias("version"), "source_id", "source", "harvested_at", "title"
    )
    plain = rows.filter(F.col("version").isNull())
    versioned = rows.filter(F.col("version").isNotNull())
    best = versioned.groupBy("base_link").agg(
        F.min(F.struct((-F.col("version")).alias("nv"), "harvested_at", "source", "source_id", "title",
                       "version")).alias("b")
    ).select("base_link", "b.version", "b.source_id", "b.source", "b.harvested_at", "b.title")
    return best.unionByName(plain)


def enrich_abstracts(bib: DataFrame, lookup: DataFrame) -> DataFrame:
    """Abstract by exact DOI from the lookup (smallest lookup_id wins)."""
    per_doi = lookup.filter(F.col("doi").isNotNull()).groupBy("doi").agg(
        F.min_by("abstract", "lookup_id").alias("abs")
    )
    return (
        bib.filter(F.col("doi").isNotNull())
        .select("source_id", "source", "harvested_at", "doi")
        .join(per_doi, "doi", "left")
        .select("source_id", "source", "harvested_at", "doi",
                F.coalesce(strip_edges(F.col("abs")), F.lit("")).alias("abstract_enriched"))
    )


COMPLETED = ["abstract", "authors", "subject"]


def complete_records(master: DataFrame, bib: DataFrame) -> DataFrame:
    """Master records with missing abstracts, authors and subjects taken from harvested copies.

    Copies have the same normalized link; a web search for a title identifies
    no work, so it has none.  Each field comes from the earliest copy that has
    it, so that a later harvest never changes what an earlier one filled in.
    ``filled`` names the fields that a copy supplied.
    """
    copies = with_link_norm(bib).where(~F.col("link_norm").startswith(SEARCH_PREFIX)).groupBy("link_norm").agg(*[
        F.min(F.when(~is_missing(c), F.struct("harvested_at", "source", "source_id", F.col(c).alias("value")))
              )["value"].alias(f"copy_{c}") for c in COMPLETED])
    rows = with_link_norm(master.select("ID", "link", "title", *COMPLETED)).join(copies, "link_norm", "left")
    filled = [F.when(is_missing(c) & F.col(f"copy_{c}").isNotNull(), F.lit(c)) for c in COMPLETED]
    return rows.select(
        "ID",
        *[F.when(is_missing(c), blank_null(f"copy_{c}")).otherwise(F.col(c)).alias(c) for c in COMPLETED],
        F.array_compact(F.array(*filled)).alias("filled"),
    )


def blank_answers() -> F.Column:
    """q0..q60 all '' except q12 and q13, which start as 'False'."""
    items = []
    for q in QUESTIONS:
        items += [F.lit(q), F.lit("False" if q in ("q12", "q13") else "")]
    return F.create_map(*items)


def init_screening_columns(new: DataFrame, run_date: dt.date) -> DataFrame:
    return new.select(
        "ID",
        F.lit("Undecided").alias("initial_decision"),
        F.lit("").alias("expert_decision"),
        F.lit("").alias("exclusion_reason"),
        F.lit("").alias("o1"),
        F.lit(run_date).alias("extraction_date"),
        blank_answers().alias("answers"),
    )


def answers_map(df: DataFrame) -> F.Column:
    items = []
    for q in QUESTIONS:
        items += [F.lit(q), F.col(q)]
    return F.create_map(*items)


MASTER_OUT = ["ID", "title", "abstract", "authors", "link", "date", "subject", "source", "initial_decision",
              "answers", "exclusion_reason", "extraction_date", "expert_decision", "o1"]


def master_with_answers(master: DataFrame) -> DataFrame:
    """The master in the output layout: answers as a map q0..q60."""
    return master.withColumn("answers", answers_map(master)).select(*MASTER_OUT)


def new_master_rows(new: DataFrame, run_date: dt.date) -> DataFrame:
    """New records in the master layout with blank screening state."""
    missing = ["NA", "nan", "n/a", "Not available"]

    def clean(c):
        return F.when(F.col(c).isNull() | strip_edges(F.col(c)).isin(missing), F.lit("")).otherwise(F.col(c))

    return new.select(
        "ID",
        clean("title").alias("title"),
        clean("abstract").alias("abstract"),
        clean("authors").alias("authors"),
        F.col("link_norm").alias("link"),
        clean("pub_date").alias("date"),
        blank_null(F.col("subject")).alias("subject"),
        blank_null(F.col("source")).alias("source"),
        F.lit("Undecided").alias("initial_decision"),
        blank_answers().alias("answers"),
        F.lit("").alias("exclusion_reason"),
        F.lit(run_date).alias("extraction_date"),
        F.lit("").alias("expert_decision"),
        F.lit("").alias("o1"),
    )
