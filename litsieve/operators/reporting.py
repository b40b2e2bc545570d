"""Write-up outputs: the evidence-map export, per-record reports, the browse
table and the narrative sections.

All are built from the master table with built-in expressions.  The evidence
map is written in two parts, coded references as JSON Lines (one task per
partition, never one file assembled on the driver) and the code tree as one
small JSON row built from the bounded codebook.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.operators import synthesis as SY
from litsieve.operators.ordering import global_positions

# Citation fields of an evidence-map reference, in the exchange format's order.
CITATION_FIELDS = [
    "ItemId", "Title", "ParentTitle", "ShortTitle", "DateCreated", "CreatedBy", "DateEdited",
    "EditedBy", "Year", "Month", "StandardNumber", "City", "Country", "Publisher", "Institution",
    "Volume", "Pages", "Edition", "Issue", "Availability", "URL", "OldItemId", "Abstract",
    "Comments", "TypeName", "Authors", "ParentAuthors", "DOI", "Keywords", "ItemStatus",
    "ItemStatusTooltip", "QuickCitation",
]


def _export_text(c: Column) -> Column:
    """NULL as '', newlines as '; ', then one trailing ';' removed."""
    text = F.regexp_replace(F.coalesce(c, F.lit("")), r"\r?\n", "; ")
    return F.regexp_replace(text, r";$", "")


def evidence_references(master: DataFrame, codebook: DataFrame, variables: list[str]) -> DataFrame:
    """Included records with citation fields, their codes and empty outcomes."""
    inc = SY.included(master)
    codes = SY.encode_codes(inc, codebook, variables)
    doi = F.regexp_extract(F.coalesce(F.col("link"), F.lit("")), r"doi\.org/(.+)$", 1)
    values = {
        "ItemId": F.col("_item").cast("string"),
        "Title": F.col("title"),
        "Year": F.col("q48"),
        "URL": F.col("link"),
        "Abstract": F.col("abstract"),
        "Authors": F.col("authors"),
        "DOI": doi,
        "Keywords": F.col("subject"),
        "TypeName": F.lit("Journal, Article"),
        "ShortTitle": F.substring_index(F.coalesce(F.col("authors"), F.lit("")), ",", 1),
    }
    numbered = global_positions(inc, [F.col("ID")], "_item", start=0)
    refs = numbered.join(codes, "ID", "left").select(
        "ID",
        *[_export_text(values.get(name, F.lit(""))).alias(name) for name in CITATION_FIELDS],
        F.transform(F.coalesce(F.col("codes"), F.array().cast("array<bigint>")),
                    lambda c: F.struct(c.alias("AttributeId"), F.array().cast("array<string>").alias("ItemAttributeFullTextDetails"))
                    ).alias("Codes"),
        F.array().cast("array<string>").alias("Outcomes"),
    )
    return refs


def code_tree(codebook: DataFrame, set_name: str = "Evidence map") -> DataFrame:
    """One row: the code set with each variable and its labels as children, nested as in the exchange format."""
    labels = codebook.filter(F.col("parent_id").isNotNull()).groupBy(F.col("parent_id").alias("code_id")).agg(
        F.sort_array(F.collect_list(F.struct("code_id", "label"))).alias("kids")
    )
    variables = codebook.filter(F.col("parent_id").isNull()).join(labels, "code_id", "left")
    children = F.transform(
        F.coalesce(F.col("kids"), F.array().cast("array<struct<code_id:bigint,label:string>>")),
        lambda k: F.struct(k["code_id"].alias("AttributeId"), k["label"].alias("AttributeName")),
    )
    attrs = variables.select(F.struct(
        F.col("code_id").alias("AttributeId"), F.col("variable").alias("AttributeName"),
        F.struct(children.alias("AttributesList")).alias("Attributes"),
    ).alias("a"))
    tree = F.struct(F.sort_array(F.collect_list("a")).alias("AttributesList"))
    return attrs.agg(F.array(F.struct(F.lit(set_name).alias("SetName"), tree.alias("Attributes"))).alias("CodeSets"))


def export_evidence_map(master: DataFrame, variables: list[str], out_dir: str) -> DataFrame:
    """Write ``references`` (JSON Lines) and ``codesets`` (one JSON row);
    return the references read back."""
    spark = master.sparkSession
    codebook = SY.build_codebook(master, variables)
    refs = evidence_references(master, codebook, variables)
    refs.drop("ID").write.mode("overwrite").json(os.path.join(out_dir, "references"))
    code_tree(codebook).write.mode("overwrite").json(os.path.join(out_dir, "codesets"))
    return spark.read.schema(refs.drop("ID").schema).json(os.path.join(out_dir, "references"))


# ------------------------------------------------------------ record reports

def _blank(c: str) -> Column:
    return F.coalesce(F.trim(F.col(c)), F.lit(""))


def citation(df: DataFrame) -> Column:
    """``Authors (year). Title. Source. Link``."""
    return F.format_string(
        "%s (%s). %s. %s. %s",
        _blank("authors"), F.coalesce(SY.pub_year().cast("string"), _blank("date")),
        _blank("title"), _blank("source"), _blank("link"),
    )


def record_reports(master: DataFrame, sections: list[tuple[str, list[str]]]) -> DataFrame:
    """One Markdown report per record: citation, abstract, then each section
    heading with its questions and answers (blank answers shown as '-')."""
    parts = [
        F.concat(F.lit("# "), _blank("title")),
        F.concat(F.lit("**Citation:** "), citation(master)),
        F.concat(F.lit("## Abstract\n"), F.when(_blank("abstract") == "", F.lit("No abstract available"))
                 .otherwise(_blank("abstract"))),
    ]
    for heading, questions in sections:
        lines = [F.concat(F.lit(f"- {q}: "), F.when(_blank(q) == "", F.lit("-")).otherwise(_blank(q)))
                 for q in questions]
        parts.append(F.concat_ws("\n", F.lit(f"## {heading}"), *lines))
    return master.select("ID", F.concat_ws("\n\n", *parts).alias("report"))


# --------------------------------------------------------------- browse table

NO_ABSTRACT = "No abstract available"
NO_AUTHORS = "No authors listed"


def record_view(master: DataFrame) -> DataFrame:
    """Browse table: readable column names, a clickable link, placeholders."""
    link = _blank("link")
    for sign, entity in (("&", "&amp;"), ('"', "&quot;"), ("<", "&lt;"), (">", "&gt;")):
        link = F.replace(link, F.lit(sign), F.lit(entity))
    return master.select(
        F.col("ID"),
        F.col("title").alias("Title"),
        F.when(_blank("authors") == "", F.lit(NO_AUTHORS)).otherwise(F.col("authors")).alias("Authors"),
        F.when(_blank("abstract") == "", F.lit(NO_ABSTRACT)).otherwise(F.col("abstract")).alias("Abstract"),
        F.when(link == "", F.lit("")).otherwise(
            F.format_string('<a href="%s" target="_blank">%s</a>', link, link)
        ).alias("Link"),
        F.col("date").alias("Date"),
        F.col("source").alias("Source"),
        F.col("initial_decision").alias("Initial decision"),
        F.col("expert_decision").alias("Expert decision"),
    )


# ------------------------------------------------------------ narrative report

def narrative_report(master: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
    """Ordered sections: for 'share' items the Yes share among answered
    included records, for 'comments' items the collected comments."""
    spark = master.sparkSession
    order = spark.createDataFrame(
        [(i + 1, q, h, k) for i, (q, h, k) in enumerate(items)],
        "section_no int, question string, heading string, kind string",
    )
    share_qs = [q for q, _, k in items if k == "share"]
    comment_qs = [q for q, _, k in items if k == "comments"]
    texts = []
    if share_qs:
        texts.append(SY.positive_share(master, share_qs).select(
            "question",
            F.format_string(
                "%d of %d answered records (%s) say yes.", F.col("yes"), F.col("answered"),
                F.coalesce(F.format_number(F.col("share") * 100, 1), F.lit("n/a")),
            ).alias("text"),
        ))
    if comment_qs:
        texts.append(SY.collect_comments(master, comment_qs).select(
            "question", F.when(F.col("n") == 0, F.lit("No comments.")).otherwise(F.col("comments")).alias("text")
        ))
    body = texts[0]
    for t in texts[1:]:
        body = body.unionByName(t)
    return F.broadcast(order).join(body, "question").select(
        "section_no", "question", "heading", "text"
    ).orderBy("section_no")
