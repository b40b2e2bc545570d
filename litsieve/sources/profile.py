"""What each source's landed files hold: files, rejects, records, gaps and distinct IDs."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions.text import strip_edges
from litsieve.sources import payloads as P

# Tasks get this module's functions by value, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The fields that a profile looks at; abstracts and authors stay in the parser.
_FIELDS = {
    "title", "ti", "T1", "TI", "dc:title", "key", "id", "ID", "link", "pmid", "prism:doi", "mag_id", "doi", "cord_uid",
    "year", "PY", "Y1", "created", "published", "prism:publicationDate", "da", "publish_time", "prism:coverDate",
    "Year", "Month", "Day", "MedlineDate",
}


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each file (``rejected`` set), then one for each of its records."""
    for pdf in batches:
        for source, fmt, body in zip(pdf["source"], pdf["format"], pdf["body"]):
            records, reason = P._tokenize_one(fmt, body or "", lenient=False)
            rows = [(source, fmt, reason is not None, None)]
            rows += [(source, fmt, None, {k: v for k, v in rec.items() if k in _FIELDS}) for rec in records]
            yield pd.DataFrame(rows, columns=["source", "format", "rejected", "fields"])


def _by_format() -> dict[str, tuple[Column, Column, Column]]:
    """Title, text that holds the year, and ID of a record, as the format's reader gives them."""
    year = F.expr("try_cast(try_element_at(fields['year'], 1) AS INT)").cast("string")
    missing = P.NOT_AVAILABLE
    return {
        "dblp_xml": (P.joined("title", " "), year, P.first("key")),
        "arxiv_xml": (P.first("title"), P.first("created"), P.first("id")),
        "bibtex": (P.strip_braces(P.first_or("title", "")), year, P.first("key")),
        "ris": (P.ris_title(), P.ris_year(), strip_edges(P.first("ID"))),
        "rss": (P.first_or("title", missing), P.first("prism:publicationDate"), P.first("link")),
        "atom": (P.first_or("title", missing), F.substring_index(P.first("published"), "T", 1), P.first("id")),
        "solr_xml": (P.joined("ti", "; "), P.first("da"), P.first("id")),
        "cord19_csv": (P.first("title"), P.first("publish_time"),
                       P.cord19_id(P.first("mag_id"), P.first("doi"), P.first("cord_uid"))),
        "pubmed_xml": (P.first("title"), P.pubmed_date(), P.first("pmid")),
        "scopus_csv": (P.first("dc:title"), P.cover_date(), strip_edges(P.first("prism:doi"))),
    }


def _chosen(part: int) -> Column:
    chosen = F.lit(None).cast("string")
    for fmt, columns in _by_format().items():
        chosen = F.when(F.col("format") == fmt, columns[part]).otherwise(chosen)
    return chosen


def profile(payloads: DataFrame) -> DataFrame:
    """One row per ``source``: ``files, rejected, parsed, kept, no_year, distinct_ids``.

    Every file is parsed once, whatever its format.  Records of rejected files
    do not count; ``kept`` ones have a title other than a placeholder.
    """
    rows = payloads.select("source", "format", "body").mapInPandas(
        _parse, "source string, format string, rejected boolean, fields map<string, array<string>>")
    facts = rows.select(
        "source", "rejected", F.col("fields").isNotNull().alias("record"),
        F.coalesce(strip_edges(_chosen(0)), F.lit("")).alias("title"),
        F.coalesce(_chosen(1).rlike(r"\d{4}"), F.lit(False)).alias("dated"),
        _chosen(2).alias("id"),
    )
    untitled = F.col("title").isin("", P.NOT_AVAILABLE, "Home Page")
    known = F.col("record") & ~F.col("id").isin("", P.NOT_AVAILABLE)
    return facts.groupBy("source").agg(
        F.count("rejected").alias("files"),
        F.count_if("rejected").alias("rejected"),
        F.count_if("record").alias("parsed"),
        F.count_if(F.col("record") & ~untitled).alias("kept"),
        F.count_if(F.col("record") & ~F.col("dated")).alias("no_year"),
        F.count_distinct(F.when(known, F.col("id"))).alias("distinct_ids"),
    )
