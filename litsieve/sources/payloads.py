"""Readers for landed source files held as rows of ``raw_payloads``.

A landed file is one row: ``payload_id, source, format, landed_at, file_name,
body``.  Reading a format happens in two layers:

1. :func:`tokenize` cuts each body into records of raw field lists
   (``fields: map<string, array<string>>``) with a small per-file tokenizer
   from :mod:`litsieve.functions.formats`, run Arrow-batched through
   ``mapInPandas``.  Files are independent, so this is a narrow map over the
   payload partitions: no shuffle, and a file never leaves its task.  A body
   that is not well formed yields one reject row instead of records.
2. Every value a record carries (joins, defaults, DOI links, years, month keys)
   is a built-in column expression on those lists.

The format filter is pushed to the Parquet scan, so a reader only touches the
payloads of its own format.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litsieve.functions import formats as FMT
from litsieve.functions.dates import month_number, normalize_date
from litsieve.functions.text import strip_edges

# Tasks get this module's functions by value, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN_SCHEMA = (
    "payload_id long, source string, file_name string, rec_no int, "
    "fields map<string, array<string>>, reason string"
)
REJECT_COLUMNS = ["payload_id", "format", "file_name", "reason"]
DOI_PREFIX = "https://doi.org/"


def _tokenize_batches(fmt: str, lenient: bool):
    """Yields the records of one file at a time, so that a batch of files never adds up in memory."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for pid, src, name, body in zip(pdf["payload_id"], pdf["source"], pdf["file_name"], pdf["body"]):
                rows = []
                records, reason = _tokenize_one(fmt, body or "", lenient)
                if reason is not None:
                    rows.append((pid, src, name, None, None, reason))
                for n, rec in enumerate(records):
                    rows.append((pid, src, name, n, rec, None))
                yield pd.DataFrame(rows, columns=["payload_id", "source", "file_name", "rec_no", "fields", "reason"])

    return run


def _tokenize_one(fmt: str, body: str, lenient: bool) -> tuple[list[dict], str | None]:
    """Records of one body, and the reason it is rejected (or None)."""
    if fmt == "bibtex":
        records, errors = FMT.bibtex_entries(body)
        if lenient:
            return records, (errors[0] if errors else None)
        return ([], errors[0]) if errors else (records, None)
    if fmt == "ris" and lenient:
        return FMT.ris_records_lenient(body), None
    if fmt not in FMT.TOKENIZERS:
        return [], f"unknown format {fmt}"
    try:
        return FMT.TOKENIZERS[fmt](body), None
    except FMT.Malformed as err:
        return [], str(err)


def tokenize(payloads: DataFrame, fmt: str, lenient: bool = False) -> DataFrame:
    """Token rows of every payload of format ``fmt``.

    Records have ``reason`` NULL; a rejected payload has one row with its
    reason and NULL fields.  With ``lenient``, BibTeX keeps the entries that
    can be delimited (and still reports the payload) and RIS ignores text
    after the last end-of-reference line.
    """
    src = payloads.filter(F.col("format") == fmt).select("payload_id", "source", "file_name", "body")
    return src.mapInPandas(_tokenize_batches(fmt, lenient), TOKEN_SCHEMA)


def records_of(tokens: DataFrame) -> DataFrame:
    return tokens.filter(F.col("reason").isNull())


def rejects_of(tokens: DataFrame, fmt: str) -> DataFrame:
    return tokens.filter(F.col("reason").isNotNull()).select(
        "payload_id", F.lit(fmt).alias("format"), "file_name", "reason"
    ).distinct()


# --------------------------------------------------------------- field access

def values(name: str) -> Column:
    """All values of a field, an empty list when the field is absent."""
    return F.coalesce(F.col("fields").getItem(name), F.array().cast("array<string>"))


def first(name: str) -> Column:
    """The first value of a field, NULL when absent."""
    return F.try_element_at(values(name), F.lit(1))


def first_or(name: str, default: str) -> Column:
    return F.coalesce(first(name), F.lit(default))


def joined(name: str, sep: str) -> Column:
    return F.array_join(values(name), sep)


def doi_link(doi: Column) -> Column:
    """DOI URL for a DOI of at least two characters not already a URL, else ''."""
    return F.when(
        (F.char_length(doi) >= 2) & ~doi.startswith("http"), F.concat(F.lit(DOI_PREFIX), doi)
    ).otherwise(F.lit(""))


def single_line(c: Column) -> Column:
    """Edge white space removed, then each newline replaced by a space."""
    return F.replace(strip_edges(c), F.lit("\n"), F.lit(" "))


# -------------------------------------------------------------------- readers

def _after(text: Column, length: int) -> Column:
    """A text without its first ``length`` characters."""
    return F.substr(text, F.lit(length + 1))


def read_dblp(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """DBLP XML dumps: one row per record element, and the rejected files."""
    tokens = tokenize(payloads, "dblp_xml")
    recs = records_of(tokens).select(
        "payload_id",
        first("key").alias("source_id"),
        joined("title", " ").alias("title"),
        joined("author", "; ").alias("authors"),
        joined("ee", " ; ").alias("link"),
        F.coalesce(
            _after(F.try_element_at(
                F.filter(values("ee"), lambda e: e.startswith(DOI_PREFIX)), F.lit(-1)
            ), len(DOI_PREFIX)),
            F.lit(""),
        ).alias("doi"),
        F.expr("try_cast(try_element_at(fields['year'], 1) AS INT)").alias("year"),
        first("mdate").alias("date"),
    ).filter(~strip_edges(F.col("title")).isin("", "Home Page"))
    return recs, rejects_of(tokens, "dblp_xml")


def read_arxiv(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """arXiv OAI-PMH harvests: one row per preprint."""
    tokens = tokenize(payloads, "arxiv_xml")
    authors = F.zip_with(
        values("forenames"), values("keyname"),
        lambda f, k: F.concat(F.coalesce(f, F.lit("$UNK")), F.lit(" "), F.coalesce(k, F.lit(""))),
    )
    affs = values("affiliation")
    recs = records_of(tokens).select(
        "payload_id",
        first("id").alias("source_id"),
        single_line(first_or("title", "")).alias("title"),
        single_line(first_or("abstract", "")).alias("abstract"),
        first_or("categories", "").alias("categories"),
        first_or("created", "").alias("created"),
        first_or("updated", "").alias("updated"),
        first_or("doi", "").alias("doi"),
        authors.alias("authors"),
        F.when(F.forall(affs, lambda a: a.isNotNull()), affs)
        .otherwise(F.array().cast("array<string>")).alias("affiliations"),
        F.concat(F.lit("https://arxiv.org/abs/"), first("id")).alias("url"),
    )
    return recs, rejects_of(tokens, "arxiv_xml")


NOT_AVAILABLE = "Not available"


def read_rss(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Preprint RSS feeds in the nine-column feed schema."""
    tokens = tokenize(payloads, "rss")
    link = first_or("link", NOT_AVAILABLE)
    recs = records_of(tokens).select(
        "payload_id",
        link.alias("source_id"),
        first_or("title", NOT_AVAILABLE).alias("title"),
        first_or("description", NOT_AVAILABLE).alias("abstract"),
        first_or("dc:creator", NOT_AVAILABLE).alias("authors"),
        link.alias("link"),
        first_or("prism:publicationDate", NOT_AVAILABLE).alias("publication_date"),
        F.lit(NOT_AVAILABLE).alias("subject"),
        F.when(link.contains("medrxiv.org"), "medRxiv").otherwise("bioRxiv").alias("server"),
    )
    return recs, rejects_of(tokens, "rss")


def read_atom(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Atom feeds: one author, dates cut at 'T', category terms as subject."""
    tokens = tokenize(payloads, "atom")
    recs = records_of(tokens).select(
        "payload_id",
        "source",
        first("id").alias("source_id"),
        first_or("title", NOT_AVAILABLE).alias("title"),
        first_or("summary", NOT_AVAILABLE).alias("abstract"),
        first_or("author", NOT_AVAILABLE).alias("authors"),
        first_or("link", NOT_AVAILABLE).alias("link"),
        F.coalesce(F.substring_index(first("published"), "T", 1), F.lit(NOT_AVAILABLE)).alias("publication_date"),
        F.coalesce(F.substring_index(first("updated"), "T", 1), F.lit(NOT_AVAILABLE)).alias("update_date"),
        F.array_join(F.filter(values("category"), lambda t: t.isNotNull()), "; ").alias("subject"),
    )
    return recs, rejects_of(tokens, "atom")


def read_solr(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """WHO search results: name/value lists pivoted to one row per document."""
    tokens = tokenize(payloads, "solr_xml")
    subject = F.replace(F.array_join(values("subjects"), "; "), F.lit("*"), F.lit(""))
    recs = records_of(tokens).select(
        "payload_id",
        first("id").alias("source_id"),
        joined("ti", "; ").alias("title"),
        joined("ab", "; ").alias("abstract"),
        joined("au", "; ").alias("authors"),
        joined("ur", "; ").alias("link"),
        subject.alias("subject"),
        first("da").alias("publication_date"),
        first("entry_date").alias("entry_date"),
    )
    return recs, rejects_of(tokens, "solr_xml")


def _trimmed(name: str) -> Column:
    return F.transform(values(name), lambda v: strip_edges(v))


def ris_title() -> Column:
    return F.coalesce(F.try_element_at(F.concat(_trimmed("T1"), _trimmed("TI")), F.lit(1)), F.lit(""))


def ris_year() -> Column:
    """The four digits that a reference's year starts with, or NULL."""
    text = strip_edges(F.coalesce(first("PY"), first("Y1"), F.lit("")))
    return F.nullif(F.regexp_extract(text, r"^(\d{4})", 1), F.lit(""))


def read_ris(payloads: DataFrame, lenient: bool = True) -> tuple[DataFrame, DataFrame]:
    """RIS exports: one row per reference ending at an ``ER  -`` line."""
    tokens = tokenize(payloads, "ris", lenient=lenient)
    doi = F.coalesce(F.try_element_at(_trimmed("DO"), F.lit(1)), F.lit(""))
    url = F.try_element_at(_trimmed("UR"), F.lit(1))
    recs = records_of(tokens).select(
        "payload_id",
        F.try_element_at(_trimmed("ID"), F.lit(1)).alias("source_id"),
        ris_title().alias("title"),
        F.coalesce(F.try_element_at(_trimmed("AB"), F.lit(1)), F.lit("")).alias("abstract"),
        F.array_join(_trimmed("A1|AU"), "; ").alias("authors"),
        doi.alias("doi"),
        F.when(doi != "", F.concat(F.lit(DOI_PREFIX), doi)).otherwise(F.coalesce(url, F.lit(""))).alias("link"),
        ris_year().cast("int").alias("year"),
        _trimmed("KW").alias("keywords"),
    )
    return recs, rejects_of(tokens, "ris")


def strip_braces(c: Column) -> Column:
    """LaTeX braces removed: '{\\' pairs first, then every remaining brace."""
    return F.regexp_replace(F.replace(c, F.lit("{\\"), F.lit("")), r"[{}]", "")


def read_bibtex(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """ACL BibTeX: one row per delimited entry; files with undelimited entries
    are reported in the rejects."""
    tokens = tokenize(payloads, "bibtex", lenient=True)
    doi = first_or("doi", "")
    year = F.expr("try_cast(try_element_at(fields['year'], 1) AS INT)")
    month = F.coalesce(month_number(first("month")), F.lit(13))
    recs = records_of(tokens).select(
        "payload_id",
        first("key").alias("source_id"),
        strip_braces(first_or("title", "")).alias("title"),
        strip_braces(first_or("abstract", "")).alias("abstract"),
        F.array_join(F.split(first_or("author", ""), " and "), "; ").alias("authors"),
        first_or("url", "").alias("url"),
        doi.alias("doi"),
        doi_link(doi).alias("doi_link"),
        year.alias("year"),
        F.when(year.isNotNull(), year * 100 + month).cast("int").alias("year_month"),
    )
    return recs, rejects_of(tokens, "bibtex")


def read_cord19(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CORD-19 metadata CSV rows (all columns as text); unreadable files are
    rejected whole."""
    tokens = tokenize(payloads, "cord19_csv")
    cols = ["cord_uid", "source_x", "title", "abstract", "authors", "doi", "url",
            "pubmed_id", "mag_id", "publish_time"]
    recs = records_of(tokens).select("payload_id", *[first(c).alias(c) for c in cols])
    return recs, rejects_of(tokens, "cord19_csv")


def cord19_id(mag_id: Column, doi: Column, cord_uid: Column) -> Column:
    """Prefixed graph ID, else DOI, else prefixed corpus ID."""
    return (
        F.when(mag_id != "", F.concat(F.lit("mag:"), mag_id))
        .when(doi != "", doi)
        .otherwise(F.concat(F.lit("cord:"), cord_uid))
    )


def _collapsed(c: Column) -> Column:
    """Edge white space removed and every inner run of it made one space."""
    return strip_edges(F.regexp_replace(c, r"\s+", " "))


def pubmed_date() -> Column:
    """YYYYMMDD of an article's issue.  An absent month or day counts as the
    first, a range starts at its first month, and a date without a year is ''."""
    free = first_or("MedlineDate", "")
    year = F.regexp_extract(F.coalesce(first("Year"), free), r"(\d{4})", 1)
    month = F.coalesce(month_number(first("Month")), month_number(F.regexp_extract(free, r"([A-Za-z]{3})", 1)), F.lit(1))
    day = F.coalesce(F.expr("try_cast(try_element_at(fields['Day'], 1) AS INT)"), F.lit(1))
    return F.when(year != "", F.concat(year, F.format_string("%02d%02d", month, day))).otherwise(F.lit(""))


def read_pubmed(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """PubMed article sets as canonical records: authors by last name (a group
    by its name), abstract parts joined, and the article's own DOI as link."""
    tokens = tokenize(payloads, "pubmed_xml")
    recs = records_of(tokens).select(
        "payload_id",
        first("pmid").alias("source_id"),
        _collapsed(first_or("title", "")).alias("title"),
        _collapsed(joined("abstract", " ")).alias("abstract"),
        joined("author", "; ").alias("authors"),
        doi_link(strip_edges(first_or("doi", ""))).alias("link"),
        pubmed_date().alias("date"),
        joined("keyword", "; ").alias("subject"),
        F.lit("PubMed").alias("source"),
    )
    return recs, rejects_of(tokens, "pubmed_xml")


def cover_date() -> Column:
    """YYYYMMDD of a result's cover date, or its text where that is no day."""
    text = first_or("prism:coverDate", NOT_AVAILABLE)
    return F.coalesce(normalize_date(text), text)


def read_scopus(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scopus and ScienceDirect result CSVs in the index schema.  Columns are
    found by name; one that a file lacks reads 'Not available'."""
    tokens = tokenize(payloads, "scopus_csv")
    doi = strip_edges(first_or("prism:doi", NOT_AVAILABLE))
    link = F.when(doi.isin("", NOT_AVAILABLE), doi).otherwise(F.concat(F.lit(DOI_PREFIX), doi))
    abstract = F.regexp_replace(strip_edges(first_or("abstract", NOT_AVAILABLE)), "^Abstract", "")
    recs = records_of(tokens).select(
        "payload_id",
        _collapsed(first_or("dc:title", NOT_AVAILABLE)).alias("title"),
        _collapsed(abstract).alias("abstract"),
        F.lit("").alias("authors"),
        link.alias("link"),
        link.alias("URL"),
        F.col("source").alias("Source"),
        doi.alias("ID"),
        cover_date().alias("publication_date"),
        F.lit("").alias("update_date"),
        F.lit("").alias("subject"),
        first("prism:coverDate").alias("uncleaned_publication_date"),
    )
    return recs, rejects_of(tokens, "scopus_csv")


def quarantine(payloads: DataFrame) -> DataFrame:
    """Every landed file that is not well formed for its declared format."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            reasons = [FMT.check(f, b or "") for f, b in zip(pdf["format"], pdf["body"])]
            out = pdf[["payload_id", "format", "file_name"]].assign(reason=reasons)
            yield out[out["reason"].notna()]

    return payloads.select("payload_id", "format", "file_name", "body").mapInPandas(
        run, "payload_id long, format string, file_name string, reason string"
    )
