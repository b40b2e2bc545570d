"""Reference SQL for the record-cleaning, link and search-text jobs.

Each constant states, in plain SQL over the review tables registered as views
under their own names, what one job returns.  The test suite runs them with
DuckDB and compares the rows with the Spark job's.  ``WS`` is the set of
characters that count as edge white space (those of Python's ``str.strip``).
"""

from __future__ import annotations

from litsieve.functions.text import WHITESPACE

WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

BIB_KEY = "source_id, source, harvested_at"

HARVEST_ORDER_SQL = (
    "harvested_at NULLS FIRST, source NULLS FIRST, source_id NULLS FIRST, title NULLS FIRST, "
    "abstract NULLS FIRST, authors NULLS FIRST, link NULLS FIRST, pub_date NULLS FIRST"
)

EXTRACT_DOIS_SQL = f"""
SELECT {BIB_KEY},
       coalesce(substr(list_filter(string_split(link, ' ; '),
                                   lambda x: starts_with(x, 'https://doi.org/'))[-1], 17), '') AS doi_found
FROM bib_records
"""

STRIP_LATEX_SQL = f"""
SELECT {BIB_KEY},
       regexp_replace(replace(title, '{{\\', ''), '[{{}}]', '', 'g') AS title,
       regexp_replace(replace(abstract, '{{\\', ''), '[{{}}]', '', 'g') AS abstract,
       replace(regexp_replace(replace(authors, '{{\\', ''), '[{{}}]', '', 'g'), ' and ', '; ') AS authors
FROM bib_records
"""

LABEL_PREPRINT_SERVER_SQL = f"""
SELECT {BIB_KEY},
       CASE WHEN source IN ('medRxiv', 'bioRxiv') THEN
            CASE WHEN coalesce(contains(link, 'medrxiv.org'), false) THEN 'medRxiv' ELSE 'bioRxiv' END
       END AS server
FROM bib_records
"""

NORMALIZE_MISSING_SQL = f"""
SELECT {BIB_KEY},
       {", ".join(f"CASE WHEN {c} IS NULL OR {c} IN ('NA', 'nan') THEN '' ELSE {c} END AS {c}"
                  for c in ["title", "abstract", "authors", "link", "subject"])}
FROM bib_records
"""

JOIN_LISTS_SQL = f"""
SELECT {BIB_KEY}, coalesce(array_to_string(keywords, '; '), '') AS keywords_text
FROM bib_records
"""

BUILD_SEARCH_TEXT_SQL = f"""
SELECT {BIB_KEY},
       coalesce(title, '') || ' ' || coalesce(abstract, '') AS tiabs,
       coalesce(title, '') || ' ' || coalesce(abstract, '') || ' '
           || coalesce(array_to_string(keywords, ' '), '') AS tiabskw
FROM bib_records
"""


def _canon(c: str, src: str | None = None) -> str:
    src = src or c
    return (f"CASE WHEN {src} IS NULL OR trim({src}, {WS}) IN ('NA', 'nan', 'n/a', 'Not available') "
            f"THEN '' ELSE {src} END AS {c}")


HARMONIZE_RECORDS_SQL = f"""
SELECT source_id, harvested_at, {_canon("title")}, {_canon("abstract")}, {_canon("authors")},
       {_canon("link")}, {_canon("date", "pub_date")}, {_canon("subject")}, {_canon("source")}
FROM bib_records
"""

UNION_SOURCES_SQL = f"""
SELECT *, CASE source WHEN 'DBLP' THEN 1 WHEN 'arXiv' THEN 2 WHEN 'PubMed' THEN 3 WHEN 'ACL' THEN 4
          ELSE 5 END AS source_rank
FROM ({HARMONIZE_RECORDS_SQL})
"""

# The normalized link of a row, as an expression over ``link`` and ``title``.
LINK_NORM = f"""
CASE WHEN link IS NULL OR trim(replace(link, '"', ''), {WS}) IN ('', 'n/a', 'NA', 'nan', 'Not available')
     THEN 'https://www.google.com/search?q=' || replace(coalesce(title, ''), ' ', '+')
     WHEN starts_with(replace(trim(replace(link, '"', ''), {WS}), 'www.doi.org', 'doi.org'), '10')
     THEN 'https://doi.org/' || replace(trim(replace(link, '"', ''), {WS}), 'www.doi.org', 'doi.org')
     ELSE replace(trim(replace(link, '"', ''), {WS}), 'www.doi.org', 'doi.org')
END"""

NORMALIZE_LINKS_SQL = f"""
SELECT {BIB_KEY}, coalesce(title, '') AS title, {LINK_NORM} AS link_norm
FROM bib_records
"""

FIRST_PER_LINK_SQL = f"""
SELECT link_norm, source_id, source, harvested_at, title, coalesce(abstract, '') AS abstract
FROM (SELECT *, {LINK_NORM} AS link_norm FROM bib_records)
QUALIFY row_number() OVER (PARTITION BY link_norm ORDER BY {HARVEST_ORDER_SQL}) = 1
"""

MASTER_LINKS = f"SELECT DISTINCT {LINK_NORM} AS link_norm FROM master_records"

DROP_KNOWN_LINKS_SQL = f"""
SELECT {BIB_KEY}, title, link_norm
FROM (SELECT *, {LINK_NORM} AS link_norm FROM bib_records)
WHERE link_norm NOT IN ({MASTER_LINKS})
"""

ASSIGN_IDS_SQL = f"""
WITH firsts AS (
    SELECT * FROM (SELECT *, {LINK_NORM} AS link_norm FROM bib_records)
    QUALIFY row_number() OVER (PARTITION BY link_norm ORDER BY {HARVEST_ORDER_SQL}) = 1
), fresh AS (
    SELECT * FROM firsts WHERE link_norm NOT IN ({MASTER_LINKS})
)
SELECT (SELECT coalesce(max(ID), 0) FROM master_records)
           + row_number() OVER (ORDER BY {HARVEST_ORDER_SQL}) AS ID,
       link_norm, source_id, source, harvested_at, title
FROM fresh
"""

ENRICH_ABSTRACTS_SQL = f"""
SELECT b.source_id, b.source, b.harvested_at, b.doi,
       coalesce(trim(l.abstract, {WS}), '') AS abstract_enriched
FROM bib_records b
LEFT JOIN (SELECT doi, arg_min(abstract, lookup_id) AS abstract FROM abstract_lookup
           WHERE doi IS NOT NULL GROUP BY doi) l ON b.doi = l.doi
WHERE b.doi IS NOT NULL
"""

FILTER_RECENT_SQL = """
SELECT * FROM bib_records
WHERE CASE
    WHEN source = 'DBLP' THEN coalesce(year >= 2021, false)
    WHEN source = 'ACL' THEN coalesce(year * 100 + CASE
        WHEN regexp_matches(trim(month), '^[0-9]{1,2}$') AND CAST(trim(month) AS INT) BETWEEN 1 AND 12
            THEN CAST(trim(month) AS INT)
        ELSE coalesce(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct',
                                     'nov', 'dec'], lower(trim(month))),
                      list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                                     'september', 'october', 'november', 'december'], lower(trim(month))),
                      13)
        END > 202106, false)
    ELSE true
END
"""

KEYWORD_FILTER_SQL = """
SELECT * FROM bib_records
WHERE coalesce(contains(lower(title), 'mining') OR contains(lower(title), 'pico'), false)
   OR coalesce(list_has_any(keywords, ['classifier', 'Review']), false)
"""
