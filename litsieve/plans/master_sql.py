"""Reference SQL for the screening and synthesis jobs over the master table.

Same conventions as :mod:`litsieve.plans.record_sql`: plain SQL over the
tables registered under their own names, run by the test suite with DuckDB
and compared with the Spark job's rows.  Parameters are the jobs' defaults.
"""

from __future__ import annotations

from litsieve.plans.record_sql import WS

# Base of the synthesis: expert-included records, year from q48.
INCLUDED = f"""
SELECT *, CASE WHEN regexp_matches(trim(q48, {WS}), '^[0-9]{{4}}$') THEN CAST(trim(q48, {WS}) AS INT) END AS year
FROM master_records WHERE expert_decision = 'Include'
"""

APPLY_CORRECTIONS_SQL = f"""
SELECT ID,
       trim(coalesce(initial_decision, ''), {WS}) AS initial_decision,
       trim(coalesce(expert_decision, ''), {WS}) AS expert_decision,
       CASE WHEN trim(coalesce(exclusion_reason, ''), {WS}) IN ('x', 'test', 'tbd', '-') THEN ''
            ELSE trim(coalesce(exclusion_reason, ''), {WS}) END AS exclusion_reason
FROM master_records
"""

AUDIT_MISSING_REASONS_SQL = f"""
SELECT ID, title FROM master_records
WHERE expert_decision = 'Exclude' AND (exclusion_reason IS NULL OR trim(exclusion_reason, {WS}) = '')
"""

PATCH_REASONS_SQL = """
SELECT m.ID, m.expert_decision, coalesce(p.exclusion_reason, m.exclusion_reason) AS exclusion_reason
FROM master_records m
LEFT JOIN (SELECT * FROM reason_patches WHERE expert_decision = 'Exclude') p ON m.ID = p.ID
"""

DROP_IDS_SQL = """
SELECT ID, title FROM master_records
WHERE ID NOT IN (SELECT ID FROM master_records WHERE exclusion_reason = 'Duplicate')
"""

COUNT_BY_YEAR_SQL = f"""
SELECT year, count(*) AS n FROM ({INCLUDED}) WHERE year IS NOT NULL GROUP BY year
"""

CUMULATIVE_BY_YEAR_SQL = f"""
SELECT year, n, sum(n) OVER (ORDER BY year) AS cumulative FROM ({COUNT_BY_YEAR_SQL})
"""

RATING_BY_YEAR_SQL = f"""
SELECT year, count_if(trim(q14, {WS}) = 'Yes') AS yes, count_if(trim(q14, {WS}) = 'No') AS no
FROM ({INCLUDED}) WHERE year IS NOT NULL GROUP BY year
"""

TAG_COUNTS_SQL = f"""
SELECT label, count(*) AS n FROM (
    SELECT unnest(list_filter(list_transform(string_split(q1, ', '), lambda x: trim(x, {WS})), lambda x: x <> '')) AS label
    FROM ({INCLUDED})
) GROUP BY label
"""

EXCLUSION_REASON_COUNTS_SQL = f"""
SELECT reason, n, CAST(row_number() OVER (ORDER BY n DESC, reason) AS INT) AS rank FROM (
    SELECT trim(exclusion_reason, {WS}) AS reason, count(*) AS n FROM master_records
    WHERE expert_decision = 'Exclude' AND coalesce(trim(exclusion_reason, {WS}), '') <> ''
    GROUP BY 1
)
"""

PRISMA_FLOW_SQL = """
SELECT * FROM (VALUES
    (1, 'identified', (SELECT count(*) FROM master_records)),
    (2, 'screened', (SELECT count(*) FROM master_records)),
    (3, 'abstract_excluded', (SELECT count_if(coalesce(expert_decision, '') = '') FROM master_records)),
    (4, 'full_text', (SELECT count_if(coalesce(expert_decision, '') <> '') FROM master_records)),
    (5, 'full_text_excluded', (SELECT count_if(expert_decision = 'Exclude') FROM master_records)),
    (6, 'included', (SELECT count_if(expert_decision = 'Include') FROM master_records))
) AS t(step_no, step, n)
"""

ORDER_RECORDS_SQL = f"""
SELECT ID, year, row_number() OVER (ORDER BY year NULLS LAST, ID) AS pos FROM ({INCLUDED})
"""

RECORD_LABELS_SQL = """
SELECT ID, CAST(ID AS VARCHAR) || ' - ' ||
       CASE WHEN authors IS NULL OR authors = '' THEN ''
            ELSE replace(string_split(authors, ' ')[1], ',', '') END AS label
FROM master_records
"""

LOOKUP_RECORDS_SQL = """
SELECT ID, title, authors, link, abstract FROM master_records
WHERE ID IN (1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987, 10000000)
"""

SCREENING_QUEUE_SQL = """
SELECT ID, title FROM master_records
WHERE coalesce(initial_decision, '') = 'Include' AND lower(coalesce(q12, '')) <> 'true'
"""

UPDATE_MANIFEST_SQL = """
SELECT DISTINCT file_name FROM (
    SELECT strftime(extraction_date, '%Y-%m-%d') || '_results.csv' AS file_name FROM master_records
    UNION ALL SELECT '2026-06-01_results.csv'
)
"""
