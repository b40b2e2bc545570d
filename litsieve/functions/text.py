"""Column expressions for cleaning record text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space at the edges of a value: the characters
# for which Python's str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-cell values that mean "no value" in harvested text.
MISSING_TOKENS = ["NA", "nan", "n/a", "Not available"]

# Same, as the reduced list that the blanking step of the master table uses.
NA_TOKENS = ["NA", "nan"]

# Length of the abstract prefix compared by the fuzzy match rule.
ABSTRACT_PREFIX = 495


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_edges(c) -> Column:
    """Remove leading and trailing white space (Unicode-aware, like str.strip)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def blank_null(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def is_missing(c, tokens=MISSING_TOKENS) -> Column:
    """True for NULL or a whole value (edges stripped) that is a missing-value token."""
    c = col_(c)
    return c.isNull() | strip_edges(c).isin(list(tokens) + [""])


def blank_missing(c, tokens=MISSING_TOKENS) -> Column:
    """'' for a missing value, else the value unchanged."""
    c = col_(c)
    return F.when(c.isNull() | strip_edges(c).isin(list(tokens)), F.lit("")).otherwise(c)


def blank_na_exact(c, tokens=NA_TOKENS) -> Column:
    """'' for NULL or an exact whole-cell token; no stripping."""
    c = col_(c)
    return F.when(c.isNull() | c.isin(list(tokens)), F.lit("")).otherwise(c)


def stripped_field(c) -> Column:
    """A search field: NULL as '' and edge white space removed."""
    return strip_edges(blank_null(c))


def title_key(c) -> Column:
    """Fuzzy-match title key: periods removed, edges stripped, lower-cased."""
    c = col_(c)
    return F.when(is_missing(c), F.lit("")).otherwise(
        F.lower(strip_edges(F.replace(c, F.lit("."), F.lit(""))))
    )


def abstract_key(c) -> Column:
    """Fuzzy-match abstract key: edges stripped, lower-cased, first 495 characters."""
    c = col_(c)
    return F.when(is_missing(c), F.lit("")).otherwise(
        F.substring(F.lower(strip_edges(c)), 1, ABSTRACT_PREFIX)
    )


def tiabs(title, abstract) -> Column:
    """Title and abstract joined by one space, NULL parts as ''."""
    return F.concat(blank_null(title), F.lit(" "), blank_null(abstract))


def join_keywords(c, sep: str = "; ") -> Column:
    """A keyword list as delimited text; '' for NULL or an empty list."""
    return F.coalesce(F.array_join(col_(c), sep), F.lit(""))
