"""Search strategies: term lists turned into Spark regex predicates.

A strategy is a small configuration table (one row per term).  Cluster 0 holds
NOT terms; clusters 1, 2, ... are OR-lists that must all match.  Each term is a
``regex`` (Java dialect with Unicode word classes), a ``near`` pair (two words
at most ``max_gap`` words apart, single spaces only), or a ``wildcard`` word
(``*`` any ending, ``?`` exactly one character).  The pattern ``*`` on its own
matches every row.

Terms are read to the driver once: the table is configuration whose size is
checked, never data that grows with the corpus.  Every term becomes one
``rlike`` so the whole strategy is evaluated inside the scan stage.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litsieve.functions.text import stripped_field, tiabs

MATCH_ALL = "*"
FIELDS = ("title", "abstract", "tiabs")


class InvalidPattern(ValueError):
    """A search term that does not compile; names the term."""


@dataclass(frozen=True)
class Term:
    term_id: int
    cluster: int
    field: str
    kind: str
    pattern: str
    term_b: str | None = None
    max_gap: int | None = None
    ordered: bool | None = None
    ignore_case: bool = False

    @property
    def match_all(self) -> bool:
        return self.kind == "regex" and self.pattern.strip() == MATCH_ALL


@dataclass
class Strategy:
    name: str
    not_terms: list[Term] = field(default_factory=list)
    clusters: dict[int, list[Term]] = field(default_factory=dict)

    @property
    def cluster_ids(self) -> list[int]:
        return sorted(self.clusters)

    @property
    def has_match_all(self) -> bool:
        return any(t.match_all for ts in self.clusters.values() for t in ts)

    def all_terms(self) -> list[Term]:
        return self.not_terms + [t for c in self.cluster_ids for t in self.clusters[c]]


def load_strategy(terms: DataFrame, strategy: str) -> Strategy:
    """Read one strategy's terms (bounded configuration) and validate them."""
    rows = terms.filter(F.col("strategy") == strategy).orderBy("term_id").collect()
    st = Strategy(strategy)
    for r in rows:
        t = Term(
            term_id=int(r["term_id"]),
            cluster=int(r["cluster"]),
            field=r["field"],
            kind=r["kind"],
            pattern=r["pattern"],
            term_b=r["term_b"],
            max_gap=None if r["max_gap"] is None else int(r["max_gap"]),
            ordered=r["ordered"],
            ignore_case=bool(r["ignore_case"]),
        )
        if t.cluster == 0:
            st.not_terms.append(t)
        else:
            st.clusters.setdefault(t.cluster, []).append(t)
    validate_terms(terms.sparkSession, st.all_terms())
    return st


def strategy_from_terms(name: str, terms: list[Term], spark: SparkSession | None = None) -> Strategy:
    st = Strategy(name)
    for t in terms:
        if t.cluster == 0:
            st.not_terms.append(t)
        else:
            st.clusters.setdefault(t.cluster, []).append(t)
    validate_terms(spark, st.all_terms())
    return st


def escape_literal(text: str) -> str:
    """Escape a literal for a Java regex: every non-word character gets a backslash."""
    return "".join(c if (c.isalnum() or c == "_" or c == " ") else "\\" + c for c in text)


def wildcard_regex(word: str) -> str:
    """A wildcard word as a whole-word regex: '*' any word ending, '?' one character."""
    parts = []
    for c in word:
        if c == "*":
            parts.append("\\w*")
        elif c == "?":
            parts.append(".")
        else:
            parts.append(escape_literal(c))
    return "(?<!\\w)" + "".join(parts) + "(?!\\w)"


def near_regex(a: str, b: str, max_gap: int, ordered: bool) -> str:
    """Word a, then 0..max_gap words, then word b, separated by single spaces."""
    gap = f"(?: \\w+){{0,{int(max_gap)}}} "
    fwd = f"(?<!\\w)(?:{a}){gap}(?:{b})(?!\\w)"
    if ordered:
        return fwd
    back = f"(?<!\\w)(?:{b}){gap}(?:{a})(?!\\w)"
    return f"{fwd}|{back}"


def term_regex(term: Term, ignore_case: bool | None = None) -> str | None:
    """The Java regex of a term, with Unicode flags; None for the match-all term."""
    if term.match_all:
        return None
    if term.kind == "regex":
        body = term.pattern
    elif term.kind == "near":
        body = near_regex(term.pattern, term.term_b or "", term.max_gap or 0, bool(term.ordered))
    elif term.kind == "wildcard":
        body = wildcard_regex(term.pattern)
    else:
        raise InvalidPattern(f"term {term.term_id}: unknown kind {term.kind!r}")
    ic = term.ignore_case if ignore_case is None else ignore_case
    return ("(?iU)" if ic else "(?U)") + body


def _java_compile(spark: SparkSession | None):
    try:
        jvm = spark._jvm if spark is not None else None
        if jvm is None:
            return None
        pattern_cls = jvm.java.util.regex.Pattern
        return pattern_cls.compile
    except Exception:
        return None


def validate_terms(spark: SparkSession | None, terms: list[Term]) -> None:
    """Compile every term up front (in the JVM when available); fail naming the term."""
    compile_ = _java_compile(spark)
    for t in terms:
        if t.field not in FIELDS:
            raise InvalidPattern(f"term {t.term_id}: unknown field {t.field!r}")
        rx = term_regex(t)
        if rx is None:
            continue
        try:
            if compile_ is not None:
                compile_(rx)
            else:
                import regex as _re

                _re.compile(rx.replace("(?iU)", "(?i)").replace("(?U)", ""))
        except Exception as exc:
            raise InvalidPattern(f"term {t.term_id}: invalid pattern {t.pattern!r}: {str(exc).splitlines()[0]}") from None


def field_columns(title="title", abstract="abstract") -> dict[str, Column]:
    """The three search fields: NULL as '', edges stripped."""
    t = F.col(title) if isinstance(title, str) else title
    a = F.col(abstract) if isinstance(abstract, str) else abstract
    return {
        "title": stripped_field(t),
        "abstract": stripped_field(a),
        "tiabs": stripped_field(tiabs(t, a)),
    }


def term_hit(term: Term, fields: dict[str, Column], ignore_case: bool | None = None) -> Column:
    rx = term_regex(term, ignore_case)
    if rx is None:
        return F.lit(True)
    return fields[term.field].rlike(rx)


def _fusable(rx: str) -> bool:
    # Back-references would renumber inside an alternation.
    import re as _re

    return _re.search(r"\\[1-9]|\\k<", rx) is None


def any_hit(terms: list[Term], fields: dict[str, Column]) -> Column:
    """OR over terms; terms on the same field with the same flags are fused into
    one alternation, so each field is scanned once per flag set."""
    if not terms:
        return F.lit(False)
    if any(t.match_all for t in terms):
        return F.lit(True)
    groups: dict[tuple[str, str], list[str]] = {}
    singles: list[Column] = []
    for t in terms:
        rx = term_regex(t)
        flags, body = rx[: rx.index(")") + 1], rx[rx.index(")") + 1:]
        if _fusable(body):
            bodies = groups.setdefault((t.field, flags), [])
            if body not in bodies:
                bodies.append(body)
        else:
            singles.append(fields[t.field].rlike(rx))
    out = None
    for (fname, flags), bodies in groups.items():
        rx = flags + "|".join(f"(?:{b})" for b in bodies)
        h = fields[fname].rlike(rx)
        out = h if out is None else (out | h)
    for h in singles:
        out = h if out is None else (out | h)
    return out


def year_in(year_col: Column, lo: int | None, hi: int | None) -> Column:
    cond = year_col.isNotNull()
    if lo is not None:
        cond = cond & (year_col >= F.lit(lo))
    if hi is not None:
        cond = cond & (year_col <= F.lit(hi))
    return cond
