"""Fill-in-the-middle examples against plain Python, and exact ways back."""

from __future__ import annotations

import hashlib
import re

import pytest

from litsieve.llm.fill_middle import Markers, fill_in_middle, restore_texts

TEXTS = ["one\ntwo\nthree\n", "no newline", "", None, "\n\n\n", "é\n漢字\n𝒳y\nlast", "a <P> b\nc", "<\nS>\n<S\n>", "x\r\ny\r\n",
         "ends with <P", ">\nbegins oddly", "é" * 70_000 + "\n𝒳" * 9, "one\ntwo\nthree\n"]


def _example(doc_id, text, unit):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<P>|<S>|<M>", text) or h[2] % 100 >= 80:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "character"])
def test_examples_equal_plain_python(spark, unit):
    rows = [(100 * k + j, text, "x") for k in range(12) for j, text in enumerate(TEXTS)] + [(None, "a\nb\nc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    got = {r["doc_id"]: r for r in restore_texts(fill_in_middle(docs, unit, percent=80)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        assert tuple(got[doc_id])[1:6] == _example(doc_id, text, unit), (doc_id, text)
        assert got[doc_id]["restored"] == (text or "")
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}


def test_empty_table_and_markers(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    own = Markers("[pre]", "[suf]", "[mid]")
    docs = spark.createDataFrame([("a", "x\ny\nz"), ("b", "[mid]")], "key string, body string")
    made = restore_texts(fill_in_middle(docs, markers=own, id_col="key", text_col="body"), own)
    assert [r["restored"] for r in made.orderBy("key").collect()] == ["x\ny\nz", "[mid]"]
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=Markers("<<", "<S>", "<M>"))
