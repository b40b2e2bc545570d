"""Tokenizers for landed source files.

Each tokenizer turns the body of one landed file into a list of records, and
each record into a dictionary of raw field lists (``{name: [value, ...]}``),
in document order.  They only cut the file format apart; trimming, joining,
defaults and every derived value are Spark expressions in
:mod:`litsieve.sources.payloads`.  A tokenizer raises :class:`Malformed` with a
short reason when the file is not well formed for its format.
"""

from __future__ import annotations

import csv
import html
import io
import re
import sys
import xml.parsers.expat
import xml.etree.ElementTree as ET

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Malformed(ValueError):
    """The body is not well formed for its declared format."""


# ------------------------------------------------------------------------ XML

# Entities XML itself defines; every other named entity comes from the DTD.
_XML_ENTITIES = {"amp", "lt", "gt", "quot", "apos"}
_NAMED_ENTITY = re.compile(r"&([A-Za-z][A-Za-z0-9]*);")
_DOCTYPE = re.compile(r"<!DOCTYPE[^>\[]*(\[[^\]]*\])?\s*>", re.S)


def _resolve_entity(m: re.Match) -> str:
    name = m.group(1)
    if name in _XML_ENTITIES:
        return m.group(0)
    text = html.unescape(m.group(0))
    if text == m.group(0):
        return text  # unknown entity: left for the parser to reject
    return text.replace("&", "&amp;").replace("<", "&lt;")


def parse_xml(body: str) -> ET.Element:
    """Parse with DTD named entities resolved and namespace prefixes kept as
    plain tag names (feeds use prefixes such as ``dc:`` without declaring
    them)."""
    text = _NAMED_ENTITY.sub(_resolve_entity, _DOCTYPE.sub("", body, count=1))
    text = re.sub(r"^\s*<\?xml[^>]*\?>", "", text)
    builder = ET.TreeBuilder()
    parser = xml.parsers.expat.ParserCreate()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(text, True)
        return builder.close()
    except (xml.parsers.expat.ExpatError, AssertionError, IndexError) as err:
        raise Malformed(f"not well-formed XML: {err}") from None


def _text(el: ET.Element | None) -> str | None:
    """All text of an element, inline markup removed; None when absent."""
    if el is None:
        return None
    return "".join(el.itertext())


def _texts(parent: ET.Element, path: str) -> list[str]:
    return [_text(e) for e in parent.findall(path)]


DBLP_TAGS = (
    "article", "inproceedings", "proceedings", "book", "incollection",
    "phdthesis", "mastersthesis", "www",
)


def dblp_records(body: str) -> list[dict]:
    root = parse_xml(body)
    out = []
    for el in root.iter():
        if el.tag not in DBLP_TAGS:
            continue
        out.append({
            "key": [el.get("key")],
            "mdate": [el.get("mdate")],
            "title": _texts(el, "title"),
            "author": _texts(el, "author"),
            "ee": _texts(el, "ee"),
            "year": _texts(el, "year"),
        })
    return out


def arxiv_records(body: str) -> list[dict]:
    root = parse_xml(body)
    out = []
    for el in root.iter("arXiv"):
        authors = el.findall("authors/author")
        rec = {name: _texts(el, name) for name in
               ("id", "title", "abstract", "categories", "created", "updated", "doi")}
        rec["keyname"] = [_text(a.find("keyname")) for a in authors]
        rec["forenames"] = [_text(a.find("forenames")) for a in authors]
        rec["affiliation"] = [_text(a.find("affiliation")) for a in authors]
        out.append(rec)
    return out


def rss_records(body: str) -> list[dict]:
    root = parse_xml(body)
    return [
        {name: _texts(item, name) for name in
         ("title", "description", "link", "dc:creator", "prism:publicationDate")}
        for item in root.iter("item")
    ]


def atom_records(body: str) -> list[dict]:
    root = parse_xml(body)
    out = []
    for entry in root.iter("entry"):
        rec = {name: _texts(entry, name) for name in ("id", "title", "summary", "published", "updated")}
        rec["link"] = [e.get("href") for e in entry.findall("link")]
        rec["author"] = _texts(entry, "author/name")
        rec["category"] = [e.get("term") for e in entry.findall("category")]
        out.append(rec)
    return out


SOLR_LABELLED = ("db", "cp", "type", "fo")


def solr_records(body: str) -> list[dict]:
    root = parse_xml(body)
    out = []
    for doc in root.iter("doc"):
        rec: dict[str, list] = {"subjects": []}
        for child in doc:
            name = child.get("name")
            if child.tag == "arr":
                values = _texts(child, "str")
                rec.setdefault(name, []).extend(values)
                if name == "mh" or name in SOLR_LABELLED:
                    rec["subjects"].extend(v if name == "mh" else f"{name}: {v}" for v in values)
            elif child.tag == "str":
                rec.setdefault(name, []).append(_text(child))
        out.append(rec)
    return out


def pubmed_records(body: str) -> list[dict]:
    """Articles of a PubMed set.  Identifiers of cited works lie deeper and are not read."""
    out = []
    for el in parse_xml(body).iter("PubmedArticle"):
        article = "MedlineCitation/Article"
        issued = f"{article}/Journal/JournalIssue/PubDate"
        ids = el.findall("PubmedData/ArticleIdList/ArticleId")
        authors = el.findall(f"{article}/AuthorList/Author")
        names = [_text(a.find("LastName")) or _text(a.find("CollectiveName")) for a in authors]
        out.append({
            "pmid": _texts(el, "MedlineCitation/PMID"),
            "title": _texts(el, f"{article}/ArticleTitle"),
            "abstract": _texts(el, f"{article}/Abstract/AbstractText"),
            "author": [name for name in names if name],
            "keyword": _texts(el, "MedlineCitation/KeywordList/Keyword"),
            "doi": [_text(e) for e in ids if e.get("IdType") == "doi"],
            **{part: _texts(el, f"{issued}/{part}") for part in ("Year", "Month", "Day", "MedlineDate")},
        })
    return out


# ------------------------------------------------------------------------ RIS

_RIS_LINE = re.compile(r"^([A-Z][A-Z0-9])  -(?: (.*))?$")
_RIS_END = re.compile(r"^ER  -\s*$")


def ris_records(body: str) -> list[dict]:
    """References end at an ``ER  -`` line; trailing text is no reference."""
    lines = body.splitlines()
    out, rec, tail_tags = [], {}, False
    for line in lines:
        if _RIS_END.match(line):
            out.append(rec)
            rec, tail_tags = {}, False
            continue
        m = _RIS_LINE.match(line)
        if m:
            rec.setdefault(m.group(1), []).append(m.group(2) or "")
            if m.group(1) in ("A1", "AU"):
                rec.setdefault("A1|AU", []).append(m.group(2) or "")
            tail_tags = True
    if tail_tags:
        raise Malformed("tag lines after the last ER line")
    return out


def ris_records_lenient(body: str) -> list[dict]:
    try:
        return ris_records(body)
    except Malformed:
        return ris_records(body[: _last_end(body)])


def _last_end(body: str) -> int:
    last = 0
    for m in re.finditer(r"(?m)^ER  -[ \t]*$", body):
        last = m.end()
    return last


# --------------------------------------------------------------------- BibTeX

_ENTRY_START = re.compile(r"@(\w+)\s*\{\s*([^,\s]*)\s*,")
_FIELD_NAME = re.compile(r"\s*([A-Za-z][\w-]*)\s*=\s*")


def _balanced(text: str, start: int, close: str) -> int:
    """Index just past the closing delimiter of a value starting at ``start``."""
    depth = 0
    i = start
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            i += 2
            continue
        if ch == "{":
            depth += 1
        elif ch == "}":
            if depth == 0:
                if close == "}":
                    return i + 1
                raise Malformed("unbalanced braces")
            depth -= 1
        elif ch == close and depth == 0 and close == "\"":
            return i + 1
        i += 1
    raise Malformed("entry not closed")


def _bibtex_entry(body: str, pos: int) -> tuple[dict, int]:
    m = _ENTRY_START.match(body, pos)
    if not m:
        raise Malformed("entry header not delimited")
    rec = {"key": [m.group(2)], "entry_type": [m.group(1).lower()]}
    i = m.end()
    while True:
        while i < len(body) and body[i] in " \t\r\n,":
            i += 1
        if i >= len(body):
            raise Malformed("entry not closed")
        if body[i] == "}":
            return rec, i + 1
        fm = _FIELD_NAME.match(body, i)
        if not fm:
            raise Malformed("field not delimited")
        name = fm.group(1).lower()
        i = fm.end()
        if i < len(body) and body[i] == "{":
            end = _balanced(body, i + 1, "}")
            value = body[i + 1:end - 1]
        elif i < len(body) and body[i] == '"':
            end = _balanced(body, i + 1, '"')
            value = body[i + 1:end - 1]
        else:
            vm = re.compile(r"[^,}\s]*").match(body, i)
            end = vm.end()
            value = vm.group(0)
        rec.setdefault(name, []).append(value)
        i = end


def bibtex_entries(body: str) -> tuple[list[dict], list[str]]:
    """Entries that can be delimited, and a reason for each that cannot."""
    out, errors = [], []
    starts = [m.start() for m in re.finditer(r"(?m)^\s*@", body)]
    for n, start in enumerate(starts):
        at = body.index("@", start)
        stop = starts[n + 1] if n + 1 < len(starts) else len(body)
        try:
            rec, end = _bibtex_entry(body[:stop], at)
            out.append(rec)
        except Malformed as err:
            errors.append(str(err))
    return out, errors


def bibtex_records(body: str) -> list[dict]:
    records, errors = bibtex_entries(body)
    if errors:
        raise Malformed(errors[0])
    return records


# ------------------------------------------------------------------------ CSV

def csv_records(body: str) -> list[dict]:
    """Header CSV with quoted fields; every data row must match the header.
    A byte-order mark before the header is no part of it."""
    body = body.removeprefix("\ufeff")
    csv.field_size_limit(sys.maxsize)  # a field may be as long as its file
    reader = csv.reader(io.StringIO(body, newline=""), strict=True)
    try:
        rows = list(reader)
    except csv.Error as err:
        raise Malformed(f"CSV: {err}") from None
    if not rows:
        return []
    if body.count('"') % 2:
        raise Malformed("CSV: unclosed quote")
    header = rows[0]
    out = []
    for n, row in enumerate(rows[1:], start=2):
        if not row:
            continue
        if len(row) != len(header):
            raise Malformed(f"CSV: row {n} has {len(row)} fields, header has {len(header)}")
        out.append({name: [value] for name, value in zip(header, row)})
    return out


TOKENIZERS = {
    "dblp_xml": dblp_records,
    "arxiv_xml": arxiv_records,
    "rss": rss_records,
    "atom": atom_records,
    "solr_xml": solr_records,
    "ris": ris_records,
    "bibtex": bibtex_records,
    "cord19_csv": csv_records,
    "pubmed_xml": pubmed_records,
    "scopus_csv": csv_records,
}


def check(fmt: str, body: str) -> str | None:
    """None when the body is well formed for ``fmt``, else the reason."""
    tokenizer = TOKENIZERS.get(fmt)
    if tokenizer is None:
        return f"unknown format {fmt}"
    try:
        tokenizer(body)
    except Malformed as err:
        return str(err)
    return None
