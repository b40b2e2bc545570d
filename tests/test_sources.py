"""Readers of landed files, on small payloads built here (all made up for the
test), including malformed files that must land in the rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from litsieve.functions import formats as FMT
from litsieve.sources import payloads as P
from litsieve.sources.profile import profile
from litsieve.tables import read_table

SCHEMA = "payload_id long, source string, format string, landed_at timestamp, file_name string, body string"

DBLP = """<?xml version="1.0" encoding="ISO-8859-1"?>
<!DOCTYPE dblp SYSTEM "dblp.dtd">
<dblp>
<article key="journals/x/1" mdate="2021-02-03"><author>M&uuml;ller, A.</author><author>Li, B.</author>
<title>Screening with <i>deep</i> models</title><title>Part two</title><year>2020</year><year>1999</year>
<ee>http://example.org/1</ee><ee>https://doi.org/10.1/AbC</ee></article>
<www key="homepages/x" mdate="2020-01-01"><title>Home Page</title></www>
<mastersthesis key="theses/y" mdate="2019-05-05"><author>Ng, C.</author><title>A thesis</title><year>n/a</year></mastersthesis>
</dblp>"""

ARXIV = """<OAI-PMH><ListRecords><record><metadata><arXiv><id>2101.00100</id><created>2021-01-01</created>
<authors><author><keyname>Roe</keyname><forenames>J.</forenames><affiliation>Inst</affiliation></author>
<author><keyname>Poe</keyname></author></authors>
<title>  A title
  on two lines  </title><categories>cs.CL</categories><abstract>
 Text.  </abstract></arXiv></metadata></record></ListRecords></OAI-PMH>"""

RSS = """<rss version="2.0"><channel><item><title>T1</title><description>D1</description>
<link>https://www.medrxiv.org/content/1v1</link><dc:creator>A, B.; C, D.</dc:creator>
<prism:publicationDate>2022-01-02</prism:publicationDate></item>
<item><title>T2</title><link>https://www.biorxiv.org/content/2v1</link></item></channel></rss>"""

RIS = """TY  - JOUR
T1  - First title
AU  - One, A.
A1  - Two, B.
DO  - 10.9/x
PY  - 2024//
KW  - alpha
KW  - beta
ID  - 7
ER  - 

TY  - JOUR
TI  - Second
UR  - https://example.org/2
Y1  - 2019-03-01
ID  - 8
ER  - 
TY  - JOUR
T1  - cut short"""

BIBTEX = """@inproceedings{k1,
    title = "{{Nested} braces {\\'e}t\\'e}",
    author = "Doe, J. and Roe, R.",
    month = sep,
    year = "2020",
    doi = "10.5/z",
}

@inproceedings{k2,
    title = {Plain},
    year = "n.d.",
}

@inproceedings{k3,
    title = "never closed,
"""

CSV = 'cord_uid,source_x,title,abstract,authors,doi,url,pubmed_id,mag_id,publish_time\n' \
      'c1,PMC,"Quoted, ""title""","multi\nline",A,,u,,,2020-05-01\n' \
      'c2,WHO,T2,,B,10.1/q,,,99,2020\n'


def _payloads(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i + 1, src, fmt, t, f"{fmt}/{i}.x", body) for i, (src, fmt, body) in enumerate(rows)], SCHEMA
    )


def test_dblp_records_and_rejects(spark):
    df = _payloads(spark, [("DBLP", "dblp_xml", DBLP), ("DBLP", "dblp_xml", DBLP[:200])])
    recs, rejects = P.read_dblp(df)
    got = {r["source_id"]: r for r in recs.collect()}
    assert set(got) == {"journals/x/1", "theses/y"}
    a = got["journals/x/1"]
    assert a["title"] == "Screening with deep models Part two"
    assert a["authors"] == "Müller, A.; Li, B."
    assert a["link"] == "http://example.org/1 ; https://doi.org/10.1/AbC"
    assert a["doi"] == "10.1/AbC" and a["year"] == 2020 and a["date"] == "2021-02-03"
    assert got["theses/y"]["year"] is None and got["theses/y"]["doi"] == ""
    assert [r["payload_id"] for r in rejects.collect()] == [2]


def test_arxiv_keeps_ids_as_text(spark):
    recs, _ = P.read_arxiv(_payloads(spark, [("arXiv", "arxiv_xml", ARXIV)]))
    (r,) = recs.collect()
    assert r["source_id"] == "2101.00100"
    assert r["title"] == "A title   on two lines"
    assert r["abstract"] == "Text."
    assert r["authors"] == ["J. Roe", "$UNK Poe"]
    assert r["affiliations"] == []
    assert r["url"] == "https://arxiv.org/abs/2101.00100"


def test_rss_defaults_and_server(spark):
    recs, rejects = P.read_rss(_payloads(spark, [("medRxiv", "rss", RSS)]))
    got = sorted(recs.collect(), key=lambda r: r["title"])
    assert [r["server"] for r in got] == ["medRxiv", "bioRxiv"]
    assert got[1]["abstract"] == "Not available" and got[1]["authors"] == "Not available"
    assert got[0]["publication_date"] == "2022-01-02"
    assert rejects.count() == 0


def test_ris_references(spark):
    recs, _ = P.read_ris(_payloads(spark, [("RIS", "ris", RIS)]))
    got = {r["source_id"]: r for r in recs.collect()}
    assert set(got) == {"7", "8"}
    assert got["7"]["authors"] == "One, A.; Two, B."
    assert got["7"]["link"] == "https://doi.org/10.9/x" and got["7"]["year"] == 2024
    assert got["7"]["keywords"] == ["alpha", "beta"]
    assert got["8"]["title"] == "Second" and got["8"]["link"] == "https://example.org/2"
    assert got["8"]["year"] == 2019 and got["8"]["abstract"] == ""
    assert FMT.check("ris", RIS) is not None


def test_bibtex_entries_and_rejects(spark):
    recs, rejects = P.read_bibtex(_payloads(spark, [("ACL", "bibtex", BIBTEX)]))
    got = {r["source_id"]: r for r in recs.collect()}
    assert set(got) == {"k1", "k2"}
    assert got["k1"]["title"] == "Nested braces 'et\\'e"
    assert got["k1"]["authors"] == "Doe, J.; Roe, R."
    assert got["k1"]["year_month"] == 202009 and got["k1"]["doi_link"] == "https://doi.org/10.5/z"
    assert got["k2"]["year"] is None and got["k2"]["year_month"] is None
    assert [r["payload_id"] for r in rejects.collect()] == [1]


def test_cord19_quoted_fields(spark):
    recs, rejects = P.read_cord19(_payloads(spark, [("CORD-19", "cord19_csv", CSV),
                                                    ("CORD-19", "cord19_csv", CSV + 'c3,"open\n')]))
    got = {r["cord_uid"]: r for r in recs.collect()}
    assert got["c1"]["title"] == 'Quoted, "title"' and got["c1"]["abstract"] == "multi\nline"
    assert [r["payload_id"] for r in rejects.collect()] == [2]


@pytest.mark.parametrize("fmt,body", [("atom", "<feed><entry><title>x</title></feed>"),
                                      ("solr_xml", "<response><doc><arr name='ti'><str>x</str></arr>"),
                                      ("bibtex", "@article{k, title = {open}"),
                                      ("cord19_csv", "a,b\n1,2,3\n")])
def test_quarantine_names_malformed_files(spark, fmt, body):
    out = P.quarantine(_payloads(spark, [("S", fmt, body)])).collect()
    assert len(out) == 1 and out[0]["reason"]


PUBMED = """<?xml version="1.0" encoding="UTF-8"?>
<PubmedArticleSet><PubmedArticle><MedlineCitation><PMID Version="1">11</PMID>
<DateRevised><Year>2025</Year><Month>01</Month><Day>02</Day></DateRevised>
<Article><Journal><JournalIssue><PubDate><Year>2020</Year><Month>Feb</Month><Day>7</Day></PubDate></JournalIssue></Journal>
<ArticleTitle>Effects of <i>x</i>
 on &#945;</ArticleTitle><Abstract><AbstractText Label="AIM">One.</AbstractText>
<AbstractText Label="END">Two.</AbstractText></Abstract>
<AuthorList><Author><LastName>Roe</LastName><ForeName>J.</ForeName></Author>
<Author><CollectiveName>The Group</CollectiveName></Author></AuthorList></Article>
<KeywordList><Keyword>alpha</Keyword><Keyword>beta</Keyword></KeywordList></MedlineCitation>
<PubmedData><ArticleIdList><ArticleId IdType="pubmed">11</ArticleId><ArticleId IdType="doi">10.1/own</ArticleId></ArticleIdList>
<ReferenceList><Reference><ArticleIdList><ArticleId IdType="doi">10.1/cited</ArticleId></ArticleIdList></Reference></ReferenceList>
</PubmedData></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID>12</PMID><Article><Journal><JournalIssue><PubDate>
<MedlineDate>2019 Mar-Dec</MedlineDate></PubDate></JournalIssue></Journal><ArticleTitle/></Article></MedlineCitation>
<PubmedData><ReferenceList><Reference><ArticleIdList><ArticleId IdType="doi">10.1/cited</ArticleId></ArticleIdList></Reference>
</ReferenceList></PubmedData></PubmedArticle></PubmedArticleSet>"""

SCOPUS = '\ufeffdc:identifier,dc:title,prism:coverDate,prism:doi,pii,abstract\r\n' \
         'S:1,"A ""quoted"",\r\ntitle",2024-05-03,10.2/a,,"Abstract  Some\n text"\r\n' \
         'S:2,Second,2023,,,\r\n'
SCIENCE_DIRECT = 'dc:identifier,dc:title,load-date,prism:coverDate,pii\nS:3,Third,2025-01-01,,P1\n'


def test_pubmed_articles(spark):
    recs, rejects = P.read_pubmed(_payloads(spark, [("PubMed", "pubmed_xml", PUBMED), ("PubMed", "pubmed_xml", PUBMED[:-30])]))
    got = [tuple(r)[1:] for r in recs.orderBy("source_id").collect()]
    assert got == [
        ("11", "Effects of x on α", "One. Two.", "Roe; The Group", "https://doi.org/10.1/own", "20200207", "alpha; beta", "PubMed"),
        ("12", "", "", "", "", "20190301", "", "PubMed"),
    ]
    assert [r["payload_id"] for r in rejects.collect()] == [2]


def test_scopus_results(spark):
    long = "w " * 100_000
    recs, rejects = P.read_scopus(_payloads(spark, [
        ("Scopus", "scopus_csv", SCOPUS), ("ScienceDirect", "scopus_csv", SCIENCE_DIRECT),
        ("Scopus", "scopus_csv", SCOPUS + 'S:4,"open'), ("Scopus", "scopus_csv", f'dc:title,abstract\nLong,"{long}"\n')]))
    columns = ["title", "abstract", "link", "Source", "ID", "publication_date"]
    got = {r["title"]: tuple(r)[1:] for r in recs.select(columns).collect()}
    assert got.pop("Long")[0] == long.strip()
    assert got == {
        'A "quoted", title': ("Some text", "https://doi.org/10.2/a", "Scopus", "10.2/a", "20240503"),
        "Second": ("", "", "Scopus", "", "2023"),
        "Third": ("Not available", "Not available", "ScienceDirect", "Not available", ""),
    }
    assert [r["payload_id"] for r in rejects.collect()] == [3]


def test_profile_counts_by_source(spark):
    rows = _payloads(spark, [
        ("DBLP", "dblp_xml", DBLP), ("DBLP", "dblp_xml", DBLP[:200]), ("medRxiv", "rss", RSS), ("arXiv", "arxiv_xml", ARXIV),
        ("CORD-19", "cord19_csv", CSV), ("CORD-19", "cord19_csv", CSV), ("RIS", "ris", RIS), ("PubMed", "pubmed_xml", PUBMED),
        ("Scopus", "scopus_csv", SCOPUS), ("Empty", "cord19_csv", ""), ("ACL", "bibtex", BIBTEX)])
    got = {r["source"]: tuple(r)[1:] for r in profile(rows).collect()}
    assert got == {  # files, rejected, parsed, kept, no_year, distinct_ids
        "DBLP": (2, 1, 3, 2, 2, 3),
        "medRxiv": (1, 0, 2, 2, 1, 2),
        "arXiv": (1, 0, 1, 1, 0, 1),
        "CORD-19": (2, 0, 4, 4, 0, 2),
        "RIS": (1, 1, 0, 0, 0, 0),
        "PubMed": (1, 0, 2, 1, 0, 2),
        "Scopus": (1, 0, 2, 2, 0, 1),
        "Empty": (1, 0, 0, 0, 0, 0),
        "ACL": (1, 1, 0, 0, 0, 0),
    }


def test_profile_agrees_with_the_readers(spark, sf001):
    raw, index = (read_table(spark, sf001, t) for t in ("raw_payloads", "index_payloads"))
    got = {r["source"]: r for r in profile(raw.unionByName(index)).collect()}
    assert sum(r["files"] for r in got.values()) == raw.count() + index.count()
    articles, _ = P.read_pubmed(index)
    assert got["PubMed"]["parsed"] == articles.count() + _in_good_files(P.read_solr, raw, "PubMed")
    assert got["PubMed"]["distinct_ids"] == articles.select("source_id").distinct().count()
    entries, rejects = P.read_bibtex(raw)
    whole = entries.join(rejects, "payload_id", "left_anti")
    assert got["ACL"]["parsed"] == whole.count()
    assert got["ACL"]["no_year"] == whole.where("year is null").count()


def _in_good_files(reader, payloads, source):
    return reader(payloads.where(f"source = '{source}'"))[0].count()
