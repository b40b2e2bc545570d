"""The daily update: repeated, further and empty days; long CSV fields; outcome counts."""

from __future__ import annotations

import datetime as dt

from litsieve.functions.formats import csv_records

DAYS = [dt.date(2026, 6, 1), dt.date(2026, 6, 2)]


HARVEST = ("source_id string, source string, harvested_at timestamp, title string, abstract string, authors string, "
           "link string, pub_date string, subject string, year int")


def _harvest(spark, year, *rows):
    """Made-up records ``(source_id, title, link)`` harvested in a year."""
    at = dt.datetime(year, 3, 1)
    return spark.createDataFrame([(k, "arXiv", at, title, "", "A", link, "2020", "", 2020) for k, title, link in rows], HARVEST)


def test_csv_fields_of_any_length():
    text = "long " * 40_000
    assert csv_records(f'a,b\n"{text}",2\n') == [{"a": [text], "b": ["2"]}]
