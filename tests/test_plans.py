"""Physical plans: no all-pairs join in the similarity join, no Python in the search."""

from __future__ import annotations

import os

from litsieve.plans import search_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_is_one_narrow_filter_without_python(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(search_jobs.systematic_search_job(spark, root))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters" in plan or "year" in plan
