"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from tablesmith.jobs import catalog, extracts, filings, metrics, people, plates, sales

MODULES = [catalog, sales, plates, people, extracts, metrics, filings]

CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and isinstance(getattr(m, name), str)]


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, small_dir, module, job):
    df = getattr(module, job)(spark, small_dir)
    assert_same_rows(df, duck(small_dir), getattr(module, job.upper() + "_SQL"))


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, module, job):
    df = getattr(module, job)(spark, odd_dir)
    assert_same_rows(df, duck(odd_dir), getattr(module, job.upper() + "_SQL"))
