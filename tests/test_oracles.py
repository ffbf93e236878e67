"""Every job that has reference SQL agrees with DuckDB on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from millrace.plans import catalog
from millrace.plans.common import oracle
from tests.oracle_compare import compare

JOBS = catalog.jobs()
WITH_SQL = sorted(n for n in JOBS if os.path.exists(os.path.join(os.path.dirname(catalog.__file__), f"{n}.sql")))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_reference_sql(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.01")
    problem = compare(JOBS[name](spark, base), oracle(name), base)
    assert problem is None, f"{name}: {problem}"
