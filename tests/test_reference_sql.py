"""Every job with reference SQL returns exactly the rows of that SQL.

The SQL states the silver, gold and query logic plainly in DuckDB over the raw
tables; the jobs use distributed rewrites (struct aggregates instead of
windows, telescoped gaps, offset-based surrogate keys), so agreement checks
those rewrites.  Run on the regular tables and on the odd ones, which carry
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import as_multiset, diff_report, duckdb_over, duckdb_rows, spark_rows
from ledgerline.operators.sql import reference_sql, reference_sql_names
from ledgerline.plans import jobs

NAMES = reference_sql_names()


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duckdb_over(sf001)), "odd": (odd, duckdb_over(odd))}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, connections, name, dataset):
    folder, con = connections[dataset]
    expected_cols, expected = duckdb_rows(con, reference_sql(name))
    actual_cols, actual = spark_rows(getattr(jobs, name)(spark, folder))
    assert actual_cols == expected_cols
    e, a = as_multiset(expected), as_multiset(actual)
    assert e == a, diff_report(e, a)


def test_every_reference_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, n)]
    assert not missing
