"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same tables, on the small scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest
from compare import duckdb_rows, same_multiset

from tripstar.plans import jobs
from tripstar.plans.reference_sql import names, reference_sql

# Jobs whose result equals another query's reference SQL.
SAME_AS = {
    "load_star_schema": "build_rides_fact",
    "write_clustered_fact": "build_rides_fact",
    "redistribute_fact": "build_rides_fact",
    "write_compressed_fact": "build_rides_fact",
    "deliver_fact_to_warehouse": "build_rides_fact",
    "colocated_peak_hours": "peak_hours",
}


def _is_job(name: str) -> bool:
    fn = getattr(jobs, name, None)
    return fn is not None and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]


CHECKED = [n for n in names() if _is_job(n)] + sorted(SAME_AS)


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(data_dir, reference_sql(SAME_AS.get(name, name)))
    assert df.columns == cols
    ok, diff = same_multiset(got, want, digits=9)
    assert ok, diff


def test_calendar_matches_reference_sql(spark, sf_small):
    df = jobs.datetime_dim(spark)
    cols, want = duckdb_rows(sf_small, reference_sql("datetime_dim"))
    assert df.columns == cols
    assert same_multiset([tuple(r) for r in df.collect()], want)[0]
