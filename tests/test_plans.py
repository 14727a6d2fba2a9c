"""Physical plans: the load period reaches the Parquet scan, scans read only
the columns a report needs, dimension joins are broadcast, and no report
evaluates Python row by row."""

from __future__ import annotations

import re

import pytest

from tripstar.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


REPORTS = [
    "peak_hours", "rides_by_payment_type", "rides_by_rate_code", "trip_distance_stats", "fare_vs_distance",
    "airport_fee_split", "passenger_distribution", "avg_fare_by_passengers", "rides_by_borough",
    "fare_component_shares", "surcharge_by_hour", "top_zones", "check_foreign_keys", "duplicate_trips",
    "parse_landed_csv",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_reaches_the_scan(spark, sf_small):
    plan = _formatted(jobs.build_rides_fact(spark, sf_small))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-03-01T00:00)" in pushed
    assert "LessThan(tpep_pickup_datetime,2024-03-31T01:00)" in pushed
    assert "LessThan(tpep_dropoff_datetime,2024-03-31T01:00)" in pushed


def test_peak_hours_reads_only_needed_columns(spark, sf_small):
    schemas = _read_schemas(_formatted(jobs.peak_hours(spark, sf_small)))
    assert schemas == ["tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,ratecodeid:double"]


def test_fact_lookups_are_broadcast_semi_joins(spark, sf_small):
    df = jobs.build_rides_fact(spark, sf_small)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("BroadcastHashJoin") == 2 and "LeftSemi" in plan
    assert "ReusedExchange" in plan
    assert "SortMergeJoin" not in plan


def test_code_reports_aggregate_before_joining(spark, sf_small):
    plan = _plan(jobs.rides_by_payment_type(spark, sf_small))
    join = plan.index("BroadcastHashJoin [payment_type_id")
    assert "HashAggregate" in plan[join:]


def test_top_zones_scans_once_and_trims_per_task(spark, sf_small):
    plan = _formatted(jobs.top_zones(spark, sf_small))
    assert len(_read_schemas(plan)) == 1
    assert plan.count("WindowGroupLimit") >= 2


@pytest.fixture()
def no_auto_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_duplicates_shuffle_whole_trips_once(spark, sf_small, no_auto_broadcast):
    plan = _plan(jobs.duplicate_trips(spark, sf_small))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_next_pickups_scan_and_shuffle_trips_once(spark, sf_small, no_auto_broadcast):
    df = jobs.next_pickup_wait(spark, sf_small)
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    assert re.search(r"ReusedExchange \[location_id", plan)
    assert re.search(r"hashpartitioning\(location_id.*REPARTITION_BY_NUM", plan)  # stays in small partitions


def test_headers_are_broadcast_to_data_lines(spark, sf_small, no_auto_broadcast):
    plan = _plan(jobs.parse_landed_csv(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "hashpartitioning(source_file" not in plan


@pytest.mark.parametrize("name", ["peak_hours", "surcharge_by_hour", "rides_by_weekday", "daily_ride_counts"])
def test_bounded_reports_sort_without_range_partitioning(spark, sf_small, name):
    plan = _formatted(getattr(jobs, name)(spark, sf_small))
    assert "rangepartitioning" not in plan


def test_fare_sort_is_range_partitioned(spark, sf_small):
    assert "rangepartitioning(fare_amount" in _formatted(jobs.fare_vs_distance(spark, sf_small))
