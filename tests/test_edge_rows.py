"""Fact rules and the eleven reports on hand-written rows with known answers."""

from __future__ import annotations

import pytest
from edge_rows import EDGE_ROWS, PERIOD, edge_raw
from pyspark.sql import functions as F

from tripstar.functions.time import hour_key
from tripstar.operators import dimensions, fact
from tripstar.plans import reports


@pytest.fixture(scope="module")
def raw(spark):
    return edge_raw(spark)


@pytest.fixture(scope="module")
def facts(raw):
    return fact.rides_fact(raw, period=PERIOD).cache()


@pytest.fixture(scope="module")
def calendar(spark):
    return PERIOD.calendar(spark)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_calendar_both_ends_included(calendar):
    got = calendar.collect()
    assert len(got) == 721
    first = got[0]
    assert (first.datetime_id, first.hour, first.weekday) == (2023100100, 0, 6)  # a Sunday


def test_fact_keeps_the_right_rows(facts):
    assert facts.count() == sum(kept for *_, kept in EDGE_ROWS)
    row3 = facts.where("fare_amount = 20").first()
    assert (row3.pickup_datetime_id, row3.dropoff_datetime_id) == (2023100208, 2023100209)
    assert (row3.rate_code_id, row3.passenger_count, row3.airport_fee, row3.congestion_surcharge) == (1, 0, 0.0, 0.0)


def test_fact_schema(facts):
    assert facts.schema.simpleString() == (
        "struct<vendor_id:int,pickup_datetime_id:int,dropoff_datetime_id:int,pickup_location_id:int,"
        "dropoff_location_id:int,rate_code_id:int,payment_type_id:int,airport_fee:float,"
        "congestion_surcharge:float,total_amount:float,improvement_surcharge:float,tolls_amount:float,"
        "tip_amount:float,mta_tax:float,extra:float,fare_amount:float,trip_distance:float,passenger_count:int>"
    )


def test_code_dimensions_from_raw_codes(raw):
    assert rows(dimensions.rate_code_dim(raw)) == [(1, "Standard rate"), (2, "JFK")]
    assert [r[0] for r in rows(dimensions.payment_type_dim(raw))] == [0, 1, 2, 4]


def test_reports(raw, facts, calendar):
    assert rows(reports.rides_by_payment_type(facts, dimensions.payment_type_dim(raw))) == [
        (0, "Unknown", 1), (1, "Credit card", 2), (4, "Dispute", 1)
    ]
    assert rows(reports.rides_by_rate_code(facts, dimensions.rate_code_dim(raw))) == [
        (1, "Standard rate", 3), (2, "JFK", 1)
    ]
    assert rows(reports.trip_distance_stats(facts)) == [(0.0, 16.0, 5.0)]
    assert [tuple(r) for r in reports.peak_hours(facts, calendar).collect()] == [(0, 2), (8, 2), (23, 1)]
    assert [tuple(r) for r in reports.fare_vs_distance(facts).collect()] == [
        (-10.0, 5.0), (10.0, 2.0), (10.0, 2.0), (70.0, 16.0)
    ]
    assert rows(reports.airport_fee_split(facts)) == [(1, 3)]
    assert rows(reports.passenger_distribution(facts)) == [(0, 1), (1, 3), (2, 1)]
    assert [tuple(r) for r in reports.avg_fare_by_passengers(facts).collect()] == [(2, 70.0), (0, 20.0), (1, 10.0)]
    shares = reports.fare_component_shares(facts).first().asDict()
    assert shares == {
        "airport_fee_dist": 1.59, "congestion_surcharge_dist": 0.0, "tolls_amount_dist": 0.0,
        "improvement_surcharge_dist": 0.0, "mta_tax_dist": 0.0, "extra_dist": 6.36,
        "fare_amount_dist": 100.0, "tip_amount_dist": 0.0,
    }
    assert [tuple(r) for r in reports.surcharge_by_hour(facts, calendar).collect()] == [(0, 1.0, 2), (8, 2.5, 1)]


def test_borough_counts_every_matching_zone_row(spark, facts):
    # Made-up zone list: zone 1 listed twice, so its trips count twice.
    zones = spark.createDataFrame(
        [(1, "North", "Old Harbour", "Core"), (1, "North", "OLD HARBOUR", "Core"), (2, None, "Far", "Outer")],
        "location_id int, borough string, zone string, service_zone string",
    )
    assert rows(reports.rides_by_borough(facts, zones)) == [("North", 10)]


def test_empty_fact(facts, calendar):
    empty = facts.limit(0)
    assert rows(reports.trip_distance_stats(empty)) == [(None, None, None)]
    assert rows(reports.airport_fee_split(empty)) == [(None, None)]
    assert rows(reports.fare_component_shares(empty)) == [(None,) * 8]
    assert rows(reports.airport_fee_share_pct(empty)) == [(0, 0, None)]
    assert reports.peak_hours(empty, calendar).count() == 0
    assert reports.passenger_distribution(empty).count() == 0
    assert rows(reports.fare_distance_correlation(empty)) == [(0, None)]
    assert rows(reports.fare_distance_fit(empty)) == [(0, None, None)]


def test_reject_reasons(raw):
    reasons = [r.reject_reason for r in fact.classify_rows(raw, period=PERIOD).orderBy("tpep_pickup_datetime").collect()]
    assert reasons.count("outside_calendar") == 3
    assert reasons.count("rate_code_99") == 1
    assert sum(r is None for r in reasons) == 5


def test_hour_key_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",)], "t string")
        key = df.select(hour_key(F.col("t").cast("timestamp_ntz")).alias("k")).first().k
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert key == 2024031002


def test_nan_codes_are_filled(spark):
    raw = edge_raw(spark).limit(1).withColumn("ratecodeid", F.lit(float("nan"))).withColumn(
        "passenger_count", F.lit(float("nan"))
    )
    got = fact.rides_fact(raw, period=PERIOD).first()
    assert (got.rate_code_id, got.passenger_count) == (1, 0)


def test_real_cents_are_stored_as_float(spark):
    raw = edge_raw(spark).limit(1).withColumn("fare_amount", F.lit(0.1))
    got = fact.rides_fact(raw, period=PERIOD).agg(F.sum("fare_amount").alias("s")).first().s
    assert got == 0.10000000149011612


def test_daily_split_of_edge_rows(spark, tmp_path):
    import datetime as dt
    import os

    from tripstar.plans.warehouse import split_month_by_day

    path = str(tmp_path / "daily")
    rows_back = split_month_by_day(edge_raw(spark), dt.datetime(2023, 10, 1), 30, path).collect()
    assert len(rows_back) == 8
    assert len([d for d in os.listdir(path) if d.startswith("ride_date=")]) == 5


def test_bad_dimension_defects_are_reported(spark):
    from tripstar.operators import quality
    from tripstar.schemas import LOCATION_WIDTHS

    # Made-up zone list: a repeated id, a null id and a 21-character borough.
    zones = spark.createDataFrame(
        [(1, "North", "A", "Core"), (1, "North", "B", "Core"), (None, "South", "C", "Outer"),
         (2, "X" * 21, "D", "Core")],
        "location_id int, borough string, zone string, service_zone string",
    )
    keys = {(r.key_value, r.row_cnt) for r in quality.check_primary_key({"location_dim": (zones, "location_id")}).collect()}
    assert keys == {(1, 2), (None, 1)}
    rules = {(r.column_name, r.rule): r.violation_cnt for r in
             quality.check_columns(zones, "location_dim", ["location_id"], LOCATION_WIDTHS).collect()}
    assert rules[("location_id", "not_null")] == 1 and rules[("borough", "max_len")] == 1
    assert rules[("zone", "max_len")] == 0 and rules[("service_zone", "max_len")] == 0
