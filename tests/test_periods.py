"""Load periods: jobs over other months, calendars longer than a given period,
strict CSV fields and lossless landing files. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripstar.operators.fact import Period, rides_fact
from tripstar.plans import jobs, warehouse
from tripstar.schemas import LANDED_TRIP_SCHEMA, RAW_TRIP_COLUMNS
from tripstar.sources import landed
from tripstar.sources.tables import trip_records


def test_reports_of_another_month(spark, sf_small, tmp_path):
    month = F.make_dt_interval(days=F.lit(31))
    raw = trip_records(spark, sf_small)
    moved = raw.withColumns({c: F.col(c) + month for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})
    moved.select(*LANDED_TRIP_SCHEMA.names).write.parquet(f"{tmp_path}/trip_records.parquet")
    april = Period(dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1))
    assert jobs.peak_hours(spark, str(tmp_path), april).collect() == jobs.peak_hours(spark, sf_small).collect()


def test_a_longer_calendar_loses_no_row(spark, sf_small):
    raw = trip_records(spark, sf_small)
    longer = Period(dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 2))
    expected = rides_fact(raw, period=longer).count()
    assert rides_fact(raw, calendar=longer.calendar(spark), period=jobs.DEFAULT_PERIOD).count() == expected
    assert expected > rides_fact(raw, period=jobs.DEFAULT_PERIOD).count()


GOOD = "1,2024-03-05 08:00:00,2024-03-05 08:10:00,1.0,1.5,1.0,{flag},{zone},24,1,9.5,0,0.5,0,0,1,11,0,0"


@pytest.mark.parametrize("zone,flag,good", [
    ("249", "N", True), ('"249"', '"N,Y"', True), ("249", '"a""b"', True),
    ('"249"9', "N", False), ('"24"x', "N", False), ("249\r", "N", False), ("249", '"N"x', False), ("249", 'N"', False),
])
def test_fields_parse_whole_or_not_at_all(spark, zone, flag, good):
    lines = [("f", 1, ",".join(RAW_TRIP_COLUMNS)), ("f", 2, GOOD.format(zone=zone, flag=flag))]
    df = spark.createDataFrame(lines, "source_file string, line_number bigint, line string")
    assert (landed.parse_landed_csv(df).count(), landed.csv_load_errors(df).count()) == ((1, 0) if good else (0, 1))


def test_landing_files_keep_every_string(spark, sf_small, tmp_path):
    values = [" Y", "Y ", "", None, 'a"b', '"', "a,b", "two\nlines", "back\\slash", "'"]
    row = trip_records(spark, sf_small).where("tpep_pickup_datetime BETWEEN '2024-03-02' AND '2024-03-20'").limit(1)
    flags = F.explode(F.array(*[F.lit(v) for v in values]))
    split = warehouse.split_month_by_day(row.withColumn("store_and_fwd_flag", flags), dt.datetime(2024, 3, 1), 30, f"{tmp_path}/daily")
    assert sorted(map(repr, (r["store_and_fwd_flag"] for r in split.collect()))) == sorted(map(repr, values))
