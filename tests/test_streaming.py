"""Incremental loads: files landing in waves, reruns with nothing new, late
files and a replayed micro-batch all end with each file counted once."""

from __future__ import annotations

import os

import pytest
from compare import same_multiset
from pyspark.sql import functions as F

from tripstar.plans import jobs
from tripstar.schemas import LANDED_LINE_SCHEMA
from tripstar.sources import landed
from tripstar.sources.tables import CSV_TIMESTAMP_FORMAT, landed_lines, trip_records
from tripstar.streaming import incremental


def rows(df):
    return [tuple(r) for r in df.collect()]


def land_csv(trips, landing):
    (
        trips.write.mode("append")
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .partitionBy("source_file")
        .csv(landing)
    )


@pytest.fixture(scope="module")
def waves(spark, sf_small):
    """The small trip table in two groups of whole files, early and late."""
    trips = trip_records(spark, sf_small)
    cut = trips.agg(F.percentile_approx(F.unix_micros(F.col("file_landed_at").cast("timestamp")), 0.5)).first()[0]
    landed_at = F.unix_micros(F.col("file_landed_at").cast("timestamp"))
    return trips.where(landed_at <= cut), trips.where(landed_at > cut)


def _load(spark, root):
    return incremental.incremental_fact_load(
        spark, f"{root}/landing", f"{root}/fact", f"{root}/checkpoint",
        calendar=jobs.DEFAULT_PERIOD.calendar, period=jobs.DEFAULT_PERIOD,
    )


def test_incremental_fact_load(spark, sf_small, scratch, waves):
    early, late = waves
    land_csv(early, f"{scratch}/landing")
    first = rows(_load(spark, scratch))
    assert same_multiset(first, rows(jobs.fact.rides_fact(early, period=jobs.DEFAULT_PERIOD)))[0]
    assert len(rows(_load(spark, scratch))) == len(first)  # nothing new, nothing added
    land_csv(late, f"{scratch}/landing")
    everything = rows(_load(spark, scratch))
    assert same_multiset(everything, rows(jobs.build_rides_fact(spark, sf_small)))[0]

    # A crash after the write and before the commit: drop the last commit and rerun.
    commits = f"{scratch}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    replayed = rows(_load(spark, scratch))
    assert same_multiset(replayed, everything)[0]


def test_hourly_stream_equals_peak_hours(spark, sf_small, scratch, waves):
    early, late = waves
    args = (f"{scratch}/landing", f"{scratch}/hourly", f"{scratch}/checkpoint")
    land_csv(early, f"{scratch}/landing")
    incremental.hourly_rides_stream(spark, *args, calendar=jobs.DEFAULT_PERIOD.calendar, period=jobs.DEFAULT_PERIOD)
    land_csv(late, f"{scratch}/landing")
    got = incremental.hourly_rides_stream(
        spark, *args, calendar=jobs.DEFAULT_PERIOD.calendar, period=jobs.DEFAULT_PERIOD
    )
    want = rows(jobs.peak_hours(spark, sf_small))
    assert rows(got) == want
    restarted = incremental.hourly_rides_stream(
        spark, *args, calendar=jobs.DEFAULT_PERIOD.calendar, period=jobs.DEFAULT_PERIOD
    )
    assert rows(restarted) == want  # a restart with no new file recounts nothing


def test_incremental_csv_ingest(spark, sf_small, scratch):
    lines = landed_lines(spark, sf_small)
    files = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    half = set(files[: len(files) // 2])
    first = lines.where(F.col("source_file").isin(*half))
    rest = lines.where(~F.col("source_file").isin(*half))
    landing = f"{scratch}/landing"
    args = (landing, f"{scratch}/raw", f"{scratch}/quarantine", f"{scratch}/checkpoint")
    first.write.mode("append").partitionBy("source_file").parquet(landing)
    incremental.incremental_csv_ingest(spark, *args)
    rest.write.mode("append").partitionBy("source_file").parquet(landing)
    raw = rows(incremental.incremental_csv_ingest(spark, *args))
    raw_again = rows(incremental.incremental_csv_ingest(spark, *args))
    assert same_multiset(raw, rows(landed.parse_landed_csv(lines)))[0]
    assert len(raw_again) == len(raw)

    # A crash after both writes and before the commit: drop the last commit and rerun.
    commits = f"{scratch}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    replayed = rows(incremental.incremental_csv_ingest(spark, *args))
    assert same_multiset(replayed, raw)[0]
    errors = rows(incremental.read_quarantine(spark, f"{scratch}/quarantine"))
    assert same_multiset(errors, rows(landed.csv_load_errors(lines)))[0]


def test_month_to_fact_excludes_the_31st(spark, sf_small):
    got = rows(jobs.month_to_fact(spark, sf_small))
    want = rows(jobs.build_rides_fact(spark, sf_small).where(F.col("pickup_datetime_id") < 2024033100))
    assert same_multiset(got, want)[0]


def test_line_schema_matches_table(spark, sf_small):
    assert landed_lines(spark, sf_small).schema == LANDED_LINE_SCHEMA


def test_incremental_fact_load_from_parquet_landing(spark, sf_small, scratch, waves):
    early, late = waves
    landing = f"{scratch}/landing"
    args = (landing, f"{scratch}/fact", f"{scratch}/checkpoint")
    kwargs = {"calendar": jobs.DEFAULT_PERIOD.calendar, "period": jobs.DEFAULT_PERIOD, "fmt": "parquet"}
    early.write.mode("append").partitionBy("source_file").parquet(landing)
    incremental.incremental_fact_load(spark, *args, **kwargs)
    late.write.mode("append").partitionBy("source_file").parquet(landing)
    got = rows(incremental.incremental_fact_load(spark, *args, **kwargs))
    assert same_multiset(got, rows(jobs.build_rides_fact(spark, sf_small)))[0]
