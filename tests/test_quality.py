"""Load reconciliation laws and quality reports checked by brute force."""

from __future__ import annotations

from collections import Counter

from tripstar.plans import jobs
from tripstar.schemas import RAW_TRIP_COLUMNS
from tripstar.sources.tables import trip_records


def test_reconciliation_law(spark, odd_dir):
    r = jobs.fact_load_reconciliation(spark, odd_dir).first()
    assert r.raw_cnt == r.outside_calendar_cnt + r.sentinel_rate_cnt + r.fact_cnt
    assert r.fact_cnt == jobs.build_rides_fact(spark, odd_dir).count()
    assert r.raw_cnt == trip_records(spark, odd_dir).count()


def test_audit_by_file_adds_up(spark, odd_dir):
    rows = jobs.load_audit_by_file(spark, odd_dir).collect()
    total = jobs.fact_load_reconciliation(spark, odd_dir).first()
    assert all(r.raw_cnt == r.outside_calendar_cnt + r.sentinel_rate_cnt + r.fact_cnt for r in rows)
    assert sum(r.fact_cnt for r in rows) == total.fact_cnt


def test_quarantine_plus_fact_accounts_for_every_row(spark, odd_dir):
    rejected = jobs.quarantine_rejected_trips(spark, odd_dir).count()
    assert rejected + jobs.build_rides_fact(spark, odd_dir).count() == trip_records(spark, odd_dir).count()


def _key(values):
    """A row's trip columns with NaN made comparable."""
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in values)


def test_duplicates_by_brute_force(spark, odd_dir):
    raw = trip_records(spark, odd_dir).collect()
    copies = Counter(_key(r[c] for c in RAW_TRIP_COLUMNS) for r in raw)
    files = {}
    for r in raw:
        files.setdefault(_key(r[c] for c in RAW_TRIP_COLUMNS), set()).add(r.source_file)
    want = {k: (n, len(files[k])) for k, n in copies.items() if n >= 2}
    got = {_key(tuple(r)[:19]): (r.copies, r.file_cnt) for r in jobs.duplicate_trips(spark, odd_dir).collect()}
    assert got == want
    assert any(files_cnt > 1 for _, files_cnt in want.values())


def test_peak_hours_and_passengers_sum_to_fact(spark, sf_small):
    n = jobs.build_rides_fact(spark, sf_small).count()
    assert sum(r.ride_cnt for r in jobs.peak_hours(spark, sf_small).collect()) == n
    assert sum(r.rides_by_passenger_cnt for r in jobs.passenger_distribution(spark, sf_small).collect()) == n


def test_payment_counts_plus_orphans_equal_fact(spark, odd_dir):
    n = jobs.build_rides_fact(spark, odd_dir).count()
    counted = sum(r.ride_cnt for r in jobs.rides_by_payment_type(spark, odd_dir).collect())
    orphans = {r.fk_column: r.orphan_cnt for r in jobs.check_foreign_keys(spark, odd_dir).collect()}
    assert counted + orphans["payment_type_id"] == n


def test_primary_keys_report_repeated_zone_ids(spark, odd_dir):
    rows = jobs.check_primary_key(spark, odd_dir).collect()
    assert {r.table_name for r in rows} == {"location_dim"}
    assert all(r.row_cnt > 1 or r.key_value is None for r in rows)


def test_duplicates_follow_grouping_equality(spark):
    from edge_rows import edge_raw
    from pyspark.sql import functions as F

    from tripstar.operators.quality import duplicate_trips

    base = edge_raw(spark).limit(1)
    copies = (
        base.withColumn("extra", F.lit(0.0))
        .unionByName(base.withColumn("extra", F.lit(-0.0)).withColumn("source_file", F.lit("other.csv")))
        .unionByName(base.withColumn("tip_amount", F.lit(float("nan"))))
        .unionByName(base.withColumn("tip_amount", F.lit(float("nan"))))
        .unionByName(base.withColumn("vendorid", F.lit(None).cast("bigint")))
        .unionByName(base.withColumn("vendorid", F.lit(None).cast("bigint")))
        .unionByName(base.withColumn("fare_amount", F.lit(1234.5)))
    )
    got = sorted((r.copies, r.file_cnt) for r in duplicate_trips(copies).collect())
    assert got == [(2, 1), (2, 1), (2, 2)]


def test_late_file_impact_adds_up(spark, odd_dir):
    rows = jobs.late_file_impact(spark, odd_dir).collect()
    assert all(r.fact_cnt == r.on_time_cnt + r.late_cnt for r in rows)
    assert sum(r.fact_cnt for r in rows) == jobs.build_rides_fact(spark, odd_dir).count()
    assert sum(r.late_cnt for r in rows) > 0
