"""Storage jobs: rows survive every write unchanged, layouts are the ones
asked for, loads are all or nothing, and reruns replace instead of append."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from compare import same_multiset
from edge_rows import PERIOD, edge_raw
from pyspark.sql import functions as F

from tripstar.operators import layout
from tripstar.plans import jobs, warehouse
from tripstar.session import fresh_name
from tripstar.sources import sinks
from tripstar.sources.tables import trip_records, zone_lookup


def rows(df):
    return [tuple(r) for r in df.collect()]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_colocated_join_moves_no_rows(spark, sf_small):
    star, _ = warehouse.new_star(spark, "clustered_test")
    warehouse.write_clustered_star(jobs.rides_fact(spark, sf_small), jobs.datetime_dim(spark), star, 4)
    result = warehouse.colocated_peak_hours(star, spark)
    result.collect()
    plan = _plan(result)
    assert "SortMergeJoin" in plan
    assert "BroadcastExchange" not in plan
    assert "hashpartitioning(pickup_datetime_id" not in plan and "hashpartitioning(datetime_id" not in plan
    assert same_multiset(rows(result), rows(jobs.peak_hours(spark, sf_small)))[0]


def test_partitioned_fact_prunes_dates(spark, sf_small, scratch):
    stored = warehouse.write_partitioned_fact(jobs.rides_fact(spark, sf_small), f"{scratch}/fact")
    one_day = stored.where(F.col("pickup_date") == dt.date(2024, 3, 5))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(pickup_date" in plan and "= 2024-03-05)" in plan
    read = {r.f for r in one_day.select(F.input_file_name().alias("f")).distinct().collect()}
    assert read and all("pickup_date=2024-03-05" in f for f in read)
    assert one_day.count() == jobs.rides_fact(spark, sf_small).where(
        (F.col("pickup_datetime_id") >= 2024030500) & (F.col("pickup_datetime_id") < 2024030600)
    ).count()


def test_compressed_fact_encodings(spark, sf_small, scratch):
    path = f"{scratch}/fact"
    layout.write_compressed(jobs.rides_fact(spark, sf_small), path)
    meta = pq.ParquetFile(glob.glob(f"{path}/*.parquet")[0]).metadata
    group = meta.row_group(0)
    chunks = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert chunks["fare_amount"].compression == "ZSTD"
    assert any("DICTIONARY" in e for e in chunks["fare_amount"].encodings)
    assert "DELTA_BINARY_PACKED" in chunks["pickup_datetime_id"].encodings
    assert not any("DICTIONARY" in e for e in chunks["pickup_datetime_id"].encodings)
    assert same_multiset(rows(spark.read.parquet(path)), rows(jobs.rides_fact(spark, sf_small)))[0]


def test_redistributed_files_are_even(spark, sf_small):
    star, _ = warehouse.new_star(spark, "even_test")
    layout.redistribute(jobs.rides_fact(spark, sf_small), star.fact, 4)
    stats = layout.table_stats(spark.table(star.fact)).first()
    assert stats.file_cnt == 4 and stats.skew < 1.05
    assert stats.row_cnt == jobs.rides_fact(spark, sf_small).count()


def test_compression_report(spark, sf_small, scratch):
    report = layout.compression_report(jobs.rides_fact(spark, sf_small), scratch, ("uncompressed", "zstd")).collect()
    assert len(report) == 2 * 18
    by = {(r.column_name, r.codec): r for r in report}
    assert all(by[(c, "uncompressed")].reduction_pct == 0.0 for c, _ in by)
    assert by[("pickup_datetime_id", "zstd")].bytes < by[("pickup_datetime_id", "uncompressed")].bytes


def test_split_month_by_day_replaces_only_written_days(spark, sf_small, scratch):
    raw = trip_records(spark, sf_small)
    path = f"{scratch}/daily"
    first = rows(warehouse.split_month_by_day(raw, dt.datetime(2024, 3, 1), 30, path))
    folders = sorted(os.listdir(path))
    assert len([f for f in folders if f.startswith("ride_date=")]) == 30
    assert "ride_date=2024-03-31" not in folders
    before = {f: os.listdir(f"{path}/{f}") for f in folders if f.startswith("ride_date=")}
    warehouse.split_month_by_day(raw, dt.datetime(2024, 3, 5), 1, path)
    after = {f: os.listdir(f"{path}/{f}") for f in folders if f.startswith("ride_date=")}
    changed = [f for f in before if before[f] != after[f]]
    assert changed == ["ride_date=2024-03-05"]
    assert same_multiset(rows(warehouse.read_landing_csv(spark, path)), first)[0]


def test_star_schema_load_is_a_recreation(spark, sf_small):
    star, _ = warehouse.new_star(spark, "star_test")
    raw = trip_records(spark, sf_small)
    once = warehouse.load_star_schema(raw, jobs.DEFAULT_PERIOD, star).count()
    twice = warehouse.load_star_schema(raw, jobs.DEFAULT_PERIOD, star).count()
    assert once == twice == jobs.rides_fact(spark, sf_small).count()
    assert spark.table(star.calendar).count() == 721


def test_star_schema_refuses_null_ids(spark):
    star, _ = warehouse.new_star(spark, "star_null_test")
    raw = edge_raw(spark).withColumn("pulocationid", F.when(F.col("extra") == 5, None).otherwise(F.col("pulocationid")))
    with pytest.raises(warehouse.LoadRejected) as err:
        warehouse.load_star_schema(raw, PERIOD, star)
    assert err.value.rows.count() == 1
    assert spark.table(star.fact).count() == 0


def test_location_load_all_or_nothing(spark, odd_dir):
    star, _ = warehouse.new_star(spark, "locations_test")
    zones = zone_lookup(spark, odd_dir)
    with pytest.raises(warehouse.LoadRejected) as err:
        warehouse.load_location_dim(zones, star.locations)
    bad = err.value.rows.collect()
    assert bad and all(
        r.location_id is None or len((r.borough or "").encode()) > 20 or len((r.zone or "").encode()) > 50
        or len((r.service_zone or "").encode()) > 15 for r in bad
    )
    assert spark.table(star.locations).count() == 0
    clean = zones.subtract(err.value.rows)
    stored = warehouse.load_location_dim(zones.join(clean, zones.columns, "left_semi"), star.locations)
    assert same_multiset(rows(stored), rows(zones.join(clean, zones.columns, "left_semi")))[0]


def test_cleared_fact_keeps_definition(spark, sf_small):
    star, _ = warehouse.new_star(spark, "clear_test")
    warehouse.load_star_schema(trip_records(spark, sf_small), jobs.DEFAULT_PERIOD, star)
    schema = spark.table(star.fact).schema
    sinks.clear_table(spark, star.fact)
    assert spark.table(star.fact).count() == 0 and spark.table(star.fact).schema == schema
    jobs.rides_fact(spark, sf_small).limit(3).write.insertInto(star.fact)
    assert spark.table(star.fact).count() == 3


def test_jdbc_delivery_appends(spark, sf_small):
    url = f"jdbc:derby:memory:{fresh_name('test_wh')};create=true"
    fact = jobs.rides_fact(spark, sf_small)
    first = warehouse.deliver_to_warehouse(fact, url, "rides_fact", jobs.DEFAULT_PERIOD)
    assert first.schema == fact.schema or [f.name for f in first.schema] == fact.columns
    assert same_multiset(rows(first), rows(fact))[0]
    assert warehouse.deliver_to_warehouse(fact, url, "rides_fact", jobs.DEFAULT_PERIOD).count() == 2 * fact.count()


def test_code_dimension_stored_with_csv_copy(spark, sf_small, scratch):
    from tripstar.operators import dimensions
    from tripstar.schemas import RATE_CODE_DIM_SCHEMA
    from tripstar.sources.tables import scan_csv

    star, _ = warehouse.new_star(spark, "codes_test")
    dim = dimensions.rate_code_dim(trip_records(spark, sf_small))
    stored = warehouse.store_code_dimension(dim, star.rate_codes, RATE_CODE_DIM_SCHEMA, f"{scratch}/rate.csv")
    copy = scan_csv(spark, f"{scratch}/rate.csv", RATE_CODE_DIM_SCHEMA)
    assert same_multiset(rows(copy), rows(stored))[0]
    assert sorted(r.rate_code_id for r in stored.collect()) == [1, 2, 3, 4, 5, 6]
    again = warehouse.store_code_dimension(dim, star.rate_codes, RATE_CODE_DIM_SCHEMA, f"{scratch}/rate.csv")
    assert again.count() == 6 and scan_csv(spark, f"{scratch}/rate.csv", RATE_CODE_DIM_SCHEMA).count() == 6


def test_monthly_run_stores_every_report(spark, sf_small):
    star, _ = warehouse.new_star(spark, "monthly_test")
    summary = {r.report_name: r for r in warehouse.monthly_reporting_run(
        trip_records(spark, sf_small), zone_lookup(spark, sf_small), jobs.DEFAULT_PERIOD, star
    ).collect()}
    assert set(summary) == set(warehouse.REPORTS)
    for name in warehouse.REPORTS:
        stored = rows(spark.table(summary[name].table_name))
        direct = rows(getattr(jobs, name)(spark, sf_small))
        assert summary[name].row_cnt == len(stored)
        assert same_multiset(stored, direct)[0], name


def test_clustered_tables_record_their_buckets(spark, sf_small):
    star, _ = warehouse.new_star(spark, "bucket_spec_test")
    warehouse.write_clustered_star(jobs.rides_fact(spark, sf_small), jobs.datetime_dim(spark), star, 4)
    for table, key in ((star.fact, "pickup_datetime_id"), (star.calendar, "datetime_id")):
        info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        assert info["Num Buckets"] == "4"
        assert key in info["Bucket Columns"] and key in info["Sort Columns"]


def test_several_tasks_share_a_bucket(spark, sf_small):
    star, _ = warehouse.new_star(spark, "shared_buckets")
    warehouse.write_clustered_star(jobs.rides_fact(spark, sf_small), jobs.datetime_dim(spark), star, 2, writers=3)
    files = spark.table(star.fact).select("_metadata.file_name").distinct()
    buckets = [r[0].split("_")[-1].split(".")[0] for r in files.collect()]
    assert sorted(set(buckets)) == ["00000", "00001"] and len(buckets) > 2


def test_delivered_rows_are_read_in_ranges(spark, sf_small):
    url = "jdbc:derby:memory:ranges;create=true"
    back = warehouse.deliver_to_warehouse(jobs.rides_fact(spark, sf_small), url, "rides_fact", jobs.DEFAULT_PERIOD)
    assert back.rdd.getNumPartitions() == 8


def test_an_empty_fact_is_stored_and_read(spark, sf_small, tmp_path):
    empty = jobs.rides_fact(spark, sf_small).where("false")
    assert warehouse.write_partitioned_fact(empty, str(tmp_path / "fact")).columns == [*empty.columns, "pickup_date"]
