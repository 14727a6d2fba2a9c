"""Small operators on rows the tests build: hour flooring, dimension joins,
key lookups, profiling helpers and the zone-list reader."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripstar.functions.codes import code_label
from tripstar.functions.time import hour_floor, key_date, key_hour
from tripstar.operators import dimensions, profiling
from tripstar.operators.joins import join_dimension, lookup_keys
from tripstar.schemas import RATE_CODE_LABELS
from tripstar.session import fresh_name
from tripstar.sources.tables import scan_catalog


def test_hour_floor_and_key_parts(spark):
    df = spark.createDataFrame([("2024-03-10 02:59:59",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    got = df.select(hour_floor("t").alias("h")).collect()
    assert got[0].h == dt.datetime(2024, 3, 10, 2, 0) and got[1].h is None
    keys = spark.createDataFrame([(2024031023,)], "k int").select(key_hour("k").alias("h"), key_date("k").alias("d"))
    assert tuple(keys.first()) == (23, dt.date(2024, 3, 10))


def test_code_label_matches_exact_codes_only(spark):
    df = spark.createDataFrame([(1.0,), (1.5,), (99.0,), (None,)], "c double")
    got = [r.l for r in df.select(code_label("c", RATE_CODE_LABELS, "double").alias("l")).collect()]
    assert got == ["Standard rate", None, None, None]


def test_join_dimension_drops_orphans(spark):
    fact = spark.createDataFrame([(1,), (2,), (7,)], "rate_code_id int")
    dim = spark.createDataFrame([(1, "Standard rate"), (2, "JFK")], "id int, name string")
    got = sorted(tuple(r) for r in join_dimension(fact, dim, "rate_code_id", "id").select("rate_code_id", "name").collect())
    assert got == [(1, "Standard rate"), (2, "JFK")]


def test_lookup_keys_semi_and_anti(spark):
    fact = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k int")
    keys = spark.createDataFrame([(1,), (1,), (2,)], "key int")  # a key listed twice
    assert [r.k for r in lookup_keys(fact, keys, "k", "key").collect()] == [1, 1]
    assert sorted((r.k is None, r.k) for r in lookup_keys(fact, keys, "k", "key", "left_anti").collect()) == [
        (False, 3), (True, None)
    ]


def test_profiling_helpers(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,), (float("nan"),), (2.0,)], "c double")
    assert sorted((r.c is None, r.c) for r in profiling.distinct_values(df, ["c"]).collect() if r.c == r.c or r.c is None) == [
        (False, 1.0), (False, 2.0), (True, None)
    ]
    assert [tuple(r) for r in profiling.null_counts(df).collect()] == [("c", 2)]
    counts = [tuple(r) for r in profiling.value_counts(df.where(~F.isnan("c")), "c").collect()]
    assert counts == [(1.0, 2), (2.0, 1)]
    assert profiling.distinct_count(df.where(~F.isnan("c")), {"c": "n"}).first().n == 2


def test_location_csv_and_catalog_scan(spark, tmp_path):
    path = tmp_path / "zones.csv"
    # Made-up zone list.
    path.write_text("location_id,borough,zone,service_zone\n1,North,Old Harbour,Core Zone\n2,,Far Field,\n")
    zones = dimensions.read_location_csv(spark, str(path))
    table = fresh_name("zones")
    zones.write.saveAsTable(table)
    got = sorted(tuple(r) for r in scan_catalog(spark, table).collect())
    assert got == [(1, "North", "Old Harbour", "Core Zone"), (2, None, "Far Field", None)]


def test_hour_key_and_parts_match_python(spark):
    import random

    from tripstar.functions.time import calendar_parts, hour_key

    rng = random.Random(11)
    base = dt.datetime(1990, 1, 1)
    stamps = [base + dt.timedelta(seconds=rng.randrange(0, 150 * 365 * 86400)) for _ in range(2000)]
    stamps += [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2100, 3, 1, 0, 0), dt.datetime(2024, 3, 10, 2, 30)]
    df = spark.createDataFrame([(s.isoformat(sep=" "),) for s in stamps], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    got = df.select("t", hour_key("t").alias("k"), *calendar_parts("t")).collect()
    for r in got:
        s = r.t
        assert r.k == int(s.strftime("%Y%m%d%H"))
        assert (r.year, r.month, r.day, r.hour, r.weekday) == (s.year, s.month, s.day, s.hour, s.weekday())


def test_command_line_writes_a_job_result(spark, sf_small, tmp_path):
    from tripstar.__main__ import job_names, main

    assert {"peak_hours", "load_star_schema", "parse_landed_csv"} <= set(job_names())
    out = str(tmp_path / "peak_hours")
    assert main(["peak_hours", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 24


def test_spread_only_when_scan_is_narrow(spark):
    from tripstar.sources.landed import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide
