"""Stored summaries that answer the dashboard without reading the trips again.

``ride_summary`` holds trips and money by date, payment type and rate code with
all subtotals. It follows from ``file_summaries``, which has one partition per
landing file, so a file can be added, replaced or withdrawn by itself.

``day_sketches`` holds one small sketch of routes and fares per date. Sketches
of any dates can be merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.time import key_date
from tripstar.operators.fact import Period, rides_fact
from tripstar.plans.growing import create_partitioned
from tripstar.plans.warehouse import StarSchema
from tripstar.sources.sinks import create_database

KEYS = ("ride_date", "payment_type_id", "rate_code_id")
SUMS = {"fare_sum": "fare_amount", "tip_sum": "tip_amount", "total_sum": "total_amount"}
SUMMARY_SCHEMA = T.StructType([
    T.StructField("ride_date", T.DateType()), T.StructField("payment_type_id", T.IntegerType()), T.StructField("rate_code_id", T.IntegerType()),
    T.StructField("ride_cnt", T.LongType()), *[T.StructField(name, T.DecimalType(18, 2)) for name in SUMS],
])
SKETCH_SCHEMA = T.StructType([
    T.StructField("ride_cnt", T.LongType()), T.StructField("routes", T.BinaryType()), T.StructField("fares", T.BinaryType()),
])


def open_summaries(spark: SparkSession, database: str, location: str | None = None) -> StarSchema:
    """The summary tables of a database, created on first use."""
    star = StarSchema(database)
    create_database(spark, database, location)
    create_partitioned(spark, star.table("file_summaries"), SUMMARY_SCHEMA, "source_file")
    create_partitioned(spark, star.table("ride_summary"), SUMMARY_SCHEMA, "day")
    create_partitioned(spark, star.table("day_sketches"), SKETCH_SCHEMA, "ride_date", "DATE")
    return star


# --- the summary with all subtotals ------------------------------------------------


def _drop_partitions(spark: SparkSession, table: str, column: str, values: list[str]) -> None:
    for value in values:
        name = value.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{name}')")


def deliver_files(trips: DataFrame, period: Period, star: StarSchema) -> None:
    """Bring the summary up to date with the landing files in ``trips``.

    Only these files' trips are read. A file that was delivered before is
    replaced, so a delivery can be run again after a stop. All rows of a file
    must be given together.
    """
    spark, table = trips.sparkSession, star.table("file_summaries")
    known = spark.table(table).select("source_file").distinct()
    again = trips.select("source_file").distinct().join(known, "source_file", "left_semi")
    _drop_partitions(spark, table, "source_file", [row.source_file for row in again.collect()])
    rows = rides_fact(trips, period=period, carry=("source_file",)).withColumn("ride_date", key_date("pickup_datetime_id"))
    money = [F.sum(F.col(column).cast("decimal(18,2)")).cast("decimal(18,2)").alias(name) for name, column in SUMS.items()]
    counted = rows.groupBy("source_file", *KEYS).agg(F.count(F.lit(1)).alias("ride_cnt"), *money)
    counted.select(*SUMMARY_SCHEMA.names, "source_file").hint("rebalance", "source_file").write.insertInto(table, overwrite=True)
    refresh_summary(spark, star)


def withdraw_files(spark: SparkSession, star: StarSchema, suffix: str) -> None:
    """Take the files whose names end in ``suffix`` out of the summary."""
    table = star.table("file_summaries")
    named = spark.table(table).where(F.col("source_file").endswith(suffix)).select("source_file").distinct()
    _drop_partitions(spark, table, "source_file", [row.source_file for row in named.collect()])
    refresh_summary(spark, star)


def refresh_summary(spark: SparkSession, star: StarSchema) -> list[str]:
    """Rewrite the days of the stored summary that no longer equal the sums over
    ``file_summaries``; returns them. ``all`` stands for the totals over all dates.

    Whatever an earlier run left undone shows as such a difference, so it is
    made good here. Only one row per day is gathered.
    """
    table = star.table("ride_summary")
    sums = [F.sum(name).cast(SUMMARY_SCHEMA[name].dataType).alias(name) for name in ("ride_cnt", *SUMS)]
    right = spark.table(star.table("file_summaries")).cube(*KEYS).agg(*sums)
    right = right.withColumn("day", F.coalesce(F.col("ride_date").cast("string"), F.lit("all")))

    def marks(rows: DataFrame, name: str) -> DataFrame:
        mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64(*SUMMARY_SCHEMA.names).cast("decimal(38,0)")))
        return rows.groupBy("day").agg(mark.alias(name))

    compared = marks(right, "new").join(marks(spark.table(table), "old"), "day", "full").where(~F.col("new").eqNullSafe(F.col("old")))
    changed = {row.day: row.new is not None for row in compared.collect()}
    written = sorted(day for day, remains in changed.items() if remains)
    if written:
        rows = right.where(F.col("day").isin(written)).select(*SUMMARY_SCHEMA.names, "day")
        rows.repartition("day").write.insertInto(table, overwrite=True)
    _drop_partitions(spark, table, "day", [day for day, remains in changed.items() if not remains])
    return sorted(changed)


def stored_summary(spark: SparkSession, star: StarSchema) -> DataFrame:
    """The summary as it is stored. A null key stands for all."""
    return spark.table(star.table("ride_summary")).select(*SUMMARY_SCHEMA.names)


# --- sketches per day ----------------------------------------------------------------


def sketch_days(fact: DataFrame, star: StarSchema) -> None:
    """Store a summary for each pickup date of ``fact``, in place of that date's
    earlier one. Other dates stay as they are.

    Routes are pairs of zones in a HyperLogLog sketch (relative error about 1%),
    fares a KLL sketch (error about 0.5% of the rank).
    """
    route = F.xxhash64("pickup_location_id", "dropoff_location_id")
    days = fact.groupBy(key_date("pickup_datetime_id").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("ride_cnt"), F.hll_sketch_agg(route, 13).alias("routes"),
        F.kll_sketch_agg_double(F.col("fare_amount").cast("double"), 800).alias("fares"),
    )
    days.select(*SKETCH_SCHEMA.names, "ride_date").write.insertInto(star.table("day_sketches"), overwrite=True)


def range_sketches(spark: SparkSession, star: StarSchema, first: dt.date, last: dt.date) -> DataFrame:
    """Trips, distinct routes, median and 95th percentile fare for each range of
    dates from ``first`` to ``last``, from the stored sketches alone."""
    days = spark.range((last - first).days + 1)
    ranges = days.select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("start_date"))
    ranges = ranges.withColumn("end_date", F.explode(F.sequence("start_date", F.lit(last))))
    held = spark.table(star.table("day_sketches")).where(F.col("ride_date").between(first, last))
    covered = ranges.withColumn("ride_date", F.explode(F.sequence("start_date", "end_date"))).join(held, "ride_date", "left")
    merged = covered.groupBy("start_date", "end_date").agg(
        F.coalesce(F.sum("ride_cnt"), F.lit(0)).alias("ride_cnt"), F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("routes")), F.lit(0)).alias("route_cnt"),
        F.collect_list("fares").alias("days"),
    )
    fares = F.aggregate(F.slice("days", 2, F.greatest(F.size("days"), F.lit(1))), F.get("days", F.lit(0)), F.kll_sketch_merge_double)
    merged = merged.withColumn("fares", fares)
    quantiles = [F.kll_sketch_get_quantile_double("fares", F.lit(q)).alias(name) for name, q in (("median_fare", 0.5), ("p95_fare", 0.95))]
    return merged.select("start_date", "end_date", "ride_cnt", "route_cnt", *quantiles)
