"""A fact table that can be read as it stood after any load.

Fact rows are stored in parts: a part holds the rows that one version added from
one landing file, and is never changed afterwards. A log says which version
added or withdrew which part. A version counts once its log entry is stored,
which is the last step of a run: a run that stops before it leaves parts that no
version names, and that the next run writes anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.time import key_date
from tripstar.operators.fact import Period, rides_fact
from tripstar.operators.joins import broadcast_if_bounded
from tripstar.plans.growing import create_partitioned
from tripstar.plans.warehouse import StarSchema
from tripstar.schemas import FACT_COLUMNS, FACT_SCHEMA
from tripstar.sources.sinks import create_database

PART_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("added_in", T.IntegerType())])
LOG_SCHEMA = T.StructType(
    [T.StructField(name, kind) for name, kind in (("load_id", T.StringType()), ("source_file", T.StringType()), ("added_in", T.IntegerType()), ("is_added", T.BooleanType()))]
)


def open_versions(spark: SparkSession, database: str, location: str | None = None) -> StarSchema:
    """The parts and the log of a versioned fact table, created on first use."""
    star = StarSchema(database)
    create_database(spark, database, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {star.table('fact_parts')} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in FACT_SCHEMA)}, "
        "added_in INT, source_file STRING) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (added_in, source_file)"
    )
    create_partitioned(spark, star.table("fact_log"), LOG_SCHEMA, "version", "INT")
    return star


def last_version(spark: SparkSession, star: StarSchema) -> int:
    """The newest version's number; 0 before the first load."""
    return spark.table(star.table("fact_log")).agg(F.max("version")).first()[0] or 0


def _note(entries: DataFrame, star: StarSchema) -> None:
    entries.select(*LOG_SCHEMA.names, F.col("version").cast("int")).coalesce(1).write.insertInto(star.table("fact_log"), overwrite=True)


def load_landings(raw: DataFrame, period: Period, star: StarSchema) -> int:
    """Append the trips of each landing date that no run has loaded; returns the
    number of new versions.

    Each date gives a version, the earliest first, also if it adds no fact row.
    Dates that wait together are written in one pass. The dates are gathered,
    one row a day.
    """
    spark, done = raw.sparkSession, last_version(raw.sparkSession, star)
    landed = F.to_date("file_landed_at")
    dates = raw.select(landed.cast("string").alias("load_id")).distinct()
    new = sorted(row.load_id for row in dates.join(spark.table(star.table("fact_log")), "load_id", "left_anti").collect())
    if not new:
        return 0
    versions = F.broadcast(spark.createDataFrame([(day, done + n) for n, day in enumerate(new, 1)], "load_id string, added_in int"))
    rows = rides_fact(raw, period=period, carry=("source_file", "file_landed_at"))
    rows = rows.withColumn("load_id", landed.cast("string")).join(versions, "load_id")
    rows.select(*FACT_COLUMNS, "added_in", "source_file").hint("rebalance", "added_in", "source_file").write.insertInto(star.table("fact_parts"), overwrite=True)
    files = raw.select(landed.cast("string").alias("load_id"), "source_file").distinct().join(versions, "load_id")
    _note(files.select("load_id", "source_file", "added_in", F.lit(True).alias("is_added"), F.col("added_in").alias("version")), star)
    return len(new)


def withdraw_files(spark: SparkSession, star: StarSchema, load_id: str, suffix: str) -> None:
    """A new version without the files whose names end in ``suffix``, unless the
    run ``load_id`` is done. Earlier versions still have them."""
    log = spark.table(star.table("fact_log"))
    if not log.where(F.col("load_id") == load_id).isEmpty():
        return
    version, named = last_version(spark, star) + 1, F.col("source_file").endswith(suffix)
    gone = _parts(log, version - 1).where(named).select(F.lit(load_id).alias("load_id"), "source_file", "added_in", F.lit(False).alias("is_added"))
    mark = spark.createDataFrame([(load_id, None, None, None)], LOG_SCHEMA)
    _note(gone.unionByName(mark).withColumn("version", F.lit(version)), star)


def _parts(log: DataFrame, last: int) -> DataFrame:
    """``added_in``, ``source_file`` and ``until`` of each part that a version
    up to ``last`` added and ``last`` still has; with ``last`` -1 of all parts,
    ``until`` being the last version that has it, or null."""
    seen = log.where("source_file IS NOT NULL") if last < 0 else log.where((F.col("version") <= last) & F.col("source_file").isNotNull())
    parts = seen.groupBy("added_in", "source_file").agg((F.min(F.when(~F.col("is_added"), F.col("version"))) - 1).alias("until"))
    return parts if last < 0 else parts.where("until IS NULL")


def fact_as_of(spark: SparkSession, star: StarSchema, version: int) -> DataFrame:
    """All fact columns of the rows that the table had in ``version``. Only that
    version's parts are read."""
    parts = _parts(spark.table(star.table("fact_log")), version).select("added_in", "source_file")
    return spark.table(star.table("fact_parts")).join(broadcast_if_bounded(parts), ["added_in", "source_file"], "left_semi").select(*FACT_COLUMNS)


def daily_totals_by_version(spark: SparkSession, star: StarSchema) -> DataFrame:
    """``version``, ``ride_date``, ``ride_cnt`` and ``total_amount_sum`` for
    every version. Each part is read and summed up once, then counted for all
    versions that have it."""
    per_part = spark.table(star.table("fact_parts")).groupBy("added_in", "source_file", key_date("pickup_datetime_id").alias("ride_date"))
    sums = per_part.agg(F.count(F.lit(1)).alias("ride_cnt"), F.sum("total_amount").alias("total_amount_sum"))
    until = F.coalesce("until", F.lit(last_version(spark, star)))
    parts = broadcast_if_bounded(_parts(spark.table(star.table("fact_log")), -1))
    held = sums.join(parts, ["added_in", "source_file"]).withColumn("version", F.explode(F.sequence("added_in", until)))
    return held.groupBy("version", "ride_date").agg(F.sum("ride_cnt").alias("ride_cnt"), F.sum("total_amount_sum").alias("total_amount_sum"))
