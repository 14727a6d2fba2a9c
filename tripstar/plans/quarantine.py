"""Loads that keep what they reject, and load it later once it fits.

A load puts fact rows and rejected trips into partitions of its own, named for
the last hour of the calendar it used. A longer calendar is tried on the
rejected trips only. A load counts once it is noted as finished, so one that
stopped early is done again and replaces what it had stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators.fact import Period, rejected_rows, rides_fact
from tripstar.plans.growing import _finish, create_partitioned, open_warehouse
from tripstar.plans.warehouse import StarSchema
from tripstar.schemas import FACT_COLUMNS, LANDED_TRIP_SCHEMA

QUARANTINE_SCHEMA = T.StructType([*LANDED_TRIP_SCHEMA.fields, T.StructField("reject_reason", T.StringType())])
PREFIX = "calendar_"


def open_quarantine(spark: SparkSession, database: str, location: str | None = None) -> StarSchema:
    """A lasting warehouse with a table of rejected trips, created on first use."""
    star = open_warehouse(spark, database, location)
    create_partitioned(spark, star.table("quarantined_trips"), QUARANTINE_SCHEMA, "load_id")
    return star


def _last_load(spark: SparkSession, star: StarSchema) -> str | None:
    """The finished load with the longest calendar."""
    loads = spark.table(star.table("finished_loads")).where(F.col("load_id").startswith(PREFIX))
    return loads.agg(F.max("load_id")).first()[0]


def _load(rows: DataFrame, period: Period, star: StarSchema) -> None:
    spark, load = rows.sparkSession, f"{PREFIX}{period.end:%Y%m%d%H}"
    for table, part in ((star.fact, rides_fact(rows, period=period)), (star.table("quarantined_trips"), rejected_rows(rows, period=period))):
        # Not an overwrite, since the rows can come from another partition of the table.
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_id = '{load}')")
        spark.sql(f"INSERT INTO TABLE {table} PARTITION (load_id = '{load}') SELECT * FROM {{part}}", part=part)
    _finish(spark, star, [load])


def load_or_quarantine(raw: DataFrame, period: Period, star: StarSchema) -> None:
    """Store the fact rows of ``raw`` and, beside them, the trips that the fact
    rejects with their reason. Nothing happens if that is done."""
    if _last_load(raw.sparkSession, star) is None:
        _load(raw, period, star)


def quarantined(spark: SparkSession, star: StarSchema) -> DataFrame:
    """The trips that are rejected so far, with the reason that holds now."""
    rows = spark.table(star.table("quarantined_trips"))
    return rows.where(F.col("load_id") == _last_load(spark, star)).drop("load_id")


def recover_trips(spark: SparkSession, period: Period, star: StarSchema) -> DataFrame:
    """Load the quarantined trips that a longer calendar lets in; returns the
    stored fact rows.

    Recovered trips leave the quarantine, and the others get the reason that now
    holds. Fact rows stored before are not touched. The trips' earlier partition
    is dropped last, as it no longer counts by then.
    """
    last = _last_load(spark, star)
    if last is not None and last < f"{PREFIX}{period.end:%Y%m%d%H}":
        _load(quarantined(spark, star), period, star)
    table = star.table("quarantined_trips")
    stale = spark.table(table).select("load_id").distinct().where(F.col("load_id") < _last_load(spark, star))
    for row in stale.collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (load_id = '{row.load_id}')")
    return spark.table(star.fact).select(*FACT_COLUMNS)
