"""Warehouse jobs: landing splits, star-schema loads, quarantine, layout,
delivery to an external database and the monthly reporting run.

Jobs write under the folders and tables they are given.  ``new_star``
creates a fresh folder and catalog database under the cluster's shared
folder (``spark.checkpoint.dir``) for one run, so runs never collide.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.time import key_date, ntz_literal
from tripstar.operators import dimensions, layout, quality
from tripstar.operators.fact import Period, rejected_rows, rides_fact
from tripstar.operators.joins import join_colocated
from tripstar.plans import reports
from tripstar.schemas import (
    DATETIME_DIM_SCHEMA,
    FACT_REQUIRED_COLUMNS,
    FACT_SCHEMA,
    LANDED_TRIP_SCHEMA,
    LOCATION_DIM_SCHEMA,
    LOCATION_WIDTHS,
    PAYMENT_TYPE_DIM_SCHEMA,
    RATE_CODE_DIM_SCHEMA,
)
from tripstar.session import fresh_dir, fresh_name
from tripstar.sources import sinks
from tripstar.sources.csvfiles import CORRUPT


class LoadRejected(Exception):
    """A load refused before storing anything; ``rows`` holds the offenders."""

    def __init__(self, message: str, rows: DataFrame):
        super().__init__(message)
        self.rows = rows


# --- landing ------------------------------------------------------------------------

SPLIT_SCHEMA = T.StructType(LANDED_TRIP_SCHEMA.fields + [T.StructField("ride_date", T.DateType(), True)])


def split_month_by_day(raw: DataFrame, start: dt.datetime, days: int, path: str) -> DataFrame:
    """Write one CSV landing folder per pickup day for ``days`` days from
    ``start`` (``ride_date=<date>/``, header line, all columns unchanged)
    and return the rows read back.  Rows outside the range are discarded;
    a day without trips gets no folder; a rerun replaces only the days it
    writes.  One scan, rebalanced on the day so a busy day is split over
    several tasks."""
    ts = F.col("tpep_pickup_datetime")
    end = start + dt.timedelta(days=days)
    kept = raw.where((ts >= ntz_literal(start)) & (ts < ntz_literal(end)))
    dated = kept.withColumn("ride_date", F.to_date(ts)).hint("rebalance", "ride_date")
    sinks.sink_csv(dated, path, partition_by=["ride_date"])
    return read_landing_csv(raw.sparkSession, path, SPLIT_SCHEMA)


def read_landing_csv(spark: SparkSession, path: str, schema: T.StructType = SPLIT_SCHEMA) -> DataFrame:
    """Landing CSV folders written by ``split_month_by_day``."""
    return spark.read.schema(schema).options(**sinks.LANDING_CSV_OPTIONS, multiLine=True).csv(path)


# --- star schema ----------------------------------------------------------------------


@dataclass(frozen=True)
class StarSchema:
    """Names of the star schema's tables in one catalog database."""

    database: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    @property
    def fact(self) -> str:
        return self.table("rides_fact")

    @property
    def calendar(self) -> str:
        return self.table("datetime_dim")

    @property
    def rate_codes(self) -> str:
        return self.table("rate_code_dim")

    @property
    def payment_types(self) -> str:
        return self.table("payment_type_dim")

    @property
    def locations(self) -> str:
        return self.table("location_dim")


def recreate_star_tables(spark: SparkSession, star: StarSchema) -> None:
    """Drop if present and recreate the fact, calendar, rate-code and
    payment-type tables with declared types and NOT NULL keys."""
    sinks.recreate_table(spark, star.fact, FACT_SCHEMA, tuple(FACT_REQUIRED_COLUMNS))
    sinks.recreate_table(spark, star.calendar, DATETIME_DIM_SCHEMA, ("datetime_id",))
    sinks.recreate_table(spark, star.rate_codes, RATE_CODE_DIM_SCHEMA, ("rate_code_id",))
    sinks.recreate_table(spark, star.payment_types, PAYMENT_TYPE_DIM_SCHEMA, ("payment_type_id",))


def append_fact_checked(fact: DataFrame, table: str) -> None:
    """Append fact rows after checking the NOT NULL ids.

    The check is one aggregate over the id columns only (column pruning
    keeps it a narrow scan); the append is one write.  Nothing is appended
    when a required id is null, and the exception carries the offending
    rows.  The raw input must not change while the job runs, as for any
    batch load.
    """
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_REQUIRED_COLUMNS]).first().asDict()
    bad = {c: n for c, n in nulls.items() if n}
    if bad:
        offenders = fact.where(" OR ".join(f"`{c}` IS NULL" for c in bad))
        raise LoadRejected(f"fact rows with null required ids, nothing appended: {bad}", offenders)
    fact.write.insertInto(table)


def load_star_schema(raw: DataFrame, period: Period, star: StarSchema) -> DataFrame:
    """Recreate the star tables, load the calendar and both code dimensions,
    then append the fact made against the stored calendar.  Running it again
    recreates the tables, so rows are never appended twice."""
    spark = raw.sparkSession
    recreate_star_tables(spark, star)
    period.calendar(spark).write.insertInto(star.calendar)
    dimensions.rate_code_dim(raw).write.insertInto(star.rate_codes)
    dimensions.payment_type_dim(raw).write.insertInto(star.payment_types)
    fact = rides_fact(raw, calendar=spark.table(star.calendar), period=period)
    append_fact_checked(fact, star.fact)
    return spark.table(star.fact)


def load_whole(rows: DataFrame, table: str, schema: T.StructType, widths: dict[str, int]) -> DataFrame:
    """Load a dimension all or nothing.

    The table is dropped and recreated with its declared widths first. Rows with
    a null key (the first column), with a label wider than declared (UTF-8 bytes)
    or with text in a ``_corrupt_record`` column then make the job fail with the
    table empty; the exception carries every offending row. Otherwise the rows
    are stored unchanged (repeated keys kept).
    """
    spark, key = rows.sparkSession, schema.names[0]
    sinks.recreate_table(spark, table, schema, (key,), widths)
    offenders = quality.width_violations(rows, [key], widths | ({CORRUPT: -1} if CORRUPT in rows.columns else {}))
    if offenders.limit(1).count():
        raise LoadRejected(f"rows of {table} break a declared width or NOT NULL rule; nothing stored", offenders)
    rows.select(*schema.names).write.insertInto(table)
    return spark.table(table)


def load_location_dim(zones: DataFrame, table: str) -> DataFrame:
    """Load the supplied zone list all or nothing (see ``load_whole``)."""
    return load_whole(dimensions.location_dim(zones), table, LOCATION_DIM_SCHEMA, LOCATION_WIDTHS)


# Per dimension table: its schema, and the label widths in UTF-8 bytes.
DIMENSIONS = {
    "payment_type_dim": (PAYMENT_TYPE_DIM_SCHEMA, {"payment_type_name": 15}),
    "rate_code_dim": (RATE_CODE_DIM_SCHEMA, {"rate_code_name": 25}),
    "location_dim": (LOCATION_DIM_SCHEMA, LOCATION_WIDTHS),
    "datetime_dim": (DATETIME_DIM_SCHEMA, {}),
}


def write_dimension_files(tables: dict[str, DataFrame], folder: str) -> None:
    """One CSV file with a header line per dimension. Their size is bounded by
    labels, zones and the hours of the period."""
    for name, rows in tables.items():
        sinks.sink_csv(rows.coalesce(1), f"{folder}/{name}")


def bulk_load_dimensions(spark: SparkSession, folder: str, star: StarSchema) -> dict[str, DataFrame]:
    """Load the dimension CSV files under ``folder`` into their recreated tables.

    The header line is skipped and columns match by position. Each file is stored
    whole or not at all; returns the offending rows per table that was refused.
    """
    refused = {}
    for name, (schema, widths) in DIMENSIONS.items():
        fields = [T.StructField(f.name, f.dataType) for f in schema.fields] + [T.StructField(CORRUPT, T.StringType())]
        rows = read_landing_csv(spark, f"{folder}/{name}", T.StructType(fields))
        try:
            load_whole(rows, star.table(name), schema, widths)
        except LoadRejected as rejected:
            refused[name] = rejected.rows
    return refused


def store_code_dimension(dim: DataFrame, table: str, schema: T.StructType, csv_path: str) -> DataFrame:
    """Store a code dimension as a typed table (recreated) and as a CSV copy
    with a header line, replacing earlier output; returns the stored rows.
    A code dimension holds at most one row per label, so the copy is one
    file."""
    spark = dim.sparkSession
    sinks.recreate_table(spark, table, schema, (schema.fields[0].name,))
    dim.write.insertInto(table)
    sinks.sink_csv(spark.table(table).coalesce(1), csv_path)
    return spark.table(table)


def write_quarantine(raw: DataFrame, period: Period, path: str) -> DataFrame:
    """Store the raw rows the fact load rejects, with their reason, and
    return the stored rows."""
    rejected_rows(raw, period=period).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


# --- layout ------------------------------------------------------------------------------


def write_clustered_star(fact: DataFrame, calendar: DataFrame, star: StarSchema, buckets: int, writers: int = 4) -> DataFrame:
    """Store fact and calendar bucketed and sorted on the hour key with the
    same bucket count; returns the stored fact.  ``writers`` tasks share each
    bucket of the fact."""
    layout.write_clustered(fact, star.fact, "pickup_datetime_id", buckets, writers)
    layout.write_clustered(calendar, star.calendar, "datetime_id", buckets)
    return fact.sparkSession.table(star.fact)


def colocated_peak_hours(star: StarSchema, spark: SparkSession) -> DataFrame:
    """Peak hours from the clustered tables: the join reads matching buckets
    side by side, with no shuffle or broadcast of either table."""
    joined = join_colocated(spark.table(star.fact), spark.table(star.calendar), "pickup_datetime_id", "datetime_id")
    counts = joined.groupBy("hour").agg(F.count(F.lit(1)).alias("ride_cnt"))
    return counts.orderBy(F.desc("ride_cnt"), F.asc("hour"))


def with_pickup_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("pickup_date", key_date("pickup_datetime_id"))


def write_partitioned_fact(fact: DataFrame, path: str) -> DataFrame:
    """Store the fact with one folder per pickup date, files sorted by the
    pickup hour key; returns the stored rows (pickup_date last)."""
    dated = with_pickup_date(fact)
    layout.write_partitioned(dated, path, "pickup_date", "pickup_datetime_id")
    return fact.sparkSession.read.schema(dated.schema).parquet(path)


# --- delivery --------------------------------------------------------------------------


def deliver_to_warehouse(
    fact: DataFrame, url: str, table: str, period: Period, properties: dict | None = None, connections: int = 8
) -> DataFrame:
    """Append fact rows to an external SQL table (created when missing) and
    return the target's rows.  Appends never deduplicate.

    The target is read back over ``connections`` ranges of the pickup hour;
    ``period`` only places their bounds, so rows outside it are read too.
    """
    sinks.sink_jdbc(fact, url, table, properties, connections)
    first, last = (int(hour.strftime("%Y%m%d%H")) for hour in (period.start, period.end))
    return fact.sparkSession.read.jdbc(
        url, table, column="pickup_datetime_id", lowerBound=first, upperBound=last + 1, numPartitions=connections, properties=properties or {}
    )


# --- monthly run -------------------------------------------------------------------------


REPORTS = (
    "rides_by_payment_type",
    "rides_by_rate_code",
    "trip_distance_stats",
    "peak_hours",
    "fare_vs_distance",
    "airport_fee_split",
    "passenger_distribution",
    "avg_fare_by_passengers",
    "rides_by_borough",
    "fare_component_shares",
    "surcharge_by_hour",
)


def monthly_reporting_run(raw: DataFrame, zones: DataFrame, period: Period, star: StarSchema) -> DataFrame:
    """Raw month -> stored star schema -> the eleven reports, each stored as
    ``report_<name>`` in the star's database.  Returns one row per report:
    report_name, table_name and row_cnt.

    The location dimension is loaded all or nothing; when the zone list is
    rejected, the borough report reads the supplied list as delivered.
    """
    spark = raw.sparkSession
    load_star_schema(raw, period, star)
    try:
        locations = load_location_dim(zones, star.locations)
    except LoadRejected:
        locations = zones
    fact = spark.table(star.fact)
    calendar = spark.table(star.calendar)
    inputs = {
        "rides_by_payment_type": (fact, spark.table(star.payment_types)),
        "rides_by_rate_code": (fact, spark.table(star.rate_codes)),
        "peak_hours": (fact, calendar),
        "rides_by_borough": (fact, locations),
        "surcharge_by_hour": (fact, calendar),
    }
    summary = []
    for name in REPORTS:
        args = inputs.get(name, (fact,))
        target = star.table(f"report_{name}")
        getattr(reports, name)(*args).write.mode("overwrite").saveAsTable(target)
        summary.append(
            spark.table(target).agg(F.count(F.lit(1)).alias("row_cnt")).select(
                F.lit(name).alias("report_name"), F.lit(target).alias("table_name"), "row_cnt"
            )
        )
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out


# --- jobs over an input folder ------------------------------------------------------------


def new_star(spark: SparkSession, name: str) -> tuple[StarSchema, str]:
    """A fresh catalog database under the shared folder, and a run folder."""
    root = fresh_dir(spark, name)
    star = StarSchema(fresh_name(name))
    sinks.create_database(spark, star.database, f"{root}/warehouse")
    return star, root
