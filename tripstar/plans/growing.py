"""A warehouse that outlives its runs.

One fact table holds a partition per load: a period's trip records, or one
delivered CSV file. A load is done once it is noted in ``finished_loads``, after
its rows are stored. A run that stopped early left no note, so the next run
loads the same files again, and replaces what they had stored. However files are
grouped into runs, each one's rows are in the table exactly once.

The tables live in a catalog database. To find them again in a later session,
Spark needs a catalog that lasts (``spark.sql.catalogImplementation=hive``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.time import ntz_literal
from tripstar.operators.fact import Period, rides_fact
from tripstar.plans.warehouse import StarSchema
from tripstar.schemas import FACT_COLUMNS, FACT_SCHEMA, RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, ddl
from tripstar.sources.landed import typed_lines
from tripstar.sources.sinks import create_database

LINES_SCHEMA = T.StructType(
    RAW_TRIP_SCHEMA.fields
    + [T.StructField("line_number", T.LongType()), T.StructField("raw_line", T.StringType()), T.StructField("is_good", T.BooleanType())]
)
FINISHED_SCHEMA = T.StructType([T.StructField("finished_at", T.TimestampType())])


def create_partitioned(spark: SparkSession, table: str, schema: T.StructType, partition: str, kind: str = "STRING") -> None:
    """Create ``table`` unless it exists. Overwriting it replaces only the
    partitions that the new rows belong to."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl(schema)}, `{partition}` {kind}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (`{partition}`)"
    )


def open_warehouse(spark: SparkSession, database: str, location: str | None = None) -> StarSchema:
    """The tables of a lasting warehouse, created on first use.

    Delivered files are registered as ``delivered_trips``, typed and matched by
    header name; their bad lines are in ``load_errors``.
    """
    star = StarSchema(database)
    create_database(spark, database, location)
    create_partitioned(spark, star.fact, FACT_SCHEMA, "load_id")
    create_partitioned(spark, star.table("finished_loads"), FINISHED_SCHEMA, "load_id")
    create_partitioned(spark, star.table("delivered_lines"), LINES_SCHEMA, "source_file")
    views = {
        "delivered_trips": f"SELECT {', '.join(RAW_TRIP_COLUMNS)}, source_file, line_number FROM {star.table('delivered_lines')} WHERE is_good",
        "load_errors": f"SELECT source_file, line_number, raw_line FROM {star.table('delivered_lines')} WHERE NOT is_good",
    }
    for name, query in views.items():
        spark.sql(f"CREATE VIEW IF NOT EXISTS {star.table(name)} AS {query}")
    return star


def _finish(spark: SparkSession, star: StarSchema, loads: list[str]) -> None:
    notes = spark.createDataFrame([(load,) for load in loads], "load_id string").select(F.current_timestamp(), "load_id")
    notes.coalesce(1).write.insertInto(star.table("finished_loads"), overwrite=True)


def _unfinished(loads: DataFrame, star: StarSchema) -> list[str]:
    """Those of ``loads`` (one column ``load_id``) that no run has finished."""
    finished = loads.sparkSession.table(star.table("finished_loads")).select("load_id")
    return sorted(row.load_id for row in loads.join(finished, "load_id", "left_anti").collect())


def load_period(raw: DataFrame, period: Period, star: StarSchema) -> None:
    """Load a period's trip records, unless that is done."""
    spark, load = raw.sparkSession, f"trips_{period.start:%Y%m%d%H}_{period.end:%Y%m%d%H}"
    if _unfinished(spark.createDataFrame([(load,)], "load_id string"), star):
        rows = rides_fact(raw, period=period)
        spark.sql(f"INSERT OVERWRITE TABLE {star.fact} PARTITION (load_id = '{load}') SELECT * FROM {{rows}}", rows=rows)
        _finish(spark, star, [load])


def load_deliveries(lines: DataFrame, period: Period, star: StarSchema) -> list[str]:
    """Load the delivered CSV files among ``lines`` (source_file, line_number,
    line) that no run has loaded; returns their names.

    Only names of new files are gathered. Lines are parsed once, into
    ``delivered_lines``; fact rows are made from what is stored there. A file
    must be complete when a run first sees it.
    """
    spark, delivered = lines.sparkSession, star.table("delivered_lines")
    named = lines.where("source_file IS NOT NULL")
    files = _unfinished(named.select(F.col("source_file").alias("load_id")).distinct(), star)
    if not files:
        return []
    typed = typed_lines(named.where(F.col("source_file").isin(files)))
    typed = typed.select(*RAW_TRIP_COLUMNS, "line_number", F.col("line").alias("raw_line"), F.col("_ok").alias("is_good"), "source_file")
    typed.hint("rebalance", "source_file").write.insertInto(delivered, overwrite=True)
    good = spark.table(delivered).where(F.col("source_file").isin(files) & F.col("is_good"))
    rides_fact(good, period=period, carry=("source_file",)).hint("rebalance", "source_file").write.insertInto(star.fact, overwrite=True)
    _finish(spark, star, files)
    return files


def forget_delivery(spark: SparkSession, star: StarSchema, source_file: str) -> None:
    """Take a delivered file's rows out, so that the next run that gets the file
    loads it anew, such as a corrected one. The note goes first: a run that stops
    in between leaves a file that counts as not loaded."""
    name = source_file.replace("\\", "\\\\").replace("'", "\\'")
    for table, column in (("finished_loads", "load_id"), ("rides_fact", "load_id"), ("delivered_lines", "source_file")):
        spark.sql(f"ALTER TABLE {star.table(table)} DROP IF EXISTS PARTITION ({column} = '{name}')")


def stored_fact(spark: SparkSession, star: StarSchema) -> DataFrame:
    """The fact rows of all loads, for any report."""
    return spark.table(star.fact).select(*FACT_COLUMNS)


def load_month(raw: DataFrame, year: int, month: int, calendar: Period, table: str) -> None:
    """Load the trips picked up in one month into ``table``, in place of what an
    earlier run stored for that month. Other months stay as they are.

    ``calendar`` may reach past the month, so that a trip that ends in the next
    one is kept.
    """
    spark, label = raw.sparkSession, year * 100 + month
    first, after = dt.datetime(year, month, 1), dt.datetime(year + month // 12, month % 12 + 1, 1)
    pickup = F.col("tpep_pickup_datetime")
    rows = rides_fact(raw.where((pickup >= ntz_literal(first)) & (pickup < ntz_literal(after))), period=calendar)
    create_partitioned(spark, table, FACT_SCHEMA, "load_month", "INT")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_month = {label}) SELECT * FROM {{rows}}", rows=rows)
