"""Incremental loads over landing folders with Structured Streaming.

Each run picks up only the files that landed since the last run: the file
source records every file it has handed out in the checkpoint, and
``trigger(availableNow=True)`` processes what is there and stops, so the
same code serves a scheduled batch run and a continuous stream.

Exactly once: ``foreachBatch`` may replay a micro-batch after a failure
between the write and the checkpoint commit.  Every write therefore goes
to the batch's own ``_batch=<id>`` partition with dynamic partition
overwrite: a replay replaces its own earlier output and touches nothing
else.  Batch ids restart with a new checkpoint, so a target and its
checkpoint are created, and reset, together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators.fact import Period, rides_fact
from tripstar.operators.joins import broadcast_if_bounded
from tripstar.plans.reports import sort_small
from tripstar.sources.sinks import LANDING_CSV_OPTIONS
from tripstar.schemas import FACT_SCHEMA, LANDED_LINE_SCHEMA, LANDED_TRIP_SCHEMA, RAW_TRIP_COLUMNS
from tripstar.sources.landed import good_rows, load_errors, typed_lines
from tripstar.sources.tables import CSV_TIMESTAMP_FORMAT

BATCH_COLUMN = "_batch"

PARSED_TRIP_SCHEMA = T.StructType(
    [f for f in LANDED_TRIP_SCHEMA.fields if f.name in RAW_TRIP_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("line_number", T.LongType())]
)
LOAD_ERROR_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("raw_line", T.StringType()),
    ]
)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition, replacing any
    earlier attempt of the same batch."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def create_target(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty target folder with its schema, so it reads before
    the first batch lands."""
    empty = spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0))
    empty.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)


def read_target(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended by every batch, without the batch column."""
    full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(path).drop(BATCH_COLUMN)


def landing_stream(
    spark: SparkSession, landing: str, schema: T.StructType = LANDED_TRIP_SCHEMA, fmt: str = "csv"
) -> DataFrame:
    """New trip files under ``landing``, oldest first: CSV with a header
    line, or Parquet.  ``key=value`` folders fill the schema's columns of
    that name."""
    reader = spark.readStream.schema(schema)
    if fmt == "csv":
        # A header that doesn't name the schema's columns in their order stops the load.
        reader = reader.options(**LANDING_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.format(fmt).load(landing)


def run_available(writer, checkpoint: str) -> None:
    """Process the files that are there, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def incremental_fact_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    calendar: Callable[[SparkSession], DataFrame],
    period: Period | None = None,
    schema: T.StructType = LANDED_TRIP_SCHEMA,
    fmt: str = "csv",
) -> DataFrame:
    """Turn every trip file landed since the last run into fact rows and
    append them to ``target``; returns the whole fact table.

    ``calendar`` is called for every micro-batch, so the calendar is re-read
    whole on each run.  A late file for a day already loaded adds its rows;
    a run with no new file adds nothing.
    """
    create_target(spark, target, FACT_SCHEMA)

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(rides_fact(batch, calendar=calendar(spark), period=period), target, batch_id)

    run_available(landing_stream(spark, landing, schema, fmt).writeStream.foreachBatch(load), checkpoint)
    return read_target(spark, target, FACT_SCHEMA)


def landed_lines_stream(spark: SparkSession, landing: str) -> DataFrame:
    """New delivered CSV files under ``landing``, as line records.  All
    lines of one delivered file must land in one commit, so a file's header
    always arrives with its data lines."""
    return spark.readStream.schema(LANDED_LINE_SCHEMA).parquet(landing)


def incremental_csv_ingest(
    spark: SparkSession, landing: str, raw_target: str, quarantine: str, checkpoint: str
) -> DataFrame:
    """Parse every delivered CSV file landed since the last run: good lines
    are appended to the typed raw table, bad lines to the quarantine.
    Returns the raw table."""
    create_target(spark, raw_target, PARSED_TRIP_SCHEMA)
    create_target(spark, quarantine, LOAD_ERROR_SCHEMA)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        typed = typed_lines(batch).persist()
        try:
            write_batch(good_rows(typed), raw_target, batch_id)
            write_batch(load_errors(typed), quarantine, batch_id)
        finally:
            typed.unpersist()

    run_available(landed_lines_stream(spark, landing).writeStream.foreachBatch(ingest), checkpoint)
    return read_target(spark, raw_target, PARSED_TRIP_SCHEMA)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_target(spark, quarantine, LOAD_ERROR_SCHEMA)


HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.ShortType()), T.StructField("ride_cnt", T.LongType())])


def hourly_rides_stream(
    spark: SparkSession,
    landing: str,
    result: str,
    checkpoint: str,
    calendar: Callable[[SparkSession], DataFrame],
    period: Period | None = None,
    schema: T.StructType = LANDED_TRIP_SCHEMA,
    fmt: str = "csv",
) -> DataFrame:
    """Keep trips per pickup hour of day current as trip files land.

    The counts live in the streaming state store (24 keys at most), updated
    by each micro-batch; the complete result replaces ``result`` after every
    batch, which is idempotent under replay.  Returns the current counts,
    busiest hour first.
    """
    hours = calendar(spark)
    facts = rides_fact(landing_stream(spark, landing, schema, fmt), calendar=hours, period=period)
    hour_of = broadcast_if_bounded(hours).select(F.col("datetime_id").alias("pickup_datetime_id"), "hour")
    counts = facts.select("pickup_datetime_id").join(hour_of, "pickup_datetime_id").groupBy("hour").agg(
        F.count(F.lit(1)).alias("ride_cnt")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    current = spark.read.schema(HOURLY_SCHEMA).parquet(result)
    return sort_small(current, F.desc("ride_cnt"), F.asc("hour"))

