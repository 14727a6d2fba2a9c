"""Sinks: CSV folders, typed catalog tables, appends, truncation and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.schemas import ddl
from tripstar.sources.tables import CSV_TIMESTAMP_FORMAT


# Keeps every string as it is: blanks at the ends, quotes and line breaks, and
# empty strings apart from nulls. Files with line breaks can't be split, so
# readers set multiLine and files should stay small.
LANDING_CSV_OPTIONS = {
    "header": True,
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """CSV with a header line, replacing earlier output.  With partition
    columns, only the partitions written are replaced."""
    writer = (
        df.write.mode(mode)
        .options(**LANDING_CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """A catalog database; its managed tables live under ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def recreate_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    not_null: tuple[str, ...] = (),
    widths: dict[str, int] | None = None,
    fmt: str = "parquet",
) -> None:
    """Drop the table if present and create it empty with declared types,
    NOT NULL columns and VARCHAR widths."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({ddl(schema, not_null, widths)}) USING {fmt}")


def copy_csv(spark: SparkSession, table: str, path: str, schema: T.StructType, sep: str = ",") -> None:
    """Bulk-append a CSV with one header line to a typed table; a line that
    does not parse fails the whole load."""
    rows = spark.read.schema(schema).option("header", True).option("sep", sep).option("mode", "FAILFAST").csv(path)
    rows.write.insertInto(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to a table by column name, creating it when missing.
    Rows are never deduplicated: identical trips are legal."""
    df.write.mode("append").saveAsTable(table)


def clear_table(spark: SparkSession, table: str) -> None:
    """Remove every row and keep the table's definition."""
    spark.sql(f"TRUNCATE TABLE {table}")


def sink_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, connections: int = 8, batch_rows: int = 10_000
) -> None:
    """Append rows to a table in an external SQL database, creating the
    table when missing.  At most ``connections`` tasks write at once, each
    in batches of ``batch_rows`` inserts; the work before the write keeps its
    own tasks."""
    (
        df.repartition(connections).write.mode("append")
        .option("numPartitions", connections)
        .option("batchsize", batch_rows)
        .jdbc(url, table, properties=properties or {})
    )
