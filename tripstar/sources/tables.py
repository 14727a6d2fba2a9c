"""Scans of the warehouse's raw inputs and of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripstar.schemas import LANDED_LINE_SCHEMA, LANDED_TRIP_SCHEMA, ZONE_LIST_SCHEMA

RAW_TABLES = ("trip_records", "landed_lines", "zone_lookup")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trip records, read with their declared schema.

    Column names match case-insensitively (``VendorID`` reads as
    ``vendorid``), and no footer has to be read to learn the schema.
    """
    return spark.read.schema(LANDED_TRIP_SCHEMA).parquet(f"{data_dir.rstrip('/')}/trip_records.parquet")


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files as line records (source_file, line_number, line)."""
    return spark.read.schema(LANDED_LINE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/landed_lines.parquet")


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The supplied zone list (location_id, borough, zone, service_zone)."""
    return spark.read.schema(ZONE_LIST_SCHEMA).parquet(f"{data_dir.rstrip('/')}/zone_lookup.parquet")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """CSV with a header line; empty fields read as null.

    With a schema, ``enforceSchema=false`` makes Spark check each file's
    header names against it instead of silently assigning by position.
    Without one, types are inferred in a distributed pass.
    """
    reader = spark.read.option("header", True).option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def scan_catalog(spark: SparkSession, table: str) -> DataFrame:
    """A table by catalog name."""
    return spark.table(table)


# Zoneless timestamps in landing CSV files, microseconds kept.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
