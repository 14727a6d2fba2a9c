"""Dimension builders: calendar, rate code, payment type and location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.codes import code_label
from tripstar.functions.time import calendar_parts, hour_key, ntz_literal
from tripstar.operators.joins import with_row_bound
from tripstar.schemas import LOCATION_DIM_SCHEMA, PAYMENT_TYPE_LABELS, RATE_CODE_LABELS


def datetime_dim(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row per hour from ``start`` to ``end``, both included.

    Columns: datetime_id (yyyyMMddHH), datetime and its calendar parts,
    weekday running from Monday 0 to Sunday 6.
    """
    hours = int((end - start).total_seconds() // 3600)
    stamp = F.timestamp_add("HOUR", F.col("id"), ntz_literal(start))
    calendar = (
        spark.range(hours + 1, numPartitions=max(1, min(64, hours // 50_000 + 1)))
        .select(stamp.alias("datetime"))
        .select(hour_key("datetime").alias("datetime_id"), "datetime", *calendar_parts("datetime"))
    )
    return with_row_bound(calendar, hours + 1)


def code_dimension(raw: DataFrame, code_col: str, labels: dict[int, str], id_col: str, name_col: str) -> DataFrame:
    """Codes seen in ``raw[code_col]`` that have a label, with the label.

    Distinct codes are found with a partial aggregate, so only a handful of
    rows per task reach the shuffle.  Null and unlabelled codes drop out.
    """
    key_type = raw.schema[code_col].dataType
    seen = raw.select(code_col).distinct()
    labelled = seen.select(
        F.col(code_col).alias("code"), code_label(code_col, labels, key_type).alias(name_col)
    ).dropna(subset=[name_col])
    dim = labelled.select(F.col("code").cast("int").alias(id_col), name_col)
    return with_row_bound(dim, len(labels))


def rate_code_dim(raw: DataFrame) -> DataFrame:
    """Rate codes observed raw (before null filling) that have a label."""
    return code_dimension(raw, "ratecodeid", RATE_CODE_LABELS, "rate_code_id", "rate_code_name")


def payment_type_dim(raw: DataFrame) -> DataFrame:
    """Payment types observed raw that have a label; 0 is kept, 5 is not."""
    return code_dimension(raw, "payment_type", PAYMENT_TYPE_LABELS, "payment_type_id", "payment_type_name")


def location_dim(zones: DataFrame) -> DataFrame:
    """The supplied zone list in the location dimension's column types."""
    return zones.select(*[F.col(f.name).cast(f.dataType) for f in LOCATION_DIM_SCHEMA.fields])


def read_location_csv(spark: SparkSession, path: str) -> DataFrame:
    """A supplied zone list CSV, header checked against the declared names."""
    return (
        spark.read.schema(LOCATION_DIM_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
