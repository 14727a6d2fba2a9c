"""The fact transform: raw trip records -> star-schema fact rows.

Each trip keeps its row when both its pickup hour and its drop-off hour are
calendar rows and its rate code, after filling, is not the sentinel.  Kept
rows get hour keys, fill defaults, renamed ids and amounts narrowed to
32-bit float.  The transform has no action, so it serves batch jobs and
streams alike.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.functions.time import hour_key, ntz_literal
from tripstar.operators.dimensions import datetime_dim
from tripstar.operators.joins import BROADCAST_ROW_LIMIT, bounded_rows
from tripstar.schemas import (
    FACT_COLUMNS,
    FACT_FLOAT_COLUMNS,
    FACT_ID_RENAMES,
    FILL_DEFAULTS,
    LANDED_TRIP_COLUMNS,
    SENTINEL_RATE_CODES,
)

OUTSIDE_CALENDAR = "outside_calendar"
SENTINEL_RATE = "rate_code_99"


@dataclass(frozen=True)
class Period:
    """A load period: the calendar's first and last hour, both included."""

    start: dt.datetime
    end: dt.datetime

    @property
    def hours(self) -> int:
        return int((self.end - self.start).total_seconds() // 3600) + 1

    @property
    def days(self) -> int:
        """Whole days from the first hour to the last."""
        return (self.end - self.start).days

    def calendar(self, spark: SparkSession) -> DataFrame:
        """The period's hourly calendar, built once per session."""
        return _calendar(spark, self.start, self.end)

    def covers(self, ts: Column) -> Column:
        """True when ``ts`` floored to the hour is a calendar hour.

        Pushed to the scan as a range filter, it lets Parquet skip row groups
        outside the period before any join runs.
        """
        return (ts >= ntz_literal(self.start)) & (ts < ntz_literal(self.end + dt.timedelta(hours=1)))


@lru_cache(maxsize=32)
def _calendar(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return datetime_dim(spark, start, end)


def fill(column: str, value: float) -> Column:
    """``column`` with null and NaN replaced by ``value``."""
    return F.coalesce(F.nanvl(F.col(column), F.lit(None).cast("double")), F.lit(value))


def filled_rate_code() -> Column:
    """Rate code after filling a missing one with 1, as int."""
    return fill("ratecodeid", FILL_DEFAULTS["ratecodeid"]).cast("int")


@lru_cache(maxsize=1)
def fact_columns() -> tuple[Column, ...]:
    """The 18 fact columns, in stored order, from a keyed raw row.

    The expressions never change, so they are built once per process
    instead of with a few hundred gateway calls per plan.
    """
    exprs = {
        "pickup_datetime_id": F.col("pickup_datetime_id"),
        "dropoff_datetime_id": F.col("dropoff_datetime_id"),
        "rate_code_id": F.col("rate_code_id"),
        "passenger_count": fill("passenger_count", FILL_DEFAULTS["passenger_count"]).cast("int"),
    }
    for raw, fact in FACT_ID_RENAMES.items():
        exprs[fact] = F.col(raw).cast("int")
    for name in FACT_FLOAT_COLUMNS:
        value = fill(name, FILL_DEFAULTS[name]) if name in FILL_DEFAULTS else F.col(name)
        exprs[name] = value.cast("float")
    return tuple(exprs[name].alias(name) for name in FACT_COLUMNS)


@lru_cache(maxsize=1)
def _key_columns() -> tuple[tuple[str, Column], ...]:
    return (
        ("pickup_datetime_id", hour_key("tpep_pickup_datetime")),
        ("dropoff_datetime_id", hour_key("tpep_dropoff_datetime")),
        ("rate_code_id", filled_rate_code()),
    )


def with_keys(raw: DataFrame) -> DataFrame:
    """Raw rows plus both hour keys and the filled rate code."""
    return raw.withColumns(dict(_key_columns()))


def calendar_keys(spark: SparkSession, calendar: DataFrame | None, period: Period | None) -> DataFrame:
    """The calendar's hour keys, broadcast when their number is bounded."""
    if calendar is None:
        if period is None:
            raise ValueError("give a calendar or a period")
        keys = period.calendar(spark).select("datetime_id")
        return F.broadcast(keys) if period.hours <= BROADCAST_ROW_LIMIT else keys
    keys = calendar.select("datetime_id").distinct()
    return F.broadcast(keys) if bounded_rows(calendar) else keys


def calendar_period(calendar: DataFrame) -> Period | None:
    """From the first to the last hour of a calendar; null for an empty one."""
    first, last = calendar.agg(F.min("datetime_id"), F.max("datetime_id")).first()
    if first is None:
        return None
    return Period(dt.datetime.strptime(str(first), "%Y%m%d%H"), dt.datetime.strptime(str(last), "%Y%m%d%H"))


def rides_fact(
    raw: DataFrame, calendar: DataFrame | None = None, period: Period | None = None, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fact rows of ``raw`` trip records, followed by the raw columns named in
    ``carry``.

    ``calendar`` is the datetime dimension (re-read whole on each call);
    without it, the calendar of ``period`` is generated.  The calendar's time
    range also filters the scan; a ``period`` given besides a calendar has no
    effect.  Identical trips all stay; orphan
    codes, negative amounts and zero distances stay.
    """
    spark = raw.sparkSession
    keys = calendar_keys(spark, calendar, period)
    if calendar is not None:
        period = calendar_period(calendar)
    if period is not None:
        raw = raw.where(period.covers(F.col("tpep_pickup_datetime")) & period.covers(F.col("tpep_dropoff_datetime")))
    keyed = with_keys(raw)
    # Both lookups use the same broadcast side, so Spark ships it once.
    in_calendar = keyed.join(
        keys.alias("pickup_hour"), F.col("pickup_datetime_id") == F.col("pickup_hour.datetime_id"), "left_semi"
    ).join(keys.alias("dropoff_hour"), F.col("dropoff_datetime_id") == F.col("dropoff_hour.datetime_id"), "left_semi")
    kept = in_calendar.where(~F.col("rate_code_id").isin(*SENTINEL_RATE_CODES))
    return kept.select(*fact_columns(), *carry)


def classify_rows(raw: DataFrame, calendar: DataFrame | None = None, period: Period | None = None) -> DataFrame:
    """Every raw row with ``reject_reason``: outside_calendar when either hour
    is null or not a calendar hour, else rate_code_99 when the filled rate
    code is the sentinel, else null (the row becomes a fact row)."""
    spark = raw.sparkSession
    keys = calendar_keys(spark, calendar, period)
    keyed = with_keys(raw)
    flagged = keyed.join(
        keys.alias("pickup_hour"), F.col("pickup_datetime_id") == F.col("pickup_hour.datetime_id"), "left"
    ).join(keys.alias("dropoff_hour"), F.col("dropoff_datetime_id") == F.col("dropoff_hour.datetime_id"), "left")
    flagged = flagged.select(
        *keyed.columns,
        F.col("pickup_hour.datetime_id").isNotNull().alias("_pickup_known"),
        F.col("dropoff_hour.datetime_id").isNotNull().alias("_dropoff_known"),
    )
    reason = F.when(~F.col("_pickup_known") | ~F.col("_dropoff_known"), F.lit(OUTSIDE_CALENDAR)).when(
        F.col("rate_code_id").isin(*SENTINEL_RATE_CODES), F.lit(SENTINEL_RATE)
    )
    return flagged.withColumn("reject_reason", reason).drop("_pickup_known", "_dropoff_known")


def rejected_rows(raw: DataFrame, calendar: DataFrame | None = None, period: Period | None = None) -> DataFrame:
    """Raw rows the fact load rejects: all landed columns plus reject_reason."""
    classified = classify_rows(raw, calendar, period)
    return classified.where(F.col("reject_reason").isNotNull()).select(*LANDED_TRIP_COLUMNS, "reject_reason")
