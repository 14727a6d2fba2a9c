"""Wall-clock time expressions.

Every expression here works on the parts of a zoneless timestamp, so the
session time zone never shifts an hour (``date_trunc`` and ``date_format``
would pass the value through the session zone).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zoneless timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def hour_key(ts: Column | str) -> Column:
    """Hour key ``yyyyMMddHH`` as int, such as 2024030714; null stays null.

    Fits an int through the year 2147.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.year(ts) * 1000000 + F.month(ts) * 10000 + F.dayofmonth(ts) * 100 + F.hour(ts)
    ).cast("int")


def hour_floor(ts: Column | str) -> Column:
    """The timestamp floored to its hour, built from its parts."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def key_hour(key: Column | str) -> Column:
    """Hour of day (0-23) of an hour key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(key, F.lit(100)).cast("int")


def key_date(key: Column | str) -> Column:
    """Calendar date of an hour key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_date(
        F.floor(key / 1000000).cast("int"),
        F.pmod(F.floor(key / 10000), F.lit(100)).cast("int"),
        F.pmod(F.floor(key / 100), F.lit(100)).cast("int"),
    )


def calendar_parts(ts: Column | str) -> list[Column]:
    """year, month, day, hour and weekday (Monday 0 .. Sunday 6), as smallint."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return [
        F.year(ts).cast("short").alias("year"),
        F.month(ts).cast("short").alias("month"),
        F.dayofmonth(ts).cast("short").alias("day"),
        F.hour(ts).cast("short").alias("hour"),
        F.weekday(ts).cast("short").alias("weekday"),
    ]
