"""Zone activity kept current as trip files land: pickups per quarter of an
hour, and alerts for zones that fell silent."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from tripstar.functions.time import hour_floor
from tripstar.schemas import LANDED_TRIP_SCHEMA
from tripstar.streaming.incremental import create_target, landing_stream, read_target, run_available, write_batch

ZONE_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("ride_cnt", T.LongType()),
    ]
)
SILENCE_SCHEMA = T.StructType(
    [
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("silent_since", T.TimestampNTZType()),
        T.StructField("alert_at", T.TimestampNTZType()),
    ]
)
_HOUR_MS = 3_600_000
# Timers need this state store.
_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_TIMER_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _window_start(ts: str, minutes: int) -> Column:
    """``ts`` floored to a window of ``minutes``; 60 is a multiple of them."""
    return hour_floor(ts) + F.make_dt_interval(mins=F.floor(F.minute(ts) / minutes).cast("int") * minutes)


def live_zone_windows(
    spark: SparkSession,
    landing: str,
    windows: str,
    late: str,
    checkpoint: str,
    minutes: int = 15,
    open_hours: int = 48,
    schema: T.StructType = LANDED_TRIP_SCHEMA,
    fmt: str = "csv",
) -> DataFrame:
    """Count pickups per zone and window of ``minutes`` as trip files land.

    A window closes ``open_hours`` after its end. Trips in files that land
    later no longer change it: they go whole to the ``late`` table. The clock
    is the landing time of a trip's own file rather than the newest pickup seen
    so far, so a trip's side doesn't depend on how files fall into batches, and
    a meter whose clock runs ahead closes nothing.

    Returns ``pickup_location_id``, ``window_start``, ``ride_cnt`` (counted in
    time) and ``late_cnt``. Every landed trip is in one of the two counts; those
    without a pickup time are in time, in a window of null.
    """
    create_target(spark, windows, ZONE_WINDOW_SCHEMA)
    create_target(spark, late, schema)
    zone, start = F.col("pulocationid").cast("int").alias("pickup_location_id"), _window_start("tpep_pickup_datetime", minutes)
    closes = start + F.make_dt_interval(hours=F.lit(open_hours), mins=F.lit(minutes))
    in_time = F.coalesce(F.col("file_landed_at") < closes, F.lit(True))

    def tally(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = batch.where(in_time).groupBy(zone, start.alias("window_start")).agg(F.count("*").alias("ride_cnt"))
            write_batch(counts, windows, batch_id)
            write_batch(batch.where(~in_time), late, batch_id)
        finally:
            batch.unpersist()

    run_available(landing_stream(spark, landing, schema, fmt).writeStream.foreachBatch(tally), checkpoint)
    counted = read_target(spark, windows, ZONE_WINDOW_SCHEMA).withColumn("late_cnt", F.lit(0))
    missed = read_target(spark, late, schema).select(zone, start.alias("window_start"), F.lit(0).alias("ride_cnt"), F.lit(1).alias("late_cnt"))
    both = counted.unionByName(missed).groupBy("pickup_location_id", "window_start")
    return both.agg(F.sum("ride_cnt").alias("ride_cnt"), F.sum("late_cnt").alias("late_cnt"))


class SilenceWatch(StatefulProcessor):
    """Per zone: the end of its last active hour, and a timer for the alert."""

    def __init__(self, silent_hours: int) -> None:
        self.silence = silent_hours * _HOUR_MS

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "since long, alerted boolean")

    def handleInputRows(self, key: tuple[int], rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        since, alerted = self.last.get() if self.last.exists() else (None, True)
        if not alerted:
            self.handle.deleteTimer(since + self.silence)
        found = []
        for start in sorted(int(start) for frame in rows for start in frame["start"]):
            if not alerted and start - since >= self.silence:
                found.append(since)
            since, alerted = start + _HOUR_MS, False
        if since + self.silence <= timerValues.getCurrentWatermarkInMs():
            found.append(since)
            alerted = True
        else:
            self.handle.registerTimer(since + self.silence)
        self.last.update((since, alerted))
        yield self._alerts(key, found)

    def handleExpiredTimer(self, key: tuple[int], timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        since = expiredTimerInfo.getExpiryTimeInMs() - self.silence
        self.last.update((since, True))
        yield self._alerts(key, [since])

    def close(self) -> None:
        pass

    def _alerts(self, key: tuple[int], found: list[int]) -> pd.DataFrame:
        since = pd.Series(found, dtype="int64")
        times = {"silent_since": pd.to_datetime(since, unit="ms"), "alert_at": pd.to_datetime(since + self.silence, unit="ms")}
        return pd.DataFrame({"pickup_location_id": pd.Series([key[0]] * len(found), dtype="int32"), **times})


def silent_zone_alerts(
    spark: SparkSession,
    landing: str,
    alerts: str,
    checkpoint: str,
    silent_hours: int = 6,
    delay: str = "3 days",
    schema: T.StructType = LANDED_TRIP_SCHEMA,
    fmt: str = "csv",
) -> DataFrame:
    """Alert once for every time that a zone has no pickup for ``silent_hours``.

    Trips are first reduced to the hours in which a zone had a pickup, so a busy
    zone's trips are never gathered. An hour is final when the newest pickup is
    ``delay`` past it; trips that land later are left out. Each zone keeps its
    last active hour as state, with a timer for the moment when its silence gets
    too long. Zones that never had a pickup raise no alert.

    Returns ``pickup_location_id``, ``silent_since`` (end of the last active
    hour) and ``alert_at`` of all alerts so far. A restart or a replayed batch
    adds none.
    """
    create_target(spark, alerts, SILENCE_SCHEMA)
    # A watermark needs an instant: the wall-clock time is taken as UTC, here and in the state.
    at = "tpep_pickup_datetime"
    instant = F.make_timestamp(F.year(at), F.month(at), F.dayofmonth(at), F.hour(at), F.minute(at), F.second(at), F.lit("UTC"))
    zone = F.col("pulocationid").cast("int").alias("pickup_location_id")
    trips = landing_stream(spark, landing, schema, fmt).where("pulocationid IS NOT NULL").select(zone, instant.alias("at"))
    active = trips.withWatermark("at", delay).groupBy(F.window("at", "1 hour"), "pickup_location_id").agg(F.count("*").alias("ride_cnt"))
    hours = active.select("pickup_location_id", F.unix_millis("window.start").alias("start"), F.window_time("window").alias("at"))
    found = hours.groupBy("pickup_location_id").transformWithStateInPandas(SilenceWatch(silent_hours), SILENCE_SCHEMA, "Append", "EventTime")
    before = spark.conf.get(_STORE_CONF)
    spark.conf.set(_STORE_CONF, _TIMER_STORE)
    try:
        run_available(found.writeStream.outputMode("append").foreachBatch(lambda batch, i: write_batch(batch, alerts, i)), checkpoint)
    finally:
        spark.conf.set(_STORE_CONF, before)
    return read_target(spark, alerts, SILENCE_SCHEMA)
