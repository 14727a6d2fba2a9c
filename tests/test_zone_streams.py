"""Zone windows and silence alerts over files that land in waves, with reruns
and a replayed batch."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from compare import duckdb_rows, same_multiset
from pyspark.sql import functions as F

from tripstar.plans.reference_sql import reference_sql
from tripstar.schemas import LANDED_TRIP_SCHEMA
from tripstar.sources.tables import trip_records
from tripstar.streaming import zones

START = dt.datetime(2024, 3, 1)
HOUR = dt.timedelta(hours=1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def drop_last_commit(checkpoint):
    """Leaves the checkpoint as a crash between a write and its commit does."""
    commits = f"{checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_windows_and_late_trips_hold_every_trip(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    trips = trip_records(spark, folder)
    paths = [f"{scratch}/{name}" for name in ("landing", "windows", "late", "checkpoint")]
    early = F.coalesce(F.col("file_landed_at") < F.lit("2024-03-15").cast("timestamp_ntz"), F.lit(False))
    for wave in (trips.where(early), trips.where(~early)):
        wave.write.mode("append").parquet(paths[0])
        found = rows(zones.live_zone_windows(spark, *paths, fmt="parquet"))
    expected = duckdb_rows(folder, reference_sql("live_zone_windows"))[1]
    assert same_multiset(found, expected)[0]
    assert sum(r[2] + r[3] for r in found) == trips.count() and any(r[3] for r in found)
    drop_last_commit(paths[3])
    assert same_multiset(rows(zones.live_zone_windows(spark, *paths, fmt="parquet")), expected)[0]


def land_pickups(spark, pickups, landing):
    """Made-up trips that have nothing but a zone and a pickup time."""
    made = spark.createDataFrame(pickups, "pulocationid long, tpep_pickup_datetime timestamp_ntz")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in LANDED_TRIP_SCHEMA if f.name not in made.columns]
    made.select("*", *missing).select(LANDED_TRIP_SCHEMA.names).coalesce(1).write.mode("append").parquet(landing)


def silences(pickups, hours, until):
    """Every zone's silences by looking at each active hour and the next one."""
    found = []
    for zone in {z for z, _ in pickups if z is not None}:
        active = sorted({t.replace(minute=0, second=0) for z, t in pickups if z == zone})
        for at, following in zip(active, [*active[1:], None]):
            since = at + HOUR
            if since + hours * HOUR <= (following or until):
                found.append((zone, since, since + hours * HOUR))
    return sorted(found)


def test_each_silence_raises_one_alert(spark, scratch):
    draw = random.Random(5)
    waves = []
    for day in range(0, 9, 3):
        some = [(zone, START + dt.timedelta(days=day, minutes=draw.randrange(3 * 1440))) for zone in range(1, 6) for _ in range(zone * 9)]
        # Zone 9 marks each wave's end, so the next wave holds nothing late.
        waves.append([*some, (None, START), (9, START + dt.timedelta(days=day + 3, minutes=-1))])
    paths = [f"{scratch}/{name}" for name in ("landing", "alerts", "checkpoint")]
    seen = []
    for wave in waves:
        land_pickups(spark, wave, paths[0])
        seen += wave
        found = rows(zones.silent_zone_alerts(spark, *paths, delay="0 seconds", fmt="parquet"))
        newest = max(t for _, t in seen)
        # The hour of the newest pickup isn't over, so it is no active hour yet.
        final = [(z, t) for z, t in seen if t < newest.replace(minute=0)]
        assert sorted(found) == silences(final, 6, newest)
    assert len(found) > 20
    drop_last_commit(paths[2])
    again = rows(zones.silent_zone_alerts(spark, *paths, delay="0 seconds", fmt="parquet"))
    assert sorted(again) == sorted(found)
