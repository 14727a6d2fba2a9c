"""Versions of the fact table, the stored summary, day sketches, recovered trips,
fare quotes and the reports on times, against plain Python versions over the collected trips."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from statistics import median

import numpy as np
import pytest
from compare import same_multiset
from pyspark.sql import functions as F

from tripstar.operators import layout
from tripstar.operators.fact import Period
from tripstar.plans import jobs, quarantine, summaries, versions
from tripstar.session import fresh_dir, fresh_name
from tripstar.sources.tables import trip_records


@pytest.fixture(scope="module")
def trips(spark, odd_dir):
    """Fact rows with times, file and landing time, as plain tuples by name."""
    carry = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "source_file", "file_landed_at")
    return jobs.fact.rides_fact(trip_records(spark, odd_dir), period=jobs.DEFAULT_PERIOD, carry=carry).collect()


def rows(df):
    return [tuple(r) for r in df.collect()]


def _date(trip) -> dt.date:
    return dt.datetime.strptime(str(trip.pickup_datetime_id), "%Y%m%d%H").date()


def test_route_durations(spark, odd_dir, trips):
    found = defaultdict(list)
    for t in trips:
        if t.tpep_dropoff_datetime >= t.tpep_pickup_datetime:
            seconds = (t.tpep_dropoff_datetime - t.tpep_pickup_datetime).total_seconds()
            found[t.pickup_location_id, t.dropoff_location_id, t.tpep_pickup_datetime.hour].append(seconds / 60)
    expected = [(*key, len(minutes), median(minutes)) for key, minutes in found.items()]
    assert same_multiset(rows(jobs.route_duration_stats(spark, odd_dir)), expected)[0]


@pytest.mark.parametrize("minutes", [60, 7])
def test_next_pickup_wait(spark, odd_dir, trips, minutes):
    forward = [t for t in trips if t.tpep_dropoff_datetime >= t.tpep_pickup_datetime]
    pickups, found = defaultdict(list), defaultdict(list)
    for t in forward:
        pickups[t.pickup_location_id].append(t.tpep_pickup_datetime)
    for times in pickups.values():
        times.sort()
    for t in forward:
        times = pickups[t.dropoff_location_id]
        at = bisect_right(times, t.tpep_dropoff_datetime)
        wait = (times[at] - t.tpep_dropoff_datetime).total_seconds() / 60 if at < len(times) else None
        found[t.dropoff_location_id, t.tpep_dropoff_datetime.hour].append(wait)
    expected = []
    for key, waits in found.items():
        known = [w for w in waits if w is not None]
        expected.append((*key, len(waits), len(waits) - len(known), median(known) if known else None))
    assert same_multiset(rows(jobs.reports.next_pickup_wait(jobs.timed_trips(spark, odd_dir), minutes)), expected)[0]


def test_next_pickup_wait_odd_rows(spark):
    def trip(start, begin, end, stop):
        return start, dt.datetime(2024, 3, 5, *begin), dt.datetime(2024, 3, 5, *end), stop

    columns = "pickup_location_id int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, dropoff_location_id int"
    made_up = [
        trip(1, (8, 0), (8, 30), 2), trip(1, (8, 0), (8, 30), 2),  # repeated: each counts
        trip(2, (8, 30), (8, 40), 1),  # picked up at the moment of those drop-offs: doesn't end their wait
        trip(2, (12, 0), (12, 10), None), trip(None, (8, 50), (12, 20), 2),  # an unknown zone is no zone
        trip(1, (9, 0), (8, 0), 1),  # ends before it begins
    ]
    found = jobs.reports.next_pickup_wait(spark.createDataFrame(made_up, columns))
    assert sorted(rows(found)) == [(1, 8, 1, 1, None), (2, 8, 2, 0, 210.0), (2, 12, 1, 1, None)]
    assert rows(jobs.reports.next_pickup_wait(spark.createDataFrame([], columns))) == []


def test_versions_stay_as_they_were(spark, odd_dir, trips):
    raw = trip_records(spark, odd_dir)
    star = versions.open_versions(spark, fresh_name("versions"), fresh_dir(spark, "versions"))
    days = sorted(r[0] for r in raw.select(F.to_date("file_landed_at")).distinct().collect())
    assert versions.load_landings(raw.where(F.to_date("file_landed_at") <= days[4]), jobs.DEFAULT_PERIOD, star) == 5
    fifth = rows(versions.fact_as_of(spark, star, 5))
    assert versions.load_landings(raw, jobs.DEFAULT_PERIOD, star) == len(days) - 5
    assert versions.load_landings(raw, jobs.DEFAULT_PERIOD, star) == 0
    for _ in range(2):
        versions.withdraw_files(spark, star, "fix", "_resent.csv")
    last = len(days) + 1
    assert versions.last_version(spark, star) == last
    assert same_multiset(rows(versions.fact_as_of(spark, star, 5)), fifth)[0]

    def held(version: int) -> list:
        kept = [t for t in trips if version == last or t.file_landed_at.date() <= days[version - 1]]
        return [t for t in kept if version < last or not t.source_file.endswith("_resent.csv")]

    for version in (1, 5, last - 1, last):
        assert same_multiset(rows(versions.fact_as_of(spark, star, version)), [tuple(t)[:18] for t in held(version)])[0]
    expected = []
    for version in range(1, last + 1):
        totals = defaultdict(list)
        for t in held(version):
            totals[_date(t)].append(t.total_amount)
        expected += [(version, day, len(amounts), sum(amounts)) for day, amounts in totals.items()]
    assert same_multiset(rows(versions.daily_totals_by_version(spark, star)), expected, digits=7)[0]
    assert same_multiset(rows(jobs.fact_as_of_load(spark, odd_dir)), expected, digits=7)[0]


def plain_summary(trips) -> list[tuple]:
    sums, cent = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)]), Decimal("0.01")
    for t in trips:
        money = [Decimal(repr(v)).quantize(cent, ROUND_HALF_UP) for v in (t.fare_amount, t.tip_amount, t.total_amount)]
        for shown in product((True, False), repeat=3):
            total = sums[tuple(k if s else None for k, s in zip((_date(t), t.payment_type_id, t.rate_code_id), shown))]
            total[0] += 1
            total[1:] = [a + b for a, b in zip(total[1:], money)]
    return [(*key, *total) for key, total in sums.items()]


def test_summary_follows_its_files(spark, odd_dir, trips):
    raw, star = trip_records(spark, odd_dir), summaries.open_summaries(spark, fresh_name("summary"), fresh_dir(spark, "summary"))
    files = sorted({t.source_file for t in trips})
    summaries.deliver_files(raw.where(F.col("source_file").isin(files[:3])), jobs.DEFAULT_PERIOD, star)
    summaries.deliver_files(raw.where(F.col("source_file") > files[1]), jobs.DEFAULT_PERIOD, star)
    assert Counter(rows(summaries.stored_summary(spark, star))) == Counter(plain_summary(trips))

    # A file comes again with half its trips, and another with none that the fact keeps.
    half = raw.where((F.col("source_file") == files[0]) & (F.col("vendorid") == 1))
    none = raw.where(F.col("source_file") == files[5]).withColumn("ratecodeid", F.lit(99.0))
    summaries.deliver_files(half.unionByName(none), jobs.DEFAULT_PERIOD, star)
    summaries.withdraw_files(spark, star, "_resent.csv")
    left = [t for t in trips if t.source_file != files[5] and not t.source_file.endswith("_resent.csv") and (t.source_file != files[0] or t.vendor_id == 1)]
    assert Counter(rows(summaries.stored_summary(spark, star))) == Counter(plain_summary(left))


def test_only_days_that_changed_are_rewritten(spark, odd_dir, trips, monkeypatch):
    raw, star = trip_records(spark, odd_dir), summaries.open_summaries(spark, fresh_name("summary"), fresh_dir(spark, "summary"))
    with monkeypatch.context() as patched:
        patched.setattr(summaries, "refresh_summary", lambda *_: None)  # as if the run had stopped there
        summaries.deliver_files(raw, jobs.DEFAULT_PERIOD, star)
    assert len(summaries.refresh_summary(spark, star)) == len({_date(t) for t in trips}) + 1
    assert summaries.refresh_summary(spark, star) == []
    summaries._drop_partitions(spark, star.table("file_summaries"), "source_file", [trips[0].source_file])
    days = {_date(t).isoformat() for t in trips if t.source_file == trips[0].source_file}
    assert summaries.refresh_summary(spark, star) == [*sorted(days), "all"]
    summaries.withdraw_files(spark, star, "")
    assert rows(summaries.stored_summary(spark, star)) == []


def test_sketches_of_date_ranges(spark, odd_dir, trips):
    found = jobs.route_sketches(spark, odd_dir).collect()
    assert len(found) == 496
    by_day = defaultdict(list)
    for t in trips:
        by_day[_date(t)].append(t)
    for r in found[::7]:
        held = [t for day, some in by_day.items() if r.start_date <= day <= r.end_date for t in some]
        routes, fares = {(t.pickup_location_id, t.dropoff_location_id) for t in held}, np.array([t.fare_amount for t in held])
        assert r.ride_cnt == len(held) and abs(r.route_cnt - len(routes)) <= 0.05 * len(routes)
        if held:
            assert (fares < r.median_fare).mean() <= 0.52 and (fares > r.median_fare).mean() <= 0.52
            assert (fares < r.p95_fare).mean() <= 0.97 and (fares > r.p95_fare).mean() <= 0.07
        else:
            assert r.median_fare is None and r.p95_fare is None


def test_a_new_day_leaves_other_sketches(spark, odd_dir):
    fact, star = jobs.rides_fact(spark, odd_dir), summaries.open_summaries(spark, fresh_name("sketch"), fresh_dir(spark, "sketch"))
    first = fact.where("pickup_datetime_id < 2024030300")
    summaries.sketch_days(first, star)
    files = set(spark.table(star.table("day_sketches")).inputFiles())
    summaries.sketch_days(fact.where("pickup_datetime_id BETWEEN 2024030300 AND 2024030323"), star)
    assert files < set(spark.table(star.table("day_sketches")).inputFiles())
    assert summaries.range_sketches(spark, star, dt.date(2024, 3, 1), dt.date(2024, 3, 3)).count() == 6


def test_recovered_trips(spark, odd_dir, monkeypatch):
    raw, longer = trip_records(spark, odd_dir), Period(jobs.DEFAULT_PERIOD.start, dt.datetime(2024, 4, 30, 23))
    star = quarantine.open_quarantine(spark, fresh_name("recovery"), fresh_dir(spark, "recovery"))
    for _ in range(2):
        quarantine.load_or_quarantine(raw, jobs.DEFAULT_PERIOD, star)
    rejected = rows(jobs.quarantine_rejected_trips(spark, odd_dir))
    assert same_multiset(rows(quarantine.quarantined(spark, star)), rejected)[0]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(quarantine, "_finish", stop)  # rows are stored, the note is missing
        quarantine.recover_trips(spark, longer, star)
    assert same_multiset(rows(quarantine.quarantined(spark, star)), rejected)[0]
    expected = rows(jobs.rides_fact(spark, odd_dir, longer))
    for _ in range(2):
        assert same_multiset(rows(quarantine.recover_trips(spark, longer, star)), expected)[0]
    assert same_multiset(rows(quarantine.quarantined(spark, star)), rows(jobs.quarantine_rejected_trips(spark, odd_dir, longer)))[0]
    assert raw.count() == len(expected) + spark.table(star.table("quarantined_trips")).count()
    assert same_multiset(rows(jobs.recover_quarantined_trips(spark, odd_dir)), expected)[0]


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_quotes_beat_the_median_per_mile(spark, request, which):
    folder = request.getfixturevalue(which)
    paid = [t for t in jobs.rides_fact(spark, folder).collect() if t.fare_amount > 0]
    before, after = [t for t in paid if _date(t).day < 24], [t for t in paid if 24 <= _date(t).day < 31]
    by_mile = defaultdict(list)
    for t in before:
        by_mile[t.rate_code_id, int(t.trip_distance // 1)].append(t.fare_amount)
    usual, anywhere = {key: median(fares) for key, fares in by_mile.items()}, median(t.fare_amount for t in before)
    plain = sum(abs(usual.get((t.rate_code_id, int(t.trip_distance // 1)), anywhere) - t.fare_amount) for t in after)
    found = jobs.upfront_fare_quotes(spark, folder).collect()
    kept = ("pickup_datetime_id", "pickup_location_id", "dropoff_location_id", "rate_code_id", "trip_distance", "fare_amount")
    assert Counter(tuple(r)[:6] for r in found) == Counter(tuple(t[name] for name in kept) for t in after)
    assert min(r.quoted_fare for r in found) >= 0
    assert sum(abs(r.quoted_fare - r.fare_amount) for r in found) <= 1.0 * plain + 1e-6


def test_column_sizes_in_any_storage(spark, odd_dir, scratch):
    """A path that only Spark's own file layer can open."""
    jobs.rides_fact(spark, odd_dir).write.parquet(f"{scratch}/fact")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.sizes.link./in", f"file://{scratch}")
    found = {r.column_name: r.bytes for r in layout.column_sizes(spark, "viewfs://sizes/in/fact").collect()}
    assert set(found) == set(jobs.fact.FACT_COLUMNS) and min(found.values()) > 0
