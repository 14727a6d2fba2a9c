"""Reports and audits against plain Python versions over the collected trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import product
from statistics import mean, median

import pytest
from compare import same_multiset

from tripstar.plans import jobs
from tripstar.schemas import RAW_TRIP_COLUMNS
from tripstar.sources.tables import trip_records, zone_lookup


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    return jobs.rides_fact(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return trip_records(spark, odd_dir).collect()


def check(df, expected, digits=9):
    same, difference = same_multiset([tuple(r) for r in df.collect()], expected, digits)
    assert same, difference


def hour_of(key: int) -> dt.datetime:
    return dt.datetime.strptime(str(key), "%Y%m%d%H")


def test_trips_under_way(spark, odd_dir, fact):
    forward = [t for t in fact if t.pickup_datetime_id <= t.dropoff_datetime_id]
    changes = Counter(hour_of(t.pickup_datetime_id) for t in forward)
    changes.subtract(hour_of(t.dropoff_datetime_id) + dt.timedelta(hours=1) for t in forward)
    hour, under_way, expected = jobs.DEFAULT_PERIOD.start, 0, []
    while hour <= jobs.DEFAULT_PERIOD.end:
        under_way += changes[hour]
        expected.append((int(hour.strftime("%Y%m%d%H")), under_way))
        hour += dt.timedelta(hours=1)
    check(jobs.trips_under_way(spark, odd_dir), expected)


def test_zone_cab_balance(spark, odd_dir, fact):
    out = Counter((t.pickup_location_id, t.pickup_datetime_id) for t in fact)
    back = Counter((t.dropoff_location_id, t.dropoff_datetime_id) for t in fact)
    expected, balance = [], Counter()
    for zone, hour in sorted(out.keys() | back.keys()):
        balance[zone] += back[zone, hour] - out[zone, hour]
        expected.append((zone, hour, out[zone, hour], back[zone, hour], balance[zone]))
    check(jobs.zone_cab_balance(spark, odd_dir), expected)


def test_unusual_fares(spark, odd_dir, fact):
    cents = defaultdict(list)
    for t in fact:
        if t.fare_amount > 0:
            cents[t.pickup_location_id, t.dropoff_location_id].append(round(t.fare_amount * 100))
    usual, expected = {pair: median(fares) for pair, fares in cents.items()}, []
    for t in fact:
        pair = t.pickup_location_id, t.dropoff_location_id
        if t.fare_amount > 0 and round(t.fare_amount * 100) > 3 * usual[pair]:
            expected.append((*t, usual[pair] / 100))
    check(jobs.unusual_fares(spark, odd_dir), expected)


def test_airport_trip_profile(spark, odd_dir, fact):
    airports = {z.location_id for z in zone_lookup(spark, odd_dir).collect() if z.service_zone == "Airports"}
    by_hour = defaultdict(list)
    for t in fact:
        if {t.pickup_location_id, t.dropoff_location_id} & airports:
            by_hour[t.pickup_datetime_id % 100].append(t)
    expected = []
    for hour, trips in by_hour.items():
        charged = sum(t.airport_fee > 0 for t in trips)
        expected.append((hour, len(trips), mean(t.fare_amount for t in trips), mean(t.total_amount for t in trips), charged, 100 * charged / len(trips)))
    check(jobs.airport_trip_profile(spark, odd_dir), expected)


def test_ride_summary_cube(spark, odd_dir, fact):
    sums = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    for t in fact:
        for shown in product((True, False), repeat=3):
            keys = hour_of(t.pickup_datetime_id).date(), t.payment_type_id, t.rate_code_id
            total = sums[tuple(key if show else None for key, show in zip(keys, shown))]
            total[:] = [a + b for a, b in zip(total, (1, t.fare_amount, t.tip_amount, t.total_amount))]
    check(jobs.ride_summary_cube(spark, odd_dir), [(*key, *total) for key, total in sums.items()], digits=8)


def test_total_amount_audit(spark, odd_dir, raw):
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]
    found = defaultdict(list)
    for t in raw:
        found[t.payment_type].append(t.total_amount - sum(t[p] or 0 for p in parts))
    expected = []
    for kind, off in found.items():
        over, under = [d for d in off if d >= 0.005], [-d for d in off if d <= -0.005]
        expected.append((kind, len(off), len(over) + len(under), float(sum(over)), float(sum(under))))
    check(jobs.total_amount_audit(spark, odd_dir), expected, digits=7)


def test_resent_file_overlap(spark, odd_dir, raw):
    files = defaultdict(list)
    for t in raw:
        files[t.source_file].append(tuple(t[c] for c in RAW_TRIP_COLUMNS))
    expected = []
    for name, resent in files.items():
        if name.endswith("_resent.csv"):
            first = files.get(name.replace("_resent.csv", ".csv"), [])
            known, again = set(first), set(resent)
            repeated = sum(trip in known for trip in resent)
            expected.append((name, len(resent), repeated, len(resent) - repeated, len(first), sum(trip not in again for trip in first)))
    check(jobs.resent_file_overlap(spark, odd_dir), expected)
