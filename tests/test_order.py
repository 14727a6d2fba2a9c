"""Reports with a stated order return rows in that order."""

from __future__ import annotations

import datetime as dt

from tripstar.plans import jobs


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return keys == sorted(keys)


def test_peak_hours_busiest_first(spark, sf_small):
    rows = jobs.peak_hours(spark, sf_small).collect()
    assert _is_sorted(rows, lambda r: (-r.ride_cnt, r.hour))


def test_surcharge_by_hour_largest_count_first(spark, sf_small):
    rows = jobs.surcharge_by_hour(spark, sf_small).collect()
    assert _is_sorted(rows, lambda r: (-r.ride_cnt_by_hour, r.hour))


def test_avg_fare_highest_first(spark, sf_small):
    rows = jobs.avg_fare_by_passengers(spark, sf_small).collect()
    assert _is_sorted(rows, lambda r: (-r.avg_fare_passenger_cnt, r.passenger_count))


def test_fare_vs_distance_ascending(spark, odd_dir):
    rows = jobs.fare_vs_distance(spark, odd_dir).collect()
    assert len(rows) > 1000
    assert _is_sorted(rows, lambda r: (r.fare_amount, r.trip_distance))


def test_rate_code_value_counts_most_frequent_first(spark, odd_dir):
    rows = jobs.rate_code_value_counts(spark, odd_dir).collect()
    assert _is_sorted(rows, lambda r: (-r.cnt, r.ratecodeid))


def test_daily_and_weekday_ascending(spark, sf_small):
    days = jobs.daily_ride_counts(spark, sf_small).collect()
    assert _is_sorted(days, lambda r: r.ride_date)
    assert all(isinstance(r.ride_date, dt.date) for r in days)
    weekdays = jobs.rides_by_weekday(spark, sf_small).collect()
    assert [r.weekday for r in weekdays] == sorted(r.weekday for r in weekdays)


def test_top_zones_ranks(spark, odd_dir):
    rows = jobs.top_zones(spark, odd_dir).collect()
    for role in ("pickup", "dropoff"):
        mine = sorted((r for r in rows if r.role == role), key=lambda r: r.zone_rank)
        assert [r.zone_rank for r in mine] == list(range(1, len(mine) + 1))
        assert _is_sorted(mine, lambda r: (-r.ride_cnt, r.location_id))


def test_trip_duration_by_hour(spark, odd_dir):
    rows = jobs.trip_duration_stats(spark, odd_dir).collect()
    assert [r.hour for r in rows] == sorted(r.hour for r in rows)
    assert sum(r.ride_cnt for r in rows) == jobs.build_rides_fact(spark, odd_dir).count()
    assert sum(r.negative_cnt for r in rows) > 0
