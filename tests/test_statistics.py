"""Distance quantiles, fare-distance correlation and the least-squares line
against exact computations with numpy over the collected fact."""

from __future__ import annotations

import numpy as np
import pytest

from tripstar.plans import jobs
from tripstar.plans.reports import QUANTILES


@pytest.fixture(scope="module")
def fact_arrays(spark, odd_dir):
    rows = jobs.build_rides_fact(spark, odd_dir).select("fare_amount", "trip_distance").collect()
    fare = np.array([r.fare_amount for r in rows], dtype=np.float64)
    dist = np.array([r.trip_distance for r in rows], dtype=np.float64)
    return fare, dist


def test_quantiles_within_rank_tolerance(spark, odd_dir, fact_arrays):
    _, dist = fact_arrays
    ordered = np.sort(dist)
    n = len(ordered)
    got = jobs.trip_distance_quantiles(spark, odd_dir).first().asDict()
    for name, q in QUANTILES.items():
        ranks = np.nonzero(ordered == got[name])[0] + 1
        assert len(ranks) > 0, name
        assert np.min(np.abs(ranks - q * n)) <= 0.01 * n, name


def test_correlation(spark, odd_dir, fact_arrays):
    fare, dist = fact_arrays
    keep = dist != 0
    got = jobs.fare_distance_correlation(spark, odd_dir).first()
    assert got.pair_cnt == keep.sum()
    assert got.correlation == pytest.approx(np.corrcoef(fare[keep], dist[keep])[0, 1], rel=1e-9)


def test_least_squares_line(spark, odd_dir, fact_arrays):
    fare, dist = fact_arrays
    keep = dist != 0
    slope, intercept = np.polyfit(dist[keep], fare[keep], 1)
    got = jobs.fare_distance_fit(spark, odd_dir).first()
    assert got.row_cnt == keep.sum()
    assert got.slope == pytest.approx(slope, rel=1e-7)
    assert got.intercept == pytest.approx(intercept, rel=1e-7)


def test_histogram_sums_to_fact(spark, sf_small):
    total = sum(r.ride_cnt for r in jobs.trip_distance_histogram(spark, sf_small).collect())
    assert total == jobs.build_rides_fact(spark, sf_small).count()
