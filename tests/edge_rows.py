"""Hand-written raw trips that pin the fact rules, with a calendar from
2023-10-01 00:00 to 2023-10-31 00:00.  Columns not listed are constant:
both zones 1, congestion surcharge null, total equal to the fare, other
amounts 0."""

from __future__ import annotations

import datetime as dt

from tripstar.operators.fact import Period
from tripstar.schemas import LANDED_TRIP_SCHEMA

PERIOD = Period(dt.datetime(2023, 10, 1), dt.datetime(2023, 10, 31))


def ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


# (pickup, drop-off, vendor, rate, payment, passengers, distance, fare, extra, airport fee, kept)
EDGE_ROWS = [
    ("2023-10-01 00:00:00", "2023-10-01 00:10:00", 1, 1.0, 1, 1.0, 2.0, 10.0, 1.0, 0.0, True),
    ("2023-10-01 00:00:00", "2023-10-01 00:10:00", 1, 1.0, 1, 1.0, 2.0, 10.0, 1.0, 0.0, True),
    ("2023-10-02 08:59:59", "2023-10-02 09:00:00", 2, None, 0, None, 0.0, 20.0, 0.0, None, True),
    ("2023-10-02 08:15:00", "2023-10-02 08:45:00", None, 2.0, 5, 2.0, 16.0, 70.0, 5.0, 1.75, True),
    ("2023-10-30 23:50:00", "2023-10-31 00:59:59", 2, 7.0, 4, 1.0, 5.0, -10.0, -1.0, -1.75, True),
    ("2023-10-03 12:00:00", "2023-10-03 12:20:00", 1, 99.0, 2, 1.0, 3.0, 15.0, 0.0, 0.0, False),
    ("2023-10-30 23:50:00", "2023-10-31 01:00:00", 1, 1.0, 1, 1.0, 3.0, 15.0, 0.0, 0.0, False),
    ("2023-09-30 23:59:59", "2023-10-01 00:10:00", 1, 1.0, 1, 1.0, 3.0, 15.0, 0.0, 0.0, False),
    ("2023-10-04 10:00:00", None, 1, 1.0, 1, 1.0, 3.0, 15.0, 0.0, 0.0, False),
]


def edge_raw(spark):
    rows = []
    for i, (pu, do, vendor, rate, pay, pax, dist, fare, extra, fee, _) in enumerate(EDGE_ROWS):
        rows.append(
            (vendor, ts(pu), ts(do), pax, dist, rate, "N", 1, 1, pay, fare, extra, 0.0, 0.0, 0.0, 0.0, fare, None,
             fee, f"rides_edge_{i % 3}.csv", dt.datetime(2023, 10, 5, 1, 0))
        )
    return spark.createDataFrame(rows, LANDED_TRIP_SCHEMA)
