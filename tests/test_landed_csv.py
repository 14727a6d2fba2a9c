"""Delivered CSV lines: the Spark parse equals a line-by-line parse with
Python's csv module under the same rules, on the delivered tables and on
made-up lines covering each kind of defect."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from compare import same_multiset

from tripstar.schemas import LANDED_LINE_SCHEMA, RAW_TRIP_FIELDS
from tripstar.sources import landed
from tripstar.sources.tables import landed_lines

INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
STAMP = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def _value(text, kind):
    """(ok, value) for one field under the parse rules."""
    if text is None or text == "":
        return True, None
    name = type(kind).__name__
    if name == "LongType":
        return (True, int(text)) if INTEGER.fullmatch(text) else (False, None)
    if name == "DoubleType":
        return (True, float(text)) if DECIMAL.fullmatch(text) else (False, None)
    if name == "TimestampNTZType":
        if not STAMP.fullmatch(text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, text


def brute_force(rows):
    """(good rows, bad lines) from (source_file, line_number, line) tuples."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    good, bad = [], []
    for f, lines in files.items():
        header = None
        if 1 in lines:
            text = lines[1].removesuffix("\r").removeprefix("\ufeff")
            header = [h.strip().lower() for h in next(csv.reader([text]))]
        for n, line in lines.items():
            if n <= 1:
                continue
            text = line.removesuffix("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            ok = header is not None and len(fields) == len(header)
            values = []
            for name, kind in RAW_TRIP_FIELDS:
                raw = fields[header.index(name)] if ok and name in header else None
                field_ok, value = _value(raw, kind)
                ok = ok and field_ok
                values.append(value)
            if ok:
                good.append((*values, f, n))
            else:
                bad.append((f, n, line))
    return good, bad


HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
    "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
    "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,Airport_fee"
)
GOOD = "2,2024-03-01 07:01:50,2024-03-01 07:29:04,1.0,4.32,1.0,N,249,98,1,29.6,0.0,0.5,5.92,0.0,1.0,39.52,2.5,0.0"

# Made-up delivered files, one per kind of header, with every kind of bad line.
MADE_UP = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, GOOD),
    ("a.csv", 3, GOOD.replace(",249,", ",N/A,")),
    ("a.csv", 4, GOOD.replace(",249,", ", ,")),
    ("a.csv", 5, GOOD.replace(",249,", ",,")),
    ("a.csv", 6, GOOD.replace(",29.6,", ",NaN,")),
    ("a.csv", 7, GOOD.replace("2024-03-01 07:01:50", "2024-03-01T07:01:50.000")),
    ("a.csv", 8, GOOD.replace(",N,", ',"N,Y",')),
    ("a.csv", 9, GOOD + "\r"),
    ("a.csv", 10, ""),
    ("a.csv", 11, "\r"),
    ("a.csv", 12, GOOD[:40]),
    ("a.csv", 13, "junk text; no fields |" * 200),
    ("a.csv", 14, GOOD.replace("2024-03-01 07:29:04", "2024-02-30 07:29:04")),
    ("a.csv", 15, GOOD.replace(",1O7,", ",1O7,").replace(",98,", ",1O7,")),
    ("a.csv", 16, GOOD.replace(",N,", ',"say ""hi""",')),
    ("b.csv", 1, "\ufeff" + HEADER.replace("tpep_pickup_datetime,tpep_dropoff_datetime", "tpep_dropoff_datetime,tpep_pickup_datetime") + "\r"),
    ("b.csv", 2, GOOD),
    ("c.csv", 1, HEADER + ",cbd_congestion_fee"),
    ("c.csv", 2, GOOD + ",0.75"),
    ("c.csv", 3, GOOD),
    ("d.csv", 1, HEADER.replace(",congestion_surcharge", "")),
    ("d.csv", 2, GOOD.replace(",2.5,", ",")),
    ("e.csv", 2, GOOD),
]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_delivered_lines_match_brute_force(spark, request, which):
    lines = landed_lines(spark, request.getfixturevalue(which))
    want_good, want_bad = brute_force([tuple(r) for r in lines.collect()])
    good = [tuple(r) for r in landed.parse_landed_csv(lines).collect()]
    bad = [tuple(r) for r in landed.csv_load_errors(lines).collect()]
    assert same_multiset(good, want_good)[0], same_multiset(good, want_good)[1]
    assert same_multiset(bad, want_bad)[0], same_multiset(bad, want_bad)[1]
    assert len(want_bad) > 0


def test_made_up_lines_match_brute_force(spark):
    lines = spark.createDataFrame(MADE_UP, LANDED_LINE_SCHEMA)
    want_good, want_bad = brute_force(MADE_UP)
    good = [tuple(r) for r in landed.parse_landed_csv(lines).collect()]
    bad = [tuple(r) for r in landed.csv_load_errors(lines).collect()]
    assert same_multiset(good, want_good)[0], same_multiset(good, want_good)[1]
    assert same_multiset(bad, want_bad)[0], same_multiset(bad, want_bad)[1]
    good_lines = {(f, n) for *_, f, n in good}
    assert good_lines == {("a.csv", 2), ("a.csv", 5), ("a.csv", 8), ("a.csv", 9), ("a.csv", 16),
                          ("b.csv", 2), ("c.csv", 2), ("d.csv", 2)}
    flag = {n: r[6] for *r, f, n in good if f == "a.csv"}
    assert flag[8] == "N,Y" and flag[16] == 'say "hi"'
    swapped = [r for r in good if r[-2] == "b.csv"][0]
    assert swapped[1] > swapped[2]  # pickup and drop-off taken by header name


def test_check_headers(spark):
    lines = spark.createDataFrame(MADE_UP, LANDED_LINE_SCHEMA)
    got = {r.source_file: (r.missing_columns, r.extra_columns, r.order_matches) for r in landed.check_headers(lines).collect()}
    assert got["a.csv"] == ([], [], True)
    assert got["b.csv"] == ([], [], False)
    assert got["c.csv"] == ([], ["cbd_congestion_fee"], False)
    assert got["d.csv"] == (["congestion_surcharge"], [], False)
    assert "e.csv" not in got


def test_field_split_round_trips_csv_quoting(spark):
    """Random fields written with Python's csv writer split back exactly."""
    import io
    import random

    from pyspark.sql import functions as F

    from tripstar.functions.csvtext import split_fields

    rng = random.Random(7)
    alphabet = 'ab ,"x1.-'
    rows = []
    for i in range(400):
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(1, 8))]
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        rows.append((i, out.getvalue(), fields))
    df = spark.createDataFrame([(i, line) for i, line, _ in rows], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line, fields in rows:
        assert got[i] == fields, (line, fields, got[i])
