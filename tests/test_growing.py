"""Loads that build on each other: a warehouse that outlives its runs, months
loaded again, dimension files, and the forecast made from the stored trips."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from compare import same_multiset
from pyspark.sql import functions as F

from tripstar.operators.fact import Period, rides_fact
from tripstar.plans import growing, jobs, reports, warehouse
from tripstar.session import fresh_dir, fresh_name
from tripstar.sources.catalog import register_source
from tripstar.sources.tables import landed_lines, trip_records, zone_lookup


def rows(df):
    return [tuple(r) for r in df.collect()]


def _open(spark):
    return growing.open_warehouse(spark, fresh_name("growing"), fresh_dir(spark, "growing"))


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_every_load_is_stored_once(spark, request, which):
    folder = request.getfixturevalue(which)
    trips, lines, period = trip_records(spark, folder), landed_lines(spark, folder), jobs.DEFAULT_PERIOD
    star, files = _open(spark), sorted(r[0] for r in lines.select("source_file").distinct().collect())
    for _ in range(2):
        growing.load_period(trips, period, star)
    assert growing.load_deliveries(lines.where(F.col("source_file") == files[1]), period, star) == [files[1]]
    assert growing.load_deliveries(lines, period, star) == [f for f in files if f != files[1]]
    assert growing.load_deliveries(lines, period, star) == []
    growing.forget_delivery(spark, star, files[0])
    assert growing.load_deliveries(lines, period, star) == [files[0]]
    expected = rows(jobs.rides_fact(spark, folder)) + rows(jobs.csv_landing_to_fact(spark, folder))
    assert same_multiset(rows(growing.stored_fact(spark, star)), expected)[0]
    assert same_multiset(rows(spark.table(star.table("load_errors"))), rows(jobs.csv_load_errors(spark, folder)))[0]
    parsed = jobs.parse_landed_csv(spark, folder)
    assert same_multiset(rows(spark.table(star.table("delivered_trips")).select(parsed.columns)), rows(parsed))[0]


def test_an_interrupted_run_is_made_good(spark, sf_small, monkeypatch):
    lines, star = landed_lines(spark, sf_small), _open(spark)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(growing, "_finish", stop)  # rows are stored, the note is missing
        growing.load_deliveries(lines, jobs.DEFAULT_PERIOD, star)
    assert growing.load_deliveries(lines, jobs.DEFAULT_PERIOD, star)
    assert same_multiset(rows(growing.stored_fact(spark, star)), rows(jobs.csv_landing_to_fact(spark, sf_small)))[0]


def test_one_run_reports_from_the_named_database(spark, sf_small):
    name = fresh_name("named")
    first = rows(jobs.grow_warehouse(spark, sf_small, database=name))
    assert same_multiset(rows(jobs.grow_warehouse(spark, sf_small, database=name)), first)[0]
    both = jobs.rides_fact(spark, sf_small).unionByName(jobs.csv_landing_to_fact(spark, sf_small))
    assert same_multiset(first, rows(reports.daily_payments(both)), digits=6)[0]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_months_equal_one_load_and_can_run_again(spark, request, which):
    raw = trip_records(spark, request.getfixturevalue(which))
    star, _ = warehouse.new_star(spark, "months")
    calendar = Period(dt.datetime(2024, 2, 1), dt.datetime(2024, 4, 30, 23))
    for month in (4, 2, 3, 2):
        growing.load_month(raw, 2024, month, calendar, star.fact)
    whole = rides_fact(raw, period=calendar).withColumn("load_month", F.expr("pickup_datetime_id div 10000").cast("int"))
    stored = spark.table(star.fact)
    assert same_multiset(rows(stored), rows(whole))[0] and stored.columns == whole.columns
    growing.load_month(raw.where("false"), 2024, 4, calendar, star.fact)  # nothing left of April
    assert same_multiset(rows(spark.table(star.fact)), rows(whole.where("load_month <> 202404")))[0]


def test_dimension_files_load_whole_or_not_at_all(spark, sf_small, scratch):
    star, _ = warehouse.new_star(spark, "files")
    # Made-up zones: a repeated key, a missing label and blanks stay as they are.
    zones = [(1, "North", " Old Harbour ", "Core"), (1, None, "", "Core")]
    tables = {
        "payment_type_dim": spark.createDataFrame([(1, "Card"), (2, "A label that is far too wide")], "payment_type_id int, payment_type_name string"),
        "rate_code_dim": spark.createDataFrame([(1, "Standard"), (None, "Lost key")], "rate_code_id int, rate_code_name string"),
        "location_dim": spark.createDataFrame(zones, zone_lookup(spark, sf_small).schema),
        "datetime_dim": jobs.datetime_dim(spark),
    }
    warehouse.write_dimension_files(tables, scratch)
    refused = warehouse.bulk_load_dimensions(spark, scratch, star)
    assert {name: df.count() for name, df in refused.items()} == {"payment_type_dim": 1, "rate_code_dim": 1}
    assert sorted(rows(spark.table(star.locations)), key=repr) == sorted(zones, key=repr)
    assert spark.table(star.calendar).count() == 721
    assert spark.table(star.payment_types).count() == spark.table(star.rate_codes).count() == 0


def test_a_line_with_too_few_fields_is_refused(spark, tmp_path):
    star, _ = warehouse.new_star(spark, "short_line")
    for name, (schema, _) in warehouse.DIMENSIONS.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(",".join(schema.names) + "\n1\n")
    assert set(warehouse.bulk_load_dimensions(spark, str(tmp_path), star)) == set(warehouse.DIMENSIONS)


def test_forecast_is_no_worse_than_the_hourly_mean(spark, sf_small):
    result = jobs.zone_demand_forecast(spark, sf_small).toPandas()
    fact = jobs.rides_fact(spark, sf_small).select("pickup_location_id", "pickup_datetime_id").toPandas()
    day, hour = fact.pickup_datetime_id // 100 % 100, fact.pickup_datetime_id % 100
    learned = fact[day <= 23]
    mean = (learned.groupby(["pickup_location_id", hour[day <= 23]]).size() / 23).to_dict()
    plain = np.array([mean.get((z, k % 100), 0.0) for z, k in zip(result.pickup_location_id, result.pickup_datetime_id)])
    assert len(result) == learned.pickup_location_id.nunique() * 168 and result.forecast_cnt.ge(0).all()
    assert ((result.forecast_cnt - result.ride_cnt) ** 2).sum() <= 1.01 * ((plain - result.ride_cnt) ** 2).sum()
    assert result.ride_cnt.sum() == ((day >= 24) & (day <= 30) & fact.pickup_location_id.isin(learned.pickup_location_id)).sum()
    counts = reports.hourly_pickups(jobs.rides_fact(spark, sf_small)).where("pickup_datetime_id < 2024032400")
    blind = reports.zone_demand_forecast(counts, dt.datetime(2024, 3, 1), 23).toPandas()
    keys = ["pickup_location_id", "pickup_datetime_id"]
    np.testing.assert_allclose(blind.sort_values(keys).forecast_cnt, result.sort_values(keys).forecast_cnt)


def test_registered_files_are_matched_by_their_headers(spark, tmp_path):
    # Made-up deliveries: other column order, one more column, a bad line.
    (tmp_path / "a.csv").write_text("id,seen,fee\n1,2024-03-01 08:00:00,2\n" + "2,2024-03-01 09:00:00,0.5\n" * 30 + "x,junk,\n")
    (tmp_path / "b.csv").write_text("fee,ID,seen,note\n,3,2024-03-02 10:00:00,late\n")
    table = register_source(spark, str(tmp_path), fresh_name("matched"))
    assert {f.name: f.dataType.simpleString() for f in table.schema} == {"id": "int", "seen": "timestamp_ntz", "fee": "double", "note": "string"}
    assert table.count() == 32
    late = table.where("id = 3").select("id", "seen", "fee", "note")
    assert rows(late) == [(3, dt.datetime(2024, 3, 2, 10), None, "late")]
