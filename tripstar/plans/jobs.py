"""Batch jobs over a folder of input tables.

Each function takes a session and the folder holding ``trip_records``,
``landed_lines`` and ``zone_lookup`` (one Parquet file each) and returns
the job's result as a DataFrame.  The load period is a parameter with the
delivered month as its default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators import dimensions, fact, layout, profiling, quality
from tripstar.operators.fact import Period
from tripstar.plans import growing, quarantine, reports, summaries, versions, warehouse
from tripstar.schemas import (
    FACT_REQUIRED_COLUMNS,
    LOCATION_WIDTHS,
    PAYMENT_TYPE_DIM_SCHEMA,
    RATE_CODE_DIM_SCHEMA,
)
from tripstar.session import fresh_dir, fresh_name
from tripstar.sources import landed, sinks
from tripstar.streaming import incremental
from tripstar.sources.tables import landed_lines, trip_records, zone_lookup

# The delivered month: its calendar runs from the first hour of 1 March 2024
# to the first hour of 31 March 2024, both included (721 hours).
DEFAULT_PERIOD = Period(dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 31))


def rides_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Fact rows of every trip record."""
    return fact.rides_fact(trip_records(spark, data_dir), period=period)


def datetime_dim(spark: SparkSession, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The hourly calendar of the load period (a parameter, not data)."""
    return period.calendar(spark)


# --- reports -----------------------------------------------------------------


def rides_by_payment_type(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    raw = trip_records(spark, data_dir)
    return reports.rides_by_payment_type(fact.rides_fact(raw, period=period), dimensions.payment_type_dim(raw))


def rides_by_rate_code(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    raw = trip_records(spark, data_dir)
    return reports.rides_by_rate_code(fact.rides_fact(raw, period=period), dimensions.rate_code_dim(raw))


def trip_distance_stats(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.trip_distance_stats(rides_fact(spark, data_dir, period))


def peak_hours(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.peak_hours(rides_fact(spark, data_dir, period), datetime_dim(spark, period))


def fare_vs_distance(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.fare_vs_distance(rides_fact(spark, data_dir, period))


def airport_fee_split(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.airport_fee_split(rides_fact(spark, data_dir, period))


def passenger_distribution(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.passenger_distribution(rides_fact(spark, data_dir, period))


def avg_fare_by_passengers(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.avg_fare_by_passengers(rides_fact(spark, data_dir, period))


def rides_by_borough(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.rides_by_borough(rides_fact(spark, data_dir, period), zone_lookup(spark, data_dir))


def rides_by_dropoff_borough(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.rides_by_dropoff_borough(rides_fact(spark, data_dir, period), zone_lookup(spark, data_dir))


def fare_component_shares(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.fare_component_shares(rides_fact(spark, data_dir, period))


def surcharge_by_hour(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.surcharge_by_hour(rides_fact(spark, data_dir, period), datetime_dim(spark, period))


def trip_distance_histogram(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.trip_distance_histogram(rides_fact(spark, data_dir, period))


def trip_distance_quantiles(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.trip_distance_quantiles(rides_fact(spark, data_dir, period))


def fare_distance_correlation(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.fare_distance_correlation(rides_fact(spark, data_dir, period))


def fare_distance_fit(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.fare_distance_fit(rides_fact(spark, data_dir, period))


def top_zones(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.top_zones(rides_fact(spark, data_dir, period))


def rides_by_zone_pair(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.rides_by_zone_pair(rides_fact(spark, data_dir, period))


def rides_by_zone_and_hour(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.rides_by_zone_and_hour(rides_fact(spark, data_dir, period))


def airport_fee_share_pct(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.airport_fee_share_pct(rides_fact(spark, data_dir, period))


def congestion_surcharge_impact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.congestion_surcharge_impact(rides_fact(spark, data_dir, period))


def daily_ride_counts(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.daily_ride_counts(rides_fact(spark, data_dir, period))


def rides_by_weekday(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.rides_by_weekday(rides_fact(spark, data_dir, period), datetime_dim(spark, period))


def preview_fact_rows(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.preview_rows(rides_fact(spark, data_dir, period), 5)


# --- dimensions and the fact ---------------------------------------------------


def build_rides_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return rides_fact(spark, data_dir, period)


def build_rate_code_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate-code dimension, stored as a table and as a CSV copy."""
    star, root = warehouse.new_star(spark, "rate_codes")
    dim = dimensions.rate_code_dim(trip_records(spark, data_dir))
    return warehouse.store_code_dimension(dim, star.rate_codes, RATE_CODE_DIM_SCHEMA, f"{root}/rate_code_dim.csv")


def build_payment_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment-type dimension, stored as a table and as a CSV copy."""
    star, root = warehouse.new_star(spark, "payment_types")
    dim = dimensions.payment_type_dim(trip_records(spark, data_dir))
    return warehouse.store_code_dimension(
        dim, star.payment_types, PAYMENT_TYPE_DIM_SCHEMA, f"{root}/payment_type_dim.csv"
    )


# --- profiling -------------------------------------------------------------------


def distinct_raw_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_codes(trip_records(spark, data_dir), ["ratecodeid", "payment_type", "vendorid"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.row_counts(
        {
            "trip_records": trip_records(spark, data_dir),
            "landed_lines": landed_lines(spark, data_dir),
            "zone_lookup": zone_lookup(spark, data_dir),
        }
    )


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(trip_records(spark, data_dir))


def rate_code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(trip_records(spark, data_dir), "ratecodeid")


def distinct_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_count(
        trip_records(spark, data_dir), {"pulocationid": "pickup_zone_cnt", "dolocationid": "dropoff_zone_cnt"}
    )


# --- quality -----------------------------------------------------------------------


def check_primary_key(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    raw = trip_records(spark, data_dir)
    return quality.check_primary_key(
        {
            "location_dim": (zone_lookup(spark, data_dir), "location_id"),
            "datetime_dim": (datetime_dim(spark, period), "datetime_id"),
            "rate_code_dim": (dimensions.rate_code_dim(raw), "rate_code_id"),
            "payment_type_dim": (dimensions.payment_type_dim(raw), "payment_type_id"),
        }
    )


def check_foreign_keys(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    raw = trip_records(spark, data_dir)
    calendar = datetime_dim(spark, period)
    zones = zone_lookup(spark, data_dir)
    return quality.check_foreign_keys(
        fact.rides_fact(raw, period=period),
        {
            "pickup_datetime_id": (calendar, "datetime_id"),
            "dropoff_datetime_id": (calendar, "datetime_id"),
            "pickup_location_id": (zones, "location_id"),
            "dropoff_location_id": (zones, "location_id"),
            "rate_code_id": (dimensions.rate_code_dim(raw), "rate_code_id"),
            "payment_type_id": (dimensions.payment_type_dim(raw), "payment_type_id"),
        },
    )


def check_columns(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    locations = quality.check_columns(
        zone_lookup(spark, data_dir), "location_dim", ["location_id"], LOCATION_WIDTHS
    )
    facts = quality.check_columns(rides_fact(spark, data_dir, period), "rides_fact", FACT_REQUIRED_COLUMNS)
    return locations.unionByName(facts)


def fact_load_reconciliation(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return quality.load_reconciliation(fact.classify_rows(trip_records(spark, data_dir), period=period))


def load_audit_by_file(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return quality.load_audit_by_file(fact.classify_rows(trip_records(spark, data_dir), period=period))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_trips(trip_records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(trip_records(spark, data_dir))


# --- delivered CSV lines --------------------------------------------------------------


def parse_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.parse_landed_csv(landed_lines(spark, data_dir))


def csv_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.csv_load_errors(landed_lines(spark, data_dir))


def check_landing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.check_headers(landed_lines(spark, data_dir))


# --- storage jobs: each run writes under a fresh folder and database --------------------

def split_month_by_day(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    path = fresh_dir(spark, "landing") + "/daily"
    return warehouse.split_month_by_day(trip_records(spark, data_dir), period.start, period.days, path)


def load_star_schema(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    star, _ = warehouse.new_star(spark, "star")
    return warehouse.load_star_schema(trip_records(spark, data_dir), period, star)


def clear_fact_table(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    star, _ = warehouse.new_star(spark, "star")
    warehouse.load_star_schema(trip_records(spark, data_dir), period, star)
    sinks.clear_table(spark, star.fact)
    return spark.table(star.fact)


def load_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored location dimension, or the offending rows when the zone
    list is rejected."""
    star, _ = warehouse.new_star(spark, "locations")
    try:
        return warehouse.load_location_dim(zone_lookup(spark, data_dir), star.locations)
    except warehouse.LoadRejected as rejected:
        return rejected.rows


def quarantine_rejected_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    path = fresh_dir(spark, "quarantine") + "/rejected_trips"
    return warehouse.write_quarantine(trip_records(spark, data_dir), period, path)


# Buckets of the clustered tables. Fixed, so that tables of different runs can be joined in place.
BUCKETS = 16


def _clustered_star(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> warehouse.StarSchema:
    star, _ = warehouse.new_star(spark, "clustered")
    warehouse.write_clustered_star(rides_fact(spark, data_dir, period), datetime_dim(spark, period), star, BUCKETS)
    return star


def write_clustered_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return spark.table(_clustered_star(spark, data_dir, period).fact)


def colocated_peak_hours(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return warehouse.colocated_peak_hours(_clustered_star(spark, data_dir, period), spark)


def redistribute_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    star, _ = warehouse.new_star(spark, "redistribute")
    rides_fact(spark, data_dir, period).write.saveAsTable(star.fact)
    target = star.table("rides_fact_even")
    stored = spark.table(star.fact)
    layout.redistribute(stored, target, layout.file_count(stored))
    return spark.table(target)


def write_compressed_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    path = fresh_dir(spark, "compressed") + "/rides_fact"
    layout.write_compressed(rides_fact(spark, data_dir, period), path)
    return spark.read.parquet(path)


def write_partitioned_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    path = fresh_dir(spark, "partitioned") + "/rides_fact"
    return warehouse.write_partitioned_fact(rides_fact(spark, data_dir, period), path)


def compression_report(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    root = fresh_dir(spark, "compression")
    return layout.compression_report(rides_fact(spark, data_dir, period), root)


def table_stats(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    path = fresh_dir(spark, "stats") + "/rides_fact"
    rides_fact(spark, data_dir, period).write.parquet(path)
    return layout.table_stats(spark.read.parquet(path))


def deliver_fact_to_warehouse(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Delivers to an in-memory embedded Derby database that only this
    process sees; a real deployment passes its warehouse's JDBC URL."""
    url = f"jdbc:derby:memory:{fresh_name('warehouse')};create=true"
    return warehouse.deliver_to_warehouse(rides_fact(spark, data_dir, period), url, "rides_fact", period)


def monthly_reporting_run(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    star, _ = warehouse.new_star(spark, "monthly")
    return warehouse.monthly_reporting_run(trip_records(spark, data_dir), zone_lookup(spark, data_dir), period, star)


def month_to_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Split the month into daily landing folders, then load those folders
    into the fact table with the incremental loader."""
    root = fresh_dir(spark, "month")
    warehouse.split_month_by_day(trip_records(spark, data_dir), period.start, period.days, f"{root}/landing")
    return incremental.incremental_fact_load(
        spark,
        f"{root}/landing",
        f"{root}/rides_fact",
        f"{root}/checkpoint",
        calendar=period.calendar,
        period=period,
        schema=warehouse.SPLIT_SCHEMA,
    )


def csv_landing_to_fact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Fact rows of the good lines of the delivered CSV files; bad lines are
    written to a quarantine folder first."""
    root = fresh_dir(spark, "csv_landing")
    landed.typed_lines(landed_lines(spark, data_dir)).write.parquet(f"{root}/lines")  # parsed once, read twice
    typed = spark.read.parquet(f"{root}/lines")
    landed.load_errors(typed).write.parquet(f"{root}/load_errors")
    return fact.rides_fact(landed.good_rows(typed), period=period)


def trip_duration_stats(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    classified = fact.classify_rows(trip_records(spark, data_dir), period=period)
    return reports.trip_duration_stats(classified.where(classified.reject_reason.isNull()))


def timed_trips(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Fact rows with the full pickup and drop-off times of their trips."""
    return fact.rides_fact(trip_records(spark, data_dir), period=period, carry=("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def route_duration_stats(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.route_duration_stats(timed_trips(spark, data_dir, period))


def next_pickup_wait(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.next_pickup_wait(timed_trips(spark, data_dir, period))


def tip_rate_by_payment_type(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    raw = trip_records(spark, data_dir)
    return reports.tip_rate_by_payment_type(
        fact.rides_fact(raw, period=period), dimensions.payment_type_dim(raw)
    )


def service_zone_demand(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.service_zone_demand(rides_fact(spark, data_dir, period), zone_lookup(spark, data_dir))


def revenue_by_zone_and_day(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.revenue_by_zone_and_day(rides_fact(spark, data_dir, period))


def late_file_impact(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    classified = fact.classify_rows(trip_records(spark, data_dir), period=period)
    return quality.late_file_impact(classified.where(classified.reject_reason.isNull()))


def airport_trip_profile(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.airport_trip_profile(rides_fact(spark, data_dir, period), zone_lookup(spark, data_dir))


def zone_pair_fare_stats(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.zone_pair_fare_stats(rides_fact(spark, data_dir, period))


def unusual_fares(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.unusual_fares(rides_fact(spark, data_dir, period))


def trips_under_way(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.trips_under_way(rides_fact(spark, data_dir, period), datetime_dim(spark, period))


def zone_cab_balance(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    return reports.zone_cab_balance(rides_fact(spark, data_dir, period))


def ride_summary_cube(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """The summary with all subtotals, stored as a table."""
    star, _ = warehouse.new_star(spark, "summary")
    table = star.table("ride_summary")
    reports.ride_summary_cube(rides_fact(spark, data_dir, period)).write.saveAsTable(table)
    return spark.table(table)


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.total_amount_audit(trip_records(spark, data_dir))


def resent_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_file_overlap(trip_records(spark, data_dir))


# --- loads that build on each other ------------------------------------------------------


def grow_warehouse(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, database: str | None = None) -> DataFrame:
    """One run on the lasting warehouse ``database`` (a new one by default): load
    the period's trips and all delivered files not loaded before, then report
    trips and totals per day and payment type from the stored fact."""
    star = growing.open_warehouse(spark, database) if database else growing.open_warehouse(*_new_database(spark, "lasting"))
    growing.load_period(trip_records(spark, data_dir), period, star)
    growing.load_deliveries(landed_lines(spark, data_dir), period, star)
    return reports.daily_payments(growing.stored_fact(spark, star))


def _new_database(spark: SparkSession, name: str) -> tuple[SparkSession, str, str]:
    return spark, fresh_name(name), f"{fresh_dir(spark, name)}/warehouse"


def fact_as_of_load(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, withdrawn: str = "_resent.csv") -> DataFrame:
    """A version of the fact table per landing date, one more without the
    correction files, and from these the daily trips and totals of every version."""
    star = versions.open_versions(*_new_database(spark, "versions"))
    versions.load_landings(trip_records(spark, data_dir), period, star)
    versions.withdraw_files(spark, star, f"without {withdrawn}", withdrawn)
    return versions.daily_totals_by_version(spark, star)


def recover_quarantined_trips(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, last_hour: dt.datetime = dt.datetime(2024, 4, 30, 23)
) -> DataFrame:
    """Load the month and keep what it rejects, then extend the calendar to
    ``last_hour`` and load the trips that now fit."""
    star = quarantine.open_quarantine(*_new_database(spark, "recovery"))
    quarantine.load_or_quarantine(trip_records(spark, data_dir), period, star)
    return quarantine.recover_trips(spark, Period(period.start, last_hour), star)


def upfront_fare_quotes(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, days: int = 7) -> DataFrame:
    """Quotes for the period's last ``days`` whole days, learned from those before."""
    end = period.end.date()
    return reports.upfront_fare_quotes(rides_fact(spark, data_dir, period), end - dt.timedelta(days=days), end)


def route_sketches(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Trips, distinct routes and typical fares of every range of the period's
    dates, from one stored sketch a day."""
    star = summaries.open_summaries(*_new_database(spark, "sketches"))
    summaries.sketch_days(rides_fact(spark, data_dir, period), star)
    return summaries.range_sketches(spark, star, period.start.date(), period.end.date())


MONTHS = ((2024, 2), (2024, 3), (2024, 4))


def backfill_months(spark: SparkSession, data_dir: str, months: tuple[tuple[int, int], ...] = MONTHS) -> DataFrame:
    """Load several months into one fact table, one run each, with a calendar
    that covers them all."""
    star, _ = warehouse.new_star(spark, "backfill")
    (year, month), (last_year, last_month) = min(months), max(months)
    after = dt.datetime(last_year + last_month // 12, last_month % 12 + 1, 1)
    calendar = Period(dt.datetime(year, month, 1), after - dt.timedelta(hours=1))
    for year, month in months:
        growing.load_month(trip_records(spark, data_dir), year, month, calendar, star.fact)
    return spark.table(star.fact)


def bulk_load_dimensions(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Write the four dimensions as CSV files, load the files into their typed
    tables and list what is stored. Refused rows are kept as
    ``refused_<table>`` in the same database."""
    star, root = warehouse.new_star(spark, "dimensions")
    raw = trip_records(spark, data_dir)
    tables = {
        "payment_type_dim": dimensions.payment_type_dim(raw), "rate_code_dim": dimensions.rate_code_dim(raw),
        "location_dim": zone_lookup(spark, data_dir), "datetime_dim": datetime_dim(spark, period),
    }
    warehouse.write_dimension_files(tables, f"{root}/files")
    for name, rows in warehouse.bulk_load_dimensions(spark, f"{root}/files", star).items():
        rows.write.saveAsTable(star.table(f"refused_{name}"))
    return reports.dimension_labels({name: spark.table(star.table(name)) for name in tables})


def zone_demand_forecast(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, days: int = 7) -> DataFrame:
    """Forecast the period's last ``days`` days per zone and hour from those before."""
    path = fresh_dir(spark, "pickups")
    reports.hourly_pickups(rides_fact(spark, data_dir, period)).write.parquet(path)  # counted once, read three times
    return reports.zone_demand_forecast(spark.read.parquet(path), period.start, period.days - days, days)
