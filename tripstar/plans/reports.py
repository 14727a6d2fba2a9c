"""Reports over the fact table and its dimensions.

Each report is a DataFrame -> DataFrame function.  Code and zone reports
aggregate the fact to one row per key before joining the small dimension,
so the join sees a handful of rows instead of every trip, and the partial
aggregate absorbs hot keys such as a zone that holds a tenth of all pickups.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.functions.time import hour_key, key_date, key_hour, ntz_literal
from tripstar.operators.joins import broadcast_if_bounded


def _count_then_join(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, cnt: str) -> DataFrame:
    """Count fact rows per key, then inner-join the counts to ``dim``.

    A dimension key listed twice matches twice, as a row-level join would.
    """
    counts = fact.groupBy(F.col(fact_key).alias(dim_key)).agg(F.count(F.lit(1)).alias(cnt))
    return counts.join(broadcast_if_bounded(dim), dim_key, "inner")


def _pickup_calendar(calendar: DataFrame, *cols: str) -> DataFrame:
    return broadcast_if_bounded(calendar).select(F.col("datetime_id").alias("pickup_datetime_id"), *cols)


def rides_by_payment_type(fact: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Trips per payment type with its label; types without a label drop out."""
    joined = _count_then_join(fact, "payment_type_id", payment_dim, "payment_type_id", "ride_cnt")
    return joined.select("payment_type_id", "payment_type_name", "ride_cnt")


def rides_by_rate_code(fact: DataFrame, rate_dim: DataFrame) -> DataFrame:
    """Trips per rate code with its label; code 1 includes filled nulls."""
    joined = _count_then_join(fact, "rate_code_id", rate_dim, "rate_code_id", "ride_cnt")
    return joined.select("rate_code_id", "rate_code_name", "ride_cnt")


def trip_distance_stats(fact: DataFrame) -> DataFrame:
    """One row: min, max (stored float) and mean distance over all fact rows."""
    d = F.col("trip_distance")
    return fact.agg(
        F.min(d).alias("min_distance"), F.max(d).alias("max_distance"), F.avg(d).alias("avg_distance")
    )


def sort_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by construction (hours of a day,
    days of a week or of a load period) in one task.  This skips the
    sampling pass a range-partitioned sort needs; the work before the sort
    keeps its own tasks."""
    return df.repartition(1).sortWithinPartitions(*order)


def peak_hours(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per pickup hour of day, busiest first (ties by hour)."""
    joined = fact.select("pickup_datetime_id").join(_pickup_calendar(calendar, "hour"), "pickup_datetime_id")
    counts = joined.groupBy("hour").agg(F.count(F.lit(1)).alias("ride_cnt"))
    return sort_small(counts, F.desc("ride_cnt"), F.asc("hour"))


def fare_vs_distance(fact: DataFrame) -> DataFrame:
    """Fare and distance of every trip with non-zero distance, by ascending fare.

    A row id breaks ties last, so the range partitioner can split a value
    that many trips share instead of sending all of them to one task.
    """
    rows = fact.where(F.col("trip_distance") != 0).select("fare_amount", "trip_distance")
    ordered = rows.orderBy("fare_amount", "trip_distance", F.monotonically_increasing_id())
    return ordered.select("fare_amount", "trip_distance")


def airport_fee_split(fact: DataFrame) -> DataFrame:
    """Trips with a positive fee and with a zero fee; both null on an empty fact."""
    fee = F.col("airport_fee")
    return fact.agg(
        F.sum(F.when(fee > 0, 1).otherwise(0)).alias("airport_fee_rides"),
        F.sum(F.when(fee == 0, 1).otherwise(0)).alias("no_airport_fee_rides"),
    )


def passenger_distribution(fact: DataFrame) -> DataFrame:
    """Trips per passenger count (unknown counts were filled as 0)."""
    return fact.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("rides_by_passenger_cnt"))


def avg_fare_by_passengers(fact: DataFrame) -> DataFrame:
    """Mean positive fare per passenger count, to cents, highest first."""
    avg = F.round(F.avg("fare_amount"), 2).alias("avg_fare_passenger_cnt")
    per = fact.where(F.col("fare_amount") > 0).groupBy("passenger_count").agg(avg)
    return per.orderBy(F.desc("avg_fare_passenger_cnt"), F.asc("passenger_count"))


def _rides_by_borough(fact: DataFrame, zones: DataFrame, fact_key: str) -> DataFrame:
    zone_boroughs = zones.select(F.col("location_id").cast("int").alias("location_id"), "borough")
    joined = _count_then_join(fact, fact_key, zone_boroughs, "location_id", "ride_cnt")
    return joined.groupBy("borough").agg(F.sum("ride_cnt").alias("ride_cnt_by_borough"))


def rides_by_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per pickup borough; every matching zone row counts."""
    return _rides_by_borough(fact, zones, "pickup_location_id")


def rides_by_dropoff_borough(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per drop-off borough; every matching zone row counts."""
    return _rides_by_borough(fact, zones, "dropoff_location_id")


FARE_COMPONENTS = [
    "airport_fee",
    "congestion_surcharge",
    "tolls_amount",
    "improvement_surcharge",
    "mta_tax",
    "extra",
    "fare_amount",
    "tip_amount",
]


def fare_component_shares(fact: DataFrame) -> DataFrame:
    """Each component's summed share of the summed total, in percent, over
    trips with positive fare and total.  Shares are not normalised."""
    rows = fact.where((F.col("fare_amount") > 0) & (F.col("total_amount") > 0))
    sums = rows.agg(
        F.sum("total_amount").alias("_total"), *[F.sum(c).alias(c) for c in FARE_COMPONENTS]
    )
    return sums.select(
        *[F.round(F.try_divide(F.col(c), F.col("_total")) * 100, 2).alias(f"{c}_dist") for c in FARE_COMPONENTS]
    )


def surcharge_by_hour(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per pickup hour over trips with extra >= 0: unrounded mean extra (all
    trips) and the number of trips with a known vendor; largest count first."""
    rows = fact.where(F.col("extra") >= 0).select("pickup_datetime_id", "extra", "vendor_id")
    joined = rows.join(_pickup_calendar(calendar, "hour"), "pickup_datetime_id")
    per = joined.groupBy("hour").agg(
        F.avg("extra").alias("avg_surcharge_by_hour"), F.count("vendor_id").alias("ride_cnt_by_hour")
    )
    return sort_small(per, F.desc("ride_cnt_by_hour"), F.asc("hour"))


def trip_distance_histogram(fact: DataFrame) -> DataFrame:
    """Trips per one-mile distance bucket [b, b+1)."""
    bucket = F.floor("trip_distance").cast("bigint").alias("bucket_start")
    return fact.groupBy(bucket).agg(F.count(F.lit(1)).alias("ride_cnt"))


QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def trip_distance_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate distance quantiles from a mergeable sketch: each value is
    a stored distance whose rank is within n/accuracy of q*n."""
    qs = F.percentile_approx("trip_distance", list(QUANTILES.values()), accuracy)
    one = fact.agg(qs.alias("_q"))
    return one.select(*[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(QUANTILES)])


def _nonzero_pairs(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("trip_distance") != 0).select(
        F.col("fare_amount").cast("double").alias("y"), F.col("trip_distance").cast("double").alias("x")
    )


def fare_distance_correlation(fact: DataFrame) -> DataFrame:
    """Pearson correlation of fare and distance over trips with non-zero
    distance; null below two pairs or when either column is constant."""
    pairs = _nonzero_pairs(fact)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("pair_cnt"),
        F.corr("y", "x").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    defined = (F.col("pair_cnt") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("pair_cnt", F.when(defined, F.col("_r")).alias("correlation"))


def fare_distance_fit(fact: DataFrame) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance over trips with
    non-zero distance; null below two rows or when distances are all equal."""
    pairs = _nonzero_pairs(fact)
    stats = pairs.agg(
        F.count(F.lit(1)).alias("row_cnt"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    defined = (F.col("row_cnt") >= 2) & (F.col("_vx") > 0)
    slope = F.when(defined, F.col("_cxy") / F.col("_vx"))
    return stats.select(
        "row_cnt", slope.alias("slope"), F.when(defined, F.col("_my") - slope * F.col("_mx")).alias("intercept")
    )


def top_zones(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup zones and the k busiest drop-off zones, ranked.

    Trips are counted per zone pair in one scan, and only these counts are
    taken apart into the two roles.  Each task keeps its own top k of a role,
    so no single task ranks every zone.
    """
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("n"))
    roles = F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("pickup_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("dropoff_location_id").alias("location_id")),
    )
    counts = pairs.select(F.inline(roles), "n").groupBy("role", "location_id").agg(F.sum("n").alias("ride_cnt"))
    rank = F.row_number().over(Window.partitionBy("role").orderBy(F.desc("ride_cnt"), F.asc("location_id"))).cast("int")
    return counts.select("role", rank.alias("zone_rank"), "location_id", "ride_cnt").where(F.col("zone_rank") <= k)


def rides_by_zone_pair(fact: DataFrame) -> DataFrame:
    """Trips per (pickup zone, drop-off zone) pair."""
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(F.count(F.lit(1)).alias("ride_cnt"))


def rides_by_zone_and_hour(fact: DataFrame) -> DataFrame:
    """Pickups per zone and hour of day, for a demand map."""
    return fact.groupBy("pickup_location_id", key_hour("pickup_datetime_id").alias("hour")).agg(
        F.count(F.lit(1)).alias("ride_cnt")
    )


def airport_fee_share_pct(fact: DataFrame) -> DataFrame:
    """All trips, trips with a positive airport fee and their percentage."""
    counts = fact.agg(
        F.count(F.lit(1)).alias("ride_cnt"), F.count_if(F.col("airport_fee") > 0).alias("airport_fee_rides")
    )
    pct = F.round(F.try_divide(F.col("airport_fee_rides") * 100.0, F.col("ride_cnt")), 2)
    return counts.select("ride_cnt", "airport_fee_rides", pct.alias("airport_fee_pct"))


def _surcharge_class(c: Column) -> Column:
    return F.when(c > 0, "charged").when(c == 0, "none").when(c < 0, "reversed")


def congestion_surcharge_impact(fact: DataFrame) -> DataFrame:
    """Trip count, mean fare and mean total for trips charged, not charged
    and reversed a congestion surcharge."""
    return fact.groupBy(_surcharge_class(F.col("congestion_surcharge")).alias("surcharge_class")).agg(
        F.count(F.lit(1)).alias("ride_cnt"), F.avg("fare_amount").alias("avg_fare"), F.avg("total_amount").alias("avg_total")
    )


def daily_ride_counts(fact: DataFrame) -> DataFrame:
    """Trips and summed recorded total per pickup date, by date."""
    per = fact.groupBy(key_date("pickup_datetime_id").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("ride_cnt"), F.sum("total_amount").alias("total_amount_sum")
    )
    return sort_small(per, "ride_date")


def daily_payments(fact: DataFrame) -> DataFrame:
    """Trips and summed recorded total per pickup date and payment type; refunds
    subtract, and a missing payment type is a group of its own."""
    return fact.groupBy(key_date("pickup_datetime_id").alias("ride_date"), "payment_type_id").agg(
        F.count(F.lit(1)).alias("ride_cnt"), F.sum("total_amount").alias("total_amount_sum")
    )


def rides_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips per pickup weekday, Monday 0 to Sunday 6."""
    joined = fact.select("pickup_datetime_id").join(_pickup_calendar(calendar, "weekday"), "pickup_datetime_id")
    return sort_small(joined.groupBy("weekday").agg(F.count(F.lit(1)).alias("ride_cnt")), "weekday")


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in a stated order (all columns, ascending, nulls first)."""
    keys = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def trip_duration_stats(kept_raw: DataFrame) -> DataFrame:
    """Meter time per pickup hour of day over raw trips the fact keeps:
    trips, mean minutes between pickup and drop-off, and the trips whose
    meter ran backwards or for a day or more."""
    micros = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    per = kept_raw.groupBy(F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("ride_cnt"),
        (F.avg(micros) / 60_000_000).alias("avg_duration_min"),
        F.count_if(micros < 0).alias("negative_cnt"),
        F.count_if(micros >= 86_400_000_000).alias("multi_day_cnt"),
    )
    return sort_small(per, "hour")


def _micros(column: str) -> Column:
    """A timestamp without zone as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", ntz_literal(dt.datetime(1970, 1, 1)), F.col(column))


def route_duration_stats(trips: DataFrame) -> DataFrame:
    """Trips and exact median metered minutes per zone pair and pickup hour of
    day. ``trips`` are fact rows with their full times; those that end before
    they begin have no duration and are left out.

    The median works on counts of equal durations, so it needs memory for a
    route's distinct durations only.
    """
    forward = trips.where(F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
    micros = _micros("tpep_dropoff_datetime") - _micros("tpep_pickup_datetime")
    return forward.groupBy("pickup_location_id", "dropoff_location_id", F.hour("tpep_pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("ride_cnt"), (F.percentile(micros, F.lit(0.5)) / 60_000_000).alias("median_minutes")
    )


def next_pickup_wait(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """How long after a drop-off the next pickup in its zone follows, per zone
    and hour of the drop-off: drop-offs, those that no later pickup follows, and
    the exact median wait of the others in minutes.

    ``trips`` are fact rows with their full times; those that end before they
    begin are left out. A zone's pickups and drop-offs are searched in stretches
    of ``minutes`` minutes, latest first, so that a busy zone is spread over many
    tasks. Only a stretch's first pickup is passed on to those before it. Both
    steps read the same columns, so they share one shuffle of the trips.
    """
    forward = trips.where(F.col("tpep_dropoff_datetime") >= F.col("tpep_pickup_datetime"))
    ends = F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), _micros("tpep_pickup_datetime").alias("at"), F.lit(True).alias("begins")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), _micros("tpep_dropoff_datetime").alias("at"), F.lit(False).alias("begins")),
    )
    stretch = F.floor(F.col("at") / F.lit(minutes * 60_000_000))
    moments = forward.select(F.inline(ends)).where(F.col("location_id").isNotNull())
    # With a stated number Spark doesn't merge partitions: the rows compress well, so merged ones would be too large to sort in memory.
    partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = moments.repartition(partitions, "location_id", stretch)
    moments = moments.select("location_id", stretch.alias("stretch"), "at", F.when(F.col("begins"), F.col("at")).alias("pickup"))
    later = Window.partitionBy("location_id", "stretch").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    within = moments.withColumn("next_pickup", F.min("pickup").over(later)).where(F.col("pickup").isNull())

    following = Window.partitionBy("location_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = moments.groupBy("location_id", "stretch").agg(F.min("pickup").alias("first_pickup"))
    firsts = firsts.select("location_id", "stretch", F.min("first_pickup").over(following).alias("first_after"))
    wait = F.coalesce("next_pickup", "first_after") - F.col("at")
    hour = F.floor(F.col("at") / 3_600_000_000) % 24
    waits = within.join(firsts, ["location_id", "stretch"], "left").select("location_id", hour.cast("int").alias("hour"), wait.alias("wait"))
    return waits.groupBy("location_id", "hour").agg(
        F.count(F.lit(1)).alias("dropoff_cnt"), F.count_if(F.col("wait").isNull()).alias("no_pickup_cnt"),
        (F.percentile("wait", F.lit(0.5)) / 60_000_000).alias("median_wait_minutes"),
    )


def upfront_fare_quotes(fact: DataFrame, learn_until: dt.date, quote_until: dt.date, min_trips: int = 50, parts_per_mile: int = 4) -> DataFrame:
    """A fare for each paid trip picked up from ``learn_until`` to before
    ``quote_until``, learned from the paid trips before them.

    The quote is the exact median fare of earlier trips with the same rate code
    and nearly the same distance, to a quarter of a mile. With fewer than
    ``min_trips`` of these it is that of the whole mile, and without any that of
    all trips. The medians work on counts of equal fares.
    """
    paid = fact.where(F.col("fare_amount") > 0).withColumn("_date", key_date("pickup_datetime_id"))
    distance = F.col("trip_distance").cast("double")
    paid = paid.withColumn("_mile", F.floor(distance)).withColumn("_part", F.floor(distance * parts_per_mile))
    cents = F.round(F.col("fare_amount").cast("double") * 100).cast("bigint")
    median = (F.percentile(cents, F.lit(0.5)) / 100).alias("_fare")
    before = paid.where(F.col("_date") < F.lit(learn_until))
    near = before.groupBy("rate_code_id", "_part").agg(median.alias("_near"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_trips).drop("_n")
    mile = before.groupBy("rate_code_id", "_mile").agg(median.alias("_whole"))
    anywhere = before.agg(median).first()["_fare"]
    trips = paid.where((F.col("_date") >= F.lit(learn_until)) & (F.col("_date") < F.lit(quote_until)))
    quoted = trips.join(broadcast_if_bounded(near), ["rate_code_id", "_part"], "left").join(broadcast_if_bounded(mile), ["rate_code_id", "_mile"], "left")
    return quoted.select(
        "pickup_datetime_id", "pickup_location_id", "dropoff_location_id", "rate_code_id", "trip_distance", "fare_amount",
        F.coalesce("_near", "_whole", F.lit(anywhere or 0.0)).alias("quoted_fare"),
    )


def tip_rate_by_payment_type(fact: DataFrame, payment_dim: DataFrame) -> DataFrame:
    """Per labelled payment type, over trips with a positive fare: trips and
    summed tips as a percentage of summed fares (cash tips are not
    recorded, so cash shows close to zero)."""
    sums = fact.where(F.col("fare_amount") > 0).groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("ride_cnt"), F.sum("tip_amount").alias("_tips"), F.sum("fare_amount").alias("_fares")
    )
    joined = sums.join(broadcast_if_bounded(payment_dim), "payment_type_id", "inner")
    rate = F.round(F.try_divide(F.col("_tips") * 100, F.col("_fares")), 2)
    return joined.select("payment_type_id", "payment_type_name", "ride_cnt", rate.alias("tip_rate_pct"))


def service_zone_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per service zone and hour of day; every matching zone row
    counts, a null service zone is its own group, unknown zones drop out."""
    counts = fact.groupBy(
        F.col("pickup_location_id").alias("location_id"), key_hour("pickup_datetime_id").alias("hour")
    ).agg(F.count(F.lit(1)).alias("_n"))
    service = broadcast_if_bounded(zones.select(F.col("location_id").cast("int").alias("location_id"), "service_zone"))
    joined = counts.join(service, "location_id", "inner")
    return joined.groupBy("service_zone", "hour").agg(F.sum("_n").alias("ride_cnt"))


def revenue_by_zone_and_day(fact: DataFrame) -> DataFrame:
    """Per pickup zone and pickup date: trips, summed recorded totals, and
    the refunds among them (negative totals) with their sum, so reversals
    stay visible in a revenue map."""
    total = F.col("total_amount")
    return fact.groupBy("pickup_location_id", key_date("pickup_datetime_id").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("ride_cnt"),
        F.sum(total).alias("total_amount_sum"),
        F.count_if(total < 0).alias("refund_cnt"),
        F.sum(F.when(total < 0, total).otherwise(F.lit(0.0))).alias("refund_sum"),
    )


def airport_trip_profile(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from or to an airport per pickup hour of day: mean fare and total,
    and how many were charged an airport fee."""
    airports = broadcast_if_bounded(zones.where(F.col("service_zone") == "Airports").select("location_id").distinct())
    ends = fact.join(airports.alias("a"), F.col("pickup_location_id") == F.col("a.location_id"), "left").join(
        airports.alias("b"), F.col("dropoff_location_id") == F.col("b.location_id"), "left"
    )
    trips = ends.where(F.col("a.location_id").isNotNull() | F.col("b.location_id").isNotNull())
    charged = F.count_if(F.col("airport_fee") > 0)
    return trips.groupBy(key_hour("pickup_datetime_id").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("ride_cnt"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("total_amount").alias("avg_total"),
        charged.alias("fee_ride_cnt"),
        (100.0 * charged / F.count(F.lit(1))).alias("fee_pct"),
    )


def zone_pair_fare_stats(fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Trips, median fare and median distance per pickup and drop-off zone.
    Medians come from sketches, off by at most one in ``accuracy`` trips."""
    medians = [F.percentile_approx(c, 0.5, F.lit(accuracy)).cast("double") for c in ("fare_amount", "trip_distance")]
    return fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("ride_cnt"), medians[0].alias("median_fare"), medians[1].alias("median_distance")
    )


def unusual_fares(fact: DataFrame, times: int = 3) -> DataFrame:
    """Fact rows that cost over ``times`` times the usual fare between their
    zones, with that fare: the exact median of the pair's positive fares.

    The median works on counts of equal fares, so it needs memory for a
    pair's distinct amounts only.  Fares are compared as whole cents.
    """
    cents = F.round(F.col("fare_amount").cast("double") * 100).cast("bigint")
    paid = fact.where(F.col("fare_amount") > 0)
    pair = ["pickup_location_id", "dropoff_location_id"]
    usual = paid.groupBy(*pair).agg(F.percentile(cents, F.lit(0.5)).alias("_usual"))
    high = paid.join(usual, pair).where(cents > times * F.col("_usual"))
    return high.select(*fact.columns, (F.col("_usual") / 100).alias("usual_fare"))


def trips_under_way(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trips under way in each hour of the calendar: those begun by then less
    those that ended in an earlier hour.  Only counts per hour are summed up."""
    ends = F.array(
        F.struct(F.col("pickup_datetime_id").alias("datetime_id"), F.lit(1).alias("begun"), F.lit(0).alias("ended")),
        F.struct(F.col("dropoff_datetime_id").alias("datetime_id"), F.lit(0).alias("begun"), F.lit(1).alias("ended")),
    )
    forward = fact.where(F.col("pickup_datetime_id") <= F.col("dropoff_datetime_id"))
    counts = forward.select(F.inline(ends)).groupBy("datetime_id").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    hours = calendar.select("datetime_id").join(counts, "datetime_id", "left")
    by_hour = Window.orderBy("datetime_id")
    begun = F.sum("begun").over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    ended = F.sum("ended").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    return hours.select("datetime_id", (F.coalesce(begun, F.lit(0)) - F.coalesce(ended, F.lit(0))).alias("under_way_cnt"))


def zone_cab_balance(fact: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and hour, with the zone's running
    balance.  The running sum covers at most one row an hour and zone."""
    ends = F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), F.col("pickup_datetime_id").alias("datetime_id"), F.lit(1).alias("out"), F.lit(0).alias("in")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), F.col("dropoff_datetime_id").alias("datetime_id"), F.lit(0).alias("out"), F.lit(1).alias("in")),
    )
    counts = fact.select(F.inline(ends)).groupBy("location_id", "datetime_id").agg(
        F.sum("out").alias("departure_cnt"), F.sum("in").alias("arrival_cnt")
    )
    so_far = Window.partitionBy("location_id").orderBy("datetime_id")
    return counts.withColumn("balance", F.sum(F.col("arrival_cnt") - F.col("departure_cnt")).over(so_far))


def ride_summary_cube(fact: DataFrame) -> DataFrame:
    """Trips and sums of fares, tips and totals by date, payment type and rate
    code, with every subtotal; null stands for all."""
    dated = fact.withColumn("ride_date", key_date("pickup_datetime_id"))
    sums = [F.sum(F.col(c).cast("double")).alias(n) for c, n in (("fare_amount", "fare_sum"), ("tip_amount", "tip_sum"), ("total_amount", "total_sum"))]
    return dated.cube("ride_date", "payment_type_id", "rate_code_id").agg(F.count(F.lit(1)).alias("ride_cnt"), *sums)


def hourly_pickups(fact: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour key."""
    return fact.groupBy("pickup_location_id", "pickup_datetime_id").agg(F.count(F.lit(1)).alias("ride_cnt"))


def zone_demand_forecast(pickups: DataFrame, start: dt.datetime, learn_days: int, days: int = 7, prior: float = 100.0) -> DataFrame:
    """Expected pickups per zone and hour for ``days`` days, learned from the
    ``learn_days`` days before them, beside the actual number.

    A zone's mean at that hour of day is multiplied by how far the whole city's
    pickups at that weekday and hour differ from their mean. ``prior`` trips on
    both sides of that ratio keep it near 1 where the city has few trips.
    ``pickups`` comes from ``hourly_pickups``; zones without a trip in the
    learning days are left out.
    """
    pickups, date = pickups.where("pickup_location_id IS NOT NULL"), key_date("pickup_datetime_id")
    first, cut, end = (F.lit(start.date() + dt.timedelta(days=n)) for n in (0, learn_days, learn_days + days))
    seen = pickups.where((date >= first) & (date < cut)).select("pickup_location_id", "ride_cnt", F.weekday(date).alias("weekday"), key_hour("pickup_datetime_id").alias("hour"))
    usual = seen.groupBy("pickup_location_id", "hour").agg((F.sum("ride_cnt") / learn_days).alias("mean_cnt"))

    # How often each weekday occurs in the learning days.
    weekdays = [(start + dt.timedelta(days=n)).weekday() for n in range(learn_days)]
    times = F.get(F.array(*[F.lit(weekdays.count(day)) for day in range(7)]), F.col("weekday"))
    by_hour = seen.groupBy("weekday", "hour").agg(F.sum("ride_cnt").alias("cnt"))
    expected = F.sum("cnt").over(Window.partitionBy("hour")) / learn_days * times
    city = by_hour.select("weekday", "hour", ((F.col("cnt") + prior) / (expected + prior)).alias("factor"))

    hours = F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1)))
    at = F.timestamp_add("HOUR", F.col("ahead"), ntz_literal(start + dt.timedelta(days=learn_days)))
    ahead = usual.select("pickup_location_id").distinct().select("pickup_location_id", hours.alias("ahead")).select(
        "pickup_location_id", hour_key(at).alias("pickup_datetime_id"), F.weekday(at).alias("weekday"), F.hour(at).alias("hour")
    )
    actual = pickups.where((date >= cut) & (date < end))
    joined = ahead.join(usual, ["pickup_location_id", "hour"], "left").join(city, ["weekday", "hour"], "left")
    return joined.join(actual, ["pickup_location_id", "pickup_datetime_id"], "left").select(
        "pickup_location_id", "pickup_datetime_id", F.coalesce("ride_cnt", F.lit(0)).alias("ride_cnt"),
        F.coalesce(F.col("mean_cnt") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)).alias("forecast_cnt"),
    )


def dimension_labels(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, key_value and label of every row of the stored dimensions. The
    label is the code's or zone's name, or the hour's time."""
    labels = {
        "payment_type_dim": F.col("payment_type_name"), "rate_code_dim": F.col("rate_code_name"),
        "location_dim": F.col("zone"), "datetime_dim": F.col("datetime").cast("string"),
    }
    parts = [df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("key_value"), labels[name].alias("label")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
