"""Data-quality jobs: declared keys, foreign keys, column rules, load
reconciliation, duplicate trips and late deliveries.

Keys and NOT NULL rules are declared by the star schema but not enforced by
Parquet tables, so these jobs check them with one aggregate pass each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators.fact import OUTSIDE_CALENDAR, SENTINEL_RATE
from tripstar.operators.joins import bounded_rows, broadcast_if_bounded
from tripstar.schemas import RAW_TRIP_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_key(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Repeated or null keys: one row per (table_name, key_value) whose key
    is null or occurs more than once, with row_cnt.  ``tables`` maps a table
    name to (DataFrame, key column)."""
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("row_cnt"))
        bad = counts.where(F.col("key_value").isNull() | (F.col("row_cnt") > 1))
        parts.append(bad.select(F.lit(name).alias("table_name"), "key_value", "row_cnt"))
    return _union(parts)


def check_foreign_keys(fact: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Orphan counts: one row per foreign-key column with the number of fact
    rows whose non-null key has no dimension row (zero counts included).

    Each dimension's distinct keys are built once, broadcast when their
    number is proven small, and shared by every column that refers to that
    dimension, so the fact is scanned once for all keys.
    """
    flagged = fact.select(*references.keys())
    key_sets: dict[int, DataFrame] = {}
    hits = []
    for i, (fk, (dim, key)) in enumerate(references.items()):
        if id(dim) not in key_sets:
            keys = dim.select(F.col(key).cast("int").alias("key")).distinct()
            key_sets[id(dim)] = F.broadcast(keys) if bounded_rows(dim) else keys
        side = key_sets[id(dim)].alias(f"ref{i}")
        flagged = flagged.join(side, F.col(fk) == F.col(f"ref{i}.key"), "left")
        hits.append(F.col(f"ref{i}.key"))
    counts = flagged.agg(
        *[F.count_if(F.col(fk).isNotNull() & hit.isNull()).alias(fk) for fk, hit in zip(references, hits)]
    )
    return counts.unpivot([], list(references), "fk_column", "orphan_cnt")


def check_columns(
    df: DataFrame, table_name: str, not_null: list[str] = (), max_len: dict[str, int] | None = None
) -> DataFrame:
    """One row per rule (zero counts included): table_name, column_name,
    rule (not_null or max_len) and violation_cnt.  Widths are UTF-8 bytes;
    nulls pass width rules."""
    max_len = max_len or {}
    rules = [(c, "not_null", F.col(c).isNull()) for c in not_null]
    rules += [(c, "max_len", F.octet_length(F.col(c)) > n) for c, n in max_len.items()]
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violation_cnt"))
                for i, (c, r, _) in enumerate(rules)
            ]
        )
    )
    out = counts.select(stack.alias("_r")).select("_r.*")
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "rule", "violation_cnt")


def width_violations(df: DataFrame, not_null: list[str], max_len: dict[str, int]) -> DataFrame:
    """Rows that break a NOT NULL rule or a declared byte width."""
    bad = [F.col(c).isNull() for c in not_null] + [F.octet_length(F.col(c)) > n for c, n in max_len.items()]
    return df.where(reduce(lambda a, b: a | b, [F.coalesce(b, F.lit(False)) for b in bad]))


def _reason_counts(classified: DataFrame) -> list:
    reason = F.col("reject_reason")
    return [
        F.count(F.lit(1)).alias("raw_cnt"),
        F.count_if(reason == OUTSIDE_CALENDAR).alias("outside_calendar_cnt"),
        F.count_if(reason == SENTINEL_RATE).alias("sentinel_rate_cnt"),
        F.count_if(reason.isNull()).alias("fact_cnt"),
    ]


def load_reconciliation(classified: DataFrame) -> DataFrame:
    """One row: raw rows, rows outside the calendar, sentinel rows and fact
    rows.  raw_cnt = outside_calendar_cnt + sentinel_rate_cnt + fact_cnt."""
    return classified.agg(*_reason_counts(classified))


def load_audit_by_file(classified: DataFrame) -> DataFrame:
    """Per landing file: first landing time and the reconciliation counts."""
    return classified.groupBy("source_file").agg(
        F.min("file_landed_at").alias("landed_at"), *_reason_counts(classified)
    )


def duplicate_trips(raw: DataFrame, trip_cols: list[str] = RAW_TRIP_COLUMNS) -> DataFrame:
    """Trips (equal in every trip column, nulls equal) that occur in two or
    more rows, with copies and the number of distinct landing files.

    One grouping of whole trips: copies are counted inside each task first,
    so a trip repeated in a third of all rows still moves few rows.
    """
    per_trip = raw.groupBy(*trip_cols).agg(
        F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("source_file")).cast("bigint").alias("file_cnt")
    )
    return per_trip.where(F.col("copies") >= 2)


def resent_file_overlap(raw: DataFrame, trip_cols: list[str] = RAW_TRIP_COLUMNS, suffix: str = "_resent.csv") -> DataFrame:
    """Per correction file (a name ending in ``suffix``): how many of its rows
    repeat a trip of the first delivery and how many are new, and how many
    rows of the first delivery it leaves out."""
    resent = F.col("source_file").endswith(suffix)
    first_name = F.concat(F.col("source_file").substr(F.lit(1), F.length("source_file") - len(suffix)), F.lit(".csv"))
    corrections = raw.where(resent).select("source_file", first_name.alias("_first")).distinct()
    roles = corrections.select(F.col("source_file").alias("correction"), F.explode(F.array("source_file", "_first")).alias("source_file"))
    rows = raw.join(broadcast_if_bounded(roles), "source_file").withColumn("_new", F.col("source_file") == F.col("correction"))
    trips = rows.groupBy("correction", *trip_cols).agg(F.count_if("_new").alias("new"), F.count_if(~F.col("_new")).alias("old"))
    new, old = F.col("new"), F.col("old")
    return trips.groupBy(F.col("correction").alias("source_file")).agg(
        F.sum("new").alias("resent_cnt"),
        F.sum(F.when(old > 0, new).otherwise(0)).alias("repeated_cnt"),
        F.sum(F.when(old == 0, new).otherwise(0)).alias("new_cnt"),
        F.sum("old").alias("first_cnt"),
        F.sum(F.when(new == 0, old).otherwise(0)).alias("not_resent_cnt"),
    )


def total_amount_audit(raw: DataFrame) -> DataFrame:
    """Per payment type: trips whose recorded total is half a cent or more off
    the sum of its components, and the money over and under."""
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]
    off_by = F.col("total_amount") - reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in parts])
    rows = raw.select("payment_type", off_by.alias("off_by"))
    return rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("ride_cnt"),
        F.count_if(F.abs("off_by") >= 0.005).alias("off_cnt"),
        F.sum(F.when(F.col("off_by") >= 0.005, F.col("off_by")).otherwise(0.0)).alias("over_sum"),
        F.sum(F.when(F.col("off_by") <= -0.005, -F.col("off_by")).otherwise(0.0)).alias("under_sum"),
    )


def late_arrivals(raw: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per pickup date: rows and late rows, a row being late when its file
    landed at or after midnight ``grace_days`` days after the pickup date."""
    pickup_date = F.to_date("tpep_pickup_datetime")
    deadline = F.date_add(pickup_date, grace_days).cast("timestamp_ntz")
    return raw.groupBy(pickup_date.alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("row_cnt"), F.count_if(F.col("file_landed_at") >= deadline).alias("late_cnt")
    )


def late_file_impact(kept: DataFrame, grace_days: int = 2) -> DataFrame:
    """Per pickup date of the rows the fact keeps: fact rows, those whose
    file landed on time, and those whose file landed at or after midnight
    ``grace_days`` days after the pickup date, which a load run right after
    the regular delivery would have missed."""
    pickup_date = F.to_date("tpep_pickup_datetime")
    late = F.col("file_landed_at") >= F.date_add(pickup_date, grace_days).cast("timestamp_ntz")
    return kept.groupBy(pickup_date.alias("ride_date")).agg(
        F.count(F.lit(1)).alias("fact_cnt"),
        F.count_if(~late).alias("on_time_cnt"),
        F.count_if(late).alias("late_cnt"),
    )
