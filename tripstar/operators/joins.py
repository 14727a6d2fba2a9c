"""Join helpers for the star schema.

Dimensions are joined to the fact by broadcast only after their size has
been checked; past the bound the join is left to the planner (sort-merge
with AQE skew splitting), so a dimension that grows never breaks a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.  The
# warehouse's dimensions are far below it (266 zones, 8,784 hours in a
# year, a handful of codes); a few narrow columns at this bound stay in the
# tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000


def with_row_bound(df: DataFrame, max_rows: int) -> DataFrame:
    """Record that ``df`` has at most ``max_rows`` rows by construction (a
    calendar of known hours, codes limited to a label map), so no count is
    needed before broadcasting it."""
    df._row_bound = max_rows
    return df


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    A bound recorded by ``with_row_bound`` answers at once; otherwise
    counting stops after ``limit + 1`` rows, so the check stays cheap.
    """
    known = getattr(df, "_row_bound", None)
    if known is not None:
        return known <= limit
    return df.limit(limit + 1).count() <= limit


def broadcast_if_bounded(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint if it is proven small, else unchanged."""
    return F.broadcast(df) if bounded_rows(df, limit) else df


def lookup_keys(fact: DataFrame, keys: DataFrame, fact_key: str, key: str, how: str = "left_semi") -> DataFrame:
    """Keep (semi) or drop (anti) fact rows whose ``fact_key`` is among ``keys[key]``.

    A semi join only tests membership, so a key listed twice never
    duplicates a fact row.
    """
    side = keys.select(F.col(key).alias(fact_key))
    return fact.join(broadcast_if_bounded(side), fact_key, how)


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Inner-join a small dimension to the fact; fact rows with no match vanish."""
    return fact.join(broadcast_if_bounded(dim), fact[fact_key] == dim[dim_key], "inner")


def join_colocated(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Sort-merge join of two tables bucketed on the join keys with the same
    bucket count: neither side is shuffled or broadcast."""
    return fact.hint("merge").join(dim, fact[fact_key] == dim[dim_key], "inner")
