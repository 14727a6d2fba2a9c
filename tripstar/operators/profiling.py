"""Column profiling: distinct values, row counts, null counts, value counts
and distinct counts.  Each is one scan with a partial aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols``, null included."""
    return df.select(*cols).distinct()


def distinct_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of several code columns in one scan: one row per
    (code_column, code_value), values as double, null included."""
    tagged = F.array(
        *[F.struct(F.lit(c).alias("code_column"), F.col(c).cast("double").alias("code_value")) for c in cols]
    )
    return df.select(F.explode(tagged).alias("_c")).select("_c.code_column", "_c.code_value").distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_cnt"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: table_name, row_cnt."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_cnt") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _missing(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per column: column_name and null_cnt (NaN counts as missing
    in floating-point columns).  One aggregate pass, then unpivot."""
    cols = cols or df.columns
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "null_cnt")


def value_counts(df: DataFrame, col: str, cnt: str = "cnt") -> DataFrame:
    """Frequency of each non-null value, most frequent first (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(cnt))
    return counts.orderBy(F.desc(cnt), F.asc(col))


def distinct_count(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Exact number of distinct non-null values per column, as one row;
    ``cols`` maps column -> output name."""
    return df.agg(*[F.count_distinct(c).alias(out) for c, out in cols.items()])
