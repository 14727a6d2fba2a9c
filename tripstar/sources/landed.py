"""Delivered daily CSV files, as line records (source_file, line_number, line).

Line 1 of each file is its header.  Data lines are assigned to trip fields
by header name, not position, so files that reorder or add columns still
load.  A data line is good when it has exactly as many fields as its
header and every non-empty field parses as its type; other non-empty data
lines are load errors.

Headers are joined to their data lines on source_file.  The header side has
one row per file and is broadcast up to a checked number of files; past it the
planner sort-merge joins, with AQE splitting a file that holds a large share of
all lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.csvtext import field_ok, has_stray_quote, header_names, raw_fields, strip_line_end, typed_field, unquoted
from tripstar.operators.joins import broadcast_if_bounded
from tripstar.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_FIELDS


def headers(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """One row per file: source_file and its normalised header names."""
    first = lines.where(F.col("line_number") == 1)
    return first.select("source_file", header_names(F.col("line"), quoted).alias("header"))


def field_positions(lines: DataFrame, fields: list[tuple[str, T.DataType]] = RAW_TRIP_FIELDS) -> DataFrame:
    """One row per file: the 0-based position of each of ``fields`` in its
    header (-1 when absent) and the header's field count, worked out once
    per file rather than once per line."""
    wanted = F.array(*[F.lit(name) for name, _ in fields])
    h = F.col("header")
    return headers(lines).select(
        "source_file",
        F.transform(wanted, lambda name: (F.array_position(h, name) - 1).cast("int")).alias("_pos"),
        F.size(h).alias("_width"),
    )


def check_headers(lines: DataFrame, expected: list[str] = RAW_TRIP_COLUMNS) -> DataFrame:
    """Per file: expected names missing from the header, header names not
    expected (each sorted), and whether the header is exactly the expected
    list in order."""
    want = F.array(*[F.lit(c) for c in expected])
    h = F.col("header")
    return headers(lines, quoted=False).select(
        "source_file",
        F.array_sort(F.array_except(want, h)).alias("missing_columns"),
        F.array_sort(F.array_except(h, want)).alias("extra_columns"),
        (h == want).alias("order_matches"),
    )


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's cores when its scan
    yields fewer partitions than there are cores.

    Parsing lines is CPU-bound; a large delivery already scans as many
    partitions and is left as it is, so the extra shuffle only happens when
    it buys parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def typed_lines(lines: DataFrame, fields: list[tuple[str, T.DataType]] = RAW_TRIP_FIELDS) -> DataFrame:
    """Non-empty data lines with typed ``fields`` and an ``_ok`` flag.

    Typed fields come out of a one-row ``inline`` generator and ``_ok`` is
    computed from its output.  A filter on ``_ok`` then stays above the
    generator: pushed below it, Catalyst would inline the field split into
    every reference and split each line dozens of times.
    """
    data = spread(lines.where((F.col("line_number") > 1) & (strip_line_end(F.col("line")) != "")))
    joined = data.join(broadcast_if_bounded(field_positions(lines, fields)), "source_file", "left")
    raw = raw_fields(strip_line_end(F.col("line")))
    staged = joined.select("source_file", "line_number", "line", "_pos", "_width", raw.alias("_raw"))
    staged = staged.withColumn("_fields", unquoted(F.col("_raw")))
    parts = []
    for i, (name, data_type) in enumerate(fields):
        text = F.get(F.col("_fields"), F.get(F.col("_pos"), F.lit(i)))
        value = typed_field(text, data_type)
        if isinstance(data_type, T.StringType):
            value = F.when(~has_stray_quote(F.get(F.col("_raw"), F.get(F.col("_pos"), F.lit(i)))), value)
        parts += [value.alias(name), text.alias(f"_t{i}")]
    same_width = F.col("_width").isNotNull() & (F.size("_fields") == F.col("_width"))
    typed = F.inline(F.array(F.struct(*parts, same_width.alias("_same_width"))))
    out = staged.select("source_file", "line_number", "line", typed)
    checks = [F.col("_same_width")]
    for i, (name, _) in enumerate(fields):
        checks.append(field_ok(F.col(f"_t{i}"), F.col(f"`{name}`")))
    ok = reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in checks])
    return out.select("source_file", "line_number", "line", *[F.col(f"`{n}`") for n, _ in fields], ok.alias("_ok"))


def good_rows(typed: DataFrame) -> DataFrame:
    """Trip rows of the good lines of ``typed_lines``."""
    return typed.where("_ok").select(*RAW_TRIP_COLUMNS, "source_file", "line_number")


def load_errors(typed: DataFrame) -> DataFrame:
    """The other lines of ``typed_lines``, exactly as stored."""
    return typed.where("NOT _ok").select("source_file", "line_number", F.col("line").alias("raw_line"))


def parse_landed_csv(lines: DataFrame) -> DataFrame:
    """Typed raw trip rows of the good data lines, with source_file and line_number."""
    return good_rows(typed_lines(lines))


def csv_load_errors(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that are not good."""
    return load_errors(typed_lines(lines))
