"""Catalog registration of landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.csvtext import split_fields, strip_line_end, typed_field
from tripstar.operators.joins import broadcast_if_bounded
from tripstar.sources.landed import headers, typed_lines

# Narrowest first. A value that parses as an earlier type parses as the later numbers too.
_NUMBERS = (T.IntegerType(), T.LongType(), T.DoubleType())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as line records. The first line of each file has
    line_number 1; the other lines are not counted and have 2."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))
    text = spark.read.option("recursiveFileLookup", True).text(path)
    lines = text.select(F.col("_metadata.file_path").alias("source_file"), place.alias("place"), F.col("value").alias("line"))
    first = lines.where("place.block = 0").groupBy("source_file").agg(F.min_by("line", "place").alias("first"))
    rest = lines.join(broadcast_if_bounded(first), "source_file").where("line <> first")
    return first.select("source_file", F.lit(1).alias("line_number"), F.col("first").alias("line")).unionByName(
        rest.select("source_file", F.lit(2).alias("line_number"), "line")
    )


def infer_fields(lines: DataFrame, least_share: float = 0.95) -> list[tuple[str, T.DataType]]:
    """Name and type of every column that the headers of ``lines`` name, in
    header order.

    A column is a number or a timestamp when at least ``least_share`` of its
    non-empty values are, so that a few bad lines don't turn it into text. Lines
    with more or fewer fields than their header don't count.
    """
    fields = split_fields(strip_line_end(F.col("line")))
    data = lines.where("line_number > 1").join(broadcast_if_bounded(headers(lines)), "source_file")
    data = data.select("header", fields.alias("fields")).where(F.size("header") == F.size("fields"))
    values = data.select(F.posexplode(F.arrays_zip("header", "fields"))).select("pos", F.col("col.header").alias("name"), F.col("col.fields").alias("value"))
    kinds = [*_NUMBERS, T.TimestampNTZType()]
    parsed = [F.count(typed_field(F.col("value"), kind)).alias(f"n{i}") for i, kind in enumerate(kinds)]
    counts = values.groupBy("name").agg(F.min("pos").alias("pos"), F.count_if(F.col("value") != "").alias("n"), *parsed)

    def kind_of(row) -> T.DataType:
        numbers = row["n2"]
        if row["n"] and numbers >= least_share * row["n"]:
            return next(kind for i, kind in enumerate(_NUMBERS) if row[f"n{i}"] == numbers)
        return kinds[3] if row["n"] and row["n3"] >= least_share * row["n"] else T.StringType()

    return [(row["name"], kind_of(row)) for row in counts.orderBy("pos", "name").collect()]


def register_source(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Register the landed CSV files under ``path`` as the typed table ``table``.

    Columns and their types are inferred from all files. Values are matched by
    each file's own header, so files may order or omit columns differently; lines
    that don't parse are left out. The table holds the files that are there now.
    """
    lines = read_lines(spark, path)
    fields = infer_fields(lines)
    rows = typed_lines(lines, fields).where("_ok").select(*[F.col(f"`{name}`") for name, _ in fields])
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows.write.saveAsTable(table)
    return spark.table(table)
