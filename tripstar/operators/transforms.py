"""Column mapping with a type check, for narrowing raw columns into a
stored layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_mapping(df: DataFrame, mapping: list[tuple[str, str, str, str]]) -> DataFrame:
    """Select, rename and cast in one projection.

    Each entry is (source column, expected source type, target column,
    target type), types in Spark SQL names such as ``bigint`` or ``float``.
    A source column whose type differs from the expected one raises
    ``TypeError`` before any row is read, so a changed upstream schema
    cannot be narrowed silently.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wrong = [(src, want, actual.get(src)) for src, want, _, _ in mapping if actual.get(src) != want]
    if wrong:
        raise TypeError(f"source columns with unexpected types (column, expected, actual): {wrong}")
    return df.select(*[F.col(src).cast(dst_type).alias(dst) for src, _, dst, dst_type in mapping])
