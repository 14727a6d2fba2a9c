"""Storing intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripstar.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    Later steps then start from files that outlive any executor, instead of
    computing ``df`` again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
