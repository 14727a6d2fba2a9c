"""Load errors of CSV files on storage: the lines a typed bulk load could
not parse, with the file they came from."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def load_errors(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(errors, parsed): the CSV lines under ``path`` that do not fit
    ``schema`` as (file_name, raw_line), and the parsed rows.

    Spark only parses the columns a query asks for, so a query on the
    corrupt-record column alone would miss bad values.  The parsed rows are
    persisted in full first, which parses every column of every line once;
    call ``unpersist`` on them when done.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType(), True)])
    parsed = (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(path)
        .select("*", F.col("_metadata.file_name").alias("file_name"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    errors = parsed.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("raw_line"))
    return errors, parsed
