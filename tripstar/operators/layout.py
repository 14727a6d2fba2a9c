"""Table layout: clustered (bucketed and sorted), evenly spread, compressed
and date-partitioned storage, plus measurements to choose among them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_CODECS = ("uncompressed", "snappy", "gzip", "zstd")


def write_clustered(df: DataFrame, table: str, key: str, buckets: int, writers: int = 1) -> None:
    """Store ``df`` as a table hashed into ``buckets`` buckets on ``key`` and
    sorted by it within each bucket.  Two tables bucketed the same way on
    their join keys join without moving rows.

    Each bucket's rows are dealt over ``writers`` tasks by a hash of the row,
    each writing one file, so a key with very many rows is not left to one.
    """
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    (
        df.repartition(buckets * writers, bucket, F.pmod(F.xxhash64(*df.columns), F.lit(writers)))
        .write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(table)
    )


def file_count(df: DataFrame, rows_per_file: int = 5_000_000) -> int:
    """Files that hold the rows of ``df`` with about ``rows_per_file`` each."""
    return max(1, -(-df.count() // rows_per_file))


def redistribute(df: DataFrame, table: str, partitions: int) -> None:
    """Store ``df`` as a new table spread round-robin over ``partitions``
    files of nearly equal row counts, with no key-based placement."""
    df.repartition(partitions).write.mode("overwrite").saveAsTable(table)


def write_compressed(
    df: DataFrame,
    path: str,
    codec: str = "zstd",
    dictionary_cols: tuple[str, ...] = ("fare_amount",),
    delta_ints: bool = True,
) -> None:
    """Parquet with one codec for the file, dictionary encoding only on
    ``dictionary_cols`` and, with ``delta_ints``, the v2 writer whose
    integer columns are delta-packed when not dictionary-encoded."""
    writer = df.write.mode("overwrite").option("compression", codec)
    if dictionary_cols:
        writer = writer.option("parquet.enable.dictionary", "false")
        for c in dictionary_cols:
            writer = writer.option(f"parquet.enable.dictionary#{c}", "true")
    if delta_ints:
        writer = writer.option("parquet.writer.version", "v2")
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_col: str) -> None:
    """One folder per value of ``partition_col``, files sorted by ``sort_col``.

    Rows are rebalanced on the partition column, so each folder gets few
    files, and AQE splits a value holding a large share of all rows over
    several tasks instead of one.
    """
    (
        df.hint("rebalance", partition_col)
        .sortWithinPartitions(partition_col, sort_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


_FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("compressed", T.LongType()),
        T.StructField("uncompressed", T.LongType()),
    ]
)


def _chunk_sizes(batches):
    """Per column chunk of each Parquet file: column, stored and encoded bytes."""
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for content in batch["content"]:
            meta = pq.ParquetFile(pa.BufferReader(content)).metadata
            for group in map(meta.row_group, range(meta.num_row_groups)):
                for chunk in map(group.column, range(group.num_columns)):
                    rows.append((chunk.path_in_schema, chunk.total_compressed_size, chunk.total_uncompressed_size))
        yield pd.DataFrame(rows, columns=["column_name", "compressed", "uncompressed"])


def column_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Stored and encoded bytes per column of a Parquet folder.

    Spark hands the files to the tasks, so they can lie in any storage that it
    can read. A task holds one file at a time; only its footer is decoded.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(path)
    chunks = files.select("content").mapInPandas(_chunk_sizes, _FOOTER_SCHEMA)
    return chunks.groupBy("column_name").agg(
        F.sum("compressed").alias("bytes"), F.sum("uncompressed").alias("encoded_bytes")
    )


def compression_report(
    df: DataFrame, root: str, codecs: tuple[str, ...] = DEFAULT_CODECS, fraction: float = 1.0, seed: int = 17, file_rows: int = 1_000_000
) -> DataFrame:
    """How far each column shrinks under each codec: one write per codec,
    then (column_name, codec, bytes, reduction_pct), the reduction being
    relative to the column's encoded size before compression.

    With ``fraction`` below 1 the measurement runs on a random sample of
    the rows, which is enough to choose codecs for a very large table. Files
    hold at most ``file_rows`` rows, as each is read back whole.
    """
    spark = df.sparkSession
    if fraction < 1.0:
        df = df.sample(fraction=fraction, seed=seed)
    parts = []
    for codec in codecs:
        path = f"{root}/{codec}"
        df.write.mode("overwrite").option("compression", codec).option("maxRecordsPerFile", file_rows).parquet(path)
        parts.append(column_sizes(spark, path).withColumn("codec", F.lit(codec)))
    sizes = parts[0]
    for p in parts[1:]:
        sizes = sizes.unionByName(p)
    reduction = F.round(
        F.try_divide((F.col("encoded_bytes") - F.col("bytes")) * 100.0, F.col("encoded_bytes")), 2
    )
    return sizes.select("column_name", "codec", "bytes", reduction.alias("reduction_pct"))


def table_stats(df: DataFrame) -> DataFrame:
    """Rows, files, bytes and balance of a stored file-based table; skew is
    the largest file's row count over the smallest's."""
    per_file = df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.agg(
        F.sum("rows").alias("row_cnt"),
        F.count(F.lit(1)).alias("file_cnt"),
        F.sum("file_size").alias("bytes"),
        F.try_divide(F.max("rows").cast("double"), F.min("rows")).alias("skew"),
    )
