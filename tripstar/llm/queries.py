"""Jobs over an input folder: each takes a session and the folder that holds
the tables as Parquet, applies one operator to a whole table, and returns a
compact digest of what the operator found."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.language import identify_languages, train
from tripstar.llm.licenses import scan_licenses
from tripstar.llm.mixing import mix_sources
from tripstar.llm.neighbours import nearest_neighbours
from tripstar.llm.packing import pack_documents
from tripstar.llm.phrases import mine_phrases
from tripstar.llm.quality import judge_quality
from tripstar.llm.secrets import find_secrets
from tripstar.llm.simhash import near_duplicates
from tripstar.llm.toxicity import score_toxicity, train as train_toxicity
from tripstar.llm.urls import judge_urls
from tripstar.llm.warc import read_records, write_archives
from tripstar.session import fresh_dir
from tripstar.sources.tables import read_table


def _label_list(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document."""
    found = scan_licenses(read_table(spark, folder, "documents"))
    base, starts = F.col("places.label"), F.col("places.start")
    held = F.concat("notices.containment", "passages.containment")
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(held), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"), F.array_max(starts).cast("bigint").alias("last_word"),
        _label_list(base).alias("base_labels"), _label_list(F.concat(base, "notices.label", "passages.label")).alias("labels"), score.alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict on every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge_quality(read_table(spark, folder, "documents")).select("doc_id", *columns)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets per document."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def default_tokenizer() -> str:
    """The tokenizer file used unless a caller names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip([0, *ends[:-1]], ends)], pa.int64())

    packed = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read each record back."""
    archive = fresh_dir(spark, "archive")
    index = write_archives(read_table(spark, folder, "pages"), archive)
    return read_records(index, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to read, how often and in which order, so that no source dominates."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "tokens", "pass", "position")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return judge_urls(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most often stand together."""
    return mine_phrases(read_table(spark, folder, "documents"))
