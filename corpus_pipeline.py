"""Turns raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, as a stored table.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.mixing import mix_sources
from tripstar.llm.packing import pack_documents
from tripstar.llm.quality import judge_quality
from tripstar.llm.queries import default_tokenizer
from tripstar.llm.secrets import mask_secrets
from tripstar.llm.simhash import near_duplicates
from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded
from tripstar.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in {column.lower() for column in docs.columns}:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or stand out from their kind.

    The verdict follows from text, language and source, so these tell which rows it is for.
    """
    key = _unused(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("text", "lang", "source"))
    rejected = stored(judge_quality(keyed, id_col=key).where("NOT kept").select(key).distinct(), "rejected")
    return keyed.join(broadcast_if_bounded(rejected), key, "left_anti").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Documents may share an id, so a row is known by its id and its text.
    """
    key = _unused(docs, "row")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("content")))
    groups = near_duplicates(keyed, shingle=4, max_distance=4, id_col=key).groupBy(key, "component_id").count()
    groups = stored(groups, "groups")
    dropped = groups.where(F.col(key) != F.col("component_id")).select(key)
    kept = keyed.join(broadcast_if_bounded(dropped), key, "left_anti")
    repeated = groups.where((F.col(key) == F.col("component_id")) & (F.col("count") > 1)).select(key)
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(broadcast_if_bounded(repeated), key, "left_anti")
    return once.unionByName(kept.join(broadcast_if_bounded(repeated), key, "left_semi").dropDuplicates([key])).select(docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text."""
    return mask_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")).select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that no source dominates."""
    used = ["doc_id", "text", "source"]
    rest = [column for column in docs.columns if column not in used]
    mixed = mix_sources(docs.select(*used, F.struct(*rest).alias("rest")))
    return mixed.select(*[F.col(c) if c in used else F.col("rest").getField(c).alias(c) for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence.

    Sequences read by ``position`` come in a random order that is the same in
    every run. Each stretch of it has the sources in the weights that mixing
    gave them, although packing puts pieces together by length.
    """
    return pack_documents(docs, default_tokenizer()).withColumn("position", F.xxhash64("sequence_id", F.lit(11)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
