"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (sign flips and Hadamard transforms) turns each unit
vector; the signed axis nearest to the result is its bucket. Vectors that
point the same way tend to share buckets. There are several tables, each with
a rotation of its own, and a query also probes the buckets of its next-nearest
axes. All candidates are ranked by their exact cosine. Large tables join the axes
of several rotations into one bucket, so buckets grow in number instead of size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from math import log, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

# Cosines this close to the last kept one are compared again in a fixed order of summation.
_SLACK = 1e-9
_QUERY_BLOCK = 256


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(count, width)
        half *= 2
    return rows


def nearest_axes(vectors: np.ndarray, tables: int, probes: int, seed: int) -> np.ndarray:
    """``[vector, table, probe]``: the nearest signed axes after each table's
    rotation, nearest first."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    out = np.empty((len(vectors), tables, probes), np.int32)
    for table in range(tables):
        turned = padded
        for flips in signs[table]:
            turned = hadamard(turned * flips)
        axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
        out[:, table] = 2 * axes + (np.take_along_axis(turned, axes, axis=1) < 0)
    return out


def joined_axes(rows: int, part_rows: int, axes: int) -> int:
    """How many rotations make up a bucket, so that ``rows`` fill buckets of
    about ``part_rows`` or more; each has ``axes`` signed axes."""
    return 1 + int(log(max(1.0, rows / part_rows), axes))


def nearest_buckets(vectors: np.ndarray, tables: int, joined: int, probes: int, seed: int) -> np.ndarray:
    """``[vector, table, probe]``: buckets numbered across all tables. With
    several axes to a bucket, those combinations come first whose axes are near."""
    axes = nearest_axes(vectors, tables * joined, probes, seed).reshape(len(vectors), tables, joined, probes).astype(np.int64)
    signed = 2 << max(1, vectors.shape[1] - 1).bit_length()
    near = sorted(product(range(probes), repeat=joined), key=lambda ranks: (prod(r + 1 for r in ranks), ranks))[:probes]
    buckets = np.arange(tables)[None, :, None]
    for at, ranks in enumerate(zip(*near)):
        buckets = buckets * signed + axes[:, :, at, list(ranks)]
    return buckets


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def rank(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, row id, cosine) of each query's ``k`` nearest rows with
    another id; ties go to the smaller id."""
    query_norms, row_norms = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    for at in range(0, len(queries), _QUERY_BLOCK):
        some = slice(at, at + _QUERY_BLOCK)
        cosines = (queries[some] / query_norms[some, None]) @ (rows / row_norms[:, None]).T
        cosines[query_ids[some, None] == row_ids] = -np.inf
        last = np.partition(cosines, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
        for i, (line, least) in enumerate(zip(cosines, last), at):
            near = np.flatnonzero((line >= least - _SLACK) & np.isfinite(line))
            exact = (rows[near] * queries[i]).sum(axis=1) / (row_norms[near] * query_norms[i])
            for j in np.lexsort((row_ids[near], -exact))[:k]:
                yield int(query_ids[i]), int(row_ids[near[j]]), float(exact[j])


def _search(parts: DataFrame, width: int, k: int) -> DataFrame:
    """Each query's nearest rows within each group of ``parts`` (columns
    ``part``, ``is_query``, ``id`` and ``vector``)."""

    def within(group: pa.Table) -> pa.Table:
        is_query = group["is_query"].to_numpy()
        vectors, ids = _matrix(group["vector"], width), group["id"].to_numpy()
        found = []
        if is_query.any() and not is_query.all():
            found = list(rank(vectors[is_query], ids[is_query], vectors[~is_query], ids[~is_query], k))
        query_id, vec_id, score = zip(*found) if found else ((), (), ())
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.float64())})

    return parts.groupBy("part").applyInArrow(within, "query_id bigint, vec_id bigint, score double")


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared: not
    null or zero, and without null, infinite or NaN components."""
    rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).dropna()
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(~bad & F.exists("vector", lambda x: x != 0))


def _laid_out(rows: DataFrame, queries: DataFrame) -> DataFrame:
    """Rows dealt over their bucket's parts across, queries over those down; each is copied to the parts that it has to meet."""
    sides = []
    for df, own, other in ((rows, "across", "down"), (queries, "down", "across")):
        dealt = df.withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int")).withColumn("met", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        part = F.struct("bucket", F.col("own" if df is rows else "met").alias("across"), F.col("met" if df is rows else "own").alias("down"))
        sides.append(dealt.select(part.alias("part"), F.lit(df is queries).alias("is_query"), "id", "vector"))
    return sides[0].unionByName(sides[1])


def nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 5, tables: int = 12, probes: int = 12, part_rows: int = 20_000, part_queries: int = 5_000, seed: int = 7,
    least_recall: float = 0.95, trial_queries: int = 200, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of the
    ``k`` rows of ``df`` found nearest to each row of ``queries``.

    Rows that can't be compared take no part (see ``usable_vectors``), nor do
    vectors whose length isn't the commonest. A bucket is searched in parts of
    about ``part_rows`` rows and ``part_queries`` queries, so a direction that
    many vectors share is spread over tasks. A query whose buckets hold fewer than ``k`` rows is compared
    with all rows, part by part. An empty table gives an empty result.

    When buckets would hold more than ``part_rows`` rows on average, each joins
    the axes of several rotations. That suits vectors with near neighbours, and
    is tried first: ``trial_queries`` queries are compared with all rows, and if
    the buckets find less than ``least_recall`` of their neighbours, fewer
    axes are joined.
    """
    rows, asked = usable_vectors(df, id_col, vector_col), usable_vectors(queries, id_col, vector_col)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width, total = (common["width"], common["count"]) if common else (1, 0)
    signed = 2 << max(1, width - 1).bit_length()
    probes = min(probes, signed // 2)  # a narrow vector has fewer axes
    rows, asked = rows.where(F.size("vector") == width), asked.where(F.size("vector") == width)

    def hashed(vectors: DataFrame, joined: int, probes: int) -> DataFrame:
        def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    flat = nearest_buckets(_matrix(batch.column(1), width), tables, joined, probes, seed).reshape(-1)
                    offsets = np.arange(0, len(flat) + 1, tables * probes, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, flat)], ["id", "vector", "buckets"])

        return vectors.mapInArrow(add_buckets, "id bigint, vector array<double>, buckets array<bigint>")

    def in_buckets(index: DataFrame, seekers: DataFrame) -> DataFrame:
        """Neighbours within the buckets that hold both rows and queries."""
        sides = [side.select("id", "vector", F.explode("buckets").alias("bucket")) for side in (index, seekers)]
        across, down = (
            side.groupBy("bucket").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
            for side, most, name in zip(sides, (part_rows, part_queries), ("across", "down"))
        )
        parts = broadcast_if_bounded(stored(across.join(down, "bucket"), "parts"))
        return stored(_search(_laid_out(*[side.join(parts, "bucket") for side in sides]), width, k).distinct(), "neighbours")

    def everywhere(seekers: DataFrame) -> DataFrame:
        """Neighbours among all rows."""
        parts = {"bucket": F.lit(0), "across": F.lit(max(1, -(-total // part_rows))), "down": F.lit(max(1, -(-seekers.count() // part_queries)))}
        return _search(_laid_out(rows.withColumns(parts), seekers.withColumns(parts)), width, k)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.distinct().withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    joined = joined_axes(total, part_rows, signed)
    index = stored(hashed(rows, joined, 1), "index")
    if joined > 1:
        trial = stored(asked.orderBy(F.xxhash64("id"), "id").limit(trial_queries), "trial")
        nearest = stored(best(everywhere(trial)), "nearest")
        while joined > 1:
            found = best(in_buckets(index, hashed(trial, joined, probes)))
            if found.join(nearest, ["query_id", "vec_id"], "left_semi").count() >= least_recall * nearest.count():
                break
            joined -= 1
            index = stored(hashed(rows, joined, 1), "index")

    asked = stored(hashed(asked, joined, probes), "queries")
    found = in_buckets(index, asked)
    enough = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = stored(asked.join(enough, asked["id"] == enough["query_id"], "left_anti").select("id", "vector"), "short")
    return best(found if short.isEmpty() else found.unionByName(everywhere(short)))
