"""Packing tokenised documents into sequences of a fixed length by best fit.

Documents and the gaps left in sequences are matched in rounds. A round takes
the longest documents left and the smallest gap that holds one of them; where
many documents want the same gaps, their ranks decide who gets which; the gaps
shrink, and the next round starts. Documents of equal length can stand for
each other, so a round handles all of them and all gaps of one size at once,
and the number of rounds depends on the sequence length rather than on the
number of documents. Ranks and places are computed where the documents are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.llm.tokens import token_ids
from tripstar.operators.joins import broadcast_if_bounded, with_row_bound

END_OF_TEXT = 0


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences, but for the first."""
    first = length % size or min(length, size)
    return [(0, first), *((start, size) for start in range(first, length, size))]


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, number, first sequence, offset): the documents of a
    length from a rank on go to as many sequences from one on, at an offset.

    ``counts`` has the number of documents of each length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, number)
    sizes: list[int] = []
    placed, opened = [], 0

    def add(free: int, first: int, number: int) -> None:
        if free and free not in gaps:
            gaps[free] = []
            insort(sizes, free)
        if free:
            gaps[free].append((first, number))

    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-left // (size // length))
                add(size, opened, number)
                opened += number
                continue
            free = sizes[at]
            first, number = gaps[free].pop()
            if number > left:
                gaps[free].append((first + left, number - left))
                number = left
            if not gaps[free]:
                del gaps[free], sizes[at]
            placed.append((length, rank, number, first, size - free))
            add(free - length, first, number)
            rank += number
    return placed


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id_col``, ``piece``, ``start``, ``length`` and ``ids`` of every piece;
    ``task`` and ``place`` tell pieces of equal length apart."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows, columns, ids = [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = np.append(token_ids(text.as_py(), tokenizer_file), np.uint32(END_OF_TEXT))
                    ids.append(tokens)
                    for piece, (start, length) in enumerate(cut(len(tokens), size)):
                        rows.append(row)
                        columns.append((piece, start, length, seen[length]))
                        seen[length] += 1
                piece, start, length, place = np.array(columns, np.int64).T
                offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))
                numbers = [pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), lists, pa.array(np.full(len(rows), task)), pa.array(place)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *numbers], [id_col, "piece", "start", "length", "ids", "task", "place"])
            pa.default_memory_pool().release_unused()  # an executor's workers share its memory

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids array<int>, task bigint, place bigint"
    return docs.select(id_col, text_col).mapInArrow(tokenise, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every document: ``id_col``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids``,
    ``sequence_id`` and ``offset`` (its place there, without gaps from 0).

    A document is its tokens and an end token, so a null or empty text has
    length 1. Only documents longer than ``size`` are cut, into pieces of
    ``size`` tokens after a first piece that may be shorter. Repeated rows are
    packed as often as they occur.
    """
    pieces = stored(tokenised_pieces(docs, tokenizer_file, size, id_col, text_col), "pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "lengths")
    counts = {row["length"]: row["n"] for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_before"))
    runs = best_fit(counts, size)
    placed = docs.sparkSession.createDataFrame(runs, "length bigint, first_rank bigint, number bigint, first_sequence bigint, offset bigint")
    ranked = pieces.join(broadcast_if_bounded(ranks), ["length", "task"]).withColumn("rank", F.col("rank_before") + F.col("place"))
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("number"))
    packed = ranked.join(broadcast_if_bounded(with_row_bound(placed, len(runs))), "length").where(inside)
    sequence = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    return packed.select(id_col, "piece", "start", "length", "ids", sequence.alias("sequence_id"), "offset")
