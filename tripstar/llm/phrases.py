"""Phrases whose words stand together more often than chance, mined from a
weighted graph of overlapping word groups.

Every run of three words is an edge between two nodes, the overlapping pairs of
words that it starts and ends with. Only edges are counted in the text. A pair's
own count follows from the graph: it is what flows out of its node, plus the
pieces of text that end there. Edges in a row that carry the whole flow of the
nodes between them form an unbranched path, such as a repeated notice, and are
joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.llm.components import connected_components
from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

PIECE_ENDS = [*map(ord, ".,;:!?"), 0x0A, 0x0B, 0x0C, 0x0D]
# What a character below 64 is: 1 ends a piece, 2 parts words; the last place stands for all others.
_KINDS = np.zeros(65, np.uint8)
_KINDS[PIECE_ENDS], _KINDS[[0x20, 0x09]] = 1, 2
# Characters and edges handled at a time.
_BLOCK, _EDGES = 1 << 20, 1 << 21
_FACTOR = 0x9E3779B97F4A7C15
# A word is hot if it makes up more than one in this many words, so there are fewer hot words than this.
_HOT, _SALTS = 1000, 64


@lru_cache(maxsize=2)
def _powers(factor: int, number: int) -> np.ndarray:
    steps = np.full(number, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


def _blocks(texts: list[str | None]) -> Iterator[tuple[str, bool]]:
    """The texts joined to blocks, and whether a block's last text goes on in
    the next one. A long text is cut where a word ends."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if size + len(text) > _BLOCK and held:
            yield "\n".join(held), False
            held, size = [], 0
        while len(text) > _BLOCK:
            cut = text.rfind(" ", 1, _BLOCK)
            cut = cut if cut > 0 else text.find(" ", _BLOCK)
            if cut < 0:
                break
            yield text[:cut], True
            text = text[cut:]
        held.append(text)
        size += len(text)
    yield "\n".join(held), False


def block_words(block: str, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The block's code points with A-Z lower-cased, and the start, end and hash
    of each word; last, the number of piece ends before each word and in all. A
    hash stands for language and word, and is never 0."""
    codes = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), "<u4").copy()
    codes[(codes >= 0x41) & (codes <= 0x5A)] += 32
    kinds = _KINDS[np.minimum(codes, 64)]
    ends, inside = kinds == 1, np.concatenate(([False], kinds == 0, [False]))
    starts, stops = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    # Letters times growing powers of a factor are summed up; each word's sum is then brought back to the power 0.
    room = max(2 * _BLOCK, len(codes)) + 1
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_mixed(codes + np.uint64(1)) * _powers(_FACTOR, room)[: len(codes)])))
    back = _powers(pow(_FACTOR, -1, 1 << 64), room)[starts]
    hashes = _mixed((sums[stops] - sums[starts]) * back ^ np.uint64(xxhash.xxh64_intdigest(lang)))
    hashes[hashes == 0] = 1
    before = np.concatenate(([0], np.cumsum(ends)))
    return codes, starts, stops, hashes, np.append(before[starts], before[-1])


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str | None]]]:
    """The texts (second column) of each language (first column)."""
    langs = np.array(batch.column(0).to_pylist(), object)
    for lang in sorted(set(langs)):
        yield lang, batch.column(1).take(pa.array(np.flatnonzero(langs == lang))).to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``hash``, ``word`` and ``n``; the hash 0 has the number of all words."""
    for batch in batches:
        for lang, texts in _by_language(batch):
            for block, _ in _blocks(texts):
                codes, starts, stops, hashes, _ = block_words(block, lang)
                found, first, n = np.unique(hashes, return_index=True, return_counts=True)
                words = [codes[a:b].tobytes().decode("utf-32-le", "surrogatepass") for a, b in zip(starts[first], stops[first])]
                columns = [pa.array([lang] * (len(words) + 1)), pa.array(np.append(found, np.uint64(0)).view(np.int64)), pa.array([*words, ""]), pa.array(np.append(n, len(hashes)))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "hash", "word", "n"])


def block_edges(words: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """For each word a row of it and the next two words of its piece, 0 where the piece has ended."""
    rows = np.zeros((3, len(words)), np.uint64)
    rows[0] = words
    for ahead in (1, 2):
        same = pieces[ahead:] == pieces[:-ahead]
        rows[ahead, :-ahead][same] = words[ahead:][same]
    return rows


def _edge_counter(hot: np.ndarray):
    """A function that counts the edges of its task's texts."""

    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate([part[:, part[1] != 0] for part in parts], axis=1)
        # Equal edges come together. So do edges with the same first words, which compress well. Equal keys of
        # different edges can at worst leave an edge in two rows.
        high, middle, low = np.uint64(0xFFFFFF << 40), np.uint64(0xFFFFF), np.uint64(20)
        rows = rows[:, np.argsort(rows[0] & high | (rows[1] & middle) << low | rows[2] & middle)]
        new = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))[: rows.shape[1]])
        n, rows = np.diff(np.append(new, rows.shape[1])), rows[:, new]
        salt = np.where(np.isin(rows[0], hot) & np.isin(rows[1], hot), rows[2] % np.uint64(_SALTS), np.uint64(0))
        columns = [pa.array(salt.astype(np.int32)), *[pa.array(row.view(np.int64)) for row in rows], pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["salt", "first", "second", "third", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, texts in _by_language(batch):
                tail = np.zeros(0, np.uint64)
                for block, goes_on in _blocks(texts):
                    *_, words, pieces = block_words(block, lang)
                    words = np.concatenate((tail, words))
                    pieces, last = np.concatenate((np.zeros(len(tail), np.int64), pieces[:-1])), pieces[-1]
                    # The last two words of a text that goes on wait for those that follow.
                    waiting = int((pieces[-2:] == last).sum()) if goes_on else 0
                    held.append(block_edges(words, pieces)[:, : len(words) - waiting])
                    tail, size = words[len(words) - waiting :], size + len(words)
                    if size > _EDGES:
                        yield summed(held)
                        held, size = [], 0
        if held:
            yield summed(held)

    return count


def word_graph(docs: DataFrame, min_count: int, lang_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The words (``lang``, ``hash``, ``word``, ``n``), pairs (``first``,
    ``second``, ``n``) and edges (also ``third``) that occur ``min_count`` times
    or more. The hash 0 has the number of all words of a language.

    Edges are dealt out by the pair that they start with, so that its flow is
    summed where its edges are. Pairs of hot words are dealt by the third word
    too, and their parts added up at the end.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")), text_col)
    words = texts.mapInArrow(_count_words, "lang string, hash bigint, word string, n bigint").groupBy("lang", "hash", "word").agg(F.sum("n").alias("n"))
    words = stored(words.where((F.col("n") >= min_count) | (F.col("hash") == 0)), "words")
    total = words.where("hash = 0").agg(F.sum("n")).first()[0] or 0
    hot = words.where((F.col("hash") != 0) & (F.col("n") * _HOT > total)).select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    edges = texts.mapInArrow(_edge_counter(hot), "salt int, first bigint, second bigint, third bigint, n bigint").repartition("salt", "first", "second")
    # Both read one shuffle, as neither filters by a column that could be filtered before it.
    counted = edges.groupBy("salt", "first", "second", "third").agg(F.sum("n").alias("n"))
    flows = counted.groupBy("salt", "first", "second").agg(F.sum("n").alias("n"), F.max("third").alias("third"))
    hot_pair = F.col("first").isin(hot.view(np.int64).tolist()) & F.col("second").isin(hot.view(np.int64).tolist())
    both = counted.where(F.col("n") >= min_count).withColumn("is_edge", F.lit(True))
    both = both.unionByName(flows.where((F.col("n") >= min_count) | hot_pair).withColumn("is_edge", F.lit(False)))
    graph = stored(both.drop("salt"), "graph")
    pairs = graph.where("NOT is_edge").groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return words, stored(pairs, "pairs"), graph.where("is_edge AND third <> 0").select("first", "second", "third", "n")


def path_lengths(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """``edge`` and ``path_words`` for every edge on an unbranched path of four
    words or more: the number of words on the path."""
    edge = F.xxhash64("first", "second", "third").alias("edge")
    whole = edges.select(F.col("second").alias("first"), F.col("third").alias("second"), "n", edge.alias("a"))
    onward = edges.select("first", "second", "n", edge.alias("b"))
    links = pairs.join(whole, ["first", "second", "n"]).join(onward, ["first", "second", "n"]).select("a", "b")
    paths = connected_components(links)
    lengths = paths.groupBy("component").agg((F.count("*") + 2).alias("path_words"))
    return paths.join(lengths, "component").select(F.col("node").alias("edge"), "path_words")


def mine_phrases(
    docs: DataFrame, min_count: int = 10, top: int = 2000, covered_percent: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank`` (from 1),
    ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score`` and ``path_words``.

    Phrases are two or three words within a piece of text between punctuation
    marks or line ends. ``a`` counts a phrase, ``l`` and ``r`` the parts before
    and after its weakest cut, ``n`` all words of the language. The score is
    1,000,000 * a * a / (l * r), rounded down. A phrase is left out if one longer
    phrase has ``covered_percent`` percent of its occurrences or more.
    ``path_words`` is the length of the unbranched path that a phrase is part of.

    Null texts are empty, null languages are ``und``, repeated rows count each time.
    """
    words, pairs, edges = word_graph(docs, min_count, lang_col, text_col)
    longer = edges.select("first", "second", "n").unionByName(edges.select(F.col("second").alias("first"), F.col("third").alias("second"), "n"))
    longer = longer.groupBy("first", "second").agg(F.max("n").alias("longer"))
    two = pairs.join(longer, ["first", "second"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("n"), F.lit(True)))
    three = edges.join(pairs.withColumnRenamed("n", "start_n"), ["first", "second"])
    three = three.join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("rest_n")), ["second", "third"])
    three = three.withColumn("edge", F.xxhash64("first", "second", "third")).join(path_lengths(pairs, edges), "edge", "left")
    found = three.drop("edge").unionByName(two.drop("longer"), allowMissingColumns=True)

    known = broadcast_if_bounded(words.where("hash <> 0"))
    for place in ("first", "second", "third"):
        columns = [F.col("hash").alias(place), F.col("word").alias(f"{place}_word"), F.col("n").alias(f"{place}_n")]
        found = found.join(known.select(*columns, *(["lang"] if place == "first" else [])), place, "left")

    def cut(l: str, r: str) -> Column:
        exact = "CAST(n AS decimal(15, 0)) * CAST(n AS decimal(15, 0)) * CAST(1000000 AS decimal(7, 0))"
        return F.expr(f"named_struct('score', ({exact}) DIV (CAST({l} AS decimal(15, 0)) * CAST({r} AS decimal(15, 0))), 'l', {l}, 'r', {r})")

    early, late = cut("first_n", "rest_n"), cut("start_n", "third_n")
    weakest = F.when(F.col("third").isNull(), cut("first_n", "second_n")).when(early["score"] <= late["score"], early).otherwise(late)
    scored = found.select(
        "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), F.col("n").alias("a"), weakest.alias("cut"),
        F.coalesce("path_words", F.when(F.col("third").isNull(), 2).otherwise(3)).cast("bigint").alias("path_words"),
    ).select("lang", "phrase", "a", "cut.*", "path_words")

    # Each part of a language keeps its own best first, so that no task ranks all of it.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(16))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = words.where("hash = 0").select("lang", F.col("n"))
    return ranked.join(broadcast_if_bounded(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "path_words")
