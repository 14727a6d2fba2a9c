"""Licence notices in text: exact phrases, and lines or passages that contain
most of the words of a known notice.

A notice may be wrapped over several lines, so besides single lines the words
of the whole text are searched, in overlapping windows. Either search is an exact set-similarity join. The words of all notices
are ordered by how often they occur in the corpus, rarest first. A block that
holds enough of a notice must share one of the notice's few rarest words with
it, so only blocks with such a word are joined to notices; length and position
filters drop pairs that can't reach the threshold, and the rest are compared in
full.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same before A-Z are lower-cased.
NOT_WORD_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Customary wordings of licence notices, with the label of each licence.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "Licensed under the Apache License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), NOT_WORD), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _blocks(docs: DataFrame, keys: list[str], text_col: str, separator: str) -> DataFrame:
    """One row per block of each text, with its words."""
    texts = docs.select(*keys, F.coalesce(text_col, F.lit("")).alias("_text"))
    blocks = texts.select(*keys, F.posexplode(F.split("_text", separator)).alias("block", "_block"))
    return blocks.select(*keys, "block", _words(F.col("_block")).alias("_words"))


def _windows(docs: DataFrame, keys: list[str], text_col: str, length: int, rare: list[str]) -> DataFrame:
    """Overlapping runs of each text's words, and ``block``, the number of words
    before them. Any ``length`` neighbouring words lie together in one run.
    Texts without a word of ``rare`` are left out."""
    texts = docs.select(*keys, _words(F.coalesce(text_col, F.lit(""))).alias("_all")).where(F.arrays_overlap("_all", _strings(rare)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_all") - 1, F.lit(0)), F.lit(length))
    runs = F.transform(starts, lambda at: F.struct(at.alias("block"), F.slice("_all", at + 1, F.lit(2 * length - 1)).alias("_words")))
    return texts.select(*keys, F.inline(runs))


def _word_list(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def word_order(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, text_col: str = "text") -> list[str]:
    """The words of all notices, those in the fewest texts first.

    Only counts of these words are gathered, so their number depends on
    ``notices`` alone.
    """
    vocabulary = sorted({word for _, text in notices for word in _word_list(text)})
    words = _words(F.coalesce(text_col, F.lit("")))
    shared = docs.select(F.explode(F.array_intersect(_strings(vocabulary), words)).alias("word"))
    frequency = {row["word"]: row["count"] for row in shared.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _rarest(words: set[str], order: list[str], threshold: float) -> list[str]:
    """The words of which any block with enough of the notice has at least one."""
    return sorted(words, key=order.index)[: len(words) - math.ceil(threshold * len(words)) + 1]


def _rare(notices: list[tuple[str, str]], order: list[str], threshold: float) -> list[str]:
    return sorted({word for _, text in notices for word in _rarest(set(_word_list(text)), order, threshold)})


def _span(text: str) -> int:
    """Words within which a notice must lie: its own, and a quarter more for
    comment signs or markup between its lines."""
    return math.ceil(1.25 * len(_word_list(text)))


def _held_notices(blocks: DataFrame, keep: list[str], notices: list[tuple[str, str]], threshold: float, order: list[str]) -> DataFrame:
    """The columns ``keep`` of every block with a notice of which it holds
    enough: ``label``, ``notice`` (its distinct words), ``need``, ``span`` and
    ``_held``, the number of them in the block. Pairs may be repeated."""
    entries, least = [], min((math.ceil(threshold * len(set(_word_list(text)))) for _, text in notices), default=0)
    for label, text in notices:
        words = set(_word_list(text))
        for position, word in enumerate(_rarest(words, order, threshold)):
            entries.append(F.struct(
                F.lit(word).alias("word"), F.lit(position).alias("at"), F.lit(math.ceil(threshold * len(words))).alias("need"),
                F.lit(_span(text)).alias("span"), F.lit(label).alias("label"), _strings(sorted(words, key=order.index)).alias("notice"),
            ))
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*entries)))

    # The first argument gives the order, so the words come out rarest first.
    ordered = F.array_intersect(_strings(order), F.col("_words"))
    known = blocks.where(F.arrays_overlap("_words", _strings(_rare(notices, order, threshold)))).select(*keep, ordered.alias("_known"))
    known = known.where(F.size("_known") >= least).select(*keep, "_known", F.posexplode("_known").alias("_at", "word"))
    length, reach = F.size("_known"), F.least(F.size("_known") - F.col("_at"), F.size("notice") - F.col("at"))
    pairs = known.join(F.broadcast(index), "word").where((length >= F.col("need")) & (reach >= F.col("need")))
    pairs = pairs.withColumn("_held", F.size(F.array_intersect("_known", "notice"))).where("_held >= need")
    return pairs.select(*keep, "label", "notice", "need", "span", "_held")


def contained_notices(
    docs: DataFrame, keys: list[str], notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.9,
    separator: str = "\n", text_col: str = "text", order: list[str] | None = None,
) -> DataFrame:
    """``keys``, ``block`` (its number in the text, from 0), ``label`` and
    ``containment`` for every block that holds at least the ``threshold`` share
    of a notice's distinct words. ``order`` is that of ``word_order``."""
    blocks = _blocks(docs, keys, text_col, separator)
    if not notices:
        return blocks.select(*keys, "block", F.lit("").alias("label"), F.lit(0.0).alias("containment")).where("false")
    pairs = _held_notices(blocks, [*keys, "block"], notices, threshold, order or word_order(docs, notices, text_col))
    return pairs.groupBy(*keys, "block", "label").agg(F.max(F.col("_held") / F.size("notice")).alias("containment"))


def notice_passages(
    docs: DataFrame, keys: list[str], notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.9,
    text_col: str = "text", order: list[str] | None = None,
) -> DataFrame:
    """``keys``, ``label``, ``start`` (words before it) and ``containment`` of
    the passage that holds most of a licence's notice, wherever its lines end.

    A passage is hardly longer than the notice (see ``_span``) and holds at
    least the ``threshold`` share of its distinct words.
    """
    if not notices:
        return docs.select(*keys, F.lit("").alias("label"), F.lit(0).alias("start"), F.lit(0.0).alias("containment")).where("false")
    order = order or word_order(docs, notices, text_col)
    windows = _windows(docs, keys, text_col, max(_span(text) for _, text in notices), _rare(notices, order, threshold))
    pairs = _held_notices(windows, [*keys, "block", "_words"], notices, threshold, order)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - F.col("span") + 1, F.lit(1)))
    held = F.transform(starts, lambda at: F.size(F.array_intersect(F.slice("_words", at, F.col("span")), F.col("notice"))))
    best = pairs.withColumn("_each", held).withColumn("_most", F.array_max("_each")).where("_most >= need")
    start = F.col("block") + F.array_position("_each", F.col("_most")).cast("int") - 1
    best = best.select(*keys, "label", start.alias("start"), (F.col("_most") / F.size("notice")).alias("containment"))
    found = best.groupBy(*keys, "label").agg(F.max(F.struct("containment", (-F.col("start")).alias("back"))).alias("_best"))
    return found.select(*keys, "label", (-F.col("_best.back")).alias("start"), "_best.containment")


def _places(phrase: list[str], label: str) -> Column:
    """(start, label) of every place in ``_words`` where the phrase stands."""
    hits = F.transform("_words", lambda word: word == phrase[0])
    for by in range(1, len(phrase)):
        later = F.slice("_words", by + 1, F.size("_words"))
        hits = F.zip_with(hits, later, lambda hit, word: hit & F.coalesce(word == phrase[by], F.lit(False)))
    numbered = F.transform(hits, lambda hit, at: F.when(hit, F.struct(at.alias("start"), F.lit(label).alias("label"))))
    return F.filter(numbered, lambda place: place.isNotNull())


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, and ``places``: (start, label) of every place
    where a phrase's words stand one after another. Starts count words from 0."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    gap = NOT_WORD_ANY_CASE
    hint = "(?i)" + "|".join(gap.join(map(re.escape, phrase.split())) for phrase in phrases)
    words = F.array_remove(F.split(F.translate(text, UPPER, LOWER), NOT_WORD), "")
    df = docs.withColumn("n_words", F.size(F.array_remove(F.split(text, gap), "")).cast("bigint"))
    df = df.withColumn("_words", F.when(text.rlike(hint), words).otherwise(_strings([])))
    places = [_places(phrase.split(), label) for phrase, label in phrases.items()]
    return df.withColumn("places", F.concat(*places)).drop("_words")


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES, threshold: float = 0.9,
    separator: str = "\n", id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_words``, ``places`` (see ``phrase_places``), ``notices``
    (block, label and containment) and ``passages`` (start, label and
    containment; see ``notice_passages``) for every row.

    Null and empty texts have no words and match nothing. Rows that repeat an
    id are told apart by their text; equal rows get equal results.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("_key"))
    order = word_order(keyed, notices)
    held = contained_notices(keyed, ["_key"], notices, threshold, separator, order=order)
    held = held.select("_key", F.struct("block", "label", "containment").alias("notice"), F.lit(None).alias("passage"))
    passages = notice_passages(keyed, ["_key"], notices, threshold, order=order)
    passages = passages.select("_key", F.lit(None).alias("notice"), F.struct("start", "label", "containment").alias("passage"))
    # Sets leave out nulls.
    sets = [F.array_sort(F.collect_set(name)).alias(f"{name}s") for name in ("notice", "passage")]
    found = stored(held.unionByName(passages).groupBy("_key").agg(*sets), "notices")
    placed = phrase_places(keyed, phrases).drop("text")
    lists = [F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name) for name in ("notices", "passages")]
    return placed.join(broadcast_if_bounded(found), "_key", "left").select(F.col("id").alias(id_col), "n_words", "places", *lists)
