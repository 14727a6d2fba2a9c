"""Language identification: multinomial naive Bayes over hashed character
trigrams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Characters scored at a time, so that a very long text needs no more memory.
_BLOCK = 1 << 18


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the lower-cased text's trigrams, block by block. The
    text is padded with a blank at either end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, max(1, len(codes) - 2), _BLOCK):
        part = codes[at : at + _BLOCK + 2]
        mixed = part[:-2] * np.uint32(0x9E3779B1) ^ part[1:-1] * np.uint32(0x85EBCA77) ^ part[2:] * np.uint32(0xC2B2AE3D)
        yield (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]``: log-probability of a trigram bucket;
    ``priors[language]``: log-share of the training documents."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Each text's likeliest language and its posterior probability; ``und``
        and 0 for a text without letters, or if nothing was learned.

        The texts' trigram counts are a sparse matrix, given by each text's
        buckets one after another, which is multiplied by the weights in blocks.
        """
        logs, held, size = np.tile(self.priors, (len(texts), 1)), [], 0

        def add_held() -> None:
            rows, buckets = [row for row, _ in held], [found for _, found in held]
            starts = np.cumsum([0, *map(len, buckets[:-1])])
            np.add.at(logs, rows, np.add.reduceat(self.weights[np.concatenate(buckets)], starts, axis=0, dtype=np.float64))

        lettered = [bool(text and self.languages) and any(map(str.isalpha, text)) for text in texts]
        for row in np.flatnonzero(lettered):
            for buckets in gram_buckets(texts[row]):
                held.append((row, buckets))
                size += len(buckets)
                if size >= _BLOCK:
                    add_held()
                    held, size = [], 0
        if held:
            add_held()
        best = [int(line.argmax()) if known else -1 for line, known in zip(logs, lettered)]
        return [("und", 0.0) if at < 0 else (self.languages[at], float(1 / np.exp(line - line[at]).sum())) for line, at in zip(logs, best)]


def train(docs: DataFrame, max_docs: int = 50_000, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5, seed: int = 3) -> LanguageModel:
    """A model of the labelled rows of ``docs``; null labels and texts are left out.

    A language with more than about ``max_docs`` labelled rows is learned from
    that many, drawn row by row, so that copies of a text are not all lost. Tasks count trigrams of their own
    rows; what reaches the driver is one count per language and bucket.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    totals = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    languages = sorted(totals)
    chosen = labelled.sampleBy("lang", {lang: min(1.0, max_docs / number) for lang, number in totals.items()}, seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                counts = seen.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for buckets in gram_buckets(text.as_py()):
                    found, times = np.unique(buckets, return_counts=True)
                    counts[found] += times
        for lang, counts in seen.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    counted = chosen.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.full((BUCKETS, len(languages)), smoothing)
    place = {lang: i for i, lang in enumerate(languages)}
    columns = [place[lang] for lang in counted["lang"].to_pylist()]
    matrix[counted["bucket"].to_numpy(), columns] += counted["n"].to_numpy()
    priors = np.array([totals[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32), np.log(priors / priors.sum()))


def language_of(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column of ``docs``. The model goes
    to every executor once; its size depends on the languages alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [answer for at in range(0, len(texts), 500) for answer in shared.value.predict(texts.slice(at, 500).to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"]
        )

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row, from its text alone."""
    return docs.select(id_col, language_of(docs, F.col(text_col), model).alias("found")).select(id_col, "found.*")
