"""Toxicity of texts: a support vector machine with a subsequence string kernel.

Two words are alike as far as they share three or four characters in order, where
other characters may stand between them at a discount. An insult with gaps,
inserted characters or another ending therefore stays close to its plain form.
The machine is trained on sentences, in the space that a few landmark words span
(Nyström's method). Its decision is then linear in the subsequences of words, so
texts are scored with one table of weights, whatever the number of landmarks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.tables import stored
from tripstar.operators.joins import broadcast_if_bounded

BUCKETS = 1 << 16
SPAN, DECAY = 4, 0.6
# Where the characters of a subsequence stand, from the first, and the discount for the gaps between them.
PATTERNS = [(places, DECAY ** (places[-1] - len(places))) for size in (2, 3) for places in combinations(range(1, SPAN + 1), size)]
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
# Longer runs without white space are read as words of this length.
LONGEST_WORD = 24
# Characters handled at a time, so that a very long text needs no more memory.
_BLOCK = 1 << 17
_BLANK = 0x20


def _codes(text: str) -> np.ndarray:
    """The lower-cased text as code points, each word after a blank or a line
    break. Letters written apart ("a b c") are one word."""
    codes = np.frombuffer(f"\n{text.lower()}".encode("utf-32-le", "surrogatepass"), "<u4").copy()
    codes[(codes == 0xA0) | (codes == 0x09) | (codes == 0x0D)] = _BLANK
    gap = codes <= _BLANK
    lone = ~gap & np.append(True, gap[:-1]) & np.append(gap[1:], True)
    within = (codes == _BLANK) & np.append(False, lone[:-1]) & np.append(lone[1:], False)
    return codes[~within]


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end between words where they can."""
    at = 0
    while len(text) - at > _BLOCK:
        end = max(text.rfind(" ", at + 1, at + _BLOCK), text.rfind("\n", at + 1, at + _BLOCK))
        end = end if end > at else at + _BLOCK
        yield text[at:end]
        at = end
    yield text[at:]


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern the hash buckets of three characters, the words that
    they are in, and the discount."""
    place = np.arange(len(codes))
    start = np.maximum.accumulate(np.where(codes <= _BLANK, place, 0))
    word = np.cumsum((place - start) % LONGEST_WORD == 0) - 1
    for places, discount in PATTERNS:
        first = np.flatnonzero(word[: -places[-1]] == word[places[-1] :])
        mixed = codes[first] * _FACTORS[0]
        for place, factor in zip(places, _FACTORS[1:]):
            mixed = (mixed ^ mixed >> np.uint32(15)) + codes[first + place] * factor
        yield (mixed * _FACTORS[0]) >> np.uint32(16), word[first], discount


def word_values(text: str, table: np.ndarray) -> np.ndarray:
    """Each word's sum of ``table`` over its subsequences, by their discounts,
    divided by the length of the word's vector of discounts. A row of ``table``
    is a number or a vector; a break between words can count as an empty word.
    """
    codes = _codes(text)
    sums, squares = np.zeros((len(codes), *table.shape[1:]), table.dtype), np.zeros(len(codes), table.dtype)
    for buckets, words, discount in _subsequences(codes):
        if len(words):
            runs = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            sums[words[runs]] += discount * np.add.reduceat(table[buckets], runs, axis=0)
            squares[words[runs]] += discount**2 * np.diff(np.append(runs, len(words)))
    used = squares > 0
    return sums[used] / np.sqrt(squares[used]).reshape(-1, *[1] * (sums.ndim - 1))


def support_vector_machine(rows: np.ndarray, toxic: np.ndarray, cost: float = 3.0) -> np.ndarray:
    """Weights and, last, the offset that minimise the squared hinge loss, both
    classes counting alike. Newton steps end when the support vectors stay."""
    rows = np.column_stack((rows, np.ones(len(rows))))
    sign, share = np.where(toxic, 1.0, -1.0), np.where(toxic, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    ridge = np.diag([*[1 / cost] * (rows.shape[1] - 1), 1e-6])
    weights, support = np.zeros(rows.shape[1]), None
    for _ in range(50):
        inside = sign * (rows @ weights) < 1
        if support is not None and (inside == support).all():
            break
        support = inside
        near = rows[support]
        weights = np.linalg.solve(ridge + (near * share[support, None]).T @ near, near.T @ (share * sign)[support])
    return weights


def landmark_words(sentences: list[list[str]], toxic: np.ndarray, number: int) -> list[str]:
    """Half the words that most favour toxic sentences, half the commonest."""
    inside, outside = Counter(), Counter()
    for words, label in zip(sentences, toxic):
        (inside if label else outside).update(set(words))
    ratio = toxic.sum() / (~toxic).sum()

    def leaning(word: str) -> float:
        return np.log((inside[word] + 0.5) / (outside[word] * ratio + 0.5)) * min(1.0, inside[word] / 3)

    telling = sorted(inside, key=lambda word: (-leaning(word), word))[: number // 2]
    common = sorted(outside, key=lambda word: (-outside[word], word))[: number - len(telling)]
    return sorted({*telling, *common})


def landmark_space(words: list[str]) -> np.ndarray:
    """A table that maps subsequences to coordinates in the space of ``words``:
    there, products of two words' values equal their kernel."""
    vectors = np.zeros((BUCKETS, len(words)), np.float32)
    for column, word in enumerate(words):
        for buckets, _, discount in _subsequences(_codes(word)):
            np.add.at(vectors[:, column], buckets, discount)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1e-9)
    values, axes = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
    kept = values > 1e-3 * values[-1]
    return vectors @ (axes[:, kept] / np.sqrt(values[kept])).astype(np.float32)


def learn_weights(sentences: list[str], toxic: np.ndarray, landmarks: int = 400) -> np.ndarray:
    """The table of weights of a machine trained on labelled sentences, each the
    mean of its words. Without sentences of both kinds all weights are zero."""
    split = [[word for word in text.lower().split() if 1 < len(word) < LONGEST_WORD] for text in sentences]
    toxic = toxic[[bool(words) for words in split]]
    split = [words for words in split if words]
    if toxic.all() or not toxic.any():
        return np.zeros(BUCKETS, np.float32)
    space = landmark_space(landmark_words(split, toxic, landmarks))
    known = {word: i for i, word in enumerate(sorted({word for words in split for word in words}))}
    listed = list(known)
    points = np.concatenate([word_values("\n".join(listed[at : at + 2000]), space) for at in range(0, len(listed), 2000)])
    rows = np.stack([points[[known[word] for word in words]].mean(axis=0) for words in split])
    del points
    return (space @ support_vector_machine(rows, toxic)[:-1]).astype(np.float32)


def text_value(text: str | None, table: np.ndarray) -> float:
    """The mean value of the two most toxic words of a text; 0 stands for words that are missing."""
    highest = np.zeros(2)
    for block in _blocks(text or ""):
        highest = np.sort(np.append(highest, word_values(block, table)))[-2:]
    return float(highest.mean())


def fit_sigmoid(values: np.ndarray, toxic: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of the logistic curve from a text's value to the chance
    that it is toxic. The targets keep a little from 0 and 1 (Platt's method), so
    that classes which a value separates cleanly still have a finite slope."""
    positive, negative = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (positive + 1) / (positive + 2), 1 / (negative + 2))
    rows, found = np.column_stack((values, np.ones(len(values)))), np.array([0.0, np.log((positive + 1) / (negative + 1))])

    def loss(at: np.ndarray) -> float:
        return float((np.logaddexp(0, rows @ at) - target * (rows @ at)).sum() + 1e-6 * at @ at)

    for _ in range(steps):
        chance = 1 / (1 + np.exp(-(rows @ found)))
        slope = rows.T @ (chance - target) + 2e-6 * found
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + 2e-6 * np.eye(2), slope)
        while loss(found - step) > loss(found) and np.abs(step).max() > 1e-9:
            step /= 2
        found = found - step
        if np.abs(step).max() < 1e-9:
            break
    return float(found[0]), float(found[1])


@dataclass(frozen=True)
class ToxicityModel:
    """The table of subsequence weights, and the curve from values to chances."""

    table: np.ndarray
    slope: float
    offset: float


def _value_of(docs: DataFrame, text: Column, table: np.ndarray) -> Column:
    """``text_value`` of a column. The table has a fixed size and goes to every
    executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("double")
    def value(texts: pa.Array) -> pa.Array:
        return pa.array([text_value(text.as_py(), shared.value) for text in texts], pa.float64())

    return value(text)


def train(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_sentences: int = 10_000, landmarks: int = 400, seed: int = 5,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """A model learned from the texts of ``docs`` that ``labels`` marks 1 or 0.

    About ``max_docs`` documents of each class are used, and of their sentences
    about ``max_sentences`` of each class, in pieces of at most 300 characters.
    What reaches the driver is bounded by these. Null labels, ids and texts are
    left out. Without labels every text has the score 0.5; with one kind of
    label only, a score near that label.
    """
    marked = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).dropna()

    def thinned(df: DataFrame, most: int) -> DataFrame:
        counts = {row["toxic"]: row["count"] for row in df.groupBy("toxic").count().collect()}
        return df.sampleBy("toxic", {kind: min(1.0, most / count) for kind, count in counts.items()}, seed)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    chosen = broadcast_if_bounded(stored(thinned(marked, max_docs), "labels"))
    labelled = stored(texts.join(chosen, "id").select("text", "toxic"), "labelled")
    pieces = labelled.select("toxic", F.explode(F.regexp_extract_all("text", F.lit(r"[^.!?\r\n]{1,300}"), F.lit(0))).alias("sentence"))
    sample = thinned(pieces, max_sentences).toArrow()
    table = learn_weights(sample["sentence"].to_pylist(), np.array(sample["toxic"].to_pylist(), bool), landmarks)
    values = labelled.select("toxic", _value_of(docs, F.col("text"), table).alias("value")).toArrow()
    return ToxicityModel(table, *fit_sigmoid(values["value"].to_numpy(), np.array(values["toxic"].to_pylist(), bool)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the chance that the text is toxic, for every row.

    Each text is judged whole and on its own by its two most toxic words, so rows
    need no shuffle and repeated rows score alike. Null and empty texts have no
    words and score lowest.
    """
    value = _value_of(docs, F.col(text_col), model.table)
    return docs.select(F.col(id_col), value.alias("value")).select(id_col, (1 / (1 + F.exp(-(model.slope * F.col("value") + model.offset)))).alias("score"))
