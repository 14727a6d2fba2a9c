"""Toxicity scores against a plain kernel and on held-out texts. All texts and
insults are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents, prose
from tripstar.llm.queries import document_toxicity
from tripstar.llm.toxicity import DECAY, SPAN, fit_sigmoid, landmark_space, score_toxicity, text_value, train, word_values


def plain_kernel(one: str, other: str) -> float:
    """Cosine of two words' vectors of discounted subsequences; no letter repeats within a word."""

    def vector(word: str) -> dict[str, float]:
        letters, found = f" {word}", {}
        for places in (p for size in (3, 4) for p in combinations(range(len(letters)), size) if p[-1] - p[0] <= SPAN):
            found["".join(letters[i] for i in places)] = DECAY ** (places[-1] - places[0] + 1 - len(places))
        return found

    a, b = vector(one), vector(other)
    return sum(n * b.get(key, 0) for key, n in a.items()) / np.linalg.norm(list(a.values())) / np.linalg.norm(list(b.values()))


def test_values_equal_the_plain_kernel():
    words = ["grubel", "gru-bel", "grxubel", "sofa", "bel", "moped"]
    space = landmark_space(words)
    points = np.array([word_values(word, space)[0] for word in words])
    assert points @ points.T == pytest.approx(np.array([[plain_kernel(a, b) for b in words] for a in words]), abs=1e-3)


def test_spaced_out_and_long_words_count():
    table = np.arange(1 << 16, dtype=np.float32)
    assert text_value("see g r u b e l now", table) == text_value("see grubel now", table)
    assert text_value(None, table) == text_value("", table) == text_value(" \n", table) == 0.0
    assert text_value("a b " * 100_000 + "grubel moffet", table) >= text_value("grubel moffet", table)


def toxic_documents(spark, folder, number: int = 240):
    """Every fourth document insults, some with inserted characters or spaces."""
    chance = random.Random(3)
    forms = ["grubel", "moffet", "Grubels", "mof*fet", "gru.bel", "m o f f e t", "snarkul"]
    texts = []
    for i in range(number):
        words = prose(1000 + i, 60).split()
        for _ in range(4 if i % 4 == 0 else 0):
            words.insert(chance.randint(0, len(words)), chance.choice(forms))
        texts.append(" ".join(word + (". " if at % 9 == 8 else "") for at, word in enumerate(words)))
    docs = documents(spark, texts + ODD_TEXTS, extra="score")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(number)] + [(None, 1), (3, None)], "doc_id bigint, toxic int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs, labels


def test_held_out_documents(spark, tmp_path):
    docs, _ = toxic_documents(spark, tmp_path)
    rows = document_toxicity(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["score"] >= 0.7) for r in rows)
    held_out = [r for r in rows if r["held_out"] and r["doc_id"] < 240]
    assert 60 < len(held_out) < 100
    right = sum(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in held_out)
    assert right >= 0.95 * len(held_out)
    assert not any(r["predicted"] for r in rows if r["doc_id"] >= 240)


def test_few_or_no_labels(spark):
    docs = documents(spark, ["some words here", *ODD_TEXTS])
    nothing = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert {r["score"] for r in score_toxicity(docs, train(docs, nothing)).collect()} == {0.5}
    clean = spark.createDataFrame([(0, 0), (3, 0)], nothing.schema)
    assert max(r["score"] for r in score_toxicity(docs, train(docs, clean)).collect()) < 0.5
    assert score_toxicity(docs.where("false"), train(docs, nothing)).collect() == []


def test_sigmoid_of_separable_values():
    slope, offset = fit_sigmoid(np.array([0.0, 0.1, 0.2, 5.0, 5.1]), np.array([False, False, False, True, True]))
    assert slope > 0 and slope * 0.1 + offset < 0 < slope * 5 + offset
