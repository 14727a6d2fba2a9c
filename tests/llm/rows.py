"""Made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int) -> str:
    """Invented words; texts with other seeds share none of them in order."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choice("abcdefghilmnoprstu") for _ in range(chance.randint(2, 8))) for _ in range(words))


def documents(spark, texts, extra: str = "", **columns):
    """Documents with the given texts, ids from 0, and optionally an extra column."""
    rows = [(i, text, columns.get("lang", "en"), columns.get("source", "web"), len(text or "")) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, DOC_SCHEMA)
    return df.selectExpr("*", f"'x' AS `{extra}`") if extra else df


ODD_TEXTS = [None, "", "   \n ", "word", "same text twice", "same text twice", "ÀÉ\u00a0İ \u212a 日本", "x" * 20_000, "a b " * 20_000]
