"""Mined phrases against a plain count of all phrases, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS
from tripstar.llm import phrases
from tripstar.llm.phrases import mine_phrases


def plain_phrases(rows, min_count: int, top: int) -> set[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    counts, out = defaultdict(Counter), set()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        n = sum(count for p, count in f.items() if len(p) == 1)
        found = []
        for p, a in candidates.items():
            if len(p) == 2 and any(p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items() if len(q) == 3):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, rank, p.decode(), -a, l, r, n, -score) for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


def test_phrases_equal_plain_counts(spark):
    chance = random.Random(7)
    pool = ["the", "of", "and", "Alpha", "beta", "ÉTÉ", "é", "x-1", "日本", "Zürich"]
    rows = []
    for i in range(150):
        words = [chance.choice(pool) + chance.choice(["", "", "", "", ".", ",", "\n", "\t"]) for _ in range(chance.randint(0, 60))]
        rows.append((" ".join(words), chance.choice(["en", "de", None, "und"])))
    notice = "this notice must stay with every copy made of it"
    rows += [(f"{notice}; alpha", "en")] * 12 + [(text, "en") for text in ODD_TEXTS] + [(None, None)]
    docs = spark.createDataFrame([(i, text, lang, "s", 0) for i, (text, lang) in enumerate(rows)], DOC_SCHEMA).repartition(3)
    found = mine_phrases(docs, min_count=5, top=60).collect()
    assert {tuple(r)[:8] for r in found} == plain_phrases(rows, 5, 60)
    paths = {r["phrase"]: r["path_words"] for r in found}
    assert paths["notice must stay"] == 10


def test_edges_across_blocks(monkeypatch):
    """Counting in small blocks gives the edges of the whole text."""
    text = " ".join(random.Random(5).choice(["a", "b,", "c", "dd", "e\n"]) for _ in range(900))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 2, "text": [text, "c a c"]})

    def edges() -> Counter:
        out = Counter()
        for part in phrases._edge_counter(np.zeros(0, np.uint64))(iter([batch])):
            for first, second, third, n in zip(*(part.column(i).to_pylist() for i in (1, 2, 3, 4))):
                out[first, second, third] += n
        return out

    whole = edges()
    for block in (7, 40, 333):
        monkeypatch.setattr(phrases, "_BLOCK", block)
        monkeypatch.setattr(phrases, "_EDGES", 3 * block)
        assert edges() == whole


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
