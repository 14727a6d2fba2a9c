"""Language identification, packing, mixing, archives, URL filter, nearest
neighbours and the pipeline, on made-up rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import DOC_SCHEMA, ODD_TEXTS, documents, prose
from tripstar.llm.language import gram_buckets, identify_languages, train
from tripstar.llm.mixing import find_exponent, mix_sources
from tripstar.llm.neighbours import joined_axes, nearest_buckets, nearest_neighbours
from tripstar.llm.packing import best_fit, cut, pack_documents
from tripstar.llm.queries import default_tokenizer
from tripstar.llm.tokens import token_ids
from tripstar.llm.urls import judge_urls, template_purity
from tripstar.llm.warc import parse_record, read_records, record_bytes, store_uri, write_archives
from tripstar.session import fresh_dir


def test_held_out_languages(spark):
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    chance = np.random.default_rng(1)

    def text(lang: str) -> str:
        return " ".join("".join(chance.choice(list(letters[lang]), 5)) for _ in range(40))

    rows = [(i, text(lang), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = train(spark.createDataFrame(rows + [(99, "text", None, "s", 0), (98, None, "aa", "s", 0)], DOC_SCHEMA))
    assert model.languages == ["aa", "bb"]
    held_out = [text(lang) for lang in ["aa", "bb"] * 20]
    found = identify_languages(documents(spark, held_out + [None, "", "123 !", "½ ² Ⅷ"], extra="score"), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found[:40]] == ["aa", "bb"] * 20
    assert [r["lang_pred"] for r in found[40:]] == ["und"] * 4
    nothing = train(spark.createDataFrame([], DOC_SCHEMA))
    assert nothing.predict(["text", None]) == [("und", 0.0)] * 2


def test_language_scores_equal_plain_bayes(spark):
    rows = [(i, prose(i, 30), ["aa", "bb", "cc"][i % 3], "s", 0) for i in range(30)]
    model = train(spark.createDataFrame(rows, DOC_SCHEMA))
    texts = [prose(i, 1 + 40 * (i % 3)) for i in range(50, 60)] + [None, "é" * 400_000]
    for text, (lang, score) in zip(texts, model.predict(texts)):
        if text:
            logs = model.priors + sum(model.weights[buckets].sum(axis=0, dtype=float) for buckets in gram_buckets(text))
            chances = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
            assert (lang, score) == (model.languages[int(logs.argmax())], pytest.approx(chances.max()))


def test_a_language_of_copies_is_learned(spark):
    copies = [(i, "abcd efgh abcd", "aa", "s", 0) for i in range(500)] + [(i, prose(i, 20), "bb", "s", 0) for i in range(500)]
    assert train(spark.createDataFrame(copies, DOC_SCHEMA), max_docs=100).predict(["abcd efgh"])[0][0] == "aa"


def test_token_ids_equal_the_tokenizer():
    plain = Tokenizer.from_file(default_tokenizer())
    for text in [*ODD_TEXTS, "It's  3 o'clock\t\n\n ok<|endoftext|>", "<|endoftext|> hi <|endoftext", "<|endoftext|><|endoftext|>\n", "\x00\x1c\u2028 é̂ 👍🏽" * 3]:
        assert token_ids(text, default_tokenizer()).tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_cut_and_best_fit():
    assert cut(5, 10) == [(0, 5)] and cut(10, 10) == [(0, 10)] and cut(25, 10) == [(0, 5), (5, 10), (15, 10)]
    chance = np.random.default_rng(2)
    counts = {length: int(chance.integers(0, 9)) for length in range(1, 51)}
    used: dict[int, int] = {}
    placed = dict.fromkeys(counts, 0)
    for length, rank, number, first, offset in best_fit(counts, 50):
        assert rank == placed[length]
        placed[length] += number
        for sequence in range(first, first + number):
            assert used.get(sequence, 0) == offset
            used[sequence] = offset + length
    assert placed == counts and max(used.values()) <= 50
    free: list[int] = []  # one document at a time into the tightest gap, longest first
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        fits = [i for i, gap in enumerate(free) if gap >= length]
        if not fits:
            free.append(50)
            fits = [len(free) - 1]
        free[min(fits, key=free.__getitem__)] -= length
    assert len(used) == len(free)


def test_packed_documents_are_whole(spark):
    texts = [prose(i, 5 + 13 * i) for i in range(40)] + ODD_TEXTS
    rows = pack_documents(documents(spark, texts, extra="length"), default_tokenizer(), size=256).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [token for r in pieces for token in r["ids"]] == [*token_ids(text, default_tokenizer()).tolist(), 0]
        assert all(r["length"] == 256 for r in pieces[1:]) and [r["piece"] for r in pieces] == list(range(len(pieces)))
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256
    assert pack_documents(spark.createDataFrame([], DOC_SCHEMA), default_tokenizer()).collect() == []


def test_mixing_meets_its_limits(spark):
    sizes = {"big": 600, "middle": 60, "small": 30, None: 6}
    rows = [(i, prose(i, 20), source, None if source is None else source, 0) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mix_sources(spark.createDataFrame(rows, DOC_SCHEMA), target_entropy=0.9, max_repeats=3.0, block_tokens=50)
    tokens = {r["source"]: (r["n"], r["docs"]) for r in mixed.groupBy("source").agg({"tokens": "sum", "doc_id": "count"}).toDF("source", "n", "docs").collect()}
    assert {r["doc_id"] for r in mixed.select("doc_id").distinct().collect()} == set(range(len(rows)))
    assert tokens["big"] == (12_000, 600)
    assert 2.6 * 6 <= tokens[None][1] <= 3 * 6
    assert 1 < tokens["middle"][1] / 60 < tokens["small"][1] / 30 < 3.2
    assert mix_sources(spark.createDataFrame([], DOC_SCHEMA)).collect() == []


def test_exponent_reaches_the_entropy(spark):
    tokens = [1000, 100, 50, 10]
    found = find_exponent(spark.createDataFrame([(t,) for t in tokens], "tokens bigint"), 0.8, 1e9)
    weights = np.array([t**found for t in tokens])
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.8 * np.log(4), abs=1e-3)


def test_archive_round_trip(spark):
    same = "<p>" + "long page " * 200
    htmls = [same, None, "", "short", "short", same, "é\r\n\r\nü", same]
    rows = [(i, f"http://host/{i}\r\nx" if i == 3 else None if i == 4 else f"http://host/{i}", html, "x") for i, html in enumerate(htmls)]
    folder = fresh_dir(spark, "archive")
    index = write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string"), folder)
    found = {r["page_id"]: r for r in read_records(index, folder).collect()}
    for i, html in enumerate(htmls):
        body = (html or "").encode()
        revisit = html == same and i != 7
        assert found[i]["payload"] == (None if revisit else body) and found[i]["payload_bytes"] == len(body)
        assert found[i]["payload_digest"] == hashlib.sha1(body).hexdigest()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 7) if revisit else ("response", None))
    assert [r["page_id"] for r in read_records(index.where("page_id = 6"), folder).collect()] == [6]
    assert read_records(index.where("false"), folder).collect() == []
    assert parse_record(record_bytes(None, None, b"", hashlib.sha1(b"").hexdigest(), None, "now"))["page_id"] is None


def test_damaged_payloads_are_refused():
    record = record_bytes(1, "http://h/1", b"whole page", hashlib.sha1(b"whole page").hexdigest(), None, "now")
    assert parse_record(record)["payload"] == b"whole page"
    with pytest.raises(ValueError, match="SHA-1"):
        parse_record(record.replace(b"whole page", b"Whole page"))
    assert [store_uri(f) for f in ("s3a://b/x", "wasbs://c@a/x", "/x", "file:///x")] == ["s3://b/x", "abfss://c@a/x", "/x", "file:///x"]


def test_url_rules_and_templates(spark):
    rules = [("block", "bad.com", "/"), ("allow", "bad.com", "/good/"), ("block", "site.net", "/shop/1")]
    urls = ["http://A.Bad.com/x?q", "https://bad.com/good/1#f", "http://notbad.com/x", "http://bad.com", None, "no scheme", "x://site.net/news/7"]
    urls += [f"http://site.net/shop/1{i}" for i in range(60)] + ["http://site.net/shop/23"]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(6)] == [
        ("a.bad.com", "/x", "bad.com/"), ("bad.com", "/good/1", "bad.com/good/"), ("notbad.com", "/x", None), ("bad.com", "", None), ("", "", None), ("", "", None),
    ]
    assert [found[i]["verdict"] for i in range(2)] == ["block", "allow"]
    assert found[len(urls) - 1]["rule"] is None and found[len(urls) - 1]["verdict"] == "block"
    assert judge_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []


def plain_purity(rows: list[tuple], above: float, most: int, rare: float, top: bool = True) -> dict:
    """Purity of each (path, labelled, blocked, urls) row's template, by plain recursion over the next segment."""
    labelled, blocked = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not 0 < blocked < labelled or len({r[0] for r in rows}) == 1:
        return {r[4]: above for r in rows}
    urls = Counter()
    for path, _, _, n, _ in rows:
        urls[path[:1]] += n
    if len(urls) == 1:
        return plain_purity([(r[0][1:], *r[1:]) for r in rows], above, most, rare, False)
    many = not top and len([child for child in urls if child]) > most
    total, branches, out = sum(n for child, n in urls.items() if child), {}, {}
    for row in rows:
        child = row[0][:1]
        branches.setdefault("*" if many and child and urls[child] < rare * total else child, []).append((row[0][1:], *row[1:]))
    for branch in branches.values():
        n, bad = sum(r[1] for r in branch), sum(r[2] for r in branch)
        own = (bad + 5 * above) / (n + 5)
        own = own if abs(own - above) > 2 * (above * (1 - above) / (n + 5)) ** 0.5 else above
        out |= plain_purity(branch, own, most, rare, False)
    return out


def test_template_purity_equals_plain_recursion(spark):
    chance = np.random.default_rng(6)
    rows = {}
    for _ in range(400):
        host, depth = str(chance.choice(["a.x", "b.x"])), int(chance.integers(0, 9))
        path = tuple("same" if at in (1, 2) else str(chance.choice(list("pqrstuvw"), p=[0.4, 0.3, *[0.05] * 6])) for at in range(depth))
        labelled = int(chance.integers(0, 4))
        rows[host, path] = (labelled, int(chance.integers(0, labelled + 1)) if "q" in path else 0, 1 + labelled)
    table = [(host, list(path), *counts) for (host, path), counts in rows.items()]
    shapes = spark.createDataFrame(table, "host string, shape array<string>, labelled bigint, blocked bigint, urls bigint")
    found = {(r["host"], tuple(r["shape"])): r["purity"] for r in template_purity(shapes, max_children=4, rare=0.1).collect()}
    overall = (sum(r[1] for r in rows.values()) + 1) / (sum(r[0] for r in rows.values()) + 2)
    expected = plain_purity([((host, *path), *counts, (host, path)) for (host, path), counts in rows.items()], overall, 4, 0.1)
    assert found == pytest.approx(expected)


def test_deep_folders_are_told_apart(spark):
    urls = [f"http://h.x/a/b/c/d/bad/x{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + [f"http://h.x/a/b/c/d/good/{i}" for i in range(600)]
    rules = [("block", "h.x", "/a/b/c/d/bad/x"), ("allow", "h.x", "/a/b/c/d/good/")]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://h.x/a/b/c/d/bad/new", "http://h.x/a/b/c/d/new"])), "page_id int, url string")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).where("page_id >= 660").collect()}
    assert found == {660: "block", 661: "allow"}


def test_neighbours_against_brute_force(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(600, 24))
    vectors[100:300] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(600, None, 0), (601, [0.0] * 24, 0), (602, [float("nan")] * 24, 0), (603, [None] * 24, 0), (604, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, rank int")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), part_rows=64, part_queries=3).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        got = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        cosines = unit @ unit[query]
        order = [i for i in np.lexsort((np.arange(600), -np.round(cosines, 12))) if i != query][:5]
        hits += len(set(order) & {r["vec_id"] for r in got})
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in got] == pytest.approx([cosines[r["vec_id"]] for r in got], abs=1e-12)
        if 100 <= query < 300:
            assert [r["vec_id"] for r in got] == order
    assert hits >= 0.9 * 60
    few = table.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(table.where("false"), table.where("false")).collect() == []


def clustered(rows):
    """Vectors in groups of ten that lie close together."""
    chance = np.random.default_rng(8)
    return np.repeat(chance.normal(size=(rows // 10, 16)), 10, axis=0) + chance.normal(scale=0.05, size=(rows, 16))


def test_larger_tables_compare_a_smaller_share(spark):
    shares = []
    for rows in (500, 4000):
        vectors, joined = clustered(rows), joined_axes(rows, 20, 32)
        entries, asked = nearest_buckets(vectors, 12, joined, 1, 7), nearest_buckets(vectors[::50], 12, joined, 12, 7)
        shares.append(np.mean([(entries == query[None]).any(axis=(1, 2)).mean() for query in asked]))
    assert shares[1] < shares[0] / 3

    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), part_rows=20, trial_queries=20).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 4000, 50):
        cosines = unit @ unit[query]
        cosines[query] = -1
        hits += len(set(np.argsort(-cosines)[:5]) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert hits >= 0.9 * 400


def test_fewer_axes_where_neighbours_are_far(spark):
    """Without any groups, buckets of several axes miss most neighbours, which the trial notices."""
    vectors = np.random.default_rng(9).normal(size=(1500, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 50 = 0"), part_rows=40, trial_queries=20).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 1500, 50):
        cosines = unit @ unit[query]
        cosines[query] = -1
        hits += len(set(np.argsort(-cosines)[:5]) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert joined_axes(1500, 40, 32) == 2 and hits >= 0.9 * 150


def test_pipeline_stages(spark, tmp_path):
    texts = [prose(i, 60 + i % 40) for i in range(60)]
    texts += [texts[0], texts[1], "too short", None, prose(500, 40) + " token=abcdefgh1234 " + prose(501, 40)]  # a made-up token
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(kept["quality_rules"]) == set(range(62)) | {64}
    assert set(kept["near_dedup"]) == set(kept["source_mixing"]) == set(range(60)) | {64}
    assert "abcdefgh1234" not in kept["secret_scan"][64]
    assert corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().count() == 61


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    texts = [prose(i, 60 + i % 40) for i in range(30)]
    extra = {"tokens": "'t'", "_key": "1", "_row": "2", "key": "3", "row": "4", "rest": "5", "pass": "'p'", "position": "6", "bag": "map('a', doc_id)"}
    docs = documents(spark, texts + [texts[0]]).selectExpr("*", *[f"{value} AS `{name}`" for name, value in extra.items()])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.schema.names == docs.schema.names
        rows = {r["doc_id"]: r for r in out.collect()}
        assert set(range(30)) <= set(rows)
        for i, row in rows.items():
            assert [row[name] for name in extra] == ["t", 1, 2, 3, 4, 5, "p", 6, {"a": i}]


def test_near_duplicates_with_shared_ids(spark):
    # Made-up rows: id 1 names two different texts, and one of them has a copy under id 0.
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(0, a), (1, a), (1, b), (None, c), (None, c), (2, c + " more")]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], DOC_SCHEMA)
    kept = corpus_pipeline.near_dedup(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in kept.collect()]
    assert (0, a) in texts and (1, b) in texts and len(texts) == 3


def test_tokenizer_folder_is_named():
    assert os.path.isfile(default_tokenizer())
