"""Language, packing, scoring, vector search, archives, chat and the pipeline."""

import gzip
import itertools
import json
import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradeflow.llm import chat, pitman_yor
from gradeflow.llm.archives import MANIFEST, digest, read_archives, write_archives
from gradeflow.llm.language import identify, phrases, suffix_automaton, train
from gradeflow.llm.nearest_vectors import RESOLUTIONS, promising_pairs, segment_statistics, top_matches
from gradeflow.llm.packing import pack
from gradeflow.llm.pitman_yor import score_texts
from gradeflow.session import new_shared_path

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_automaton_holds_exactly_the_substrings():
    rng = random.Random(1)
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(1, 9))) for _ in range(30)]
    moves = suffix_automaton(words)
    for word in map("".join, itertools.chain.from_iterable(itertools.product("abc", repeat=n) for n in range(1, 7))):
        assert (phrases(word, moves) == 1) == any(word in w for w in words), word


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = train(docs.filter("doc_id % 4 != 1"))
    judged = identify(docs.filter("doc_id % 4 = 1 and lang is not null"), model)
    assert judged.filter("lang = lang_pred").count() >= 0.95 * judged.count()
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "12 !?", None, None, None)], DOCUMENT)
    assert {(r.lang_pred, r.score) for r in identify(odd, model).collect()} == {("und", 0.0)}
    assert identify(odd, train(odd)).count() == 2


def test_packing_keeps_every_token_and_no_conflict(spark):
    rng = random.Random(2)
    rows = [(k, "w " * rng.choice([1, 5, 30, 70, 250]), None, rng.choice(["a", "a", "b", f"s{k}", None]), 0) for k in range(300)]
    rows += [(900, None, None, "a", 0), (901, "", None, "a", 0), (None, "w w", None, "a", 0)]
    docs = spark.createDataFrame(rows, DOCUMENT)
    pieces = pack(docs, capacity=100, cluster=F.col("doc_id") % 40).collect()
    source = {r[0]: r[3] for r in rows}
    total = {}
    for piece in pieces:
        total[piece.doc_id] = total.get(piece.doc_id, 0) + piece.n_tokens
    assert total == {r[0]: len((r[1] or "").split()) for r in rows}
    placed = sorted((p for p in pieces if p.n_tokens), key=lambda p: (p.sequence_id, p.position))
    for _, own in itertools.groupby(placed, key=lambda p: p.sequence_id):
        own = list(own)
        assert [p.position for p in own] == [sum(q.n_tokens for q in own[:k]) for k in range(len(own))]
        assert sum(p.n_tokens for p in own) <= 100
        sources = [source[p.doc_id] for p in own if source[p.doc_id] is not None]
        clusters = [p.doc_id % 40 for p in own if p.doc_id is not None]
        assert len(set(sources)) == len(sources) and len(set(clusters)) == len(clusters)
    assert pack(docs.limit(0)).count() == 0


def test_language_model_beats_add_one_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("training", F.col("doc_id") % 7 != 2)
    scored = score_texts(docs)
    counts = {}
    for row in docs.filter("training").select("text").collect():
        for word in [*row.text.encode().lower().split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in scored.limit(50).collect():
        tokens = [*texts[row.doc_id].encode().lower().split(), None]
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in tokens)
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(tokens), total, sum(t in counts for t in tokens))
        assert row.base_score == pytest.approx(base)
    held_out = scored.filter("not training").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[1] < held_out[0] < 0
    odd = spark.createDataFrame([(1, None, False), (None, "", None), (3, "word", True)], "doc_id long, text string, training boolean")
    assert [r.n_tokens for r in score_texts(odd).orderBy("n_tokens").collect()] == [1, 1, 2]
    assert score_texts(odd.filter("doc_id = 1")).count() == 1
    assert score_texts(odd.limit(0)).count() == 0


def test_language_model_knows_which_word_follows_which(spark):
    texts = ["red cat", "bad dog"] * 20
    rows = [(k, text, True) for k, text in enumerate(texts)] + [(100 + k, t, False) for k, t in enumerate(["red cat", "bad dog", "red dog", "bad cat"])]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean"))
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[100] + score[101] > score[102] + score[103] + 0.5


def _random_texts(spark, texts, length):
    rng = np.random.default_rng(5)
    rows = [(k, " ".join(f"w{x}" for x in rng.zipf(1.3, length) % 50_000), k % 7 != 2) for k in range(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, training boolean")


def test_language_model_stores_few_bytes_per_token(spark, monkeypatch):
    docs, folders = _random_texts(spark, 400, 500), []

    def new_folder(*args):
        folders.append(new_shared_path(*args))
        return folders[-1]

    monkeypatch.setattr(pitman_yor, "new_shared_path", new_folder)
    assert score_texts(docs).count() == 400
    stored = sum(f.stat().st_size for folder in folders for f in Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert 0 < stored < 5 * 400 * 501


def test_language_model_does_not_depend_on_partitions(spark, monkeypatch):
    docs = _random_texts(spark, 200, 200)
    monkeypatch.setattr(pitman_yor, "SHARE_TOKENS", 10_000)
    one, many = ({r.doc_id: r for r in score_texts(docs.repartition(k)).collect()} for k in (1, 6))
    assert len(one) == len(many) == 200
    for k, row in one.items():
        assert row.n_known == many[k].n_known
        assert (row.base_score, row.score, row.open_score) == pytest.approx((many[k].base_score, many[k].score, many[k].open_score), rel=1e-4)
    monkeypatch.setattr(pitman_yor, "SHARE_TOKENS", 10**9)
    whole = {r.doc_id: r.score for r in score_texts(docs).collect()}
    assert sum(whole.values()) == pytest.approx(sum(r.score for r in one.values()), rel=0.01)


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(-300, 300, (400, 33))
    values[50:90] = values[50]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + [(900, None), (901, [1, None]), (None, [1] * 33), (902, [2, 3]), (903, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = top_matches(vectors.filter("vec_id % 20 = 0"), vectors).collect()
    expected = set()
    for q in range(0, 400, 20):
        order = sorted((-int(values[q] @ values[k]), k) for k in range(400) if k != q)[:5]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected
    assert top_matches(vectors.limit(0), vectors).count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(k, f"http://a.example/{k}\r\nx", "<p>é</p>" * (k % 7)) for k in range(60)] + [(70, None, None), (None, "u", "<p>é</p>")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(df.repartition(5), f"{scratch}/one", roll_bytes=2000)
    write_archives(df.repartition(3), f"{scratch}/two", roll_bytes=2000)
    first = {}
    for page_id, _, html in pages[:-1]:
        first.setdefault(html or "", page_id)
    found = {r.page_id: r for r in read_archives(spark, f"{scratch}/one").collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), found[page_id]
        refers = first[html or ""] if page_id is not None and first[html or ""] != page_id else None
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(payload), digest(payload), refers)
        assert row.payload == (None if refers is not None else payload)
    names = sorted(os.listdir(f"{scratch}/one"))
    assert names == sorted(os.listdir(f"{scratch}/two")) and len([n for n in names if n.endswith("gz") and n[0] != "."]) > 1
    for name in names:
        assert open(f"{scratch}/one/{name}", "rb").read() == open(f"{scratch}/two/{name}", "rb").read()
    listed = [json.loads(line) for line in open(f"{scratch}/one/{MANIFEST}")]
    assert sum(f["records"] for f in listed) == len(pages)
    assert gzip.open(f"{scratch}/one/{listed[0]['name']}").read(8) == b"WARC/1.1"
    write_archives(df.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def cheapest(roles, state=chat.START):
    """Least repair cost by trying every change of every turn."""
    if not roles:
        return 0
    options = chat.MOVES.get(roles[0], chat.MOVES[None]).items()
    return min(cost + cheapest(roles[1:], after) for (before, after), (cost, _) in options if before == state)


def test_chat_repairs_are_cheapest_and_legal(spark):
    rng = random.Random(4)
    # Turns made up for this test.
    rows = [(c, t, rng.choice(["system", "user", "assistant", "tool", None]), f"t{t}") for c in range(40) for t in range(rng.randrange(1, 7))]
    rows += [(99, t, "assistant" if t % 3 else "user", f"long{t}") for t in range(900)] + [(None, 0, "user", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {}
    for row in chat.format_conversations(turns).orderBy("conv_id", "part").collect():
        text, cost = found.get(row.conv_id, ("", 0))
        found[row.conv_id] = text + row.text, cost + row.cost
    assert set(found) == {r[0] for r in rows}
    for conv_id, (text, cost) in found.items():
        own = [r for r in rows if r[0] == conv_id]
        heads = [line[2:-2] for line in text.split("\n") if line.startswith("<|")]
        assert heads[0] in ("system", "user") and "system" not in heads[1:]
        talk = heads[heads[0] == "system" :]
        assert talk == ["user", "assistant"] * (len(talk) // 2) + ["user"] * (len(talk) % 2)
        assert [line for line in text.split("\n") if line and not line.startswith("<|")] == [r[3] for r in own if r[3]]
        if conv_id != 99:
            assert cost == cheapest([r[2] for r in own])
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_chat_cuts_only_long_conversations(spark):
    # Turns made up for this test.
    rows = [(c, t, ("user", "assistant")[t % 2], f"turn {t}") for c in range(50) for t in range(9)]
    rows += [(50, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(900)] + [(None, t, "user", "x") for t in range(9)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        whole = chat.format_conversations(turns).collect()
        cut = chat.format_conversations(turns, whole_bytes=2_000).orderBy("conv_id", "part").collect()
    finally:
        spark.conf.unset(name)
    assert len(whole) == 52 and {r.part for r in whole} == {0}
    assert len([r for r in cut if r.conv_id != 50]) == 51 and len(cut) > 52
    assert "".join(r.text for r in cut if r.conv_id == 50) == next(r.text for r in whole if r.conv_id == 50)


def test_pipeline_stages_keep_clean_documents(spark, sf001, scratch):
    rng = random.Random(7)
    stored = spark.read.parquet(f"{sf001}/documents.parquet").limit(150)
    clean = "\n".join(" ".join(f"{rng.choice('bcdf')}a{rng.choice('lmn')}e{k}" for k in range(12)) for _ in range(6))
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    extra = [(9001, clean, "en", "s", 1), (9002, clean.replace("\n", " ") + " end", None, "s", 1), (9003, clean[:200] + " " + item, "en", None, 1), (9004, "!!", "en", "s", 1), (9005, None, None, None, None)]
    docs = stored.unionByName(spark.createDataFrame(extra, DOCUMENT))
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, sf001)
        if name != "packing":
            assert result.columns == docs.columns
            assert stage(spark, docs.limit(0), sf001).count() == 0
            result.write.parquet(f"{scratch}/{name}")
            docs = spark.read.parquet(f"{scratch}/{name}")
    kept = {r.doc_id for r in result.collect()}
    assert 9001 in kept and not kept & {9002, 9003, 9004, 9005}


def test_pipeline_keeps_one_of_two_texts_that_share_four_fifths(spark, sf001):
    words = [f"word{k}" for k in range(104)]
    # 90 of 110 shingles are common: 0.82.
    texts = [" ".join(words), " ".join(words[:94] + [f"other{k}" for k in range(10)]), " ".join(words[::-1])]
    docs = spark.createDataFrame([(k, text, "en", "s", 1) for k, text in enumerate(texts)], DOCUMENT)
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, sf001).collect()} == {0, 2}


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark, sf001):
    rows = [(1, "plain words", None, "s", 1), (2, "é", None, None, 1), (3, "12 !?", None, "s", 1), (4, None, None, "s", None)]
    kept = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows, DOCUMENT), sf001)
    assert sorted(tuple(r) for r in kept.collect()) == [tuple(r) for r in rows[:2]]


def test_pipeline_decides_by_row_where_ids_are_shared_or_missing(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    first, second, third = (" ".join(f"{name}{k}" for k in range(30)) for name in "abc")
    rows = [(1, first), (1, second), (None, first), (None, third), (None, item), (2, item)]
    docs = spark.createDataFrame([(i, text, "en", "s", 1) for i, text in rows], DOCUMENT)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, first), (1, second), (None, third), (2, item)}
    clean = corpus_pipeline.remove_leaks(spark, docs, sf001)
    assert sorted(r.text for r in clean.collect()) == sorted([first, second, first, third])


def test_segment_bounds_rule_out_most_vectors(spark, sf001):
    stored = spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/embeddings.parquet").filter("embedding is not null").orderBy("vec_id")
    vectors = np.floor(256 * np.array([r.embedding for r in stored.select("embedding").collect()]))
    ids = np.arange(len(vectors))
    levels = [max(1, round(vectors.shape[1] * share)) for share in RESOLUTIONS]
    statistics = [segment_statistics(vectors, n) for n in levels]
    left = promising_pairs(ids[::50], vectors[::50], [s[::50] for s in statistics], ids, vectors, statistics, 5)
    scores = vectors[::50] @ vectors.T
    scores[np.arange(len(scores)), ids[::50]] = -np.inf
    assert left.mean() < 0.2
    assert all(row[np.argsort(-score)[:5]].all() for row, score in zip(left, scores))
