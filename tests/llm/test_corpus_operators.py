"""Corpus operators against brute force, exact round trips and held-out rows."""

import hashlib
import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopsignals.llm import bpe, chat, components, merkle, packing, passages, queries, simhash, vectors
from shopsignals.llm.storage import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, _gone string"
#: Texts made up for the test: null, empty, blank, repeated, very long, odd signs.
ODD = [None, "", "  ", "a", "a", "one two three four five six seven", "one two three four five six seven",
       "long word " * 20_000, "x" * 50_000, "é\n\n日本 語\r\n😀 <|endoftext|> it's", "\x1c tab\tend "]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, t, None, None, None, "r", "g") for k, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], (None, "text without an id", "en", "s", 1, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 440)]
    got = {r.node: r.component_id for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    label = {n: n for pair in links for n in pair}
    for _ in range(60):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: label[n] for n in linked}


def test_fingerprint_keys_are_never_broadcast(spark):
    """The table is small enough to broadcast, but not with some thirty keys a row."""
    prints = spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint"))
    plan = simhash.near_fingerprints(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tables_of_links_are_never_broadcast(spark, monkeypatch):
    """However small they are stored, joins must not send them through the driver."""
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(components, "materialize", noted)
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red green blue"), (3, "one two three")], "doc_id long, text string")
    components.connected_components(spark.createDataFrame([(1, 2), (2, 3)], "a long, b long"))
    plans.append(simhash.simhash_groups(docs)._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) >= 2
    assert not any("Broadcast" in p for p in plans)


def test_simhash_groups_match_brute_force(documents, odd):
    for docs in (documents, odd):
        rows = simhash.simhash_groups(docs).collect()
        assert len(rows) == docs.count()
        known = [(r.doc_id, int(r.fingerprint, 16), r.component_id) for r in rows if r.doc_id is not None]
        label = {i: i for i, _, _ in known}
        for _ in range(5):
            for i, f, _ in known:
                for j, g, _ in known:
                    if (f ^ g).bit_count() <= 3:
                        label[i] = label[j] = min(label[i], label[j])
        assert all(c == label[i] for i, _, c in known)


def test_repeated_passage_stays_once(spark):
    # sentences made up for the test
    say = lambda k, n: " ".join(f"Word{k}a{j} goes on with part{j} of {k}." for j in range(n))
    shared = say("shared", 12)
    docs = spark.createDataFrame([(1, f"{say('x', 3)} {shared}"), (2, f"{say('y', 3)} {shared} {say('z', 2)}"),
                                  (3, say("w", 5)), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in passages.drop_repeated_passages(docs).collect()}
    before = {r.doc_id: r.text for r in docs.collect()}
    assert got[1].text == before[1] and got[3].text == before[3] and got[4].text is None
    assert got[2].text == f"{say('y', 3)} {say('z', 2)}"
    (span,) = got[2].removed
    assert before[2][span.start:span.end].strip() == shared


def test_packing_covers_every_token_once(documents, odd):
    path = _tokenizer("word_bpe_49k.json")
    tokenizer = bpe.load_tokenizer(open(path, encoding="utf-8").read())
    for docs in (documents, odd):
        rows = packing.pack_documents(docs, path, window=512).collect()
        ends = {}
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends.get(r.sequence_id, 0)
            ends[r.sequence_id] = r.offset + r.length
        assert max(ends.values()) <= 512
        texts = {d.doc_id: d.text for d in docs.collect()}
        for r in rows[:300]:
            ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
            assert r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())


def test_bpe_equals_the_tokenizer(documents, odd):
    path = _tokenizer("byte_bpe_50k.json")
    tokenizer = bpe.load_tokenizer(open(path, encoding="utf-8").read())
    for docs in (documents, odd):
        texts = {d.doc_id: d.text or "" for d in docs.collect()}
        for r in bpe.encode_and_decode(docs, path, keep_ids=True).collect():
            ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
            assert list(r.ids) == ids and r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_hash_trees(documents, odd):
    for docs in (documents, odd.filter("doc_id is not null").dropDuplicates(["doc_id"])):
        rows = {r.doc_id: r for r in merkle.compare_with_edits(docs).collect()}
        texts = [(d.doc_id, d.text or "") for d in docs.orderBy("doc_id").collect()]
        prints = {}
        for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
            half = len(text) // 2
            edited = text[:len(text) - half] + after[:half]
            assert rows[i].n_chars == len(text)
            assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)
            assert prints.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
        assert len(set(prints.values())) == len(prints)


def test_only_longest_conversations_stay(spark):
    # chat turns made up for the test
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "bye")]
    rows = [(c, t, *said[t]) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4)) for t in range(n)] + [(5, 0, "user", "other"), (None, 0, "user", "hi")]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.render_conversations(turns).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in got.items()} == {3: (4, 2), 5: (1, 1)}
    assert got[5].rendered == "<|user|>\nother\n<|end|>"


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 12))
    some = (base[rng.integers(0, 40, 300)] + rng.normal(0, 0.25, (300, 12))).tolist()
    rows = list(enumerate(some + some[:3])) + [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), tile=50).collect()}
    x = np.array([v for _, v in rows[:303]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    label = np.arange(len(x))
    for _ in range(40):
        label = np.where(linked, label, len(x)).min(1)
    assert [got[k].n_links for k in range(303)] == (linked.sum(1) - 1).tolist()
    assert [got[k].component_id for k in range(303)] == label.tolist()
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(900, 904))


def test_models_on_held_out_rows(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = queries.document_languages(spark, sf01).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    marked = queries.toxicity_scores(spark, sf01).join(labels, "doc_id").filter("held_out")
    right = marked.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.93


def test_word_encoder_gives_the_tokenizer_s_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = packing.WordEncoder(file.read(), most=5)
    tokenizer = Tokenizer.from_file(path)
    # made up: marks after letters and digits, other alphabets, odd white space, special tokens as text
    odd = ["", "...", "It's, I'M!? 12%. (a).", "\u00c0\u00c9., \u00df. \u00b5. \u00aa. \u00bc.", "e\u0301. \u0130x \u03a3\u03b1\u03c2. \u01c5.",
           "A\x1cb x\x85y\xa0z", "x<|endoftext|>y. <|startoftext|>.", "word word. Word, word"]
    for text in odd * 2:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(ids, "<u4").tobytes(), text
