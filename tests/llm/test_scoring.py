"""Language-model scores: exact single-word scores, filter accuracy and held-out quality."""

import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import scoring
from orderlens.llm.count_filter import block_bytes, block_of, share_filter
from orderlens.llm.scoring import document_scores, score_texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def exact(rows):
    """Tokens, known tokens, all training tokens and base score of each text."""
    counts = Counter()
    for _, text, learn in rows:
        if learn:
            counts.update([*words(text), None])
    total, scale = sum(counts.values()), log10(sum(counts.values()) + len(counts) + 1)
    tokens = {doc: [*words(text), None] for doc, text, _ in rows}
    return {d: (len(t), sum(counts[w] > 0 for w in t), total, sum(log10(counts[w] + 1) - scale for w in t)) for d, t in tokens.items()}


def check(spark, rows):
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, learn boolean, score string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("learn")).collect()}
    expected = exact(rows)
    assert len(found) == len(rows)
    for doc, (n_tokens, n_known, train_tokens, base) in expected.items():
        r = found[doc]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n_tokens, n_known, train_tokens)
        assert isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        assert r.score <= 1e-9
    return found


def made_up_rows():
    draw = random.Random(1)
    rows = []
    for doc in range(400):
        text, at = [], 0
        for _ in range(draw.randrange(120)):
            at = (at * 7 + draw.choice([1, 1, 1, 2, 5])) % 900
            text.append(f"Word{at}")
        rows.append((doc, " ".join(text), doc % 7 != 2))
    return rows + [(1000, None, True), (1001, "", False), (1002, "É é \x00 unheard \x0b A a", True), (1003, "x" * 50_000, True), (1004, "never seen words", False)]


def test_scores_are_exact_for_single_words_and_better_for_pairs(spark, monkeypatch):
    for share in (scoring.FREQUENT_SHARE, 0.002):  # the second leaves most words to the join
        monkeypatch.setattr(scoring, "FREQUENT_SHARE", share)
        rows = made_up_rows()
        found = check(spark, rows)
        held_out = [found[doc] for doc, _, learn in rows if not learn and doc < 1000]
        assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)


def test_scores_without_training_texts_or_rows(spark):
    found = check(spark, [(1, "one two", False), (2, None, False)])
    assert found[1].score == 0
    check(spark, [])


def test_filter_never_reads_a_count_too_low(spark, monkeypatch):
    monkeypatch.setattr("orderlens.llm.count_filter.SHARD_BYTES", 5_000)
    keys = np.unique(np.random.default_rng(3).integers(0, 2**64, 40_000, np.uint64, endpoint=False))
    counts = np.arange(len(keys)) % 50 + 1
    blocks = block_of(keys, 4)
    rows = [(b, block_bytes(keys[blocks == b], counts[blocks == b])) for b in range(16) if b != 3]
    found = share_filter(spark.createDataFrame(rows, "block long, bits binary"), 4)
    assert len(found.shards) > 3
    level = lambda c: np.where(c > 1, np.floor(np.log2(np.maximum(c, 1) / 1.38)) + 1, c)
    read, true, held = level(found.counts(keys)), np.floor(np.log2(counts)) + 1, blocks != 3
    assert (read >= true)[held].all() and (read > true)[held].mean() < 0.02
    assert not found.counts(keys)[~held].any()
    assert (found.counts(keys ^ np.uint64(5)) > 0).mean() < 0.02


def test_held_out_documents_are_scored_better_than_by_single_words(spark, data_root):
    found = document_scores(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.95 * found[1]
