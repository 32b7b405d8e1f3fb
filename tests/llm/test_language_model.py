import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sponsorlab.llm import language_model
from sponsorlab.llm.language_model import backoff_scores
from sponsorlab.operators.metrics import auc
from tests.conftest import data_root
from tests.llm.conftest import prose


def plain_score(text, order, corpus):
    """Sum of log scores by the recursive definition."""
    counts = Counter(tuple(w[i:i + n]) for t in corpus for w in [(t or "").split()]
                     for n in range(1, order + 1) for i in range(len(w) - n + 1))
    total = max(sum(n for run, n in counts.items() if len(run) == 1), 1)

    def score(run):
        if len(run) == 1:
            return max(counts[run], 1) / total
        return counts[run] / counts[run[:-1]] if counts[run] else 0.4 * score(run[1:])

    words = (text or "").split()
    return sum(math.log(score(tuple(words[max(0, i - order + 1):i + 1]))) for i in range(len(words)))


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (2, 300), (3, 1 << 20), (3, 300), (4, 300)])
def test_each_half_is_scored_with_the_other(make_docs, monkeypatch, order, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    texts = [prose(n % 7, 5 + 9 * n) for n in range(12)] + [
        "a b a b a b c", "a b c", "a", "a b", "b a b", "", None, " \n", "a b c", "x a b y"]
    docs = make_docs(texts)
    halves = {r.doc_id: r.half for r in docs.select("doc_id", language_model.half(F.col("text")).alias("half")).collect()}
    rows = {r.doc_id: r for r in backoff_scores(docs, order=order).collect()}
    assert len(rows) == len(texts) and set(halves.values()) == {0, 1}
    for i, text in enumerate(texts):
        others = [t for j, t in enumerate(texts) if halves[j] != halves[i]]
        assert rows[i].log_score == pytest.approx(plain_score(text, order, others), abs=1e-6)
        n = len((text or "").split())
        assert rows[i].n_words == n and (rows[i].mean_log_score is None) == (n == 0)


def test_another_corpus_gives_the_counts(make_docs):
    corpus = ["a b c d", "b c e", "a b a"]
    texts = ["a b c e", "a b c d", "c d a b", "b x c", "x", "e", None]
    rows = {r.doc_id: r.log_score for r in backoff_scores(make_docs(texts), make_docs(corpus)).collect()}
    assert [rows[i] for i in range(len(texts))] == pytest.approx([plain_score(t, 3, corpus) for t in texts], abs=1e-6)


def test_packed_keys_and_counts_come_back():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 42, 1000, np.uint64))
    counts = np.array([0, 1, 254, 255, 256, 1 << 40])
    assert (language_model.unpack(*language_model.pack(keys)) == keys).all()
    assert (language_model.unpack_counts(language_model.pack_counts(counts), 6) == counts).all()


def test_repeated_rows_and_empty_tables(make_docs):
    rows = backoff_scores(make_docs([(1, "a b"), (1, "a b"), (None, "c")])).collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in rows) == [(0, 1), (1, 2), (1, 2)]
    assert backoff_scores(make_docs([])).collect() == []


def test_good_documents_score_above_junk(spark):
    root = data_root("sf0.01")
    scores = backoff_scores(spark.read.parquet(os.path.join(root, "documents.parquet")))
    labels = spark.read.parquet(os.path.join(root, "labels.parquet")).filter("quality is not null")
    assert auc(scores.join(labels, "doc_id").filter("n_words > 0"), "quality", "mean_log_score").first()["auc"] > 0.6
