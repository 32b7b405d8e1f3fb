import random
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from sponsorlab.llm import sharding
from tests.llm.conftest import prose


def best_capacity(sizes, shards):
    """Smallest possible largest part of a contiguous cut, by dynamic programming."""
    best = [0] + [float("inf")] * len(sizes)
    for _ in range(shards):
        best = [min((max(best[i], sum(sizes[i:j])) for i in range(j + 1)), default=0) for j in range(len(sizes) + 1)]
    return best[-1]


def order(text):
    return 42 >> 1 if text is None else xxhash.xxh64_intdigest(text.encode(), 42) >> 1


@pytest.mark.parametrize("shards, seed", [(1, 0), (4, 1), (7, 2)])
def test_largest_shard_is_as_small_as_possible(make_docs, monkeypatch, shards, seed):
    monkeypatch.setattr(sharding, "STEP_BITS", 3)  # many steps on a small table
    rng = random.Random(seed)
    texts = [prose(rng.randrange(30), rng.choice([1, 5, 40])) for _ in range(60)] + [None, None, "", prose(99, 400)]
    rows = sharding.balanced_shards(make_docs(texts), shards).collect()
    groups, shard_of = defaultdict(int), {}
    for r in rows:
        groups[r.text] += len((r.text or "").encode()) + 1
        assert shard_of.setdefault(r.text, r.shard) == r.shard
    ordered = sorted(groups, key=order)
    assert [shard_of[t] for t in ordered] == sorted(shard_of.values())
    totals = defaultdict(int)
    for t in ordered:
        totals[shard_of[t]] += groups[t]
    assert max(totals.values()) == best_capacity([groups[t] for t in ordered], shards)


def test_one_group_holds_most_rows(make_docs):
    texts = ["the same text"] * 500 + [prose(n, 5) for n in range(300)]
    rows = sharding.balanced_shards(make_docs(texts), 4).groupBy("shard").agg(
        F.count("*").alias("n"), F.countDistinct("text").alias("texts")).collect()
    assert sum(r.n for r in rows) == 800 and max(r.n for r in rows) >= 500


def test_slots_have_no_gaps(make_docs, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERING_ROWS", 20)
    texts = [(n // 2, prose(n % 40, 6)) for n in range(200)]
    rows = sharding.with_slots(sharding.balanced_shards(make_docs(texts), 5).select("doc_id", "text", "shard")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == 200


def test_empty_table(make_docs):
    assert sharding.with_slots(sharding.balanced_shards(make_docs([]), 16).select("doc_id", "shard")).collect() == []
