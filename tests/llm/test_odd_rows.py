"""Rows that share an id or have none, and columns named like those that the operators use inside."""
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sponsorlab.llm import decontamination, jobs, mixing, near_dedup, sharding, toxicity
from tests.llm.conftest import prose

CLASHING = ("length places aligned row_key hit_key removed_key parts whole mixed_id own_id own_key all_words row "
            "place chunk number offset slot own values group_id group_root text_key bits root component_id").split()


@pytest.fixture(scope="module")
def odd_docs(spark, make_docs):
    def make(rows):
        docs = make_docs(rows).drop("shard")
        return docs.select("*", *(F.concat(F.lit(f"{name} "), F.coalesce("text", F.lit(""))).alias(name) for name in CLASHING))
    return make


def rows_of(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_leaks_are_dropped_row_by_row(spark, odd_docs):
    item, clean = prose(40, 50), [prose(n, 60) for n in range(3)]
    docs = odd_docs([(1, clean[0]), (1, f"{clean[1]} {item}"), (None, item), (None, clean[2]), (2, None), (2, None)])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    kept = decontamination.clean_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([(1, clean[0]), (None, clean[2]), (2, None), (2, None)])
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 7, 60), (None, 7, 0)}


def test_toxic_rows_are_dropped_row_by_row(spark, odd_docs):
    # Made-up training texts: "grrr" stands for abuse.
    taught = [(n, prose(n, 30) + (" grrr snarl" * (1 + n % 3) if n % 2 else "")) for n in range(80)]
    rude, calm = "grrr snarl grrr snarl", prose(90, 30)
    docs = odd_docs([*taught, (500, rude), (500, calm), (None, rude), (None, calm), (501, None)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(80)], "doc_id long, toxic int")
    kept = toxicity.harmless_documents(docs, labels)
    assert kept.columns == docs.columns
    assert rows_of(kept) == Counter([*(t for t in taught if t[0] % 2 == 0), (500, calm), (None, calm), (501, None)])


def test_clashing_columns_keep_their_values(odd_docs):
    docs = odd_docs([(1, prose(1, 90)), (1, prose(2, 90)), (None, prose(3, 90)), (4, prose(4, 90)), (4, prose(4, 90))])
    first = near_dedup.first_of_groups(docs)
    assert first.columns == docs.columns and first.count() == 4
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    numbered = sharding.with_slots(sharding.balanced_shards(docs, 2))
    assert set(numbered.columns) == {*docs.columns, "shard"}
    for result in (first, mixed, numbered.drop("slot")):
        for r in result.collect():
            number = prose_number(r.places)
            assert all(r[c] == f"{c} {prose(number, 90)}" for c in CLASHING if c in result.columns)


def prose_number(value):
    return next(n for n in range(1, 5) if value.endswith(prose(n, 90)))


def test_slots_of_the_mix_are_not_broadcast(make_docs):
    sizes = mixing.document_sizes(make_docs([prose(n, 300) for n in range(20)]))
    plan = mixing.taken_passages(sizes, [3, 1, 2], 1.5, 2)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_pipeline_keeps_whole_documents_out_of_harm(spark, small_root):
    result = corpus_pipeline.run(spark, small_root)
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    benchmark = spark.read.parquet(f"{small_root}/benchmark.parquet")
    assert result.columns == [*docs.columns, "shard"]
    assert {r.shard for r in result.select("shard").distinct().collect()} <= set(range(16))
    known = {r.doc_id for r in docs.collect()}
    kept = {r.doc_id for r in result.collect()}
    leaks = {r.doc_id for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert kept <= known and leaks and not kept & leaks and len(kept) > len(known) / 2


def test_reports_hold_every_document(spark, small_root):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    shards = jobs.output_shards(spark, small_root).collect()
    assert {r.doc_id: r["size"] for r in shards} == {i: len(t.encode()) + 1 for i, t in docs.items()}
    assert {r.law for r in shards} == {"bytes"} and {r.grown_shard for r in shards} == {None}
    tokens = jobs.token_budget_report(spark, small_root).collect()
    assert {r.doc_id for r in tokens} == set(docs) and all(r.over_limit == (r.n_tokens > 2048) for r in tokens)
