"""Failure modes and reruns of landing and validation jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sponsorlab.plans import features as FP
from sponsorlab.plans import landing as LP
from sponsorlab.sources.ingest import write_split_tables
from sponsorlab.sources.tables import read_table


def test_strict_validation_raises_on_violations(spark, mid_root):
    report = LP.validate_table(spark, mid_root)
    assert report.filter(F.col("violations") > 0).count() > 0
    with pytest.raises(ValueError, match="validation failed"):
        LP.validate_table(spark, mid_root, strict=True)


def test_empty_split_fails(spark, small_root):
    only_train = tempfile.mkdtemp(prefix="only-train-")
    imp = read_table(spark, small_root, "impressions").filter(F.col("split") == "train")
    imp.write.parquet(os.path.join(only_train, "impressions.parquet"))
    with pytest.raises(ValueError, match="empty split"):
        FP.split_dataset(spark, only_train)
    with pytest.raises(ValueError, match="empty split"):
        write_split_tables(imp, tempfile.mkdtemp(prefix="splits-"))


def test_split_tables_rerun_replaces(spark, small_root):
    imp = read_table(spark, small_root, "impressions")
    out = tempfile.mkdtemp(prefix="splits-")
    first = sorted(write_split_tables(imp, out).collect())
    second = sorted(write_split_tables(imp, out).collect())
    assert first == second
    assert len(first) == imp.filter(F.col("split").isin("train", "val", "test") & F.col("click").isNotNull()) \
        .select("impression_id").distinct().count()


def test_budget_table_is_order_and_batch_independent(spark, mid_root):
    from sponsorlab.sources.budgets import BudgetTable
    events = read_table(spark, mid_root, "budget_updates")
    once = BudgetTable(os.path.join(tempfile.mkdtemp(prefix="budgets-"), "t"))
    once.upsert(spark, events)
    split = BudgetTable(os.path.join(tempfile.mkdtemp(prefix="budgets-"), "t"))
    late = events.filter(F.col("update_id") % 3 == 0)
    early = events.filter(F.col("update_id") % 3 != 0)
    split.upsert(spark, late)
    split.upsert(spark, early)
    split.upsert(spark, events)
    assert sorted(once.read(spark).collect()) == sorted(split.read(spark).collect())
