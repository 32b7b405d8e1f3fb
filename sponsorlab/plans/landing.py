"""Landing, validation and candidate-loading jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sponsorlab.session import run_dir
from sponsorlab.sources import ingest as IN
from sponsorlab.sources import tables as TB
from sponsorlab.sources.validate import require_valid
from sponsorlab.sources.validate import validate_table as check_table


def validate_table(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Violations of the declared specs of reviews and users (strict mode raises)."""
    out = check_table(TB.read_table(spark, root, "reviews", declared=False), "reviews").unionByName(
        check_table(TB.read_table(spark, root, "users", declared=False), "users"))
    if strict:
        require_valid(out)
    return out


def load_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The candidate log with its declared schema, ids required, NaN scores null, copies once."""
    return TB.load_candidates(spark, root)


def ingest_restaurant_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land restaurant businesses, reviews and users as typed tables."""
    return IN.ingest_restaurant_tables(spark, root, os.path.join(run_dir(spark, "ingest_restaurant_tables"), "tables"))


def write_split_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land the impression log as train, val and test tables partitioned by day."""
    imp = TB.read_table(spark, root, "impressions")
    return IN.write_split_tables(imp, os.path.join(run_dir(spark, "write_split_tables"), "splits"))
