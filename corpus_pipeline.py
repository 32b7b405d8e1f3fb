"""The corpus pipeline: from raw documents to balanced training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sponsorlab.llm import decontamination, mixing, near_dedup, sharding, toxicity
from sponsorlab.session import run_dir
from sponsorlab.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are toxic more likely than not."""
    return toxicity.harmless_documents(docs, read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near duplicates, that with the smallest id.
    Rows without an id are kept."""
    return near_dedup.first_of_groups(docs, shingle_words=4, radius=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the table ``benchmark``."""
    return decontamination.clean_documents(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and cut documents until the sources have their target weights."""
    return mixing.mixed_documents(docs, weights=[3, 1, 2], share=1.5, most_repeats=2)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the output shard of every document."""
    return sharding.balanced_shards(docs, shards=16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each result is written to
    the session's checkpoint folder and read again by the next stage."""
    docs = read_table(spark, root, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
