"""Corpus jobs over the table ``documents`` and its companions.

Each job takes the session and the folder that holds the tables, applies one
operator to the whole table with production parameters, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorlab.llm import (
    decontamination, filter_audit, language_id, language_model, mixing, near_dedup, packing, pieces, repetition, sharding,
    token_counts, toxicity)
from sponsorlab.session import checkpointed
from sponsorlab.sources.tables import read_table

#: Tokens that a training sequence holds.
CONTEXT_TOKENS = 2048


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), shingle_words=4, radius=4)


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether it is worth keeping."""
    return repetition.repetition_coverage(read_table(spark, root, "documents"))


def default_tokenizer() -> str:
    """``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_budget_report(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every document, whether it exceeds a training sequence, and how
    many bytes of it fit into one."""
    counts = token_counts.prefix_token_counts(read_table(spark, root, "documents"), tokenizer_path or default_tokenizer())
    return counts.select("doc_id", "n_bytes", token_counts.total_tokens().alias("n_tokens"),
                         token_counts.bytes_within(CONTEXT_TOKENS).alias("bytes_within_limit")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def output_shards(spark: SparkSession, root: str) -> DataFrame:
    """The output shard of every document, 16 in all and nearly equal in bytes,
    and its place there. ``grown_shard`` stays null: sizes decide the cuts, so
    another number of shards moves documents freely."""
    docs = read_table(spark, root, "documents")
    text = F.col("text")
    rows = checkpointed(sharding.balanced_shards(docs, shards=16).select(
        "doc_id", sharding.text_size(text).alias("size"), F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard"))
    return sharding.with_slots(rows).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus
    takes, with sources weighted 3, 1, 2 in turn and nothing taken over twice."""
    return mixing.mix_sources(read_table(spark, root, "documents"), weights=[3, 1, 2], share=1.5, most_repeats=2)


def benchmark_leak_report(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the table ``benchmark`` that a document contains."""
    return decontamination.benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that a quarter of them, marked
    ``held_out``, takes no part in."""
    docs = read_table(spark, root, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.fit_languages(docs.filter(F.col("doc_id").isNotNull() & ~held_out))
    return language_id.identify_languages(docs, model).withColumn("held_out", held_out)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """The expected severity of toxic language in every document."""
    return toxicity.severities(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def fluency_report(spark: SparkSession, root: str) -> DataFrame:
    """How well three-word statistics of the half of the corpus that a document is not in predict it."""
    return language_model.backoff_scores(read_table(spark, root, "documents"), order=3)


def training_sequences(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as packed token ids, in sequences of ``CONTEXT_TOKENS``."""
    return packing.packed_sequences(
        read_table(spark, root, "documents"), tokenizer_path or default_tokenizer(), CONTEXT_TOKENS)


def filter_order_report(spark: SparkSession, root: str) -> DataFrame:
    """What every filter removes, in every order of the five filters, by language."""
    cells = filter_audit.failure_cells(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return filter_audit.audit_filters(cells, "ABCDE").drop("filter")


def default_piece_model() -> str:
    """``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Hashes of every document's token ids and of the text that they decode to. They
    tell whether a corpus was encoded with the same model, and what it loses."""
    model_path = model_path or default_piece_model()
    encoded = pieces.encode_pieces(read_table(spark, root, "documents"), model_path)
    return pieces.decode_pieces(encoded, model_path).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
