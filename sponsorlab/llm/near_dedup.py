"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits; texts that share most word shingles have
fingerprints that differ in few bits. All pairs of fingerprints within a given
number of bits are found exactly, with vantage-point trees:

* The bits are cut into ``TREES`` parts. Two fingerprints within ``radius`` bits
  are within ``radius // TREES`` bits on one part at least, so each part gets a
  tree of its own with that smaller radius. A small radius is what makes the
  trees selective: over all 64 bits most fingerprints lie near every boundary.
* At each level a tree splits fingerprints by their Hamming distance to a
  vantage point. By the triangle inequality, two fingerprints within the radius
  have distances that differ by the radius at most, so only those this close to
  the boundary are also needed on the far side. They go to both shards.
* Shards are searched independently. Inside one, fingerprints are ordered by
  their distance to another vantage point and compared only as far as the
  triangle inequality allows, now over all bits.

Vantage points and boundaries follow from a seed, not from the data, so no
fingerprint travels to Spark's driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.components import connected_components
from sponsorlab.llm.joins import sized, without
from sponsorlab.llm.wordblocks import mix64, text_blocks
from sponsorlab.session import checkpointed, ship_package

HASH_SEED = 42
BITS = 64
TREES = 3
#: Fingerprints that a shard should hold, and those compared at once inside it.
SHARD_ROWS = 4096
COMPARE_ROWS = 256


# --- fingerprints -----------------------------------------------------------

def shingle_hashes(text: str | None, shingle_words: int) -> list[int]:
    """Hashes of all word shingles of a text, with A-Z in lower case. A text of
    fewer words is one shingle; a text without words has none."""
    import xxhash

    words = text.encode().lower().split() if text else []
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle_words + 1, 1)
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[:n].tolist(), ends[len(words) - n:].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the bits that more than half of its hashes have set."""
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        packed = np.packbits(2 * ones > counts[filled, None], axis=1, bitorder="little")
        out[filled] = np.ascontiguousarray(packed).view("<u8").ravel()
    return out


def fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=1 << 20):
        hashes = [shingle_hashes(t, shingle_words) for t in block.column("text").to_pylist()]
        counts = np.array([len(h) for h in hashes], np.int64)
        flat = np.fromiter((x for h in hashes for x in h), np.uint64, int(counts.sum()))
        bits = majority_bits(flat, counts)
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``, the SimHash of the text as a signed 64-bit
    integer, for every row. Texts that are null or have no words get zero."""
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(fingerprint_batches, shingle_words=shingle_words), "doc_id long, bits long")


# --- vantage-point trees ----------------------------------------------------

def tree_masks() -> list[int]:
    """The bits of each tree."""
    cuts = [BITS * t // TREES for t in range(TREES + 1)]
    return [(1 << end) - (1 << start) for start, end in zip(cuts[:-1], cuts[1:])]


def vantage_point(tree: int, level: int) -> np.uint64:
    return mix64(np.array([tree * 1000 + level + 1]))[0]


def assign_shards(bits: np.ndarray, tree: int, depth: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Shards of one tree that each fingerprint must be searched in, as pairs of
    fingerprint index and shard number. Two fingerprints within ``radius`` of
    each other on the tree's bits share a shard at least."""
    mask = tree_masks()[tree]
    boundary = (mask.bit_count() - 1) // 2
    rows, shards = np.arange(len(bits)), np.zeros(len(bits), np.int64)
    for level in range(depth):
        distance = np.bitwise_count((bits[rows] ^ vantage_point(tree, level)) & np.uint64(mask))
        far = distance > boundary
        # One side's rows near the boundary suffice; taking turns keeps shards even.
        across = far & (distance <= boundary + radius) if level % 2 else ~far & (distance > boundary - radius)
        shards = np.concatenate((shards * 2 + far, shards[across] * 2 + ~far[across]))
        rows = np.concatenate((rows, rows[across]))
    return rows, shards


def shard_batches(batches: Iterator[pa.RecordBatch], depth: int, radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column("bits").to_numpy(zero_copy_only=False)
        for tree in range(TREES):
            rows, shards = assign_shards(bits.view(np.uint64), tree, depth, radius // TREES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shards * TREES + tree), pa.array(bits[rows])], ["shard", "bits"])


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union of the groups that linked items belong to; a label is the index of
    the group's first item."""
    while True:
        a, b = labels[left], labels[right]
        open_ = a != b
        if not open_.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[open_], np.minimum(a, b)[open_])
        while (deeper := labels[labels]).tobytes() != labels.tobytes():
            labels = deeper


def link_shard(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a shard within ``radius`` bits of
    each other, directly or in a chain: each of them to one of its group. There
    are fewer links than fingerprints, however many pairs there are."""
    distance = np.bitwise_count(bits ^ bits[0])
    order = np.argsort(distance, kind="stable")
    bits, distance = bits[order], distance[order].astype(np.int64)
    labels = np.arange(len(bits))
    for start in range(0, len(bits), COMPARE_ROWS):
        end = min(start + COMPARE_ROWS, len(bits))
        reach = np.searchsorted(distance, distance[end - 1] + radius, side="right")
        close = np.bitwise_count(bits[start:end, None] ^ bits[None, start:reach]) <= radius
        left, right = np.nonzero(close)
        later = right > left
        if later.any():
            labels = merge_labels(labels, left[later] + start, right[later] + start)
    linked = np.flatnonzero(labels != np.arange(len(bits)))
    return bits[linked], bits[labels[linked]]


def shard_search(radius: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = link_shard(np.unique(shard["bits"].to_numpy()).view(np.uint64), radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return search


def fingerprint_links(distinct_bits: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``bits``) that join
    exactly those within ``radius`` bits of each other, directly or in a chain."""
    ship_package(distinct_bits.sparkSession)
    rows = distinct_bits.count()
    # A level halves a shard but for the fingerprints on the boundary.
    width = min(m.bit_count() for m in tree_masks())
    on_boundary = sum(math.comb(width, (width - 1) // 2 - i) for i in range(radius // TREES)) / 2**width
    depth = max(0, math.ceil(math.log(max(rows, 1) / SHARD_ROWS) / -math.log((1 + on_boundary) / 2)))
    shards = distinct_bits.select("bits").mapInArrow(
        partial(shard_batches, depth=depth, radius=radius), "shard long, bits long")
    return shards.groupBy("shard").applyInPandas(shard_search(radius), "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id``, ``bits``, ``root`` and ``component_id`` for every row. Each group has
    a root of its own; two groups share a component_id if both hold rows with that id."""
    found = checkpointed(fingerprints(docs, shingle_words))
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, radius))
    # Written tables on both sides of a join let Spark split the rows of a very large group.
    linked = checkpointed(distinct.join(roots, distinct["bits"] == roots["node"]).select("bits", "first_id", "root"))
    named = checkpointed(linked.groupBy("root").agg(F.min("first_id").alias("component_id")))
    linked = linked.join(named, "root").select(F.col("bits").alias("linked_bits"), "root", "component_id")
    classes = checkpointed(distinct.join(linked, distinct["bits"] == linked["linked_bits"], "left").select(
        "bits", F.coalesce("root", "bits").alias("root"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id")))
    return found.join(classes, "bits")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id that can be reached over fingerprints
    that differ in at most ``radius`` bits.

    Reads ``doc_id`` and ``text``; other columns are ignored, whatever their
    names. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Copies share a fingerprint, which is searched once. Rows with a
    null doc_id are kept; they are in a component but never name it.
    """
    return fingerprint_groups(docs, shingle_words, radius).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates, one
    row where several share that id. Rows without an id are kept."""
    groups = checkpointed(fingerprint_groups(docs, shingle_words, radius).filter("doc_id is not null"))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n_rows"), F.max("component_id").alias("component_id"))
    first = without(docs, ids.filter("n_rows > 1 or doc_id > component_id"))
    repeated = sized(ids.filter("n_rows > 1").select(F.col("doc_id").alias("repeated_id")))
    if repeated.isEmpty():
        return first

    # The id alone doesn't tell which group such a row is in, but its text does.
    rows = docs.join(repeated, docs["doc_id"] == repeated["repeated_id"], "left_semi").select(
        F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = fingerprints(rows.select(F.col("text_key").alias("doc_id"), "text"), shingle_words).distinct()
    keys = texts.join(groups.filter("doc_id = component_id").select("bits", "root", "component_id").distinct(), "bits").select(
        F.col("doc_id").alias("group_text"), F.col("root").alias("group_root"), F.col("component_id").alias("group_id"))
    kept = rows.join(keys, (F.col("text_key") == F.col("group_text")) & (F.col("doc_id") == F.col("group_id")))
    return first.unionByName(kept.dropDuplicates(["doc_id", "group_root"]).select("row.*"))
