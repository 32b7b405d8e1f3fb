"""Finding passages of evaluation benchmarks in training documents.

A document leaks an item if one of its windows, as long as the item, has nearly
the same word shingles:

1. Windows start where a shared shingle lines up with the item, and everywhere
   between two such starts less than two item lengths apart: parts of an item in
   another order line up at different starts, and the most similar window can lie
   between them. If all shared shingles of a window line up on one side of its
   start, the window at the nearest of these starts shares them, too. Windows with
   too few shingles of items to be similar are left out.
2. Each window and item gets a SimHash fingerprint of its shingles. A multi-index
   finds all pairs within ``RADIUS`` bits: cut into ``BLOCKS`` blocks, two such
   fingerprints differ in at most ``BLOCK_RADIUS`` bits on one block at least, and
   the items are indexed under every block value that near. Windows meet items
   of their own length only.
3. The weighted Jaccard similarity of the shingles, each weighted by how often it
   occurs, decides exactly.

Pairs at the least similarity differ in ten bits on average; about three in a
thousand of them differ in more than the radius. All steps are DataFrame
operations.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.joins import row_key, sized, without_rows

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BITS = 64
RADIUS = 17
BLOCKS = 6
BLOCK_RADIUS = RADIUS // BLOCKS


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order. Words are runs of letters,
    marks and digits in lower case; null for null, none for fewer words."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # The array is bound to a variable by a one-element transform, so it is computed once.
    return F.transform(F.array(hashes), lambda h: F.transform(
        F.slice(F.sequence(F.lit(0), F.size(h)), F.lit(SHINGLE_WORDS), F.greatest(F.size(h) - SHINGLE_WORDS + 1, F.lit(0))),
        lambda last: F.xxhash64(*(F.get(h, last - k) for k in range(SHINGLE_WORDS)))))[0]


def simhash(hashes: Column) -> Column:
    """Fingerprint of a list of 64-bit hashes: the bits that over half of them have."""
    def add_bit(bits: Column, bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return bits.bitwiseOR(F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("long"), bit))
                              .otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), add_bit)


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two lists of hashes."""
    count = lambda items, x: F.size(F.filter(items, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda n, x: n + F.least(count(left, x), count(right, x)))
    return shared / (F.size(left) + F.size(right) - shared)


def block_values(bits: Column, near: bool) -> Column:
    """Block number and value of all blocks of a fingerprint; ``near``: with
    every value that differs in up to ``BLOCK_RADIUS`` bits."""
    cuts = [BITS * b // BLOCKS for b in range(BLOCKS + 1)]

    def values(block: int) -> Column:
        start, width = cuts[block], cuts[block + 1] - cuts[block]
        own = F.shiftrightunsigned(bits, start).bitwiseAND(F.lit((1 << width) - 1))
        flips = [sum(1 << bit for bit in chosen) for n in range(BLOCK_RADIUS + 1 if near else 1)
                 for chosen in combinations(range(width), n)]
        return F.transform(F.array(*(F.lit(f).cast("long") for f in flips)), lambda flip: F.struct(
            F.lit(block).alias("block"), own.bitwiseXOR(flip).alias("value")))

    return F.concat(*map(values, range(BLOCKS)))


def window_starts(aligned: Column, places: Column, size: Column, length: Column) -> Column:
    """Where windows of a document of ``size`` shingles can be similar to an item of
    ``length``: at the starts ``aligned`` or between two of them, if enough of the
    ``places`` with a shingle of an item are inside. Both lists are in order."""
    width = F.least(size, length)
    # Two lists with this similarity share at least so many shingles.
    least = F.ceil(LEAST_SIMILARITY * (width + length) / (1 + LEAST_SIMILARITY) - 1e-6).cast("int")

    def up_to_next(start: Column, i: Column) -> Column:
        following = F.get(aligned, i + 1)
        return F.sequence(start, F.when(following - start < 2 * length, following).otherwise(start))

    def around(place: Column, i: Column) -> Column:
        first = F.greatest(F.get(places, i + least - 1) - width + 1, F.lit(0))
        return F.when(first <= place, F.sequence(first, place)).otherwise(F.array().cast("array<int>"))

    inside = lambda start: F.greatest(F.least(start, size - length), F.lit(0))
    starts = F.transform(F.flatten(F.transform(aligned, up_to_next)), inside)
    return F.array_intersect(starts, F.flatten(F.transform(places, around)))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``,
    ``item_id``, ``first_word`` (where the most similar window starts, counted in
    words from 0), ``distance`` of the fingerprints in bits and ``similarity``.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    benchmark; other columns are ignored. Null texts and texts of fewer than five
    words have no shingles and match nothing. Repeated rows, of either table, give
    the same result as one. Texts are searched one by one, also where they share a
    ``doc_id``; an id, null included, then has one row per item found in any of them.
    Documents without a leak have no row; an empty table gives none.
    """
    docs = docs.select("doc_id", "text", row_key().alias("row_key"))
    items = benchmark.select("item_id", shingles(F.col("text")).alias("item")).filter("size(item) > 0").distinct()
    items = sized(items.withColumns({"length": F.size("item"), "item_bits": simhash(F.col("item"))}), limit=100_000)
    anchors = sized(items.select("length", F.posexplode("item").alias("item_place", "shingle")).distinct())

    # Only documents with enough hits are shingled again, to cut their windows.
    hits = docs.select("row_key", F.posexplode(shingles(F.col("text"))).alias("place", "shingle")).join(anchors, "shingle")
    near = hits.groupBy(F.col("row_key").alias("hit_key"), "length").agg(
        F.sort_array(F.collect_set(F.col("place") - F.col("item_place"))).alias("aligned"),
        F.sort_array(F.collect_set("place")).alias("places"))
    near = sized(near.filter(F.size("places") >= LEAST_SIMILARITY * F.col("length")), limit=100_000)
    own = docs.join(near, docs["row_key"] == near["hit_key"]).select(
        "doc_id", "length", "aligned", "places", shingles(F.col("text")).alias("own"))
    windows = own.select("doc_id", "length", "own", F.explode(window_starts(
        F.col("aligned"), F.col("places"), F.size("own"), F.col("length"))).alias("first_word")).select(
        "doc_id", "length", "first_word", F.slice("own", F.col("first_word") + 1, F.col("length")).alias("window")).distinct()
    windows = windows.withColumn("window_bits", simhash(F.col("window")))

    probes = windows.select("*", F.inline(block_values(F.col("window_bits"), near=False)))
    index = items.select("*", F.inline(block_values(F.col("item_bits"), near=True)))
    distance = F.bit_count(F.col("window_bits").bitwiseXOR(F.col("item_bits")))
    found = (probes.join(index, ["length", "block", "value"])
             .withColumn("distance", distance).filter(F.col("distance") <= RADIUS)
             .withColumn("similarity", similarity(F.col("window"), F.col("item")))
             .filter(F.col("similarity") >= LEAST_SIMILARITY))
    best = F.max_by(F.struct("first_word", "distance", "similarity"), F.struct("similarity", -F.col("first_word")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item of the benchmark, with all columns.
    Each row is judged by its own text, also where rows share a ``doc_id`` or have none."""
    return without_rows(docs, benchmark_leaks(docs.select(row_key().alias("doc_id"), "text"), benchmark))
