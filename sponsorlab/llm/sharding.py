"""Output shards of nearly equal size that never separate equal texts.

Groups of equal texts are put in a fixed pseudo-random order (by a hash of the
text) and the order is cut into contiguous shards. The largest shard is as
small as any such cut allows: a binary search over the capacity, with a greedy
fill as the check, finds the smallest one that is feasible.

The search needs only running totals along the order, which Spark summarizes by
ranges of the hash. Spark's driver sees a bounded number of ranges, and looks
closer (one aggregate per step) only at those where a cut may fall, down to
single groups. The result is exact at any size.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorlab.session import checkpointed

#: Bits of the order key, and those that one step of the search tells apart.
KEY_BITS = 63
STEP_BITS = 12
#: Most ranges that a step sends to Spark's driver.
STEP_RANGES = 200_000
#: Documents that one task numbers within their shard.
NUMBERING_ROWS = 5_000


@dataclass(frozen=True)
class Range:
    """Consecutive groups in order: the first ``bits`` bits of their keys, their
    total and largest size, and how many groups they are."""

    prefix: int
    bits: int
    total: int
    largest: int
    groups: int

    @property
    def first_key(self) -> int:
        return self.prefix << (KEY_BITS - self.bits)


def order_key(text: Column) -> Column:
    """Place of a text in the order, from 0 to 2**63 - 1; equal texts share it."""
    return F.shiftrightunsigned(F.xxhash64(text), 1)


def text_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 (none for null) and one for the end of the record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def summarize(groups: DataFrame, parents: list[Range]) -> list[Range]:
    """The groups inside some equally deep ranges, as ranges that are a step finer."""
    above = parents[0].bits
    bits = min(above + STEP_BITS, KEY_BITS)
    inside = groups if above == 0 else groups.filter(
        F.shiftright("key", KEY_BITS - above).isin([r.prefix for r in parents]))
    rows = inside.groupBy(F.shiftright("key", KEY_BITS - bits).alias("prefix")).agg(
        F.sum("size").alias("total"), F.max("size").alias("largest"), F.count("*").alias("groups")).collect()
    return [Range(r.prefix, bits, r.total, r.largest, r.groups) for r in rows]


def fill(totals: list[int], capacity: int, shards: int) -> list[int]:
    """Fill shards in order, each as far as it goes; the index after the last
    item of every shard. ``totals`` are running totals that begin with 0."""
    ends = []
    for _ in range(shards):
        ends.append(bisect_right(totals, totals[ends[-1] if ends else 0] + capacity) - 1)
    return ends


def smallest_capacity(totals: list[int], shards: int, least: int) -> int:
    """The smallest capacity from ``least`` on into which all items fit in order."""
    low, high = least, max(totals[-1], least)
    while low < high:
        middle = (low + high) // 2
        if fill(totals, middle, shards)[-1] == len(totals) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def open_ranges(ranges: list[Range], totals: list[int], low: int, high: int, shards: int) -> list[Range]:
    """Ranges of several groups in which a cut may fall, for a capacity from
    ``low`` to ``high``.

    A greedy shard ends no earlier than one that takes only whole ranges at the
    low capacity, and no later than one that may cut a range anywhere at the high.
    """
    found, latest = set(), 0
    for end in fill(totals, low, shards):
        latest = min(latest + high, totals[-1])
        last = min(bisect_right(totals, latest) - 1, len(ranges) - 1)
        if ranges[last].groups == 1 and latest < totals[-1]:
            latest = totals[last]
        found.update(i for i in range(end, last + 1) if ranges[i].groups > 1 and totals[i] < latest)
    return [ranges[i] for i in sorted(found, key=lambda i: -ranges[i].total)]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """Keys at which the second and later shards begin, for groups with a unique
    ``key`` and a ``size``."""
    ranges = sorted(summarize(groups, [Range(0, 0, 0, 0, 0)]), key=lambda r: r.first_key)
    if not ranges:
        return []
    while True:
        totals = [0, *accumulate(r.total for r in ranges)]
        low = max(-(-totals[-1] // shards), max(r.largest for r in ranges))
        high = smallest_capacity(totals, shards, low)
        unsure = open_ranges(ranges, totals, low, high, shards) if high > low else []
        if not unsure:
            return [ranges[end].first_key for end in fill(totals, high, shards)[:-1] if end < len(ranges)]
        # The largest ranges first: what they hide widens the search most.
        chosen, rows = [], 0
        for r in unsure:
            if r.bits == unsure[0].bits and (not chosen or rows + min(r.groups, 2**STEP_BITS) <= STEP_RANGES):
                chosen.append(r)
                rows += min(r.groups, 2**STEP_BITS)
        ranges = sorted([*(set(ranges) - set(chosen)), *summarize(groups, chosen)], key=lambda r: r.first_key)


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The rows of ``docs`` with a column ``shard`` from 0 to ``shards - 1``
    (which replaces one of that name).

    Rows with equal texts share a shard, null texts among them. Sizes are UTF-8
    bytes plus one per row. If one group is larger than an even share, its shard
    is that much larger and the others stay small; shards at the end may be
    empty if there are fewer groups. An empty table stays empty.
    """
    groups = checkpointed(docs.select(order_key(F.col("text")).alias("key"), text_size(F.col("text")).alias("size"))
                          .groupBy("key").agg(F.sum("size").alias("size")))
    starts = shard_starts(groups, shards)
    key = order_key(F.col("text"))
    number = F.lit(0)
    for start in starts:
        number = number + (key >= start).cast("int")
    return docs.withColumn("shard", number.cast("int"))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of every ``shard`` from 0 without gaps, as ``slot``.

    Rows are dealt to chunks by a hash of their values; a chunk's rows are
    numbered in one task and start after those of the chunks before it, so a
    shard is never gathered in one place. A column ``slot`` is replaced; the others
    keep their names and values.
    """
    rows = rows.drop("slot")
    values = [F.col(c) for c in ("doc_id", *sorted(set(rows.columns) - {"doc_id", "shard"}))]
    chunks = max(1, rows.count() // NUMBERING_ROWS)
    rows = rows.select("shard", F.struct(*values).alias("values"), F.struct("*").alias("row"),
                       F.pmod(F.xxhash64(*values), F.lit(chunks)).alias("chunk"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("shard", "chunk").agg(F.count("*").alias("n")).select(
        "shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("values")) - 1
    return (rows.withColumn("own", own).join(offsets, ["shard", "chunk"])
            .select("row.*", (F.col("own") + F.col("offset")).alias("slot")))
