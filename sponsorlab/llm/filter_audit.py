"""How text filters overlap, and what their order changes.

Every document fails some set of filters, so a part of the corpus comes down to a
few cells: how many documents, good ones and toxic ones fail exactly that set. From
the cells, one walk finds the survivors of every subset of filters. It follows a Gray
code, which turns one filter on or off at a time: each cell counts the filters that
are on and that it fails, and joins or leaves the survivors when the count gets to 0
or leaves it. Whatever a filter removes at a step of some order is then the difference
of two subsets' survivors.
"""

from __future__ import annotations

from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.session import checkpointed, ship_package

BLANK = r"\x20\x09-\x0D"
#: What the cells of a part count.
COUNTS = ["documents", "good", "toxic"]
#: The name of the filter for copies; it needs all texts, not just one.
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails, by the filter's name: short, repetitive,
    shouting, and full of signs."""
    trimmed = F.regexp_replace(text, rf"^[{BLANK}]+|[{BLANK}]+$", "")
    words = F.when(trimmed != "", F.split(trimmed, rf"[{BLANK}]+")).otherwise(F.array().cast("array<string>"))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by ``part`` (the language) and ``failed``, a
    bit for each filter of ``text_filters`` and a last one for copies.

    Of all rows with the same text, the one with the smallest id (null last) is the
    original; every other one fails as a copy, whatever its part. Null texts count as
    empty. A document without labels is neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    filters = text_filters(F.col("text"))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.unhex(F.md5("text")).alias("text_key"), bits.alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = rows.join(marks, F.col("doc_id") == F.col("labelled_id"), "left").na.fill(False, ["good", "toxic"])
    # The copies of a text become a few rows before they meet in one task.
    kinds = checkpointed(rows.groupBy("text_key", "part", "failed", "good", "toxic").agg(
        F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_id")))
    first = F.struct(F.col("first_id").isNull(), "first_id", "part", "good", "toxic")
    originals = kinds.groupBy("text_key", "failed").agg(F.min(first).alias("first")).select(
        "failed", "first.part", "first.good", "first.toxic", F.lit(1).cast("long").alias("originals"),
        F.lit(0).cast("long").alias("documents"))
    kinds = kinds.select("failed", "part", "good", "toxic", F.lit(0).cast("long").alias("originals"), "documents")
    totals = kinds.unionByName(originals).groupBy("part", "failed", "good", "toxic").agg(
        F.sum("originals").alias("originals"), F.sum("documents").alias("documents"))
    split = totals.select("part", "good", "toxic", F.inline(F.array(
        F.struct("failed", F.col("originals").alias("n")),
        F.struct(F.col("failed").bitwiseOR(1 << len(filters)).alias("failed"), (F.col("documents") - F.col("originals")).alias("n")))))
    return split.groupBy("part", "failed").agg(
        F.sum("n").alias("documents"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def survivors(failed: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Sums of ``counts`` over the cells that no filter of a subset removes, for
    every subset as a bit mask."""
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    active_failures = np.zeros(len(failed), np.int64)
    running = states[0] = counts.sum(axis=0)
    subset = 0
    for step in range(1, 1 << filters):
        toggled = (step & -step).bit_length() - 1
        subset ^= 1 << toggled
        fails = (failed >> toggled & 1).astype(bool)
        if subset >> toggled & 1:
            running = running - counts[fails & (active_failures == 0)].sum(axis=0)
            active_failures[fails] += 1
        else:
            active_failures[fails] -= 1
            running = running + counts[fails & (active_failures == 0)].sum(axis=0)
        states[subset] = running
    return states


def audit_part(cells: pd.DataFrame, names: str) -> pd.DataFrame:
    """Every step of every order of the filters over the cells of one part."""
    left = survivors(cells["failed"].to_numpy(), cells[COUNTS].to_numpy(), len(names))
    everything = len(left) - 1
    rows = []
    for order in permutations(range(len(names))):
        before = 0
        for step, chosen in enumerate(order, 1):
            after = before | 1 << chosen
            removed, good, toxic = (left[before] - left[after]).tolist()
            failing = left[0, 0] - left[1 << chosen, 0]
            only = left[everything ^ 1 << chosen, 0] - left[everything, 0]
            rows.append(("".join(names[i] for i in order), step, names[chosen], left[after, 0], removed,
                         failing - removed, only, good, toxic))
            before = after
    out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails",
                                      "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("filter")["removed"].transform("sum")
    out.insert(0, "part", cells["part"].iloc[0])
    return out


def audit_filters(cells: DataFrame, names: str) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_cells``.

    ``names`` has a letter for each bit of ``failed``. Documents ``kept`` after the
    step; ``removed`` by it; ``redundant`` ones that fail its filter but were gone
    before; ``unique_fails``, which fail no other filter; good and toxic ones among
    the removed; and ``shapley``, what the filter removes in all orders together (over
    their number, it is the filter's fair share). No cells give no rows.
    """
    ship_package(cells.sparkSession)
    return cells.groupBy("part").applyInPandas(
        partial(audit_part, names=names),
        "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long")


def fair_share(names: str) -> Column:
    """Documents that a filter removes in an average order."""
    return F.col("shapley") / factorial(len(names))
