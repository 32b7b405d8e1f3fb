"""Toxicity as an ordered severity, by cumulative-link regression.

Severity has grades from 0 (harmless) upwards. All grades share one weight per
text feature; each step to a higher grade has a threshold of its own:
``P(grade > k) = sigmoid(weights . features - threshold[k])``. The expected grade
is the sum of these probabilities.

Features are the words of a text, without case and outer punctuation, and the
stems that longer words begin with. A feature's value grows with the logarithm of
its count. Words are looked up once per block of text, so that scoring costs
little more than splitting the text.

Only features that toxic texts have more often get a weight, and the lowest
threshold is at least the log odds of a harmless text: one without any of these
features, however short, is no likelier toxic than texts are on average.

The labels of a training table tell only toxic texts from others. Toxic ones are
graded by how much of these features they have: 1 up to the median, else 2.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.joins import row_key, without_rows
from sponsorlab.llm.wordblocks import split_words, text_blocks
from sponsorlab.session import checkpointed, ship_package

#: Labelled documents that the model is fitted on, at most.
FIT_DOCS = 20_000
#: Features are hashed to so many buckets; the most telling ones get a weight.
BUCKETS = 1 << 20
KEPT_FEATURES = 4096
STEM_LETTERS = (5, 6, 7)
#: Fewer labelled texts with a feature say nothing about it.
LEAST_TEXTS = 5
STEPS = 400
#: Bytes of text handled at once. Each word takes some hundred bytes more in the arrays of its features.
BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class SeverityModel:
    """``features`` are sorted buckets, each with a weight; ``thresholds`` ascend."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def word_features(vocabulary: pa.Array) -> np.ndarray:
    """Buckets of every word: its own and one per stem length; -1 for none."""
    trimmed = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"^[^\pL\pN]+|[^\pL\pN]+$", "")
    letters = pc.utf8_length(trimmed).to_numpy(zero_copy_only=False)
    columns = []
    for length in (0, *STEM_LETTERS):
        part = pc.utf8_slice_codeunits(trimmed, 0, length) if length else trimmed
        hashes = pd.util.hash_array(part.to_numpy(zero_copy_only=False), hash_key=f"{length:016d}", categorize=False)
        columns.append(np.where(letters > length, (hashes % np.uint64(BUCKETS)).astype(np.int64), -1))
    return np.stack(columns, axis=1)


def feature_counts(texts: pa.Array, kept: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, feature and count of every feature in every text. With ``kept``,
    features are places in that sorted list and others are left out."""
    words = split_words(texts)
    features = word_features(words.vocabulary)
    if kept is not None:
        places = np.minimum(np.searchsorted(kept, features), max(len(kept) - 1, 0))
        features = np.where(kept[places] == features, places, -1) if len(kept) else np.full_like(features, -1)
    useful = (features >= 0).any(axis=1)[words.ids]
    found = features[words.ids[useful]]
    keys = (words.documents[useful][:, None] * BUCKETS + found)[found >= 0]
    keys, counts = np.unique(keys, return_counts=True)
    return keys // BUCKETS, keys % BUCKETS, counts


def feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        docs, features, counts = feature_counts(block.column("text"), None)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id").take(pa.array(docs)), block.column("toxic").take(pa.array(docs)),
             pa.array(features), pa.array(counts)], ["doc_id", "toxic", "feature", "n"])


def fit_ordinal(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_features: int, penalty: float = 1e-4, floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of a cumulative-link model, by Adam over
    all rows. Row ``rows[i]`` has ``values[i]`` at ``features[i]``; grades are 0 to
    their largest, each of which has a row at least. No threshold is below ``floor``."""
    top = int(grades.max())
    shares = np.array([(grades > k).mean() for k in range(top)])
    parameters = np.concatenate((np.zeros(n_features), np.log((1 - shares) / shares)))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    n = len(grades)
    for step in range(1, STEPS + 1):
        weights, thresholds = parameters[:n_features], parameters[n_features:]
        margin = np.bincount(rows, weights[features] * values, n)
        above = 1 / (1 + np.exp(np.clip(thresholds - margin[:, None], -30, 30)))
        above = np.concatenate((np.ones((n, 1)), above, np.zeros((n, 1))), axis=1)
        reached, passed = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        chance = np.maximum(reached - passed, 1e-9)
        slope = (reached + passed - 1) / n
        gradient = np.concatenate((
            np.bincount(features, slope[rows] * values, n_features) + penalty * weights,
            np.bincount(grades, reached * (1 - reached) / chance, top + 1)[1:] / n
            - np.bincount(grades, passed * (1 - passed) / chance, top + 1)[:-1] / n))
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        parameters = parameters - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        parameters[n_features:] = np.maximum.accumulate(np.maximum(parameters[n_features:], floor))
    return parameters[:n_features], parameters[n_features:]


def fit_severity(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> SeverityModel | None:
    """A model fitted on up to ``fit_docs`` labelled documents, chosen by a hash
    of their id; None if the labels don't hold both toxic and other documents.

    Reads ``doc_id, text`` and ``doc_id, toxic`` (1 or 0). Rows with a null in
    ``doc_id`` or ``toxic`` teach nothing. An id labelled twice is toxic if either
    label says so; an id with several texts is one document with all of them.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(fit_docs))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "toxic", "text")
    counts = checkpointed(texts.mapInArrow(feature_batches, "doc_id long, toxic int, feature long, n long")
                          .groupBy("doc_id", "toxic", "feature").agg(F.sum("n").alias("n")))
    sizes = {r.toxic: r.n for r in counts.groupBy("toxic").agg(F.countDistinct("doc_id").alias("n")).collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return None
    toxic, other = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    lift = F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((other + 0.5) / (sizes[0] + 1))
    telling = (counts.groupBy("feature").agg(lift.alias("lift"), F.count("*").alias("texts"))
               .filter((F.col("texts") >= LEAST_TEXTS) & (F.col("lift") > 0))
               .orderBy(F.desc(F.col("lift") * F.sqrt("texts")), "feature").limit(KEPT_FEATURES).toPandas()
               .sort_values("feature"))
    kept = telling["feature"].to_numpy()
    if not len(kept):
        return None
    sample = counts.join(F.broadcast(docs.sparkSession.createDataFrame(
        [(int(f), i) for i, f in enumerate(kept)], "feature long, place int")), "feature")
    sample = sample.groupBy("doc_id", "toxic").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("found"))
    sample = sample.select("doc_id", "toxic", F.col("found.place").alias("place"), F.col("found.n").alias("n"))
    table = sample.toPandas().sort_values("doc_id")
    rows = np.repeat(np.arange(len(table)), table["place"].map(len))
    features = np.concatenate(table["place"].to_list()).astype(np.int64)
    values = np.log2(1 + np.concatenate(table["n"].to_list()))
    # Texts without any of the features are examples as well.
    without = [np.full(sizes[k] - int((table["toxic"] == k).sum()), k) for k in (0, 1)]
    is_toxic = np.concatenate((table["toxic"].to_numpy(), *without))
    amount = np.bincount(rows, values, len(is_toxic))
    severe = amount > np.median(amount[is_toxic == 1])
    weights, thresholds = fit_ordinal(rows, features, values, is_toxic * (1 + severe), len(kept),
                                      floor=np.log(sizes[0] / sizes[1]))
    return SeverityModel(kept, weights, thresholds)


def severity_batches(batches: Iterator[pa.RecordBatch], model: SeverityModel) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        docs, features, counts = feature_counts(block.column("text"), model.features)
        margin = np.bincount(docs, model.weights[features] * np.log2(1 + counts), block.num_rows)
        above = 1 / (1 + np.exp(np.clip(model.thresholds - margin[:, None], -30, 30)))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0]),
             pa.array((above > 0.5).sum(axis=1), pa.int32())], ["doc_id", "severity", "toxic_chance", "grade"])


def severities(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """One row per document: ``doc_id``, the expected ``severity``, the chance of
    any toxicity ``toxic_chance``, the ``grade`` that is reached more likely than
    not, and ``toxic``, whether that is above 0.

    Columns other than those of ``fit_severity`` are ignored. Null texts and those
    without words have no features, and so the severity of a text that nothing
    speaks against. Repeated rows are scored each on their own. Where the labels
    don't allow a model, severity and chance are null and no document is toxic.
    """
    return score_severity(docs, fit_severity(docs, labels, fit_docs))


def score_severity(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """``severities`` by a fitted model, or by none."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(None).cast("double").alias("severity"),
                           F.lit(None).cast("double").alias("toxic_chance"), F.lit(0).alias("grade"),
                           F.lit(False).alias("toxic"))
    scored = rows.mapInArrow(partial(severity_batches, model=model),
                             "doc_id long, severity double, toxic_chance double, grade int")
    return scored.withColumn("toxic", F.col("grade") > 0)


def harmless_documents(docs: DataFrame, labels: DataFrame, fit_docs: int = FIT_DOCS) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all columns. Each row is judged by
    its own text, also where rows share a ``doc_id`` or have none."""
    model = fit_severity(docs, labels, fit_docs)
    found = score_severity(docs.select(row_key().alias("doc_id"), "text"), model)
    return without_rows(docs, found.filter("toxic"))
