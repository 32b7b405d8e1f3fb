"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit a binary classifier tells the
languages with a 1 from those with a 0: it adds up, over all runs of four bytes in
the lower-case text, how much likelier the run is on one side. A text gets the
language whose codeword costs the least logistic loss. Bits are weighted by how
clearly their classifier recognizes the language, so a weak bit is corrected by
the others. If two codewords cost nearly the same, the text is ambiguous.

All classifiers follow from one table of counts by language, to which every
training text contributes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.wordblocks import text_blocks
from sponsorlab.session import ship_package

BUCKET_BITS = 16
#: Up to so many languages have every possible bit; more have random codewords.
EXHAUSTIVE = 5
UNKNOWN = "und"
#: Smallest lead of the best language, as a difference of scores.
CLEAR_LEAD = 0.2

#: ASCII bytes other than letters separate words; all else is part of one.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` has a row of 1 and -1 for each language; ``trust`` weighs its bits;
    ``evidence`` has a row for each bucket and a column for each bit."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    evidence: np.ndarray


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of four bytes in a block of texts, and the end of each
    text's part. Runs that begin with two separators are left out."""
    joined = pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts.cast(pa.string()), "")), "   ", "")
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
    data = LETTERS[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]].astype(np.uint32)
    runs = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    useful = (data[:-3] != 32) | (data[1:-2] != 32)
    before = np.concatenate(([0], np.cumsum(useful)))
    buckets = runs[useful] * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)
    return buckets, before[np.minimum(offsets[1:] - offsets[0], len(runs))]


def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for block in text_blocks(batches):
        languages = block.column("lang")
        for language in pc.unique(languages).to_pylist():
            buckets, _ = byte_runs(block.column("text").filter(pc.equal(languages, language)))
            counts[language] += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    for language, n in counts.items():
        filled = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(filled), pa.string()), pa.array(filled),
                                          pa.array(n[filled])], ["lang", "bucket", "n"])


def codewords(n: int) -> np.ndarray:
    """A row of 1 and -1 for each of ``n`` languages, all different. No column is
    constant."""
    if n <= EXHAUSTIVE:
        return np.array([[1 if row == 0 or column >> (row - 1) & 1 else -1 for column in range(2 ** (n - 1) - 1)]
                         for row in range(n)]).reshape(n, -1)
    rng = np.random.default_rng(n)
    bits = 8 * int(np.ceil(np.log2(n)))
    draws = [np.where(rng.permuted(np.tile(np.arange(n) % 2, (bits, 1)), axis=1).T > 0, 1, -1) for _ in range(100)]
    return max(draws, key=lambda codes: -np.max(codes @ codes.T - 2 * bits * np.eye(n)))


def fit_languages(examples: DataFrame) -> LanguageModel | None:
    """A model from the columns ``text`` and ``lang``; None without examples."""
    ship_package(examples.sparkSession)
    counts = (examples.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(count_batches, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return None
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    table[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    shares = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    evidence = (np.log(shares.T @ (ones / np.maximum(ones.sum(axis=0), 1)))
                - np.log(shares.T @ (zeros / np.maximum(zeros.sum(axis=0), 1)))) if codes.size else np.zeros((1 << BUCKET_BITS, 0))
    trust = np.maximum(codes * (shares @ evidence), 1e-6)
    return LanguageModel(languages, codes, trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-12), evidence)


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language of every row of classifier margins, its score from 0 to 1 and
    its lead over the next."""
    loss = (np.logaddexp(0, -margins[:, None, :] * model.codes) * model.trust).sum(axis=2)
    scores = np.exp(-loss)
    scores /= scores.sum(axis=1, keepdims=True)
    best = scores.argmax(axis=1)
    ordered = np.sort(scores, axis=1)
    lead = ordered[:, -1] - (ordered[:, -2] if scores.shape[1] > 1 else 0)
    return best, ordered[:, -1], lead


def language_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = block.column("text")
        buckets, ends = byte_runs(texts)
        starts = np.concatenate(([0], ends[:-1]))
        margins = np.empty((len(texts), model.codes.shape[1]))
        for bit in range(margins.shape[1]):
            running = np.concatenate(([0], np.cumsum(model.evidence[:, bit][buckets])))
            # The root keeps long texts from drowning the loss in a single bit.
            margins[:, bit] = (running[ends] - running[starts]) / np.sqrt(np.maximum(ends - starts, 1))
        best, score, lead = decode(margins, model)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pc.if_else(known, pa.array(model.languages, pa.string()).take(pa.array(best)), UNKNOWN),
             pc.if_else(known, pa.array(score), 0.0), pc.or_(pc.invert(known), pa.array(lead < CLEAR_LEAD))],
            ["doc_id", "lang_pred", "score", "ambiguous"])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous``.

    Reads ``doc_id`` and ``text``; other columns are ignored. Null texts, texts
    without a letter, and all texts if there is no model are ``und`` with score 0,
    and ambiguous. Repeated rows are judged each on their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(True).alias("ambiguous"))
    ship_package(docs.sparkSession)
    return rows.mapInArrow(partial(language_batches, model=model),
                           "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
