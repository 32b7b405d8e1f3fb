"""Language-model scores with stupid backoff.

The score of a word after its context is the share of the context's occurrences in a
corpus that go on with the word. If the whole run of words doesn't occur there, the
context loses its first word and the score is multiplied by ``BACKOFF``. A word that
the corpus lacks has the chance of one word among all.

A text must not vouch for itself, so documents are split in two halves by a hash of
their text, and each half is scored with the counts of the other. Copies are in the
same half.

Documents meet in blocks of bounded size. A block sends the hashes of its runs, once
each, to the tasks that count them, packed by ranges of hashes. Those add up the counts
of all blocks and answer each one with the counts of the other half, in the order in
which it asked. The block then scores its words, and sums them up by document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.wordblocks import Words, mix64, split_words
from sponsorlab.session import checkpointed, ship_package

BACKOFF = 0.4
#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
#: Bits that tell the runs of a range apart. A range holds a few million of them at any size of
#: the corpus, so about one absent run in a million is taken for one that occurs.
KEY_BITS = 42


def half(text: Column) -> Column:
    """0 or 1: the half of the corpus that a text belongs to."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(2)).cast("int")


def word_runs(words: Words, order: int) -> list[np.ndarray]:
    """For every length up to ``order``: the hash of the run that ends at each word, 0 where the
    document has no run of that length yet."""
    names = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
    single = mix64(names)[words.ids] if len(names) else np.zeros(0, np.uint64)
    place = np.arange(len(single)) - np.repeat(words.bounds[:-1], words.counts)
    runs = [single]
    for length in range(2, order + 1):
        last = np.flatnonzero(place >= length - 1)
        longer = np.zeros(len(single), np.uint64)
        longer[last] = mix64(runs[-1][last - 1] * np.uint64(31) + single[last])
        runs.append(longer)
    return runs


def run_keys(runs: list[np.ndarray], range_bits: int) -> np.ndarray:
    """Hashes cut to the bits of their range and ``KEY_BITS`` more."""
    return np.concatenate(runs) >> np.uint64(max(64 - range_bits - KEY_BITS, 0))


def pack(keys: np.ndarray) -> tuple[int, bytes]:
    """Sorted keys as differences, in as few bytes each as the largest one needs."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    width = max((int(steps.max()).bit_length() + 7) // 8, 1)
    return width, steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack(width: int, data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(-1, width)
    padded = np.zeros((len(steps), 8), np.uint8)
    padded[:, :width] = steps
    return np.cumsum(padded.view("<u8").ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """A byte per count; those from 255 on follow in full."""
    return np.minimum(counts, 255).astype(np.uint8).tobytes() + counts[counts >= 255].astype("<u8").tobytes()


def unpack_counts(data: bytes, size: int) -> np.ndarray:
    counts = np.frombuffer(data, np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<u8", offset=size)
    return counts


REQUESTS = "range int, block long, half int, width int, keys binary, counts binary"


def ask_for_counts(table: pa.Table, order: int, range_bits: int) -> pa.Table:
    """The runs of a block and how often it has them, by range of hashes."""
    runs = word_runs(split_words(table["text"].combine_chunks()), order)
    keys, counts = np.unique(run_keys(runs, range_bits), return_counts=True)
    inside = np.uint64(min(KEY_BITS, 64 - range_bits))
    ranges = (keys >> inside).astype(np.int64)
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(ranges)) + 1, [len(keys)])) if len(keys) else [0]
    block, side = table["block"][0].as_py(), table["half"][0].as_py()
    out = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        first = ranges[start]
        width, packed = pack(keys[start:end] - (np.uint64(first) << inside))
        out.append((int(first), block, side, width, packed, pack_counts(counts[start:end])))
    columns = list(zip(*out)) or [[]] * 6
    return pa.table([pa.array(c, t) for c, t in zip(columns, (
        pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
        names=["range", "block", "half", "width", "keys", "counts"])


def answer_with_counts(table: pa.Table) -> pa.Table:
    """For every request of a range, the counts of its runs in the other half."""
    asked = [unpack(width, keys) for width, keys in zip(table["width"].to_pylist(), table["keys"].to_pylist())]
    sizes = np.array([len(keys) for keys in asked])
    sides = np.repeat(table["half"].to_numpy(), sizes)
    counts = np.concatenate([unpack_counts(data, size) for data, size in zip(table["counts"].to_pylist(), sizes)])
    distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.stack([np.bincount(place, np.where(sides == side, counts, 0), len(distinct)) for side in (0, 1)])
    answers = np.split(totals[1 - sides, place].astype(np.int64), np.cumsum(sizes)[:-1])
    return pa.table([table["block"], table["range"], pa.array(sizes, pa.int64()), pa.array(map(pack_counts, answers), pa.binary())],
                    names=["block", "range", "size", "counts"])


SCORES = "doc_id long, half int, n_words long, log_score double, single_words long"


def score_block(docs: pa.Table, answers: pa.Table, order: int, range_bits: int) -> pa.Table:
    """Sums of log scores by document, without the size of the corpus, which
    ``single_words`` of its words have to be divided by."""
    words = split_words(docs["text"].combine_chunks())
    runs = word_runs(words, order)
    _, place = np.unique(run_keys(runs, range_bits), return_inverse=True)
    answers = answers.sort_by("range")
    parts = [unpack_counts(data, size) for data, size in zip(answers["counts"].to_pylist(), answers["size"].to_pylist())]
    counts = (np.concatenate(parts)[place] if parts else np.zeros(0)).astype(float).reshape(order, -1)
    counts[np.stack(runs) == 0] = 0
    scores = np.log(np.maximum(counts[0], 1))
    single = np.ones(len(scores), np.int64)
    for length in range(2, order + 1):
        # The longest run that occurs decides; each one that could have stood there but doesn't occur costs a backoff.
        possible, found = runs[length - 1] != 0, counts[length - 1] > 0
        scores[possible & ~found] += math.log(BACKOFF)
        at = np.flatnonzero(found)
        scores[at] = np.log(counts[length - 1][at] / counts[length - 2][at - 1])
        single[at] = 0
    return pa.table([docs["doc_id"], docs["half"], pa.array(words.counts, pa.int64()), pa.array(words.sums(scores)),
                     pa.array(words.sums(single), pa.int64())], names=["doc_id", "half", "n_words", "log_score", "single_words"])


def backoff_scores(docs: DataFrame, corpus: DataFrame | None = None, order: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the sum of its words' natural log
    scores ``log_score`` and their mean ``mean_log_score``.

    Counts come from all of ``corpus`` if it is given, otherwise from the half of ``docs``
    that the document is not in. Where that holds no words at all, the chance of every
    word is 1 before backoff. Only ``doc_id`` and ``text`` are read. Null and blank texts have no words,
    sum 0 and mean null. Repeated rows are scored each on their own; rows without an id are
    kept. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")]
    if corpus is None:
        rows = docs.select(*columns, half(F.col("text")).alias("half"))
    else:
        rows = docs.select(*columns, F.lit(0).alias("half")).unionByName(
            corpus.select(F.lit(None).cast("long").alias("doc_id"), columns[1], F.lit(1).alias("half")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (2 * BLOCK_BYTES) + 1
    range_bits = max(int(2 * blocks - 1).bit_length(), 1)
    number = F.pmod(F.xxhash64("doc_id", "text", F.lit("block")), F.lit(blocks))
    grouped = rows.select("doc_id", "text", "half", (2 * number + F.col("half")).alias("block")).groupBy("block")
    requests = grouped.applyInArrow(lambda table: ask_for_counts(table, order, range_bits), REQUESTS)
    answers = requests.groupBy("range").applyInArrow(answer_with_counts, "block long, range int, size long, counts binary")
    scored = checkpointed(grouped.cogroup(answers.groupBy("block")).applyInArrow(
        lambda docs, answers: score_block(docs, answers, order, range_bits), SCORES))
    words = {r["half"]: r["n"] for r in scored.groupBy("half").agg(F.sum("n_words").alias("n")).collect()}
    others = F.when(F.col("half") == 0, math.log(words.get(1) or 1)).otherwise(math.log(words.get(0) or 1))
    total = F.col("log_score") - F.col("single_words") * others
    return (scored if corpus is None else scored.filter("half = 0")).select(
        "doc_id", "n_words", total.alias("log_score"), (total / F.nullif("n_words", F.lit(0))).alias("mean_log_score"))
