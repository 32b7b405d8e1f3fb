"""Quality rules that measure how much of a document repeats itself.

For several n-gram lengths, a rolling hash gives every word window of a
document a 64-bit key. Windows whose key occurs twice or more in the same
document are duplicated; the characters that the copies cover, and those of
repeated lines, are compared with the length of the text. Boilerplate, loops
and keyword lists score high, prose scores near zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.wordblocks import Words, mix64, split_words, text_blocks
from sponsorlab.session import ship_package

#: Largest share of a text's characters that may lie inside later copies of an
#: earlier n-gram, by n-gram length. Short n-grams also repeat in plain prose,
#: so they get more room.
NGRAM_LIMITS = {3: 0.40, 5: 0.35, 10: 0.30}
#: Largest share of characters inside lines that repeat an earlier line.
LINE_LIMIT = 0.30
#: Words of the windows whose repetition the base rule counts.
BASE_WINDOW = 3
#: Fewest words of a document worth keeping.
MIN_WORDS = 50
#: Largest percentage of words inside repeated three-word windows.
MAX_REPEAT_PERCENT = 50

SYMBOLS = r"[#*$%&|<>]"
ROLLING_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(word_keys: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length n, the polynomial hash of every window of n words.

    One prefix sum of ``key[i] * base**i`` serves all lengths: the difference
    of two prefixes, divided by ``base**start``, does not depend on where the
    window stands. All arithmetic is modulo 2**64, where an odd base has an inverse.
    """
    powers = np.full(len(word_keys), np.uint64(ROLLING_BASE))
    inverses = np.full(len(word_keys), np.uint64(pow(ROLLING_BASE, -1, 2**64)))
    if len(word_keys):
        powers[0] = inverses[0] = 1
    powers, inverses = np.cumprod(powers), np.cumprod(inverses)
    prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word_keys * powers)))
    for n in lengths:
        windows = max(len(word_keys) - n + 1, 0)
        yield n, (prefix[n:n + windows] - prefix[:windows]) * inverses[:windows]


def duplicated_windows(documents: np.ndarray, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the n-word windows that their document has twice or
    more, and whether an equal window stands earlier in the document."""
    starts = np.flatnonzero(documents[:len(hashes)] == documents[n - 1:n - 1 + len(hashes)])
    keys = hashes[starts] ^ mix64(documents[starts])
    order = np.argsort(keys)
    changes = np.flatnonzero(np.diff(keys[order])) + 1
    firsts = np.concatenate((np.zeros(min(len(keys), 1), np.int64), changes))
    sizes = np.diff(np.append(firsts, len(keys)))
    later = np.ones(len(keys), bool)
    if len(firsts):
        later[np.minimum.reduceat(order, firsts)] = False
    repeated = np.zeros(len(keys), bool)
    repeated[order] = np.repeat(sizes > 1, sizes)
    return starts[repeated], later[repeated]


def covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """True for every word inside one of the n-word windows."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + n, 1)
    return np.cumsum(edges[:-1]) > 0


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per document, the number of lines with a word that equal an earlier
    line, and the characters of such lines without white space at the ends."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.string()), ""), "\n")
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = lists.flatten().dictionary_encode()
    lengths = pc.utf8_length(pc.ascii_trim_whitespace(coded.dictionary)).to_numpy(zero_copy_only=False)
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    keys = owners * max(len(lengths), 1) + ids
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    later &= lengths[ids] > 0
    owners, ids = owners[later], ids[later]
    return (np.bincount(owners, minlength=len(texts)),
            np.bincount(owners, weights=lengths[ids], minlength=len(texts)).astype(np.int64))


def measure_block(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measures of a block of texts, one value per text."""
    words = split_words(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)[words.ids]
    symbols = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy(zero_copy_only=False)[words.ids]
    out = {"n_words": words.counts, "word_chars": words.sums(lengths), "n_symbols": words.sums(symbols)}
    out["n_dup_lines"], out["dup_line_chars"] = repeated_lines(texts)
    documents = words.documents
    for n, hashes in rolling_hashes(mix64(words.ids), list(NGRAM_LIMITS)):
        starts, later = duplicated_windows(documents, n, hashes)
        out[f"copied_{n}gram_chars"] = words.sums(lengths * covered(starts[later], n, len(lengths)))
        if n == BASE_WINDOW:
            out["n_repeat_words"] = words.sums(covered(starts, n, len(lengths)).astype(np.int64))
    return out


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars",
            *(f"copied_{n}gram_chars" for n in NGRAM_LIMITS)]


def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        found = measure_block(block.column("text"))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["doc_id", *MEASURES])


def repetition_coverage(docs: DataFrame) -> DataFrame:
    """One row per document with its repetition measures and the verdict.

    Reads ``doc_id`` and ``text``; other columns are ignored, whatever their
    names. A null, empty or blank text has no words, measures zero everywhere
    and fails the base rule. Repeated rows are measured each on their own.

    ``base_failed`` marks texts that are too short or mostly repeated
    three-word windows. ``kept`` is true for the others if neither the later
    copies of n-grams, for any length, nor repeated lines cover more of the
    text than their limit.
    """
    ship_package(docs.sparkSession)
    schema = ", ".join(["doc_id long", *(f"{m} long" for m in MEASURES)])
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure_batches, schema)
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    within = F.col("dup_line_chars") <= LINE_LIMIT * F.col("word_chars")
    for n, limit in NGRAM_LIMITS.items():
        within &= F.col(f"copied_{n}gram_chars") <= limit * F.col("word_chars")
    return found.withColumns({"base_failed": base_failed, "kept": ~base_failed & within})
