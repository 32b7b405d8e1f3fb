"""Token counts at every word boundary of a document.

A tokenizer whose pieces never cross white space counts a text word by word:
the count after word i is the count after word i - 1 plus the tokens of word i.
The operator stores this running count for the whole document, so that later
questions (how many tokens has the text, where must it be cut to fit a
context window, how many windows does it fill) are look-ups and never encode
the text again. Each distinct word of a block is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.wordblocks import split_words, text_blocks
from sponsorlab.session import ship_package

#: Words encoded in one call of the tokenizer.
ENCODE_WORDS = 50_000
#: Larger blocks repeat more words, so fewer of them need encoding.
BLOCK_BYTES = 24 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def load_tokenizer(definition: str):
    """The tokenizer, without truncation or padding. One thread per task: Spark
    runs as many tasks as there are cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_ends(texts: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Byte offset, within its own text, just after every word."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), "", " ")
    offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
    blank = WHITE_SPACE[np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    return ends - np.repeat(offsets[:-1] - offsets[0], np.diff(bounds))


def count_batches(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition)
    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        texts = block.column("text")
        words = split_words(texts)
        tokens = np.empty(len(words.vocabulary), np.int64)
        for start in range(0, len(tokens), ENCODE_WORDS):
            part = words.vocabulary.slice(start, ENCODE_WORDS).to_pylist()
            tokens[start:start + len(part)] = [
                len(e) for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        running = np.concatenate(([0], np.cumsum(tokens[words.ids])))
        running = running[1:] - np.repeat(running[words.bounds[:-1]], words.counts)
        offsets = pa.array(words.bounds, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"),
             pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()),
             pa.ListArray.from_arrays(offsets, pa.array(word_ends(texts, words.bounds), pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(running, pa.int32()))],
            ["doc_id", "n_bytes", "word_ends", "prefix_tokens"])


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` and two arrays with an
    entry per word, ``word_ends`` (byte offset after the word) and
    ``prefix_tokens`` (tokens of the text up to there).

    ``tokenizer_path`` names a definition for the tokenizers library, read once
    on Spark's driver. It must drop white space, as word-level BPE does. Special
    strings inside a text are handled as the definition says; none are added.

    A null text counts as empty: zero bytes and empty arrays. Repeated rows are
    counted each on their own; columns other than doc_id and text are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(count_batches, definition=definition),
        "doc_id long, n_bytes long, word_ends array<int>, prefix_tokens array<int>")


def total_tokens() -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at("prefix_tokens", F.lit(-1)), F.lit(0)).cast("long")


def bytes_within(budget: int) -> Column:
    """Length in bytes of the longest run of whole words, from the start of the
    text, that takes at most ``budget`` tokens."""
    fitting = F.size(F.filter("prefix_tokens", lambda tokens: tokens <= budget))
    return F.when(fitting > 0, F.element_at("word_ends", fitting)).otherwise(0).cast("long")
