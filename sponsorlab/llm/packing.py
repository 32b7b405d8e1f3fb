"""Token ids packed into training sequences of equal length.

Documents are encoded and cut into pieces of at most a sequence's length. Pieces
are packed best-fit decreasing: the longest first, each into the row with the
least room that still holds it. A segment tree over the possible amounts of room
finds that row in logarithmic time.

Every task packs its documents in blocks of bounded size, so nothing is shuffled
and only the last rows of a block stay partly empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlab.llm.token_counts import ENCODE_WORDS, load_tokenizer
from sponsorlab.llm.wordblocks import split_words, text_blocks
from sponsorlab.session import ship_package

#: Rows of the id matrix that are handed to Spark at once.
BATCH_ROWS = 512
#: Bytes of text packed together. Larger blocks repeat more words, so fewer need encoding.
BLOCK_BYTES = 16 << 20


class OpenRows:
    """Rows with room left, by the amount. A node of the tree counts the rows below it."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node //= 2

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The row with the least room from ``size`` on, and its room."""
        node = size + self.leaves
        while not self.tree[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of indices into ``sizes``, each with a sum of at most ``length``."""
    packed: list[list[int]] = []
    open_rows = OpenRows(length)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        row, room = open_rows.take(size) or (len(packed), length)
        if row == len(packed):
            packed.append([])
        packed[row].append(item)
        if room > size:
            open_rows.add(row, room - size)
    return packed


def word_parts(vocabulary: pa.Array, tokenizer) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts whose tokens in a row are those of the words: the distinct texts, the
    texts of all words, and how many each word has.

    Words of letters only lose a period or comma at their end, which becomes a text
    of its own, and take ASCII letters in lower case, each if the tokenizer does so,
    too. Fewer texts are left to encode. Other words stay whole.
    """
    def apart(mark: str) -> bool:
        return len(tokenizer.pre_tokenizer.pre_tokenize_str("a" + mark)) == 2 if tokenizer.pre_tokenizer else False

    marks = "".join(filter(apart, ".,"))
    cut = pc.match_substring_regex(vocabulary, rf"^\pL+[{marks}]$") if marks else pa.array(np.zeros(len(vocabulary), bool))
    shorter = pc.if_else(cut, pc.utf8_slice_codeunits(vocabulary, 0, -1), vocabulary)
    if tokenizer.normalizer and tokenizer.normalizer.normalize_str("A") == "a":
        shorter = pc.if_else(pc.match_substring_regex(shorter, r"^\pL+$"), pc.ascii_lower(shorter), shorter)
    ends = pc.utf8_slice_codeunits(vocabulary.filter(cut), -1)
    coded = pa.concat_arrays([shorter, ends]).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    after = np.flatnonzero(cut.to_numpy(zero_copy_only=False)) + 1
    return coded.dictionary, np.insert(codes[:len(vocabulary)], after, codes[len(vocabulary):]), 1 + np.bincount(
        after - 1, minlength=len(vocabulary))


def picked_runs(values: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """``values`` are runs of the given ``sizes``; those at ``picks``, in a row."""
    starts, counts = (np.cumsum(sizes) - sizes)[picks], sizes[picks]
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(counts.sum())]


def encode_block(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text's ids begin and end.
    Each distinct part of a word is encoded once."""
    words = split_words(texts)
    distinct, parts, n_parts = word_parts(words.vocabulary, tokenizer)
    encoded = [np.zeros(0, np.int32)]
    sizes = np.zeros(len(distinct), np.int64)
    for start in range(0, len(distinct), ENCODE_WORDS):
        found = tokenizer.encode_batch_fast(distinct.slice(start, ENCODE_WORDS).to_pylist(), add_special_tokens=False)
        sizes[start:start + len(found)] = np.fromiter(map(len, found), np.int64)
        # One list of ids at a time: many at once keep Python's garbage collector busy.
        encoded.append(np.fromiter(chain.from_iterable(e.ids for e in found), np.int32))
    of_words = picked_runs(np.concatenate(encoded), sizes, parts)
    firsts = np.cumsum(n_parts) - n_parts
    sizes = np.add.reduceat(sizes[parts], firsts) if len(parts) else np.zeros(0, np.int64)
    ends = np.concatenate(([0], np.cumsum(sizes[words.ids])))
    return picked_runs(of_words, sizes, words.ids), ends[words.bounds]


def pack_batches(batches: Iterator[pa.RecordBatch], definition: str, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(definition)
    width = np.dtype("<u2") if tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
    for block in text_blocks(batches, block_bytes=BLOCK_BYTES):
        ids, bounds = encode_block(block.column("text"), tokenizer)
        pieces = -(-np.diff(bounds) // length)
        docs = np.repeat(np.arange(block.num_rows), pieces)
        offsets = (np.arange(len(docs)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
        starts = bounds[docs] + offsets
        sizes = np.minimum(bounds[docs + 1] - starts, length)
        doc_ids = block.column("doc_id").to_pylist()
        rows = best_fit(sizes, length)
        for first in range(0, len(rows), BATCH_ROWS):
            out = []
            for row in rows[first:first + BATCH_ROWS]:
                tokens, positions = np.zeros(length, width), np.zeros(length, "<u4")
                ends = [0]
                for piece in row:
                    start, size = starts[piece], int(sizes[piece])
                    tokens[ends[-1]:ends[-1] + size] = ids[start:start + size]
                    positions[ends[-1]:ends[-1] + size] = np.arange(size)
                    ends.append(ends[-1] + size)
                out.append({"doc_ids": [doc_ids[docs[p]] for p in row], "doc_offsets": offsets[row].tolist(),
                            "segment_ends": ends, "tokens": tokens.tobytes(), "positions": positions.tobytes()})
            yield pa.RecordBatch.from_pylist(out, PACKED)


PACKED = pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64())),
                    ("segment_ends", pa.list_(pa.int32())), ("tokens", pa.binary()), ("positions", pa.binary())])


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int = 2048) -> DataFrame:
    """One row per training sequence of ``length`` tokens:

    * ``tokens``: a row of the id matrix, little-endian, two bytes per id (four if
      the vocabulary has over 65,536 entries), filled up with zeros;
    * ``positions``: four bytes per token, starting again from 0 with every segment;
    * ``segment_ends``: cumulative segment lengths, beginning with 0;
    * ``doc_ids`` and ``doc_offsets``: the document of each segment, and how many of
      its tokens come before.

    Every token of every text is in exactly one sequence. Null and blank texts have
    none. Repeated rows are packed each on their own; other columns are ignored; an
    empty table gives no rows. ``tokenizer_path`` is as for ``prefix_token_counts``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(pack_batches, definition=definition, length=length),
        "doc_ids array<long>, doc_offsets array<long>, segment_ends array<int>, tokens binary, positions binary")
