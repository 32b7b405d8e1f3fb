"""Documents as flat word arrays.

Python stages of the text operators see a partition as Arrow batches. These
helpers cut the batches into blocks of bounded text size and turn each block
into NumPy arrays over all its words, so that the operators work on whole
blocks at once instead of looping over words.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once by one task.
BLOCK_BYTES = 8 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``block_bytes`` of text.

    A single longer document is a block of its own.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // block_bytes
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]))
        for start, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(int(start), int(end - start))


@dataclass
class Words:
    """All words of a block: ``ids`` index ``vocabulary``; document ``d`` has
    words ``bounds[d]`` to ``bounds[d + 1]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def documents(self) -> np.ndarray:
        """The document index of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per document, the sum of a value given for every word."""
        running = np.concatenate(([0], np.cumsum(values)))
        return running[self.bounds[1:]] - running[self.bounds[:-1]]


def split_words(texts: pa.Array) -> Words:
    """Words of every text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    pieces = lists.flatten()
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    filled = pc.greater(pc.binary_length(pieces), 0)
    owners = owners[filled.to_numpy(zero_copy_only=False)]
    coded = pieces.filter(filled).dictionary_encode()
    bounds = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=len(texts)))))
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread integers over 64 bits (the finalizer of the splitmix64 generator)."""
    x = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
