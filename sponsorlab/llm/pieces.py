"""Encoding texts with a SentencePiece BPE model, and decoding the ids.

BPE merges the best-ranked pair of neighbours again and again. Its result has a
property that allows a faster way: a sequence of pieces is the encoding of a text
exactly if every two neighbours, put together and merged anew, come out as the same
two pieces. No merge then crosses a border, whatever else the text holds.

So a text is read from the left. At each position the longest piece is tried
first, then the shorter ones, until one fits the piece before it. If none fits,
the piece before is taken back, and a bit marks the position as failed: pieces up
to a position have only one encoding, so no later attempt can get further there.
An Aho-Corasick automaton finds the longest piece at every position in one pass.
"""

from __future__ import annotations

import codecs
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sponsorlab.session import ship_package

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
#: Ways to cut a text into parts that are encoded on their own, finest first. A model
#: takes the first one that cuts none of its pieces: spaces go with what follows them,
#: and letters of alphabets are apart from digits and signs.
LETTERS = r"A-Za-zÀ-῿"
PARTS = [rf" *[{LETTERS}]+| *[^ {LETTERS}\n\t]+| +|[\n\t]", r" *[^ ]+| +", r"(?s).+"]
#: Parts of at most this many characters are remembered, and so many of them.
KEPT_LENGTH, KEPT_PARTS = 48, 400_000
#: Pairs of neighbours whose fit is remembered.
KEPT_PAIRS = 500_000
#: Bytes of text and ids that are handed to Spark at once.
BATCH_BYTES = 8 << 20


class PieceModel:
    """The vocabulary of a model, with spaces as such, and the encodings of the parts met so far."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        if library.normalize(" a \N{LATIN SMALL LIGATURE FI}") != f"{SPACE}{SPACE}a{SPACE}\N{LATIN SMALL LIGATURE FI}":
            raise ValueError("only models that leave texts as they are and put a space before them are supported")
        size = library.get_piece_size()
        self.names = [library.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        self.unknown = library.unk_id()
        control = [library.is_control(i) for i in range(size)]
        self.bytes = {int(self.names[i][1:-1], 16): i for i in range(size) if library.is_byte(i)}
        special = {i for i in range(size) if control[i] or i == self.unknown or library.is_byte(i)}
        ids = {name: i for i, name in enumerate(self.names) if i not in special}
        self.costs = {name: -library.get_score(i) for name, i in ids.items()}
        self.parts = next(cut for cut in map(re.compile, PARTS) if all(cut.fullmatch(name) for name in ids))

        self.surfaces = [b"" if control[i] else name.encode() for i, name in enumerate(self.names)]
        self.surfaces[self.unknown] = " \N{DOUBLE QUESTION MARK} ".encode()
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.control = np.array(control)
        self.spaced = np.array([i not in special and name.startswith(" ") for i, name in enumerate(self.names)])

        # A piece that merging never yields is in no encoding.
        self.automaton = ahocorasick.Automaton()
        for name, i in ids.items():
            if self.merge(name) == [name]:
                self.automaton.add_word(name, i)
        self.automaton.make_automaton()
        # The entry after the last piece is a character that has none.
        self.other = size
        self.lengths = [len(name) for name in self.names] + [1]
        self.shorter: list[int | None] = [None] * (size + 1)
        for name in self.automaton.keys():
            self.shorter[ids[name]] = next(
                (ids[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in self.automaton), None)
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text: join the two neighbours with the best score,
        the leftmost ones if several have it, while any two form a piece."""
        pieces, costs = list(text), self.costs
        never = float("inf")
        joined = [costs.get(a + b, never) for a, b in zip(pieces, pieces[1:])]
        while joined and (best := min(joined)) < never:
            at = joined.index(best)
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = costs.get(pieces[at - 1] + pieces[at], never)
            if at < len(joined):
                joined[at] = costs.get(pieces[at] + pieces[at + 1], never)
        return pieces

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces may stand beside each other."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        names = [self.names[i] for i in (left, right) if i != self.other]
        fits = self.pairs[left << 32 | right] = len(names) < 2 or self.merge("".join(names)) == names
        return fits

    def split(self, part: str) -> list[int]:
        """The pieces of a part."""
        lengths, shorter, pairs = self.lengths, self.shorter, self.pairs
        longest = [self.other] * len(part)
        for last, piece in self.automaton.iter(part):
            # Matches come by their end, so the last one from a start is the longest.
            longest[last + 1 - lengths[piece]] = piece
        if len(part) == lengths[longest[0]]:
            return longest[:1]
        failed = bytearray(len(part) // 8 + 1)
        pieces: list[int] = []
        before, at, piece = self.other, 0, longest[0]
        while True:
            end = at + lengths[piece]
            if not failed[end >> 3] >> (end & 7) & 1:
                fits = pairs.get(before << 32 | piece)
                if fits or fits is None and self.fit(before, piece):
                    pieces.append(piece)
                    if end == len(part):
                        return pieces
                    before, at, piece = piece, end, longest[end]
                    continue
            piece = shorter[piece]
            while piece is None:
                failed[at >> 3] |= 1 << (at & 7)
                last = pieces.pop()
                before = pieces[-1] if pieces else self.other
                at -= lengths[last]
                piece = shorter[last]

    def encode_part(self, part: str) -> bytes:
        ids, at = [], 0
        for piece in self.split(part):
            if piece != self.other:
                ids.append(piece)
            elif self.bytes:
                ids += [self.bytes[value] for value in part[at].encode()]
            else:
                ids.append(self.unknown)
            at += self.lengths[piece]
        coded = struct.pack(f"<{len(ids)}I", *ids)
        if len(part) <= KEPT_LENGTH:
            if len(self.known) >= KEPT_PARTS:
                self.known.clear()
            self.known[part] = coded
        return coded

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers, between those of begin and end."""
        known, coded = self.known, [self.begin]
        if text:
            for part in self.parts.findall(" " + text.replace(SPACE, " ")):
                coded.append(known.get(part) or self.encode_part(part))
        coded.append(self.end)
        return b"".join(coded)

    def decode(self, tokens: bytes) -> str:
        ids = np.frombuffer(tokens, "<u4")
        ids = ids[~self.control[ids]]
        text = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        return text[int(len(ids) > 0 and self.spaced[ids[0]]):].decode("utf-8", "sponsorlab_byte_by_byte")


def replace_bytes(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for every byte that is not part of a character."""
    return "\N{REPLACEMENT CHARACTER}" * (error.end - error.start), error.end


codecs.register_error("sponsorlab_byte_by_byte", replace_bytes)


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def add_values(batches: Iterator[pa.RecordBatch], model: bytes, method: str, field: pa.Field, keep: int
               ) -> Iterator[pa.RecordBatch]:
    """Apply a method of the model to the last column. Its results follow the first
    ``keep`` columns, in batches of bounded size."""
    convert = getattr(load_model(model), method)
    for batch in batches:
        start, size, values = 0, 0, []
        for row, value in enumerate(batch.columns[-1]):
            values.append(convert(value.as_py()))
            size += len(values[-1])
            if size > BATCH_BYTES or row == batch.num_rows - 1:
                kept = [column.slice(start, len(values)) for column in batch.columns[:keep]]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(values, field.type)], [*batch.schema.names[:keep], field.name])
                start, size, values = row + 1, 0, []


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id`` and ``tokens``, its ids as little-endian
    32-bit integers with the model's ids for begin and end around them.

    ``model_path`` names a SentencePiece BPE model, read once on Spark's driver. It
    must leave texts as they are but for a space put before them. Whole texts are
    encoded; a null or empty one has only begin and end. Special strings in a text are
    ordinary text. Repeated rows are encoded each on their own; other columns are
    ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(
        partial(add_values, model=read_model(model_path), method="encode", field=pa.field("tokens", pa.binary()), keep=1),
        "doc_id long, tokens binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, tokens`` as given, from ``encode_pieces`` or elsewhere, and the ``text``
    that the tokens stand for.

    Begin and end leave no trace, and the space put before a text is taken away.
    Bytes that form no character become one replacement character each. Null tokens
    become empty ones.
    """
    ship_package(encoded.sparkSession)
    tokens = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("tokens", F.lit(b"")).alias("tokens"))
    return tokens.mapInArrow(
        partial(add_values, model=read_model(model_path), method="decode", field=pa.field("text", pa.string()), keep=2),
        "doc_id long, tokens binary, text string")
