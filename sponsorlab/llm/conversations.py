"""Repairing chats so that roles alternate and no turn is blank, copied or cut off.

A chat is in order if it is empty or has an optional system turn, then user and
assistant in turn, ending with the assistant. Every turn is kept, deleted or given
another role, and empty turns may be put anywhere; each edit has a price, and the
cheapest edits win. Iterative-deepening A* finds them: a depth-first search tries the
edits in alphabetical order within a limit of cost, which rises until a path gets
through, so the first path is also the first by alphabet. A table keeps, for every
place and role before it, the least cost that failed searches have left possible.

The search sees one letter for each turn, not the text. Texts are read again, in the
order of the chat, to carry out the edits; no task holds more than a batch of them.
A chat is searched in one task, which takes about 40 bytes for each of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sponsorlab.session import ship_package

DELETE, INSERT, KEEP, CHANGE = "DIKR"
DELETE_COST, INSERT_COST, CHANGE_COST = 4, 3, 3
#: Added for a turn that stays although its text is cut off.
TRUNCATED_COST = 3
#: Faults of a turn; the first that applies counts.
BLANK, DUPLICATE, TRUNCATED = "bdt"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: By the role before (none at the start): the role that an edit gives a turn, and all that may follow.
NEXT_ROLE = {"": "u", "s": "u", "u": "a", "a": "u"}
ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}
#: A chat may end here.
COMPLETE = ("", "a")
#: Turns that a search crosses at most before it meets places whose cost is known.
STRETCH = 64
#: Turns of a chat whose edits are remembered.
KEPT_TURNS = 24


class EditSearch:
    """The cheapest edits of a chat from its roles' first letters and its faults,
    a letter per turn each."""

    def __init__(self, roles: str, faults: str):
        self.roles, self.faults = roles, faults
        forced = [0]
        for fault in reversed(faults):
            forced.append(forced[-1] + {BLANK: DELETE_COST, DUPLICATE: DELETE_COST, TRUNCATED: TRUNCATED_COST}.get(fault, 0))
        #: What the faults from each place on cost at least.
        self.forced = forced[::-1]
        #: The least cost from each place on that is still possible, by the role before.
        self.least = {before: self.forced.copy() for before in ALLOWED}
        self.solved = {before: bytearray(len(roles) + 1) for before in ALLOWED}
        for before in COMPLETE:
            self.solved[before][-1] = True

    def edits(self, place: int, before: str) -> Iterator[tuple[str, int, int, str]]:
        """Possible edits in alphabetical order: letter, cost, and where they lead."""
        given = NEXT_ROLE[before]
        if place == len(self.roles):
            yield INSERT, INSERT_COST, place, given
            return
        role, fault = self.roles[place], self.faults[place]
        yield DELETE, DELETE_COST, place + 1, before
        yield INSERT, INSERT_COST, place, given
        if fault not in (BLANK, DUPLICATE):
            kept = TRUNCATED_COST if fault == TRUNCATED else 0
            if role in ALLOWED[before]:
                yield KEEP, kept, place + 1, role
            yield CHANGE, kept + CHANGE_COST, place + 1, given

    def within(self, place: int, before: str, limit: int) -> bool:
        """Whether some edits from here on cost at most ``limit``, which must not be more
        than the cheapest ones do."""
        least = self.least[before]
        if least[place] > limit:
            return False
        if self.solved[before][place]:
            return True
        rest = []
        for _, cost, after, role in self.edits(place, before):
            if self.within(after, role, limit - cost):
                least[place] = limit
                self.solved[before][place] = True
                return True
            rest.append(cost + self.least[role][after])
        least[place] = min(rest)
        return False

    def solve(self, place: int, before: str) -> int:
        """The cost of the cheapest edits from here on: raise the limit until there are some."""
        while not self.within(place, before, self.least[before][place]):
            pass
        return self.least[before][place]

    def cheapest(self) -> tuple[int, str]:
        """Cost and letters of the cheapest edits, the first by alphabet if several are."""
        # Long chats are solved from their end, so that no search runs deep. All edits of a
        # stretch lead to the next one, so what roles cost there is due before it, too.
        for place in range(len(self.roles) // STRETCH * STRETCH, 0, -STRETCH):
            due = min(self.solve(place, before) for before in ALLOWED) - self.forced[place]
            for least in self.least.values():
                least[place - STRETCH:place] = [cost + due for cost in self.forced[place - STRETCH:place]]
        cost = left = self.solve(0, "")
        place, before, letters = 0, "", []
        while place < len(self.roles) or before not in COMPLETE:
            for letter, price, after, role in self.edits(place, before):
                if self.within(after, role, left - price):
                    letters.append(letter)
                    place, before, left = after, role, left - price
                    break
        return cost, "".join(letters)


@lru_cache(maxsize=100_000)
def short_edits(roles: str, faults: str) -> tuple[int, str]:
    return EditSearch(roles, faults).cheapest()


class Chat:
    """What is known of a chat while its turns pass by."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.roles, self.faults = bytearray(), bytearray()
        self.first = self.last = None
        self.numbers = 0

    def add(self, turn: int | None, role: str, fault: str) -> None:
        self.roles += role.encode()
        self.faults += fault.encode()
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1

    def report(self) -> dict:
        roles, faults = self.roles.decode(), self.faults.decode()
        cost, edits = short_edits(roles, faults) if len(roles) <= KEPT_TURNS else EditSearch(roles, faults).cheapest()
        return {"conv_id": self.conv_id, "gaps": self.last - self.first + 1 - self.numbers if self.numbers else 0,
                "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                "cost": cost, "audit": edits}


def keyed(turns: DataFrame) -> DataFrame:
    """The columns of a chat without nulls in role and text, and a key of both."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("turn_key", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def find_repairs(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its faults and the edits that repair it:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate`` (role and text as in an earlier turn), ``truncated`` (no
      full stop, question or exclamation mark at the end): turns by their first fault;
    * ``illegal``: neighbours whose roles don't follow each other;
    * ``cost`` and ``audit``: a letter per edit in order: D deletes a turn, I puts in an
      empty one, K keeps a turn, R keeps it in another role.

    Reads ``conv_id, turn, role, text``; other columns are ignored. Turns are taken by
    number, null first, and by a hash of role and text where several share it. Null
    texts are blank; null and unknown roles have to be changed. Rows without a conv_id
    form a chat. An empty table gives no rows.
    """
    letter = F.substring("role", 1, 1)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = keyed(turns).select(
        "conv_id", "turn", "turn_key", F.when(letter.isin(*ROLES), letter).otherwise("-").alias("role"),
        F.when(last == "", BLANK).when(~last.isin(*".!?"), TRUNCATED).otherwise("-").alias("fault"))
    copies = Window.partitionBy("conv_id", "turn_key").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(copies) > 1).withColumn(
        "fault", F.when(F.col("copy") & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault")))
    schema = T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType)] + [
        T.StructField(name, T.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
        T.StructField("audit", T.StringType())])
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat = None
        for batch in batches:
            done = []
            for conv_id, turn, role, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if chat is None or conv_id != chat.conv_id:
                    if chat is not None:
                        done.append(chat.report())
                    chat = Chat(conv_id)
                chat.add(turn, role, fault)
            yield pa.RecordBatch.from_pylist(done, arrow)
        if chat is not None:
            yield pa.RecordBatch.from_pylist([chat.report()], arrow)

    ship_package(turns.sparkSession)
    return rows.sortWithinPartitions("conv_id", "turn", "turn_key").select("conv_id", "turn", "role", "fault").mapInArrow(
        search, schema)


def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Carry out the edits that precede each chat: lists of (conv_id, role, text), and
    (conv_id, None, None) at the end of every chat."""
    conv_id, edits, place, before = None, None, 0, ""

    def empty_turns(out: list[tuple]) -> None:
        nonlocal place, before
        while place < len(edits) and edits[place] == INSERT:
            before = NEXT_ROLE[before]
            out.append((conv_id, ROLES[before], ""))
            place += 1

    for batch in batches:
        out: list[tuple] = []
        for new_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                if edits is not None:
                    empty_turns(out)
                    out.append((conv_id, None, None))
                conv_id, edits, place, before = new_id, audit, 0, ""
                continue
            empty_turns(out)
            if edits[place] == KEEP:
                before = role[0]
                out.append((conv_id, role, text))
            elif edits[place] == CHANGE:
                before = NEXT_ROLE[before]
                out.append((conv_id, ROLES[before], text))
            place += 1
        yield out
    if edits is not None:
        out = []
        empty_turns(out)
        yield [*out, (conv_id, None, None)]


def with_edits(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Chats in order, each with its edits in a row before the turns."""
    rows = keyed(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "turn_key", "role", "text")
    edits = repairs.select("conv_id", "audit")
    return edits.unionByName(rows, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), "turn", "turn_key").select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after repair: ``conv_id, turn, role, text`` with turns counted from 0.
    ``repairs`` comes from ``find_repairs`` on the same turns."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("turn", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for rows in edited(batches):
            out = []
            for conv_id, role, text in rows:
                if role is None:
                    number = 0
                    continue
                out.append({"conv_id": conv_id, "turn": number, "role": role, "text": text})
                number += 1
            yield pa.RecordBatch.from_pylist(out, arrow)

    ship_package(turns.sparkSession)
    return with_edits(turns, repairs).mapInArrow(repair, schema)


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, a hash of the repaired chat written as lines of
    role, colon and text. It tells whether two runs or copies of a chat agree."""
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running, separator = hashlib.sha256(), ""
        for rows in edited(batches):
            out = []
            for conv_id, role, text in rows:
                if role is None:
                    out.append({"conv_id": conv_id, "repaired_sha256": running.hexdigest()})
                    running, separator = hashlib.sha256(), ""
                    continue
                running.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            yield pa.RecordBatch.from_pylist(out, arrow)

    ship_package(turns.sparkSession)
    return with_edits(turns, repairs).mapInArrow(digest, schema)
