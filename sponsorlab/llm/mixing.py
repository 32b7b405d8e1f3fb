"""Mixing document sources to target weights.

The words of each source form one long stream, packed into blocks of a fixed
number of words. The mix is a sequence of slots, dealt to output shards of equal
length; every slot takes one block:

1. A pseudo-random permutation of all slots decides where each source's slots
   lie. A shard's source counts are thereby a multinomial draw, made without
   replacement from the targets of the whole mix: the sources' totals meet
   their targets instead of scattering around them.
2. A second permutation, its own for each source and pass, maps a source's slots
   to its blocks. A source that is taken more than once goes through all its
   blocks before any repeats.
3. Slots and blocks meet in a join on source and block number.

Everything follows from a seed and the table, so reruns agree. All steps are
DataFrame operations. A large source is spread over many tasks: running totals
are taken within bounded chunks of documents, then over the chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sponsorlab.session import checkpointed

#: Words of a block, and blocks of an output shard.
BLOCK_WORDS = 64
SHARD_SLOTS = 16_384
#: Tasks that deal the slots, at most.
DEALING_TASKS = 50_000
#: Documents whose running total one task computes.
CHUNK_ROWS = 4_000
#: Rounds of a permutation.
ROUNDS = 12
#: Columns that tell the rows of a mix apart, and those that describe them.
DOCUMENT = ["place", "chunk", "number", "doc_id", "text_key", "size"]
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most_repeats: int) -> DataFrame:
    """The words that each source gives to the mix, from ``source, source_size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words in proportion. No source gives more than
    ``most_repeats`` times its size; the excess is shared again among the others.

    With sources ordered by limit over weight, those that reach their limit come
    first: each does if an equal share by weight of what the ones before it leave
    exceeds the limit. The first that does not sets the level for the rest.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("place", place).withColumn("limit", F.col("source_size") * most_repeats).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("reach", F.col("limit") / F.col("weight"))
    before = everything.orderBy("reach", "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    leveled = ranked.withColumn("level", left / weight_left)
    below = F.when(F.col("reach") >= F.col("level"), F.struct("reach", "place", "level"))
    common = leveled.withColumn("common", F.min(below).over(everything)["level"])
    return common.select("place", "source", "source_size", F.when(
        F.col("reach") < F.col("level"), F.col("limit").cast("double")).otherwise(
        F.col("common") * F.col("weight")).alias("target"))


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Place of ``index`` in a pseudo-random permutation of 0 to ``size - 1``.

    Every round pairs the index with its mirror image about a keyed point, and a
    hash of the pair decides whether the two swap. A round is one-to-one for any
    size, and so is the whole.
    """
    def swap_or_not(x: Column, step: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, step), size) - x, size)
        return F.when(F.xxhash64(key, step, F.greatest(x, mirror)) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), swap_or_not)


def mix_slots(sources: DataFrame) -> DataFrame:
    """All slots of the mix: output ``shard``, ``slot``, source ``place`` and ``block``."""
    # With a number given, Spark doesn't merge the pieces, small as they are, into one task.
    all_slots = sources.agg(F.max("all_slots")).first()[0] or 0
    pieces = F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SHARD_SLOTS))
    pieces = (sources.filter("slots > 0").select("*", F.explode(pieces).alias("piece"))
              .repartition(min(all_slots // SHARD_SLOTS + 1, DEALING_TASKS)))
    first = F.col("piece") * SHARD_SLOTS
    drawn = pieces.select("*", F.explode(F.sequence(
        first, F.least(first + SHARD_SLOTS, F.col("slots")) - 1)).alias("draw"))
    slot = permuted(F.col("first_slot") + F.col("draw"), F.col("all_slots"), F.lit(-1).cast("long"))
    turn = F.floor(F.col("draw") / F.col("blocks"))
    block = permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), F.xxhash64("place", turn))
    return drawn.select(slot.alias("slot"), "place", block.alias("block")).withColumn(
        "shard", F.floor(F.col("slot") / SHARD_SLOTS))


def source_plan(docs: DataFrame, weights: list[int], share: float, most_repeats: int) -> DataFrame:
    """Sources with their targets, blocks and slots; ``docs`` has ``source, size``."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights, share, most_repeats)
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    sources = sources.withColumn("blocks", blocks).withColumn("slots", F.coalesce(F.round(
        F.col("target") * F.col("blocks") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("long"))
    before = Window.partitionBy(F.lit(0)).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return sources.withColumns({
        "first_slot": F.coalesce(F.sum("slots").over(before), F.lit(0)),
        "all_slots": F.sum("slots").over(Window.partitionBy(F.lit(0)))})


def stream_positions(docs: DataFrame) -> DataFrame:
    """``docs`` with the position of each document's first word in the stream of
    its source ``place``, as ``start``. ``place``, ``chunk`` and ``number`` tell rows
    apart, repeated ones too."""
    chunks = max(1, docs.count() // CHUNK_ROWS)
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(chunks)))
    earlier = Window.partitionBy("place").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.groupBy("place", "chunk").agg(F.sum("size").alias("n")).select(
        "place", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    order = Window.partitionBy("place", "chunk").orderBy("doc_id", "size", "text_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (docs.withColumns({"start": F.coalesce(F.sum("size").over(before), F.lit(0)),
                              "number": F.row_number().over(order)})
            .join(offsets, ["place", "chunk"]).withColumn("start", F.col("start") + F.col("offset"))
            .drop("offset"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``text_key``, a hash of the text, of every row."""
    return checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string"),
                                    word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_key")))


def taken_passages(sized: DataFrame, weights: list[int], share: float, most_repeats: int) -> DataFrame:
    """Every document's part of every block, from ``document_sizes``: the columns
    that tell documents apart, ``doc_id, text_key, size``, its source's
    ``source_size`` and ``target``, the words ``first`` to ``last`` (exclusive) of
    the document, how often the mix takes them, ``uses``, and the first output
    ``shard`` that does. A document without words has one empty part."""
    sources = checkpointed(source_plan(sized, weights, share, most_repeats))
    known = sources.select("place", F.col("source").alias("name"), "source_size", "target")
    placed = stream_positions(sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source"))
    numbers = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor(
        (F.col("start") + F.greatest("size", F.lit(1)) - 1) / BLOCK_WORDS))
    parts = placed.withColumn("block", F.explode(numbers))
    uses = mix_slots(sources).groupBy("place", "block").agg(
        F.count("*").alias("uses"), F.min("shard").alias("shard"))
    first = F.greatest(F.col("block") * BLOCK_WORDS - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("start"), F.col("size"))
    # Spark takes the slots, unfolded from a few rows, for a tiny table; a broadcast would grow with the mix.
    return parts.join(uses.hint("merge"), ["place", "block"], "left").select(
        *DOCUMENT, "source_size", "target", first.alias("first"), last.alias("last"),
        F.coalesce("uses", F.lit(0)).alias("uses"), "shard")


def mix_sources(docs: DataFrame, weights: list[int] = (3, 1, 2), share: float = 1.5,
                most_repeats: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its ``size`` in words, ``source_size``
    and ``target`` of its source, ``taken``, the words that the mix takes from
    it, repeats counted, and ``first_shard``, the first output shard with any of
    them (null if there is none).

    Reads ``doc_id``, ``text`` and ``source``; other columns are ignored. Null
    sources are a source of their own, the last. Null and blank texts have size
    zero and give nothing. Repeated rows are documents of their own. Each
    source's total is within one block of its target, and no document is taken
    more than ``most_repeats`` times over. An empty table gives no rows.
    """
    return (taken_passages(document_sizes(docs), list(weights), share, most_repeats)
            .groupBy(*DOCUMENT, "source_size", "target")
            .agg(F.sum((F.col("last") - F.col("first")) * F.col("uses")).cast("long").alias("taken"),
                 F.min(F.when(F.col("last") > F.col("first"), F.col("shard"))).alias("first_shard"))
            .drop("place", "chunk", "number", "text_key"))


def mixed_documents(docs: DataFrame, weights: list[int] = (3, 1, 2), share: float = 1.5,
                    most_repeats: int = 2) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document appears once for each pass over its source that takes any of its
    words. Where the pass takes all, its text is unchanged; otherwise it is the
    words taken, in order, with single spaces between them. ``n_chars``, if there
    is one, follows the text. Null and blank texts have no words to take. Rows that
    repeat both doc_id and text are mixed each on their own; where their other
    columns differ, one row's values stand for all. An empty table stays empty.
    """
    sized = document_sizes(docs)
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"),
                        F.xxhash64("text").alias("own_key"))
    repeated = checkpointed(sized.groupBy("doc_id", "text_key").count().filter("count > 1")
                            .select(F.col("doc_id").alias("again_id"), F.col("text_key").alias("again_key")))
    if repeated.count():
        again = F.col("own_id").eqNullSafe(F.col("again_id")) & (F.col("own_key") == F.col("again_key"))
        keyed = keyed.join(repeated, again, "left_anti").unionByName(
            keyed.join(repeated, again, "left_semi").dropDuplicates(["own_id", "own_key"]))
    passages = taken_passages(sized, list(weights), share, most_repeats).filter("uses > 0 AND last > first")
    passes = (passages.withColumn("turn", F.explode(F.sequence(F.lit(1).cast("long"), F.col("uses"))))
              .groupBy(*DOCUMENT, "turn")
              .agg(F.sum(F.col("last") - F.col("first")).alias("words"),
                   F.sort_array(F.collect_list(F.struct("first", "last"))).alias("parts"))
              .select(F.col("doc_id").alias("mixed_id"), F.col("text_key").alias("mixed_key"), "parts",
                      (F.col("words") == F.col("size")).alias("whole")))
    words = F.regexp_extract_all(F.col("row")["text"], F.lit(WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(
        "all_words", (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int")))), " ")
    joined = keyed.join(passes, F.col("own_id").eqNullSafe(F.col("mixed_id")) & (
        F.col("own_key") == F.col("mixed_key"))).withColumn(
        "all_words", F.when(~F.col("whole"), words))
    text = F.when(F.col("whole"), F.col("row")["text"]).otherwise(cut)
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return joined.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))
