"""Budgeted clearing of a request log, charged in request order.

Campaign balances couple auctions: a campaign whose balance reaches 0 leaves
every later auction, which changes its neighbours' ranks and prices there.
Instead of replaying requests one by one, the log is cleared in bulk, the wins of
budgeted campaigns are charged in request order, and the requests at which campaigns
run out are the cutoffs of
the next pass, until they stay the same. Every pass settles one more of them at
least, in request order, so the passes end; almost always one suffices, because
a balance only reaches exactly 0 when a price matches it exactly.

Most campaigns are charged in an ordered scan each, streaming through Arrow batches
with the balance carried across batches. One with more wins than a task should see is
charged by running sums: the balance covers all wins up to the first that it can't pay.
Wins dearer than what is left then are out for good, and the same goes on with the
others, until few enough remain for a scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sponsorlab.operators import auction as A
from sponsorlab.operators.ordered import prefix_sums
from sponsorlab.session import checkpointed, ship_package

#: Wins of a campaign that one task charges one after another.
WINS_PER_TASK = 2_000_000

SCAN_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("cand_seq", T.IntegerType()),
    T.StructField("campaign_id", T.StringType()), T.StructField("charged", T.BooleanType()),
    T.StructField("balance_after", T.DoubleType()),
])


def _scan_batches(batches):
    """Charge each win when the balance covers its price; subtract in order."""
    current, balance = None, 0.0
    for batch in batches:
        n = batch.num_rows
        camps = batch.column("campaign_id").to_pylist()
        price = batch.column("price").to_numpy(zero_copy_only=False)
        budget = batch.column("budget").to_numpy(zero_copy_only=False)
        charged = np.zeros(n, dtype=bool)
        after = np.empty(n, dtype=np.float64)
        for i in range(n):
            if camps[i] != current:
                current, balance = camps[i], float(budget[i])
            p = float(price[i])
            if balance >= p:
                balance = balance - p
                charged[i] = True
            after[i] = balance
        yield pa.RecordBatch.from_arrays(
            [batch.column("request_id"), batch.column("cand_seq"), batch.column("campaign_id"),
             pa.array(charged), pa.array(after)],
            names=["request_id", "cand_seq", "campaign_id", "charged", "balance_after"])


def ordered_balance_scan(wins: DataFrame) -> DataFrame:
    """Per budgeted campaign, in (request_id, position) order: charged flag and
    balance after each win. Campaigns are spread over partitions by hash and
    each partition is scanned as a sorted stream."""
    ship_package(wins.sparkSession)
    cols = wins.select("campaign_id", "request_id", "position", "cand_seq", "price", "budget")
    ordered = cols.repartition("campaign_id").sortWithinPartitions("campaign_id", "request_id", "position")
    return ordered.mapInArrow(_scan_batches, SCAN_SCHEMA)


WIN = ["campaign_id", "request_id", "cand_seq"]


def busy_campaigns(wins: DataFrame, wins_per_task: int) -> DataFrame:
    return wins.groupBy("campaign_id").count().filter(F.col("count") > wins_per_task).select("campaign_id")


def charge_by_running_sums(wins: DataFrame, wins_per_task: int) -> DataFrame:
    """The result of ``ordered_balance_scan`` with each campaign spread over many tasks.

    Balances are differences of sums, so their last digits can differ from those of
    one subtraction after another.
    """
    waiting, paid = wins, []
    while not busy_campaigns(waiting, wins_per_task).isEmpty():
        running = checkpointed(prefix_sums(waiting, ["request_id"], ["price"], by=["campaign_id"], tie=["position"]))
        covered = F.col("cum_price") <= F.col("budget")
        paid.append(running.filter(covered).select(*WIN))
        left = running.groupBy("campaign_id").agg(
            (F.max("budget") - F.coalesce(F.max(F.when(covered, F.col("cum_price"))), F.lit(0.0))).alias("left"))
        waiting = checkpointed(running.filter(~covered).join(left, "campaign_id").filter("price <= left").select(
            "campaign_id", "request_id", "position", "cand_seq", "price", F.col("left").alias("budget")))
    charged = ordered_balance_scan(waiting).filter("charged").select(*WIN)
    for part in paid:
        charged = charged.unionByName(part)
    marked = wins.join(charged.withColumn("charged", F.lit(True)), WIN, "left").na.fill(False, ["charged"])
    marked = marked.withColumn("spent", F.when(F.col("charged"), F.col("price")).otherwise(0.0))
    return prefix_sums(marked, ["request_id"], ["spent"], by=["campaign_id"], tie=["position"]).select(
        *SCAN_SCHEMA.names[:-1], (F.col("budget") - F.col("cum_spent")).alias("balance_after"))


def charge_wins(wins: DataFrame, wins_per_task: int = WINS_PER_TASK) -> DataFrame:
    """Charge every win of a budgeted campaign that its balance covers, in (request_id,
    position) order: charged flag and balance after each win. ``wins`` is read several
    times and should be stored."""
    wins = wins.select("campaign_id", "request_id", "position", "cand_seq", "price", "budget")
    busy = checkpointed(busy_campaigns(wins, wins_per_task))
    if busy.isEmpty():
        return ordered_balance_scan(wins)
    return ordered_balance_scan(wins.join(busy, "campaign_id", "left_anti")).unionByName(
        charge_by_running_sums(wins.join(busy, "campaign_id", "left_semi"), wins_per_task))


def _cleared(cands: DataFrame, exclusions: DataFrame, slots: Column) -> DataFrame:
    ex = exclusions.select("campaign_id", F.col("cutoff").alias("__cutoff"))
    live = (cands.join(ex, "campaign_id", "left")
            .filter(F.col("__cutoff").isNull() | (F.col("request_id") <= F.col("__cutoff")))
            .drop("__cutoff"))
    return A.price_ranked(A.rank_ads(live), slots=slots)


def clear_budgeted(cands: DataFrame, budgets: DataFrame, checkpoint=None,
                   wins_per_task: int = WINS_PER_TASK) -> DataFrame:
    """Ledger of every win: charged flag and balance after (null when unlimited).

    ``cands`` holds deduplicated candidates with n_slots; ``budgets`` the
    current budget per campaign (absent = unlimited), floored at 0 here.
    """
    spark = cands.sparkSession
    b = budgets.select("campaign_id", F.greatest(F.col("budget"), F.lit(0.0)).alias("budget"))
    exclusions = b.filter(F.col("budget") <= 0).select("campaign_id", F.lit(-1).cast("bigint").alias("cutoff"))
    exclusions = _materialize(exclusions, checkpoint)
    slots = F.col("n_slots")
    while True:
        wins = _materialize(_cleared(cands, exclusions, slots).join(b, "campaign_id", "left"), checkpoint)
        scan = charge_wins(wins.filter(F.col("budget").isNotNull()), wins_per_task)
        scan = _materialize(scan, checkpoint)
        zero = (scan.filter(F.col("charged") & (F.col("balance_after") <= 0))
                .groupBy("campaign_id").agg(F.min("request_id").alias("cutoff")))
        zero = zero.unionByName(exclusions.filter(F.col("cutoff") < 0))
        z, e = zero.alias("z"), exclusions.alias("e")
        moved = (z.join(e, F.col("z.campaign_id") == F.col("e.campaign_id"), "full_outer")
                 .filter(~F.col("z.cutoff").eqNullSafe(F.col("e.cutoff"))))
        if moved.isEmpty():
            ledger = wins.join(scan.select("request_id", "cand_seq", "charged", "balance_after"),
                               ["request_id", "cand_seq"], "left")
            return ledger.withColumn("charged", F.coalesce(F.col("charged"), F.col("budget").isNull()))
        exclusions = _materialize(zero, checkpoint)


def _materialize(df: DataFrame, checkpoint) -> DataFrame:
    """Cut lineage between passes with a reliable checkpoint (or a caller's writer)."""
    if checkpoint is not None:
        return checkpoint(df)
    return checkpointed(df)
