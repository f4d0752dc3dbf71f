"""Transfers out paired with the transfers in that they most likely became.

An out and an in of one amount fit when the in is requested at the same time
or later, within the longest gap, and on another account. Fitting pairs are
taken by rising gap, each transfer once. Doing that one pair after the other
would be slow. But a pair whose two transfers are each other's nearest is taken
whatever happens elsewhere, so all such pairs are taken together, round after
round, until no pair fits.

A transfer's nearest partner comes from running windows, never from a list of
all pairs. Their partitions hold one amount and two gaps of time, so that a
popular amount is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from saldo.storage import Workspace, stored

_TRANSFER = "id", "account_id", "amount", "at"


def _nearest(rows: DataFrame, partners: DataFrame, gap: int) -> DataFrame:
    """``id`` and ``partner`` of each row: the partner with the latest ``at`` up to its own, by ``gap`` at most.

    Partners have the same amount and another account; of equal times, the
    smaller id counts. Rows without a partner are left out.
    """
    slot = F.floor(F.col("at") / gap)
    partner = F.struct("at", "id", "account_id")
    near = partners.select(*_TRANSFER, F.explode(F.array(slot, slot + 1)).alias("slot"), partner.alias("last"))
    both = near.unionByName(rows.select(*_TRANSFER, slot.alias("slot")), allowMissingColumns=True)
    order = W.partitionBy("amount", "slot").orderBy("at", F.col("last").isNull(), F.desc("id"))
    so_far, before = order.rowsBetween(W.unboundedPreceding, 0), order.rowsBetween(W.unboundedPreceding, -1)

    # The latest partner, and behind it the latest one of another account.
    both = both.withColumn("previous", F.last("last", ignorenulls=True).over(before))
    turns = F.col("last").isNotNull() & (F.col("previous.account_id") != F.col("account_id"))
    both = both.withColumn("other", F.when(turns, F.col("previous")))
    both = both.withColumn("other", F.last("other", ignorenulls=True).over(so_far)).where(F.col("last").isNull())
    found = F.when(F.col("previous.account_id") != F.col("account_id"), F.col("previous")).otherwise(F.col("other"))
    both = both.select("id", "at", found.alias("found")).where(F.col("at") - F.col("found.at") <= gap)
    return both.select("id", F.col("found.id").alias("partner"))


def matched_transfers(ledger: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Pairs of transfers between the bank's accounts, each transfer in one pair at most.

    ``ledger`` has source_table and id beside the ledger's columns. Repeated
    rows count once; rows without account, time or a positive amount have no
    pair. Of equal gaps, the smaller out_id goes first, then the smaller in_id.
    """
    gap = gap_hours * 3_600_000_000
    at = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', requested_at)")
    whole = ledger.where("account_id is not null and requested_at is not null and amount > 0").withColumn("at", at)
    pairs = []
    with Workspace(ledger.sparkSession, "transfers") as work:
        outs, ins = (
            work.stored(whole.where(F.col("source_table") == name).select(*_TRANSFER, "requested_at").dropDuplicates(["id"]))
            for name in ("transfer_outs", "transfer_ins")
        )
        left_outs, left_ins = outs, ins
        while True:
            back = [rows.withColumn("at", -F.col("at")) for rows in (left_outs, left_ins)]
            nearest_out = work.stored(_nearest(left_ins, left_outs, gap).toDF("in_id", "out_id"))
            nearest_in = work.stored(_nearest(*back, gap).toDF("out_id", "in_id"))
            taken = work.stored(nearest_out.join(nearest_in, ["out_id", "in_id"]))
            if taken.isEmpty():
                break
            pairs.append(taken)
            # A transfer without a fitting partner now has none later.
            left_outs = work.stored(left_outs.join(nearest_in.join(taken, "out_id", "left_anti").select(F.col("out_id").alias("id")), "id", "left_semi"))
            left_ins = work.stored(left_ins.join(nearest_out.join(taken, "in_id", "left_anti").select(F.col("in_id").alias("id")), "id", "left_semi"))
        sent = outs.select(F.col("id").alias("out_id"), F.col("account_id").alias("from_account"), "amount", F.col("requested_at").alias("sent_at"))
        received = ins.select(F.col("id").alias("in_id"), F.col("account_id").alias("to_account"), F.col("requested_at").alias("received_at"))
        matched = reduce(DataFrame.union, [p.select("out_id", "in_id") for p in pairs], taken.select("out_id", "in_id"))
        found = matched.join(sent, "out_id").join(received, "in_id")
        return stored(found.select("out_id", "in_id", "from_account", "to_account", "amount", "sent_at", "received_at"), "matched_transfers")
