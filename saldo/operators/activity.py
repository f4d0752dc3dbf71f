"""Movements seen against the time around them: each account's last 24 hours, and outages of payment channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from saldo.functions.labels import CREDIT_TYPES
from saldo.operators.ledger import MOVEMENT_ROWS_SQL, TIME_LOOKUP_SQL, UNIFY_TRANSACTIONS_SQL, movement_rows, time_lookup


def rolling_account_velocity(ledger: DataFrame) -> DataFrame:
    """Per movement: number and amounts of its account's movements in the 24 hours up to it.

    Movements at the same instant count for each other; one exactly 24 hours
    earlier doesn't. A null account is an account of its own. Rows without a
    request time are left out.

    Each row is laid into its own day and into the next one. Within an account
    and a day, the window then is what has come today so far and what came
    yesterday at a later time of day, which two running sums give. So no task
    needs more than two days of an account.
    """
    rows = ledger.where("requested_at is not null")
    credit = F.coalesce(F.col("transaction_type").isin(*CREDIT_TYPES), F.lit(False))
    day, next_day = F.to_date("requested_at"), F.date_add(F.to_date("requested_at"), 1)
    laid = rows.select(
        "transaction_id",
        "account_id",
        "requested_at",
        F.expr("timestampdiff(MICROSECOND, cast(to_date(requested_at) as timestamp_ntz), requested_at)").alias("time"),
        F.lit(1).cast("long").alias("movements"),
        F.when(credit, F.col("amount")).otherwise(0).cast("decimal(18,2)").alias("incoming"),
        F.when(credit, 0).otherwise(F.coalesce("amount", F.lit(0))).cast("decimal(18,2)").alias("outgoing"),
        F.posexplode(F.array(day, next_day)).alias("later", "day"),
    )
    whole = W.partitionBy("account_id", "day")
    so_far = whole.orderBy("time").rangeBetween(W.unboundedPreceding, W.currentRow)
    today = F.col("later") == 0

    def recent(column: str):
        yesterday = F.when(~today, F.col(column))
        today_so_far = F.sum(F.when(today, F.col(column))).over(so_far)
        return today_so_far + F.coalesce(F.sum(yesterday).over(whole), F.lit(0)) - F.coalesce(F.sum(yesterday).over(so_far), F.lit(0))

    found = laid.select(
        "transaction_id",
        "account_id",
        "requested_at",
        "later",
        recent("movements").alias("movements_24h"),
        recent("incoming").cast("double").alias("incoming_24h"),
        recent("outgoing").cast("double").alias("outgoing_24h"),
    )
    return found.where(today).drop("later")


def payment_outages(
    transfer_outs: DataFrame, pix_movements: DataFrame, transfer_requests: DataFrame, pix_requests: DataFrame, d_time: DataFrame
) -> DataFrame:
    """Per channel and day, the stretch in which payments failed most beyond the channel's usual rate.

    A stretch's excess is its failures minus the usual rate times its payments.
    Payments are first counted per second of a channel, so that what is left
    of a day fits one task whatever the number of payments. Running sums then
    give the best start for every end. All comparisons are in whole numbers:
    the excess times all payments of the channel.
    """
    plain = F.lower(F.regexp_replace("status_raw", r"^\s+|\s+$", "")) == "failed"
    rows = movement_rows(transfer_outs.limit(0), transfer_outs, pix_movements)
    rows = rows.select("source_table", "id", "requested_key", plain.alias("failed")).dropDuplicates(["source_table", "id"])
    asked = transfer_requests.select(F.lit("transfer_outs").alias("source_table"), "id", "channel").unionByName(
        pix_requests.select(F.lit("pix_movements").alias("source_table"), "id", "channel")
    )
    asked = asked.where("channel is not null").withColumn("channel", F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")))
    payments = rows.join(asked, ["source_table", "id"]).join(time_lookup(d_time), F.col("requested_key") == F.col("time_id"))
    counted = payments.groupBy("channel", F.col("action_timestamp").alias("at")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if("failed").alias("failures")
    )
    usual = counted.groupBy("channel").agg(F.sum("payments").alias("all_payments"), F.sum("failures").alias("all_failures"))

    excess = (F.col("failures") * F.col("all_payments") - F.col("payments") * F.col("all_failures")).cast("decimal(38,0)")
    day = W.partitionBy("channel", "payment_date")
    so_far = day.orderBy("at").rowsBetween(W.unboundedPreceding, W.currentRow)
    sums = counted.join(usual, "channel").withColumn("payment_date", F.to_date("at")).select(
        "*", *[F.sum(c).over(so_far).alias(f"{name}_so_far") for name, c in (("excess", excess), ("payments", "payments"), ("failures", "failures"))]
    )
    begin = F.struct(
        (F.col("excess_so_far") - excess).alias("excess"),
        "at",
        (F.col("payments_so_far") - F.col("payments")).alias("payments"),
        (F.col("failures_so_far") - F.col("failures")).alias("failures"),
    )
    best = sums.withColumn("begin", F.min(begin).over(so_far)).groupBy("channel", "payment_date").agg(
        F.sum("failures").alias("any"),
        F.min(
            F.struct(
                (F.col("begin.excess") - F.col("excess_so_far")).alias("missing"),
                F.col("begin.at").alias("started_at"),
                F.col("at").alias("ended_at"),
                (F.col("payments_so_far") - F.col("begin.payments")).alias("payments"),
                (F.col("failures_so_far") - F.col("begin.failures")).alias("failures"),
                (F.col("all_failures") / F.col("all_payments")).alias("rate"),
            )
        ).alias("best"),
    )
    expected = F.col("best.rate") * F.col("best.payments")
    return best.where(F.col("any") > 0).select(
        "channel", "payment_date", "best.started_at", "best.ended_at", "best.payments", "best.failures", expected.alias("expected_failures")
    )


# Reference SQL (DuckDB dialect) over the extract tables registered under their own names.

ROLLING_ACCOUNT_VELOCITY_SQL = f"""
SELECT transaction_id, account_id, requested_at, count(*) OVER w AS movements_24h,
       CAST(coalesce(sum(amount) FILTER (WHERE transaction_type IN ('transfer_in', 'pix_in')) OVER w, 0) AS DOUBLE) AS incoming_24h,
       CAST(coalesce(sum(amount) FILTER (WHERE coalesce(transaction_type, '') NOT IN ('transfer_in', 'pix_in')) OVER w, 0) AS DOUBLE) AS outgoing_24h
FROM ({UNIFY_TRANSACTIONS_SQL}) l
WHERE requested_at IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY requested_at
             RANGE BETWEEN INTERVAL 86399999999 MICROSECOND PRECEDING AND CURRENT ROW)
"""

PAYMENT_OUTAGES_SQL = f"""
WITH p AS (
  SELECT lower(trim(q.channel, ' \t\n\r\f\x0b')) AS channel, t.action_timestamp AS paid_at,
         CAST(lower(trim(m.status_raw, ' \t\n\r\f\x0b')) = 'failed' AS BIGINT) AS failed
  FROM (SELECT DISTINCT source_table, id, requested_key, status_raw FROM ({MOVEMENT_ROWS_SQL}) r) m
  JOIN (SELECT 'transfer_outs' AS source_table, id, channel FROM transfer_requests
        UNION ALL SELECT 'pix_movements', id, channel FROM pix_requests) q ON q.source_table = m.source_table AND q.id = m.id
  JOIN ({TIME_LOOKUP_SQL}) t ON t.time_id = m.requested_key
  WHERE q.channel IS NOT NULL
), u AS (SELECT channel, count(*) AS n, sum(failed) AS f FROM p GROUP BY channel
), s AS (
  SELECT DISTINCT a.channel, CAST(a.paid_at AS DATE) AS payment_date, a.paid_at AS started_at, b.paid_at AS ended_at
  FROM p a JOIN p b ON a.channel = b.channel AND CAST(a.paid_at AS DATE) = CAST(b.paid_at AS DATE) AND a.paid_at <= b.paid_at
), e AS (
  SELECT s.channel, payment_date, started_at, ended_at, count(*) AS payments, CAST(sum(failed) AS BIGINT) AS failures
  FROM s JOIN p ON p.channel = s.channel AND p.paid_at BETWEEN started_at AND ended_at GROUP BY ALL
)
SELECT e.channel, payment_date, started_at, ended_at, payments, failures, CAST(f AS DOUBLE) / n * payments AS expected_failures
FROM e JOIN u ON u.channel = e.channel
WHERE (e.channel, payment_date) IN (SELECT (channel, CAST(paid_at AS DATE)) FROM p WHERE failed = 1)
QUALIFY row_number() OVER (PARTITION BY e.channel, payment_date ORDER BY failures * n - payments * f DESC, started_at, ended_at) = 1
"""
