"""Approximate ledger statistics with bounded error.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
sketches; both merge map-side, so a hot account or day never gathers its raw
rows into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.storage import shared_dir


def approx_daily_active_accounts(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct accounts with a movement requested on each day.

    ``relative_error`` is the sketch's relative standard deviation.
    """
    return (
        ledger.where(F.col("requested_at").isNotNull())
        .groupBy(F.to_date("requested_at").alias("transaction_date"))
        .agg(F.approx_count_distinct("account_id", relative_error).cast("double").alias("active_accounts"))
    )


def approx_balance_quantiles(balances: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of account balances per month.

    Each estimate is a balance occurring that month; its rank error is at most
    ``1 / accuracy`` of the month's row count.
    """
    quantiles = F.percentile_approx("account_balance", [0.5, 0.9, 0.99], accuracy)
    per_month = balances.groupBy("month").agg(F.count(F.lit(1)).alias("accounts"), quantiles.alias("_q"))
    return per_month.select(
        "month",
        "accounts",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitter_accounts(ledger: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Accounts holding at least ``min_share`` of all ledger rows, with their row counts.

    Rows are counted per account with map-side combining, so the cost is one
    shuffle of per-partition partial counts. The report threshold lies midway
    between ``floor_share`` and ``min_share``: every account at or above
    ``min_share`` is reported and none below ``floor_share``.
    """
    shared_dir(ledger.sparkSession)
    counts = ledger.groupBy("account_id").agg(F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    threshold = max(1, math.ceil(total * (min_share + floor_share) / 2))
    return counts.where(F.col("account_id").isNotNull() & (F.col("_rows") >= threshold)).select(
        "account_id", F.col("_rows").cast("double").alias("estimated_rows")
    )
