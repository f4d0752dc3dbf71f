"""Month-end balances of the coming months, learned from past movements.

An account's balance is expected to go on by its usual monthly change. A short
or restless history says little about that, so each account's mean change is
drawn towards the mean of accounts of similar size and restlessness, the more
so the less its own months tell. How far a group's past really went on is
measured on months held out from the fit, and damps its forecasts: where the
past says nothing, the forecast is that the last balance stays.

The ledger is read once, for its net change per account and month. An
account's months are then stored as one row, from which everything else is
computed without bringing rows together again, but for sums per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.reports import monthly_net_change_exact
from saldo.storage import stored

_NORMAL_80 = 1.2816  # four fifths of a normal distribution lie within this many deviations


def _mean(value: Column) -> Column:
    return F.coalesce(F.avg(value), F.lit(0.0))


def account_histories(ledger: DataFrame) -> DataFrame:
    """One row per account: in ``changes``, its exact ``net_change`` of each ``month`` with movements."""
    net = monthly_net_change_exact(ledger, dt.date.min, dt.date.max, whole_end_day=False)
    return net.groupBy("account_id").agg(F.collect_list(F.struct("month", "net_change")).alias("changes"))


def _total(changes: Column, power: int = 1) -> Column:
    return F.aggregate(changes, F.lit(0.0), lambda total, c: total + c["net_change"].cast("double") ** power)


def expected_changes(histories: DataFrame, end: Column) -> DataFrame:
    """The accounts that moved money before the month ``end``, with their ``group``, ``drift`` and ``deviation``.

    These come from the months before ``end`` alone; months without movements
    count as no change from the account's first movement on.
    """
    past = histories.withColumn("past", F.filter("changes", lambda c: c["month"] < end)).where(F.size("past") > 0)
    own = past.withColumn("months", F.months_between(end, F.array_min("past.month")))
    own = own.withColumns({"mean": _total(F.col("past")) / F.col("months"), "square": _total(F.col("past"), 2) / F.col("months")})
    own = own.withColumns({"group": F.round(F.log2(1 + F.sqrt("square"))).cast("int"), "spread": F.greatest(F.lit(0.0), F.col("square") - F.col("mean") ** 2)})
    groups = own.groupBy("group").agg(
        F.avg("mean").alias("centre"),
        F.avg("spread").alias("within"),
        F.greatest(F.lit(0.0), F.var_pop("mean") - F.avg(F.col("spread") / F.col("months"))).alias("between"),
    )
    noise = F.col("within") / F.col("months")
    weight = F.when(F.col("between") + noise > 0, F.col("between") / (F.col("between") + noise)).otherwise(1.0)
    drift = F.col("centre") + weight * (F.col("mean") - F.col("centre"))
    # Groups are powers of two of an amount, so there are never more than some dozens.
    return own.join(F.broadcast(groups), "group").select(*histories.columns, "group", drift.alias("drift"), F.sqrt("within").alias("deviation"))


def _outcomes(histories: DataFrame, begin: Column, months: int) -> DataFrame:
    """Per account known before ``begin``: what was expected of the next months, and what came."""
    came = F.filter("changes", lambda c: (c["month"] >= begin) & (c["month"] < F.add_months(begin, months)))
    return expected_changes(histories, begin).select("group", (F.col("drift") * months).alias("expected"), _total(came).alias("came"))


def _damping(outcomes: DataFrame) -> DataFrame:
    """The share of the expected change that came true in each group, between none and all."""
    share = F.sum(F.col("expected") * F.col("came")) / F.nullif(F.sum(F.col("expected") ** 2), F.lit(0.0))
    return outcomes.groupBy("group").agg(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(share, F.lit(0.0)))).alias("damping"))


def forecast_errors(histories: DataFrame, end: Column, months: int) -> DataFrame:
    """Per group: mean error of forecasts over the ``months`` before ``end``, and that of "the last balance stays".

    Both the expected changes and their damping come from the time before.
    """
    begin = F.add_months(end, -months)
    damping = _damping(_outcomes(histories, F.add_months(begin, -months), months))
    tried = _outcomes(histories, begin, months).join(F.broadcast(damping), "group", "left")
    forecast = F.col("expected") * F.coalesce("damping", F.lit(0.0))
    return tried.groupBy("group").agg(
        F.count(F.lit(1)).alias("accounts"), F.avg(F.abs(F.col("came") - forecast)).alias("forecast_error"), F.avg(F.abs("came")).alias("unchanged_error")
    )


def account_balance_forecast(accounts: DataFrame, ledger: DataFrame, months: int = 3) -> DataFrame:
    """Each account's expected balance at the end of the next ``months`` months.

    The last month with movements counts as unfinished, and forecasts begin
    with it. ``last_balance`` is all money moved before it. ``low`` and
    ``high`` should hold four fifths of the balances. ``forecast_error`` and
    ``unchanged_error`` tell how far forecasts for similar accounts, and
    the assumption that their balances stay, were off after as many months; null where
    there was nothing to compare. Accounts without movements stay at 0.
    """
    histories = stored(account_histories(ledger), "account_histories")
    last = histories.agg(F.max(F.array_max("changes.month"))).first()[0] or dt.date(1970, 1, 1)
    end = F.lit(last.isoformat()).cast("date")
    histories = histories.where("account_id is not null")

    groups = _damping(_outcomes(histories, F.add_months(end, -months), months)).join(forecast_errors(histories, end, months), "group", "left")
    moved = F.filter("changes", lambda c: c["month"] < end)
    total = F.aggregate(moved, F.lit(0).cast("decimal(38,2)"), lambda total, c: (total + c["net_change"]).cast("decimal(38,2)"))
    known = expected_changes(histories, end).join(F.broadcast(groups), "group", "left").withColumn("last_balance", total.cast("double")).drop("changes")
    ahead = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")
    all_accounts = accounts.select("account_id").distinct().join(known, "account_id", "left").select("*", ahead)

    balance = F.coalesce("last_balance", F.lit(0.0))
    forecast = balance + F.coalesce(F.col("ahead") * F.col("drift") * F.coalesce("damping", F.lit(0.0)), F.lit(0.0))
    margin = _NORMAL_80 * F.coalesce("deviation", F.lit(0.0)) * F.sqrt("ahead")
    return all_accounts.select(
        "account_id",
        F.add_months(end, F.col("ahead") - 1).alias("month"),
        balance.alias("last_balance"),
        forecast.alias("forecast_balance"),
        (forecast - margin).alias("low"),
        (forecast + margin).alias("high"),
        "forecast_error",
        "unchanged_error",
    )
