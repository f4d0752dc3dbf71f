"""Account statements, overdrafts, and the audit of a stored ledger against balances.

A running balance needs an account's movements in order, and one collection
account has a large share of them all. So each account's days are added up
first, and the running sum within a day starts from the total of the days
before: no task has to hold more than one day of an account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.labels import signed_amount
from saldo.operators.ledger import UNIFY_TRANSACTIONS_SQL
from saldo.operators.reports import PERIOD_END, PERIOD_START, in_period, monthly_net_change_exact
from saldo.storage import stored


def _with_running_sum(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the account's rows up to each row's instant, rows of that instant included."""
    dated = rows.withColumn("_day", F.to_date("requested_at"))
    days = dated.groupBy("account_id", "_day").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy("account_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        F.col("account_id").alias("_account"), F.col("_day").alias("_on"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.sum(value).over(Window.partitionBy("account_id", "_day").orderBy("requested_at"))
    summed = dated.withColumn("_within", within)
    same_day = summed["account_id"].eqNullSafe(before["_account"]) & (summed["_day"] == before["_on"])
    return summed.join(before, same_day).select(*rows.columns, (F.col("_before") + F.col("_within")).alias(name))


def _signed_rows(ledger: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return ledger.where(in_period(F.col("requested_at"), start, end)).withColumn("signed_amount", signed_amount())


def account_statements(ledger: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Each movement of the period with its signed amount and the account's balance after it.

    Balances start from zero. Movements requested at the same instant show the
    same balance. Rows without an account form an account of their own.
    """
    rows = _signed_rows(ledger, start, end).select("account_id", "transaction_id", "transaction_type", "requested_at", "signed_amount")
    return _with_running_sum(rows, "signed_amount", "balance_after").withColumn("balance_after", F.col("balance_after").cast("double"))


def overdraft_periods(ledger: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Each unbroken stretch in which an account's balance was below zero.

    ``ended_at`` is the instant that brings the balance back to zero or more,
    null when none does. An instant's balance and its own change tell whether
    it opens an overdraft, so no row has to look at its neighbours.
    """
    instants = _signed_rows(ledger, start, end).groupBy("account_id", "requested_at").agg(F.sum("signed_amount").alias("change"))
    balances = stored(_with_running_sum(instants, "change", "balance"), "overdrafts")
    opens = (F.col("balance") < 0) & (F.col("balance") - F.col("change") >= 0)
    numbered = _with_running_sum(balances.withColumn("opens", opens.cast("int")), "opens", "overdraft").where("overdraft > 0")
    below = F.col("balance") < 0
    return (
        numbered.groupBy("account_id", "overdraft")
        .agg(
            F.min("requested_at").alias("started_at"),
            F.min(F.when(~below, F.col("requested_at"))).alias("ended_at"),
            F.min("balance").cast("double").alias("lowest_balance"),
        )
        .drop("overdraft")
    )


def reconcile_customer_balances(stored_ledger: DataFrame, balances: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer, a stored ledger's net movement against month-end balances computed without it.

    ``balances`` has account_id, month and month_end_balance for every month
    of the period. ``first_month_off`` is the first month at whose end the two
    differ: it points at the damaged month of the ledger. Sums are exact.
    """
    owners = accounts.select("account_id", "customer_id")
    money = F.col("month_end_balance").cast("decimal(18,2)")
    expected = balances.dropDuplicates(["account_id", "month"]).join(owners, "account_id").groupBy("customer_id", "month").agg(F.sum(money).alias("balance"))
    held = monthly_net_change_exact(stored_ledger).join(owners, "account_id").groupBy("customer_id", "month").agg(F.sum("net_change").alias("net"))
    months = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    compared = expected.join(held, ["customer_id", "month"], "left").withColumn("so_far", F.coalesce(F.sum("net").over(months), F.lit(0)))
    totals = compared.groupBy("customer_id").agg(
        F.max_by("so_far", "month").alias("ledger_net"),
        F.max_by("balance", "month").alias("balance_total"),
        F.min(F.when(F.col("so_far") != F.col("balance"), F.col("month"))).alias("first_month_off"),
    )
    ledger_net, balance_total = (F.coalesce(F.col(c), F.lit(0)) for c in ("ledger_net", "balance_total"))
    return customers.select("customer_id").join(totals, "customer_id", "left").select(
        "customer_id",
        ledger_net.cast("double").alias("ledger_net"),
        balance_total.cast("double").alias("balance_total"),
        (ledger_net - balance_total).cast("double").alias("difference"),
        "first_month_off",
    )


# Reference SQL (DuckDB dialect).

_STATEMENT_ROWS_SQL = f"""
SELECT account_id, transaction_id, transaction_type, requested_at,
       CASE WHEN transaction_type IN ('transfer_in', 'pix_in') THEN amount ELSE -amount END AS signed_amount
FROM ({UNIFY_TRANSACTIONS_SQL}) l
WHERE requested_at >= TIMESTAMP '2020-01-01' AND requested_at < TIMESTAMP '2021-01-01'
"""

ACCOUNT_STATEMENTS_SQL = f"""
SELECT *, CAST(sum(signed_amount) OVER (PARTITION BY account_id ORDER BY requested_at) AS DOUBLE) AS balance_after
FROM ({_STATEMENT_ROWS_SQL}) s
"""

OVERDRAFT_PERIODS_SQL = f"""
WITH instants AS (
  SELECT DISTINCT account_id, requested_at, sum(signed_amount) OVER (PARTITION BY account_id ORDER BY requested_at) AS balance
  FROM ({_STATEMENT_ROWS_SQL}) s
),
neighbours AS (
  SELECT *, lead(requested_at) OVER w AS next_at,
         row_number() OVER w - row_number() OVER (PARTITION BY account_id, balance < 0 ORDER BY requested_at) AS run
  FROM instants WINDOW w AS (PARTITION BY account_id ORDER BY requested_at)
)
SELECT account_id, min(requested_at) AS started_at, arg_max(struct_pack(at := next_at), requested_at).at AS ended_at,
       CAST(min(balance) AS DOUBLE) AS lowest_balance
FROM neighbours WHERE balance < 0 GROUP BY account_id, run
"""
