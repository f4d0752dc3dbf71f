"""The four ledger reports and their building blocks.

Every report aggregates before it joins: the ledger is reduced to one row per
account (or per account and month, or per day) with map-side partial
aggregation, and only those rows meet the account and customer tables. Sums
stay in exact decimals and become doubles only in the published columns.

Sources of skew and how they are handled:

* One collection account carries a large share of all movements. Grouping by
  account combines map-side, so its rows never travel individually.
* The running balance windows are partitioned by account after the monthly
  aggregation, so no window partition holds more than one row per month.
* The bank-wide rank never uses a global window; see ``ranking``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.labels import CREDIT_TYPES, FLAT_CREDIT_TYPES, REPORT_TYPES, signed_amount, type_total
from saldo.functions.time import local_timestamp
from saldo.operators.ledger import UNIFY_TRANSACTIONS_FLAT_SQL, UNIFY_TRANSACTIONS_SQL
from saldo.operators.ranking import rank_descending

PERIOD_START = dt.date(2020, 1, 1)
PERIOD_END = dt.date(2020, 12, 31)

TOTAL_COLUMNS = ("total_transfer_in", "total_transfer_out", "total_pix_in", "total_pix_out")


def in_period(
    requested_at: Column,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    whole_end_day: bool = True,
) -> Column:
    """Whether a request time lies in the reporting period.

    With ``whole_end_day`` the period includes all of ``end``; without it, it
    stops at midnight at the start of ``end``, as a bare date bound does.
    """
    lower = local_timestamp(start)
    if whole_end_day:
        upper = local_timestamp(end + dt.timedelta(days=1))
        return (requested_at >= lower) & (requested_at < upper)
    upper = local_timestamp(end)
    return (requested_at >= lower) & (requested_at <= upper)


def _month(ts: Column) -> Column:
    return F.trunc(ts, "month")


def monthly_net_change_exact(
    ledger: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    whole_end_day: bool = True,
    credit_types: tuple[str, ...] = CREDIT_TYPES,
) -> DataFrame:
    """Signed net movement per account and request month, as an exact decimal ``net_change``."""
    rows = ledger.where(in_period(F.col("requested_at"), start, end, whole_end_day))
    if "request_month" in ledger.columns:
        # A ledger stored partitioned by request month: prune partitions too.
        rows = rows.where(
            (F.col("request_month") >= F.lit(start.replace(day=1).isoformat()).cast("date")) & (F.col("request_month") <= F.lit(end.isoformat()).cast("date"))
        )
    return rows.groupBy("account_id", _month(F.col("requested_at")).alias("month")).agg(
        F.sum(signed_amount(credit_types)).alias("net_change")
    )


def monthly_net_change(
    ledger: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    whole_end_day: bool = True,
    credit_types: tuple[str, ...] = CREDIT_TYPES,
) -> DataFrame:
    """Per account and request month of the period: credits add, every other type subtracts."""
    net = monthly_net_change_exact(ledger, start, end, whole_end_day, credit_types)
    return net.select("account_id", "month", F.col("net_change").cast("double").alias("net_change"))


def running_balances(net: DataFrame, key: str = "account_id", value: str = "net_change") -> Column:
    """Running sum of ``value`` over ``key``'s months up to and including each month."""
    window = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(window)


def monthly_account_balances(
    ledger: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    whole_end_day: bool = True,
    credit_types: tuple[str, ...] = CREDIT_TYPES,
) -> DataFrame:
    """Each account's running balance at the end of every month in which it moved money.

    The balance starts from zero at the start of the period; months without
    movements have no row.
    """
    exact = monthly_balances_exact(ledger, start, end, whole_end_day, credit_types)
    return exact.select("account_id", "month", F.col("account_balance").cast("double").alias("account_balance"))


def monthly_balances_exact(
    ledger: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
    whole_end_day: bool = True,
    credit_types: tuple[str, ...] = CREDIT_TYPES,
) -> DataFrame:
    """``monthly_account_balances`` with the balance as an exact decimal."""
    net = monthly_net_change_exact(ledger, start, end, whole_end_day, credit_types)
    return net.select("account_id", "month", running_balances(net).alias("account_balance"))


def monthly_account_balances_compat(ledger_flat: DataFrame) -> DataFrame:
    """Balances under the legacy reporting rules: over a flat-labelled ledger, only incoming
    transfers as credits, and the period ending at midnight on 31 December."""
    return monthly_account_balances(ledger_flat, whole_end_day=False, credit_types=FLAT_CREDIT_TYPES)


def report_type_totals() -> list[Column]:
    return [type_total(kind).alias(name) for kind, name in zip(REPORT_TYPES, TOTAL_COLUMNS)]


def _as_double(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in TOTAL_COLUMNS])


def daily_totals_exact(ledger: DataFrame) -> DataFrame:
    """Per request date: the four type totals as exact decimals; null dates form one row."""
    return ledger.groupBy(F.to_date("requested_at").alias("transaction_date")).agg(*report_type_totals())


def daily_transactions_report(ledger: DataFrame) -> DataFrame:
    """Bank-wide totals per calendar day of request, by movement type."""
    return _as_double(daily_totals_exact(ledger), ("transaction_date",))


def account_type_totals(ledger: DataFrame) -> DataFrame:
    """Per ledger account: the four type totals as exact decimals."""
    return ledger.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(*report_type_totals())


def customer_totals_exact(customers: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every customer row with the four all-time totals over its accounts, exact."""
    per_account = account_type_totals(ledger)
    owned = per_account.join(accounts.select("account_id", "customer_id"), "account_id", "inner")
    per_customer = owned.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])
    zero = F.lit(0).cast("decimal(28,2)")
    return customers.select("customer_id", "first_name", "last_name").join(
        per_customer, "customer_id", "left"
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        *[F.coalesce(F.col(c), zero).alias(c) for c in TOTAL_COLUMNS],
    )


def customer_financial_overview(customers: DataFrame, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every customer's all-time totals of transfers and instant payments, in and out."""
    return _as_double(customer_totals_exact(customers, accounts, ledger), ("customer_id", "first_name", "last_name"))


def account_incoming_exact(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account row with its all-time incoming money as an exact decimal ``total_incoming``."""
    incoming = (
        ledger.where(F.col("transaction_type").isin(*CREDIT_TYPES) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("total_incoming"))
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return accounts.select("account_id").join(incoming, "account_id", "left").select(
        "account_id", F.coalesce(F.col("total_incoming"), zero).alias("total_incoming")
    )


def account_incoming_totals(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account's all-time incoming money: transfers in plus instant payments received."""
    exact = account_incoming_exact(accounts, ledger)
    return exact.select("account_id", F.col("total_incoming").cast("double").alias("total_incoming"))


def top_performing_accounts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account ranked bank-wide by incoming money; ties share a rank, no cut-off.

    Ranks compare the exact decimal totals.
    """
    ranked = rank_descending(account_incoming_exact(accounts, ledger), "total_incoming", "performance_rank")
    return ranked.select(
        "account_id",
        F.col("total_incoming").cast("double").alias("total_incoming"),
        "performance_rank",
    )


# Reference SQL (DuckDB dialect), composed over the ledger SQL.


_NET_SELECT = """
SELECT account_id, CAST(date_trunc('month', requested_at) AS DATE) AS month,
       sum(CASE WHEN transaction_type IN ({credits}) THEN amount ELSE -amount END) AS net_change
FROM ({ledger}) l
WHERE requested_at >= TIMESTAMP '2020-01-01 00:00:00' AND requested_at {upper}
GROUP BY 1, 2
"""

MONTHLY_NET_CHANGE_SQL = f"""
SELECT account_id, month, CAST(net_change AS DOUBLE) AS net_change
FROM ({_NET_SELECT.format(credits="'transfer_in', 'pix_in'", ledger=UNIFY_TRANSACTIONS_SQL,
                          upper="< TIMESTAMP '2021-01-01 00:00:00'")}) n
"""

_BALANCES = """
SELECT account_id, month,
       CAST(sum(net_change) OVER (PARTITION BY account_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS account_balance
FROM ({net}) n
"""

MONTHLY_ACCOUNT_BALANCES_SQL = _BALANCES.format(
    net=_NET_SELECT.format(
        credits="'transfer_in', 'pix_in'", ledger=UNIFY_TRANSACTIONS_SQL, upper="< TIMESTAMP '2021-01-01 00:00:00'"
    )
)

MONTHLY_ACCOUNT_BALANCES_COMPAT_SQL = _BALANCES.format(
    net=_NET_SELECT.format(
        credits="'transfer_in'", ledger=UNIFY_TRANSACTIONS_FLAT_SQL, upper="<= TIMESTAMP '2020-12-31 00:00:00'"
    )
)

_TOTALS_SQL = """
coalesce(sum(CASE WHEN transaction_type = 'transfer_in' THEN amount END), 0) AS total_transfer_in,
coalesce(sum(CASE WHEN transaction_type = 'transfer_out' THEN amount END), 0) AS total_transfer_out,
coalesce(sum(CASE WHEN transaction_type = 'pix_in' THEN amount END), 0) AS total_pix_in,
coalesce(sum(CASE WHEN transaction_type = 'pix_out' THEN amount END), 0) AS total_pix_out
"""

_DOUBLE_TOTALS_SQL = """
CAST(total_transfer_in AS DOUBLE) AS total_transfer_in, CAST(total_transfer_out AS DOUBLE) AS total_transfer_out,
CAST(total_pix_in AS DOUBLE) AS total_pix_in, CAST(total_pix_out AS DOUBLE) AS total_pix_out
"""

DAILY_TOTALS_EXACT_SQL = f"""
SELECT CAST(requested_at AS DATE) AS transaction_date, {_TOTALS_SQL}
FROM ({UNIFY_TRANSACTIONS_SQL}) l
GROUP BY 1
"""

DAILY_TRANSACTIONS_REPORT_SQL = f"""
SELECT transaction_date, {_DOUBLE_TOTALS_SQL} FROM ({DAILY_TOTALS_EXACT_SQL}) d
"""

ACCOUNT_INCOMING_EXACT_SQL = f"""
SELECT a.account_id,
       coalesce(sum(CASE WHEN l.transaction_type IN ('transfer_in', 'pix_in') THEN l.amount END), 0)
         AS total_incoming
FROM accounts a
LEFT JOIN ({UNIFY_TRANSACTIONS_SQL}) l ON l.account_id = a.account_id
GROUP BY a.account_id
"""

ACCOUNT_INCOMING_TOTALS_SQL = f"""
SELECT account_id, CAST(total_incoming AS DOUBLE) AS total_incoming FROM ({ACCOUNT_INCOMING_EXACT_SQL}) t
"""

TOP_PERFORMING_ACCOUNTS_SQL = f"""
SELECT account_id, CAST(total_incoming AS DOUBLE) AS total_incoming,
       CAST(rank() OVER (ORDER BY total_incoming DESC) AS BIGINT) AS performance_rank
FROM ({ACCOUNT_INCOMING_EXACT_SQL}) t
"""
