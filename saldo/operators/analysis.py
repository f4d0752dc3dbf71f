"""Drill-downs for lists of accounts or customers, and one-account views.

A cohort is either a DataFrame holding the ids (the scalable form: it is
applied as a left-semi join, so it never passes through the driver) or a
short Python list of ids (applied as an ``IN`` filter that Catalyst pushes
down). Ids are cast to the key's type; unknown ids match nothing and an empty
cohort gives no rows.

Bank-wide figures (ranks, daily totals) are computed over all accounts
before the cohort is applied, so a cohort never changes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.money import format_currency
from saldo.operators.reports import (
    MONTHLY_ACCOUNT_BALANCES_SQL,
    TOP_PERFORMING_ACCOUNTS_SQL,
    DAILY_TOTALS_EXACT_SQL,
)
from saldo.operators.ledger import UNIFY_TRANSACTIONS_SQL

Cohort = DataFrame | Iterable[int | str]


def restrict_to(df: DataFrame, column: str, cohort: Cohort, cohort_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the cohort's ids."""
    key_type = df.schema[column].dataType
    if isinstance(cohort, DataFrame):
        source = cohort_column or (column if column in cohort.columns else cohort.columns[0])
        ids = cohort.select(F.col(source).cast(key_type).alias(column))
        return df.join(ids, column, "left_semi")
    values = list(cohort)
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin([F.lit(v).cast(key_type) for v in values]))


def account_balance_history(balances: DataFrame, accounts: Cohort) -> DataFrame:
    """Monthly running balances of the listed accounts, month as 'yyyy-MM', ordered."""
    picked = restrict_to(balances, "account_id", accounts)
    return picked.select(
        "account_id", F.date_format("month", "yyyy-MM").alias("month"), "account_balance"
    ).orderBy("account_id", "month")


def account_rankings(ranks: DataFrame, accounts_table: DataFrame, customers: DataFrame, accounts: Cohort) -> DataFrame:
    """Bank-wide rank, owner name and incoming total of the listed accounts.

    ``ranks`` is the output of ``top_performing_accounts`` over all accounts;
    the cohort applies after ranking, so ranks stay bank-wide. Only listed
    accounts whose account and owner both exist appear. ``customer_name`` is
    first and last name joined by a space, null when either is null.
    """
    picked = restrict_to(ranks, "account_id", accounts)
    owners = accounts_table.select("account_id", "customer_id")
    names = customers.select("customer_id", "first_name", "last_name")
    joined = picked.join(owners, "account_id", "inner").join(names, "customer_id", "inner")
    return joined.select(
        "account_id",
        "performance_rank",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        "total_incoming",
    )


def customer_totals(overview: DataFrame, customers: Cohort) -> DataFrame:
    """The four all-time totals of the listed customers, from the customer overview."""
    picked = restrict_to(overview, "customer_id", customers)
    return picked.select("customer_id", "total_transfer_in", "total_transfer_out", "total_pix_in", "total_pix_out")


def monthly_activity_patterns(
    ledger: DataFrame, accounts_table: DataFrame, daily_exact: DataFrame, customers: Cohort
) -> DataFrame:
    """Per month, the whole bank's volume on the days the listed customers were active.

    An active day is a request date on which some account owned by a listed
    customer has a ledger row. ``total_volume`` sums the bank-wide daily
    totals (all four types, all customers) over the month's active days; it is
    the bank's volume on those days, not the cohort's own.
    ``daily_exact`` is ``daily_totals_exact`` over the same ledger.
    """
    cohort_accounts = restrict_to(accounts_table.select("account_id", "customer_id"), "customer_id", customers)
    # Distinct (account, day) first: the busiest account shrinks to one row per
    # day before anything is joined.
    account_days = (
        ledger.where(F.col("requested_at").isNotNull() & F.col("account_id").isNotNull())
        .select("account_id", F.to_date("requested_at").alias("transaction_date"))
        .distinct()
    )
    active_days = account_days.join(cohort_accounts.select("account_id"), "account_id", "left_semi").select(
        "transaction_date"
    ).distinct()
    days = daily_exact.join(active_days, "transaction_date", "left_semi")
    volume = F.col("total_transfer_in") + F.col("total_transfer_out") + F.col("total_pix_in") + F.col("total_pix_out")
    return (
        days.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
        .agg(F.sum(volume).cast("double").alias("total_volume"), F.count(F.lit(1)).alias("transaction_days"))
        .orderBy("month")
    )


def busiest_account(ledger: DataFrame) -> int | None:
    """The account with the most ledger rows (the smallest id among ties), or None."""
    counts = ledger.where(F.col("account_id").isNotNull()).groupBy("account_id").count()
    top = counts.orderBy(F.col("count").desc(), F.col("account_id")).first()
    return None if top is None else top["account_id"]


def transactions_by_account(ledger: DataFrame, account_id: int | None) -> DataFrame:
    """One account's ledger rows: transaction_id, amount, type and request date."""
    rows = ledger.where(F.col("account_id") == F.lit(account_id).cast("bigint"))
    return rows.select(
        "transaction_id",
        "amount",
        F.col("transaction_type").alias("type"),
        F.to_date("requested_at").alias("date"),
    )


def account_monthly_totals(ledger: DataFrame, account_id: int | None) -> DataFrame:
    """One account's plain (unsigned) movement total per year and month of request, ordered."""
    rows = ledger.where(F.col("account_id") == F.lit(account_id).cast("bigint"))
    return (
        rows.groupBy(
            F.year("requested_at").cast("bigint").alias("year"),
            F.month("requested_at").cast("bigint").alias("month"),
        )
        .agg(F.sum("amount").cast("double").alias("balance"))
        .orderBy("year", "month")
    )


def balances_as_currency(balances_exact: DataFrame) -> DataFrame:
    """Monthly balances as money text, such as 'R$-1,698.05'."""
    return balances_exact.select("account_id", "month", format_currency("account_balance").alias("balance_text"))


# Reference SQL (DuckDB dialect). ``{accounts}`` and ``{customers}`` stand for
# a query returning the cohort's ids in a column ``id``.

ACCOUNT_BALANCE_HISTORY_SQL = f"""
SELECT account_id, strftime(month, '%Y-%m') AS month, account_balance
FROM ({MONTHLY_ACCOUNT_BALANCES_SQL}) b
WHERE account_id IN ({{accounts}})
ORDER BY account_id, month
"""

MONTHLY_ACTIVITY_PATTERNS_SQL = f"""
SELECT strftime(d.transaction_date, '%Y-%m') AS month,
       CAST(sum(d.total_transfer_in + d.total_transfer_out + d.total_pix_in + d.total_pix_out) AS DOUBLE)
         AS total_volume,
       count(*) AS transaction_days
FROM ({DAILY_TOTALS_EXACT_SQL}) d
WHERE d.transaction_date IN (
  SELECT CAST(l.requested_at AS DATE) FROM ({UNIFY_TRANSACTIONS_SQL}) l
  JOIN accounts a ON a.account_id = l.account_id
  WHERE a.customer_id IN ({{customers}}) AND l.requested_at IS NOT NULL)
GROUP BY 1
ORDER BY 1
"""

BUSIEST_ACCOUNT_SQL = f"""
SELECT account_id FROM ({UNIFY_TRANSACTIONS_SQL}) l WHERE account_id IS NOT NULL
GROUP BY account_id ORDER BY count(*) DESC, account_id LIMIT 1
"""

TRANSACTIONS_BY_ACCOUNT_SQL = f"""
SELECT transaction_id, amount, transaction_type AS type, CAST(requested_at AS DATE) AS date
FROM ({UNIFY_TRANSACTIONS_SQL}) l
WHERE account_id = ({{account}})
"""

ACCOUNT_MONTHLY_TOTALS_SQL = f"""
SELECT CAST(year(requested_at) AS BIGINT) AS year, CAST(month(requested_at) AS BIGINT) AS month,
       CAST(sum(amount) AS DOUBLE) AS balance
FROM ({UNIFY_TRANSACTIONS_SQL}) l
WHERE account_id = ({{account}})
GROUP BY 1, 2
ORDER BY 1, 2
"""
