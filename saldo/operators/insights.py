"""Further ledger analytics: reconciliation, regional flows, statements, failure and latency
profiles, dormancy, dense balances and duplicate tax numbers.

Each aggregates the ledger (or the raw movements) by its own keys with
map-side partial aggregation before joining any dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.keys import strip_blanks
from saldo.functions.time import local_timestamp
from saldo.functions.labels import REPORT_TYPES, signed_amount, type_total
from saldo.operators.ledger import (
    CONSOLIDATE_TRANSACTIONS_SQL,
    MOVEMENT_ROWS_SQL,
    UNIFY_TRANSACTIONS_SQL,
    movement_rows,
)
from saldo.operators.reports import (
    PERIOD_END,
    PERIOD_START,
    TOTAL_COLUMNS,
    in_period,
    monthly_net_change_exact,
    running_balances,
)
from saldo.schemas import MOVEMENT_TABLES


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(28,2)")


def reconcile_ledger_sources(
    transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame
) -> DataFrame:
    """Per source table: rows in, rows kept into the ledger, rows dropped, and their money.

    Cleaning alone decides which rows reach the ledger (the time lookup keeps
    every row), so one pass over the raw movements answers it.
    """
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements)
    kept = F.col("amount").isNotNull() & F.col("requested_key").isNotNull() & F.col("completed_key").isNotNull()
    per_source = rows.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(kept).alias("ledger_rows"),
        F.coalesce(F.sum("amount"), _zero()).alias("input_amount"),
        F.coalesce(F.sum(F.when(kept, F.col("amount"))), _zero()).alias("ledger_amount"),
    )
    spark = transfer_ins.sparkSession
    sources = spark.createDataFrame([(t,) for t in MOVEMENT_TABLES], "source_table string")
    joined = sources.join(per_source, "source_table", "left")
    input_rows = F.coalesce(F.col("input_rows"), F.lit(0)).cast("bigint")
    ledger_rows = F.coalesce(F.col("ledger_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_table",
        input_rows.alias("input_rows"),
        ledger_rows.alias("ledger_rows"),
        (input_rows - ledger_rows).alias("dropped_rows"),
        F.coalesce(F.col("input_amount"), _zero()).cast("double").alias("input_amount"),
        F.coalesce(F.col("ledger_amount"), _zero()).cast("double").alias("ledger_amount"),
    )


def regional_flow_totals(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    city: DataFrame,
    state: DataFrame,
    country: DataFrame,
) -> DataFrame:
    """The four movement totals per country and state of the account owners' home city.

    Ledger rows are reduced to one row per account first. A city resolves to a
    (country, state) pair only when city, state and country all exist; any
    missing or null link places the row under a null country and state.
    """
    per_account = (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(*[type_total(kind).alias(name) for kind, name in zip(REPORT_TYPES, TOTAL_COLUMNS)])
    )
    places = (
        city.select("city_id", "state_id")
        .join(state.select("state_id", "state", "country_id"), "state_id", "inner")
        .join(country.select("country_id", "country"), "country_id", "inner")
        .select("city_id", "country", "state")
    )
    owners = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id", "customer_city"), "customer_id", "inner"
    )
    placed = owners.join(places, owners["customer_city"] == places["city_id"], "left")
    return (
        per_account.join(placed.select("account_id", "country", "state"), "account_id", "inner")
        .groupBy("country", "state")
        .agg(*[F.sum(c).cast("double").alias(c) for c in TOTAL_COLUMNS])
    )


def customer_monthly_statement(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Each customer's net movement and closing balance per month of the period, over all accounts.

    Only accounts whose owner exists in ``customers`` count. The closing
    balance is a running sum from zero; months without movements have no row.
    """
    net = monthly_net_change_exact(ledger, start, end)
    owned = accounts.select("account_id", "customer_id").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    per_customer = (
        net.join(owned, "account_id", "inner")
        .groupBy("customer_id", "month")
        .agg(F.sum("net_change").alias("net_change"))
    )
    return per_customer.select(
        "customer_id",
        "month",
        F.col("net_change").cast("double").alias("net_change"),
        running_balances(per_customer, key="customer_id").cast("double").alias("closing_balance"),
    )


def failure_rates(consolidated: DataFrame) -> DataFrame:
    """Share of failed movements per source table and request month, over every source row.

    A row has failed when its status, trimmed and lower-cased, is 'failed'.
    Rows without a request time form a null month.
    """
    failed = F.lower(strip_blanks(F.col("status"))) == "failed"
    counts = consolidated.groupBy("source_table", F.trunc("requested_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(failed, F.lit(False))).alias("failed_rows"),
    )
    return counts.select(
        "source_table",
        "month",
        "total_rows",
        "failed_rows",
        (F.col("failed_rows") / F.col("total_rows")).alias("failure_share"),
    )


def dormant_accounts(
    accounts: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Accounts with no ledger movement requested in the period, with their last earlier request time."""
    requested = F.col("requested_at")
    before = requested < local_timestamp(start)
    activity = (
        ledger.where(requested.isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count_if(in_period(requested, start, end)).alias("_in_period"),
            F.max(F.when(before, requested)).alias("last_requested_at"),
        )
    )
    joined = accounts.select("account_id", "customer_id", "status").join(activity, "account_id", "left")
    return joined.where(F.coalesce(F.col("_in_period"), F.lit(0)) == 0).select(
        "account_id", "customer_id", "status", "last_requested_at"
    )


def dense_month_end_balances(
    accounts: DataFrame, ledger: DataFrame, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END
) -> DataFrame:
    """Every account's balance at the end of every month of the period; idle months carry forward.

    The ledger is reduced in one aggregation to one row per account holding
    a net change per month of the period; each account then expands to its
    months with running sums computed on that row. No cross join and no
    window over the expanded rows is needed.
    """
    months = []
    month = start.replace(day=1)
    while month <= end:
        months.append(month)
        month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    rows = ledger.where(in_period(F.col("requested_at"), start, end) & F.col("account_id").isNotNull())
    month_of = F.trunc("requested_at", "month")
    signed = rows.select("account_id", month_of.alias("_m"), signed_amount().alias("_s"))
    per_account = signed.groupBy("account_id").agg(
        *[F.sum(F.when(F.col("_m") == F.lit(m), F.col("_s"))).alias(f"_n{i}") for i, m in enumerate(months)]
    )
    joined = accounts.select("account_id").join(per_account, "account_id", "left")
    balances = []
    running = _zero()
    for i in range(len(months)):
        running = running + F.coalesce(F.col(f"_n{i}"), _zero())
        balances.append(F.struct(F.lit(months[i].isoformat()).cast("date").alias("month"), running.cast("double").alias("month_end_balance")))
    return joined.select("account_id", F.explode(F.array(*balances)).alias("_b")).select(
        "account_id", "_b.month", "_b.month_end_balance"
    )


def duplicate_customer_records(customers: DataFrame) -> DataFrame:
    """Tax numbers held by two or more customer rows, with those rows' ids in ascending order."""
    return (
        customers.where(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(F.count(F.lit(1)).alias("record_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
        .where(F.col("record_count") >= 2)
    )


def weekday_activity_profile(
    transfer_ins: DataFrame,
    transfer_outs: DataFrame,
    pix_movements: DataFrame,
    d_time: DataFrame,
    d_weekday: DataFrame,
) -> DataFrame:
    """Movement counts and amounts per weekday of request and movement type.

    Cleaned movements are first reduced to one row per (request key, type),
    so only distinct keys meet the time lookup.
    """
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements).where(
        F.col("amount").isNotNull() & F.col("requested_key").isNotNull() & F.col("completed_key").isNotNull()
    )
    per_key = rows.groupBy("requested_key", F.col("direction_type").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("amount").alias("_amount")
    )
    weekday_of_key = (
        d_time.groupBy("time_id")
        .agg(F.min("weekday_id").alias("weekday_id"))
        .join(d_weekday.select("weekday_id", "action_weekday"), "weekday_id", "left")
        .select(F.col("time_id").alias("requested_key"), "action_weekday")
    )
    return (
        per_key.join(weekday_of_key, "requested_key", "left")
        .groupBy("action_weekday", "transaction_type")
        .agg(F.sum("_rows").cast("bigint").alias("movements"), F.sum("_amount").cast("double").alias("total_amount"))
    )


def completion_latency_stats(ledger: DataFrame) -> DataFrame:
    """Seconds from request to completion per movement type and request month."""
    rows = ledger.where(F.col("requested_at").isNotNull() & F.col("completed_at").isNotNull())
    latency = F.timestamp_diff("SECOND", F.col("requested_at"), F.col("completed_at"))
    return (
        rows.select("transaction_type", F.trunc("requested_at", "month").alias("month"), latency.alias("_s"))
        .groupBy("transaction_type", "month")
        .agg(
            F.count(F.lit(1)).alias("movements"),
            F.avg("_s").cast("double").alias("mean_seconds"),
            F.max("_s").cast("bigint").alias("max_seconds"),
            F.count_if(F.col("_s") < 0).alias("negative_rows"),
        )
    )


# Reference SQL (DuckDB dialect).

RECONCILE_LEDGER_SOURCES_SQL = f"""
SELECT s.source_table, coalesce(r.input_rows, 0) AS input_rows, coalesce(r.ledger_rows, 0) AS ledger_rows,
       coalesce(r.input_rows, 0) - coalesce(r.ledger_rows, 0) AS dropped_rows,
       CAST(coalesce(r.input_amount, 0) AS DOUBLE) AS input_amount,
       CAST(coalesce(r.ledger_amount, 0) AS DOUBLE) AS ledger_amount
FROM (VALUES ('transfer_ins'), ('transfer_outs'), ('pix_movements')) s(source_table)
LEFT JOIN (
  SELECT source_table, count(*) AS input_rows,
         count(*) FILTER (WHERE amount IS NOT NULL AND requested_key IS NOT NULL AND completed_key IS NOT NULL)
           AS ledger_rows,
         sum(amount) AS input_amount,
         sum(amount) FILTER (WHERE amount IS NOT NULL AND requested_key IS NOT NULL AND completed_key IS NOT NULL)
           AS ledger_amount
  FROM ({MOVEMENT_ROWS_SQL}) m GROUP BY source_table
) r ON r.source_table = s.source_table
"""

REGIONAL_FLOW_TOTALS_SQL = f"""
SELECT p.country, p.state,
       CAST(coalesce(sum(CASE WHEN l.transaction_type = 'transfer_in' THEN l.amount END), 0) AS DOUBLE)
         AS total_transfer_in,
       CAST(coalesce(sum(CASE WHEN l.transaction_type = 'transfer_out' THEN l.amount END), 0) AS DOUBLE)
         AS total_transfer_out,
       CAST(coalesce(sum(CASE WHEN l.transaction_type = 'pix_in' THEN l.amount END), 0) AS DOUBLE) AS total_pix_in,
       CAST(coalesce(sum(CASE WHEN l.transaction_type = 'pix_out' THEN l.amount END), 0) AS DOUBLE) AS total_pix_out
FROM ({UNIFY_TRANSACTIONS_SQL}) l
JOIN accounts a ON a.account_id = l.account_id
JOIN customers c ON c.customer_id = a.customer_id
LEFT JOIN (
  SELECT ci.city_id, co.country, st.state FROM city ci
  JOIN state st ON st.state_id = ci.state_id
  JOIN country co ON co.country_id = st.country_id
) p ON p.city_id = c.customer_city
GROUP BY p.country, p.state
"""

CUSTOMER_MONTHLY_STATEMENT_SQL = f"""
WITH net AS (
  SELECT account_id, CAST(date_trunc('month', requested_at) AS DATE) AS month,
         sum(CASE WHEN transaction_type IN ('transfer_in', 'pix_in') THEN amount ELSE -amount END) AS net_change
  FROM ({UNIFY_TRANSACTIONS_SQL}) l
  WHERE requested_at >= TIMESTAMP '2020-01-01 00:00:00' AND requested_at < TIMESTAMP '2021-01-01 00:00:00'
  GROUP BY 1, 2
), per_customer AS (
  SELECT a.customer_id, n.month, sum(n.net_change) AS net_change
  FROM net n JOIN accounts a ON a.account_id = n.account_id
  WHERE a.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY 1, 2
)
SELECT customer_id, month, CAST(net_change AS DOUBLE) AS net_change,
       CAST(sum(net_change) OVER (PARTITION BY customer_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS closing_balance
FROM per_customer
"""

FAILURE_RATES_SQL = f"""
SELECT source_table, CAST(date_trunc('month', requested_at) AS DATE) AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE lower(regexp_replace(status, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'))
                        = 'failed') AS failed_rows,
       count(*) FILTER (WHERE lower(regexp_replace(status, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'))
                        = 'failed') / count(*) AS failure_share
FROM ({CONSOLIDATE_TRANSACTIONS_SQL}) c
GROUP BY 1, 2
"""

DORMANT_ACCOUNTS_SQL = f"""
SELECT a.account_id, a.customer_id, a.status,
       (SELECT max(l.requested_at) FROM ({UNIFY_TRANSACTIONS_SQL}) l
        WHERE l.account_id = a.account_id AND l.requested_at < TIMESTAMP '2020-01-01 00:00:00') AS last_requested_at
FROM accounts a
WHERE NOT EXISTS (
  SELECT 1 FROM ({UNIFY_TRANSACTIONS_SQL}) l
  WHERE l.account_id = a.account_id
    AND l.requested_at >= TIMESTAMP '2020-01-01 00:00:00' AND l.requested_at < TIMESTAMP '2021-01-01 00:00:00')
"""

DENSE_MONTH_END_BALANCES_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month FROM range(DATE '2020-01-01', DATE '2021-01-01', INTERVAL 1 MONTH) t(m)
), net AS (
  SELECT account_id, CAST(date_trunc('month', requested_at) AS DATE) AS month,
         sum(CASE WHEN transaction_type IN ('transfer_in', 'pix_in') THEN amount ELSE -amount END) AS net_change
  FROM ({UNIFY_TRANSACTIONS_SQL}) l
  WHERE requested_at >= TIMESTAMP '2020-01-01 00:00:00' AND requested_at < TIMESTAMP '2021-01-01 00:00:00'
  GROUP BY 1, 2
)
SELECT a.account_id, m.month,
       CAST(coalesce((SELECT sum(n.net_change) FROM net n WHERE n.account_id = a.account_id AND n.month <= m.month), 0)
            AS DOUBLE) AS month_end_balance
FROM accounts a CROSS JOIN months m
"""

DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT cpf, count(*) AS record_count, list_sort(list(customer_id)) AS customer_ids
FROM customers WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(*) >= 2
"""

WEEKDAY_ACTIVITY_PROFILE_SQL = f"""
WITH clean AS (
  SELECT requested_key, direction_type AS transaction_type, amount
  FROM ({MOVEMENT_ROWS_SQL}) m
  WHERE amount IS NOT NULL AND requested_key IS NOT NULL AND completed_key IS NOT NULL
), keyday AS (
  SELECT t.time_id, w.action_weekday
  FROM (SELECT time_id, min(weekday_id) AS weekday_id FROM d_time GROUP BY time_id) t
  LEFT JOIN d_weekday w ON w.weekday_id = t.weekday_id
)
SELECT k.action_weekday, c.transaction_type, count(*) AS movements, CAST(sum(c.amount) AS DOUBLE) AS total_amount
FROM clean c LEFT JOIN keyday k ON k.time_id = c.requested_key
GROUP BY 1, 2
"""

COMPLETION_LATENCY_STATS_SQL = f"""
SELECT transaction_type, CAST(date_trunc('month', requested_at) AS DATE) AS month, count(*) AS movements,
       avg(date_diff('second', requested_at, completed_at)) AS mean_seconds,
       CAST(max(date_diff('second', requested_at, completed_at)) AS BIGINT) AS max_seconds,
       count(*) FILTER (WHERE date_diff('second', requested_at, completed_at) < 0) AS negative_rows
FROM ({UNIFY_TRANSACTIONS_SQL}) l
WHERE requested_at IS NOT NULL AND completed_at IS NOT NULL
GROUP BY 1, 2
"""

