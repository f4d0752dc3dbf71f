"""Ready-to-run jobs over a delivery of extract tables stored as Parquet.

Each job takes a session and the folder holding ``<table>.parquet`` files,
and returns the job's result as a lazy DataFrame (jobs that store tables do
their writes before returning). Jobs that register names in the catalog run
in their own child session, so they never disturb the caller's names.

Drill-down jobs use standing cohorts defined here from the tables
themselves: accounts whose check digit ends in 7, and customers whose id
leaves remainder 7 modulo 10 (each about a tenth of the bank), and the
busiest account for one-account views.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators import (
    activity,
    analysis,
    approx,
    calendar,
    forecast,
    identity,
    insights,
    ledger,
    models,
    pseudonyms,
    quality,
    references,
    reports,
    statements,
    tables,
    transfers,
)
from saldo.plans import migration, publishing
from saldo.schemas import BANK_TABLES, EXTRACT_TABLES, MOVEMENT_TABLES, ORDERS, TABLES, spark_type_name
from saldo.sources import catalog, csv, database, synthetic
from saldo.sources.parquet import Extracts, present_tables, read_extracts, read_table, register_extracts
from saldo.storage import new_run_dir, stored
from saldo.streaming import ledger_stream as stream


def isolated(spark: SparkSession) -> SparkSession:
    """A child session with the caller's SQL settings and its own catalog names."""
    child = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and child.conf.isModifiable(key):
            child.conf.set(key, value)
    return child


def _ledger(x: Extracts, pix_labels: str = ledger.DIRECTIONAL) -> DataFrame:
    return ledger.unify_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time, pix_labels)


def _movements(x: Extracts) -> tuple[DataFrame, DataFrame, DataFrame]:
    return x.transfer_ins, x.transfer_outs, x.pix_movements


# Standing cohorts and their reference SQL.

ACCOUNT_COHORT_SQL = "SELECT account_id FROM accounts WHERE account_check_digit LIKE '%7'"
CUSTOMER_COHORT_SQL = "SELECT customer_id FROM customers WHERE customer_id % 10 = 7"


def account_cohort(accounts: DataFrame) -> DataFrame:
    """Accounts whose check digit ends in 7."""
    return accounts.where(F.col("account_check_digit").endswith("7")).select("account_id")


def customer_cohort(customers: DataFrame) -> DataFrame:
    """Customers whose id leaves remainder 7 modulo 10."""
    return customers.where(F.col("customer_id") % 10 == 7).select("customer_id")


# Ledger construction.


def unify_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(read_extracts(spark, root))


def unify_transactions_flat(spark: SparkSession, root: str) -> DataFrame:
    return _ledger(read_extracts(spark, root), ledger.FLAT)


def consolidate_transactions(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return ledger.consolidate_transactions(*_movements(x), x.d_time)


def clean_movements(spark: SparkSession, root: str) -> DataFrame:
    return ledger.clean_movements(*_movements(read_extracts(spark, root)))


def classify_pix_direction(spark: SparkSession, root: str) -> DataFrame:
    return ledger.classify_pix_direction(read_extracts(spark, root).pix_movements)


def resolve_time_keys(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return ledger.resolve_time_keys(*_movements(x), x.d_time)


def movement_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected movement rows, written to a quarantine table and read back."""
    session = isolated(spark)
    rejects = ledger.movement_rejects(*_movements(read_extracts(session, root)))
    return catalog.save_table(rejects, "movement_rejects", new_run_dir(session, "quarantine"), mode="overwrite")


# Reports.


def monthly_net_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_net_change(_ledger(read_extracts(spark, root)))


def monthly_account_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_account_balances(_ledger(read_extracts(spark, root)))


def monthly_account_balances_compat(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_account_balances_compat(_ledger(read_extracts(spark, root), ledger.FLAT))


def daily_transactions_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_transactions_report(_ledger(read_extracts(spark, root)))


def customer_financial_overview(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return reports.customer_financial_overview(x.customers, x.accounts, _ledger(x))


def account_incoming_totals(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return reports.account_incoming_totals(x.accounts, _ledger(x))


def top_performing_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return reports.top_performing_accounts(x.accounts, _ledger(x))


def format_currency(spark: SparkSession, root: str) -> DataFrame:
    return analysis.balances_as_currency(reports.monthly_balances_exact(_ledger(read_extracts(spark, root))))


FORMAT_CURRENCY_SQL = f"""
SELECT account_id, month, 'R$' || format('{{:,.2f}}', account_balance) AS balance_text
FROM (
  SELECT account_id, month,
         sum(net_change) OVER (PARTITION BY account_id ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS account_balance
  FROM (
    SELECT account_id, CAST(date_trunc('month', requested_at) AS DATE) AS month,
           sum(CASE WHEN transaction_type IN ('transfer_in', 'pix_in') THEN amount ELSE -amount END) AS net_change
    FROM ({ledger.UNIFY_TRANSACTIONS_SQL}) l
    WHERE requested_at >= TIMESTAMP '2020-01-01 00:00:00' AND requested_at < TIMESTAMP '2021-01-01 00:00:00'
    GROUP BY 1, 2
  ) n
) b
"""


# Drill-downs.


def account_balance_history(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    balances = reports.monthly_account_balances(_ledger(x))
    return analysis.account_balance_history(balances, account_cohort(x.accounts))


def account_rankings(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    ranks = reports.top_performing_accounts(x.accounts, _ledger(x))
    return analysis.account_rankings(ranks, x.accounts, x.customers, account_cohort(x.accounts))


def customer_totals(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    overview = reports.customer_financial_overview(x.customers, x.accounts, _ledger(x))
    return analysis.customer_totals(overview, customer_cohort(x.customers))


def monthly_activity_patterns(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    book = _ledger(x)
    return analysis.monthly_activity_patterns(
        book, x.accounts, reports.daily_totals_exact(book), customer_cohort(x.customers)
    )


def transactions_by_account(spark: SparkSession, root: str) -> DataFrame:
    book = _ledger(read_extracts(spark, root))
    return analysis.transactions_by_account(book, analysis.busiest_account(book))


def account_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    book = _ledger(read_extracts(spark, root))
    return analysis.account_monthly_totals(book, analysis.busiest_account(book))


ACCOUNT_BALANCE_HISTORY_SQL = analysis.ACCOUNT_BALANCE_HISTORY_SQL.format(accounts=ACCOUNT_COHORT_SQL)
MONTHLY_ACTIVITY_PATTERNS_SQL = analysis.MONTHLY_ACTIVITY_PATTERNS_SQL.format(customers=CUSTOMER_COHORT_SQL)
TRANSACTIONS_BY_ACCOUNT_SQL = analysis.TRANSACTIONS_BY_ACCOUNT_SQL.format(account=analysis.BUSIEST_ACCOUNT_SQL)
ACCOUNT_MONTHLY_TOTALS_SQL = analysis.ACCOUNT_MONTHLY_TOTALS_SQL.format(account=analysis.BUSIEST_ACCOUNT_SQL)


# Data-quality checks.

# The names the ingestion check reads: every extract table plus a misspelt one
# that older runs also asked for, which must come out unreadable.
INGESTION_CHECK_NAMES = (*EXTRACT_TABLES, "transfer_out")


def check_ingestion(spark: SparkSession, root: str) -> DataFrame:
    session = isolated(spark)
    for name, table in present_tables(session, root).items():
        if table is not None:
            table.createOrReplaceTempView(name)
    return quality.check_ingestion(session, INGESTION_CHECK_NAMES)


CHECK_INGESTION_SQL = quality.check_ingestion_sql(INGESTION_CHECK_NAMES)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_schema(spark, present_tables(spark, root))


def check_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_timestamps(_ledger(read_extracts(spark, root)))


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    book = ledger.ledger_with_source(*_movements(x), x.d_time)
    return quality.check_orphans(book, x.accounts)


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(read_extracts(spark, root).as_dict())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(read_extracts(spark, root).as_dict())


def undeclared_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns refer to which tables, by their values alone."""
    return references.undeclared_references(read_extracts(spark, root).as_dict())


def check_reports(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return quality.check_reports(publishing.build_reports(stored(_ledger(x), "ledger"), x.accounts, x.customers))


# Generic table operators.


def select_table(spark: SparkSession, root: str) -> DataFrame:
    return tables.select_table(read_extracts(spark, root).accounts, TABLES["accounts"])


SELECT_TABLE_SQL = f"SELECT {', '.join(TABLES['accounts'].fieldNames())} FROM accounts"


def select_filtered(spark: SparkSession, root: str) -> DataFrame:
    customers = tables.select_table(read_extracts(spark, root).customers, TABLES["customers"])
    return tables.select_filtered(customers, {"country_name": "Brasil"})


SELECT_FILTERED_SQL = f"SELECT {', '.join(TABLES['customers'].fieldNames())} FROM customers WHERE country_name = 'Brasil'"


def select_joined(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    owners = x.customers.select("customer_id", "first_name", "last_name", "customer_city")
    cities = x.city.select(F.col("city_id").alias("customer_city"), "city")
    joined = tables.select_joined(
        x.accounts.select("account_id", "customer_id"),
        [(owners, ["customer_id"], "inner"), (cities, ["customer_city"], "left")],
    )
    return joined.select("account_id", "customer_id", "first_name", "last_name", "city")


SELECT_JOINED_SQL = """
SELECT a.account_id, a.customer_id, c.first_name, c.last_name, ci.city
FROM accounts a JOIN customers c ON c.customer_id = a.customer_id
LEFT JOIN city ci ON ci.city_id = c.customer_city
"""


def select_grouped(spark: SparkSession, root: str) -> DataFrame:
    customers = read_extracts(spark, root).customers
    return tables.select_grouped(customers, ["country_name"], {"customer_count": F.count(F.lit(1))})


SELECT_GROUPED_SQL = "SELECT country_name, count(*) AS customer_count FROM customers GROUP BY country_name"


def select_aggregate(spark: SparkSession, root: str) -> DataFrame:
    book = _ledger(read_extracts(spark, root))
    return tables.select_aggregate(
        book,
        {"total_amount": F.sum("amount").cast("double"), "row_count": F.count(F.lit(1))},
    )


SELECT_AGGREGATE_SQL = f"""
SELECT CAST(sum(amount) AS DOUBLE) AS total_amount, count(*) AS row_count FROM ({ledger.UNIFY_TRANSACTIONS_SQL}) l
"""


def select_limited(spark: SparkSession, root: str) -> DataFrame:
    accounts = tables.select_table(read_extracts(spark, root).accounts, TABLES["accounts"])
    return tables.select_limited(accounts, 100, order_by=["account_id"])


# Further analytics.


def account_statements(spark: SparkSession, root: str) -> DataFrame:
    return statements.account_statements(_ledger(read_extracts(spark, root)))


def overdraft_periods(spark: SparkSession, root: str) -> DataFrame:
    return statements.overdraft_periods(_ledger(read_extracts(spark, root)))


def account_balance_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Balances of the next three months."""
    x = read_extracts(spark, root)
    return forecast.account_balance_forecast(x.accounts, _ledger(x))


def matched_transfers(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return transfers.matched_transfers(ledger.ledger_with_source(*_movements(x), x.d_time))


def rolling_account_velocity(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_account_velocity(_ledger(read_extracts(spark, root)))


def payment_outages(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    requests = [read_table(spark, root, name) for name in ("transfer_requests", "pix_requests")]
    return activity.payment_outages(x.transfer_outs, x.pix_movements, *requests, x.d_time)


def pseudonymised_extracts(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Customer totals computed from a stored copy of the extracts without names and real ids.

    Without a ``secret``, a new one is drawn and forgotten.
    """
    x = read_extracts(spark, root)
    copy = new_run_dir(spark, "pseudonymised")
    for name, table in pseudonyms.pseudonymised(x.as_dict(), secret or uuid.uuid4().hex).items():
        table.write.parquet(f"{copy}/{name}.parquet")
    y = read_extracts(spark, copy)
    book = ledger.unify_transactions(*_movements(y), x.d_time)
    overview = reports.customer_financial_overview(y.customers, y.accounts, book)
    cities = y.customers.select("customer_id", "customer_city")
    return cities.join(overview, "customer_id").select("customer_id", "customer_city", *reports.TOTAL_COLUMNS)


def reconcile_ledger_sources(spark: SparkSession, root: str) -> DataFrame:
    return insights.reconcile_ledger_sources(*_movements(read_extracts(spark, root)))


def regional_flow_totals(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return insights.regional_flow_totals(_ledger(x), x.accounts, x.customers, x.city, x.state, x.country)


def customer_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return insights.customer_monthly_statement(_ledger(x), x.accounts, x.customers)


def failure_rates(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return insights.failure_rates(ledger.consolidate_transactions(*_movements(x), x.d_time))


def dormant_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return insights.dormant_accounts(x.accounts, _ledger(x))


def dense_month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return insights.dense_month_end_balances(x.accounts, _ledger(x))


def duplicate_customer_records(spark: SparkSession, root: str) -> DataFrame:
    return insights.duplicate_customer_records(read_extracts(spark, root).customers)


def weekday_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return insights.weekday_activity_profile(*_movements(x), x.d_time, x.d_weekday)


def completion_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return insights.completion_latency_stats(_ledger(read_extracts(spark, root)))


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_accounts(_ledger(read_extracts(spark, root)))


def approx_balance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_balance_quantiles(reports.monthly_balances_exact(_ledger(read_extracts(spark, root))))


def approx_heavy_hitter_accounts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_hitter_accounts(_ledger(read_extracts(spark, root)))


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return identity.customer_identity_clusters(read_extracts(spark, root).customers)


# Jobs that store tables.


def migrate_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The migration with the default orphan rule over the delivery registered as tables."""
    session = isolated(spark)
    register_extracts(read_extracts(session, root))
    outcome = migration.migrate_ledger(session, new_run_dir(session, "ledger"))
    return outcome.as_frame(session)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """The four reports as tables of a database of this run's own, and what checking them found."""
    name, location = _new_database(spark)
    database.open_database(spark, name, location)
    x = read_extracts(spark, root)
    return publishing.publish_reports(stored(_ledger(x), "ledger"), x.accounts, x.customers, name)


def _new_database(spark: SparkSession) -> tuple[str, str]:
    """Name and location of a database of this run's own."""
    return f"bank_{uuid.uuid4().hex}", new_run_dir(spark, "database")


def create_table_as(spark: SparkSession, root: str) -> DataFrame:
    """The daily report stored as a new table of a fresh database."""
    name, location = _new_database(spark)
    database.open_database(spark, name, location)
    daily = reports.daily_transactions_report(_ledger(read_extracts(spark, root)))
    return database.create_table(daily, name, "daily_transactions_snapshot")


def reopen_bank_database(spark: SparkSession, root: str) -> DataFrame:
    """The bank's tables and ledger stored in a database, then found by name and profiled in a later session."""
    name, location = _new_database(spark)
    first = isolated(spark)
    database.open_database(first, name, location)
    x = read_extracts(first, root)
    for table, rows in {**x.as_dict(), migration.LEDGER_TABLE: _ledger(x)}.items():
        database.create_table(rows, name, table)
    later = isolated(spark)
    return database.column_profile({t: later.table(f"`{name}`.`{t}`") for t in database.open_database(later, name, location)})


def rebuild_time_tables(spark: SparkSession, root: str) -> DataFrame:
    """The rebuilt time lookup, stored beside its four calendar tables."""
    x = read_extracts(spark, root)
    base = new_run_dir(spark, "time_tables")
    calendar.rebuilt_time_lookup(x.d_time, *_movements(x)).write.parquet(f"{base}/d_time")
    lookup = spark.read.parquet(f"{base}/d_time")
    for name in calendar.CALENDAR_TABLES:
        calendar.calendar_table(lookup, name).write.parquet(f"{base}/{name}")
    return lookup


def publish_view(spark: SparkSession, root: str) -> DataFrame:
    session = isolated(spark)
    balances = reports.monthly_account_balances(_ledger(read_extracts(session, root)))
    return catalog.publish_view(session, "monthly_account_balances", balances)


def create_bank_tables(spark: SparkSession, root: str) -> DataFrame:
    """Empty banking tables; the delivery at ``root`` is not read."""
    session = isolated(spark)
    return catalog.create_bank_tables(session, new_run_dir(session, "bank_tables"))


def retire_legacy_tables(spark: SparkSession, root: str) -> DataFrame:
    """Migrate (orphans reported, not fatal) without retiring, then retire the sources."""
    session = isolated(spark)
    register_extracts(read_extracts(session, root))
    outcome = migration.migrate_ledger(
        session, new_run_dir(session, "ledger"), fail_on_orphans=False, retire_sources=False
    )
    return catalog.retire_legacy_tables(session, ledger_verified=outcome.outcome == migration.WRITTEN)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    session = isolated(spark)
    register_extracts(read_extracts(session, root, typed=False))
    return catalog.table_inventory(session)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Customers written as CSV and read back with their contract types."""
    customers = read_extracts(spark, root).customers
    target = new_run_dir(spark, "export") + "/customers"
    csv.export_csv(customers, target)
    return csv.read_exported_csv(spark, target, TABLES["customers"])



MIGRATE_LEDGER_SQL = f"""
WITH l AS ({ledger.UNIFY_TRANSACTIONS_SQL}),
counts AS (
  SELECT count(*) AS ledger_rows,
         count(*) FILTER (WHERE requested_at IS NULL OR completed_at IS NULL) AS null_timestamp_rows,
         count(*) FILTER (WHERE account_id IS NOT NULL
                          AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.account_id)) AS orphan_rows
  FROM l
)
SELECT CASE WHEN orphan_rows > 0 THEN 0 ELSE ledger_rows END AS ledger_rows, null_timestamp_rows, orphan_rows,
       CASE WHEN orphan_rows > 0 THEN 'failed' ELSE 'written' END AS outcome
FROM counts
"""

RETIRE_LEGACY_TABLES_SQL = """
SELECT * FROM (VALUES ('transfer_ins', true, false), ('transfer_outs', true, false), ('pix_movements', true, false))
  t(table_name, existed_before, exists_after)
"""

_CONTRACT_ROWS_SQL = ", ".join(
    f"('{table}', '{field.name}', {i + 1}, '{spark_type_name(field.dataType)}')"
    for table, schema in TABLES.items()
    for i, field in enumerate(schema.fields)
)

TABLE_INVENTORY_SQL = f"""
SELECT * FROM (VALUES {_CONTRACT_ROWS_SQL}) t(table_name, column_name, position, data_type)
"""

CREATE_BANK_TABLES_SQL = f"""
SELECT table_name, column_name, CAST(position AS BIGINT) AS position, data_type, CAST(0 AS BIGINT) AS row_count
FROM (VALUES {", ".join(
    f"('{table}', '{field.name}', {i + 1}, '{spark_type_name(field.dataType)}')"
    for table, schema in BANK_TABLES.items()
    for i, field in enumerate(schema.fields)
)}) t(table_name, column_name, position, data_type)
"""

EXPORT_CSV_SQL = f"SELECT {', '.join(TABLES['customers'].fieldNames())} FROM customers"


# Streaming jobs: the movement tables of the delivery are read as file streams.


def _delivery_streams(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each movement table as a stream of its files, be it one file or a folder of them.

    A plain path would have to be a folder; a pattern may also match one file.
    """
    return stream.movement_streams(spark, {table: f"{root.rstrip('/')}/{table}.parque[t]" for table in MOVEMENT_TABLES})


def streaming_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream_ledger")
    d_time = read_table(spark, root, "d_time")
    stream.streaming_ledger_ingest(_delivery_streams(spark, root), d_time, f"{base}/ledger", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/ledger").select(*ledger.LEDGER_COLUMNS)


def streaming_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream_daily")
    d_time = read_table(spark, root, "d_time")
    stream.streaming_daily_totals(_delivery_streams(spark, root), d_time, f"{base}/daily", f"{base}/checkpoint")
    return stream.read_daily_totals(spark, f"{base}/daily")


def streaming_account_balances(spark: SparkSession, root: str) -> DataFrame:
    base = new_run_dir(spark, "stream_balances")
    d_time = read_table(spark, root, "d_time")
    stream.streaming_monthly_net_change(_delivery_streams(spark, root), d_time, f"{base}/net", f"{base}/checkpoint")
    return stream.read_account_balances(spark, f"{base}/net")


# Synthetic data: each generator is sized by the delivery table it stands in for.

GENERATOR_SEED = 20240101
GENERATOR_AS_OF = dt.datetime(2021, 1, 15)


def _rows(df: DataFrame) -> int:
    return df.count()


def generate_geography(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return synthetic.generate_geography(
        spark, _rows(x.country), _rows(x.state), _rows(x.city), GENERATOR_SEED
    )


def generate_customers(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return synthetic.generate_customers(spark, x.city, _rows(x.customers), GENERATOR_SEED)


def generate_accounts(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return synthetic.generate_accounts(spark, x.customers, _rows(x.accounts), GENERATOR_SEED, GENERATOR_AS_OF)


def generate_transfers(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return synthetic.generate_transfers(
        spark, x.accounts, _rows(x.transfer_ins), _rows(x.transfer_outs), GENERATOR_SEED
    )


def generate_pix_movements(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return synthetic.generate_pix_movements(spark, x.accounts, _rows(x.pix_movements), GENERATOR_SEED)


def generate_calendar(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    weeks = x.d_time.select("week_id").distinct()
    return synthetic.generate_calendar(
        spark, _rows(x.d_month), _rows(x.d_year), _rows(weeks), _rows(x.d_weekday), GENERATOR_AS_OF
    )


def generate_time_dimension(spark: SparkSession, root: str) -> DataFrame:
    x = read_extracts(spark, root)
    return synthetic.generate_time_dimension(spark, max(2000, _rows(x.d_time)), GENERATOR_AS_OF)


def generate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders as many as the delivery's customers, written as a CSV extract and read back."""
    x = read_extracts(spark, root)
    orders = synthetic.generate_orders(spark, _rows(x.customers), GENERATOR_SEED, GENERATOR_AS_OF)
    target = new_run_dir(spark, "orders") + "/orders"
    csv.export_csv(orders, target)
    return csv.read_exported_csv(spark, target, ORDERS)


# Model-based scores.


def movement_failure_model(spark: SparkSession, root: str) -> DataFrame:
    """Failure risk of every movement, from a model trained on the delivery's labelled movements."""
    x = read_extracts(spark, root)
    consolidated = ledger.consolidate_transactions(*_movements(x), x.d_time)
    return models.movement_failure_model(consolidated, x.accounts).scores


def movement_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return models.movement_anomaly_scores(_ledger(read_extracts(spark, root)))


def stored_ledger_balances(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balances read back from the migrated ledger, pruned to the 2020 month folders.

    The migration stores the ledger (orphans reported, not fatal; sources kept),
    then the report reads only the 2020 partitions of the stored copy.
    """
    session = isolated(spark)
    register_extracts(read_extracts(session, root))
    path = new_run_dir(session, "ledger")
    migration.migrate_ledger(session, path, fail_on_orphans=False, retire_sources=False)
    return reports.monthly_account_balances(migration.read_ledger(session, path))
