"""Data-quality checks. Each returns a DataFrame of findings; callers decide what is fatal.

Checks that count rows pre-aggregate by key before they join, so a hot key
(such as the busiest account) becomes one row before any shuffle join.
Multi-table checks build one DataFrame per table and union them, so Spark
runs them as one job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.keys import parse_time_key
from saldo.operators.ledger import LEDGER_WITH_SOURCE_SQL, PARSE_KEY_SQL, UNIFY_TRANSACTIONS_SQL
from saldo.operators.reports import (
    DAILY_TRANSACTIONS_REPORT_SQL,
    MONTHLY_ACCOUNT_BALANCES_SQL,
    TOP_PERFORMING_ACCOUNTS_SQL,
)
from saldo.schemas import MOVEMENT_TABLES, PRIMARY_KEYS, REFERENCES, TABLES, Reference

ERROR = "error"
WARNING = "warning"
OK = "ok"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_ingestion(
    spark: SparkSession,
    names: Iterable[str],
    contracts: Mapping[str, T.StructType] = TABLES,
    sample_rows: int = 5,
) -> DataFrame:
    """Smoke-read up to ``sample_rows`` rows of each named table through its contract.

    One row per name: ``readable`` is true when the table exists and has all
    of its contract's columns; then ``rows_found`` is the number of rows read.
    Otherwise ``readable`` is false and ``rows_found`` null. Never raises on a
    finding.
    """
    schema = "table_name string, readable boolean, rows_found bigint"
    frames = []
    for name in names:
        contract = contracts.get(name)
        table = spark.table(name) if spark.catalog.tableExists(name) else None
        if table is None or contract is None or not set(contract.fieldNames()) <= set(table.columns):
            frames.append(spark.createDataFrame([(name, False, None)], schema))
            continue
        sample = table.select(*contract.fieldNames()).limit(sample_rows)
        frames.append(
            sample.agg(F.count(F.xxhash64(*contract.fieldNames())).alias("rows_found")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("readable"), "rows_found"
            )
        )
    if not frames:
        return spark.createDataFrame([], schema)
    return _union(frames)


def check_schema(
    spark: SparkSession,
    tables: Mapping[str, DataFrame | None],
    contracts: Mapping[str, T.StructType] = TABLES,
) -> DataFrame:
    """Per table and column name, whether the name is in the contract and in the table.

    Names compare as sets, exactly. Every contract table is checked; a missing
    table has no columns. Only schemas are read, never rows.
    """
    rows = []
    for name, contract in contracts.items():
        df = tables.get(name)
        actual = list(df.columns) if df is not None else []
        expected = contract.fieldNames()
        for column in expected + [c for c in actual if c not in expected]:
            rows.append((name, column, column in expected, column in actual))
    return spark.createDataFrame(rows, "table_name string, column_name string, in_contract boolean, in_table boolean")


def check_timestamps(ledger: DataFrame) -> DataFrame:
    """Ledger row count and rows whose request or completion time is null. Informational."""
    return ledger.agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.count_if(F.col("requested_at").isNull() | F.col("completed_at").isNull()).alias("null_timestamp_rows"),
    )


def check_orphans(ledger_with_source: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per source table, ledger rows whose non-null account is missing from ``accounts``.

    A null ledger account is not an orphan, and a null in ``accounts`` hides
    nothing (an anti join, not ``NOT IN``).
    """
    per_account = (
        ledger_with_source.where(F.col("account_id").isNotNull())
        .groupBy("source_table", "account_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())
    orphans = per_account.join(known, "account_id", "left_anti").groupBy("source_table").agg(
        F.sum("_rows").alias("orphan_rows")
    )
    spark = ledger_with_source.sparkSession
    sources = spark.createDataFrame([(t,) for t in MOVEMENT_TABLES], "source_table string")
    return sources.join(orphans, "source_table", "left").select(
        "source_table", F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )


def count_orphans(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """One-row count of ledger rows with a non-null account missing from ``accounts``."""
    per_account = (
        ledger.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("_rows"))
    )
    known = accounts.select("account_id").where(F.col("account_id").isNotNull())
    return per_account.join(known, "account_id", "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows")
    )


def check_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Every key value that is null or held by two or more rows, per table.

    ``key_value`` is the value as decimal text, null for the null key.
    """
    frames = []
    for name, key in keys.items():
        counts = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        findings = counts.where(F.col(key).isNull() | (F.col("row_count") >= 2))
        frames.append(
            findings.select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "row_count"
            )
        )
    return _union(frames)


def _reference_key(df: DataFrame, ref: Reference) -> Column:
    column = ref.child_column
    if ref.as_time_key:
        return parse_time_key(column, isinstance(df.schema[column].dataType, T.IntegralType))
    return F.col(column).cast("bigint")


def _tagged_keys(df: DataFrame, pairs: list[tuple[str, Column]]) -> DataFrame:
    """One scan of ``df`` giving a (reference, key) row for every pair."""
    tagged = F.explode(F.array(*[F.struct(F.lit(name).alias("child"), key.alias("_key")) for name, key in pairs]))
    return df.select(tagged.alias("_t")).select("_t.child", "_t._key").where(F.col("_key").isNotNull())


def check_foreign_keys(
    tables: Mapping[str, DataFrame], references: Iterable[Reference] = REFERENCES
) -> DataFrame:
    """Per declared reference, child rows whose non-null reference has no parent.

    Each child table is scanned once: all its references become
    (reference, key) rows, counted per distinct key with map-side combining.
    Each parent key column is scanned once too, tagged with every reference
    that points at it. One anti join on (reference, key) then finds the
    missing parents. Time keys held as text refer only when they parse.
    """
    refs = list(references)
    by_child: dict[str, list[Reference]] = {}
    by_parent: dict[tuple[str, str], list[Reference]] = {}
    for ref in refs:
        by_child.setdefault(ref.child_table, []).append(ref)
        by_parent.setdefault((ref.parent_table, ref.parent_column), []).append(ref)
    children = _union(
        [_tagged_keys(tables[t], [(r.child, _reference_key(tables[t], r)) for r in group]) for t, group in by_child.items()]
    )
    per_key = children.groupBy("child", "_key").agg(F.count(F.lit(1)).alias("_rows"))
    parents = _union(
        [
            _tagged_keys(tables[table], [(r.child, F.col(column).cast("bigint")) for r in group])
            for (table, column), group in by_parent.items()
        ]
    )
    missing = per_key.join(parents, ["child", "_key"], "left_anti").groupBy("child").agg(
        F.sum("_rows").alias("missing_rows")
    )
    spark = children.sparkSession
    declared = spark.createDataFrame([(r.child, r.parent) for r in refs], "child string, parent string")
    return declared.join(missing, "child", "left").select(
        "child", "parent", F.coalesce(F.col("missing_rows"), F.lit(0)).cast("bigint").alias("missing_rows")
    )


# Reports whose emptiness is an error; the others only warn.
BLOCKING_REPORTS = ("monthly_account_balances", "daily_transactions_report")


def check_reports(reports: Mapping[str, DataFrame | None]) -> DataFrame:
    """Per report: its row count and a severity.

    'ok' when it has rows; otherwise 'error' for the balance and daily
    reports and 'warning' for the others. A missing report counts as empty.
    """
    frames = []
    spark = None
    for name, df in reports.items():
        if df is None:
            continue
        spark = df.sparkSession
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count"))
    missing = [name for name, df in reports.items() if df is None]
    if spark is None:
        raise ValueError("check_reports needs at least one report DataFrame")
    if missing:
        frames.append(spark.createDataFrame([(m, 0) for m in missing], "report_name string, row_count bigint"))
    counts = _union(frames)
    empty_severity = F.when(F.col("report_name").isin(*BLOCKING_REPORTS), F.lit(ERROR)).otherwise(F.lit(WARNING))
    return counts.select(
        "report_name",
        "row_count",
        F.when(F.col("row_count") > 0, F.lit(OK)).otherwise(empty_severity).alias("severity"),
    )


# Reference SQL (DuckDB dialect).

CHECK_TIMESTAMPS_SQL = f"""
SELECT count(*) AS ledger_rows,
       count(*) FILTER (WHERE requested_at IS NULL OR completed_at IS NULL) AS null_timestamp_rows
FROM ({UNIFY_TRANSACTIONS_SQL}) l
"""

CHECK_ORPHANS_SQL = f"""
SELECT s.source_table, CAST(coalesce(o.orphan_rows, 0) AS BIGINT) AS orphan_rows
FROM (VALUES ('transfer_ins'), ('transfer_outs'), ('pix_movements')) s(source_table)
LEFT JOIN (
  SELECT source_table, count(*) AS orphan_rows
  FROM ({LEDGER_WITH_SOURCE_SQL}) l
  WHERE l.account_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = l.account_id)
  GROUP BY source_table
) o ON o.source_table = s.source_table
"""

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) >= 2"
    for table, key in PRIMARY_KEYS.items()
)


def _reference_sql(ref: Reference) -> str:
    key = PARSE_KEY_SQL.format(f"c.{ref.child_column}") if ref.as_time_key else f"c.{ref.child_column}"
    return (
        f"SELECT '{ref.child}' AS child, '{ref.parent}' AS parent, count(*) AS missing_rows "
        f"FROM {ref.child_table} c WHERE ({key}) IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {ref.parent_table} p WHERE p.{ref.parent_column} = ({key}))"
    )


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_reference_sql(ref) for ref in REFERENCES)

_CONTRACT_COLUMNS_SQL = ", ".join(
    f"('{table}', '{column}')" for table, schema in TABLES.items() for column in schema.fieldNames()
)

CHECK_SCHEMA_SQL = f"""
WITH contract(table_name, column_name) AS (VALUES {_CONTRACT_COLUMNS_SQL}),
actual AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT table_name FROM contract)
)
SELECT coalesce(c.table_name, a.table_name) AS table_name, coalesce(c.column_name, a.column_name) AS column_name,
       c.column_name IS NOT NULL AS in_contract, a.column_name IS NOT NULL AS in_table
FROM contract c
FULL OUTER JOIN actual a ON a.table_name = c.table_name AND a.column_name = c.column_name
"""

CHECK_REPORTS_SQL = f"""
SELECT report_name, row_count,
       CASE WHEN row_count > 0 THEN 'ok'
            WHEN report_name IN ('monthly_account_balances', 'daily_transactions_report') THEN 'error'
            ELSE 'warning' END AS severity
FROM (
  SELECT 'monthly_account_balances' AS report_name, (SELECT count(*) FROM ({MONTHLY_ACCOUNT_BALANCES_SQL}) r) AS row_count
  UNION ALL SELECT 'daily_transactions_report', (SELECT count(*) FROM ({DAILY_TRANSACTIONS_REPORT_SQL}) r)
  UNION ALL SELECT 'customer_financial_overview', (SELECT count(*) FROM customers)
  UNION ALL SELECT 'top_performing_accounts', (SELECT count(*) FROM ({TOP_PERFORMING_ACCOUNTS_SQL}) r)
) counts
"""


def check_ingestion_sql(names: Iterable[str], contracts: Mapping[str, T.StructType] = TABLES) -> str:
    """Reference SQL of ``check_ingestion`` when exactly the contract tables are registered."""
    parts = []
    for name in names:
        if name in contracts:
            parts.append(
                f"SELECT '{name}' AS table_name, true AS readable, "
                f"(SELECT count(*) FROM (SELECT * FROM {name} LIMIT 5) s) AS rows_found"
            )
        else:
            parts.append(f"SELECT '{name}' AS table_name, false AS readable, CAST(NULL AS BIGINT) AS rows_found")
    return "\nUNION ALL\n".join(parts)
