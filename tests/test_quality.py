"""Data-quality checks on the edge bank with one planted fault at a time (faults made up for the tests)."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from fixtures import ROWS, edge_bank
from saldo.operators import ledger, quality, reports
from saldo.plans import publishing
from saldo.sources.database import open_database
from saldo.sources.parquet import register_extracts


def _ledger(x):
    return ledger.unify_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)


def test_clean_bank_has_no_findings(spark):
    x = edge_bank(spark)
    assert quality.check_primary_keys(x.as_dict()).count() == 0
    missing = {r["child"]: r["missing_rows"] for r in quality.check_foreign_keys(x.as_dict()).collect()}
    assert len(missing) == 16
    assert missing["transfer_ins.transaction_requested_at"] == 1 and missing["transfer_ins.transaction_completed_at"] == 1
    assert sum(missing.values()) == 2


def test_duplicate_time_key_is_reported_and_never_repeats_money(spark):
    copy = (3, dt.datetime(2020, 3, 5, 12, 0), 0, 0, 0, 0)
    x = edge_bank(spark, {"d_time": [*ROWS["d_time"], copy]})
    found = [(r["table_name"], r["key_value"], r["row_count"]) for r in quality.check_primary_keys(x.as_dict()).collect()]
    assert found == [("d_time", "3", 2)]
    assert _ledger(x).count() == 9


def test_unknown_city_is_a_missing_parent(spark):
    customers = [*ROWS["customers"], (4, "Ivo", "Sá", 77, None, None)]
    x = edge_bank(spark, {"customers": customers})
    missing = {r["child"]: r["missing_rows"] for r in quality.check_foreign_keys(x.as_dict()).collect()}
    assert missing["customers.customer_city"] == 1


def test_missing_column_makes_table_unreadable_and_shows_in_schema_check(spark):
    session = spark.newSession()
    x = edge_bank(session)
    register_extracts(x)
    x.customers.drop("cpf").createOrReplaceTempView("customers")
    found = {r["table_name"]: (r["readable"], r["rows_found"]) for r in quality.check_ingestion(session, ["customers", "accounts", "nope"]).collect()}
    assert found == {"customers": (False, None), "accounts": (True, 4), "nope": (False, None)}
    tables = {**x.as_dict(), "customers": session.table("customers")}
    rows = quality.check_schema(session, tables).where("NOT in_table OR NOT in_contract").collect()
    assert [(r["table_name"], r["column_name"], r["in_contract"], r["in_table"]) for r in rows] == [
        ("customers", "cpf", True, False)
    ]


def test_extra_column_is_reported_for_every_table(spark):
    x = edge_bank(spark)
    tables = {**x.as_dict(), "state": x.state.withColumn("extra", F.lit(1)), "city": x.city.drop("state_id")}
    rows = quality.check_schema(spark, tables).where("NOT in_table OR NOT in_contract").collect()
    assert {(r["table_name"], r["column_name"]) for r in rows} == {("state", "extra"), ("city", "state_id")}


def test_empty_ledger_fails_the_blocking_reports(spark, scratch):
    session = spark.newSession()
    empty = {name: [] for name in ("transfer_ins", "transfer_outs", "pix_movements")}
    x = edge_bank(session, empty)
    book = _ledger(x)
    severities = {r["report_name"]: (r["row_count"], r["severity"]) for r in quality.check_reports(publishing.build_reports(book, x.accounts, x.customers)).collect()}
    assert severities["monthly_account_balances"] == (0, "error")
    assert severities["daily_transactions_report"] == (0, "error")
    assert severities["customer_financial_overview"] == (3, "ok")
    assert severities["top_performing_accounts"] == (4, "ok")
    name = f"bank_{uuid.uuid4().hex}"
    open_database(spark, name, f"{scratch}/reports")
    with pytest.raises(publishing.ReportCheckError):
        publishing.publish_reports(book, x.accounts, x.customers, name)
    assert session.table(f"{name}.report_checks").count() == 4


def test_orphans_per_source_table(spark):
    orphan = [*ROWS["pix_movements"], (3, 999, "in", ROWS["pix_movements"][0][3], 2, "2", "completed")]
    x = edge_bank(spark, {"pix_movements": orphan})
    book = ledger.ledger_with_source(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)
    found = {r["source_table"]: r["orphan_rows"] for r in quality.check_orphans(book, x.accounts).collect()}
    assert found == {"transfer_ins": 0, "transfer_outs": 0, "pix_movements": 1}
    assert reports.monthly_account_balances(book.select(*ledger.LEDGER_COLUMNS)).where("account_id = 999").count() == 1
