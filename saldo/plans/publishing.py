"""Publishing the four ledger reports as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.operators.quality import ERROR, check_reports
from saldo.operators.reports import (
    customer_financial_overview,
    daily_transactions_report,
    monthly_account_balances,
    top_performing_accounts,
)
from saldo.sources.database import replace_table

REPORT_NAMES = (
    "monthly_account_balances",
    "daily_transactions_report",
    "customer_financial_overview",
    "top_performing_accounts",
)


class ReportCheckError(RuntimeError):
    """A report that must not be empty is empty."""


def build_reports(ledger: DataFrame, accounts: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The four report plans over one ledger."""
    return {
        "monthly_account_balances": monthly_account_balances(ledger),
        "daily_transactions_report": daily_transactions_report(ledger),
        "customer_financial_overview": customer_financial_overview(customers, accounts, ledger),
        "top_performing_accounts": top_performing_accounts(accounts, ledger),
    }


def publish_reports(
    ledger: DataFrame,
    accounts: DataFrame,
    customers: DataFrame,
    database: str,
    raise_on_error: bool = True,
) -> DataFrame:
    """Store each report as a table of an open database and check them.

    Each report replaces an earlier table of its name. The findings (one row
    per report: report_name, row_count, severity) are stored too, as
    ``report_checks``; then, with ``raise_on_error``, an empty balance or daily
    report raises ``ReportCheckError``.
    """
    planned = build_reports(ledger, accounts, customers)
    stored = {name: replace_table(df, database, name) for name, df in planned.items()}
    findings = replace_table(check_reports(stored), database, "report_checks")
    if raise_on_error:
        failed = [r["report_name"] for r in findings.where(F.col("severity") == ERROR).collect()]
        if failed:
            raise ReportCheckError(f"empty reports: {', '.join(failed)}")
    return findings

