"""Reports on the hand-made edge bank, under directional and under flat payment labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import edge_bank
from saldo.operators import analysis, ledger, reports


def _ledger(x, labels=ledger.DIRECTIONAL):
    return ledger.unify_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time, labels)


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def bank(spark):
    return edge_bank(spark)


def test_ledger_keeps_nine_rows_with_stable_ids(bank):
    rows = _ledger(bank).collect()
    assert len(rows) == 9
    ids = {r["transaction_id"] for r in rows}
    assert "transfer_ins:1" in ids and "transfer_outs:1" in ids and "pix_movements:1" in ids
    assert len(ids) == 9


def test_unknown_time_key_keeps_row_with_null_time(bank):
    row = [r for r in _ledger(bank).collect() if r["transaction_id"] == "transfer_ins:6"][0]
    assert row["requested_at"] is None and row["status"] is None


@pytest.mark.parametrize(
    "compat, expected",
    [
        (False, {(10, "2020-01"): 100, (10, "2020-03"): 90, (11, "2020-12"): 100, (20, "2020-01"): -7, (20, "2020-03"): -12}),
        (True, {(10, "2020-01"): 100, (10, "2020-03"): 50, (11, "2020-12"): 40, (20, "2020-01"): -7, (20, "2020-03"): -12}),
    ],
)
def test_monthly_balances(bank, compat, expected):
    if compat:
        balances = reports.monthly_account_balances_compat(_ledger(bank, ledger.FLAT))
    else:
        balances = reports.monthly_account_balances(_ledger(bank))
    got = {(r["account_id"], r["month"].strftime("%Y-%m")): r["account_balance"] for r in balances.collect()}
    assert got == expected


@pytest.mark.parametrize(
    "labels, expected",
    [
        (ledger.DIRECTIONAL, {10: (620, 1), 11: (100, 2), 20: (100, 2), 21: (0, 4)}),
        (ledger.FLAT, {10: (600, 1), 11: (100, 2), 20: (100, 2), 21: (0, 4)}),
    ],
)
def test_rank_ties_share_and_skip(bank, labels, expected):
    ranked = reports.top_performing_accounts(bank.accounts, _ledger(bank, labels))
    got = {r["account_id"]: (r["total_incoming"], r["performance_rank"]) for r in ranked.collect()}
    assert got == expected


@pytest.mark.parametrize(
    "labels, expected",
    [
        (ledger.DIRECTIONAL, {1: (700, 30, 20, 0), 2: (100, 5, 0, 7), 3: (0, 0, 0, 0)}),
        (ledger.FLAT, {1: (700, 30, 0, 0), 2: (100, 5, 0, 0), 3: (0, 0, 0, 0)}),
    ],
)
def test_customer_overview(bank, labels, expected):
    overview = reports.customer_financial_overview(bank.customers, bank.accounts, _ledger(bank, labels))
    got = {r[0]: tuple(r[3:]) for r in overview.collect()}
    assert got == expected


@pytest.mark.parametrize(
    "labels, expected",
    [
        (
            ledger.DIRECTIONAL,
            {
                dt.date(2019, 12, 15): (500, 0, 0, 0),
                dt.date(2020, 1, 10): (100, 0, 0, 7),
                dt.date(2020, 3, 5): (0, 35, 20, 0),
                dt.date(2020, 12, 31): (100, 0, 0, 0),
                None: (100, 0, 0, 0),
            },
        ),
        (
            ledger.FLAT,
            {
                dt.date(2019, 12, 15): (500, 0, 0, 0),
                dt.date(2020, 1, 10): (100, 0, 0, 0),
                dt.date(2020, 3, 5): (0, 35, 0, 0),
                dt.date(2020, 12, 31): (100, 0, 0, 0),
                None: (100, 0, 0, 0),
            },
        ),
    ],
)
def test_daily_report(bank, labels, expected):
    daily = reports.daily_transactions_report(_ledger(bank, labels))
    assert {r[0]: tuple(r[1:]) for r in daily.collect()} == expected


@pytest.mark.parametrize(
    "labels, expected",
    [(ledger.DIRECTIONAL, {"2020-01": (107, 1), "2020-03": (55, 1)}), (ledger.FLAT, {"2020-01": (100, 1), "2020-03": (35, 1)})],
)
def test_activity_patterns_use_bank_volume_on_cohort_days(bank, labels, expected):
    book = _ledger(bank, labels)
    patterns = analysis.monthly_activity_patterns(book, bank.accounts, reports.daily_totals_exact(book), [2])
    assert {r["month"]: (r["total_volume"], r["transaction_days"]) for r in patterns.collect()} == expected


def test_empty_cohort_gives_no_rows(bank):
    balances = reports.monthly_account_balances(_ledger(bank))
    assert analysis.account_balance_history(balances, []).count() == 0
    assert analysis.account_balance_history(balances, [999]).count() == 0


def test_rankings_are_bank_wide_before_the_cohort(bank):
    ranks = reports.top_performing_accounts(bank.accounts, _ledger(bank))
    got = analysis.account_rankings(ranks, bank.accounts, bank.customers, ["20", "21"]).collect()
    assert {(r["account_id"], r["performance_rank"], r["customer_name"]) for r in got} == {(20, 2, None), (21, 4, None)}


def test_currency_text(bank):
    text = analysis.balances_as_currency(reports.monthly_balances_exact(_ledger(bank)))
    got = {(r["account_id"], r["month"].month): r["balance_text"] for r in text.collect()}
    assert got[(20, 3)] == "R$-12.00" and got[(10, 1)] == "R$100.00"


def test_last_balance_equals_signed_sum(bank):
    book = _ledger(bank)
    balances = reports.monthly_account_balances(book)
    net = reports.monthly_net_change(book)
    totals = {r[0]: r[1] for r in net.groupBy("account_id").sum("net_change").collect()}
    last = {}
    for r in balances.orderBy("month").collect():
        last[r["account_id"]] = r["account_balance"]
    assert last == totals


def test_generic_table_operators(bank):
    from saldo.operators import tables

    customers = bank.customers
    assert tables.select_filtered(customers, {"first_name": "Ana"}).count() == 1
    assert tables.select_filtered(customers, condition="last_name IS NULL").count() == 1
    assert tables.select_filtered(customers, {"first_name": "Rui"}, "customer_id = 2").count() == 1
    grouped = tables.select_grouped(
        bank.accounts, ["customer_id"], {"n": "count(*)"}, having="n > 1", order_by=["customer_id"]
    ).collect()
    assert [(r["customer_id"], r["n"]) for r in grouped] == [(1, 2), (2, 2)]
    assert tables.select_limited(bank.accounts, 0).count() == 4
    first = tables.select_limited(bank.accounts, 2, order_by=["account_id"]).collect()
    assert [r["account_id"] for r in first] == [10, 11]


def test_joins_and_migration_bind_by_name(bank):
    from saldo.operators import tables
    from saldo.schemas import TABLES

    owners = bank.customers.select("customer_id", "first_name")
    joined = tables.select_joined(bank.accounts.select("account_id", F.col("customer_id").alias("owner")), [(owners, "owner = customer_id", "left")])
    assert {(r["account_id"], r["first_name"]) for r in joined.collect()} == {(10, "Ana"), (11, "Ana"), (20, "Rui"), (21, "Rui")}
    migrated = tables.migrate_rows(
        bank.pix_movements,
        TABLES["transfer_ins"],
        {"status": "upper(status)", "id": "id", "amount": "pix_amount", "account_id": "account_id"},
        condition="in_or_out IN ('in', 'pix_in')",
    ).collect()
    assert [(r["id"], r["amount"], r["status"], r["transaction_requested_at"]) for r in migrated] == [(1, 20, "COMPLETED", None)]
    assert list(migrated[0].asDict()) == TABLES["transfer_ins"].fieldNames()
