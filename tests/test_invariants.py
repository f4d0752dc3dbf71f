"""Laws that must hold on any delivery, and the time-key rule against a plain statement of it."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from saldo.functions.keys import parse_time_key
from saldo.operators import insights, ledger, reports
from saldo.sources.parquet import read_extracts

BLANKS = " \t\n\r\f\x0b"


def _rule(text: str | None) -> int | None:
    """The key rule in plain Python: trimmed, optionally signed decimal digits, within 64 bits."""
    if text is None:
        return None
    core = text.strip(BLANKS)
    body = core[1:] if core[:1] in "+-" else core
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(core)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-. \tNoneab\n", max_size=22) | st.none(), min_size=1, max_size=40))
def test_time_key_parse_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(parse_time_key("text")).collect()]
    assert got == [_rule(t) for t in texts]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def bank(spark, request):
    return read_extracts(spark, data_dir(request.param))


def test_kept_plus_rejected_is_the_input(bank):
    args = (bank.transfer_ins, bank.transfer_outs, bank.pix_movements)
    kept = ledger.clean_movements(*args).groupBy("source_table").count()
    dropped = ledger.movement_rejects(*args).groupBy("source_table").count()
    sizes = {"transfer_ins": bank.transfer_ins.count(), "transfer_outs": bank.transfer_outs.count(), "pix_movements": bank.pix_movements.count()}
    together = {r[0]: r[1] for r in kept.unionByName(dropped).groupBy("source_table").sum("count").collect()}
    assert together == sizes


def test_daily_totals_equal_account_totals(bank):
    book = ledger.unify_transactions(bank.transfer_ins, bank.transfer_outs, bank.pix_movements, bank.d_time)
    daily = reports.daily_totals_exact(book).agg(*[F.sum(c) for c in reports.TOTAL_COLUMNS]).first()
    per_account = reports.account_type_totals(book).agg(*[F.sum(c) for c in reports.TOTAL_COLUMNS]).first()
    no_account = (
        book.where(F.col("account_id").isNull())
        .agg(*[F.coalesce(F.sum(F.when(F.col("transaction_type") == k, F.col("amount"))), F.lit(0)) for k in ("transfer_in", "transfer_out", "pix_in", "pix_out")])
        .first()
    )
    assert [daily[i] - per_account[i] for i in range(4)] == [no_account[i] for i in range(4)]


def test_dense_balances_agree_with_sparse_and_end_on_signed_sum(bank):
    book = ledger.unify_transactions(bank.transfer_ins, bank.transfer_outs, bank.pix_movements, bank.d_time)
    sparse = reports.monthly_account_balances(book)
    dense = insights.dense_month_end_balances(bank.accounts, book)
    joined = sparse.join(dense, ["account_id", "month"])
    assert joined.where(F.abs(F.col("account_balance") - F.col("month_end_balance")) > 1e-6).count() == 0
    net = reports.monthly_net_change_exact(book).groupBy("account_id").agg(F.sum("net_change").alias("total"))
    last = sparse.groupBy("account_id").agg(F.max_by("account_balance", "month").alias("last"))
    mismatched = last.join(net, "account_id").where(F.abs(F.col("last") - F.col("total").cast("double")) > 1e-6)
    assert mismatched.count() == 0
