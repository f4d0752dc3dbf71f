"""Auditing a stored ledger against balances that were computed without it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import normalise
from fixtures import edge_bank
from saldo.operators import insights, ledger, statements


def test_reconciliation_points_at_the_damaged_month(spark):
    bank = edge_bank(spark)
    book = ledger.unify_transactions(bank.transfer_ins, bank.transfer_outs, bank.pix_movements, bank.d_time)
    balances = insights.dense_month_end_balances(bank.accounts, book)

    def audit(stored):
        return normalise(statements.reconcile_customer_balances(stored, balances, bank.accounts, bank.customers).collect())

    assert audit(book) == [(1, 190.0, 190.0, 0.0, None), (2, -12.0, -12.0, 0.0, None), (3, 0.0, 0.0, 0.0, None)]
    march = F.coalesce(F.month("requested_at") == 3, F.lit(False))
    assert audit(book.where(~march)) == [
        (1, 200.0, 190.0, 10.0, dt.date(2020, 3, 1)),
        (2, -7.0, -12.0, 5.0, dt.date(2020, 3, 1)),
        (3, 0.0, 0.0, 0.0, None),
    ]
