"""Balance forecasts: planted trends are followed, chance is not, and errors are those of held-out months."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from saldo.operators.forecast import account_balance_forecast
from saldo.plans import jobs
from saldo.schemas import LEDGER


def bank(spark, change):
    """Twelve months of one movement each for 300 accounts, made up for the test, and one movement in the month after."""
    rows = []
    for account in range(300):
        for month in range(1, 13):
            amount = change(account)
            kind = "pix_in" if amount > 0 else "pix_out"
            rows.append((f"{account}-{month}", account, Decimal(abs(amount)), kind, dt.datetime(2020, month, 9), None, None))
    rows.append(("last", 0, Decimal(5000), "pix_in", dt.datetime(2021, 1, 2), None, None))
    accounts = spark.createDataFrame([(k,) for k in range(301)], "account_id long")
    return accounts, spark.createDataFrame(rows, LEDGER)


def test_steady_savers_go_on(spark):
    rng = random.Random(1)
    found = account_balance_forecast(*bank(spark, lambda account: (-1) ** account * (100 + rng.randrange(-20, 20)))).collect()
    assert len(found) == 301 * 3
    for row in found:
        ahead = row.month.month
        if row.account_id == 300:
            assert (row.last_balance, row.forecast_balance, row.low, row.high, row.forecast_error) == (0, 0, 0, 0, None)
            continue
        assert abs(row.forecast_balance - row.last_balance - (-1) ** row.account_id * 100 * ahead) < 12 * ahead
        assert row.low < row.forecast_balance < row.high
        assert row.forecast_error < 0.3 * row.unchanged_error


def test_chance_is_not_followed(spark):
    rng = random.Random(2)
    found = account_balance_forecast(*bank(spark, lambda account: rng.choice([-100, 100]))).collect()
    assert max(abs(r.forecast_balance - r.last_balance) for r in found) < 60
    assert all(r.forecast_error < 1.05 * r.unchanged_error for r in found if r.forecast_error is not None)


def test_no_movements(spark):
    accounts = spark.createDataFrame([(1,)], "account_id long")
    found = account_balance_forecast(accounts, spark.createDataFrame([], LEDGER)).collect()
    assert [r.forecast_balance for r in found] == [0, 0, 0]


def test_ledger_is_read_once(spark):
    accounts, ledger = bank(spark, lambda account: 100)
    read = spark.sparkContext.accumulator(0)

    def seen(amount):
        read.add(1)
        return amount

    counted = ledger.withColumn("amount", F.udf(seen, LEDGER["amount"].dataType).asNondeterministic()("amount"))
    account_balance_forecast(accounts, counted).collect()
    assert read.value == ledger.count()


def test_delivered_bank_against_the_month_that_came(spark):
    """Forecasts for January 2021 begin where December's balances end."""
    folder = data_dir("sf0.01")
    found = jobs.account_balance_forecast(spark, folder)
    assert found.count() == 3 * spark.read.parquet(f"{folder}/accounts.parquet").count()
    totals = found.where("month = '2021-01-01'").agg(F.sum("last_balance")).first()[0]
    sign = F.when(F.col("transaction_type").isin("transfer_in", "pix_in"), F.col("amount")).otherwise(-F.col("amount"))
    accounts = spark.read.parquet(f"{folder}/accounts.parquet").select("account_id")
    ledger = jobs.unify_transactions(spark, folder).where("requested_at < '2021-01-01'").join(accounts, "account_id", "left_semi")
    assert totals == pytest.approx(float(ledger.agg(F.sum(sign)).first()[0]))
