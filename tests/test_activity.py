"""Activity of accounts and channels against reference SQL, and around midnight."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from conftest import data_dir, duck_for, normalise
from saldo.operators import activity
from saldo.plans import jobs
from saldo.schemas import LEDGER


@pytest.mark.parametrize("delivery", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["rolling_account_velocity", "payment_outages"])
def test_query_matches_reference_sql(spark, name, delivery):
    folder = data_dir(delivery)
    con = duck_for(folder)
    for table in ("transfer_requests", "pix_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    got = normalise(map(tuple, getattr(jobs, name)(spark, folder).collect()))
    assert got == normalise(con.execute(getattr(activity, f"{name.upper()}_SQL")).fetchall()) and got


def test_the_window_ends_exactly_a_day_ago(spark):
    def row(name, account, kind, at):
        return name, account, Decimal("1.10"), kind, at and dt.datetime.fromisoformat(at), None, None

    rows = [
        row("a", 1, "pix_in", "2020-03-01 23:59:59.999999"),
        row("b", 1, "pix_out", "2020-03-02 00:00:00"),
        row("c", 1, None, "2020-03-02 23:59:59.999999"),
        row("d", 1, "transfer_in", "2020-03-02 23:59:59.999999"),
        row("e", 1, "transfer_in", "2020-03-04 00:00:00"),
        row("f", None, "transfer_in", "2020-03-04 00:00:00"),
        row("g", 1, "transfer_in", None),
    ]
    found = activity.rolling_account_velocity(spark.createDataFrame(rows, LEDGER)).collect()
    assert {r[0]: r[3:] for r in found} == {
        "a": (1, 1.1, 0.0),
        "b": (2, 1.1, 1.1),
        "c": (3, 1.1, 2.2),
        "d": (3, 1.1, 2.2),
        "e": (1, 1.1, 0.0),
        "f": (1, 1.1, 0.0),
    }
