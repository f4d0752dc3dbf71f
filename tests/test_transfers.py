"""Pairs of transfers against pairing them one by one."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from conftest import data_dir
from saldo.operators.transfers import matched_transfers
from saldo.plans import jobs

SCHEMA = "source_table string, id long, account_id long, amount decimal(18,2), requested_at timestamp_ntz"


def expected(rows, hours=24):
    rows = {r[:2]: r for r in rows if r[2] is not None and r[4] is not None and r[3] > 0}.values()
    outs, ins = ([r for r in rows if r[0] == name] for name in ("transfer_outs", "transfer_ins"))
    gap = dt.timedelta(hours=hours)
    by_amount = {}
    for i in ins:
        by_amount.setdefault(i[3], []).append(i)
    fitting = sorted(
        (i[4] - o[4], o[1], i[1], o, i) for o in outs for i in by_amount.get(o[3], []) if o[2] != i[2] and dt.timedelta() <= i[4] - o[4] <= gap
    )
    used, found = set(), []
    for _, out_id, in_id, o, i in fitting:
        if ("o", out_id) not in used and ("i", in_id) not in used:
            used |= {("o", out_id), ("i", in_id)}
            found.append((out_id, in_id, o[2], i[2], o[3], o[4], i[4]))
    return sorted(found)


@pytest.mark.parametrize("seed", range(4))
def test_few_amounts_and_many_ties(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2020, 3, 1)
    steps, accounts = rng.choice([(3600, 3), (60, 50), (6 * 3600, 2), (1, 4)])
    rows = [
        (
            rng.choice(["transfer_outs", "transfer_ins"]),
            k,
            rng.choice([*range(accounts), None]),
            Decimal(rng.choice([5, 5, 5, 7, 0])),
            rng.choice([start + dt.timedelta(seconds=steps * rng.randrange(200)), start + dt.timedelta(seconds=steps * rng.randrange(200)), None]),
        )
        for k in range(300)
    ]
    found = matched_transfers(spark.createDataFrame(rows + rows[:20], SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_falling_gaps_are_paired_round_after_round(spark):
    """Every transfer but the last is nearer to its successor than to the one before."""
    at, rows = dt.datetime(2020, 3, 1), []
    for k in range(12):
        rows.append((("transfer_outs", "transfer_ins")[k % 2], k, k, Decimal(9), at))
        at += dt.timedelta(minutes=100 - 5 * k)
    found = matched_transfers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_delivered_transfers(spark):
    from saldo.operators.ledger import ledger_with_source
    from saldo.sources.parquet import read_extracts

    x = read_extracts(spark, data_dir("sf0.01"))
    rows = ledger_with_source(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time).select("source_table", "id", "account_id", "amount", "requested_at")
    found = jobs.matched_transfers(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, found)) == expected(map(tuple, rows.collect()))
