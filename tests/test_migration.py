"""Ledger migration: fatal orphans, verified writes, reruns after a stop, and streaming restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from conftest import data_dir, duck_for, normalise
from saldo.operators import ledger, reports
from saldo.sources.parquet import read_table
from saldo.streaming import ledger_stream as stream


def _split_into_files(spark, source: str, target: str, parts: int) -> list[str]:
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_streaming_survives_restarts(spark, scratch):
    folder = data_dir("sf0.001")
    feeds = {name: f"{scratch}/feed/{name}" for name in ("transfer_ins", "transfer_outs", "pix_movements")}
    pending = {}
    for name in feeds:
        os.makedirs(f"{scratch}/split/{name}")
        os.makedirs(feeds[name])
        pending[name] = _split_into_files(spark, f"{folder}/{name}.parquet", f"{scratch}/split/{name}", 4)
    d_time = read_table(spark, folder, "d_time")
    for step in range(2):
        for name, files in pending.items():
            for path in files[step * 2 : step * 2 + 2]:
                shutil.copy(path, feeds[name])
        streams = stream.movement_streams(spark, feeds, max_files_per_trigger=1)
        stream.streaming_ledger_ingest(streams, d_time, f"{scratch}/ledger", f"{scratch}/ck_ledger")
        streams = stream.movement_streams(spark, feeds, max_files_per_trigger=1)
        stream.streaming_daily_totals(streams, d_time, f"{scratch}/daily", f"{scratch}/ck_daily")
        streams = stream.movement_streams(spark, feeds, max_files_per_trigger=1)
        stream.streaming_monthly_net_change(streams, d_time, f"{scratch}/net", f"{scratch}/ck_net")
    con = duck_for(folder)
    got = spark.read.parquet(f"{scratch}/ledger").select(*ledger.LEDGER_COLUMNS)
    assert normalise(got.collect()) == normalise(con.execute(ledger.UNIFY_TRANSACTIONS_SQL).fetchall())
    daily = stream.read_daily_totals(spark, f"{scratch}/daily")
    assert normalise(daily.collect()) == normalise(con.execute(reports.DAILY_TRANSACTIONS_REPORT_SQL).fetchall())
    balances = stream.read_account_balances(spark, f"{scratch}/net")
    assert normalise(balances.collect()) == normalise(con.execute(reports.MONTHLY_ACCOUNT_BALANCES_SQL).fetchall())


def test_compacted_change_log_reads_the_same(spark, scratch):
    folder = data_dir("sf0.001")
    feeds = {name: f"{scratch}/feed/{name}" for name in ("transfer_ins", "transfer_outs", "pix_movements")}
    pending = {}
    for name in feeds:
        os.makedirs(f"{scratch}/split/{name}")
        os.makedirs(feeds[name])
        pending[name] = _split_into_files(spark, f"{folder}/{name}.parquet", f"{scratch}/split/{name}", 3)
    d_time = read_table(spark, folder, "d_time")
    snapshots = f"{scratch}/snapshots"
    for step in range(3):
        for name, files in pending.items():
            shutil.copy(files[step], feeds[name])
        streams = stream.movement_streams(spark, feeds)
        stream.streaming_daily_totals(streams, d_time, f"{scratch}/daily", f"{scratch}/ck")
        if step == 1:
            assert stream.compact_change_log(spark, f"{scratch}/daily", snapshots, stream.DAILY_KEYS) >= 1
    con = duck_for(folder)
    want = normalise(con.execute(reports.DAILY_TRANSACTIONS_REPORT_SQL).fetchall())
    assert normalise(stream.read_daily_totals(spark, f"{scratch}/daily", snapshots).collect()) == want
    assert normalise(stream.read_daily_totals(spark, f"{scratch}/daily").collect()) == want
