"""Deliveries that are incomplete, split into part files, or out of order. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from conftest import data_dir

from saldo.operators.components import connected_components
from saldo.plans import jobs
from saldo.schemas import EXTRACT_TABLES
from saldo.sources import csv


@pytest.fixture()
def split_delivery(spark, scratch):
    """The smallest delivery with its movement tables as folders of part files."""
    for table in EXTRACT_TABLES:
        source, target = f"{data_dir('sf0.001')}/{table}.parquet", f"{scratch}/{table}.parquet"
        if table in ("transfer_ins", "transfer_outs", "pix_movements"):
            spark.read.parquet(source).repartition(3).write.parquet(target)
        else:
            shutil.copyfile(source, target)
    return scratch


@pytest.mark.parametrize("name", ["daily_totals", "account_balances"])
def test_streams_read_folders_of_part_files(spark, split_delivery, name):
    batch = {"daily_totals": jobs.daily_transactions_report, "account_balances": jobs.monthly_account_balances}[name]
    streamed = getattr(jobs, f"streaming_{name}")(spark, split_delivery)
    expected = batch(spark, split_delivery)
    assert expected.count() > 0
    assert sorted(map(repr, streamed.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))


def test_checks_report_missing_tables(spark, split_delivery):
    folder = f"{split_delivery}/partial"
    os.mkdir(folder)
    shutil.copyfile(f"{split_delivery}/city.parquet", f"{folder}/city.parquet")
    readable = {r.table_name: r.readable for r in jobs.check_ingestion(spark, folder).collect()}
    assert readable["city"] and not readable["accounts"]
    assert not jobs.check_schema(spark, folder).where("table_name = 'accounts' and in_table").count()


def test_csv_without_contract_is_bound_by_header(spark, scratch):
    os.makedirs(f"{scratch}/in/d_week")
    for name, lines in (("a", "week_id,action_week\n1,200\n"), ("b", "action_week,week_id\n300,2\n")):
        with open(f"{scratch}/in/d_week/{name}.csv", "w") as file:
            file.write(lines)
    csv.ingest_csv_folders(spark, f"{scratch}/in").collect()
    assert sorted(map(tuple, spark.table("d_week").select("week_id", "action_week").collect())) == [(1, 200), (2, 300)]


def test_folders_of_one_name_are_refused(spark, scratch):
    for part in ("x", "y"):
        os.makedirs(f"{scratch}/{part}/city")
        with open(f"{scratch}/{part}/city/a.csv", "w") as file:
            file.write("city_id\n1\n")
    with pytest.raises(ValueError, match="share a name"):
        csv.discover_csv_folders(spark, scratch)


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1002), (5, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 1002: 1002}
