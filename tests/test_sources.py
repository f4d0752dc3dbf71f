"""CSV folders and catalog operations, round-tripped in fresh folders."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from conftest import data_dir, normalise
from saldo.schemas import TABLES
from saldo.sources import catalog, csv, database
from saldo.sources.parquet import read_extracts


def test_export_and_read_back_keeps_every_byte(spark, scratch):
    # Made-up awkward text: separators, quotes, line breaks, padding, empty text and decomposed accents.
    rows = [
        (1, "a,b", 'say "hi"', 5, 10000000001, " padded "),
        (2, "line\nbreak", None, None, None, ""),
        (3, "José", "Mãe", 7, 10000000003, "Brasil"),
    ]
    df = spark.createDataFrame(rows, TABLES["customers"])
    csv.export_csv(df, f"{scratch}/customers")
    back = csv.read_exported_csv(spark, f"{scratch}/customers", TABLES["customers"])
    assert normalise(back.collect()) == normalise(df.collect())


def test_exported_bytes(spark, scratch):
    """Made-up text: what needs quotes has them, and nothing else."""
    rows = [(1, " a", None), (2, "b\t", ""), (None, "c\r", 'd"e'), (4, "f g", "h,i"), (5, "j\n", "\\k#")]
    df = spark.createDataFrame(rows, 'a long, `b,"c` string, d string').coalesce(1)
    csv.export_csv(df, f"{scratch}/some")
    header = 'a,"b,""c",d\n'
    body = '1," a",\n2,"b\t",""\n,"c\r","d""e"\n4,f g,"h,i"\n5,"j\n",\\k#\n'
    files = [open(path, newline="", encoding="utf-8").read() for path in glob.glob(f"{scratch}/some/*")]
    assert sorted(files) == [header, header + body]
    with pytest.raises(FileExistsError):
        csv.export_csv(df, f"{scratch}/some")
    csv.export_csv(df.limit(0), f"{scratch}/none")
    assert spark.read.options(header="true", escape='"').csv(f"{scratch}/none").columns == df.columns


def test_loaded_table_is_found_by_name_and_replaced(spark, scratch):
    name = f"bank_{uuid.uuid4().hex}"
    database.open_database(spark, name, f"{scratch}/database")
    for year in (2019, 2020):
        os.makedirs(f"{scratch}/{year}")
        with open(f"{scratch}/{year}/years.csv", "w") as handle:
            handle.write(f"action_year,year_id\n{year},1\n")
        csv.load_csv_table(spark, f"{scratch}/{year}", name, "d_year")
        assert [tuple(r) for r in spark.newSession().table(f"{name}.d_year").collect()] == [(1, year)]
    with open(f"{scratch}/2020/bad.csv", "w") as handle:
        handle.write("year_id,action_year\n2,soon\n")
    with pytest.raises(PySparkException):
        csv.load_csv_table(spark, f"{scratch}/2020", name, "d_year")
    assert [tuple(r) for r in spark.table(f"{name}.d_year").collect()] == [(1, 2020)]


def test_folders_with_shuffled_headers_bind_by_name(spark, scratch):
    x = read_extracts(spark, data_dir("odd"))
    for name in ("accounts", "transfer_ins"):
        df = x.table(name)
        cols = df.columns
        half = F.pmod(F.xxhash64(*cols), F.lit(2))
        csv.export_csv(df.where(half == 0).select(*reversed(cols)), f"{scratch}/delivery/{name}", mode="append")
        csv.export_csv(df.where(half == 1).select(*cols[1:], cols[0]), f"{scratch}/delivery/{name}", mode="append")
    with open(f"{scratch}/delivery/accounts/notes.txt", "w") as handle:
        handle.write("not,a,table\n")
    loaded = csv.ingest_csv_folders(spark, f"{scratch}/delivery")
    counts = {r["table_name"]: (r["row_count"], r["column_count"]) for r in loaded.collect()}
    assert counts == {"accounts": (x.accounts.count(), 7), "transfer_ins": (x.transfer_ins.count(), 6)}
    for name in ("accounts", "transfer_ins"):
        assert normalise(spark.table(name).collect()) == normalise(x.table(name).collect())
    assert spark.table("transfer_ins").schema == TABLES["transfer_ins"]


def test_bad_value_fails_the_load(spark, scratch):
    os.makedirs(f"{scratch}/bad/d_month")
    with open(f"{scratch}/bad/d_month/part-0.csv", "w") as handle:
        handle.write("month_id,action_month\n1,abc\n")
    with pytest.raises(csv.InvalidValueError):
        csv.ingest_csv_folders(spark, f"{scratch}/bad").collect()


def test_missing_column_still_loads(spark, scratch):
    os.makedirs(f"{scratch}/partial/d_year")
    with open(f"{scratch}/partial/d_year/part-0.csv", "w") as handle:
        handle.write("year_id\n1014\n")
    loaded = csv.ingest_csv_folders(spark, f"{scratch}/partial").collect()
    assert [(r["table_name"], r["row_count"], r["column_count"]) for r in loaded] == [("d_year", 1, 1)]


def test_database_tables_are_found_by_later_sessions(spark, scratch):
    name = "bank_" + uuid.uuid4().hex
    assert database.open_database(spark, name, f"{scratch}/bank") == []
    database.create_table(spark.range(3), name, "snapshot")
    with pytest.raises(catalog.TableExistsError):
        database.create_table(spark.range(5), name, "snapshot")
    later = spark.newSession()
    database.append_rows(later.range(3, 5), name, "snapshot")
    assert normalise(spark.newSession().table(f"{name}.snapshot").collect()) == [(i,) for i in range(5)]
    # A catalog that has never heard of the tables registers them from their folders; an unfinished one is left out.
    os.makedirs(f"{scratch}/bank/unfinished")
    assert database.open_database(later, f"{name}_again", f"{scratch}/bank") == ["snapshot"]
    assert later.table(f"{name}_again.snapshot").count() == 5
    assert database.open_database(later, f"{name}_other", f"{scratch}/other") == []


def test_column_profile_counts_rows_and_nulls(spark):
    rows = spark.createDataFrame([(1, None), (1, "None"), (None, None)], "a long, b string")
    assert normalise(database.column_profile({"t": rows}).collect()) == [("t", "a", 3, 1), ("t", "b", 3, 2)]


def test_publish_view_keeps_existing_unless_replacing(spark, scratch):
    session = spark.newSession()
    catalog.publish_view(session, "v", session.range(2))
    assert catalog.publish_view(session, "v", session.range(5)).count() == 2
    assert catalog.publish_view(session, "v", session.range(5), replace=True).count() == 5
    source = session.range(4)
    stored = catalog.publish_view(session, "m", source, materialized=True, path=f"{scratch}/m")
    assert stored.count() == 4


def test_append_records_adds_rows_twice(spark, scratch):
    session = spark.newSession()
    x = read_extracts(session, data_dir("sf0.001"))
    catalog.save_table(x.transfer_ins, "copy", f"{scratch}/copy")
    catalog.append_records(x.transfer_outs, "copy", f"{scratch}/copy")
    after = catalog.append_records(x.transfer_outs, "copy", f"{scratch}/copy")
    assert after.count() == x.transfer_ins.count() + 2 * x.transfer_outs.count()


def test_retire_refuses_before_verification(spark):
    session = spark.newSession()
    with pytest.raises(catalog.NotVerifiedError):
        catalog.retire_legacy_tables(session, ledger_verified=False)
    session.range(1).createOrReplaceTempView("transfer_ins")
    first = {r["table_name"]: r["existed_before"] for r in catalog.retire_legacy_tables(session, True).collect()}
    second = {r["table_name"]: r["existed_before"] for r in catalog.retire_legacy_tables(session, True).collect()}
    assert first == {"transfer_ins": True, "transfer_outs": False, "pix_movements": False}
    assert not any(second.values())


def test_create_bank_tables_leaves_existing_alone(spark, scratch):
    session = spark.newSession()
    session.range(2).createOrReplaceTempView("country")
    described = catalog.create_bank_tables(session, f"{scratch}/bank")
    rows = described.collect()
    assert {r["table_name"] for r in rows} == set(TABLES) | {"transactions"}
    country = [r for r in rows if r["table_name"] == "country"]
    assert [(r["column_name"], r["row_count"]) for r in country] == [("id", 2)]
    ledger = [r for r in rows if r["table_name"] == "transactions"]
    assert [r["data_type"] for r in ledger][:3] == ["STRING", "BIGINT", "DECIMAL(18,2)"]
