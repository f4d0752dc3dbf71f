"""Pseudonyms: the cipher's published test vector, and a copy that keeps reports and hides people."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from conftest import data_dir, normalise
from saldo.operators.pseudonyms import ID_COLUMNS, encrypted, pseudonymised
from saldo.plans import jobs
from saldo.sources.parquet import read_extracts


def test_published_vector_of_the_cipher():
    plain, key = np.array([0x3B7265747475432D], dtype=np.int64), bytes.fromhex("0001020308090a0b1011121318191a1b")
    assert encrypted(plain, key).view(np.uint64)[0] == 0x8C6FA548454E028B


def test_every_id_is_replaced_one_to_one(spark):
    x = read_extracts(spark, data_dir("odd"))
    names: dict[str, dict] = {}
    copy = pseudonymised(x.as_dict(), "a secret made up for this test")
    assert set(copy) == set(ID_COLUMNS)
    for name, columns in ID_COLUMNS.items():
        before, after = x.table(name), copy[name]
        assert after.schema == before.schema and after.count() == before.count()
        for column, kind in columns.items():
            values = {r[0] for r in before.select(column).distinct().collect()}
            hidden = {r[0] for r in after.select(column).distinct().collect()}
            assert len(hidden) == len(values) and (None in hidden) == (None in values)
            assert not (hidden & values) - {None}
            names.setdefault(kind, {})[name, column] = values, hidden
        others = [c for c in before.columns if c not in columns and c not in ("first_name", "last_name", "account_number")]
        assert normalise(after.select(others).collect()) == normalise(before.select(others).collect())
    for kind, found in names.items():
        for values, hidden in found.values():
            for other_values, other_hidden in found.values():
                assert len(values & other_values) == len(hidden & other_hidden), kind
    assert copy["customers"].where("first_name is not null or last_name is not null").isEmpty()
    assert copy["accounts"].select("account_number").distinct().count() == x.accounts.select("account_number").distinct().count()


def test_totals_stay_and_secrets_matter(spark):
    folder = data_dir("odd")
    x = read_extracts(spark, folder)
    first, again, other = (jobs.pseudonymised_extracts(spark, folder, secret).collect() for secret in ("one", "one", "two"))
    assert normalise(first) == normalise(again)
    assert not {r.customer_id for r in first} & {r.customer_id for r in other}
    known = x.customers.select("customer_id", "customer_city").join(jobs.customer_financial_overview(spark, folder), "customer_id")
    known = known.select("customer_city", *first[0].__fields__[2:])
    assert normalise(r[1:] for r in first) == normalise(r[1:] for r in other) == normalise(known.collect())


def test_no_id_or_name_is_left_in_the_files(spark, scratch):
    x = read_extracts(spark, data_dir("sf0.001"))
    pseudonymised(x.as_dict(), "s")["customers"].coalesce(1).write.parquet(f"{scratch}/customers")
    table = pq.read_table(f"{scratch}/customers").to_pydict()
    real = x.customers.toPandas()
    assert not set(table["customer_id"]) & set(real.customer_id) and not set(table["cpf"]) & set(real.cpf.dropna())
