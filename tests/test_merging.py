"""Merging deliveries into a stored ledger, on the hand-made bank and with merges that are stopped."""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import data_dir, normalise
from fixtures import edge_bank
from saldo.operators import ledger
from saldo.plans import merging
from saldo.sources.parquet import read_extracts


def bank_of(spark, **rows):
    """A delivery with these movements and no others, made up for the test."""
    bank = edge_bank(spark, {"transfer_ins": [], "transfer_outs": [], "pix_movements": []} | rows)
    return bank.transfer_ins, bank.transfer_outs, bank.pix_movements, bank.d_time


def stored(spark, location, version=None):
    columns = "transaction_id", "amount", "requested_at"
    return {r[0]: (int(r[1]), r[2] and r[2].strftime("%Y-%m")) for r in merging.merged_ledger(spark, location, version).select(*columns).collect()}


def test_versions_replace_move_and_remove(spark, scratch):
    def one(*row):
        return bank_of(spark, transfer_ins=[row])

    def merge(*rows):
        return merging.merge_delivery(spark, scratch, *rows)

    assert stored(spark, scratch) == {}
    merge(*bank_of(spark, transfer_ins=[(1, 10, Decimal(5), 2, "2", "a"), (2, 10, Decimal(6), 2, "2", "a")], transfer_outs=[(1, 10, Decimal(7), 3, "3", "a")]))
    first = {"transfer_ins:1": (5, "2020-01"), "transfer_ins:2": (6, "2020-01"), "transfer_outs:1": (7, "2020-03")}
    assert stored(spark, scratch) == first
    merge(*one(1, 10, Decimal(9), 3, "3", "b"))
    assert stored(spark, scratch) == first | {"transfer_ins:1": (9, "2020-03")}
    merge(*one(2, 10, Decimal(6), 77, "2", "c"))
    assert stored(spark, scratch)["transfer_ins:2"] == (6, None)
    merge(*one(2, 10, None, 2, "2", "d"))
    merge(*one(1, 10, Decimal(9), 3, "None", "d"))
    assert stored(spark, scratch) == {"transfer_outs:1": (7, "2020-03")}
    merge(*bank_of(spark, transfer_outs=[(1, 10, None, 3, "3", "e")]))
    assert stored(spark, scratch) == {}
    merge(*bank_of(spark))
    assert merging.ledger_versions(spark, scratch) == [1, 2, 3, 4, 5, 6, 7]
    assert stored(spark, scratch, 1) == first


@pytest.mark.parametrize("step", ["write_ledger", "read_ledger", "new_name"])
def test_a_stopped_merge_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, step):
    x = read_extracts(spark, data_dir("sf0.001"))
    tables = x.transfer_ins, x.transfer_outs, x.pix_movements
    merging.merge_delivery(spark, scratch, *[t.where("id % 3 = 0").withColumn("status", t.status.substr(1, 2)) for t in tables], x.d_time)
    before = normalise(merging.merged_ledger(spark, scratch).collect())

    written = getattr(merging, step)
    calls = []

    def stop(*arguments):
        """Do the step, then fail as if the driver had been lost; the name of the list of folders is the second one."""
        calls.append(written(*arguments))
        if step != "new_name" or len(calls) == 2:
            raise RuntimeError("stopped")
        return calls[-1]

    monkeypatch.setattr(merging, step, stop)
    with pytest.raises(RuntimeError):
        merging.merge_delivery(spark, scratch, *tables, x.d_time)
    monkeypatch.undo()
    assert normalise(merging.merged_ledger(spark, scratch).collect()) == before

    want = normalise(ledger.unify_transactions(*tables, x.d_time).distinct().collect())
    for _ in range(2):
        merging.merge_delivery(spark, scratch, *tables, x.d_time)
        assert normalise(merging.merged_ledger(spark, scratch).collect()) == want


def test_untouched_months_are_not_written_again(spark, scratch):
    x = read_extracts(spark, data_dir("sf0.001"))
    merging.merge_delivery(spark, scratch, x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)
    before = merging.merged_ledger(spark, scratch).inputFiles()
    march = ledger.ledger_with_source(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)
    march = march.where("source_table = 'transfer_ins' and date_format(requested_at, 'yyyy-MM') = '2020-03'").select("id")
    corrected = x.transfer_ins.join(march, "id", "left_semi")
    merging.merge_delivery(spark, scratch, corrected, x.transfer_outs.limit(0), x.pix_movements.limit(0), x.d_time)
    replaced = set(before) - set(merging.merged_ledger(spark, scratch).inputFiles())
    assert replaced and all("request_month=2020-03-01" in path for path in replaced)


def test_balances_as_known_stay_as_they_were(spark, scratch):
    def known(versions=None):
        return sorted((r.known_after, r.account_id, r.month.month, r.account_balance) for r in merging.balances_as_known(spark, scratch, versions).collect())

    assert known() == []
    merging.merge_delivery(spark, scratch, *bank_of(spark, transfer_ins=[(1, 10, Decimal(5), 2, "2", "a")]))
    assert known() == [(1, 10, 1, 5.0)]
    merging.merge_delivery(spark, scratch, *bank_of(spark, transfer_ins=[(1, 10, Decimal(9), 2, "2", "b")], transfer_outs=[(1, 10, Decimal(7), 3, "3", "a")]))
    assert known() == [(1, 10, 1, 5.0), (2, 10, 1, 9.0), (2, 10, 3, 2.0)]
    assert known([1]) == [(1, 10, 1, 5.0)]
    with pytest.raises(ValueError, match="number 3"):
        merging.balances_as_known(spark, scratch, [2, 3])


def test_copies_are_dropped_without_a_shuffle_of_their_own(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    x = read_extracts(session, data_dir("sf0.001"))
    movements = [t.union(t.where("id % 2 = 0")) for t in (x.transfer_ins, x.transfer_outs, x.pix_movements)]
    every, once = (ledger.ledger_with_source(*movements, x.d_time, once=o) for o in (False, True))
    shuffles = [df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") for df in (every, once)]
    assert shuffles[0] == shuffles[1] > 0
    assert normalise(once.collect()) == normalise(every.distinct().collect())


def test_a_merge_writes_only_parts_with_earlier_versions_again(spark, scratch, monkeypatch):
    def merge(number, amount=5):
        merging.merge_delivery(spark, scratch, *bank_of(spark, transfer_ins=[(number, 10, Decimal(amount), 2, "2", "a")]))
        return set(merging.merged_ledger(spark, scratch).inputFiles())

    first = merge(1)
    second = merge(2)
    assert first < second
    assert merge(2, 6) & second == first
    monkeypatch.setattr(merging, "MOST_PARTS", 2)
    assert not merge(3) & second
    assert stored(spark, scratch) == {f"transfer_ins:{n}": (amount, "2020-01") for n, amount in ((1, 5), (2, 6), (3, 5))}
