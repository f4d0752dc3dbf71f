"""Analytics without reference SQL, checked against brute force in pandas or against their error bounds."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from saldo.operators import approx, identity, ledger, models, reports
from saldo.sources.parquet import read_extracts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def bank(spark, request):
    return read_extracts(spark, data_dir(request.param))


def _ledger(x):
    return ledger.unify_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)


def _brute_force_clusters(rows):
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def norm(text):
        return re.sub(r"\s+", " ", unicodedata.normalize("NFC", text).strip()).casefold()

    owner = {}
    for r in rows:
        parent.setdefault(r["customer_id"], r["customer_id"])
        keys = []
        if r["cpf"] is not None:
            keys.append(("cpf", r["cpf"]))
        if r["first_name"] is not None and r["last_name"] is not None and r["customer_city"] is not None:
            keys.append(("name", norm(r["first_name"]), norm(r["last_name"]), r["customer_city"]))
        for key in keys:
            if key in owner:
                a, b = find(owner[key]), find(r["customer_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[key] = r["customer_id"]
    members = Counter(find(c) for c in parent)
    result = {}
    for c in parent:
        root = find(c)
        result[c] = (min(x for x in parent if find(x) == root), members[root])
    return result


def test_identity_clusters_match_union_find(bank):
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity.customer_identity_clusters(bank.customers).collect()}
    assert got == _brute_force_clusters(bank.customers.collect())


def test_approx_distinct_accounts_within_five_percent(bank):
    book = _ledger(bank)
    exact = {
        r[0]: r[1]
        for r in book.where(F.col("requested_at").isNotNull())
        .groupBy(F.to_date("requested_at"))
        .agg(F.countDistinct("account_id"))
        .collect()
    }
    got = {r["transaction_date"]: r["active_accounts"] for r in approx.approx_daily_active_accounts(book).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_balance_quantiles_within_rank_tolerance(bank):
    balances = reports.monthly_balances_exact(_ledger(bank))
    per_month = {}
    for r in balances.collect():
        per_month.setdefault(r["month"], []).append(r["account_balance"])
    for row in approx.approx_balance_quantiles(balances).collect():
        values = sorted(per_month[row["month"]])
        n = len(values)
        assert row["accounts"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if float(v) == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_bounds(bank):
    book = _ledger(bank)
    counts = Counter(r["account_id"] for r in book.select("account_id").collect())
    total = sum(counts.values())
    got = {r["account_id"]: r["estimated_rows"] for r in approx.approx_heavy_hitter_accounts(book).collect()}
    for account, n in counts.items():
        if account is not None and n >= 0.01 * total:
            assert account in got
    for account, estimate in got.items():
        assert counts[account] >= 0.005 * total
        assert abs(estimate - counts[account]) <= 0.001 * total


def test_anomaly_scores_flag_planted_outlier(spark):
    # Made-up history: one account with steady amounts and one extreme amount.
    rows = [(f"t{i}", 1, 100.0 + i) for i in range(30)] + [("spike", 1, 250000.0)]
    book = spark.createDataFrame(rows, "transaction_id string, account_id bigint, amount double").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")
    )
    flagged = {r["transaction_id"] for r in models.movement_anomaly_scores(book).where("is_anomaly").collect()}
    assert flagged == {"spike"}


def test_short_histories_are_compared_with_the_bank(spark):
    # Made-up history: a steady bank, and an account with three movements of which one is extreme.
    rows = [(f"t{i}", i % 4, 100.0 + i) for i in range(80)] + [("a", 9, 110.0), ("b", 9, 120.0), ("c", 9, 9000000.0)]
    book = spark.createDataFrame(rows, "transaction_id string, account_id bigint, amount double")
    assert {r["transaction_id"] for r in models.movement_anomaly_scores(book).where("is_anomaly").collect()} == {"c"}


def test_failure_model_held_out_calibration(spark):
    x = read_extracts(spark, data_dir("sf0.01"))
    consolidated = ledger.consolidate_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)
    fitted = models.movement_failure_model(consolidated, x.accounts)
    assert 0.4 <= fitted.held_out_auc <= 0.6  # the delivered requests carry no signal of failure
    features = models.movement_features(consolidated, x.accounts).where("held_out AND label IS NOT NULL")
    observed = features.agg(F.avg("label")).first()[0]
    held = fitted.scores.join(features.select("source_table", "id").distinct(), ["source_table", "id"], "left_semi")
    predicted = held.agg(F.avg("failure_risk")).first()[0]
    assert abs(predicted - observed) < 0.02
    assert fitted.scores.count() == consolidated.count()


def test_failure_model_computes_features_once(spark):
    x = read_extracts(spark, data_dir("sf0.001"))
    consolidated = ledger.consolidate_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time)
    files = models.movement_failure_model(consolidated, x.accounts, max_iter=2).scores.inputFiles()
    assert files and not set(files) & set(consolidated.inputFiles())


def test_consolidation_shuffles_short_rows(spark, capsys):
    x = read_extracts(spark, data_dir("sf0.001"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ledger.consolidate_transactions(x.transfer_ins, x.transfer_outs, x.pix_movements, x.d_time).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert shuffled and not any("_raw#" in columns or "in_or_out#" in columns for columns in shuffled)
