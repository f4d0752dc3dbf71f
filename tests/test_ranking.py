"""The bucketed bank-wide rank equals a plain rank() on random inputs with many ties."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saldo.operators.ranking import rank_descending


@pytest.mark.parametrize("seed, n, distinct, ranges", [(1, 500, 7, 4), (2, 2000, 400, 16), (3, 50, 50, 8), (4, 300, 1, 4)])
def test_matches_window_rank(spark, seed, n, distinct, ranges):
    rng = random.Random(seed)
    # Made-up totals: a heavy tie at zero plus random values.
    rows = [(i, Decimal(0) if rng.random() < 0.3 else Decimal(rng.randrange(distinct)) / 4) for i in range(n)]
    df = spark.createDataFrame(rows, "k bigint, v decimal(28,2)")
    got = {r["k"]: r["rank"] for r in rank_descending(df, "v", ranges=ranges, heavy_share=0.05).collect()}
    want = {r["k"]: r["r"] for r in df.select("k", F.rank().over(Window.orderBy(F.desc("v"))).alias("r")).collect()}
    assert got == want


def test_empty_and_all_tied_inputs(spark):
    empty = spark.createDataFrame([], "k bigint, v decimal(28,2)")
    assert rank_descending(empty, "v").count() == 0
    tied = spark.createDataFrame([(i, Decimal(0)) for i in range(50)], "k bigint, v decimal(28,2)")
    assert {r["rank"] for r in rank_descending(tied, "v").collect()} == {1}
