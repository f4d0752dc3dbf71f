"""Filtering stages drop what they judge and keep every other row, whatever its id."""

from __future__ import annotations

import corpus_pipeline


def test_equal_texts_go_and_rows_without_an_id_stay(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "other"), (None, "no id"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, "a b"), (3, "other"), (None, "no id"), (4, None)], key=str)
    # The dropped ids are a short stored list, so the texts are joined where they are.
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
