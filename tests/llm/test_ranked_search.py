"""Ranked search against scores computed one by one. All texts here are invented."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from saldo.llm import ranked_search
from saldo.llm.ranked_search import benchmark_neighbours, best_documents
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return Counter(TERM.findall(lower))


def expected(docs: list[tuple], items: dict, most: int = 10) -> list[tuple]:
    counted = [(key, terms(text)) for key, text in docs]
    number = sum(bool(held) for _, held in counted)
    words = sum(held.total() for _, held in counted)
    frequency = Counter(term for _, held in counted for term in held)
    rows = []
    for item, text in items.items():
        scored = []
        for key, held in counted:
            score = 0
            for term in terms(text).keys() & held.keys():
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * frequency[term] + 1)))
                m = 100 - 90 + (90 * held.total() * number) // words
                score += weight * ((1000000000 * held[term]) // (1000 * held[term] + 8 * m))
            if score > 0:
                scored.append((-score, key is not None, key))
        rows += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_delivered_documents(spark, name):
    docs = [tuple(r) for r in spark.read.parquet(data_dir(f"{name}/documents.parquet")).select("doc_id", "text").collect()]
    items = {r.item_id: r.text for r in spark.read.parquet(data_dir(f"{name}/benchmark.parquet")).collect()}
    assert sorted(map(tuple, benchmark_neighbours(spark, data_dir(name)).collect()), key=repr) == expected(docs, items)


def test_small_buckets_ties_and_odd_rows(spark, monkeypatch):
    """Thousands of copies, so that most scores are equal, in blocks and buckets of a few rows."""
    monkeypatch.setattr(ranked_search, "_BLOCK", 40)
    monkeypatch.setattr(ranked_search, "_FIRST", 20)
    rng = random.Random(7)
    words = [f"w{k}" for k in range(60)]
    docs = [(f"k{n:04}", " ".join(rng.choices(words, weights=range(60, 0, -1), k=rng.randrange(1, 40)))) for n in range(400)]
    docs += [(f"c{n:04}", docs[5][1]) for n in range(1500)]
    docs += [(None, docs[5][1]), ("none", None), ("empty", ""), ("long", " ".join(words) * 500), ("k0001", docs[1][1]), ("É", "Été w1 W2 w3!")]
    rng.shuffle(docs)
    items = [(k, " ".join(rng.choices(words, k=6))) for k in range(12)] + [(None, "w59 W58"), (20, None), (21, ""), (22, "unheard"), (23, docs[5][1]), (24, "été")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "name string, text string, score int").repartition(5)
    asked = spark.createDataFrame([*items, (1, "w50"), (1, "w50")], "item int, text string")
    merged = dict(items)
    merged[1] += " w50"
    found = best_documents(rows, "name", asked, "item").collect()
    assert sorted(map(tuple, found), key=repr) == expected(docs, merged)


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b")], "id long, text string"), spark.createDataFrame([], "id long, text string")
    assert best_documents(none, "id", some.withColumnRenamed("id", "item"), "item").collect() == []
    assert best_documents(some, "id", none.withColumnRenamed("id", "item"), "item").collect() == []
