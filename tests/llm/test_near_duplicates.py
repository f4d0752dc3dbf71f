"""The shingle join against a brute-force comparison of all pairs. All texts here are invented."""

from __future__ import annotations

import random
import re

import pytest

from saldo.llm.near_duplicates import shingle_components


def brute_force(rows, width, percent):
    sets, low = {}, str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(low))
        size = min(width, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
    return words


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 70)])
def test_matches_brute_force(spark, width, percent):
    rng = random.Random(width)
    passage = [f"p{k}" for k in range(30)]
    rows = [(900, None), (901, ""), (902, " \t "), (903, "One"), (904, "one "), (905, "ONE"), (906, "a b"), (907, "A  b")]
    for family in range(8):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([6, 40, 120]))]
        for k in range(22):
            words = edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 5]))
            if rng.random() < 0.2:
                words += passage
            if rng.random() < 0.1:
                words = words[: rng.randrange(1, len(words) + 1)]
            rows.append((family * 100 + k, rng.choice([" ", "\n"]).join(words)))
    chain = [f"c{k}" for k in range(100)]
    for k in range(25):  # each text links with its neighbours only
        rows.append((1000 + k, " ".join(chain[k:] + [f"d{j}" for j in range(k)])))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {tuple(r) for r in shingle_components(docs, "doc_id", width=width, percent=percent).collect()}
    assert got == brute_force(rows, width, percent)


def test_repeated_rows_null_keys_and_clashing_columns(spark):
    rows = [(5, "x y z", 1, "a"), (5, "x y z", 1, "a"), (3, "X y\nz", 2, "b"), (None, "x y z", 3, "c"), (None, "other", 3, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, set_id string")
    got = sorted(map(tuple, shingle_components(docs, "doc_id", width=3, percent=90).collect()), key=repr)
    assert got == sorted([(5, 1, 3), (5, 1, 3), (3, 1, 3), (None, 1, 3), (None, 1, None)], key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_components(docs, "doc_id").collect() == []
