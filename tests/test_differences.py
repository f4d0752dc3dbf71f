"""Differences between deliveries, on small tables made up for the test."""

from __future__ import annotations

from decimal import Decimal

from saldo.operators.differences import delivery_differences

SCHEMA = "id long, a string, b string, n decimal(18,2)"


def test_every_kind_of_difference(spark):
    old = [(1, "x", None, 1), (1, "x", None, 1), (2, "x", "y", 2), (3, None, "x", 3), (4, "E", "é", None), (5, "gone", "", 5)]
    new = [(4, "e", "e\u0301", None), (3, "x", None, 3), (2, "x", "y", 2), (2, "x", "y", 2), (1, "x", " ", 1), (6, "new", "", 6)]
    rows = [spark.createDataFrame([(*r[:3], r[3] and Decimal(r[3])) for r in side], SCHEMA) for side in (old, new)]

    def found(a, b):
        return sorted((tuple(r) for r in delivery_differences({"t": a}, {"t": b}, {"t": "id"}).collect()), key=repr)

    forth = [
        ("t", 1, "changed", "b", None, " "),
        ("t", 3, "changed", "a", None, "x"),
        ("t", 3, "changed", "b", "x", None),
        ("t", 4, "changed", "a", "E", "e"),
        ("t", 4, "changed", "b", "é", "e\u0301"),
        ("t", 5, "removed", None, None, None),
        ("t", 6, "added", None, None, None),
    ]
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(*rows) == sorted(forth, key=repr)
    assert found(*reversed(rows)) == sorted(((t, k, swapped[c], n, b, a) for t, k, c, n, a, b in forth), key=repr)
    assert found(rows[0], rows[0]) == []
