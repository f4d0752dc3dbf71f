"""A small hand-made bank for edge cases (made up for the tests, not real data).

Customers 1 (Ana Lima), 2 (Rui, no last name) and 3 (Eva Reis, no account);
accounts 10 and 11 of customer 1, 20 and 21 of customer 2 (21 never moves);
five time keys, one before 2020, two on 31 December 2020 (midnight and
evening); movements covering failed rows, unknown keys, null amounts, both
payment direction spellings and one id shared by two tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from saldo.schemas import TABLES
from saldo.sources.parquet import Extracts


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ROWS = {
    "country": [(1, "Brasil")],
    "state": [(1, "SP", 1)],
    "city": [(1, "Santos", 1)],
    "customers": [
        (1, "Ana", "Lima", 1, 10000000001, "Brasil"),
        (2, "Rui", None, 1, 10000000002, "Brasil"),
        (3, "Eva", "Reis", 1, 10000000003, "Brasil"),
    ],
    "accounts": [
        (10, 1, _ts("2019-01-01 00:00:00"), "active", "0001", "10", "000010"),
        (11, 1, _ts("2019-01-01 00:00:00"), "active", "0001", "11", "000011"),
        (20, 2, _ts("2019-01-01 00:00:00"), "active", "0001", "20", "000020"),
        (21, 2, _ts("2019-01-01 00:00:00"), "active", "0001", "21", "000021"),
    ],
    "d_time": [
        (1, _ts("2019-12-15 10:00:00"), 0, 0, 0, 0),
        (2, _ts("2020-01-10 09:00:00"), 0, 0, 0, 0),
        (3, _ts("2020-03-05 12:00:00"), 0, 0, 0, 0),
        (4, _ts("2020-12-31 00:00:00"), 0, 0, 0, 0),
        (5, _ts("2020-12-31 18:00:00"), 0, 0, 0, 0),
    ],
    "d_month": [(0, 1)],
    "d_year": [(0, 2020)],
    "d_weekday": [(0, "0")],
    "transfer_ins": [
        (1, 10, Decimal("500"), 1, "1", "completed"),
        (2, 10, Decimal("100"), 2, "2", "completed"),
        (3, 10, Decimal("999"), 2, "None", "failed"),
        (4, 11, Decimal("40"), 4, "4", "failed"),
        (5, 11, Decimal("60"), 5, "5", "completed"),
        (6, 20, Decimal("100"), 99, "99", "None"),
    ],
    "transfer_outs": [
        (1, 10, Decimal("30"), 3, "3", "completed"),
        (2, 20, Decimal("5"), 3, "3", "completed"),
        (3, 20, None, 3, "3", "completed"),
    ],
    "pix_movements": [
        (1, 10, "pix_in", Decimal("20"), 3, "3", "completed"),
        (2, 20, "out", Decimal("7"), 2, "2", "completed"),
    ],
}


def edge_bank(spark: SparkSession, overrides: dict | None = None) -> Extracts:
    """The fixture as extract tables; ``overrides`` replaces the rows of named tables."""
    rows = {**ROWS, **(overrides or {})}
    frames = {name: spark.createDataFrame(rows[name], TABLES[name]) for name in TABLES}
    return Extracts(frames.__getitem__)
