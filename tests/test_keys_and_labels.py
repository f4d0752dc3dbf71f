"""Time-key parsing and payment direction labels on made-up values."""

from __future__ import annotations

from saldo.functions.keys import parse_time_key
from saldo.functions.labels import pix_direction_type
from saldo.functions.money import format_currency


def test_time_key_rules(spark):
    cases = [
        ("12", 12), (" 12", 12), ("12 ", 12), ("\t7\n", 7), ("+5", 5), ("-3", -3), ("007", 7),
        ("None", None), ("", None), ("12.0", None), ("1e3", None), ("12a", None), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), (None, None), ("- 4", None), ("٣", None),
    ]
    df = spark.createDataFrame(cases, "text string, expected bigint")
    got = df.select("expected", parse_time_key("text").alias("parsed")).collect()
    assert all(r["expected"] == r["parsed"] for r in got), got


def test_direction_labels_are_exact(spark):
    cases = [("in", "pix_in"), ("pix_in", "pix_in"), ("out", "pix_out"), ("pix_out", "pix_out"), ("PIX_IN", None),
             (" pix_out", None), ("estorno", None), (None, None)]
    df = spark.createDataFrame(cases, "direction string, expected string")
    got = df.select("expected", pix_direction_type("direction").alias("kind")).collect()
    assert all(r["expected"] == r["kind"] for r in got)


def test_currency_format(spark):
    df = spark.createDataFrame([("-1698.05",), ("0",), ("1234567.5",), ("-0.5",)], "v string")
    got = [r[0] for r in df.select(format_currency(df.v.cast("decimal(28,2)"))).collect()]
    assert got == ["R$-1,698.05", "R$0.00", "R$1,234,567.50", "R$-0.50"]
