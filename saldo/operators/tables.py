"""Generic table operators: read through a contract, filter, join, group, aggregate, limit and migrate.

These take and return DataFrames; options are Spark ``Column`` objects or SQL
expression strings, never assembled SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnLike = Column | str


def _expr(value: ColumnLike) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def select_table(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Every row of ``df``, through the contract's columns in contract order."""
    return df.select(*contract.fieldNames())


def select_filtered(
    df: DataFrame, equals: Mapping[str, object] | None = None, condition: ColumnLike | None = None
) -> DataFrame:
    """Rows where every ``column == value`` holds and, if given, ``condition`` too.

    Equality is exact (case and spaces count) and a null never matches.
    ``condition`` is any predicate, as a Column or SQL expression text.
    """
    tests = [F.col(c) == F.lit(v) for c, v in (equals or {}).items()]
    if condition is not None:
        tests.append(_expr(condition))
    if not tests:
        return df
    return df.where(reduce(lambda a, b: a & b, tests))


def select_joined(df: DataFrame, joins: Sequence[tuple[DataFrame, ColumnLike | Sequence[str], str]]) -> DataFrame:
    """Apply joins in order; each is ``(other, on, how)`` as in ``DataFrame.join``."""
    out = df
    for other, on, how in joins:
        out = out.join(other, on if not isinstance(on, str) or on in out.columns else F.expr(on), how)
    return out


def select_grouped(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, ColumnLike],
    having: ColumnLike | None = None,
    order_by: Sequence[ColumnLike] | None = None,
) -> DataFrame:
    """Named aggregates per group, group keys included; ``having`` and ``order_by`` honoured."""
    out = df.groupBy(*keys).agg(*[_expr(e).alias(name) for name, e in aggregates.items()])
    if having is not None:
        out = out.where(_expr(having))
    if order_by:
        out = out.orderBy(*[_expr(c) for c in order_by])
    return out


def select_aggregate(df: DataFrame, aggregates: Mapping[str, ColumnLike]) -> DataFrame:
    """Whole-table aggregates: one row."""
    return df.agg(*[_expr(e).alias(name) for name, e in aggregates.items()])


def select_limited(df: DataFrame, n: int, order_by: Sequence[ColumnLike] | None = None) -> DataFrame:
    """At most ``n`` rows (``0`` means all).

    With ``order_by`` (default: every column) the same input gives the same
    rows; Spark runs it as a per-partition top-n merged in one small step.
    """
    if n == 0:
        return df
    ordering = [_expr(c) for c in order_by] if order_by else [F.col(c) for c in df.columns]
    return df.orderBy(*ordering).limit(n)


def migrate_rows(
    source: DataFrame,
    target_schema: T.StructType,
    column_map: Mapping[str, ColumnLike],
    condition: ColumnLike | None = None,
) -> DataFrame:
    """Source rows shaped as the target: each target column computed from its expression.

    Columns bind by target name, whatever the order of ``column_map``; target
    columns missing from the map are null.
    """
    rows = source.where(_expr(condition)) if condition is not None else source
    columns = []
    for field in target_schema.fields:
        value = _expr(column_map[field.name]) if field.name in column_map else F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns)
