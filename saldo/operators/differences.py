"""What changed between two deliveries of the same tables.

Each row is first reduced to its key and a digest, and only these are
shuffled. Whole rows are fetched for the keys whose digests differ.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.storage import stored

_COLUMNS = "table_name", "key_value", "change", "column_name", "old_value", "new_value"


def _digests(rows: DataFrame, key: str, side: str) -> DataFrame:
    """Key and digest of each row. Null flags are digested too, as a null alone leaves no trace in a digest."""
    columns = [F.col(c) for c in rows.columns]
    return rows.select(F.col(key).alias("key_value"), F.xxhash64(*columns, *[c.isNull() for c in columns]).alias(side))


def table_differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key_value``, ``change``, ``column_name``, ``old_value`` and ``new_value`` of every difference.

    A key that only one delivery has gives one row, 'added' or 'removed'. One
    that both have gives a 'changed' row for each column that differs, with
    its values as text. Rows with equal keys are copies. Both deliveries have
    the same columns.
    """
    both = _digests(old, key, "old").unionByName(_digests(new, key, "new"), allowMissingColumns=True)
    differing = both.groupBy("key_value").agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    differing = stored(differing, "differences")
    none = F.lit(None).cast("string")
    alone = differing.where("old is null or new is null").select(
        "key_value",
        F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        none.alias("column_name"),
        none.alias("old_value"),
        none.alias("new_value"),
    )

    columns = [c for c in old.columns if c != key]
    changed = differing.where("old is not null and new is not null").select(F.col("key_value").alias(key))

    def values(rows: DataFrame, side: str) -> DataFrame:
        found = rows.join(changed, key, "left_semi").dropDuplicates([key])
        return found.select(F.col(key).alias("key_value"), F.array(*[F.col(c).cast("string") for c in columns]).alias(side))

    pairs = F.arrays_zip(F.array(*map(F.lit, columns)).alias("name"), F.col("before"), F.col("after"))
    found = values(old, "before").join(values(new, "after"), "key_value").select("key_value", F.explode(pairs).alias("c"))
    return alone.union(
        found.where(~F.col("c.before").eqNullSafe(F.col("c.after"))).select("key_value", F.lit("changed"), "c.name", "c.before", "c.after")
    )


def delivery_differences(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """``table_differences`` of every table in ``keys``, which names their key columns."""
    found = [table_differences(old[name], new[name], key).withColumn("table_name", F.lit(name)).select(*_COLUMNS) for name, key in keys.items()]
    return reduce(DataFrame.union, found)
