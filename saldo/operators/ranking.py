"""Exact bank-wide rank without a single-partition window.

``rank().over(Window.orderBy(desc(v)))`` moves every row into one task. At
scale that task is the whole table. Instead the rank of a value is computed
as 1 plus the number of rows with a strictly greater value:

1. Collapse rows to distinct values with their multiplicities. Ties, however
   many (the many accounts with zero incoming money), become one row; the
   aggregation combines map-side.
2. Cut the distinct values into value ranges at approximate quantiles. Each
   range holds about the same number of distinct values, and equal values
   always fall into the same range.
3. Count rows per range (one row per range, collected: the number of ranges
   is a parameter) and turn the counts into offsets: rows in higher ranges.
4. Inside each range, rank the distinct values with a window partitioned by
   range, adding the offset.
5. Join the value ranks back to the rows. Values held by a large share of the
   rows (at most ``1 / heavy_share`` of them, so a bounded set) are joined by
   broadcast; the rest by a shuffle join in which no key is hot.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saldo.storage import shared_dir


def rank_descending(
    df: DataFrame,
    value: str,
    rank_column: str = "rank",
    ranges: int | None = None,
    heavy_share: float = 0.001,
) -> DataFrame:
    """``df`` with ``rank_column``: 1 plus the number of rows whose ``value`` is strictly greater.

    Equal values share a rank and the next rank skips (1, 2, 2, 4), exactly as
    ``rank()`` ordered by ``value`` descending. ``value`` must not be null.
    Comparisons use the column's own type, so decimals rank exactly.
    """
    spark = df.sparkSession
    shared_dir(spark)
    rows = df.checkpoint(eager=True)

    counts = rows.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    n_ranges = ranges or max(1, min(1024, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    as_double = counts.withColumn("_v", F.col(value).cast("double"))
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    cuts = as_double.approxQuantile("_v", probabilities, 1.0 / (4 * n_ranges)) if probabilities else []
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_b").transform(as_double)
        bucketed = bucketed.withColumn("_b", F.col("_b").cast("int"))
    else:
        # No cut points (no rows): one value range.
        bucketed = as_double.withColumn("_b", F.lit(0))

    sizes = {row["_b"]: row["_rows"] for row in bucketed.groupBy("_b").agg(F.sum("_n").alias("_rows")).collect()}
    total = sum(sizes.values())
    offsets = []
    above = 0
    for bucket in range(len(splits) - 2, -1, -1):
        offsets.append((bucket, above))
        above += sizes.get(bucket, 0)
    offset_of = F.create_map(*[F.lit(x) for pair in offsets for x in pair])

    greater_in_range = F.sum("_n").over(
        Window.partitionBy("_b").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = bucketed.select(
        value,
        "_n",
        (F.lit(1) + offset_of[F.col("_b")] + F.coalesce(greater_in_range, F.lit(0))).cast("bigint").alias(rank_column),
    )

    threshold = max(2, math.ceil(total * heavy_share))
    heavy = [r.asDict() for r in ranks.where(F.col("_n") >= threshold).select(value, rank_column).collect()]
    if not heavy:
        return rows.join(ranks.drop("_n"), value, "inner")
    heavy_df = spark.createDataFrame(heavy, ranks.select(value, rank_column).schema)
    hot = rows.join(F.broadcast(heavy_df), value, "inner")
    cold_rows = rows.join(F.broadcast(heavy_df.select(value)), value, "left_anti")
    cold = cold_rows.join(ranks.where(F.col("_n") < threshold).drop("_n"), value, "inner")
    return hot.unionByName(cold)
