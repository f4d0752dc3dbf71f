"""Exact duplicates through an extendible-hash index kept on shared files.

Only DataFrame operations run here. Texts are grouped by hash and by their
whole bytes, so a hash collision leaves two entries, never one. The entries go
to bucket files: a directory of ``2**depth`` slots, one per leading bits of
the hash, points at buckets, and a bucket with more entries than ``capacity``
splits by one more bit, which doubles the directory where that is needed.
Entries whose hashes are equal cannot be split; they form a chain in their
bucket. One task owns each bucket, a range of the key space.

Copies are combined before they are shuffled, so a text that a third of all
rows share is one row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from saldo.storage import new_run_dir, stored


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _slot(depth: int) -> Column:
    """Leading ``depth`` bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def bucket_directory(entries: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """The directory's depth, and the bucket that each of its slots points at.

    A bucket is named by its own depth and leading bits. It is the shallowest
    one on the slot's path that holds ``capacity`` entries at most.
    """
    total = entries.count()
    depth = min(40, max(0, math.ceil(math.log2(max(1, total / capacity)))) + 3)
    slots = entries.groupBy(_slot(depth).alias("slot")).agg(F.count(F.lit(1)).alias("entries"))
    path = slots.select("slot", "entries", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftright(slot, {depth} - depth)")
    )
    fitting = (
        path.groupBy("depth", "prefix").agg(F.sum("entries").alias("entries")).where(f"entries <= {capacity} or depth = {depth}").drop("entries")
    )
    found = path.drop("entries").join(fitting, ["depth", "prefix"]).groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("b"))
    return depth, found.select("slot", F.concat_ws("-", "b.depth", "b.prefix").alias("bucket"))


def build_index(docs: DataFrame, key: str, path: str, text: str = "text", capacity: int = 65536, hash_bits: int = 64) -> DataFrame:
    """Write the index of all texts below ``path`` and return it as read back.

    One row per distinct normalised text: ``bucket``, ``hash``, ``chain`` (its
    place among texts with that hash), ``text_sha256``, ``keep_id`` (smallest
    key that holds the text) and ``group_size``. ``hash_bits`` below 64 makes
    collisions common, for trials.
    """
    spark = docs.sparkSession
    entries = (
        docs.select(F.col(key).alias("id"), normalised(text).alias("text"))
        .groupBy(_hash("text", hash_bits).alias("hash"), "text")
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries = stored(entries, "exact_duplicates")
    depth, directory = bucket_directory(entries, capacity)
    chained = entries.withColumn("chain", F.row_number().over(W.partitionBy("hash").orderBy("keep_id", "text_sha256")) - 1)
    placed = chained.withColumn("slot", _slot(depth)).join(directory, "slot").drop("slot")
    placed.repartition("bucket").write.partitionBy("bucket").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def _hash(text: str, hash_bits: int) -> Column:
    """A hash whose leading ``hash_bits`` bits are used."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - hash_bits), 64 - hash_bits) if hash_bits < 64 else F.xxhash64(text)


def exact_duplicates(docs: DataFrame, key: str, path: str, text: str = "text", capacity: int = 65536, hash_bits: int = 64) -> DataFrame:
    """Per row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are the same after each run of ASCII white space
    becomes one space; null counts as empty. The row with the smallest key
    stays. Repeated rows count one by one, and all rows that hold the smallest
    key are marked as kept. A null key is kept only where its group has no
    other.
    """
    index = build_index(docs, key, path, text, capacity, hash_bits)
    rows = docs.select(F.col(key).alias("id"), normalised(text).alias("text")).select(
        "id", _hash("text", hash_bits).alias("hash"), F.sha2("text", 256).alias("text_sha256")
    )
    return rows.join(index, ["hash", "text_sha256"]).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", new_run_dir(spark, "duplicate_index"))
