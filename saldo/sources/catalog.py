"""Named tables and views in the session catalog.

A stored table is a folder of Parquet files at a caller-given (shared) path,
registered under its name as a session view over those files. Views are
session scoped, so concurrent jobs that each use their own session never see
each other's names; the files themselves are the durable copy. For tables that
later sessions find by name, see ``database``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.schemas import BANK_TABLES, MOVEMENT_TABLES, spark_type_name


class TableExistsError(RuntimeError):
    """A table of that name already exists and must not be replaced."""


class NotVerifiedError(RuntimeError):
    """An irreversible step was asked for before the data it depends on was verified."""


def drop_name(spark: SparkSession, name: str) -> bool:
    """Unregister ``name`` if present; True when it existed. Stored files are kept."""
    existed = spark.catalog.tableExists(name)
    if not spark.catalog.dropTempView(name):
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return existed


def save_table(
    df: DataFrame,
    name: str,
    path: str,
    mode: str = "errorifexists",
    partition_by: Iterable[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, register it as ``name`` and return the stored table.

    ``mode`` is a Spark save mode; by default an existing folder is an error.
    Callers that replace a table pass ``"overwrite"``; overwrites are static,
    so the whole folder is replaced even when the session asks for dynamic
    partition overwrite.
    """
    spark = df.sparkSession
    partitions = list(partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(path)
    return register_table(spark, name, path)


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Register the Parquet folder at ``path`` as ``name``, replacing an earlier registration.

    A folder without files needs its ``schema``.
    """
    stored = (spark.read.schema(schema) if schema is not None else spark.read).parquet(path)
    stored.createOrReplaceTempView(name)
    return spark.table(name)


def publish_view(
    spark: SparkSession,
    name: str,
    query: DataFrame,
    materialized: bool = False,
    replace: bool = False,
    path: str | None = None,
) -> DataFrame:
    """Give ``query`` the name ``name`` and return what reading the name gives.

    When the name is taken and ``replace`` is false nothing changes. A plain
    view re-runs the query on every read; a materialized one stores the rows at
    ``path`` so later changes to the inputs do not alter them.
    """
    if spark.catalog.tableExists(name) and not replace:
        return spark.table(name)
    if materialized:
        if path is None:
            raise ValueError("a materialized view needs a storage path")
        return save_table(query, name, path, mode="overwrite")
    query.createOrReplaceTempView(name)
    return spark.table(name)


def create_bank_tables(
    spark: SparkSession, root: str, schemas: Mapping[str, T.StructType] = BANK_TABLES
) -> DataFrame:
    """Create every absent table of the banking model as an empty typed table under ``root``.

    Existing tables are left as they are. Returns one row per table and
    column: table_name, column_name, position, data_type, row_count.
    """
    for name, schema in schemas.items():
        if not spark.catalog.tableExists(name):
            save_table(spark.createDataFrame([], schema), name, f"{root.rstrip('/')}/{name}", mode="errorifexists")
    return describe_tables(spark, list(schemas), with_counts=True)


def append_records(df: DataFrame, name: str, path: str) -> DataFrame:
    """Append ``df``'s rows to the stored table ``name`` kept at ``path``, columns matched by name.

    Existing files are not rewritten: the rows are added as new files in the
    table's folder. Returns the table afterwards.
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    shaped = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields])
    shaped.write.mode("append").parquet(path)
    return register_table(spark, name, path)


def retire_legacy_tables(
    spark: SparkSession, ledger_verified: bool, names: Iterable[str] = MOVEMENT_TABLES
) -> DataFrame:
    """Drop the legacy movement tables once the ledger is stored and verified.

    Refuses (raises ``NotVerifiedError``) when the ledger has not been
    verified. A table already gone is no error. Returns per name whether it
    existed before and whether it exists after.
    """
    if not ledger_verified:
        raise NotVerifiedError("the ledger must be stored and verified before the sources are retired")
    rows = []
    for name in names:
        existed = drop_name(spark, name)
        rows.append((name, existed, spark.catalog.tableExists(name)))
    return spark.createDataFrame(rows, "table_name string, existed_before boolean, exists_after boolean")


def describe_tables(spark: SparkSession, names: Iterable[str], with_counts: bool = False) -> DataFrame:
    """Per table and column: table_name, column_name, position (1-based), data_type, and row_count if asked."""
    frames = []
    for name in names:
        table = spark.table(name)
        columns = [(name, f.name, i + 1, spark_type_name(f.dataType)) for i, f in enumerate(table.schema.fields)]
        described = spark.createDataFrame(
            columns, "table_name string, column_name string, position bigint, data_type string"
        )
        if with_counts:
            rows = table.count()
            described = described.withColumn("row_count", F.lit(rows).cast("bigint"))
        frames.append(described)
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_inventory(spark: SparkSession) -> DataFrame:
    """Every table and view visible in the session with its columns and Spark SQL types."""
    names = sorted({t.name for t in spark.catalog.listTables()})
    if not names:
        return spark.createDataFrame([], "table_name string, column_name string, position bigint, data_type string")
    return describe_tables(spark, names)
