"""A named database whose tables outlive the session that stored them.

Each table is a folder of Parquet files below the database's location. Where
the session's catalog does not remember the tables, as a catalog in memory
does not, opening the database registers them again from their folders. A
folder whose write did not finish is no table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.sources.catalog import TableExistsError
from saldo.storage import Workspace, finished_folders


def open_database(spark: SparkSession, name: str, location: str) -> list[str]:
    """Open the database, creating it when it is new; returns its tables' names."""
    quoted = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{quoted}'")
    for folder in finished_folders(spark, location):
        table = f"`{name}`.`{folder.rsplit('/', 1)[1]}`"
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, path=folder, source="parquet")
    return sorted(t.name for t in spark.catalog.listTables(name) if not t.isTemporary)


def create_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Store the rows as a new table of an open database; a taken name is refused and its table left as it is."""
    spark, table = df.sparkSession, f"`{database}`.`{name}`"
    if spark.catalog.tableExists(table):
        raise TableExistsError(f"table {table} already exists")
    df.write.format("parquet").saveAsTable(table)
    return spark.table(table)


def replace_table(df: DataFrame, database: str, name: str) -> DataFrame:
    """Store the rows under a name of an open database, in place of an earlier table of that name.

    They are computed and stored before the earlier table goes, so rows that
    cannot be computed replace nothing, and may come from that table itself.
    """
    spark, table = df.sparkSession, f"`{database}`.`{name}`"
    with Workspace(spark, "replaced_table") as work:
        work.stored(df).write.format("parquet").mode("overwrite").saveAsTable(table)
    return spark.table(table)


def append_rows(df: DataFrame, database: str, name: str) -> None:
    """Add rows to a table of an open database, columns matched by name."""
    df.write.format("parquet").mode("append").saveAsTable(f"`{database}`.`{name}`")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: table_name, column_name, row_count and null_count, from one scan of each table."""
    found = []
    for name, table in tables.items():
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{i}") for i, c in enumerate(table.columns)]
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(table.columns)]
        counted = table.agg(F.count(F.lit(1)).alias("row_count"), *nulls).select("row_count", F.explode(F.array(*columns)).alias("c"))
        found.append(counted.select(F.lit(name).alias("table_name"), "c.column_name", "row_count", "c.null_count"))
    return reduce(DataFrame.unionByName, found)
