"""CSV extract folders: discovery, typed loading bound by header name, and export.

A delivery is a tree of folders; each folder holding ``*.csv`` files is one
table named after the folder. Files of one folder may order their columns
differently, so columns are bound by header name, never by position: files
are grouped by their header row, each group is read with its own column
order, and the groups are cast to the contract's types and unioned by name.

Nulls are empty unquoted fields; a quoted empty field is the empty string.
Casts are strict (ANSI), so a value that does not fit its type fails the job
instead of turning silently into null.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.schemas import TABLES
from saldo.sources.database import replace_table
from saldo.storage import move_files, new_name

# Text that marks a null on read: unquoted empty fields come back as it, while
# quoted empty fields stay empty strings.
_READ_NULL = "\u0000"

#: Columns whose text people typed.
_FREE_TEXT = {"country", "state", "city", "first_name", "last_name", "country_name"}

#: What text has to hold to be quoted in an exported file.
_QUOTED = re.compile(r'^\s|\s$|[",\r\n]')

INVALID_COLUMN = "_invalid_values"


class InvalidValueError(ValueError):
    """A CSV value does not fit its column's contract type."""


def list_csv_files(spark: SparkSession, root: str) -> list[str]:
    """Every ``*.csv`` file below ``root``, recursively, as full paths.

    The listing runs through Spark's file source (file contents are not
    read), so it works on any Hadoop-compatible store.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    return sorted(row["path"] for row in listing.collect())


def discover_csv_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Table name (the parent folder's name) -> its CSV files.

    Two folders of one name in different places would be one table by mistake
    and are refused.
    """
    folders: dict[str, list[str]] = defaultdict(list)
    for path in list_csv_files(spark, root):
        folders[path.rsplit("/", 1)[0]].append(path)
    named = {folder.rsplit("/", 1)[1]: files for folder, files in folders.items()}
    if len(named) < len(folders):
        raise ValueError(f"several folders share a name: {sorted(folders)}")
    return named


def may_break_lines(contract: T.StructType | None) -> bool:
    """Whether a table's fields can hold line breaks: any unknown table, and those with names of people or places."""
    return contract is None or any(name in _FREE_TEXT for name in contract.fieldNames())


def _csv_reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", "true")
        .option("multiLine", "true" if multi_line else "false")
        .option("escape", '"')
        .option("nullValue", _READ_NULL)
        .option("mode", "FAILFAST")
    )


def _header(spark: SparkSession, path: str, multi_line: bool) -> tuple[str, ...]:
    return tuple(_csv_reader(spark, multi_line).csv(path).columns)


def read_csv_table(
    spark: SparkSession,
    files: list[str],
    contract: T.StructType | None = None,
    multi_line: bool = True,
    header_threads: int = 8,
    with_invalid_count: bool = False,
) -> DataFrame:
    """One table from CSV files with header rows, columns bound by header name.

    With a contract, its columns are cast to their types (strictly) and come
    first in contract order; extra columns follow as text and missing ones are
    simply absent. Without a contract, column types are inferred.
    ``multi_line`` allows quoted line breaks inside fields. With
    ``with_invalid_count`` an extra column counts the row's values that do
    not fit their contract type.
    """
    if not files:
        raise ValueError("no CSV files to read")
    with ThreadPoolExecutor(max_workers=max(1, header_threads)) as pool:
        headers = list(pool.map(lambda p: _header(spark, p, multi_line), files))
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in zip(files, headers):
        groups[header].append(path)
    if contract is None:
        inferred = [_csv_reader(spark, multi_line).option("inferSchema", "true").csv(paths) for paths in groups.values()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inferred)
    wanted = contract.fieldNames()
    types = {f.name: f.dataType for f in contract.fields}
    parts = []
    all_columns: list[str] = []
    for header in groups:
        for name in header:
            if name not in all_columns:
                all_columns.append(name)
    ordered = [c for c in wanted if c in all_columns] + [c for c in all_columns if c not in wanted]
    for header, paths in groups.items():
        text_schema = T.StructType([T.StructField(name, T.StringType(), True) for name in header])
        raw = _csv_reader(spark, multi_line).schema(text_schema).csv(paths)
        columns = []
        invalid = []
        for name in ordered:
            value = F.col(name) if name in header else F.lit(None).cast("string")
            target = types.get(name, T.StringType())
            columns.append(value.cast(target).alias(name))
            if name in header and target != T.StringType():
                invalid.append((value.isNotNull() & value.try_cast(target).isNull()).cast("int"))
        if with_invalid_count:
            columns.append(reduce(lambda a, b: a + b, invalid, F.lit(0)).alias(INVALID_COLUMN))
        parts.append(raw.select(*columns))
    return reduce(lambda a, b: a.unionByName(b), parts)


def ingest_csv_folders(
    spark: SparkSession,
    root: str,
    contracts: Mapping[str, T.StructType] = TABLES,
    store_root: str | None = None,
    multi_line: bool | None = None,
    table_threads: int = 8,
) -> DataFrame:
    """Load every CSV folder below ``root`` as a table named after the folder.

    Each table is registered as a temporary view. With ``store_root`` the
    parsed, typed rows are first written as Parquet to
    ``<store_root>/<table>`` and the view reads that copy, so later queries
    never parse CSV again. Files are read in splits unless the table's fields
    can hold line breaks; ``multi_line`` decides it for all tables. Returns one row per folder: table_name, row_count,
    column_count.
    """
    from saldo.sources.catalog import save_table

    def load(name: str, files: list[str]) -> tuple[str, int, int]:
        contract = contracts.get(name)
        broken = may_break_lines(contract) if multi_line is None else multi_line
        if store_root is not None:
            # The stored write casts strictly and fails on a bad value; the
            # count then comes from the Parquet copy.
            typed = read_csv_table(spark, files, contract, broken)
            table = save_table(typed, name, f"{store_root.rstrip('/')}/{name}", mode="overwrite")
            return name, table.count(), len(table.columns)
        checked = read_csv_table(spark, files, contract, broken, with_invalid_count=contract is not None)
        table = checked.drop(INVALID_COLUMN)
        table.createOrReplaceTempView(name)
        if contract is None:
            return name, table.count(), len(table.columns)
        found = checked.agg(F.count(F.lit(1)).alias("n"), F.sum(INVALID_COLUMN).alias("bad")).first()
        if found["bad"]:
            raise InvalidValueError(f"{found['bad']} value(s) in {name!r} do not fit the contract types")
        return name, found["n"], len(table.columns)

    folders = sorted(discover_csv_folders(spark, root).items())
    # Tables load concurrently: Spark schedules the jobs of all threads
    # together, so small tables do not wait behind large ones.
    with ThreadPoolExecutor(max_workers=max(1, min(table_threads, len(folders)))) as pool:
        rows = list(pool.map(lambda item: load(*item), folders))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count bigint")


def load_csv_table(
    spark: SparkSession,
    path: str,
    database: str,
    name: str,
    contract: T.StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Create or replace a table of an open database from one CSV folder with a header row.

    A value that doesn't fit its column's type fails the load and leaves an
    earlier table as it is.
    """
    files = list_csv_files(spark, path)
    table = read_csv_table(spark, files, contract if contract is not None else TABLES.get(name), multi_line)
    return replace_table(table, database, name)


def _csv_field(df: DataFrame, name: str) -> Column:
    """A value as it stands in a CSV file; null is nothing at all."""
    value = F.col(f"`{name}`").cast("string")
    if isinstance(df.schema[name].dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when((value == "") | value.rlike(_QUOTED.pattern), quoted).otherwise(value)
    return F.coalesce(value, F.lit(""))


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a folder of CSV files with a header row.

    Text holding the separator, quotes, line breaks or leading or trailing
    white space is quoted, quotes are doubled, nulls are empty unquoted fields
    and empty strings are a quoted empty field. Text is written as UTF-8 byte
    for byte. ``mode`` is 'errorifexists' or 'append'. A folder without rows
    has one file with the header alone.

    Spark's own CSV writer quotes either all fields, nulls too, or only some
    of these. So the rows are written as text, and the files named and moved to
    the folder when all of them are complete.
    """
    if mode not in ("errorifexists", "append"):
        raise ValueError(f"mode must be 'errorifexists' or 'append', not {mode!r}")
    spark, new = df.sparkSession, f"{path.rstrip('/')}-{new_name()}"
    header = ",".join(f'"{c.replace(chr(34), chr(34) * 2)}"' if _QUOTED.search(c) else c for c in df.columns)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if mode == "errorifexists" and target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(path)

    first_of_file = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    line = F.concat_ws(",", *[_csv_field(df, c) for c in df.columns])
    lines = df.select(F.when(first_of_file, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    spark.range(0, 1, 1, 1).select(F.lit(header).alias("value")).write.text(new)
    lines.write.mode("append").option("maxRecordsPerFile", 0).text(new)
    move_files(spark, new, path, ".txt", ".csv")


def read_exported_csv(spark: SparkSession, path: str, contract: T.StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the contract's types."""
    return read_csv_table(spark, list_csv_files(spark, path), contract)
