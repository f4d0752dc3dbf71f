"""Reading a delivery of extract tables stored as Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from saldo.schemas import EXTRACT_TABLES, TABLES


class Extracts:
    """The twelve extract tables of one delivery, each loaded on first use.

    Loading is lazy so a job touching three tables does not pay for planning
    twelve scans.
    """

    def __init__(self, loader: Callable[[str], DataFrame], names: tuple[str, ...] = EXTRACT_TABLES):
        self._loader = loader
        self._names = names
        self._loaded: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._loaded:
            self._loaded[name] = self._loader(name)
        return self._loaded[name]

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self._names}

    country = property(lambda self: self.table("country"))
    state = property(lambda self: self.table("state"))
    city = property(lambda self: self.table("city"))
    customers = property(lambda self: self.table("customers"))
    accounts = property(lambda self: self.table("accounts"))
    d_time = property(lambda self: self.table("d_time"))
    d_month = property(lambda self: self.table("d_month"))
    d_year = property(lambda self: self.table("d_year"))
    d_weekday = property(lambda self: self.table("d_weekday"))
    transfer_ins = property(lambda self: self.table("transfer_ins"))
    transfer_outs = property(lambda self: self.table("transfer_outs"))
    pix_movements = property(lambda self: self.table("pix_movements"))


def read_table(spark: SparkSession, root: str, name: str, typed: bool = True) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``.

    ``typed`` reads with the table's contract schema, which skips reading
    file footers while planning; columns the files lack would read as null,
    so audit a new delivery with ``check_schema`` (which reads untyped) first.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if typed and name in TABLES:
        return spark.read.schema(TABLES[name]).parquet(path)
    return spark.read.parquet(path)


def read_extracts(spark: SparkSession, root: str, typed: bool = True) -> Extracts:
    """All extract tables below ``root``, one ``<name>.parquet`` each, loaded lazily."""
    return Extracts(lambda name: read_table(spark, root, name, typed))


def present_tables(spark: SparkSession, root: str, names: tuple[str, ...] = EXTRACT_TABLES) -> dict[str, DataFrame | None]:
    """The named tables as delivered, with None for each that the delivery lacks or that cannot be opened."""
    found: dict[str, DataFrame | None] = {}
    for name in names:
        try:
            found[name] = read_table(spark, root, name, typed=False)
        except AnalysisException:
            found[name] = None
    return found


def register_extracts(extracts: Extracts) -> None:
    """Register every extract table as a temporary view under its own name."""
    for name, df in extracts.as_dict().items():
        df.createOrReplaceTempView(name)


def extracts_from_catalog(spark: SparkSession) -> Extracts:
    """The extract tables as currently registered in the session catalog."""
    return Extracts(spark.table)
