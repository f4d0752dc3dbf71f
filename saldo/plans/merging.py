"""Deliveries of movements merged into a stored ledger that holds every movement once.

A movement is a source table and an id. The version delivered last counts: it
replaces the earlier one, in whatever month that stands, or removes it when it
fails cleaning.

The ledger consists of parts, each a request month's rows from one merge. A
delivery costs what it touches: its own rows become new parts, one pass over
the ledger's id column finds the parts that hold earlier versions, and only
these are written again without them. A delivery's rows are written by the
tasks that looked up their times. A month that has come to many parts is
gathered into one.

Nothing is changed in place. New parts are written beside the old ones, and
the merge counts from the moment its list of current parts is finished. So a
merge that is stopped anywhere leaves the ledger as it was and can simply be
run again, and readers of an earlier version are not disturbed. Parts that no
wanted version lists any more are left to the storage's retention rules.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.operators.ledger import LEDGER_COLUMNS, ledger_with_source, movement_rejects, with_short_ids, with_transaction_ids
from saldo.operators.reports import monthly_account_balances
from saldo.plans.migration import PARTITION_COLUMN, read_ledger, write_ledger
from saldo.schemas import LEDGER
from saldo.storage import Workspace, finished_folders, new_name

_PARTS = f"{PARTITION_COLUMN} date, folder string"

#: A month with so many parts is gathered by the next merge.
MOST_PARTS = 8


def _versions(spark: SparkSession, location: str) -> dict[int, str]:
    """The finished versions of the ledger and where each lists its folders."""
    return {int(path.rsplit("-", 2)[1]): path for path in finished_folders(spark, f"{location.rstrip('/')}/versions")}


def ledger_versions(spark: SparkSession, location: str) -> list[int]:
    """Numbers of the merges that have been finished, in order."""
    return sorted(_versions(spark, location))


def _parts(spark: SparkSession, location: str, version: int | None) -> list[tuple]:
    """The month and the folder of each part of the ledger."""
    versions = _versions(spark, location)
    if version is None and not versions:
        return []
    listed = spark.read.schema(_PARTS).parquet(versions[max(versions) if version is None else version])
    return [tuple(part) for part in listed.collect()]


def _read(spark: SparkSession, parts: list[tuple]) -> DataFrame:
    names = [f"{folder}/{PARTITION_COLUMN}={month or '__HIVE_DEFAULT_PARTITION__'}" for month, folder in parts]
    return spark.read.schema(LEDGER).parquet(*names) if names else spark.createDataFrame([], LEDGER)


def _holding(spark: SparkSession, parts: list[tuple], ids: DataFrame) -> list[tuple]:
    """The parts that hold any of these movements. A folder goes through the join as its name's checksum."""
    if not parts:
        return []
    name = F.substring_index(F.substring_index("_metadata.file_path", "/", -3), "/", 1)
    rows = _read(spark, parts).select("transaction_id", F.trunc("requested_at", "month").alias("month"), F.crc32(name).alias("folder"))
    found = set(map(tuple, _matching(rows, ids, "left_semi").select("month", "folder").distinct().collect()))
    return [(month, folder) for month, folder in parts if (month, crc32(folder.rsplit("/", 1)[1].encode())) in found]


def _matching(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows, with short ids, that are among these movements (``left_semi``) or not (``left_anti``)."""
    short = with_short_ids(rows)
    same = (short["id_table"] == ids["table"]) & short["id_number"].eqNullSafe(ids["number"])
    return short.join(ids, same, how)


def merged_ledger(spark: SparkSession, location: str, version: int | None = None) -> DataFrame:
    """The stored ledger after the last finished merge, or after an earlier one."""
    return _read(spark, _parts(spark, location, version))


def balances_as_known(spark: SparkSession, location: str, versions: Iterable[int] | None = None) -> DataFrame:
    """``monthly_account_balances`` as it stood right after each merge, with the merge's number as ``known_after``.

    All finished merges are answered for, or those in ``versions``. Only what
    the merges stored is read, so later deliveries never change an answer.
    """
    known = ledger_versions(spark, location)
    wanted = known if versions is None else sorted(set(versions))
    if missing := set(wanted) - set(known):
        raise ValueError(f"no finished merge has the number {min(missing)}")
    answers = [
        monthly_account_balances(merged_ledger(spark, location, version)).select(F.lit(version).alias("known_after"), "*") for version in wanted
    ]
    return reduce(DataFrame.union, answers) if answers else spark.createDataFrame([], "known_after int, account_id long, month date, account_balance double")


def merge_delivery(
    spark: SparkSession,
    location: str,
    transfer_ins: DataFrame,
    transfer_outs: DataFrame,
    pix_movements: DataFrame,
    d_time: DataFrame,
) -> int:
    """Merge one delivery into the ledger stored at ``location`` and return the new version's number.

    The ledger starts empty. Rows of a delivery with one source table and id
    are copies. ``location`` is a folder on shared storage; merges into it
    have to run one after the other.
    """
    location = location.rstrip("/")
    delivered = transfer_ins, transfer_outs, pix_movements
    parts = _parts(spark, location, None)
    folder = f"{location}/months/{new_name()}"
    arrived, kept = f"{folder}-arrived", f"{folder}-kept"
    write_ledger(ledger_with_source(*delivered, d_time, once=True).select(*LEDGER_COLUMNS), arrived, False)

    with Workspace(spark, "merge") as work:
        rejected = work.stored(movement_rejects(*delivered).select("source_table", "id"))
        stored = with_short_ids(read_ledger(spark, arrived).select("transaction_id"))
        ids = stored.union(rejected).toDF("table", "number")
        months = Counter(month for month, _ in parts)
        crowded = [part for part in parts if months[part[0]] >= MOST_PARTS]
        replaced = {*_holding(spark, parts, ids), *crowded}
        if replaced:
            write_ledger(with_transaction_ids(_matching(_read(spark, list(replaced)), ids, "left_anti")), kept)

    current = [part for part in parts if part not in replaced]
    for written in (arrived, kept) if replaced else (arrived,):
        current += [(row[0], written) for row in read_ledger(spark, written).select(PARTITION_COLUMN).distinct().collect()]
    version = max(_versions(spark, location), default=0) + 1
    listed = spark.createDataFrame(current, _PARTS).coalesce(1)
    listed.write.parquet(f"{location}/versions/version-{version}-{new_name()}")
    return version
