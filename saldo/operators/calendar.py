"""Rebuilding the time lookup and its calendar tables from the keys in use.

A movement whose time key is missing from the lookup has no date in any
report. The rebuilt lookup has one row for every key of the old lookup and of
every movement; a key that was missing is read as the epoch time it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.operators.ledger import MOVEMENT_ROWS_SQL, TIME_LOOKUP_SQL, movement_rows, time_lookup

#: Every calendar id is its value times this.
ID_STEP = 507

#: Keys below the first bound count seconds, those below the second milliseconds.
SECONDS_BELOW, MILLISECONDS_BELOW = 10**11, 10**14

#: Calendar table -> its id column and its value column.
CALENDAR_TABLES = {
    "d_week": ("week_id", "action_week"),
    "d_month": ("month_id", "action_month"),
    "d_year": ("year_id", "action_year"),
    "d_weekday": ("weekday_id", "action_weekday"),
}


def _epoch_time(key: Column) -> Column:
    """The time that a key counts from 1970 on; null when it is in neither range."""
    milliseconds = F.when(key.between(0, SECONDS_BELOW - 1), key * 1000).when(key.between(SECONDS_BELOW, MILLISECONDS_BELOW - 1), key)
    seconds = (milliseconds.cast("decimal(18,0)") / 1000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def rebuilt_time_lookup(d_time: DataFrame, transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame) -> DataFrame:
    """One row per time key of the lookup or of any movement, with its time and calendar ids."""
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements)
    used = rows.select(F.explode(F.array("requested_key", "completed_key")).alias("time_id")).where("time_id is not null").distinct()
    known = time_lookup(d_time).withColumn("known", F.lit(True))
    keyed = used.join(known, "time_id", "full").select(
        "time_id", F.when(F.col("known"), F.col("action_timestamp")).otherwise(_epoch_time(F.col("time_id"))).alias("action_timestamp")
    )
    at = F.col("action_timestamp")
    values = {
        "week_id": F.year(at) * 100 + F.floor((F.dayofyear(at) - 1) / 7),
        "month_id": F.month(at),
        "year_id": F.year(at),
        "weekday_id": F.weekday(at),
    }
    return keyed.select("time_id", "action_timestamp", *[(v.cast("bigint") * ID_STEP).alias(c) for c, v in values.items()])


def calendar_table(lookup: DataFrame, name: str) -> DataFrame:
    """The week, month, year or weekday table: each id that occurs in the lookup, with its value."""
    ident, value = CALENDAR_TABLES[name]
    kind = "string" if name == "d_weekday" else "bigint"
    ids = lookup.where(F.col(ident).isNotNull()).select(ident).distinct()
    return ids.withColumn(value, F.expr(f"{ident} div {ID_STEP}").cast(kind))


# Reference SQL (DuckDB dialect).

REBUILT_TIME_LOOKUP_SQL = f"""
WITH used AS (
  SELECT requested_key AS time_id FROM ({MOVEMENT_ROWS_SQL}) r WHERE requested_key IS NOT NULL
  UNION SELECT completed_key FROM ({MOVEMENT_ROWS_SQL}) r WHERE completed_key IS NOT NULL
  UNION SELECT time_id FROM d_time
),
timed AS (
  SELECT u.time_id,
         CASE WHEN t.time_id IS NOT NULL THEN t.action_timestamp
              WHEN u.time_id >= 0 AND u.time_id < 100000000000 THEN make_timestamp(u.time_id * 1000000)
              WHEN u.time_id >= 0 AND u.time_id < 100000000000000 THEN make_timestamp(u.time_id * 1000) END AS action_timestamp
  FROM used u LEFT JOIN ({TIME_LOOKUP_SQL}) t ON t.time_id = u.time_id
)
SELECT time_id, action_timestamp, (year(action_timestamp) * 100 + (dayofyear(action_timestamp) - 1) // 7) * {ID_STEP} AS week_id,
       month(action_timestamp) * {ID_STEP} AS month_id, year(action_timestamp) * {ID_STEP} AS year_id, (isodow(action_timestamp) - 1) * {ID_STEP} AS weekday_id
FROM timed
"""
