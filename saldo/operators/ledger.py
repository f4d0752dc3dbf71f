"""From the three legacy movement tables to one ledger.

The migration cleans each movement table (drops rows with no amount or with
time keys that do not parse), labels instant payments by direction, resolves
the request and completion keys to timestamps through the time lookup, and
mints a transaction id that is stable across runs.

All of it is one Spark plan: a union of three projections (no shuffle),
filters that Catalyst pushes into the Parquet scans, and two equi-joins on
the time keys. The time lookup is first reduced to one row per key, so a
repeated ``d_time`` row can never repeat a movement; that aggregate is hash
partitioned on the key and reused by both joins. When the lookup is small,
adaptive execution turns the joins into broadcasts by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saldo.functions.keys import parse_time_key
from saldo.functions.labels import pix_direction_type, status_or_null
from saldo.schemas import MOVEMENT_SOURCES

DIRECTIONAL = "directional"
FLAT = "flat"

LEDGER_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "transaction_type",
    "requested_at",
    "completed_at",
    "status",
)


def movement_rows(transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame) -> DataFrame:
    """Every row of the three movement tables in one shape, nothing dropped.

    Columns: source_table, id, account_id, amount, in_or_out (null for
    transfers), requested_raw, completed_raw (the key columns as given),
    status_raw, direction_type (the directional ledger type),
    requested_key and completed_key (parsed, null when not a valid key).
    """
    frames = {"transfer_ins": transfer_ins, "transfer_outs": transfer_outs, "pix_movements": pix_movements}
    parts = []
    for source in MOVEMENT_SOURCES:
        df = frames[source.table]
        if source.direction:
            direction = F.col(source.direction)
            kind = pix_direction_type(direction)
        else:
            direction = F.lit(None).cast("string")
            kind = F.lit(source.fixed_type)
        parts.append(
            df.select(
                F.lit(source.table).alias("source_table"),
                F.col("id").cast("bigint").alias("id"),
                F.col("account_id").cast("bigint").alias("account_id"),
                F.col(source.amount).cast("decimal(18,2)").alias("amount"),
                direction.alias("in_or_out"),
                F.col(source.requested).alias("requested_raw"),
                F.col(source.completed).cast("string").alias("completed_raw"),
                F.col("status").alias("status_raw"),
                kind.alias("direction_type"),
                parse_time_key(source.requested, _is_integral(df, source.requested)).alias("requested_key"),
                parse_time_key(source.completed, _is_integral(df, source.completed)).alias("completed_key"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.IntegralType)


def _kept() -> F.Column:
    return F.col("amount").isNotNull() & F.col("requested_key").isNotNull() & F.col("completed_key").isNotNull()


def clean_movements(transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame) -> DataFrame:
    """Movement rows whose amount is present and whose two time keys parse.

    Repeated source rows each stay. Keys are returned parsed; the status text
    'None' becomes null. No time lookup happens, so unknown keys stay.
    """
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements).where(_kept())
    return rows.select(
        "source_table",
        "id",
        "account_id",
        "amount",
        "in_or_out",
        "requested_key",
        "completed_key",
        status_or_null("status_raw").alias("status"),
    )


def movement_rejects(transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame) -> DataFrame:
    """Movement rows that cleaning drops, each with the first reason it fails.

    Reasons, in order: 'null_amount', 'bad_request_key', 'bad_completion_key'.
    Kept rows plus rejected rows are exactly the source rows.
    """
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements).where(~_kept())
    reason = (
        F.when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(F.col("requested_key").isNull(), F.lit("bad_request_key"))
        .otherwise(F.lit("bad_completion_key"))
    )
    return rows.select("source_table", "id", "account_id", reason.alias("reason"))


def classify_pix_direction(pix_movements: DataFrame) -> DataFrame:
    """Each instant payment with its ledger type from the direction text."""
    return pix_movements.select("id", "in_or_out", pix_direction_type("in_or_out").alias("transaction_type"))


def time_lookup(d_time: DataFrame) -> DataFrame:
    """One ``(time_id, action_timestamp)`` row per key.

    Repeated rows of the lookup are copies; reducing to one row per key
    guarantees that the joins never repeat a movement.
    """
    return d_time.groupBy("time_id").agg(F.min("action_timestamp").alias("action_timestamp"))


def attach_timestamps(rows: DataFrame, d_time: DataFrame, many_missing: bool = False) -> DataFrame:
    """Add requested_at and completed_at for the rows' requested_key and completed_key.

    Unknown or null keys give null timestamps and keep their row. With
    ``many_missing``, rows without a completion key are dealt out over all
    tasks of the join instead of meeting in the one that a null hashes to.
    The request key comes last: large results stay partitioned by it.
    """
    lookup = time_lookup(d_time)
    requested = lookup.select(F.col("time_id").alias("_rk"), F.col("action_timestamp").alias("requested_at"))
    completed = lookup.select(F.col("time_id").alias("_ck"), F.col("action_timestamp").alias("completed_at"))
    completion = F.col("completed_key") == completed["_ck"]
    if many_missing:
        spread = F.coalesce("completed_key", F.xxhash64(*rows.columns))
        completion = (spread == completed["_ck"]) & F.col("completed_key").isNotNull()
    joined = rows.join(completed, completion, "left").join(requested, F.col("requested_key") == requested["_rk"], "left")
    return joined.select(*rows.columns, "requested_at", "completed_at")


#: The texts that a movement's labels can have.
_LABELS = {
    "source_table": [source.table for source in MOVEMENT_SOURCES],
    "transaction_type": ["transfer_in", "transfer_out", "pix_in", "pix_out", "pix"],
}


def _labelled_with_timestamps(rows: DataFrame, d_time: DataFrame, many_missing: bool = False, once: bool = False) -> DataFrame:
    """``attach_timestamps`` for rows with labels, which go through its shuffles as short numbers instead of texts.

    With ``once``, copies of a movement are dropped. They have one request
    key, so they meet where its timestamp is looked up, without a shuffle of
    their own.
    """
    texts = {name: F.array(*map(F.lit, known)) for name, known in _LABELS.items()}
    numbered = rows.withColumns({name: F.array_position(known, F.col(name)).cast("int") for name, known in texts.items()})
    resolved = attach_timestamps(numbered, d_time, many_missing)
    if once:
        resolved = resolved.dropDuplicates(["source_table", "id", "requested_key"])
    return resolved.withColumns({name: F.get(known, F.col(name) - 1) for name, known in texts.items()})


def resolve_time_keys(
    transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame, d_time: DataFrame
) -> DataFrame:
    """The cleaned movements' keys with the timestamps they resolve to."""
    clean = clean_movements(transfer_ins, transfer_outs, pix_movements)
    return attach_timestamps(clean, d_time).select(
        "source_table", "id", "requested_key", "completed_key", "requested_at", "completed_at"
    )


def transaction_id(source_table: F.Column | str, movement_id: F.Column | str) -> F.Column:
    """Stable ledger id: equal for equal source table and id, distinct otherwise."""
    table = F.col(source_table) if isinstance(source_table, str) else source_table
    ident = F.col(movement_id) if isinstance(movement_id, str) else movement_id
    return F.concat_ws(":", table, ident.cast("string"))


def with_short_ids(ledger: DataFrame) -> DataFrame:
    """The ledger with ``id_table`` and ``id_number`` for its ``transaction_id``: half as many bytes to shuffle.

    ``with_transaction_ids`` puts the texts back. One that is no table and
    number stays whole in ``id_table``.
    """
    whole = F.col("transaction_id")
    table, number = F.substring_index(whole, ":", 1), F.substring_index(whole, ":", -1).try_cast("bigint")
    splits = transaction_id(table, number) == whole
    return ledger.select(
        F.when(splits, table).otherwise(whole).alias("id_table"),
        F.when(splits, number).alias("id_number"),
        *[c for c in ledger.columns if c != "transaction_id"],
    )


def with_transaction_ids(short: DataFrame) -> DataFrame:
    """Undo ``with_short_ids``."""
    rest = [c for c in short.columns if c not in ("id_table", "id_number")]
    return short.select(transaction_id("id_table", "id_number").alias("transaction_id"), *rest)


def ledger_with_source(
    transfer_ins: DataFrame,
    transfer_outs: DataFrame,
    pix_movements: DataFrame,
    d_time: DataFrame,
    pix_labels: str = DIRECTIONAL,
    once: bool = False,
) -> DataFrame:
    """The unified ledger plus the source_table and source id of every row.

    With ``once``, rows with one source table and id have to be copies, and
    only one of them stays.
    """
    if pix_labels not in (DIRECTIONAL, FLAT):
        raise ValueError(f"pix_labels must be {DIRECTIONAL!r} or {FLAT!r}, not {pix_labels!r}")
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements).where(_kept())
    if pix_labels == FLAT:
        kind = F.when(F.col("source_table") == "pix_movements", F.lit("pix")).otherwise(F.col("direction_type"))
    else:
        kind = F.col("direction_type")
    typed = rows.select(
        "source_table",
        "id",
        "account_id",
        "amount",
        kind.alias("transaction_type"),
        "requested_key",
        "completed_key",
        status_or_null("status_raw").alias("status"),
    )
    resolved = _labelled_with_timestamps(typed, d_time, once=once)
    return resolved.select(
        transaction_id("source_table", "id").alias("transaction_id"),
        "account_id",
        "amount",
        "transaction_type",
        "requested_at",
        "completed_at",
        "status",
        "source_table",
        "id",
    )


def unify_transactions(
    transfer_ins: DataFrame,
    transfer_outs: DataFrame,
    pix_movements: DataFrame,
    d_time: DataFrame,
    pix_labels: str = DIRECTIONAL,
) -> DataFrame:
    """The ledger: one row per kept movement with real timestamps.

    ``pix_labels='directional'`` types instant payments 'pix_in' or 'pix_out'
    by their direction (unknown directions give a null type);
    ``pix_labels='flat'`` types every instant payment 'pix', which makes the
    reports treat all of them as debits.
    """
    ledger = ledger_with_source(transfer_ins, transfer_outs, pix_movements, d_time, pix_labels)
    return ledger.select(*LEDGER_COLUMNS)


def consolidate_transactions(
    transfer_ins: DataFrame, transfer_outs: DataFrame, pix_movements: DataFrame, d_time: DataFrame
) -> DataFrame:
    """Lossless merge: every source row with its source id, direction type and timestamps.

    Nothing is dropped: rows with null amounts or bad keys stay, with null
    timestamps where a key is invalid or unknown.
    """
    rows = movement_rows(transfer_ins, transfer_outs, pix_movements).select(
        "source_table",
        "id",
        "account_id",
        "amount",
        F.col("direction_type").alias("transaction_type"),
        "requested_key",
        "completed_key",
        status_or_null("status_raw").alias("status"),
    )
    resolved = _labelled_with_timestamps(rows, d_time, many_missing=True)
    return resolved.select(
        "source_table", "id", "account_id", "amount", "transaction_type", "requested_at", "completed_at", "status"
    )


# Reference SQL (DuckDB dialect) over the extract tables registered under
# their own names. Tests compare the operators above with it.

PARSE_KEY_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(CAST({0} AS VARCHAR), "
    "'^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'), '[+-]?[0-9]+') "
    "THEN TRY_CAST(regexp_replace(CAST({0} AS VARCHAR), "
    "'^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS BIGINT) END"
)

MOVEMENT_ROWS_SQL = f"""
SELECT source_table, id, account_id, amount, in_or_out, status_raw, direction_type,
       {PARSE_KEY_SQL.format("requested_raw")} AS requested_key,
       {PARSE_KEY_SQL.format("completed_raw")} AS completed_key
FROM (
  SELECT 'transfer_ins' AS source_table, id, account_id, amount, CAST(NULL AS VARCHAR) AS in_or_out,
         transaction_requested_at AS requested_raw, transaction_completed_at AS completed_raw,
         status AS status_raw, 'transfer_in' AS direction_type
  FROM transfer_ins
  UNION ALL
  SELECT 'transfer_outs', id, account_id, amount, NULL, transaction_requested_at,
         transaction_completed_at, status, 'transfer_out'
  FROM transfer_outs
  UNION ALL
  SELECT 'pix_movements', id, account_id, pix_amount, in_or_out, pix_requested_at, pix_completed_at, status,
         CASE WHEN in_or_out IN ('in', 'pix_in') THEN 'pix_in'
              WHEN in_or_out IN ('out', 'pix_out') THEN 'pix_out' END
  FROM pix_movements
) m
"""

CLEAN_MOVEMENTS_SQL = f"""
SELECT source_table, id, account_id, amount, in_or_out, requested_key, completed_key,
       NULLIF(status_raw, 'None') AS status
FROM ({MOVEMENT_ROWS_SQL}) r
WHERE amount IS NOT NULL AND requested_key IS NOT NULL AND completed_key IS NOT NULL
"""

MOVEMENT_REJECTS_SQL = f"""
SELECT source_table, id, account_id,
       CASE WHEN amount IS NULL THEN 'null_amount'
            WHEN requested_key IS NULL THEN 'bad_request_key'
            ELSE 'bad_completion_key' END AS reason
FROM ({MOVEMENT_ROWS_SQL}) r
WHERE NOT (amount IS NOT NULL AND requested_key IS NOT NULL AND completed_key IS NOT NULL)
"""

CLASSIFY_PIX_DIRECTION_SQL = """
SELECT id, in_or_out,
       CASE WHEN in_or_out IN ('in', 'pix_in') THEN 'pix_in'
            WHEN in_or_out IN ('out', 'pix_out') THEN 'pix_out' END AS transaction_type
FROM pix_movements
"""

TIME_LOOKUP_SQL = "SELECT time_id, min(action_timestamp) AS action_timestamp FROM d_time GROUP BY time_id"

RESOLVE_TIME_KEYS_SQL = f"""
SELECT c.source_table, c.id, c.requested_key, c.completed_key,
       r.action_timestamp AS requested_at, k.action_timestamp AS completed_at
FROM ({CLEAN_MOVEMENTS_SQL}) c
LEFT JOIN ({TIME_LOOKUP_SQL}) r ON r.time_id = c.requested_key
LEFT JOIN ({TIME_LOOKUP_SQL}) k ON k.time_id = c.completed_key
"""

LEDGER_WITH_SOURCE_SQL = f"""
SELECT c.source_table || ':' || CAST(c.id AS VARCHAR) AS transaction_id, c.account_id, c.amount,
       c.direction_type AS transaction_type,
       r.action_timestamp AS requested_at, k.action_timestamp AS completed_at,
       NULLIF(c.status_raw, 'None') AS status, c.source_table, c.id
FROM ({MOVEMENT_ROWS_SQL}) c
LEFT JOIN ({TIME_LOOKUP_SQL}) r ON r.time_id = c.requested_key
LEFT JOIN ({TIME_LOOKUP_SQL}) k ON k.time_id = c.completed_key
WHERE c.amount IS NOT NULL AND c.requested_key IS NOT NULL AND c.completed_key IS NOT NULL
"""

UNIFY_TRANSACTIONS_SQL = f"""
SELECT transaction_id, account_id, amount, transaction_type, requested_at, completed_at, status
FROM ({LEDGER_WITH_SOURCE_SQL}) l
"""

UNIFY_TRANSACTIONS_FLAT_SQL = f"""
SELECT transaction_id, account_id, amount,
       CASE WHEN source_table = 'pix_movements' THEN 'pix' ELSE transaction_type END AS transaction_type,
       requested_at, completed_at, status
FROM ({LEDGER_WITH_SOURCE_SQL}) l
"""

CONSOLIDATE_TRANSACTIONS_SQL = f"""
SELECT c.source_table, c.id, c.account_id, c.amount, c.direction_type AS transaction_type,
       r.action_timestamp AS requested_at, k.action_timestamp AS completed_at,
       NULLIF(c.status_raw, 'None') AS status
FROM ({MOVEMENT_ROWS_SQL}) c
LEFT JOIN ({TIME_LOOKUP_SQL}) r ON r.time_id = c.requested_key
LEFT JOIN ({TIME_LOOKUP_SQL}) k ON k.time_id = c.completed_key
"""
