"""Streaming ledger: movements arrive as files; the ledger and two reports stay current.

* Sources: each movement table is a Structured Streaming file source over
  its folder, files taken in arrival order, unioned into one stream. The
  time lookup is static and joined stream-static (left outer), so late rows
  and rows with unknown keys still enter; no watermark ever drops a row.
* ``streaming_ledger_ingest`` writes through Spark's file sink, whose commit
  log makes each micro-batch visible exactly once: a restart resumes from the
  checkpointed offsets and a half-written batch is never read.
* The daily totals and the monthly balances are streaming aggregations in
  update mode (state: one row per day, or per account and month). Each
  micro-batch appends only the changed aggregate rows to a change log,
  partitioned by batch id; a replayed batch rewrites its own partition, so
  restarts never double count. Readers take the latest row per key, and the
  balances take their running sums at read time, so a late row for an early
  month moves every later month of its account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saldo.functions.labels import CREDIT_TYPES, signed_amount
from saldo.operators.ledger import DIRECTIONAL, LEDGER_COLUMNS, ledger_with_source
from saldo.operators.reports import PERIOD_END, PERIOD_START, TOTAL_COLUMNS, report_type_totals, in_period
from saldo.schemas import MOVEMENT_TABLES, TABLES

PARTITION_COLUMN = "request_month"


def movement_streams(
    spark: SparkSession,
    folders: dict[str, str],
    file_pattern: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """A streaming DataFrame per movement table, reading Parquet files from its folder.

    ``file_pattern`` optionally restricts each table to file names matching a
    glob (for folders shared by several tables).
    """
    streams = {}
    for table in MOVEMENT_TABLES:
        reader = spark.readStream.schema(TABLES[table])
        if file_pattern and table in file_pattern:
            reader = reader.option("pathGlobFilter", file_pattern[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams[table] = reader.parquet(folders[table])
    return streams


def ledger_stream(streams: dict[str, DataFrame], d_time: DataFrame, pix_labels: str = DIRECTIONAL) -> DataFrame:
    """The unified ledger as a stream: the batch ledger's plan over streaming sources."""
    return ledger_with_source(
        streams["transfer_ins"], streams["transfer_outs"], streams["pix_movements"], d_time, pix_labels
    ).select(*LEDGER_COLUMNS)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_ledger_ingest(
    streams: dict[str, DataFrame], d_time: DataFrame, ledger_path: str, checkpoint: str
) -> StreamingQuery:
    """Append every new movement to the stored ledger (partitioned by request month).

    Runs until the currently available input is processed. Rerunning with
    the same ``checkpoint`` resumes where the last run stopped.
    """
    rows = ledger_stream(streams, d_time).withColumn(PARTITION_COLUMN, F.trunc("requested_at", "month"))
    query = (
        rows.writeStream.format("parquet")
        .option("path", ledger_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(PARTITION_COLUMN)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return query


def _change_log_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def _run_change_log(aggregated: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_change_log_writer(path))
        .trigger(availableNow=True)
        .start()
    )
    _drain(query)
    return query


def latest_rows(change_log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key of a change log (the highest batch id)."""
    newest = F.max_by(F.struct(*[c for c in change_log.columns if c not in keys and c != "batch_id"]), "batch_id")
    return change_log.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def current_rows(spark: SparkSession, log_path: str, keys: list[str], snapshot_root: str | None = None) -> DataFrame:
    """The newest row per key: the newest snapshot (if any) plus only the log batches after it.

    Snapshots are written by ``compact_change_log``; log partitions up to a
    snapshot's batch id are pruned, so reading costs the snapshot plus the
    recent batches, however long the log has grown.
    """
    log = spark.read.parquet(log_path)
    if snapshot_root is None:
        return latest_rows(log, keys)
    snapshots = _snapshots(spark, snapshot_root)
    if snapshots is None:
        return latest_rows(log, keys)
    upto = snapshots.agg(F.max("upto")).first()[0]
    base = snapshots.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto).cast("bigint"))
    recent = log.where(F.col("batch_id") > upto)
    return latest_rows(base.unionByName(recent), keys)


def _snapshots(spark: SparkSession, snapshot_root: str) -> DataFrame | None:
    """All snapshots (partitioned by ``upto``), or None when none was written yet."""
    try:
        return spark.read.parquet(snapshot_root)
    except AnalysisException:
        return None


def compact_change_log(spark: SparkSession, log_path: str, snapshot_root: str, keys: list[str]) -> int:
    """Write the current rows as a snapshot tagged with the last batch id, and return that id.

    Nothing is deleted: older log partitions stay where they are (retention
    belongs to the storage's lifecycle rules) and readers skip them.
    """
    last = spark.read.parquet(log_path).agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1
    current = current_rows(spark, log_path, keys, snapshot_root)
    current.write.mode("errorifexists").parquet(f"{snapshot_root.rstrip('/')}/upto={last}")
    return int(last)


def streaming_daily_totals(
    streams: dict[str, DataFrame], d_time: DataFrame, output_path: str, checkpoint: str
) -> StreamingQuery:
    """Keep per-day totals current in a change log at ``output_path``; read with ``read_daily_totals``."""
    daily = (
        ledger_stream(streams, d_time)
        .groupBy(F.to_date("requested_at").alias("transaction_date"))
        .agg(*report_type_totals())
    )
    return _run_change_log(daily, output_path, checkpoint)


DAILY_KEYS = ["transaction_date"]
NET_KEYS = ["account_id", "month"]


def read_daily_totals(spark: SparkSession, output_path: str, snapshot_root: str | None = None) -> DataFrame:
    """The current daily totals report from its change log (and snapshots, if compacted)."""
    latest = current_rows(spark, output_path, DAILY_KEYS, snapshot_root)
    return latest.select("transaction_date", *[F.col(c).cast("double").alias(c) for c in TOTAL_COLUMNS])


def streaming_monthly_net_change(
    streams: dict[str, DataFrame],
    d_time: DataFrame,
    output_path: str,
    checkpoint: str,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> StreamingQuery:
    """Keep per (account, month) net changes of the period current in a change log."""
    net = (
        ledger_stream(streams, d_time)
        .where(in_period(F.col("requested_at"), start, end))
        .groupBy("account_id", F.trunc("requested_at", "month").alias("month"))
        .agg(F.sum(signed_amount(CREDIT_TYPES)).alias("net_change"))
    )
    return _run_change_log(net, output_path, checkpoint)


def read_account_balances(spark: SparkSession, output_path: str, snapshot_root: str | None = None) -> DataFrame:
    """Monthly running balances from the net-change log (and snapshots), summed at read time."""
    net = current_rows(spark, output_path, NET_KEYS, snapshot_root)
    window = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return net.select("account_id", "month", F.sum("net_change").over(window).cast("double").alias("account_balance"))
