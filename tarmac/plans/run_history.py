"""Scheduled silver refreshes that each handle only what is new, with a history of the runs.

A run takes the messages that arrived between the previous run's cutoff and its own, merges them into
the silver store, and brings the contract report up to date from the store's summary. It then adds one
row to the run history. A run that was interrupted is finished by repeating it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.times import as_instant
from tarmac.session import work_location
from tarmac.sources.tables import read_parquet, telemetry_messages
from tarmac.streaming import merge

HISTORY_SCHEMA = ("cutoff timestamp, new_messages bigint, new_corrupt bigint, valid bigint, rejected bigint, "
                  "replaced bigint, failed_checks bigint")


def refresh_run(spark: SparkSession, raw: DataFrame, cutoff: str, store: str, log_path: str, history_path: str,
                buckets_per_week: int = 1) -> None:
    """Bring the store up to ``cutoff`` (an instant as ISO text) and note the run in the history.

    Cutoffs must rise from run to run; repeating a run changes nothing.
    """
    end = as_instant(cutoff)
    name = f"until {cutoff}"
    seen = merge.merged_batches(spark, log_path).agg(F.max("until").alias("last"),
                                                     F.max(F.when(F.col("batch") == name, True)).alias("done")).select(
        "done", F.col("last") >= end, F.unix_micros("last"), F.unix_micros(end)).first()
    done, covered, last, until = seen
    if covered and not done:
        raise ValueError(f"a later run has already taken the messages before {cutoff}")
    if not done:
        new = raw.where(F.col("broker_ts") < end)
        if last is not None:
            new = new.where(F.col("broker_ts") >= F.timestamp_micros(F.lit(last)))
        merge.merge_messages(spark, new, name, store, log_path, buckets_per_week, until=cutoff)
    if read_parquet(spark, history_path, HISTORY_SCHEMA).where(F.col("cutoff") == end).isEmpty():
        _run_row(spark, name, end, cutoff, store, log_path).coalesce(1).write.mode("append").parquet(history_path)


def _run_row(spark: SparkSession, name: str, end, cutoff: str, store: str, log_path: str) -> DataFrame:
    run = merge.merged_batches(spark, log_path).where(F.col("batch") == name).select("messages", "corrupt", "replaced").limit(1)
    sides = merge.store_summary(spark, store).agg(F.coalesce(F.sum("valid"), F.lit(0)).alias("valid"),
                                                  F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"))
    failed = merge.contract_report(spark, store, cutoff).agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    # three single rows
    return run.crossJoin(sides).crossJoin(failed).select(
        end.alias("cutoff"), F.col("messages").alias("new_messages"), F.col("corrupt").alias("new_corrupt"), "valid",
        (F.col("rows") - F.col("valid")).alias("rejected"), "replaced", "failed_checks")


def refresh_run_history(spark: SparkSession, data_dir: str, cutoffs: Sequence[str]) -> DataFrame:
    """One run for each cutoff over the folder's topic; returns the history."""
    root = work_location(spark, "refresh-runs")
    raw = telemetry_messages(spark, data_dir)
    for cutoff in cutoffs:
        refresh_run(spark, raw, cutoff, f"{root}/silver", f"{root}/merges", f"{root}/history")
    return read_parquet(spark, f"{root}/history", HISTORY_SCHEMA)
