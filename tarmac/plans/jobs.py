"""Batch jobs that write: silver refresh, backfill, exports, batch landing and gated runs.

Each job takes its locations as arguments.  Intermediate data goes to a fresh folder under
the session's checkpoint directory (a shared location on a cluster), never a local one.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.payloads import READING_FIELDS, encode_reading
from tarmac.operators.checks import enforce_gate, gate, report
from tarmac.operators.messages import MESSAGE_ID, message_count, with_ingest_date
from tarmac.operators.rules import FLAGS, side_column
from tarmac.plans import gold
from tarmac.plans.batch import latest_objects_of
from tarmac.plans.contracts import batch_scan_of, telemetry_scan_of_latest
from tarmac.plans.telemetry import TELEMETRY_REFERENCE_CTES, silver_valid_of, versions_of
from tarmac.session import work_location
from tarmac.sources.snapshots import read_snapshot, remove_own_folder, write_snapshot
from tarmac.sources.tables import (SCHEDULE_UPLOADS, TECHNICIAN_LOG_UPLOADS, TELEMETRY_MESSAGES,
                                   read_existing, read_parquet, schedule_uploads, table_path,
                                   technician_log_uploads, telemetry_messages)

_ID_FIELDS = [T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
              T.StructField("kafka_offset", T.LongType()), T.StructField("broker_ts", T.TimestampType())]
_READING = [T.StructField(f, T.DoubleType() if f in ("engine_hours", "temperature_c") else T.StringType())
            for f in READING_FIELDS]
SILVER_VALID_SCHEMA = T.StructType(_ID_FIELDS + _READING + [
    T.StructField("parsed_timestamp", T.TimestampType()), T.StructField("ingest_date", T.DateType())])
SILVER_REJECTED_SCHEMA = T.StructType(SILVER_VALID_SCHEMA.fields[:-1] + [
    T.StructField(f, T.BooleanType()) for f in FLAGS] + [T.StructField("ingest_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType(_ID_FIELDS + [
    T.StructField("payload", T.BinaryType()), T.StructField("reason", T.StringType()),
    T.StructField("ingest_date", T.DateType())])
SUMMARY_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                               ("messages", "quarantined", "total", "valid", "rejected", "unknown")])


@dataclass(frozen=True)
class SilverLocations:
    """Where the three telemetry snapshots live (each stored by ingest_date)."""

    valid: str
    rejected: str
    quarantine: str
    fmt: str = "parquet"


PRESENCE_FLAGS = tuple(f"_has_{k}" for k in READING_FIELDS)


def _staged_rows(raw: DataFrame, on_unknown: str) -> DataFrame:
    """Quarantined messages and flagged latest readings, with ``_side``, ``ingest_date`` and
    payload key presence, from one decode and one aggregation (see ``versions_of``)."""
    v = versions_of(raw, keep_corrupt_payload=True, key_presence=True)
    side = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(
        F.coalesce(side_column(on_unknown), F.lit("dropped")))
    return with_ingest_date(v.withColumn("_side", side))


_STAGED_SCHEMA = T.StructType(SILVER_REJECTED_SCHEMA.fields[:-1] + [
    T.StructField("payload", T.BinaryType()), T.StructField("reason", T.StringType())]
    + [T.StructField(f, T.BooleanType()) for f in PRESENCE_FLAGS]
    + [T.StructField("ingest_date", T.DateType()), T.StructField("_side", T.StringType())])


def _scan_of_staged(staged: DataFrame, as_of) -> DataFrame:
    """The nine-check telemetry report from staged rows: the latest readings are the rows
    that are not quarantined, and payload key presence travels in the ``_has_*`` flags."""
    return report(telemetry_scan_of_latest(staged.filter(F.col("_side") != "quarantine"), as_of))


def _refresh(spark: SparkSession, raw: DataFrame, locations: SilverLocations, on_unknown: str,
             scan: bool = False, as_of=None, gate_first: bool = False):
    stage = work_location(spark, "silver-stage")
    _staged_rows(raw, on_unknown).write.mode("overwrite").partitionBy("_side").parquet(stage)
    staged = read_snapshot(spark, stage, _STAGED_SCHEMA)
    rep = None
    write = True
    if scan:
        rep = _materialize(spark, _scan_of_staged(staged, as_of))
        if gate_first:
            write = gate(rep).filter(~F.col("passed")).count() == 0
    if write:
        sides = {"valid": (locations.valid, SILVER_VALID_SCHEMA),
                 "rejected": (locations.rejected, SILVER_REJECTED_SCHEMA),
                 "quarantine": (locations.quarantine, QUARANTINE_SCHEMA)}
        for side, (path, schema) in sides.items():
            rows = staged.filter(F.col("_side") == side).select(*[f.name for f in schema.fields])
            write_snapshot(rows, path, locations.fmt, partition_by=("ingest_date",))
    is_q = F.col("_side") == "quarantine"
    summary = message_count(raw).crossJoin(staged.agg(
        F.count_if(is_q).alias("quarantined"),
        F.count_if(~is_q).alias("total"),
        F.count_if(F.col("is_valid") == F.lit(True)).alias("valid"),
        F.count_if(~is_q & F.coalesce(~F.col("is_valid"), F.lit(True))).alias("rejected"),
        F.count_if(~is_q & F.col("is_valid").isNull()).alias("unknown"))).collect()[0]
    remove_own_folder(spark, stage)
    return spark.createDataFrame([tuple(int(x) for x in summary)], SUMMARY_SCHEMA), rep


def refresh_silver(spark: SparkSession, raw: DataFrame, locations: SilverLocations,
                   on_unknown: str = "reject") -> DataFrame:
    """Full refresh: quarantine, latest versions, validation, and all three snapshots replaced.

    Bronze is read, decoded and reduced once: the staged result is written to a work folder
    partitioned by side, and each snapshot is then replaced from its part.  A rerun rebuilds
    every snapshot from bronze, so it repairs snapshots a crash left inconsistent (an empty
    side is still replaced).  Returns the one-row run summary.
    """
    return _refresh(spark, raw, locations, on_unknown)[0]


def refresh_and_scan(spark: SparkSession, raw: DataFrame, locations: SilverLocations, as_of=None,
                     gate_first: bool = False, on_unknown: str = "reject"):
    """Refresh silver and evaluate the telemetry contract from the same single pass over
    ``raw``; returns (summary, report).  With ``gate_first`` a failing report leaves every
    snapshot untouched."""
    return _refresh(spark, raw, locations, on_unknown, scan=True, as_of=as_of, gate_first=gate_first)


def read_silver(spark: SparkSession, locations: SilverLocations) -> dict[str, DataFrame]:
    """The three snapshots read back with their declared schemas."""
    return {"valid": read_snapshot(spark, locations.valid, SILVER_VALID_SCHEMA, locations.fmt),
            "rejected": read_snapshot(spark, locations.rejected, SILVER_REJECTED_SCHEMA, locations.fmt),
            "quarantine": read_snapshot(spark, locations.quarantine, QUARANTINE_SCHEMA, locations.fmt)}


def silver_sides(spark: SparkSession, locations: SilverLocations, *extra: str) -> DataFrame:
    """Both silver snapshots as (side, message id, extra columns...) rows."""
    s = read_silver(spark, locations)
    cols = [*MESSAGE_ID, *extra]
    return (s["valid"].select(F.lit("valid").alias("side"), *cols)
            .unionByName(s["rejected"].select(F.lit("rejected").alias("side"), *cols)))


def backfill_silver(spark: SparkSession, raw: DataFrame, locations: SilverLocations,
                    start_date: str, end_date: str) -> DataFrame:
    """Recompute silver for ingest dates ``start_date..end_date`` only.

    The latest version of each key is still decided over all of bronze.  Only the date
    partitions of the range are replaced (dynamic partition overwrite); a date of the range
    left without rows on a side is replaced by an empty partition through a static overwrite.
    Returns the silver rows of the range with their side.
    """
    start, end = F.lit(start_date).cast("date"), F.lit(end_date).cast("date")
    stage = work_location(spark, "silver-backfill")
    rows = _staged_rows(raw, "reject").filter(F.col("ingest_date").between(start, end))
    rows.write.mode("overwrite").partitionBy("_side").parquet(stage)
    staged = read_snapshot(spark, stage, _STAGED_SCHEMA)
    for side, path, schema in (("valid", locations.valid, SILVER_VALID_SCHEMA),
                               ("rejected", locations.rejected, SILVER_REJECTED_SCHEMA)):
        new = staged.filter(F.col("_side") == side).select(*[f.name for f in schema.fields])
        old = read_snapshot(spark, path, schema, locations.fmt)
        emptied = [r.ingest_date for r in
                   old.filter(F.col("ingest_date").between(start, end)).select("ingest_date")
                   .distinct().join(new.select("ingest_date").distinct(), "ingest_date", "left_anti")
                   .collect()]
        write_snapshot(new, path, locations.fmt, partition_by=("ingest_date",),
                       dynamic_partitions=True)
        for day in emptied:
            _clear_partition(spark, path, schema, locations.fmt, day)
    remove_own_folder(spark, stage)
    out = silver_sides(spark, locations, "ingest_date")
    return out.filter(F.col("ingest_date").between(start, end))


def _clear_partition(spark, path, schema, fmt, day) -> None:
    """Overwrite one ingest_date partition of a snapshot with no rows (static overwrite)."""
    view = f"_silver_{abs(hash((path, str(day))))}"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} "
              f"({', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema.fields)}) "
              f"USING {fmt} OPTIONS (path '{path}')")
    nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                      for f in schema.fields if f.name != "ingest_date")
    spark.sql(f"INSERT OVERWRITE {view} PARTITION (ingest_date = DATE'{day}') "
              f"SELECT {nulls} WHERE false")
    spark.catalog.dropTempView(view)


def export_valid_json(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write silver valid as JSON Lines (explicit nulls, microsecond UTC times) and read it back."""
    write_snapshot(silver_valid_of(raw), path, "json")
    schema = T.StructType([f for f in SILVER_VALID_SCHEMA.fields if f.name != "ingest_date"])
    return read_snapshot(spark, path, schema, "json")


def publish_readings(spark: SparkSession, raw: DataFrame, target: str,
                     kafka_servers: str | None = None) -> DataFrame | None:
    """Send each silver-valid reading as one unkeyed JSON message.

    With ``kafka_servers`` the target is a topic; otherwise it is a message folder of JSON
    Lines records ``{key, value}``, which is read back and returned.
    """
    msgs = silver_valid_of(raw).select(F.lit(None).cast("string").alias("key"),
                                       encode_reading().alias("value"))
    if kafka_servers:
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", target).save())
        return None
    write_snapshot(msgs, target, "json")
    return read_snapshot(spark, target, T.StructType([T.StructField("key", T.StringType()),
                                                      T.StructField("value", T.StringType())]), "json")


def land_uploads(spark: SparkSession, uploads: DataFrame, path: str, schema: T.StructType) -> int:
    """Append uploads not yet landed (by upload_id); the location is created if absent.

    Earlier rows are never rewritten and a rerun adds nothing.  Only the landed upload_id
    column is read to find what is new.  Returns the number of rows appended.
    """
    existing = read_parquet(spark, path, schema).select("upload_id")
    new = (uploads.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
           .dropDuplicates(["upload_id"]).join(existing, "upload_id", "left_anti"))
    stage = work_location(spark, "upload-stage")
    new.write.parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    n = staged.count()
    if n or not read_parquet(spark, path, schema).inputFiles():
        staged.write.mode("append").parquet(path)
    remove_own_folder(spark, stage)
    return n


def land_batch(spark: SparkSession, logs: DataFrame, schedules: DataFrame,
               log_path: str, schedule_path: str) -> DataFrame:
    """Land log and schedule uploads; return (dataset, upload_id, object_name, last_modified)
    of everything both locations hold afterwards."""
    land_uploads(spark, logs, log_path, TECHNICIAN_LOG_UPLOADS)
    land_uploads(spark, schedules, schedule_path, SCHEDULE_UPLOADS)
    cols = ["upload_id", "object_name", "last_modified"]
    return (read_parquet(spark, log_path, TECHNICIAN_LOG_UPLOADS)
            .select(F.lit("technician_logs").alias("dataset"), *cols)
            .unionByName(read_parquet(spark, schedule_path, SCHEDULE_UPLOADS)
                         .select(F.lit("scheduling").alias("dataset"), *cols)))


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Collect a small report (a few rows per check) into a local DataFrame."""
    return spark.createDataFrame(df.collect(), df.schema)


def gated_telemetry_refresh_run(spark: SparkSession, bronze_path: str, locations: SilverLocations,
                                as_of=None, gate_first: bool = False,
                                raise_on_failure: bool = True) -> DataFrame:
    """Refresh silver, then scan the telemetry contract on the same bronze snapshot, and gate.

    Both come from one pass over the files that the location holds when the run starts; an absent
    location is an error and leaves silver as it is.  With ``gate_first`` a failing gate
    leaves silver untouched.  The report is returned (and printed when the gate fails)
    before any error is raised.
    """
    raw = read_existing(spark, bronze_path, TELEMETRY_MESSAGES)
    _, rep = refresh_and_scan(spark, raw, locations, as_of, gate_first)
    if raise_on_failure:
        enforce_gate(rep)
    return rep


def gated_batch_load_run(spark: SparkSession, logs: DataFrame, schedules: DataFrame,
                         log_path: str, schedule_path: str,
                         raise_on_failure: bool = True) -> DataFrame:
    """Land new uploads, then scan the batch contract over everything landed, and gate."""
    land_uploads(spark, logs, log_path, TECHNICIAN_LOG_UPLOADS)
    land_uploads(spark, schedules, schedule_path, SCHEDULE_UPLOADS)
    rep = _materialize(spark, report(batch_scan_of(
        latest_objects_of(read_parquet(spark, log_path, TECHNICIAN_LOG_UPLOADS)),
        latest_objects_of(read_parquet(spark, schedule_path, SCHEDULE_UPLOADS)))))
    if raise_on_failure:
        enforce_gate(rep)
    return rep


GOLD_TABLES = {
    "unit_daily_summary": gold.unit_days_of,
    "fleet_daily_metrics": gold.fleet_days_of,
    "fault_counts_by_unit_day": gold.fault_counts_of,
    "mean_time_between_faults": gold.time_between_faults_of,
}


def refresh_gold(spark: SparkSession, silver_valid_path: str, gold_path: str) -> DataFrame:
    """Replace the gold tables below ``gold_path`` from the stored silver valid snapshot.

    Returns the rows and readings (or faults) of each table and day as read back. An absent
    silver location is an error and leaves gold as it is.
    """
    valid = gold.with_report_columns(read_existing(spark, silver_valid_path, SILVER_VALID_SCHEMA))
    totals = []
    for name, build in GOLD_TABLES.items():
        table = build(valid)
        write_snapshot(table, f"{gold_path}/{name}")
        stored = read_snapshot(spark, f"{gold_path}/{name}", table.schema)
        by_day = "day" in stored.columns
        counted = (stored.groupBy("day") if by_day else stored).agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("readings" if "readings" in stored.columns else "faults"), F.lit(0)).alias("readings"))
        totals.append(counted.select(F.lit(name).alias("gold_table"), F.col("day") if by_day else F.lit(None).cast("date").alias("day"),
                                     "rows", "readings"))
    return reduce(DataFrame.unionByName, totals)


# -- queries over a data folder (outputs go to fresh work folders) ---------------------------
def _silver_locations(spark: SparkSession, fmt: str = "parquet") -> SilverLocations:
    root = work_location(spark, "silver")
    return SilverLocations(f"{root}/valid", f"{root}/rejected", f"{root}/quarantine", fmt)


def bronze_to_silver(spark: SparkSession, data_dir: str, on_unknown: str = "reject") -> DataFrame:
    """Full silver refresh of the folder's telemetry topic; returns the run summary."""
    raw = read_existing(spark, table_path(data_dir, "telemetry_messages"), TELEMETRY_MESSAGES)
    return refresh_silver(spark, raw, _silver_locations(spark), on_unknown)


def refresh_gold_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver refreshed from the folder's topic, then the gold tables from the stored silver."""
    raw = read_existing(spark, table_path(data_dir, "telemetry_messages"), TELEMETRY_MESSAGES)
    silver = _silver_locations(spark)
    refresh_silver(spark, raw, silver)
    return refresh_gold(spark, silver.valid, work_location(spark, "gold"))


def export_silver_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver valid exported as JSON Lines and read back."""
    return export_valid_json(spark, telemetry_messages(spark, data_dir),
                             work_location(spark, "silver-export"))


def publish_readings_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver-valid reading published as an unkeyed JSON message, read back."""
    return publish_readings(spark, telemetry_messages(spark, data_dir),
                            work_location(spark, "published-readings"))


def land_batch_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and schedule uploads appended to fresh bronze locations, then listed."""
    root = work_location(spark, "batch-bronze")
    return land_batch(spark, technician_log_uploads(spark, data_dir), schedule_uploads(spark, data_dir),
                      f"{root}/technician_logs", f"{root}/scheduling")


def gated_telemetry_refresh(spark: SparkSession, data_dir: str, as_of=None,
                            gate_first: bool = False) -> DataFrame:
    """Hourly job on the folder's topic: refresh silver, scan, and return the report."""
    return gated_telemetry_refresh_run(spark, table_path(data_dir, "telemetry_messages"),
                                       _silver_locations(spark), as_of, gate_first,
                                       raise_on_failure=False)


def gated_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily job on the folder's uploads: land, scan everything landed, return the report."""
    root = work_location(spark, "batch-bronze")
    return gated_batch_load_run(spark, technician_log_uploads(spark, data_dir),
                                schedule_uploads(spark, data_dir), f"{root}/technician_logs",
                                f"{root}/scheduling", raise_on_failure=False)


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m tarmac.plans.jobs telemetry BRONZE VALID REJECTED QUARANTINE
    [AS_OF] [--gate-first]`` or ``... batch LOG_UPLOADS SCHEDULE_UPLOADS LOG_BRONZE
    SCHEDULE_BRONZE``.  The exit status is 1 when the quality gate fails."""
    from tarmac.operators.checks import QualityGateFailed
    from tarmac.session import build_session
    args = list(sys.argv[1:] if argv is None else argv)
    gate_first = "--gate-first" in args
    args = [a for a in args if a != "--gate-first"]
    spark = build_session("tarmac-" + args[0])
    try:
        if args[0] == "telemetry":
            locs = SilverLocations(args[2], args[3], args[4])
            gated_telemetry_refresh_run(spark, args[1], locs, args[5] if len(args) > 5 else None,
                                        gate_first)
        elif args[0] == "batch":
            gated_batch_load_run(spark, read_parquet(spark, args[1], TECHNICIAN_LOG_UPLOADS),
                                 read_parquet(spark, args[2], SCHEDULE_UPLOADS), args[3], args[4])
        else:
            raise SystemExit(f"unknown job {args[0]!r}")
    except QualityGateFailed as e:
        print(f"quality gate failed: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# -- reference SQL (DuckDB, over views named like the raw tables) ------------------------
SILVER_SIDES_SQL = TELEMETRY_REFERENCE_CTES + """
SELECT CASE WHEN is_valid THEN 'valid' ELSE 'rejected' END, topic, kafka_partition, kafka_offset FROM flagged"""
LANDED_UPLOADS_SQL = """
SELECT 'technician_logs', upload_id, object_name, last_modified AT TIME ZONE 'UTC' FROM technician_log_uploads
UNION ALL
SELECT 'scheduling', upload_id, object_name, last_modified AT TIME ZONE 'UTC' FROM schedule_uploads"""
