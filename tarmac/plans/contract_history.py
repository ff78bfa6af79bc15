"""What the data contracts would have reported at the end of every day.

A record counts from the day it arrived until the day a newer version replaced it. Each version
therefore adds its counts on one day and takes them back on another, and running sums over the days
give every day's report from one pass over the data, instead of one scan per day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.payloads import READING_FIELDS
from tarmac.functions.times import DAY_US, as_date, parse_event_time, utc_date
from tarmac.operators.checks import Check, counted, report_rows
from tarmac.operators.latest import latest_by_key
from tarmac.operators.messages import decoded_with_copies
from tarmac.plans.batch import UPLOAD_ORDER
from tarmac.plans.contracts import (BATCH_SCAN, LOG_REQUIRED, SCHEDULE_REQUIRED, TELEMETRY_SCAN, all_telemetry_checks,
                                    upload_checks)
from tarmac.plans.telemetry import ARRIVAL_ORDER, LATEST_COLUMNS, READING_KEY
from tarmac.session import work_location
from tarmac.sources.snapshots import read_snapshot, write_snapshot
from tarmac.sources.tables import schedule_uploads, technician_log_uploads, telemetry_messages

HISTORY_COLUMNS = ("day", "scan", "dataset", "metric", "column_name", "comparator", "threshold", "observed", "passed",
                   "failing_since")


def reading_versions(raw: DataFrame) -> DataFrame:
    """Each reading's last version of every day on which it arrived, with that day and the day of the next one."""
    readings = decoded_with_copies(raw).where("reason is null").withColumn("since", utc_date("broker_ts"))
    columns = [*LATEST_COLUMNS, "since"]
    seen = F.array_distinct(F.flatten(F.collect_set(F.array_intersect(
        F.coalesce("payload_keys", F.array().cast("array<string>")), F.array(*map(F.lit, READING_FIELDS))))))
    daily = latest_by_key(readings.select(*columns, "payload_keys"), (*READING_KEY, "since"), ARRIVAL_ORDER,
                          row_columns=columns, extra_aggs={"payload_keys": seen})
    return _until_replaced(daily.withColumn("parsed_timestamp", parse_event_time("timestamp")), READING_KEY, ARRIVAL_ORDER)


def upload_versions(uploads: DataFrame) -> DataFrame:
    """The same for objects that are uploaded again under their name."""
    daily = latest_by_key(uploads.withColumn("since", utc_date("last_modified")), ["object_name", "since"], UPLOAD_ORDER)
    return _until_replaced(daily, ["object_name"], UPLOAD_ORDER)


def _until_replaced(daily: DataFrame, key: Sequence[str], row_id: Sequence[str]) -> DataFrame:
    """Add ``until``, the day of the key's next version. Rows with a null key part are never replaced."""
    unkeyed = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    versions = Window.partitionBy(*key, F.when(unkeyed, F.struct(*row_id))).orderBy("since")
    return daily.withColumn("until", F.lead("since").over(versions))


def daily_counts(versions: DataFrame, checks: list[Check], first_day, last_day) -> DataFrame:
    """The counts behind ``checks`` at the end of each day, from versions with ``since`` and ``until``."""
    added = counted(versions, checks, "since").withColumnRenamed("since", "day").withColumn("_sign", F.lit(1))
    taken = (counted(versions.where("until is not null"), checks, "until").withColumnRenamed("until", "day")
             .withColumn("_sign", F.lit(-1)))
    days = versions.sparkSession.range(1).select(F.explode(F.sequence(as_date(first_day), as_date(last_day))).alias("day"))
    changes = added.unionByName(taken).unionByName(days, allowMissingColumns=True)
    totals = [F.coalesce(F.sum(F.col("_rows") * F.col("_sign")), F.lit(0)).alias("_rows")]
    running = [F.sum("_rows")]
    for name in (c for c in added.columns if c.startswith("_a")):
        kind = added.schema[name].dataType.typeName()
        # A key once seen and the newest reading time stay: newer versions have the reading's own time.
        combine = {"boolean": F.bool_or, "timestamp": F.max}.get(kind, F.sum)
        totals.append(combine(F.col(name) * F.col("_sign") if combine is F.sum else F.col(name)).alias(name))
        running.append(combine(name))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)        # one row a day
    return (changes.groupBy("day").agg(*totals)
            .select("day", *[r.over(so_far).alias(c) for r, c in zip(running, [t for t in added.columns if t.startswith(("_rows", "_a"))])])
            .where(F.col("day").between(as_date(first_day), as_date(last_day))))


def contract_history(readings: DataFrame, logs: DataFrame, schedules: DataFrame, first_day, last_day) -> DataFrame:
    """Every check of both contracts for each day, and since when it has been failing without a break.

    ``readings`` are raw messages, the others raw uploads. The freshness of a day is measured at the
    midnight that ends it.
    """
    midnight = F.timestamp_micros((F.unix_date("day").cast("long") + 1) * DAY_US)
    parts = [(reading_versions(readings), all_telemetry_checks(as_of=midnight), "bronze_telemetry", TELEMETRY_SCAN),
             (upload_versions(logs), upload_checks(LOG_REQUIRED), "technician_logs", BATCH_SCAN),
             (upload_versions(schedules), upload_checks(SCHEDULE_REQUIRED), "scheduling", BATCH_SCAN)]
    rows = reduce(DataFrame.unionByName, [
        report_rows(daily_counts(versions, checks, first_day, last_day), checks, dataset, scan, keep=("day",))
        for versions, checks, dataset, scan in parts])
    so_far = Window.partitionBy("dataset", "_pos").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    last_passed = F.max(F.when(F.col("passed"), F.col("day"))).over(so_far)
    since = F.when(~F.col("passed"), F.coalesce(F.date_add(last_passed, 1), as_date(first_day)))
    return rows.withColumn("failing_since", since).select(*HISTORY_COLUMNS)


def write_contract_history(history: DataFrame, path: str) -> DataFrame:
    """Store a history for dashboards, a day recomputed later replacing itself; returns the table."""
    write_snapshot(history, path, partition_by=("day",), dynamic_partitions=True)
    return read_snapshot(history.sparkSession, path, history.schema).select(*HISTORY_COLUMNS)


def contract_history_by_day(spark: SparkSession, data_dir: str, first_day, last_day) -> DataFrame:
    """The history of both contracts over the folder's tables, stored and read back."""
    history = contract_history(telemetry_messages(spark, data_dir), technician_log_uploads(spark, data_dir),
                               schedule_uploads(spark, data_dir), first_day, last_day)
    return write_contract_history(history, work_location(spark, "contract-history"))
