"""Maintenance reports: services due, what services change, and upload and task audits.

Counts of readings or actions around a point in time come from running counts per unit and
time bucket (``counts_before``), so a busy unit never pairs its readings with its services.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id, strip_blanks
from tarmac.functions.records import clean_status
from tarmac.functions.times import as_instant, parse_event_time, utc_date
from tarmac.operators.sequences import counts_before, next_match
from tarmac.plans.batch import latest_objects_of
from tarmac.plans.gold import valid_readings_of
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES, _canonical_sql
from tarmac.sources.tables import (fleet_units, hour_meter_readings, schedule_uploads, service_intervals,
                                   technician_log_uploads, telemetry_messages)

DAY_US = 86_400_000_000


def action_code(action: Column | str) -> Column:
    """An action as its code: ``" Oil Change"`` becomes ``oil_change``."""
    return F.translate(F.lower(strip_blanks(action)), " ", "_")


def _services(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = latest_objects_of(technician_log_uploads(spark, data_dir))
    return (logs.select("object_name", canonical_unit_id("equipment_id").alias("unit"),
                        action_code("action").alias("action"), parse_event_time("timestamp").alias("time"))
            .filter("unit IS NOT NULL AND time IS NOT NULL"))


def due_service_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Engine hours of each in-service unit since its last service, and whether one is due.

    The hours at the service are those of the meter reading nearest to it in time.
    """
    now = as_instant(as_of)
    units = (fleet_units(spark, data_dir).filter(F.col("retired_on").isNull() | (F.col("retired_on") > utc_date(now)))
             .join(service_intervals(spark, data_dir), "model", "left"))
    done = _services(spark, data_dir).filter(F.col("time") <= now)
    last = (units.join(done, (F.col("equipment_id") == F.col("unit")) & (F.col("action") == F.col("service_action")))
            .groupBy("unit").agg(F.max("time").alias("last_service")))
    meters = (hour_meter_readings(spark, data_dir).filter(F.col("meter_hours").isNotNull() & (F.col("read_at") <= now))
              .select(canonical_unit_id("equipment_id").alias("unit"), "read_at", "reading_id", "meter_hours"))
    distance = F.abs(F.unix_micros("read_at") - F.unix_micros("last_service"))
    # one row per canonical unit ID, of which there are at most 2,997
    hours = (meters.join(F.broadcast(last), "unit", "left").groupBy("unit")
             .agg(F.max_by("meter_hours", F.struct("read_at", "reading_id")).alias("meter_hours"),
                  F.min_by(F.when(F.col("last_service").isNotNull(), F.col("meter_hours")),
                           F.struct(distance, -F.col("reading_id"))).alias("hours_at_service")))
    since = F.col("meter_hours") - F.col("hours_at_service")
    return (units.join(last.withColumnRenamed("unit", "equipment_id"), "equipment_id", "left")
            .join(hours.withColumnRenamed("unit", "equipment_id"), "equipment_id", "left")
            .select("equipment_id", "model", "service_action", "interval_hours", "last_service", "meter_hours",
                    since.alias("hours_since_service"), (since >= F.col("interval_hours")).alias("due")))


def faults_around_service(spark: SparkSession, data_dir: str, window_us: int = 7 * DAY_US) -> DataFrame:
    """Fault share of a unit's readings before and after each kind of technician action."""
    services = _services(spark, data_dir)
    readings = valid_readings_of(telemetry_messages(spark, data_dir)).select(
        "unit", F.col("parsed_timestamp").alias("time"), F.lit(1).alias("readings"),
        F.col("is_fault").cast("int").alias("faults"))
    shifts = {"start": -window_us, "service": 0, "end": window_us}
    points = services.select("object_name", "unit", "action", F.explode(F.map_from_arrays(
        F.array(*map(F.lit, shifts)),
        F.array(*(F.timestamp_micros(F.unix_micros("time") + F.lit(s)) for s in shifts.values())))).alias("point", "time"))
    seen = counts_before(points, readings, "unit", "time", ["readings", "faults"])
    at = lambda measure, point: F.coalesce(F.sum(F.when(F.col("point") == point, F.col(measure))), F.lit(0))
    between = lambda measure, a, b: (at(measure, b) - at(measure, a)).cast("bigint")
    share = lambda side: F.when(F.col(f"readings_{side}") > 0, F.col(f"faults_{side}") / F.col(f"readings_{side}"))
    return (seen.groupBy("action")
            .agg(F.count_if(F.col("point") == "service").alias("services"),
                 between("readings", "start", "service").alias("readings_before"),
                 between("faults", "start", "service").alias("faults_before"),
                 between("readings", "service", "end").alias("readings_after"),
                 between("faults", "service", "end").alias("faults_after"))
            .select("*", share("before").alias("fault_share_before"), share("after").alias("fault_share_after")))


def completed_tasks_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks reported as completed, with the technician actions logged on the unit meanwhile."""
    uploads = schedule_uploads(spark, data_dir).withColumn("done", clean_status("status") == "completed")
    times = uploads.groupBy("object_name").agg(
        F.min("last_modified").alias("planned_at"), F.min(F.when(F.col("done"), F.col("last_modified"))).alias("completed_at"))
    tasks = (latest_objects_of(uploads).filter("done").join(times, "object_name")
             .select("object_name", canonical_unit_id("equipment_id").alias("unit"), "task_type", "planned_at", "completed_at"))
    actions = _services(spark, data_dir).select("unit", "time", F.lit(1).alias("actions"), F.col("object_name").alias("log"))
    # counting starts before the first and ends after the last instant that is included
    ends = F.array(F.struct(F.lit(-1).alias("sign"), F.col("planned_at").alias("time")),
                   F.struct(F.lit(1).alias("sign"), F.timestamp_micros(F.unix_micros("completed_at") + F.lit(1)).alias("time")))
    points = tasks.filter("unit IS NOT NULL").select("object_name", "unit", F.inline(ends))
    counted = (counts_before(points, actions, "unit", "time", ["actions"])
               .groupBy("object_name").agg(F.sum(F.col("sign") * F.col("actions")).alias("actions")))
    first = next_match(tasks, actions, "unit", "planned_at", "time", "log")
    return (first.join(counted, "object_name", "left")
            .select("object_name", F.col("unit").alias("equipment_id"), "task_type", "planned_at", "completed_at",
                    F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"),
                    F.when(F.col("match.time") <= F.col("completed_at"), F.col("match.time")).alias("first_action_at")))


def stale_units_by_type(spark: SparkSession, data_dir: str, first_day: str, last_day: str) -> DataFrame:
    """In-service units per equipment type and UTC day, and how many of them sent no valid reading."""
    days = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    units = (fleet_units(spark, data_dir).select("*", days.alias("day"))
             .filter((F.col("commissioned_on") <= F.col("day")) & (F.col("retired_on").isNull() | (F.col("retired_on") > F.col("day")))))
    # a reading at midnight belongs to the day that ends then
    day = utc_date(F.timestamp_micros(F.unix_micros("parsed_timestamp") - F.lit(1)))
    heard = (valid_readings_of(telemetry_messages(spark, data_dir))
             .select(F.col("unit").alias("equipment_id"), day.alias("day"), F.lit(True).alias("heard")).distinct())
    return (units.join(heard, ["equipment_id", "day"], "left").groupBy("equipment_type", "day")
            .agg(F.count(F.lit(1)).alias("units_in_service"), F.count_if(F.col("heard").isNull()).alias("stale_units"))
            .withColumn("stale_share", F.col("stale_units") / F.col("units_in_service")))


def duplicate_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads per dataset and UTC day, with those that repeat an object and those that change nothing."""
    by_object = Window.partitionBy("object_name").orderBy("last_modified", "upload_id")

    def audited(uploads: DataFrame, dataset: str) -> DataFrame:
        content = F.struct(*(c for c in uploads.columns if c not in ("upload_id", "object_name", "last_modified")))
        return (uploads.select("object_name", "upload_id", "last_modified", content.alias("content"))
                .select(F.lit(dataset).alias("dataset"), utc_date("last_modified").alias("day"), "content",
                        F.lag("content").over(by_object).alias("earlier")))

    rows = (audited(technician_log_uploads(spark, data_dir), "technician_logs")
            .select("dataset", "day", F.col("earlier").isNotNull().alias("again"), (F.col("earlier") == F.col("content")).alias("same"))
            .unionByName(audited(schedule_uploads(spark, data_dir), "scheduling")
                         .select("dataset", "day", F.col("earlier").isNotNull().alias("again"),
                                 (F.col("earlier") == F.col("content")).alias("same"))))
    return (rows.groupBy("dataset", "day")
            .agg(F.count(F.lit(1)).alias("uploads"), F.count_if("again").alias("reuploads"), F.count_if("same").alias("redundant"))
            .withColumn("redundant_share", F.col("redundant") / F.col("uploads")))


# -- reference SQL (DuckDB, over views named like the raw tables) ------------------------
_ACTION_CODE = "replace(lower(regexp_replace(l.action, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')), ' ', '_')"
_MAINTENANCE_CTES = GOLD_REFERENCE_CTES + f""",
services AS (SELECT a.object_name, a.unit, a.t, {_ACTION_CODE} AS action
  FROM actions a JOIN log_latest l USING (object_name) WHERE a.unit IS NOT NULL AND a.t IS NOT NULL)"""
DUE_SERVICE_SQL = _MAINTENANCE_CTES + f""",
u AS (SELECT f.equipment_id, f.model, i.service_action, i.interval_hours
  FROM fleet_units f LEFT JOIN service_intervals i USING (model)
  WHERE f.retired_on IS NULL OR f.retired_on > DATE '2026-03-31'),
last AS (SELECT u.equipment_id, max(s.t) AS t FROM u JOIN services s ON s.unit = u.equipment_id
  AND s.action = u.service_action AND s.t <= TIMESTAMP '2026-03-31 00:00:00' GROUP BY u.equipment_id),
m AS (SELECT {_canonical_sql('equipment_id')} AS unit, read_at AT TIME ZONE 'UTC' AS read_at, reading_id, meter_hours
  FROM hour_meter_readings WHERE meter_hours IS NOT NULL
    AND read_at AT TIME ZONE 'UTC' <= TIMESTAMP '2026-03-31 00:00:00'),
newest AS (SELECT unit, meter_hours, row_number() OVER (PARTITION BY unit ORDER BY read_at DESC, reading_id DESC) AS rn FROM m),
nearest AS (SELECT m.unit, m.meter_hours, row_number() OVER (PARTITION BY m.unit
    ORDER BY abs(date_diff('microsecond', m.read_at, last.t)), m.reading_id DESC) AS rn
  FROM m JOIN last ON last.equipment_id = m.unit)
SELECT u.equipment_id, u.model, u.service_action, u.interval_hours, last.t, n.meter_hours,
  n.meter_hours - s.meter_hours, n.meter_hours - s.meter_hours >= u.interval_hours
FROM u LEFT JOIN last USING (equipment_id) LEFT JOIN newest n ON n.unit = u.equipment_id AND n.rn = 1
  LEFT JOIN nearest s ON s.unit = u.equipment_id AND s.rn = 1"""
FAULTS_AROUND_SERVICE_SQL = _MAINTENANCE_CTES + """,
j AS (SELECT s.action, s.object_name, v.parsed_timestamp < s.t AS earlier, v.fault_code_clean IS NOT NULL AS fault, v.unit
  FROM services s LEFT JOIN valid v ON v.unit = s.unit AND v.parsed_timestamp >= s.t - INTERVAL 7 DAY
    AND v.parsed_timestamp < s.t + INTERVAL 7 DAY),
g AS (SELECT action, count(DISTINCT object_name) AS n, count(*) FILTER (WHERE earlier) AS rb,
    count(*) FILTER (WHERE earlier AND fault) AS fb, count(*) FILTER (WHERE NOT earlier) AS ra,
    count(*) FILTER (WHERE NOT earlier AND fault) AS fa FROM j GROUP BY action)
SELECT action, n, rb, fb, ra, fa, CASE WHEN rb > 0 THEN fb / rb END, CASE WHEN ra > 0 THEN fa / ra END FROM g"""
COMPLETED_TASKS_SQL = _MAINTENANCE_CTES + f""",
up AS (SELECT *, last_modified AT TIME ZONE 'UTC' AS sent,
    coalesce(lower(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) = 'completed', false) AS done FROM schedule_uploads),
times AS (SELECT object_name, min(sent) AS planned, min(sent) FILTER (WHERE done) AS completed FROM up GROUP BY object_name),
cur AS (SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY last_modified DESC, upload_id DESC) AS rn FROM up),
task AS (SELECT object_name, {_canonical_sql('equipment_id')} AS unit, task_type, planned, completed
  FROM cur JOIN times USING (object_name) WHERE rn = 1 AND done)
SELECT k.object_name, k.unit, k.task_type, k.planned, k.completed, count(s.t), min(s.t)
FROM task k LEFT JOIN services s ON s.unit = k.unit AND s.t BETWEEN k.planned AND k.completed GROUP BY ALL"""
STALE_UNITS_SQL = GOLD_REFERENCE_CTES + """,
d AS (SELECT CAST(unnest(range(DATE '2026-03-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (SELECT f.equipment_type, d.day, EXISTS (SELECT 1 FROM valid v WHERE v.unit = f.equipment_id
    AND v.parsed_timestamp > d.day AND v.parsed_timestamp <= d.day + INTERVAL 1 DAY) AS heard
  FROM fleet_units f, d WHERE f.commissioned_on <= d.day AND (f.retired_on IS NULL OR f.retired_on > d.day))
SELECT equipment_type, day, count(*), count(*) FILTER (WHERE NOT heard), count(*) FILTER (WHERE NOT heard) / count(*)
FROM s GROUP BY ALL"""
DUPLICATE_UPLOADS_SQL = """
WITH u AS (
  SELECT 'technician_logs' AS dataset, object_name, upload_id, last_modified,
    [technician_id, equipment_id, action, "timestamp", notes] AS content FROM technician_log_uploads
  UNION ALL
  SELECT 'scheduling', object_name, upload_id, last_modified, [equipment_id, scheduled_date, task_type, status]
  FROM schedule_uploads),
w AS (SELECT *, lag(content) OVER (PARTITION BY dataset, object_name ORDER BY last_modified, upload_id) AS earlier FROM u)
SELECT dataset, CAST(last_modified AT TIME ZONE 'UTC' AS DATE), count(*), count(earlier),
  count(*) FILTER (WHERE earlier IS NOT NULL AND earlier IS NOT DISTINCT FROM content),
  count(*) FILTER (WHERE earlier IS NOT NULL AND earlier IS NOT DISTINCT FROM content) / count(*)
FROM w GROUP BY ALL"""
