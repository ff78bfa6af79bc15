"""Planning the next services: a task for each unit whose maintenance interval soon runs out.

Tasks land as new schedule objects beside those that people upload, so a later run sees them and
plans nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id
from tarmac.functions.times import DAY_US, as_instant, utc_date
from tarmac.plans.batch import latest_objects_of, open_task_condition
from tarmac.plans.jobs import land_uploads
from tarmac.plans.maintenance import DUE_SERVICE_SQL, due_service_report
from tarmac.plans.reference_sql import _canonical_sql
from tarmac.session import work_location
from tarmac.sources.snapshots import remove_staged, stage_table
from tarmac.sources.tables import SCHEDULE_UPLOADS, hour_meter_readings, read_parquet, schedule_uploads


def services_to_plan(due: DataFrame, meters: DataFrame, schedules: DataFrame, as_of=None,
                     task_type: str = "engine_service", horizon_days: int = 30) -> DataFrame:
    """The tasks missing from ``schedules`` (raw uploads), given a due-service report and the hour meters.

    A unit's hours go on at the mean rate of its meter readings up to ``as_of``. Its task is dated on the
    day its interval runs out, but not before the day after ``as_of``, which units already due get.
    Units that are not due and whose meter doesn't rise, or has one reading only, get no task.
    """
    now = as_instant(as_of)
    today, order = utc_date(now), F.struct("read_at", "reading_id")
    used = (meters.where(F.col("meter_hours").isNotNull() & (F.col("read_at") <= now))
            .groupBy(canonical_unit_id("equipment_id").alias("equipment_id"))
            .agg(*(pick(F.struct(F.unix_micros("read_at").alias("at"), F.col("meter_hours").alias("hours")), order).alias(name)
                   for name, pick in (("first", F.min_by), ("last", F.max_by)))))
    hours_left = (F.col("interval_hours") - F.col("hours_since_service")).cast("long")
    rise, span = F.col("last.hours") - F.col("first.hours"), F.col("last.at") - F.col("first.at")
    # Decimals keep a moment exactly at midnight on its day. Whatever lies beyond the horizon is cut to just beyond it.
    exact = lambda c: c.cast("decimal(19,0)")
    beyond = F.unix_micros(now) - F.col("last.at") + F.lit((horizon_days + 2) * DAY_US)
    wait = F.least(F.floor(exact(F.col("hours_left")) * exact(span) / exact(rise)), exact(beyond)).cast("long")
    runs_out = F.when((rise > 0) & (span > 0), utc_date(F.timestamp_micros(F.col("last.at") + wait)))
    date = F.when(F.col("due"), F.date_add(today, 1)).otherwise(
        F.when(runs_out.isNotNull(), F.greatest(runs_out, F.date_add(today, 1))))
    planned = (latest_objects_of(schedules).where((F.col("task_type") == task_type) & open_task_condition(today, horizon_days))
               .select(canonical_unit_id("equipment_id").alias("equipment_id")))
    return (due.where("due is not null").withColumn("hours_left", hours_left).join(used, "equipment_id", "left")
            .withColumn("date", date).where(F.col("date") <= F.date_add(today, horizon_days))
            .join(planned, "equipment_id", "left_anti")
            .select("equipment_id", F.col("date").cast("string").alias("scheduled_date"), F.lit(task_type).alias("task_type"),
                    F.lit("pending").alias("status"), "hours_left"))


def land_planned_services(spark: SparkSession, tasks: DataFrame, schedule_path: str, as_of=None) -> int:
    """Append each task as a schedule object of its own; returns how many landed.

    Object names end in a random UUID, so none names an object that exists, not even one that another run
    lands meanwhile. ``tasks`` has at most one row per canonical unit ID, 2,997 in all.
    """
    landed = read_parquet(spark, schedule_path, SCHEDULE_UPLOADS)
    last_id = landed.agg(F.coalesce(F.max("upload_id"), F.lit(0)).alias("id")).first()["id"]
    new = stage_table(tasks.select(
        (F.row_number().over(Window.orderBy("equipment_id")) + F.lit(last_id)).alias("upload_id"),
        F.concat_ws("_", "equipment_id", "scheduled_date", F.concat(F.expr("uuid()"), F.lit(".json"))).alias("object_name"),
        as_instant(as_of).alias("last_modified"), "equipment_id", "scheduled_date", "task_type", "status"), "planned-services")
    count = land_uploads(spark, new, schedule_path, SCHEDULE_UPLOADS)
    remove_staged(new)
    return count


def plan_next_services(spark: SparkSession, data_dir: str, as_of=None, task_type: str = "engine_service") -> DataFrame:
    """Lands the folder's schedule uploads, plans from them and lands the planned tasks, which are returned."""
    path = work_location(spark, "landed-schedules")
    land_uploads(spark, schedule_uploads(spark, data_dir), path, SCHEDULE_UPLOADS)
    tasks = stage_table(services_to_plan(due_service_report(spark, data_dir, as_of), hour_meter_readings(spark, data_dir),
                                         read_parquet(spark, path, SCHEDULE_UPLOADS), as_of, task_type), "service-tasks")
    land_planned_services(spark, tasks, path, as_of)
    return tasks


_DUE_PARTS = DUE_SERVICE_SQL.rpartition("SELECT u.equipment_id, u.model")
PLANNED_SERVICES_SQL = _DUE_PARTS[0] + f""",
report AS ({_DUE_PARTS[1]}{_DUE_PARTS[2]}),
due AS (SELECT * FROM report AS r(equipment_id, model, action, interval_hours, last_service, meter_hours, since, due) WHERE due IS NOT NULL),
ends AS (SELECT unit, arg_min(read_at, (read_at, reading_id)) AS t0, arg_max(read_at, (read_at, reading_id)) AS t1,
    arg_min(meter_hours, (read_at, reading_id)) AS h0, arg_max(meter_hours, (read_at, reading_id)) AS h1 FROM m GROUP BY unit),
dated AS (SELECT d.equipment_id, interval_hours - since AS hours_left, CASE WHEN due THEN DATE '2026-04-01'
    WHEN h1 > h0 AND t1 > t0 THEN greatest(DATE '2026-04-01', CAST(t1 + to_microseconds(CAST(least(
      CAST(interval_hours - since AS HUGEINT) * date_diff('microsecond', t0, t1) // (h1 - h0), 40000000000000) AS BIGINT)) AS DATE)) END AS date
  FROM due d LEFT JOIN ends e ON e.unit = d.equipment_id),
current AS (SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY last_modified DESC, upload_id DESC) AS rn FROM schedule_uploads),
planned AS (SELECT {_canonical_sql('equipment_id')} AS unit FROM current WHERE rn = 1 AND task_type = 'engine_service'
  AND lower(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) IN ('pending', 'confirmed')
  AND regexp_matches(scheduled_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
  AND try_cast(scheduled_date AS DATE) BETWEEN DATE '2026-03-31' AND DATE '2026-04-30')
SELECT equipment_id, CAST(date AS VARCHAR), 'engine_service', 'pending', hours_left FROM dated
WHERE date <= DATE '2026-04-30' AND NOT EXISTS (SELECT 1 FROM planned p WHERE p.unit = equipment_id)"""
