"""Technician logs and schedules: current object versions and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id, strip_blanks
from tarmac.functions.records import clean_status, schedule_key
from tarmac.functions.times import as_date, parse_event_time, parse_iso_date, utc_date
from tarmac.operators.latest import latest_by_key
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES, _canonical_sql
from tarmac.sources.tables import fleet_units, schedule_uploads, technician_log_uploads

UPLOAD_ORDER = ("last_modified", "upload_id")
OPEN_STATUSES = ("pending", "confirmed")


# -- builders -----------------------------------------------------------------------------
def latest_objects_of(uploads: DataFrame) -> DataFrame:
    """Current version of each object: greatest last_modified, ties to the greater upload_id."""
    return latest_by_key(uploads, ["object_name"], UPLOAD_ORDER, merge_null_keys=True)


def open_task_condition(as_of_col, horizon_days: int | None = None):
    """A real scheduled date (from ``as_of`` through ``as_of + horizon``) and an open status."""
    due = parse_iso_date("scheduled_date")
    cond = clean_status("status").isin(*OPEN_STATUSES) & due.isNotNull()
    if horizon_days is not None:
        cond = cond & (due >= as_of_col) & (due <= F.date_add(as_of_col, horizon_days))
    return cond


# -- public queries -----------------------------------------------------------------------
def latest_log_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each technician-log object (latest upload per object name)."""
    return latest_objects_of(technician_log_uploads(spark, data_dir))


def latest_schedule_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each schedule object; status changes replace older uploads."""
    return latest_objects_of(schedule_uploads(spark, data_dir))


def schedule_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A collision-free key per schedule upload: ``<unit>_<date>_<upload_id>``."""
    s = schedule_uploads(spark, data_dir)
    return s.select("upload_id", schedule_key("equipment_id", "scheduled_date", "upload_id")
                    .alias("schedule_key"))


def schedule_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current schedule objects counted per raw (scheduled_date, task_type, status)."""
    cur = latest_schedule_per_object(spark, data_dir)
    return (cur.groupBy("scheduled_date", "task_type", "status")
            .agg(F.count(F.lit(1)).alias("tasks")))


def overdue_tasks(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open tasks (pending or confirmed) whose real due date lies before ``as_of`` (a date)."""
    day = as_date(as_of)
    cur = latest_schedule_per_object(spark, data_dir)
    due = parse_iso_date("scheduled_date")
    return (cur.filter(open_task_condition(day) & (due < day))
            .select("object_name", "equipment_id", "task_type", due.alias("due_date"),
                    clean_status("status").alias("status_clean"),
                    F.datediff(day, due).cast("int").alias("days_overdue")))


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance actions per technician (trimmed, upper-cased) and UTC day of the action."""
    cur = latest_log_per_object(spark, data_dir)
    tech = F.upper(strip_blanks("technician_id"))
    return (cur.select(tech.alias("technician_id"),
                       utc_date(parse_event_time("timestamp")).alias("action_date"),
                       canonical_unit_id("equipment_id").alias("unit"))
            .groupBy("technician_id", "action_date")
            .agg(F.count(F.lit(1)).alias("actions"),
                 F.count_distinct("unit").alias("distinct_units")))


def units_without_open_task(spark: SparkSession, data_dir: str, as_of=None,
                            horizon_days: int = 30) -> DataFrame:
    """In-service registered units with no open task due within ``horizon_days`` of ``as_of``."""
    day = as_date(as_of)
    cur = latest_schedule_per_object(spark, data_dir).select(
        canonical_unit_id("equipment_id").alias("equipment_id"),
        parse_iso_date("scheduled_date").alias("due"),
        open_task_condition(day, horizon_days).alias("is_open"))
    per_unit = (cur.filter(F.col("equipment_id").isNotNull())
                .groupBy("equipment_id")
                .agg(F.max("due").alias("last_task_date"),
                     F.bool_or("is_open").alias("has_open")))
    units = fleet_units(spark, data_dir).filter(
        F.col("retired_on").isNull() | (F.col("retired_on") > day))
    return (units.join(per_unit, "equipment_id", "left")
            .filter(~F.coalesce(F.col("has_open"), F.lit(False)))
            .select("equipment_id", "equipment_type", "last_task_date"))


# -- reference SQL (DuckDB, over views named like the raw tables) ------------------------
_LATEST_OBJECT = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY object_name ORDER BY last_modified DESC, upload_id DESC) AS rn
  FROM {table}) WHERE rn = 1
"""
LATEST_LOG_OBJECTS_SQL = (
    "SELECT upload_id, object_name, last_modified AT TIME ZONE 'UTC' AS last_modified, technician_id, "
    "equipment_id, action, \"timestamp\", notes FROM ("
    + _LATEST_OBJECT.format(table="technician_log_uploads") + ")")
LATEST_SCHEDULE_OBJECTS_SQL = (
    "SELECT upload_id, object_name, last_modified AT TIME ZONE 'UTC' AS last_modified, equipment_id, "
    "scheduled_date, task_type, status FROM ("
    + _LATEST_OBJECT.format(table="schedule_uploads") + ")")
SCHEDULE_KEYS_SQL = ("SELECT upload_id, equipment_id || '_' || scheduled_date || '_' || CAST(upload_id AS VARCHAR) "
                     "AS schedule_key FROM schedule_uploads")
SCHEDULE_STATUS_COUNTS_SQL = (
    "SELECT scheduled_date, task_type, status, count(*) AS tasks FROM ("
    + _LATEST_OBJECT.format(table="schedule_uploads") + ") GROUP BY ALL")
OVERDUE_TASKS_SQL = """
SELECT object_name, equipment_id, task_type, try_cast(scheduled_date AS DATE) AS due_date,
  lower(trim(status)) AS status_clean,
  CAST(DATE '2026-03-31' - try_cast(scheduled_date AS DATE) AS INTEGER) AS days_overdue
FROM (""" + _LATEST_OBJECT.format(table="schedule_uploads") + """)
WHERE regexp_matches(scheduled_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND try_cast(scheduled_date AS DATE) < DATE '2026-03-31'
  AND lower(trim(status)) IN ('pending', 'confirmed')
"""


def _batch_reference_sql():
    workload = GOLD_REFERENCE_CTES + f"""
SELECT upper(regexp_replace(l.technician_id, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS tech,
  CAST(a.t AS DATE) AS d, count(*), count(DISTINCT a.unit)
FROM log_latest l JOIN actions a USING (object_name) GROUP BY ALL"""
    no_open = f"""
WITH cur AS ({_LATEST_OBJECT.format(table="schedule_uploads")}),
t AS (SELECT {_canonical_sql('equipment_id')} AS unit,
        CASE WHEN regexp_matches(scheduled_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
          THEN try_cast(scheduled_date AS DATE) END AS due,
        lower(regexp_replace(status, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')) AS st FROM cur),
per AS (SELECT unit, max(due) AS last_due,
          bool_or(st IN ('pending', 'confirmed') AND due BETWEEN DATE '2026-03-15' AND DATE '2026-04-14') AS has_open
        FROM t WHERE unit IS NOT NULL GROUP BY unit)
SELECT f.equipment_id, f.equipment_type, per.last_due
FROM fleet_units f LEFT JOIN per ON per.unit = f.equipment_id
WHERE (f.retired_on IS NULL OR f.retired_on > DATE '2026-03-15') AND NOT coalesce(per.has_open, false)"""
    return workload, no_open


TECHNICIAN_WORKLOAD_SQL, UNITS_WITHOUT_OPEN_TASK_SQL = _batch_reference_sql()
