"""The equipment data contracts and their scans.

Datasets as the contracts name them: ``bronze_telemetry`` is the latest version of every
reading (its ``timestamp`` is measured on the parsed instant, so unparsable text counts as
missing), ``technician_logs`` and ``scheduling`` the current version of every uploaded
object, ``silver_valid`` the validated snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.payloads import READING_FIELDS
from tarmac.operators.checks import Check, evaluate_contract, gate, report
from tarmac.operators.messages import readings
from tarmac.plans.batch import latest_objects_of
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES
from tarmac.plans.telemetry import latest_readings_of, silver_valid_of, versions_of
from tarmac.sources.tables import schedule_uploads, technician_log_uploads, telemetry_messages

TELEMETRY_SCAN = "bronze_telemetry_quality_gate"
BATCH_SCAN = "batch_data_quality_gate"
SILVER_SCAN = "silver_quality_gate"
FRESHNESS_LIMIT_US = 86_400_000_000  # one day

# Required columns of each contract dataset, in contract order.
TELEMETRY_REQUIRED = ("equipment_id", "equipment_type", "timestamp", "engine_hours", "temperature_c")
LOG_REQUIRED = ("technician_id", "equipment_id", "action", "timestamp")
SCHEDULE_REQUIRED = ("equipment_id", "scheduled_date", "task_type", "status")


def row_count_check() -> Check:
    return Check("row_count", None, ">", 0)


def missing_checks(columns, measured=None) -> list[Check]:
    measured = measured or {}
    return [Check("missing_count", c, "=", 0, source=measured.get(c)) for c in columns]


def invalid_id_check() -> Check:
    return Check("invalid_count", "equipment_id", "=", 0)


def schema_check(keys_column: str | None = "payload_keys") -> Check:
    return Check("schema", None, "=", 0, required=READING_FIELDS, keys_column=keys_column)


def freshness_check(column: str, source: str, as_of=None,
                    limit_us: int = FRESHNESS_LIMIT_US) -> Check:
    return Check("freshness", column, "<", limit_us, source=source, as_of=as_of)


def telemetry_checks(as_of=None, keys_column: str | None = "payload_keys"):
    """The nine telemetry checks as (main-dataset checks, payload-schema check)."""
    main_before = [row_count_check(),
                   *missing_checks(TELEMETRY_REQUIRED, {"timestamp": "parsed_timestamp"})]
    main_after = [invalid_id_check(), freshness_check("timestamp", "parsed_timestamp", as_of)]
    return main_before, schema_check(keys_column), main_after


# -- datasets -----------------------------------------------------------------------------
def bronze_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_readings_of(telemetry_messages(spark, data_dir))


def technician_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_objects_of(technician_log_uploads(spark, data_dir))


def scheduling(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_objects_of(schedule_uploads(spark, data_dir))


# -- scans over given DataFrames ----------------------------------------------------------
def telemetry_scan_of(raw: DataFrame, as_of=None, scan: str = TELEMETRY_SCAN) -> DataFrame:
    """Nine-check telemetry report from one raw message snapshot, in one scan.

    The latest readings carry, per reading key, whether any of its payloads had each of
    the six keys, so the schema check and the eight row checks share one aggregation.
    """
    latest = versions_of(raw, key_presence=True).filter(F.col("reason").isNull())
    return telemetry_scan_of_latest(latest, as_of, scan)


def telemetry_scan_of_latest(latest: DataFrame, as_of=None, scan: str = TELEMETRY_SCAN) -> DataFrame:
    """The nine checks over latest readings that carry ``_has_<field>`` key-presence flags."""
    return evaluate_contract([(with_payload_keys(latest), all_telemetry_checks(as_of), "bronze_telemetry")], scan)


def all_telemetry_checks(as_of=None) -> list[Check]:
    """The nine telemetry checks over readings that carry ``payload_keys``."""
    before, schema, after = telemetry_checks(as_of)
    return [*before, schema, *after]


def with_payload_keys(latest: DataFrame) -> DataFrame:
    """Add ``payload_keys``, the keys whose ``_has_<field>`` flag is set."""
    keys = F.filter(F.array(*[F.when(F.col(f"_has_{k}"), F.lit(k)) for k in READING_FIELDS]), lambda x: x.isNotNull())
    return latest.withColumn("payload_keys", keys)


def batch_scan_of(logs: DataFrame, schedules: DataFrame, scan: str = BATCH_SCAN) -> DataFrame:
    """Twelve-check report over current log and schedule objects (texts checked as text)."""
    return evaluate_contract([(logs, upload_checks(LOG_REQUIRED), "technician_logs"),
                              (schedules, upload_checks(SCHEDULE_REQUIRED), "scheduling")], scan)


def upload_checks(required) -> list[Check]:
    """The six checks of a dataset of uploaded objects."""
    return [row_count_check(), *missing_checks(required), invalid_id_check()]


def silver_scan_of(valid: DataFrame, as_of=None) -> DataFrame:
    before, _, after = telemetry_checks(as_of, keys_column=None)
    return evaluate_contract([(valid, [*before, schema_check(None), *after], "silver_valid")],
                             SILVER_SCAN)


# -- public queries -----------------------------------------------------------------------
def _datasets(spark, data_dir):
    return [("bronze_telemetry", bronze_telemetry(spark, data_dir)),
            ("technician_logs", technician_logs(spark, data_dir)),
            ("scheduling", scheduling(spark, data_dir))]


def _per_dataset(spark, data_dir, checks_for) -> DataFrame:
    parts = [(df, checks_for(name), name) for name, df in _datasets(spark, data_dir)]
    return report(evaluate_contract(parts, None), with_scan=False)


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract dataset must not be empty."""
    return _per_dataset(spark, data_dir, lambda name: [row_count_check()])


def check_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the thirteen required columns of the three datasets."""
    required = {"bronze_telemetry": missing_checks(TELEMETRY_REQUIRED, {"timestamp": "parsed_timestamp"}),
                "technician_logs": missing_checks(LOG_REQUIRED),
                "scheduling": missing_checks(SCHEDULE_REQUIRED)}
    return _per_dataset(spark, data_dir, required.__getitem__)


def check_invalid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null equipment IDs that miss the unit ID pattern, per dataset."""
    return _per_dataset(spark, data_dir, lambda name: [invalid_id_check()])


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every one of the six reading keys must occur in some non-corrupt payload."""
    payloads = readings(telemetry_messages(spark, data_dir), with_copies=True)
    return report(evaluate_contract([(payloads, [schema_check()], "bronze_telemetry")], None),
                  with_scan=False)


def check_freshness(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The newest reading time must be less than a day before ``as_of`` (default: now)."""
    latest = bronze_telemetry(spark, data_dir)
    chk = freshness_check("timestamp", "parsed_timestamp", as_of)
    return report(evaluate_contract([(latest, [chk], "bronze_telemetry")], None), with_scan=False)


def contract_telemetry_scan(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The nine-check telemetry contract, one report row per check."""
    return report(telemetry_scan_of(telemetry_messages(spark, data_dir), as_of))


def contract_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve-check contract over technician logs and schedules."""
    return report(batch_scan_of(technician_logs(spark, data_dir), scheduling(spark, data_dir)))


def contract_silver_scan(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The telemetry contract applied to the silver valid snapshot."""
    return report(silver_scan_of(silver_valid_of(telemetry_messages(spark, data_dir)), as_of))


def quality_gate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Pass or fail per scan over the telemetry and batch reports."""
    rep = contract_telemetry_scan(spark, data_dir, as_of).unionByName(
        contract_batch_scan(spark, data_dir))
    return gate(rep)


def batch_freshness_checks(spark: SparkSession, data_dir: str, as_of=None,
                           limit_us: int = FRESHNESS_LIMIT_US) -> DataFrame:
    """Newest technician action and newest schedule upload must be within ``limit_us``."""
    from tarmac.functions.times import parse_event_time
    logs = technician_logs(spark, data_dir).withColumn("_action_time", parse_event_time("timestamp"))
    sched = scheduling(spark, data_dir)
    return report(evaluate_contract([
        (logs, [freshness_check("timestamp", "_action_time", as_of, limit_us)], "technician_logs"),
        (sched, [freshness_check("last_modified", "last_modified", as_of, limit_us)], "scheduling"),
    ], None), with_scan=False)


# -- reference SQL (DuckDB, over views named like the raw tables) ------------------------
def _check_rows_sql(source: str, dataset: str, checks, scan: str | None,
                    as_of_sql: str = "TIMESTAMP '2026-03-31 00:00:00'") -> list[str]:
    scan_sql = f"'{scan}'" if scan else "NULL"
    out = []
    for c in checks:
        col = c.source or c.column
        if c.metric == "row_count":
            obs = "count(*)"
        elif c.metric == "missing_count":
            obs = f'count(*) FILTER (WHERE "{col}" IS NULL)'
        elif c.metric == "invalid_count":
            obs = (f'count(*) FILTER (WHERE "{col}" IS NOT NULL AND NOT '
                   f'regexp_matches("{col}", \'^(TOW|BELT|GPU)-[0-9]{{3}}\\n?$\'))')
        elif c.metric == "freshness":
            obs = f'date_diff(\'microsecond\', max("{col}"), {as_of_sql})'
        else:
            raise ValueError(c.metric)
        if c.metric != "row_count":
            obs = f"CASE WHEN count(*) > 0 THEN {obs} END"
        cmp = {"=": "=", ">": ">", "<": "<"}[c.comparator]
        name = f"'{c.column}'" if c.column else "NULL"
        out.append(f"SELECT {scan_sql} AS scan, '{dataset}' AS dataset, '{c.metric}' AS metric, "
                   f"{name} AS column_name, '{c.comparator}' AS comparator, {c.threshold} AS threshold, "
                   f"{obs} AS observed, coalesce({obs} {cmp} {c.threshold}, false) AS passed FROM {source}")
    return out


_SCHEMA_ROW_SQL = """
SELECT {scan} AS scan, 'bronze_telemetry', 'schema', CASE WHEN len(absent) > 0 THEN array_to_string(absent, ',') END,
  '=', 0, len(absent), len(absent) = 0
FROM (SELECT list_filter([
  CASE WHEN NOT coalesce(bool_or(list_contains(k, 'equipment_id')), false) THEN 'equipment_id' END,
  CASE WHEN NOT coalesce(bool_or(list_contains(k, 'equipment_type')), false) THEN 'equipment_type' END,
  CASE WHEN NOT coalesce(bool_or(list_contains(k, 'timestamp')), false) THEN 'timestamp' END,
  CASE WHEN NOT coalesce(bool_or(list_contains(k, 'engine_hours')), false) THEN 'engine_hours' END,
  CASE WHEN NOT coalesce(bool_or(list_contains(k, 'temperature_c')), false) THEN 'temperature_c' END,
  CASE WHEN NOT coalesce(bool_or(list_contains(k, 'fault_code')), false) THEN 'fault_code' END],
  lambda x: x IS NOT NULL) AS absent
  FROM (SELECT json_keys(t) AS k FROM cls WHERE reason IS NULL))"""

_BATCH_CTES = GOLD_REFERENCE_CTES + """,
sched_latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY object_name
    ORDER BY last_modified DESC, upload_id DESC) AS rn FROM schedule_uploads) WHERE rn = 1
)
"""
_LOG_CHECKS = [row_count_check(), *missing_checks(LOG_REQUIRED), invalid_id_check()]
_SCHED_CHECKS = [row_count_check(), *missing_checks(SCHEDULE_REQUIRED), invalid_id_check()]
_TEL_BEFORE, _, _TEL_AFTER = telemetry_checks("2026-03-31T00:00:00Z")

CONTRACT_TELEMETRY_SCAN_SQL = _BATCH_CTES + "\nUNION ALL\n".join(
    _check_rows_sql("latest", "bronze_telemetry", _TEL_BEFORE + _TEL_AFTER, TELEMETRY_SCAN)
    + [_SCHEMA_ROW_SQL.format(scan=f"'{TELEMETRY_SCAN}'")])
CONTRACT_BATCH_SCAN_SQL = _BATCH_CTES + "\nUNION ALL\n".join(
    _check_rows_sql("log_latest", "technician_logs", _LOG_CHECKS, BATCH_SCAN)
    + _check_rows_sql("sched_latest", "scheduling", _SCHED_CHECKS, BATCH_SCAN))
CHECK_MISSING_SQL = _BATCH_CTES + "SELECT * EXCLUDE (scan) FROM (" + "\nUNION ALL\n".join(
    _check_rows_sql("latest", "bronze_telemetry", missing_checks(TELEMETRY_REQUIRED, {"timestamp": "parsed_timestamp"}), None)
    + _check_rows_sql("log_latest", "technician_logs", missing_checks(LOG_REQUIRED), None)
    + _check_rows_sql("sched_latest", "scheduling", missing_checks(SCHEDULE_REQUIRED), None)) + ")"
CHECK_INVALID_IDS_SQL = _BATCH_CTES + "SELECT * EXCLUDE (scan) FROM (" + "\nUNION ALL\n".join(
    _check_rows_sql("latest", "bronze_telemetry", [invalid_id_check()], None)
    + _check_rows_sql("log_latest", "technician_logs", [invalid_id_check()], None)
    + _check_rows_sql("sched_latest", "scheduling", [invalid_id_check()], None)) + ")"
CHECK_ROW_COUNT_SQL = _BATCH_CTES + "SELECT * EXCLUDE (scan) FROM (" + "\nUNION ALL\n".join(
    _check_rows_sql("latest", "bronze_telemetry", [row_count_check()], None)
    + _check_rows_sql("log_latest", "technician_logs", [row_count_check()], None)
    + _check_rows_sql("sched_latest", "scheduling", [row_count_check()], None)) + ")"
CHECK_FRESHNESS_SQL = _BATCH_CTES + "SELECT * EXCLUDE (scan) FROM (" + "\nUNION ALL\n".join(
    _check_rows_sql("latest", "bronze_telemetry",
                    [freshness_check("timestamp", "parsed_timestamp")], None)) + ")"
BATCH_FRESHNESS_SQL = _BATCH_CTES + """
SELECT 'technician_logs', 'freshness', 'timestamp', '<', 86400000000,
  date_diff('microsecond', max(t), TIMESTAMP '2026-03-31 00:00:00'),
  coalesce(date_diff('microsecond', max(t), TIMESTAMP '2026-03-31 00:00:00') < 86400000000, false)
FROM actions
UNION ALL
SELECT 'scheduling', 'freshness', 'last_modified', '<', 86400000000,
  date_diff('microsecond', max(last_modified AT TIME ZONE 'UTC'), TIMESTAMP '2026-03-31 00:00:00'),
  coalesce(date_diff('microsecond', max(last_modified AT TIME ZONE 'UTC'), TIMESTAMP '2026-03-31 00:00:00') < 86400000000, false)
FROM sched_latest"""
QUALITY_GATE_SQL = _BATCH_CTES + """,
r AS (""" + "\nUNION ALL\n".join(
    _check_rows_sql("latest", "bronze_telemetry", _TEL_BEFORE + _TEL_AFTER, TELEMETRY_SCAN)
    + [_SCHEMA_ROW_SQL.format(scan=f"'{TELEMETRY_SCAN}'")]
    + _check_rows_sql("log_latest", "technician_logs", _LOG_CHECKS, BATCH_SCAN)
    + _check_rows_sql("sched_latest", "scheduling", _SCHED_CHECKS, BATCH_SCAN)) + """)
SELECT scan, count(*), count(*) FILTER (WHERE NOT passed), count(*) FILTER (WHERE NOT passed) = 0
FROM r GROUP BY scan"""
_SILVER_SCHEMA_ROW = (f"SELECT '{SILVER_SCAN}', 'silver_valid', 'schema', NULL, '=', 0, 0, true")
CONTRACT_SILVER_SCAN_SQL = _BATCH_CTES + "\nUNION ALL\n".join(
    [q.replace("'bronze_telemetry'", "'silver_valid'")
     for q in _check_rows_sql("valid", "bronze_telemetry", _TEL_BEFORE + _TEL_AFTER, SILVER_SCAN)]
    + [_SILVER_SCHEMA_ROW])


def register_contract_views(spark: SparkSession, data_dir: str, as_of=None) -> list[str]:
    """Register the three contract datasets under the names the contracts use, as temp views
    (``bronze_telemetry`` with ``timestamp`` as the parsed instant, ``technician_logs``,
    ``scheduling``), so checks can also be written as SQL over them."""
    tel = bronze_telemetry(spark, data_dir).drop("timestamp").withColumnRenamed(
        "parsed_timestamp", "timestamp")
    views = {"bronze_telemetry": tel, "technician_logs": technician_logs(spark, data_dir),
             "scheduling": scheduling(spark, data_dir)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
