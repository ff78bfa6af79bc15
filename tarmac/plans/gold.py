"""Gold reports over the silver valid snapshot: faults, fleet metrics, reliability, timelines.

Units are keyed by canonical ID (``TOW-001``).  There are at most 3 x 999 = 2,997 canonical
IDs, so per-unit summaries and the unit registry have a proven size bound and are broadcast
into joins with reading-level data; no reading-level join is shuffled by unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id, class_of_prefix, id_prefix
from tarmac.functions.records import clean_fault_code, event_key, has_fault
from tarmac.functions.times import (as_instant, parse_event_time, parse_iso_date, utc_date)
from tarmac.operators.rules import RULE_FLAGS
from tarmac.operators.sequences import (consecutive_gaps, exact_median, gap_sessions,
                                        next_match, sequence_numbers)
from tarmac.plans.batch import latest_objects_of
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES, _canonical_sql, _fault_clean_sql
from tarmac.plans.telemetry import (flagged_latest_of, latest_readings_of, silver_rejected_of,
                                    silver_valid_of)
from tarmac.sources.snapshots import stage_table
from tarmac.sources.tables import (fleet_units, schedule_uploads, technician_log_uploads,
                                   telemetry_messages)

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US


def with_report_columns(silver: DataFrame) -> DataFrame:
    """Silver valid rows with ``unit`` (canonical ID), ``day`` (UTC) and fault columns."""
    return (silver
            .withColumn("unit", canonical_unit_id("equipment_id"))
            .withColumn("day", utc_date("parsed_timestamp"))
            .withColumn("fault_code_clean", clean_fault_code("fault_code"))
            .withColumn("is_fault", has_fault("fault_code")))


def valid_readings_of(raw: DataFrame) -> DataFrame:
    """The valid readings of a raw topic table, with the columns that reports use."""
    return with_report_columns(silver_valid_of(raw))


def _valid(spark, data_dir, staged: bool = False) -> DataFrame:
    """Valid readings of a folder's topic; ``staged`` writes them once for reports whose plan
    reads them in several branches (as a gold job reading the silver table would)."""
    v = valid_readings_of(telemetry_messages(spark, data_dir))
    return stage_table(v, "silver-valid") if staged else v


def _registry(spark, data_dir) -> DataFrame:
    # The registry holds one row per canonical unit ID, so it is bounded by 2,997 rows.
    return F.broadcast(fleet_units(spark, data_dir))


def fault_counts_by_unit_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault readings per canonical unit, UTC day and cleaned fault code."""
    return fault_counts_of(_valid(spark, data_dir))


def fault_counts_of(valid: DataFrame) -> DataFrame:
    v = valid.filter("is_fault")
    return (v.groupBy(F.col("unit").alias("equipment_id"), "day", "fault_code_clean")
            .agg(F.count(F.lit(1)).alias("readings")))


def fleet_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per equipment class (from the ID prefix) and UTC day: volume, units, temperatures."""
    return fleet_days_of(_valid(spark, data_dir))


def fleet_days_of(valid: DataFrame) -> DataFrame:
    v = valid.withColumn("equipment_class",
                                           class_of_prefix(id_prefix("equipment_id")))
    return (v.groupBy("equipment_class", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("unit").alias("units"),
                 F.avg("temperature_c").alias("avg_temperature_c"),
                 F.max("temperature_c").alias("max_temperature_c"),
                 F.avg("engine_hours").alias("avg_engine_hours"),
                 (F.count_if("is_fault") / F.count(F.lit(1))).alias("fault_share")))


def unit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per canonical unit and UTC day of valid readings."""
    return unit_days_of(_valid(spark, data_dir))


def unit_days_of(valid: DataFrame) -> DataFrame:
    v = valid
    return (v.groupBy(F.col("unit").alias("equipment_id"), "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("parsed_timestamp").alias("first_reading"),
                 F.max("parsed_timestamp").alias("last_reading"),
                 F.min("temperature_c").alias("min_temperature_c"),
                 F.max("temperature_c").alias("max_temperature_c"),
                 F.avg("temperature_c").alias("avg_temperature_c"),
                 F.max("engine_hours").alias("max_engine_hours"),
                 F.count_if("is_fault").alias("faults")))


def fault_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fault-code spellings of the latest readings, cleaned, with their frequency."""
    from tarmac.functions.records import KNOWN_FAULT_CODES
    latest = latest_readings_of(telemetry_messages(spark, data_dir), with_parsed=False)
    counts = latest.groupBy("fault_code").agg(F.count(F.lit(1)).alias("readings"))
    clean = clean_fault_code("fault_code")
    return counts.select("fault_code", clean.alias("fault_code_clean"),
                         F.coalesce(clean.isin(*KNOWN_FAULT_CODES), F.lit(False)).alias("known"),
                         "readings")


def model_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry model: units, reporting units, readings, fault rate and temperature."""
    per_unit = (_valid(spark, data_dir).filter(F.col("unit").isNotNull())
                .groupBy("unit")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fault").alias("f"),
                     F.sum("temperature_c").alias("t")))
    units = fleet_units(spark, data_dir)
    joined = units.join(F.broadcast(per_unit), units.equipment_id == per_unit.unit, "left")
    readings = F.coalesce(F.sum("n"), F.lit(0))
    return (joined.groupBy("model")
            .agg(F.count(F.lit(1)).alias("units"),
                 F.count("unit").alias("reporting_units"),
                 readings.alias("readings"),
                 F.coalesce(F.sum("f"), F.lit(0)).alias("faults"),
                 F.sum("t").alias("_t"))
            .select("model", "units", "reporting_units",
                    F.col("readings").cast("bigint").alias("readings"),
                    F.col("faults").cast("bigint").alias("faults"),
                    F.when(F.col("readings") > 0, 1000.0 * F.col("faults") / F.col("readings"))
                    .alias("faults_per_1000"),
                    F.when(F.col("readings") > 0, F.col("_t") / F.col("readings"))
                    .alias("avg_temperature_c")))


def type_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported equipment types that disagree with the registry, or with the ID prefix for
    unregistered units, per canonical unit and reported type."""
    latest = latest_readings_of(telemetry_messages(spark, data_dir), with_parsed=False)
    counts = (latest.select(canonical_unit_id("equipment_id").alias("unit"),
                            F.col("equipment_type").alias("reported_type"))
              .filter(F.col("unit").isNotNull() & F.col("reported_type").isNotNull())
              .groupBy("unit", "reported_type").agg(F.count(F.lit(1)).alias("readings")))
    reg = _registry(spark, data_dir).select(F.col("equipment_id").alias("unit"),
                                            F.col("equipment_type").alias("reg_type"))
    j = counts.join(reg, "unit", "left")
    in_reg = F.col("reg_type").isNotNull()
    expected = F.coalesce("reg_type", class_of_prefix(id_prefix("unit")))
    return (j.select(F.col("unit").alias("equipment_id"), "reported_type",
                     expected.alias("expected_type"), in_reg.alias("in_registry"), "readings")
            .filter(F.col("reported_type") != F.col("expected_type")))


def unit_staleness(spark: SparkSession, data_dir: str, as_of=None,
                   limit_us: int = 86_400_000_000) -> DataFrame:
    """Per unit (registry plus units seen): newest valid reading, its age and staleness."""
    last = (_valid(spark, data_dir).filter(F.col("unit").isNotNull())
            .groupBy(F.col("unit").alias("equipment_id"))
            .agg(F.max("parsed_timestamp").alias("last_reading")))
    reg = fleet_units(spark, data_dir).select("equipment_id", F.lit(True).alias("in_registry"))
    j = reg.join(last, "equipment_id", "full")
    age = F.unix_micros(as_instant(as_of)) - F.unix_micros("last_reading")
    return j.select("equipment_id",
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
                    "last_reading", age.alias("age_us"),
                    F.coalesce(age >= F.lit(limit_us), F.lit(True)).alias("stale"))


def mean_time_between_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit with faults: distinct fault times, first and last, mean hours between them."""
    return time_between_faults_of(_valid(spark, data_dir))


def time_between_faults_of(valid: DataFrame) -> DataFrame:
    f = valid.filter("is_fault AND unit IS NOT NULL")
    g = (f.groupBy(F.col("unit").alias("equipment_id"))
         .agg(F.count_distinct("parsed_timestamp").alias("faults"),
              F.min("parsed_timestamp").alias("first_fault"),
              F.max("parsed_timestamp").alias("last_fault")))
    span_h = (F.unix_micros("last_fault") - F.unix_micros("first_fault")) / F.lit(float(HOUR_US))
    return g.withColumn("mtbf_hours",
                        F.when(F.col("faults") > 1, span_h / (F.col("faults") - 1)))


def temperature_anomalies(spark: SparkSession, data_dir: str, k: float = 3.0,
                          min_readings: int = 10) -> DataFrame:
    """Valid readings more than ``k`` population standard deviations from the unit's mean."""
    v = _valid(spark, data_dir, staged=True).filter(F.col("unit").isNotNull())
    stats = (v.groupBy("unit")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("temperature_c").alias("_mean"),
                  F.stddev_pop("temperature_c").alias("_sd"))
             .filter((F.col("_n") >= min_readings) & (F.col("_sd") > 0)))
    j = v.join(F.broadcast(stats), "unit")
    z = (F.col("temperature_c") - F.col("_mean")) / F.col("_sd")
    return (j.filter(F.abs(F.col("temperature_c") - F.col("_mean")) > F.lit(k) * F.col("_sd"))
            .select("topic", "kafka_partition", "kafka_offset",
                    F.col("unit").alias("equipment_id"), "parsed_timestamp",
                    "temperature_c", z.alias("z")))


def quality_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected latest readings per canonical unit (unmatched IDs in one null group)."""
    f = flagged_latest_of(telemetry_messages(spark, data_dir))
    valid = F.count_if(F.col("is_valid") == F.lit(True))
    return (f.groupBy(canonical_unit_id("equipment_id").alias("equipment_id"))
            .agg(F.count(F.lit(1)).alias("readings"), valid.alias("valid"))
            .select("equipment_id", "readings", "valid",
                    (F.col("readings") - F.col("valid")).alias("rejected"),
                    (F.col("valid") / F.col("readings")).alias("valid_share")))


def rejected_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected readings per exact combination of the five rule outcomes, with their share."""
    from pyspark.sql import Window
    r = silver_rejected_of(telemetry_messages(spark, data_dir), "reject")
    g = r.groupBy(*RULE_FLAGS).agg(F.count(F.lit(1)).alias("readings"))
    # At most 3^5 = 243 combinations, so the total over the grouped rows is a tiny window.
    total = F.sum("readings").over(Window.partitionBy())
    return g.withColumn("share", F.col("readings") / total)


# -- ordered per-unit reports ---------------------------------------------------------------
def telemetry_gaps(spark: SparkSession, data_dir: str, min_gap_us: int = HOUR_US) -> DataFrame:
    """Silent periods: consecutive distinct valid reading times of a unit over ``min_gap_us``."""
    v = _valid(spark, data_dir, staged=True).filter(F.col("unit").isNotNull())
    g = consecutive_gaps(v, "unit", "parsed_timestamp", min_gap_us)
    return g.select(F.col("unit").alias("equipment_id"), "gap_start", "gap_end",
                    ((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(float(MINUTE_US)))
                    .alias("gap_minutes"))


def unit_activity_sessions(spark: SparkSession, data_dir: str,
                           gap_us: int = 10 * MINUTE_US) -> DataFrame:
    """Activity sessions: a unit's valid readings split by silences longer than ``gap_us``."""
    v = _valid(spark, data_dir, staged=True).filter(F.col("unit").isNotNull())
    s = gap_sessions(v, "unit", "parsed_timestamp", gap_us)
    return (s.groupBy(F.col("unit").alias("equipment_id"), "session_start")
            .agg(F.max("parsed_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("readings"),
                 F.count_if("is_fault").alias("faults"),
                 F.max("temperature_c").alias("max_temperature_c"))
            .select("equipment_id", "session_start", "session_end", "readings", "faults",
                    "max_temperature_c"))


def overheat_episodes(spark: SparkSession, data_dir: str,
                      max_gap_us: int = 30 * MINUTE_US) -> DataFrame:
    """Overheat fault readings of a unit grouped into episodes split by gaps over ``max_gap_us``."""
    v = (_valid(spark, data_dir, staged=True)
         .filter((F.col("fault_code_clean") == "OVERHEAT") & F.col("unit").isNotNull()))
    s = gap_sessions(v, "unit", "parsed_timestamp", max_gap_us, out="episode_start")
    return (s.groupBy(F.col("unit").alias("equipment_id"), "episode_start")
            .agg(F.max("parsed_timestamp").alias("episode_end"),
                 F.count(F.lit(1)).alias("readings"),
                 F.max("temperature_c").alias("max_temperature_c")))


def _actions(spark, data_dir) -> DataFrame:
    logs = latest_objects_of(technician_log_uploads(spark, data_dir))
    return (logs.select("object_name", "action",
                        canonical_unit_id("equipment_id").alias("unit"),
                        parse_event_time("timestamp").alias("action_time"))
            .filter(F.col("unit").isNotNull() & F.col("action_time").isNotNull()))


def maintenance_after_fault(spark: SparkSession, data_dir: str,
                            window_us: int = 72 * HOUR_US) -> DataFrame:
    """For each fault reading, the first technician action on the unit within ``window_us``."""
    faults = (_valid(spark, data_dir, staged=True).filter("is_fault")
              .select("topic", "kafka_partition", "kafka_offset", "equipment_id",
                      "fault_code_clean", F.col("parsed_timestamp").alias("fault_time"), "unit"))
    matched = next_match(faults, _actions(spark, data_dir), "unit", "fault_time",
                         "action_time", "object_name")
    hours = (F.unix_micros("match.time") - F.unix_micros("fault_time")) / F.lit(float(HOUR_US))
    ok = F.col("match").isNotNull() & (
        F.unix_micros("match.time") - F.unix_micros("fault_time") <= F.lit(window_us))
    return matched.select("topic", "kafka_partition", "kafka_offset", "equipment_id",
                          "fault_code_clean", "fault_time",
                          F.when(ok, F.col("match.ref")).alias("log_object"),
                          F.when(ok, hours).alias("hours_to_action"))


def fault_followup_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit: faults, those followed by an action within 72 hours, median hours to it."""
    m = stage_table(maintenance_after_fault(spark, data_dir)
                    .withColumn("unit", canonical_unit_id("equipment_id")), "fault-followup")
    counts = (m.groupBy(F.col("unit").alias("equipment_id"))
              .agg(F.count(F.lit(1)).alias("faults"), F.count("log_object").alias("followed_up")))
    # Exact median without one task per unit; one row per unit, so the join is small.
    med = exact_median(m, "unit", "hours_to_action", bucket_width=1.0, out="median_hours")
    return (counts.join(med.withColumnRenamed("unit", "equipment_id"), "equipment_id", "left")
            .select("equipment_id", "faults", "followed_up",
                    (F.col("faults") - F.col("followed_up")).alias("unanswered"),
                    "median_hours"))


def unit_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered history per unit of fault readings, technician actions and planned tasks."""
    faults = (_valid(spark, data_dir, staged=True).filter("is_fault AND unit IS NOT NULL")
              .select("unit", F.col("parsed_timestamp").alias("event_time"),
                      F.lit("fault").alias("source"), F.col("fault_code_clean").alias("detail"),
                      event_key("equipment_id", "timestamp").alias("ref")))
    actions = _actions(spark, data_dir).select(
        "unit", F.col("action_time").alias("event_time"), F.lit("action").alias("source"),
        F.col("action").alias("detail"), F.col("object_name").alias("ref"))
    due = parse_iso_date("scheduled_date")
    tasks = (latest_objects_of(schedule_uploads(spark, data_dir))
             .select(canonical_unit_id("equipment_id").alias("unit"),
                     F.timestamp_seconds(F.unix_date(due).cast("bigint") * 86400).alias("event_time"),
                     F.lit("task").alias("source"),
                     F.concat(F.col("task_type"), F.lit("/"), F.col("status")).alias("detail"),
                     F.col("object_name").alias("ref"))
             .filter(F.col("unit").isNotNull() & F.col("event_time").isNotNull()))
    events = faults.unionByName(actions).unionByName(tasks)
    seq = sequence_numbers(events, "unit", ["event_time", "source", "ref"], "event_time")
    return seq.select(F.col("unit").alias("equipment_id"), "seq", "event_time", "source",
                      "detail", "ref")


def unit_fault_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly fault share per unit (UTC weeks from Monday) and its change from the unit's
    previous reporting week, to spot units whose reliability is degrading."""
    from pyspark.sql import Window
    v = _valid(spark, data_dir).filter(F.col("unit").isNotNull())
    week = F.date_sub("day", (F.dayofweek("day") + 5) % 7)
    g = (v.groupBy(F.col("unit").alias("equipment_id"), week.alias("week_start"))
         .agg(F.count(F.lit(1)).alias("readings"), F.count_if("is_fault").alias("faults"))
         .withColumn("fault_share", F.col("faults") / F.col("readings")))
    # One row per unit and week: the window runs over the aggregated rows only.
    prev = F.lag("fault_share").over(Window.partitionBy("equipment_id").orderBy("week_start"))
    return g.select("equipment_id", "week_start", "readings", "faults", "fault_share",
                    prev.alias("previous_share"), (F.col("fault_share") - prev).alias("share_change"))


# -- reference SQL (DuckDB, over views named like the raw tables) ------------------------
FAULT_COUNTS_SQL = GOLD_REFERENCE_CTES + """
SELECT unit AS equipment_id, day, fault_code_clean, count(*) AS readings
FROM valid WHERE fault_code_clean IS NOT NULL GROUP BY ALL"""
UNIT_DAILY_SUMMARY_SQL = GOLD_REFERENCE_CTES + """
SELECT unit, day, count(*), min(parsed_timestamp), max(parsed_timestamp), min(temperature_c),
  max(temperature_c), avg(temperature_c), max(engine_hours), count(fault_code_clean)
FROM valid GROUP BY unit, day"""
FLEET_DAILY_METRICS_SQL = GOLD_REFERENCE_CTES + """
SELECT CASE split_part(unit, '-', 1) WHEN 'TOW' THEN 'tow_tractor' WHEN 'BELT' THEN 'belt_loader'
  ELSE 'gpu' END AS equipment_class, day, count(*), count(DISTINCT unit), avg(temperature_c),
  max(temperature_c), avg(engine_hours), count(fault_code_clean) / count(*)
FROM valid GROUP BY ALL"""
MEAN_TIME_BETWEEN_FAULTS_SQL = GOLD_REFERENCE_CTES + """
SELECT unit, count(DISTINCT parsed_timestamp) AS faults, min(parsed_timestamp), max(parsed_timestamp),
  CASE WHEN count(DISTINCT parsed_timestamp) > 1 THEN
    date_diff('microsecond', min(parsed_timestamp), max(parsed_timestamp)) / 3600000000.0
    / (count(DISTINCT parsed_timestamp) - 1) END
FROM valid WHERE fault_code_clean IS NOT NULL GROUP BY unit"""
TELEMETRY_GAPS_SQL = GOLD_REFERENCE_CTES + """,
times AS (SELECT DISTINCT unit, parsed_timestamp AS t FROM valid),
pairs AS (SELECT unit, lag(t) OVER (PARTITION BY unit ORDER BY t) AS p, t FROM times)
SELECT unit, p, t, date_diff('microsecond', p, t) / 60000000.0 FROM pairs
WHERE p IS NOT NULL AND date_diff('microsecond', p, t) > 3600000000"""
ACTIVITY_SESSIONS_SQL = GOLD_REFERENCE_CTES + """,
l AS (SELECT *, lag(parsed_timestamp) OVER (PARTITION BY unit ORDER BY parsed_timestamp) AS p FROM valid),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR date_diff('microsecond', p, parsed_timestamp) > 600000000
        THEN 1 ELSE 0 END) OVER (PARTITION BY unit ORDER BY parsed_timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM l)
SELECT unit, min(parsed_timestamp), max(parsed_timestamp), count(*), count(fault_code_clean),
  max(temperature_c) FROM s GROUP BY unit, sid"""
OVERHEAT_EPISODES_SQL = GOLD_REFERENCE_CTES + """,
o AS (SELECT * FROM valid WHERE fault_code_clean = 'OVERHEAT'),
l AS (SELECT *, lag(parsed_timestamp) OVER (PARTITION BY unit ORDER BY parsed_timestamp) AS p FROM o),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR date_diff('microsecond', p, parsed_timestamp) > 1800000000
        THEN 1 ELSE 0 END) OVER (PARTITION BY unit ORDER BY parsed_timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM l)
SELECT unit, min(parsed_timestamp), max(parsed_timestamp), count(*), max(temperature_c)
FROM s GROUP BY unit, sid"""
MAINTENANCE_AFTER_FAULT_SQL = GOLD_REFERENCE_CTES + """,
faults AS (SELECT * FROM valid WHERE fault_code_clean IS NOT NULL),
cand AS (
  SELECT f.topic, f.kafka_partition, f.kafka_offset, a.object_name, a.t,
    row_number() OVER (PARTITION BY f.topic, f.kafka_partition, f.kafka_offset
                       ORDER BY a.t, a.object_name) AS rn
  FROM faults f JOIN actions a ON a.unit = f.unit AND a.t >= f.parsed_timestamp
    AND a.t <= f.parsed_timestamp + INTERVAL 72 HOUR)
SELECT f.topic, f.kafka_partition, f.kafka_offset, f.equipment_id, f.fault_code_clean,
  f.parsed_timestamp, c.object_name, date_diff('microsecond', f.parsed_timestamp, c.t) / 3600000000.0
FROM faults f LEFT JOIN cand c ON c.rn = 1 AND c.topic = f.topic
  AND c.kafka_partition = f.kafka_partition AND c.kafka_offset = f.kafka_offset"""
QUALITY_BY_UNIT_SQL = GOLD_REFERENCE_CTES + f"""
SELECT {_canonical_sql('equipment_id')} AS u, count(*), count(*) FILTER (WHERE is_valid),
  count(*) FILTER (WHERE is_valid IS NOT TRUE), (count(*) FILTER (WHERE is_valid)) / count(*)
FROM flagged GROUP BY u"""
REJECTED_REASONS_SQL = GOLD_REFERENCE_CTES + """
SELECT is_valid_id, has_required_fields, temp_in_range, hours_in_range, has_valid_timestamp,
  count(*) AS n, count(*) / sum(count(*)) OVER () FROM flagged WHERE is_valid IS NOT TRUE GROUP BY ALL"""
FAULT_CODE_VARIANTS_SQL = GOLD_REFERENCE_CTES + f"""
SELECT fault_code, {_fault_clean_sql('fault_code')} AS c,
  coalesce({_fault_clean_sql('fault_code')} IN ('OVERHEAT', 'LOW_OIL', 'SENSOR_ERROR'), false), count(*)
FROM latest GROUP BY fault_code"""
TYPE_MISMATCH_SQL = GOLD_REFERENCE_CTES + f""",
c AS (SELECT {_canonical_sql('equipment_id')} AS unit, equipment_type FROM latest
      WHERE equipment_type IS NOT NULL),
j AS (SELECT c.unit, c.equipment_type AS reported, f.equipment_type AS reg_type,
        coalesce(f.equipment_type, CASE split_part(c.unit, '-', 1) WHEN 'TOW' THEN 'tow_tractor'
          WHEN 'BELT' THEN 'belt_loader' ELSE 'gpu' END) AS expected
      FROM c LEFT JOIN fleet_units f ON f.equipment_id = c.unit WHERE c.unit IS NOT NULL)
SELECT unit, reported, expected, reg_type IS NOT NULL, count(*) FROM j WHERE reported <> expected GROUP BY ALL"""
UNIT_STALENESS_SQL = GOLD_REFERENCE_CTES + """,
last AS (SELECT unit, max(parsed_timestamp) AS t FROM valid GROUP BY unit),
u AS (SELECT coalesce(f.equipment_id, l.unit) AS unit, f.equipment_id IS NOT NULL AS reg, l.t
      FROM fleet_units f FULL JOIN last l ON f.equipment_id = l.unit)
SELECT unit, reg, t, date_diff('microsecond', t, TIMESTAMP '2026-03-31 00:00:00'),
  coalesce(date_diff('microsecond', t, TIMESTAMP '2026-03-31 00:00:00') >= 86400000000, true) FROM u"""
MODEL_RELIABILITY_SQL = GOLD_REFERENCE_CTES + """,
per AS (SELECT unit, count(*) AS n, count(fault_code_clean) AS f, sum(temperature_c) AS t FROM valid GROUP BY unit)
SELECT u.model, count(*), count(per.unit), coalesce(sum(n), 0), coalesce(sum(f), 0),
  CASE WHEN sum(n) > 0 THEN 1000.0 * sum(f) / sum(n) END, CASE WHEN sum(n) > 0 THEN sum(t) / sum(n) END
FROM fleet_units u LEFT JOIN per ON per.unit = u.equipment_id GROUP BY u.model"""
TEMPERATURE_ANOMALIES_SQL = GOLD_REFERENCE_CTES + """,
s AS (SELECT unit, avg(temperature_c) AS m, stddev_pop(temperature_c) AS sd, count(*) AS n FROM valid GROUP BY unit)
SELECT v.topic, v.kafka_partition, v.kafka_offset, v.unit, v.parsed_timestamp, v.temperature_c,
  (v.temperature_c - s.m) / s.sd
FROM valid v JOIN s USING (unit) WHERE s.n >= 10 AND s.sd > 0 AND abs(v.temperature_c - s.m) > 3 * s.sd"""
FAULT_FOLLOWUP_SQL = MAINTENANCE_AFTER_FAULT_SQL.replace(
    "SELECT f.topic, f.kafka_partition, f.kafka_offset, f.equipment_id, f.fault_code_clean,\n"
    "  f.parsed_timestamp, c.object_name, date_diff('microsecond', f.parsed_timestamp, c.t) / 3600000000.0",
    "SELECT f.unit, count(*), count(c.object_name), count(*) - count(c.object_name),\n"
    "  median(date_diff('microsecond', f.parsed_timestamp, c.t) / 3600000000.0)") + " GROUP BY f.unit"
EVENT_TIMELINE_SQL = GOLD_REFERENCE_CTES + """,
sched_latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY object_name
    ORDER BY last_modified DESC, upload_id DESC) AS rn FROM schedule_uploads) WHERE rn = 1
), ev AS (
  SELECT unit, parsed_timestamp AS t, 'fault' AS source, fault_code_clean AS detail,
    equipment_id || '_' || replace("timestamp", ':', '-') || '.json' AS ref
  FROM valid WHERE fault_code_clean IS NOT NULL
  UNION ALL
  SELECT unit, t, 'action', action, object_name FROM actions WHERE unit IS NOT NULL AND t IS NOT NULL
  UNION ALL
  SELECT """ + _canonical_sql("equipment_id") + """, CAST(try_cast(scheduled_date AS DATE) AS TIMESTAMP),
    'task', task_type || '/' || status, object_name
  FROM sched_latest WHERE regexp_matches(scheduled_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
    AND try_cast(scheduled_date AS DATE) IS NOT NULL
)
SELECT unit, row_number() OVER (PARTITION BY unit ORDER BY t, source, ref), t, source, detail, ref
FROM ev WHERE unit IS NOT NULL"""
UNIT_FAULT_RATE_TREND_SQL = GOLD_REFERENCE_CTES + """,
w AS (SELECT unit, CAST(date_trunc('week', day) AS DATE) AS wk, count(*) AS n, count(fault_code_clean) AS f
      FROM valid GROUP BY ALL)
SELECT unit, wk, n, f, f / n, lag(f / n) OVER (PARTITION BY unit ORDER BY wk),
  f / n - lag(f / n) OVER (PARTITION BY unit ORDER BY wk) FROM w"""
