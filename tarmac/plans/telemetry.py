"""Telemetry from raw messages to the silver snapshots.

Builders named ``*_of`` take a raw message DataFrame (the topic table or its landed bronze
copy) so jobs can run them on any snapshot; the public functions read a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.payloads import READING_FIELDS, encode_reading
from tarmac.functions.records import event_key
from tarmac.functions.times import parse_event_time, wire_time
from tarmac.operators.latest import latest_by_key
from tarmac.operators.messages import (MESSAGE_ID, decoded_distinct, decoded_with_copies,
                                       message_count, readings)
from tarmac.operators.rules import FLAGS, add_rule_flags, rejected_rows, valid_rows
from tarmac.sources.tables import telemetry_messages

READING_KEY = ("equipment_id", "timestamp")
ARRIVAL_ORDER = ("broker_ts", "kafka_partition", "kafka_offset", "topic")
LATEST_COLUMNS = (*MESSAGE_ID, "broker_ts", *READING_FIELDS)
SILVER_COLUMNS = (*LATEST_COLUMNS, "parsed_timestamp")


# -- builders over a raw message DataFrame ------------------------------------------------
def latest_readings_of(raw: DataFrame, with_parsed: bool = True) -> DataFrame:
    """Latest arrival per reading key (exact raw id and timestamp texts); null keys kept."""
    latest = latest_by_key(readings(raw, with_copies=True).select(*LATEST_COLUMNS), READING_KEY,
                           ARRIVAL_ORDER)
    if with_parsed:
        latest = latest.withColumn("parsed_timestamp", parse_event_time("timestamp"))
    return latest


def flagged_latest_of(raw: DataFrame) -> DataFrame:
    """Latest readings with the five rule flags and the verdict."""
    return add_rule_flags(latest_readings_of(raw))


def silver_valid_of(raw: DataFrame) -> DataFrame:
    return valid_rows(flagged_latest_of(raw)).select(*SILVER_COLUMNS)


def silver_rejected_of(raw: DataFrame, on_unknown: str = "reject") -> DataFrame:
    return rejected_rows(flagged_latest_of(raw), on_unknown).select(*SILVER_COLUMNS, *FLAGS)


def quarantine_of(raw: DataFrame) -> DataFrame:
    d = decoded_distinct(raw, keep_payload=True).filter(F.col("is_corrupt"))
    return d.select(*MESSAGE_ID, "broker_ts", "payload", "reason")


def versions_of(raw: DataFrame, keep_corrupt_payload: bool = False,
                key_presence: bool = False) -> DataFrame:
    """Every distinct message reduced to the latest version of its reading key, in one pass.

    Corrupt messages have no reading key, so they pass through last-write-wins as their own
    rows (with ``reason`` set and, if asked, their raw payload); redelivered copies collapse
    in the same aggregation.  The result carries the parsed time, the five rule flags and
    the verdict.  With ``key_presence`` each row also carries ``_has_<field>``: whether any
    non-corrupt payload merged into it had that top-level key, so a schema check over all
    payloads can run on the reduced rows.
    """
    d = decoded_with_copies(raw, keep_payload=keep_corrupt_payload)
    cols = [*LATEST_COLUMNS, "reason"]
    if keep_corrupt_payload:
        d = d.withColumn("payload", F.when(F.col("is_corrupt"), F.col("payload")))
        cols.append("payload")
    if key_presence:
        good = F.col("reason").isNull()
        extra = {f"_has_{k}": F.bool_or(good & F.coalesce(F.array_contains("payload_keys", k), F.lit(False)))
                 for k in READING_FIELDS}
        latest = latest_by_key(d.select(*cols, "payload_keys"), READING_KEY, ARRIVAL_ORDER,
                               row_columns=cols, extra_aggs=extra)
    else:
        latest = latest_by_key(d.select(*cols), READING_KEY, ARRIVAL_ORDER)
    return add_rule_flags(latest.withColumn("parsed_timestamp", parse_event_time("timestamp")))


def run_summary_of(raw: DataFrame) -> DataFrame:
    """Counts of one refresh: one decode and aggregation, plus a count of message IDs."""
    v = versions_of(raw)
    good = F.col("reason").isNull()
    counts = v.agg(F.count_if(~good).alias("quarantined"),
                   F.count_if(good).alias("total"),
                   F.count_if(good & (F.col("is_valid") == F.lit(True))).alias("valid"),
                   F.count_if(good & F.coalesce(~F.col("is_valid"), F.lit(True))).alias("rejected"),
                   F.count_if(good & F.col("is_valid").isNull()).alias("unknown"))
    # Both sides are single-row aggregates.
    return message_count(raw).crossJoin(counts)


# -- public queries over a data folder ----------------------------------------------------
def decode_telemetry_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message decoded into the six reading fields, with ``is_corrupt``."""
    d = decoded_distinct(telemetry_messages(spark, data_dir))
    return d.select(*MESSAGE_ID, "broker_ts", *READING_FIELDS, "is_corrupt")


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-corrupt message's raw timestamp text and the UTC instant it names (or null)."""
    r = readings(telemetry_messages(spark, data_dir))
    return r.select(*MESSAGE_ID, "timestamp", "parsed_timestamp")


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five row rules and the three-valued verdict for every non-corrupt message."""
    r = add_rule_flags(readings(telemetry_messages(spark, data_dir)))
    return r.select(*MESSAGE_ID, *FLAGS)


def latest_reading_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest arrival of each reading key: later corrections replace earlier versions."""
    return latest_readings_of(telemetry_messages(spark, data_dir), with_parsed=False)


def silver_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings whose verdict is true, with the parsed time, without flags."""
    return silver_valid_of(telemetry_messages(spark, data_dir))


def silver_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest readings whose verdict is false or unknown, with every flag."""
    return silver_rejected_of(telemetry_messages(spark, data_dir), "reject")


def silver_rejected_drop_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only false verdicts; unknown verdicts appear in neither silver output."""
    return silver_rejected_of(telemetry_messages(spark, data_dir), "drop")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """messages, quarantined, total, valid, rejected, unknown of one silver refresh."""
    return run_summary_of(telemetry_messages(spark, data_dir))


def quarantine_corrupt_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload cannot be decoded, raw bytes kept, with the reason."""
    return quarantine_of(telemetry_messages(spark, data_dir))


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze object key of each reading: ``<id>_<timestamp, ':' as '-'>.json``."""
    r = readings(telemetry_messages(spark, data_dir))
    return r.select(*MESSAGE_ID, event_key("equipment_id", "timestamp").alias("event_key"))


def encode_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as compact JSON: six keys in fixed order, explicit nulls."""
    r = readings(telemetry_messages(spark, data_dir))
    return r.select(*MESSAGE_ID, encode_reading().alias("json"))


def wire_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed reading time as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` (UTC)."""
    r = readings(telemetry_messages(spark, data_dir))
    return r.select(*MESSAGE_ID, wire_time("parsed_timestamp").alias("wire_time"))


# -- reference SQL ------------------------------------------------------------------------
# DuckDB statements over views named like the raw tables, stating what the queries above
# return with an independent JSON parser, regex engine and timestamp cast.  Instants are
# returned as UTC wall-clock TIMESTAMPs.
TELEMETRY_REFERENCE_CTES = r"""
WITH msg AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, payload FROM telemetry_messages
), txt AS (
  SELECT *, try(decode(payload)) AS u FROM msg
), valid_json AS (
  SELECT *, CASE WHEN coalesce(json_valid(u), false) THEN u END AS t FROM txt
), cls AS (
  SELECT *, CASE
    WHEN payload IS NOT NULL AND u IS NULL THEN 'not_utf8'
    WHEN t IS NULL THEN 'not_json'
    WHEN json_type(t::JSON) <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(json_type(t, '$.equipment_id'), 'NULL') NOT IN ('VARCHAR', 'NULL')
      OR coalesce(json_type(t, '$.equipment_type'), 'NULL') NOT IN ('VARCHAR', 'NULL')
      OR coalesce(json_type(t, '$.timestamp'), 'NULL') NOT IN ('VARCHAR', 'NULL')
      OR coalesce(json_type(t, '$.fault_code'), 'NULL') NOT IN ('VARCHAR', 'NULL')
      OR coalesce(json_type(t, '$.engine_hours'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
      OR coalesce(json_type(t, '$.temperature_c'), 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
    THEN 'wrong_type' END AS reason
  FROM valid_json
), decoded AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts AT TIME ZONE 'UTC' AS broker_ts, payload,
    CASE WHEN reason IS NULL THEN json_extract_string(t, '$.equipment_id') END AS equipment_id,
    CASE WHEN reason IS NULL THEN json_extract_string(t, '$.equipment_type') END AS equipment_type,
    CASE WHEN reason IS NULL THEN json_extract_string(t, '$.timestamp') END AS "timestamp",
    CASE WHEN reason IS NULL THEN (CASE WHEN reason IS NULL THEN t END::JSON->>'$.engine_hours')::DOUBLE END AS engine_hours,
    CASE WHEN reason IS NULL THEN (CASE WHEN reason IS NULL THEN t END::JSON->>'$.temperature_c')::DOUBLE END AS temperature_c,
    CASE WHEN reason IS NULL THEN json_extract_string(t, '$.fault_code') END AS fault_code,
    reason, reason IS NOT NULL AS is_corrupt
  FROM cls
), readings AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, equipment_id, equipment_type, "timestamp",
    engine_hours, temperature_c, fault_code,
    CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?$')
      THEN try_cast(CASE WHEN length("timestamp") = 10 THEN "timestamp" || 'T00:00:00Z'
                         WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                         ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS parsed_timestamp
  FROM decoded WHERE NOT is_corrupt
), flagged_all AS (
  SELECT *,
    CASE WHEN equipment_id IS NULL THEN NULL
         ELSE regexp_matches(equipment_id, '^(TOW|BELT|GPU)-[0-9]{3}\n?$') END AS is_valid_id,
    (equipment_id IS NOT NULL AND "timestamp" IS NOT NULL AND equipment_type IS NOT NULL) AS has_required_fields,
    CASE WHEN temperature_c IS NULL THEN NULL
         ELSE NOT isnan(temperature_c) AND temperature_c >= 0 AND temperature_c <= 150 END AS temp_in_range,
    CASE WHEN engine_hours IS NULL THEN NULL
         ELSE NOT isnan(engine_hours) AND engine_hours >= 0 AND engine_hours <= 50000 END AS hours_in_range,
    parsed_timestamp IS NOT NULL AS has_valid_timestamp
  FROM readings
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY equipment_id, "timestamp"
      ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC) AS rn
    FROM readings WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT * FROM readings WHERE equipment_id IS NULL OR "timestamp" IS NULL
), flagged AS (
  SELECT *, is_valid_id AND has_required_fields AND temp_in_range AND hours_in_range
            AND has_valid_timestamp AS is_valid
  FROM (
    SELECT *,
      CASE WHEN equipment_id IS NULL THEN NULL
           ELSE regexp_matches(equipment_id, '^(TOW|BELT|GPU)-[0-9]{3}\n?$') END AS is_valid_id,
      (equipment_id IS NOT NULL AND "timestamp" IS NOT NULL AND equipment_type IS NOT NULL) AS has_required_fields,
      CASE WHEN temperature_c IS NULL THEN NULL
           ELSE NOT isnan(temperature_c) AND temperature_c >= 0 AND temperature_c <= 150 END AS temp_in_range,
      CASE WHEN engine_hours IS NULL THEN NULL
           ELSE NOT isnan(engine_hours) AND engine_hours >= 0 AND engine_hours <= 50000 END AS hours_in_range,
      parsed_timestamp IS NOT NULL AS has_valid_timestamp
    FROM latest)
)
"""
_SILVER_COLS = ('topic, kafka_partition, kafka_offset, broker_ts, equipment_id, equipment_type, '
                '"timestamp", engine_hours, temperature_c, fault_code, parsed_timestamp')
_FLAG_COLS = "is_valid_id, has_required_fields, temp_in_range, hours_in_range, has_valid_timestamp, is_valid"

DECODED_MESSAGES_SQL = TELEMETRY_REFERENCE_CTES + (
    'SELECT topic, kafka_partition, kafka_offset, broker_ts, equipment_id, equipment_type, "timestamp", '
    "engine_hours, temperature_c, fault_code, is_corrupt FROM decoded")
CORRUPT_PAYLOADS_SQL = TELEMETRY_REFERENCE_CTES + (
    "SELECT topic, kafka_partition, kafka_offset, broker_ts, payload, reason FROM decoded WHERE is_corrupt")
EVENT_TIMES_SQL = TELEMETRY_REFERENCE_CTES + (
    'SELECT topic, kafka_partition, kafka_offset, "timestamp", parsed_timestamp FROM readings')
RULE_FLAGS_SQL = TELEMETRY_REFERENCE_CTES + (
    "SELECT topic, kafka_partition, kafka_offset, is_valid_id, has_required_fields, temp_in_range, "
    "hours_in_range, has_valid_timestamp, is_valid_id AND has_required_fields AND temp_in_range "
    "AND hours_in_range AND has_valid_timestamp AS is_valid FROM flagged_all")
LATEST_READINGS_SQL = TELEMETRY_REFERENCE_CTES + (
    'SELECT topic, kafka_partition, kafka_offset, broker_ts, equipment_id, equipment_type, "timestamp", '
    "engine_hours, temperature_c, fault_code FROM latest")
SILVER_VALID_SQL = TELEMETRY_REFERENCE_CTES + f"SELECT {_SILVER_COLS} FROM flagged WHERE is_valid"
SILVER_REJECTED_SQL = TELEMETRY_REFERENCE_CTES + (
    f"SELECT {_SILVER_COLS}, {_FLAG_COLS} FROM flagged WHERE is_valid IS NOT TRUE")
SILVER_REJECTED_FALSE_ONLY_SQL = TELEMETRY_REFERENCE_CTES + (
    f"SELECT {_SILVER_COLS}, {_FLAG_COLS} FROM flagged WHERE is_valid = false")
RUN_SUMMARY_SQL = TELEMETRY_REFERENCE_CTES + """
SELECT (SELECT count(*) FROM decoded) AS messages,
       (SELECT count(*) FROM decoded WHERE is_corrupt) AS quarantined,
       (SELECT count(*) FROM flagged) AS total,
       (SELECT count(*) FROM flagged WHERE is_valid) AS valid,
       (SELECT count(*) FROM flagged WHERE is_valid IS NOT TRUE) AS rejected,
       (SELECT count(*) FROM flagged WHERE is_valid IS NULL) AS unknown
"""
EVENT_KEYS_SQL = TELEMETRY_REFERENCE_CTES + (
    "SELECT topic, kafka_partition, kafka_offset, "
    "equipment_id || '_' || replace(\"timestamp\", ':', '-') || '.json' AS event_key FROM readings")
WIRE_TIMES_SQL = TELEMETRY_REFERENCE_CTES + (
    "SELECT topic, kafka_partition, kafka_offset, "
    "strftime(parsed_timestamp, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS wire_time FROM readings")
