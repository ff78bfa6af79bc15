"""Unit identity across sources: raw ID spellings, canonical IDs and registry matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES, _canonical_sql
from tarmac.plans.batch import latest_objects_of
from tarmac.plans.telemetry import latest_readings_of
from tarmac.sources.tables import (fleet_units, schedule_uploads, technician_log_uploads,
                                   telemetry_messages)

SOURCES = ("telemetry", "technician_logs", "scheduling")


def source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(source, equipment_id) of every current row of the three sources."""
    tel = latest_readings_of(telemetry_messages(spark, data_dir), with_parsed=False)
    logs = latest_objects_of(technician_log_uploads(spark, data_dir))
    sched = latest_objects_of(schedule_uploads(spark, data_dir))
    parts = [tel.select(F.lit("telemetry").alias("source"), "equipment_id"),
             logs.select(F.lit("technician_logs").alias("source"), "equipment_id"),
             sched.select(F.lit("scheduling").alias("source"), "equipment_id")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def registry_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered unit IDs.  The registry has a few thousand rows at most, so joins against
    it are broadcast by the planner (its size is known from the file statistics)."""
    return fleet_units(spark, data_dir).select("equipment_id").distinct()


def normalize_equipment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw ID spelling per source with its canonical ID, row count and registry match.

    Raw spellings are counted first (a hash aggregation with map-side combine), so the
    canonical form and the registry lookup run once per distinct spelling, not per row.
    """
    counts = (source_ids(spark, data_dir).filter(F.col("equipment_id").isNotNull())
              .groupBy("source", F.col("equipment_id").alias("raw_id"))
              .agg(F.count(F.lit(1)).alias("rows")))
    reg = registry_ids(spark, data_dir).select(F.col("equipment_id").alias("canonical_id"),
                                              F.lit(True).alias("in_registry"))
    return (counts.withColumn("canonical_id", canonical_unit_id("raw_id"))
            .join(reg, "canonical_id", "left")
            .select("source", "raw_id", "canonical_id", "rows",
                    F.coalesce(F.col("in_registry"), F.lit(False)).alias("in_registry")))


def cross_source_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows joining the registry as is, only after normalization, or not at all."""
    spell = (source_ids(spark, data_dir)
             .groupBy("source", "equipment_id").agg(F.count(F.lit(1)).alias("n")))
    reg = registry_ids(spark, data_dir)
    exact = reg.select(F.col("equipment_id"), F.lit(True).alias("exact"))
    canon = reg.select(F.col("equipment_id").alias("canonical_id"), F.lit(True).alias("canon_ok"))
    s = (spell.withColumn("canonical_id", canonical_unit_id("equipment_id"))
         .join(exact, "equipment_id", "left").join(canon, "canonical_id", "left"))
    is_null = F.col("equipment_id").isNull()
    is_exact = ~is_null & F.coalesce(F.col("exact"), F.lit(False))
    is_norm = ~is_null & ~is_exact & F.coalesce(F.col("canon_ok"), F.lit(False))
    n = F.col("n")
    return (s.groupBy("source")
            .agg(F.sum(n).alias("rows"),
                 F.sum(F.when(is_null, n).otherwise(0)).alias("null_id"),
                 F.sum(F.when(is_exact, n).otherwise(0)).alias("exact_match"),
                 F.sum(F.when(is_norm, n).otherwise(0)).alias("normalized_match"),
                 F.sum(F.when(~is_null & ~is_exact & ~is_norm, n).otherwise(0)).alias("unmatched"))
            .select("source", *[F.col(c).cast("bigint") for c in
                                ("rows", "null_id", "exact_match", "normalized_match", "unmatched")]))


# -- reference SQL (DuckDB, over views named like the raw tables) ------------------------
_SOURCES_SQL = GOLD_REFERENCE_CTES + """,
sched_latest AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY object_name
    ORDER BY last_modified DESC, upload_id DESC) AS rn FROM schedule_uploads) WHERE rn = 1
), src AS (
  SELECT 'telemetry' AS source, equipment_id FROM latest
  UNION ALL SELECT 'technician_logs', equipment_id FROM log_latest
  UNION ALL SELECT 'scheduling', equipment_id FROM sched_latest
), canon AS (
  SELECT source, equipment_id, """ + _canonical_sql("equipment_id") + """ AS canonical_id FROM src
)
"""
NORMALIZED_IDS_SQL = _SOURCES_SQL + """
SELECT source, equipment_id, canonical_id, count(*),
  coalesce(canonical_id IN (SELECT equipment_id FROM fleet_units), false)
FROM canon WHERE equipment_id IS NOT NULL GROUP BY ALL"""
ID_AUDIT_SQL = _SOURCES_SQL + """,
m AS (SELECT source, equipment_id IS NULL AS is_null,
        equipment_id IN (SELECT equipment_id FROM fleet_units) AS exact,
        canonical_id IN (SELECT equipment_id FROM fleet_units) AS canon_ok FROM canon)
SELECT source, count(*), count(*) FILTER (WHERE is_null),
  count(*) FILTER (WHERE NOT is_null AND coalesce(exact, false)),
  count(*) FILTER (WHERE NOT is_null AND NOT coalesce(exact, false) AND coalesce(canon_ok, false)),
  count(*) FILTER (WHERE NOT is_null AND NOT coalesce(exact, false) AND NOT coalesce(canon_ok, false))
FROM m GROUP BY source"""
