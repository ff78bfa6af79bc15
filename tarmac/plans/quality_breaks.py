"""Where unusable readings come from: their share by unit, firmware, model, ingest day and pairs of these.

A broken firmware release, a bad import or one faulty unit shows as a value, or a pair of values, whose
share of unusable readings lies far above the share elsewhere.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id
from tarmac.functions.payloads import text_under
from tarmac.functions.times import parse_event_time, utc_date
from tarmac.operators.latest import latest_by_key
from tarmac.operators.messages import decoded_with_copies
from tarmac.operators.rules import add_rule_flags
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES, _canonical_sql
from tarmac.plans.telemetry import ARRIVAL_ORDER, LATEST_COLUMNS, READING_KEY
from tarmac.sources.snapshots import stage_table
from tarmac.sources.tables import fleet_units, telemetry_messages

ATTRIBUTES = ("equipment_id", "firmware", "ingest_date", "model")       # in alphabetical order


def counted_attributes(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Readings and unusable readings for each combination of the four attributes that occurs."""
    readings = (decoded_with_copies(raw, keep_payload=True).where("reason is null")
                .withColumn("firmware", text_under(F.col("payload").cast("string"), "firmware")))
    latest = latest_by_key(readings.select(*LATEST_COLUMNS, "firmware"), READING_KEY, ARRIVAL_ORDER)
    flagged = add_rule_flags(latest.withColumn("parsed_timestamp", parse_event_time("timestamp")))
    counts = (flagged.groupBy(canonical_unit_id("equipment_id").alias("equipment_id"), "firmware",
                              utc_date("broker_ts").cast("string").alias("ingest_date"))
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(~F.coalesce("is_valid", F.lit(False))).alias("unusable")))
    # the registry has one row per canonical unit ID, of which there are at most 2,997
    return counts.join(F.broadcast(units.select("equipment_id", "model")), "equipment_id", "left")


def breaks_by_attribute(counts: DataFrame) -> DataFrame:
    """Unusable share of every attribute value and pair of values, and the share among all other readings.

    ``counts`` is read twice, so it should be a stored table.
    """
    def cell(first: str, second: str | None = None) -> Column:
        return F.struct(F.lit(first).alias("attribute_1"), F.col(first).alias("value_1"),
                        F.lit(second).cast("string").alias("attribute_2"),
                        (F.col(second) if second else F.lit(None).cast("string")).alias("value_2"))

    cells = F.array(*map(cell, ATTRIBUTES), *(cell(*pair) for pair in combinations(ATTRIBUTES, 2)))
    key = ["attribute_1", "value_1", "attribute_2", "value_2"]
    shares = (counts.select("readings", "unusable", F.inline(cells)).groupBy(*key)
              .agg(F.sum("readings").alias("readings"), F.sum("unusable").alias("unusable")))
    total = counts.agg(F.sum("readings").alias("all_readings"), F.sum("unusable").alias("all_unusable"))
    others = F.col("all_readings") - F.col("readings")
    return (shares.crossJoin(F.broadcast(total))                            # a single row
            .select(*key, "readings", "unusable", (F.col("unusable") / F.col("readings")).alias("unusable_share"),
                    F.when(others > 0, (F.col("all_unusable") - F.col("unusable")) / others).alias("share_elsewhere")))


def locate_quality_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over the latest readings of the folder's topic."""
    counts = counted_attributes(telemetry_messages(spark, data_dir), fleet_units(spark, data_dir))
    return breaks_by_attribute(stage_table(counts, "quality-attributes"))


_PAIRS = [(a, None) for a in ATTRIBUTES] + list(combinations(ATTRIBUTES, 2))
QUALITY_BREAKS_SQL = GOLD_REFERENCE_CTES + f""",
attributes AS (
  SELECT {_canonical_sql('f.equipment_id')} AS equipment_id, CAST(CAST(f.broker_ts AS DATE) AS VARCHAR) AS ingest_date,
    CASE WHEN json_type(c.t, '$.firmware') = 'VARCHAR' THEN json_extract_string(c.t, '$.firmware') END AS firmware,
    f.is_valid IS NOT TRUE AS bad
  FROM flagged f JOIN cls c USING (topic, kafka_partition, kafka_offset)
), known AS (SELECT a.*, u.model FROM attributes a LEFT JOIN fleet_units u USING (equipment_id)),
cells AS ({' UNION ALL '.join(
    f"SELECT '{a}' AS a1, {a} AS v1, {f"'{b}'" if b else 'CAST(NULL AS VARCHAR)'} AS a2, {b or 'CAST(NULL AS VARCHAR)'} AS v2, bad FROM known"
    for a, b in _PAIRS)}),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE bad) AS b FROM known),
g AS (SELECT a1, v1, a2, v2, count(*) AS n, count(*) FILTER (WHERE bad) AS b FROM cells GROUP BY ALL)
SELECT a1, v1, a2, v2, g.n, g.b, g.b / g.n, CASE WHEN total.n > g.n THEN (total.b - g.b) / (total.n - g.n) END FROM g, total"""
