"""How the daily fleet figures changed after they were first published.

Late readings and corrections change a day's figures long after the day is over. Every version of a
reading enters the figures on the day it arrived and leaves them on the day a newer one replaced it,
so all past states of all groups come from one pass over the messages, as running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.ids import class_of_prefix, id_prefix
from tarmac.functions.records import has_fault
from tarmac.functions.times import utc_date
from tarmac.operators.rules import add_rule_flags, valid_rows
from tarmac.plans.contract_history import reading_versions
from tarmac.plans.reference_sql import GOLD_REFERENCE_CTES
from tarmac.sources.tables import telemetry_messages

GROUP = ("equipment_class", "day")
FIGURES = ("readings", "faults", "avg_temperature_c")


def metric_revisions(raw: DataFrame) -> DataFrame:
    """One row per equipment class, day and UTC date on which the readings behind its figures changed.

    ``raw`` are messages of the topic. The figures are those at the end of the date ``known_on``; the
    ``previous_`` columns hold those before it. A group without readings has counts of 0 and no average.
    """
    valid = valid_rows(add_rule_flags(reading_versions(raw))).select(
        class_of_prefix(id_prefix("equipment_id")).alias("equipment_class"),
        utc_date("parsed_timestamp").alias("day"), "since", "until",
        has_fault("fault_code").cast("long").alias("fault"),
        # Valid temperatures lie within 0 and 150. Decimals leave nothing behind when a reading is taken back.
        F.col("temperature_c").cast("decimal(23,20)").alias("temperature"))
    changes = F.filter(F.array(F.struct(F.col("since").alias("known_on"), F.lit(1).alias("sign")),
                               F.struct(F.col("until").alias("known_on"), F.lit(-1).alias("sign"))),
                       lambda change: change["known_on"].isNotNull())
    by_date = (valid.select(*GROUP, "fault", "temperature", F.inline(changes)).groupBy(*GROUP, "known_on")
               .agg(F.sum("sign").alias("readings"), F.sum(F.col("sign") * F.col("fault")).alias("faults"),
                    F.sum(F.when(F.col("sign") > 0, F.col("temperature")).otherwise(-F.col("temperature"))).alias("degrees")))
    dates = Window.partitionBy(*GROUP).orderBy("known_on")              # one row a date
    so_far = dates.rowsBetween(Window.unboundedPreceding, 0)
    figures = by_date.select(*GROUP, "known_on", *(F.sum(c).over(so_far).alias(c) for c in ("readings", "faults", "degrees")))
    average = F.when(F.col("readings") > 0, F.col("degrees").cast("double") / F.col("readings"))
    before = [F.lag(c, 1, None if c == "avg_temperature_c" else 0).over(dates).alias(f"previous_{c}") for c in FIGURES]
    return figures.withColumn("avg_temperature_c", average).select(*GROUP, "known_on", *FIGURES, *before)


def daily_metric_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revisions of every day's fleet figures over the folder's topic."""
    return metric_revisions(telemetry_messages(spark, data_dir))


# DuckDB: every date's snapshot computed anew, and its groups compared with those of the date before.
METRIC_REVISIONS_SQL = GOLD_REFERENCE_CTES + """,
dates AS (SELECT DISTINCT CAST(broker_ts AS DATE) AS known_on FROM readings),
arrived AS (
  SELECT d.known_on, f.*, row_number() OVER (PARTITION BY d.known_on, equipment_id, "timestamp"
    ORDER BY broker_ts DESC, kafka_partition DESC, kafka_offset DESC, topic DESC) AS rn
  FROM dates d JOIN flagged_all f ON CAST(f.broker_ts AS DATE) <= d.known_on
  WHERE equipment_id IS NOT NULL AND "timestamp" IS NOT NULL
), snapshots AS (
  SELECT known_on, CASE split_part(equipment_id, '-', 1) WHEN 'TOW' THEN 'tow_tractor' WHEN 'BELT' THEN 'belt_loader'
      ELSE 'gpu' END AS equipment_class, CAST(parsed_timestamp AS DATE) AS day, count(*) AS readings,
    count(*) FILTER (WHERE regexp_matches(fault_code, '[^\\s\\pZ]')) AS faults, avg(temperature_c) AS temperature,
    list_sort(list(topic || ' ' || kafka_partition || ' ' || kafka_offset)) AS members
  FROM arrived WHERE rn = 1 AND is_valid_id AND has_required_fields AND temp_in_range AND hours_in_range AND has_valid_timestamp
  GROUP BY ALL
), states AS (
  SELECT g.equipment_class, g.day, d.known_on, coalesce(readings, 0) AS readings, coalesce(faults, 0) AS faults, temperature, members
  FROM (SELECT DISTINCT equipment_class, day FROM snapshots) g CROSS JOIN dates d LEFT JOIN snapshots s
    ON s.equipment_class = g.equipment_class AND s.day = g.day AND s.known_on = d.known_on
), compared AS (
  SELECT *, lag(readings, 1, 0) OVER w AS r, lag(faults, 1, 0) OVER w AS f, lag(temperature) OVER w AS t, lag(members) OVER w AS m
  FROM states WINDOW w AS (PARTITION BY equipment_class, day ORDER BY known_on)
)
SELECT equipment_class, day, known_on, readings, faults, temperature, r, f, t FROM compared WHERE members IS DISTINCT FROM m"""
