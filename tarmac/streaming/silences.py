"""Alerts for units whose feed goes silent, kept while messages arrive.

A reading keeps its unit live from its arrival until it is ``max_age`` old; a reading that is that
old on arrival keeps nothing live. Readings that overlap form one live period, and a unit is silent
between its live periods. Each micro-batch appends the live periods of its own readings to a log.
Periods merge to the same result in any order and however often they are repeated, so neither late
messages nor a restart lose or double an alert.

An alert needs no further message to appear: reading the log at a later instant shows every unit
whose last live period has ended by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tarmac.functions.ids import canonical_unit_id
from tarmac.functions.times import parse_event_time
from tarmac.operators.messages import decode_messages
from tarmac.operators.rules import add_rule_flags
from tarmac.sources.tables import read_parquet
from tarmac.streaming.landing import run_available_now

# ``newest`` is the latest reading at ``live_from`` where the period is empty (a stale first reading).
PERIODS_SCHEMA = "equipment_id string, live_from timestamp, live_until timestamp, newest timestamp"


def _merged(periods: DataFrame) -> DataFrame:
    """Live periods of each unit with those that touch or overlap joined."""
    length = F.expr("make_interval(0, 0, 0, 0, 0, 0, CAST((unix_micros(live_until) - unix_micros(live_from)) / 1000000D AS DECIMAL(18, 6)))")
    return (periods.groupBy("equipment_id", F.session_window("live_from", length).alias("live"))
            .agg(F.max("newest").alias("newest"))
            .select("equipment_id", F.col("live.start").alias("live_from"), F.col("live.end").alias("live_until"), "newest"))


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """An empty period at each unit's first arrival, with the newest reading of that instant."""
    return (rows.groupBy("equipment_id").agg(F.min(F.struct("live_from", (-F.unix_micros("newest")).alias("age"))).alias("first"))
            .select("equipment_id", "first.live_from", F.col("first.live_from").alias("live_until"),
                    F.timestamp_micros(-F.col("first.age")).alias("newest")))


def live_periods(readings: DataFrame, max_age: str = "24 hours") -> DataFrame:
    """Live periods of valid ``readings`` (equipment_id, broker_ts, parsed_timestamp), and each unit's first arrival.

    Readings of one hour that keep a unit live for an hour or more overlap, so they are first
    reduced to one period; a busy unit then sends few rows through the shuffle.
    """
    rows = readings.select(canonical_unit_id("equipment_id").alias("equipment_id"), F.col("broker_ts").alias("live_from"),
                           (F.col("parsed_timestamp") + F.expr(f"INTERVAL {max_age}")).alias("live_until"),
                           F.col("parsed_timestamp").alias("newest")).where("equipment_id is not null")
    long = F.col("live_until") >= F.col("live_from") + F.expr("INTERVAL 1 HOUR")
    reduced = (rows.groupBy("equipment_id", F.when(long, F.date_trunc("hour", "live_from")).otherwise(F.col("live_from")).alias("_at"), long)
               .agg(F.min("live_from").alias("live_from"), F.max("live_until").alias("live_until"), F.max("newest").alias("newest")))
    first = _first_arrivals(rows)
    return _merged(reduced.where("live_until > live_from").select(*first.columns)).unionByName(first)


def record_live_periods(stream: DataFrame, log: str, checkpoint: str, max_age: str = "24 hours") -> None:
    """Take the live periods of all messages available now into ``log``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        readings = decode_messages(batch).where("not is_corrupt").withColumn("parsed_timestamp", parse_event_time("timestamp"))
        live_periods(add_rule_flags(readings).where("is_valid"), max_age).write.mode("append").parquet(log)

    run_available_now(stream, checkpoint, append, [log])


def read_silences(spark: SparkSession, log: str, as_of: str, max_age: str = "24 hours") -> DataFrame:
    """One row per unit and unbroken silence up to ``as_of``; ``silent_until`` is null while it lasts."""
    periods = read_parquet(spark, log, PERIODS_SCHEMA)
    # A unit's first arrival opens an empty period, which a live one from the same instant replaces.
    first = _first_arrivals(periods.where("live_until = live_from"))
    live = _merged(periods.where("live_until > live_from")).withColumn("newest", F.col("live_until") - F.expr(f"INTERVAL {max_age}"))
    now = F.lit(as_of).cast("timestamp")
    following = F.lead("live_from").over(W.partitionBy("equipment_id").orderBy("live_from", "live_until"))
    return (first.unionByName(live).where(F.col("live_from") <= now).withColumn("silent_until", following)
            .where((F.col("live_until") <= now) & (F.col("silent_until").isNull() | (F.col("silent_until") > F.col("live_until"))))
            .select("equipment_id", F.col("live_until").alias("silent_from"), "silent_until", F.col("newest").alias("last_reading")))
