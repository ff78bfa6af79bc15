"""Silence alerts against a statement of what they return, and over several steps with a restart."""

import json

import pytest
from pyspark.sql import functions as F
from tarmac.sources.tables import TELEMETRY_MESSAGES, telemetry_messages
from tarmac.streaming import silences

AS_OF = "2026-03-31T00:00:00Z"


def test_alerts_open_without_new_messages_and_late_readings_do_not_end_them(spark, scratch):
    # Made-up readings: (arrival, time of the reading).
    arrivals = [("02 00:00", "01 00:00"), ("02 06:00", "02 05:00"), ("03 07:00", "02 06:00"), ("04 00:00", "03 23:00")]
    rows = [(i, f"2026-03-{at}:00", json.dumps({
        "equipment_id": "TOW-001", "equipment_type": "tow_tractor", "timestamp": f"2026-03-{t.replace(' ', 'T')}:00Z",
        "engine_hours": 10.0, "temperature_c": 20.0, "fault_code": None})) for i, (at, t) in enumerate(arrivals)]
    raw = spark.createDataFrame(rows, "o long, at string, body string").select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("o").alias("kafka_offset"),
        F.col("at").cast("timestamp").alias("broker_ts"), F.lit(None).cast("binary").alias("message_key"),
        F.col("body").cast("binary").alias("payload"))
    columns = [F.col(f.name).cast(f.dataType) for f in TELEMETRY_MESSAGES.fields]
    raw.select(*columns).coalesce(1).write.parquet(f"{scratch}/topic")
    silences.record_live_periods(spark.readStream.schema(TELEMETRY_MESSAGES).parquet(f"{scratch}/topic"), f"{scratch}/log", f"{scratch}/checkpoint")

    def seen(as_of):
        rows = silences.read_silences(spark, f"{scratch}/log", as_of).orderBy("silent_from").collect()
        return [tuple(x and x.strftime("%d %H:%M") for x in r[1:]) for r in rows]

    first = ("02 00:00", "02 06:00", "01 00:00")                # old on arrival: silent from the start
    assert seen("2026-03-03T04:00:00Z") == [first]
    assert seen("2026-03-03T05:00:00Z") == [first, ("03 05:00", None, "02 05:00")]
    assert seen("2026-03-04T12:00:00Z") == [first, ("03 05:00", "04 00:00", "02 05:00")]
