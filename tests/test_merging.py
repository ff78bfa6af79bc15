"""The bucketed silver store: which buckets a merge touches, interrupted merges, and the run history."""

import pytest
from tarmac.plans import  telemetry
from tarmac.sources.tables import telemetry_messages
from tarmac.streaming import latest_readings
from tests.compare import assert_same_rows

CUTOFFS = ["2026-03-08T00:00:00Z", "2026-03-15T00:00:00Z", "2026-03-31T00:00:00Z"]


def test_latest_readings_on_a_stream_survive_a_restart(spark, odd, scratch):
    raw = telemetry_messages(spark, odd)

    def take():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        latest_readings.keep_latest_readings(stream.parquet(f"{scratch}/topic"), f"{scratch}/changes", f"{scratch}/checkpoint")

    for i, rows in enumerate(["kafka_offset < 900", "kafka_offset between 900 and 1800", "kafka_offset > 1500"]):
        raw.where(rows).coalesce(1).write.parquet(f"{scratch}/topic/part{i}")
        if i:       # two files in the first run, one after the restart
            take()
    got = latest_readings.read_latest_readings(spark, f"{scratch}/changes")
    want = telemetry.latest_readings_of(raw, with_parsed=False).select(*got.columns)
    assert_same_rows(got.collect(), want.collect())
