"""Writing jobs: silver refresh and repair, backfill, exports, batch landing, gated runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.checks import QualityGateFailed
from tarmac.plans import jobs, telemetry
from tarmac.sources.snapshots import write_snapshot
from tarmac.sources.tables import (SCHEDULE_UPLOADS, TECHNICIAN_LOG_UPLOADS, read_parquet,
                                   schedule_uploads, table_path, technician_log_uploads,
                                   telemetry_messages)
from tests.compare import assert_same_rows

ID = ["topic", "kafka_partition", "kafka_offset"]


def _locs(root, fmt="parquet"):
    return jobs.SilverLocations(f"{root}/valid", f"{root}/rejected", f"{root}/quarantine", fmt)


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_refresh_matches_queries_and_laws(spark, odd, scratch, fmt):
    locs = _locs(scratch, fmt)
    raw = telemetry_messages(spark, odd)
    summary = jobs.refresh_silver(spark, raw, locs).collect()[0]
    assert tuple(summary) == tuple(telemetry.run_summary(spark, odd).collect()[0])
    assert summary.total == summary.valid + summary.rejected
    s = jobs.read_silver(spark, locs)
    cols = list(telemetry.SILVER_COLUMNS)
    assert_same_rows(s["valid"].select(*cols).collect(), telemetry.silver_valid(spark, odd).collect())
    assert_same_rows(s["rejected"].drop("ingest_date").collect(),
                     telemetry.silver_rejected(spark, odd).collect())
    assert_same_rows(s["quarantine"].drop("ingest_date").collect(),
                     telemetry.quarantine_corrupt_payloads(spark, odd).collect())


def test_rerun_repairs_after_crash(spark, sf0001, scratch):
    locs = _locs(scratch)
    raw = telemetry_messages(spark, sf0001)
    old = raw.filter(F.col("broker_ts") < F.lit("2026-03-10").cast("timestamp"))
    jobs.refresh_silver(spark, old, locs)
    # A crash left stale rejected rows that a current refresh no longer has, on both sides.
    stale = jobs.read_silver(spark, locs)["valid"].limit(3)
    write_snapshot(stale.select(*[F.col(c) for c in stale.columns[:-1]], *[F.lit(False).alias(f)
               for f in ("is_valid_id", "has_required_fields", "temp_in_range", "hours_in_range",
                         "has_valid_timestamp", "is_valid")], "ingest_date")
                   .withColumn("kafka_offset", F.col("kafka_offset") + 10_000_000),
                   locs.rejected, partition_by=("ingest_date",))
    jobs.refresh_silver(spark, raw, locs)
    sides = jobs.silver_sides(spark, locs).collect()
    want = ([("valid", *r) for r in telemetry.silver_valid(spark, sf0001).select(*ID).collect()] +
            [("rejected", *r) for r in telemetry.silver_rejected(spark, sf0001).select(*ID).collect()])
    assert_same_rows(sides, want)


def test_refresh_replaces_side_that_became_empty(spark, scratch):
    locs = _locs(scratch)
    # Made-up messages: one good reading, then the same topic with only a corrupt payload.
    good = b'{"equipment_id": "TOW-001", "equipment_type": "tow_tractor", "timestamp": "2026-03-04T10:00:00Z", "engine_hours": 5, "temperature_c": 50, "fault_code": null}'
    schema = telemetry_messages(spark, "/nonexistent").schema
    first = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 4, 10), "t", None, bytearray(good))], schema)
    second = spark.createDataFrame([(0, 2, dt.datetime(2026, 3, 4, 11), "t", None, bytearray(b"{x"))], schema)
    jobs.refresh_silver(spark, first, locs)
    assert jobs.read_silver(spark, locs)["valid"].count() == 1
    jobs.refresh_silver(spark, second, locs)
    s = jobs.read_silver(spark, locs)
    assert s["valid"].count() == 0 and s["rejected"].count() == 0 and s["quarantine"].count() == 1


def test_backfill_replaces_only_the_range(spark, sf0001, scratch):
    locs = _locs(scratch)
    raw = telemetry_messages(spark, sf0001)
    old = raw.filter(F.col("broker_ts") < F.lit("2026-03-20").cast("timestamp"))
    jobs.refresh_silver(spark, old, locs)
    before = jobs.silver_sides(spark, locs, "ingest_date")
    outside = before.filter(~F.col("ingest_date").between("2026-03-05", "2026-03-06")).collect()
    got = jobs.backfill_silver(spark, raw, locs, "2026-03-05", "2026-03-06").collect()
    full = jobs._staged_rows(raw, "reject").filter(F.col("ingest_date").between("2026-03-05", "2026-03-06"))
    want = full.filter(F.col("_side").isin("valid", "rejected")).select("_side", *ID, "ingest_date").collect()
    assert_same_rows(got, want)
    after = jobs.silver_sides(spark, locs, "ingest_date")
    assert_same_rows(after.filter(~F.col("ingest_date").between("2026-03-05", "2026-03-06")).collect(), outside)


def test_backfill_clears_a_date_left_empty(spark, scratch):
    locs = _locs(scratch)
    schema = telemetry_messages(spark, "/nonexistent").schema
    payload = (b'{"equipment_id": "TOW-001", "equipment_type": "tow_tractor", '
               b'"timestamp": "2026-03-04T10:00:00Z", "engine_hours": 5, "temperature_c": %s, "fault_code": null}')
    # Made-up messages: a reading on 03-05, corrected on 03-07 to an invalid temperature.
    v1 = (0, 1, dt.datetime(2026, 3, 5, 10), "t", None, bytearray(payload % b"50"))
    v2 = (0, 2, dt.datetime(2026, 3, 7, 10), "t", None, bytearray(payload % b"500"))
    jobs.refresh_silver(spark, spark.createDataFrame([v1], schema), locs)
    got = jobs.backfill_silver(spark, spark.createDataFrame([v1, v2], schema), locs,
                               "2026-03-01", "2026-03-31").collect()
    assert [(r.side, r.kafka_offset) for r in got] == [("rejected", 2)]
    assert jobs.read_silver(spark, locs)["valid"].count() == 0


def test_json_export_round_trip_is_exact(spark, odd, scratch):
    got = jobs.export_valid_json(spark, telemetry_messages(spark, odd), f"{scratch}/export")
    assert_same_rows(got.collect(), telemetry.silver_valid(spark, odd).collect())
    line = open([os.path.join(f"{scratch}/export", f) for f in sorted(os.listdir(f"{scratch}/export"))
                 if f.endswith(".json")][0]).readline()
    assert '"fault_code":' in line and "+00:00" in line


def test_published_messages_decode_to_valid_readings(spark, sf0001, scratch):
    from tarmac.functions.payloads import READING_FIELDS, with_decoded_payload
    msgs = jobs.publish_readings(spark, telemetry_messages(spark, sf0001), f"{scratch}/topic")
    assert msgs.filter(F.col("key").isNotNull()).count() == 0
    back = with_decoded_payload(msgs.select(F.col("value").cast("binary").alias("payload")))
    assert back.filter(F.col("reason").isNotNull()).count() == 0
    assert_same_rows(back.select(*READING_FIELDS).collect(),
                     telemetry.silver_valid(spark, sf0001).select(*READING_FIELDS).collect())


def test_batch_landing_is_append_only_and_idempotent(spark, sf0001, scratch):
    logs, sched = technician_log_uploads(spark, sf0001), schedule_uploads(spark, sf0001)
    lp, sp = f"{scratch}/logs", f"{scratch}/sched"
    first_half = logs.filter(F.col("last_modified") < F.lit("2026-03-15").cast("timestamp"))
    jobs.land_batch(spark, first_half, sched.limit(0), lp, sp)
    files_before = set(read_parquet(spark, lp, TECHNICIAN_LOG_UPLOADS).inputFiles())
    listing = jobs.land_batch(spark, logs, sched, lp, sp).collect()
    again = jobs.land_batch(spark, logs, sched, lp, sp).collect()
    assert len(listing) == logs.count() + sched.count() == len(again)
    assert files_before <= set(read_parquet(spark, lp, TECHNICIAN_LOG_UPLOADS).inputFiles())
    assert_same_rows(read_parquet(spark, sp, SCHEDULE_UPLOADS).collect(), sched.collect())


def test_gated_refresh_fails_after_report_and_gate_first_keeps_silver(spark, sf0001, scratch):
    locs = _locs(scratch)
    bronze = table_path(sf0001, "telemetry_messages")
    with pytest.raises(QualityGateFailed):
        jobs.gated_telemetry_refresh_run(spark, bronze, locs, "2026-03-31T00:00:00Z")
    assert jobs.read_silver(spark, locs)["valid"].count() > 0
    other = _locs(f"{scratch}/second")
    rep = jobs.gated_telemetry_refresh_run(spark, bronze, other, "2026-03-31T00:00:00Z",
                                           gate_first=True, raise_on_failure=False)
    assert rep.count() == 9 and not os.path.exists(other.valid)


def test_gated_batch_load_report(spark, sf0001, scratch):
    rep = jobs.gated_batch_load_run(spark, technician_log_uploads(spark, sf0001),
                                    schedule_uploads(spark, sf0001), f"{scratch}/l", f"{scratch}/s",
                                    raise_on_failure=False)
    again = jobs.gated_batch_load_run(spark, technician_log_uploads(spark, sf0001),
                                      schedule_uploads(spark, sf0001), f"{scratch}/l", f"{scratch}/s",
                                      raise_on_failure=False)
    assert rep.count() == 12
    assert_same_rows(rep.collect(), again.collect())


def test_scan_from_the_refresh_pass_equals_the_standalone_scan(spark, odd, scratch):
    from tarmac.plans import contracts
    raw = telemetry_messages(spark, odd)
    summary, rep = jobs.refresh_and_scan(spark, raw, _locs(scratch), as_of="2026-03-31T00:00:00Z")
    assert_same_rows(rep.collect(), contracts.contract_telemetry_scan(
        spark, odd, as_of="2026-03-31T00:00:00Z").collect())
    assert tuple(summary.collect()[0]) == tuple(telemetry.run_summary(spark, odd).collect()[0])


def test_refresh_from_an_absent_path_leaves_silver_as_it_is(spark, sf0001, scratch):
    locs = _locs(scratch)
    bronze = f"{sf0001}/telemetry_messages.parquet"
    jobs.gated_telemetry_refresh_run(spark, bronze, locs, raise_on_failure=False)
    before = jobs.read_silver(spark, locs)["valid"].count()
    with pytest.raises(FileNotFoundError):
        jobs.gated_telemetry_refresh_run(spark, bronze + "x", locs, raise_on_failure=False)
    assert jobs.read_silver(spark, locs)["valid"].count() == before > 0
    jobs.gated_telemetry_refresh_run(spark, f"{sf0001}/telemetry_mess*.parquet", locs, raise_on_failure=False)
    assert jobs.read_silver(spark, locs)["valid"].count() == before


def test_backfill_of_a_range_left_without_rows(spark, scratch):
    locs = _locs(scratch)
    schema = telemetry_messages(spark, "/nonexistent").schema
    # Made-up messages: the only reading of 03-05 is corrected on 03-07.
    payload = b'{"equipment_id": "TOW-001", "timestamp": "2026-03-04T10:00:00Z", "temperature_c": %s}'
    v1 = (0, 1, dt.datetime(2026, 3, 5, 10), "t", None, bytearray(payload % b"50"))
    v2 = (0, 2, dt.datetime(2026, 3, 7, 10), "t", None, bytearray(payload % b"60"))
    jobs.refresh_silver(spark, spark.createDataFrame([v1], schema), locs)
    assert jobs.backfill_silver(spark, spark.createDataFrame([v1, v2], schema), locs, "2026-03-05", "2026-03-05").count() == 0
