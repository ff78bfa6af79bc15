"""Operators: last write wins, contract checks and the bucketed per-unit sequences."""

import datetime as dt
import random

import pandas as pd
import pytest

from tarmac.operators.checks import Check, added_up, counted, evaluate, gate, report_rows
from tarmac.operators.latest import latest_by_key
from tarmac.plans import telemetry
from tests.compare import assert_same_rows

MIN = 60_000_000
BASE = dt.datetime(2026, 3, 1)


def test_latest_is_idempotent_and_partition_independent(spark, odd):
    once = telemetry.latest_reading_per_key(spark, odd)
    twice = latest_by_key(once, telemetry.READING_KEY, telemetry.ARRIVAL_ORDER)
    spread = latest_by_key(telemetry.latest_readings_of(
        spark.read.parquet(f"{odd}/telemetry_messages.parquet").repartition(7), with_parsed=False),
        telemetry.READING_KEY, telemetry.ARRIVAL_ORDER)
    rows = once.collect()
    assert_same_rows(twice.collect(), rows)
    assert_same_rows(spread.collect(), rows)


def test_latest_keeps_null_keys_and_later_arrival(spark):
    df = spark.createDataFrame([
        ("A", "t1", 1, 1), ("A", "t1", 2, 2), ("A", None, 3, 3), ("A", None, 4, 4),
        (None, "t1", 5, 5), ("B", "t1", 1, 6)], "id string, ts string, arrival int, rid int")
    got = latest_by_key(df, ["id", "ts"], ["arrival", "rid"]).collect()
    assert sorted(r.rid for r in got) == [2, 3, 4, 5, 6]


def _checks_report(spark, df, checks):
    return {(r.metric, r.column_name): r for r in evaluate(df, checks, "d", "s").collect()}


def test_checks_on_empty_and_absent(spark):
    empty = spark.createDataFrame([], "equipment_id string, ts timestamp")
    rep = _checks_report(spark, empty, [
        Check("row_count", None, ">", 0), Check("missing_count", "equipment_id"),
        Check("missing_count", "absent_col"), Check("invalid_count", "equipment_id"),
        Check("freshness", "ts", "<", 86_400_000_000, as_of="2026-03-31T00:00:00Z")])
    assert rep[("row_count", None)].observed == 0 and not rep[("row_count", None)].passed
    assert rep[("missing_count", "equipment_id")].observed is None
    assert rep[("missing_count", "equipment_id")].passed is False
    assert rep[("invalid_count", "equipment_id")].observed is None
    assert rep[("missing_count", "absent_col")].observed is None
    assert rep[("missing_count", "absent_col")].passed is False
    assert rep[("freshness", "ts")].observed is None and rep[("freshness", "ts")].passed is False
    g = gate(evaluate(empty, [Check("row_count", None, ">", 0)], "d", "s")).collect()[0]
    assert (g.checks, g.failed, g.passed) == (1, 1, False)


@pytest.mark.parametrize("newest,passed", [
    (dt.datetime(2026, 3, 30), False),
    (dt.datetime(2026, 3, 30, 0, 0, 0, 1), True),
    (dt.datetime(2026, 4, 2), True)])
def test_freshness_boundary(spark, newest, passed):
    df = spark.createDataFrame([(newest,), (dt.datetime(2026, 1, 1),)], "ts timestamp")
    rep = _checks_report(spark, df, [Check("freshness", "ts", "<", 86_400_000_000,
                                           as_of="2026-03-31T00:00:00Z")])
    assert rep[("freshness", "ts")].passed is passed


def test_missing_invalid_are_disjoint_and_schema_uses_keys(spark):
    df = spark.createDataFrame([(None, ["equipment_id"]), ("", ["temp_c"]), ("TOW-001", None),
                                ("tow-001", ["fault_code", "equipment_id"])],
                               "equipment_id string, keys array<string>")
    rep = _checks_report(spark, df, [
        Check("missing_count", "equipment_id"), Check("invalid_count", "equipment_id"),
        Check("schema", None, "=", 0, required=("equipment_id", "temperature_c", "fault_code"),
              keys_column="keys")])
    assert rep[("missing_count", "equipment_id")].observed == 1
    assert rep[("invalid_count", "equipment_id")].observed == 2
    assert rep[("schema", "temperature_c")].observed == 1


def _random_times(seed, units=("U1", "U2", "U3"), n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        u = rnd.choice(units)
        minute = rnd.choice([rnd.randint(0, 600), rnd.randint(0, 40), 5000 + rnd.randint(0, 30)])
        rows.append((i, u, BASE + dt.timedelta(minutes=minute, seconds=rnd.choice([0, 0, 30]))))
    return rows


def test_telemetry_scan_of_an_empty_topic_is_complete(spark):
    from tarmac.plans.contracts import telemetry_scan_of
    from tarmac.operators.checks import report
    from tarmac.sources.tables import TELEMETRY_MESSAGES
    empty = spark.createDataFrame([], TELEMETRY_MESSAGES)
    rows = report(telemetry_scan_of(empty, "2026-03-31T00:00:00Z")).collect()
    assert len(rows) == 9 and not any(r.passed for r in rows)
    assert all(r.passed is False for r in rows)
    assert {r.metric: r.observed for r in rows if r.metric in ("row_count", "schema", "freshness")} == {
        "row_count": 0, "schema": None, "freshness": None}
    assert all(r.observed is None for r in rows if r.metric in ("missing_count", "invalid_count"))


def test_plans_have_no_python_udf_and_scans_stay_single(spark, sf0001):
    from tarmac.plans import contracts, gold
    for df in (telemetry.silver_valid(spark, sf0001), gold.unit_activity_sessions(spark, sf0001),
               gold.maintenance_after_fault(spark, sf0001)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan
    for df, scans in ((contracts.contract_telemetry_scan(spark, sf0001, as_of="2026-03-31T00:00:00Z"), 1),
                      (contracts.contract_batch_scan(spark, sf0001), 2)):
        df.collect()
        # An adaptive plan prints its final and its initial form; count the final one.
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("Scan parquet") == scans, plan


def test_decoding_distinct_messages_takes_one_scan_and_no_join(spark, sf0001):
    plan = telemetry.decode_telemetry_payloads(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_freshness_of_a_text_column_fails_alone(spark):
    df = spark.createDataFrame([("2026-03-01T00:00:00Z", 1)], "at string, n int")
    checks = [Check("freshness", "at", "<", 10, as_of="2026-03-31T00:00:00Z"), Check("missing_count", "n", "=", 0)]
    got = {(r.metric, r.column_name): r for r in evaluate(df, checks, "d", "s").collect()}
    assert got[("freshness", "at")].observed is None and not got[("freshness", "at")].passed
    assert got[("missing_count", "n")].passed


def test_counts_of_parts_add_up_to_the_whole(spark):
    df = spark.createDataFrame([(i % 3, None if i % 4 else "TOW-001", ["a"] if i else ["b"]) for i in range(20)],
                               "part int, equipment_id string, payload_keys array<string>")
    checks = [Check("row_count", None, ">", 0), Check("missing_count", "equipment_id"), Check("invalid_count", "equipment_id"),
              Check("schema", None, required=("a", "b", "c"), keys_column="payload_keys")]
    parts = counted(df, checks, "part")
    assert parts.count() == 3
    assert (report_rows(added_up(parts, checks), checks, "d").collect() == evaluate(df, checks, "d").collect())
