"""The history of the contracts against a scan of each day's data."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.plans import contract_files, contract_history, contracts
from tarmac.plans.batch import latest_objects_of
from tarmac.sources.tables import schedule_uploads, technician_log_uploads, telemetry_messages
from tests.compare import assert_same_rows

DAYS = ("2026-02-27", "2026-03-01", "2026-03-02", "2026-03-14", "2026-03-30")


def test_every_day_equals_a_scan_of_what_had_arrived(spark, odd):
    got = contract_history.contract_history_by_day(spark, odd, "2026-02-27", "2026-03-30").cache()
    assert got.count() == 32 * 21
    raw, logs, plans = telemetry_messages(spark, odd), technician_log_uploads(spark, odd), schedule_uploads(spark, odd)
    for day in DAYS:
        end = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat() + "T00:00:00Z"
        before = F.lit(end).cast("timestamp")
        want = contracts.telemetry_scan_of(raw.where(F.col("broker_ts") < before), end).unionByName(
            contracts.batch_scan_of(latest_objects_of(logs.where(F.col("last_modified") < before)),
                                    latest_objects_of(plans.where(F.col("last_modified") < before))))
        assert_same_rows(got.where(F.col("day") == day).drop("day", "failing_since").collect(),
                         want.drop("_pos").collect())


def test_failing_since_is_the_first_day_of_the_unbroken_run(spark, odd):
    rows = contract_history.contract_history_by_day(spark, odd, "2026-02-27", "2026-03-30").collect()
    checks = {}
    for r in sorted(rows, key=lambda r: r.day):
        name = None if r.metric == "schema" else r.column_name
        checks.setdefault((r.dataset, r.metric, name), []).append(r)
    assert len(checks) == 21
    for days in checks.values():
        since = None
        for r in days:
            since = None if r.passed else since or r.day
            assert r.failing_since == since


def test_a_stored_day_replaces_itself(spark, sf0001, scratch):
    history = contract_history.contract_history(telemetry_messages(spark, sf0001), technician_log_uploads(spark, sf0001),
                                                schedule_uploads(spark, sf0001), "2026-03-10", "2026-03-12")
    contract_history.write_contract_history(history, scratch)
    assert contract_history.write_contract_history(history.where("day = '2026-03-11'"), scratch).count() == 63


def test_a_contract_file_with_odd_entries_still_reports_the_rest(spark, sf0001, scratch):
    listed = [{"dataset": "technician_logs", "metric": "freshness", "column": "timestamp", "comparator": "<", "threshold": 1},
              {"dataset": "scheduling", "metric": "row_count", "comparator": ">", "threshold": 0, "owner": "ops"},
              {"dataset": "scheduling", "metric": "row_count", "comparator": ">", "threshold": 0}]
    with open(f"{scratch}/contract.json", "w") as file:
        json.dump(listed, file)
    got = contract_files.run_contract_file(spark, sf0001, f"file://{scratch}/contract.json", "2026-03-31T00:00:00Z")
    assert sorted((r.dataset, r.observed is None, r.passed) for r in got.collect()) == [
        ("scheduling", False, True), ("scheduling", True, False), ("technician_logs", True, False)]
    assert spark.table("scheduling").count() > 0
