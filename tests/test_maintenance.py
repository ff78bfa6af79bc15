"""Maintenance reports against DuckDB statements of what they return."""

from functools import partial

import pytest

from tarmac.plans import gold, jobs, maintenance
from tests.compare import assert_same_rows, reference_rows

CASES = [
    (partial(maintenance.due_service_report, as_of="2026-03-31T00:00:00Z"), maintenance.DUE_SERVICE_SQL),
    (maintenance.faults_around_service, maintenance.FAULTS_AROUND_SERVICE_SQL),
    (maintenance.completed_tasks_evidence, maintenance.COMPLETED_TASKS_SQL),
    (partial(maintenance.stale_units_by_type, first_day="2026-03-01", last_day="2026-03-30"), maintenance.STALE_UNITS_SQL),
    (maintenance.duplicate_upload_audit, maintenance.DUPLICATE_UPLOADS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=["due", "faults_around", "completed", "stale", "duplicates"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir).collect(), reference_rows(data_dir, sql))


def test_gold_tables_come_from_stored_silver(spark, sf0001, scratch):
    raw = jobs.telemetry_messages(spark, sf0001)
    silver = jobs.SilverLocations(f"{scratch}/valid", f"{scratch}/rejected", f"{scratch}/quarantine")
    jobs.refresh_silver(spark, raw, silver)
    totals = jobs.refresh_gold(spark, silver.valid, f"{scratch}/gold").collect()
    assert {r.gold_table for r in totals} == set(jobs.GOLD_TABLES)
    stored = lambda: spark.read.parquet(f"{scratch}/gold/unit_daily_summary").collect()
    assert_same_rows(stored(), gold.unit_daily_summary(spark, sf0001).collect())
    before = len(stored())
    with pytest.raises(FileNotFoundError):
        jobs.refresh_gold(spark, f"{scratch}/absent", f"{scratch}/gold")
    assert len(stored()) == before
