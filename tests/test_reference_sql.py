"""Queries against DuckDB statements of what they return, on the regular and the odd data."""

import pytest

from functools import partial

from tarmac.plans import batch, contracts, gold, telemetry, units
from tests.compare import assert_same_rows, reference_rows

CASES = [
    (telemetry.decode_telemetry_payloads, telemetry.DECODED_MESSAGES_SQL),
    (telemetry.quarantine_corrupt_payloads, telemetry.CORRUPT_PAYLOADS_SQL),
    (telemetry.parse_event_times, telemetry.EVENT_TIMES_SQL),
    (telemetry.rule_flags, telemetry.RULE_FLAGS_SQL),
    (telemetry.latest_reading_per_key, telemetry.LATEST_READINGS_SQL),
    (telemetry.silver_valid, telemetry.SILVER_VALID_SQL),
    (telemetry.silver_rejected, telemetry.SILVER_REJECTED_SQL),
    (telemetry.silver_rejected_drop_unknown, telemetry.SILVER_REJECTED_FALSE_ONLY_SQL),
    (telemetry.run_summary, telemetry.RUN_SUMMARY_SQL),
    (telemetry.event_keys, telemetry.EVENT_KEYS_SQL),
    (telemetry.wire_time_formats, telemetry.WIRE_TIMES_SQL),
    (batch.latest_log_per_object, batch.LATEST_LOG_OBJECTS_SQL),
    (batch.latest_schedule_per_object, batch.LATEST_SCHEDULE_OBJECTS_SQL),
    (batch.schedule_keys, batch.SCHEDULE_KEYS_SQL),
    (batch.schedule_status_summary, batch.SCHEDULE_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir).collect(), reference_rows(data_dir, sql))


def test_overdue_tasks_matches_reference(spark, sf001):
    got = batch.overdue_tasks(spark, sf001, as_of="2026-03-31").collect()
    assert_same_rows(got, reference_rows(sf001, batch.OVERDUE_TASKS_SQL))




GOLD_CASES = [
    (gold.fault_counts_by_unit_day, gold.FAULT_COUNTS_SQL),
    (gold.unit_daily_summary, gold.UNIT_DAILY_SUMMARY_SQL),
    (gold.fleet_daily_metrics, gold.FLEET_DAILY_METRICS_SQL),
    (gold.mean_time_between_faults, gold.MEAN_TIME_BETWEEN_FAULTS_SQL),
    (gold.telemetry_gaps, gold.TELEMETRY_GAPS_SQL),
    (gold.unit_activity_sessions, gold.ACTIVITY_SESSIONS_SQL),
    (gold.overheat_episodes, gold.OVERHEAT_EPISODES_SQL),
    (gold.maintenance_after_fault, gold.MAINTENANCE_AFTER_FAULT_SQL),
    (gold.quality_by_unit, gold.QUALITY_BY_UNIT_SQL),
    (gold.rejected_reason_breakdown, gold.REJECTED_REASONS_SQL),
    (gold.fault_code_variants, gold.FAULT_CODE_VARIANTS_SQL),
]


@pytest.mark.parametrize("query,sql", GOLD_CASES, ids=[c[0].__name__ for c in GOLD_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_matches_reference(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir).collect(), reference_rows(data_dir, sql))


REPORT_CASES = [
    (units.normalize_equipment_ids, units.NORMALIZED_IDS_SQL),
    (units.cross_source_id_audit, units.ID_AUDIT_SQL),
    (batch.technician_workload, batch.TECHNICIAN_WORKLOAD_SQL),
    (partial(batch.units_without_open_task, as_of="2026-03-15"), batch.UNITS_WITHOUT_OPEN_TASK_SQL),
    (gold.type_mismatch_report, gold.TYPE_MISMATCH_SQL),
    (partial(gold.unit_staleness, as_of="2026-03-31T00:00:00Z"), gold.UNIT_STALENESS_SQL),
    (gold.model_reliability, gold.MODEL_RELIABILITY_SQL),
    (gold.temperature_anomalies, gold.TEMPERATURE_ANOMALIES_SQL),
    (gold.fault_followup_by_unit, gold.FAULT_FOLLOWUP_SQL),
    (gold.unit_event_timeline, gold.EVENT_TIMELINE_SQL),
    (gold.unit_fault_rate_trend, gold.UNIT_FAULT_RATE_TREND_SQL),
]


@pytest.mark.parametrize("query,sql", REPORT_CASES, ids=[getattr(c[0], "__name__", None) or c[0].func.__name__
                                                         for c in REPORT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_reference(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir).collect(), reference_rows(data_dir, sql))


AS_OF = "2026-03-31T00:00:00Z"
CONTRACT_CASES = [
    (contracts.check_row_count, contracts.CHECK_ROW_COUNT_SQL),
    (contracts.check_missing, contracts.CHECK_MISSING_SQL),
    (contracts.check_invalid_ids, contracts.CHECK_INVALID_IDS_SQL),
    (partial(contracts.check_freshness, as_of=AS_OF), contracts.CHECK_FRESHNESS_SQL),
    (partial(contracts.contract_telemetry_scan, as_of=AS_OF), contracts.CONTRACT_TELEMETRY_SCAN_SQL),
    (contracts.contract_batch_scan, contracts.CONTRACT_BATCH_SCAN_SQL),
]


@pytest.mark.parametrize("query,sql", CONTRACT_CASES, ids=[getattr(c[0], "__name__", None) or c[0].func.__name__
                                                           for c in CONTRACT_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_contracts_match_reference(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, data_dir).collect(), reference_rows(data_dir, sql))
