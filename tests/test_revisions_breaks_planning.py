"""Metric revisions, quality breaks and service planning against DuckDB statements and their laws."""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from tarmac.plans import gold, metric_revisions, quality_breaks, service_planning
from tarmac.plans.jobs import land_uploads
from tarmac.plans.maintenance import due_service_report
from tarmac.sources.tables import SCHEDULE_UPLOADS, hour_meter_readings, read_parquet, schedule_uploads, telemetry_messages
from tests.compare import assert_same_rows, reference_rows

AS_OF = "2026-03-31T00:00:00Z"
CASES = [
    (metric_revisions.daily_metric_revisions, metric_revisions.METRIC_REVISIONS_SQL),
    (quality_breaks.locate_quality_breaks, quality_breaks.QUALITY_BREAKS_SQL),
    (partial(service_planning.plan_next_services, as_of=AS_OF), service_planning.PLANNED_SERVICES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=["revisions", "breaks", "planning"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    got = query(spark, data_dir).collect()
    assert got
    assert_same_rows(got, reference_rows(data_dir, sql))


def test_the_last_revision_is_the_published_figure(spark, odd):
    rows = metric_revisions.daily_metric_revisions(spark, odd).collect()
    last, seen = {}, {}
    for r in sorted(rows, key=lambda r: r.known_on):
        before = seen.get((r.equipment_class, r.day), (0, 0, None))
        assert (r.previous_readings, r.previous_faults, r.previous_avg_temperature_c) == before
        seen[r.equipment_class, r.day] = (r.readings, r.faults, r.avg_temperature_c)
    last = [(*key, readings, average) for key, (readings, _, average) in seen.items() if readings]
    published = gold.fleet_daily_metrics(spark, odd).select("equipment_class", "day", "readings", "avg_temperature_c")
    assert_same_rows(last, published.collect())


def test_a_correction_that_changes_no_value_is_a_revision(spark):
    text = ('{"equipment_id": "TOW-001", "equipment_type": "tow_tractor", "timestamp": "2026-03-01T05:00:00Z", '
            '"engine_hours": 5, "temperature_c": %s, "fault_code": null}')
    sent = [(1, 40), (3, 40), (4, 400), (9, 41)]         # 400 degrees is no valid temperature
    raw = spark.createDataFrame([(0, i, dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), "t", (text % t).encode())
                                 for i, (day, t) in enumerate(sent)],
                                "kafka_partition int, kafka_offset long, broker_ts timestamp, topic string, payload binary")
    got = metric_revisions.metric_revisions(raw).orderBy("known_on").collect()
    assert [(r.known_on.day, r.readings, r.avg_temperature_c, r.previous_readings) for r in got] == [
        (1, 1, 40.0, 0), (3, 1, 40.0, 1), (4, 0, None, 1), (9, 1, 41.0, 0)]


def test_shares_of_each_attribute_cover_all_readings(spark, odd):
    report = quality_breaks.locate_quality_breaks(spark, odd)
    sums = report.groupBy("attribute_1", "attribute_2").agg(F.sum("readings").alias("n")).collect()
    assert len(sums) == 10 and len({r.n for r in sums}) == 1


def test_landed_tasks_are_not_planned_again(spark, sf001, scratch):
    path = f"{scratch}/schedules"
    land_uploads(spark, schedule_uploads(spark, sf001), path, SCHEDULE_UPLOADS)
    before = read_parquet(spark, path, SCHEDULE_UPLOADS).collect()

    def plan():
        return service_planning.services_to_plan(due_service_report(spark, sf001, AS_OF), hour_meter_readings(spark, sf001),
                                                 read_parquet(spark, path, SCHEDULE_UPLOADS), AS_OF)

    planned = plan().count()
    assert planned and service_planning.land_planned_services(spark, plan(), path, AS_OF) == planned
    after = read_parquet(spark, path, SCHEDULE_UPLOADS)
    assert set(before) < set(after.collect()) and after.count() == len(before) + planned
    assert after.select("object_name").distinct().count() == len({r.object_name for r in before}) + planned
    assert plan().count() == 0


@pytest.mark.parametrize("hours,date", [(100, "2026-04-05"), (99, "2026-04-04"), (10**12, None), (0, "2026-04-01")])
def test_tasks_are_dated_when_the_interval_runs_out(spark, hours, date):
    due = spark.createDataFrame([("GPU-001", hours, 0, hours == 0)],
                                "equipment_id string, interval_hours long, hours_since_service long, due boolean")
    at = lambda day: dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
    meters = spark.createDataFrame([(1, "gpu 1", at(11), 0), (2, "GPU-001", at(21), 70), (3, "GPU-001", at(31), 400)],
                                   "reading_id long, equipment_id string, read_at timestamp, meter_hours long")
    got = service_planning.services_to_plan(due, meters, spark.createDataFrame([], SCHEDULE_UPLOADS), AS_OF).collect()
    assert [r.scheduled_date for r in got] == ([date] if date else [])
