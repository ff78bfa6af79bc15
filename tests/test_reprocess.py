"""Contract files, the refresh from JSON objects and the repaired silver snapshot."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tarmac.operators.checks import QualityGateFailed
from tarmac.plans import contract_files, contracts, reprocess, telemetry
from tarmac.sources.tables import telemetry_messages
from tests.compare import assert_same_rows

AS_OF = "2026-03-31T00:00:00Z"


def test_contract_file_reports_what_the_scans_report(spark, odd):
    got = contract_files.run_contract_file(spark, odd, as_of=AS_OF)
    wanted = contracts.contract_telemetry_scan(spark, odd, AS_OF).unionByName(contracts.contract_batch_scan(spark, odd))
    assert_same_rows(got.collect(), wanted.drop("scan").collect())


def test_unknown_names_in_a_contract_fail_alone(spark, sf0001, scratch):
    listed = [{"dataset": "scheduling", "metric": "row_count", "comparator": ">", "threshold": 0},
              {"dataset": "nowhere", "metric": "row_count", "comparator": ">", "threshold": 0},
              {"dataset": "scheduling", "metric": "missing_count", "column": "colour", "comparator": "=", "threshold": 0},
              {"dataset": "scheduling", "metric": "beauty", "comparator": "=", "threshold": 0}]
    with open(f"{scratch}/contract.json", "w") as f:
        json.dump(listed, f)
    rows = contract_files.run_contract_file(spark, sf0001, f"{scratch}/contract.json").collect()
    assert sorted((r.metric, r.dataset, r.observed is None, r.passed) for r in rows) == [
        ("beauty", "scheduling", True, False), ("missing_count", "scheduling", True, False),
        ("row_count", "nowhere", True, False), ("row_count", "scheduling", False, True)]
    with pytest.raises(QualityGateFailed):
        contract_files.run_contract_file(spark, sf0001, f"{scratch}/contract.json", raise_on_failure=True)


def test_refresh_from_objects(spark, scratch):
    # made-up readings; the last object is cut off
    objects = ['{"equipment_id": "TOW-001", "equipment_type": "tow_tractor", "timestamp": "2026-03-04T10:00:00Z", '
               '"engine_hours": 5, "temperature_c": 50, "extra": [1]}', '{"equipment_id": "GPU-002", "temperature_c": NaN}', '{"equip']
    with open(f"{scratch}/objects.json", "w") as f:
        f.write("\n".join(objects))
    places = (f"{scratch}-valid", f"{scratch}-rejected")
    rows = reprocess.refresh_from_objects(spark, scratch, *places).collect()
    assert sorted((r.equipment_id or "", r.is_valid or False) for r in rows) == [("", False), ("GPU-002", False), ("TOW-001", True)]
    with pytest.raises(FileNotFoundError):
        reprocess.refresh_from_objects(spark, f"{scratch}/absent", *places)
    assert [spark.read.parquet(p).count() for p in places] == [1, 2]


def test_repairs_bring_readings_back(spark, scratch):
    # made-up messages: one unit under two spellings, and a renamed temperature key
    text = '{"equipment_id": "%s", "equipment_type": "tow_tractor", "timestamp": "%s", "engine_hours": 5, "%s": %s}'
    sent = [("TOW-001", "2026-03-04T10:00:00Z", "temperature_c", "50"), ("tow_1", "2026-03-04T10:00:00Z", "temperature_c", "60"),
            ("TOW-002", "2026-03-04T11:00:00Z", "temp_c", "70"), ("TOW-003", "2026-03-04T11:00:00Z", "temp_c", '"70"')]
    raw = spark.createDataFrame([(0, i, dt.datetime(2026, 3, 5, i), "t", None, bytearray((text % s).encode())) for i, s in enumerate(sent)],
                                telemetry_messages(spark, "/nonexistent").schema)
    rows = reprocess.repair_silver(raw, f"{scratch}/valid").orderBy("kafka_offset").collect()
    assert [(r.kafka_offset, r.equipment_id, r.raw_equipment_id, r.temperature_c, r.temperature_repaired, r.newly_valid) for r in rows] == [
        (1, "TOW-001", "tow_1", 60.0, False, True), (2, "TOW-002", "TOW-002", 70.0, True, True)]
    assert spark.read.parquet(f"{scratch}/valid").count() == 2


def test_repaired_silver_keeps_one_row_per_reading(spark, odd):
    rows = reprocess.repair_and_reprocess_silver(spark, odd)
    assert rows.count() == rows.select("equipment_id", "timestamp").distinct().count() > 0
    untouched = rows.where(~F.col("newly_valid")).select("topic", "kafka_partition", "kafka_offset")
    assert untouched.join(telemetry.silver_valid(spark, odd), ["topic", "kafka_partition", "kafka_offset"], "left_anti").count() == 0
