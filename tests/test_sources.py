"""Sources: JSON objects in a store location, raw tables and contract views."""

import json
import os

from pyspark.sql import types as T

from tarmac.plans import contracts
from tarmac.sources.objects import CORRUPT_COLUMN, read_json_objects
from tarmac.sources.tables import read_table


def _write_objects(folder):
    # Made-up log objects, one record per object, plus one broken object.
    os.makedirs(os.path.join(folder, "2026", "03"), exist_ok=True)
    recs = [{"technician_id": "TECH-007", "equipment_id": "TOW-001", "action": "inspection",
             "timestamp": "2026-03-04T10:00:00+00:00", "notes": None},
            {"technician_id": "TECH-014", "equipment_id": "GPU-002", "action": "oil_change",
             "timestamp": "2026-03-05T10:00:00Z", "notes": "ok", "extra": 1}]
    for i, r in enumerate(recs):
        with open(os.path.join(folder, "2026", "03", f"obj{i}.json"), "w") as f:
            f.write(json.dumps(r))
    with open(os.path.join(folder, "broken.json"), "w") as f:
        f.write('{"technician_id": "TECH-0')


def test_json_objects_declared_and_inferred(spark, scratch):
    _write_objects(scratch)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in
                           ("technician_id", "equipment_id", "action", "timestamp", "notes")])
    rows = read_json_objects(spark, scratch, schema).cache()
    assert rows.count() == 3
    assert rows.filter(f"{CORRUPT_COLUMN} IS NOT NULL").count() == 1
    assert sorted(r.equipment_id for r in rows.collect() if r.equipment_id) == ["GPU-002", "TOW-001"]
    inferred = read_json_objects(spark, scratch)
    assert "extra" in inferred.columns and inferred.count() == 3


def test_absent_table_reads_empty(spark, scratch):
    df = read_table(spark, scratch, "schedule_uploads")
    assert df.count() == 0 and "scheduled_date" in df.columns


def test_contract_views_answer_sql(spark, sf0001):
    names = contracts.register_contract_views(spark, sf0001)
    assert names == ["bronze_telemetry", "technician_logs", "scheduling"]
    missing_ts = spark.sql("SELECT count_if(timestamp IS NULL) FROM bronze_telemetry").first()[0]
    rep = {r.column_name: r.observed for r in contracts.check_missing(spark, sf0001).collect()
           if r.dataset == "bronze_telemetry"}
    assert missing_ts == rep["timestamp"]


def test_contract_from_mappings(spark, sf0001):
    from tarmac.operators.checks import Check, evaluate, report
    spec = [{"metric": "row_count", "comparator": ">", "threshold": 0},
            {"metric": "missing_count", "column": "status"},
            {"metric": "invalid_count", "column": "equipment_id"}]
    rep = report(evaluate(contracts.scheduling(spark, sf0001), [Check.from_mapping(m) for m in spec],
                          "scheduling", "custom"))
    got = {(r.metric, r.column_name): r.observed for r in rep.collect()}
    want = {(r.metric, r.column_name): r.observed for r in contracts.contract_batch_scan(spark, sf0001).collect()
            if r.dataset == "scheduling"}
    assert all(want[k] == v for k, v in got.items())
