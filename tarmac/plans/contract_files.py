"""Data contracts kept in a file of their own, so that checks change without a change of code.

A contract file is a JSON list. Each check names its ``dataset``, ``metric``, ``comparator`` and
``threshold`` and, where the metric needs them, a ``column``, the ``required`` columns or a
``pattern``. ``equipment_contract.json`` beside this module holds the checks of the three raw
datasets.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.payloads import READING_FIELDS
from tarmac.operators.checks import COMPARATORS, METRICS, Check, enforce_gate, evaluate_contract, report
from tarmac.plans.contracts import scheduling, technician_logs
from tarmac.plans.telemetry import versions_of
from tarmac.sources.tables import read_small_text, telemetry_messages

_SETTINGS = {"metric", "column", "comparator", "threshold", "pattern", "required"}
EQUIPMENT_CONTRACT = Path(__file__).with_name("equipment_contract.json").as_uri()


def contract_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The datasets by the names that contracts use. The time of a reading is its parsed instant."""
    latest = versions_of(telemetry_messages(spark, data_dir), key_presence=True).where("reason is null")
    keys = F.filter(F.array(*[F.when(F.col(f"_has_{k}"), F.lit(k)) for k in READING_FIELDS]), lambda k: k.isNotNull())
    return {"bronze_telemetry": latest.withColumns({"timestamp": F.col("parsed_timestamp"), "payload_keys": keys}),
            "technician_logs": technician_logs(spark, data_dir),
            "scheduling": scheduling(spark, data_dir)}


def evaluate_listed(spark: SparkSession, listed: list[dict], datasets: dict[str, DataFrame], as_of=None) -> DataFrame:
    """One report row per listed check, from one aggregation per dataset.

    A check that names an unknown dataset, column, metric or comparator, or holds a setting that no
    check has, has a null observed value and fails; the others still run.
    """
    known: dict[str, list[Check]] = {}
    unknown = []
    for entry in listed:
        entry = dict(entry)
        name = entry.pop("dataset", None)
        if (name in datasets and entry.get("metric") in METRICS and entry.get("comparator", "=") in COMPARATORS
                and set(entry) <= _SETTINGS):
            known.setdefault(name, []).append(Check.from_mapping(entry | {"as_of": as_of, "keys_column": "payload_keys"}))
        else:
            unknown.append((None, name, entry.get("metric"), entry.get("column"), entry.get("comparator"),
                            entry.get("threshold"), None, False))
    failed = spark.createDataFrame(unknown, "scan string, dataset string, metric string, column_name string, "
                                            "comparator string, threshold long, observed long, passed boolean")
    if not known:
        return failed
    return report(evaluate_contract([(datasets[n], checks, n) for n, checks in known.items()], None)).unionByName(failed)


def run_contract_file(spark: SparkSession, data_dir: str, contract: str = EQUIPMENT_CONTRACT, as_of=None,
                      raise_on_failure: bool = False) -> DataFrame:
    """Evaluate the checks that the file ``contract`` lists now over the folder's tables.

    With ``raise_on_failure`` every check is reported first; then the run fails if any did. The datasets
    are registered as temporary views under their contract names, to look into what a check found.
    """
    datasets = contract_datasets(spark, data_dir)
    for name, dataset in datasets.items():
        dataset.createOrReplaceTempView(name)
    found = evaluate_listed(spark, json.loads(read_small_text(spark, contract)), datasets, as_of)
    if raise_on_failure:
        enforce_gate(found)
    return found.drop("scan")
