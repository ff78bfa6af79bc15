"""Silver built in other ways than from the message topic as it is.

``refresh_from_objects`` reads a bronze store that keeps one JSON object per reading.
``repair_silver`` replays the topic after repairing misspelled unit IDs and a renamed
temperature key, so that readings lost to such changes return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.ids import canonical_unit_id
from tarmac.functions.payloads import NUMBER_FIELDS, READING_FIELDS, number_under
from tarmac.functions.times import parse_event_time
from tarmac.operators.latest import latest_by_key
from tarmac.operators.messages import MESSAGE_ID, decode_messages, with_ingest_date
from tarmac.operators.rules import FLAGS, add_rule_flags
from tarmac.plans.jobs import SILVER_VALID_SCHEMA
from tarmac.plans.telemetry import ARRIVAL_ORDER, LATEST_COLUMNS, READING_KEY, SILVER_COLUMNS, silver_valid_of
from tarmac.session import work_location
from tarmac.sources.objects import CORRUPT_COLUMN, read_json_objects
from tarmac.sources.snapshots import stage_table, write_snapshot
from tarmac.sources.tables import require_data, telemetry_messages

OBJECT_SCHEMA = T.StructType([T.StructField(f, T.DoubleType() if f in NUMBER_FIELDS else T.StringType())
                              for f in READING_FIELDS])
RENAMED_TEMPERATURE = "temp_c"


def refresh_from_objects(spark: SparkSession, store: str, valid: str, rejected: str) -> DataFrame:
    """Replace the valid and rejected snapshots by the readings that the JSON objects in ``store`` hold.

    The store keeps the current object of each reading, so nothing is merged and equal objects
    all stay. An object that does not parse is a rejected row without values. An absent store is an
    error and leaves both snapshots as they are. Returns every reading with its verdict.
    """
    require_data(spark, store)
    objects = read_json_objects(spark, store, OBJECT_SCHEMA)
    sound = objects.select(*(F.when(F.col(CORRUPT_COLUMN).isNull(), F.col(f)).alias(f) for f in READING_FIELDS))
    judged = stage_table(add_rule_flags(sound.withColumn("parsed_timestamp", parse_event_time("timestamp"))), "object-readings")
    is_valid = F.coalesce("is_valid", F.lit(False))
    write_snapshot(judged.where(is_valid).drop(*FLAGS), valid)
    write_snapshot(judged.where(~is_valid), rejected)
    return judged.select(*READING_FIELDS, "parsed_timestamp", "is_valid")


def repaired_readings_of(raw: DataFrame) -> DataFrame:
    """The latest valid readings of a topic after both repairs.

    A unit ID becomes its canonical spelling where it has one; a missing temperature is taken from
    the renamed key. Readings sent under different spellings of one unit can replace each other.
    """
    text = F.col("payload").cast("string")
    decoded = decode_messages(raw, keep_payload=True).where("not is_corrupt")
    renamed = decoded.withColumn("_renamed", number_under(text, RENAMED_TEMPERATURE))
    repaired = renamed.withColumns({
        "raw_equipment_id": F.col("equipment_id"),
        "equipment_id": F.coalesce(canonical_unit_id("equipment_id"), "equipment_id"),
        "temperature_repaired": F.col("temperature_c").isNull() & F.col("_renamed").isNotNull(),
        "temperature_c": F.coalesce("temperature_c", "_renamed")})
    latest = latest_by_key(repaired.select(*LATEST_COLUMNS, "raw_equipment_id", "temperature_repaired"), READING_KEY, ARRIVAL_ORDER)
    return (add_rule_flags(latest.withColumn("parsed_timestamp", parse_event_time("timestamp"))).where("is_valid")
            .select(*SILVER_COLUMNS, "raw_equipment_id", "temperature_repaired"))


def repair_silver(raw: DataFrame, valid: str) -> DataFrame:
    """Replace the valid snapshot by the repaired readings of ``raw``, which stays unchanged.

    Returns them with ``newly_valid``: whether the message is not valid without the repairs.
    """
    before = silver_valid_of(raw).select(*MESSAGE_ID, F.lit(True).alias("_before"))
    found = stage_table(repaired_readings_of(raw).join(before, list(MESSAGE_ID), "left")
                        .withColumn("newly_valid", F.col("_before").isNull()).drop("_before"), "repaired-readings")
    write_snapshot(with_ingest_date(found).select(*SILVER_VALID_SCHEMA.names), valid, partition_by=("ingest_date",))
    return found


def repair_and_reprocess_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver valid rebuilt from the folder's topic with repaired IDs and temperatures."""
    return repair_silver(telemetry_messages(spark, data_dir), work_location(spark, "repaired-silver"))
