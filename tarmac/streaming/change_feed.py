"""A feed of the changes to valid silver, for systems that follow corrections without rereading silver.

Each micro-batch's readings are compared with the version of their key that the silver store holds, and
with each other in order of arrival. What changes the valid side goes to the feed; then the batch is
merged into the store. The feed keeps each micro-batch in a partition of its own. A batch that is
repeated after a stop either replaces its partition, if the store has not taken it yet, or leaves it.

A message delivered again, or after a newer version of its reading, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.times import parse_event_time
from tarmac.operators.messages import MESSAGE_ID, decode_messages
from tarmac.operators.rules import add_rule_flags
from tarmac.plans.telemetry import ARRIVAL_ORDER, READING_KEY
from tarmac.sources.snapshots import write_snapshot
from tarmac.sources.tables import read_parquet
from tarmac.streaming import merge
from tarmac.streaming.landing import run_available_now

FEED_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, change string, "
               "equipment_id string, timestamp string, equipment_type string, engine_hours double, temperature_c double, "
               "fault_code string, parsed_timestamp timestamp, batch bigint")
_VALUES = ("equipment_type", "engine_hours", "temperature_c", "fault_code", "parsed_timestamp")


def changes_of(batch: DataFrame, held: DataFrame) -> DataFrame:
    """The changes that raw messages make to valid silver, given the held version of their reading keys.

    Each key's first valid version is an ``insert``, a valid one after a valid one an ``update`` and an
    invalid one after a valid one a ``delete``, which has no values.
    """
    new = decode_messages(batch.dropDuplicates(list(MESSAGE_ID))).where(
        "reason is null and equipment_id is not null and timestamp is not null")
    new = add_rule_flags(new.withColumn("parsed_timestamp", parse_event_time("timestamp")))
    columns = [*MESSAGE_ID, "broker_ts", *READING_KEY, *_VALUES, F.coalesce("is_valid", F.lit(False)).alias("valid")]
    rows = new.select(*columns, F.lit(True).alias("new")).unionByName(held.select(*columns, F.lit(False).alias("new")))
    key, arrival = Window.partitionBy(*READING_KEY), F.struct(*ARRIVAL_ORDER)
    rows = (rows.withColumn("held", F.max(F.when(~F.col("new"), arrival)).over(key))
            .where(~F.col("new") | F.col("held").isNull() | (arrival > F.col("held"))))
    before = F.coalesce(F.lag("valid").over(key.orderBy(*ARRIVAL_ORDER)), F.lit(False))
    change = (F.when(F.col("valid"), F.when(before, F.lit("update")).otherwise(F.lit("insert")))
              .when(before, F.lit("delete")))
    return (rows.withColumn("change", change).where("new and change is not null")
            .select(*MESSAGE_ID, "broker_ts", "change", *READING_KEY, *[F.when(F.col("valid"), F.col(c)).alias(c) for c in _VALUES]))


def publish_changes(stream: DataFrame, feed: str, store: str, log_path: str, checkpoint: str) -> None:
    """Take all messages available now into the store and their changes into the feed."""
    spark = stream.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        taken = read_parquet(spark, log_path, merge.MERGE_LOG_SCHEMA).where(F.col("batch") == name)
        if taken.isEmpty():
            changes = changes_of(batch, merge.held_versions(spark, batch, store, log_path))
            write_snapshot(changes.withColumn("batch", F.lit(batch_id).cast("bigint")), feed, partition_by=("batch",),
                           dynamic_partitions=True)
        merge.merge_messages(spark, batch, name, store, log_path)

    run_available_now(stream, checkpoint, publish, [feed])


def read_changes(spark: SparkSession, feed: str) -> DataFrame:
    return read_parquet(spark, feed, FEED_SCHEMA).drop("batch")
