"""Last write wins on a stream: the latest version of every reading key as messages arrive.

The state holds one version per key. It grows with the number of readings, so it is kept by the
RocksDB state store, on the executors' disks and in the checkpoint, instead of in memory. Each
micro-batch appends the keys that changed to a change log. A batch that is repeated after a restart
appends the same versions again, which changes nothing when the log is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.latest import latest_by_key
from tarmac.operators.messages import decode_messages
from tarmac.plans.telemetry import ARRIVAL_ORDER, LATEST_COLUMNS, READING_KEY
from tarmac.sources.tables import read_parquet

CHANGES_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, equipment_id string, "
                  "equipment_type string, timestamp string, engine_hours double, temperature_c double, fault_code string")
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_latest_readings(stream: DataFrame, changes: str, checkpoint: str) -> None:
    """Take all messages available now into the change log at ``changes``."""
    spark = stream.sparkSession
    readings = decode_messages(stream).where("reason is null").select(*LATEST_COLUMNS)
    latest = latest_by_key(readings, READING_KEY, ARRIVAL_ORDER)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(changes)

    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)         # a query keeps the provider that it started with
    try:
        query = (latest.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set(_PROVIDER, before)
    query.awaitTermination()


def read_latest_readings(spark: SparkSession, changes: str) -> DataFrame:
    """The current version of every key from the change log."""
    return latest_by_key(read_parquet(spark, changes, CHANGES_SCHEMA), READING_KEY, ARRIVAL_ORDER)
