"""Raw input tables with declared schemas; no inference, so reads are one pass and stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TELEMETRY_MESSAGES = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

TECHNICIAN_LOG_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("technician_id", T.StringType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("notes", T.StringType()),
])

SCHEDULE_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("scheduled_date", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("status", T.StringType()),
])

FLEET_UNITS = T.StructType([
    T.StructField("equipment_id", T.StringType()),
    T.StructField("equipment_type", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("commissioned_on", T.DateType()),
    T.StructField("retired_on", T.DateType()),
])

SERVICE_INTERVALS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("service_action", T.StringType()),
    T.StructField("interval_hours", T.IntegerType()),
])

HOUR_METER_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("equipment_id", T.StringType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("meter_hours", T.LongType()),
])

SCHEMAS = {
    "telemetry_messages": TELEMETRY_MESSAGES,
    "technician_log_uploads": TECHNICIAN_LOG_UPLOADS,
    "schedule_uploads": SCHEDULE_UPLOADS,
    "fleet_units": FLEET_UNITS,
    "service_intervals": SERVICE_INTERVALS,
    "hour_meter_readings": HOUR_METER_READINGS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a location or glob pattern matches anything, by the file system Spark reads it from."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p)
    return found is not None and len(found) > 0


def require_data(spark: SparkSession, path: str) -> None:
    """Raise unless the location exists: a job that replaces its outputs must not take a mistyped
    path for an empty input."""
    if not _exists(spark, path):
        raise FileNotFoundError(f"no data at {path}")


def read_small_text(spark: SparkSession, path: str) -> str:
    """The text of one small file (a contract, a setting) in any file system that Spark reads."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet that has to be there (see ``require_data``)."""
    require_data(spark, path)
    return spark.read.schema(schema).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read Parquet with a declared schema; an absent location reads as an empty table."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables by name from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def telemetry_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_messages")


def technician_log_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "technician_log_uploads")


def schedule_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schedule_uploads")


def fleet_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fleet_units")


def service_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_intervals")


def hour_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hour_meter_readings")
