"""Writing and reading snapshot tables (silver, quarantine, exports, landed bronze).

JSON output always keeps null fields and writes instants as
``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC, so a JSON round trip loses neither a column
that is null everywhere nor microseconds.  Parquet keeps both natively and is the default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.sources.tables import _exists

WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": WIRE_TIMESTAMP_FORMAT,
                      "timeZone": "UTC"}
JSON_READ_OPTIONS = {"timestampFormat": WIRE_TIMESTAMP_FORMAT, "timeZone": "UTC", "mode": "FAILFAST"}


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: Sequence[str] = (), mode: str = "overwrite",
                   dynamic_partitions: bool = False) -> None:
    """Replace (or append to) a snapshot location in one write job."""
    if partition_by:        # one well-sized file or a few for each partition, not one from every task
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic_partitions:
        w = w.option("partitionOverwriteMode", "dynamic")
    if fmt == "json":
        w.options(**JSON_WRITE_OPTIONS).json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read a snapshot with a declared schema; an absent location reads as empty."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    if fmt == "json":
        return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)
    return spark.read.schema(schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging), never a caller's location."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint directory and read it back.

    Cuts the lineage where a result feeds several branches (a window and a summary, a
    statistic and the rows it is applied to): each branch then re-scans a columnar table
    instead of recomputing the whole upstream plan, and a lost executor costs a re-read,
    not a recomputation. The shuffle files behind the table are deleted once it is written.
    """
    from tarmac.session import work_location
    spark = df.sparkSession
    path = work_location(spark, name)
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(*tables: DataFrame) -> None:
    """Delete tables that ``stage_table`` wrote in this run and that nothing reads any more."""
    for table in tables:
        remove_own_folder(table.sparkSession, table.inputFiles()[0].rpartition("/")[0])
