"""Merging the small files of landed bronze into few large ones.

Landing leaves one file or more per micro-batch and ingest date. A date is rewritten when it has more
files than its size needs. Its rows are first written to a folder of their own and noted; then Spark
replaces the date's partition. If that was interrupted, the next run takes the date's rows from both
places, each message once, and replaces the partition again. Dates that nothing was added to since
their last compaction are left alone.

Landing must not write while a compaction runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.messages import MESSAGE_ID
from tarmac.sources.snapshots import remove_own_folder
from tarmac.sources.tables import read_parquet
from tarmac.streaming.landing import BRONZE_SCHEMA, _fs, read_bronze

LOG_SCHEMA = "run string, step string, staged string, dates array<date>, files map<string, bigint>, at timestamp"


def data_files(spark: SparkSession, bronze_path: str) -> dict[str, tuple[int, int]]:
    """The number of data files and their bytes, by ingest date (as ISO text)."""
    fs, root = _fs(spark, bronze_path)
    found: dict[str, tuple[int, int]] = {}
    files = fs.listFiles(root, True)
    while files.hasNext():
        status = files.next()
        folder, name = status.getPath().getParent().getName(), status.getPath().getName()
        if folder.startswith("ingest_date=") and not name.startswith(("_", ".")):
            date = folder.removeprefix("ingest_date=")
            n, size = found.get(date, (0, 0))
            found[date] = n + 1, size + status.getLen()
    return found


def compact(spark: SparkSession, bronze_path: str, target_bytes: int = 256 * 2**20) -> DataFrame:
    """Rewrite dates with needlessly many files; returns ingest_date, messages, payload_bytes, files_before, files_after."""
    log_path = f"{bronze_path}-compactions"
    before = data_files(spark, bronze_path)
    log = read_parquet(spark, log_path, LOG_SCHEMA)
    runs = log.groupBy("run").agg(F.bool_or(F.col("step") == "done").alias("done"), F.max_by(F.struct("*"), "at").alias("entry"))
    for row in runs.where("not done").select("entry.*").collect():
        staged = read_parquet(spark, row["staged"], BRONZE_SCHEMA)
        dates = [d.isoformat() for d in row["dates"]]
        both = read_bronze(spark, bronze_path).where(F.col("ingest_date").isin(row["dates"])).unionByName(staged)
        _rewrite(spark, both.dropDuplicates(list(MESSAGE_ID)), bronze_path, log_path, dates, before, target_bytes, row["run"])
    now = data_files(spark, bronze_path)
    last = log.where("step = 'done'").select("at", F.explode("files").alias("date", "files")).groupBy("date").agg(F.max_by("files", "at").alias("files"))
    compacted = {r["date"]: r["files"] for r in last.collect()}       # one row per date
    small = [d for d, (n, size) in now.items() if n > max(1, -(-size // target_bytes)) and n != compacted.get(d)]
    if small:
        rows = read_bronze(spark, bronze_path).where(F.col("ingest_date").isin([F.lit(d).cast("date") for d in small]))
        _rewrite(spark, rows, bronze_path, log_path, small, now, target_bytes, uuid.uuid4().hex)
    after = data_files(spark, bronze_path)
    counts = [(d, before.get(d, (0, 0))[0], after[d][0]) for d in after]
    files = spark.createDataFrame(counts, "day string, files_before long, files_after long")
    held = read_bronze(spark, bronze_path).groupBy("ingest_date").agg(
        F.count("*").alias("messages"), F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"))
    return (held.join(F.broadcast(files), F.col("ingest_date").cast("string") == F.col("day"))      # one row per date
            .select("ingest_date", "messages", "payload_bytes", "files_before", "files_after"))


def _rewrite(spark: SparkSession, rows: DataFrame, bronze_path: str, log_path: str, dates: list[str],
             files: dict[str, tuple[int, int]], target_bytes: int, run: str) -> None:
    """Write the dates' rows aside, note that, and replace the partitions of the dates by them."""
    staged = f"{bronze_path}-staged/{uuid.uuid4().hex}"
    wanted = {d: max(1, -(-files.get(d, (0, 0))[1] // target_bytes)) for d in dates}
    table = F.broadcast(spark.createDataFrame(list(wanted.items()), "_day string, _files long"))    # one row per date
    placed = (rows.join(table, F.col("ingest_date").cast("string") == F.col("_day"))
              .withColumn("_file", F.pmod(F.xxhash64(*MESSAGE_ID), F.col("_files"))))
    parts = sum(wanted.values())
    (placed.repartition(parts, "ingest_date", "_file").select(*BRONZE_SCHEMA.names)
     .write.partitionBy("ingest_date").parquet(staged))
    _log(spark, log_path, run, "staged", staged, dates, {})
    # the staged files are as they should be: each is read by one task and written again
    (read_parquet(spark, staged, BRONZE_SCHEMA)
     .repartition(parts, "ingest_date", F.input_file_name()).select(*BRONZE_SCHEMA.names)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(bronze_path))
    now = data_files(spark, bronze_path)
    _log(spark, log_path, run, "done", staged, dates, {d: now[d][0] for d in dates if d in now})
    remove_own_folder(spark, staged)


def _log(spark: SparkSession, path: str, run: str, step: str, staged: str, dates: list[str], files: dict[str, int]) -> None:
    row = spark.createDataFrame([(run, step, staged, dates, files)], "run string, step string, staged string, dates array<string>, files map<string, bigint>")
    (row.select("run", "step", "staged", F.col("dates").cast("array<date>").alias("dates"), "files", F.current_timestamp().alias("at"))
     .write.mode("append").parquet(path))
