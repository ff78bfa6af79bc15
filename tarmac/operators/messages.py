"""Telemetry messages: one row per distinct message, decoded into reading fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.payloads import READING_FIELDS, with_decoded_payload
from tarmac.functions.times import parse_event_time, utc_date

MESSAGE_ID = ("topic", "kafka_partition", "kafka_offset")


def distinct_messages(raw: DataFrame) -> DataFrame:
    """Collapse redelivered copies: one row per (topic, kafka_partition, kafka_offset)."""
    return raw.dropDuplicates(list(MESSAGE_ID))


def decode_messages(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Add the six decoded reading fields, ``reason``, ``is_corrupt`` and ``payload_keys``."""
    d = with_decoded_payload(messages, "payload")
    cols = [c for c in messages.columns if keep_payload or c != "payload"]
    return d.select(*cols, *READING_FIELDS, "reason",
                    F.col("reason").isNotNull().alias("is_corrupt"), "payload_keys")


def decoded_distinct(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Distinct messages of a raw topic table, decoded.

    Copies are whole-row equal, so they are decoded where they are read and collapse
    afterwards: one scan and one shuffle of the decoded fields, without the payloads.
    """
    return distinct_messages(decode_messages(raw, keep_payload=keep_payload))


def decoded_with_copies(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Every raw row decoded where it is read, redelivered copies included.

    For last-write-wins this is enough: copies are whole-row equal, so they share both the
    reading key and the arrival order and collapse in the same aggregation, with no
    separate deduplication and no shuffle of payloads.
    """
    return decode_messages(raw, keep_payload=keep_payload)


def message_count(raw: DataFrame) -> DataFrame:
    """One row: the number of distinct messages, from the three ID columns only."""
    return raw.select(*MESSAGE_ID).distinct().agg(F.count(F.lit(1)).alias("messages"))


def readings(raw: DataFrame, with_copies: bool = False) -> DataFrame:
    """Non-corrupt decoded messages with ``parsed_timestamp`` (event time): one row per
    distinct message, or per raw row when ``with_copies`` (for last-write-wins)."""
    d = (decoded_with_copies(raw) if with_copies else decoded_distinct(raw)).filter(~F.col("is_corrupt"))
    return d.select(*MESSAGE_ID, "broker_ts", *READING_FIELDS,
                    parse_event_time("timestamp").alias("parsed_timestamp"),
                    "payload_keys")


def with_ingest_date(df: DataFrame) -> DataFrame:
    """Add ``ingest_date``, the UTC calendar date of ``broker_ts``."""
    return df.withColumn("ingest_date", utc_date("broker_ts"))
