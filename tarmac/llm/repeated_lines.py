"""Removing lines that many documents share, by per-document bitmaps of dropped lines.

Line hashes are range-partitioned by (hash, document), so that a line found in a third of all
documents is spread over many partitions. Within a partition the rows are sorted by document
and position and the first occurrence in each document is streamed off. Partial counts then
say in how many documents a line occurs and which of them comes last. Only hashes, ids and
bitmaps are shuffled for the decision. Texts are read again to apply it.

Defined results: a null or empty text is one empty line. Rows that repeat a ``doc_id`` count
as one document, and each is cleaned by its own text. A row without ``doc_id`` keeps all lines.
An empty table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.corpus import ASCII_WHITESPACE, lower_ascii, read_table
from tarmac.sources.snapshots import stage_table


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def dropped_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per document text that loses lines: doc_id, text_hash, dropped, n_dropped.

    ``dropped`` maps a block of 64 line numbers to a long whose set bits are the lines to
    drop; blocks without one are absent. A line is compared without surrounding ASCII
    whitespace and with A-Z lower-cased. Keys of at least ``min_chars`` characters found in at
    least ``min_docs`` documents stay only in the largest ``doc_id`` that holds them.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    key = F.btrim("line", F.lit(ASCII_WHITESPACE))
    long_lines = stage_table(
        lines.where(F.char_length(key) >= min_chars)
        .select("doc_id", "text_hash", "pos", F.unhex(F.md5(lower_ascii(key).cast("binary"))).alias("key")),
        "line-keys")

    in_document = Window.partitionBy("key", "doc_id").orderBy("text_hash", "pos")
    firsts = (long_lines.repartitionByRange("key", "doc_id")
              .withColumn("nth", F.row_number().over(in_document)).where("nth = 1"))
    # kept as a table, so that the join below can split a line that very many documents hold
    repeated = stage_table(firsts.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
                           .where(F.col("n_docs") >= min_docs), "repeated-lines")
    dropped = long_lines.join(repeated, "key").where("doc_id < last_doc")
    return (dropped.groupBy("doc_id", "text_hash", F.expr("pos div 64").alias("block"))
            .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
            .groupBy("doc_id", "text_hash")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"),
                 F.sum(F.bit_count("bits")).alias("n_dropped")))


def apply_line_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with n_lines, n_dropped and the text that is left (``kept_text``)."""
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    joined = rows.join(bitmaps, ["doc_id", "text_hash"], "left")

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.floor(i / 64)), F.lit(0))
        return F.getbit(bits, i % 64) == 0

    lines = _lines(F.col("text"))
    kept = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.filter(lines, stays), "\n"))
    return joined.select("doc_id", "text", F.size(lines).cast("long").alias("n_lines"),
                         F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
                         kept.alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document's text."""
    docs = read_table(spark, data_dir, "documents")
    return apply_line_bitmaps(docs, dropped_line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
