"""Splitting a corpus into shards of equal bytes with a k-d tree over document metadata.

A node is cut along its widest dimension (language, source or size) where the bytes on both
sides match the shards that each side will hold. The cut is found by refining histograms:
each pass is one partial aggregation over a slim metadata table, for all nodes of a level at
once, and brings at most ``_CELLS`` sums per node to the driver. A hash of the document breaks
ties, so a source that holds a third of all rows is cut like any other range. The finished
tree is one nested CASE expression: texts are assigned without a shuffle.

Defined results: a null text has size 16 and checksum 0; null metadata is a value of its own.
Equal rows always share a shard. With fewer documents than shards, some shards are empty.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

_TIE = 1 << 31          # positions within one coordinate, taken from a hash of the document
_WIDTH = 1 << 16        # coordinates along a dimension
_CELLS = 2048           # histogram cells per node and pass
_ROWS_PER_SLOT_GROUP = 50_000


@dataclass
class Node:
    """``shards`` leaves from number ``first`` on; once cut, rows below ``cut`` go left."""

    first: int
    shards: int
    dim: str | None = None
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def shard(self) -> Column:
        """The number of the leaf (or, while building, of the open node) that holds a row."""
        if self.left is None:
            return F.lit(self.first)
        return F.when(F.col(self.dim) < self.cut, self.left.shard()).otherwise(self.right.shard())


def with_metadata(docs: DataFrame) -> DataFrame:
    """``docs`` with size, text_crc32 and one position column per dimension."""
    text = F.coalesce("text", F.lit(""))
    tie = F.pmod(F.xxhash64("doc_id", "text"), F.lit(_TIE))
    size = F.octet_length(text).cast("long") + 16
    coordinates = {
        "by_lang": F.pmod(F.xxhash64("lang"), F.lit(_WIDTH)),
        "by_source": F.pmod(F.xxhash64("source"), F.lit(_WIDTH)),
        "by_size": F.floor(F.log2(size) * (_WIDTH // 32)),
    }
    return docs.withColumns({"size": size, "text_crc32": F.crc32(text.cast("binary"))}
                            | {k: (c * _TIE + tie).cast("long") for k, c in coordinates.items()})


DIMENSIONS = ("by_lang", "by_source", "by_size")


def grow_tree(meta: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> Node:
    """Cut the rows of ``meta`` (see ``with_metadata``) into ``shards`` leaves of equal size.

    Give ``target_bytes`` instead to have as many leaves as that size asks for.
    """
    if shards is None:
        total = meta.agg(F.sum("size")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        _cut(meta, root, level)
        level = [n for node in level for n in (node.left, node.right) if n.shards > 1]
    return root


def _cut(meta: DataFrame, root: Node, level: list[Node]) -> None:
    """Give each node of a level its dimension, its cut and two children."""
    rows = meta.withColumn("node", root.shard()).where(F.col("node").isin([n.first for n in level]))
    spans = [f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("min", F.min), ("max", F.max))]
    found = {r["node"]: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *spans).collect()}
    search = {}
    for node in level:
        half = node.shards // 2
        if (r := found.get(node.first)) is None:
            node.dim, node.cut = DIMENSIONS[0], 0
            continue
        node.dim = max(DIMENSIONS, key=lambda d: r[f"max_{d}"] // _TIE - r[f"min_{d}"] // _TIE)
        search[node.first] = {"node": node, "low": r[f"min_{node.dim}"], "high": r[f"max_{node.dim}"] + 1,
                              "wanted": r["bytes"] * half / node.shards, "near": r["bytes"] / node.shards / 2000}
    while search:
        search = _refine(rows, search)
    for node in level:
        half = node.shards // 2
        node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)


def _refine(rows: DataFrame, search: dict[int, dict]) -> dict[int, dict]:
    """One histogram pass; returns the searches that are not yet close enough."""
    cell, live = F.lit(None).cast("long"), F.lit(False)
    for first, s in search.items():
        s["step"] = -(-(s["high"] - s["low"]) // _CELLS)
        position = F.col(s["node"].dim)
        here = (F.col("node") == first) & (position >= s["low"]) & (position < s["high"])
        cell = F.when(here, F.floor((position - s["low"]) / s["step"])).otherwise(cell)
    sums: dict[int, list] = {}
    for r in rows.withColumn("cell", cell).where("cell is not null").groupBy("node", "cell").agg(
            F.sum("size").alias("bytes")).collect():
        sums.setdefault(r["node"], []).append((r["cell"], r["bytes"]))
    open_searches = {}
    for first, s in search.items():
        for i, weight in sorted(sums[first]):
            if weight >= s["wanted"]:
                break
            s["wanted"] -= weight
        low = s["low"] + i * s["step"]
        if weight <= s["near"] or s["step"] == 1:
            s["node"].cut = low + (s["step"] if s["wanted"] > weight / 2 else 0)
        else:
            open_searches[first] = s | {"low": low, "high": min(s["high"], low + s["step"])}
    return open_searches


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, text_crc32, shard, ...) with a gapless ``slot`` from 0 in each shard.

    A shard is numbered in groups of bounded size; a small table of group counts says where
    each group starts.
    """
    groups = max(1, math.ceil(rows.groupBy("shard").count().agg(F.max("count")).first()[0] or 1)
                 // _ROWS_PER_SLOT_GROUP + 1)
    rows = rows.withColumn("slot_group", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "slot_group").count()
              .select("shard", "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    nth = F.row_number().over(Window.partitionBy("shard", "slot_group").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("nth", nth).join(starts, ["shard", "slot_group"])
            .withColumn("slot", (F.col("start") + F.col("nth") - 1).cast("long")).drop("nth", "start", "slot_group"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there; the shards' sizes are nearly equal."""
    slim = with_metadata(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", *DIMENSIONS)
    meta = stage_table(slim, "shard-metadata")
    placed = meta.select("doc_id", "size", "text_crc32", grow_tree(meta, shards).shard().alias("shard"))
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
