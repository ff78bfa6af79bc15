"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are scaled to length 1, rotated onto the principal components of all vectors and cut into
tiles along the first one. Two vectors whose first coordinates are further apart than the
threshold allows cannot be linked, so tiles out of reach of each other are never compared. Within
a pair of tiles the leading components are multiplied first. What the rest can add is bounded
by the product of the suffix norms; vectors that cannot reach the threshold with any partner drop
out before the full product in double precision.

Equal vectors are compared once and counted as often as they occur, so a vector that many rows
share fills no tiles. A task holds two tiles. It returns one row per linked vector, never the
pairs themselves.

Defined results: a vector that is null, zero or has a null or non-finite component is linked with
nothing, and so are vectors of another length than the most common one with each other, and rows
without a ``vec_id``. Repeated rows are linked with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import stage_table

TILE_ROWS = 4096
_SLACK = 1e-4           # single-precision error of the leading product


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)         # keeps very large and very small ones exact
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Columns are the components by falling variance; sums of size^2 numbers reach the driver."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                unit = _unit(batch["embedding"])
                total += unit.T @ unit
        yield pd.DataFrame({"i": np.arange(size * size), "value": total.ravel()})

    sums = vectors.select("embedding").mapInPandas(moments, "i int, value double").groupBy("i").agg(F.sum("value"))
    total = np.zeros(size * size)
    for i, value in sums.collect():
        total[i] = value
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def _links(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` that may have a link, and which of them are linked."""
    lead = max(1, left.shape[1] // 2)
    rest = [np.sqrt(np.maximum(0, 1 - (m[:, :lead] ** 2).sum(axis=1))).astype(np.float32) for m in (left, right)]
    bound = left[:, :lead].astype(np.float32) @ right[:, :lead].T.astype(np.float32)
    bound += np.outer(*rest)
    open_ = bound >= threshold - _SLACK
    rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
    return rows, columns, left[rows] @ right[columns].T >= threshold


def _lowest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through the links of one tile pair."""
    most = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], most).min(axis=0, initial=most))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], most).min(axis=1, initial=most))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id for every row of ``vectors`` (vec_id, embedding)."""
    named = F.col("vec_id").isNotNull()
    sound = F.coalesce(named & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    usable = vectors.where(sound).select("vec_id", "embedding", F.size("embedding").alias("size"))
    common = usable.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    nothing = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if common is None:
        return nothing
    keys = {"high": F.xxhash64("embedding"), "low": F.xxhash64(F.lit(1), "embedding")}
    distinct = stage_table(usable.where(F.col("size") == common["size"]).groupBy("embedding")
                           .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumns(keys), "distinct-vectors")
    axes = _principal_axes(distinct, common["size"])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(first=_unit(batch["embedding"]) @ axes[:, 0] if len(batch) else np.empty(0))

    item = distinct.schema["embedding"].dataType.simpleString()
    placed = distinct.mapInPandas(place, f"embedding {item}, vec_id long, copies long, high long, low long, first double")
    tiles = -(-distinct.count() // TILE_ROWS)
    tiled = stage_table(placed.repartitionByRange(tiles, "first", "high").withColumn("tile", F.spark_partition_id()), "vector-tiles")
    reach = float(np.sqrt(2 - 2 * threshold)) + _SLACK
    spans = sorted((r["tile"], r["low"], r["high"]) for r in tiled.groupBy("tile").agg(
        F.min("first").alias("low"), F.max("first").alias("high")).collect())
    lows = np.array([low for _, low, _ in spans])
    last = {tile: spans[np.searchsorted(lows, high + reach, "right") - 1][0] for tile, _, high in spans}
    earliest = {}
    for tile, end in last.items():
        for other in range(tile, end + 1):
            earliest.setdefault(other, tile)
    near = vectors.sparkSession.createDataFrame([(t, earliest[t], last[t]) for t in last], "tile int, earliest int, last int")
    paired = tiled.join(near, "tile").select(*distinct.columns, "tile", F.explode(F.sequence("earliest", "last")).alias("other"))
    paired = paired.select("*", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sides = [group[group["tile"] == t] for t in (group["i"].iloc[0], group["j"].iloc[0])]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"high": [], "low": [], "vec_id": [], "n_links": [], "lowest": []}).astype(np.int64)
        units = [_unit(s["embedding"]) @ axes for s in sides]
        rows, columns, linked = _links(*units, threshold)
        same = sides[0]["tile"].iloc[0] == sides[1]["tile"].iloc[0]
        if same:
            linked &= rows[:, None] != columns[None, :]
        sides = [sides[0].iloc[rows], sides[1].iloc[columns]]
        lowest = _lowest_reachable(linked, *(s["vec_id"].to_numpy() for s in sides))
        copies = [s["copies"].to_numpy() for s in sides]
        found = [s[["high", "low", "vec_id"]].assign(n_links=n, lowest=low)
                 for s, n, low in zip(sides, (linked @ copies[1], copies[0] @ linked), lowest)]
        found = found[0] if same else pd.concat(found)
        return found[found["n_links"] > 0]

    found = stage_table(paired.groupBy("i", "j").applyInPandas(
        compare, "high long, low long, vec_id long, n_links long, lowest long"), "vector-links")
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b")))
    others = found.groupBy("high", "low").agg(F.sum("n_links").alias("others"))
    judged = (distinct.select("vec_id", "copies", "high", "low").join(others, ["high", "low"], "left")
              .join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
              .select("high", "low", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    return (vectors.select("vec_id", *(F.when(named, key).alias(name) for name, key in keys.items()))
            .join(judged, ["high", "low"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def near_copies_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its links, its component and whether it is the one to keep."""
    found = link_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
