"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared as sets of word shingles. Two collections of ``groups`` short sketches
are computed for each set; every pair of one sketch from each collection is a table key. That
gives groups^2 tables from 2 * groups sketches, so the number of minhashes is about the square
root of what separate tables would need. Sketches that no other set shares are removed before
the pairs are formed. Every link is confirmed on the full shingle sets of both texts.

Groups of copies are never expanded into pairs. Equal sets are one class from the start. In a
table, each class is first compared with the smallest and the largest class that share its key.
Where classes of one key are then still in different components, each is compared with ``PIVOTS``
classes drawn from that key, unless bitmaps of their shingles already prove them too different. The
draws only join most groups cheaply: whatever classes of one key are then still apart are all
compared with each other, first by their bitmaps, in tiles of bounded size. Keys that hold mostly the
same classes are compared as one group, so that a class is not repeated for each of them.

Defined results: a null text, or one without words, is an empty set and linked with nothing. A
text of fewer than ``width`` words is one shingle. Rows that repeat a ``doc_id`` are one
document each and are linked if their sets are similar. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tarmac.llm.components import connected_components
from tarmac.llm.corpus import read_table
from tarmac.sources.snapshots import remove_staged, stage_table

GROUPS, ROWS = 18, 3    # sketches per collection, minhashes per sketch
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, 2 * GROUPS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
PIVOTS = 1
_BITMAP = 32            # longs in the bitmap of a set
_TILE = 1024            # classes of one key that a task compares with as many others at once
_SMALL, _TOGETHER = 64, 512     # keys of so few classes are handled together, about so many classes at once
_SKETCHED = "doc_id long, n_shingles long, set_high long, set_low long, sketches array<long>, bitmap array<long>"


def shingle_hashes(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased."""
    words = (text or "").encode().lower().split()       # bytes: only ASCII letters and blanks count
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = (joined ^ hashes[i:len(words) - size + 1 + i]) * _MIX
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """2 * GROUPS hashes, each of ROWS minhashes; the first half is the first collection."""
    lowest = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):              # bounded memory for very long texts
        np.minimum(lowest, np.multiply.outer(_MULTIPLIERS, shingles[i:i + 512]).min(axis=1), out=lowest)
    joined = np.arange(1, 2 * GROUPS + 1, dtype=np.uint64)
    for row in lowest.reshape(2 * GROUPS, ROWS).T:
        joined = (joined ^ row) * _MIX
        joined ^= joined >> np.uint64(29)
    return joined.view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit for each shingle; two sets differ in at least as many shingles as their bitmaps in bits."""
    bits = np.zeros(64 * _BITMAP, np.uint8)
    bits[shingles % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_hashes(text)
            if len(shingles):
                high, low = np.frombuffer(xxh3_128_digest(shingles.tobytes()), np.int64)
                rows.append((doc_id, len(shingles), high, low, sketch(shingles), bitmap(shingles)))
            else:
                rows.append((doc_id, 0, None, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_high", "set_low", "sketches", "bitmap"]).astype(
            {"set_high": "Int64", "set_low": "Int64"})


def _confirmed(percent: int):
    """Keeps the pairs whose full shingle sets have that similarity."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = lru_cache(maxsize=8)(lambda text: shingle_hashes(text))      # a pivot's rows follow each other
        for batch in batches:
            keep = []
            for one, other in zip(batch["text_a"], batch["text_b"]):
                one, other = shingles(one), shingles(other)
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.loc[keep, ["a", "b"]]

    return confirm


def similar_documents(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of ``docs`` (doc_id, text).

    Documents are linked when the shingles they share are at least ``percent`` per cent of all
    their shingles; ``component_id`` is the smallest ``doc_id`` reachable by links.
    """
    sketched = stage_table(docs.select("doc_id", "text").mapInPandas(_sketched, _SKETCHED), "sketches")
    equal = stage_table(sketched.where("n_shingles > 0").groupBy("set_high", "set_low")
                        .agg(F.min("doc_id").alias("class")), "equal-sets")
    classes = stage_table(sketched.join(equal, ["set_high", "set_low"]).where("doc_id = class")
                          .dropDuplicates(["class"]), "classes")

    halves = classes.select("class", F.posexplode("sketches").alias("i", "half"))
    shared = stage_table(halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half"), "shared-halves")
    members = stage_table(
        halves.join(shared, "half").groupBy("class")
        .agg(F.collect_list(F.when(F.col("i") < GROUPS, F.col("half"))).alias("first"),
             F.collect_list(F.when(F.col("i") >= GROUPS, F.col("half"))).alias("second"))
        .select("class", F.explode("first").alias("one"), "second")
        .select("class", "one", F.explode("second").alias("other"))
        .select("class", F.xxhash64("one", "other").alias("key")), "table-keys")
    ends = stage_table(members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                       .where("low < high"), "table-ends")
    near = stage_table(members.join(ends, "key").select("class", F.explode(F.array("low", "high")).alias("pivot"))
                       .where("class != pivot").groupBy("class", "pivot").agg(F.count("*").alias("n_keys")), "near-pivots")
    texts = docs.select(F.col("doc_id").alias("id"), "text")

    def confirm(candidates: DataFrame) -> DataFrame:
        pairs = candidates.select("a", "b")
        found = (pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
                 .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b"))
        return stage_table(found.select("a", "b", "text_a", "text_b").mapInPandas(_confirmed(percent), "a long, b long"), "links")

    best = near.groupBy("class").agg(F.max_by("pivot", F.struct("n_keys", "pivot")).alias("pivot"))
    links = confirm(best.select(F.col("class").alias("a"), F.col("pivot").alias("b")))
    parts = stage_table(connected_components(links), "parts")
    links = links.unionByName(confirm(_pivots_apart(near, parts)))
    parts = stage_table(connected_components(links), "parts")
    links = links.unionByName(confirm(_drawn_apart(near, members.join(ends, "key", "left_semi"), classes, parts, percent)))
    parts = stage_table(connected_components(links), "parts")
    links = links.unionByName(confirm(_still_apart(members.join(ends, "key"), classes, parts, percent)))
    remove_staged(shared, members, ends, near, classes)
    parts = stage_table(equal.join(connected_components(links), F.col("id") == F.col("class"), "left")
                        .select("set_high", "set_low", F.coalesce("component", "class").alias("component")), "parts")
    remove_staged(equal)
    return (sketched.join(parts, ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _with_part(rows: DataFrame, parts: DataFrame, column: str) -> DataFrame:
    part = parts.select(F.col("id").alias(column), F.col("component").alias(f"{column}_part"))
    return rows.join(part, column, "left").withColumn(f"{column}_part", F.coalesce(f"{column}_part", column))


def _pivots_apart(near: DataFrame, parts: DataFrame) -> DataFrame:
    """Classes and pivots of a common table key that are not yet in one component."""
    apart = _with_part(_with_part(near, parts, "class"), parts, "pivot").where("class_part != pivot_part")
    return apart.select(F.col("class").alias("a"), F.col("pivot").alias("b"))


def _drawn_apart(near: DataFrame, members: DataFrame, classes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of a class and one drawn from a common table key that are in different components and may be similar."""
    inside = _with_part(members, parts, "class")
    drawn = [F.min_by(F.struct(F.col("class").alias("pivot"), F.col("class_part").alias("pivot_part")),
                      F.xxhash64("key", "class", F.lit(i))) for i in range(PIVOTS)]
    mixed = stage_table(inside.groupBy("key").agg(F.min("class_part").alias("x"), F.max("class_part").alias("y"),
                                                  F.array_distinct(F.array(*drawn)).alias("drawn"))
                        .where("x != y").select("key", "drawn"), "mixed-keys")
    tested = near.select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b"))
    pairs = (inside.join(mixed, "key").select("class", "class_part", F.inline("drawn")).where("class_part != pivot_part")
             .select(F.least("class", "pivot").alias("a"), F.greatest("class", "pivot").alias("b"))
             .distinct().join(tested, ["a", "b"], "left_anti"))
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                          F.col("bitmap").alias(f"bits_{side}")), side)
    differ = " + ".join(f"bit_count(bits_a[{i}] ^ bits_b[{i}])" for i in range(_BITMAP))
    return pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) and "
                       f"(100 + {percent}) * ({differ}) <= (100 - {percent}) * (n_a + n_b)").select("a", "b")


def _still_apart(members: DataFrame, classes: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes with a common table key that are in different components and may be similar.

    The smallest and the largest class of a key have been compared with all others.
    """
    inside = _with_part(members.where("class != low and class != high").select("key", "class"), parts, "class")
    mixed = (inside.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.xxhash64("class") % (1 << 40)).alias("sum"),
                                       F.min("class").alias("low"), F.max("class").alias("high"),
                                       F.min("class_part").alias("x"), F.max("class_part").alias("y")).where("x != y")
             .groupBy("n", "sum", "low", "high").agg(F.min("key").alias("key")))       # many keys hold the same classes
    mixed = stage_table(mixed.select("key", "n", "low"), "keys-apart")
    groups = stage_table(_with_part(_gathered(inside.select("key", "class"), mixed), parts, "class"), "groups-apart")
    counts = stage_table(groups.groupBy("key").agg(F.count("*").alias("n")), "group-sizes")
    bins = (counts.where(F.col("n") <= _SMALL).agg(F.sum("n")).first()[0] or 0) // _TOGETHER + 1
    tiles = F.ceil(F.col("n") / _TILE)
    own = F.pmod(F.xxhash64("class"), tiles)
    tiled = (groups.join(counts, "key").withColumn("own", own)
             .withColumn("bin", F.when(F.col("n") <= _SMALL, F.pmod("key", F.lit(bins))).otherwise(F.col("key")))
             .join(classes.select("class", "n_shingles", "bitmap"), "class")
             .select("bin", "key", "class", "class_part", "n_shingles", "bitmap", "own",
                     F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)).alias("other"))
             .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other"))
    return tiled.groupBy("bin", "one", "two").applyInPandas(_maybe_similar(percent), "a long, b long").distinct()


def _gathered(inside: DataFrame, mixed: DataFrame) -> DataFrame:
    """The classes to compare with each other, in groups (key, class) that cover every key of ``mixed``.

    Similar classes share many keys. Keys that have classes in common are one group, with each class in
    it once, unless comparing all of its classes takes more pairs than going key by key.
    """
    lows = (inside.join(mixed.select("key", "low"), "key").groupBy("class")
            .agg(F.min("low").alias("least"), F.collect_set("low").alias("lows")))
    links = lows.select(F.explode(F.array_union("lows", F.array("class"))).alias("a"), F.col("least").alias("b")).distinct()
    joined = stage_table(connected_components(links), "joined-keys")        # has every class of these keys
    sizes = joined.groupBy("component").agg(F.count("*").cast("double").alias("size"))
    group = mixed.join(joined, F.col("low") == F.col("id"))
    cheaper = stage_table(group.groupBy("component").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs"))
                          .join(sizes, "component").where("size * size <= pairs").select("component"), "joined-groups")
    together = joined.join(cheaper, "component").select(F.col("component").alias("key"), F.col("id").alias("class"))
    alone = group.join(cheaper, "component", "left_anti").select("key")
    return together.unionByName(inside.join(alone, "key", "left_semi"))


def _maybe_similar(percent: int):
    """Pairs of one group, from both tiles (or within the only one), that neither sizes nor bitmaps prove too different."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows[rows["own"] == rows["one"]]
        second = rows[rows["own"] == rows["two"]]
        keys, ids, parts, sizes = (second[c].to_numpy() for c in ("key", "class", "class_part", "n_shingles"))
        bits = np.stack(second["bitmap"].to_list()) if len(second) else np.empty((0, _BITMAP), np.int64)
        found = [np.empty((0, 2), np.int64)]
        for key, one, part, size, own in zip(first["key"], first["class"], first["class_part"], first["n_shingles"], first["bitmap"]):
            near = np.flatnonzero((keys == key) & (parts != part) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
            differ = np.bitwise_count((bits[near] ^ own).view(np.uint64)).sum(axis=1, dtype=np.int64)
            near = near[(100 + percent) * differ <= (100 - percent) * (sizes[near] + size)]
            found.append(np.stack([np.minimum(ids[near], one), np.maximum(ids[near], one)], axis=1))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    return compare


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shingle count, its component and whether it is the one to keep."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
