"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.snapshots import stage_table


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours with its smallest one.

    The minima are kept as a table so that the join can split a node with very many links.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    lowest = stage_table(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-minima")
    if large:
        return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (both.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b); a component is its smallest id.

    Alternates large-star and small-star steps until the links no longer change. The number of
    links never grows, and every step is an aggregation and a join. Each step's result is
    written to the checkpoint folder, so a lost executor costs a read, not the earlier steps.
    """
    fingerprint = lambda df: tuple(df.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
    links = stage_table(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "component-links")
    before, now = None, fingerprint(links)
    while now != before:
        links = stage_table(_star(_star(links, large=True).distinct(), large=False).distinct(), "component-links")
        before, now = now, fingerprint(links)
    roots = links.select(F.col("b").alias("id")).distinct()
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
