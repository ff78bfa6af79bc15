"""Last write wins: keep the latest version of every record key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  merge_null_keys: bool = False, row_id: Sequence[str] | None = None,
                  versions_as: str | None = None, row_columns: Sequence[str] | None = None,
                  extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right).

    One aggregation with ``max_by`` over a struct: each map task keeps one row per key
    before the shuffle (map-side combine), so a key holding a large share of all rows costs
    no more than any other.  Rows with a null key part are never merged unless
    ``merge_null_keys`` is set: they group by their own ``row_id`` (default: the ``order``
    columns, which must then identify a row), so they pass through in the same aggregation.
    Applying it to its own output changes nothing.  ``versions_as`` names an optional
    column counting the rows merged into each surviving row.  ``row_columns`` limits the
    columns kept from the surviving row (default: all); ``extra_aggs`` maps output names to
    further aggregates over each key's rows, computed in the same aggregation.
    """
    key = list(key)
    cols = list(row_columns or df.columns)
    ordering = F.struct(*[F.col(c) for c in order])
    groups = [F.col(k) for k in key]
    if not merge_null_keys:
        any_null = None
        for k in key:
            cond = F.col(k).isNull()
            any_null = cond if any_null is None else (any_null | cond)
        ident = F.struct(*[F.col(c) for c in (row_id or order)])
        groups.append(F.when(any_null, ident).alias("_own_row"))
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")]
    extra = []
    for name, a in (extra_aggs or {}).items():
        aggs.append(a.alias(name))
        extra.append(name)
    if versions_as:
        aggs.append(F.count(F.lit(1)).alias(versions_as))
        extra.append(versions_as)
    return (df.groupBy(*groups).agg(*aggs)
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols], *extra))
