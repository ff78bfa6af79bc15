"""Data-contract checks evaluated as whole-table aggregates into a report DataFrame.

A contract is a list of ``Check`` values.  All checks over one dataset are fused into a
single ``agg`` (one scan, partial aggregation on the map side) and the one-row result is
unpivoted into report rows, so the report is tiny whatever the data size.  The same counts can
be taken for parts of a dataset, stored, and added up later (``counted``, ``added_up``).  Checks can also
be built from plain mappings (``Check.from_mapping``), so contracts may live in YAML/JSON.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.ids import UNIT_ID_PATTERN
from tarmac.functions.times import as_instant

REPORT_COLUMNS = ("scan", "dataset", "metric", "column_name", "comparator",
                  "threshold", "observed", "passed")
DAY_US = 86_400_000_000

COMPARATORS = {">": operator.gt, ">=": operator.ge, "=": operator.eq,
               "<": operator.lt, "<=": operator.le, "!=": operator.ne}
METRICS = ("row_count", "missing_count", "invalid_count", "schema", "freshness")


@dataclass(frozen=True)
class Check:
    """One contract check.

    metric: ``row_count``, ``missing_count``, ``invalid_count``, ``schema`` or ``freshness``.
    column: the column name reported; ``source`` the column actually measured (defaults to
    ``column``; e.g. ``timestamp`` is measured on ``parsed_timestamp``).  ``pattern`` is the
    validity regex, ``required`` the column names of a schema check, ``as_of`` the instant a
    freshness age is measured against (None: now).  ``keys_column`` makes a schema check look
    at an array of observed payload keys instead of the DataFrame's columns.
    """

    metric: str
    column: str | None = None
    comparator: str = "="
    threshold: int = 0
    source: str | None = None
    pattern: str | None = None
    required: tuple[str, ...] = field(default_factory=tuple)
    as_of: Any = None
    keys_column: str | None = None

    @staticmethod
    def from_mapping(m: dict[str, Any]) -> "Check":
        m = dict(m)
        if "required" in m:
            m["required"] = tuple(m["required"])
        return Check(**m)

    # -- aggregate expressions ---------------------------------------------------------
    def _measured(self) -> str | None:
        return self.source or self.column

    def aggregates(self, df: DataFrame) -> list[Column]:
        """Aggregate columns whose values ``observed_from`` turns into the observed value."""
        col = self._measured()
        present = col is not None and col in df.columns
        if self.metric == "row_count":
            return [F.count(F.lit(1))]
        if self.metric == "missing_count":
            return [F.count_if(F.col(col).isNull()) if present else F.lit(None).cast("bigint")]
        if self.metric == "invalid_count":
            if not present:
                return [F.lit(None).cast("bigint")]
            c = F.col(col)
            return [F.count_if(c.isNotNull() & ~c.rlike(self.pattern or UNIT_ID_PATTERN))]
        if self.metric == "freshness":
            timed = present and isinstance(df.schema[col].dataType, T.TimestampType)
            return [F.max(F.col(col)) if timed else F.lit(None).cast("timestamp")]
        if self.metric == "schema":
            if self.keys_column and self.keys_column in df.columns:
                return [F.coalesce(F.bool_or(F.array_contains(F.col(self.keys_column), name)),
                                   F.lit(False)) for name in self.required]
            return [F.lit(name in df.columns) for name in self.required]
        raise ValueError(f"unknown metric {self.metric!r}")

    def added_up(self, values: list[Column]) -> list[Column]:
        """Aggregates that combine the values of several parts of a dataset."""
        how = {"schema": F.bool_or, "freshness": F.max}.get(self.metric, F.sum)
        return [how(v) for v in values]

    def observed_from(self, values: list[Column], rows: Column) -> tuple[Column, Column]:
        """(observed, column_name) from the aggregated values of ``aggregates``.

        A check other than the row count cannot be evaluated on an empty dataset, so its
        observed value is null there (and the check fails).
        """
        evaluable = rows > 0
        if self.metric == "schema":
            absent = F.filter(F.array(*[F.when(~v, F.lit(n)) for v, n in
                                        zip(values, self.required)]), lambda x: x.isNotNull())
            return (F.when(evaluable, F.size(absent).cast("bigint")),
                    F.when(evaluable & (F.size(absent) > 0), F.array_join(absent, ",")))
        observed = rows if self.metric == "row_count" else values[0]
        if self.metric == "freshness":
            observed = F.unix_micros(as_instant(self.as_of)) - F.unix_micros(observed)
        observed = observed.cast("bigint")
        if self.metric != "row_count":
            observed = F.when(evaluable, observed)
        return observed, F.lit(self.column).cast("string")

    def passed(self, observed: Column) -> Column:
        cmp = COMPARATORS[self.comparator]
        return F.coalesce(cmp(observed, F.lit(self.threshold)), F.lit(False))


def _named_values(checks: list[Check], values_of) -> list[list[Column]]:
    """Each check's values, named ``_a0``, ``_a1``... over the whole contract."""
    out, n = [], 0
    for chk in checks:
        values = values_of(chk, n)
        out.append([v.alias(f"_a{n + i}") for i, v in enumerate(values)])
        n += len(values)
    return out


def _stored_values(chk: Check, first: int) -> list[Column]:
    return [F.col(f"_a{first + i}") for i in range(len(chk.required) if chk.metric == "schema" else 1)]


def counted(df: DataFrame, checks: list[Check], *by: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """The counts behind ``checks`` for each group of ``by``, to be stored and added up later.

    ``extra`` maps names to further aggregates over the same groups.
    """
    values = _named_values(checks, lambda chk, _: chk.aggregates(df))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[v for some in values for v in some],
                               *[a.alias(name) for name, a in (extra or {}).items()])


def added_up(counts: DataFrame, checks: list[Check]) -> DataFrame:
    """One row of counts for the whole dataset from the ``counted`` rows of its parts."""
    values = _named_values(checks, lambda chk, n: chk.added_up(_stored_values(chk, n)))
    return counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"), *[v for some in values for v in some])


def report_rows(counts: DataFrame, checks: list[Check], dataset: str, scan: str | None = None,
                position_offset: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """One report row per check for each row of counts; the columns ``keep`` go with them."""
    structs = []
    for pos, (chk, values) in enumerate(zip(checks, _named_values(checks, _stored_values))):
        observed, column_name = chk.observed_from(values, F.col("_rows"))
        structs.append(F.struct(
            F.lit(position_offset + pos).alias("_pos"),
            F.lit(scan).cast("string").alias("scan"),
            F.lit(dataset).alias("dataset"),
            F.lit(chk.metric).alias("metric"),
            column_name.cast("string").alias("column_name"),
            F.lit(chk.comparator).alias("comparator"),
            F.lit(chk.threshold).cast("bigint").alias("threshold"),
            observed.alias("observed"),
            chk.passed(observed).alias("passed")))
    return counts.select(*keep, F.inline(F.array(*structs)))


def evaluate(df: DataFrame, checks: list[Check], dataset: str, scan: str | None = None,
             position_offset: int = 0) -> DataFrame:
    """Evaluate ``checks`` on ``df`` with one aggregation; one report row per check."""
    return report_rows(counted(df, checks), checks, dataset, scan, position_offset)


def evaluate_contract(parts: list[tuple[DataFrame, list[Check], str]], scan: str | None) -> DataFrame:
    """Evaluate several (dataset DataFrame, checks, dataset name) parts into one report."""
    out = None
    offset = 0
    for df, checks, name in parts:
        rep = evaluate(df, checks, name, scan, position_offset=offset)
        offset += len(checks)
        out = rep if out is None else out.unionByName(rep)
    return out


def report(df: DataFrame, with_scan: bool = True) -> DataFrame:
    """Drop internal columns of an evaluated report (and the scan name unless wanted)."""
    cols = [c for c in REPORT_COLUMNS if with_scan or c != "scan"]
    return df.select(*cols)


def gate(report_df: DataFrame) -> DataFrame:
    """One row per scan: checks, failed (passed false, including unevaluable), passed."""
    return (report_df.groupBy("scan")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_if(~F.coalesce(F.col("passed"), F.lit(False))).alias("failed"))
            .withColumn("passed", F.col("failed") == 0))


class QualityGateFailed(RuntimeError):
    """Raised after reporting when a contract scan has a failed check."""


def enforce_gate(report_df: DataFrame, show=print) -> list[dict]:
    """Report every check, then raise ``QualityGateFailed`` if any scan failed.

    Only the report (a few rows per scan) reaches the driver.
    """
    rows = [r.asDict() for r in report(report_df).orderBy("scan", "dataset", "metric", "column_name").collect()]
    for r in rows:
        show("{status} {scan}/{dataset}: {metric}({column_name}) {comparator} {threshold} "
             "observed={observed}".format(status="PASS" if r["passed"] else "FAIL", **r))
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise QualityGateFailed(f"{len(failed)} of {len(rows)} checks failed")
    return rows
