"""Row rules: five per-row flags, a three-valued verdict, and the valid/rejected split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.ids import is_valid_unit_id

RULE_FLAGS = ("is_valid_id", "has_required_fields", "temp_in_range",
              "hours_in_range", "has_valid_timestamp")
FLAGS = RULE_FLAGS + ("is_valid",)

# Physical limits of the measurements, both ends included.
TEMPERATURE_RANGE_C = (0.0, 150.0)
ENGINE_HOURS_RANGE = (0.0, 50000.0)


def in_range(c: Column, low: float, high: float) -> Column:
    """Null for null, false for NaN, else ``low <= c <= high``."""
    return F.when(c.isNotNull(), ~F.isnan(c) & (c >= low) & (c <= high))


def rule_columns(id_col: str = "equipment_id", type_col: str = "equipment_type",
                 time_col: str = "timestamp", parsed_col: str = "parsed_timestamp",
                 temp_col: str = "temperature_c", hours_col: str = "engine_hours",
                 temperature_range=TEMPERATURE_RANGE_C,
                 hours_range=ENGINE_HOURS_RANGE) -> dict[str, Column]:
    """The five rule flags and the verdict as named columns.

    The verdict is SQL's three-valued AND: false if any flag is false, else null if any is
    null, else true.  A missing measurement alone therefore gives an unknown verdict.
    """
    flags = {
        "is_valid_id": is_valid_unit_id(id_col),
        "has_required_fields": (F.col(id_col).isNotNull() & F.col(time_col).isNotNull()
                                & F.col(type_col).isNotNull()),
        "temp_in_range": in_range(F.col(temp_col), *temperature_range),
        "hours_in_range": in_range(F.col(hours_col), *hours_range),
        "has_valid_timestamp": F.col(parsed_col).isNotNull(),
    }
    verdict = None
    for name in RULE_FLAGS:
        verdict = F.col(name) if verdict is None else (verdict & F.col(name))
    return {**flags, "is_valid": verdict}


def add_rule_flags(df: DataFrame, **kwargs) -> DataFrame:
    """Add the five flags and ``is_valid`` in one projection."""
    cols = rule_columns(**kwargs)
    flagged = df.withColumns({k: v for k, v in cols.items() if k != "is_valid"})
    return flagged.withColumn("is_valid", cols["is_valid"])


def valid_rows(flagged: DataFrame) -> DataFrame:
    """Rows whose verdict is true, without the flags."""
    return flagged.filter(F.col("is_valid") == F.lit(True)).drop(*FLAGS)


def rejected_rows(flagged: DataFrame, on_unknown: str = "reject") -> DataFrame:
    """Rows whose verdict is false (and unknown, unless ``on_unknown='drop'``), flags kept."""
    if on_unknown == "reject":
        return flagged.filter(F.coalesce(~F.col("is_valid"), F.lit(True)))
    if on_unknown == "drop":
        return flagged.filter(F.col("is_valid") == F.lit(False))
    raise ValueError("on_unknown must be 'reject' or 'drop'")


def side_column(on_unknown: str = "reject") -> Column:
    """'valid', 'rejected', or null (an unknown verdict dropped in 'drop' mode)."""
    side = F.when(F.col("is_valid"), F.lit("valid")).when(~F.col("is_valid"), F.lit("rejected"))
    if on_unknown == "reject":
        return side.otherwise(F.lit("rejected"))
    return side
