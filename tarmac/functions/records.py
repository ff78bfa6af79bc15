"""Record keys and cleaned codes derived from raw texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.ids import strip_blanks

# Fault codes the sensors are known to send, after cleaning.
KNOWN_FAULT_CODES = ("OVERHEAT", "LOW_OIL", "SENSOR_ERROR")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_key(equipment_id: Column | str, timestamp: Column | str) -> Column:
    """``<id>_<timestamp with every ':' as '-'>.json``; null when either part is null."""
    return F.concat(_col(equipment_id), F.lit("_"),
                    F.translate(_col(timestamp), ":", "-"), F.lit(".json"))


def schedule_key(equipment_id: Column | str, scheduled_date: Column | str,
                 upload_id: Column | str) -> Column:
    """``<id>_<date>_<upload_id>``: stable and collision-free; null when id or date is null."""
    return F.concat(_col(equipment_id), F.lit("_"), _col(scheduled_date), F.lit("_"),
                    _col(upload_id).cast("string"))


def clean_fault_code(c: Column | str) -> Column:
    """Fault code trimmed of white space and upper-cased; null when null or blank."""
    t = F.upper(strip_blanks(c))
    return F.when(t != "", t)


def has_fault(c: Column | str) -> Column:
    """True when the fault code holds anything besides white space (never null)."""
    return clean_fault_code(c).isNotNull()


def clean_status(c: Column | str) -> Column:
    """Task status trimmed of white space and lower-cased."""
    return F.lower(strip_blanks(c))
