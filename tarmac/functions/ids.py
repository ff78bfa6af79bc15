"""Equipment unit IDs: the strict validity pattern and the canonical form of loose spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit ID pattern used by the row rule and the contracts: TOW, BELT or GPU, a hyphen-minus,
# exactly three ASCII digits, then the end of the text, where one final newline may follow
# (Java's "$" allows that newline; "\z" plus an explicit "\n?" states it without the other
# line terminators Java's "$" would also accept).
UNIT_ID_PATTERN = r"^(TOW|BELT|GPU)-[0-9]{3}\n?\z"

# Equipment class named by each ID prefix.
PREFIX_CLASSES = {"TOW": "tow_tractor", "BELT": "belt_loader", "GPU": "gpu"}

# Loose spelling accepted by the canonical form (after trimming and upper-casing): prefix,
# an optional separator (hyphen-minus, underscore, space or U+2010 hyphen), 1-4 digits.
_LOOSE_ID = "^(TOW|BELT|GPU)[-_ ‐]?([0-9]{1,4})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (blanks, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_valid_unit_id(c: Column | str) -> Column:
    """Three-valued ID rule: null for a null ID, else whether it matches ``UNIT_ID_PATTERN``."""
    return _col(c).rlike(UNIT_ID_PATTERN)


def invalid_unit_id(c: Column | str) -> Column:
    """True for a non-null ID that misses the pattern (null IDs are missing, not invalid)."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(UNIT_ID_PATTERN)


def canonical_unit_id(c: Column | str) -> Column:
    """Canonical ``PREFIX-NNN`` for a loose spelling (``tow_01`` -> ``TOW-001``), else null.

    The text is trimmed of white space and upper-cased; the number must lie in 1..999.
    """
    t = F.upper(strip_blanks(c))
    prefix = F.regexp_extract(t, _LOOSE_ID, 1)
    digits = F.regexp_extract(t, _LOOSE_ID, 2)
    value = digits.try_cast("int")
    ok = t.rlike(_LOOSE_ID) & (value >= 1) & (value <= 999)
    return F.when(ok, F.concat(prefix, F.lit("-"), F.lpad(value.cast("string"), 3, "0")))


def id_prefix(c: Column | str) -> Column:
    """Prefix before the first hyphen of a well-formed ID (``TOW``, ``BELT`` or ``GPU``)."""
    return F.regexp_extract(_col(c), "^(TOW|BELT|GPU)-", 1)


def class_of_prefix(prefix: Column) -> Column:
    """Equipment class named by an ID prefix, null for an unknown prefix."""
    expr = None
    for p, cls in PREFIX_CLASSES.items():
        expr = (F.when(prefix == p, F.lit(cls)) if expr is None
                else expr.when(prefix == p, F.lit(cls)))
    return expr
