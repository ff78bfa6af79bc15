"""Event-time parsing and UTC calendar helpers that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading-time texts: yyyy-MM-dd, or yyyy-MM-ddTHH:mm:ss with an optional fraction
# of one to six digits and an optional zone Z, +HH:MM or -HH:MM (no zone means UTC).
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Parse reading-time text into a UTC instant; null (never an error) for any other text.

    Impossible dates and times (``2026-02-30``, ``24:00:00``) give null too.  The zone is
    made explicit before the cast, so the result does not depend on the session time zone.
    """
    c = _col(c)
    text = (F.when(c.rlike(_DATE_ONLY), F.concat(c, F.lit("T00:00:00Z")))
            .when(c.rlike(_HAS_ZONE), c)
            .otherwise(F.concat(c, F.lit("Z"))))
    return F.when(c.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text naming a real date, as a date; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(_DATE_ONLY), c.try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_US)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """An instant truncated to its UTC hour."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(m / F.lit(HOUR_US)) * F.lit(HOUR_US))


def wire_time(ts: Column | str) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ss.ffffff+00:00`` in UTC; null stays null."""
    m = F.unix_micros(_col(ts))
    day = F.floor(m / F.lit(DAY_US))
    tod = m - day * F.lit(DAY_US)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        two(F.floor(tod / F.lit(HOUR_US))), F.lit(":"),
        two(F.floor(tod / F.lit(60_000_000)) % 60), F.lit(":"),
        two(F.floor(tod / F.lit(1_000_000)) % 60), F.lit("."),
        F.lpad((tod % 1_000_000).cast("string"), 6, "0"), F.lit("+00:00"))


def as_instant(value) -> Column:
    """A literal UTC instant from ISO text (``2026-03-31T00:00:00Z``) or a ``datetime``.

    ``None`` means the current time of the query.
    """
    if value is None:
        return F.current_timestamp()
    if isinstance(value, str):
        return parse_event_time(F.lit(value))
    return F.lit(value)


def as_date(value) -> Column:
    """A literal date from ``yyyy-MM-dd`` text or a ``date``; ``None`` means today (UTC)."""
    if value is None:
        return utc_date(F.current_timestamp())
    if isinstance(value, str):
        return F.lit(value).cast("date")
    return F.lit(value)
