"""Typing text fields without inference: timestamps, numbers, booleans, UTC days.

Every parser validates the text with a regular expression first and then uses
``try_cast``, so dirty input becomes NULL instead of failing the job under ANSI
mode. Day and hour helpers work on the absolute instant (epoch micros), so they
give UTC boundaries whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'YYYY-MM-DDTHH:MM:SS', up to 6 fraction digits, optional 'Z' or '+HH:MM'/'-HH:MM'.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
# The same, also accepting a space between date and time (CSV exports).
ISO_TIMESTAMP_T_OR_SPACE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
# Decimal number: optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Accepted boolean spellings, compared in lower case.
TRUE_WORDS = ["true", "1", "yes"]
FALSE_WORDS = ["false", "0", "no"]

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_timestamp(text: Column, pattern: str = ISO_TIMESTAMP) -> Column:
    """ISO-8601 text as a timestamp; text without a zone is read as UTC.

    Text that does not match ``pattern`` or names an impossible date is NULL.
    """
    zoned = F.concat(text, F.when(text.rlike(_HAS_ZONE), F.lit("")).otherwise(F.lit("Z")))
    return F.when(text.rlike(pattern), zoned.try_cast("timestamp"))


def parse_decimal(text: Column) -> Column:
    """Decimal text with '.' as the point (and optional exponent) as a double; else NULL."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """true/1/yes and false/0/no in any case; other text NULL."""
    lowered = F.lower(text)
    return F.when(lowered.isin(TRUE_WORDS), F.lit(True)).when(
        lowered.isin(FALSE_WORDS), F.lit(False)
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, keeping microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def cents(value: Column) -> Column:
    """value x 100 (in double arithmetic) rounded half away from zero, as whole cents."""
    return F.round(value * F.lit(100.0), 0).cast("bigint")


def xxhash_fraction(*cols: Column) -> Column:
    """A uniform draw in [0, 1) derived from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))
