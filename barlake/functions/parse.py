"""Column expressions that turn text into typed values.

Two grammars are used. Feed lines follow the feed's rules (a number is a
decimal or exponent numeral, perhaps signed and with spaces around it; ``NaN``
is NaN; a date is a valid ``YYYY-MM-DD``). Correction uploads follow the
merge's cast rules (decimal numerals only; timestamps as ``YYYY-MM-DD`` or
``YYYY-MM-DD HH:MM:SS`` in UTC). Anything else reads as NULL. All checks are
built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral, with an optional exponent, as the feed writes numbers.
FEED_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
FEED_NAN = r"^ *NaN *$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A decimal numeral, as correction uploads write numbers (no exponent).
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_SECOND = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Text that the feed uses for a value it does not have; not an error.
MISSING_MARKERS = ["NA", "NULL"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def feed_number(c, dtype: str = "float") -> Column:
    """A feed field as a number, rounded straight from its text to ``dtype``."""
    c = _col(c)
    return (
        F.when(c.rlike(FEED_NAN), F.lit(float("nan")).cast(dtype))
        .when(c.rlike(FEED_NUMBER), F.trim(c).try_cast(dtype))
        .otherwise(F.lit(None).cast(dtype))
    )


def feed_date(c) -> Column:
    """A feed field as a date; only a valid ``YYYY-MM-DD`` parses."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def feed_number_is_bad(c) -> Column:
    """True where a present feed number field holds text that is not a number.

    Empty text and the missing markers are not bad; ``NaN`` is valid.
    """
    c = _col(c)
    return (
        c.isNotNull()
        & (c != "")
        & ~c.isin(*MISSING_MARKERS)
        & feed_number(c).isNull()
    )


def feed_date_is_bad(c) -> Column:
    """True where a present feed date field holds text that is not a valid date."""
    c = _col(c)
    return c.isNotNull() & (c != "") & ~c.isin(*MISSING_MARKERS) & feed_date(c).isNull()


def decimal_value(c) -> Column:
    """An upload value as DOUBLE: spaces around it are ignored; other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL), t.try_cast("double"))


def upload_timestamp(c) -> Column:
    """An upload timestamp: ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``, read as UTC.

    The text is parsed with an explicit ``+0000`` offset, so the instant does
    not depend on the session time zone.
    """
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(ISO_SECOND), F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))
        .when(t.rlike(ISO_DAY), midnight_utc(F.try_to_date(t, "yyyy-MM-dd")))
    )


def midnight_utc(date_col) -> Column:
    """A date as the timestamp of its midnight in UTC, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("long") * F.lit(86_400))


def days_since_epoch(c) -> Column:
    """A timestamp as (fractional) days since 1970-01-01 UTC."""
    return F.unix_micros(_col(c)) / F.lit(86_400_000_000.0)
