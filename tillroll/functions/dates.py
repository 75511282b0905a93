"""Order-date and order-status cleaning as column expressions.

Order dates arrive as text: mostly ``yyyy-MM-dd HH:mm:ss``, sometimes only the date,
and occasionally in other layouts, padded, empty or null. Every helper here is a pure
Catalyst expression (no UDF), returns null for text it cannot read, and never raises
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is usable when, once trimmed, it starts with four digits, a dash and two digits.
DATE_PREFIX = r"^\d{4}-\d{2}"
_DAY_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
_EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def status_key(c: str | Column) -> Column:
    """Order status trimmed of spaces and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))


def order_year(c: str | Column) -> Column:
    """The year text (first four characters) of a usable order date, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PREFIX), F.substring(t, 1, 4))


def order_month_number(c: str | Column) -> Column:
    """The two-digit month text (characters six and seven) of a usable order date, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PREFIX), F.substring(t, 6, 2))


def order_month(c: str | Column) -> Column:
    """The ``yyyy-MM`` text (first seven characters) of a usable order date, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_PREFIX), F.substring(t, 1, 7))


def order_day(c: str | Column) -> Column:
    """The calendar date in the first ten characters of the trimmed text, null if not a valid date."""
    t = F.substring(F.trim(_col(c)), 1, 10)
    return F.when(t.rlike(_DAY_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def order_timestamp(c: str | Column) -> Column:
    """Trimmed text read as ``yyyy-MM-dd HH:mm:ss`` or as a date at midnight (timestamp_ntz)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def epoch_seconds_utc(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 for a wall-clock timestamp read as UTC."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def month_start(month_text: str | Column) -> Column:
    """First day of a ``yyyy-MM`` month text; a month number below 1 or above 12 counts as the nearest month."""
    c = _col(month_text)
    month = F.least(F.greatest(F.substring(c, 6, 2).cast("int"), F.lit(1)), F.lit(12))
    return F.make_date(F.substring(c, 1, 4).cast("int"), month, F.lit(1))


def month_number(month_text: str | Column) -> Column:
    """Months since year 0 of a ``yyyy-MM`` month text, by its digits alone."""
    c = _col(month_text)
    return 12 * F.substring(c, 1, 4).cast("int") + F.substring(c, 6, 2).cast("int")
