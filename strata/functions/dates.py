"""Date handling for the fact's ``dd-MM-yyyy`` text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted shape of a fact date: two digits, dash, two digits, dash, four digits.
DAY_MONTH_YEAR_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DAY_MONTH_YEAR_FORMAT = "dd-MM-yyyy"

MICROS_PER_DAY = 86_400_000_000


def parse_day_month_year(text: Column | str) -> Column:
    """Parse ``dd-MM-yyyy`` text into a date, or NULL.

    Text that is not exactly that shape (unpadded ``4-3-2014``, ISO dates,
    blanks, ``n/a``) is NULL, and so is a well-shaped text naming no calendar
    day (``31-02-2015``). ``try_to_date`` never throws, whatever the session's
    ANSI setting.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        c.rlike(DAY_MONTH_YEAR_PATTERN), F.try_to_date(c, DAY_MONTH_YEAR_FORMAT)
    )


def to_day_month_year(text: Column | str) -> Column:
    """Date text in a looser form rewritten as ``dd-MM-yyyy``, else NULL.

    Day, month, year or year, month, day, with one- or two-digit days and months
    and the same separator (``-``, ``.`` or ``/``) twice. Whether the text names
    a real day is left to ``parse_day_month_year``.
    """
    c = F.col(text) if isinstance(text, str) else text
    day_first = r"\A([0-9]{1,2})([-./])([0-9]{1,2})\2([0-9]{4})\z"
    year_first = r"\A([0-9]{4})([-./])([0-9]{1,2})\2([0-9]{1,2})\z"

    def parts(pattern: str, day: int, month: int, year: int) -> Column:
        two = [F.lpad(F.regexp_extract(c, pattern, i), 2, "0") for i in (day, month)]
        return F.concat_ws("-", *two, F.regexp_extract(c, pattern, year))

    return F.when(c.rlike(day_first), parts(day_first, 1, 3, 4)).when(
        c.rlike(year_first), parts(year_first, 4, 3, 1)
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def end_of_day_micros(day: Column | str) -> Column:
    """Microseconds since the epoch of the first instant after ``day`` ends (UTC)."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(c).cast("long") + 1) * F.lit(MICROS_PER_DAY)
