"""Text standardisation used by the silver layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing spaces, keeping case and inner spacing."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Strip outer spaces, then upper-case the first letter of each
    space-separated word and lower-case the rest (``' HOME office '`` becomes
    ``'Home Office'``, ``'EMEA'`` becomes ``'Emea'``)."""
    return F.initcap(F.trim(_col(c)))


def month_label(day: Column | str) -> Column:
    """A date as sortable ``yyyy-MM`` month text."""
    return F.date_format(_col(day), "yyyy-MM")
