"""Period series: trends, calendar gap filling, trailing windows, anomalies.

Series windows without a partition key run in a single task, so every
function here first aggregates to one row per period (day or month); the
window then sees at most a few thousand rows however large the fact is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import round_money


def trend(series: DataFrame, period: str, value: str) -> DataFrame:
    """Add the previous period's value, the change from it and the running
    total, all from the exact values in ``value``; rows are periods present
    (missing periods are skipped, so "previous" means the previous row)."""
    w = Window.orderBy(period)
    prev = F.lag(value).over(w)
    running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.select(
        period,
        F.col(value).alias("_value"),
        prev.alias("_prev"),
        (F.col(value) - prev).alias("_change"),
        running.alias("_running"),
    )


def calendar(first_last: DataFrame, start: str, end: str, name: str = "date") -> DataFrame:
    """Every calendar day between ``start`` and ``end`` of a one-row frame."""
    return first_last.select(F.explode(F.sequence(F.col(start), F.col(end))).alias(name))


def gap_filled_daily(daily: DataFrame, date: str, fill: dict[str, Column]) -> DataFrame:
    """``daily`` (one row per date present) extended to every calendar day from
    its first to its last date, with ``fill`` giving each value column's
    default on days without rows."""
    bounds = daily.agg(F.min(date).alias("_first"), F.max(date).alias("_last"))
    days = calendar(bounds, "_first", "_last", date)
    out = days.join(daily, date, "left")
    return out.withColumns({c: F.coalesce(F.col(c), default) for c, default in fill.items()})


def trailing(date: str, days_back: int, days_forward: int = 0):
    """A row frame over a gap-filled daily series (one row per day)."""
    return Window.orderBy(date).rowsBetween(-days_back, days_forward)


def rounded(c: str) -> Column:
    return round_money(c)
