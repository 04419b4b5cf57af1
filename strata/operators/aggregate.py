"""Grouped revenue and counts.

Revenue always means the sum of ``sales``. It is summed exactly in decimal and
rounded once (see ``strata.functions.money``); NULL grouping keys form a group
of their own. Spark plans each as a partial aggregate before the shuffle and
a final one after it, so a hot key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import as_double, exact_sum, money_sum


def revenue_by(
    df: DataFrame,
    keys: Sequence[str | Column],
    rounded: bool = True,
    extra: Sequence[Column] = (),
    name: str = "revenue",
) -> DataFrame:
    """Revenue per group: rounded to cents (``rounded``) or the unrounded exact sum as a double."""
    revenue = money_sum("sales") if rounded else as_double(exact_sum("sales"))
    return df.groupBy(*keys).agg(revenue.alias(name), *extra)


def distinct_count(col: str) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(F.col(col))


def line_count() -> Column:
    return F.count(F.lit(1))
