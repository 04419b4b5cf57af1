"""Money arithmetic.

Amounts arrive as doubles with up to five decimals. Summing doubles makes the
last cent depend on the order rows are added in, i.e. on partitioning, so
sums are taken exactly in decimal and rounded once at the end, halves away
from zero. A NaN or infinite amount has no decimal value and drops out of an
exact sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: Column | str) -> Column:
    """An amount as an exact decimal; NaN and infinities become NULL."""
    return _col(c).try_cast(MONEY)


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum of an amount column (an aggregate)."""
    return F.sum(_col(c).try_cast(MONEY))


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round an exact amount to ``places`` decimals, halves away from zero, as a double."""
    return F.round(_col(c), places).cast(T.DoubleType())


def money_sum(c: Column | str) -> Column:
    """Exact sum rounded once to cents, as a double (an aggregate)."""
    return round_money(exact_sum(c))


def as_double(c: Column | str) -> Column:
    return _col(c).cast(T.DoubleType())
