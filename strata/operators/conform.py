"""Standardise, deduplicate and enrich the order-line fact.

Silver keeps one copy per ``row_id``: the most recently landed one, ties
broken by the smallest standardised values in column order with NULLs last,
so the survivor never depends on partitioning or task order.

Dimensions are joined on exact ids. A dimension key may occur more than once;
``enrich_lines`` keeps that fan-out (every matching row), while the silver
path first reduces each dimension to its smallest standardised row per key.
That gives the same survivor as deduplicating the fanned-out rows (the fact
columns come first in the order, and the smallest combination of independent
dimension rows is the combination of each one's smallest row) without ever
multiplying fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_day_month_year
from strata.functions.text import title_case, trim_spaces
from strata.operators.joins import MAX_BROADCAST_ROWS, has_at_most


def standardise_fact(lines: DataFrame) -> DataFrame:
    """Parse the two text dates and trim ``ship_mode`` (case kept)."""
    return lines.withColumns(
        {
            "order_date": parse_day_month_year("order_date"),
            "ship_date": parse_day_month_year("ship_date"),
            "ship_mode": trim_spaces("ship_mode"),
        }
    )


def latest_first(
    columns: Sequence[str], time_col: str = "file_time", skip: Sequence[str] = ()
) -> list[Column]:
    """Sort order: newest ``time_col`` first, then each column ascending, NULLs last."""
    return [F.col(time_col).desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in columns if c != time_col and c not in skip
    ]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    Written as ``row_number() == 1`` so Spark plans a partial per-partition
    top-1 (WindowGroupLimit) before the shuffle: however many copies one key
    has, each map task sends at most one of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str] = ("row_id",),
    columns: Sequence[str] | None = None,
    time_col: str = "file_time",
) -> DataFrame:
    """Keep the most recently landed copy per key (ties: smallest values in
    ``columns`` order, NULLs last). ``columns`` defaults to all of ``df``'s."""
    columns = list(columns or df.columns)
    return keep_first(df, keys, latest_first(columns, time_col, skip=keys))


@dataclass(frozen=True)
class Dimension:
    """A dimension joined to the fact: its key, attribute columns, and the
    standardisation applied to each attribute (None keeps it as stored)."""

    key: str
    attributes: tuple[tuple[str, object], ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.attributes]

    def standardised(self, table: DataFrame) -> DataFrame:
        cols = [F.col(self.key)]
        for name, fn in self.attributes:
            cols.append((fn(name) if fn else F.col(name)).alias(name))
        return table.select(*cols)

    def one_per_key(self, table: DataFrame) -> DataFrame:
        """Standardised rows, reduced to the smallest attribute tuple per key."""
        std = self.standardised(table).filter(F.col(self.key).isNotNull())
        order = [F.col(c).asc_nulls_last() for c in self.columns]
        return keep_first(std, [self.key], order)


CUSTOMERS = Dimension("customer_id", (("customer_name", None), ("segment", title_case)))
PRODUCTS = Dimension(
    "product_id",
    (("category", trim_spaces), ("sub_category", None), ("product_name", trim_spaces)),
)
LOCATIONS = Dimension(
    "location_id",
    (("city", None), ("state", None), ("country", None), ("market", None), ("region", title_case)),
)


@dataclass(frozen=True)
class StarDimensions:
    """The three dimension tables of the retail fact."""

    customers: DataFrame
    products: DataFrame
    locations: DataFrame

    def pairs(self) -> list[tuple[Dimension, DataFrame]]:
        return [(CUSTOMERS, self.customers), (PRODUCTS, self.products), (LOCATIONS, self.locations)]


@dataclass(frozen=True)
class PreparedDimensions:
    """Dimensions already reduced to one row per key and size-checked once, for
    jobs that enrich many batches against the same dimensions."""

    sides: tuple[tuple[str, DataFrame], ...]

    @classmethod
    def prepare(cls, dims: StarDimensions, materialise=None) -> "PreparedDimensions":
        """Reduce each dimension; ``materialise`` (e.g. a staging write that
        returns the re-read table) cuts the reduced tables' lineage."""
        sides = []
        for dim, table in dims.pairs():
            small = has_at_most(table, MAX_BROADCAST_ROWS)
            reduced = dim.one_per_key(table)
            if materialise is not None:
                reduced = materialise(reduced, dim.key)
            sides.append((dim.key, F.broadcast(reduced) if small else reduced))
        return cls(tuple(sides))


def enrich_lines(
    lines: DataFrame, dims: StarDimensions | PreparedDimensions, one_per_key: bool = True
) -> DataFrame:
    """Left-join the fact to each dimension on its id.

    With ``one_per_key`` (the silver path) each dimension is first reduced to
    one row per key, so the join never multiplies fact rows. Without it every
    matching dimension row is kept, as a plain left join would.
    """
    out = lines
    if isinstance(dims, PreparedDimensions):
        for key, side in dims.sides:
            out = out.join(side, key, "left")
        return out
    for dim, table in dims.pairs():
        side = dim.one_per_key(table) if one_per_key else dim.standardised(table)
        # The raw table bounds the reduced one, and is cheap to count.
        if has_at_most(table, MAX_BROADCAST_ROWS):
            side = F.broadcast(side)
        out = out.join(side, dim.key, "left")
    return out
