"""Joins with a checked broadcast side.

A side is broadcast only after a bounded count has shown that it holds at
most ``max_rows`` rows of bounded size; otherwise the join is left to Spark's
planner, which shuffles both sides (sort-merge) and lets adaptive execution re-plan at run
time, including splitting a hot key's partition on the fact side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# Largest side, in rows and in bytes of their values, that is ever broadcast.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 << 20


def _value_bytes(column: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        size = F.octet_length(column)
    elif isinstance(kind, ArrayType):
        fields = len(kind.elementType) if isinstance(kind.elementType, StructType) else 1
        size = F.size(column) * 8 * fields
    else:
        size = F.lit(8)
    return F.coalesce(size, F.lit(0)).cast("long")


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose values take at most
    about ``max_bytes``; reads no more than that many rows + 1."""
    width = sum((_value_bytes(df[f.name], f.dataType) for f in df.schema), F.lit(0))
    rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small, else unchanged."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    unique_keys: bool = True,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` (exact match; NULL keys match nothing).

    The dimension is broadcast when its row count is proven bounded, so the
    fact is never shuffled for an enrichment join. ``unique_keys`` only
    documents whether ``dim`` holds one row per key; a repeated key multiplies
    the matching fact rows, as any join would.
    """
    return fact.join(broadcast_if_bounded(dim, max_rows), key, how)
