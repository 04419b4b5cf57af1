"""Insert-only merge: add source rows whose key the target does not hold yet.

This is ``MERGE ... WHEN NOT MATCHED THEN INSERT`` without a transactional
table format: an anti join on the key, then an append. Existing rows are never
updated or deleted, so the first accepted version of a key wins, and running
the same merge twice inserts nothing the second time.

Keys are matched null-safely, so even a NULL key is inserted only once.

The target (silver) grows without bound while a source (one daily file) is
usually small. When the source's distinct keys are proven few, only the
target's key column is scanned and filtered against the broadcast source keys,
so the target is never shuffled; otherwise Spark plans a shuffled anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import MAX_BROADCAST_ROWS, has_at_most


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def existing_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    max_rows: int = MAX_BROADCAST_ROWS,
    source_rows: int | None = None,
) -> DataFrame:
    """The distinct ``keys`` present in both ``target`` and ``source``.

    Only the key columns of the target are read. With a proven-small source
    (``source_rows``, when the caller already counted it, else a bounded
    count) the source keys are broadcast and the target is filtered in place.
    """
    keys = list(keys)
    src_keys = source.select(*keys).distinct()
    tgt_keys = target.select(*keys)
    small = source_rows <= max_rows if source_rows is not None else has_at_most(src_keys, max_rows)
    if small:
        src_b = F.broadcast(src_keys)
        hits = tgt_keys.join(src_b, _null_safe_match(tgt_keys, src_b, keys), "left_semi")
    else:
        hits = tgt_keys.join(src_keys, _null_safe_match(tgt_keys, src_keys, keys), "left_semi")
    return hits.distinct()


def new_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("row_id",),
    max_rows: int = MAX_BROADCAST_ROWS,
    source_rows: int | None = None,
) -> DataFrame:
    """Source rows whose key (null-safe) is not in the target."""
    keys = list(keys)
    hits = existing_keys(target, source, keys, max_rows, source_rows)
    return source.join(hits, _null_safe_match(source, hits, keys), "left_anti")
