"""Length buckets that minimise padding, and token-budget batches inside them.

Sequences of a batch are padded to their bucket's upper bound. The histogram of
all sequence lengths (at most ``max_tokens`` + 1 rows, whatever the corpus holds)
goes through a dynamic programme that finds the bounds with the least padding of
all possible choices. Batches of a bucket then take as many sequences as the
token budget allows at that bound. A bucket is first dealt over shelves of
bounded expected size, so no task ever numbers a whole bucket; a shelf leaves one
batch that is not full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHELF_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return (F.size(words) - F.when(words[0] == "", 1).otherwise(0) - F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)).cast("long")


def best_bounds(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds, ascending, that minimise the total padding
    of {length: sequences}. The last bound is the greatest length."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[n] for n in lengths.tolist()], np.float64)
    many, tokens = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts * lengths)]
    # padding[i, j]: lengths i to j-1 share the bound lengths[j-1].
    padding = np.r_[0, lengths] * (many - many[:, None]) - (tokens - tokens[:, None])
    padding[np.tril_indices(len(many), 0)] = np.inf
    best, cuts = padding[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = best[:, None] + padding
        cuts.append(total.argmin(axis=0))
        total = total.min(axis=0)
        cuts[-1] = np.where(total < best, cuts[-1], -1)
        best = np.minimum(total, best)
    bounds, at = [], len(lengths)
    for cut in reversed(cuts):
        if cut[at] > 0:
            bounds.append(int(lengths[at - 1]))
            at = int(cut[at])
    return sorted([*bounds, int(lengths[at - 1])])


def _of_bucket(values: list[int]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("bucket") + 1)


def pack(
    sequences: DataFrame, max_tokens: int = 2048, buckets: int = 8, batch_tokens: int = 65_536, id_col: str = "id", tokens_col: str = "n_tokens"
) -> DataFrame:
    """(id, piece, first_token, n_tokens, bucket, bound, shelf, batch) for every piece.

    A document longer than ``max_tokens`` is cut into pieces of that many tokens
    and a last shorter one; every token is in exactly one piece. An empty document
    or a null count gives one piece without tokens. (bucket, shelf, batch) names a
    batch; its sequences, padded to ``bound``, hold ``batch_tokens`` at most,
    unless a single one is longer. Repeated rows are packed each; other columns
    are ignored, whatever their names. An empty table gives an empty result."""
    whole = sequences.select(F.col(id_col).alias("id"), F.coalesce(F.col(tokens_col), F.lit(0)).cast("long").alias("total"))
    last = F.greatest(F.floor((F.col("total") - 1) / max_tokens), F.lit(0)).cast("int")
    pieces = whole.select("id", "total", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("first_token"),
        F.least(F.col("total") - F.col("piece").cast("long") * max_tokens, F.lit(max_tokens)).alias("n_tokens"),
    )
    histogram = {r["n_tokens"]: r["n"] for r in pieces.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds = best_bounds(histogram, buckets)
    if not bounds:
        bounds = [max_tokens]
    rows = [sum(n for length, n in histogram.items() if low < length <= high) for low, high in zip([-1, *bounds], bounds, strict=False)]
    bucket = sum((F.when(F.col("n_tokens") > b, 1).otherwise(0) for b in bounds[:-1]), F.lit(0))
    placed = (
        pieces.withColumn("bucket", bucket)
        .withColumn("bound", _of_bucket(bounds))
        .withColumn("mixed", F.xxhash64("id", "piece"))
        .withColumn("shelf", F.pmod("mixed", _of_bucket([n // SHELF_ROWS + 1 for n in rows])).cast("int"))
    )
    place = F.row_number().over(Window.partitionBy("bucket", "shelf").orderBy("mixed", "id", "piece")) - 1
    fits = _of_bucket([max(1, batch_tokens // max(1, b)) for b in bounds])
    return placed.withColumn("batch", F.floor(place / fits).cast("int")).select(
        "id", "piece", "first_token", "n_tokens", "bucket", "bound", "shelf", "batch"
    )
