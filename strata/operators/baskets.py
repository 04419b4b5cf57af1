"""Market-basket analysis: itemsets by Spark ML's distributed FP-growth, pairs by counting.

A basket is the set of distinct products of one order. FP-growth counts
itemsets by growing conditional FP-trees on the executors (parallel
FP-growth): no task ever enumerates every pair of a large basket, and items
below the support threshold are pruned before any tree is built. Its trees hold
every item that is frequent, so with a fixed least count they grow with the data.
Where only pairs are asked for they are counted directly, the items of a large
basket dealt over chunks that different tasks compare.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded
from strata.session import stored

#: The pairs of up to so many items of a basket are listed at a time.
CHUNK_ITEMS = 64


def baskets(lines: DataFrame, basket: str = "order_id", item: str = "product_id") -> DataFrame:
    """One row per non-NULL ``basket`` with the array of its distinct non-NULL
    items (possibly empty). Lines are deduplicated per (basket, item) first,
    with a partial aggregate, before items are gathered per basket."""
    pairs = lines.filter(F.col(basket).isNotNull()).select(basket, item).distinct()
    return pairs.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))


def fit(baskets_df: DataFrame, min_count: float, n_baskets: int, min_confidence: float = 0.0) -> FPGrowthModel:
    """Fit FP-growth so that every itemset in at least ``min_count`` baskets is found.

    Spark turns the support fraction into ``ceil(support * n)``; the fraction
    is nudged down by a relative 1e-9 so floating-point rounding can never
    raise that count above ``min_count``. Callers filter on exact counts.
    """
    support = max(min_count / max(n_baskets, 1) * (1 - 1e-9), 0.0)
    return FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets_df)


def itemsets(model: FPGrowthModel, min_count: float, n_baskets: int) -> DataFrame:
    """Frequent itemsets with at least ``min_count`` baskets: sorted items,
    size, baskets and support."""
    return model.freqItemsets.filter(F.col("freq") >= F.lit(min_count) - F.lit(1e-9)).select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("orders"),
        (F.col("freq") / F.lit(n_baskets)).alias("support"),
    )


def pair_counts(baskets_df: DataFrame, min_count: float) -> DataFrame:
    """(item_a, item_b, baskets, baskets_a, baskets_b) for every two items, ``item_a`` the
    smaller, that at least ``min_count`` baskets hold both of; the last two columns count
    the baskets with either item."""
    numbered = baskets_df.select(F.monotonically_increasing_id().alias("basket"), "items")
    item = stored(numbered.select("basket", F.size("items").alias("n"), F.explode("items").alias("item")))
    singles = stored(item.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_count))
    frequent = item.join(broadcast_if_bounded(singles.select("item")), "item", "left_semi")
    chunk = F.pmod(F.xxhash64("item"), F.ceil(F.col("n") / CHUNK_ITEMS)).alias("chunk")
    chunks = stored(frequent.groupBy("basket", "n", chunk).agg(F.array_sort(F.collect_list("item")).alias("items")))

    later = F.transform("items", lambda x, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda y: F.struct(x.alias("item_a"), y.alias("item_b"))))
    within = chunks.select(F.inline(F.flatten(later)))
    large = chunks.filter(F.col("n") > CHUNK_ITEMS).select("basket", "chunk", "items")
    other = large.select("basket", F.col("chunk").alias("next"), F.explode("items").alias("other"))
    met = large.join(other, "basket").filter("chunk < next").select("other", F.explode("items").alias("item"))
    across = met.select(F.least("item", "other").alias("item_a"), F.greatest("item", "other").alias("item_b"))
    pairs = within.union(across).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_count)
    for side in ("item_a", "item_b"):
        counts = singles.select(F.col("item").alias(side), F.col("baskets").alias(side.replace("item", "baskets")))
        pairs = pairs.join(broadcast_if_bounded(counts), side)
    return pairs.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
