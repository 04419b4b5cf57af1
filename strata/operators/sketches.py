"""Estimates and samples that stay cheap on the whole history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded

# Uniform draws in [0, 1) from a 64-bit hash: 2^-64 per unit of the hash.
_TWO_64 = float(2**64)
# Hash buckets that each stratum of a sample is split into.
SAMPLE_BUCKETS = 4096


def hash_uniform(seed: int, *cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) per row, from a hash of ``cols``
    and ``seed``: independent of partitioning and of the row's other values."""
    h = F.xxhash64(F.lit(seed), *cols).cast("double")
    return (h + F.lit(2.0**63)) / F.lit(_TWO_64)


def _null_safe(left: Sequence[Column], right: Sequence[Column]) -> Column:
    cond = left[0].eqNullSafe(right[0])
    for a, b in zip(left[1:], right[1:]):
        cond = cond & a.eqNullSafe(b)
    return cond


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: Sequence[str],
    fraction: float,
    seed: int = 42,
) -> DataFrame:
    """About ``fraction`` of each stratum's rows, chosen at random but
    reproducibly: exactly ``round(fraction * n)`` rows of a stratum with ``n``.

    Rows are ordered by a seeded hash of ``key``. Every stratum is split into
    SAMPLE_BUCKETS hash buckets, so no task sorts a whole hot stratum and one rule
    holds at every size; each bucket takes its share of the stratum's quota
    (largest remainders first, so the shares add up exactly) from the front
    of its hash order.
    """
    u = hash_uniform(seed, *[F.col(k) for k in key])
    tagged = df.withColumn("_u", u).withColumn("_bucket", F.floor(F.col("_u") * SAMPLE_BUCKETS).cast("long"))
    sizes = tagged.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_nb"))
    stratum = Window.partitionBy(*strata)
    quota = (
        sizes.withColumn("_exact", F.col("_nb") * F.lit(fraction))
        .withColumn("_floor", F.floor("_exact"))
        .withColumn("_target", F.round(F.sum("_nb").over(stratum) * F.lit(fraction)))
        .withColumn("_short", F.col("_target") - F.sum("_floor").over(stratum))
        .withColumn(
            "_order",
            F.row_number().over(
                stratum.orderBy(F.desc(F.col("_exact") - F.col("_floor")), F.col("_bucket"))
            ),
        )
        .withColumn("_k", F.col("_floor") + F.when(F.col("_order") <= F.col("_short"), 1).otherwise(0))
        .select(*strata, "_bucket", "_k")
    )
    quota = broadcast_if_bounded(
        quota.select(*[F.col(s).alias(f"_q_{s}") for s in strata], F.col("_bucket").alias("_q_bucket"), "_k")
    )
    cond = _null_safe(
        [tagged[s] for s in strata] + [tagged["_bucket"]],
        [quota[f"_q_{s}"] for s in strata] + [quota["_q_bucket"]],
    )
    joined = tagged.join(quota, cond, "inner").drop(*[f"_q_{s}" for s in strata], "_q_bucket")
    w = Window.partitionBy(*strata, "_bucket").orderBy("_u", *key)
    picked = joined.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= F.col("_k"))
    return picked.drop("_u", "_bucket", "_k", "_pos")


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-NULL values (relative std. error ``rsd``)."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str, quantiles: Sequence[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles: actual values whose rank is within about
    ``n / accuracy`` of the exact rank."""
    return F.percentile_approx(col, list(quantiles), accuracy)
