"""Repair of mistyped customer, product and location ids.

An order line whose id matches no dimension row has no customer name, category or region.
Most such ids are one or two typing errors away from a real one. Where exactly one real id is
closest, the line in silver takes it over, with that row's attributes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.close_texts import close_texts
from strata.operators.joins import broadcast_if_bounded
from strata.operators.merge import new_rows
from strata.plans.audits import FACT_KEYS, orphan_dimension_keys
from strata.plans.jobs import lakehouse
from strata.plans.lakehouse import SILVER, RetailLakehouse
from strata.plans.source import RetailSource
from strata.session import stored
from strata.sources.schemas import SILVER_COLUMNS

#: One row per silver line and repaired id: what the id was before.
AUDIT = "repaired_ids"


def proposed_repairs(spark: SparkSession, folder: str, edits: int = 2) -> DataFrame:
    """(key_type, key_value, candidates, replacement) for every id without a dimension row.
    ``replacement`` is the closest real id, NULL if several are equally close or none is near."""
    source = RetailSource(spark, folder)
    unmatched = stored(orphan_dimension_keys(spark, folder).select("key_type", "key_value"))
    found = []
    for key_type, (key, table) in FACT_KEYS.items():
        ids = unmatched.filter(F.col("key_type") == key_type).select("key_value")
        near = close_texts(ids, source.table(table).select(key), edits)
        found.append(near.select(F.lit(key_type).alias("key_type"), F.col("left").alias("key_value"), F.struct("distance", "right").alias("near")))
    closest = (
        reduce(DataFrame.unionByName, found)
        .groupBy("key_type", "key_value")
        .agg(F.sort_array(F.collect_set("near")).alias("near"))
    )
    second = F.get("near", F.lit(1))["distance"]
    only = second.isNull() | (second > F.col("near")[0]["distance"])
    return unmatched.join(closest, ["key_type", "key_value"], "left").select(
        "key_type",
        "key_value",
        F.coalesce(F.sort_array("near.right"), F.array().cast("array<string>")).alias("candidates"),
        F.when(F.col("near").isNotNull() & only, F.get("near", F.lit(0))["right"]).alias("replacement"),
    )


def repair_silver(lake: RetailLakehouse, repairs: DataFrame) -> None:
    """Give silver lines their replaced ids and those rows' attributes. The old ids go to the
    table ``repaired_ids`` first, so a run that stops in between can be repeated."""
    silver = lake.silver().select(*SILVER_COLUMNS)
    repaired, changes = silver, []
    for (key_type, (key, _)), (dimension, table) in zip(FACT_KEYS.items(), lake.source.dimensions().pairs(), strict=True):
        new = repairs.filter((F.col("key_type") == key_type) & F.col("replacement").isNotNull())
        new = new.select(F.col("key_value").alias("_old"), F.col("replacement").alias(key))
        known = new.join(dimension.one_per_key(table), key)
        columns = [key, *dimension.columns]
        known = broadcast_if_bounded(known.select("_old", F.struct(*columns).alias("_new")))
        changes.append(
            silver.join(known, F.col(key) == F.col("_old")).select("row_id", F.lit(key_type).alias("key_type"), F.col("_old").alias("old_id"), F.col(f"_new.{key}").alias("new_id"))
        )
        taken = {c: F.when(F.col("_old").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in columns}
        repaired = repaired.join(known, F.col(key) == F.col("_old"), "left").withColumns(taken).drop("_old", "_new")
    changed = stored(reduce(DataFrame.unionByName, changes))
    if lake.store.exists(AUDIT):
        changed = stored(new_rows(lake.store.read(AUDIT), changed, ["row_id", "key_type"]))
    lake.store.append(AUDIT, changed)
    lake.store.rewrite(SILVER, repaired.select(*SILVER_COLUMNS))


def unmatched_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair final silver's unmatched ids; returns every such id with its candidates."""
    lake = lakehouse(spark, folder, "id-repair")
    lake.backfill()
    repairs = stored(proposed_repairs(spark, folder))
    repair_silver(lake, repairs)
    return repairs
