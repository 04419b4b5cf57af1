"""Data-quality audits of the raw landing tables and the loaded layers.

Each audit is a function of a session and a landing folder. Audits that
count per key aggregate first (combining map-side) and only then join, so a
hot key costs one partial row per task rather than all of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_day_month_year, utc_date
from strata.functions.money import money_sum
from strata.functions.text import title_case, trim_spaces
from strata.operators.aggregate import line_count
from strata.operators.joins import broadcast_if_bounded
from strata.operators.quality import REASON, is_valid
from strata.operators.conform import keep_first
from strata.plans import silver
from strata.plans.catalog import silver_table
from strata.plans.source import RetailSource
from strata.sources.schemas import FACT_COLUMNS


def _all_lines(source: RetailSource) -> DataFrame:
    return source.base_lines().select(*FACT_COLUMNS).unionByName(source.daily_lines().select(*FACT_COLUMNS))


def _distinct_rows(cols: list[str]):
    """Number of distinct rows over ``cols``, NULLs comparing equal."""
    return F.count_distinct(F.struct(*cols))


DIMENSION_KEYS = {"customer_accounts": "customer_id", "product_catalog": "product_id", "store_locations": "location_id"}


def dimension_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys held by two or more rows, with how many distinct versions."""
    source = RetailSource(spark, folder)
    parts = []
    for table, key in DIMENSION_KEYS.items():
        t = source.table(table)
        per = t.groupBy(key).agg(line_count().alias("copies"), _distinct_rows(t.columns).alias("distinct_versions"))
        parts.append(
            per.filter(F.col("copies") >= 2).select(
                F.lit(table).alias("dimension"), F.col(key).alias("key_value"), "copies", "distinct_versions"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FACT_KEYS = {"customer": ("customer_id", "customer_accounts"), "product": ("product_id", "product_catalog"),
             "location": ("location_id", "store_locations")}


def orphan_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact ids that no dimension row carries, with their lines and sales."""
    source = RetailSource(spark, folder)
    lines = _all_lines(source)
    parts = []
    for key_type, (key, table) in FACT_KEYS.items():
        per = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(
            line_count().alias("lines"), money_sum("sales").alias("sales_total")
        )
        known = broadcast_if_bounded(source.table(table).select(key).distinct())
        orphans = per.join(known, key, "left_anti")
        parts.append(orphans.select(F.lit(key_type).alias("key_type"), F.col(key).alias("key_value"), "lines",
                                    F.coalesce("sales_total", F.lit(0.0)).alias("sales_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resend_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys sent more than once with different values, and the version silver kept."""
    source = RetailSource(spark, folder)
    lines = _all_lines(source)
    values = [c for c in FACT_COLUMNS if c not in ("file_name", "file_time")]
    per = lines.groupBy("row_id").agg(
        line_count().alias("copies"),
        F.count_distinct("file_name").alias("files"),
        _distinct_rows(values).alias("versions"),
    ).filter(F.col("versions") > 1)
    kept = silver_table(spark, folder).select("row_id", F.col("file_name").alias("kept_file"), F.col("sales").alias("kept_sales"))
    return per.join(kept, "row_id", "left")


def late_arrivals(spark: SparkSession, folder: str, threshold_days: int = 7) -> DataFrame:
    """Daily-file lines ordered more than ``threshold_days`` before their file landed."""
    daily = RetailSource(spark, folder).daily_lines()
    late = daily.withColumn("_od", parse_day_month_year("order_date")).withColumn(
        "_lateness", F.datediff(utc_date("file_time"), F.col("_od"))
    ).filter(F.col("_lateness") > threshold_days)
    return late.groupBy("file_name").agg(
        line_count().alias("late_lines"),
        F.max("_lateness").cast("int").alias("max_lateness"),
        money_sum("sales").alias("late_sales"),
    ).withColumn("late_sales", F.coalesce("late_sales", F.lit(0.0)))


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, keys, NULL counts, unparseable dates and rejections."""
    source = RetailSource(spark, folder)
    lines = _all_lines(source)
    bad = parse_day_month_year("order_date").isNull() | parse_day_month_year("ship_date").isNull()
    per = lines.groupBy("file_name").agg(
        line_count().alias("rows"),
        F.count_distinct("row_id").alias("distinct_keys"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("product_id").isNull()).alias("null_product"),
        F.count_if(bad).alias("bad_dates"),
    )
    rejected = silver.all_survivors(source).filter(~is_valid()).groupBy("file_name").agg(line_count().alias("rejected"))
    out = per.join(rejected, "file_name", "left").withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("long"))
    return out.withColumn("reject_share", F.col("rejected") / F.col("distinct_keys"))


def customer_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer names (exactly as stored) shared by two or more customer ids."""
    accounts = RetailSource(spark, folder).table("customer_accounts").filter(F.col("customer_name").isNotNull())
    return accounts.groupBy("customer_name").agg(F.count_distinct("customer_id").alias("ids")).filter(F.col("ids") >= 2)


def _folded(c: str) -> Column:
    """Text compared with outer spaces and case ignored."""
    return F.lower(trim_spaces(c))


def category_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose (category, sub-category) pair is not in the category lookup."""
    source = RetailSource(spark, folder)
    lookup = source.table("category_map").select(_folded("category").alias("_c"), _folded("sub_category").alias("_s")).distinct()
    lookup = broadcast_if_bounded(lookup)
    subs = broadcast_if_bounded(lookup.select(F.col("_s").alias("_sub")).distinct())
    products = source.table("product_catalog").select("product_id", "category", "sub_category").distinct()
    p = products.withColumns({"_pc": _folded("category"), "_ps": _folded("sub_category")})
    pair_ok = p.join(lookup, (p["_pc"] == lookup["_c"]) & (p["_ps"] == lookup["_s"]), "left_semi")
    bad = p.join(pair_ok.select("product_id", "category", "sub_category"),
                 [p["product_id"].eqNullSafe(pair_ok["product_id"]), p["category"].eqNullSafe(pair_ok["category"]),
                  p["sub_category"].eqNullSafe(pair_ok["sub_category"])], "left_anti")
    known_sub = bad.join(subs, bad["_ps"] == subs["_sub"], "left").withColumn("_known", F.col("_sub").isNotNull())
    problem = F.when(F.col("_known"), "category mismatch").otherwise("unknown sub_category")
    return known_sub.select("product_id", "category", "sub_category", problem.alias("problem"))


def rejected_then_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Keys quarantined at some point that also ended up in silver."""
    source = RetailSource(spark, folder)
    rejected = silver.all_survivors(source).filter(~is_valid())
    first = keep_first(rejected, ["row_id"], [F.col("file_time").asc_nulls_last(), F.col("file_name").asc_nulls_last()])
    accepted = silver.first_accepted(silver.all_survivors(source)).select("row_id", F.col("file_name").alias("accepted_from"))
    return first.select("row_id", F.col(REASON).alias("first_reason"), F.col("file_name").alias("rejected_in")).join(
        accepted, "row_id"
    )


def repeated_copies_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: exact repeated rows, and keys with two or more different rows."""
    lines = _all_lines(RetailSource(spark, folder))
    per_key = lines.groupBy("file_name", "row_id").agg(
        line_count().alias("_rows"), _distinct_rows(FACT_COLUMNS).alias("_versions")
    )
    return per_key.groupBy("file_name").agg(
        (F.sum("_rows") - F.sum("_versions")).cast("long").alias("exact_repeats"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_keys"),
    )


def region_lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw region text of the locations, its normalised form and lookup market."""
    source = RetailSource(spark, folder)
    texts = source.table("store_locations").groupBy(F.col("region").alias("region_text")).agg(
        F.count_distinct("location_id").alias("locations")
    ).withColumn("normalised", title_case("region_text"))
    lookup = broadcast_if_bounded(
        source.table("region_markets").select(title_case("region").alias("_r"), F.col("market").alias("lookup_market"))
    )
    joined = texts.join(lookup, texts["normalised"] == lookup["_r"], "left")
    return joined.select("region_text", "normalised", "lookup_market", "locations")


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows per rule, for the base extract and for the daily files."""
    rejected = silver.all_survivors(RetailSource(spark, folder)).filter(~is_valid())
    src = F.when(F.col(silver.BATCH).isNull(), "base").otherwise("daily")
    per = rejected.groupBy(src.alias("source"), F.col(REASON).alias("rejection_reason")).agg(line_count().alias("rows"))
    # One row per (source, reason): a handful of rows.
    total = F.sum("rows").over(Window.partitionBy("source"))
    return per.withColumn("share", F.col("rows") / total)


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct date text in the fact and the date it parses to, if any."""
    lines = _all_lines(RetailSource(spark, folder))
    texts = lines.select(F.explode(F.array("order_date", "ship_date")).alias("date_text")).filter(
        F.col("date_text").isNotNull()
    )
    return texts.groupBy("date_text").agg(line_count().alias("occurrences")).select(
        "date_text", parse_day_month_year("date_text").alias("parsed"), "occurrences"
    )


def region_join(silver_df: DataFrame, regions: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Left-join silver lines to the region lookup after normalising its region
    text like silver's; the lookup's market is ``region_market``.

    ``broadcast=True`` hints the lookup, ``False`` forces a sort-merge join,
    ``None`` broadcasts only after proving the lookup small.
    """
    lookup = regions.select(title_case("region").alias("region"), F.col("market").alias("region_market"))
    if broadcast is True:
        lookup = F.broadcast(lookup)
    elif broadcast is False:
        lookup = lookup.hint("merge")
    else:
        lookup = broadcast_if_bounded(lookup)
    return silver_df.join(lookup, "region", "left")


def silver_region_market(spark: SparkSession, folder: str, broadcast: bool | None = None) -> DataFrame:
    """Each final silver line with its own market and the region lookup's market."""
    source = RetailSource(spark, folder)
    joined = region_join(silver_table(spark, folder), source.table("region_markets"), broadcast)
    return joined.select("row_id", "region", "market", "region_market")


def ship_mode_code_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw ship mode text of the fact, its code (trimmed, case ignored) and lines."""
    source = RetailSource(spark, folder)
    per = _all_lines(source).groupBy(F.col("ship_mode").alias("ship_mode_text")).agg(line_count().alias("lines"))
    codes = broadcast_if_bounded(
        source.table("ship_mode_codes").select(F.lower(trim_spaces("ship_mode")).alias("_m"), "ship_mode_id")
    )
    joined = per.join(codes, F.lower(trim_spaces("ship_mode_text")) == codes["_m"], "left")
    return joined.select("ship_mode_text", "ship_mode_id", "lines")


def silver_with_region_market(spark: SparkSession, folder: str) -> DataFrame:
    """Final silver with the region lookup's market, the planner choosing the
    join (the lookup is broadcast once proven small)."""
    source = RetailSource(spark, folder)
    return region_join(silver_table(spark, folder), source.table("region_markets"))


def silver_with_region_market_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows with the lookup broadcast by hint: no shuffle of silver."""
    source = RetailSource(spark, folder)
    return region_join(silver_table(spark, folder), source.table("region_markets"), broadcast=True)
