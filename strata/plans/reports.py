"""Business reports over final silver (after the base build and every daily file).

Each report is a function of a session and a landing folder; it reads the
stored final silver of that folder (built once per session, see
``strata.plans.catalog``) and aggregates it.
Revenue is the exact decimal sum of ``sales`` rounded once to cents, halves
away from zero, unless a report says it is unrounded. NULL grouping keys form
groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import end_of_day_micros
from strata.functions.money import as_double, exact_sum, money_sum, round_money
from strata.functions.text import month_label, title_case, trim_spaces
from strata.operators import baskets as basket_ops
from strata.operators.aggregate import distinct_count, line_count, revenue_by
from strata.operators.conform import PRODUCTS
from strata.operators.history import as_of, scd2_versions
from strata.operators.joins import broadcast_if_bounded
from strata.operators.models import delay_regression, kmeans_clusters, linear_trend_forecast, month_index
from strata.operators.ranking import equal_buckets, global_rank, top_n, top_per_group
from strata.operators.recommend import recommend
from strata.operators.sketches import approx_distinct, approx_quantiles, stratified_sample
from strata.operators.timeseries import gap_filled_daily, trailing, trend
from strata.plans.catalog import silver_table
from strata.plans.source import RetailSource
from strata.session import checkpointed, run_folder
from strata.plans.store import TableStore
from strata.sources.schemas import SILVER_COLUMNS


def final_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver after the base build and every daily file."""
    return silver_table(spark, folder)


def _name_order(col: str):
    return F.col(col).asc_nulls_last()


# ------------------------------------------------------------ revenue tables
def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded revenue per order month (``yyyy-MM``)."""
    fs = final_silver(spark, folder)
    return revenue_by(fs, [month_label("order_date").alias("the_month")], rounded=False)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, the previous month present, the change and the running
    total; exact until each value is rounded, in month order."""
    fs = final_silver(spark, folder)
    monthly = fs.groupBy(month_label("order_date").alias("the_month")).agg(exact_sum("sales").alias("rev"))
    t = trend(monthly, "the_month", "rev")
    return t.select(
        "the_month",
        round_money("_value").alias("monthly_revenue"),
        round_money("_prev").alias("previous_month_revenue"),
        round_money("_change").alias("month_change"),
        round_money("_running").alias("running_total"),
    ).orderBy("the_month")


def top_products(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest rounded revenue."""
    by_name = revenue_by(final_silver(spark, folder), ["product_name"])
    top = top_n(by_name, [F.desc("revenue"), _name_order("product_name")], n)
    return top.select(F.col("rank").cast("int"), "product_name", "revenue").orderBy("rank")


def top_region(spark: SparkSession, folder: str) -> DataFrame:
    """The region with the highest rounded revenue (NULL region loses ties)."""
    by_region = revenue_by(final_silver(spark, folder), ["region"])
    return by_region.orderBy(F.desc("revenue"), _name_order("region")).limit(1)


def region_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded revenue per (region, product name)."""
    return revenue_by(final_silver(spark, folder), ["region", "product_name"], rounded=False)


def top_product_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the product name with the highest unrounded revenue."""
    fs = final_silver(spark, folder)
    pairs = fs.groupBy("region", "product_name").agg(exact_sum("sales").alias("rev"))
    best = top_per_group(pairs, ["region"], [F.desc("rev"), _name_order("product_name")], 1)
    return best.select("region", "product_name", round_money("rev").alias("revenue")).orderBy(
        F.desc("revenue"), _name_order("region")
    )


def revenue_by_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct orders and lines per customer id."""
    return revenue_by(
        final_silver(spark, folder),
        ["customer_id"],
        extra=[distinct_count("order_id").alias("orders"), line_count().alias("lines")],
    )


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, distinct customers and distinct orders per standardised segment."""
    return revenue_by(
        final_silver(spark, folder),
        ["segment"],
        extra=[distinct_count("customer_id").alias("customers"), distinct_count("order_id").alias("orders")],
    )


def revenue_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per location market and its share of all revenue (unrounded)."""
    per = final_silver(spark, folder).groupBy("market").agg(exact_sum("sales").alias("rev"))
    # One row per market: a window over all of them is small.
    total = F.sum("rev").over(Window.partitionBy())
    return per.select(
        "market",
        round_money("rev").alias("revenue"),
        (as_double("rev") / as_double(total)).alias("share"),
    )


def revenue_rollup_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by (market, country), by market and in total, labelled by level."""
    fs = final_silver(spark, folder)
    rolled = fs.rollup("market", "country").agg(
        money_sum("sales").alias("revenue"), line_count().alias("lines"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "country").when(F.col("_g") == 1, "market").otherwise("total")
    return rolled.select(level.alias("level"), "market", "country", "revenue", "lines")


def revenue_cube_category_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue for every (category, segment) grouping set, flagged by what it sums over."""
    fs = final_silver(spark, folder)
    cube = fs.cube("category", "segment").agg(
        money_sum("sales").alias("revenue"),
        F.grouping("category").alias("_gc"),
        F.grouping("segment").alias("_gs"),
    )
    return cube.select(
        "category",
        "segment",
        (F.col("_gc") == 1).alias("all_categories"),
        (F.col("_gs") == 1).alias("all_segments"),
        "revenue",
    )


PRIORITIES = ["low", "medium", "high", "critical"]


def ship_mode_priority_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts per ship mode (trimmed, lower case) and order priority."""
    fs = final_silver(spark, folder)
    priority = F.lower(trim_spaces("order_priority"))
    counts = [F.count_if(priority == p).alias(p) for p in PRIORITIES]
    other = F.count_if(priority.isNull() | ~priority.isin(PRIORITIES)).alias("other")
    return fs.groupBy(F.lower(trim_spaces("ship_mode")).alias("ship_mode")).agg(*counts, other)


def shipping_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per ship mode: mean, maximum, same-day share."""
    fs = final_silver(spark, folder).withColumn("_delay", F.datediff("ship_date", "order_date"))
    return fs.groupBy(F.lower(trim_spaces("ship_mode")).alias("ship_mode")).agg(
        line_count().alias("lines"),
        F.avg("_delay").alias("avg_delay"),
        F.max("_delay").cast("int").alias("max_delay"),
        (F.count_if(F.col("_delay") == 0) / line_count()).alias("same_day_share"),
    )


def profit_margin_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit and margin per (category, sub-category)."""
    per = final_silver(spark, folder).groupBy("category", "sub_category").agg(
        exact_sum("sales").alias("_s"), exact_sum("profit").alias("_p")
    )
    return per.select(
        "category",
        "sub_category",
        round_money("_s").alias("revenue"),
        round_money("_p").alias("profit"),
        F.when(F.col("_s") != 0, as_double("_p") / as_double("_s")).alias("margin"),
    )


def discount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, revenue, profit and loss-making lines per discount level."""
    per = final_silver(spark, folder).groupBy("discount").agg(
        line_count().alias("lines"),
        exact_sum("sales").alias("_s"),
        exact_sum("profit").alias("_p"),
        F.count_if(F.col("profit") < 0).alias("loss_lines"),
    )
    return per.select(
        "discount",
        "lines",
        round_money("_s").alias("revenue"),
        round_money("_p").alias("profit"),
        "loss_lines",
    )


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: lines, units, revenue, customers and dates."""
    fs = final_silver(spark, folder).filter(F.col("order_id").isNotNull())
    return fs.groupBy("order_id").agg(
        line_count().alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        money_sum("sales").alias("revenue"),
        distinct_count("customer_id").alias("customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("ship_date").alias("last_ship_date"),
    )


# ---------------------------------------------------------------- customers
def _customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return final_silver(spark, folder).filter(F.col("customer_id").isNotNull())


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency (days before the last order date in silver), frequency
    (distinct orders) and monetary value (revenue) per customer id."""
    fs = final_silver(spark, folder)
    reference_day = fs.agg(F.max("order_date")).first()[0]
    per = fs.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        distinct_count("order_id").alias("frequency"),
        money_sum("sales").alias("monetary"),
    )
    return per.select(
        "customer_id",
        "last_order_date",
        F.datediff(F.lit(reference_day), "last_order_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """1-5 quintile scores of recency, frequency and monetary value."""
    rfm = checkpointed(customer_rfm(spark, folder))
    n = rfm.count()
    total = F.lit(n)
    r = global_rank(rfm.select("customer_id", "recency_days"), [F.desc("recency_days"), F.asc("customer_id")], "_r")
    f = global_rank(rfm.select("customer_id", "frequency"), [F.asc("frequency"), F.asc("customer_id")], "_f")
    m = global_rank(rfm.select("customer_id", "monetary"), [F.asc("monetary"), F.asc("customer_id")], "_m")
    scored = (
        r.select("customer_id", equal_buckets(F.col("_r"), total, 5).alias("r_score"))
        .join(f.select("customer_id", equal_buckets(F.col("_f"), total, 5).alias("f_score")), "customer_id")
        .join(m.select("customer_id", equal_buckets(F.col("_m"), total, 5).alias("m_score")), "customer_id")
    )
    return scored.withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    )


def _first_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(month_index(F.min("order_date")).alias("_first"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase-month cohort active N months later."""
    lines = _customer_lines(spark, folder)
    active = lines.select("customer_id", month_index(F.col("order_date")).alias("_m")).distinct()
    firsts = _first_month(lines)
    tagged = active.join(firsts, "customer_id").withColumn("months_since", (F.col("_m") - F.col("_first")).cast("int"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1)
    per = tagged.groupBy(cohort.alias("cohort"), "months_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = firsts.groupBy(cohort.alias("cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    return per.join(sizes, "cohort").select(
        "cohort", "months_since", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def customer_reorder_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and longest gap between a customer's consecutive order dates."""
    days = _customer_lines(spark, folder).select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return (
        gaps.groupBy("customer_id")
        .agg(line_count().alias("order_days"), F.avg("_gap").alias("avg_gap"), F.max("_gap").cast("int").alias("max_gap"))
        .filter(F.col("order_days") >= 2)
    )


def new_vs_returning_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's customers and revenue split into first-time and returning."""
    lines = _customer_lines(spark, folder).withColumn("_m", month_index(F.col("order_date")))
    per = lines.groupBy("customer_id", "_m").agg(exact_sum("sales").alias("_rev"))
    tagged = per.join(_first_month(lines), "customer_id").withColumn("_new", F.col("_m") == F.col("_first"))
    out = tagged.groupBy("_m").agg(
        F.count_if(F.col("_new")).alias("new_customers"),
        F.count_if(~F.col("_new")).alias("returning_customers"),
        round_money(F.coalesce(F.sum(F.when(F.col("_new"), F.col("_rev"))), F.lit(0))).alias("new_revenue"),
        round_money(F.coalesce(F.sum(F.when(~F.col("_new"), F.col("_rev"))), F.lit(0))).alias("returning_revenue"),
    )
    return out.select(
        F.format_string("%04d-%02d", F.floor(F.col("_m") / 12), F.col("_m") % 12 + 1).alias("the_month"),
        "new_customers",
        "returning_customers",
        "new_revenue",
        "returning_revenue",
    )


def pareto_customers(spark: SparkSession, folder: str, share: float = 0.8) -> DataFrame:
    """The fewest top customers whose revenue reaches ``share`` of the total."""
    per = _customer_lines(spark, folder).groupBy("customer_id").agg(exact_sum("sales").alias("_rev"))
    per = checkpointed(per.fillna(0, ["_rev"]))
    total = per.agg(F.sum("_rev")).first()[0]
    ranked = global_rank(per, [F.desc("_rev"), F.asc("customer_id")], "rank", running_sum="_rev", running="_run")
    cum = as_double("_run") / F.lit(float(total))
    before = as_double(F.col("_run") - F.col("_rev")) / F.lit(float(total))
    return ranked.filter(before < share).select(
        F.col("rank").cast("long"), "customer_id", round_money("_rev").alias("revenue"), cum.alias("cumulative_share")
    )


def top_customers_per_segment(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers of each standardised segment."""
    per = _customer_lines(spark, folder).groupBy("segment", "customer_id").agg(exact_sum("sales").alias("_rev"))
    top = top_per_group(per, ["segment"], [F.desc_nulls_last("_rev"), F.asc("customer_id")], n)
    return top.select("segment", F.col("rank").cast("int"), "customer_id", round_money("_rev").alias("revenue"))


# ------------------------------------------------------------ daily series
def _daily(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded revenue and lines per order date, every calendar day present."""
    per = final_silver(spark, folder).groupBy(F.col("order_date").alias("date")).agg(
        exact_sum("sales").alias("_rev"), line_count().alias("lines")
    )
    return gap_filled_daily(per, "date", {"_rev": F.lit(0).cast("decimal(38,6)"), "lines": F.lit(0).cast("long")})


def daily_revenue_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines for every day between the first and last order date."""
    return _daily(spark, folder).select("date", round_money("_rev").alias("revenue"), "lines")


def moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day trailing mean of daily revenue, empty days counting as zero."""
    w = trailing("date", 6)
    return _daily(spark, folder).select(
        "date",
        as_double(F.avg("_rev").over(w)).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


def revenue_anomaly_days(spark: SparkSession, folder: str, window_days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue is more than ``threshold`` standard deviations from
    the mean of the ``window_days`` days before them."""
    w = trailing("date", window_days, -1)
    d = _daily(spark, folder).withColumn("_r", as_double("_rev"))
    stats = d.select(
        "date",
        F.col("_r").alias("revenue"),
        F.avg("_r").over(w).alias("trailing_mean"),
        F.stddev_pop("_r").over(w).alias("trailing_std"),
        F.count(F.lit(1)).over(w).alias("_n"),
    ).filter(F.col("_n") == window_days)
    z = F.when(F.col("trailing_std") != 0, (F.col("revenue") - F.col("trailing_mean")) / F.col("trailing_std"))
    return stats.withColumn("z", z).filter(F.abs("z") > threshold).drop("_n")


def yoy_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    fs = final_silver(spark, folder)
    monthly = fs.groupBy(month_index(F.col("order_date")).alias("_m")).agg(exact_sum("sales").alias("_rev"))
    prior = monthly.select((F.col("_m") + 12).alias("_m"), F.col("_rev").alias("_prior"))
    joined = monthly.join(prior, "_m", "left")
    growth = F.when(F.col("_prior") != 0, as_double("_rev") / as_double("_prior") - 1)
    return joined.select(
        F.format_string("%04d-%02d", F.floor(F.col("_m") / 12), F.col("_m") % 12 + 1).alias("the_month"),
        round_money("_rev").alias("revenue"),
        round_money("_prior").alias("prior_year_revenue"),
        growth.alias("growth"),
    )


# ---------------------------------------------------------------- estimates
def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per order date (HyperLogLog++), exact lines."""
    return final_silver(spark, folder).groupBy(F.col("order_date").alias("date")).agg(
        approx_distinct("customer_id", 0.01).alias("customers_estimate"), line_count().alias("lines")
    )


def approx_sales_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales per category."""
    q = approx_quantiles("sales", [0.5, 0.9, 0.99])
    per = final_silver(spark, folder).groupBy("category").agg(line_count().alias("lines"), q.alias("_q"))
    return per.select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all silver lines. Counts come from a
    grouped count (combined map-side before the shuffle), so they are exact,
    which is within any estimate's tolerance."""
    fs = final_silver(spark, folder)
    counts = checkpointed(fs.groupBy("product_id").agg(line_count().alias("lines_estimate")))
    n = counts.agg(F.sum("lines_estimate")).first()[0] or 0
    return counts.filter(F.col("product_id").isNotNull() & (F.col("lines_estimate") >= F.lit(share * n))).select(
        "product_id", "lines_estimate", (F.col("lines_estimate") / F.lit(n)).alias("share_estimate")
    )


def stratified_region_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible ~``fraction`` sample of silver lines from every region."""
    fs = final_silver(spark, folder)
    return stratified_sample(fs, ["region"], ["row_id"], fraction, seed).select(*SILVER_COLUMNS)


# -------------------------------------------------------------- history
def _customer_events(source: RetailSource) -> DataFrame:
    accounts = source.table("customer_accounts").select(
        "customer_id", trim_spaces("customer_name").alias("customer_name"), title_case("segment").alias("segment"),
        F.col("created_at").alias("at"),
    )
    updates = source.table("account_updates").select(
        "customer_id", trim_spaces("customer_name").alias("customer_name"), title_case("segment").alias("segment"),
        F.col("changed_at").alias("at"),
    )
    return accounts.unionByName(updates).filter(F.col("customer_id").isNotNull())


def customer_versions(source: RetailSource) -> DataFrame:
    return scd2_versions(_customer_events(source), "customer_id", "at", ["customer_name", "segment"])


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of each customer's name and segment; written as a table."""
    store = TableStore(spark, run_folder(spark, "history"))
    store.replace("customer_history", customer_versions(RetailSource(spark, folder)))
    return store.read("customer_history")


def point_in_time_segment_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per segment using each customer's segment in force on the order date."""
    source = RetailSource(spark, folder)
    fs = final_silver(spark, folder)
    # One row per (customer, order date) before the lookup: the join sees
    # distinct days, not lines, however many lines a hot customer has.
    per_day = fs.groupBy("customer_id", "order_date").agg(exact_sum("sales").alias("_rev"), line_count().alias("_lines"))
    point = F.timestamp_micros(end_of_day_micros("order_date") - 1)
    tagged = as_of(per_day, customer_versions(source), "customer_id", point, ["segment"])
    return tagged.groupBy("segment").agg(round_money(F.sum("_rev")).alias("revenue"), F.sum("_lines").cast("long").alias("lines"))


# -------------------------------------------------------------- baskets
def _baskets(spark: SparkSession, folder: str):
    fs = final_silver(spark, folder)
    b = checkpointed(basket_ops.baskets(fs))
    return b, b.count()


def frequent_itemsets(spark: SparkSession, folder: str, min_support: float = 0.002) -> DataFrame:
    """Every product set in at least ``min_support`` of orders."""
    b, n = _baskets(spark, folder)
    model = basket_ops.fit(b, min_support * n, n)
    return basket_ops.itemsets(model, min_support * n, n)


def association_rules(spark: SparkSession, folder: str, min_support: float = 0.002, min_confidence: float = 0.3) -> DataFrame:
    """Rules "orders with these products also contain that product"."""
    b, n = _baskets(spark, folder)
    model = basket_ops.fit(b, min_support * n, n, min_confidence)
    sets = basket_ops.itemsets(model, min_support * n, n)
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence",
        "lift",
    ).filter(F.col("confidence") >= F.lit(min_confidence))
    whole = sets.select(F.col("items").alias("_x"), F.col("orders"))
    with_x = rules.withColumn("_x", F.array_sort(F.concat("antecedent", F.array("consequent"))))
    return with_x.join(whole, "_x").select("antecedent", "consequent", "orders", "confidence", "lift")


def product_pair_affinity(spark: SparkSession, folder: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with lift."""
    b, n = _baskets(spark, folder)
    found = basket_ops.pair_counts(b, min_orders)
    support = F.col("baskets") / F.lit(n)
    by_chance = (F.col("baskets_a") / F.lit(n)) * (F.col("baskets_b") / F.lit(n))
    return found.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders"),
        support.alias("support"), (support / by_chance).alias("lift"),
    )


# --------------------------------------------------------------- models
def product_recommendations(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Up to ``n`` products for every customer, accounts without orders included, that the
    customer has not bought yet; each product with its name."""
    fs = final_silver(spark, folder)
    bought = fs.groupBy("customer_id", "product_id").agg(F.count_distinct("order_id").alias("times"))
    source = RetailSource(spark, folder)
    found = recommend(bought, source.table("customer_accounts"), n)
    names = PRODUCTS.one_per_key(source.table("product_catalog")).select("product_id", "product_name")
    return found.join(broadcast_if_bounded(names), "product_id", "left").select(
        "customer_id", "rank", "product_id", "product_name", "score", "learned_from"
    )


def customer_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Customers grouped into ``k`` behaviour clusters by k-means on
    log-scaled recency, frequency and monetary value."""
    rfm = customer_rfm(spark, folder).withColumns(
        {
            "_r": F.log1p(F.col("recency_days").cast("double")),
            "_f": F.log1p(F.col("frequency").cast("double")),
            "_m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
        }
    )
    clustered = kmeans_clusters(rfm, ["_r", "_f", "_m"], k=k)
    return clustered.select("customer_id", "recency_days", "frequency", "monetary", F.col("cluster").cast("int"))


def monthly_revenue_forecast(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Revenue forecast per market for the next ``horizon`` months: a linear
    trend times a calendar-month seasonal index, fitted on monthly history."""
    fs = final_silver(spark, folder)
    monthly = fs.groupBy("market", month_index(F.col("order_date")).alias("_t")).agg(as_double(exact_sum("sales")).alias("_rev"))
    fc = linear_trend_forecast(monthly, "market", "_t", "_rev", horizon)
    return fc.select(
        "market",
        F.format_string("%04d-%02d", F.floor(F.col("_t") / 12), F.col("_t") % 12 + 1).alias("the_month"),
        F.col("step").cast("int").alias("months_ahead"),
        round_money(F.col("forecast").cast("decimal(38,6)")).alias("forecast_revenue"),
        round_money(F.col("trend").cast("decimal(38,6)")).alias("trend_revenue"),
        "seasonal_index",
        F.col("history_months").cast("long"),
    )


def ship_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted days from order to shipment for each (ship mode, priority,
    region, season) seen, from a regression trained on 80% of silver; also
    reports the held-out RMSE against predicting the mean."""
    fs = final_silver(spark, folder)
    season = F.when(F.month("order_date").isin(12, 1, 2), "winter").when(
        F.month("order_date").isin(3, 4, 5), "spring").when(F.month("order_date").isin(6, 7, 8), "summer").otherwise("autumn")
    data = fs.select(
        "row_id",
        F.lower(trim_spaces("ship_mode")).alias("ship_mode"),
        F.lower(trim_spaces("order_priority")).alias("priority"),
        "region",
        season.alias("season"),
        F.datediff("ship_date", "order_date").cast("double").alias("delay"),
    )
    cats = ["ship_mode", "priority", "region", "season"]
    model, _, rmse, base = delay_regression(data, cats, "delay", "row_id")
    combos = data.fillna({c: "(none)" for c in cats}).groupBy(*cats).agg(
        line_count().alias("lines"), F.avg("delay").alias("observed_avg_delay")
    )
    scored = model.transform(combos)
    return scored.select(
        *cats,
        "lines",
        "observed_avg_delay",
        F.col("prediction").alias("predicted_delay"),
        F.lit(rmse).alias("holdout_rmse"),
        F.lit(base).alias("baseline_rmse"),
    )
