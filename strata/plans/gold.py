"""The four gold tables: full rebuilds from silver."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import exact_sum, round_money
from strata.operators.aggregate import distinct_count, revenue_by


def sales_daily(silver: DataFrame) -> DataFrame:
    """Revenue per order date; days without sales are absent."""
    return revenue_by(silver, [F.col("order_date").alias("date")])


def sales_region(silver: DataFrame) -> DataFrame:
    """Revenue per standardised region; lines without a region form one group."""
    return revenue_by(silver, ["region"])


def sales_category(silver: DataFrame) -> DataFrame:
    """Revenue per product category (trimmed, case kept)."""
    return revenue_by(silver, ["category"])


def customer_metrics(silver: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer name as stored: ids sharing a
    name are one customer here."""
    return revenue_by(
        silver, [F.col("customer_name").alias("customer")], extra=[distinct_count("order_id").alias("orders")]
    )


def sorted_report(table: DataFrame, key: str) -> DataFrame:
    """A gold table listed by revenue, highest first (ties by ``key``, NULL last)."""
    return table.orderBy(F.desc("revenue"), F.col(key).asc_nulls_last())


GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "gold_sales_daily": sales_daily,
    "gold_sales_region": sales_region,
    "gold_sales_category": sales_category,
    "gold_customer_metrics": customer_metrics,
}


def gold_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per gold table: its row count and the sum of its (rounded) revenue."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("revenue").cast("decimal(38,2)")).cast("double").alias("revenue_total"))
        .select(F.lit(name).alias("gold_table"), "rows", "revenue_total")
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ incremental
# Gold kept current by folding in only newly inserted silver rows. Each fold
# appends partial aggregates (exact, unrounded) per source file to one small
# table; the gold tables are sums over it, rounded once when read. An order is
# counted once, with the file that brings it first, so counts add up as revenue
# does. A file is folded at most once, so replaying it changes nothing.
PARTIALS = "gold_partials"
PARTIAL_COLUMNS = ["gold", "origin", "file_name", "date", "key", "revenue", "lines", "orders"]


def customer_orders(rows: DataFrame) -> DataFrame:
    """(key, order_id, file_name) of some silver rows; ``key`` is the customer's name."""
    return rows.filter("order_id is not null").select(F.col("customer_name").alias("key"), "order_id", "file_name")


def partials_of(rows: DataFrame, origin: str, orders: DataFrame) -> DataFrame:
    """Partial aggregates of some silver rows, per source file, for every gold table.
    ``orders`` holds each of their ``customer_orders`` that gold does not count yet, once."""

    def per(gold_name: str, date_col, key_col) -> DataFrame:
        return rows.groupBy("file_name", date_col.alias("date"), key_col.alias("key")).agg(
            exact_sum("sales").cast("decimal(38,6)").alias("revenue"), F.count(F.lit(1)).alias("lines")
        ).select(
            F.lit(gold_name).alias("gold"), F.lit(origin).alias("origin"), "file_name", "date", "key",
            "revenue", "lines", F.lit(None).cast("long").alias("orders"),
        )

    no_date, no_key = F.lit(None).cast("date"), F.lit(None).cast("string")
    counted = orders.groupBy("file_name", "key").agg(F.count(F.lit(1)).alias("orders")).select(
        F.lit("gold_customer_metrics").alias("gold"), F.lit(origin).alias("origin"), "file_name", no_date.alias("date"), "key",
        F.lit(None).cast("decimal(38,6)").alias("revenue"), F.lit(None).cast("long").alias("lines"), "orders",
    )
    parts = [
        per("gold_sales_daily", F.col("order_date"), no_key),
        per("gold_sales_region", no_date, F.col("region")),
        per("gold_sales_category", no_date, F.col("category")),
        per("gold_customer_metrics", no_date, F.col("customer_name")),
        counted,
    ]
    return reduce(DataFrame.unionByName, parts)


def gold_from_partials(partials: DataFrame) -> dict[str, DataFrame]:
    """The four gold tables as sums of the partials, rounded once."""

    def total(gold_name: str, key: str, alias: str, *extra: Column) -> DataFrame:
        return (
            partials.filter(F.col("gold") == gold_name)
            .groupBy(F.col(key).alias(alias))
            .agg(round_money(F.sum("revenue")).alias("revenue"), *extra)
        )

    return {
        "gold_sales_daily": total("gold_sales_daily", "date", "date"),
        "gold_sales_region": total("gold_sales_region", "key", "region"),
        "gold_sales_category": total("gold_sales_category", "key", "category"),
        "gold_customer_metrics": total("gold_customer_metrics", "key", "customer", F.coalesce(F.sum("orders"), F.lit(0)).alias("orders")),
    }
