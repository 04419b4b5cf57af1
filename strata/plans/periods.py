"""Exact distinct customers of any period, from one small summary per day.

Customers are numbered once, and a day's summary holds one bit for each customer who
bought on it. Joining days is an OR of their bits, so nobody counts twice and nothing is
estimated. As bits may overlap, two spans of 2, 4, 8, ... days cover every period; those
spans are made from the daily summaries by doubling, so a year costs no more than a week.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import month_label
from strata.operators.joins import broadcast_if_bounded
from strata.operators.ranking import global_rank
from strata.plans.catalog import silver_table
from strata.plans.store import TableStore
from strata.session import run_folder, stored

NUMBERS = "customer_numbers"
SUMMARIES = "customers_by_day"
DEFAULT_DAYS = (7, 30, 90, 365)
#: A folder holds the summaries of one month, so that few files hold them all.
DAY_BITS = "order_date date, bucket long, bits binary, order_month string"


def _number_customers(store: TableStore, lines: DataFrame) -> None:
    """Give customers without a number the next free ones; numbers never change."""
    seen = lines.select("customer_id").filter("customer_id is not null").distinct()
    taken = 0
    if store.exists(NUMBERS):
        numbers = store.read(NUMBERS)
        taken = numbers.agg(F.max("number")).first()[0] or 0
        seen = seen.join(numbers, "customer_id", "left_anti")
    new = global_rank(seen, [F.col("customer_id")], rank="place").select("customer_id", (F.col("place") + taken).cast("long").alias("number"))
    store.append(NUMBERS, stored(new))


def summarise(store: TableStore, lines: DataFrame) -> None:
    """Add silver lines to the summaries of their order dates; other days stay as they are.
    Adding the same lines again changes nothing."""
    _number_customers(store, lines)
    bought = lines.select("order_date", "customer_id").filter("order_date is not null").distinct()
    days = bought.join(broadcast_if_bounded(store.read(NUMBERS)), "customer_id")
    bits = days.groupBy("order_date", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    )
    bits = stored(bits.withColumn("order_month", month_label("order_date")))
    if store.exists(SUMMARIES):
        touched = F.broadcast(bits.select("order_month").distinct())
        known = daily_summaries(store).join(touched, "order_month", "left_semi")
        both = bits.unionByName(known).groupBy("order_month", "order_date", "bucket")
        bits = stored(both.agg(F.bitmap_or_agg("bits").alias("bits")))
    store.replace_partitions(SUMMARIES, bits.select("order_date", "bucket", "bits", "order_month"), ["order_month"])


def daily_summaries(store: TableStore) -> DataFrame:
    """(order_date, bucket, bits, order_month), a few rows per order date."""
    return store.spark.read.schema(DAY_BITS).parquet(store.path(SUMMARIES))


def _spans(days: DataFrame, longest: int) -> DataFrame:
    """(level, first_day, bucket, bits) for every span of 2^level days up to ``longest``."""
    level = days.select(F.col("order_date").alias("first_day"), "bucket", "bits")
    levels = [level.withColumn("level", F.lit(0))]
    for power in range(1, longest.bit_length()):
        earlier = level.withColumn("first_day", F.date_sub("first_day", 1 << (power - 1)))
        level = stored(level.union(earlier).groupBy("first_day", "bucket").agg(F.bitmap_or_agg("bits").alias("bits")))
        levels.append(level.withColumn("level", F.lit(power)))
    return reduce(DataFrame.unionByName, levels)


def customers_in(days: DataFrame, periods: DataFrame) -> DataFrame:
    """(first_day, last_day, customers) for each distinct period, both days included."""
    periods = periods.select("first_day", "last_day").distinct()
    length = F.date_diff("last_day", "first_day") + 1
    longest = periods.agg(F.max(length)).first()[0] or 0
    level = F.floor(F.log2(length)).cast("int")
    # The first and the last 2^level days of a period meet or overlap.
    second = F.date_sub(F.date_add("last_day", 1), F.pow(F.lit(2), level).cast("int"))
    parts = periods.select("*", level.alias("level"), F.explode(F.array_distinct(F.array("first_day", second))).alias("_from"))
    spans = _spans(days, max(longest, 1)).withColumnRenamed("first_day", "_from")
    bits = parts.join(spans, ["level", "_from"]).groupBy("first_day", "last_day", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    counts = bits.groupBy("first_day", "last_day").agg(F.sum(F.bitmap_count("bits")).alias("customers"))
    return periods.join(counts, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def usual_periods(silver: DataFrame, lengths: tuple[int, ...] = DEFAULT_DAYS) -> DataFrame:
    """For every calendar day silver spans, the periods of the given lengths that end on it."""
    span = silver.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).filter("a is not null")
    last = span.select(F.explode(F.sequence("a", "b")).alias("last_day"))
    return last.select(F.explode(F.array(*(F.date_sub("last_day", n - 1) for n in lengths))).alias("first_day"), "last_day")


def customers_in_any_period(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Distinct customers of each period, counted from stored daily summaries of final silver."""
    silver = silver_table(spark, folder)
    store = TableStore(spark, run_folder(spark, "periods"))
    summarise(store, silver)
    return customers_in(daily_summaries(store), periods if periods is not None else usual_periods(silver))
