"""The daily files as a Structured Streaming file source.

Daily files land in a folder; a file stream picks them up in arrival order
and each micro-batch is loaded with the same insert-only merge as a batch
load (``RetailLakehouse.merge_daily``). The stream's checkpoint records which
files were consumed, and the merge is keyed, so a restarted stream neither
loses nor repeats a file: a micro-batch replayed after a crash inserts nothing
twice. A micro-batch may hold several files; the merge loads them in landing
order, so the tables do not depend on how files are grouped into triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.quality import REASON, is_valid
from strata.functions.money import round_money
from strata.plans.lakehouse import RetailLakehouse
from strata.sources.schemas import ORDER_LINE

MONITOR = "rejection_monitor"
REVENUE = "daily_revenue"


def daily_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Order lines of the files landing in ``landing`` (Parquet), read with the
    declared schema, oldest file first."""
    reader = spark.readStream.schema(ORDER_LINE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def record_rejections(lakehouse: RetailLakehouse) -> None:
    """Append, per file of the latest load, its rejected survivors by reason;
    a file already recorded is skipped, so a replayed micro-batch adds nothing."""
    counts = (
        lakehouse.last_survivors()
        .filter(~is_valid())
        .groupBy("file_name", F.col(REASON).alias("rejection_reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if lakehouse.store.exists(MONITOR):
        done = lakehouse.store.read(MONITOR).select("file_name").distinct()
        counts = counts.join(done, "file_name", "left_anti")
    lakehouse.store.append(MONITOR, counts.coalesce(1))


def ingest_daily_files(
    lakehouse: RetailLakehouse,
    landing: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> StreamingQuery:
    """Consume every file now in ``landing`` into silver and quarantine, one
    micro-batch per ``max_files_per_trigger`` files, then stop. Run it again
    (same ``checkpoint``) to pick up files that landed since."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        if lakehouse.merge_daily(batch):
            record_rejections(lakehouse)
            if lakehouse.maintain_gold:
                lakehouse.store.replace(REVENUE, _revenue_so_far(lakehouse))

    stream = daily_file_stream(lakehouse.spark, landing, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def rejection_monitor(lakehouse: RetailLakehouse) -> DataFrame:
    """Rejected lines per (daily file, reason) recorded so far."""
    return lakehouse.store.read(MONITOR)


def daily_revenue(lakehouse: RetailLakehouse) -> DataFrame:
    """Revenue and lines per order date over the rows the daily loads inserted, a
    table that every trigger updates (late lines update old dates)."""
    return lakehouse.store.read(REVENUE)


def _revenue_so_far(lakehouse: RetailLakehouse) -> DataFrame:
    partials = lakehouse.store.read("gold_partials").filter(
        (F.col("gold") == "gold_sales_daily") & (F.col("origin") == "daily")
    )
    return partials.groupBy("date").agg(
        round_money(F.sum("revenue")).alias("revenue"), F.sum("lines").cast("long").alias("lines")
    )
