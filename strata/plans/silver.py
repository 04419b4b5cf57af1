"""Silver and quarantine as declarative plans over the raw tables.

``base_silver`` / ``base_quarantine`` are the initial build from the base
extract. ``final_silver`` / ``final_quarantine`` give the tables as they stand
after the base build and every daily file loaded in order, computed in one
pass instead of file by file:

* every source (the base extract, then each daily file) keeps one surviving
  copy per ``row_id`` (newest first, then smallest values);
* survivors are validated;
* silver holds, per ``row_id``, the valid survivor of the earliest source that
  had one (first write wins, as the insert-only merge does);
* quarantine holds every invalid survivor, once per (``row_id``, file).

The loop in ``strata.plans.lakehouse`` loads the same files one at a time and
must reach the same tables; tests compare the two.

Dimension joins run after deduplication, on one row per surviving line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.conform import (
    PreparedDimensions,
    StarDimensions,
    dedup_latest,
    enrich_lines,
    keep_first,
    standardise_fact,
)
from strata.operators.quality import REASON, classify, is_valid
from strata.plans.source import RetailSource
from strata.sources.schemas import FACT_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS

BATCH = "_batch"  # NULL for the base extract, else the daily file's name


def classified_survivors(lines: DataFrame, per_file: bool) -> DataFrame:
    """Standardised lines, one survivor per ``row_id`` (per file when
    ``per_file``), each with its ``rejection_reason`` (NULL when valid)."""
    std = standardise_fact(lines.select(*FACT_COLUMNS))
    std = std.withColumn(BATCH, F.col("file_name") if per_file else F.lit(None).cast("string"))
    survivors = dedup_latest(std, [BATCH, "row_id"], FACT_COLUMNS)
    return classify(survivors)


def survivors_of(base: DataFrame, daily: DataFrame) -> DataFrame:
    """Survivors of some base lines and of every daily file, classified."""
    std_base = standardise_fact(base.select(*FACT_COLUMNS)).withColumn(BATCH, F.lit(None).cast("string"))
    std_daily = standardise_fact(daily.select(*FACT_COLUMNS)).withColumn(BATCH, F.col("file_name"))
    survivors = dedup_latest(std_base.unionByName(std_daily), [BATCH, "row_id"], FACT_COLUMNS)
    return classify(survivors)


def all_survivors(source: RetailSource) -> DataFrame:
    """Survivors of the base extract and of every daily file, classified."""
    return survivors_of(source.base_lines(), source.daily_lines())


def load_order() -> list[Column]:
    """Sources in load order: the base extract, then files by landing time and name."""
    return [
        F.col(BATCH).isNotNull().asc(),
        F.col("file_time").asc_nulls_last(),
        F.col("file_name").asc_nulls_last(),
    ]


def first_accepted(survivors: DataFrame) -> DataFrame:
    """Per ``row_id``, the valid survivor of the earliest source."""
    return keep_first(survivors.filter(is_valid()), ["row_id"], load_order())


def first_accepted_of_stored(survivors: DataFrame) -> DataFrame:
    """``first_accepted`` for stored survivors, which are read more than once. The base
    extract loads first and has one survivor per key, so its lines stay where they are:
    only the daily lines and the base's keys are shuffled."""
    valid = survivors.filter(is_valid())
    base = valid.filter(F.col(BATCH).isNull())
    daily = keep_first(valid.filter(F.col(BATCH).isNotNull()), ["row_id"], load_order())
    taken = base.select(F.col("row_id").alias("_taken"))
    return base.unionByName(daily.join(taken, F.col("row_id").eqNullSafe(F.col("_taken")), "left_anti"))


def enrich(
    df: DataFrame,
    source: RetailSource,
    columns: list[str],
    dims: StarDimensions | PreparedDimensions | None = None,
) -> DataFrame:
    return enrich_lines(df, dims or source.dimensions()).select(*columns)


def base_survivors(source: RetailSource) -> DataFrame:
    return classified_survivors(source.base_lines(), per_file=False)


def base_silver(source: RetailSource) -> DataFrame:
    """Valid survivors of the base extract, enriched."""
    return enrich(base_survivors(source).filter(is_valid()), source, SILVER_COLUMNS)


def base_quarantine(source: RetailSource) -> DataFrame:
    """Invalid survivors of the base extract, enriched, with their reason."""
    return enrich(base_survivors(source).filter(~is_valid()), source, QUARANTINE_COLUMNS)


def final_silver(source: RetailSource) -> DataFrame:
    """Silver after the base build and every daily file, one row per ``row_id``."""
    return enrich(first_accepted(all_survivors(source)), source, SILVER_COLUMNS)


def final_quarantine(source: RetailSource) -> DataFrame:
    """Quarantine after the base build and every daily file: each invalid
    survivor once per (``row_id``, ``file_name``)."""
    return enrich(all_survivors(source).filter(~is_valid()), source, QUARANTINE_COLUMNS)


def batch_survivors(
    source: RetailSource,
    daily: DataFrame,
    dims: StarDimensions | PreparedDimensions | None = None,
) -> DataFrame:
    """Classified, enriched survivors of some daily lines (one per file and key),
    keeping ``_batch`` (so several files can be merged in load order)."""
    survivors = classified_survivors(daily, per_file=True)
    return enrich_lines(survivors, dims or source.dimensions()).select(
        *SILVER_COLUMNS, REASON, BATCH
    )


def batch_metrics(source: RetailSource, final: DataFrame, base_rows: int | Column) -> DataFrame:
    """Per daily file, as if files were loaded one at a time in load order:
    raw rows, survivors, valid and invalid survivors, keys inserted into silver
    and silver's size after the file.

    A key is inserted by exactly one file (the first with a valid copy), and
    silver rows keep their source ``file_name``, so a file's inserts are the
    final silver rows carrying its name; silver's size after a file is the
    base size plus a running sum of inserts in load order.
    """
    daily = source.daily_lines()
    survivors = classified_survivors(daily, per_file=True)
    per_file = survivors.groupBy("file_name").agg(
        F.min("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(is_valid()).alias("valid"),
        F.count_if(~is_valid()).alias("invalid"),
    )
    raw = daily.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_in"))
    inserted = final.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted"))
    return running_silver_total(per_file.join(raw, "file_name").join(inserted, "file_name", "left"), base_rows)


def running_silver_total(per_file: DataFrame, base_rows: int | Column) -> DataFrame:
    """Per-file metrics with ``silver_total``: the base size plus the inserts
    of every file up to this one in load order."""
    joined = per_file.withColumn("inserted", F.coalesce("inserted", F.lit(0)).cast("long"))
    # One row per file: a window over all files in load order, small by nature.
    order = Window.orderBy(F.col("file_time").asc_nulls_last(), F.col("file_name").asc_nulls_last())
    running = F.sum("inserted").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    base = base_rows if isinstance(base_rows, Column) else F.lit(base_rows)
    return joined.select(
        "file_name", "file_time", "rows_in", "survivors", "valid", "invalid", "inserted",
        (base.cast("long") + running).cast("long").alias("silver_total"),
    )
