"""Layer jobs as queries: each takes a session and a landing folder of raw
tables and returns a DataFrame, writing its tables under the session's shared
folder (``spark.checkpoint.dir``) in a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.conform import dedup_latest, enrich_lines, standardise_fact
from strata.operators.merge import new_rows
from strata.operators.quality import is_valid
from strata.plans import gold, silver
from strata.plans.catalog import built_lakehouse, silver_table
from strata.plans.lakehouse import QUARANTINE, SILVER, LoadInterrupted, RetailLakehouse
from strata.plans.source import RetailSource
from strata.plans.store import TableStore
from strata.session import run_folder
from strata.sources.schemas import FACT_COLUMNS, SILVER_COLUMNS


def lakehouse(spark: SparkSession, folder: str, label: str) -> RetailLakehouse:
    """A lakehouse over ``folder`` storing its tables in a new run folder."""
    return RetailLakehouse(RetailSource(spark, folder), run_folder(spark, label))


def first_daily_file(source: RetailSource) -> str | None:
    row = (
        source.daily_lines()
        .groupBy("file_name")
        .agg(F.min("file_time").alias("t"))
        .orderBy(F.col("t").asc_nulls_last(), F.col("file_name").asc_nulls_last())
        .select("file_name")
        .first()
    )
    return row[0] if row else None


# ------------------------------------------------------------------- bronze
def bronze_load(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw table as ``bronze_<name>`` with audit columns; one report
    row per table with the rows written and whether all are stamped."""
    return lakehouse(spark, folder, "bronze").bronze_load()


# ------------------------------------------------------------------- silver
def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver and quarantine from the base extract; return stored silver."""
    lh = lakehouse(spark, folder, "silver")
    lh.build_silver()
    return lh.silver().select(*SILVER_COLUMNS)


def quarantine_build(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine the initial silver build writes."""
    lh = lakehouse(spark, folder, "quarantine")
    lh.build_silver()
    return lh.quarantine()


def enriched_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every base line with its dimension attributes, dates parsed and text
    standardised, before dedup or validation; repeated dimension keys multiply
    a line, as a left join does."""
    source = RetailSource(spark, folder)
    std = standardise_fact(source.base_lines().select(*FACT_COLUMNS))
    return enrich_lines(std, source.dimensions(), one_per_key=False).select(*SILVER_COLUMNS)


def dedup_latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The newest raw copy of each base line, unchanged (no joins, no cleaning)."""
    lines = RetailSource(spark, folder).base_lines().select(*FACT_COLUMNS)
    return dedup_latest(lines, ["row_id"], FACT_COLUMNS)


def row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Every enriched base row is either a dropped older copy, valid or rejected."""
    source = RetailSource(spark, folder)
    input_rows = enriched_order_lines(spark, folder).count()
    split = silver.base_survivors(source).agg(
        F.count_if(is_valid()).alias("valid"), F.count_if(~is_valid()).alias("rejected")
    ).first()
    valid, rejected = int(split["valid"]), int(split["rejected"])
    return spark.createDataFrame(
        [(input_rows, input_rows - valid - rejected, valid, rejected)],
        "input_rows bigint, dropped bigint, valid bigint, rejected bigint",
    )


# -------------------------------------------------------------- daily loads
def incremental_batch(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Silver after the base build and one daily file (default: the earliest, if any)."""
    lh = lakehouse(spark, folder, "batch")
    lh.build_silver()
    if file_name := file_name or first_daily_file(lh.source):
        lh.load_file(file_name)
    return lh.silver().select(*SILVER_COLUMNS)


def merge_insert_only(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """The rows one daily file adds to the base silver: its valid new keys."""
    source = RetailSource(spark, folder)
    file_name = file_name or first_daily_file(source)
    daily = source.daily_lines().filter(F.col("file_name") == F.lit(file_name))
    incoming = silver.first_accepted(silver.classified_survivors(daily, per_file=True))
    target = silver.base_silver(source).select("row_id")
    added = new_rows(target, incoming, ["row_id"])
    return silver.enrich(added, source, SILVER_COLUMNS)


def incremental_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Silver after the base build and every daily file loaded one at a time."""
    lh = lakehouse(spark, folder, "sequence")
    lh.build_silver()
    lh.load_files()
    repeated = lh.silver().groupBy("row_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    if row := repeated.first():
        raise RuntimeError(f"silver holds row_id {row['row_id']} {row['n']} times")
    return lh.silver().select(*SILVER_COLUMNS)


def final_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine after the base build and every daily file."""
    lh = lakehouse(spark, folder, "final-quarantine")
    lh.build_silver()
    lh.load_files()
    return lh.quarantine()


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily file: rows in, survivors, valid, invalid, inserted, silver size after."""
    source = RetailSource(spark, folder)
    base_rows = silver.base_survivors(source).filter(is_valid()).agg(F.count(F.lit(1))).first()[0]
    return silver.batch_metrics(source, silver_table(spark, folder), base_rows)


def fingerprint(df: DataFrame) -> DataFrame:
    """Row count and two order-independent hash sums of whole rows: equal
    multisets give equal fingerprints."""
    # Hashes pass over NULLs, so which values are NULL is hashed too.
    cols = [*(F.col(c) for c in df.columns), *(F.col(c).isNull() for c in df.columns)]
    h1 = F.xxhash64(*cols)
    h2 = F.xxhash64(F.lit("second fingerprint"), *cols)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    )


def replay_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load every daily file one at a time, then each of them again in
    the same order: neither silver nor quarantine may change. Compares row counts and whole-row
    fingerprints before and after."""
    lh = lakehouse(spark, folder, "replay")
    lh.build_silver()
    lh.load_files()
    before = {name: fingerprint(lh.store.read(name)).first() for name in (SILVER, QUARANTINE)}
    lh.load_files(replay=True)
    rows = []
    for name, label in ((SILVER, "silver"), (QUARANTINE, "quarantine")):
        after = fingerprint(lh.store.read(name)).first()
        rows.append((label, int(before[name]["rows"]), int(after["rows"]), tuple(before[name]) == tuple(after)))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, unchanged boolean")


def resume_batch_sequence(spark: SparkSession, folder: str, stop_at: int | None = None) -> DataFrame:
    """Stop a daily run after file ``stop_at``'s silver insert (default: the
    middle file), restart from the log, and finish; returns final silver."""
    root = run_folder(spark, "resume")
    first = RetailLakehouse(RetailSource(spark, folder), root)
    first.build_silver()
    files = [f for f, _ in first.daily_files()]
    k = len(files) // 2 if stop_at is None else stop_at
    try:
        first.load_files(stop_before_quarantine_of=files[k] if files else None)
    except LoadInterrupted:
        pass
    restarted = RetailLakehouse(RetailSource(spark, folder), root)
    restarted.load_files()
    return restarted.silver().select(*SILVER_COLUMNS)


# --------------------------------------------------------------------- gold
def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the four gold tables from current silver; report rows and revenue."""
    return built_lakehouse(spark, folder).refresh_gold()


def _gold_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Store one gold table built from current silver and read it back. Each run
    has its own folder, so an earlier result stays readable."""
    store = TableStore(spark, run_folder(spark, "gold"))
    store.replace(name, gold.GOLD_TABLES[name](silver_table(spark, folder)))
    return store.read(name)


def gold_sales_daily(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "gold_sales_daily")


def gold_sales_region(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "gold_sales_region")


def gold_sales_category(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "gold_sales_category")


def gold_customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _gold_table(spark, folder, "gold_customer_metrics")


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every stored table after bronze, silver, all daily files and gold."""
    lh = built_lakehouse(spark, folder)
    bronze = lh.bronze_load()
    lh.refresh_gold()
    rows = [("bronze", r["bronze_table"], int(r["rows"])) for r in bronze.collect()]
    rows.append(("silver", SILVER, lh.store.count(SILVER)))
    rows.append(("silver", QUARANTINE, lh.store.count(QUARANTINE)))
    rows += [("gold", name, lh.store.count(name)) for name in gold.GOLD_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def silver_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Final silver's rows against its distinct keys and NULL keys."""
    fs = silver_table(spark, folder)
    return fs.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("row_id").alias("distinct_keys"),
        F.count_if(F.col("row_id").isNull()).alias("null_keys"),
    )


def silver_month_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write final silver partitioned by order month and read the folder back."""
    fs = silver_table(spark, folder).withColumn("the_month", F.date_format("order_date", "yyyy-MM"))
    store = TableStore(spark, run_folder(spark, "months"))
    store.replace_partitions("silver_by_month", fs, ["the_month"])
    schema = T.StructType([*fs.schema.fields])
    return store.read("silver_by_month", schema).select(*SILVER_COLUMNS, "the_month")


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Gold built from the base silver, then kept current by folding in only the
    rows each daily file inserts; returns gold_sales_daily as maintained."""
    lh = RetailLakehouse(RetailSource(spark, folder), run_folder(spark, "incremental-gold"), maintain_gold=True)
    lh.build_silver()
    lh.load_files()
    return lh.maintained_gold()["gold_sales_daily"]
