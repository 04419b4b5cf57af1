"""Deliveries outside the daily routine: a second system's files, and a file taken back.

Both jobs change stored tables by key only, so each can run again after a stop at
any point, and a run with nothing left to do changes nothing. What a job did is
added to the ``job_reports`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.conform import StarDimensions, standardise_fact
from strata.operators.joins import broadcast_if_bounded
from strata.operators.merge import new_rows
from strata.operators.quality import REASON, is_valid
from strata.plans import silver
from strata.plans.jobs import first_daily_file, lakehouse
from strata.plans.lakehouse import LOAD_LOG, QUARANTINE, SILVER, RetailLakehouse
from strata.plans.store import TableStore
from strata.plans.upkeep import land_csv_files
from strata.session import run_folder, stored
from strata.sources.schemas import FACT_COLUMNS, QUARANTINE_COLUMNS, SILVER_COLUMNS

DAILY_BRONZE = "bronze_order_line_batches"
NO_KEY = "row_id is null"


# ------------------------------------------------------------ branch system
def branch_survivors(lines: DataFrame) -> DataFrame:
    """One classified line per ``row_id``. Lines without one are no copies of each
    other: all of them survive, rejected."""
    lines = lines.withColumns({"file_name": F.col("source_file_name"), "file_time": F.lit(None).cast("timestamp")})
    keyed = silver.classified_survivors(lines.filter("row_id is not null"), per_file=False).drop(silver.BATCH)
    unkeyed = standardise_fact(lines.filter("row_id is null").select(*FACT_COLUMNS))
    return keyed.unionByName(unkeyed.withColumn(REASON, F.lit(NO_KEY)))


def load_branch(lake: RetailLakehouse, branch: dict[str, DataFrame]) -> DataFrame:
    """Add a branch system's order lines to silver and quarantine and rebuild gold.

    ``branch`` holds its raw tables by name. Its lines may refer to either system's
    customers, products and locations. A ``row_id`` that silver holds keeps its row.
    Returns the rows added to silver."""
    main = lake.source.dimensions()
    dims = StarDimensions(
        customers=main.customers.unionByName(branch["customer_accounts"], allowMissingColumns=True),
        products=main.products.unionByName(branch["product_catalog"], allowMissingColumns=True),
        locations=main.locations.unionByName(branch["store_locations"], allowMissingColumns=True),
    )
    survivors = stored(silver.enrich(branch_survivors(branch["order_lines"]), lake.source, QUARANTINE_COLUMNS, dims))
    counts = survivors.agg(F.count_if(is_valid()).alias("valid"), F.count_if(~is_valid()).alias("invalid")).first().asDict()

    known = lake.silver().select("row_id")
    added = stored(new_rows(known, survivors.filter(is_valid()), ["row_id"], source_rows=counts["valid"]).select(*SILVER_COLUMNS))
    held = lake.quarantine().select("row_id", "file_name")
    rejected = survivors.filter(~is_valid())
    keyed = new_rows(held, rejected.filter("row_id is not null"), ["row_id", "file_name"], source_rows=counts["invalid"])
    # A file's lines without a key are written together, so they are all there or none is.
    files = held.filter("row_id is null").select("file_name").distinct()
    unkeyed = rejected.filter("row_id is null").join(files, "file_name", "left_anti")
    refused = stored(keyed.unionByName(unkeyed).select(*QUARANTINE_COLUMNS))

    inserted, quarantined = added.count(), refused.count()
    if quarantined:
        lake.store.append(QUARANTINE, refused)
    if inserted:
        lake.store.append(SILVER, added)
    lake.refresh_gold()
    if inserted or quarantined:
        lake.report_change("branch load", counts | {"inserted": inserted, "quarantined": quarantined})
    return added


def branch_orders_load(spark: SparkSession, folder: str) -> DataFrame:
    """The silver rows that the branch system's CSV files add to the main system's."""
    lake = lakehouse(spark, folder, "branch")
    lake.backfill()
    bronze = TableStore(spark, run_folder(spark, "branch-bronze"))
    return load_branch(lake, land_csv_files(bronze, spark.read.parquet(f"{folder}/csv_extracts.parquet")))


# --------------------------------------------------------- withdrawn files
def withdraw_file(lake: RetailLakehouse, file_name: str) -> dict[str, int]:
    """Leave the stored tables as if a daily file had never arrived; returns how many
    rows each lost, and how many silver rows another file's copy replaced.

    A key that silver took from the file gets the valid line of the next source in
    load order, or leaves silver. Only the lines of those keys are read again in full.
    The file may be delivered anew afterwards. No other source may share its name."""
    if lake.maintain_gold:
        raise ValueError("gold kept by partial sums can't lose a file; use a lakehouse that rebuilds gold")
    store, theirs = lake.store, F.col("file_name").eqNullSafe(F.lit(file_name))
    counts = {f"{name} removed": store.read(name).filter(theirs).count() for name in (DAILY_BRONZE, QUARANTINE, SILVER)}
    counts[f"{SILVER} replaced"] = 0
    if counts[f"{SILVER} removed"]:
        keys = broadcast_if_bounded(stored(lake.silver().filter(theirs).select(F.col("row_id").alias("_key"))))

        def again(name: str) -> DataFrame:
            return store.read(name).join(keys, F.col("row_id").eqNullSafe(F.col("_key")), "left_semi")

        survivors = silver.survivors_of(again("bronze_order_lines"), again(DAILY_BRONZE).filter(~theirs))
        next_copies = stored(silver.enrich(silver.first_accepted(survivors), lake.source, SILVER_COLUMNS, lake.dimensions()))
        counts[f"{SILVER} replaced"] = next_copies.count()
        store.rewrite(SILVER, lake.silver().select(*SILVER_COLUMNS).filter(~theirs).unionByName(next_copies))
    for name in (QUARANTINE, DAILY_BRONZE):
        if counts[f"{name} removed"]:
            store.rewrite(name, store.read(name).filter(~theirs))
    if not lake.load_log().filter(theirs).isEmpty():
        store.rewrite(LOAD_LOG, lake.load_log().filter(~theirs))
    lake.refresh_gold()
    lake.report_change(f"withdrawal of {file_name}", counts)
    return counts


def daily_file_withdrawal(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Final silver after one daily file (default: the earliest) was taken back."""
    lake = lakehouse(spark, folder, "withdrawal")
    lake.backfill()
    lake.bronze_load()
    if file_name := file_name or first_daily_file(lake.source):
        withdraw_file(lake, file_name)
    return lake.silver().select(*SILVER_COLUMNS)
