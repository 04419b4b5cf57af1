"""The silver table each report reads.

Reports read stored silver, as a lakehouse's reports do, instead of rebuilding
it from the raw tables every time. The first report over a landing folder in a
session builds silver (and quarantine) in one pass under the shared folder;
later reports read that table. The build is keyed by the path, length and
modification time of every raw file, so a replaced file gets a fresh build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.lakehouse import RetailLakehouse
from strata.plans.source import RetailSource
from strata.session import run_folder
from strata.sources.schemas import SILVER_COLUMNS

_BUILT: dict[tuple, RetailLakehouse] = {}

_INPUTS = ["order_lines", "order_line_batches", "customer_accounts", "product_catalog", "store_locations"]


def _fingerprint(source: RetailSource) -> tuple:
    """Count and hash sum over path, length and modification time of the raw files."""
    paths = [f"{source.folder}/{name}.{source.fmt}" for name in _INPUTS]
    files = source.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(state)).first())


def built_lakehouse(spark: SparkSession, folder: str) -> RetailLakehouse:
    """A lakehouse over ``folder`` whose silver and quarantine hold the state
    after the base build and every daily file."""
    source = RetailSource(spark, folder)
    key = (spark.sparkContext.applicationId, folder, _fingerprint(source))
    lakehouse = _BUILT.get(key)
    if lakehouse is None:
        lakehouse = RetailLakehouse(source, run_folder(spark, "silver"))
        lakehouse.backfill()
        _BUILT[key] = lakehouse
    return lakehouse


def silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stored final silver for ``folder``."""
    return built_lakehouse(spark, folder).silver().select(*SILVER_COLUMNS)
