"""Fewer, larger files for stored tables.

Every daily load appends at least one file to silver and quarantine, and after some
years most of a scan's time goes into opening them. Compaction reads a table's
files in bins of a target size and writes each bin as one file of a new folder, without a
shuffle. The catalog then moves the table there in one update, and only then are the old
files removed: a stop at any point leaves the table whole, in one of the two folders.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.jobs import fingerprint, lakehouse
from strata.plans.store import TableStore
from strata.plans.upkeep import LAYER_TABLES

TARGET_BYTES = 128 << 20
REPORT = "table_name string, rows bigint, files_before bigint, files_after bigint, bytes_after bigint, unchanged boolean"


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """How many data files a folder holds and their total size."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
    count, size = files.agg(F.count(F.lit(1)), F.sum("length")).first()
    return count, size or 0


def _packing_session(spark: SparkSession, target_bytes: int) -> SparkSession:
    """A session of its own settings whose scans bin small files up to the target size."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session


def compact(store: TableStore, name: str, target_bytes: int = TARGET_BYTES) -> tuple:
    """Rewrite one published table into files of about ``target_bytes``; returns its report row.

    At most ``1 + 2 * size / target_bytes`` files remain. The replaced files are removed if
    ``store`` wrote them; queries planned on them must have ended. Nothing is switched or
    removed unless the new files hold exactly the same rows."""
    old, table = store.path(name), store.read(name)
    before = fingerprint(table).first()
    files_before, _ = data_files(store.spark, old)
    packing = _packing_session(store.spark, target_bytes)
    new = store.write_aside(name, packing.read.schema(table.schema).parquet(old))
    while (report := data_files(store.spark, new))[0] > 1 + 2 * report[1] / target_bytes:
        # Merged files compress better, so the bins came out too small.
        source, new = new, store.write_aside(name, packing.read.schema(table.schema).parquet(new))
        store.discard(source)
    files, size = report
    after = fingerprint(store.spark.read.schema(table.schema).parquet(new)).first()
    if after == before:
        store.move(name, new)
    store.discard(old if after == before else new)
    return name, before["rows"], files_before, files, size, after == before


def stored_table_compaction(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_BYTES, database: str = "retail_compacted"
) -> DataFrame:
    """Compact every stored table after a full run of daily loads; one report row per table."""
    lake = lakehouse(spark, folder, "compaction")
    lake.build_silver()
    lake.load_files()
    lake.bronze_load()
    lake.refresh_gold()
    lake.store.publish(database, LAYER_TABLES)
    with ThreadPoolExecutor(max_workers=4) as pool:
        report = list(pool.map(lambda name: compact(lake.store, name, target_bytes), LAYER_TABLES))
    return spark.createDataFrame(report, REPORT)
