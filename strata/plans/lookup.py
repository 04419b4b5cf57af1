"""Silver lines of given keys, without a scan of all of silver.

Lines are stored once more, hashed into buckets by ``row_id`` and sorted within them, with
Bloom filters on the key. A lookup of a few keys opens only their buckets, and of those
files only the row groups whose range and Bloom filter admit a key.
"""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_bounded
from strata.operators.merge import new_rows
from strata.plans.catalog import silver_table
from strata.plans.source import RetailSource
from strata.session import run_folder
from strata.sources.schemas import SILVER_COLUMNS

KEY = "row_id"
#: Up to this many keys are sought one by one; more are joined, which reads every bucket's keys.
FEW_KEYS = 500
ROWS_A_BUCKET = 2_000_000


class LineLookup:
    """Lines stored for lookup in catalog table ``table``."""

    def __init__(self, spark: SparkSession, table: str, folder: str, buckets: int):
        self.spark, self.table, self.folder, self.buckets = spark, table, folder, buckets

    def add(self, lines: DataFrame) -> None:
        """Store the lines whose key is not there yet, as a daily load inserts them: adding
        lines again, after a stop for example, changes nothing."""
        lines = lines.select(*SILVER_COLUMNS)
        if self.spark.catalog.tableExists(self.table):
            lines = new_rows(self.spark.table(self.table), lines, [KEY])
        placed = lines.repartition(self.buckets, KEY).sortWithinPartitions(KEY)
        writer = placed.write.bucketBy(self.buckets, KEY).sortBy(KEY).option("path", self.folder)
        writer.option(f"parquet.bloom.filter.enabled#{KEY}", "true").mode("append").saveAsTable(self.table)

    def _few(self, keys: list[int | None]) -> DataFrame:
        """The lines of a few keys. One comparison a key, not a list: only comparisons are
        checked against Bloom filters whatever their number."""
        same = [F.col(KEY).isNull() if key is None else F.col(KEY) == key for key in keys]
        return self.spark.table(self.table).filter(reduce(lambda a, b: a | b, same, F.lit(False)))

    def find(self, keys: DataFrame) -> DataFrame:
        """One row per distinct ``row_id`` of ``keys``: ``found`` and the line, NULL if absent."""
        wanted = keys.select(F.col(KEY).alias("_key")).distinct()
        some = [r[0] for r in wanted.limit(FEW_KEYS + 1).collect()]
        same = F.col("_key").eqNullSafe(F.col(KEY))
        if len(some) <= FEW_KEYS:
            lines = self._few(some)
        else:
            lines = self.spark.table(self.table).join(broadcast_if_bounded(wanted), same, "left_semi")
        found = wanted.join(lines.withColumn("found", F.lit(True)), same, "left")
        others = [c for c in SILVER_COLUMNS if c != KEY]
        return found.select(F.col("_key").alias(KEY), F.coalesce("found", F.lit(False)).alias("found"), *others)


def silver_key_lookup(spark: SparkSession, folder: str, keys: DataFrame | None = None) -> DataFrame:
    """Final silver's lines for ``keys``; by default those the latest daily file holds."""
    silver = silver_table(spark, folder)
    buckets = max(8, silver.count() // ROWS_A_BUCKET + 1)
    lookup = LineLookup(spark, f"silver_by_key_{uuid4().hex[:12]}", run_folder(spark, "lookup"), buckets)
    lookup.add(silver)
    if keys is None:
        daily = RetailSource(spark, folder).daily_lines()
        latest = daily.agg(F.max(F.struct("file_time", "file_name")).alias("f"))
        keys = daily.join(F.broadcast(latest), F.struct("file_time", "file_name") == F.col("f"))
    return lookup.find(keys)
