"""A folder of Parquet tables: the storage the layer jobs write to.

Each table is a sub-folder of the store root. Three write policies cover the
layers: ``replace`` (bronze copies, the initial silver build, gold rebuilds),
``append`` (daily inserts into silver and quarantine, with new columns added
and older rows reading NULL for them) and partitioned ``replace_partitions``
(overwrite only the partitions present in the input).

Parquet has no multi-file transaction, so jobs built on this store keep every
append keyed and idempotent: replaying a step after a failure re-derives what
is missing and never writes a row twice.

A store may publish its tables in a database. The catalog then says where each
table lies, so a table can move to a rewritten folder in one catalog update.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        """``database`` names the database an earlier run published these tables in."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._folders: dict[str, str] = {}
        self._made: set[str] = set()  # folders whose whole content this store wrote
        # Schemas of the tables this store has written or read, so appends do
        # not re-read a table's footers just to learn its columns.
        self._schemas: dict[str, T.StructType] = {}

    def path(self, name: str) -> str:
        """The table's folder: where the database says, else its own under the root."""
        if name not in self._folders:
            self._folders[name] = self._published_folder(name) or f"{self.root}/{name}"
        return self._folders[name]

    def _published_folder(self, name: str) -> str | None:
        if self.database is None or not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return None
        facts = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{self.database}`.`{name}`").filter("col_name = 'Location'")
        folder = facts.first()["data_type"]
        # Another store may have published a table of this name since.
        return folder if urlparse(folder).path.startswith(f"{urlparse(self.root).path}/") else None

    def move(self, name: str, folder: str) -> None:
        """Let a table read ``folder``, which must hold all its rows, from now on. For a
        published table this is one update of the catalog, which later stores follow; a stop
        before or after it leaves a whole table."""
        if self.database is not None and self.spark.catalog.tableExists(f"{self.database}.{name}"):
            self.spark.sql(f"ALTER TABLE `{self.database}`.`{name}` SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")
        self._folders[name] = folder

    def write_aside(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new folder beside the tables, for ``move``; returns the folder."""
        folder = f"{self.root}/_aside/{name}-{uuid4().hex[:12]}"
        df.write.parquet(folder)
        self._made.add(folder)
        return folder

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Replace a table by rows computed from itself. The old rows stay whole until the
        new ones are."""
        old = self.path(name)
        self.move(name, self.write_aside(name, df))
        self._schemas[name] = df.schema
        self.discard(old)

    def discard(self, folder: str) -> None:
        """Delete a folder that no table uses any more, if this store wrote all of it."""
        if folder in self._made and folder not in self._folders.values():
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self._made.remove(folder)

    def written(self) -> list[str]:
        """The tables this store has written or read, staging tables included."""
        return sorted(self._schemas)

    def exists(self, name: str) -> bool:
        return self.schema(name) is not None

    def schema(self, name: str) -> T.StructType | None:
        """The table's schema, or None when it does not exist."""
        if name not in self._schemas:
            try:
                self._schemas[name] = (
                    self.spark.read.option("mergeSchema", "true").parquet(self.path(name)).schema
                )
            except AnalysisException:
                return None
        return self._schemas[name]

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table. Columns absent from older files read as NULL. Without
        ``schema`` the one this store wrote last is used; only a table written
        elsewhere has its file footers read to learn it."""
        schema = schema or self._schemas.get(name)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.read.option("mergeSchema", "true").parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Replace the table's rows and schema with ``df``'s."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        self._made.add(self.path(name))
        self._schemas[name] = df.schema if not partition_by else None
        if partition_by:
            self._schemas.pop(name)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite only the partitions that occur in ``df``; others stay.

        Rows are rebalanced on the partition columns first, so each partition
        folder gets few files, while adaptive execution still splits a very
        large partition over several tasks.
        """
        (
            df.hint("rebalance", *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )
        self._schemas.pop(name, None)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows. New columns are added (older rows read NULL for them);
        a column the table has but ``df`` lacks is written as NULL; changing an
        existing column's type is refused."""
        current = self.schema(name)
        if current is not None and [(f.name, f.dataType) for f in current.fields] == [
            (f.name, f.dataType) for f in df.schema.fields
        ]:
            df.write.mode("append").parquet(self.path(name))
            return
        if current is not None:
            incoming = {f.name: f.dataType for f in df.schema.fields}
            for field in current.fields:
                if field.name in incoming and incoming[field.name] != field.dataType:
                    raise TypeError(
                        f"column {field.name} of {name} is {field.dataType.simpleString()}, "
                        f"refusing {incoming[field.name].simpleString()}"
                    )
            missing = [f for f in current.fields if f.name not in incoming]
            df = df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
            df = df.select(*[f.name for f in current.fields], *[c for c in df.columns if c not in current.names])
        df.write.mode("append").parquet(self.path(name))
        self._schemas[name] = df.schema

    def count(self, name: str) -> int:
        return self.read(name).count()

    def publish(self, database: str, names: Sequence[str]) -> None:
        """Make stored tables readable by name (``spark.table("db.name")`` or SQL).

        Creates the database if absent and registers each table as an external
        Parquet table over its folder, so the catalog holds names only and the
        data stays where the jobs wrote it.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name in names:
            folder = self.path(name)
            self.spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
            self.spark.catalog.createTable(f"{database}.{name}", path=folder, source="parquet")
        self.database = database

    def as_view(self, name: str, view: str | None = None) -> DataFrame:
        """Expose a stored table to SQL as a temporary view of this session."""
        df = self.read(name)
        df.createOrReplaceTempView(view or name)
        return df

    def preview(self, name: str, n: int = 5) -> DataFrame:
        """The first ``n`` rows of a table in a fixed order (every column
        ascending), so a preview is the same on every run."""
        df = self.read(name)
        return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)
