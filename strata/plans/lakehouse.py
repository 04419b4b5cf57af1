"""The layer jobs over a table store: bronze load, silver build, daily loads, gold.

A ``RetailLakehouse`` couples a raw landing folder (``RetailSource``) with a
folder of stored tables (``TableStore``). Its jobs have side effects (they
write tables); everything they compute is built from the pure operators.

Daily loads are insert-only merges and quarantine appends keyed on
(``row_id``, ``file_name``), so a file can be replayed at any time without
changing either table. Every step is recorded in the ``load_log`` table,
which also lets an interrupted run resume exactly where it stopped.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.conform import PreparedDimensions
from strata.operators.merge import new_rows
from strata.operators.quality import is_valid
from strata.plans import gold
from strata.plans.silver import base_survivors, batch_survivors, enrich, first_accepted
from strata.plans.source import RetailSource
from strata.plans.store import TableStore
from strata.sources.raw import load_time, source_file_of, with_audit_columns
from strata.sources.schemas import QUARANTINE_COLUMNS, RAW_TABLES, SILVER_COLUMNS

SILVER = "silver_orders"
QUARANTINE = "silver_rejected_orders"
LOAD_LOG = "load_log"
BASE_STEP = "base"
LOADED_STEP = "loaded"
CHANGED_STEP = "changed"  # silver changed by a job other than a daily load
JOB_REPORTS = "job_reports"
INSERTS = "inserts"  # staged rows of the daily files being loaded
REJECTS = "rejects"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("survivors", T.LongType()),
        T.StructField("valid", T.LongType()),
        T.StructField("invalid", T.LongType()),
        T.StructField("inserted", T.LongType()),
        T.StructField("silver_total", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

BRONZE_REPORT = "table_name string, bronze_table string, rows bigint, audited boolean"


class LoadInterrupted(RuntimeError):
    """Raised when a load is deliberately stopped between two of its writes."""


class RetailLakehouse:
    def __init__(self, source: RetailSource, root: str, maintain_gold: bool = False):
        self.source = source
        self.spark = source.spark
        self.store = TableStore(self.spark, root)
        self.maintain_gold = maintain_gold
        self._dims: PreparedDimensions | None = None
        self._silver_rows: int | None = None

    def dimensions(self) -> PreparedDimensions:
        """The dimensions reduced to one row per key and size-checked once per
        lakehouse, then reused by every daily load."""
        if self._dims is None:
            # Kept in memory (spilling to disk) for the many loads that join
            # them; a lost executor recomputes them from the raw tables.
            self._dims = PreparedDimensions.prepare(self.source.dimensions(), lambda df, key: df.persist())
        return self._dims

    # ----------------------------------------------------------------- bronze
    def bronze_load(self, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Copy every raw table unchanged to ``bronze_<name>`` with audit columns.

        Each copy replaces the previous one, so reruns never grow a table. The
        row count and audit check are observed while writing, in the same job.
        """
        stamp = load_time(loaded_at) if loaded_at is not None else F.lit(dt.datetime.now(dt.timezone.utc))

        def land(name: str) -> tuple:
            raw = self.source.table(name)
            stamped = with_audit_columns(raw, source_file_of(raw, name), stamp.cast(T.TimestampType()))
            seen = Observation()
            stamped = stamped.observe(
                seen,
                F.count(F.lit(1)).alias("rows"),
                F.count_if(
                    F.col("ingestion_timestamp").isNull() | F.col("source_file_name").isNull()
                ).alias("unaudited"),
            )
            self.store.replace(f"bronze_{name}", stamped)
            metrics = seen.get
            return (name, f"bronze_{name}", int(metrics["rows"]), int(metrics["unaudited"]) == 0)

        # The copies are independent jobs: submit them together so small
        # tables do not leave the cluster idle while they run one by one.
        with ThreadPoolExecutor(max_workers=4) as pool:
            report = list(pool.map(land, RAW_TABLES))
        return self.spark.createDataFrame(report, BRONZE_REPORT)

    # ----------------------------------------------------------------- silver
    def silver(self) -> DataFrame:
        return self.store.read(SILVER)

    def quarantine(self) -> DataFrame:
        return self.store.read(QUARANTINE)

    def load_log(self) -> DataFrame:
        return self.store.read(LOAD_LOG, LOG_SCHEMA)

    def _stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a staging table and read it back, so the
        writes that follow share one computation and no lineage."""
        name = f"_staging/{label}"
        self.store.replace(name, df)
        return self.store.read(name)

    def build_silver(self) -> dict[str, int]:
        """Initial build from the base extract: replace silver and quarantine.

        Older copies of a ``row_id`` are dropped (not quarantined); the
        survivor is validated and lands in exactly one of the two tables.
        """
        survivors = enrich(base_survivors(self.source), self.source, QUARANTINE_COLUMNS)
        staged = self._stage(survivors, "base")
        counts = self._replace_counted(
            {
                SILVER: staged.filter(is_valid()).select(*SILVER_COLUMNS),
                QUARANTINE: staged.filter(~is_valid()).select(*QUARANTINE_COLUMNS),
            }
        )
        counts = {"silver": counts[SILVER], "quarantine": counts[QUARANTINE]}
        self._silver_rows = counts["silver"]
        self.store.replace(LOAD_LOG, self._log_rows([(None, None, BASE_STEP, None, None, None, None, None, counts["silver"])]))
        if self.maintain_gold:
            # Which base file brought an order does not matter: none is folded again.
            orders = gold.customer_orders(self.silver()).select("key", "order_id").distinct().withColumn("file_name", F.lit(None).cast("string"))
            self.store.replace(gold.PARTIALS, gold.partials_of(self.silver(), "base", orders).hint("rebalance"))
            self._store_gold()
        return counts

    def _replace_counted(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Replace several tables, counting each one's rows while it is written."""
        counts = {}
        for name, df in tables.items():
            seen = Observation()
            self.store.replace(name, df.observe(seen, F.count(F.lit(1)).alias("rows")))
            counts[name] = int(seen.get["rows"])
        return counts

    def _log_rows(self, rows: Iterable[tuple]) -> DataFrame:
        # One literal: rows given as Python objects would need a Python worker for each small write.
        now = dt.datetime.now(dt.timezone.utc)
        entries = [dict(zip(LOG_SCHEMA.names, (*r, now), strict=True)) for r in rows]
        text = json.dumps(entries, default=lambda time: time.astimezone(dt.timezone.utc).isoformat())
        return self.spark.range(1).select(F.inline(F.from_json(F.lit(text), T.ArrayType(LOG_SCHEMA))))

    # ------------------------------------------------------------ daily loads
    def daily_files(self) -> list[tuple[str, dt.datetime]]:
        """Daily files in load order: by landing time, then name."""
        files = (
            self.source.daily_lines()
            .groupBy("file_name")
            .agg(F.min("file_time").alias("file_time"))
            .orderBy(F.col("file_time").asc_nulls_last(), F.col("file_name").asc_nulls_last())
            .collect()
        )
        return [(r["file_name"], r["file_time"]) for r in files]

    def _silver_total(self) -> int:
        """Silver's current row count: kept in memory while this lakehouse
        writes, else taken from the last logged step."""
        if self._silver_rows is None:
            last = (
                self.load_log()
                .filter(F.col("step").isin(BASE_STEP, LOADED_STEP, CHANGED_STEP))
                .orderBy(F.col("logged_at").desc(), F.col("silver_total").desc())
                .select("silver_total")
                .first()
            )
            self._silver_rows = int(last[0]) if last else self.store.count(SILVER)
        return self._silver_rows

    def report_change(self, job: str, counts: dict[str, int]) -> None:
        """Record what a job other than a daily load did to the stored tables, and
        silver's size after it. A job that did nothing leaves no record."""
        if not any(counts.values()):
            return
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(job, measure, n, now) for measure, n in counts.items()]
        report = self.spark.createDataFrame(rows, "job string, measure string, rows bigint, reported_at timestamp")
        self.store.append(JOB_REPORTS, report.coalesce(1))
        self._silver_rows = self.store.count(SILVER)
        changed = (None, None, CHANGED_STEP, None, None, None, None, None, self._silver_rows)
        self.store.append(LOAD_LOG, self._log_rows([changed]).coalesce(1))

    def merge_daily(self, daily: DataFrame, stop_before_quarantine: bool = False) -> list[dict]:
        """Load the daily lines of one or more files into silver and quarantine.

        Within each file one copy per ``row_id`` survives. Valid survivors whose
        key silver lacks are inserted (when several files in this call hold the
        same new key, the earliest file's copy wins); a key already in silver
        keeps its row. Invalid survivors are appended to quarantine unless it
        already holds that (``row_id``, ``file_name``). One log row per file
        records its metrics once both writes are done. Returns the metrics.
        """
        files = self._match(daily)
        self._commit(files, stop_before_quarantine)
        return files

    def _match(self, daily: DataFrame) -> list[dict]:
        """Stage the rows some daily files will add, and measure each file.

        Silver's and quarantine's keys are read once for all the files: as the
        first valid copy of a key wins, what each file inserts is known before
        any of them is written. Returns one dict per file, in load order.
        """
        files = [
            r.asDict()
            for r in daily.groupBy("file_name")
            .agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("rows_in"))
            .orderBy(F.col("file_time").asc_nulls_last(), F.col("file_name").asc_nulls_last())
            .collect()
        ]
        if not files:
            return []
        survivors = self._stage(batch_survivors(self.source, daily, self.dimensions()), "daily")
        split = {
            r["file_name"]: r
            for r in survivors.groupBy("file_name")
            .agg(F.count_if(is_valid()).alias("valid"), F.count_if(~is_valid()).alias("invalid"))
            .collect()
        }
        inserts = new_rows(
            self.silver().select("row_id"),
            first_accepted(survivors),
            ["row_id"],
            source_rows=sum(r["valid"] for r in split.values()),
        ).select(*SILVER_COLUMNS)
        rejects = survivors.filter(~is_valid()).select(*QUARANTINE_COLUMNS)
        if self.store.exists(QUARANTINE):
            rejects = new_rows(
                self.quarantine().select("row_id", "file_name"),
                rejects,
                ["row_id", "file_name"],
                source_rows=sum(r["invalid"] for r in split.values()),
            )
        # Sorted by file, so that reading one file's rows skips the others.
        inserts = self._stage(inserts.orderBy("file_name", "row_id"), INSERTS)
        rejects = self._stage(rejects.orderBy("file_name", "row_id"), REJECTS)

        # A file without a log row may have been stopped after its insert: the
        # rows silver already holds of it count as inserted by this load.
        logged = self.loaded_files()
        fresh = [f["file_name"] for f in files if f["file_name"] not in logged]
        parts = [
            inserts.select("file_name", F.lit("new").alias("what")),
            rejects.select("file_name", F.lit("rejected").alias("what")),
            self.silver().filter(F.col("file_name").isin(fresh)).select("file_name", F.lit("present").alias("what")),
        ]
        added = {
            (r["file_name"], r["what"]): r["count"]
            for r in reduce(DataFrame.unionByName, parts).groupBy("file_name", "what").count().collect()
        }
        for f in files:
            name = f["file_name"]
            f["valid"], f["invalid"] = int(split[name]["valid"]), int(split[name]["invalid"])
            f["survivors"] = f["valid"] + f["invalid"]
            for what in ("new", "rejected", "present"):
                f[what] = int(added.get((name, what), 0))
            f["inserted"] = f["new"] + f["present"]
        if self.maintain_gold:
            self._stage_partials(files)
        return files

    def _commit(self, files: Sequence[dict], stop_before_quarantine: bool = False) -> None:
        """Append the staged rows of ``files`` to silver, gold and quarantine,
        then log them. A file that adds nothing to a table writes nothing there."""
        if not files:
            return
        here = F.col("file_name").isin([f["file_name"] for f in files])
        if any(f["new"] for f in files):
            self.store.append(SILVER, self.store.read(f"_staging/{INSERTS}").filter(here))
        if stop_before_quarantine:
            self._fold_into_gold(files)
            raise LoadInterrupted(f"stopped before the quarantine append of {[f['file_name'] for f in files]}")
        # Gold and quarantine don't read each other, so they are written at the same time.
        with ThreadPoolExecutor(max_workers=2) as pool:
            folded = pool.submit(self._fold_into_gold, files)
            if any(f["rejected"] for f in files):
                self.store.append(QUARANTINE, self.store.read(f"_staging/{REJECTS}").filter(here))
            folded.result()
        total = self._silver_total()
        for f in files:
            total += f["inserted"]
            f["silver_total"] = total
        columns = ["rows_in", "survivors", "valid", "invalid", "inserted", "silver_total"]
        log = [(f["file_name"], f["file_time"], LOADED_STEP, *[f[c] for c in columns]) for f in files]
        self.store.append(LOAD_LOG, self._log_rows(log).coalesce(1))
        self._silver_rows = total

    def _stage_partials(self, files: Sequence[dict]) -> None:
        """Stage what each of ``files`` will add to the partial aggregates, computed
        for all of them together. Rows of a file stopped midway are read back from
        silver, unless they were folded before the stop."""
        resumed = [f["file_name"] for f in files if f["present"]]
        if resumed:
            done = self.store.read(gold.PARTIALS).filter(F.col("file_name").isin(resumed))
            folded = {r[0] for r in done.select("file_name").distinct().collect()}
            resumed = [f for f in resumed if f not in folded]
        for f in files:
            f["folds"] = f["new"] > 0 or f["file_name"] in resumed
        if not any(f["folds"] for f in files):
            return
        rows, counted = self.store.read(f"_staging/{INSERTS}"), self.silver()
        if resumed:
            waiting = F.coalesce(F.col("file_name").isin(resumed), F.lit(False))
            rows, counted = rows.unionByName(counted.filter(waiting).select(*SILVER_COLUMNS)), counted.filter(~waiting)
        places = self.spark.createDataFrame([(f["file_name"], i) for i, f in enumerate(files)], "file_name string, place int")
        first = gold.customer_orders(rows).join(F.broadcast(places), "file_name").groupBy("key", "order_id").agg(F.min_by("file_name", "place").alias("file_name"))
        orders = new_rows(gold.customer_orders(counted), first, ["key", "order_id"])
        self._stage(gold.partials_of(rows, "daily", orders).select(*gold.PARTIAL_COLUMNS).orderBy("file_name"), gold.PARTIALS)

    def _fold_into_gold(self, files: Sequence[dict]) -> None:
        """Add the staged partial aggregates of ``files`` and store the four gold
        tables anew, if this lakehouse maintains them."""
        if not self.maintain_gold:
            return
        folds = [f["file_name"] for f in files if f["folds"]]
        if folds:
            self.store.append(gold.PARTIALS, self.store.read(f"_staging/{gold.PARTIALS}").filter(F.col("file_name").isin(folds)))
        if folds or any(f["present"] for f in files):
            self._store_gold()

    def _store_gold(self) -> None:
        """Store the four gold tables as the partial aggregates now give them."""
        tables = gold.gold_from_partials(self.store.read(gold.PARTIALS))
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            list(pool.map(lambda item: self.store.replace(*item), tables.items()))

    def maintained_gold(self) -> dict[str, DataFrame]:
        """The four stored gold tables, which every load keeps current."""
        return {name: self.store.read(name) for name in gold.GOLD_TABLES}

    def last_survivors(self) -> DataFrame:
        """The classified survivors of the most recent daily load."""
        return self.store.read("_staging/daily")

    def load_file(self, file_name: str, **kwargs) -> dict:
        """Load one daily file (see ``merge_daily``)."""
        daily = self.source.table("order_line_batches").filter(F.col("file_name") == F.lit(file_name))
        return self.merge_daily(daily, **kwargs)[0]

    def loaded_files(self) -> set[str]:
        """Files whose load completed (both writes done and logged)."""
        rows = self.load_log().filter(F.col("step") == LOADED_STEP).select("file_name").distinct().collect()
        return {r[0] for r in rows}

    def load_files(
        self,
        files: Sequence[str] | None = None,
        replay: bool = False,
        stop_before_quarantine_of: str | None = None,
    ) -> None:
        """Load daily files one at a time, in load order, resuming from the log.

        Files logged as loaded are skipped. All pending files are matched
        against silver together (see ``_match``), then each is written and
        logged on its own. ``replay`` loads every file again regardless of the
        log; the merge keys make that a no-op. ``stop_before_quarantine_of``
        interrupts the run after that file's silver insert, as a crash there
        would.
        """
        daily = self.source.table("order_line_batches")
        if files is not None:
            daily = daily.filter(F.col("file_name").isin(list(files)))
        if not replay:
            daily = daily.filter(~F.col("file_name").isin(list(self.loaded_files())))
        for f in self._match(daily):
            self._commit([f], stop_before_quarantine=(f["file_name"] == stop_before_quarantine_of))

    def backfill(self) -> dict[str, int]:
        """Bring silver and quarantine to their state after the base build and
        every daily file, in one pass instead of file by file.

        For a rebuild from scratch (after a rule change, say) this reaches the
        same tables as loading each file in order, with one shuffle of all lines
        on ``row_id`` instead of one merge per file. The per-file metrics are
        derived from the same staged survivors and logged as if each file had
        been loaded.
        """
        from strata.plans import silver as plans_silver

        batch = plans_silver.BATCH
        staged = self._stage(plans_silver.all_survivors(self.source), "backfill")
        from_base = Observation()
        accepted = plans_silver.first_accepted_of_stored(staged).observe(
            from_base, F.count_if(F.col(batch).isNull()).alias("rows")
        )
        # The dimensions are joined last: only the fact's own columns are shuffled.
        counts = self._replace_counted(
            {
                SILVER: enrich(accepted, self.source, SILVER_COLUMNS, self.dimensions()),
                QUARANTINE: enrich(staged.filter(~is_valid()), self.source, QUARANTINE_COLUMNS, self.dimensions()),
            }
        )
        base_rows = int(from_base.get["rows"])
        silver_now = self.silver()
        per_file = staged.filter(F.col(batch).isNotNull()).groupBy("file_name").agg(
            F.min("file_time").alias("file_time"),
            F.count(F.lit(1)).alias("survivors"),
            F.count_if(is_valid()).alias("valid"),
            F.count_if(~is_valid()).alias("invalid"),
        )
        raw = self.source.daily_lines().groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_in"))
        inserted = silver_now.groupBy("file_name").agg(F.count(F.lit(1)).alias("inserted"))
        metrics = plans_silver.running_silver_total(
            per_file.join(raw, "file_name").join(inserted, "file_name", "left"), base_rows
        )
        loaded = metrics.select(
            "file_name", "file_time", F.lit(LOADED_STEP).alias("step"), "rows_in", "survivors",
            "valid", "invalid", "inserted", "silver_total", F.current_timestamp().alias("logged_at"),
        )
        base_log = self._log_rows([(None, None, BASE_STEP, None, None, None, None, None, base_rows)])
        self.store.replace(LOAD_LOG, base_log.unionByName(loaded).coalesce(1))
        self._silver_rows = counts[SILVER]
        return {"silver": counts[SILVER], "quarantine": counts[QUARANTINE]}

    def batch_metrics(self) -> DataFrame:
        """Per daily file, the metrics of its first load."""
        first = (
            self.load_log()
            .filter(F.col("step") == LOADED_STEP)
            .groupBy("file_name")
            .agg(F.min_by(F.struct(*[c for c in LOG_SCHEMA.names if c != "file_name"]), "logged_at").alias("m"))
            .select("file_name", "m.*")
        )
        return first.select(
            "file_name", "file_time", "rows_in", "survivors", "valid", "invalid", "inserted", "silver_total"
        )

    # ------------------------------------------------------------------- gold
    def refresh_gold(self) -> DataFrame:
        """Rebuild the four gold tables from current silver (full rebuilds). The report
        holds one row a table, so it is returned as values: it outlives the next rebuild."""
        silver = self.silver()
        for name, build in gold.GOLD_TABLES.items():
            self.store.replace(name, build(silver))
        report = gold.gold_report(self.spark, {name: self.store.read(name) for name in gold.GOLD_TABLES})
        return self.spark.createDataFrame(report.collect(), report.schema)
