"""The rules on a hand-made fixture: validation order, dedup, first write wins,
replay, resume, incremental gold and the reports' expected values."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

import fixtures
from frames import assert_same_rows, duck
from strata.plans import jobs, reports, silver
from strata.plans.lakehouse import LoadInterrupted, RetailLakehouse
from strata.plans.source import RetailSource
from strata.plans.sql import reference_sql


@pytest.fixture(scope="module")
def base_only(spark):
    return fixtures.build(spark, tempfile.mkdtemp(prefix="fixture-base-"), with_daily=False)


@pytest.fixture(scope="module")
def with_batch(spark):
    return fixtures.build(spark, tempfile.mkdtemp(prefix="fixture-batch-"), with_daily=True)


def lakehouse(spark, folder, **kw):
    return RetailLakehouse(RetailSource(spark, folder), tempfile.mkdtemp(prefix="store-"), **kw)


def test_initial_build_splits_every_row(spark, base_only):
    lh = lakehouse(spark, base_only)
    assert lh.build_silver() == {"silver": 5, "quarantine": 7}
    reasons = {r["row_id"]: r["rejection_reason"] for r in lh.quarantine().collect()}
    assert reasons == {
        6: "sales is null", 7: "quantity is null", 8: "sales < 0", 9: "quantity <= 0",
        10: "ship_date < order_date", 11: "unknown", 12: "sales < 0",
    }
    kept = {r["row_id"]: r["sales"] for r in lh.silver().collect()}
    assert kept == {1: 10.005, 2: 0.0, 3: 20.0, 4: 20.0, 5: 5.0}
    acc = jobs.row_accounting(spark, base_only).first()
    assert (acc["input_rows"], acc["dropped"], acc["valid"], acc["rejected"]) == (14, 2, 5, 7)


def test_reports_on_initial_load(spark, base_only):
    region = {r["region"]: r["revenue"] for r in jobs.gold_sales_region(spark, base_only).collect()}
    assert region == {"North Asia": 40.0, "Emea": 10.01, None: 5.0}
    category = {r["category"]: r["revenue"] for r in jobs.gold_sales_category(spark, base_only).collect()}
    assert category == {"Tools": 30.01, "Paper": 20.0, None: 5.0}
    customers = {r["customer"]: (r["revenue"], r["orders"]) for r in jobs.gold_customer_metrics(spark, base_only).collect()}
    assert customers == {"Ada Park": (30.01, 2), "Bo Lind": (20.0, 1), None: (5.0, 1)}
    top = [(r["product_name"], r["revenue"]) for r in reports.top_products(spark, base_only).collect()]
    assert top == [("Mallet", 30.01), ("Notepad", 20.0), (None, 5.0)]
    per_region = {r["region"]: (r["product_name"], r["revenue"]) for r in reports.top_product_per_region(spark, base_only).collect()}
    assert per_region == {"North Asia": ("Mallet", 20.0), "Emea": ("Mallet", 10.01), None: (None, 5.0)}
    trend = [tuple(r) for r in reports.monthly_trend(spark, base_only).collect()]
    assert trend == [
        ("2021-01", 10.01, None, None, 10.01),
        ("2021-03", 40.0, 10.01, 30.0, 50.01),
        ("2021-04", 5.0, 40.0, -35.0, 55.01),
    ]


def test_batch_first_write_wins_and_replay_is_a_no_op(spark, with_batch):
    lh = lakehouse(spark, with_batch)
    lh.build_silver()
    m = lh.load_file(fixtures.DAILY_FILE)
    assert (m["rows_in"], m["survivors"], m["valid"], m["invalid"], m["inserted"], m["silver_total"]) == (5, 4, 3, 1, 2, 7)
    silver_rows = {r["row_id"]: r["sales"] for r in lh.silver().collect()}
    assert silver_rows[1] == 10.005 and 9 in silver_rows and 13 in silver_rows and 14 not in silver_rows
    assert lh.quarantine().count() == 8
    before = sorted(map(tuple, lh.silver().collect())), sorted(map(tuple, lh.quarantine().collect()))
    lh.load_files(replay=True)
    after = sorted(map(tuple, lh.silver().collect())), sorted(map(tuple, lh.quarantine().collect()))
    assert before == after


def test_loop_backfill_and_reference_agree(spark, with_batch):
    loop = lakehouse(spark, with_batch)
    loop.build_silver()
    loop.load_files()
    backfilled = lakehouse(spark, with_batch)
    backfilled.backfill()
    expected_silver = duck(with_batch, reference_sql("incremental_sequence"))
    expected_quarantine = duck(with_batch, reference_sql("final_quarantine"))
    for lh in (loop, backfilled):
        assert_same_rows(lh.silver().toPandas(), expected_silver)
        assert_same_rows(lh.quarantine().toPandas(), expected_quarantine)
    assert_same_rows(loop.batch_metrics().toPandas(), duck(with_batch, reference_sql("batch_metrics")))


def test_resume_after_stop_between_writes(spark, with_batch):
    root = tempfile.mkdtemp(prefix="store-")
    first = RetailLakehouse(RetailSource(spark, with_batch), root)
    first.build_silver()
    with pytest.raises(LoadInterrupted):
        first.load_files(stop_before_quarantine_of=fixtures.DAILY_FILE)
    assert first.quarantine().count() == 7
    restarted = RetailLakehouse(RetailSource(spark, with_batch), root)
    restarted.load_files()
    assert_same_rows(restarted.silver().toPandas(), duck(with_batch, reference_sql("incremental_sequence")))
    assert_same_rows(restarted.quarantine().toPandas(), duck(with_batch, reference_sql("final_quarantine")))
    metrics = restarted.batch_metrics().first()
    assert (metrics["inserted"], metrics["silver_total"]) == (2, 7)


def test_incremental_gold_equals_rebuild(spark, with_batch):
    lh = lakehouse(spark, with_batch, maintain_gold=True)
    lh.build_silver()
    lh.load_files()
    lh.load_files(replay=True)
    maintained = lh.maintained_gold()
    from strata.plans import gold

    for name, build in gold.GOLD_TABLES.items():
        assert_same_rows(maintained[name].toPandas(), build(lh.silver()).toPandas())


def test_gold_counts_an_order_with_the_first_file_that_brings_it(spark, tmp_path):
    from strata.plans import gold
    from strata.sources.schemas import RAW_TABLES

    folder = fixtures.build(spark, str(tmp_path / "orders"))

    def line(row_id, order, customer, file_name, day):
        when = fixtures.DAILY_LOAD + dt.timedelta(days=day)
        return (row_id, order, "01-06-2021", "02-06-2021", customer, "P1", "L1", "Standard Ground", "Medium", 2.5, 1, 0.0, 1.0, 2.0, file_name, when)

    # O1 is a base order, O20 comes in both files, and O30 has lines of two customers. "a" lands last.
    lines = [line(100 + i, f"O{100 + i}", "C3", "b", 0) for i in range(40)]
    lines += [line(20, "O20", "C1", "b", 0), line(21, "O20", "C1", "a", 1), line(22, "O1", "C2", "a", 1), line(23, "O30", "C3", "a", 1), line(24, "O30", "C9", "a", 1), line(25, None, "C9", "b", 0)]
    spark.createDataFrame(lines, RAW_TABLES["order_line_batches"]).write.mode("overwrite").parquet(f"{folder}/order_line_batches.parquet")
    root = tempfile.mkdtemp(prefix="store-")

    def lake():
        return RetailLakehouse(RetailSource(spark, folder), root, maintain_gold=True)

    def check(lh):
        for name, build in gold.GOLD_TABLES.items():
            assert_same_rows(lh.maintained_gold()[name].toPandas(), build(lh.silver()).toPandas())

    lake().build_silver()
    with pytest.raises(LoadInterrupted):
        lake().load_files(stop_before_quarantine_of="b")
    check(lake())
    lake().load_files()
    check(lake())
    # Each file adds a few rows a customer, however many orders the customer has.
    assert lake().store.read(gold.PARTIALS).filter("file_name = 'b'").count() < 15


def test_closed_form_matches_reference(spark, with_batch):
    src = RetailSource(spark, with_batch)
    assert_same_rows(silver.final_silver(src).toPandas(), duck(with_batch, reference_sql("incremental_sequence")))


def test_month_partitions_read_back_by_month(spark, with_batch):
    from strata.plans.catalog import built_lakehouse

    whole = jobs.silver_month_partitions(spark, with_batch)
    lh = built_lakehouse(spark, with_batch)
    folder = next(f for f in whole.inputFiles() if "/the_month=2021-03/" in f).rpartition("/")[0]
    one = spark.read.parquet(folder)
    expected = lh.silver().filter("date_format(order_date, 'yyyy-MM') = '2021-03'")
    assert sorted(r["row_id"] for r in one.collect()) == sorted(r["row_id"] for r in expected.collect())
    assert whole.count() == lh.silver().count()


def test_earlier_results_stay_readable(spark, with_batch):
    for job in (jobs.gold_refresh, jobs.silver_month_partitions):
        first, second = job(spark, with_batch), job(spark, with_batch)
        assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_loads_without_daily_files_give_base_silver(spark, tmp_path):
    folder = fixtures.build(spark, str(tmp_path / "base"), with_daily=False)
    expected = sorted(r["row_id"] for r in jobs.silver_build(spark, folder).collect())
    for job in (jobs.incremental_batch, jobs.resume_batch_sequence):
        assert sorted(r["row_id"] for r in job(spark, folder).collect()) == expected


def test_csv_landing_gives_the_same_layers(spark, with_batch):
    from strata.sources.raw import write_csv
    from strata.sources.schemas import RAW_TABLES

    # The fixture holds no empty texts, so the default empty-field NULL marker round-trips it.
    csv_folder = tempfile.mkdtemp(prefix="fixture-csv-")
    for name in RAW_TABLES:
        write_csv(spark.read.parquet(f"{with_batch}/{name}.parquet"), f"{csv_folder}/{name}.csv")
    csv_lake = RetailLakehouse(RetailSource(spark, csv_folder, "csv"), tempfile.mkdtemp(prefix="store-"))
    bronze = {r["table_name"]: (r["rows"], r["audited"]) for r in csv_lake.bronze_load().collect()}
    assert bronze["order_lines"] == (len(fixtures.BASE), True)
    assert bronze["order_line_batches"] == (len(fixtures.DAILY), True)
    csv_lake.build_silver()
    csv_lake.load_files()
    parquet_lake = lakehouse(spark, with_batch)
    parquet_lake.build_silver()
    parquet_lake.load_files()
    assert_same_rows(csv_lake.silver().toPandas(), parquet_lake.silver().toPandas())
    assert_same_rows(csv_lake.quarantine().toPandas(), parquet_lake.quarantine().toPandas())
