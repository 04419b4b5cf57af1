"""A second system's files and withdrawn daily files. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import fixtures
from strata.plans import deliveries, gold, jobs, silver
from strata.plans.lakehouse import JOB_REPORTS, QUARANTINE, SILVER
from strata.plans.source import RetailSource
from strata.sources.schemas import RAW_TABLES, SILVER_COLUMNS

NEXT_FILE = "day_2021-06-03.csv"
NEXT_LOAD = dt.datetime(2021, 6, 3, 23, 30)


def next_day(row_id, sales):
    return (row_id, "O9", "02-06-2021", "03-06-2021", "C2", "P1", "L1", "Standard Ground", "Low", sales, 1, 0.0, 1.0, 2.0, NEXT_FILE, NEXT_LOAD)


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """Two daily files: the second repeats line 9 of the first and brings line 20."""
    folder = fixtures.build(spark, str(tmp_path_factory.mktemp("deliveries")))
    lines = [*fixtures.DAILY, next_day(9, 8.0), next_day(20, 6.0), next_day(14, -1.0)]
    spark.createDataFrame(lines, RAW_TABLES["order_line_batches"]).write.mode("overwrite").parquet(f"{folder}/order_line_batches.parquet")
    return folder


def built(spark, folder):
    lake = jobs.lakehouse(spark, folder, "test")
    lake.backfill()
    lake.bronze_load()
    return lake


def contents(lake, *names):
    return {name: sorted(map(repr, lake.store.read(name).collect())) for name in names}


def test_withdrawn_file_leaves_no_trace(spark, landing):
    lake = built(spark, landing)
    before = {r["row_id"]: r for r in lake.silver().collect()}
    assert (before[9]["sales"], before[13]["file_name"]) == (7.0, fixtures.DAILY_FILE)
    counts = deliveries.withdraw_file(lake, fixtures.DAILY_FILE)
    after = {r["row_id"]: r for r in lake.silver().collect()}
    assert (after[9]["sales"], after[9]["file_name"]) == (8.0, NEXT_FILE)
    assert 13 not in after and {k: r for k, r in after.items() if k != 9} == {k: r for k, r in before.items() if k not in (9, 13)}
    assert list(counts.values()) == [5, 1, 2, 1]
    for name in ("bronze_order_line_batches", QUARANTINE, SILVER):
        assert lake.store.read(name).filter(F.col("file_name") == fixtures.DAILY_FILE).isEmpty()
    revenue = lake.store.read("gold_sales_daily").agg(F.sum("revenue")).first()[0]
    assert revenue == pytest.approx(sum(r["sales"] for r in after.values()), abs=0.02)

    tables = (SILVER, QUARANTINE, "bronze_order_line_batches", "load_log", JOB_REPORTS, *gold.GOLD_TABLES)
    once = contents(lake, *tables)
    deliveries.withdraw_file(lake, fixtures.DAILY_FILE)
    deliveries.withdraw_file(lake, "never_arrived.csv")
    assert contents(lake, *tables) == once


def test_withdrawn_file_can_be_delivered_again(spark, landing):
    lake = built(spark, landing)
    deliveries.withdraw_file(lake, fixtures.DAILY_FILE)
    lake.load_files()
    found = {r["row_id"]: r["sales"] for r in lake.silver().collect()}
    assert (found[9], found[13]) == (8.0, 3.0)
    assert lake._silver_total() == len(found)


def test_withdrawal_equals_a_load_without_the_file(spark, tiny_dir):
    found = deliveries.daily_file_withdrawal(spark, tiny_dir)
    source = RetailSource(spark, tiny_dir)
    first = jobs.first_daily_file(source)
    rest = silver.survivors_of(source.base_lines(), source.daily_lines().filter(F.col("file_name") != first))
    expected = silver.enrich(silver.first_accepted(rest), source, SILVER_COLUMNS)
    assert jobs.fingerprint(found).first() == jobs.fingerprint(expected).first()


LINES = """row_id,order_id,order_date,ship_date,customer_id,product_id,location_id,sales,quantity
1,B1,01-05-2021,02-05-2021,BC1,P1,L1,50,1
100,B1,01-05-2021,02-05-2021,BC1,P1,BL1,9.5,2
100,B1,01-05-2021,02-05-2021,BC1,P1,BL1,9.25,2
101,B2,01-05-2021,02-05-2021,C1,P2,L1,12 USD,2
,B3,01-05-2021,02-05-2021,C1,P2,L1,5,1
,B3,01-05-2021,02-05-2021,C1,P2,L1,5,1
"""
FILES = [
    ("b1.csv", "order_lines", LINES),
    ("b2.csv", "customer_accounts", "customer_id,customer_name,segment\nBC1,Cy Moss, consumer"),
    ("b3.csv", "store_locations", "location_id,city,state,country,market,region\nBL1,Citythree,,,,emea"),
]
