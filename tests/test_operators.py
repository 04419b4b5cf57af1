"""Operators against brute-force versions on rows the tests build, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frames import duck
from strata.functions.dates import parse_day_month_year, utc_date
from strata.functions.money import money_sum
from strata.functions.text import title_case
from strata.operators.baskets import pair_counts
from strata.operators.conform import dedup_latest
from strata.operators.merge import new_rows
from strata.operators.quality import classify
from strata.operators.sketches import stratified_sample
from strata.plans import reports
from strata.plans.catalog import silver_table
from strata.plans.store import TableStore
from strata.sources.raw import read_csv, write_csv
from strata.sources.schemas import ORDER_LINE


def test_strict_date_parsing(spark):
    texts = ["05-01-2021", "4-3-2014", "31-02-2015", "29-02-2016", "2014-07-08", "", "n/a", None, " 05-01-2021"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day_month_year("t")).collect()]
    assert got == [dt.date(2021, 1, 5), None, None, dt.date(2016, 2, 29), None, None, None, None, None]


def test_title_case_and_utc_date(spark):
    df = spark.createDataFrame([(" HOME office ",), ("EMEA",), (None,)], "s string")
    assert [r[0] for r in df.select(title_case("s")).collect()] == ["Home Office", "Emea", None]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = spark.createDataFrame([(1, )], "x int").select(F.timestamp_micros(F.lit(1444087800000000)).alias("t"))
        assert ts.select(utc_date("t")).first()[0] == dt.date(2015, 10, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_money_rounds_halves_away_from_zero_once(spark):
    df = spark.createDataFrame([(1.005,), (-2.5,), (0.001,), (0.001,), (0.003,)], "sales double")
    assert df.agg(money_sum("sales")).first()[0] == -1.49
    assert spark.createDataFrame([(1.005,)], "sales double").agg(money_sum("sales")).first()[0] == 1.01


def test_verdict_first_failing_rule_and_unknown(spark):
    rows = [(None, None, dt.date(2021, 1, 1), dt.date(2021, 1, 2)), (1.0, None, None, None),
            (-1.0, 0, None, None), (1.0, 0, None, None), (1.0, 1, dt.date(2021, 1, 2), dt.date(2021, 1, 1)),
            (1.0, 1, dt.date(2021, 1, 2), None), (0.0, 1, dt.date(2021, 1, 2), dt.date(2021, 1, 2))]
    df = spark.createDataFrame(rows, "sales double, quantity int, order_date date, ship_date date")
    got = [r[0] for r in classify(df).select("rejection_reason").collect()]
    assert got == ["sales is null", "quantity is null", "sales < 0", "quantity <= 0", "ship_date < order_date", "unknown", None]


def test_dedup_keeps_latest_then_smallest(spark):
    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2)
    rows = [(1, "b", t1), (1, "a", t1), (2, "z", t1), (2, "y", t2), (3, None, t1), (3, "c", t1), (3, "c", t1)]
    df = spark.createDataFrame(rows, "row_id long, v string, file_time timestamp").repartition(3)
    got = sorted((r[0], r[1]) for r in dedup_latest(df, ["row_id"], ["row_id", "v", "file_time"]).collect())
    assert got == [(1, "a"), (2, "y"), (3, "c")]


def test_insert_only_merge_is_null_safe(spark):
    target = spark.createDataFrame([(1,), (None,)], "row_id long")
    source = spark.createDataFrame([(1, "x"), (2, "y"), (None, "z")], "row_id long, v string")
    assert sorted(r["v"] for r in new_rows(target, source).collect()) == ["y"]
    assert sorted(r["v"] for r in new_rows(target, source, source_rows=10**9, max_rows=1).collect()) == ["y"]


def test_stratified_sample_sizes_and_reproducibility(spark):
    rows = [(i, "hot" if i % 3 == 0 else ("cold" if i % 7 else None)) for i in range(30_000)]
    df = spark.createDataFrame(rows, "row_id long, region string")
    a = stratified_sample(df, ["region"], ["row_id"], 0.01, seed=5)
    b = stratified_sample(df.repartition(5), ["region"], ["row_id"], 0.01, seed=5)
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    sizes = {r["region"]: r["count"] for r in a.groupBy("region").count().collect()}
    totals = {r["region"]: r["count"] for r in df.groupBy("region").count().collect()}
    for region, n in totals.items():
        assert sizes.get(region, 0) == round(0.01 * n)
    assert a.select("row_id").distinct().count() == a.count()


def test_csv_round_trip_with_quotes_and_commas(spark):
    # Made-up order lines with awkward text for the CSV reader.
    rows = [(1, 'O-1', '05-01-2021', '05-01-2021', 'C1', 'P1', 'L1', ' "Quoted", with comma ', 'Low',
             1.5, 2, 0.0, 0.1, 0.2, 'order_items.csv', dt.datetime(2021, 1, 1, 1, 0)),
            (2, None, None, '', 'C2', None, 'L2', None, None, None, None, None, None, None, 'order_items.csv',
             dt.datetime(2021, 1, 1, 1, 0))]
    df = spark.createDataFrame(rows, ORDER_LINE)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "order_lines.csv")
    write_csv(df, path, null_value="\\N")
    back = read_csv(spark, path, ORDER_LINE, null_value="\\N")
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(map(tuple, df.collect()), key=lambda r: r[0])


def test_append_adds_columns_and_refuses_type_changes(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append("t", spark.createDataFrame([(1, "a")], "k long, v string"))
    store.append("t", spark.createDataFrame([(2, "b", "new")], "k long, v string, extra string"))
    store.append("t", spark.createDataFrame([(3,)], "k long"))
    rows = sorted(map(tuple, store.read("t").select("k", "v", "extra").collect()))
    assert rows == [(1, "a", None), (2, "b", "new"), (3, None, None)]
    with pytest.raises(TypeError):
        store.append("t", spark.createDataFrame([("x",)], "k string"))


def test_approximate_reports_within_bounds(spark, tiny_dir):
    silver = duck(tiny_dir, "WITH " + open(os.path.join(os.path.dirname(reports.__file__), "sql", "silver_layers.sql")).read()
                  + " SELECT * FROM final_silver")
    exact_days = silver.dropna(subset=["customer_id"]).groupby("order_date")["customer_id"].nunique()
    est = {r["date"]: r["customers_estimate"] for r in reports.approx_distinct_customers_daily(spark, tiny_dir).collect()}
    assert len(est) == silver["order_date"].nunique()
    for day, exact in exact_days.items():
        assert abs(est[pd.Timestamp(day).date()] - exact) <= 0.05 * exact
    n = len(silver)
    hitters = {r["product_id"]: r["lines_estimate"] for r in reports.approx_heavy_hitter_products(spark, tiny_dir).collect()}
    counts = silver["product_id"].value_counts()
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert abs(hitters[pid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert pid not in hitters
    q = reports.approx_sales_quantiles_by_category(spark, tiny_dir).collect()
    for r in q:
        group = silver[silver["category"].isna()] if r["category"] is None else silver[silver["category"] == r["category"]]
        values = sorted(group["sales"])
        assert r["lines"] == len(values)
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(qq * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1


def test_models_produce_complete_outputs(spark, tiny_dir):
    clusters = reports.customer_clusters(spark, tiny_dir)
    rfm = reports.customer_rfm(spark, tiny_dir)
    assert clusters.count() == rfm.count()
    assert clusters.select("cluster").distinct().count() <= 4
    forecast = reports.monthly_revenue_forecast(spark, tiny_dir)
    markets = reports.final_silver(spark, tiny_dir).select("market").distinct().count()
    assert forecast.count() == 3 * markets
    delay = reports.ship_delay_model(spark, tiny_dir).first()
    assert delay["holdout_rmse"] < delay["baseline_rmse"]


def test_published_tables_views_and_previews(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("gold_sales_region", spark.createDataFrame(
        [("b", 2.0), ("a", 2.0), (None, 9.0), ("c", 1.0)], "region string, revenue double"))
    store.publish("strata_test", ["gold_sales_region"])
    assert spark.table("strata_test.gold_sales_region").count() == 4
    store.as_view("gold_sales_region", "regions_view")
    assert spark.sql("SELECT count(*) FROM regions_view").first()[0] == 4
    assert [r[0] for r in store.preview("gold_sales_region", 2).collect()] == ["a", "b"]
    from strata.plans.gold import sorted_report

    ordered = [r[0] for r in sorted_report(store.read("gold_sales_region"), "region").collect()]
    assert ordered == [None, "a", "b", "c"]


def test_fingerprint_is_order_free_and_sees_changes(spark):
    from strata.plans.jobs import fingerprint

    a = spark.createDataFrame([(1, "x", None), (2, "y", 3.5), (2, "y", 3.5)], "k long, v string, d double")
    b = spark.createDataFrame([(2, "y", 3.5), (1, "x", None), (2, "y", 3.5)], "k long, v string, d double").repartition(3)
    c = spark.createDataFrame([(1, "x", None), (2, "y", 3.5), (2, "y", 3.6)], "k long, v string, d double")
    assert tuple(fingerprint(a).first()) == tuple(fingerprint(b).first())
    assert tuple(fingerprint(a).first()) != tuple(fingerprint(c).first())


def test_a_replaced_landing_file_changes_stored_silver(spark, tiny_dir, tmp_path):
    for name in ("order_lines", "order_line_batches", "customer_accounts", "product_catalog", "store_locations"):
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = silver_table(spark, str(tmp_path)).count()
    lines = pq.read_table(f"{tiny_dir}/order_lines.parquet")
    pq.write_table(lines.slice(0, lines.num_rows // 2), tmp_path / "order_lines.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert silver_table(spark, str(tmp_path)).count() < before


def test_pairs_of_large_baskets_are_counted(spark):
    every = [f"p{i:03}" for i in range(150)]
    held = [every, every, every[:100], ["p003", "p001"], ["p149"], []]
    found = pair_counts(spark.createDataFrame([(i, b) for i, b in enumerate(held)], "order_id int, items array<string>"), 3)
    both = {(a, b): sum(a in x and b in x for x in held) for a in every for b in every if a < b}
    alone = {a: sum(a in x for x in held) for a in every}
    rows = {(r["item_a"], r["item_b"]): (r["baskets"], r["baskets_a"], r["baskets_b"]) for r in found.collect()}
    assert rows == {(a, b): (n, alone[a], alone[b]) for (a, b), n in both.items() if n >= 3}
