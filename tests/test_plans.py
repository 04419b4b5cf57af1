"""Physical plans have the shape the operators are designed for."""

from __future__ import annotations

import io
import contextlib

from pyspark.sql import functions as F

import fixtures
from frames import assert_same_rows
from strata.plans import audits, reports, silver
from strata.plans.source import RetailSource
from strata.session import stored


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_dedup_limits_each_key_before_the_shuffle(spark, tiny_dir):
    text = plan_text(silver.all_survivors(RetailSource(spark, tiny_dir)))
    # Operator details are numbered children first, i.e. in execution order.
    details = text[text.index("\n(1) "):]
    partial = details.index("row_number(), 1, Partial")
    shuffle = details.index("hashpartitioning(_batch")
    assert partial < shuffle


def test_region_join_strategies(spark, tiny_dir):
    source = RetailSource(spark, tiny_dir)
    fs = reports.final_silver(spark, tiny_dir)
    regions = source.table("region_markets")
    assert "BroadcastHashJoin" in plan_text(audits.region_join(fs, regions, broadcast=True))
    assert "SortMergeJoin" in plan_text(audits.region_join(fs, regions, broadcast=False))
    assert "BroadcastHashJoin" in plan_text(audits.region_join(fs, regions))
    a = audits.region_join(fs, regions, broadcast=True).toPandas()
    b = audits.region_join(fs, regions, broadcast=False).toPandas()
    assert_same_rows(a, b[list(a.columns)])


def test_top_k_is_a_bounded_sort(spark, tiny_dir):
    assert "TakeOrderedAndProject" in plan_text(reports.top_products(spark, tiny_dir))


def test_reports_run_no_python(spark, tiny_dir):
    for fn in (reports.monthly_trend, reports.top_product_per_region, reports.revenue_cube_category_segment,
               reports.point_in_time_segment_revenue, reports.daily_revenue_gap_filled):
        text = plan_text(fn(spark, tiny_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_scans_read_only_needed_columns(spark, tiny_dir):
    text = plan_text(reports.top_region(spark, tiny_dir))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schema and all("customer_name" not in line for line in read_schema)
    assert any("region" in line and "sales" in line for line in read_schema)


def test_results_do_not_depend_on_partition_count(spark, tiny_dir):
    source = RetailSource(spark, tiny_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = silver.final_silver(source).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = silver.final_silver(source).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b)


def test_a_rebuild_leaves_stored_base_lines_in_place(spark, tmp_path):
    folder = fixtures.build(spark, str(tmp_path / "landing"))
    survivors = stored(silver.all_survivors(RetailSource(spark, folder)))
    tree = plan_text(silver.first_accepted_of_stored(survivors))
    base, daily = tree[tree.index("Union") :].split("\n   +- ", 1)
    assert "Scan parquet" in base and "Exchange" not in base and "Exchange" in daily
    assert_same_rows(silver.first_accepted_of_stored(survivors).toPandas(), silver.first_accepted(survivors).toPandas())
