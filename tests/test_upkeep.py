"""Upkeep jobs against hand-worked rows. All values here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

import fixtures
from strata.functions.dates import parse_day_month_year, to_day_month_year
from strata.sources.csv_files import csv_records, typed_records
from strata.sources.raw import read_csv
from strata.sources.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return fixtures.build(spark, str(tmp_path_factory.mktemp("upkeep")))


def test_csv_text_keeps_every_record(spark):
    text = (
        "product_id,product_name,list_price\n"
        'P1,"Pad, ""A4""\nlined",3.5\r\n'
        "P2,  outer  ,\n"
        'P3,"",12x\n'
        "P3,,1" + "0" * 400 + "\n"
        ",,-7"
    )
    files = spark.createDataFrame([("f.csv", text), ("empty.csv", ""), ("none.csv", None)], "f string, content string")
    rows = typed_records(csv_records(files), RAW_TABLES["product_catalog"]).collect()
    found = [(r["product_id"], r["product_name"], r["list_price"], r["category"], r["bad_values"]) for r in rows]
    assert found == [
        ("P1", 'Pad, "A4"\nlined', 3.5, None, []),
        ("P2", "  outer  ", None, None, []),
        ("P3", None, None, None, ["list_price=12x"]),
        ("P3", None, None, None, ["list_price=1" + "0" * 400]),
        (None, None, -7.0, None, []),
    ]


def test_stray_quotes_and_quoted_breaks_lose_no_record(spark, tmp_path):
    text = 'product_id,product_name,list_price\nP1,5" pipe,1\nP2,6" pipe,2\nP3,"two\nlines, ""quoted""",3\nP4,"open,4\nP5,x,5x\n'
    expected = [("P1", '5" pipe', 1.0), ("P2", '6" pipe', 2.0), ("P3", 'two\nlines, "quoted"', 3.0), ("P4", '"open', 4.0), ("P5", "x", None)]
    schema = RAW_TABLES["product_catalog"]
    files = spark.createDataFrame([(text,)], "content string")
    rows = typed_records(csv_records(files), schema).collect()
    assert [(r["product_id"], r["product_name"], r["list_price"]) for r in rows] == expected
    # Spark's reader lets an open quote run on, so that record is left out of its file.
    (tmp_path / "p.csv").write_text(text.replace('P4,"open,4\n', ""))
    columns = ["product_id", "product_name", "list_price"]
    found = read_csv(spark, str(tmp_path / "p.csv"), T.StructType([schema[c] for c in columns]), bad_records="bad").collect()
    assert [tuple(r)[:3] for r in found] == [e for e in expected if e[0] != "P4"]
    assert [r["bad"] is not None for r in found] == [False, False, False, True]


def test_long_quoted_csv_field(spark):
    text = 'product_id,product_name\nP1,"' + 'a ""b"", ' * 20_000 + '"\n'
    files = spark.createDataFrame([(text,)], "content string")
    (row,) = typed_records(csv_records(files), RAW_TABLES["product_catalog"]).collect()
    assert row["product_name"] == 'a "b", ' * 20_000


def test_dates_in_other_formats(spark):
    texts = ["4-3-2014", "2014/3/4", "04.03.2014", "4-3/2014", " 4-3-2014", "12-13-2014", "n/a", "", None, "4-3-2014\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(parse_day_month_year(to_day_month_year("t"))).collect()]
    assert found == [dt.date(2014, 3, 4)] * 3 + [None] * 7
