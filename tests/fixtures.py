"""A small hand-made landing folder covering every rule, built by the tests.

All names, ids and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from strata.sources.schemas import RAW_TABLES

BASE_LOAD = dt.datetime(2021, 6, 1, 1, 0)
CORRECTION_LOAD = dt.datetime(2021, 6, 1, 6, 0)
DAILY_LOAD = dt.datetime(2021, 6, 2, 23, 30)
DAILY_FILE = "day_2021-06-02.csv"


def _line(row_id, order, od, sd, c, p, l, sales, qty, when, file_name="order_items.csv"):
    return (row_id, order, od, sd, c, p, l, "Standard Ground", "Medium", sales, qty, 0.0, 1.0, 2.0, file_name, when)


BASE = [
    _line(1, "O1", "05-01-2021", "05-01-2021", "C1", "P1", "L1", 10.005, 1, BASE_LOAD),
    _line(2, "O1", "05-01-2021", "07-01-2021", "C1", "P2", "L1", 0.0, 2, BASE_LOAD),
    _line(3, "O2", "10-03-2021", "12-03-2021", "C2", "P1", "L2", 99.0, 1, BASE_LOAD),
    _line(3, "O2", "10-03-2021", "12-03-2021", "C2", "P1", "L2", 20.0, 1, CORRECTION_LOAD, "order_items_fix1.csv"),
    _line(4, "O3", "11-03-2021", "12-03-2021", "C3", "P2", "L2", 20.0, 4, BASE_LOAD),
    _line(5, "O4", "02-04-2021", "03-04-2021", "C9", "P9", "L9", 5.0, 1, BASE_LOAD),
    _line(6, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", None, None, BASE_LOAD),
    _line(7, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", 7.0, None, BASE_LOAD),
    _line(8, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", -1.0, 0, BASE_LOAD),
    _line(9, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", 7.0, 0, BASE_LOAD),
    _line(10, "O5", "02-04-2021", "01-04-2021", "C3", "P1", "L1", 7.0, 1, BASE_LOAD),
    _line(11, "O5", "02-04-2021", "2021/04/03", "C3", "P1", "L1", 7.0, 1, BASE_LOAD),
    _line(12, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", 7.0, 1, BASE_LOAD),
    _line(12, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", -7.0, 1, CORRECTION_LOAD, "order_items_fix1.csv"),
]

DAILY = [
    _line(1, "O1", "05-01-2021", "05-01-2021", "C1", "P1", "L1", 500.0, 1, DAILY_LOAD, DAILY_FILE),
    _line(9, "O5", "02-04-2021", "03-04-2021", "C3", "P1", "L1", 7.0, 1, DAILY_LOAD, DAILY_FILE),
    _line(13, "O6", "01-06-2021", "02-06-2021", "C1", "P2", "L2", 3.0, 1, DAILY_LOAD, DAILY_FILE),
    _line(13, "O6", "01-06-2021", "02-06-2021", "C1", "P2", "L2", 3.0, 1, DAILY_LOAD, DAILY_FILE),
    _line(14, "O7", "01-06-2021", "02-06-2021", "C2", "P2", "L1", 4.0, 0, DAILY_LOAD, DAILY_FILE),
]

TABLES = {
    "customer_accounts": [
        ("C1", "Ada Park", " consumer ", dt.datetime(2020, 1, 1)),
        ("C2", "Ada Park", "HOME OFFICE", dt.datetime(2020, 1, 1)),
        ("C3", "Bo Lind", "corporate", dt.datetime(2020, 1, 1)),
    ],
    "account_updates": [("C3", "Bo Lind", "CONSUMER", dt.datetime(2021, 3, 11, 12, 0))],
    "product_catalog": [("P1", " Tools ", "Hand", " Mallet ", 3.0), ("P2", "Paper", "Pads", "Notepad", 1.0)],
    "store_locations": [
        ("L1", "Cityone", "Stateone", "Countryone", "Marketone", "EMEA"),
        ("L2", "Citytwo", "Statetwo", "Countrytwo", "Markettwo", " north asia "),
    ],
    "category_map": [("Tools", "Hand"), ("Paper", "Pads")],
    "region_markets": [("EMEA", "Europe"), ("North Asia", "Asia")],
    "ship_mode_codes": [("SM-01", "Standard Ground")],
}


def build(spark: SparkSession, folder: str, with_daily: bool = True) -> str:
    """Write the fixture tables as ``<name>.parquet`` under ``folder``."""
    data = dict(TABLES, order_lines=BASE, order_line_batches=DAILY if with_daily else [])
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame(data[name], schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
