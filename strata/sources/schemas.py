"""Declared schemas of the raw retail landing tables.

Raw files are read with these schemas instead of inferring types per file, so
a daily file can never drift from the base extract (an all-NULL column would
otherwise be inferred as text, a value like ``1e3`` as a double, and so on).
Dates in the fact stay text until the silver layer parses them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINE = _schema(
    ("row_id", L),
    ("order_id", S),
    ("order_date", S),
    ("ship_date", S),
    ("customer_id", S),
    ("product_id", S),
    ("location_id", S),
    ("ship_mode", S),
    ("order_priority", S),
    ("sales", D),
    ("quantity", I),
    ("discount", D),
    ("profit", D),
    ("shipping_cost", D),
    ("file_name", S),
    ("file_time", TS),
)

CUSTOMER_ACCOUNT = _schema(
    ("customer_id", S), ("customer_name", S), ("segment", S), ("created_at", TS)
)
ACCOUNT_UPDATE = _schema(
    ("customer_id", S), ("customer_name", S), ("segment", S), ("changed_at", TS)
)
PRODUCT = _schema(
    ("product_id", S), ("category", S), ("sub_category", S), ("product_name", S), ("list_price", D)
)
LOCATION = _schema(
    ("location_id", S), ("city", S), ("state", S), ("country", S), ("market", S), ("region", S)
)
CATEGORY_MAP = _schema(("category", S), ("sub_category", S))
REGION_MARKET = _schema(("region", S), ("market", S))
SHIP_MODE_CODE = _schema(("ship_mode_id", S), ("ship_mode", S))

# Every raw table of the retail star schema, by table name.
RAW_TABLES: dict[str, T.StructType] = {
    "order_lines": ORDER_LINE,
    "order_line_batches": ORDER_LINE,
    "customer_accounts": CUSTOMER_ACCOUNT,
    "account_updates": ACCOUNT_UPDATE,
    "product_catalog": PRODUCT,
    "store_locations": LOCATION,
    "category_map": CATEGORY_MAP,
    "region_markets": REGION_MARKET,
    "ship_mode_codes": SHIP_MODE_CODE,
}

# The silver fact: fact columns with parsed dates, then dimension attributes.
SILVER_COLUMNS: list[str] = [
    "row_id", "order_id", "order_date", "ship_date", "customer_id", "product_id",
    "location_id", "ship_mode", "order_priority", "sales", "quantity", "discount",
    "profit", "shipping_cost", "file_name", "file_time",
    "customer_name", "segment",
    "category", "sub_category", "product_name",
    "city", "state", "country", "market", "region",
]
FACT_COLUMNS: list[str] = [f.name for f in ORDER_LINE.fields]
QUARANTINE_COLUMNS: list[str] = [*SILVER_COLUMNS, "rejection_reason"]
