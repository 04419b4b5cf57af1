"""Key lookups, customers per period and recommendations on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from strata.plans import lookup, periods
from strata.plans.store import TableStore
from strata.sources.schemas import SILVER_COLUMNS


def lines(spark, keys):
    """Silver lines with the given keys and little else."""
    rows = spark.createDataFrame([(k,) for k in keys], "row_id long")
    kinds = {"order_date": "date", "ship_date": "date", "file_time": "timestamp", "sales": "double", "quantity": "int"}
    kinds |= {"discount": "double", "profit": "double", "shipping_cost": "double"}
    values = {c: F.lit(None).cast(kinds.get(c, "string")) for c in SILVER_COLUMNS if c != "row_id"}
    return rows.withColumns(values | {"order_id": F.concat(F.lit("O"), F.col("row_id"))}).select(*SILVER_COLUMNS)


def rows_read(df) -> int:
    """How many rows the scan of ``df`` hands on when it runs."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))


def test_lookup_reads_little_and_finds_later_lines(spark, tmp_path):
    table = lookup.LineLookup(spark, "lookup_test", str(tmp_path / "lines"), buckets=16)
    table.add(lines(spark, range(0, 40_000, 2)))
    later = lines(spark, range(1, 4_000, 2))
    table.add(later)
    table.add(later)
    assert spark.table("lookup_test").count() == 22_000
    wanted = [None, 5, 5, 8, 39_998, 39_999, -3]
    found = {r["row_id"]: (r["found"], r["order_id"]) for r in table.find(spark.createDataFrame([(k,) for k in wanted], "row_id long")).collect()}
    assert found == {None: (False, None), 5: (True, "O5"), 8: (True, "O8"), 39_998: (True, "O39998"), 39_999: (False, None), -3: (False, None)}
    many = table.find(spark.range(3_990, 4_600).withColumnRenamed("id", "row_id"))
    assert many.filter("found").count() == 5 + 305
    # One of 16 buckets, and of its two files only that whose Bloom filter admits the key.
    assert 0 < rows_read(table._few([3_001])) <= 2_000 / 16 * 1.5
    assert rows_read(table._few([3_000])) <= 20_000 / 16 * 1.5
    spark.sql("DROP TABLE lookup_test")


def test_customers_of_random_periods(spark, tmp_path):
    r = random.Random(5)
    first = dt.date(2020, 1, 1)
    bought = [(first + dt.timedelta(r.randrange(400)), f"C{r.randrange(300)}") for _ in range(900)]
    bought += [(None, "C1"), (first, None)]
    # Enough customers on one day to need a second bucket of bits.
    crowd = [(first + dt.timedelta(50), f"D{i}") for i in range(32_768)]
    late = [(first + dt.timedelta(60), "late"), (first + dt.timedelta(410), "C7"), (first + dt.timedelta(60), "late")]
    store = TableStore(spark, str(tmp_path))
    schema = "order_date date, customer_id string"
    periods.summarise(store, spark.createDataFrame(bought + crowd, schema))

    def summaries():
        return {(r["order_date"], r["bucket"]): bytes(r["bits"]) for r in periods.daily_summaries(store).collect()}

    before = summaries()
    for _ in range(2):
        periods.summarise(store, spark.createDataFrame(late, schema))
    after = summaries()
    assert {day for day, bucket in after if after[day, bucket] != before.get((day, bucket))} == {day for day, _ in late}
    spans = [(a, a + dt.timedelta(n)) for a, n in ((first + dt.timedelta(r.randrange(-20, 420)), r.choice([0, 1, 6, 29, 63, 64, 200, 500])) for _ in range(60))]
    spans += [(first, first - dt.timedelta(1))]
    found = periods.customers_in(periods.daily_summaries(store), spark.createDataFrame(spans * 2, "first_day date, last_day date")).collect()
    rows = [x for x in bought + crowd + late if None not in x]
    assert {(x[0], x[1]): x[2] for x in found} == {(a, b): len({c for d, c in rows if a <= d <= b}) for a, b in spans}
    assert len(found) == len(set(spans))
