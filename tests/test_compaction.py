"""Compaction keeps every row, in few files, wherever it stops."""

from __future__ import annotations

import pytest

from strata.plans import compaction
from strata.plans.store import TableStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    """A table of 30 small files, some rows repeated or NULL, in a database of its own."""
    store = TableStore(spark, str(tmp_path / "lake"))
    store.replace("lines", spark.range(2000).selectExpr("id % 900 AS a", "if(id % 7 = 0, null, repeat('x', 9)) AS b").repartition(15))
    store.append("lines", spark.range(3000).selectExpr("id AS a", "uuid() AS b").repartition(15))
    store.publish("compaction_test", ["lines"])
    yield store
    spark.sql("DROP DATABASE compaction_test CASCADE")


def test_rows_stay_and_files_shrink(spark, store):
    before, old = rows(store.read("lines")), store.path("lines")
    name, count, files_before, files_after, size, unchanged = compaction.compact(store, "lines", target_bytes=30_000)
    assert (name, count, files_before, unchanged) == ("lines", 5000, 30, True)
    assert 1 < files_after <= 1 + 2 * size / 30_000
    assert rows(spark.table("compaction_test.lines")) == rows(store.read("lines")) == before
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(old)
    # Later loads and a restarted store find the table where it now lies.
    store.append("lines", spark.createDataFrame([(1, "new")], "a long, b string"))
    restarted = TableStore(spark, store.root, "compaction_test")
    assert restarted.read("lines").count() == 5001
    # A store that did not write the files never removes them.
    folder = restarted.path("lines")
    assert compaction.compact(restarted, "lines")[3] == 1
    assert spark.read.parquet(folder).count() == 5001


@pytest.mark.parametrize("step", ["move", "discard"])
def test_a_stop_midway_leaves_the_table_whole(spark, store, monkeypatch, step):
    before = rows(store.read("lines"))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(TableStore, step, stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.compact(store, "lines")
    assert rows(TableStore(spark, store.root, "compaction_test").read("lines")) == rows(spark.table("compaction_test.lines")) == before
