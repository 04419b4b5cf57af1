"""Repair of mistyped ids, on ids made up for the tests."""

from __future__ import annotations

import random

import fixtures
import pytest
from pyspark.sql import functions as F
from strata.plans import id_repair
from strata.plans.jobs import fingerprint, lakehouse


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(r: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at, letter = r.randrange(len(text) + 1), r.choice("AB-01é🙂 ")
        text = r.choice([text[:at] + letter + text[at:], text[:at] + text[at + 1 :], text[:at] + letter + text[at + 1 :]])
    return text


def test_silver_takes_over_the_closest_id_once(spark, tmp_path):
    folder = fixtures.build(spark, str(tmp_path / "landing"))
    lake = lakehouse(spark, folder, "test")
    lake.backfill()
    before = {r["row_id"]: r for r in lake.silver().collect()}
    repairs = id_repair.proposed_repairs(spark, folder, edits=2)
    assert {(r["key_type"], r["key_value"]): (r["candidates"], r["replacement"]) for r in repairs.collect()} == {
        ("customer", "C9"): (["C1", "C2", "C3"], None),
        ("product", "P9"): (["P1", "P2"], None),
        ("location", "L9"): (["L1", "L2"], None),
    }
    repairs = repairs.withColumn("replacement", F.when(F.col("key_type") == "customer", "C3").when(F.col("key_type") == "location", "L2"))
    id_repair.repair_silver(lake, repairs)
    after = {r["row_id"]: r for r in lake.silver().collect()}
    assert before.keys() == after.keys() and {k for k in after if after[k] != before[k]} == {5}
    new = {"customer_id": "C3", "customer_name": "Bo Lind", "segment": "Corporate", "location_id": "L2", "city": "Citytwo"}
    new |= {"state": "Statetwo", "country": "Countrytwo", "market": "Markettwo", "region": "North Asia"}
    assert after[5].asDict() == before[5].asDict() | new
    audit = sorted(map(tuple, lake.store.read(id_repair.AUDIT).collect()))
    assert audit == [(5, "customer", "C9", "C3"), (5, "location", "L9", "L2")]
    once = fingerprint(lake.silver()).first()
    id_repair.repair_silver(lake, repairs)
    assert fingerprint(lake.silver()).first() == once and lake.store.count(id_repair.AUDIT) == 2
