"""Versioned tables: small changes, one pointer for all tables, merging, and what a crash leaves behind."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from topictally.streaming import folders
from topictally.streaming.consumers import highest_counts
from topictally.streaming.versions import VersionedTables


def _tables(spark, **options):
    root = folders.new_run_folder(spark, "test-versions")
    return VersionedTables(root, {"totals": highest_counts, "positions": lambda p: p.groupBy("part").agg(F.max("at").alias("at"))}, **options)


def _changes(spark, totals, at):
    return {
        "totals": spark.createDataFrame(totals, "word string, cnt bigint"),
        "positions": spark.createDataFrame([(0, at)], "part int, at bigint"),
    }


def _held(spark, t, version=None):
    tables = t.read(spark, version if version is not None else t.latest(spark))
    return {r["word"]: r["cnt"] for r in tables["totals"].collect()}, tables["positions"].first()["at"]


def test_a_version_writes_changed_rows_only(spark):
    t = _tables(spark)
    t.publish(spark, 0, _changes(spark, [("w%d" % i, 1) for i in range(1000)], 1000))
    t.publish(spark, 1, _changes(spark, [("w1", 2)], 1001))
    last = t.parts(spark, 1)["totals"][-1]
    assert spark.read.parquet(f"{t.root}/{last}").count() == 1
    totals, at = _held(spark, t)
    assert len(totals) == 1000 and totals["w1"] == 2 and at == 1001


def test_a_crash_between_two_tables_leaves_the_version_before(spark):
    t = _tables(spark)
    t.publish(spark, 0, _changes(spark, [("a", 1)], 1))
    broken = _changes(spark, [("a", 2)], 2)
    broken["positions"] = broken["positions"].select("part", F.raise_error(F.lit("lost")).cast("bigint").alias("at"))
    with pytest.raises(Exception, match="lost"):
        t.publish(spark, 1, broken)
    assert _held(spark, t) == ({"a": 1}, 1)
    t.publish(spark, 1, _changes(spark, [("a", 2)], 2))
    t.publish(spark, 1, _changes(spark, [("a", 2)], 2))  # a retried batch
    assert _held(spark, t) == ({"a": 2}, 2)


def test_parts_are_merged_and_old_ones_removed(spark):
    t = _tables(spark, most_parts=3)
    for v in range(9):
        t.publish(spark, v, _changes(spark, [("a", v + 1), (f"w{v}", 1)], v))
        assert _held(spark, t)[0] == {"a": v + 1} | {f"w{i}": 1 for i in range(v + 1)}
        if v:
            _held(spark, t, v - 1)  # a retry can still start from the version before
    assert len(t.parts(spark, 8)["totals"]) <= 3
    assert len(os.listdir(f"{t.root.removeprefix('file:')}/totals")) <= 7


def test_rows_of_some_keys_are_picked_before_parts_are_merged(spark):
    t = _tables(spark)
    rows = spark.createDataFrame([("a", 1), ("b", 5), (None, 2)], "word string, cnt bigint")
    t.publish(spark, 0, {"totals": rows})
    t.publish(spark, 1, {"totals": rows.where("word = 'a'").withColumn("cnt", F.lit(3).cast("bigint"))})
    keys = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "word string")
    found = t.read(spark, 1, keys)["totals"]
    assert [tuple(r) for r in found.collect()] == [("a", 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("LeftSemi")
