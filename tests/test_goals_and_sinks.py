"""Pipelines start by goal name; the list writer pushes each list in order."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from records_fixture import records_df
from topictally.operators import lists
from topictally.plans.goals import goal_name, start
from topictally.sources.records import messages
from topictally.streaming import folders
from topictally.streaming.sinks import push_lists, to_broker_rows
from topictally.streaming.sources import topic_stream


def test_goal_names_ignore_case_and_unknown_ones_fail():
    assert goal_name("TaLLy") == "tally"
    assert goal_name(" Producer ") == "producer"
    with pytest.raises(ValueError):
        goal_name("consumer.redis")


def _tables(spark, run):
    d = f"{run}/tables"
    records_df(spark).coalesce(1).write.parquet(f"{d}/topic_records.parquet")
    # Stored lists and vocabulary made up for the test.
    spark.createDataFrame([("pell", 0, "pell")], "list_key string, idx bigint, element string").write.parquet(
        f"{d}/list_snapshot.parquet"
    )
    spark.createDataFrame([(1, "pell"), (2, "lun")], "word_id bigint, word string").write.parquet(f"{d}/vocabulary.parquet")
    return d


def test_tally_goal_writes_one_count_line_per_record(spark):
    run = folders.new_run_folder(spark, "test-goal")
    d = _tables(spark, run)
    q = start(spark, "TALLY", d, f"{run}/tally")
    q.awaitTermination()
    lines = spark.read.option("lineSep", "\n").text(f"{run}/tally/lines")
    out = spark.read.parquet(f"{run}/tally/out")
    assert out.count() == messages(records_df(spark)).count()
    # Lines keep newlines of their message, so a text reader sees them split there.
    assert lines.count() == out.select(F.sum(F.size(F.split("line", "\n")))).first()[0]
    assert lines.where(F.col("value") == "(pell, 1)").count() == 2


def test_lister_goal_appends_after_stored_lists(spark):
    run = folders.new_run_folder(spark, "test-goal")
    d = _tables(spark, run)
    start(spark, "lister", d, f"{run}/lister").awaitTermination()
    out = spark.read.parquet(f"{run}/lister/out")
    assert out.where(F.col("list_key") == "pell").agg(F.min("idx")).first()[0] == 1


def test_lister_goal_reads_a_given_stream_and_delivers_its_entries(spark):
    run = folders.new_run_folder(spark, "test-goal")
    d = _tables(spark, run)
    source = topic_stream(spark, f"{d}/topic_records.parquet")
    delivered = []
    q = start(spark, "lister", f"{d}", f"{run}/lister", source=source, deliver=lambda rows: delivered.extend(rows.collect()))
    q.awaitTermination()
    out = spark.read.parquet(f"{run}/lister/out").select("list_key", "idx", "element")
    assert sorted((r.list_key, r.idx, r.element) for r in delivered) == sorted(tuple(r) for r in out.collect())
    assert delivered


def test_broker_rows_carry_bytes_and_partition(spark):
    rows = to_broker_rows(spark.createDataFrame([("k", "é", 3), (None, None, 0)], "key string, value string, partition int"))
    assert [(r.key, r.value, r.partition) for r in rows.collect()] == [(b"k", "é".encode(), 3), (None, None, 0)]


def test_producer_goal_emits_receipts(spark):
    run = folders.new_run_folder(spark, "test-goal")
    d = _tables(spark, run)
    q = start(spark, "producer", d, f"{run}/producer", trigger={"processingTime": "0 seconds"})
    try:
        deadline = time.time() + 60
        while time.time() < deadline and sum(p["numInputRows"] for p in q.recentProgress) < 100:
            time.sleep(0.5)
    finally:
        q.stop()
    topic = spark.read.parquet(f"{run}/producer/topic")
    assert dict(topic.dtypes)["key"] == dict(topic.dtypes)["value"] == "binary"
    receipts = spark.read.text(f"{run}/producer/receipts")
    # Stopping can cut the last batch between its two writes; a restart redoes
    # that batch, so compare the batches whose receipts were written.
    done = [r["batch_id"] for r in receipts.select("batch_id").distinct().collect()]
    written = topic.where(F.col("batch_id").isin(done))
    assert written.count() >= 50 and receipts.count() == written.count()
    assert topic.select("offset").distinct().count() == topic.count()


def _pushed(folder):
    return {"" if n == "empty" else bytes.fromhex(n).decode(): [eval(v) for v in open(os.path.join(folder, n))] for n in os.listdir(folder)}


def test_push_lists_adds_each_entry_once_and_in_order(spark, tmp_path):
    folder = str(tmp_path)

    class FileLists:
        """Stands in for a key-value store client: one file per list, one line per entry."""

        def __init__(self, folder):
            self.folder = folder

        def _path(self, key):
            return os.path.join(self.folder, key.encode().hex() or "empty")

        def llen(self, key):
            return len(open(self._path(key)).readlines()) if os.path.exists(self._path(key)) else 0

        def rpush(self, key, *values):
            with open(self._path(key), "a") as f:
                f.writelines(f"{v!r}\n" for v in values)

    entries = lists.append_entries(messages(records_df(spark))).persist()
    want = {}
    for r in entries.orderBy("list_key", "idx").collect():
        want.setdefault(r["list_key"], []).append(r["element"])
    # A first try that got only part of the way, then the whole batch twice.
    push_lists(entries.where("idx < 3"), lambda: FileLists(folder), chunk=2)
    for _ in range(2):
        push_lists(entries, lambda: FileLists(folder), chunk=3)
        assert _pushed(folder) == want
    with pytest.raises(Exception, match="can't be next"):
        push_lists(entries.selectExpr("list_key", "idx + 1000 as idx", "element"), lambda: FileLists(folder))
