"""Jobs that run again take in what is new, once, and nothing else."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from topictally.plans import batch, streams, topics
from topictally.sources.records import WIRE_SCHEMA
from topictally.streaming import folders
from topictally.streaming.sources import starting_offsets

T0 = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


class Topic:
    """A folder of tables whose topic grows by a file at a time; all messages are made up for the tests."""

    def __init__(self, spark):
        self.spark, self.files = spark, 0
        self.folder = folders.new_run_folder(spark, "test-topic")
        commits = [("batcher", "words", 0, 3, T0, "m"), ("batcher", "words", 0, 2, T0 - dt.timedelta(1), "m")]
        self._table("consumer_commits", commits, "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp, member_id string")
        snapshot = [("tally", "words", 0, "pell", 2, 2, T0), ("tally", "words", 0, "gone", 7, 2, T0)]
        self._table("count_snapshot", snapshot, "group_id string, topic string, partition int, word string, cnt bigint, through_offset bigint, saved_at timestamp")

    def _table(self, name, rows, schema):
        self.spark.createDataFrame(rows, schema).write.parquet(f"{self.folder}/{name}.parquet")

    def add(self, offsets, word="pell", partition=0):
        rows = [(b"k", word.encode(), "words", partition, o, T0 + dt.timedelta(seconds=o - 5)) for o in offsets]
        path = f"{self.folder}/topic_records.parquet".removeprefix("file:")
        before = set(os.listdir(path)) if os.path.exists(path) else set()
        self.spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        self.files += 1
        for f in set(os.listdir(path)) - before:
            os.utime(os.path.join(path, f), (time.time() + self.files,) * 2)


@pytest.fixture
def topic(spark):
    t = Topic(spark)
    t.add(range(10))
    return t


def test_a_broker_subscription_starts_at_each_position(spark):
    positions = spark.createDataFrame([("words", 1, 40), ("notes", 0, 7), ("other", 0, 1)], "topic string, partition int, next_offset bigint")
    assert json.loads(starting_offsets(positions, {"words": 3, "notes": 1})) == {"words": {"0": -2, "1": 40, "2": -2}, "notes": {"0": 7}}


def test_a_second_run_of_the_window_counter_reads_nothing(spark, topic):
    run = folders.new_run_folder(spark, "test-windows")

    def counted():
        return streams.broker_word_count_consumer(spark, topic.folder, run_dir=run).agg(F.sum("cnt")).first()[0]

    assert counted() == 7  # from offset 3, the latest commit
    assert counted() is None
    topic.add([9, 10, 11])
    assert counted() == 2


def test_a_stopped_consumer_catches_up(spark, topic):
    run = folders.new_run_folder(spark, "test-fanout")

    def counted(*stopped):
        return {r["consumer"]: r["cnt"] for r in streams.consumer_fanout(spark, topic.folder, run, stopped).collect()}

    assert counted("list") == {"running": 10, "batch": 10}
    topic.add([10, 11, 11, 5])
    assert counted("list", "batch") == {"running": 12}
    topic.add([12])
    assert counted() == {"running": 13, "batch": 13, "list": 13}
    lists = spark.read.parquet(f"{run}/list/out").orderBy("idx").collect()
    assert [r["idx"] for r in lists] == list(range(13))


def test_totals_are_updated_in_place(spark, topic):
    root = folders.new_run_folder(spark, "test-totals")

    def merged():
        return {r["word"]: tuple(r)[1:] for r in batch.merge_message_totals(spark, topic.folder, root).collect()}

    assert merged() == {"pell": (2, 8, 10), "gone": (7, 0, 7)}
    assert merged() == {"pell": (10, 0, 10), "gone": (7, 0, 7)}
    topic.add([10], "lun")
    assert merged() == {"pell": (10, 0, 10), "gone": (7, 0, 7), "lun": (0, 1, 1)}


def test_new_records_are_admitted_once_in_any_order(spark, topic):
    root = folders.new_run_folder(spark, "test-admitted")
    topic.add([20, 20, 22])
    assert batch.dedupe_records(spark, topic.folder, root).count() == 12
    topic.add([21, 5, 22])
    rows = batch.dedupe_records(spark, topic.folder, root)
    assert sorted(r["offset"] for r in rows.collect()) == [*range(10), 20, 21, 22]


def test_a_replay_goes_on_as_a_stream(spark, topic):
    run = folders.new_run_folder(spark, "test-replay")
    topic.add([3], partition=1)  # nothing late enough yet

    def replayed():
        rows = streams.replay_from_time(spark, topic.folder, "2026-03-05T00:00:00Z", run).collect()
        return sorted((r["partition"], r["offset"]) for r in rows)

    assert replayed() == [(0, o) for o in range(5, 10)]
    topic.add([10])
    topic.add([4], partition=1)
    assert replayed() == [*((0, o) for o in range(5, 11)), (1, 4)]


def test_corrected_windows_stay_as_they_are(spark, topic):
    root = folders.new_run_folder(spark, "test-corrected")
    late = [(None, b"pell", "words", 0, 100 + i, T0 + dt.timedelta(seconds=s)) for i, s in enumerate([90, 0, 91])]
    spark.createDataFrame(late, WIRE_SCHEMA).write.mode("append").parquet(f"{topic.folder}/topic_records.parquet")
    for _ in range(2):
        rows = topics.late_window_corrections(spark, topic.folder, root).collect()
        assert [(r["counted"], r["missed"], r["cnt"]) for r in rows] == [(5, 1, 6)]
        published = os.listdir(f"{root}/published".removeprefix("file:"))
        assert sorted(n for n in published if n.isdigit()) == ["0", "1"]


def test_late_records_are_told_in_small_buckets(spark):
    seconds = {0: 0, 5: 100, 6: 86, 40_000: 84, 40_001: 101, 90_000: 200, 90_001: None, 90_002: 150}
    rows = [(b"k", b"pell", "words", 0, o, s and T0 + dt.timedelta(seconds=s)) for o, s in seconds.items() if s != 0]
    judged = topics.with_dropped(spark.createDataFrame([*rows, (b"k", None, "words", 0, 0, T0)], WIRE_SCHEMA), 10, 5)
    assert {r["offset"]: r["dropped"] for r in judged.collect()} == {o: o in (6, 40_000, 90_002) for o in seconds}
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert {int(n) for n in re.findall(r"pmod\(offset#\d+L?, (\d+)", plan)} == {1 << 12}  # a window holds the messages of its bucket


def test_rekeyed_messages_share_a_partition(spark, sf0001):
    rows = topics.rekey_topic_by_message(spark, sf0001).toPandas()
    assert (rows.groupby("message")["new_partition"].nunique() == 1).all() and set(rows["new_partition"]) == set(range(8))
    for _, part in rows.groupby("new_partition"):
        assert sorted(part["new_offset"]) == list(range(len(part)))
    ordered = rows.sort_values(["message", "partition", "offset"])
    assert (ordered.groupby(["message", "partition"])["new_offset"].diff().dropna() > 0).all()


def test_a_producer_changes_its_pace(spark, sf0001):
    rows = streams.producer_pace_change(spark, sf0001, first=12, n=16, intervals=(300, 1500)).orderBy("offset").collect()
    assert [(r["offset"], r["interval_ms"]) for r in rows] == [(i, 300 if i < 12 else 1500) for i in range(16)]
    assert len({r["key"] for r in rows}) == 16
    for part, ms in ((rows[:12], 300), (rows[12:], 1500)):
        span, least = (part[-1]["timestamp"] - part[0]["timestamp"]).total_seconds(), (len(part) - 1) * ms / 1000
        assert least - 1 <= span <= 2 * least + 5
    again = streams.producer_pace_change(spark, sf0001, first=3, n=5, intervals=(50, 70)).orderBy("offset").collect()
    assert [(r["key"], r["value"]) for r in again] == [(r["key"], r["value"]) for r in rows[:5]]
