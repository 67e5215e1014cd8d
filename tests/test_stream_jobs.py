"""Streaming jobs without a fixed answer, checked by what they are for."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

from pyspark.sql import functions as F

from topictally.operators import counts
from topictally.operators.tokens import split_words
from topictally.plans import streams
from topictally.sources.records import WIRE_SCHEMA, messages, read_records
from topictally.streaming import consumers, folders, jobs
from topictally.streaming.sources import topic_stream
from topictally.streaming.windows import ClosedWindows

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def _stage(spark, landing, rows, i):
    path = f"{landing}/b{i:03d}"
    spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.parquet(path)
    stamp = time.time() + i
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _rec(offset, seconds, text):
    # Made-up messages on one partition.
    return (None, text.encode(), "words", 0, offset, T0 + dt.timedelta(seconds=seconds))


def test_watermark_drops_records_that_arrive_too_late(spark):
    run = folders.new_run_folder(spark, "test-watermark")
    landing = f"{run}/landing"
    _stage(spark, landing, [_rec(o, o, "pell lun") for o in range(60)], 0)
    _stage(spark, landing, [_rec(60, 200, "pell")], 1)
    # Spark measures lateness against the previous batch's watermark (190 s here);
    # this record is 180 s behind it and is dropped.
    _stage(spark, landing, [_rec(61, 20, "late"), _rec(62, 210, "pell")], 2)
    _stage(spark, landing, [_rec(63, 400, "pell")], 3)
    src = topic_stream(spark, landing, max_files_per_trigger=1, recursive=True)
    jobs.await_done(jobs.watermarked_window_counts(src, f"{run}/out", f"{run}/ckpt", "10 seconds"))
    out = spark.read.schema("window_start timestamp, word string, cnt bigint").parquet(f"{run}/out")
    rows = {(r["window_start"].replace(tzinfo=None), r["word"]): r["cnt"] for r in out.collect()}
    assert ("late" not in {w for _, w in rows})
    assert out.count() == len(rows)
    first = dt.datetime(2026, 3, 2)
    assert rows[(first, "pell")] == 5 and rows[(first, "lun")] == 5


def test_only_open_windows_and_recent_records_are_kept_between_batches(spark):
    run = folders.new_run_folder(spark, "test-open-windows")
    sink = ClosedWindows(f"{run}/out", f"{run}/state", "10 seconds")
    first = [_rec(o, o, "pell lun") for o in range(1000)]
    sink(spark.createDataFrame(first, WIRE_SCHEMA), 0)
    kept = sink.tables.read(spark, sink.tables.latest(spark))
    assert kept["recent"].count() == 10 and kept["open"].select("window_start").distinct().count() == 3
    # Records 995 to 999 are delivered again, and their window goes on; a retried batch changes nothing.
    for _ in range(2):
        sink(spark.createDataFrame([*first[995:], _rec(1000, 999, "pell"), _rec(1001, 2000, "pell")], WIRE_SCHEMA), 1)
    rows = spark.read.parquet(f"{run}/out").where("word = 'pell'").orderBy("window_start").collect()
    assert [r["cnt"] for r in rows] == [5] * 199 + [6]


def test_trigger_counts_cover_every_token_once(spark, sf0001):
    out = streams.trigger_word_counts(spark, sf0001)
    tokens = split_words(messages(read_records(spark, sf0001))).count()
    assert out.agg(F.sum("cnt")).first()[0] == tokens
    assert out.groupBy("batch_id", "word").count().where(F.col("count") > 1).count() == 0


def test_watermarked_counts_never_exceed_window_counts(spark, sf0001):
    got = streams.watermarked_window_counts(spark, sf0001)
    exact = counts.window_counts(split_words(messages(read_records(spark, sf0001))), 5)
    j = got.join(exact.withColumnRenamed("cnt", "x"), ["window_start", "word"], "left")
    assert j.where(F.col("x").isNull() | (F.col("cnt") > F.col("x"))).count() == 0


def test_paced_stream_first_records(spark, sf0001):
    a = streams.paced_word_stream(spark, sf0001, n=300).orderBy("offset").collect()
    assert [r["offset"] for r in a] == list(range(300))
    assert len({r["key"] for r in a}) == 300 and all(UUID4.match(r["key"]) for r in a)
    ts = [r["timestamp"] for r in a]
    assert ts == sorted(ts)
    assert (ts[-1] - ts[0]).total_seconds() >= 299 * 0.1 - 1
    b = streams.paced_word_stream(spark, sf0001, n=50).orderBy("offset").collect()
    assert [(r["key"], r["value"]) for r in b] == [(r["key"], r["value"]) for r in a[:50]]


def test_a_preview_ranks_words_once(spark):
    rows = [(T0, "pell", 2), (T0, "lun", 7), (T0, None, 9), (T0 + dt.timedelta(seconds=5), "", 1), (None, "lun", 3)]
    text = jobs.preview_text(counts.preview_lines(spark.createDataFrame(rows, "window_start timestamp, word string, cnt bigint"), 2))
    time = f"Time: {int(T0.timestamp())}"
    lines = [(r["rank"], r["line"]) for r in text.orderBy("window_start", "rank").collect()]
    assert lines == [(0, None), (1, "(lun,3)"), (0, f"{time}000 ms"), (1, None), (2, "(lun,7)"), (0, f"{time[:-1]}5000 ms"), (1, "(,1)")]
    plan = text._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Window [" in line for line in plan.splitlines()) == 1


def test_window_counts_are_added_up_only_over_several_batches(spark):
    run = folders.new_run_folder(spark, "test-window-totals")
    c = consumers.Consumer(consumers.window_count_step, f"{run}/state", f"{run}/out")
    for batch, (rows, want) in enumerate([([_rec(0, 0, "pell lun pell")], {"pell": 2, "lun": 1}), ([_rec(1, 1, "pell")], {"pell": 3, "lun": 1})]):
        c.run(spark.createDataFrame([*rows, *rows], WIRE_SCHEMA), batch)
        totals = streams.window_totals(spark, c)
        assert {r["word"]: r["cnt"] for r in totals.collect()} == want and totals.columns == ["window_start", "word", "cnt"]
        assert ("Aggregate" in totals._jdf.queryExecution().optimizedPlan().toString()) == (batch > 0)
