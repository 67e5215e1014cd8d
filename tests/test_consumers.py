"""Consumer groups give the same rows however the stream is cut into batches and across restarts."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from records_fixture import batches, record_rows, records_df
from topictally.operators import counts, lists
from topictally.operators.tokens import normalized_tokens
from topictally.sources.records import WIRE_SCHEMA, messages
from topictally.streaming import consumers as K
from topictally.streaming import folders, jobs
from topictally.streaming.sources import topic_stream


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _stage(spark, landing, rows, i):
    """Drop one file of rows into the landing folder, newer than the ones before it."""
    path = f"{landing}/b{i:03d}"
    spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.parquet(path)
    stamp = time.time() + i
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (stamp, stamp))


def _run_in_two_parts(spark, step, topics=None, n=4, **seed):
    run = folders.new_run_folder(spark, "test-consumer")
    landing = f"{run}/landing"
    parts = batches(record_rows(), n)
    c = K.Consumer(step, f"{run}/state", f"{run}/out", **seed)
    for i, rows in enumerate(parts[: n // 2]):
        _stage(spark, landing, rows, i)
    src = topic_stream(spark, landing, topics, max_files_per_trigger=1, recursive=True)
    jobs.await_done(jobs.run_consumer(src, c, f"{run}/ckpt"))
    first = c.output(spark).select("batch_id").distinct().count()
    for i, rows in enumerate(parts[n // 2:], start=n // 2):
        _stage(spark, landing, rows, i)
    src = topic_stream(spark, landing, topics, max_files_per_trigger=1, recursive=True)
    jobs.await_done(jobs.run_consumer(src, c, f"{run}/ckpt"))
    return c, first


def test_message_counter_independent_of_batches_and_restart(spark):
    c, first_run_batches = _run_in_two_parts(spark, K.message_count_step)
    assert first_run_batches == 2
    out = c.output(spark)
    assert out.select("batch_id").distinct().count() == 4
    want = counts.running_message_counts(messages(records_df(spark)))
    cols = ["topic", "partition", "offset", "word", "cnt"]
    assert _sorted(out, cols) == _sorted(want, cols)
    pos = {(r["topic"], r["partition"]): r["next_offset"] for r in c.positions(spark).collect()}
    ends = records_df(spark).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("e")).collect()
    assert pos == {(r["topic"], r["partition"]): r["e"] for r in ends}


def test_token_counter_independent_of_batches(spark):
    c, _ = _run_in_two_parts(spark, K.token_count_step)
    want = counts.running_token_counts(normalized_tokens(messages(records_df(spark))))
    cols = ["topic", "partition", "offset", "pos", "word", "cnt"]
    assert _sorted(c.output(spark), cols) == _sorted(want, cols)


def test_list_appends_continue_stored_lists(spark):
    # Stored lists made up for the test: 'pell' holds 3 entries, 'zzz' 1.
    stored = spark.createDataFrame(
        [("pell", 0, "pell"), ("pell", 1, "pell"), ("pell", 2, "pell"), ("zzz", 0, "zzz")],
        "list_key string, idx bigint, element string",
    )
    c, _ = _run_in_two_parts(spark, K.list_append_step, initial_state=K.stored_list_lengths(stored))
    want = lists.append_entries(messages(records_df(spark)), stored)
    cols = ["list_key", "idx", "element"]
    got = _sorted(c.output(spark), cols)
    assert got == _sorted(want, cols)
    pell = sorted(i for k, i, _ in got if k == "pell")
    assert pell[0] == 3 and pell == list(range(3, 3 + len(pell)))


def test_batch_runs_resume_like_a_stream(spark):
    run = folders.new_run_folder(spark, "test-runs")
    c = K.Consumer(K.message_count_step, f"{run}/state", f"{run}/out")
    for i, rows in enumerate(batches(record_rows(), 3)):
        c.run(records_df(spark, rows), i)
    # A retried run rewrites its own output and state and changes nothing.
    c.run(records_df(spark, batches(record_rows(), 3)[2]), 2)
    want = counts.running_message_counts(messages(records_df(spark)))
    cols = ["topic", "partition", "offset", "word", "cnt"]
    assert _sorted(c.output(spark), cols) == _sorted(want, cols)


def test_running_totals_match_batch_totals(spark):
    c, _ = _run_in_two_parts(spark, K.message_total_step)
    want = counts.message_totals(messages(records_df(spark)))
    assert _sorted(c.state(spark), ["topic", "word", "cnt"]) == _sorted(want, ["topic", "word", "cnt"])
