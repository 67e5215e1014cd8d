"""Streaming jobs over a folder of tables, each run to the end of its input and read back.

Every job reads ``topic_records`` as a stream, runs with an ``availableNow``
trigger (consume everything present, then stop) in a fresh run folder under the
session's checkpoint folder, and returns what it wrote as a batch DataFrame.
The same job functions take ``{"processingTime": ...}`` triggers to run without
end.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.functions.time import epoch_millis, utc_timestamp
from topictally.operators.commits import positions
from topictally.operators.counts import preview_lines
from topictally.operators.generate import vocabulary_words
from topictally.operators.partitions import join_partitions
from topictally.operators.tokens import normalized_tokens
from topictally.sources.records import RECORD_ID, WIRE_SCHEMA, decode, distinct_records, read_records, read_table, table_path
from topictally.streaming import consumers as K
from topictally.streaming import folders, jobs
from topictally.streaming.fanout import Fanout
from topictally.streaming.sources import topic_stream
from topictally.streaming.sources import paced_word_stream as _paced
from topictally.streaming.versions import VersionedTables

WORDS = "words"


def _records_path(d: str) -> str:
    return table_path(d, "topic_records")


def _consume(
    spark: SparkSession, d: str, name: str, step, topics=None, text: bool = False, source: DataFrame | None = None,
    run_dir: str | None = None, **seed,
) -> tuple[K.Consumer, str]:
    """Run a consumer to the end of its input; with the ``run_dir`` of an earlier run it goes on where that one stopped."""
    run = run_dir or folders.new_run_folder(spark, name)
    c = K.Consumer(step, f"{run}/state", f"{run}/out", text_dir=f"{run}/lines" if text else None, **seed)
    records = topic_stream(spark, _records_path(d), topics) if source is None else source
    jobs.await_done(jobs.run_consumer(records, c, f"{run}/checkpoint"))
    return c, run


def message_count_consumer(spark: SparkSession, d: str) -> DataFrame:
    """The tally group: running count per whole message of topic words, one log line per record."""
    c, _ = _consume(spark, d, "message_count_consumer", K.message_count_step, [WORDS], text=True)
    return c.output(spark).select("topic", "partition", "offset", "word", "cnt", "line")


def token_count_consumer(spark: SparkSession, d: str) -> DataFrame:
    """Running count per normalized token over both topics, one line per token."""
    source = topic_stream(spark, _records_path(d)).select(*RECORD_ID, "value")
    c, _ = _consume(spark, d, "token_count_consumer", K.token_count_step, text=True, source=source)
    return c.output(spark).select("topic", "partition", "offset", "pos", "word", "cnt", "line")


def window_totals(spark: SparkSession, counted: K.Consumer) -> DataFrame:
    """Token counts per window over all batches of a consumer.

    Each batch counts a window's tokens once, so a single batch, as when a run catches up, has whole counts already.
    """
    parts = counted.output(spark)
    if counted.last_batch(spark) == 0:
        return parts.select("window_start", "word", "cnt")
    return parts.groupBy("window_start", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def batch_word_count_consumer(spark: SparkSession, d: str) -> DataFrame:
    """The batcher group: space-split token counts per 5 s window, summed over micro-batches.

    Each window's top ten lines are written as text under a time header.
    """
    c, run = _consume(spark, d, "batch_word_count_consumer", K.window_count_step)
    totals = window_totals(spark, c)
    jobs.write_preview(preview_lines(totals), f"{run}/preview")
    return totals


def group_starts(spark: SparkSession, d: str, group: str) -> DataFrame:
    """Where a consumer group goes on, by its latest commits: topic, partition, next_offset."""
    saved = positions(read_table(spark, d, "consumer_commits"), group)
    return saved.select("topic", "partition", F.col("committed_offset").alias("next_offset"))


def broker_word_count_consumer(
    spark: SparkSession, d: str, source: DataFrame | None = None, run_dir: str | None = None
) -> DataFrame:
    """The batcher group resumed at its committed positions: space-split token counts per 5 s window.

    ``source`` is a stream of topic records; without one the topic table is read. For a
    broker, ``starting_offsets(group_starts(spark, d, "batcher"), partitions)`` tells
    ``broker_stream`` where to start, so that earlier records aren't fetched. Partitions that
    the group never committed are read from their first record. The new positions are
    published after each batch's counts. Another run with the same ``run_dir`` reads only
    what came since, and returns the counts of that.
    """
    starts = group_starts(spark, d, "batcher")
    run = run_dir or folders.new_run_folder(spark, "broker_word_count_consumer")
    done = K.Consumer(K.window_count_step, f"{run}/state", f"{run}/out").last_batch(spark)
    c, _ = _consume(spark, d, "", K.window_count_step, source=source, run_dir=run, initial_positions=starts)
    new = c.output(spark).where(F.col("batch_id") > (-1 if done is None else done))
    return new.groupBy("window_start", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def time_starts(records: DataFrame, start: str) -> DataFrame:
    """Per partition, the first offset stamped at or after ``start``, or the partition's end without one."""
    first = F.min(F.when(F.col("timestamp") >= utc_timestamp(start), F.col("offset")))
    return records.groupBy("topic", "partition").agg(F.coalesce(first, F.max("offset") + 1).alias("next_offset"))


def replay_from_time(spark: SparkSession, d: str, start: str = "2026-03-05T00:00:00Z", run_dir: str | None = None) -> DataFrame:
    """Records from the first offset of each partition stamped at or after ``start``, read on as a stream.

    Each topic's lowest start is pushed down to the scan, which skips the parts of the topic
    table before it. Another run with the same ``run_dir`` goes on with what came since.
    """
    run = run_dir or folders.new_run_folder(spark, "replay_from_time")
    begun = VersionedTables(f"{run}/starts", {"starts": None})
    if begun.latest(spark) is None:
        begun.publish(spark, 0, {"starts": time_starts(read_records(spark, d), start)})
    starts = begun.read(spark, 0)["starts"]
    lowest = starts.groupBy("topic").agg(F.min("next_offset").alias("low")).collect()  # one row per topic
    known = F.col("topic").isin([r["topic"] for r in lowest])
    wanted = reduce(Column.__or__, [(F.col("topic") == r["topic"]) & (F.col("offset") >= r["low"]) for r in lowest], ~known)
    source = topic_stream(spark, _records_path(d)).where(wanted)
    c, _ = _consume(spark, d, "", K.record_step, source=source, run_dir=run, initial_positions=starts)
    return c.output(spark).select("topic", "partition", "offset", "value", "timestamp")


def list_sink_consumer(spark: SparkSession, d: str) -> DataFrame:
    """The lister group: the whole list store after appending topic words to the stored lists."""
    stored = read_table(spark, d, "list_snapshot").select("list_key", "idx", "element")
    c, _ = _consume(
        spark, d, "list_sink_consumer", K.list_append_step, [WORDS], initial_state=K.stored_list_lengths(stored)
    )
    return stored.unionByName(c.output(spark).select("list_key", "idx", "element"))


def consumer_fanout(spark: SparkSession, d: str, run_dir: str | None = None, stopped: Collection[str] = ()) -> DataFrame:
    """One read of topic words feeding three consumers, each with its own positions and state.

    running = rows the running counter emitted, batch = sum of window counts,
    list = entries appended. Consumers in ``stopped`` take no records in this run; without
    them, a later run with the same ``run_dir`` first gives them what they missed.
    """
    run = run_dir or folders.new_run_folder(spark, "consumer_fanout")
    steps = {"running": K.message_count_step, "batch": K.window_count_step, "list": K.list_append_step}
    consumers = {name: K.Consumer(step, f"{run}/{name}/state", f"{run}/{name}/out") for name, step in steps.items()}
    fanout = Fanout(consumers, f"{run}/backlog", stopped)
    jobs.await_done(jobs.run_consumer(topic_stream(spark, _records_path(d), [WORDS]), fanout, f"{run}/checkpoint"))
    counts = []
    for name, c in consumers.items():
        if name not in stopped:
            fanout.catch_up(spark, name)
            n = F.sum("cnt") if name == "batch" else F.count(F.lit(1))
            counts.append(c.output(spark).agg(n.cast("bigint").alias("cnt")).select(F.lit(name).alias("consumer"), "cnt"))
    return reduce(DataFrame.unionByName, counts)


def message_totals_stream(spark: SparkSession, d: str) -> DataFrame:
    """Records per (topic, whole message), kept up to date over the stream."""
    c, _ = _consume(spark, d, "message_totals_stream", K.message_total_step)
    return c.state(spark).select("topic", "word", "cnt")


def token_totals_stream(spark: SparkSession, d: str) -> DataFrame:
    """Normalized token totals per topic, kept up to date over the stream."""
    c, _ = _consume(spark, d, "token_totals_stream", K.token_total_step)
    return c.state(spark).select("topic", "word", "cnt")


def archive_topic_records(spark: SparkSession, d: str) -> DataFrame:
    """The topic archived, decoded, into folders by topic and UTC date, read back."""
    c, _ = _consume(spark, d, "archive_topic_records", K.archive_step, folders_by=["topic", "dt"])
    return c.output(spark).select("topic", "partition", "offset", "key", "value", "timestamp", "dt")


def topic_roundtrip(spark: SparkSession, d: str) -> DataFrame:
    """Publish decoded records to a new topic table as UTF-8 bytes, then read it back as a stream.

    The records keep their topic, partition, offset and timestamp.
    """
    run = folders.new_run_folder(spark, "topic_roundtrip")
    text = decode(distinct_records(read_records(spark, d)))
    published = text.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")}).select(*WIRE_SCHEMA.fieldNames())
    published.write.mode("errorifexists").parquet(f"{run}/topic")
    c, _ = _consume(spark, d, "", K.archive_step, source=topic_stream(spark, f"{run}/topic"), run_dir=run)
    return c.output(spark).select("topic", "partition", "offset", "key", "value", epoch_millis("timestamp").alias("ts_ms"))


def _day_cuts(records: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per partition and run k (1..len(days)+1): the offset range [lo, hi) of the records of run k.

    Run k ends at the first offset stamped on or after midnight of days[k-1];
    the cut is past the last offset when no record is that late.
    """
    parts = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("__end"))
    firsts = []
    for i, day in enumerate(days):
        t = utc_timestamp(day.isoformat() + "T00:00:00")
        firsts.append(F.min(F.when(F.col("timestamp") >= t, F.col("offset"))).alias(f"__c{i}"))
    cuts = records.groupBy("topic", "partition").agg(*firsts).join(parts, ["topic", "partition"])
    cols = [F.coalesce(F.col(f"__c{i}"), F.col("__end")) for i in range(len(days))]
    # Cut offsets never fall: a later midnight cannot cut before an earlier one.
    mono = [cols[0]]
    for c in cols[1:]:
        mono.append(F.greatest(mono[-1], c))
    bounds = [F.lit(None).cast("bigint"), *mono, F.lit(None).cast("bigint")]
    runs = F.array(*[
        F.struct(F.lit(k + 1).alias("run"), bounds[k].alias("lo"), bounds[k + 1].alias("hi"))
        for k in range(len(days) + 1)
    ])
    return cuts.select("topic", "partition", F.explode(runs).alias("r")).select("topic", "partition", "r.*")


def daily_incremental_message_counts(spark: SparkSession, d: str, first_day: str = "2026-03-02", runs: int = 7) -> DataFrame:
    """The running message counter of topic words run once per UTC day, each run resuming from the last.

    Run k consumes, per partition, the offsets from the previous run's
    committed position up to the first offset stamped on or after the next
    midnight. State and positions are saved after every run.
    """
    run_dir = folders.new_run_folder(spark, "daily_incremental_message_counts")
    words = read_records(spark, d).where(F.col("topic") == WORDS)
    start = dt.date.fromisoformat(first_day)
    midnights = [start + dt.timedelta(days=k) for k in range(1, runs)]
    # Written once: every run uses them, and finding them reads all records.
    cuts = folders.kept(_day_cuts(words.select("topic", "partition", "offset", "timestamp"), midnights), "day-cuts")
    c = K.Consumer(K.message_count_step, f"{run_dir}/state", f"{run_dir}/out")
    for k in range(1, runs + 1):
        bounds = cuts.where(F.col("run") == k).select("topic", "partition", "lo", "hi")
        j = join_partitions(words, bounds, "inner")
        keep = (F.col("lo").isNull() | (F.col("offset") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("offset") < F.col("hi")))
        c.run(j.where(keep).select(*WIRE_SCHEMA.fieldNames()), k)
    out = c.output(spark)
    return out.select("topic", "partition", "offset", F.col("batch_id").cast("int").alias("run"), "word", "cnt")


def daily_cumulative_token_totals(spark: SparkSession, d: str, first_day: str = "2026-03-02", days: int = 7) -> DataFrame:
    """Normalized token totals per topic upserted one UTC day at a time; the totals after every day.

    Records before the first day count on the first day and records after the
    last day on the last. Each day's totals are a complete table version.
    """
    run_dir = folders.new_run_folder(spark, "daily_cumulative_token_totals")
    first = dt.date.fromisoformat(first_day)
    recs = read_records(spark, d)
    totals_root = f"{run_dir}/totals"

    def midnight(k: int):
        return utc_timestamp((first + dt.timedelta(days=k)).isoformat() + "T00:00:00")

    for k in range(days):
        # A plain range on the timestamp, so the scan skips row groups of other days.
        cond = F.lit(True)
        if k > 0:
            cond = cond & (F.col("timestamp") >= midnight(k))
        if k < days - 1:
            cond = cond & (F.col("timestamp") < midnight(k + 1))
        day_recs = recs.where(cond)
        toks = normalized_tokens(K.decoded_messages(distinct_records(day_recs)).drop("timestamp"))
        added = toks.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("cnt"))
        if k > 0:
            prev = folders.read_version(spark, totals_root, k - 1)
            added = prev.unionByName(added).groupBy("topic", "word").agg(F.sum("cnt").alias("cnt"))
        folders.write_version(added.select("topic", "word", F.col("cnt").cast("bigint").alias("cnt")), totals_root, k)
    all_days = spark.read.parquet(totals_root)
    day = F.date_add(F.lit(first), F.col("v").cast("int"))
    return all_days.select(day.alias("day"), "topic", "word", "cnt")


PRODUCED = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def produce_until(spark: SparkSession, d: str, run: str, n: int, seed: int, interval_ms: int) -> DataFrame:
    """Run the paced producer until the topic table in ``run`` has ``n`` records; its key and value are read back as text.

    The checkpoint keeps the position, so another call goes on from it.
    """
    words = vocabulary_words(read_table(spark, d, "vocabulary"))
    sent = _paced(spark, words, seed, interval_ms, until=n)
    sent = sent.withColumns({c: F.col(c).cast("binary") for c in ("key", "value")})
    q = sent.writeStream.format("parquet").option("checkpointLocation", f"{run}/checkpoint").start(f"{run}/topic")

    def reached() -> int:
        end = json.loads(q.lastProgress.json)["sources"][0]["endOffset"] if q.lastProgress else None
        return end["next"] if end else 0

    try:
        while q.isActive and reached() < n:
            time.sleep(0.2)
        if q.exception() is not None:
            raise q.exception()
        q.processAllAvailable()
    finally:
        q.stop()
    topic = spark.read.schema(PRODUCED).parquet(f"{run}/topic")
    return topic.withColumns({c: F.col(c).cast("string") for c in ("key", "value")})


def paced_word_stream(spark: SparkSession, d: str, n: int = 1000, seed: int = 42, interval_ms: int = 100) -> DataFrame:
    """The first ``n`` records of the endless paced word stream, written to a topic table."""
    return produce_until(spark, d, folders.new_run_folder(spark, "paced_word_stream"), n, seed, interval_ms)


def producer_pace_change(
    spark: SparkSession, d: str, first: int = 40, n: int = 50, intervals: tuple[int, int] = (300, 1500), seed: int = 42
) -> DataFrame:
    """The first ``n`` records of a producer that is stopped after ``first`` and restarted with another interval."""
    run = folders.new_run_folder(spark, "producer_pace_change")
    produce_until(spark, d, run, first, seed, intervals[0])
    sent = produce_until(spark, d, run, n, seed, intervals[1])
    pace = F.when(F.col("offset") < first, intervals[0]).otherwise(intervals[1]).cast("bigint")
    return sent.select("offset", "key", "value", "timestamp", pace.alias("interval_ms"))


def trigger_word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Space-split word counts per micro-batch (processing-time trigger), by arrival rather than record time.

    The bounded run consumes the table in one or more triggers; an endless run
    uses ``{"processingTime": "5 seconds"}``.
    """
    run = folders.new_run_folder(spark, "trigger_word_counts")
    q = (
        topic_stream(spark, _records_path(d)).writeStream.foreachBatch(jobs.trigger_counts_sink(f"{run}/out"))
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.await_done(q)
    return spark.read.parquet(f"{run}/out").select("batch_id", "trigger_time", "word", "cnt")


def watermarked_window_counts(spark: SparkSession, d: str, delay: str = "10 seconds") -> DataFrame:
    """Event-time 5 s window counts with a watermark; windows are emitted once, when closed."""
    run = folders.new_run_folder(spark, "watermarked_window_counts")
    q = jobs.watermarked_window_counts(topic_stream(spark, _records_path(d)), f"{run}/out", f"{run}/checkpoint", delay)
    jobs.await_done(q)
    return spark.read.parquet(f"{run}/out").select("window_start", "word", "cnt")


def resume_message_counter(spark: SparkSession, d: str) -> DataFrame:
    """The tally group restarted from its saved counts and positions, consuming topic words as a stream.

    The counter's first batch starts from the snapshot: counts per
    (partition, message) and the next offset per partition; records below it
    are skipped, later ones continue the saved counts.
    """
    snap = read_table(spark, d, "count_snapshot").where(F.col("group_id") == "tally")
    saved = snap.groupBy("topic", "partition", "word").agg(F.sum("cnt").alias("cnt"))
    positions = snap.groupBy("topic", "partition").agg(F.max("through_offset").alias("next_offset"))
    c, _ = _consume(
        spark, d, "resume_message_counter", K.message_count_step, [WORDS], text=True,
        initial_state=saved, initial_positions=positions,
    )
    return c.output(spark).select("topic", "partition", "offset", "word", "cnt", "line")


def resume_list_sink(spark: SparkSession, d: str) -> DataFrame:
    """The lister group restarted from its committed positions, appending after the stored lists.

    Returns the appended entries only; the new positions are the consumer's.
    """
    stored = read_table(spark, d, "list_snapshot")
    pos = group_starts(spark, d, "lister")
    c, _ = _consume(
        spark, d, "resume_list_sink", K.list_append_step, [WORDS],
        initial_state=K.stored_list_lengths(stored), initial_positions=pos,
    )
    return c.output(spark).select("list_key", "idx", "element")
