"""Start a pipeline by goal name: the producer or one of the consumer groups.

Goal names are case-insensitive; an unknown name raises ``ValueError``.

- ``producer``: an endless paced stream of keyed vocabulary words written to a
  topic table (key and value as UTF-8 bytes), with one receipt line per record.
- ``tally``: running count per whole message of topic words; one
  '(word, cnt)' line per record.
- ``batcher``: space-split token counts per 5 s window of both topics; each
  batch's top ten lines per window under a time header.
- ``lister``: each words message appended to the list it names, after the
  stored lists.
- ``tokens``: running count per normalized token of both topics; one line per
  token.

Every goal keeps its checkpoint, state and output under ``out_dir``. Consumers read the
topic table unless they are given another stream of records, such as a broker
subscription, and what a batch wrote can be delivered to an outside service as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topictally.functions.text import receipt_line
from topictally.functions.time import epoch_millis
from topictally.operators.counts import preview_lines
from topictally.operators.generate import vocabulary_words
from topictally.sources.records import read_table, table_path
from topictally.streaming import consumers as K
from topictally.streaming import jobs
from topictally.streaming.sources import paced_word_stream, topic_stream

GOALS = ("producer", "tally", "batcher", "lister", "tokens")


def goal_name(goal: str) -> str:
    g = (goal or "").strip().lower()
    if g not in GOALS:
        raise ValueError(f"unknown goal {goal!r}; expected one of {', '.join(GOALS)}")
    return g


class _ProducerSink:
    """Writes each batch of produced records to the topic table and its receipt lines as text."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        b = batch.persist()
        try:
            b.select(
                F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                "topic", "partition", "offset", "timestamp",
            ).write.mode("overwrite").parquet(f"{self.out_dir}/topic/batch_id={batch_id}")
            lines = b.select(receipt_line("key", "value", "topic", epoch_millis("timestamp")).alias("line"), "offset")
            lines.orderBy("offset").select("line").write.mode("overwrite").text(f"{self.out_dir}/receipts/batch_id={batch_id}")
        finally:
            b.unpersist()


class _Delivering:
    """Runs a batch through ``sink`` and then delivers what it wrote; a retried batch is delivered again."""

    def __init__(self, sink: Callable[[DataFrame, int], None], output_dir: str, deliver: Callable[[DataFrame], None]):
        self.sink, self.output_dir, self.deliver = sink, output_dir, deliver

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.sink(batch, batch_id)
        self.deliver(batch.sparkSession.read.parquet(f"{self.output_dir}/batch_id={batch_id}"))


class _BatcherSink(K.Consumer):
    """The window-count consumer that also writes each batch's preview text."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        counts = batch.sparkSession.read.parquet(f"{self.output_dir}/batch_id={batch_id}")
        jobs.write_preview(preview_lines(counts), f"{self.text_dir}/batch_id={batch_id}")


def start(
    spark: SparkSession,
    goal: str,
    tables_dir: str,
    out_dir: str,
    trigger: dict | None = None,
    topic: str = "words",
    interval_ms: int = 100,
    seed: int = 42,
    source: DataFrame | None = None,
    deliver: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the pipeline ``goal`` reading the tables in ``tables_dir``; returns the running query.

    ``source`` is a stream of topic records that a consumer reads instead of the topic
    table, such as ``broker_stream(spark, servers, topics)``. ``deliver`` is called with
    what each batch wrote: ``lambda rows: write_broker_topic(rows, servers, topic)``
    publishes the producer's records, and ``lambda rows: push_lists(rows, client)`` sends
    the lister's entries to a list store.
    """
    g = goal_name(goal)
    trig = trigger or ({"processingTime": "5 seconds"} if g == "batcher" else jobs.CATCH_UP)
    ckpt = f"{out_dir}/checkpoint"
    if g == "producer":
        words = vocabulary_words(read_table(spark, tables_dir, "vocabulary"))
        s = paced_word_stream(spark, words, seed, interval_ms, topic=f"{topic}_out")
        t = trigger or {"processingTime": "5 seconds"}
        sink = _ProducerSink(out_dir)
        sink = sink if deliver is None else _Delivering(sink, f"{out_dir}/topic", deliver)
        return s.writeStream.foreachBatch(sink).option("checkpointLocation", ckpt).trigger(**t).start()
    records = topic_stream(spark, table_path(tables_dir, "topic_records")) if source is None else source
    if g in ("tally", "lister"):
        records = records.where(F.col("topic") == topic)
    state, out = f"{out_dir}/state", f"{out_dir}/out"
    if g == "tally":
        c = K.Consumer(K.message_count_step, state, out, text_dir=f"{out_dir}/lines")
    elif g == "tokens":
        c = K.Consumer(K.token_count_step, state, out, text_dir=f"{out_dir}/lines")
    elif g == "batcher":
        c = _BatcherSink(K.window_count_step, state, out, text_dir=f"{out_dir}/preview")
    else:
        stored = read_table(spark, tables_dir, "list_snapshot")
        c = K.Consumer(K.list_append_step, state, out, initial_state=K.stored_list_lengths(stored))
    return jobs.run_consumer(records, c if deliver is None else _Delivering(c, out, deliver), ckpt, trig)
