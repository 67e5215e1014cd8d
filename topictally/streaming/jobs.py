"""Streaming jobs: running consumers, previews, trigger counts and watermarked window counts.

Each job takes a streaming DataFrame and folders and returns a started
``StreamingQuery``. ``trigger`` is ``{"availableNow": True}`` for a bounded
catch-up run (consume what is there, then stop) or e.g.
``{"processingTime": "5 seconds"}`` for an endless consumer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topictally.functions.time import epoch_millis
from topictally.operators.tokens import split_words
from topictally.sources.records import RECORD_ID
from topictally.streaming.consumers import decoded_messages
from topictally.streaming.windows import ClosedWindows

CATCH_UP = {"availableNow": True}


def await_done(*queries: StreamingQuery) -> None:
    """Wait for bounded runs to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")


def run_consumer(
    stream: DataFrame, consumer: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict = CATCH_UP, name: str | None = None
) -> StreamingQuery:
    """Start ``consumer`` on ``stream``; the checkpoint holds the source position of the group."""
    w = stream.writeStream.foreachBatch(consumer).option("checkpointLocation", checkpoint).trigger(**trigger)
    if name:
        w = w.queryName(name)
    return w.start()


def preview_text(lines: DataFrame) -> DataFrame:
    """Printable rows of preview lines (window_start, rank, line): before each window's lines a 'Time: <ms> ms' header of rank 0."""
    time = F.concat(F.lit("Time: "), epoch_millis("window_start").cast("string"), F.lit(" ms"))
    header, own = F.struct(F.lit(0).alias("rank"), time.alias("line")), F.struct("rank", "line")
    # Header and line come from one row, so that the ranking below isn't computed for each.
    return lines.select("window_start", F.inline(F.when(F.col("rank") == 1, F.array(header, own)).otherwise(F.array(own))))


def write_preview(lines: DataFrame, text_dir: str) -> None:
    """Write preview lines as text in the order of their windows, each window's lines under its header."""
    p = preview_text(lines).orderBy("window_start", "rank")
    p.select("line").write.mode("overwrite").text(text_dir)


def trigger_counts_sink(output_dir: str):
    """foreachBatch writer of per-trigger word counts, stamped with the batch id and trigger time."""

    def write(batch: DataFrame, batch_id: int) -> None:
        t = split_words(decoded_messages(batch.dropDuplicates(RECORD_ID)))
        c = t.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
        c.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.current_timestamp().alias("trigger_time"),
            "word",
            "cnt",
        ).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    return write


def watermarked_window_counts(
    stream: DataFrame, output_dir: str, checkpoint: str, delay: str = "10 seconds", seconds: int = 5,
    trigger: dict = CATCH_UP,
) -> StreamingQuery:
    """Event-time window counts of space-split tokens, each window written once when it closes.

    Records older than the watermark (latest record time minus ``delay``) when they arrive are
    dropped; lateness is measured against the watermark of the previous micro-batch. What is
    kept from batch to batch is described at :class:`ClosedWindows`.
    """
    sink = ClosedWindows(output_dir, f"{checkpoint}/windows", delay, seconds)
    return run_consumer(stream.select(*RECORD_ID, "timestamp", "value"), sink, checkpoint, trigger)
