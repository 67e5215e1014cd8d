"""Window counts by record time that are final once written.

A window closes when the watermark, the latest record time minus a delay, passes its end.
Most windows of a large micro-batch open and close within it, so they are counted and
written straight away. Only what a later batch can still change is kept: the counts of open
windows, and the identities of records that may be delivered again before they are too late.
Both follow the delay, however large a batch is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.operators.counts import window_counts
from topictally.operators.tokens import split_words
from topictally.sources.records import RECORD_ID, distinct_records
from topictally.streaming.consumers import decoded_messages
from topictally.streaming.versions import VersionedTables


class ClosedWindows:
    """Counts space-split tokens per window; pass it to ``writeStream.foreachBatch``.

    ``<output_dir>/batch_id=<batch>`` holds the windows that a batch closed, and ``state_dir``
    the open ones. A retried batch starts from the state before it and rewrites its output.
    """

    def __init__(self, output_dir: str, state_dir: str, delay: str = "10 seconds", seconds: int = 5):
        self.output_dir, self.delay, self.seconds = output_dir, F.expr(f"interval {delay}"), seconds
        self.tables = VersionedTables(state_dir, {"open": None, "recent": None, "watermark": None})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        saved = self.tables.read(spark, self.tables.latest(spark, before=batch_id))
        # The watermark in microseconds; it begins at 1970, before which old producers stamped records without a time.
        before = saved["watermark"].first()["reached"] if saved else 0
        latest = batch.agg(F.unix_micros(F.max("timestamp") - self.delay)).first()[0]
        now = max(before, latest or 0)
        reached = F.timestamp_micros(F.lit(now))

        records = batch.select(*RECORD_ID, "timestamp", "value").where(F.col("timestamp") > F.timestamp_micros(F.lit(before)))
        if saved:
            records = records.join(saved["recent"].select(*RECORD_ID), RECORD_ID, "left_anti")
        counts = window_counts(split_words(decoded_messages(distinct_records(records))), self.seconds)
        if saved:
            counts = counts.unionByName(saved["open"]).groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt"))
        closed = F.col("window_start") + F.expr(f"interval {self.seconds} seconds") <= reached
        counts.where(closed).write.mode("overwrite").parquet(f"{self.output_dir}/batch_id={batch_id}")

        recent = records.select(*RECORD_ID, "timestamp").distinct()
        if saved:
            recent = recent.unionByName(saved["recent"])
        changes = {
            "open": counts.where(~closed),
            "recent": recent.where(F.col("timestamp") > reached),
            "watermark": spark.range(1).select(F.lit(now).cast("bigint").alias("reached")),
        }
        self.tables.publish(spark, batch_id, changes, whole=list(changes))
