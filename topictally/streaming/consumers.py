"""Consumer groups as micro-batch processors with committed positions and saved state.

A consumer handles each micro-batch of delivered records in three steps:

1. drop records it has already consumed: repeats within the batch, and records
   below its committed position (next offset to read) of their partition; a record
   below the position that it never consumed is an error;
2. compute its output for the new records, continuing its saved state
   (a running count per key, or the length of each keyed list);
3. write the output, then publish the new state and the new positions together.

Output is written to a folder named by the batch id, so a batch retried after a
failure or replayed after a restart rewrites the same files: output is written
exactly once. State and positions are versioned tables: a batch adds the keys and
partitions that it changed, however large the state is, and a crash leaves the version
before it. The same processor runs a batch DataFrame as one "run" (see
:meth:`Consumer.run`), so incremental batch jobs and streams share code.

Which records were consumed is kept as ranges of offsets. By them a redelivery, which
counts once, is told from a record that comes too late, which stops the consumer. A
consumer with ``hold`` set waits so many batches for the offsets missing below
them, so files that arrive out of order are consumed in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.functions.text import count_line, decode_utf8, word_tokens
from topictally.functions.time import utc_date
from topictally.operators import counts
from topictally.operators.lists import list_order_bucket
from topictally.operators.partitions import PARTITION_KEY, join_partitions
from topictally.operators.ranges import merged_ranges, offset_ranges, outside_ranges
from topictally.operators.record_order import count_in_order, in_record_order
from topictally.operators.running import offset_bucket, previous_value, running_count
from topictally.operators.tokens import normalized_tokens, split_words
from topictally.sources.records import RECORD_ID, distinct_records
from topictally.streaming.versions import VersionedTables

# step(new_records, previous_state or None) -> (output, changed_state), where
# changed_state(output as written) gives the new values of the keys in the output,
# or is None for no state.
# Deriving the state from the written output (read back from its files) means
# the batch is not decoded and tokenized a second time.
ChangedState = Callable[[DataFrame], DataFrame] | None
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, ChangedState]]


def unseen_records(batch: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Distinct records of the batch at or past their partition's committed position."""
    d = distinct_records(batch)
    if positions is None:
        return d
    j = join_partitions(d, positions)
    keep = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return j.where(keep).drop("next_offset")


def refuse_skipped(batch: DataFrame, positions: DataFrame, consumed: DataFrame, start: DataFrame | None) -> None:
    """Raise ValueError if the batch has a record below its position that was never consumed.

    ``consumed`` has the consumed offsets as ranges. ``start`` holds the positions that the
    consumer began with; records below those are not its own. Usually no record is below
    its position, and the ranges aren't read.
    """
    late = join_partitions(batch.select(*RECORD_ID), positions, "inner").where("offset < next_offset").drop("next_offset")
    if start is not None:
        late = unseen_records(late, start)
    late = late.distinct()
    if late.isEmpty():
        return
    lost = outside_ranges(late, consumed).first()
    if lost is not None:
        raise ValueError(
            f"record {lost['offset']} of {lost['topic']}/{lost['partition']} arrived after later ones were consumed;"
            " hold records for more batches, or read the files of a partition in offset order"
        )


def split_at_gaps(records: DataFrame, positions: DataFrame | None, oldest: int) -> tuple[DataFrame, DataFrame]:
    """Records to consume now, and those above a gap in their partition that may still fill.

    ``records`` are distinct, at or past their position, with the batch they ``arrived``
    in. A gap is no longer waited for once the record above it arrived in batch ``oldest``
    or before. A partition without a position begins with a gap: its first offset isn't known.
    """
    order = records.select(*RECORD_ID, "arrived")
    order = previous_value(order, PARTITION_KEY, ["offset"], offset_bucket("offset"), "offset", "before")
    expected = F.col("before") + 1
    if positions is not None:
        order, expected = join_partitions(order, positions), F.coalesce(expected, "next_offset")
    open_gap = (expected.isNull() | (F.col("offset") > expected)) & (F.col("arrived") > oldest)
    limits = order.where(open_gap).groupBy(*PARTITION_KEY).agg(F.min("offset").alias("limit"))
    judged = join_partitions(records, limits)
    ready = F.col("limit").isNull() | (F.col("offset") < F.col("limit"))
    return judged.where(ready).drop("limit", "arrived"), judged.where(~ready).drop("limit")


def next_positions(records: DataFrame) -> DataFrame:
    """The next offset to read of each partition in ``records``."""
    return records.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("next_offset"))


def latest_positions(positions: DataFrame) -> DataFrame:
    """The furthest of several positions of each partition."""
    return positions.groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))


def decoded_messages(records: DataFrame) -> DataFrame:
    """topic, partition, offset, timestamp, value (decoded) for records with a value."""
    r = records.where(F.col("value").isNotNull())
    return r.select("topic", "partition", "offset", "timestamp", decode_utf8("value").alias("value"))


def highest_counts(counted: DataFrame) -> DataFrame:
    """The highest ``cnt`` per key, which is the latest one, as counts only grow."""
    return counted.groupBy(*[c for c in counted.columns if c != "cnt"]).agg(F.max("cnt").alias("cnt"))


# Steps of the consumer groups


def _count_words(records: DataFrame, saved: DataFrame | None, words: Callable[[str], Column]) -> tuple[DataFrame, ChangedState]:
    """Running count per word and partition in record order, with the '(word, cnt)' log line."""
    # Kept while the table and the log are written, so that both have the same order without sorting the words.
    messages = records.where("value is not null").select(*RECORD_ID, decode_utf8("value").alias("value"))
    ordered = in_record_order(messages, words, saved).persist()
    out = count_in_order(ordered, words).withColumn("line", count_line("word", "cnt"))

    def changed(written: DataFrame) -> DataFrame:
        ordered.unpersist()
        return highest_counts(written.select(*PARTITION_KEY, "word", "cnt"))

    return out, changed


def message_count_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """Running count per whole message and partition, with the '(word, cnt)' log line."""
    out, changed = _count_words(records, saved, F.array)
    return out.drop("pos"), changed


def token_count_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """Running count per normalized token and partition, with the '(word, cnt)' line."""
    return _count_words(records, saved, word_tokens)


def list_append_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """Entries appended to the list named by each message; state is each list's length."""
    m = decoded_messages(records).select("topic", "partition", "offset", F.col("value").alias("list_key"))
    rows = running_count(m, ["list_key"], ["topic", "partition", "offset"], list_order_bucket(), saved=saved)
    out = rows.select("list_key", (F.col("cnt") - 1).cast("bigint").alias("idx"), F.col("list_key").alias("element"))

    return out, lambda written: written.groupBy("list_key").agg((F.max("idx") + 1).alias("cnt"))


def window_count_step(records: DataFrame, saved: DataFrame | None, seconds: int = 5) -> tuple[DataFrame, ChangedState]:
    """This batch's space-split token counts per window of record time (no state kept).

    A window cut by batch boundaries gets a partial count from each batch; the
    sum over batches is the window's count.
    """
    t = split_words(decoded_messages(records))
    return counts.window_counts(t, seconds), None


def _add_to_totals(items: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """The new total of each (topic, word) in ``items``."""
    added = items.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("cnt"))
    if saved is not None:
        before = saved.select("topic", "word", F.col("cnt").alias("before"))
        total = F.col("cnt") + F.coalesce("before", F.lit(0))
        added = added.join(before, ["topic", "word"], "left").select("topic", "word", total.alias("cnt"))
    return added, lambda written: written


def message_total_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """Totals per topic and whole message, those that the batch changed."""
    return _add_to_totals(decoded_messages(records).withColumnRenamed("value", "word"), saved)


def token_total_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """Totals per topic and normalized token, those that the batch changed."""
    return _add_to_totals(normalized_tokens(decoded_messages(records).drop("timestamp")), saved)


def archive_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """The new records with key and value decoded, and their UTC date (no state kept)."""
    text = [decode_utf8(c).alias(c) for c in ("key", "value")]
    return records.select(*RECORD_ID, *text, "timestamp", utc_date("timestamp").alias("dt")), None


def record_step(records: DataFrame, saved: DataFrame | None) -> tuple[DataFrame, ChangedState]:
    """The new records themselves, value decoded (no state kept)."""
    return records.select(*RECORD_ID, decode_utf8("value").alias("value"), "timestamp"), None


def stored_list_lengths(stored: DataFrame) -> DataFrame:
    """Initial list state from a list store: next index (largest idx + 1) per list."""
    return stored.groupBy("list_key").agg((F.max("idx") + 1).alias("cnt"))


class Consumer:
    """A consumer group's micro-batch processor; pass it to ``writeStream.foreachBatch``.

    ``state_dir`` holds the versioned tables and ``<output_dir>/batch_id=<batch>`` what each
    batch wrote, there in folders by ``folders_by``. ``initial_state`` and ``initial_positions`` seed the first batch, as when a
    group resumes from a snapshot. ``hold`` is the number of batches that records above a
    gap wait for the missing ones; call :meth:`finish` after the last batch.
    """

    def __init__(
        self,
        step: Step,
        state_dir: str,
        output_dir: str,
        initial_state: DataFrame | None = None,
        initial_positions: DataFrame | None = None,
        text_dir: str | None = None,
        hold: int = 0,
        folders_by: Sequence[str] = (),
    ):
        self.step = step
        self.output_dir = output_dir
        self.initial_state = initial_state
        self.initial_positions = initial_positions
        self.text_dir = text_dir
        self.hold = hold
        self.folders_by = list(folders_by)
        merges = {"state": highest_counts, "positions": latest_positions, "consumed": merged_ranges, "held": None}
        self.tables = VersionedTables(state_dir, merges)

    # Each batch has two versions: its own, and one for what it held, if the input ended there.

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._consume(batch.sparkSession, batch, batch_id, 2 * batch_id, batch_id)
        finally:
            batch.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Consume the records still held, as no more are to come; their output has the batch id -1 - (last batch)."""
        last = self.tables.latest(spark)
        if last is None or last % 2 or "held" not in self.tables.parts(spark, last):
            return
        self._consume(spark, None, last // 2, last + 1, -1 - last // 2)

    def _consume(self, spark: SparkSession, batch: DataFrame | None, batch_id: int, version: int, written_as: int) -> None:
        before = self.tables.latest(spark, before=version)
        tables = self.tables.read(spark, before)
        first = before is None
        state = self.initial_state if first else tables.get("state")
        positions = self.initial_positions if first else tables.get("positions")
        if batch is not None and positions is not None and "consumed" in tables:
            refuse_skipped(batch, positions, tables["consumed"], self.initial_positions)
        changes = {}
        if self.hold:
            pool = tables.get("held")
            if batch is not None:
                new = batch.withColumn("arrived", F.lit(batch_id))
                pool = new if pool is None else pool.unionByName(new)
            others = [c for c in pool.columns if c != "arrived"]
            pool = unseen_records(pool.groupBy(*others).agg(F.min("arrived").alias("arrived")), positions)
            taken, changes["held"] = split_at_gaps(pool, positions, batch_id if batch is None else batch_id - self.hold)
            fresh = taken
        else:
            taken, fresh = batch, unseen_records(batch, positions)

        out, changed_state = self.step(fresh, state)
        written = self._write(out, written_as)
        if changed_state is not None:
            changes["state"] = changed_state(written)
            if first and state is not None:
                changes["state"] = highest_counts(state.select(changes["state"].columns).unionByName(changes["state"]))
        # Records below the position change neither ranges nor positions, so the raw batch does.
        changes["consumed"] = offset_ranges(taken)
        changes["positions"] = next_positions(taken)
        if first and positions is not None:
            changes["positions"] = latest_positions(positions.select(*PARTITION_KEY, "next_offset").unionByName(changes["positions"]))
        self.tables.publish(spark, version, changes, whole=["held"])

    def _write(self, out: DataFrame, batch_id: int) -> DataFrame:
        path = f"{self.output_dir}/batch_id={batch_id}"
        out.write.mode("overwrite").parquet(path, partitionBy=self.folders_by or None, compression="zstd")
        written = out.sparkSession.read.schema(out.schema).parquet(path).select(out.columns)
        if self.text_dir is not None:
            # Steps with lines give their rows in record order.
            out.select("line").write.mode("overwrite").text(f"{self.text_dir}/batch_id={batch_id}", compression="gzip")
        return written

    def run(self, records: DataFrame, run_id: int) -> None:
        """Consume a bounded set of records as batch ``run_id`` (ids must rise run to run)."""
        self(records, run_id)

    def last_batch(self, spark: SparkSession) -> int | None:
        """The last batch whose output, state and positions are complete."""
        last = self.tables.latest(spark)
        return None if last is None else last // 2

    def output(self, spark: SparkSession) -> DataFrame:
        """Everything written so far, with the batch id as a column."""
        return spark.read.parquet(self.output_dir)

    def state(self, spark: SparkSession) -> DataFrame | None:
        """The current state, such as the latest count of every key; None before the first batch or without any."""
        return self.tables.read(spark, self.tables.latest(spark)).get("state")

    def positions(self, spark: SparkSession) -> DataFrame | None:
        """The next offset to read of each partition; None before the first batch."""
        return self.tables.read(spark, self.tables.latest(spark)).get("positions")
