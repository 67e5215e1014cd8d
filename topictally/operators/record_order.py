"""Running counts of the words of messages, made and kept in record order.

Only messages cross the network, never their words. Each partition's offsets are cut into
chunks. Counting the words per chunk gives every chunk the counts it starts from; then
the messages are dealt out in record order, whole chunks to a task, and counted in one pass.
A task holds the counts of one chunk's words at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topictally.operators.partitions import PARTITION_KEY
from topictally.operators.running import offset_bucket

#: Offsets in a chunk.
CHUNK = 1 << 14

#: Messages that are counted at a time.
SLICE = 2048


def in_record_order(messages: DataFrame, words: Callable[[str], Column], saved: DataFrame | None = None, width: int = CHUNK) -> DataFrame:
    """Messages (topic, partition, offset, value) in record order; before each chunk its words with the counts it starts from.

    ``words`` splits a value, and gives back a word by itself unchanged. Counts go on from those in ``saved``
    (topic, partition, word, cnt), at most one row per key. Rows of words have no offset.
    """
    chunk = [*PARTITION_KEY, "chunk"]
    m = messages.dropna(subset=[*PARTITION_KEY, "offset"]).select(*PARTITION_KEY, offset_bucket("offset", width).alias("chunk"), "offset", "value")
    # A plain explode would filter the messages first, and the shuffle that removes repeats couldn't serve both uses of them.
    counted = m.select(*chunk, F.explode_outer(words("value")).alias("word")).where("word is not null")
    counted = counted.groupBy(*chunk, "word").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*PARTITION_KEY, "word").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(*chunk, "word", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    if saved is not None:
        starts = starts.join(saved.select(*PARTITION_KEY, "word", "cnt"), [*PARTITION_KEY, "word"], "left")
        starts = starts.withColumn("start", F.col("start") + F.coalesce("cnt", F.lit(0)))
    none = F.lit(None).cast("bigint")
    starts = starts.where("start > 0").select(*chunk, none.alias("offset"), F.col("word").alias("value"), "start")
    both = m.withColumn("start", none).unionByName(starts)
    return both.repartitionByRange(*chunk).sortWithinPartitions(*chunk, F.col("offset").asc_nulls_first())


def count_in_order(ordered: DataFrame, words: Callable[[str], Column]) -> DataFrame:
    """(topic, partition, offset, pos, word, cnt) for each word of messages from :func:`in_record_order`, in the same order.

    ``cnt`` is 1 + the number of times that the word stands earlier in its partition.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        current = None
        for batch in batches:
            for first, last in _runs(batch):
                rows = batch.slice(first, last - first)
                chunk = tuple(rows.column(i)[0].as_py() for i in range(3))
                if chunk != current:
                    current, counts = chunk, {}
                starts = rows.column("offset").null_count
                if starts:
                    known = rows.slice(0, starts)
                    counts.update(zip(known.column("words").flatten().to_pylist(), known.column("start").to_pylist()))
                yield _counted(rows.slice(starts), counts)

    split = ordered.select(*PARTITION_KEY, "chunk", "offset", "start", words("value").alias("words"))
    return split.mapInArrow(work, "topic string, partition int, offset bigint, pos bigint, word string, cnt bigint")


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``SLICE`` rows of one chunk."""
    topics = batch.column("topic").dictionary_encode().indices
    keys = np.stack([np.asarray(c).astype(np.int64) for c in (topics, batch.column("partition"), batch.column("chunk"))])
    cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        for i in range(first, last, SLICE):
            yield i, min(i + SLICE, last)


def _counted(rows: pa.RecordBatch, counts: dict[str, int]) -> pa.RecordBatch:
    """One row per word of the messages, counted on from ``counts``, which is brought up to date."""
    lists = rows.column("words")
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    found = lists.flatten().dictionary_encode()
    codes, names = np.asarray(found.indices), found.dictionary.to_pylist()
    before = np.array([counts.get(w, 0) for w in names], np.int64)
    times = np.bincount(codes, minlength=len(names))
    # Equal words side by side, in their order: each one's place among its equals is its count.
    order = np.argsort(codes.astype(np.uint16) if len(names) <= 1 << 16 else codes, kind="stable")
    cnt = np.empty(len(codes), np.int64)
    cnt[order] = np.arange(1, len(codes) + 1) + np.repeat(before - np.cumsum(times) + times, times)
    counts.update(zip(names, (before + times).tolist()))
    message = np.repeat(np.arange(len(sizes)), sizes)
    pos = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ids = [rows.column(c).take(pa.array(message)) for c in ("topic", "partition", "offset")]
    return pa.record_batch([*ids, pa.array(pos), found.dictionary_decode(), pa.array(cnt)], ["topic", "partition", "offset", "pos", "word", "cnt"])
