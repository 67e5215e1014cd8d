"""Streaming sources: topic tables read as streams and a paced word stream.

Every source yields the record schema ``key, value, topic, partition, offset,
timestamp``. A topic table on files is read with the fixed schema, so no
inference runs and new files need not be sampled. A broker topic gives the same
columns through Spark's Kafka source.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.operators.generate import Vocabulary, draw_words
from topictally.sources.records import WIRE_SCHEMA
from topictally.streaming.pace import paced_rows

#: The broker source's name for a partition's first record.
EARLIEST = -2


def _as_listable(spark: SparkSession, path: str) -> str:
    """The file source lists folders; a single file is given as a glob that matches only itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def topic_stream(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Records of a topic table folder (or file) as a stream, optionally of some topics only.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    With ``recursive`` every file below ``path`` is read, as when producers drop
    files into subfolders.
    """
    r = spark.readStream.schema(WIRE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    df = r.parquet(_as_listable(spark, path))
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def broker_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Records of broker topics, in the record schema (needs the Kafka connector on the classpath).

    ``starting`` is 'earliest', 'latest' or what :func:`starting_offsets` gives. It holds
    for the first start only; later ones go on from the query's checkpoint.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select("key", "value", "topic", "partition", "offset", "timestamp")


def starting_offsets(positions: DataFrame, partitions: Mapping[str, int]) -> str:
    """Where a broker subscription starts, as its ``startingOffsets``: the group's position on each partition.

    ``positions`` has (topic, partition, next_offset), at most one row per partition.
    ``partitions`` names the topics to read and how many partitions each has now; those
    without a position are read from their first record. Pass the result to
    :func:`broker_stream`, which then fetches no record below a position.
    """
    starts = {topic: {str(p): EARLIEST for p in range(n)} for topic, n in partitions.items()}
    for r in positions.where(F.col("topic").isin(list(partitions))).collect():  # one row per partition
        starts[r["topic"]][str(r["partition"])] = r["next_offset"]
    return json.dumps(starts)


def paced_word_stream(
    spark: SparkSession, vocabulary: Vocabulary, seed: int = 42, interval_ms: int = 100, topic: str = "words_out", until: int | None = None
) -> DataFrame:
    """An endless stream of keyed word records, one per ``interval_ms``.

    The checkpoint keeps the next offset: after a stop the stream goes on with it at the
    present time, also at another interval, and never reuses an offset. With ``until`` the
    stream falls silent before that offset. Key and value depend only on (seed, offset), so
    a fresh start with the same seed repeats them. Columns: topic, partition, offset, key,
    value, timestamp.
    """
    drawn = draw_words(paced_rows(spark, interval_ms, until), vocabulary, seed)
    return drawn.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        "key",
        "value",
        "timestamp",
    )
