"""Stand-in producer output: keyed word records drawn from a vocabulary.

Each row is a function of (seed, seq) only, so the output does not depend on
partitioning, retries or reruns.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.functions.ids import uniform_index, uuid4_text
from topictally.functions.text import receipt_line
from topictally.functions.time import epoch_millis

@dataclass(frozen=True)
class Vocabulary:
    """Words numbered from 0 (columns ``pick``, ``value``), and how many there are."""

    words: DataFrame
    size: int


def vocabulary_words(vocabulary: DataFrame) -> Vocabulary:
    """The producer's words in word_id order; the ids must run from 1 without a gap."""
    low, high, n = vocabulary.agg(F.min("word_id"), F.max("word_id"), F.count_distinct("word_id")).first()
    if n == 0 or (low, high) != (1, n):
        raise ValueError(f"word ids must run from 1 to the number of words, found {n} from {low} to {high}")
    return Vocabulary(vocabulary.select((F.col("word_id") - 1).alias("pick"), F.col("word").alias("value")), n)


def draw_words(seq_df: DataFrame, vocabulary: Vocabulary, seed: int) -> DataFrame:
    """Add ``key`` (UUID-4 text) and ``value`` (uniform vocabulary word) to rows with ``seq``."""
    drawn = seq_df.withColumn("key", uuid4_text(seed, "seq")).withColumn("pick", uniform_index(seed, "seq", vocabulary.size))
    return drawn.join(vocabulary.words, "pick").drop("pick")


def generate_words(spark: SparkSession, n: int, words: Vocabulary, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` keyed word records: seq, key, value."""
    base = spark.range(0, n, numPartitions=partitions).select(F.col("id").alias("seq"))
    return draw_words(base, words, seed)


def produce_words(
    spark: SparkSession,
    n: int,
    words: Vocabulary,
    seed: int = 42,
    topic: str = "words_out",
    start: dt.datetime = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc),
    interval_ms: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """Producer records with receipts: topic, partition, offset, key, value, timestamp, receipt.

    All records go to partition 0; offset = seq; timestamp = start + interval × offset.
    """
    start_us = int(start.timestamp() * 1_000_000)
    g = generate_words(spark, n, words, seed, partitions)
    ts = F.timestamp_micros(F.lit(start_us) + F.col("seq") * F.lit(interval_ms * 1000))
    out = g.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("seq").alias("offset"),
        "key",
        "value",
        ts.alias("timestamp"),
    )
    return out.withColumn("receipt", receipt_line("key", "value", "topic", epoch_millis("timestamp")))
