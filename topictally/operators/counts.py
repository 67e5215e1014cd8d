"""Counting operators: totals, windowed counts, running counts and top-k.

Totals and window counts are hash aggregates with a partial (map-side) step, so
a hot message costs one row per task before the shuffle. Running counts use the
bucketed running aggregates of :mod:`topictally.operators.running`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictally.functions.text import pair_line
from topictally.functions.time import utc_date, window_start
from topictally.operators.running import offset_bucket, running_count

PARTITION_KEY = ["topic", "partition"]


def message_totals(msgs: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Records per whole message (exact comparison): ``*by, word, cnt``."""
    return msgs.groupBy(*by, F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def token_totals(tokens: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Occurrences per token: ``*by, word, cnt``."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def window_counts(tokens: DataFrame, seconds: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Token occurrences per epoch-aligned window of record time: ``*by, window_start, word, cnt``."""
    return tokens.groupBy(*by, window_start("timestamp", seconds).alias("window_start"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def running_message_counts(msgs: DataFrame) -> DataFrame:
    """For each record, records of its (topic, partition) so far carrying the same message.

    Columns: topic, partition, offset, word, cnt (1..k per message and partition).
    """
    d = msgs.select("topic", "partition", "offset", F.col("value").alias("word"))
    return running_count(d, [*PARTITION_KEY, "word"], ["offset"], offset_bucket("offset"))


def running_token_counts(tokens: DataFrame) -> DataFrame:
    """For each token, its occurrences so far in its (topic, partition) by (offset, pos)."""
    d = tokens.select("topic", "partition", "offset", "pos", "word")
    return running_count(d, [*PARTITION_KEY, "word"], ["offset", "pos"], offset_bucket("offset"))


def cumulative_window_counts(counts: DataFrame) -> DataFrame:
    """Add ``total``: the token's count over all windows starting at or before this one.

    A plain window per token is safe here: the count table holds at most one
    row per token and window, so a token's rows are bounded by the time span
    divided by the window length, however much data the windows summarize.
    """
    w = Window.partitionBy("word").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("total", F.sum("cnt").over(w))


def daily_risers(tokens: DataFrame, k: int) -> DataFrame:
    """Per topic and UTC day, the ``k`` tokens whose use rose most since the day before.

    Each day's count also stands as the next day's earlier count, so one aggregate brings
    both together. Days without tokens on the day before are left out.
    """
    daily = tokens.groupBy("topic", utc_date("timestamp").alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    none, next_day = F.lit(0).cast("bigint"), F.date_add("day", 1).alias("day")
    today = daily.select("topic", "day", "word", F.col("n").alias("cnt"), none.alias("previous"))
    before = daily.select("topic", next_day, "word", none.alias("cnt"), F.col("n").alias("previous"))
    both = today.unionByName(before).groupBy("topic", "day", "word").agg(
        F.sum("cnt").alias("cnt"), F.sum("previous").alias("previous")
    )
    rising = both.withColumn("rise", F.col("cnt") - F.col("previous")).where("rise > 0")
    rising = rising.join(daily.select("topic", next_day).distinct(), ["topic", "day"], "left_semi")
    return top_k(rising, ["topic", "day"], k, cnt="rise").select("topic", "day", "rank", "word", "cnt", "previous", "rise")


def top_k(
    counts: DataFrame, by: Sequence[str], k: int, cnt: str = "cnt", word: str = "word", rank: str = "rank"
) -> DataFrame:
    """Keep the ``k`` highest counts per group, ties by word in code point order.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so at most k rows per group leave each task.
    """
    w = Window.partitionBy(*by).orderBy(F.col(cnt).desc(), F.col(word).asc())
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k).withColumn(
        rank, F.col(rank).cast("int")
    )


def preview_lines(counts: DataFrame, k: int = 10) -> DataFrame:
    """Per window, the k most frequent tokens as '(word,cnt)' lines: window_start, rank, line."""
    top = top_k(counts, ["window_start"], k)
    return top.select("window_start", "rank", pair_line("word", "cnt").alias("line"))
