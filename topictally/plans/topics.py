"""Jobs that rewrite topics, and that explain or repair what their consumers counted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictally.functions.text import decode_utf8, space_tokens, word_tokens
from topictally.functions.time import MICROS_PER_SECOND, window_start
from topictally.operators import commits as C
from topictally.operators import counts, moves
from topictally.operators.running import max_before, offset_bucket
from topictally.operators.tokens import split_words
from topictally.sources.records import RECORD_ID, distinct_records, messages, read_records, read_table
from topictally.streaming.consumers import highest_counts
from topictally.streaming.folders import kept, new_run_folder
from topictally.streaming.versions import VersionedTables

WORDS = "words"

#: Offsets in a bucket of records that are compared with those before them. Their messages are held
#: meanwhile, so buckets are small: tasks get even shares, and a window holds few messages.
COMPARED = 1 << 12


def migrate_topic(spark: SparkSession, d: str) -> DataFrame:
    """The topics rewritten with offsets from 0 without gaps, and each group's position translated.

    The moved records are written as a topic table and the positions as commits. Raises
    ValueError if a record is missing or repeated at the new home.
    """
    records = read_records(spark, d)
    moved = kept(moves.gapless(distinct_records(records)), "moved-topic")
    moves.check_moved(records, moved)
    latest = C.latest_commits(read_table(spark, d, "consumer_commits"))
    translated = kept(moves.translate_positions(moved, latest), "translated-positions")
    commits = translated.join(latest, C.GROUP_KEY)
    kept(commits.select(*C.GROUP_KEY, F.col("new_position").alias("committed_offset"), "commit_ts", "member_id"), "moved-commits")
    return translated


def rekey_topic_by_message(spark: SparkSession, d: str, partitions: int = 8) -> DataFrame:
    """Topic words rewritten so that all records of a message share a partition, with the message as key."""
    moved = moves.by_message(messages(read_records(spark, d), WORDS), partitions)
    columns = ["partition", "offset", "message", "new_partition", "new_offset", "timestamp"]
    moved = kept(moved.select(columns), "rekeyed-records")
    body = F.col("message").cast("binary")
    topic = moved.select(
        body.alias("key"), body.alias("value"), F.lit("words_by_message").alias("topic"),
        F.col("new_partition").alias("partition"), F.col("new_offset").alias("offset"), "timestamp",
    )
    kept(topic, "words-by-message")
    return moved


def counter_disagreements(spark: SparkSession, d: str) -> DataFrame:
    """Words of topic words that whole messages, space-split tokens and normalized tokens count differently.

    Each distinct message is split once, weighed by its records, so a hot message costs one row.
    """
    totals = counts.message_totals(messages(read_records(spark, d), WORDS), by=())
    kinds = {"messages": F.array("word"), "split_tokens": space_tokens("word"), "normalized_tokens": word_tokens("word")}
    each = [totals.select(F.lit(kind).alias("kind"), F.explode(words).alias("word"), "cnt") for kind, words in kinds.items()]
    sums = [F.sum(F.when(F.col("kind") == k, F.col("cnt")).otherwise(0)).cast("bigint").alias(k) for k in kinds]
    by_word = reduce(DataFrame.union, each).groupBy("word").agg(*sums)
    return by_word.where("messages <> split_tokens or split_tokens <> normalized_tokens")


def with_dropped(records: DataFrame, delay: int, seconds: int) -> DataFrame:
    """Distinct records with ``dropped``: whether their window had ended ``delay`` seconds before the newest record at lower offsets."""
    r = max_before(records, ["topic", "partition"], ["offset"], offset_bucket("offset", COMPARED), "timestamp", "newest")
    closed = F.unix_micros(window_start("timestamp", seconds)) + (seconds + delay) * MICROS_PER_SECOND <= F.unix_micros("newest")
    return r.withColumn("dropped", F.coalesce(closed, F.lit(False)))


def late_window_corrections(spark: SparkSession, d: str, root: str | None = None, delay: int = 10, seconds: int = 5) -> DataFrame:
    """Window counts that missed late records, with the full count that replaces them.

    A record was dropped if its window had ended ``delay`` seconds before the newest record
    that its partition had delivered. ``root`` is the folder of the window counts: the first
    run writes them as the stream counted them, each run puts the corrected ones in place.
    """
    judged = with_dropped(distinct_records(read_records(spark, d).select(*RECORD_ID, "timestamp", "value")), delay, seconds)
    tokens = split_words(judged.where(F.col("value").isNotNull()).withColumn("value", decode_utf8("value")))
    late = F.count_if("dropped").alias("missed")
    windows = tokens.groupBy(window_start("timestamp", seconds).alias("window_start"), "word").agg(F.count_if(~F.col("dropped")).alias("counted"), late)
    windows = kept(windows.withColumn("cnt", F.col("counted") + F.col("missed")), "window-counts")

    tables = VersionedTables(root or new_run_folder(spark, "corrected-windows"), {"windows": highest_counts})
    last = tables.latest(spark)
    if last is None:
        tables.publish(spark, 0, {"windows": windows.where("counted > 0").select("window_start", "word", F.col("counted").alias("cnt"))})
        last = 0
    wrong = windows.where("missed > 0")
    key = ["window_start", "word"]
    before = tables.read(spark, last, wrong.select(key))["windows"].withColumnRenamed("cnt", "had")
    changed = wrong.join(before, key, "left").where("had is null or had <> cnt")
    changed = kept(changed.select(*key, "cnt"), "changed-windows")
    if not changed.isEmpty():
        tables.publish(spark, last + 1, {"windows": changed})
    return wrong
