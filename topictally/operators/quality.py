"""Data-quality checks over delivered records: repeats, retries, lateness, gaps, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.functions.text import decode_utf8, is_blank, is_valid_utf8, space_tokens, trim_blank_lower_ascii, word_tokens
from topictally.functions.time import hour_start, millis_between
from topictally.operators.running import max_before, offset_bucket, previous_value
from topictally.sources.records import RECORD_ID

PARTITION_KEY = ["topic", "partition"]


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Adds ``reason``: the first problem of a record, null when it is fit for counting.

    Order: null_value, invalid_utf8, blank (empty or only space, tab, CR, LF),
    no_timestamp (before 1970).
    """
    v = F.col("value")
    reason = (
        F.when(v.isNull(), "null_value")
        .when(~is_valid_utf8(v), "invalid_utf8")
        .when(is_blank(decode_utf8(v)), "blank")
        .when(F.unix_micros("timestamp") < 0, "no_timestamp")
    )
    return records.withColumn("reason", reason)


def producer_retries(records: DataFrame) -> DataFrame:
    """Retry copies: a keyed record whose key and value bytes equal an earlier record's in its partition.

    Groups of equal (topic, partition, key, value) are aggregated first; only
    groups with two or more records are joined back, so a hot key costs a partial
    aggregate, not a window over all of its rows.
    """
    keyed = records.where(F.col("key").isNotNull()).select(*RECORD_ID, "key", "value")
    first = keyed.groupBy(*PARTITION_KEY, "key", "value").agg(
        F.min("offset").alias("original_offset"), F.count(F.lit(1)).alias("__n")
    ).where(F.col("__n") > 1)
    k, f = keyed.alias("k"), first.alias("f")
    cond = [
        F.col("k.topic") == F.col("f.topic"),
        F.col("k.partition") == F.col("f.partition"),
        F.col("k.key") == F.col("f.key"),
        F.col("k.value").eqNullSafe(F.col("f.value")),
    ]
    j = k.join(f, cond).where(F.col("k.offset") > F.col("f.original_offset"))
    return j.select("k.topic", "k.partition", "k.offset", "f.original_offset")


def late_records(records: DataFrame) -> DataFrame:
    """Records stamped earlier than some record at a lower offset of the same partition."""
    d = records.select(*RECORD_ID, "timestamp")
    m = max_before(d, PARTITION_KEY, ["offset"], offset_bucket("offset"), "timestamp", "__max")
    return m.where(F.col("timestamp") < F.col("__max")).select(
        *RECORD_ID, "timestamp", millis_between("__max", "timestamp").alias("lateness_ms")
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Missing offset ranges between consecutive records of each partition."""
    d = records.select(*RECORD_ID)
    p = previous_value(d, PARTITION_KEY, ["offset"], offset_bucket("offset"), "offset", "__prev")
    g = p.where(F.col("offset") > F.col("__prev") + 1)
    return g.select(
        *PARTITION_KEY,
        (F.col("__prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("__prev") - 1).alias("missing"),
    )


def partition_stats(delivered: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct records, repeats, offset and time range, null keys and values."""
    per_record = delivered.groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("__copies"),
        F.max(F.col("key").isNull().cast("int")).alias("__nk"),
        F.max(F.col("value").isNull().cast("int")).alias("__nv"),
        F.min("timestamp").alias("__ts"),
    )
    s = per_record.groupBy(*PARTITION_KEY).agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("__ts").alias("min_ts"),
        F.max("__ts").alias("max_ts"),
        F.sum("__nk").cast("bigint").alias("null_keys"),
        F.sum("__nv").cast("bigint").alias("null_values"),
    )
    return s.select(
        *PARTITION_KEY, "rows", "records", (F.col("rows") - F.col("records")).alias("repeated_rows"),
        "first_offset", "last_offset", "min_ts", "max_ts", "null_keys", "null_values",
    )


def key_reuse(records: DataFrame) -> DataFrame:
    """Decoded keys carried by two or more distinct records of a topic.

    Nearly every key is unique, so keys seen twice are found first with a
    plain count (a small row per record, no values moved); only their records
    are then joined back and described.
    """
    k = records.where(F.col("key").isNotNull()).withColumn("key", decode_utf8("key"))
    twice = k.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records")).where(F.col("records") >= 2)
    reused = k.join(twice.select("topic", "key"), ["topic", "key"], "left_semi")
    g = reused.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition").alias("partitions"),
        F.count_distinct(F.struct("value")).alias("distinct_values"),
    )
    return g


def vocabulary_coverage(totals: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per vocabulary word: exactly matching records and their share of all non-null messages.

    ``totals`` are message totals of one topic (word, cnt). The grand total is a
    one-row aggregate joined on a constant key, so it is broadcast with a size of
    exactly one row.
    """
    grand = totals.agg(F.sum("cnt").alias("__all")).withColumn("__k", F.lit(1))
    cov = vocabulary.join(totals, "word", "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)).cast("bigint"))
    j = cov.withColumn("__k", F.lit(1)).join(F.broadcast(grand), "__k")
    share = F.when(F.col("__all") > 0, F.col("cnt") / F.col("__all")).otherwise(F.lit(0.0))
    return j.select("word_id", "word", "cnt", share.alias("share"))


def out_of_vocabulary(totals: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Messages that are not exactly a vocabulary word, with a suggested fix."""
    words = vocabulary.select("word")
    oov = totals.join(words, "word", "left_anti").withColumn("trimmed_lower", trim_blank_lower_ascii("word"))
    fixed = words.select(F.col("word").alias("trimmed_lower"), F.lit(True).alias("in_vocab_after_fix"))
    return oov.join(fixed, "trimmed_lower", "left").select(
        "word", "cnt", "trimmed_lower", F.coalesce("in_vocab_after_fix", F.lit(False)).alias("in_vocab_after_fix")
    )


def message_first_last_seen(msgs: DataFrame) -> DataFrame:
    """Per (topic, message): records, first and last record time, distinct partitions."""
    return msgs.groupBy("topic", F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("partition").alias("partitions"),
    )


def hourly_volume(records: DataFrame) -> DataFrame:
    """Per (topic, UTC hour): distinct records, null values and distinct decoded messages."""
    d = records.select("topic", hour_start("timestamp").alias("hour"), decode_utf8("value").alias("v"))
    return d.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("v").isNull().cast("bigint")).alias("null_values"),
        F.count_distinct("v").alias("distinct_messages"),
    )


def message_length_stats(records: DataFrame) -> DataFrame:
    """Per topic: message count, bytes, characters and tokens under both tokenizers."""
    d = records.where(F.col("value").isNotNull()).select(
        "topic", F.octet_length("value").alias("b"), decode_utf8("value").alias("v")
    )
    s = d.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("b").cast("bigint").alias("total_bytes"),
        F.max("b").cast("bigint").alias("max_bytes"),
        F.sum(F.char_length("v")).cast("bigint").alias("total_chars"),
        F.sum(F.size(space_tokens("v"))).cast("bigint").alias("space_tokens"),
        F.sum(F.size(word_tokens("v"))).cast("bigint").alias("word_tokens"),
    )
    return s.withColumn("avg_bytes", F.col("total_bytes") / F.col("messages"))


def partition_skew(records: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct records, share of the topic, and size relative to the topic's mean partition.

    Hot partitions make one task do a large part of every per-partition job;
    this table shows how uneven the partitions are before jobs are sized.
    """
    per = records.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("records"))
    topic = per.groupBy("topic").agg(F.sum("records").alias("__t"), F.avg("records").alias("__m"))
    j = per.join(topic, "topic")
    return j.select(
        *PARTITION_KEY, "records",
        (F.col("records") / F.col("__t")).alias("share"),
        (F.col("records") / F.col("__m")).alias("vs_mean"),
    )
