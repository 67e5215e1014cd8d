"""How often the producer sent each vocabulary word per day, after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.functions.text import decode_utf8, is_valid_utf8, trim_blank_lower_ascii
from topictally.functions.time import utc_date


def without_retries(delivered: DataFrame) -> DataFrame:
    """One row per record, without the copies that a producer retry wrote at later offsets.

    A retry repeats key and value in the same partition; records without a key are no
    retries. Redeliveries of a record are equal in all columns, so the same aggregate
    removes both, in one shuffle.
    """
    own = F.when(F.col("key").isNull(), F.col("offset")).alias("__own")
    first = delivered.groupBy("topic", "partition", "key", "value", own).agg(
        F.min("offset").alias("offset"), F.min_by("timestamp", "offset").alias("timestamp")
    )
    return first.select("topic", "partition", "offset", "key", "value", "timestamp")


def unusable_reason(records: DataFrame) -> DataFrame:
    """Adds ``reason``: why a record can't be reported (null value, invalid UTF-8, stamped before 1970), else null."""
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_valid_utf8("value"), "invalid_utf8")
        .when(F.unix_micros("timestamp") < 0, "no_timestamp")
    )
    return records.withColumn("reason", reason)


def daily_messages(records: DataFrame) -> DataFrame:
    """Records per UTC date and whole message: dt, message, cnt."""
    return records.groupBy(utc_date("timestamp").alias("dt"), decode_utf8("value").alias("message")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def word_report(messages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """A row per date with messages and vocabulary word: exact and repaired matches, and both together.

    ``messages`` is the table of :func:`daily_messages`. A repaired message isn't the word
    but equals it without white space around it and in lower case. Words not sent have zeros.
    """
    repaired = trim_blank_lower_ascii("message")
    none = F.lit(0).cast("bigint")
    exact = messages.select("dt", F.col("message").alias("word"), F.col("cnt").alias("exact"), none.alias("repaired"))
    near = messages.where(repaired != F.col("message")).select("dt", repaired.alias("word"), none.alias("exact"), F.col("cnt").alias("repaired"))
    sent = exact.unionByName(near).join(vocabulary.select("word").distinct(), "word", "left_semi")
    sent = sent.groupBy("dt", "word").agg(F.sum("exact").alias("exact"), F.sum("repaired").alias("repaired"))
    # One row that holds the calendar days of the input, whatever the number of records.
    days = messages.agg(F.collect_set("dt").alias("days")).withColumn("__k", F.lit(1))
    grid = vocabulary.withColumn("__k", F.lit(1)).join(F.broadcast(days), "__k").select("word_id", "word", F.explode("days").alias("dt"))
    e, r = (F.coalesce(c, none) for c in ("exact", "repaired"))
    return grid.join(sent, ["dt", "word"], "left").select(
        "dt", "word_id", "word", e.alias("exact"), r.alias("repaired"), (e + r).alias("total")
    )
