"""Keyed lists: append each message to the tail of the list named by the message.

Lists are stored as rows ``list_key, idx, element`` rather than one array per
key, so a list as long as a third of the topic is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.operators.running import OFFSET_BUCKET, running_count


def list_order_bucket() -> F.Column:
    o = F.col("offset")
    return F.struct("topic", "partition", ((o - F.pmod(o, F.lit(OFFSET_BUCKET))) / OFFSET_BUCKET).cast("bigint"))


def append_entries(msgs: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New list entries for ``msgs`` (decoded, distinct records), after ``stored`` lists.

    The message is both list key and element. A list whose largest stored idx is
    m (-1 when absent) takes its k new entries at m+1..m+k, ordered by
    (topic, partition, offset), so lower offsets of a partition get lower idx.
    """
    d = msgs.select("topic", "partition", "offset", F.col("value").alias("list_key"))
    lengths = None if stored is None else stored.groupBy("list_key").agg((F.max("idx") + 1).alias("cnt"))
    numbered = running_count(d, ["list_key"], ["topic", "partition", "offset"], list_order_bucket(), out="n", saved=lengths)
    return numbered.select("list_key", (F.col("n") - 1).cast("bigint").alias("idx"), F.col("list_key").alias("element"))


def list_lengths(stored: DataFrame, msgs: DataFrame) -> DataFrame:
    """Per list key: stored rows, appended entries and the resulting length."""
    s = stored.groupBy("list_key").agg(F.count(F.lit(1)).alias("stored"))
    a = msgs.groupBy(F.col("value").alias("list_key")).agg(F.count(F.lit(1)).alias("appended"))
    j = s.join(a, "list_key", "full")
    return j.select(
        "list_key",
        F.coalesce("stored", F.lit(0)).alias("stored"),
        F.coalesce("appended", F.lit(0)).alias("appended"),
    ).withColumn("length", F.col("stored") + F.col("appended"))


def check_lists(stored: DataFrame) -> DataFrame:
    """Problems in stored lists: 'bad_positions' per list whose idx set is not 0..n-1,
    and 'foreign_element' per row whose element differs from its key."""
    shape = stored.groupBy("list_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("idx").alias("d"),
        F.min("idx").alias("lo"),
        F.max("idx").alias("hi"),
    )
    bad = shape.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n"))).select(
        "list_key",
        F.lit("bad_positions").alias("problem"),
        F.lit(None).cast("bigint").alias("idx"),
        F.lit(None).cast("string").alias("element"),
    )
    foreign = stored.where(~F.col("element").eqNullSafe(F.col("list_key"))).select(
        "list_key", F.lit("foreign_element").alias("problem"), "idx", "element"
    )
    return bad.unionByName(foreign)
