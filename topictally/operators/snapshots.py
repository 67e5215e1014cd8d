"""Saved consumer state: resume a counter from its snapshot, rebuild or check a snapshot.

A counter snapshot holds, per (group, topic, partition, word), the count of
records below ``through_offset`` carrying that message. Records at or past that
position are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.functions.text import count_line
from topictally.operators.partitions import PARTITION_KEY, join_partitions
from topictally.operators.running import offset_bucket, running_count


def snapshot_positions(snapshot: DataFrame) -> DataFrame:
    """through_offset per (topic, partition) of a snapshot."""
    return snapshot.groupBy(*PARTITION_KEY).agg(F.max("through_offset").alias("start_offset"))


def past_position(msgs: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or past their partition's start; partitions without a start keep everything."""
    j = join_partitions(msgs, starts)
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return j.where(keep).drop("start_offset")


def resume_counter(msgs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Running message counts for records past the snapshot, continuing the saved counts."""
    new = past_position(msgs, snapshot_positions(snapshot)).select(
        "topic", "partition", "offset", F.col("value").alias("word")
    )
    keys = [*PARTITION_KEY, "word"]
    saved = snapshot.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))
    counted = running_count(new, keys, ["offset"], offset_bucket("offset"), saved=saved)
    return counted.select(*PARTITION_KEY, "offset", "word", "cnt", count_line("word", "cnt").alias("line"))


def rebuild_snapshot(msgs: DataFrame, positions: DataFrame) -> DataFrame:
    """A counter snapshot recounted from the records below each committed position.

    ``positions`` has group_id, topic, partition, committed_offset and commit_ts; partitions
    without a position have no rows. The result has the columns of a saved snapshot.
    """
    facts = positions.select(
        "group_id", *PARTITION_KEY, F.col("committed_offset").alias("through_offset"), F.col("commit_ts").alias("saved_at")
    )
    covered = join_partitions(msgs, facts, "inner").where("offset < through_offset")
    keys = ["group_id", *PARTITION_KEY, F.col("value").alias("word")]
    counted = covered.groupBy(*keys, "through_offset", "saved_at").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select("group_id", *PARTITION_KEY, "word", "cnt", "through_offset", "saved_at")


def check_snapshot(msgs: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(partition, word) pairs where the saved count differs from a recount below through_offset."""
    pos = snapshot_positions(snapshot)
    covered = join_partitions(msgs, pos, "inner").where(F.col("offset") < F.col("start_offset"))
    recount = covered.groupBy(*PARTITION_KEY, F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("recounted")
    )
    saved = snapshot.groupBy(*PARTITION_KEY, "word").agg(F.sum("cnt").alias("saved"))
    j = saved.join(recount, [*PARTITION_KEY, "word"], "full")
    s, r = F.coalesce("saved", F.lit(0)), F.coalesce("recounted", F.lit(0))
    return j.select("partition", "word", s.alias("saved"), r.alias("recounted")).where(s != r)
