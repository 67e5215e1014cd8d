"""Records moved to other partitions or offsets: gapless numbering by many tasks at once.

New offsets are running counts over offset buckets: every task numbers its own bucket, and
the sums of the buckets before it say where it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.operators.partitions import PARTITION_KEY, join_partitions
from topictally.operators.running import offset_bucket, running_count


def gapless(records: DataFrame) -> DataFrame:
    """Distinct records with offsets 0..n-1 per partition in their old order; the old one is ``old_offset``."""
    numbered = running_count(records, PARTITION_KEY, ["offset"], offset_bucket("offset"), out="__n")
    return numbered.withColumnRenamed("offset", "old_offset").withColumn("offset", F.col("__n") - 1).drop("__n")


def check_moved(records: DataFrame, moved: DataFrame) -> None:
    """Raise ValueError unless ``moved`` has every record once, at offsets without a gap.

    Both sides are compared by partition: number of distinct records and a checksum of
    their offsets and contents.
    """

    def summary(rows: DataFrame, offset: str) -> DataFrame:
        content = F.xxhash64(offset, "key", "value", "timestamp").cast("decimal(38,0)")
        return rows.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("n"), F.sum(content).alias("content"))

    old = summary(records.select(*PARTITION_KEY, "offset", "key", "value", "timestamp").distinct(), "offset")
    new = summary(moved, "old_offset")
    ends = moved.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("low"), F.max("offset").alias("high"), F.count_distinct("offset").alias("offsets"))
    wrong = old.exceptAll(new).select(*PARTITION_KEY).union(new.exceptAll(old).select(*PARTITION_KEY))
    gaps = ends.where("low <> 0 or high <> offsets - 1").select(*PARTITION_KEY)
    bad = wrong.union(gaps).first()
    if bad is not None:
        raise ValueError(f"records of {bad['topic']}/{bad['partition']} are missing or repeated after the move")


def translate_positions(moved: DataFrame, positions: DataFrame) -> DataFrame:
    """Each group's position among the moved records: group_id, topic, partition, old_position, new_position, remaining."""
    keys = ["group_id", *PARTITION_KEY]
    wanted = positions.select(*keys, F.col("committed_offset").alias("old_position"))
    # One row per partition with all its groups, so that records are joined once and spread.
    groups = wanted.groupBy(*PARTITION_KEY).agg(F.collect_list(F.struct("group_id", "old_position")).alias("groups"))
    each = join_partitions(moved.select(*PARTITION_KEY, "old_offset", F.col("old_offset").alias("offset")), groups, "inner")
    each = each.select(*PARTITION_KEY, "old_offset", F.explode("groups").alias("g")).select(*PARTITION_KEY, "old_offset", "g.*")
    read = F.count_if(F.col("old_offset") < F.col("old_position")).alias("new_position")
    counted = each.groupBy(*keys).agg(read, F.count_if(F.col("old_offset") >= F.col("old_position")).alias("remaining"))
    none = F.lit(0).cast("bigint")
    return wanted.join(counted, keys, "left").select(
        *keys, "old_position", F.coalesce("new_position", none).alias("new_position"), F.coalesce("remaining", none).alias("remaining")
    )


def by_message(msgs: DataFrame, partitions: int) -> DataFrame:
    """Messages with a ``new_partition`` that depends on the message alone, and gapless offsets there.

    Records keep the order of their old partition and offset.
    """
    target = F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int")
    rows = msgs.withColumn("new_partition", target)
    order = F.struct("partition", offset_bucket("offset"))
    numbered = running_count(rows, ["new_partition"], ["partition", "offset"], order, out="__n")
    return numbered.withColumn("new_offset", F.col("__n") - 1).withColumnRenamed("value", "message").drop("__n")
