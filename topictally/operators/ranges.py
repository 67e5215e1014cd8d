"""Sets of record offsets kept as ranges: their size follows the gaps between offsets, not the records.

A range lies within one offset bucket, so every join and merge is keyed by
(topic, partition, bucket) and a large partition is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topictally.operators.partitions import PARTITION_KEY
from topictally.operators.running import OFFSET_BUCKET, offset_bucket

_KEY = [*PARTITION_KEY, "bucket"]


def offset_ranges(records: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """(topic, partition, bucket, first, last): runs of offsets without a gap; repeated records count once."""
    r = records.select(*PARTITION_KEY, "offset", offset_bucket("offset", width).alias("bucket"))
    run = F.col("offset") - F.dense_rank().over(Window.partitionBy(*_KEY).orderBy("offset"))
    return r.withColumn("run", run).groupBy(*_KEY, "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("run")


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as there can be; ranges may overlap, touch and repeat."""
    order = Window.partitionBy(*_KEY).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("start", F.when(F.col("first") <= reached + 1, 0).otherwise(1))
    runs = starts.withColumn("run", F.sum("start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*_KEY, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def outside_ranges(records: DataFrame, ranges: DataFrame, width: int = OFFSET_BUCKET) -> DataFrame:
    """Records whose offset is in none of the ranges, which must have the same bucket width."""
    r, s = records.withColumn("__bucket", offset_bucket("offset", width)).alias("r"), ranges.alias("s")
    same = [F.col(f"r.{k}") == F.col(f"s.{k}") for k in PARTITION_KEY] + [F.col("r.__bucket") == F.col("s.bucket")]
    inside = F.col("r.offset").between(F.col("s.first"), F.col("s.last"))
    return r.join(s, [*same, inside], "left_anti").drop("__bucket")
