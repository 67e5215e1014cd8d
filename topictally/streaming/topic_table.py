"""Publishing to a topic table from many tasks at once, each record with an offset of its own.

No task asks another for an offset. The records are written first, numbered within their
task. The records that each task has for a partition are counted, and the sums over the
tasks before it, from the partition's end on, say where the task's offsets begin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictally.operators.running import running_count
from topictally.sources.records import WIRE_SCHEMA
from topictally.streaming.folders import kept
from topictally.streaming.versions import VersionedTables

#: Bits that ``monotonically_increasing_id`` leaves for the row within its task.
_ROW_BITS = 33


def topic_table(root: str) -> VersionedTables:
    """A topic's records, and per partition how many there are, which is its next offset."""
    ends = lambda rows: rows.groupBy("partition").agg(F.max("cnt").alias("cnt"))
    return VersionedTables(root, {"records": None, "ends": ends})


def partition_of(key: Column, partitions: int) -> Column:
    """The partition of a record by its key; records without one are dealt out by the null's own hash."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def publish_records(records: DataFrame, table: VersionedTables, topic: str, partition: Column) -> DataFrame:
    """Append ``records`` (key, value, timestamp) to the topic and return them with partition and offset.

    Key and value are stored as UTF-8 bytes. The offsets of a partition go on from its end
    without a gap. Records and ends are published together: after a failure none of the
    records are in the topic, and publishing them again reuses the offsets.
    """
    spark = records.sparkSession
    last = table.latest(spark)
    ends = None if last is None else table.read(spark, last)["ends"]
    body = [F.col(c).cast("binary").alias(c) for c in ("key", "value")]
    rows = records.select(*body, F.lit(topic).alias("topic"), partition.alias("partition"), "timestamp")
    # Written before they are counted, so that a repeated task can't deal them out differently.
    rows = kept(rows.withColumn("number", F.monotonically_increasing_id()), "unnumbered-records")
    task = F.shiftright("number", _ROW_BITS)
    numbered = running_count(rows, ["partition"], ["number"], task, saved=ends)
    numbered = kept(numbered.withColumn("offset", F.col("cnt") - 1).select(*WIRE_SCHEMA.fieldNames()), "numbered-records")
    after = numbered.groupBy("partition").agg((F.max("offset") + 1).alias("cnt"))
    table.publish(spark, 0 if last is None else last + 1, {"records": numbered, "ends": after})
    return numbered
