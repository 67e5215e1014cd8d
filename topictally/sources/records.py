"""Topic records and consumer tables as DataFrames.

A delivered record row is ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``. A record is identified by
(topic, partition, offset); the same record can be delivered more than once, and
all deliveries are identical, so one row per identity is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from topictally.functions.text import decode_utf8

RECORD_ID = ["topic", "partition", "offset"]

WIRE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

COMMIT_ID = ["group_id", "topic", "partition", "commit_ts", "committed_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str, name: str = "topic_records") -> DataFrame:
    """Delivered record rows, repeats included, in wire form."""
    return read_table(spark, tables_dir, name)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record identity (topic, partition, offset).

    Deliveries of one record are equal in every column, so a plain ``distinct``
    over whatever columns are kept (they must include the identity) gives one
    row per record. It is a hash aggregate with a map-side step, so repeats of
    a record in the same task, the usual case for redeliveries, never cross the
    network; the shuffle is hashed on every kept column, which spreads a hot
    partition over all reducers.
    """
    missing = [c for c in RECORD_ID if c not in records.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return records.distinct()


def decode(records: DataFrame) -> DataFrame:
    """Decode key and value to text (invalid bytes become U+FFFD, nulls stay)."""
    return records.withColumn("key", decode_utf8("key")).withColumn("value", decode_utf8("value"))


def messages(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Distinct records with a non-null value, value decoded; optionally one topic.

    Columns: topic, partition, offset, timestamp, value.
    """
    df = records.select("topic", "partition", "offset", "timestamp", "value")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    df = df.where(F.col("value").isNotNull())
    return distinct_records(df).withColumn("value", decode_utf8("value"))


def distinct_commits(commits: DataFrame) -> DataFrame:
    """One row per commit (group, topic, partition, commit time, offset).

    Repeated rows of a commit may differ only in member_id; any non-null one is kept.
    """
    return commits.groupBy(*COMMIT_ID).agg(F.max("member_id").alias("member_id"))
