"""Many tasks publish to one topic without gaps or repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from topictally.streaming import folders
from topictally.streaming.topic_table import partition_of, publish_records, topic_table


def test_parallel_writers_share_no_offset(spark):
    table = topic_table(folders.new_run_folder(spark, "test-publish"))
    # Keys made up for the test: one of them has half of the records.
    rows = spark.range(0, 1000, numPartitions=7).select(
        F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("key"),
        F.concat(F.lit("é"), "id").alias("value"), F.timestamp_seconds("id").alias("timestamp"),
    )
    for _ in range(2):
        publish_records(rows, table, "sent", partition_of(F.col("key"), 3))
    assert publish_records(rows.where("false"), table, "sent", partition_of(F.col("key"), 3)).count() == 0
    held = table.read(spark, table.latest(spark))["records"]
    assert held.count() == 2000 and dict(held.dtypes)["value"] == "binary"
    for _, part in held.toPandas().groupby("partition"):
        assert sorted(part["offset"]) == list(range(len(part)))
    assert held.where("key = 'hot'").select("partition").distinct().count() == 1
