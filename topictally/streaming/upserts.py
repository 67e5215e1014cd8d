"""Tables that take in new records again and again and count each record once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.operators.ranges import merged_ranges, offset_ranges, outside_ranges
from topictally.sources.records import distinct_records
from topictally.streaming.consumers import decoded_messages, highest_counts, latest_positions, next_positions, unseen_records
from topictally.streaming.versions import VersionedTables


def totals_tables(root: str) -> VersionedTables:
    """Message totals (word, cnt) with the positions (topic, partition, next_offset) that they reach."""
    return VersionedTables(root, {"totals": highest_counts, "positions": latest_positions})


def add_to_totals(records: DataFrame, tables: VersionedTables) -> DataFrame:
    """Count the records past the saved positions into the totals, in place: (word, saved, added, cnt) of every word.

    Only words that occur in new records are written. Totals and positions are published
    as one version, so neither is ever seen without the other, and the same records add
    nothing a second time.
    """
    spark = records.sparkSession
    last = tables.latest(spark)
    before = tables.read(spark, last)
    saved = before["totals"]
    fresh = unseen_records(records.select("topic", "partition", "offset", "timestamp", "value"), before["positions"])
    added = decoded_messages(fresh).groupBy(F.col("value").alias("word")).agg(F.count(F.lit(1)).alias("added"))
    changed = added.join(saved, "word", "left").select("word", (F.coalesce("cnt", F.lit(0)) + F.col("added")).alias("cnt"))
    tables.publish(spark, last + 1, {"totals": changed, "positions": next_positions(records)})
    now = tables.read(spark, last + 1)["totals"]
    old = F.coalesce("saved", F.lit(0))
    joined = now.join(saved.withColumnRenamed("cnt", "saved"), "word", "left")
    return joined.select("word", old.alias("saved"), (F.col("cnt") - old).alias("added"), "cnt")


def record_tables(root: str) -> VersionedTables:
    """Distinct records, and the ranges of the offsets that they have."""
    return VersionedTables(root, {"records": None, "consumed": merged_ranges})


def admit_records(records: DataFrame, tables: VersionedTables) -> DataFrame:
    """Add the records that the table doesn't have yet, in any order, and return the whole table."""
    spark = records.sparkSession
    last = tables.latest(spark)
    new = records if last is None else outside_ranges(records, tables.read(spark, last)["consumed"])
    version = 0 if last is None else last + 1
    tables.publish(spark, version, {"records": distinct_records(new), "consumed": offset_ranges(records)})
    return tables.read(spark, version)["records"]
