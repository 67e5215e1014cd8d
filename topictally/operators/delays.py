"""How long records waited for the trigger that took them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictally.functions.time import hour_start
from topictally.operators.running import offset_bucket, running_sum
from topictally.sources.records import RECORD_ID

#: Offsets whose records and triggers meet for the range comparison. A record is compared
#: with the triggers of its stretch only, and a trigger is repeated once per stretch it covers.
STRETCH = 64
#: Delays (in ms) summed up by one task when the delays of an hour are ranked.
DELAY_BUCKET = 1 << 16


def taken_records(records: DataFrame, triggers: DataFrame) -> DataFrame:
    """(topic, trigger_ts, timestamp) of each record and trigger that took it.

    ``triggers`` has the offset range that each trigger took from each partition; repeated
    rows count once.
    """
    stretch = F.explode(
        F.sequence(offset_bucket("from_offset", STRETCH), offset_bucket(F.col("until_offset") - 1, STRETCH))
    )
    ranges = triggers.where("from_offset < until_offset").distinct().withColumn("__stretch", stretch)
    placed = records.select(*RECORD_ID, "timestamp").withColumn("__stretch", offset_bucket("offset", STRETCH))
    met = placed.join(ranges, ["topic", "partition", "__stretch"])
    return met.where("offset >= from_offset and offset < until_offset").select("topic", "trigger_ts", "timestamp")


def hourly_delays(taken: DataFrame) -> DataFrame:
    """Per topic and UTC hour of the trigger: triggers, records, the largest trigger, and exact delay quantiles.

    A delay is in whole milliseconds, rounded down, and negative for a record stamped after
    its trigger. Records are counted per delay before they are ranked, and the delays of an
    hour are ranked in buckets, so no task ranks a whole hour.
    """
    micros = F.unix_micros("trigger_ts") - F.unix_micros("timestamp")
    delay = ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("bigint")
    hour = hour_start("trigger_ts").alias("hour")
    per_trigger = taken.groupBy("topic", "trigger_ts").agg(F.count(F.lit(1)).alias("n"))
    sizes = per_trigger.groupBy("topic", hour).agg(
        F.count(F.lit(1)).alias("triggers"), F.sum("n").alias("records"), F.max("n").alias("max_records")
    )
    per_delay = taken.groupBy("topic", hour, delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_sum(per_delay, ["topic", "hour"], ["delay"], offset_bucket("delay", DELAY_BUCKET), "n", "through")

    def reached(percent: int) -> Column:
        return F.min(F.when(F.col("through") * 100 >= F.col("records") * percent, F.col("delay"))).alias(f"p{percent}_ms")

    waits = ranked.join(sizes.select("topic", "hour", "records"), ["topic", "hour"]).groupBy("topic", "hour").agg(
        reached(50), reached(99), F.max("delay").alias("max_ms")
    )
    return sizes.join(waits, ["topic", "hour"]).select(
        "topic", "hour", "triggers", "records", "max_records", "p50_ms", "p99_ms", "max_ms"
    )
