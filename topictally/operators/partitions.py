"""Joining records to facts about their partition without gathering a large partition in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]

#: Shares that a partition's records are dealt into by offset.
SHARES = 64


def join_partitions(records: DataFrame, facts: DataFrame, how: str = "left") -> DataFrame:
    """Records with the columns of ``facts``, which holds at most one row per (topic, partition).

    Each fact is repeated for every share of its partition, so a join that has to shuffle
    the records spreads a large partition over many tasks.
    """
    share = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("__share")
    dealt = records.withColumn("__share", F.pmod(F.xxhash64("offset"), F.lit(SHARES)).cast("int"))
    return dealt.join(facts.select("*", share), [*PARTITION_KEY, "__share"], how).drop("__share")
