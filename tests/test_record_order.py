"""Consumers count every record once or say which one they can't, and edge cases of text and time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topictally.functions.text import decode_utf8, is_blank, trim_blank_lower_ascii
from topictally.functions.time import utc_timestamp
from topictally.operators.generate import generate_words, vocabulary_words
from topictally.plans import batch
from topictally.sources.records import WIRE_SCHEMA
from topictally.streaming import consumers as K
from topictally.streaming import folders


def _records(spark, offsets):
    stamp = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(None, bytearray(b"pell"), "words", 0, o, stamp) for o in offsets], WIRE_SCHEMA)


def _consumer(spark):
    run = folders.new_run_folder(spark, "test-order")
    return K.Consumer(K.message_count_step, f"{run}/state", f"{run}/out")


def test_record_below_the_position_is_refused_unless_consumed(spark):
    c = _consumer(spark)
    c(_records(spark, range(0, 20, 2)), 0)
    with pytest.raises(ValueError, match="arrived after later ones"):
        c(_records(spark, range(1, 20, 2)), 1)


def test_redelivery_in_a_later_batch_counts_once(spark):
    c = _consumer(spark)
    c(_records(spark, range(10)), 0)
    c(_records(spark, [3, 9, *range(10, 20)]), 1)
    rows = c.output(spark).orderBy("offset").collect()
    assert [(r["offset"], r["cnt"]) for r in rows] == [(i, i + 1) for i in range(20)]


def test_each_stray_byte_becomes_one_replacement_character(spark):
    cases = {
        b"\xe2\x82": "��",
        b"a\xe2\x82\xacb": "a€b",
        b"\xe2\x82\xac\x82\xff\xf0\x9f\x98\x80\xf0\x9f\x98": "€��\U0001f600���",
        b"\xc3\xa9\xa9\xc3": "é��",
        b"\xed\xa0\x80": "���",
        b"": "",
    }
    rows = spark.createDataFrame([(bytearray(k), v) for k, v in cases.items()], "raw binary, want string")
    assert [r for r in rows.withColumn("got", decode_utf8("raw")).collect() if r["got"] != r["want"]] == []


def test_only_four_characters_are_blank(spark):
    rows = spark.createDataFrame([(" ",), ("  \u0085",), (" \t\r\n",), ("",)], "v string")
    assert [r[0] for r in rows.select(is_blank("v")).collect()] == [False, False, True, True]
    kept = spark.createDataFrame([("Pell   ",)], "v string").select(trim_blank_lower_ascii("v")).first()[0]
    assert kept == "pell  "


def test_fractions_before_1970(spark):
    got = spark.range(1).select(F.unix_micros(utc_timestamp("1969-12-31T23:59:59.500Z"))).first()[0]
    assert got == -500_000


def test_vocabulary_above_a_hundred_thousand_words(spark):
    words = spark.range(1, 150_001).select(F.col("id").alias("word_id"), F.concat(F.lit("w"), "id").alias("word"))
    made = generate_words(spark, 1000, vocabulary_words(words))
    assert made.count() == 1000 and made.where("value is null").isEmpty()


@pytest.mark.parametrize("job", ["offset_gaps", "late_records", "consumer_lag", "commit_time_lag", "partition_skew", "uncommitted_partitions"])
def test_message_bodies_are_not_read_where_unused(spark, sf0001, job):
    plan = getattr(batch, job)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "topic" in plan and "value#" not in plan


def test_records_above_a_gap_wait_for_the_missing_ones(spark):
    run = folders.new_run_folder(spark, "test-held")
    c = K.Consumer(K.message_count_step, f"{run}/state", f"{run}/out", hold=1)
    c(_records(spark, range(0, 20, 2)), 0)
    assert c.output(spark).count() == 0
    c(_records(spark, range(1, 20, 2)), 1)
    c(_records(spark, [20, 25, 25, 3]), 2)  # 21 to 24 never come, 3 comes again
    rows = c.output(spark).orderBy("offset").collect()
    assert [(r["offset"], r["cnt"]) for r in rows] == [(i, i + 1) for i in range(21)]
    c.finish(spark)
    c.finish(spark)
    c(_records(spark, [26]), 3)
    c(_records(spark, [26, 27]), 4)
    rows = c.output(spark).where("offset > 20").orderBy("offset").collect()
    assert [(r["offset"], r["cnt"]) for r in rows] == [(25, 22), (26, 23), (27, 24)]


def test_consumed_records_are_kept_as_ranges(spark):
    c = _consumer(spark)
    for i in range(4):
        c(_records(spark, [o for o in range(i * 100, i * 100 + 100) if o != 150]), i)
    ranges = c.tables.read(spark, c.tables.latest(spark))["consumed"]
    assert sorted((r["first"], r["last"]) for r in ranges.collect()) == [(0, 149), (151, 399)]
