"""Estimates stay within their stated bounds; generated records are well formed and repeatable."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from topictally.operators.generate import generate_words, vocabulary_words
from topictally.operators.tokens import normalized_tokens
from topictally.plans import batch
from topictally.sources.records import distinct_records, messages, read_records, read_table

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_count_min_never_under_and_rarely_far_over(spark, sf001):
    exact = batch.token_totals(spark, sf001)
    est = batch.approx_token_totals(spark, sf001)
    n = exact.groupBy("topic").agg(F.sum("cnt").alias("N"))
    j = exact.join(est, ["topic", "word"], "full").join(n, "topic")
    assert j.where(F.col("cnt").isNull() | F.col("approx_cnt").isNull()).count() == 0
    assert j.where(F.col("approx_cnt") < F.col("cnt")).count() == 0
    over = j.groupBy("topic").agg(
        F.avg((F.col("approx_cnt") - F.col("cnt") > 0.001 * F.col("N")).cast("int")).alias("bad")
    )
    assert all(r["bad"] <= 0.01 for r in over.collect())


def test_heavy_hitters_found_and_close(spark, sf001):
    exact = batch.token_totals(spark, sf001)
    n = exact.groupBy("topic").agg(F.sum("cnt").alias("N"))
    share = exact.join(n, "topic").withColumn("share", F.col("cnt") / F.col("N"))
    hh = batch.heavy_hitter_tokens(spark, sf001)
    j = share.join(hh, ["topic", "word"], "left")
    assert j.where((F.col("share") >= 0.01) & F.col("approx_cnt").isNull()).count() == 0
    assert j.where((F.col("share") < 0.005) & F.col("approx_cnt").isNotNull()).count() == 0
    assert j.where(F.abs(F.col("approx_cnt") - F.col("cnt")) > 0.005 * F.col("N")).count() == 0


def test_distinct_estimates_within_five_percent(spark, sf001):
    m = messages(read_records(spark, sf001)).withColumn("hour", F.date_trunc("hour", "timestamp"))
    exact = m.groupBy("topic", "hour").agg(F.count_distinct("value").alias("x"))
    j = batch.approx_distinct_messages_per_hour(spark, sf001).join(exact, ["topic", "hour"], "full")
    tol = F.greatest(F.lit(2.0), 0.05 * F.col("x"))
    assert j.where(F.col("x").isNull() | (F.abs(F.col("approx_distinct") - F.col("x")) > tol)).count() == 0
    keys = distinct_records(read_records(spark, sf001)).where(F.col("key").isNotNull())
    kx = keys.groupBy("topic", "partition").agg(F.count_distinct("key").alias("x"), F.count(F.lit(1)).alias("n"))
    k = batch.approx_distinct_keys_per_partition(spark, sf001).join(kx, ["topic", "partition"])
    assert k.where((F.abs(F.col("approx_keys") - F.col("x")) > tol) | (F.col("records") != F.col("n"))).count() == 0


def test_length_quantiles_hit_target_ranks(spark, sf001):
    lens = (
        distinct_records(read_records(spark, sf001)).where(F.col("value").isNotNull())
        .select("topic", F.octet_length("value").alias("b")).toPandas()
    )
    q = {r["topic"]: r for r in batch.approx_message_length_quantiles(spark, sf001).collect()}
    for topic, g in lens.groupby("topic"):
        s = g["b"].sort_values().reset_index(drop=True)
        n = len(s)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[topic][name]
            ranks = s.index[s == v]
            assert len(ranks) > 0
            lo, hi = ranks.min() + 1, ranks.max() + 1
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_generated_records_are_repeatable_and_uniform(spark, sf001):
    words = vocabulary_words(read_table(spark, sf001, "vocabulary"))
    a = generate_words(spark, 120_000, words, 42, partitions=3)
    b = generate_words(spark, 120_000, words, 42, partitions=11)
    assert a.exceptAll(b).count() == 0
    assert a.select("key").distinct().count() == 120_000
    assert all(UUID4.match(r["key"]) for r in a.limit(2000).collect())
    shares = a.groupBy("value").count().collect()
    assert len(shares) == words.size
    assert all(abs(r["count"] / 120_000 - 1 / words.size) < 0.01 for r in shares)
    other = generate_words(spark, 1000, words, 7)
    assert other.join(a.limit(1000), "key").count() == 0


def test_word_producer_receipts(spark, sf0001):
    out = batch.word_producer(spark, sf0001)
    n = read_records(spark, sf0001).count()
    assert out.count() == n
    r = out.where(F.col("offset") == 1).first()
    assert r["topic"] == "words_out" and r["partition"] == 0
    assert r["receipt"] == f"Sent ({r['key']}, {r['value']}) to topic words_out @ {1772409600000 + 100}."


def test_tokens_of_every_record_are_counted_once(spark, odd):
    toks = normalized_tokens(messages(read_records(spark, odd)))
    assert batch.token_totals(spark, odd).agg(F.sum("cnt")).first()[0] == toks.count()
