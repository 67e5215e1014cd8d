"""Bucketed running aggregates equal plain single windows, for any bucket width."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from topictally.operators.running import max_before, offset_bucket, previous_value, running_count, running_sum

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 60), st.integers(-5, 50)),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 7))
def test_bucketed_equal_plain(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, o bigint, v bigint")
    b = offset_bucket("o", width)
    w = Window.partitionBy("k").orderBy("o")
    plain = df.select(
        "k", "o",
        F.row_number().over(w).alias("cnt"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
        F.lag("v").over(w).alias("p"),
    )
    got = (
        running_count(df, ["k"], ["o"], b)
        .transform(lambda d: running_sum(d, ["k"], ["o"], b, "v", "s"))
        .transform(lambda d: max_before(d, ["k"], ["o"], b, "v", "m"))
        .transform(lambda d: previous_value(d, ["k"], ["o"], b, "v", "p"))
        .select("k", "o", "cnt", "s", "m", "p")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_hot_key_counts_run_one_to_n(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("k"), F.col("id").alias("o"))
    got = running_count(df, ["k"], ["o"], offset_bucket("o", 97))
    assert [r["cnt"] for r in got.orderBy("o").select("cnt").collect()] == list(range(1, 5001))


def test_summaries_of_buckets_need_no_window_over_the_rows(spark):
    df = spark.createDataFrame([("a", 1, 2)], "k string, o bigint, v bigint")
    b = offset_bucket("o", 4)
    for got in (running_count(df, ["k"], ["o"], b), running_sum(df, ["k"], ["o"], b, "v", "s"), max_before(df, ["k"], ["o"], b, "v", "m")):
        plan = got._jdf.queryExecution().optimizedPlan().toString()
        assert sum("Window [" in line for line in plan.splitlines()) == 2  # over the rows, and over the summaries


def test_null_values_keys_and_repeated_rows(spark):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 5, None), ("a", 9, 3), ("a", 9, 3), (None, 3, 1), ("b", None, 1), ("b", 4, None)]
    df, b = spark.createDataFrame(rows, "k string, o bigint, v bigint"), offset_bucket("o", 4)
    found = lambda d, c: sorted(((r["k"], r["o"], r[c]) for r in d.collect()), key=str)
    assert found(running_count(df, ["k"], ["o"], b), "cnt") == [("a", 1, 1), ("a", 2, 2), ("a", 5, 3), ("a", 9, 4), ("a", 9, 5), ("b", 4, 1)]
    assert found(max_before(df, ["k"], ["o"], b, "v", "m"), "m") == [("a", 1, None), ("a", 2, None), ("a", 5, 5), ("a", 9, 5), ("a", 9, 5), ("b", 4, None)]


positions_strategy = st.lists(
    st.tuples(st.sampled_from(["g1", "g2"]), st.integers(0, 1), st.integers(0, 70)),
    min_size=1, max_size=6, unique_by=lambda r: (r[0], r[1]),
)
