"""Running aggregates over an ordered key that stay parallel under hot keys.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to
one task; with one message carrying a tenth of the topic, or one partition
holding a third of the rows, that task becomes the whole job. These helpers cut
each key's order range into buckets (offset ranges or time ranges) instead:

1. one shuffle on (key, bucket) and a window per bucket: the running value
   inside the bucket;
2. one summary row per (key, bucket) (count, sum, max, last), and a window over
   those rows per key: the combined summary of all earlier buckets;
3. a join of that prefix back onto the rows, which are still partitioned on
   (key, bucket), so only the small prefix table moves (or is broadcast when
   adaptive execution measures it small).

Counts, sums and maxima don't depend on the order of a bucket's rows, so the
summaries are plain aggregates: each task sends one row per (key, bucket), and no
row is sorted for them. The rows of a hot key spread over as many tasks as it has
buckets. Results equal the single-window form exactly. Rows with a null key or
bucket are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Width of an offset bucket: at most this many records of one partition share a
# final window task.
OFFSET_BUCKET = 1 << 17


def offset_bucket(offset: Column | str, width: int = OFFSET_BUCKET) -> Column:
    """Bucket number of an offset (floor division, exact on integers)."""
    o = F.col(offset) if isinstance(offset, str) else offset
    return ((o - F.pmod(o, F.lit(width))) / F.lit(width)).cast("bigint")


def time_bucket(ts: Column | str, width_micros: int) -> Column:
    """Bucket number of a timestamp for buckets of ``width_micros``."""
    us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((us - F.pmod(us, F.lit(width_micros))) / F.lit(width_micros)).cast("bigint")


_B, _PRE, _IN, _PART = "__bucket", "__prefix", "__in", "__part"


def _in_buckets(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """Rows of ``df`` with their ``__bucket``, without those that have a null key or bucket."""
    d = df.withColumn(_B, bucket)
    # Plain conditions, which the join on these columns would add to one side only: a shuffle below can serve both sides if they filter alike.
    for c in [_B, *keys]:
        d = d.where(F.col(c).isNotNull())
    return d


def _with_prefix(
    rows: DataFrame, per: DataFrame, keys: Sequence[str], prefix: Callable[[Column, WindowSpec], Column], start: DataFrame | None = None
) -> DataFrame:
    """``rows`` with ``__prefix``: ``prefix`` of the summaries of earlier buckets, which ``per`` has as ``__part``.

    ``start`` (keys, __start), at most one row per key, is added to the prefix. It meets
    the bucket summaries, not the rows, so a hot key's rows are never joined by key alone.
    """
    earlier = Window.partitionBy(*keys).orderBy(_B)
    per = per.select(*keys, _B, prefix(F.col(_PART), earlier).alias(_PRE))
    if start is not None:
        total = F.coalesce(F.col(_PRE), F.lit(0)) + F.coalesce(F.col("__start"), F.lit(0))
        per = per.join(start, keys, "left").select(*keys, _B, total.alias(_PRE))
    return rows.join(per, [*keys, _B])


def _bucketed(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, within: Callable[[WindowSpec], Column], part: Column,
    prefix: Callable[[Column, WindowSpec], Column], start: DataFrame | None = None,
) -> DataFrame:
    """Rows of ``df`` with ``__in`` (a window expression over the bucket, ordered)
    and ``__prefix`` (``prefix`` of the aggregates ``part`` of earlier buckets, and ``start``).
    """
    keys = list(keys)
    d = _in_buckets(df, keys, bucket)
    per = d.groupBy(*keys, _B).agg(part.alias(_PART))
    return _with_prefix(d.withColumn(_IN, within(Window.partitionBy(*keys, _B).orderBy(*order))), per, keys, prefix, start)


def _all_before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str = "cnt", saved: DataFrame | None = None
) -> DataFrame:
    """``out`` = 1 + number of rows with the same keys earlier in ``order``.

    ``bucket`` must be non-decreasing in ``order``; ``order`` must be unique per key.
    Counts go on from those in ``saved`` (keys, cnt), at most one row per key.
    """
    start = None if saved is None else saved.select(*keys, F.col("cnt").alias("__start"))
    j = _bucketed(
        df, keys, order, bucket,
        lambda w: F.row_number().over(w),
        F.count(F.lit(1)),
        lambda c, e: F.sum(c).over(_all_before(e)),
        start,
    )
    return j.withColumn(out, F.coalesce(F.col(_PRE), F.lit(0)) + F.col(_IN)).drop(_B, _PRE, _IN)


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = sum of ``value`` over rows with the same keys up to and including this one."""
    j = _bucketed(
        df, keys, order, bucket,
        lambda w: F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.sum(value),
        lambda c, e: F.sum(c).over(_all_before(e)),
    )
    return j.withColumn(out, F.coalesce(F.col(_PRE), F.lit(0)) + F.col(_IN)).drop(_B, _PRE, _IN)


def max_before(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = greatest ``value`` over rows with the same keys strictly earlier; null if none."""
    j = _bucketed(
        df, keys, order, bucket,
        lambda w: F.max(value).over(_all_before(w)),
        F.max(value),
        lambda c, e: F.max(c).over(_all_before(e)),
    )
    return j.withColumn(out, F.greatest(F.col(_PRE), F.col(_IN))).drop(_B, _PRE, _IN)


def previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, value: str, out: str
) -> DataFrame:
    """``out`` = ``value`` of the previous row with the same keys in ``order``; null for the first."""
    keys = list(keys)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = _in_buckets(df, keys, bucket).withColumn(_IN, F.struct(F.row_number().over(w).alias("n"), F.lag(value).over(w).alias("v")))
    # The last value depends on the order, so it is taken from the sorted rows. Counting a struct of
    # every column keeps the same columns alive in rows and summaries, so that they can share a shuffle.
    d = d.withColumn(_PART, F.last(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    per = d.groupBy(*keys, _B).agg(F.first(_PART).alias(_PART), F.count(F.struct(*d.columns)).alias("__rows"))
    j = _with_prefix(d.drop(_PART), per, keys, lambda c, e: F.lag(c).over(e))
    prev = F.when(F.col(f"{_IN}.n") == 1, F.col(_PRE)).otherwise(F.col(f"{_IN}.v"))
    return j.withColumn(out, prev).drop(_B, _PRE, _IN)
