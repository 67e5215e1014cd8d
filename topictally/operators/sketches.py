"""Approximate counting in bounded memory: distinct counts, quantiles, count-min and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so they need not
# find the package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative standard deviation of the HyperLogLog++ distinct counts. The stated
# tolerance is 5%, five standard deviations away.
DISTINCT_RSD = 0.01

# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null values of ``col`` per group."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).alias(out))


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Approximate quantiles of ``col`` per group; each result is a value that occurs."""
    p = F.percentile_approx(col, list(qs), QUANTILE_ACCURACY).alias("__q")
    return df.groupBy(*by).agg(p).select(*by, *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def count_min_totals(tokens: DataFrame, by: Sequence[str] = ("topic",), eps: float = 0.001, delta: float = 0.001) -> DataFrame:
    """Count-min sketch estimates of token counts per group: ``*by, word, approx_cnt``.

    The estimate never falls below the exact count and exceeds it by at most
    eps × N (N = tokens of the group) with probability 1 - delta per token. The
    sketch has depth × width cells per group, whatever the number of tokens; it
    is built with a partial aggregate, so each task ships at most that many rows.
    """
    width = int(math.ceil(math.e / eps))
    depth = int(math.ceil(math.log(1.0 / delta)))
    row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("__d")
    def cell(df):
        return df.withColumn("__c", F.pmod(F.xxhash64(F.col("__d"), F.col("word")), F.lit(width)))
    hashed = cell(tokens.select(*by, "word", row))
    sketch = hashed.groupBy(*by, "__d", "__c").agg(F.count(F.lit(1)).alias("__n"))
    keys = tokens.select(*by, "word").distinct()
    probes = cell(keys.select(*by, "word", row))
    est = probes.join(sketch, [*by, "__d", "__c"])
    return est.groupBy(*by, "word").agg(F.min("__n").alias("approx_cnt"))


def _misra_gries(batches: Iterator[pd.DataFrame], by: list[str], k: int) -> Iterator[pd.DataFrame]:
    """Per task, a Misra-Gries summary of at most k counters per group.

    Counters undercount by at most n/(k+1), n = tokens the task saw for the group.
    Batches are folded in one at a time, so memory is one batch plus k counters.
    """
    summaries: dict[tuple, pd.Series] = {}
    for pdf in batches:
        if pdf.empty:
            continue
        for gkey, g in pdf.groupby(by, sort=False):
            gkey = gkey if isinstance(gkey, tuple) else (gkey,)
            vc = g["word"].value_counts()
            cur = summaries.get(gkey)
            merged = vc if cur is None else cur.add(vc, fill_value=0)
            if len(merged) > k:
                cut = merged.nlargest(k + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            summaries[gkey] = merged
    for gkey, s in summaries.items():
        out = pd.DataFrame({"word": s.index.astype(str), "__lb": s.values.astype("int64")})
        for name, v in zip(by, gkey):
            out[name] = v
        yield out[[*by, "word", "__lb"]]


def heavy_hitters(tokens: DataFrame, by: Sequence[str] = ("topic",), share: float = 0.01, k: int = 999) -> DataFrame:
    """Tokens holding at least ``share`` of their group's tokens: ``*by, word, approx_cnt``.

    Per-task Misra-Gries summaries are summed per token, giving lower bounds that
    undercount by at most N/(k+1) in total. A token is reported when its bound
    reaches 0.75 × share × N: every token at ``share`` or above passes, and none
    below half of it does while N/(k+1) <= share/4 × N.
    """
    by = list(by)
    schema = ", ".join([f"{c} string" if c != "partition" else f"{c} int" for c in by] + ["word string", "__lb bigint"])
    summ = tokens.select(*by, "word").mapInPandas(lambda it: _misra_gries(it, by, k), schema)
    bounds = summ.groupBy(*by, "word").agg(F.sum("__lb").alias("approx_cnt"))
    sizes = tokens.groupBy(*by).agg(F.count(F.lit(1)).alias("__N"))
    j = bounds.join(sizes, by)
    return j.where(F.col("approx_cnt") >= F.lit(0.75 * share) * F.col("__N")).select(*by, "word", "approx_cnt")
