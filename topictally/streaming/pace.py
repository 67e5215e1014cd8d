"""A stream source that emits one numbered row per interval, at any whole number of milliseconds.

The checkpoint keeps the next number and when the last row was emitted. After a stop the
stream goes on with the next number at the present time; rows that were due during the
pause are not made up for. The interval may differ from one start to the next, and a
start can name the row number at which it stops emitting.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

# Python workers receive the source by value, so they need not find the package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of one read at most, so a slow batch is followed by bounded ones.
MOST_ROWS = 10_000


class PacedReader(SimpleDataSourceStreamReader):
    def __init__(self, interval_ms: int, until: int | None):
        self.interval_ms, self.until = interval_ms, until
        self.started_ms = int(time.time() * 1000)

    def initialOffset(self) -> dict:
        return {"next": 0, "last_ms": 0}

    def _rows(self, first: int, n: int, first_ms: int) -> Iterator[tuple]:
        stamps = (dt.datetime.fromtimestamp((first_ms + i * self.interval_ms) / 1000, dt.timezone.utc) for i in range(n))
        return iter(list(enumerate(stamps, first)))

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        # The first row is due one interval after the last one, but not before this start.
        due = max(start["last_ms"] + self.interval_ms, self.started_ms)
        n = min(max(0, (int(time.time() * 1000) - due) // self.interval_ms + 1), MOST_ROWS)
        if self.until is not None:
            n = min(n, max(0, self.until - start["next"]))
        if not n:
            return iter(()), start
        return self._rows(start["next"], n, due), {"next": start["next"] + n, "last_ms": due + (n - 1) * self.interval_ms}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        n = end["next"] - start["next"]
        return self._rows(start["next"], n, end["last_ms"] - (n - 1) * self.interval_ms)


class PacedSource(DataSource):
    """``spark.readStream.format("paced").option("intervalMs", 300)``: columns seq and timestamp."""

    @classmethod
    def name(cls) -> str:
        return "paced"

    def schema(self) -> str:
        return "seq bigint, timestamp timestamp"

    def simpleStreamReader(self, schema) -> PacedReader:
        until = self.options.get("until")
        return PacedReader(int(self.options["intervalms"]), None if until is None else int(until))


def paced_rows(spark: SparkSession, interval_ms: int, until: int | None = None) -> DataFrame:
    """An endless stream of (seq, timestamp), one row per ``interval_ms``, which falls silent before row ``until``."""
    if interval_ms < 1:
        raise ValueError(f"the interval must be at least a millisecond, found {interval_ms}")
    spark.dataSource.register(PacedSource)
    source = spark.readStream.format("paced").option("intervalMs", str(interval_ms))
    return (source if until is None else source.option("until", str(until))).load()
