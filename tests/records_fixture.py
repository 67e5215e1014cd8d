"""Small hand-made topic records with the awkward cases: repeats, retries, nulls, bad bytes, blanks, a hot message.

All keys and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from topictally.sources.records import WIRE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=dt.timezone.utc)
NO_TIME = dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)

MESSAGES = [
    "pell", "pell", "Pell", "pell ", " pell", "a  b", "", "   ", "a \n", "One ONE", "café über",
    "don't stop-me_now 42!", "İstanbul", "ＰＥＬＬ", "pell", "x\ty", None, b"\xffpell", b"ab\x80", "pell",
]


def record_rows(partitions: int = 2, per_partition: int = 40) -> list[tuple]:
    """Rows in wire form; each partition gets the message list in turn, with offset gaps."""
    rows = []
    for p in range(partitions):
        off = 100 * p + 5
        for i in range(per_partition):
            m = MESSAGES[(i + p) % len(MESSAGES)]
            v = m if isinstance(m, bytes) or m is None else m.encode("utf-8")
            key = None if i % 13 == 7 else f"k-{p}-{i % 17}".encode()
            ts = NO_TIME if i == 11 else T0 + dt.timedelta(seconds=2 * i - (30 if i % 9 == 4 else 0))
            rows.append((key, v, "words", p, off, ts))
            off += 1 if i % 6 else 3
    return rows


def records_df(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else record_rows(), WIRE_SCHEMA)


def batches(rows: list[tuple], n: int) -> list[list[tuple]]:
    """Cut rows into n consecutive offset ranges per partition; each batch also repeats
    one row of the previous batch, as a redelivery after a restart would."""
    by_part: dict[int, list[tuple]] = {}
    for r in rows:
        by_part.setdefault(r[3], []).append(r)
    out = [[] for _ in range(n)]
    for part_rows in by_part.values():
        part_rows.sort(key=lambda r: r[4])
        size = -(-len(part_rows) // n)
        for b in range(n):
            out[b].extend(part_rows[b * size:(b + 1) * size])
    for b in range(1, n):
        if out[b - 1]:
            out[b].append(out[b - 1][-1])
    return out
