"""Writers to external systems: a message broker topic and a key-value store of lists.

Neither service runs here; both writers take their connection as an argument.
The broker writer uses Spark's Kafka sink (the connector must be on the
classpath). The list writer calls a client made by ``client_factory`` on the
executors, so any client with the methods ``llen(key)`` and ``rpush(key, *values)`` fits,
such as a Redis client.

The broker writer is at-least-once. The list writer adds each entry once: an entry's
index says how long its list must be before it, so entries that a failed try already
pushed are skipped. No one else may append to the lists meanwhile, which rules out
speculative tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Python workers receive the push function by value, so they need not find the
# package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_broker_rows(records: DataFrame) -> DataFrame:
    """Decoded records as broker rows: key and value as UTF-8 bytes, plus the partition."""
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("partition").cast("int").alias("partition"),
    )


def write_broker_topic(records: DataFrame, servers: str, topic: str) -> None:
    """Publish decoded records to a broker topic; the write returns once every record is acknowledged."""
    (
        to_broker_rows(records).write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .save()
    )


def _push_partition(rows: Iterable, client_factory: Callable, chunk: int) -> None:
    client = client_factory()
    key, length, values = None, 0, []

    def flush() -> None:
        nonlocal length
        if values:
            client.rpush(key, *values)
            length += len(values)
            values.clear()

    for r in rows:
        if r["list_key"] != key:
            flush()
            key, length = r["list_key"], client.llen(r["list_key"])
        if r["idx"] > length + len(values):
            raise ValueError(f"list {key!r} has {length + len(values)} entries, so entry {r['idx']} can't be next")
        if r["idx"] == length + len(values):
            values.append(r["element"])
        if len(values) >= chunk:
            flush()
    flush()
    if hasattr(client, "close"):
        client.close()


def push_lists(entries: DataFrame, client_factory: Callable, chunk: int = 500) -> None:
    """Append list entries (list_key, idx, element) to the store, each list in idx order and each entry once.

    All entries of a list go to one task, sorted by idx, so a list's pushes
    arrive in order; different lists are pushed in parallel. Raises an error if a list
    in the store is shorter than the index of its next entry.
    """
    ordered = entries.repartition("list_key").sortWithinPartitions("list_key", "idx")
    ordered.select("list_key", "idx", "element").foreachPartition(lambda rows: _push_partition(rows, client_factory, chunk))
