"""One read of a stream for several consumers that keep their own positions and state."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from topictally.streaming import folders
from topictally.streaming.consumers import Consumer


class Fanout:
    """Hands each micro-batch to every consumer; pass it to ``writeStream.foreachBatch``.

    A consumer that has committed a batch doesn't get it again, so when one fails, the
    retried batch reaches only those that still miss it. Consumers named in ``stopped`` get
    nothing; the batches they miss are kept in ``backlog_dir`` and handed to them in order
    once they run again, in this run or a later one.
    """

    def __init__(self, consumers: Mapping[str, Consumer], backlog_dir: str, stopped: Collection[str] = ()):
        self.consumers, self.backlog_dir, self.stopped = dict(consumers), backlog_dir, set(stopped)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.stopped:
            folders.write_version(batch, self.backlog_dir, batch_id)
        batch = batch.persist()
        try:
            for name in self.consumers:
                if name not in self.stopped:
                    self.catch_up(spark, name, before=batch_id)
                    self._hand(name, batch, batch_id)
        finally:
            batch.unpersist()

    def _hand(self, name: str, batch: DataFrame, batch_id: int) -> None:
        last = self.consumers[name].last_batch(batch.sparkSession)
        if last is None or last < batch_id:
            self.consumers[name](batch, batch_id)

    def catch_up(self, spark: SparkSession, name: str, before: int | None = None) -> None:
        """Hand a consumer the kept batches that it misses, and let it run from now on."""
        self.stopped.discard(name)
        for version in folders.completed_versions(spark, self.backlog_dir):
            if before is None or version < before:
                self._hand(name, folders.read_version(spark, self.backlog_dir, version), version)
