"""Shared helpers of the corpus jobs: Arrow batches of texts and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.streaming.folders import new_run_folder

#: Texts are worked on in slices of about this many bytes, so memory doesn't follow the rows of a batch.
#: Line features take some 35 times the slice's size while they are made.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts hold about ``most_bytes``; a longer text is a slice of its own."""
    texts, start, held = batch.column(batch.schema.get_field_index(column)), 0, 0
    lengths = pc.binary_length(texts).fill_null(0).to_pylist()
    for i, n in enumerate(lengths):
        if held and held + n > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(rows: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to slices of the rows' Arrow batches; the rows need a string column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                made = work(part)
                if made is not None:
                    yield made

    return rows.mapInArrow(run, schema)


def smallest_digests(rows: DataFrame, most: int) -> DataFrame:
    """One row for each of the ``most`` smallest values of the column ``digest``, in their order.

    The bound is found on the digests alone, so tasks don't send whole rows that lose.
    """
    last = rows.select("digest").distinct().orderBy("digest").limit(most).agg(F.max("digest")).first()[0]
    return rows.where(F.col("digest") <= F.lit(last)).dropDuplicates(["digest"]).orderBy("digest")


def keep(rows: DataFrame, name: str) -> DataFrame:
    """Write rows below the session's shared checkpoint folder and read them back.

    Later steps start from the written table, so a lost executor costs only the
    step at hand and nothing before it runs twice.
    """
    path = new_run_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
