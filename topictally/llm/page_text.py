"""The main text of web pages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.llm.page_tree import Forest, TreeField, fit_tree_field, parse
from topictally.llm.tables import map_slices, smallest_digests


def learn_pages(pages: DataFrame, sample: int = 400, most_chars: int = 200_000) -> TreeField:
    """Fit the model on at most ``sample`` pages that mark their article and have up to ``most_chars`` characters.

    It starts from weights learned before, which stay as they are if no page marks its article.
    """
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") <= most_chars))
    rows = smallest_digests(marked.select("html", F.xxhash64("html").alias("digest")), sample).collect()
    return fit_tree_field([parse(r["html"]) for r in rows])


def extract_text(pages: DataFrame, field: TreeField) -> DataFrame:
    """(page_id, url, text, n_chars) for every page: its content blocks, joined by an empty line.

    A block is content if its marginal chance is above one half. White space within a
    block becomes one space. A null or empty page, or one without content, gives an empty
    text. Every row gives its own; further columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parsed = [parse(t or "") for t in batch.column("text").to_pylist()]
        forest = Forest(parsed)
        content = np.split(field.marginals(forest)[0] > 0.5, forest.offsets[1:-1])
        texts = ["\n\n".join([words for block, words in p.runs if good[block]]) for p, good in zip(parsed, content)]
        return pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    extracted = map_slices(pages.select("page_id", "url", F.col("html").alias("text")), work, "page_id bigint, url string, text string")
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
