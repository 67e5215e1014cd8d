"""Document quality from line labels: a classifier by marginals, and retention rules by the best labelling.

Both run a linear-chain conditional random field over a text's lines, whose features
include those of the neighbouring lines. It learns from documents labelled good or bad;
each of their lines takes the document's label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictally.llm.line_crf import LineField, fit_field
from topictally.llm.tables import map_slices
from topictally.llm.text_lines import CONTINUED, SPACE, SYMBOL, TextLines

#: Fewest words of a text worth keeping, and the largest share of its words (in percent) that may lie in repeated runs.
LEAST_WORDS, MOST_REPEATED = 20, 30


def _lines(batch: pa.RecordBatch) -> TextLines:
    return TextLines([(t or "").encode() for t in batch.column("text").to_pylist()])


def learn_field(documents: DataFrame, labels: DataFrame, sample: int = 3000, most_lines: int = 2000) -> LineField:
    """Fit the field on at most ``sample`` labelled documents of up to ``most_lines`` lines each.

    ``labels`` holds (doc_id, quality); nulls are ignored, and of repeated ids the mean
    decides. The sample is the documents with the smallest hashes of their ids, so it is
    the same on every run. Without labelled documents the field is neutral.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = _lines(batch)
        features, ends = lines.features(), np.cumsum(np.bincount(lines.doc, minlength=lines.n_texts))
        parts = [f.tobytes() if len(f) <= most_lines else None for f in np.split(features, ends[:-1])]
        return pa.record_batch([batch.column("quality"), pa.array(parts, pa.binary())], ["quality", "features"])

    # The sample is at most `sample` rows of two numbers, so it can be sent to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_slices(texts, work, "quality int, features binary").where("features is not null").collect()
    width = TextLines([b""]).features().shape[1]
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, width) for r in rows]
    counts = [len(p) for p in parts]
    return fit_field(
        np.concatenate([np.zeros((0, width), np.float32), *parts]),
        np.repeat(np.arange(len(parts)), counts),
        np.repeat(np.array([r.quality for r in rows], np.int64), counts),
    )


def _share(lines: TextLines, good: np.ndarray) -> np.ndarray:
    """Mean of a line value over each text, weighted by the lines' lengths."""
    weight = lines.counts.sum(1) + 1.0
    return lines.per_text(good * weight) / lines.per_text(weight)


def _quality(batch: pa.RecordBatch, field: LineField) -> np.ndarray:
    lines = _lines(batch)
    return np.clip(_share(lines, field.marginals(lines.features(), lines.doc)[0]), 0, 1)


def score_quality(documents: DataFrame, field: LineField, *more: Column) -> DataFrame:
    """(doc_id, further columns, score, predicted): the length-weighted mean chance that a line is good.

    Every row is scored, repeated ones too. A null or empty text is one empty line.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = {n: batch.column(n) for n in batch.schema.names if n != "text"}
        return pa.record_batch(columns | {"score": pa.array(_quality(batch, field))})

    rows = documents.select("doc_id", *more, "text")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.drop("text").schema) + "score double"
    return map_slices(rows, work, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, field: LineField) -> DataFrame:
    """The documents, all columns, whose quality score is at least one half."""
    return map_slices(documents, lambda batch: batch.filter(pa.array(_quality(batch, field) >= 0.5)), documents.schema)


def _rules(batch: pa.RecordBatch, field: LineField) -> dict[str, np.ndarray]:
    lines = _lines(batch)
    bytes_of = lines.counts
    counts = {
        "n_words": lines.words,
        "word_chars": bytes_of.sum(1) - bytes_of[:, SPACE] - bytes_of[:, CONTINUED],
        "n_symbols": bytes_of[:, SYMBOL],
        "n_dup_lines": lines.repeated,
        "n_repeat_words": lines.copied,
    }
    # The line break that joins a text to the next counts as white space only.
    out = {name: lines.per_text(v).astype(np.int64) for name, v in counts.items()}
    few, copied = out["n_words"] < LEAST_WORDS, 100 * out["n_repeat_words"] > MOST_REPEATED * out["n_words"]
    out["base_failed"] = few | copied
    content = _share(lines, field.decode(lines.features(), lines.doc))
    out["kept"] = ~out["base_failed"] & (content >= 0.5)
    return out | {"content_share": content}


def apply_rules(documents: DataFrame, field: LineField) -> DataFrame:
    """Word, symbol and repetition counts of every document, its share of content lines, and whether it is kept.

    Content lines are those that the most likely labelling of all lines calls good. A
    document is kept if it has at least 20 words, at most 30 % of them in repeated runs
    of eight, and half of its text or more is content. Null and empty texts have no words.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch.column("doc_id")} | {n: pa.array(v) for n, v in _rules(batch, field).items()})

    schema = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
        n_repeat_words bigint, base_failed boolean, kept boolean, content_share double"""
    return map_slices(documents.select("doc_id", "text"), work, schema)


def keep_content(documents: DataFrame, field: LineField) -> DataFrame:
    """The documents, all columns, that the rules keep."""
    return map_slices(documents, lambda batch: batch.filter(pa.array(_rules(batch, field)["kept"])), documents.schema)
