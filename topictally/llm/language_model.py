"""Scoring texts with a hidden Markov language model learned from the corpus.

Words are counted over all training texts. Those that occur often enough to learn from are
symbols of their own, so the states' vocabulary grows with the corpus up to what a task can
hold; the others share a symbol by their last letters, and a word's chance within its symbol
follows its count. So the states' tables stay small while every word keeps a
chance of its own, and one unseen word per symbol has one too: the chances of all texts
sum up to one.

The first parameters come from a bounded sample. Then Baum-Welch steps run over all
training texts: each task sums up its expected counts, and the sums are added across
partitions. A text's score is its exact likelihood by the scaled forward recursion.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictally.llm.markov import Markov, expected_counts, log_likelihoods, maximize, random_start
from topictally.llm.tables import keep, slices, smallest_digests

#: The end of a text, as a token that no word equals.
END = b""

#: What one unseen word counts for.
ADDED = 0.1

#: Bytes of symbols that are worked on at a time; the states' chances take some fifty times as much.
SYMBOL_BYTES = 1 << 20


@dataclass(frozen=True)
class Size:
    """States; times that a word with a symbol of its own occurs; symbols that other words share; most words that every
    task holds; documents of the first sample; steps over it; steps over all texts."""

    states: int = 8
    least: int = 10
    shared: int = 1024
    common: int = 150_000
    sample: int = 600
    first_steps: int = 15
    steps: int = 5


def _tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


def count_words(documents: DataFrame, most: int = 300_000) -> DataFrame:
    """(word binary, count) over all texts, the end of a text being an empty word.

    Tasks sum up their own counts first and pass them on whenever they hold ``most`` words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in (part for b in batches for part in slices(b)):
            for text in batch.column("text").to_pylist():
                counts.update(_tokens(text))
            if len(counts) > most:
                yield rows(counts)
                counts = Counter()
        yield rows(counts)

    counted = documents.select("text").mapInArrow(work, "word binary, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


class Lexicon:
    """Counts and symbols of the common words, and the sizes of the shared symbols."""

    def __init__(self, counts: DataFrame, size: Size):
        # All results are bounded: by the eighths of powers of two, by `common` words, and by the number of shared symbols.
        frequency = F.floor(F.log2("count") * 8).alias("frequency")
        sizes = sorted(counts.groupBy(frequency).count().collect(), reverse=True)
        fitting = [r["frequency"] for r, held in zip(sizes, np.cumsum([r["count"] for r in sizes])) if held <= size.common]
        common = counts.where(frequency >= F.lit(min(fitting, default=1000))).toArrow()
        common = common.sort_by([("count", "descending"), ("word", "ascending")])
        self.size, self.words = size, common["word"].to_pylist()
        self.counts = common["count"].to_numpy().astype(np.int64)
        ending = F.pmod(F.crc32(F.expr("substring(word, -3, 3)")), F.lit(size.shared)).alias("ending")
        totals = np.zeros((size.shared, 2))
        for r in counts.groupBy(ending).agg(F.sum("count").alias("n"), F.count("*").alias("words")).collect():
            totals[r["ending"]] = r["n"], r["words"]
        self.tokens, self.distinct = int(totals[:, 0].sum()), int(totals[:, 1].sum())
        self.everything = self.tokens + ADDED * (self.distinct + 1)
        self.own = int((self.counts >= size.least).sum())
        own = self.words[: self.own]
        endings = np.array([self.ending(w) for w in own], np.int64)
        np.subtract.at(totals, endings, np.stack([self.counts[: len(own)], np.ones(len(own))], 1))
        self.shared = totals[:, 0] + ADDED * (totals[:, 1] + 1)
        weights = np.r_[self.counts[: len(own)] + ADDED, self.shared]
        self.shares = weights / weights.sum()

    def ending(self, word: bytes) -> int:
        return zlib.crc32(word[-3:]) % self.size.shared


class _Places(dict):
    """Places of words in the lexicon; a word not held gets one after them all, by its ending, and keeps it."""

    def __init__(self, lexicon: Lexicon):
        super().__init__((w, i) for i, w in enumerate(lexicon.words))
        self.held, self.ending = len(self), lexicon.ending

    def __missing__(self, word: bytes) -> int:
        place = self[word] = self.held + self.ending(word)
        return place


class _Reader:
    """Turns tokens into places in the lexicon, and places into symbols."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.held, own = lexicon, len(lexicon.words), lexicon.own
        self.places = _Places(lexicon)
        shared = np.arange(lexicon.size.shared)
        self.endings = np.array([lexicon.ending(w) for w in lexicon.words[own:]], np.int64)
        self.symbols = np.concatenate([np.arange(own), own + self.endings, own + shared])

    def find(self, tokens: list[bytes]) -> np.ndarray:
        if len(self.places) > self.held + 250_000:
            self.places = _Places(self.lexicon)
        return np.fromiter(map(self.places.__getitem__, tokens), np.int64, len(tokens))


def read_texts(documents: DataFrame, learn: Column, lexicon: Broadcast) -> DataFrame:
    """Each text once, as the model sees it, with what its words add to the scores.

    ``symbols`` holds 32-bit numbers, ``digest`` a hash of the text. ``known``, ``base`` and
    ``score`` cover the words of the lexicon; ``rare`` lists the others with their times and
    the size of their shared symbol.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, reader = lexicon.value, _Reader(lexicon.value)
        base = np.log10((words.counts + ADDED) / words.everything)
        within, own = np.zeros(len(base)), words.own
        within[own:] = np.log10((words.counts[own:] + ADDED) / words.shared[reader.endings])
        for batch in (part for b in batches for part in slices(b)):
            texts = [_tokens(t) for t in batch.column("text").to_pylist()]
            places = [reader.find(t) for t in texts]
            common = [at[at < reader.held] for at in places]
            rare = [Counter([t[i] for i in np.flatnonzero(at >= reader.held).tolist()]) for t, at in zip(texts, places)]
            scales = [float(words.shared[words.ending(w)]) for r in rare for w in r]
            listed = pa.StructArray.from_arrays(
                [
                    pa.array([w for r in rare for w in r], pa.binary()),
                    pa.array([n for r in rare for n in r.values()], pa.int64()),
                    pa.array(scales, pa.float64()),
                ],
                ["word", "times", "scale"],
            )
            yield pa.record_batch(
                {n: batch.column(n) for n in ("row", "doc_id", "learned", "digest")}
                | {
                    "symbols": pa.array([reader.symbols[at].astype(np.int32).tobytes() for at in places], pa.binary()),
                    "n_tokens": pa.array(map(len, texts), pa.int64()),
                    "known": pa.array(map(len, common), pa.int64()),
                    "base": pa.array([float(base[at].sum()) for at in common], pa.float64()),
                    "score": pa.array([float(within[at].sum()) for at in common], pa.float64()),
                    "rare": pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rare)]), pa.int32()), listed),
                }
            )

    schema = """row bigint, doc_id bigint, learned boolean, digest bigint, symbols binary, n_tokens bigint, known bigint,
        base double, score double, rare array<struct<word: binary, times: bigint, scale: double>>"""
    numbered = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", learn.alias("learned"), F.xxhash64("text").alias("digest"), "text"
    )
    return numbered.mapInArrow(work, schema)


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(s, np.int32) for s in column.to_pylist()]


def train(texts: DataFrame, lexicon: Lexicon) -> Markov:
    """Baum-Welch over the symbols of all texts, after a start on the sample of texts with the smallest hashes."""
    context, size = texts.sparkSession.sparkContext, lexicon.size
    first = smallest_digests(texts, size.sample).select("symbols").collect()
    sample = [np.frombuffer(r["symbols"], np.int32) for r in first]
    model = random_start(lexicon.shares, size.states)
    for _ in range(size.first_steps):
        model = maximize(expected_counts(model, sample), lexicon.shares)

    names = [f"s{k}" for k in range(size.states)]
    for _ in range(size.steps):
        current = context.broadcast(model)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in (part for b in batches for part in slices(b, "symbols", SYMBOL_BYTES)):
                total = total + expected_counts(current.value, _sequences(batch.column("symbols")))
            if isinstance(total, np.ndarray):
                some = np.flatnonzero(total.any(1))
                yield pa.record_batch([pa.array(some), *map(pa.array, total[some].T)], ["row", *names])

        counted = texts.select("symbols").mapInArrow(work, "row bigint, " + ", ".join(f"{n} double" for n in names))
        sums = np.zeros((len(lexicon.shares) + size.states + 1, size.states))
        # One row per symbol and state: bounded by the model's own size.
        added = counted.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        sums[added["row"].to_numpy()] = np.stack([added[n].to_numpy() for n in names], 1)
        model = maximize(sums, lexicon.shares)
    return model


def score_texts(documents: DataFrame, learn: Column, size: Size = Size()) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every document.

    The model learns from the rows where ``learn`` holds. Scores are log10 probabilities;
    ``base_score`` takes each token by itself, by its count plus 0.1. A null or empty text
    is its end alone. Repeated rows are scored one by one and count as often as they occur.
    """
    context = documents.sparkSession.sparkContext
    counts = keep(count_words(documents.where(learn)), "word-counts")
    lexicon = Lexicon(counts, size)
    texts = keep(read_texts(documents, learn, context.broadcast(lexicon)), "symbols")
    trained = context.broadcast(train(texts.where("learned"), lexicon))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in slices(b, "symbols", SYMBOL_BYTES)):
            found = log_likelihoods(trained.value, _sequences(batch.column("symbols")))
            yield pa.record_batch([batch.column("row"), pa.array(found, pa.float64())], ["row", "likelihood"])

    likelihoods = texts.select("row", "symbols").mapInArrow(work, "row bigint, likelihood double")
    # Words that tasks don't hold are looked up by a join. More than `common` words are about
    # as frequent as the first of them, so no key is hot.
    seen = F.coalesce("count", F.lit(0)) + ADDED
    rare = (
        texts.select("row", F.inline("rare"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(seen / lexicon.everything)).alias("rare_base"),
            F.sum(F.col("times") * F.log10(seen / F.col("scale"))).alias("rare_score"),
        )
    )
    return (
        texts.select("row", "doc_id", "n_tokens", "known", "base", "score")
        .join(likelihoods, "row")
        .join(rare, "row", "left")
        .na.fill(0, ["rare_known", "rare_base", "rare_score"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("known") + F.col("rare_known")).alias("n_known"),
            F.lit(lexicon.tokens).cast("bigint").alias("train_tokens"),
            (F.col("base") + F.col("rare_base")).alias("base_score"),
            (F.col("likelihood") + F.col("score") + F.col("rare_score")).alias("score"),
        )
    )
