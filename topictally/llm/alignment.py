"""Alignment of two tokenizers' tokens on the same texts.

Both tokenizers cut a text's bytes into intervals. Sorted by their start, the intervals of
both are coalesced: a group ends where the next start reaches the greatest end so far, which
is where tokens of both end together. Within a group every two tokens whose bytes overlap are
linked. How many documents link two token ids is counted over all documents, and each
document's links are then weighed by these counts.

Few id pairs make up most links. The most frequent ones, a fixed number, are looked up in
a broadcast table. No other pair can have more than a small share of all rows, so the rest
is joined by a shuffle without a hot key.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from topictally.llm.packing import byte_level_encoding
from topictally.llm.tables import keep, map_slices

#: Id pairs that are broadcast. Any other pair has less than one in so many of the rows.
FREQUENT_PAIRS = 1 << 16

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each token of A and of B, which cut the same bytes at these rising ends."""
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    side = np.repeat([0, 1], [len(ends_a), len(ends_b)])
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])])
    return group[: len(ends_a)], group[len(ends_a) :]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in A, in B) of every two tokens whose bytes overlap, by position in A and then in B."""
    starts_a = np.concatenate([[0], ends_a[:-1]])
    first = np.searchsorted(ends_b, starts_a, "right")
    n = np.searchsorted(ends_b, ends_a, "left") + 1 - first
    in_a = np.repeat(np.arange(len(ends_a)), n)
    return in_a, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)


class Aligner:
    """Encodes texts with a byte-level BPE file (A) and a sentencepiece model (B), and links their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.a = byte_level_encoding(path_a)
        self.b = SentencePieceProcessor(model_file=path_b)
        self.pieces = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.size_a = np.array([len(self.a.decode_single_token_bytes(i)) for i in range(self.a.n_vocab)], np.int64)
        self.size_b = np.array([len(p) for p in self.pieces], np.int64)
        ids = range(max(self.a.n_vocab, len(self.pieces)))
        #: Each id as text with the separator that follows it: of a token, of A's tokens, of a group.
        self.written = [str(i).encode() + mark for mark in (b",", b"|", b";") for i in ids]
        self.n_ids = len(ids)

    def _piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[1:-1], 16)])
        return self.b.id_to_piece(i).replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and of B for a space and the text; none if their bytes aren't those of both."""
        whole = (" " + text).encode()
        a = self.a.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b = self.b.encode(text)  # puts the space before the text itself
        if not text or self.size_a[a].sum() != len(whole) or b"".join([self.pieces[i] for i in b]) != whole:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return a, np.array(b, np.int64)

    def _digests(self, a, b, group_a, group_b, tokens: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ids of A, a bar and ids of B, with semicolons between groups."""
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        out = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        out[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a + mark_a * self.n_ids
        out[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b + mark_b * self.n_ids
        digests, start = [], 0
        for n in tokens.tolist():
            text = b"".join([self.written[i] for i in out[start : start + n].tolist()])
            digests.append(hashlib.sha256(text[:-1]).hexdigest() if n else "")
            start += n
        return digests

    def align(self, texts: list[str]) -> list:
        """Columns n_a, n_b, n_groups, n_links, groups, pairs and times; a pair is A's id times B's vocabulary plus B's id."""
        coded = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(c[side]) for c in coded], np.int64) for side in (0, 1))
        rows = len(texts)
        if not n_a.sum():
            none = np.zeros(rows, np.int64)
            return [none, none, none, none, [""] * rows, [[]] * rows, [[]] * rows]
        a, b = (np.concatenate([c[side] for c in coded]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])  # texts end at the same bytes in both
        group_a, group_b = coalesce(ends_a, ends_b)
        text_a = np.repeat(np.arange(rows), n_a)
        in_a, in_b = overlaps(ends_a, ends_b)
        starts_group = np.concatenate([[True], group_a[1:] > group_a[:-1]])
        pairs = a[in_a] * len(self.pieces) + b[in_b]
        most = self.a.n_vocab * len(self.pieces)
        found, times = np.unique(text_a[in_a] * most + pairs, return_counts=True)
        ends = np.concatenate([[0], np.cumsum(np.bincount(found // most, minlength=rows))]).astype(np.int32)
        return [
            n_a,
            n_b,
            np.bincount(text_a[starts_group], minlength=rows),
            np.bincount(text_a[in_a], minlength=rows),
            self._digests(a, b, group_a, group_b, n_a + n_b),
            pa.ListArray.from_arrays(ends, found % most),
            pa.ListArray.from_arrays(ends, times),
        ]


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The files' aligner, loaded once in each Python process."""
    return Aligner(path_a, path_b)


def _pair_counts(aligned: DataFrame, vocabulary_b: int) -> DataFrame:
    """(pair, documents, best): documents that hold the pair, and whether no other pair of its A id is in more."""
    counted = keep(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")), "pairs")
    counted = counted.withColumn("a", F.expr(f"pair div {vocabulary_b}"))
    highest = counted.groupBy("a").agg(F.max("documents").alias("highest"))  # one row per id of A's vocabulary at most
    best = F.col("documents") == F.col("highest")
    return counted.join(F.broadcast(highest), "a").select("pair", "documents", best.alias("best"))


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every document.

    The counts are of A's and B's tokens, groups, links, links whose id pair is in no fewer
    documents than any other pair of the same A id, and documents summed over all links.
    ``path_a`` is a byte-level BPE file and ``path_b`` a sentencepiece model that all
    executors can read. Whole texts are aligned, with a space before them as B adds one.
    Texts that are null or empty, or that B can't give back byte by byte (it changes some
    characters), have no tokens: their counts are 0 and their digest is empty. Repeated
    rows count as documents of their own; further columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = aligner(path_a, path_b).align([t or "" for t in batch.column("text").to_pylist()])
        fields = [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns[:4]]
        groups, pairs, times = columns[4:]
        lists = [x if isinstance(x, pa.Array) else pa.array(x, pa.list_(pa.int64())) for x in (pairs, times)]
        names = ["doc_id", *_COUNTS, "groups", "pairs", "times"]
        return pa.record_batch([batch.column("doc_id"), *fields, pa.array(groups, pa.string()), *lists], names)

    aligned = map_slices(documents.select("doc_id", "text"), work, _SCHEMA)
    aligned = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = _pair_counts(aligned, SentencePieceProcessor(model_file=path_b).get_piece_size())
    frequent = keep(counts.orderBy(F.desc("documents"), "pair").limit(FREQUENT_PAIRS), "frequent-pairs")

    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    links = links.withColumnRenamed("pairs", "pair")
    few = F.broadcast(frequent)  # FREQUENT_PAIRS rows at most
    weighed = (F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    common = links.join(few, "pair").groupBy("row").agg(*weighed)
    rare = links.join(few, "pair", "left_anti").join(counts.join(few, "pair", "left_anti"), "pair").groupBy("row").agg(*weighed)
    both = common.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    zero = F.lit(0).cast("bigint")
    return aligned.join(both, "row", "left").select(
        "doc_id", *_COUNTS, F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )
