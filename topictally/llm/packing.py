"""Packing documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, which is what attention within documents costs). Pieces are
placed from the longest to the shortest; each goes into the open sequence that has
room for it in all three and is left with the smallest weighted residual norm, or
has the largest weighted dot product of residual and piece. Without such a sequence
a new one is opened.

Documents longer than a sequence are cut so that only their first piece is shorter;
the full pieces fill sequences of their own. First pieces are packed in groups of
bounded size, dealt out by a hash, so the work spreads over any number of tasks and
a group leaves about one sequence unfilled.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.llm.bpe import byte_characters
from topictally.llm.tables import map_slices
from topictally.llm.token_counts import BYTE_LEVEL_WORDS

#: Documents packed together: enough to fill sequences well, few enough for one task.
GROUP_DOCUMENTS = 4096


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much each capacity weighs in the choice of a sequence.

    By default the documents and the attention cost have as much room as the tokens
    allow, so they break ties only; lower them to bound either.
    """

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024 * 1024
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)
    rule: str = "norm"


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Raises ValueError for a piece that no empty sequence can hold. Equal pieces are
    taken in their given order, and the first of equally good sequences is used.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
    if (needs > full).any():
        raise ValueError("a piece is larger than an empty sequence")
    weights = np.array(capacity.weights) / full**2
    left = np.empty((3, len(lengths)))  # what each sequence has left of each capacity
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = needs[i]
        room = np.flatnonzero(left[0, :opened] >= need[0])
        room = room[(left[1, room] >= need[1]) & (left[2, room] >= need[2])]
        if not len(room):
            best, left[:, opened] = opened, full
            opened += 1
        elif capacity.rule == "norm":
            best = room[(weights @ (left[:, room] - need[:, None]) ** 2).argmin()]
        else:
            best = room[((weights * need) @ left[:, room]).argmax()]
        sequence[i], offset[i] = best, capacity.tokens - left[0, best]
        left[:, best] -= need
    return sequence, offset


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer file as an encoding whose ranks are the file's token ids."""
    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    ranks = {bytes(byte_of[c] for c in s): i for s, i in config["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in config["added_tokens"]}
    ranks = {s: i for s, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS.pattern, mergeable_ranks=ranks, special_tokens=special)


def tokenize(documents: DataFrame, tokenizer: str, end_id: int, tokens: int) -> DataFrame:
    """(doc_id, total, checksums array): each document's ids with ``end_id`` after them, cut into pieces.

    ``checksums`` holds the CRC-32 of each piece's ids as little-endian unsigned 32-bit
    integers. The first piece has what full pieces of ``tokens`` ids leave over.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, end = byte_level_encoding(tokenizer), np.array([end_id], "<u4")
        totals, checksums = [], []
        for text in batch.column("text").to_pylist():
            ids = np.concatenate([encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4"), end])
            cuts = [0, *range((len(ids) - 1) % tokens + 1, len(ids) + 1, tokens)]
            totals.append(len(ids))
            checksums.append([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])])
        arrays = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(checksums, pa.list_(pa.int64()))]
        return pa.record_batch(arrays, ["doc_id", "total", "checksums"])

    return map_slices(documents.select("doc_id", "text"), work, "doc_id bigint, total bigint, checksums array<bigint>")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: Capacity = Capacity()) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` counts the document's ids before the piece, ``offset`` the sequence's ids
    before it; the pieces of a sequence follow each other without a gap. A null or empty
    text is a piece of one id, the end. Repeated rows are packed as often as they occur.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file that all executors can read.
    """
    if capacity.attention < capacity.tokens**2 or capacity.documents < 1:
        raise ValueError("a full piece must fit into an empty sequence")
    groups = max(1, -(-documents.count() // GROUP_DOCUMENTS))
    cut = tokenize(documents, tokenizer, end_id, capacity.tokens).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "total", "checksums"), F.lit(groups)).cast("int")
    )

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "total"], kind="stable", ignore_index=True)
        pieces = group["checksums"].str.len().to_numpy()
        first = (group["total"] - (pieces - 1) * capacity.tokens).to_numpy()
        sequence, offset = best_fit(first, capacity)
        own = sequence.max() + 1 + np.cumsum(pieces - 1) - (pieces - 1)
        base = group["group"].to_numpy().astype(np.int64) << 40
        return group.drop(columns="group").assign(first=first, sequence=base + sequence, offset=offset, own=base + own)

    schema = "doc_id bigint, total bigint, checksums array<bigint>, first bigint, sequence bigint, offset bigint, own bigint"
    placed = cut.groupBy("group").applyInPandas(place, schema)
    is_first = F.col("piece") == 0
    return placed.select("*", F.posexplode("checksums").alias("piece", "ids_crc32")).select(
        "doc_id",
        "piece",
        F.when(is_first, 0).otherwise(F.col("first") + (F.col("piece") - 1) * capacity.tokens).cast("bigint").alias("start"),
        F.when(is_first, F.col("first")).otherwise(capacity.tokens).cast("bigint").alias("length"),
        "ids_crc32",
        F.when(is_first, F.col("sequence")).otherwise(F.col("own") + F.col("piece") - 1).alias("sequence_id"),
        F.when(is_first, F.col("offset")).otherwise(0).cast("bigint").alias("offset"),
    )
