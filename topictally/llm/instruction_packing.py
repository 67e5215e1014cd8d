"""Packing training examples into sequences under limits on tokens, segments and loss-bearing tokens.

An example is a prompt, which bears no loss, and a text that does. Each sequence has room
for so many tokens, so many segments (parts of examples) and so many loss-bearing tokens.
The largest examples are placed first, each into the sequence whose free room has the
largest dot product with what the example needs, so that an example with much loss goes
where much loss is left. Those that fit nowhere whole are cut to fill what is left over.

The sequences' lengths add up to the tokens there are: full sequences, and then one for
each power of two in the rest, because lengths that are powers of two need no padding.
Only where the other limits keep a sequence from filling up is there any.

Examples are dealt by a hash into groups of bounded size. Parts that fill a sequence by
themselves are cut off before and only take their checksum along.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictally.llm.round_trip import encoder
from topictally.llm.tables import map_slices

#: Bytes of text packed together: a few thousand documents, some 10 MB of token ids.
GROUP_BYTES = 8 << 20

_PART = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, free bigint, ids binary, ids_crc32 bigint"
_PLACED = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss: int = 4096


def _sizes(tokens: int, segments: int, loss: int, limits: Limits) -> np.ndarray:
    """Lengths of the sequences to fill: as long as the limits allow for examples of this mixture.

    Shorter lengths are powers of two. An eighth of the segments is left for cuts.
    """
    size = limits.tokens
    while size > 1 and (size * segments > limits.segments * 7 / 8 * tokens or size * loss > limits.loss * tokens):
        size = 1 << ((size - 1).bit_length() - 1)
    rest = tokens % size
    return np.array([size] * (tokens // size) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1], np.int64)


def fill_sequences(tokens: np.ndarray, free: np.ndarray, limits: Limits) -> np.ndarray:
    """One row per segment: example, start in the example, length, sequence, offset in the sequence.

    ``tokens`` has each example's tokens, at least one, and ``free`` how many of them, from the
    first on, bear no loss. Equal examples are taken in their given order.
    """
    loss = tokens - free
    full = np.array([limits.tokens, limits.segments, limits.loss], float)[:, None]
    sizes = _sizes(int(tokens.sum()), len(tokens), int(loss.sum()), limits)
    left = np.stack([sizes, np.full(len(sizes), limits.segments), np.full(len(sizes), limits.loss)])
    needs = np.stack([tokens, np.ones_like(tokens), loss])
    worth = needs / full**2
    segments, uncut = [], []

    def place(example: int, start: int, length: int, bearing: int, at: int) -> None:
        segments.append((example, start, length, at, sizes[at] - left[0, at]))
        left[:, at] -= (length, 1, bearing)

    for i in np.argsort(-(needs / full).max(0), kind="stable").tolist():
        room = np.flatnonzero((left >= needs[:, i, None]).all(0))
        if len(room):
            place(i, 0, tokens[i], loss[i], room[(worth[:, i] @ left[:, room]).argmax()])
        else:
            uncut.append(i)
    for i in uncut:
        start = 0
        while start < tokens[i]:
            bare = max(free[i] - start, 0)  # what comes next without loss
            most = np.where(left[1] > 0, np.minimum(left[0], bare + left[2]), 0)
            if not most.any():
                sizes = np.append(sizes, limits.tokens)
                left = np.hstack([left, full.astype(np.int64)])
                continue
            at = np.where(most > 0, worth[:, i] @ left, -1).argmax()
            length = min(tokens[i] - start, most[at])
            place(i, start, length, max(length - bare, 0), at)
            start += length
    return np.array(segments, np.int64).reshape(-1, 5)


def cut_examples(examples: DataFrame, tokenizer: str, end_id: int, limits: Limits) -> DataFrame:
    """Each example's ids and ``end_id`` in parts of at most a sequence; parts that fill one have no ids, only their checksum."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        prompts, texts = (coder.encode([t or "" for t in batch.column(c).to_pylist()]) for c in ("prompt", "text"))
        rows = []
        for doc_id, prompt, text in zip(batch.column("doc_id").to_pylist(), prompts, texts):
            ids = prompt + text + end
            n, bare = len(ids) // 4, len(prompt) // 4
            for start in range(0, n, limits.tokens):
                part = ids[4 * start : 4 * (start + limits.tokens)]
                length = len(part) // 4
                free = min(max(bare - start, 0), length)
                whole = length == limits.tokens and length - free <= limits.loss
                rows.append((doc_id, n, start, length, free, None if whole else part, zlib.crc32(part)))
        schema = pa.schema([(f, pa.binary() if f == "ids" else pa.int64()) for f in _PART.replace(",", "").split()[::2]])
        columns = list(zip(*rows)) or [[]] * len(schema)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return map_slices(examples, work, _PART)


def pack_examples(
    examples: DataFrame, tokenizer: str, end_id: int = 2, limits: Limits = Limits(), prompt: Column | None = None
) -> DataFrame:
    """One row per segment: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``examples`` has (doc_id, text); ``prompt`` is what comes before the text and bears no
    loss. An example's ids are those of its prompt, its text and ``end_id``; nulls count as
    empty, so every row has at least one id, and each id lies in exactly one segment.
    ``start`` counts the example's ids before the segment and ``offset`` the sequence's.
    Repeated rows are packed as often as they occur; other columns are ignored.
    ``tokenizer`` is the path of a word-level BPE tokenizer file that all executors can read.
    """
    if min(limits.tokens, limits.segments, limits.loss) < 1:
        raise ValueError("a sequence must have room for a token of any kind")
    before = F.lit(None).cast("string") if prompt is None else prompt
    rows = examples.select("doc_id", before.alias("prompt"), "text")
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.coalesce(F.octet_length("prompt"), F.lit(0)))
    groups = (rows.agg(size).first()[0] or 0) // GROUP_BYTES + 1
    parts = cut_examples(rows, tokenizer, end_id, limits)
    parts = parts.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "start", "length", "ids_crc32")])
        column = {c: group.column(c).to_numpy() for c in ("doc_id", "doc_tokens", "start", "length", "free", "ids_crc32")}
        ids = group.column("ids").to_pylist()
        whole = np.array([i is None for i in ids])
        open_ = np.flatnonzero(~whole)
        made = fill_sequences(column["length"][open_], column["free"][open_], limits) if len(open_) else np.zeros((0, 5), np.int64)
        sums = [zlib.crc32(memoryview(ids[open_[e]])[4 * s : 4 * (s + n)]) for e, s, n in made[:, :3].tolist()]
        row = np.concatenate([np.flatnonzero(whole), open_[made[:, 0]]])
        none = np.zeros(whole.sum(), np.int64)
        own = made[:, 3].max(initial=-1) + 1 + np.arange(len(none))
        base = int(group.column("group")[0].as_py()) << 32
        return pa.table(
            {
                "doc_id": group.column("doc_id").take(pa.array(row)),
                "start": column["start"][row] + np.concatenate([none, made[:, 1]]),
                "length": np.concatenate([column["length"][whole], made[:, 2]]),
                "ids_crc32": np.concatenate([column["ids_crc32"][whole], np.array(sums, np.int64)]),
                "doc_tokens": column["doc_tokens"][row],
                "sequence_id": base + np.concatenate([own, made[:, 3]]),
                "offset": np.concatenate([none, made[:, 4]]),
            }
        )

    return parts.groupBy("group").applyInArrow(place, _PLACED)
