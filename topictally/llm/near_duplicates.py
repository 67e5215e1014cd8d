"""Near-duplicate texts by MinHash, and the groups that they form.

A text's set holds its distinct runs of ``words`` words. Equal sets are one node from
the start. Each node gets many universal hash minima, cut into bands; nodes that agree
in a whole band meet in a bucket. Two texts at the required similarity miss each other
in all bands about once in ten million times.

Within a bucket only the hub, the node that shares buckets with the most others, is
compared with the rest, so a bucket costs its size and not its square. The signatures
are compared first and then the full sets. Links give components by alternating
large-star and small-star steps. Where a hub's neighbourhood still falls into several
components, the nodes of different components are compared in blocks, so no link that
a bucket holds is lost.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.llm.components import connect
from topictally.llm.tables import keep, map_slices

#: Nodes of a neighbourhood that are compared within one task, on either side.
BLOCK = 512


@dataclass(frozen=True)
class Similarity:
    """Words in a shingle, least Jaccard similarity in percent, and the bands and rows of the signatures."""

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5


def _word_hashes(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word: its bytes' random numbers, each times a power that depends on its place."""
    numbers = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
    at = np.flatnonzero(inside)
    first = np.searchsorted(at, starts)
    place = np.arange(len(at)) - np.repeat(first, np.diff(np.r_[first, len(at)]))
    powers = np.cumprod(np.r_[np.uint64(1), np.full(place.max(), 0x9E3779B97F4A7C15, np.uint64)])
    return np.add.reduceat(numbers[data[at]] * powers[place], first)


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct runs of words, A to Z in lower case.

    A text with fewer words is one run; one without words, or a null, has none. White
    space is the space and U+0009 to U+000D.
    """
    raw = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    hashes = _word_hashes(data, starts, inside)
    ends = np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))
    out = []
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        size = min(words, b - a)
        runs = np.full(b - a - size + 1 if size else 0, size, np.uint64)
        for i in range(size):
            runs = (runs ^ (runs >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[a + i : b - size + 1 + i]
        out.append(np.unique((runs ^ (runs >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)))
    return out


def signatures(sets: list[np.ndarray], like: Similarity) -> np.ndarray:
    """The minima of every set under ``bands * rows`` functions ``a * x + b`` modulo 2**32; sets must not be empty."""
    draw = np.random.default_rng(20260302)
    count = like.bands * like.rows
    a = draw.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    b = draw.integers(0, 2**32, count, dtype=np.uint32)
    out = np.empty((len(sets), count), np.uint32)
    at = 0
    while at < len(sets):  # a few sets at a time stay in the processor's cache
        end, held = at, 0
        while end < len(sets) and (end == at or held + len(sets[end]) <= 1 << 16):
            held += len(sets[end])
            end += 1
        part = sets[at:end]
        values = (np.concatenate(part) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for s in part[:-1]])
        for k in range(count):
            out[at:end, k] = np.minimum.reduceat(values * a[k] + b[k], starts)
        at = end
    return out


def _node(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe(documents: DataFrame, like: Similarity) -> DataFrame:
    """(_row, doc_id, n_shingles, node, bands) per row: equal sets have the same node, empty ones none."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text").to_pylist(), like.words)
        full = [s for s in sets if len(s)]
        minima = signatures(full, like).reshape(len(full), like.bands, like.rows).astype(np.uint64)
        keys = np.broadcast_to(np.arange(like.bands, dtype=np.uint64), (len(full), like.bands)).copy()
        for r in range(like.rows):
            keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + minima[:, :, r]
        bands = iter(keys.view(np.int64))
        return pa.record_batch(
            {
                "_row": batch.column("_row"),
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                "bands": pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64())),
            }
        )

    schema = "_row bigint, doc_id bigint, n_shingles bigint, node bigint, bands array<bigint>"
    return map_slices(documents.select("_row", "doc_id", "text"), work, schema)


def _linked(a: np.ndarray, b: np.ndarray, like: Similarity, signed: tuple[np.ndarray, np.ndarray] | None = None) -> bool:
    """Whether two full sets reach the similarity; unlike sizes or signatures rule most others out first."""
    if 100 * min(len(a), len(b)) < like.percent * max(len(a), len(b)):
        return False
    if signed is not None:
        least, count = like.percent / 100, len(signed[0])
        if (signed[0] == signed[1]).mean() < least - 6 * (least * (1 - least) / count) ** 0.5:
            return False  # six standard errors below: a linked pair gets here once in a billion times
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= like.percent * (len(a) + len(b) - common)


def _compare(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """(a, b) of the pairs whose sets reach the similarity."""

    def work(batches):
        for batch in batches:
            data = {n: batch.column(n).to_pylist() for n in batch.schema.names}
            hits = []
            for i in range(batch.num_rows):
                x, y = (np.frombuffer(data[n][i], np.uint64) for n in ("set_a", "set_b"))
                s, t = (np.frombuffer(data[n][i], np.uint32) for n in ("signature_a", "signature_b"))
                hits.append(_linked(x, y, like, (s, t)))
            yield batch.select(["a", "b"]).filter(pa.array(hits, pa.bool_()))

    both = pairs.join(sets.toDF("b", "set_b", "signature_b"), "b").join(sets.toDF("a", "set_a", "signature_a"), "a")
    return both.mapInArrow(work, "a bigint, b bigint")


def _compare_blocks(near: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """(a, b) links between components within neighbourhoods.

    ``near`` holds (hub, node, component). A neighbourhood is cut into blocks of about 512
    nodes, and each pair of blocks is one group, so no task holds a whole neighbourhood.
    """
    blocks = near.groupBy("hub").agg(
        F.countDistinct("component").alias("parts"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    )
    spread = (
        near.join(blocks.where("parts > 1"), "hub")
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("hub", "node", "component", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )

    def work(group: pd.DataFrame) -> pd.DataFrame:
        x, y = int(group["x"].iloc[0]), int(group["y"].iloc[0])
        members = [np.frombuffer(s, np.uint64) for s in group["set"]]
        sizes = np.array([len(m) for m in members])
        part, own = group["component"].to_numpy(), group["own"].to_numpy()
        left, right = np.flatnonzero(own == x), np.flatnonzero(own == y)
        minima = np.stack([np.frombuffer(s, np.uint32) for s in group["signature"]])
        floor = like.percent / 100
        floor -= 6 * (floor * (1 - floor) / minima.shape[1]) ** 0.5
        links = []
        for i in left.tolist():
            others = right[(part[right] != part[i]) & ((right > i) | (x != y))]
            a, b = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            others = others[100 * a >= like.percent * b]
            others = others[(minima[others] == minima[i]).mean(1) >= floor]
            if not len(others):
                continue
            # Common elements with every other set at once.
            stacked = np.concatenate([members[j] for j in others])
            place = np.minimum(np.searchsorted(members[i], stacked), sizes[i] - 1)
            starts = np.cumsum(sizes[others]) - sizes[others]
            common = np.add.reduceat((members[i][place] == stacked).astype(np.int64), starts)
            hit = others[100 * common >= like.percent * (sizes[i] + sizes[others] - common)]
            links += [(group["node"].iloc[i], group["node"].iloc[j]) for j in hit]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return spread.join(sets, "node").groupBy("hub", "x", "y").applyInPandas(work, "a bigint, b bigint")


def _number_rows(documents: DataFrame) -> DataFrame:
    """The documents with a number ``_row`` of their own, written so that it stays the same; ids can repeat or be null."""
    return keep(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def _group(documents: DataFrame, like: Similarity) -> DataFrame:
    """(_row, doc_id, n_shingles, component, first) per numbered row.

    ``first`` has the smallest doc_id of the component and, as ``_row``, the first row with
    it; ids come before nulls. Texts without words have neither.
    """
    described = keep(describe(documents, like), "shingled")
    buckets = (
        described.where("node is not null")
        .select("node", F.explode("bands").alias("bucket"))
        .distinct()
    )
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = keep(buckets.join(shared, "bucket"), "buckets")
    reach = met.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = met.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("hub"))
    near = keep(met.join(hubs, "bucket").select("hub", "node").distinct(), "neighbours")

    # Full sets are made again from the texts of one row per node that met another.
    wanted = described.join(near.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("_row").alias("_row"))

    def full_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = {_node(s): s for s in shingle_sets(batch.column("text").to_pylist(), like.words) if len(s)}
        minima = signatures(list(found.values()), like)
        return pa.record_batch(
            [
                pa.array(found.keys(), pa.int64()),
                pa.array([v.tobytes() for v in found.values()], pa.binary()),
                pa.array([m.tobytes() for m in minima], pa.binary()),
            ],
            ["node", "set", "signature"],
        )

    texts = documents.select("_row", "text").join(wanted.select("_row"), "_row", "left_semi")
    sets = keep(map_slices(texts, full_sets, "node bigint, set binary, signature binary"), "sets")

    links = keep(_compare(near.where("hub <> node").toDF("a", "b"), sets, like), "links")
    components = connect(links)
    placed = near.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    late = keep(_compare_blocks(placed, sets, like).distinct(), "late-links")
    if not late.isEmpty():
        components = connect(links.union(late))

    joined = described.select("_row", "doc_id", "n_shingles", "node").join(components, "node", "left")
    grouped = joined.withColumn("component", F.coalesce("component", "node"))
    # One row per component; equal texts are summed up before the shuffle, so a large group is no large task.
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    firsts = grouped.where("component is not null").groupBy("component").agg(F.min(order).alias("first"))
    return grouped.join(firsts, "component", "left").select("_row", "doc_id", "n_shingles", "component", "first")


def near_duplicates(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    ``component_id`` is the smallest doc_id reachable over links; it is null if no row of
    the group has an id. One row of each group is ``kept``, the first with that id. Texts
    without words are linked with nothing and all kept.
    """
    grouped = _group(_number_rows(documents.select("doc_id", "text")), like)
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("_row") == F.col("first._row"), F.lit(True)).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The documents, all columns, with one row of each group of near copies: the first with the smallest doc_id.

    Rows count by themselves, so ids may repeat or be null; a row with an id goes before
    those without. Texts without words all stay.
    """
    numbered = _number_rows(documents.select(F.struct("*").alias("given")))
    texts = numbered.select("_row", "given.doc_id", "given.text")
    dropped = _group(texts, like).where("_row <> first._row").select("_row")
    return numbered.join(dropped, "_row", "left_anti").select("given.*")
