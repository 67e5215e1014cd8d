"""Byte-pair merges of many words at a time, on a segment tree over adjacent pair ranks.

A word starts as one symbol per byte. Each leaf of its tree holds the merge rank
of a symbol and its right neighbour, joined with the position, so the root is the
lowest rank and, among equals, the leftmost. Taking the root merges that pair and
updates three leaves and the nodes above them, in logarithmic time; a word is done
when no leaf holds a mergeable pair. Words of similar length share numpy arrays
and advance together, one merge each per step.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

_NONE = np.iinfo(np.int64).max

#: Leaves of the trees worked on together: few enough for a processor's cache.
_STEP = 1 << 17


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class MergeTable:
    """Vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.config = json.load(f)
        model = self.config["model"]
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in self.config["added_tokens"]}
        suffix = model["end_of_word_suffix"] or ""
        self.strings: list[str] = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for s, i in [*vocab.items(), *self.special.items()]:
            self.strings[i] = s
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in characters], np.int64)
        self.base = len(self.strings)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or a value above all ranks where it can't merge (an id below 0: no symbol)."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], len(self.keys))

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        widths = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            step = max(1, _STEP // width)
            for part in (rows[i : i + step] for i in range(0, len(rows), step)):
                ids = self._merge(b"".join([words[i] for i in part]), sizes[part], width)
                held = ids >= 0
                flat, ends = ids[held].astype("<u4").tobytes(), np.cumsum(held.sum(1)) * 4
                start = 0
                for i, end in zip(part.tolist(), ends.tolist()):
                    out[i] = flat[start:end]
                    start = end
        return out

    def _merge(self, text: bytes, sizes: np.ndarray, width: int) -> np.ndarray:
        """Symbols left of each word, a row per word; -1 where a symbol went into its left neighbour."""
        n = len(sizes)
        raw, starts = np.frombuffer(text, np.uint8), np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(n), sizes)
        column = np.arange(len(raw)) - np.repeat(starts, sizes)
        ids = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no symbol"
        ids[row, column] = self.inner[raw]
        ids[np.arange(n), sizes - 1] = self.last[raw[starts + sizes - 1]]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.r_[width, np.arange(width)], (n, 1))
        unmergeable = len(self.keys)
        places = np.arange(width)

        def leaf(ranks: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(ranks < unmergeable, ranks * width + at, _NONE)

        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = leaf(self.pair_ranks(ids[:, :width], ids[:, 1:]), places)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        live = np.flatnonzero(tree[:, 1] < _NONE)
        while len(live):
            root = tree[live, 1]
            at, rank = root % width, root // width
            gone = after[live, at]
            then, prior = after[live, gone], before[live, at]
            made = self.merged[rank]
            ids[live, at] = made
            ids[live, gone] = -1
            after[live, at] = then
            before[live, then] = at
            tree[live, width + gone] = _NONE
            tree[live, width + at] = leaf(self.pair_ranks(made, ids[live, then]), at)
            has = prior < width
            tree[live[has], width + prior[has]] = leaf(self.pair_ranks(ids[live[has], prior[has]], made[has]), prior[has])
            for rows, place in ((live, gone), (live, at), (live[has], prior[has])):
                node = (width + place) // 2
                while node.size and node[0]:
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                    node = node // 2
            live = live[tree[live, 1] < _NONE]
        return ids[:, :width]


@lru_cache(maxsize=4)
def merge_table(path: str) -> MergeTable:
    """The file's merge table, loaded once in each Python process."""
    return MergeTable(path)


class Remembered:
    """Results of words seen before in this process, forgotten when there are more than ``most``."""

    def __init__(self, work: Callable[[list[str]], list], most: int = 800_000):
        self.work, self.most, self.held = work, most, {}

    def of(self, words: set[str]) -> dict:
        """A mapping that holds the result of each of ``words``."""
        if len(self.held) > self.most:
            self.held = {}
        new = [w for w in words if w not in self.held]
        self.held.update(zip(new, self.work(new)))
        return self.held
