"""Counts and features of the lines and words of many texts at once."""

from __future__ import annotations

import numpy as np

#: Byte classes that lines are described by. White space is what separates words: space and U+0009 to U+000D.
LOWER, UPPER, DIGIT, STOP, SHOUT, SYMBOL, OTHER, LEAD, CONTINUED, SPACE = range(10)
SYMBOLS = b"#*$%&|<>"
WINDOW = 8


def _classes() -> np.ndarray:
    table = np.full(256, OTHER, np.int64)
    for cls, members in (
        (LOWER, range(ord("a"), ord("z") + 1)),
        (UPPER, range(ord("A"), ord("Z") + 1)),
        (DIGIT, range(ord("0"), ord("9") + 1)),
        (STOP, b".,;:"),
        (SHOUT, b"!?"),
        (SYMBOL, SYMBOLS),
        (CONTINUED, range(0x80, 0xC0)),
        (LEAD, range(0xC0, 0x100)),
        (SPACE, [0x20, *range(0x09, 0x0E)]),
    ):
        table[list(members)] = cls
    return table


_CLASS = _classes()


class TextLines:
    """Lines (cut at ``\\n``) of texts given as UTF-8, and what can be counted in them.

    ``doc`` is each line's text, ``counts`` its bytes by class, ``words`` its words,
    ``echoes`` the words equal to the word before them, ``copied`` the words inside a
    run of eight words that occurs more than once in the text, and ``repeated`` whether
    the line has a word and equals an earlier line of its text. A text always has a line.
    """

    def __init__(self, texts: list[bytes]):
        data = b"\n".join(texts)
        raw = np.frombuffer(data, np.uint8)
        lines = data.split(b"\n")
        n = len(lines)
        per_text = np.array([t.count(b"\n") + 1 for t in texts], np.int64)
        self.n_texts, self.doc = len(texts), np.repeat(np.arange(len(texts)), per_text)
        cls = _CLASS[raw]
        breaks = raw == 0x0A
        line = np.cumsum(breaks) - breaks
        self.counts = np.bincount(line * 10 + cls, minlength=n * 10).reshape(n, 10)
        inside = cls != SPACE
        starts = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        at = line[starts]
        self.words = np.bincount(at, minlength=n)
        hashes = np.fromiter(map(hash, data.split()), np.int64, len(starts)).view(np.uint64)
        same = (hashes[1:] == hashes[:-1]) & (at[1:] == at[:-1])
        self.echoes = np.bincount(at[1:][same], minlength=n)
        self.copied = np.bincount(at[self._in_repeated_window(hashes, self.doc[at])], minlength=n)
        keys = np.fromiter(map(hash, lines), np.int64, n).view(np.uint64) + self.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        self.repeated = np.ones(n, bool)
        self.repeated[np.unique(keys, return_index=True)[1]] = False
        self.repeated &= self.words > 0

    @staticmethod
    def _in_repeated_window(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Whether each word lies in a window of eight words that its text holds twice or more."""
        covered = np.zeros(len(hashes) + 1, np.int64)
        n = len(hashes) - WINDOW + 1
        if n > 0:
            keys = doc[:n].astype(np.uint64)
            for i in range(WINDOW):
                keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + n]
            within = np.flatnonzero(doc[:n] == doc[WINDOW - 1 :])
            order = within[np.argsort(keys[within], kind="stable")]
            equal = keys[order][1:] == keys[order][:-1]
            found = order[np.r_[equal, False] | np.r_[False, equal]] if len(order) else order
            np.add.at(covered, found, 1)
            np.add.at(covered, found + WINDOW, -1) if len(covered) > WINDOW else None
        return np.cumsum(covered)[:-1] > 0

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums of a line value over each text."""
        return np.bincount(self.doc, weights=values, minlength=self.n_texts)

    def features(self) -> np.ndarray:
        """A row per line: its own features, then those of the line before and the line after."""
        size = self.counts.sum(1)
        visible = np.maximum(size - self.counts[:, SPACE] - self.counts[:, CONTINUED], 1)[:, None]
        words = np.maximum(self.words, 1)
        own = np.column_stack(
            [
                np.sqrt(self.counts[:, [LOWER, UPPER, DIGIT, STOP, SHOUT, SYMBOL, OTHER, LEAD]] / visible),  # the root shows small shares
                np.log1p(size) / 8,
                np.minimum(visible[:, 0] / words, 40) / 10,
                self.echoes / words,
                self.copied / words,
                self.repeated,
                self.words == 0,
            ]
        ).astype(np.float32)
        before, after = np.zeros_like(own), np.zeros_like(own)
        joined = (self.doc[1:] == self.doc[:-1])[:, None]
        before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
        return np.hstack([own, before, after])
