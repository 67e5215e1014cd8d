"""A linear-chain conditional random field that labels the lines of texts good (1) or bad (0)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from topictally.llm.gradient import ascend


@dataclass(frozen=True)
class LineField:
    """Weights of the good label's score per feature, its bias, and the score of each label following each."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def marginals(self, features: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward: chance of the good label per line, summed chances of each move, log normalizer per text."""
        unary, (order, starts, sizes) = self.scores(features), _by_position(doc)
        forward, backward = np.zeros((len(unary), 2)), np.zeros((len(unary), 2))
        forward[starts, 1] = unary[starts]
        for rows in order[1:]:
            last = forward[rows - 1]
            forward[rows, 0] = np.logaddexp(last[:, 0] + self.moves[0, 0], last[:, 1] + self.moves[1, 0])
            forward[rows, 1] = unary[rows] + np.logaddexp(last[:, 0] + self.moves[0, 1], last[:, 1] + self.moves[1, 1])
        for rows in reversed(order[1:]):
            bad, good = backward[rows, 0], backward[rows, 1] + unary[rows]
            backward[rows - 1, 0] = np.logaddexp(self.moves[0, 0] + bad, self.moves[0, 1] + good)
            backward[rows - 1, 1] = np.logaddexp(self.moves[1, 0] + bad, self.moves[1, 1] + good)
        ends = starts + sizes - 1
        total = np.logaddexp(forward[ends, 0], forward[ends, 1])
        norm = np.repeat(total, sizes)
        good = np.exp(np.minimum(forward[:, 1] + backward[:, 1] - norm, 0))
        pairs = np.flatnonzero(doc[1:] == doc[:-1])
        after = np.stack([backward[pairs + 1, 0], backward[pairs + 1, 1] + unary[pairs + 1]], 1)
        moved = np.exp(forward[pairs, :, None] + self.moves + after[:, None, :] - norm[pairs, None, None]).sum(0)
        return good, moved, total

    def decode(self, features: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Viterbi: the most likely labels of each text's lines; good wins ties."""
        unary, (order, starts, sizes) = self.scores(features), _by_position(doc)
        best, came = np.zeros((len(unary), 2)), np.zeros((len(unary), 2), np.int8)
        best[starts, 1] = unary[starts]
        for rows in order[1:]:
            into = best[rows - 1][:, :, None] + self.moves
            came[rows] = into[:, 1] >= into[:, 0]
            best[rows] = into.max(1)
            best[rows, 1] += unary[rows]
        labels = np.zeros(len(unary), np.int8)
        ends = starts + sizes - 1
        labels[ends] = best[ends, 1] >= best[ends, 0]
        for rows in reversed(order[1:]):
            labels[rows - 1] = came[rows, labels[rows]]
        return labels


def _by_position(doc: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Rows of the first line of every text, of the second, and so on; first rows and line counts per text."""
    starts = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, len(doc)])
    place = np.arange(len(doc)) - np.repeat(starts, sizes)
    by_place = np.argsort(place, kind="stable")
    return np.split(by_place, np.cumsum(np.bincount(place))[:-1]) if len(doc) else [], starts, sizes


def fit_field(features: np.ndarray, doc: np.ndarray, labels: np.ndarray, steps: int = 120) -> LineField:
    """Maximum likelihood for lines with the given labels.

    The gradient is what the labels show minus what the field expects. Without lines the
    field is neutral: every line is as likely good as bad.
    """
    width = features.shape[1]
    if not len(doc):
        return LineField(np.zeros(width), 0.0, np.zeros((2, 2)))
    scale = features.std(0) + 1e-3
    scaled = features / scale
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    seen = np.bincount(labels[pairs] * 2 + labels[pairs + 1], minlength=4).astype(float)

    def field(value: np.ndarray) -> LineField:
        return LineField(value[:width], float(value[width]), value[width + 1 :].reshape(2, 2))

    def gradient(value: np.ndarray) -> np.ndarray:
        good, moved, _ = field(value).marginals(scaled, doc)
        error = labels - good
        return np.r_[error @ scaled, error.sum(), seen - moved.ravel()] / len(doc)

    fitted = field(ascend(width + 5, gradient, steps))
    return LineField(fitted.weights / scale, fitted.bias, fitted.moves)
