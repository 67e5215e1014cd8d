"""A hidden Markov model over symbol sequences: Baum-Welch counts and the scaled forward recursion."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Symbols that are worked through in order; longer sequences are cut, with the same results.
PIECE = 1024

#: Symbols after which chances are scaled again; their product stays far from the smallest number.
RESCALED = 8


@dataclass(frozen=True)
class Markov:
    """Chances of the first state, of each state after each, and of each symbol (a row each) in each state."""

    first: np.ndarray
    moves: np.ndarray
    symbols: np.ndarray


def _padded(sequences: list[np.ndarray]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Order from the longest, then for each position the number of sequences that reach it, and all symbols position by position."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    sizes = np.array([len(sequences[i]) for i in order])
    place = np.concatenate([np.arange(n) for n in sizes])
    flat = np.concatenate([sequences[i] for i in order])
    if len(sequences[order[0]]) <= 1 << 16:
        place = place.astype(np.uint16)  # short integers are sorted in linear time
    return order, np.bincount(place), flat[np.argsort(place, kind="stable")]


def _cut(sequences: list[np.ndarray], piece: int) -> tuple[list[np.ndarray], np.ndarray]:
    """All sequences in pieces of at most ``piece`` symbols, and the number of pieces of each."""
    held = np.array([-(-len(s) // piece) for s in sequences])
    return [s[i : i + piece] for s in sequences for i in range(0, len(s), piece)], held


def _borders(model: Markov, pieces: list[np.ndarray], held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the pieces of sequences need to know of the rest of theirs; ``held`` is the number of pieces per sequence.

    For each piece, the state's chances before its first symbol, given all earlier ones, and for each
    state at its end how well it explains all later ones. A piece as a whole is a matrix from the states
    before it to those at its end, so only these matrices are worked through in order.
    """
    states, first = len(model.first), np.cumsum(held) - held
    before, after = np.tile(model.first, (len(pieces), 1)), np.ones((len(pieces), states))
    cut = np.flatnonzero(np.repeat(held > 1, held))
    if not len(cut):
        return before, after
    order, active, flat = _padded([pieces[i] for i in cut])
    passed, at = np.tile(np.eye(states), (len(cut), 1, 1)), 0
    for t, n in enumerate(active.tolist()):
        ahead = passed[:n] if t == 0 else (passed[:n].reshape(-1, states) @ model.moves).reshape(n, states, states)
        np.multiply(ahead, model.symbols.take(flat[at : at + n], 0)[:, None], out=passed[:n])
        if t % RESCALED == RESCALED - 1:
            passed[:n] /= passed[:n].sum((1, 2), keepdims=True)
        at += n
    whole = np.empty((len(pieces), states, states))
    whole[cut[order]] = passed / passed.sum((1, 2), keepdims=True)
    for k in range(1, held.max()):
        here = first[held > k] + k
        reached = np.einsum("ns,nst->nt", before[here - 1], whole[here - 1]) @ model.moves
        before[here] = reached / reached.sum(1, keepdims=True)
    for k in range(held.max() - 1, 0, -1):
        here = first[held > k] + k
        left = np.einsum("nst,nt->ns", whole[here], after[here]) @ model.moves.T
        after[here - 1] = left / left.sum(1, keepdims=True)
    return before, after


def log_likelihoods(model: Markov, sequences: list[np.ndarray], piece: int = PIECE) -> np.ndarray:
    """log10 of each non-empty sequence's probability, exact: the state chances are scaled to 1 every few symbols."""
    if not sequences:
        return np.zeros(0)
    pieces, held = _cut(sequences, piece)
    order, active, flat = _padded(pieces)
    state, at = _borders(model, pieces, held)[0][order], 0
    found = np.zeros(len(pieces))
    for t, n in enumerate(active.tolist()):
        ahead = state[:n] @ model.moves if t else state
        np.multiply(ahead, model.symbols.take(flat[at : at + n], 0), out=state[:n])
        if t % RESCALED == RESCALED - 1:
            norm = state[:n].sum(1)
            found[:n] += np.log10(norm)
            state[:n] /= norm[:, None]
        at += n
    found += np.log10(state.sum(1))
    return np.bincount(np.repeat(np.arange(len(sequences)), held)[order], weights=found, minlength=len(sequences))


def expected_counts(model: Markov, sequences: list[np.ndarray], piece: int = PIECE) -> np.ndarray:
    """Baum-Welch counts: a row per symbol, then a row per state for the moves from it, then the first states.

    Sequences are worked on in pieces side by side. The states carry on from each piece to the next,
    so the counts are those of whole sequences whatever the length of a piece. All moves need a chance above 0.
    """
    states, symbols = len(model.first), len(model.symbols)
    out = np.zeros((symbols + states + 1, states))
    if not sequences:
        return out
    pieces, held = _cut(sequences, piece)
    order, active, flat = _padded(pieces)
    before, after = (side[order] for side in _borders(model, pieces, held))
    starts, active = (np.cumsum(active) - active).tolist(), active.tolist()

    # The states' chances given all earlier symbols, and then with the symbol itself, up to a factor.
    guessed, chances = np.empty((len(flat), states)), np.empty((len(flat), states))
    guessed[: len(pieces)] = before
    for t, (at, n) in enumerate(zip(starts, active)):
        here = chances[at : at + n]
        if t:
            np.matmul(chances[starts[t - 1] : starts[t - 1] + n], model.moves, out=guessed[at : at + n])
        np.multiply(guessed[at : at + n], model.symbols.take(flat[at : at + n], 0), out=here)
        if t % RESCALED == RESCALED - 1:
            here /= here.sum(1, keepdims=True)

    # Moves from the end of a piece to the start of the next need the chances at that end.
    place = np.argsort(order)
    opening = np.zeros(len(pieces), bool)
    opening[np.cumsum(held) - held] = True
    later = np.flatnonzero(~opening)
    ends = chances[[starts[len(pieces[i - 1]) - 1] + place[i - 1] for i in later.tolist()]] if len(later) else before[:0]

    # From the last symbol back, the chances given all symbols take the place of those given the earlier ones.
    # They are also kept by state, as counting them needs each state's in a row.
    moved, back, by_state, m = np.zeros((states, states)), model.moves.T.copy(), np.empty((states, len(flat))), 0
    for t in range(len(active) - 1, -1, -1):
        at, n = starts[t], active[t]
        here = chances[at : at + n]
        if m:
            ratio = chances[at + n : at + n + m] / guessed[at + n : at + n + m]
            moved += here[:m].T @ ratio
            here[:m] *= ratio @ back
        if n > m:
            here[m:] *= after[m:n]
            here[m:] /= here[m:].sum(1, keepdims=True)
        by_state[:, at : at + n], m = here.T, n
    begun = chances[place]
    moved += (ends / ends.sum(1, keepdims=True)).T @ (begun[later] / before[place[later]])
    flat = flat.astype(np.intp)
    for k in range(states):
        out[:symbols, k] = np.bincount(flat, weights=by_state[k], minlength=symbols)
    out[symbols : symbols + states] = model.moves * moved
    out[-1] = begun[opening].sum(0)
    return out


def maximize(counts: np.ndarray, shares: np.ndarray, weight: float = 2.0) -> Markov:
    """The model that fits expected counts best, with ``weight`` pseudo-counts per state spread as ``shares`` of the symbols."""
    states = counts.shape[1]
    symbols = counts[: -states - 1] + weight * shares[:, None]
    moves, first = counts[-states - 1 : -1] + 1.0, counts[-1] + 1.0
    return Markov(first / first.sum(), moves / moves.sum(1, keepdims=True), symbols / symbols.sum(0))


def random_start(shares: np.ndarray, states: int) -> Markov:
    """States that differ by chance from the symbols' shares, and tend to last."""
    noise = np.random.default_rng(11).gamma(1.0, size=(len(shares), states))
    symbols = shares[:, None] * (0.2 + noise)
    moves = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    return Markov(np.full(states, 1 / states), moves, symbols / symbols.sum(0))
