"""The language model against plain counting: all state paths of short sequences, and all words of small texts."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from topictally.llm.language_model import Size, score_texts
from topictally.llm.markov import Markov, expected_counts, log_likelihoods


def _model(states: int, symbols: int) -> Markov:
    draw = np.random.default_rng(3)

    def share(*shape):
        drawn = draw.random(shape)
        return drawn / drawn.sum(-1, keepdims=True)

    return Markov(share(states), share(states, states), share(states, symbols).T)


@pytest.mark.parametrize("piece", [1, 2, 3, 100])
def test_counts_and_likelihoods_equal_all_state_paths(piece):
    states, symbols = 3, 5
    model, draw = _model(states, symbols), np.random.default_rng(5)
    sequences = [draw.integers(0, symbols, n) for n in (1, 7, 4, 2, 6)]
    wanted, totals = np.zeros((symbols + states + 1, states)), []
    for sequence in sequences:
        total, counts = 0.0, np.zeros_like(wanted)
        for path in itertools.product(range(states), repeat=len(sequence)):
            moves = list(zip(path, path[1:]))
            chance = model.first[path[0]] * np.prod([model.moves[m] for m in moves])
            chance *= np.prod([model.symbols[x, s] for x, s in zip(sequence, path)])
            total += chance
            counts[-1, path[0]] += chance
            for x, s in zip(sequence, path):
                counts[x, s] += chance
            for a, b in moves:
                counts[symbols + a, b] += chance
        wanted += counts / total
        totals.append(total)
    assert np.allclose(expected_counts(model, sequences, piece), wanted)
    assert np.allclose(10 ** log_likelihoods(model, sequences, piece), totals)


@pytest.mark.parametrize("piece", [7, 100])
def test_runs_of_very_unlikely_symbols_keep_their_chances(piece):
    model = _model(3, 2)
    model = Markov(model.first, model.moves, np.tile([[1e-30], [1 - 1e-30]], (1, 3)))
    sequences = [np.zeros(n, np.int32) for n in (40, 9)]
    assert np.allclose(log_likelihoods(model, sequences, piece), [-1200, -270])
    counts = expected_counts(model, sequences, piece)
    assert np.allclose([counts[0].sum(), counts[1].sum(), counts[2:5].sum(), counts[5].sum()], [49, 0, 47, 2])


@pytest.mark.parametrize("common", [3, 1000])
def test_base_scores_equal_plain_counting(spark, common):
    texts = ["a b a", "B c\n\x1cd", None, "", "a a a a e", "é É \t z", "a q a b", "b q c new", "a b a"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, found in enumerate(words) if i < 6 for w in found)
    everything = sum(counts.values())
    # Few common words leave the others to the join with the table of counts.
    rows = score_texts(documents, F.col("doc_id") < 6, Size(least=2, common=common)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        found = words[r["doc_id"]]
        base = sum(math.log10((counts[w] + 0.1) / (everything + 0.1 * (len(counts) + 1))) for w in found)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(found), sum(w in counts for w in found), everything)
        assert math.isclose(r["base_score"], base) and r["score"] < 0


def test_empty_tables_and_no_training_texts(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(nothing, F.lit(True)).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (3, 0, 0) and np.isfinite(row["score"])
