"""Packing under limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topictally.llm.instruction_packing import Limits, fill_sequences, pack_examples

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def padding(lengths, tokens):
    return sum(tokens - n for n in lengths if n & (n - 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 64), st.floats(0, 1)), min_size=1, max_size=60), st.integers(1, 9), st.integers(1, 64))
def test_every_limit_holds_and_every_token_is_placed_once(examples, segments, loss):
    tokens = np.array([n for n, _ in examples])
    free = np.array([int(n * share) for n, share in examples])
    limits = Limits(64, segments, loss)
    covered, held = defaultdict(list), defaultdict(list)
    for example, start, length, sequence, offset in fill_sequences(tokens, free, limits).tolist():
        covered[example] += range(start, start + length)
        held[sequence].append((offset, length, max(start + length - max(start, free[example]), 0)))
    assert all(sorted(covered[i]) == list(range(n)) for i, n in enumerate(tokens))
    for parts in held.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and len(parts) <= segments and sum(p[2] for p in parts) <= loss


def test_sequences_need_hardly_any_padding():
    draw = np.random.default_rng(3)
    tokens = np.minimum(draw.lognormal(6, 1.5, 3000).astype(int) + 1, 4096)
    made = fill_sequences(tokens, np.zeros_like(tokens), Limits())
    assert padding(np.bincount(made[:, 3], made[:, 2]).astype(int).tolist(), 4096) == 0
    assert len(made) < 1.2 * len(tokens)  # few are cut
    # Half of the tokens may bear loss, and there are many short examples.
    short = draw.integers(1, 9, 3000)
    made = fill_sequences(short, short // 4, Limits(4096, 64, 2048))
    assert padding(np.bincount(made[:, 3], made[:, 2]).astype(int).tolist(), 4096) < 0.02 * short.sum()


def test_loss_goes_where_loss_is_left():
    # Made up: answers without prompts and prompts without answers, half and half.
    tokens, free = np.full(40, 32), np.array([0, 32] * 20)
    made = fill_sequences(tokens, free, Limits(64, 4, 32))
    assert made[:, 3].max() + 1 == 20 and (np.bincount(made[:, 3], free[made[:, 0]] == 0) == 1).all()


@pytest.mark.parametrize("limits", [Limits(), Limits(16, 3, 10)])
def test_segments_hold_the_ids_of_the_library(spark, limits):
    # Questions and answers are made up for the test.
    rows = [(0, None, None), (1, "", ""), (2, "What is it?", "A cat."), (3, None, "word " * 9000), (4, "why " * 40, None), (2, "What is it?", "A cat.")]
    examples = spark.createDataFrame([(*r, "clash", 0) for r in rows], "doc_id bigint, ask string, text string, prompt string, start int")
    library = Tokenizer.from_file(WORDS)
    found = pack_examples(examples.repartition(2), WORDS, limits=limits, prompt=F.col("ask")).collect()
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= limits.tokens
    for i, ask, text in rows:
        ids = [x for t in (ask, text) for x in library.encode(t or "", add_special_tokens=False).ids] + [2]
        own = [r for r in found if r["doc_id"] == i]
        assert sum(r["length"] for r in own) == len(ids) * sum(r[0] == i for r in rows)
        assert all(r["doc_tokens"] == len(ids) for r in own)
        assert all(zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4")) == r["ids_crc32"] for r in own)
    assert pack_examples(examples.where("false"), WORDS).count() == 0
