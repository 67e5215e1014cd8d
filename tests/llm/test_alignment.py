"""Token alignment against a plain recount of small texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from topictally.llm import alignment
from topictally.llm.bpe import byte_characters

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Made up for the test: nulls, white space, special tokens, scripts, characters that one tokenizer can't give back.
TEXTS = [
    None, "", " ", "x", "The unbelievable transmogrification of 12345 widgets.", "a\n\n\tb  c", "日本語テキスト 🙂 naïve", "a▁b", "<|endoftext|> </s>",
    "The cat sat on the mat. " * 40, "The unbelievable cat", "The unbelievable cat", "zzzzqqqq" * 30, "a\x00b",
]


def plain_alignment(texts):
    """The same figures by comparing all tokens of a text with each other."""
    library, model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    rows, held = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        tokens = [[], []]
        for side, ids in enumerate((a, b)):
            at = 0
            for i in ids:
                if side == 0:
                    raw = bytes(byte_of[c] for c in library.id_to_token(i))
                else:
                    piece = model.id_to_piece(i)
                    raw = bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                tokens[side].append((at, at + len(raw), i, raw))
                at += len(raw)
        if any(b"".join(t[3] for t in side) != whole for side in tokens):
            tokens = [[], []]
        links = [(x[2], y[2]) for x in tokens[0] for y in tokens[1] if max(x[0], y[0]) < min(x[1], y[1])]
        cuts = sorted({t[1] for t in tokens[0]} & {t[1] for t in tokens[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(t[2]) for t in side if low <= t[0] < cut) for side in tokens))
            low = cut
        rows.append((tokens, groups, links))
        held.update(set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (len(t[0]), len(t[1]), len(g), len(k), sum(held[p] == best[p[0]] for p in k), sum(held[p] for p in k),
         hashlib.sha256(";".join(g).encode()).hexdigest() if t[0] else "")
        for t, g, k in rows
    ]


@pytest.mark.parametrize("frequent", [1 << 16, 5])
def test_alignment_equals_a_plain_recount(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, pairs string, row int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(documents, BYTES, PIECES).collect()}
    assert [found[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS)
    assert found[7][:4] == (0, 0, 0, 0) and found[4][0] > 0
    assert alignment.align_tokenizers(documents.where("false"), BYTES, PIECES).count() == 0
