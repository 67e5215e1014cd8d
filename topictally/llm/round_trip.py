"""Encoding texts with a word-level BPE tokenizer and decoding the ids again."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from topictally.llm.bpe import Remembered, byte_characters, merge_table
from topictally.llm.tables import map_slices


#: Letters whose case and class no Unicode version has changed lately, and general punctuation; information
#: separators count as white space for some libraries only.
_SETTLED = re.compile(r"[\x00-\x1b\x20-\u024f\u2000-\u206f]*")


class Encoder:
    """Splits texts into words as a tokenizer file says, and merges each word once."""

    def __init__(self, path: str):
        self.table = merge_table(path)
        self.library = Tokenizer.from_file(path)
        pattern = next(p["pattern"]["Regex"] for p in self.table.config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern)
        self.special = re.compile("(" + "|".join(map(re.escape, self.table.special)) + ")")
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.chunks = Remembered(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Token ids of strings without white space, each split into its words; after a space, of one word."""
        split = [[c[1:]] if c[0] == " " else self.words.findall(c) for c in chunks]
        ids = iter(self.table.encode([w.encode() for words in split for w in words]))
        return [b"".join([next(ids) for _ in words]) for words in split]

    def _chunks(self, text: str) -> list[str]:
        """The text normalized and cut at white space, which no word spans and no token keeps."""
        if _SETTLED.fullmatch(text):
            return (text if text.isascii() else unicodedata.normalize("NFC", text)).lower().split()
        pieces = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [" " + bytes(self.byte_of[c] for c in piece).decode() for piece, _ in pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; special tokens in a text keep their ids."""
        parts = [self.special.split(t) for t in texts]  # every second part is a special token
        cut = [[self._chunks(p) for p in part[::2]] for part in parts]
        codes = self.chunks.of({c for text in cut for chunks in text for c in chunks})
        out = []
        for part, text in zip(parts, cut):
            ids = [b"".join([codes[c] for c in text[0]])]
            for name, chunks in zip(part[1::2], text[1:]):
                ids += [self.table.special[name].to_bytes(4, "little"), *[codes[c] for c in chunks]]
            out.append(b"".join(ids))
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The file's encoder, loaded once in each Python process."""
    return Encoder(path)


def decode_ids(ids: bytes, path: str) -> str:
    """The tokens' strings joined by one space, as a tokenizer file without a decoder gives them."""
    strings = merge_table(path).strings
    return " ".join([strings[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_and_decode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, token_ids binary, decoded string) for every document.

    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    Whole texts are encoded; a null text counts as empty and gives no ids and an
    empty string. Rows are worked on one by one, so repeated ids and texts each
    give their own row, and further columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encoder(tokenizer).encode([t or "" for t in batch.column("text").to_pylist()])
        decoded = pa.array([decode_ids(i, tokenizer) for i in ids], pa.string())
        return pa.record_batch([batch.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "token_ids", "decoded"])

    return map_slices(documents.select("doc_id", "text"), work, "doc_id bigint, token_ids binary, decoded string")
