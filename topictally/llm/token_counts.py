"""Counting the tokens of texts without building them where a word is known to be one token."""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.llm.bpe import MergeTable, Remembered, byte_characters, merge_table
from topictally.llm.tables import map_slices

#: The split pattern of byte-level BPE tokenizers: contractions, words, numbers, symbols (each with a space before), white space.
BYTE_LEVEL_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space beside other white space: there the split depends on what follows.
_SPACE_RUN = regex.compile(r" \s|\s ")


def whole_tokens(table: MergeTable) -> frozenset[str]:
    """The vocabulary's strings that encode alone as one token.

    Each string is merged once and kept if one token is left. A vocabulary can hold
    strings that its merges don't reach, and parts of characters, which no word equals.
    """
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    strings = []
    for s in table.strings:
        if s and s not in table.special:
            try:
                strings.append(bytes(byte_of[c] for c in s).decode())
            except UnicodeDecodeError:
                continue
    return frozenset(s for s, ids in zip(strings, table.encode([s.encode() for s in strings])) if len(ids) == 4)


class TokenCounter:
    """Counts tokens of texts: words that are whole tokens count at once, the rest are merged."""

    def __init__(self, path: str):
        self.table = merge_table(path)
        self.whole = whole_tokens(self.table)
        self.special = re.compile("|".join(map(re.escape, self.table.special)) or r"(?!)")
        self.chunks = Remembered(self._count_chunks)

    def _count_chunks(self, chunks: list[str]) -> list[int]:
        split = [[c] if c in self.whole else BYTE_LEVEL_WORDS.findall(c) for c in chunks]
        rest = list({w for words in split for w in words} - self.whole)
        merged = dict(zip(rest, (len(ids) // 4 for ids in self.table.encode([w.encode() for w in rest]))))
        return [sum(merged.get(w, 1) for w in words) for words in split]

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Parts of the text that split into words by themselves: cut before each space that stands alone."""
        if _SPACE_RUN.search(text):
            return BYTE_LEVEL_WORDS.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + c for c in others]] if first else [" " + c for c in others]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special tokens written in a text count as one."""
        parts = [self.special.split(t) for t in texts]
        cut = [[c for part in text for c in self._chunks(part)] for text in parts]
        counts = self.chunks.of({c for chunks in cut for c in chunks})
        return [len(text) - 1 + sum([counts[c] for c in chunks]) for text, chunks in zip(parts, cut)]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that all executors
    can read. A null text counts as empty: 0 bytes, 0 tokens. Repeated ids and texts
    each give their own row; further columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        counts = token_counter(tokenizer).count(texts)
        sizes = pc.binary_length(batch.column("text")).fill_null(0).cast(pa.int64())
        return pa.record_batch([batch.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    counted = map_slices(documents.select("doc_id", "text"), work, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
