"""Finding secrets in texts: known formats, and random-looking strings by sliding-window entropy.

Known formats are assignments to a name such as ``password``, cloud access key ids
and long hexadecimal strings. Beside them, each run of characters that keys are made
of is a candidate. A window slides over it; the Shannon entropy of the window is kept
up to date from the counts of the character that leaves and the one that enters. Where
it reaches the threshold of the window's character class, the covered characters are
reported, unless the candidate is on the allow-list of strings that look random but
aren't secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from topictally.llm.tables import map_slices

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: The order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that look random but are public by nature: UUIDs, dates, placeholders.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[\d_:-]+"
    r"|.*(example|sample|placeholder|xxxx|your[_-]).*",
    re.IGNORECASE | re.ASCII,
)
#: The values of an assignment: a name before "=" is looked at by itself, "=" at the end belongs to a base64 string.
_VALUE = re.compile(r"[^=]{15,}=*")
#: Strings with separators like names and paths, and the words and numbers that names are made of.
_JOINED = re.compile(r"[/_-]?(\w{1,19}[/_+-])+[\w+-]{0,19}", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
#: Mean length of the parts from which a string is a name: with separators, with digits but without separators, of letters.
_JOINED_PARTS, _MIXED_PARTS, _LETTER_PARTS = 2.75, 4.0, 3.25


@dataclass(frozen=True)
class Entropy:
    """Window length, and bits per character from which a window of each character class is random."""

    window: int = 20
    letters: float = 3.6
    digits: float = math.inf
    hexadecimal: float = 3.0
    alphanumeric: float = 3.6
    symbols: float = 3.7


def _threshold(letters: int, digits: int, beyond_hex: int, symbols: int, rule: Entropy) -> float:
    if not digits:
        return math.inf if symbols else rule.letters
    if not letters:
        return rule.digits
    return rule.symbols if symbols else rule.alphanumeric if beyond_hex else rule.hexadecimal


def random_spans(text: str, rule: Entropy = Entropy()) -> list[tuple[int, int]]:
    """Ranges of ``text`` covered by windows whose entropy reaches their class's threshold."""
    n, spans = rule.window, []
    cost = [0.0] + [c * math.log2(c) for c in range(1, n + 1)]
    counts: Counter[str] = Counter()
    total, kinds = 0.0, [0, 0, 0, 0]

    def shift(c: str, by: int) -> float:
        kinds[0] += by * c.isalpha()
        kinds[1] += by * c.isdigit()
        kinds[2] += by * (c.isalpha() and c not in "abcdefABCDEF")
        kinds[3] += by * (not c.isalnum())
        before = counts[c]
        counts[c] = before + by
        return cost[before + by] - cost[before]

    for i, c in enumerate(text):
        if i >= n:
            total += shift(text[i - n], -1)
        total += shift(c, 1)
        if i >= n - 1 and math.log2(n) - total / n >= _threshold(*kinds, rule):
            if spans and spans[-1][1] >= i - n + 1:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((i - n + 1, i + 1))
    return spans


def _is_name(word: str) -> bool:
    """Whether the string is made of words and numbers, like a path, a title with hyphens or a program's name.

    In random keys, upper case, lower case and digits take turns after two characters on
    average; words and numbers are longer. Letters of one case can't be told from a long word.
    """
    parts = _NAME_PART.findall(word)
    least = _JOINED_PARTS if _JOINED.fullmatch(word) else _LETTER_PARTS if word.isalpha() else _MIXED_PARTS
    return sum(map(len, parts)) >= least * len(parts)


def find_secrets(text: str, rule: Entropy = Entropy()) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; positions are code points, ends exclusive."""
    found = [("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", m.start(), m.end()) for m in HEXADECIMAL.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        for value in _VALUE.finditer(m[0]):
            if not ALLOWED.fullmatch(value[0]) and not _is_name(value[0]):
                start = m.start() + value.start()
                found += [("entropy", start + a, start + b) for a, b in random_spans(value[0], rule)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def redact(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with every covered stretch replaced by ``mask``; overlapping spans are one stretch."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_documents(documents: DataFrame, rule: Entropy = Entropy()) -> DataFrame:
    """(doc_id, secrets array<struct<kind, start, end>>) for every document.

    A null or empty text has no secrets. Each row gives its own row, repeated ids
    and texts too; further columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [
            [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t or "", rule)]
            for t in batch.column("text").to_pylist()
        ]
        return pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    schema = "doc_id bigint, secrets array<struct<kind:string, start:bigint, end:bigint>>"
    return map_slices(documents.select("doc_id", "text"), work, schema)


def redact_documents(documents: DataFrame, mask: str = "[secret]", rule: Entropy = Entropy()) -> DataFrame:
    """The documents, all columns kept, with secrets in ``text`` replaced by ``mask`` and ``n_chars`` brought up to date.

    A null text stays null. ``n_chars`` is set only if the documents have it and the text changed.
    """
    schema = documents.schema

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, columns = batch.schema.names, list(batch.columns)
        texts = batch.column("text").to_pylist()
        clean = [t and redact(t, find_secrets(t, rule), mask) for t in texts]
        columns[names.index("text")] = pa.array(clean, pa.string())
        if "n_chars" in names:
            old = batch.column("n_chars")
            sizes = [n if a == b else len(b) for n, a, b in zip(old.to_pylist(), texts, clean)]
            columns[names.index("n_chars")] = pa.array(sizes, old.type)
        return pa.record_batch(columns, names)

    return map_slices(documents, work, schema)
