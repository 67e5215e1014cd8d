"""Tokenize decoded messages into positioned token rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictally.functions.text import space_tokens, word_tokens


def _explode(msgs: DataFrame, tokens) -> DataFrame:
    keep = [c for c in msgs.columns if c != "value"]
    return msgs.select(*keep, F.posexplode(tokens("value")).alias("pos", "word")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def split_words(msgs: DataFrame) -> DataFrame:
    """One row per space-split token: the input columns without value, plus pos and word."""
    return _explode(msgs, space_tokens)


def normalized_tokens(msgs: DataFrame) -> DataFrame:
    """One row per lower-cased ASCII word token: input columns without value, plus pos and word."""
    return _explode(msgs, word_tokens)
