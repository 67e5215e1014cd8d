"""Tokenizers, decoding and line formats on the edge cases the jobs must keep."""

from __future__ import annotations

import pytest

from topictally.functions.text import count_line, decode_utf8, is_blank, pair_line, receipt_line, space_tokens, word_tokens


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr("v").alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("a \n", ["a", "\n"]),
        ("", [""]),
        ("   ", []),
        ("One ONE", ["One", "ONE"]),
        ("tab\there", ["tab\there"]),
    ],
)
def test_space_split_keeps_leading_and_inner_empties(spark, text, tokens):
    assert _one(spark, space_tokens, text) == tokens


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("One ONE", ["one", "one"]),
        ("a\tb\nc", ["a", "b", "c"]),
        ("don't stop-me_now 42!", ["don", "t", "stop", "me_now", "42"]),
        ("café über", ["caf", "ber"]),
        ("ＰＥＬＬ", []),
        ("你好", []),
        ("İstanbul", ["i", "stanbul"]),
        ("", []),
    ],
)
def test_word_tokens_are_ascii_runs_after_lower_case(spark, text, tokens):
    assert _one(spark, word_tokens, text) == tokens


def test_invalid_bytes_become_replacement_characters(spark):
    assert _one(spark, decode_utf8, bytearray(b"\xffpell\x80"), "v binary") == "�pell�"
    assert _one(spark, decode_utf8, bytearray(b""), "v binary") == ""
    assert _one(spark, decode_utf8, None, "v binary") is None
    assert _one(spark, decode_utf8, bytearray("zürich €".encode()), "v binary") == "zürich €"


def test_blank_means_only_space_tab_cr_lf(spark):
    assert _one(spark, is_blank, " \t\r\n") is True
    assert _one(spark, is_blank, "") is True
    assert _one(spark, is_blank, "​") is False


def test_line_formats(spark):
    df = spark.createDataFrame([("a\tb", 3)], "w string, c bigint")
    r = df.select(count_line("w", "c").alias("x"), pair_line("w", "c").alias("y")).first()
    assert r["x"] == "(a\tb, 3)" and r["y"] == "(a\tb,3)"
    # A made-up key and value; a null key prints as 'null'.
    row = spark.createDataFrame([(None, "pell", "words", -1)], "k string, v string, t string, ms bigint").select(
        receipt_line("k", "v", "t", "ms").alias("l")
    ).first()
    assert row["l"] == "Sent (null, pell) to topic words @ -1."
