"""Names aren't secrets, random keys are; known formats are found as their patterns say. All keys are made up here."""

from __future__ import annotations

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from topictally.llm.near_duplicates import keep_one_of_each
from topictally.llm.secrets import find_secrets, scan_documents

NAMES = [
    "covid-19-vaccine-rollout-plan-update", "annual-report-2024-final-version", "getHTTPResponse2FromServerByName",
    "IMG_20210304_holiday_photo", "Donaudampfschifffahrtsgesellschaft", "thisIsAVeryLongVariableName",
]


@pytest.mark.parametrize("name", NAMES)
def test_names_are_left_alone(name):
    assert find_secrets(f"see {name} there") == []


def test_random_keys_are_found():
    draw = random.Random(3)

    def share(characters, n=32):
        return sum(bool(find_secrets(f"x {''.join(draw.choices(characters, k=n))} y")) for _ in range(500)) / 500

    assert share(string.ascii_letters + string.digits) > 0.99
    assert share(string.ascii_letters) > 0.8
    key = "".join(draw.choices(string.ascii_letters + string.digits, k=32))
    assert find_secrets(f"example_key={key}") == [("entropy", 12, 44)]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("AKI09afz=:\"' _-./\n") | st.just("é"), max_size=80), st.sampled_from(["token", "API_KEY", "x"]), st.text("AKI09af", max_size=40))
def test_known_formats_follow_their_patterns(before, name, value):
    text = f"{before}{name}: '{value}' {before}"
    assign = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    want = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert sorted(f for f in find_secrets(text) if f[0] != "entropy") == sorted(want)


def test_empty_tables_and_clashing_columns(spark):
    rows = [(1, "one two three four five six", 7), (2, "one two three four five six", 8), (3, None, 9)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, _row bigint")
    assert scan_documents(documents.where("false")).count() == 0
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns and sorted(r["_row"] for r in kept.collect()) == [7, 9]
