"""Texts of pages that don't mark their article, unnamed comments, broken tags, and the model's chances by brute force."""

from __future__ import annotations

import itertools
import time

import numpy as np
import pytest

from topictally.llm.page_text import extract_text, learn_pages
from topictally.llm.page_tree import LEARNED_BEFORE, Forest, parse

ARTICLE = "<h1>Title</h1><p>Some text with more words in it.<p>Another paragraph of it."
TEXT = "Title\n\nSome text with more words in it.\n\nAnother paragraph of it."
PAGE = "<nav><a href=/>Home</a></nav><{0}>" + ARTICLE + "</{1}><section class='{2}'><p>A reader was here and wrote this.</p></section><footer>Notes.</footer>"


def texts(spark, sources):
    pages = spark.createDataFrame([(i, "u", h, "clash") for i, h in enumerate(sources)], "page_id bigint, url string, html string, text string")
    return [r["text"] for r in extract_text(pages, learn_pages(pages)).orderBy("page_id").collect()]


def test_pages_without_a_marked_article_keep_their_text(spark):
    plain = [PAGE.format("div class=content", "div", "replies"), PAGE.format("div", "div", "comments"), ARTICLE, "<p>Only this.", ""]
    assert texts(spark, plain) == [TEXT, TEXT, TEXT, "Only this.", ""]
    assert texts(spark, []) == []


@pytest.mark.parametrize("name", ["replies", "cmt", "remarks", "feedback", "discussion", "xyz"])
def test_comments_after_the_article_are_left_out(spark, name):
    inside_main = "<main>" + PAGE.format("article", "article", name) + "</main>"
    assert texts(spark, [PAGE.format("article", "article", name)] * 3 + [inside_main]) == [TEXT] * 4


@pytest.mark.parametrize("junk", ["<a ", "<svg ", "<a b='", "<aaa", "</", "<!--", "<a \"'>"])
def test_tags_that_never_end_are_read_in_linear_time(junk):
    start = time.time()
    assert parse("<p>Kept.</p>" + junk * (1_000_000 // len(junk))).runs[0][1] == "Kept."
    assert time.time() - start < 5


def test_chances_equal_those_of_all_labellings():
    forest = Forest([parse("<div><h1>A</h1><p>Some words.</p><div class=ad><p>Buy.</p></div></div><p>More.")])
    scores, parents = forest.features @ LEARNED_BEFORE.weights, forest.parents
    chance, total = np.zeros(len(parents)), 0.0
    for labels in itertools.product([0, 1], repeat=len(parents)):
        pairs = sum(LEARNED_BEFORE.pairs[labels[p], labels[i]] for i, p in enumerate(parents) if p >= 0)
        weight = np.exp(np.dot(labels, scores) + pairs)
        chance, total = chance + weight * np.array(labels), total + weight
    assert np.allclose(LEARNED_BEFORE.marginals(forest)[0], chance / total)
