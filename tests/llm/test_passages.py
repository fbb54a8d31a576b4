"""Passages of items in documents against brute force; all texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from wicketline.llm.phrase_index import build_index, contamination, find_passages

DOCS = "doc_id long, text string, row string, item_id long"
ITEMS = "item_id long, text string, doc_id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _expected(text, items, window=10):
    words, hit, found = WORD.findall(_lower(text)), set(), set()
    for item_id, item in items:
        own = WORD.findall(_lower(item))
        for start in range(max(len(own) - window, 0) + 1 if own else 0):
            sought = own[start : start + window]
            for place in range(len(words) - len(sought) + 1):
                if words[place : place + len(sought)] == sought:
                    hit.update(range(place, place + len(sought)))
                    found.add(item_id)
    ids = sorted(str(i) for i in found if i is not None)
    return len(words), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def _texts():
    random = np.random.default_rng(6)
    item_words = [[f"w{n}" for n in random.integers(0, 12, size)] for size in (40, 25, 10, 9, 3)]
    items = [(i, " ".join(words)) for i, words in enumerate(item_words)]
    items += [(10, None), (11, "... !"), (2, "Été à   la PLAGE"), (None, items[0][1]), (0, items[0][1])]
    texts = [None, "", "?!", "été À la plage", "Été-à/la plage, x"]
    for i in range(60):
        words = [f"w{n}" for n in random.integers(0, 12, random.integers(0, 60))]
        source = item_words[i % 3]
        start = random.integers(0, len(source) - 8)
        texts.append("  ".join(words + source[start : start + int(random.integers(5, 30))] + ["W1,"] + words[:5]))
    texts.append(" ".join(["w1", "w2"] * 200 + item_words[0] + ["w3"] * 200 + item_words[0] * 3))
    return texts + texts[-3:], items


@pytest.mark.parametrize("options", [{}, {"block_words": 70}])
def test_contamination_equals_brute_force(spark, options):
    texts, items = _texts()
    docs = spark.createDataFrame([(i // 2 or None, t, "x", 1) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    rows = contamination(docs, benchmark, **options).collect()
    expected = [(i // 2 or None, *_expected(t, items)) for i, t in enumerate(texts)]
    assert sorted(map(repr, (tuple(r) for r in rows))) == sorted(map(repr, expected))


def test_block_with_many_different_words(spark):
    words = [f"w{n}" for n in range(100_000)]
    docs = spark.createDataFrame([(1, " ".join(words), "x", 1)], DOCS)
    item = " ".join(words[90_000:90_012])
    found = contamination(docs, spark.createDataFrame([(7, item, "x")], ITEMS)).first()
    assert (found.n_words, found.n_hit, found.n_items) == (100_000, 12, 1)


def test_portions_of_items_find_the_same(spark):
    texts, items = _texts()
    index = build_index(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS))
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items if i is not None], ITEMS)
    whole = {tuple(r) for r in find_passages(index, benchmark).collect()}
    assert whole and whole == {tuple(r) for r in find_passages(index, benchmark, portion_bytes=100).collect()}


def test_proximity(spark):
    texts = ["a b c d e", "a b x c d e", "a x x x b c d e", "e d c b a", "a b c d", "b a c d e"]
    index = build_index(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS))
    items = spark.createDataFrame([(7, "a b c d e", "x")], ITEMS)
    found = {s: {r.doc_id: (r.first, r.end) for r in find_passages(index, items, 5, s).collect()} for s in (0, 1)}
    assert found == {0: {0: (0, 5)}, 1: {0: (0, 5), 1: (0, 6), 5: (0, 5)}}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "a b", "x", 1)], DOCS)
    assert contamination(docs, items).count() == 0
    assert [(r.n_words, r.n_hit) for r in contamination(one, items).collect()] == [(2, 0)]
