"""Spelling variants against brute force; all texts are made up."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np

from wicketline.llm.spelling import group_variants, near_words, one_edit, spelling_variants

DOCS = "doc_id long, text string, word string, n long, m int"


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(times: dict[str, int], ratio: int = 10) -> list[tuple]:
    near = {w: [v for v in times if _near(w, v)] for w in times}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-times[v], v), default=None)
        if best and times[best] >= ratio * times[word]:
            forms[word] = best
    rows = []
    for word, n in times.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, len(near[word]), times.get(forms.get(word))))
    return sorted(rows, key=repr)


def _vocabulary(size: int) -> dict[str, int]:
    """Words of few letters, so that many are one edit apart, also repeated letters at both halves."""
    random = np.random.default_rng(12)
    words = {"".join(random.choice(list("abé"), random.integers(1, 10), p=[0.6, 0.3, 0.1])) for _ in range(size)}
    return {w: int(10 ** random.uniform(0, 5)) for w in sorted(words)}


def test_one_edit_equals_definition():
    words = np.array(list(_vocabulary(300)) + ["日本語", "日本", "😀a", "a😀"], object)
    assert one_edit(words, words).tolist() == [[_near(a, b) for b in words] for a in words]


def test_variants_equal_brute_force(spark):
    times = {w: n for w, n in _vocabulary(1500).items() if len(w) > 1}
    words = spark.createDataFrame(list(times.items()), "word string, n long")
    assert sorted((tuple(r) for r in group_variants(words).collect()), key=repr) == _expected(times)
    near = near_words(words, chunk=40).collect()  # tiles in several chunks
    assert {r.word: r.n_near for r in near} == {r[0]: r[4] for r in _expected(times) if r[4]}


def test_words_of_documents(spark):
    texts = [None, "", "1 2", "École Straße×÷ strange", "x" * 3000]
    texts += [f"Strange strangE stränge; notebook note-book {'notebooks ' * (i % 7)}" for i in range(150)]
    rows = [(i, t, "x", 1, 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1, 1), (None, texts[7], "x", 1, 1)]
    times: Counter = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            slip = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            times[run[: slip % len(run)] + run[slip % len(run) + 1 :] if slip % 31 == 0 else run] += 1
    expected = _expected({w: n for w, n in times.items() if len(w) >= 7 and n >= 2})
    found = spelling_variants(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected and any(r[1] for r in expected)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).count() == 0
