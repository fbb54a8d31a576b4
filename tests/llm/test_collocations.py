"""Collocations against brute force; all texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wicketline.llm.collocations import _token_blocks, mine_collocations
from wicketline.llm.phrase_index import build_index
from wicketline.llm.tables import BLOCKS_PER_FILE

DOCS = "doc_id long, text string, lang string, phrase string, times long, n long"


def _expected(rows, longest=3, least=10, covered=50, most=2000):
    """All counts with Python's whole numbers, as no product may overflow."""
    times, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                times.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in times.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inner[p[i : i + size]] = max(a, inner.get(p[i : i + size], 0))
        scored = []
        for p, a in found.items():
            if 100 * inner.get(p, 0) < covered * a:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(result)


def _rows():
    random = np.random.default_rng(8)
    words = ["The", "of", "d'or", "Élan", "x/y", "\x85", "new", "york", "city", "3"]
    rows = []
    for i in range(120):
        chosen = [words[n] for n in random.zipf(1.6, random.integers(0, 80)) % len(words)]
        text = "".join(w + random.choice([" ", "  ", "\t", ". ", ",", "\r\n"], p=[0.7, 0.1, 0.05, 0.05, 0.05, 0.05]) for w in chosen)
        rows.append((text + "New York City", ["aa", "bb", "und", None][i % 4]))
    return rows + [(None, "aa"), ("", "cc"), ("?!", "dd"), (" ".join(["of", "the"] * 3000), "bb")] + rows[:5]


@pytest.mark.parametrize(
    "options",
    [{}, {"group_suffixes": 60, "block_words": 50}, {"group_suffixes": 400, "longest": 4, "covered": 80, "most_phrases": 20}],
)
def test_collocations_equal_brute_force(spark, options):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, lang, "x", 1, 1) for i, (t, lang) in enumerate(rows)], DOCS)
    found = sorted(tuple(r) for r in mine_collocations(docs, **options).collect())
    names = {"longest": "longest", "covered": "covered", "most_phrases": "most"}
    assert found == _expected(rows, **{names[k]: v for k, v in options.items() if k in names})


@pytest.mark.parametrize("build", [lambda docs: _token_blocks(docs, 3, 50), lambda docs: build_index(docs, 70)])
def test_no_file_holds_many_blocks(spark, build):
    """A task reads a file's blocks at once, so their number bounds its memory."""
    text = " ".join(str(n) for n in range(80))
    blocks = build(spark.createDataFrame([(i, text, "aa", "x", 1, 1) for i in range(40)], DOCS).coalesce(1))
    files = [r["count"] for r in blocks.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) > BLOCKS_PER_FILE and max(files) <= BLOCKS_PER_FILE


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0
