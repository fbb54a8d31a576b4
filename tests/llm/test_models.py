"""Mixing, language identification, toxicity and language-model scores on small rows."""

from __future__ import annotations

import re
import timeit
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from wicketline.llm.language import LanguageModel, Sentences, identify_languages, keep_identified, words_and_ends
from wicketline.llm.language_model import score_documents
from wicketline.llm.mixing import mix_documents, mix_sizes
from wicketline.llm.toxicity import ExampleIndex, score_toxicity, text_terms

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_targets_stop_at_twice_the_source(spark):
    rows = [(i, "one two three", None, s, None) for i, s in enumerate(["a"] * 4 + ["b"] * 40 + ["c"] * 40 + [None] * 6)]
    docs = spark.createDataFrame(rows + [(99, None, None, "a", None)], DOCS)
    found = mix_sizes(docs).collect()
    assert len(found) == len(rows) + 1
    by_source = {r.source_size: r.target for r in found if r.doc_id in (0, 50, 89)}
    # 405 words in all: a and null fill up at 24 and 36, b and c share the other 345 as 2 to 1.
    assert by_source == pytest.approx({12: 24.0, 120: 115.0, 18: 36.0})
    assert {r.target for r in found if r.doc_id == 10} == {230.0}
    assert all(r.taken <= 2 * r.size for r in found)
    assert sum(r.taken for r in found) == 3 * mix_documents(docs).filter("text is not null").count()
    assert found == mix_sizes(docs).collect()


def test_forward_backward_equals_enumeration():
    random = np.random.default_rng(2)
    evidence, change = random.random((4, 2)) + 0.1, random.random((2, 2)) + 0.1
    sentences = Sentences(np.array([0, 1, 2, -1]))
    found, expected = sentences.probabilities(evidence[:3], change)
    total, single, pairs = 0.0, np.zeros((3, 2)), np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.prod([evidence[i, s] for i, s in enumerate(path)]) * change[path[0], path[1]] * change[path[1], path[2]]
        total += weight
        for i, s in enumerate(path):
            single[i, s] += weight
        pairs[path[0], path[1]] += weight
        pairs[path[1], path[2]] += weight
    assert np.allclose(found, single / total) and np.allclose(expected, pairs / total)


def test_languages(spark):
    random = np.random.default_rng(0)
    words = {"aa": ["kato", "kelo", "miko", "tako"], "bb": ["shurn", "brish", "thrun", "grush"]}
    rows = [(i, ". ".join(" ".join(random.choice(words[w], 6)) for _ in range(4)), w, "s", None) for i in range(120) for w in [("aa", "bb")[i % 2]]]
    rows += [(500, None, None, None, None), (501, "12 !", "aa", None, None), (502, "Kato miko", None, None, None), (503, "½ ②", None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _, _ in rows[:120])
    assert [found[i].lang_pred for i in (500, 501, 502, 503)] == ["und", "und", "aa", "und"]
    assert {r.doc_id for r in keep_identified(docs).collect()} == set(range(120)) | {502}


def test_words_are_letters_and_found_as_fast_as_by_a_plain_pattern():
    signs = [chr(i) for i in range(0x3400) if not chr(i).isspace()]
    assert [words_and_ends(f"a{c}b") for c in signs] == [
        ["a" + c + "b"] if c.isalpha() else ["a", c, "b"] if c in ".!?" else ["a", "b"] for c in signs
    ]
    text, plain = "größer kato miko. " * 5000, re.compile(r"[^\W\d_]+|[.!?\n]")
    fastest = [min(timeit.repeat(lambda: find(text), number=1, repeat=5)) for find in (words_and_ends, plain.findall)]
    assert fastest[0] < 4 * fastest[1]


def test_texts_stay_if_no_language_can_be_learned(spark):
    held_out = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 5 == 0)
    rows = [(1, "Kato miko", None, "s", None), (2, None, None, "s", None), (3, "12 !", None, "s", None), (held_out, "kelo", "aa", "s", None)]
    kept = keep_identified(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(tuple(r) for r in kept) == [rows[0], rows[3]]


def test_model_labels_switching_text_word_by_word():
    model = LanguageModel(["aa", "bb"])
    texts, languages = ["kato kelo miko. tako kelo kato"] * 30 + ["shurn brish thrun. grush brish shurn"] * 30, ["aa"] * 30 + ["bb"] * 30
    model.fit(texts, languages)
    _, scores = model.predict(["kato kelo miko tako", "kato kelo miko tako shurn brish thrun grush"])
    assert scores[0] > 0.9 and scores[1] < 0.75


def test_toxicity_finds_the_nearest_examples(spark):
    random = np.random.default_rng(3)
    plain = [f"word{i}" for i in range(200)]
    # "blarg" and "snurf" are made-up insults.
    rows = [(i, " ".join([*random.choice(plain, 20), *(["blarg", "snurf"] if i % 5 == 0 else [])]), None, None, None) for i in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None, None, None), (901, "unseen", None, None, None)], DOCS)
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)] + [(1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all(found[i].predicted == int(i % 5 == 0) and found[i].evidence for i in range(400))
    assert all(0.1 < found[i].score < 0.3 and not found[i].evidence for i in (900, 901))  # the rate of toxic examples
    index = ExampleIndex([r[0] for r in rows], [r[1] for r in rows], [int(i % 5 == 0) for i in range(400)])
    vectors = {r[0]: dict(zip(*index.vector(text_terms(r[1])))) for r in rows}
    for text in [r[1] for r in rows[:40]] + ["word1", "word2 blarg word3"]:
        terms, weights = index.vector(text_terms(text))
        cosines = {i: sum(w * v.get(t, 0) for t, w in zip(terms, weights)) for i, v in vectors.items()}
        places, nearest = index.nearest(terms, weights, 15)
        assert np.allclose(nearest, sorted((c for c in cosines.values() if c), reverse=True)[:15], atol=1e-5)
        assert np.allclose(nearest, [cosines[i] for i in index.doc_ids[places].tolist()], atol=1e-5)
    assert score_toxicity(docs, labels.limit(0)).filter("score > 0").count() == 0


def _assert_brute_force_scores(docs, texts, **options):
    words = [re.findall(r"\w+", t or "") for t in texts]
    single, total = Counter(w for x in words for w in x), sum(map(len, words))
    pairs = Counter(p for x in words for p in zip(x, x[1:]))
    rows = score_documents(docs, **options).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        mine = Counter(zip(own, own[1:]))
        score = [np.log10(single[w] / total) for w in own[:1]]
        for a, b in zip(own, own[1:]):
            others = pairs[a, b] - mine[a, b]
            score.append(np.log10(others / single[a]) if others else np.log10(0.4 * single[b] / total))
        assert row.n_words == len(own)
        assert row.score == (pytest.approx(np.mean(score), abs=1e-5) if own else None)


@pytest.mark.parametrize("options", [{}, {"common": 100}, {"common": 1}])
def test_language_model_equals_brute_force(spark, options):
    random = np.random.default_rng(5)
    texts = [" ".join(f"t{n}" for n in random.zipf(1.3, 60) % 900) for _ in range(30)] + ["", None, "alone"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    _assert_brute_force_scores(docs, texts, **options)


def test_words_with_similar_hashes_have_counts_of_their_own(spark):
    by_start: dict[int, list[str]] = {}
    for word in (f"t{n}" for n in range(5000)):
        by_start.setdefault(xxhash.xxh3_64_intdigest(word) >> 45, []).append(word)
    often, once = next(words[:2] for words in by_start.values() if len(words) > 1)
    texts = [f"{often} and {often} or {often}"] * 20 + [f"{once} and more"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    _assert_brute_force_scores(docs, texts)
