"""Exact copies, near texts and near vectors against brute force on small rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from wicketline.llm.exact_copies import drop_exact_copies, exact_copies
from wicketline.llm.mixing import mix_documents
from wicketline.llm.near_texts import bands_and_rows, drop_similar, join_similar, ngram_hashes
from wicketline.llm.near_vectors import buckets, link_vectors, tables_needed

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string"


def _docs(spark, texts):
    """Rows with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "a", None, "x") for i, t in texts], SCHEMA)


def _words(seed: int, count: int) -> list[str]:
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, 5000, count)]


def test_exact_copies(spark):
    long = "é" * 70 + "end"
    texts = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, long), (6, long), (7, long + "."), (8, "A"), (2, "a"), (None, "a")]
    rows = exact_copies(_docs(spark, texts), block_bytes=16).collect()
    expected = {}
    for i, t in texts:
        expected.setdefault(hashlib.sha256((t or "").encode()).hexdigest(), []).append(i)
    assert len(rows) == len(texts)
    for row in rows:
        ids = expected[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(i for i in ids if i is not None), len(ids))
    assert sum(r.kept for r in rows) == len(expected)
    kept = drop_exact_copies(_docs(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 6, 7, 8]


def test_near_texts_equal_brute_force(spark):
    base = _words(1, 120)
    texts = [(0, None), (1, "  "), (2, "two words"), (3, "Two, words!")]
    for i in range(150):  # a group larger than one chunk, each with a word of its own changed
        changed = list(base)
        changed[i % 120] = f"other{i}"
        texts.append((10 + i, " ".join(changed)))
    texts += [(500, " ".join(_words(2, 60))), (501, " ".join(_words(2, 60))), (502, " ".join(_words(2, 60)[:45]))]
    sets = {i: set(ngram_hashes(t or "", 5).tolist()) for i, t in texts}
    found = {r.doc_id: r for r in join_similar(_docs(spark, texts)).collect()}
    true = {i: sum(j != i and len(own & s) >= 0.8 * len(own | s) for j, s in sets.items()) if own else 0 for i, own in sets.items()}
    assert all(found[i].n_links <= links for i, links in true.items())  # pairs are verified
    assert sum(r.n_links for r in found.values()) >= 0.999 * sum(true.values())  # and that many are found
    assert found[100].component_id == 10 and found[3].component_id == 2
    assert sorted(r.doc_id for r in drop_similar(_docs(spark, texts)).collect()) == [0, 1, 2, 10, 500, 502]


def test_banding_reaches_its_recall():
    bands, rows = bands_and_rows(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 100


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 24))
    vectors = np.concatenate([centres, centres + 0.3 * random.normal(size=centres.shape), centres[:5]]).astype(np.float32)
    labels = [int(i % 2) for i in range(40)] * 2 + [0] * 5
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 24, 1), (903, [None] * 24, 1), (904, [float("nan")] * 24, 1), (905, rows[0][1], None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in link_vectors(frame).collect()}
    assert len(found) == len(rows) + len(odd)
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels)
    np.fill_diagonal(linked, False)
    assert [found[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)
    assert found[80].component_id == 0 and not found[80].kept


@pytest.mark.parametrize("operator", [exact_copies, join_similar])
def test_empty_tables(spark, operator):
    assert operator(_docs(spark, [])).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_vectors_of_several_lengths_and_repeated_ids(spark):
    random = np.random.default_rng(9)
    one, two, short = (random.normal(size=n).tolist() for n in (24, 24, 8))
    rows = [(1, one, 0), (1, two, 0), (2, one, 0), (3, two, 0), (4, short, 0), (5, short, 0), (6, short + [0.0] * 16, 0)]
    found = sorted(tuple(r)[:3] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect())
    assert found == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (4, 1, 4), (5, 1, 4), (6, 0, 6)]


@pytest.mark.parametrize("length", [16, 64, 384])
def test_tables_reach_their_recall(length):
    tables = tables_needed(length, 0.93, 3, 0.995, 7)
    random = np.random.default_rng(length)
    first, other = random.normal(size=(2, 3000, length))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    near = 0.93 * first + (1 - 0.93**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    codes = [buckets(v, np.zeros(3000, np.int64), 3, tables, 99) for v in (first, near)]
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(*codes)]) > 0.985


def test_extra_columns_may_have_any_name(spark):
    names = ["kept_copies", "copies", "row", "text_sha256", "mix_copy", "rate", "col"]
    docs = _docs(spark, [(1, "a b c"), (2, "a b c"), (2, "a b c"), (3, "d")])
    for name in names:
        docs = docs.selectExpr("*", f"'x' AS {name}")
    for operator, ids in ((drop_exact_copies, [2, 3]), (drop_similar, [1, 3])):
        kept = operator(docs)
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == ids
    assert mix_documents(docs).columns == docs.columns and mix_documents(docs).count() > 0
