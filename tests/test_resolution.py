"""Name resolution against a brute-force scan and the worked cases."""

from __future__ import annotations

import os
from functools import lru_cache

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wicketline.functions.similarity import ChoiceIndex, best_choice, name_score
from wicketline.operators.resolve import resolve_names, resolve_rosters
from wicketline.plans.features import name_catalog as catalog
from wicketline.plans.resolution import name_resolution_job, roster_resolution_job


@lru_cache(maxsize=None)
def common_letters(a: str, b: str) -> int:
    """Letters in the longest common block and, on both sides of it, in the blocks found likewise."""
    blocks = ((n, i, j) for i in range(len(a)) for j in range(len(b)) if (n := len(os.path.commonprefix([a[i:], b[j:]]))))
    size, i, j = min(blocks, key=lambda block: (-block[0], block[1], block[2]), default=(0, 0, 0))
    return size and size + common_letters(a[:i], b[:j]) + common_letters(a[i + size :], b[j + size :])


def test_scores_follow_the_definition():
    # 5 of 12 letters in common, twice; "stone" has 5 letters and ends the choice.
    assert name_score("stone", "A Stone") == pytest.approx(10 * 2 * 5 / 12 + 5 + 5)
    # "park" is inside but not at the end; "st" is too short to count.
    assert name_score("st park", "park st") == pytest.approx(10 * 2 * 4 / 14 + 4)
    for name, choice in [("north land", "Northland"), ("tide", "diet"), ("diet", "tide"), ("qq", "Stone")]:
        assert name_score(name, choice) == pytest.approx(
            20 * common_letters(name, choice.lower()) / len(name + choice)
            + (5 + 4 + 5 if name == "north land" else 0)
        )


@pytest.mark.parametrize("name,choices,match,score", [
    ("stone", ["A Stone", "B Stone", "C Stoner"], "A Stone", 18.333333),
    ("zzz", ["A Stone"], None, 0.0),
    ("", ["A Stone"], None, 0.0),
    ("Unknown", ["Northland"], "Northland", 3.75),
    ("tide", ["diet"], None, 2.5),
    ("diet", ["tide"], "tide", 5.0),
])
def test_worked_name_cases(spark, name, choices, match, score):
    entries = spark.createDataFrame([(1, "team", name)], "entry_id long, kind string, text string")
    cat = spark.createDataFrame([("team", c, i + 1) for i, c in enumerate(sorted(choices))],
                                "kind string, name string, rank int")
    row = resolve_names(entries, cat).collect()[0]
    assert row["match"] == match
    assert row["score"] == pytest.approx(score, abs=1e-5)


def test_quick_bound_never_changes_the_winner():
    choices = ["A Stone", "B Stone", "C Stoner", "Stone Park", "Northland", "tide", "diet"]
    for name in ["stone", "st", "north land", "a stone", "xyz", "tide", "Park"]:
        n = name.lower().strip()
        exp = max(((name_score(n, c), -i, c) for i, c in enumerate(choices)))
        got = best_choice(n, choices)
        assert got[0] == exp[2] and got[1] == pytest.approx(exp[0])


def test_few_choices_are_compared_letter_by_letter(spark):
    src = data_dir("sf0.01")
    rows = catalog(spark, src).where("kind = 'batter'").orderBy("rank").collect()
    typed = spark.read.parquet(f"{src}/typed_names.parquet").where("kind = 'batter'").collect()
    index, names = ChoiceIndex([r["name"] for r in rows]), [r["text"].lower().strip() for r in typed]
    for name in names:
        index.best(name)
    assert index.scored < 0.1 * len(names) * len(rows)


@given(st.text("abcé ŝ𝔞 ", max_size=12), st.lists(st.text("aBcÉ Ŝ𝔞İ", max_size=9), max_size=12))
def test_bounds_hold_for_any_text(name, choices):
    scores = [name_score(name, c) for c in choices]
    assert all(ChoiceIndex(choices).bounds(name) >= scores)
    best = max(scores, default=-1.0)
    assert best_choice(name, choices) == (choices[scores.index(best)] if choices else None, best)


def test_name_resolution_equals_full_scan(spark):
    src = data_dir("sf0.01")
    cat = catalog(spark, src).collect()
    by_kind: dict[str, list[str]] = {}
    for r in sorted(cat, key=lambda r: (r["kind"], r["rank"])):
        by_kind.setdefault(r["kind"], []).append(r["name"])
    got = {r["entry_id"]: (r["match"], r["score"]) for r in name_resolution_job(spark, src).collect()}
    typed = spark.read.parquet(f"{src}/typed_names.parquet").where(
        F.col("kind").isin("batter", "team", "venue")).collect()
    assert len(got) == len(typed)
    for r in typed:
        name, choices = r["text"].lower().strip(), by_kind.get(r["kind"], [])
        match, score = got[r["entry_id"]]
        scores = [name_score(name, c) for c in choices]
        assert score == pytest.approx(max(scores))
        assert match == (choices[scores.index(max(scores))] if max(scores) > 3 else None), r["text"]


def test_chunked_scan_equals_single_chunk(spark):
    src = data_dir("sf0.01")
    cat = catalog(spark, src)
    typed = spark.read.parquet(f"{src}/typed_names.parquet").where(F.col("kind") == "batter")
    from wicketline.operators import resolve as R

    one = {r["n"]: (r["choice"], r["score"]) for r in R.best_matches(
        typed.select("kind", R.normalise("text").alias("n")), cat, chunk_size=100000).collect()}
    many = {r["n"]: (r["choice"], r["score"]) for r in R.best_matches(
        typed.select("kind", R.normalise("text").alias("n")), cat, chunk_size=7,
        broadcast_bytes=0).collect()}
    assert one == many


def test_roster_resolution_keeps_order_and_repeats(spark):
    src = data_dir("sf0.01")
    batters = catalog(spark, src).where(F.col("kind") == "batter")
    names = [r["name"] for r in batters.orderBy("rank").limit(3).collect()]
    # Made-up pasted roster with an empty part, a repeat and a miss.
    text = f" {names[1].upper()} ,,{names[0]}, {names[1]} , qqqqqqqqqqqqqqqqqqqq"
    entries = spark.createDataFrame([(7, "roster", text), (8, "roster", "")],
                                    "entry_id long, kind string, text string")
    rows = {r["entry_id"]: r["players"] for r in resolve_rosters(entries, batters).collect()}
    assert rows[7] == [names[1], names[0], names[1]]
    assert rows[8] == []
    capped = {r["entry_id"]: r["players"] for r in resolve_rosters(entries, batters, cap=2).collect()}
    assert capped[7] == [names[1], names[0]]


def test_roster_resolution_job_has_one_row_per_roster(spark):
    src = data_dir("sf0.01")
    out = roster_resolution_job(spark, src)
    n = spark.read.parquet(f"{src}/typed_names.parquet").where(F.col("kind") == "roster").count()
    assert out.count() == n
