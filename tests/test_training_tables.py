"""Training reads written match tables and flags each training set once."""

from __future__ import annotations

import datetime

from tests.conftest import data_dir
from wicketline.plans import training
from wicketline.plans.features import MatchTables
from wicketline.sources.schemas import DELIVERIES


def _deliveries(spark):
    """Two matches of two innings with three balls each, made up for the test."""
    rows = []
    for match in (1, 2):
        for innings, (bat, bowl) in enumerate((("Reds", "Blues"), ("Blues", "Reds")), 1):
            for ball in (1, 2, 3):
                known = {"match_id": match, "date": datetime.date(2020, 1, match), "match_format": "T20", "innings": innings,
                         "over": 0, "ball": ball, "batting_team": bat, "bowling_team": bowl, "batter": f"{bat} {ball}",
                         "bowler": f"{bowl} 9", "runs_batter": ball, "runs_total": ball, "venue": "Park",
                         "match_won_by": "Reds"}
                rows.append({f.name: known.get(f.name) for f in DELIVERIES.fields})
    return spark.createDataFrame(rows, DELIVERIES)


def test_match_tables_of_given_deliveries_are_written(spark, tmp_path):
    deliveries, root = _deliveries(spark), f"file://{tmp_path}/build"
    written, lazy = MatchTables(spark, "", deliveries, root), MatchTables(spark, "", deliveries)
    for name in ("headers", "figures"):
        found, expected = getattr(written, name), getattr(lazy, name)
        assert found.inputFiles() and all("/build/" in file for file in found.inputFiles())
        assert sorted(found.collect()) == sorted(expected.collect()) and found.count() == 2


def test_a_training_set_is_flagged_once(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "match_id long, is_test int")

    for _ in range(2):
        train, test = training._staged(spark, data_dir("sf0.001"), build, "any", "flagged-once")
        assert (train.count(), test.count()) == (2, 1)
    assert calls == [1]
