"""Headers and labels of matches; all deliveries are made up."""

from __future__ import annotations

import pytest

from wicketline.operators.careers import per_innings_player_features
from wicketline.operators.matches import match_headers

COLUMNS = ("match_id long, innings int, over int, ball int, batting_team string, bowling_team string, batter string, "
           "runs_batter int, venue string")


def deliveries(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).selectExpr(
        "*", "date'2026-01-01' date", "'T20' match_format", "'C' city", "'A' match_won_by", "'A' toss_winner",
        "'bat' toss_decision")


def test_header_comes_from_the_first_delivery(spark):
    rows = [(1, 1, 1, -1, "B", "A", "x", 1, "V"), (1, 1, 0, 6, "A", "B", "x", 1, "V"), (1, 1, 0, 7, "B", "A", "x", 1, "V"),
            (2, 2, 0, 0, "B", "A", "x", 1, "V"), (2, 1, 9, 9, "A", "B", "x", 1, "V"),
            (3, 1, 0, 0, "B", "A", "x", 1, "V"), (3, 1, 0, None, "A", "B", "x", 1, "V"),
            (4, 1, -1, 5, "B", "A", "x", 1, "V"), (4, 1, None, 9, "A", "B", "x", 1, "V")]
    found = match_headers(deliveries(spark, rows))
    assert {(r.match_id, r.team1, r.team2) for r in found.collect()} == {(m, "A", "B") for m in (1, 2, 3, 4)}


@pytest.mark.parametrize("query", [match_headers, per_innings_player_features])
def test_deliveries_are_summed_up_before_any_sort(spark, query):
    rows = deliveries(spark, [(1, 1, 0, 0, "A", "B", "x", 1, "V")])
    plan = query(rows)._jdf.queryExecution().sparkPlan().toString().splitlines()
    inputs = [below for line, below in zip(plan, plan[1:]) if "SortAggregate(" in line]
    assert inputs and all("Aggregate(" in line for line in inputs)
