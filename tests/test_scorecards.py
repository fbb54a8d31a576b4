"""Scorecards and partnerships; all deliveries are made up."""

from __future__ import annotations

import pytest

from wicketline.operators.careers import bowler_career_stats
from wicketline.operators.scorecards import batting_partnerships, batting_scorecards


@pytest.fixture
def tables(spark):
    balls = spark.range(12).selectExpr(
        "id div 6 as match_id", "date'2024-01-01' as date", "'T20' as match_format", "1 as innings", "0 as over", "cast(id % 6 as int) as ball",
        "if(id % 2 = 0, 'A', 'B') as batter", "'X' as bowler", "1 as runs_batter", "1 as runs_total",
        "if(id % 6 = 5, 'B', null) as player_out")
    details = spark.range(24).selectExpr(
        "id div 6 % 2 as match_id", "1 as innings", "0 as over", "cast(id % 6 as int) as ball",
        "if(id % 2 = 0, 'B', 'A') as non_striker", "if(id % 6 = 5, 'bowled', null) as dismissal_kind")
    return balls, details


@pytest.mark.parametrize("query", [batting_partnerships, batting_scorecards, bowler_career_stats])
def test_details_are_never_broadcast(tables, query):
    plan = query(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_repeated_details_count_once(tables):
    pairs = {tuple(r) for r in batting_partnerships(*tables).collect()}
    assert pairs == {(m, 1, 1, "A", "B", 6, 6, 1) for m in (0, 1)}
    cards = {(r.match_id, r.batter, r.runs, r.balls, r.how_out) for r in batting_scorecards(*tables).collect()}
    assert cards == {(m, b, 3, 3, out) for m in (0, 1) for b, out in (("A", "not out"), ("B", "bowled"))}


def test_overs_are_joined_to_bowlers_wickets(tables):
    plan = bowler_career_stats(*tables)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert len(joins) == 1 and "_part#" in joins[0] and "ball#" not in joins[0]


def test_wickets_go_to_who_bowled_the_ball(spark):
    """Two bowlers share a long over; balls -1, 1, 63, 64 and 65 took wickets, 65 by a run-out."""
    balls = [(1, "X", b) for b in (-1, 0, 1, 64, None)] + [(1, "Y", b) for b in (2, 63, 65)] + [(2, "X", 0), (2, "Y", 0)]
    clean = spark.createDataFrame(balls, "match_id long, bowler string, ball int").selectExpr(
        "*", "date_add(date'2026-01-01', int(match_id)) date", "'T20' match_format", "1 innings", "0 over", "2 runs_total")
    fell = [(b, "caught") for b in (-1, 1, 1, 63, 64, None)] + [(65, "run out")]
    details = spark.createDataFrame(fell, "ball int, dismissal_kind string").selectExpr("*", "1L match_id", "1 innings", "0 over")
    found = {r.bowler: (r.career_balls, r.career_runs, r.career_wickets)
             for r in bowler_career_stats(clean, details).where("match_id = 2").collect()}
    assert found == {"X": (5, 10, 3), "Y": (3, 6, 1)}
