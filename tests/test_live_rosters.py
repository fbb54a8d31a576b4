"""Rosters of live matches: pasted ones first, known batters otherwise."""

from __future__ import annotations

from wicketline.streaming.live_forecast import team_rosters


def test_newest_pasted_roster_of_a_team_counts(spark):
    snapshot = spark.createDataFrame(
        [("A", "North"), ("B", "North"), ("C", "North"), ("X", "South"), ("Y", "South"), ("Z", "West")],
        "batter string, batting_team string")
    # Made-up pasted rosters: two for North, one tied between South and West, one empty.
    pasted = spark.createDataFrame(
        [(1, ["C", "A"]), (2, ["B", "A", "X", "B"]), (3, ["Z", "Y"]), (4, [])],
        "entry_id long, players array<string>")
    rosters = {r["team"]: r["roster"] for r in team_rosters(pasted, snapshot).collect()}
    assert rosters == {"North": ["B", "A", "X"], "South": ["Z", "Y"], "West": ["Z"]}
