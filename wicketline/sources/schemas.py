"""Declared schemas for every source and published table.

Nothing is inferred: each reader passes one of these, so a renamed or
retyped column fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The delivery store as landed: date is text in mixed formats and
# source_order records the load order.
DELIVERIES_RAW = struct(
    ("match_id", L), ("date", S), ("match_format", S), ("batting_team", S),
    ("bowling_team", S), ("innings", I), ("over", I), ("ball", I),
    ("batter", S), ("bowler", S), ("runs_batter", I), ("runs_total", I),
    ("player_out", S), ("venue", S), ("city", S), ("match_won_by", S),
    ("toss_winner", S), ("toss_decision", S), ("source_order", L),
)

DELIVERY_KEY = ["match_id", "innings", "over", "ball"]

# The clean fact table: one row per delivery key.
DELIVERIES = struct(
    ("match_id", L), ("date", T.DateType()), ("match_format", S),
    ("batting_team", S), ("bowling_team", S), ("innings", I), ("over", I),
    ("ball", I), ("batter", S), ("bowler", S), ("runs_batter", I),
    ("runs_total", I), ("player_out", S), ("venue", S), ("city", S),
    ("match_won_by", S), ("toss_winner", S), ("toss_decision", S),
)

# Flattened match documents, before date parsing.
FLAT_DELIVERIES = struct(
    ("match_id", L), ("date", S), ("match_format", S), ("batting_team", S),
    ("bowling_team", S), ("innings", I), ("over", I), ("ball", I),
    ("batter", S), ("bowler", S), ("runs_batter", I), ("runs_total", I),
    ("player_out", S), ("venue", S), ("city", S), ("match_won_by", S),
    ("toss_winner", S), ("toss_decision", S),
)

MATCH_FILES = struct(
    ("file_id", L), ("archive", S), ("member", S), ("body", S),
    ("landed_at", T.TimestampType()),
)

SCOREBOARD_POLLS = struct(
    ("poll_id", L), ("fetched_at", T.TimestampType()), ("feed_rank", I),
    ("payload", S),
)

POLL_FILES = T.StructType(
    [T.StructField("file_id", L), T.StructField("landed_at", T.TimestampType()), *SCOREBOARD_POLLS.fields]
)

MATCH_REQUESTS = struct(
    ("request_id", L), ("venue", S), ("team1", S), ("team2", S),
    ("t1_roster", T.ArrayType(S)), ("t2_roster", T.ArrayType(S)),
    ("is_t20", I), ("is_odi", I), ("first_runs", D), ("first_wks", D),
)

DELIVERY_DETAILS = struct(
    ("match_id", L), ("innings", I), ("over", I), ("ball", I),
    ("non_striker", S), ("dismissal_kind", S),
)

TYPED_NAMES = struct(("entry_id", L), ("kind", S), ("text", S))

# One match document.  Every field is optional; numbers inside are read as
# declared so that a missing run count is null, not a parse failure.
_WICKET = struct(("player_out", S), ("kind", S))
_DELIVERY = struct(
    ("batter", S), ("bowler", S),
    ("runs", struct(("batter", I), ("extras", I), ("total", I))),
    ("wickets", T.ArrayType(_WICKET)),
)
_OVER = struct(("over", I), ("deliveries", T.ArrayType(_DELIVERY)))
_INNINGS = struct(("team", S), ("overs", T.ArrayType(_OVER)))
MATCH_DOCUMENT = struct(
    ("info", struct(
        ("gender", S), ("teams", T.ArrayType(S)), ("match_type", S),
        ("competition", S), ("dates", T.ArrayType(S)), ("city", S),
        ("venue", S),
        ("toss", struct(("winner", S), ("decision", S))),
        ("outcome", struct(("winner", S), ("result", S))),
    )),
    ("innings", T.ArrayType(_INNINGS)),
)

# Live scoreboard event; all numbers arrive as strings.
_COMPETITOR = struct(
    ("team", struct(("displayName", S))), ("score", S), ("wickets", S),
    ("overs", S),
)
LIVE_EVENT = struct(
    ("id", S), ("name", S),
    ("competitions", T.ArrayType(struct(
        ("venue", struct(("fullName", S))),
        ("competitors", T.ArrayType(_COMPETITOR)),
    ))),
)
PRIMARY_FEED = struct(
    ("scores", T.ArrayType(struct(("events", T.ArrayType(LIVE_EVENT))))),
)
SECONDARY_FEED = struct(("events", T.ArrayType(LIVE_EVENT)))

# Published lookup tables.
VENUE_PAR = struct(
    ("venue", S), ("is_t20", I), ("is_odi", I),
    ("venue_avg_first_innings", D),
)
PHASE_COLUMNS = [
    f"v_{p}_{m}" for p in ("pp", "mo", "do") for m in ("runs", "wkts", "rr")
] + ["v_boundary_pct", "v_dot_pct"]
VENUE_PHASE_PROFILE = struct(
    ("venue", S), ("is_t20", I), ("is_odi", I),
    *[(c, D) for c in PHASE_COLUMNS],
)
VENUE_TOSS_RATE = struct(("venue", S), ("venue_toss_win_rate_final", D))
VENUE_CHASE_RATE = struct(("venue", S), ("venue_chase_win_rate_final", D))
TEAM_WIN_RATES = struct(("team", S), ("win_rate", D))
HEAD_TO_HEAD = struct(("team_a", S), ("team_b", S), ("winner", S), ("wins", L))
PLAYER_SNAPSHOT = struct(
    ("batter", S), ("match_id", L), ("date", T.DateType()),
    ("match_format", S), ("batting_team", S), ("career_runs_avg", D),
    ("career_strike_rate", D), ("career_matches", I), ("ema_form", D),
    ("recent_form_5", D), ("form_momentum", D), ("consistency", D),
    ("batting_position", I), ("venue_avg_runs", D), ("career_50_rate", D),
    ("career_boundary_rate", D), ("career_quick_out_rate", D),
    ("opp_attack_hist_dismiss", L), ("opp_attack_hist_sr", D),
    ("opp_attack_hist_runs", L),
)

FEATURE_TABLE_SCHEMAS = {
    "player_snapshot": PLAYER_SNAPSHOT,
    "venue_par": VENUE_PAR,
    "venue_phase_profile": VENUE_PHASE_PROFILE,
    "venue_toss_rate": VENUE_TOSS_RATE,
    "venue_chase_rate": VENUE_CHASE_RATE,
    "team_win_rates": TEAM_WIN_RATES,
    "head_to_head": HEAD_TO_HEAD,
}

SOURCE_SCHEMAS = {
    "deliveries": DELIVERIES_RAW,
    "match_files": MATCH_FILES,
    "scoreboard_polls": SCOREBOARD_POLLS,
    "match_requests": MATCH_REQUESTS,
    "typed_names": TYPED_NAMES,
    "delivery_details": DELIVERY_DETAILS,
    "poll_files": POLL_FILES,
}
