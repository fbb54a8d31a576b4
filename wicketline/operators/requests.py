"""Scoring requests: lookups and feature rows for planned or running matches.

A request names a venue, two teams, two rosters, format flags and the
first-innings state.  Every lookup is a left join of the request table to
a published dimension (par, phase profile, venue and team rates,
head-to-head, player snapshot), so a whole table of requests is scored in
one job.  Rosters are exploded to (request, side, batter) rows whose size
is bounded by the roster length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.operators.matches import PHASES, WINNER_FEATURES, h2h_share, with_differentials
from wicketline.sources.schemas import PHASE_COLUMNS

# Phase profile used when a venue has no history, as runs / wickets / run
# rate per phase, then boundary and dot shares.
DEFAULT_PHASE_PROFILE = {
    "pp_runs": 45.0, "pp_wkts": 1.5, "pp_rr": 7.5,
    "mo_runs": 65.0, "mo_wkts": 2.5, "mo_rr": 7.2,
    "do_runs": 50.0, "do_wkts": 2.0, "do_rr": 10.0,
    "boundary_pct": 0.35, "dot_pct": 0.40,
}
DEFAULT_PAR_T20, DEFAULT_PAR_OTHER = 160.0, 250.0
PLANNED_WICKETS = 6.0
SNAPSHOT_FEATURES = [
    "career_runs_avg", "career_strike_rate", "career_matches", "ema_form", "recent_form_5",
    "form_momentum", "consistency", "batting_position", "venue_avg_runs", "career_50_rate",
    "career_boundary_rate", "career_quick_out_rate", "opp_attack_hist_dismiss",
    "opp_attack_hist_sr", "opp_attack_hist_runs",
]
VF = ["venue", "is_t20", "is_odi"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """A request sent twice is an identical row; keep one per id."""
    return requests.dropDuplicates(["request_id"])


def request_par_lookup(requests: DataFrame, par: DataFrame) -> DataFrame:
    """Par for (venue, is_t20, is_odi), else 160 for T20 and 250 otherwise."""
    r = distinct_requests(requests).select("request_id", *VF)
    out = r.join(par, VF, "left")
    fallback = F.when(F.col("is_t20") == 1, F.lit(DEFAULT_PAR_T20)).otherwise(F.lit(DEFAULT_PAR_OTHER))
    return out.select("request_id",
                      F.coalesce(F.col("venue_avg_first_innings"), fallback).alias("par"))


def request_rates_lookup(requests: DataFrame, toss: DataFrame, chase: DataFrame,
                         team_rates: DataFrame, h2h: DataFrame, default: float = 0.5) -> DataFrame:
    """Venue toss and chase rates, team rates and head-to-head share; 0.5 when absent."""
    r = distinct_requests(requests).select("request_id", "venue", "team1", "team2")
    r1 = team_rates.select(F.col("team").alias("team1"), F.col("win_rate").alias("t1_wr"))
    r2 = team_rates.select(F.col("team").alias("team2"), F.col("win_rate").alias("t2_wr"))
    out = (r.join(toss, "venue", "left").join(chase, "venue", "left")
           .join(r1, "team1", "left").join(r2, "team2", "left"))
    out = h2h_share(h2h, out, default=default)
    t1 = F.coalesce(F.col("t1_wr"), F.lit(default))
    t2 = F.coalesce(F.col("t2_wr"), F.lit(default))
    return out.select(
        "request_id",
        F.coalesce(F.col("venue_toss_win_rate_final"), F.lit(default)).alias("venue_toss_wr"),
        F.coalesce(F.col("venue_chase_win_rate_final"), F.lit(default)).alias("venue_chase_wr"),
        t1.alias("t1_wr"), t2.alias("t2_wr"), (t1 - t2).alias("wr_diff"),
        F.coalesce(F.col("t1_h2h_wr"), F.lit(default)).alias("t1_h2h_wr"),
    )


def request_phase_profile(requests: DataFrame, profile: DataFrame) -> DataFrame:
    """Exact (venue, flags) row, else the venue's smallest-flag row, else constants.

    All eleven values come from one source, reported in ``source``.
    """
    names = [c[2:] for c in PHASE_COLUMNS]
    r = distinct_requests(requests).select("request_id", *VF)
    exact = profile.select(*VF, F.struct(*[F.col(c).alias(n) for c, n in zip(PHASE_COLUMNS, names)])
                           .alias("_exact"))
    first = profile.groupBy("venue").agg(F.min_by(
        F.struct(*[F.col(c).alias(n) for c, n in zip(PHASE_COLUMNS, names)]),
        F.struct("is_t20", "is_odi")).alias("_venue"))
    default = F.struct(*[F.lit(float(DEFAULT_PHASE_PROFILE[n])).alias(n) for n in names])
    out = r.join(exact, VF, "left").join(first, "venue", "left")
    chosen = F.coalesce(F.col("_exact"), F.col("_venue"), default)
    source = (F.when(F.col("_exact").isNotNull(), F.lit("exact"))
              .when(F.col("_venue").isNotNull(), F.lit("venue")).otherwise(F.lit("default")))
    return out.select("request_id", source.alias("source"),
                      *[chosen[n].cast("double").alias(n) for n in names])


def roster_members(requests: DataFrame) -> DataFrame:
    """(request_id, side, batter) for each distinct non-null roster name."""
    r = distinct_requests(requests)
    sides = r.select("request_id", F.explode(F.array(
        F.struct(F.lit(1).alias("side"), F.col("t1_roster").alias("roster")),
        F.struct(F.lit(2).alias("side"), F.col("t2_roster").alias("roster")),
    )).alias("_s")).select("request_id", "_s.side", "_s.roster")
    return sides.select("request_id", "side",
                        F.explode(F.array_distinct(F.coalesce(
                            F.filter("roster", lambda x: x.isNotNull()),
                            F.array().cast("array<string>")))).alias("batter"))


def request_roster_strength(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Roster measures over the names found in the snapshot.

    Repeated names count once and unknown names are ignored; a side with
    no known name gets zeros and consistency 0.5.
    """
    members = roster_members(requests).join(snapshot, "batter")
    agg = members.groupBy("request_id", "side").agg(
        F.count(F.lit(1)).cast("int").alias("known"),
        F.sum("career_runs_avg").alias("career"),
        F.sum("ema_form").alias("form"),
        F.sum("form_momentum").alias("momentum"),
        F.sum("career_matches").cast("long").alias("exp"),
        F.avg("career_strike_rate").alias("sr"),
        F.avg("consistency").alias("consistency"),
        F.avg("career_50_rate").alias("rate_50"),
    )
    sides = distinct_requests(requests).select(
        "request_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("side"))
    out = sides.join(agg, ["request_id", "side"], "left")
    return out.select(
        "request_id", "side",
        F.coalesce(F.col("known"), F.lit(0)).alias("known"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("career", "form", "momentum")],
        F.coalesce(F.col("exp"), F.lit(0)).cast("long").alias("exp"),
        F.coalesce(F.col("sr"), F.lit(0.0)).alias("sr"),
        F.coalesce(F.col("consistency"), F.lit(0.5)).alias("consistency"),
        F.coalesce(F.col("rate_50"), F.lit(0.0)).alias("rate_50"),
    )


def prematch_requests(requests: DataFrame, par_lookup: DataFrame) -> DataFrame:
    """Unplayed fixtures get par runs and six wickets for the first innings."""
    r = distinct_requests(requests).select("request_id", "first_runs", "first_wks").join(
        par_lookup, "request_id", "left")
    planned = F.col("first_runs").isNull()
    return r.select(
        "request_id", planned.cast("int").alias("planned"),
        F.when(planned, F.col("par")).otherwise(F.col("first_runs")).alias("first_runs"),
        F.when(planned | F.col("first_wks").isNull(), F.lit(PLANNED_WICKETS))
        .otherwise(F.col("first_wks")).alias("first_wks"),
    )


def request_quality_check(requests: DataFrame, codes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Why a request cannot be scored (null when it can) and its known roster sizes."""
    r = distinct_requests(requests).select("request_id", "venue", "team1", "team2")
    teams = codes.where(F.col("vocabulary") == "team").select(F.col("label").alias("_t"))
    venues = codes.where(F.col("vocabulary") == "venue").select(F.col("label").alias("_v"))
    flagged = (
        r.join(venues.withColumn("_kv", F.lit(True)), F.col("venue") == F.col("_v"), "left")
        .join(teams.withColumn("_k1", F.lit(True)).withColumnRenamed("_t", "_t1"),
              F.col("team1") == F.col("_t1"), "left")
        .join(teams.withColumn("_k2", F.lit(True)).withColumnRenamed("_t", "_t2"),
              F.col("team2") == F.col("_t2"), "left")
    )
    reason = (F.when(F.col("_kv").isNull(), F.lit("unknown_venue"))
              .when(F.col("_k1").isNull(), F.lit("unknown_team1"))
              .when(F.col("_k2").isNull(), F.lit("unknown_team2")))
    known = roster_members(requests).join(snapshot.select("batter"), "batter", "left_semi").groupBy(
        "request_id").agg(
        F.count_if(F.col("side") == 1).cast("int").alias("known_t1"),
        F.count_if(F.col("side") == 2).cast("int").alias("known_t2"))
    return flagged.select("request_id", reason.alias("reason")).join(known, "request_id", "left") \
        .fillna(0, subset=["known_t1", "known_t2"])


def request_match_features(requests: DataFrame, prematch: DataFrame, par_lookup: DataFrame,
                           rates: DataFrame, phase: DataFrame, rosters: DataFrame,
                           codes: DataFrame, quality: DataFrame) -> DataFrame:
    """The 49 match-winner features for every scoreable request.

    Toss flags are fixed at 1, phase values come from the venue profile and
    the first-innings run rate assumes 20 overs for T20, else 50.
    """
    r = distinct_requests(requests).select("request_id", "venue", "team1", "team2", "is_t20", "is_odi")
    ok = quality.where(F.col("reason").isNull()).select("request_id")
    vc = codes.where(F.col("vocabulary") == "venue").select(
        F.col("label").alias("venue"), F.col("code").alias("venue_enc"))
    tc = codes.where(F.col("vocabulary") == "team")
    t1c = tc.select(F.col("label").alias("team1"), F.col("code").alias("t1_enc"))
    t2c = tc.select(F.col("label").alias("team2"), F.col("code").alias("t2_enc"))
    measures = ["career", "form", "sr", "consistency", "momentum", "rate_50", "exp"]

    def side(n: int) -> DataFrame:
        return rosters.where(F.col("side") == n).select(
            "request_id", *[F.col(m).alias(f"t{n}_{'50_rate' if m == 'rate_50' else m}")
                            for m in measures])

    out = (r.join(ok, "request_id", "left_semi")
           .join(prematch.select("request_id", "first_runs", "first_wks"), "request_id")
           .join(par_lookup, "request_id")
           .join(rates, "request_id")
           .join(phase.drop("source"), "request_id")
           .join(side(1), "request_id").join(side(2), "request_id")
           .join(vc, "venue").join(t1c, "team1").join(t2c, "team2"))
    overs = F.when(F.col("is_t20") == 1, F.lit(120.0)).otherwise(F.lit(300.0))
    out = out.withColumns({
        "toss_is_t1": F.lit(1), "toss_bat": F.lit(1),
        "venue_avg_first_innings": F.col("par"),
        "score_above_avg": F.col("first_runs") - F.col("par"),
        "fi_runs": F.col("first_runs"), "fi_wkts": F.col("first_wks"),
        "fi_rr": F.col("first_runs") / overs * 6.0,
    })
    out = with_differentials(out)
    return out.select("request_id", *WINNER_FEATURES)


def batter_request_features(requests: DataFrame, snapshot: DataFrame,
                            quality: DataFrame) -> DataFrame:
    """One row per known team1 batter of each scoreable request.

    Features come from the batter's snapshot; teams, venue and format from
    the request (the snapshot's own venue and format are not used).
    """
    r = distinct_requests(requests).join(
        quality.where(F.col("reason").isNull()).select("request_id"), "request_id", "left_semi")
    members = roster_members(r).where(F.col("side") == 1).select("request_id", "batter")
    req = r.select("request_id", "team1", "team2", "venue", "is_t20", "is_odi")
    return members.join(snapshot.select("batter", *SNAPSHOT_FEATURES), "batter").join(
        req, "request_id").select("request_id", "batter", "team1", "team2", "venue", "is_t20",
                                  "is_odi", *SNAPSHOT_FEATURES)


# Older model generation: 28 match features, 14 run features, 12 quick-out.
LEGACY_MATCH_FEATURES = [
    "venue_encoded", "team1_encoded", "team2_encoded", "toss_winner_is_team1",
    "toss_decision_bat", "venue_toss_win_rate", "venue_chase_win_rate", "team1_win_rate",
    "team2_win_rate", "team1_h2h_win_rate", "venue_avg_first_innings", "score_above_venue_avg",
    "t1_runs", "t1_form", "t1_sr", "t2_runs", "t2_form", "t2_sr", "roster_form_diff",
    "roster_runs_diff", "sr_diff", "first_innings_runs", "first_innings_wickets",
    "first_innings_rr", "powerplay_wickets", "second_innings_wickets", "is_t20", "is_odi",
]
LEGACY_RUNS_FEATURES = [
    "batter_encoded", "batting_team_encoded", "bowling_team_encoded", "venue_encoded",
    "career_runs_avg", "recent_form_5", "batting_position", "career_strike_rate",
    "venue_avg_runs", "opp_attack_hist_dismiss", "opp_attack_hist_sr", "opp_attack_hist_runs",
    "is_t20", "is_odi",
]
LEGACY_QUICK_OUT_FEATURES = [
    "batter_encoded", "batting_team_encoded", "bowling_team_encoded", "venue_encoded",
    "career_quick_out_rate", "recent_form_5", "batting_position", "career_strike_rate",
    "opp_attack_hist_dismiss", "opp_attack_hist_sr", "is_t20", "is_odi",
]
LEGACY_SECOND_INNINGS_WICKETS = 4.0


def legacy_request_features(requests: DataFrame, prematch: DataFrame, par_lookup: DataFrame,
                            rates: DataFrame, snapshot: DataFrame, codes: DataFrame,
                            quality: DataFrame) -> DataFrame:
    """Older layouts as (request_id, layout, batter, features) rows.

    ``match_28`` has one row per request (batter null); ``runs_14`` and
    ``quick_out_12`` one per known team1 batter.  Team form sums
    ``recent_form_5``; powerplay wickets are first-innings wickets / 3 and
    second-innings wickets are fixed at 4.
    """
    r = distinct_requests(requests).join(
        quality.where(F.col("reason").isNull()).select("request_id"), "request_id", "left_semi")
    vc = codes.where(F.col("vocabulary") == "venue").select(F.col("label").alias("venue"),
                                                           F.col("code").alias("venue_encoded"))
    tc = codes.where(F.col("vocabulary") == "team")
    bc = codes.where(F.col("vocabulary") == "batter").select(F.col("label").alias("batter"),
                                                            F.col("code").alias("batter_encoded"))
    members = roster_members(r).join(snapshot, "batter")
    legacy_roster = members.groupBy("request_id", "side").agg(
        F.sum("career_runs_avg").alias("runs"), F.sum("recent_form_5").alias("form"),
        F.avg("career_strike_rate").alias("sr"))

    def side(n: int) -> DataFrame:
        return legacy_roster.where(F.col("side") == n).select(
            "request_id", *[F.col(m).alias(f"t{n}_{m}") for m in ("runs", "form", "sr")])

    base = (r.select("request_id", "venue", "team1", "team2", "is_t20", "is_odi")
            .join(vc, "venue")
            .join(tc.select(F.col("label").alias("team1"), F.col("code").alias("team1_encoded")), "team1")
            .join(tc.select(F.col("label").alias("team2"), F.col("code").alias("team2_encoded")), "team2"))
    m = (base.join(prematch, "request_id").join(par_lookup, "request_id").join(rates, "request_id")
         .join(side(1), "request_id", "left").join(side(2), "request_id", "left")
         .fillna(0.0, subset=["t1_runs", "t1_form", "t2_runs", "t2_form"]))
    overs = F.when(F.col("is_t20") == 1, F.lit(120.0)).otherwise(F.lit(300.0))
    m = m.withColumns({
        "toss_winner_is_team1": F.lit(1), "toss_decision_bat": F.lit(1),
        "venue_toss_win_rate": F.col("venue_toss_wr"), "venue_chase_win_rate": F.col("venue_chase_wr"),
        "team1_win_rate": F.col("t1_wr"), "team2_win_rate": F.col("t2_wr"),
        "team1_h2h_win_rate": F.col("t1_h2h_wr"), "venue_avg_first_innings": F.col("par"),
        "score_above_venue_avg": F.col("first_runs") - F.col("par"),
        "roster_form_diff": F.col("t1_form") - F.col("t2_form"),
        "roster_runs_diff": F.col("t1_runs") - F.col("t2_runs"),
        "sr_diff": F.col("t1_sr") - F.col("t2_sr"),
        "first_innings_runs": F.col("first_runs"), "first_innings_wickets": F.col("first_wks"),
        "first_innings_rr": F.col("first_runs") / overs * 6.0,
        "powerplay_wickets": F.col("first_wks") / 3.0,
        "second_innings_wickets": F.lit(LEGACY_SECOND_INNINGS_WICKETS),
    })
    match_rows = m.select("request_id", F.lit("match_28").alias("layout"),
                          F.lit(None).cast("string").alias("batter"),
                          F.array(*[F.col(c).cast("double") for c in LEGACY_MATCH_FEATURES])
                          .alias("features"))
    b = (members.where(F.col("side") == 1).select("request_id", "batter", *SNAPSHOT_FEATURES)
         .join(bc, "batter")
         .join(base.select("request_id", "venue_encoded", F.col("team1_encoded").alias("batting_team_encoded"),
                           F.col("team2_encoded").alias("bowling_team_encoded"), "is_t20", "is_odi"),
               "request_id"))
    runs_rows = b.select("request_id", F.lit("runs_14").alias("layout"), "batter",
                         F.array(*[F.col(c).cast("double") for c in LEGACY_RUNS_FEATURES]).alias("features"))
    qo_rows = b.select("request_id", F.lit("quick_out_12").alias("layout"), "batter",
                       F.array(*[F.col(c).cast("double") for c in LEGACY_QUICK_OUT_FEATURES])
                       .alias("features"))
    return match_rows.unionByName(runs_rows).unionByName(qo_rows)


def filter_known(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Player rows whose batter, both teams and venue are in the vocabularies."""
    def vocab(name: str, col: str) -> DataFrame:
        return codes.where(F.col("vocabulary") == name).select(F.col("label").alias(col))

    return (features.join(vocab("batter", "batter"), "batter", "left_semi")
            .join(vocab("team", "batting_team"), "batting_team", "left_semi")
            .join(vocab("team", "bowling_team"), "bowling_team", "left_semi")
            .join(vocab("venue", "venue"), "venue", "left_semi"))


# Reference SQL (DuckDB) over the raw ``deliveries`` and ``match_requests`` views.
def _request_sql(select: str) -> str:
    from wicketline.operators.clean import CLEAN_DELIVERIES_CTE
    from wicketline.operators.matches import FIGURES_CTE, HEADERS_CTE, HM_CTE, TEAM_RATES_CTE
    from wicketline.operators.players import (
        PLAYER_FEATURES_CTES, PLAYER_MATCH_TOTALS_CTE, SNAPSHOT_CTE)

    phase_means = ", ".join(
        f"avg({p}_{m}) AS v_{p}_{m}" for p in PHASES for m in ("runs", "wkts", "rr"))
    extra = (
        f"""profile AS (
  SELECT venue, is_t20, is_odi, {phase_means}, avg(boundary_pct) AS v_boundary_pct,
         avg(dot_pct) AS v_dot_pct FROM hm WHERE venue IS NOT NULL GROUP BY ALL)""",
        """par AS (SELECT venue, is_t20, is_odi, avg(fi_runs) AS venue_avg_first_innings
  FROM hm WHERE venue IS NOT NULL GROUP BY ALL)""",
        """toss AS (SELECT venue, avg(toss_won_match) AS venue_toss_win_rate_final
  FROM headers WHERE venue IS NOT NULL GROUP BY venue)""",
        """chase AS (SELECT venue, avg(chased_won) AS venue_chase_win_rate_final
  FROM headers WHERE venue IS NOT NULL GROUP BY venue)""",
        "teams_v AS (SELECT DISTINCT team FROM appear WHERE team IS NOT NULL)",
        "venues_v AS (SELECT DISTINCT venue FROM headers WHERE venue IS NOT NULL)",
        "req AS (SELECT DISTINCT * FROM match_requests)",
        """members AS (
  SELECT DISTINCT request_id, side, batter FROM (
    SELECT request_id, 1 AS side, unnest(t1_roster) AS batter FROM req
    UNION ALL SELECT request_id, 2, unnest(t2_roster) FROM req) WHERE batter IS NOT NULL)""",
        """rpar AS (
  SELECT r.request_id, coalesce(p.venue_avg_first_innings,
           CASE WHEN r.is_t20 = 1 THEN 160.0 ELSE 250.0 END) AS par
  FROM req r LEFT JOIN par p ON p.venue = r.venue AND p.is_t20 = r.is_t20
    AND p.is_odi = r.is_odi)""",
        """quality AS (
  SELECT r.request_id,
    CASE WHEN r.venue IS NULL OR r.venue NOT IN (SELECT venue FROM venues_v) THEN 'unknown_venue'
         WHEN r.team1 NOT IN (SELECT team FROM teams_v) THEN 'unknown_team1'
         WHEN r.team2 NOT IN (SELECT team FROM teams_v) THEN 'unknown_team2' END AS reason,
    (SELECT count(*) FROM members m JOIN snapshot s USING (batter)
      WHERE m.request_id = r.request_id AND m.side = 1)::INT AS known_t1,
    (SELECT count(*) FROM members m JOIN snapshot s USING (batter)
      WHERE m.request_id = r.request_id AND m.side = 2)::INT AS known_t2
  FROM req r)""",
    )
    ctes = (CLEAN_DELIVERIES_CTE, PLAYER_MATCH_TOTALS_CTE) + PLAYER_FEATURES_CTES + (
        SNAPSHOT_CTE, HEADERS_CTE, FIGURES_CTE, HM_CTE, TEAM_RATES_CTE) + extra
    return "WITH " + ",\n".join(ctes) + "\n" + select


REQUEST_PAR_LOOKUP_SQL = _request_sql("SELECT * FROM rpar")

REQUEST_RATES_LOOKUP_SQL = _request_sql("""
SELECT r.request_id,
  coalesce(t.venue_toss_win_rate_final, 0.5) AS venue_toss_wr,
  coalesce(c.venue_chase_win_rate_final, 0.5) AS venue_chase_wr,
  coalesce(r1.win_rate, 0.5) AS t1_wr, coalesce(r2.win_rate, 0.5) AS t2_wr,
  coalesce(r1.win_rate, 0.5) - coalesce(r2.win_rate, 0.5) AS wr_diff,
  CASE WHEN coalesce(w1.wins, 0) + coalesce(w2.wins, 0) > 0
       THEN coalesce(w1.wins, 0) / (coalesce(w1.wins, 0) + coalesce(w2.wins, 0)) ELSE 0.5 END
    AS t1_h2h_wr
FROM req r
LEFT JOIN toss t ON t.venue = r.venue
LEFT JOIN chase c ON c.venue = r.venue
LEFT JOIN team_rates r1 ON r1.team = r.team1
LEFT JOIN team_rates r2 ON r2.team = r.team2
LEFT JOIN h2h w1 ON w1.team_a = least(r.team1, r.team2) AND w1.team_b = greatest(r.team1, r.team2)
  AND w1.winner = r.team1
LEFT JOIN h2h w2 ON w2.team_a = least(r.team1, r.team2) AND w2.team_b = greatest(r.team1, r.team2)
  AND w2.winner = r.team2""")

_PHASE_NAMES = [c[2:] for c in PHASE_COLUMNS]
_PHASE_PICK = ",\n  ".join(
    f"CASE WHEN e.venue IS NOT NULL THEN e.v_{n} WHEN f.venue IS NOT NULL THEN f.s.v_{n} "
    f"ELSE {DEFAULT_PHASE_PROFILE[n]} END AS {n}" for n in _PHASE_NAMES)
_PHASE_STRUCT = ", ".join(f"'v_{n}': v_{n}" for n in _PHASE_NAMES)

REQUEST_PHASE_PROFILE_SQL = _request_sql(f"""
SELECT r.request_id,
  CASE WHEN e.venue IS NOT NULL THEN 'exact' WHEN f.venue IS NOT NULL THEN 'venue'
       ELSE 'default' END AS source,
  {_PHASE_PICK}
FROM req r
LEFT JOIN profile e ON e.venue = r.venue AND e.is_t20 = r.is_t20 AND e.is_odi = r.is_odi
LEFT JOIN (SELECT venue, arg_min({{{_PHASE_STRUCT}}}, (is_t20, is_odi)) AS s
           FROM profile GROUP BY venue) f ON f.venue = r.venue""")

REQUEST_ROSTER_STRENGTH_SQL = _request_sql("""
, sides AS (SELECT request_id, unnest([1, 2]) AS side FROM req),
agg AS (
  SELECT m.request_id, m.side, count(*)::INT AS known, sum(s.career_runs_avg) AS career,
    sum(s.ema_form) AS form, sum(s.form_momentum) AS momentum,
    sum(s.career_matches)::BIGINT AS exp, avg(s.career_strike_rate) AS sr,
    avg(s.consistency) AS consistency, avg(s.career_50_rate) AS rate_50
  FROM members m JOIN snapshot s USING (batter) GROUP BY ALL)
SELECT request_id, side, coalesce(known, 0) AS known, coalesce(career, 0.0) AS career,
  coalesce(form, 0.0) AS form, coalesce(momentum, 0.0) AS momentum,
  coalesce(exp, 0)::BIGINT AS exp, coalesce(sr, 0.0) AS sr,
  coalesce(consistency, 0.5) AS consistency, coalesce(rate_50, 0.0) AS rate_50
FROM sides LEFT JOIN agg USING (request_id, side)""")

PREMATCH_REQUESTS_SQL = _request_sql("""
SELECT r.request_id, (r.first_runs IS NULL)::INT AS planned,
  CASE WHEN r.first_runs IS NULL THEN p.par ELSE r.first_runs END AS first_runs,
  CASE WHEN r.first_runs IS NULL OR r.first_wks IS NULL THEN 6.0 ELSE r.first_wks END AS first_wks
FROM req r JOIN rpar p USING (request_id)""")

REQUEST_QUALITY_CHECK_SQL = _request_sql("SELECT * FROM quality")

BATTER_REQUEST_FEATURES_SQL = _request_sql(f"""
SELECT m.request_id, m.batter, r.team1, r.team2, r.venue, r.is_t20, r.is_odi,
  {", ".join("s." + c for c in SNAPSHOT_FEATURES)}
FROM members m JOIN snapshot s USING (batter) JOIN req r USING (request_id)
JOIN quality q USING (request_id)
WHERE m.side = 1 AND q.reason IS NULL""")

FILTER_KNOWN_CTE = """known AS (
  SELECT * FROM features
  WHERE batter IN (SELECT batter FROM pm) AND batting_team IN (SELECT team FROM teams_v)
    AND bowling_team IN (SELECT team FROM teams_v) AND venue IN (SELECT venue FROM venues_v))"""

FILTER_KNOWN_SQL = _request_sql(
    f", {FILTER_KNOWN_CTE}\nSELECT match_id, batter, batting_team FROM known")

CLASS_WEIGHTS_SQL = _request_sql(f""", {FILTER_KNOWN_CTE}
SELECT count_if(quick_out = 1)::BIGINT AS positives, count_if(quick_out = 0)::BIGINT AS negatives,
  CASE WHEN count_if(quick_out = 1) > 0 THEN count_if(quick_out = 0) / count_if(quick_out = 1)
       ELSE 1.0 END AS weight
FROM known""")
