"""Match-level operators: headers, first-innings figures and match features.

Per-match aggregates group by ``match_id`` and reuse the exchange that
cleaning already made on that key.  Lookup joins attach small dimension
tables (venues, teams, pairs of teams), whose size is bounded by the number
of venues and teams, not by the number of deliveries; the planner and AQE
broadcast them when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketline.functions.columns import flag_eq, is_odi, is_t20, pair_key, ratio

PHASES = ("pp", "mo", "do")
DEFAULT_CUTS = (6, 15)
HEADER_COLUMNS = ["date", "match_format", "venue", "city", "batting_team", "bowling_team",
                  "match_won_by", "toss_winner", "toss_decision"]


def match_headers(clean: DataFrame) -> DataFrame:
    """One header per decided match from its first delivery.

    ``team1`` is the batting side of the first delivery by (innings, over,
    ball) and ``team2`` its bowling side.  Labels compare with nulls as 0.
    """
    # Taking a struct by order sorts its input, so each innings' few distinct headers are found
    # by hashing first.  Over and ball share one number, nulls first, as a struct would sort too.
    over, ball = (F.coalesce(F.col(c), F.lit(-2**31)).cast("long") for c in ("over", "ball"))
    found = clean.groupBy("match_id", "innings", *HEADER_COLUMNS).agg(
        F.min(over * 2**32 + (ball + 2**31)).alias("_at"))
    first = found.groupBy("match_id").agg(
        F.min_by(F.struct(*HEADER_COLUMNS), F.struct("innings", "_at")).alias("_h"))
    h = first.select("match_id", "_h.*").where(F.col("match_won_by").isNotNull())
    return h.select(
        "match_id", "date", "match_format", "venue", "city",
        F.col("batting_team").alias("team1"),
        F.col("bowling_team").alias("team2"),
        F.col("match_won_by").alias("winner"),
        "toss_winner", "toss_decision",
        is_t20("match_format").alias("is_t20"),
        is_odi("match_format").alias("is_odi"),
        flag_eq("match_won_by", "batting_team").alias("target"),
        flag_eq("toss_winner", "batting_team").alias("toss_is_t1"),
        flag_eq("toss_decision", F.lit("bat")).alias("toss_bat"),
        flag_eq("toss_winner", "match_won_by").alias("toss_won_match"),
        flag_eq("match_won_by", "bowling_team").alias("chased_won"),
    )


def _phase(over: F.Column, cuts: tuple[int, int]) -> F.Column:
    lo, hi = cuts
    return F.when(over < lo, "pp").when(over < hi, "mo").otherwise("do")


def first_innings_figures(clean: DataFrame, cuts: tuple[int, int] = DEFAULT_CUTS) -> DataFrame:
    """Innings-1 totals and the three phases in one fused aggregate per match."""
    rows = clean.where(F.col("innings") == 1).withColumn("_phase", _phase(F.col("over"), cuts))
    aggs = [
        F.sum("runs_total").cast("long").alias("fi_runs"),
        F.count("player_out").alias("fi_wkts"),
        F.count(F.lit(1)).alias("fi_balls"),
        F.count_if(F.col("runs_batter").isin(4, 6)).alias("fi_bounds"),
        F.count_if(F.col("runs_batter") == 0).alias("fi_dots"),
    ]
    for p in PHASES:
        inp = F.col("_phase") == p
        aggs += [
            F.coalesce(F.sum(F.when(inp, F.col("runs_total"))), F.lit(0)).cast("long")
            .alias(f"{p}_runs"),
            F.count_if(inp & F.col("player_out").isNotNull()).alias(f"{p}_wkts"),
            F.count_if(inp).alias(f"_{p}_balls"),
        ]
    fig = rows.groupBy("match_id").agg(*aggs)
    return fig.withColumns({
        "fi_rr": ratio(F.col("fi_runs") * 6.0, "fi_balls"),
        "boundary_pct": ratio("fi_bounds", F.col("fi_runs") / 4.0),
        "dot_pct": ratio("fi_dots", "fi_balls"),
        **{f"{p}_rr": ratio(F.col(f"{p}_runs") * 6.0, f"_{p}_balls") for p in PHASES},
    })


FIRST_INNINGS_COLUMNS = ["match_id", "fi_runs", "fi_wkts", "fi_balls", "fi_bounds", "fi_dots",
                         "fi_rr", "boundary_pct", "dot_pct"]
PHASE_SUMMARY_COLUMNS = ["match_id"] + [f"{p}_{m}" for p in PHASES for m in ("runs", "wkts", "rr")]


def first_innings_summary(clean: DataFrame) -> DataFrame:
    return first_innings_figures(clean).select(*FIRST_INNINGS_COLUMNS)


def phase_summary(clean: DataFrame, cuts: tuple[int, int] = DEFAULT_CUTS) -> DataFrame:
    return first_innings_figures(clean, cuts).select(*PHASE_SUMMARY_COLUMNS)


def headers_with_innings(headers: DataFrame, figures: DataFrame) -> DataFrame:
    """Decided matches with their first-innings figures; absent values are 0."""
    cols = [c for c in figures.columns if c != "match_id" and not c.startswith("_")]
    joined = headers.join(figures.select("match_id", *cols), "match_id", "left")
    return joined.fillna(0, subset=cols)


def match_par(headers: DataFrame, figures: DataFrame, par: DataFrame) -> DataFrame:
    """Par for each decided match, falling back to the format mean.

    The fallback is one mean per (is_t20, is_odi), a three-row table.
    """
    hm = headers_with_innings(headers, figures.select("match_id", "fi_runs"))
    fmt_mean = hm.groupBy("is_t20", "is_odi").agg(F.avg("fi_runs").alias("_fmt_avg"))
    out = hm.join(par, ["venue", "is_t20", "is_odi"], "left").join(
        F.broadcast(fmt_mean), ["is_t20", "is_odi"], "left"
    )
    avg = F.coalesce(F.col("venue_avg_first_innings"), F.col("_fmt_avg"))
    return out.select(
        "match_id", "fi_runs",
        avg.alias("venue_avg_first_innings"),
        (F.col("fi_runs") - avg).alias("score_above_avg"),
    )


def h2h_share(h2h: DataFrame, left: DataFrame, t1: str = "team1", t2: str = "team2",
              out: str = "t1_h2h_wr", default: float = 0.5) -> DataFrame:
    """Attach team1's share of the wins between team1 and team2.

    ``h2h`` holds (team_a, team_b, winner, wins); the share is
    w1 / (w1 + w2), ``default`` when neither side has a win.
    """
    a, b = pair_key(F.col(t1), F.col(t2))
    keyed = left.withColumns({"_pa": a, "_pb": b})
    pairs = h2h.groupBy("team_a", "team_b").agg(
        F.collect_list(F.struct("winner", "wins")).alias("_wins")
    )
    joined = keyed.join(
        pairs, (F.col("_pa") == F.col("team_a")) & (F.col("_pb") == F.col("team_b")), "left"
    )

    def wins_of(team: F.Column) -> F.Column:
        return F.coalesce(
            F.aggregate(
                F.coalesce(F.col("_wins"), F.array().cast("array<struct<winner:string,wins:bigint>>")),
                F.lit(0).cast("long"),
                lambda acc, x: acc + F.when(x["winner"] == team, x["wins"]).otherwise(F.lit(0)),
            ),
            F.lit(0).cast("long"),
        )

    w1, w2 = wins_of(F.col(t1)), wins_of(F.col(t2))
    share = F.when((w1 + w2) > 0, w1 / (w1 + w2)).otherwise(F.lit(default))
    return joined.withColumn(out, share).drop("_pa", "_pb", "team_a", "team_b", "_wins")


def match_team_rates(headers: DataFrame, rates: DataFrame, h2h: DataFrame) -> DataFrame:
    """Team win rates and head-to-head share for each decided match."""
    r1 = rates.select(F.col("team").alias("team1"), F.col("win_rate").alias("t1_wr"))
    r2 = rates.select(F.col("team").alias("team2"), F.col("win_rate").alias("t2_wr"))
    out = headers.select("match_id", "team1", "team2").join(r1, "team1", "left").join(
        r2, "team2", "left").fillna(0.5, subset=["t1_wr", "t2_wr"])
    out = out.withColumn("wr_diff", F.col("t1_wr") - F.col("t2_wr"))
    out = h2h_share(h2h, out)
    return out.select("match_id", "t1_wr", "t2_wr", "wr_diff", "t1_h2h_wr")


def match_rosters(headers: DataFrame, roster: DataFrame) -> DataFrame:
    """Roster strength of team1 (as ``t1_*``) and team2 (as ``t2_*``)."""
    measures = ["career", "form", "sr", "consistency", "momentum", "rate_50", "exp"]
    out = headers.select("match_id", "team1", "team2")
    for side, team in (("t1", "team1"), ("t2", "team2")):
        r = roster.select(
            "match_id", F.col("batting_team").alias(team),
            *[F.col(m).alias(f"{side}_{'50_rate' if m == 'rate_50' else m}") for m in measures],
        )
        out = out.join(r, ["match_id", team], "left")
    cols = [c for c in out.columns if c[:3] in ("t1_", "t2_")]
    return out.fillna(0, subset=cols).drop("team1", "team2")


WINNER_FEATURES = [
    "venue_enc", "t1_enc", "t2_enc", "toss_is_t1", "toss_bat", "venue_toss_wr",
    "venue_chase_wr", "t1_wr", "t2_wr", "t1_h2h_wr", "wr_diff", "venue_avg_first_innings",
    "score_above_avg",
    "t1_career", "t1_form", "t1_sr", "t1_consistency", "t1_momentum", "t1_50_rate", "t1_exp",
    "t2_career", "t2_form", "t2_sr", "t2_consistency", "t2_momentum", "t2_50_rate", "t2_exp",
    "form_diff", "career_diff", "sr_diff", "consistency_diff", "momentum_diff", "exp_diff",
    "fi_runs", "fi_wkts", "fi_rr", "boundary_pct", "dot_pct",
    "pp_runs", "pp_wkts", "pp_rr", "mo_runs", "mo_wkts", "mo_rr", "do_runs", "do_wkts", "do_rr",
    "is_t20", "is_odi",
]


def with_differentials(df: DataFrame) -> DataFrame:
    """Team1 minus team2 for each roster measure."""
    return df.withColumns({
        "form_diff": F.col("t1_form") - F.col("t2_form"),
        "career_diff": F.col("t1_career") - F.col("t2_career"),
        "sr_diff": F.col("t1_sr") - F.col("t2_sr"),
        "consistency_diff": F.col("t1_consistency") - F.col("t2_consistency"),
        "momentum_diff": F.col("t1_momentum") - F.col("t2_momentum"),
        "exp_diff": F.col("t1_exp") - F.col("t2_exp"),
    })


def match_features(
    headers: DataFrame, figures: DataFrame, roster: DataFrame, par: DataFrame,
    venue_rates: DataFrame, team_rates: DataFrame, codes: DataFrame,
) -> DataFrame:
    """The 49-feature match table with its ``target``.

    ``venue_rates`` holds (match_id, venue_toss_wr, venue_chase_wr) and
    ``team_rates`` (match_id, t1_wr, t2_wr, wr_diff, t1_h2h_wr), so the
    whole-data and the point-in-time variants share this assembly.
    ``codes`` is the (vocabulary, label, code) table.
    """
    base = headers_with_innings(headers, figures)
    mp = match_par(headers, figures, par).select("match_id", "venue_avg_first_innings",
                                                 "score_above_avg")
    venue_codes = codes.where(F.col("vocabulary") == "venue").select(
        F.col("label").alias("venue"), F.col("code").alias("venue_enc"))
    team_codes = codes.where(F.col("vocabulary") == "team")
    t1c = team_codes.select(F.col("label").alias("team1"), F.col("code").alias("t1_enc"))
    t2c = team_codes.select(F.col("label").alias("team2"), F.col("code").alias("t2_enc"))
    out = (
        base.join(mp, "match_id", "left")
        .join(venue_rates, "match_id", "left")
        .join(team_rates, "match_id", "left")
        .join(match_rosters(headers, roster), "match_id", "left")
        .join(venue_codes, "venue", "left")
        .join(t1c, "team1", "left")
        .join(t2c, "team2", "left")
        .fillna(0.5, subset=["venue_toss_wr", "venue_chase_wr", "t1_wr", "t2_wr", "t1_h2h_wr"])
        .fillna(0.0, subset=["wr_diff"])
    )
    # A match with no venue has no venue code; -1 keeps it as its own value.
    out = out.fillna(-1, subset=["venue_enc", "t1_enc", "t2_enc"])
    return with_differentials(out).select("match_id", "date", *WINNER_FEATURES, "target")



# Reference SQL (DuckDB) over the raw ``deliveries`` view.
HEADERS_CTE = """headers AS (
  SELECT match_id, h.date, h.match_format, h.venue, h.city, h.batting_team AS team1,
         h.bowling_team AS team2, h.match_won_by AS winner, h.toss_winner, h.toss_decision,
         (contains(h.match_format, 'T20') OR contains(h.match_format, 'IPL'))::INT AS is_t20,
         contains(h.match_format, 'ODI')::INT AS is_odi,
         coalesce(h.match_won_by = h.batting_team, false)::INT AS target,
         coalesce(h.toss_winner = h.batting_team, false)::INT AS toss_is_t1,
         coalesce(h.toss_decision = 'bat', false)::INT AS toss_bat,
         coalesce(h.toss_winner = h.match_won_by, false)::INT AS toss_won_match,
         coalesce(h.match_won_by = h.bowling_team, false)::INT AS chased_won
  FROM (SELECT match_id, arg_min({'date': date, 'match_format': match_format, 'venue': venue,
                 'city': city, 'batting_team': batting_team, 'bowling_team': bowling_team,
                 'match_won_by': match_won_by, 'toss_winner': toss_winner,
                 'toss_decision': toss_decision}, (innings, "over", ball)) AS h
        FROM clean GROUP BY match_id)
  WHERE h.match_won_by IS NOT NULL)"""

FIGURES_CTE = """figures AS (
  SELECT *,
    CASE WHEN fi_balls > 0 THEN 6.0 * fi_runs / fi_balls ELSE 0 END AS fi_rr,
    CASE WHEN fi_runs > 0 THEN fi_bounds / (fi_runs / 4.0) ELSE 0 END AS boundary_pct,
    CASE WHEN fi_balls > 0 THEN fi_dots / fi_balls ELSE 0 END AS dot_pct,
    CASE WHEN pp_balls > 0 THEN 6.0 * pp_runs / pp_balls ELSE 0 END AS pp_rr,
    CASE WHEN mo_balls > 0 THEN 6.0 * mo_runs / mo_balls ELSE 0 END AS mo_rr,
    CASE WHEN do_balls > 0 THEN 6.0 * do_runs / do_balls ELSE 0 END AS do_rr
  FROM (
    SELECT match_id, sum(runs_total)::BIGINT AS fi_runs, count(player_out)::BIGINT AS fi_wkts,
      count(*)::BIGINT AS fi_balls, count_if(runs_batter IN (4, 6))::BIGINT AS fi_bounds,
      count_if(runs_batter = 0)::BIGINT AS fi_dots,
      coalesce(sum(runs_total) FILTER ("over" < 6), 0)::BIGINT AS pp_runs,
      count(player_out) FILTER ("over" < 6)::BIGINT AS pp_wkts,
      count(*) FILTER ("over" < 6) AS pp_balls,
      coalesce(sum(runs_total) FILTER ("over" >= 6 AND "over" < 15), 0)::BIGINT AS mo_runs,
      count(player_out) FILTER ("over" >= 6 AND "over" < 15)::BIGINT AS mo_wkts,
      count(*) FILTER ("over" >= 6 AND "over" < 15) AS mo_balls,
      coalesce(sum(runs_total) FILTER ("over" >= 15), 0)::BIGINT AS do_runs,
      count(player_out) FILTER ("over" >= 15)::BIGINT AS do_wkts,
      count(*) FILTER ("over" >= 15) AS do_balls
    FROM clean WHERE innings = 1 GROUP BY match_id))"""

HM_CTE = """hm AS (
  SELECT h.*, coalesce(f.fi_runs, 0) AS fi_runs, coalesce(f.fi_wkts, 0) AS fi_wkts,
    coalesce(f.fi_rr, 0) AS fi_rr, coalesce(f.boundary_pct, 0) AS boundary_pct,
    coalesce(f.dot_pct, 0) AS dot_pct,
    coalesce(f.pp_runs, 0) AS pp_runs, coalesce(f.pp_wkts, 0) AS pp_wkts, coalesce(f.pp_rr, 0) AS pp_rr,
    coalesce(f.mo_runs, 0) AS mo_runs, coalesce(f.mo_wkts, 0) AS mo_wkts, coalesce(f.mo_rr, 0) AS mo_rr,
    coalesce(f.do_runs, 0) AS do_runs, coalesce(f.do_wkts, 0) AS do_wkts, coalesce(f.do_rr, 0) AS do_rr
  FROM headers h LEFT JOIN figures f USING (match_id))"""


def _match_sql(select: str, extra: tuple[str, ...] = ()) -> str:
    from wicketline.operators.clean import CLEAN_DELIVERIES_CTE

    return "WITH " + ",\n".join((CLEAN_DELIVERIES_CTE, HEADERS_CTE, FIGURES_CTE, HM_CTE) + extra) \
        + "\n" + select


MATCH_HEADERS_SQL = _match_sql("SELECT * FROM headers")
FIRST_INNINGS_SUMMARY_SQL = _match_sql(
    "SELECT match_id, fi_runs, fi_wkts, fi_balls, fi_bounds, fi_dots, fi_rr, boundary_pct, "
    "dot_pct FROM figures")
PHASE_SUMMARY_SQL = _match_sql(
    "SELECT match_id, pp_runs, pp_wkts, pp_rr, mo_runs, mo_wkts, mo_rr, do_runs, do_wkts, do_rr "
    "FROM figures")

PAR_CTE = """par AS (
  SELECT venue, is_t20, is_odi, avg(fi_runs) AS venue_avg_first_innings
  FROM hm WHERE venue IS NOT NULL GROUP BY ALL)"""

TEAM_RATES_CTE = """appear AS (
  SELECT team1 AS team, 1 AS n1, 0 AS n2, 0 AS wins FROM headers
  UNION ALL SELECT team2, 0, 1, 0 FROM headers
  UNION ALL SELECT winner, 0, 0, 1 FROM headers),
team_rates AS (
  SELECT team, CASE WHEN sum(wins) > 0 AND sum(n1) > 0 AND sum(n2) > 0
                    THEN sum(wins) / (sum(n1) + sum(n2)) ELSE 0.5 END AS win_rate
  FROM appear WHERE team IS NOT NULL GROUP BY team),
h2h AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, winner,
         count(*)::BIGINT AS wins
  FROM headers GROUP BY ALL)"""

MATCH_PAR_SQL = _match_sql("""
SELECT hm.match_id, hm.fi_runs,
       coalesce(p.venue_avg_first_innings, f.fmt_avg) AS venue_avg_first_innings,
       hm.fi_runs - coalesce(p.venue_avg_first_innings, f.fmt_avg) AS score_above_avg
FROM hm LEFT JOIN par p USING (venue, is_t20, is_odi)
LEFT JOIN (SELECT is_t20, is_odi, avg(fi_runs) AS fmt_avg FROM hm GROUP BY ALL) f
  USING (is_t20, is_odi)""", (PAR_CTE,))

MATCH_TEAM_RATES_SQL = _match_sql("""
SELECT h.match_id, coalesce(r1.win_rate, 0.5) AS t1_wr, coalesce(r2.win_rate, 0.5) AS t2_wr,
       coalesce(r1.win_rate, 0.5) - coalesce(r2.win_rate, 0.5) AS wr_diff,
       CASE WHEN coalesce(w1.wins, 0) + coalesce(w2.wins, 0) > 0
            THEN coalesce(w1.wins, 0) / (coalesce(w1.wins, 0) + coalesce(w2.wins, 0))
            ELSE 0.5 END AS t1_h2h_wr
FROM headers h
LEFT JOIN team_rates r1 ON r1.team = h.team1
LEFT JOIN team_rates r2 ON r2.team = h.team2
LEFT JOIN h2h w1 ON w1.team_a = least(h.team1, h.team2) AND w1.team_b = greatest(h.team1, h.team2)
  AND w1.winner = h.team1
LEFT JOIN h2h w2 ON w2.team_a = least(h.team1, h.team2) AND w2.team_b = greatest(h.team1, h.team2)
  AND w2.winner = h.team2""", (TEAM_RATES_CTE,))
