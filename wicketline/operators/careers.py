"""Point-in-time careers of bowlers, and of batters by phase of the innings.

As for all player features, a row describes the player before its match: it counts
strictly earlier matches of the same format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketline.functions.columns import ratio
from wicketline.operators import players as P
from wicketline.operators.clean import CLEAN_DELIVERIES_CTE
from wicketline.operators.requests import roster_members
from wicketline.operators.scorecards import DETAILS_CTE

BOWLERS_WICKETS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")
#: First over of the middle and of the death overs.
PHASE_CUTS = (6, 15)


def _before(player: str) -> Window:
    return Window.partitionBy(player, "match_format").orderBy("date", "match_id").rowsBetween(Window.unboundedPreceding, -1)


def _total(column: str, window: Window) -> Column:
    return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("long")


def bowler_career_stats(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Economy, strike rate and wickets of each bowler before each match.

    ``clean`` has one row per delivery key.  Overs, not deliveries, are joined to the
    details: a bit for each ball tells which balls of an over took a wicket.
    """
    # 64 balls share a number; a longer over has several.
    part, bit = F.shiftright("ball", 6).alias("_part"), F.expr("shiftleft(1L, ball & 63)")
    wickets = details.where(F.col("dismissal_kind").isin(*BOWLERS_WICKETS)).groupBy("match_id", "innings", "over", part).agg(
        F.bit_or(bit).alias("_fell"))
    overs = clean.groupBy("match_id", "date", "match_format", "bowler", "innings", "over", part).agg(
        F.count("*").alias("_balls"), F.sum("runs_total").alias("_runs"), F.bit_or(bit).alias("_bowled"))
    joined = overs.join(wickets.hint("merge"), ["match_id", "innings", "over", "_part"], "left")
    per_match = joined.groupBy("match_id", "date", "match_format", "bowler").agg(
        F.sum("_balls").alias("_balls"), F.sum("_runs").alias("_runs"),
        F.sum(F.bit_count(F.col("_bowled").bitwiseAND(F.col("_fell")))).alias("_wickets"))
    w = _before("bowler")
    career = per_match.select(
        "match_id", "date", "match_format", "bowler", F.count("*").over(w).cast("int").alias("career_matches"),
        *[_total(f"_{c}", w).alias(f"career_{c}") for c in ("balls", "runs", "wickets")])
    return career.withColumns({"economy": ratio(F.col("career_runs") * 6, "career_balls"),
                               "strike_rate": ratio("career_balls", "career_wickets")})


def batter_phase_strike_rates(clean: DataFrame, cuts: tuple[int, int] = PHASE_CUTS) -> DataFrame:
    """Balls faced and strike rate of each batter in each phase, before each match."""
    phase = F.when(F.col("over") < cuts[0], "pp").when(F.col("over") < cuts[1], "mo").otherwise("do")
    rows = clean.where(F.col("venue").isNotNull() & F.col("batter").isNotNull()).withColumn("_phase", phase)
    phases, w = ("pp", "mo", "do"), _before("batter")
    per_match = rows.groupBy("match_id", "date", "match_format", "batter").agg(
        *[F.count_if(F.col("_phase") == p).alias(f"_{p}_balls") for p in phases],
        *[F.sum(F.when(F.col("_phase") == p, F.col("runs_batter")).otherwise(0)).alias(f"_{p}_runs") for p in phases])
    balls, runs = ({p: _total(f"_{p}_{c}", w) for p in phases} for c in ("balls", "runs"))
    columns = [c for p in phases for c in (balls[p].alias(f"{p}_balls"), ratio(runs[p] * 100.0, balls[p]).alias(f"{p}_sr"))]
    return per_match.select("match_id", "date", "match_format", "batter", *columns)


def per_innings_player_features(clean: DataFrame) -> DataFrame:
    """The player features on one row per innings batted, each with the whole match's totals."""
    rows = P.per_innings_player_rows(clean).drop("batting_position")
    # Finding the least struct sorts its input, so each venue's first date is found by hashing first.
    labels = clean.where(F.col("venue").isNotNull()).groupBy("match_id", "match_format", "venue").agg(F.min("date").alias("date"))
    match = labels.groupBy("match_id").agg(F.min(F.struct("date", "match_format", "venue")).alias("_m"))
    labelled = rows.join(match, "match_id").select("*", "_m.*").drop("_m").withColumns(P.batting_labels())
    order = ["date", "match_id", "innings"]
    features = P.with_venue_average(P.with_form(P.with_career_stats(labelled, order=order), order=order), order=order)
    return features.select(
        "match_id", "batter", "innings", "career_matches", "career_total_runs", "career_balls_faced", "career_runs_avg",
        "career_strike_rate", "career_boundary_rate", "career_50_rate", "career_quick_out_rate", "ema_form",
        "form_momentum", "recent_form_5", "consistency", "venue_avg_runs")


def request_attack_history(requests: DataFrame, clean: DataFrame) -> DataFrame:
    """Each roster member's record against the bowlers that the other side names.

    Deliveries are first summed per pair of batter and bowler, so the join to the
    rosters meets one row per pair.
    """
    met = clean.groupBy("batter", "bowler").agg(
        F.sum("runs_batter").alias("_runs"), F.count("*").alias("_balls"), F.count("player_out").alias("_outs"))
    members = roster_members(requests)
    other = members.select("request_id", (3 - F.col("side")).alias("side"), F.col("batter").alias("bowler"))
    pairs = members.join(other, ["request_id", "side"], "left").join(met, ["batter", "bowler"], "left")
    found = pairs.groupBy("request_id", "side", "batter").agg(
        F.count("_balls").alias("bowlers_met"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"opp_attack_hist_{name}")
          for c, name in (("_runs", "runs"), ("_balls", "balls"), ("_outs", "dismiss"))])
    return found.withColumn("opp_attack_hist_sr", ratio(F.col("opp_attack_hist_runs") * 100.0, "opp_attack_hist_balls"))


# Reference SQL (DuckDB) over the raw ``deliveries``, ``delivery_details`` and ``match_requests`` views.
def _window(player: str) -> str:
    return f"(PARTITION BY {player}, match_format ORDER BY date, match_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


BOWLER_CAREER_STATS_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}, {DETAILS_CTE},
per_match AS (
  SELECT match_id, date, match_format, bowler, count(*) AS b, sum(runs_total) AS r,
         count_if(coalesce(dismissal_kind IN {BOWLERS_WICKETS}, false)) AS w
  FROM clean LEFT JOIN details USING (match_id, innings, "over", ball) GROUP BY ALL),
career AS (
  SELECT match_id, date, match_format, bowler, (count(*) OVER prior)::INT AS career_matches,
         coalesce(sum(b) OVER prior, 0)::BIGINT AS career_balls, coalesce(sum(r) OVER prior, 0)::BIGINT AS career_runs,
         coalesce(sum(w) OVER prior, 0)::BIGINT AS career_wickets
  FROM per_match WINDOW prior AS {_window('bowler')})
SELECT *, coalesce(6.0::DOUBLE * career_runs / nullif(career_balls, 0), 0) AS economy,
       coalesce(career_balls::DOUBLE / nullif(career_wickets, 0), 0) AS strike_rate
FROM career"""

BATTER_PHASE_STRIKE_RATES_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
faced AS (SELECT DISTINCT match_id, date, match_format, batter FROM clean WHERE venue IS NOT NULL),
earlier AS (
  SELECT f.*, c."over" AS o, c.runs_batter AS r
  FROM faced f LEFT JOIN clean c ON c.batter = f.batter AND c.match_format = f.match_format AND c.venue IS NOT NULL
    AND (c.date, c.match_id) < (f.date, f.match_id))
SELECT match_id, date, match_format, batter,
       count_if(coalesce(o < 6, false))::BIGINT AS pp_balls, coalesce(100 * avg(r) FILTER (o < 6), 0) AS pp_sr,
       count_if(coalesce(o BETWEEN 6 AND 14, false))::BIGINT AS mo_balls, coalesce(100 * avg(r) FILTER (o BETWEEN 6 AND 14), 0) AS mo_sr,
       count_if(coalesce(o > 14, false))::BIGINT AS do_balls, coalesce(100 * avg(r) FILTER (o > 14), 0) AS do_sr
FROM earlier GROUP BY ALL"""

REQUEST_ATTACK_HISTORY_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
r AS (SELECT DISTINCT ON (request_id) * FROM match_requests),
sides AS (
  SELECT request_id, 1 AS side, t1_roster AS own, t2_roster AS other FROM r
  UNION ALL SELECT request_id, 2, t2_roster, t1_roster FROM r),
names AS (SELECT DISTINCT request_id, side, unnest(own) AS batter, other FROM sides)
SELECT request_id, side, n.batter, count(DISTINCT c.bowler) AS bowlers_met,
       coalesce(sum(c.runs_batter), 0)::BIGINT AS opp_attack_hist_runs, count(c.bowler) AS opp_attack_hist_balls,
       count(c.player_out) AS opp_attack_hist_dismiss,
       coalesce(100.0::DOUBLE * sum(c.runs_batter) / nullif(count(c.bowler), 0), 0) AS opp_attack_hist_sr
FROM names n LEFT JOIN clean c ON c.batter = n.batter AND list_contains(n.other, c.bowler)
WHERE n.batter IS NOT NULL GROUP BY ALL"""
