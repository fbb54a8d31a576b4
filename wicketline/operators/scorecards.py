"""What happened in each innings: scorecards, partnerships and how projections held up.

All groups here are single innings, so no task gathers more than one match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketline.functions.columns import is_odi, is_t20
from wicketline.operators.clean import CLEAN_DELIVERIES_CTE
from wicketline.sources.schemas import DELIVERY_KEY


def distinct_details(details: DataFrame) -> DataFrame:
    """Details that were sent twice count once.

    They grow with the deliveries, and their files are a small part of their size in
    memory.  The hint keeps joins from broadcasting them because the files look small.
    """
    return details.dropDuplicates(DELIVERY_KEY).hint("merge")


def batting_scorecards(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Runs, balls, fours, sixes and dismissal of everyone who was at the crease or out.

    A delivery is unfolded into one row for each role, so that one aggregation per
    (match, innings, name) serves strikers, non-strikers and dismissed players.
    """
    balls = clean.join(distinct_details(details), DELIVERY_KEY, "left")
    roles = balls.select(*DELIVERY_KEY, "bowler", "runs_batter", "dismissal_kind", F.explode(F.array(*[
        F.struct(F.col(c).alias("batter"), F.lit(c).alias("role")) for c in ("batter", "non_striker", "player_out")
    ])).alias("_r")).select("*", "_r.*").where(F.col("batter").isNotNull())
    facing, out = F.col("role") == "batter", F.col("role") == "player_out"
    card = roles.groupBy("match_id", "innings", "batter").agg(
        F.coalesce(F.sum(F.when(facing, F.col("runs_batter"))), F.lit(0)).cast("long").alias("runs"),
        F.count_if(facing).alias("balls"),
        F.count_if(facing & (F.col("runs_batter") == 4)).alias("fours"),
        F.count_if(facing & (F.col("runs_batter") == 6)).alias("sixes"),
        F.max(F.when(out, F.struct("over", "ball", F.coalesce("dismissal_kind", F.lit("unknown")).alias("kind"), "bowler"))).alias("_out"),
    )
    return card.select("match_id", "innings", "batter", "runs", "balls", "fours", "sixes",
                       F.coalesce("_out.kind", F.lit("not out")).alias("how_out"), F.col("_out.bowler").alias("out_bowler"))


def batting_partnerships(clean: DataFrame, details: DataFrame) -> DataFrame:
    """Runs and balls of each pair of batters, for each wicket they batted for."""
    before = Window.partitionBy("match_id", "innings").orderBy("over", "ball").rowsBetween(Window.unboundedPreceding, -1)
    balls = clean.withColumn("wicket", (F.count("player_out").over(before) + 1).cast("int"))
    pairs = balls.join(distinct_details(details).select(*DELIVERY_KEY, "non_striker"), DELIVERY_KEY)
    return pairs.groupBy("match_id", "innings", "wicket", F.least("batter", "non_striker").alias("player1"),
                         F.greatest("batter", "non_striker").alias("player2")).agg(
        F.sum("runs_total").cast("long").alias("runs"), F.count("*").alias("balls"),
        F.max(F.col("player_out").isNotNull().cast("int")).alias("broken"))


def projection_backtest(clean: DataFrame) -> DataFrame:
    """By format and overs bowled, how far the live projection was off the final first-innings total."""
    first = clean.where((F.col("innings") == 1) & ((is_t20("match_format") == 1) | (is_odi("match_format") == 1)))
    overs = first.groupBy("match_id", "match_format", "over").agg(F.sum("runs_total").alias("_runs"))
    innings = Window.partitionBy("match_id", "match_format")
    so_far = F.sum("_runs").over(innings.orderBy("over"))
    at = overs.select("match_format", (F.col("over") + 1).alias("overs"), so_far.alias("_so_far"), F.sum("_runs").over(innings).alias("_final"))
    error = F.expr("_so_far * if(overs > 20, 50, 20) div overs - _final")
    return at.withColumn("_error", error).groupBy("match_format", "overs").agg(
        F.count("*").alias("innings"), F.avg("_error").alias("mean_error"), F.avg(F.abs("_error")).alias("mean_abs_error"))


# Reference SQL (DuckDB) over the raw ``deliveries`` and ``delivery_details`` views.
DETAILS_CTE = 'details AS (SELECT DISTINCT match_id, innings, "over", ball, non_striker, dismissal_kind FROM delivery_details)'

BATTING_SCORECARDS_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}, {DETAILS_CTE},
balls AS (SELECT * FROM clean LEFT JOIN details USING (match_id, innings, "over", ball)),
names AS (
  SELECT match_id, innings, batter FROM balls UNION SELECT match_id, innings, non_striker FROM balls
  UNION SELECT match_id, innings, player_out FROM balls),
faced AS (
  SELECT match_id, innings, batter, sum(runs_batter)::BIGINT AS runs, count(*) AS balls,
         count_if(runs_batter = 4)::BIGINT AS fours, count_if(runs_batter = 6)::BIGINT AS sixes
  FROM balls GROUP BY ALL),
outs AS (
  SELECT match_id, innings, player_out AS batter, coalesce(dismissal_kind, 'unknown') AS how_out, bowler AS out_bowler
  FROM balls WHERE player_out IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, innings, player_out ORDER BY "over" DESC, ball DESC) = 1)
SELECT match_id, innings, batter, coalesce(runs, 0) AS runs, coalesce(balls, 0) AS balls, coalesce(fours, 0) AS fours,
       coalesce(sixes, 0) AS sixes, coalesce(how_out, 'not out') AS how_out, out_bowler
FROM names LEFT JOIN faced USING (match_id, innings, batter) LEFT JOIN outs USING (match_id, innings, batter)
WHERE batter IS NOT NULL"""

BATTING_PARTNERSHIPS_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE}, {DETAILS_CTE},
balls AS (
  SELECT *, 1 + count(player_out) OVER (PARTITION BY match_id, innings ORDER BY "over", ball
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wicket
  FROM clean)
SELECT match_id, innings, wicket::INT AS wicket, least(batter, non_striker) AS player1, greatest(batter, non_striker) AS player2,
       sum(runs_total)::BIGINT AS runs, count(*) AS balls, max((player_out IS NOT NULL)::INT) AS broken
FROM balls JOIN details USING (match_id, innings, "over", ball) GROUP BY ALL"""

PROJECTION_BACKTEST_SQL = f"""
WITH {CLEAN_DELIVERIES_CTE},
first AS (
  SELECT * FROM clean WHERE innings = 1
    AND (contains(match_format, 'T20') OR contains(match_format, 'IPL') OR contains(match_format, 'ODI'))),
counted AS (SELECT DISTINCT match_id, match_format, "over" + 1 AS overs FROM first),
errors AS (
  SELECT c.match_format, c.overs,
         sum(runs_total) FILTER (f."over" < c.overs) * (CASE WHEN c.overs > 20 THEN 50 ELSE 20 END) // c.overs
           - sum(runs_total) AS error
  FROM counted c JOIN first f USING (match_id, match_format) GROUP BY c.match_id, c.match_format, c.overs)
SELECT match_format, overs, count(*) AS innings, avg(error) AS mean_error, avg(abs(error)) AS mean_abs_error
FROM errors GROUP BY match_format, overs"""
