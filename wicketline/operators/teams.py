"""Team tables: win rates, head-to-head wins and the team vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketline.functions.columns import pair_key
from wicketline.operators.history import prior_totals


def team_appearances(headers: DataFrame) -> DataFrame:
    """One row per (match, team role): n1, n2 and win indicators per team."""
    return headers.select(
        "match_id", "date",
        F.explode(F.array(
            F.struct(F.col("team1").alias("team"), F.lit(1).alias("n1"), F.lit(0).alias("n2"),
                     F.lit(0).alias("wins")),
            F.struct(F.col("team2").alias("team"), F.lit(0).alias("n1"), F.lit(1).alias("n2"),
                     F.lit(0).alias("wins")),
            F.struct(F.col("winner").alias("team"), F.lit(0).alias("n1"), F.lit(0).alias("n2"),
                     F.lit(1).alias("wins")),
        )).alias("_r"),
    ).select("match_id", "date", "_r.*").where(F.col("team").isNotNull())


def _rate(wins: F.Column, n1: F.Column, n2: F.Column, default: float) -> F.Column:
    ok = (wins > 0) & (n1 > 0) & (n2 > 0)
    return F.when(ok, wins / (n1 + n2)).otherwise(F.lit(default))


def team_win_rates(headers: DataFrame, default: float = 0.5) -> DataFrame:
    """Wins / (matches as team1 + as team2), ``default`` if any count is 0."""
    agg = team_appearances(headers).groupBy("team").agg(
        F.sum("n1").alias("n1"), F.sum("n2").alias("n2"), F.sum("wins").alias("wins"))
    return agg.select("team", _rate(F.col("wins"), F.col("n1"), F.col("n2"), default)
                      .alias("win_rate"))


def head_to_head(headers: DataFrame) -> DataFrame:
    """Wins per unordered team pair and winner, all formats together."""
    a, b = pair_key("team1", "team2")
    return headers.groupBy(a.alias("team_a"), b.alias("team_b"), F.col("winner")).agg(
        F.count(F.lit(1)).alias("wins"))


def dense_codes(labels: DataFrame, label: str = "label") -> DataFrame:
    """0-based codes in ascending binary order for a column of distinct labels.

    The vocabulary is one row per distinct name (teams, venues, batters),
    bounded by the population of names, not by the number of deliveries,
    so a single ordered window over it is cheap.
    """
    w = Window.orderBy(label)
    return labels.select(label, (F.row_number().over(w) - 1).cast("int").alias("code"))


def team_universe(headers: DataFrame) -> DataFrame:
    """Distinct non-null team1, team2 and winner names with their codes."""
    names = headers.select(F.explode(F.array("team1", "team2", "winner")).alias("team")).where(
        F.col("team").isNotNull()).distinct()
    return dense_codes(names, "team")


def point_in_time_team_rates(headers: DataFrame, default: float = 0.5) -> DataFrame:
    """Team rates and head-to-head share from strictly earlier decided matches.

    Team histories use the skew-safe prefix scan keyed by team; pair
    histories are keyed by the unordered pair and count wins of each side.
    """
    app = team_appearances(headers)
    tp = prior_totals(app.groupBy("match_id", "date", "team").agg(
        F.sum("n1").alias("n1"), F.sum("n2").alias("n2"), F.sum("wins").alias("wins")),
        ["team"], ["n1", "n2", "wins"])
    rate = tp.select("match_id", "team", _rate(F.col("prior_wins"), F.col("prior_n1"),
                                               F.col("prior_n2"), default).alias("wr"))
    a, b = pair_key("team1", "team2")
    pairs = headers.select(
        "match_id", "date", a.alias("team_a"), b.alias("team_b"),
        F.coalesce((F.col("winner") == a).cast("int"), F.lit(0)).alias("a_wins"),
        F.coalesce((F.col("winner") == b).cast("int"), F.lit(0)).alias("b_wins"),
    )
    pp = prior_totals(pairs, ["team_a", "team_b"], ["a_wins", "b_wins"])
    h = headers.select("match_id", "team1", "team2")
    out = (
        h.join(rate.select("match_id", F.col("team").alias("team1"), F.col("wr").alias("t1_wr")),
               ["match_id", "team1"], "left")
        .join(rate.select("match_id", F.col("team").alias("team2"), F.col("wr").alias("t2_wr")),
              ["match_id", "team2"], "left")
        .join(pp.select("match_id", "team_a", "prior_a_wins", "prior_b_wins"), "match_id", "left")
    )
    w1 = F.when(F.col("team1") == F.col("team_a"), F.col("prior_a_wins")).otherwise(F.col("prior_b_wins"))
    w2 = F.when(F.col("team1") == F.col("team_a"), F.col("prior_b_wins")).otherwise(F.col("prior_a_wins"))
    share = F.when((w1 + w2) > 0, w1 / (w1 + w2)).otherwise(F.lit(default))
    return out.select(
        "match_id",
        F.coalesce(F.col("t1_wr"), F.lit(default)).alias("t1_wr"),
        F.coalesce(F.col("t2_wr"), F.lit(default)).alias("t2_wr"),
        F.coalesce(share, F.lit(default)).alias("t1_h2h_wr"),
    )


# Reference SQL (DuckDB) over the raw ``deliveries`` view.
def _team_sql(select: str) -> str:
    from wicketline.operators.matches import TEAM_RATES_CTE, _match_sql

    return _match_sql(select, (TEAM_RATES_CTE,))


TEAM_WIN_RATES_SQL = _team_sql("SELECT * FROM team_rates")
HEAD_TO_HEAD_SQL = _team_sql("SELECT * FROM h2h")
TEAM_UNIVERSE_SQL = _team_sql("""
SELECT team, (row_number() OVER (ORDER BY team) - 1)::INT AS code
FROM (SELECT DISTINCT team FROM appear WHERE team IS NOT NULL)""")

POINT_IN_TIME_TEAM_RATES_SQL = _team_sql("""
, prior AS (
  SELECT h.match_id, h.team1, h.team2,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND e.team1 = h.team1) AS a1,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND e.team2 = h.team1) AS a2,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND e.winner = h.team1) AS aw,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND e.team1 = h.team2) AS b1,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND e.team2 = h.team2) AS b2,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND e.winner = h.team2) AS bw,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND least(e.team1, e.team2) = least(h.team1, h.team2)
       AND greatest(e.team1, e.team2) = greatest(h.team1, h.team2) AND e.winner = h.team1) AS hw1,
    (SELECT count(*) FROM headers e WHERE (e.date, e.match_id) < (h.date, h.match_id)
       AND least(e.team1, e.team2) = least(h.team1, h.team2)
       AND greatest(e.team1, e.team2) = greatest(h.team1, h.team2) AND e.winner = h.team2) AS hw2
  FROM headers h)
SELECT match_id,
  CASE WHEN aw > 0 AND a1 > 0 AND a2 > 0 THEN aw / (a1 + a2) ELSE 0.5 END AS t1_wr,
  CASE WHEN bw > 0 AND b1 > 0 AND b2 > 0 THEN bw / (b1 + b2) ELSE 0.5 END AS t2_wr,
  CASE WHEN hw1 + hw2 > 0 THEN hw1 / (hw1 + hw2) ELSE 0.5 END AS t1_h2h_wr
FROM prior""")
