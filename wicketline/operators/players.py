"""Player-level operators: per-match totals and point-in-time history.

Every history feature describes a batter *before* a match: its window frame
ends one row before the current row, ordered by ``(date, match_id)`` with
``batting_team`` as a final tie-breaker so the order is total.

All batter windows are partitioned by a key that starts with ``batter``,
so one hash exchange on ``batter`` serves the format history, the venue
history and the snapshot.  A batter's history is bounded by a playing
career (at most one or two matches a day), so no window partition grows
with the size of the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wicketline.functions.columns import ema_frame_rows, is_odi, is_t20, ratio

PM_KEYS = ["match_id", "date", "match_format", "batter", "batting_team", "bowling_team", "venue"]
HISTORY_ORDER = ["date", "match_id", "batting_team"]
EMA_ALPHA = 0.3
MOMENTUM_FAST, MOMENTUM_SLOW = 0.5, 0.1
DEFAULT_POSITION = 7


def _history(*keys: str, order=HISTORY_ORDER) -> Window:
    return Window.partitionBy(*keys).orderBy(*order)


def _prior(*keys: str, order=HISTORY_ORDER) -> Window:
    return _history(*keys, order=order).rowsBetween(Window.unboundedPreceding, -1)


def _last(n: int, *keys: str, order=HISTORY_ORDER) -> Window:
    return _history(*keys, order=order).rowsBetween(-n, -1)


def batting_labels(milestone: int = 50) -> dict[str, Column]:
    """Labels of a match's totals; ``quick_out`` needs no dismissal."""
    return {
        "scored_50": (F.col("runs_scored") >= milestone).cast("int"),
        "quick_out": ((F.col("runs_scored") < 10) & (F.col("balls_faced") <= 10)).cast("int"),
    }


def player_match_totals(clean: DataFrame, milestone: int = 50) -> DataFrame:
    """Each batter's runs, balls and boundaries per match with labels.

    All innings of a match are summed, so a batter who bats twice has one
    row.  ``quick_out`` needs no dismissal: under 10 runs from at most 10
    balls.  Rows with a null venue or batter are left out.
    """
    rows = clean.where(F.col("venue").isNotNull() & F.col("batter").isNotNull())
    pm = rows.groupBy(*PM_KEYS).agg(
        F.sum("runs_batter").cast("long").alias("runs_scored"),
        F.count(F.lit(1)).alias("balls_faced"),
        F.count_if(F.col("runs_batter").isin(4, 6)).alias("boundaries"),
    )
    return pm.select(
        *PM_KEYS, "runs_scored", "balls_faced", "boundaries",
        *[label.alias(name) for name, label in batting_labels(milestone).items()],
        is_t20("match_format").alias("is_t20"),
        is_odi("match_format").alias("is_odi"),
    )


def innings_positions(clean: DataFrame) -> DataFrame:
    """Position of each batter in each innings, from the over first faced.

    Batters are numbered from 1 by (first over, name); two batters first
    seen in the same over keep alphabetical order.
    """
    first = clean.where(F.col("batter").isNotNull()).groupBy("match_id", "innings", "batter").agg(
        F.min("over").alias("_first_over")
    )
    w = Window.partitionBy("match_id", "innings").orderBy("_first_over", "batter")
    return first.select(
        "match_id", "innings", "batter",
        F.row_number().over(w).cast("int").alias("batting_position"),
    )


def batting_order(clean: DataFrame) -> DataFrame:
    """One position per (match_id, batter): the one from the lowest innings."""
    pos = innings_positions(clean)
    return pos.groupBy("match_id", "batter").agg(
        F.min_by("batting_position", "innings").alias("batting_position")
    )


def matchup_history(clean: DataFrame) -> DataFrame:
    """Batter-versus-bowler totals per match and of all earlier meetings.

    A dismissal is any delivery with a ``player_out``, charged to the
    striker whoever was out.  History spans all formats.
    """
    per_match = clean.where(F.col("batter").isNotNull() & F.col("bowler").isNotNull()).groupBy(
        "match_id", "date", "batter", "bowler"
    ).agg(
        F.sum("runs_batter").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count("player_out").alias("dismissals"),
    )
    prior = _prior("batter", "bowler", order=["date", "match_id"])
    return per_match.select(
        "*",
        *[
            F.coalesce(F.sum(c).over(prior), F.lit(0)).cast("long").alias(f"hist_{n}")
            for c, n in (("runs", "runs"), ("balls", "balls"), ("dismissals", "dismiss"))
        ],
    )


def attack_history(matchups: DataFrame) -> DataFrame:
    """A batter's earlier record against the bowlers faced in each match."""
    agg = matchups.groupBy("match_id", "batter").agg(
        F.sum("hist_runs").cast("long").alias("opp_attack_hist_runs"),
        F.sum("hist_balls").cast("long").alias("opp_attack_hist_balls"),
        F.sum("hist_dismiss").cast("long").alias("opp_attack_hist_dismiss"),
    )
    return agg.withColumn(
        "opp_attack_hist_sr",
        ratio(F.col("opp_attack_hist_runs") * 100.0, "opp_attack_hist_balls"),
    )


def with_career_stats(pm: DataFrame, keys=("batter", "match_format"), order=HISTORY_ORDER) -> DataFrame:
    """Prior career figures per batter and format; 0 without history."""
    prior, hist = _prior(*keys, order=order), _history(*keys, order=order)

    def psum(c: str) -> Column:
        return F.coalesce(F.sum(c).over(prior), F.lit(0)).cast("long")

    def pavg(c: str) -> Column:
        return F.coalesce(F.avg(c).over(prior), F.lit(0.0))

    out = pm.select(
        "*",
        (F.row_number().over(hist) - 1).cast("int").alias("career_matches"),
        psum("runs_scored").alias("career_total_runs"),
        psum("balls_faced").alias("career_balls_faced"),
        psum("boundaries").alias("_career_boundaries"),
        pavg("runs_scored").alias("career_runs_avg"),
        pavg("scored_50").alias("career_50_rate"),
        pavg("quick_out").alias("career_quick_out_rate"),
    )
    return out.withColumns({
        "career_strike_rate": ratio(F.col("career_total_runs") * 100.0, "career_balls_faced"),
        "career_boundary_rate": ratio("_career_boundaries", "career_balls_faced"),
    }).drop("_career_boundaries")


def with_prior_emas(pm: DataFrame, alphas: dict[str, float], keys=("batter", "match_format"),
                    order=HISTORY_ORDER) -> DataFrame:
    """Adjusted exponential means of all earlier scores: a column for each alpha; 0 without a score.

    A score's weight depends on its place in the career, so one running sum serves all
    rows, however long the career.  Such weights would overflow in the end; they start
    again in every block, which is so long that only the block before still counts.
    """
    size = ema_frame_rows(min(alphas.values()))
    # Sums hold differences from the first score, so that a career of equal scores has exactly that mean.
    first = F.first("runs_scored", ignorenulls=True).over(
        _history(*keys, order=order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = pm.withColumns({"_n": F.count("runs_scored").over(_prior(*keys, order=order)), "_first": first})
    out = out.withColumns({"_block": F.floor(F.col("_n") / size), "_at": F.col("_n") % size})
    in_block, before = _prior(*keys, "_block", order=order), _prior(*keys, order=order)
    score = {c: (F.col("runs_scored") - F.col("_first")) * F.pow(F.lit(1.0 - a), -F.col("_at")) for c, a in alphas.items()}
    out = out.withColumns({f"_sum_{c}": F.coalesce(F.sum(x).over(in_block), F.lit(0.0)) for c, x in score.items()})
    ends = F.col("_at") == size - 1
    out = out.withColumns({
        f"_last_{c}": F.coalesce(F.last(F.when(ends, F.col(f"_sum_{c}") + x), ignorenulls=True).over(before), F.lit(0.0))
        for c, x in score.items()})

    def mean(c: str, keep: float) -> Column:
        total = (F.col(f"_sum_{c}") * F.pow(F.lit(keep), F.col("_at") - 1)
                 + F.col(f"_last_{c}") * F.pow(F.lit(keep), F.col("_at") + (size - 1)))
        weights = (1.0 - F.pow(F.lit(keep), F.col("_n"))) / (1.0 - keep)
        return F.when(F.col("_n") > 0, F.col("_first") + total / weights).otherwise(F.lit(0.0))

    return out.select(*pm.columns, *[mean(c, 1.0 - a).alias(c) for c, a in alphas.items()])


def with_form(pm: DataFrame, keys=("batter", "match_format"), recent_n: int = 5,
              consistency_n: int = 10, min_periods: int = 3, order=HISTORY_ORDER) -> DataFrame:
    """Exponential form, momentum, recent form and consistency before each match."""
    recent = _last(recent_n, *keys, order=order)
    last10 = _last(consistency_n, *keys, order=order)
    out = pm.select(
        "*",
        F.coalesce(F.avg("runs_scored").over(recent), F.lit(0.0)).alias("recent_form_5"),
        F.count("runs_scored").over(last10).alias("_c10"),
        F.avg("runs_scored").over(last10).alias("_m10"),
        F.stddev_samp("runs_scored").over(last10).alias("_s10"),
    )
    out = with_prior_emas(out, {"ema_form": EMA_ALPHA, "_fast": MOMENTUM_FAST, "_slow": MOMENTUM_SLOW}, keys, order)
    return out.select(
        *[c for c in out.columns if not c.startswith("_") and c != "ema_form"],
        "ema_form",
        (F.col("_fast") - F.col("_slow")).alias("form_momentum"),
        F.when(F.col("_c10") < min_periods, F.lit(1.0 / 31.0))
        .when(F.col("_m10") == 0, F.lit(1.0 / 3.0))
        .otherwise(1.0 / (1.0 + F.col("_s10") / F.col("_m10")))
        .alias("consistency"),
    )


def with_venue_average(pm: DataFrame, order=HISTORY_ORDER) -> DataFrame:
    """A batter's mean earlier score at the venue, all formats; 0 with none."""
    prior = _prior("batter", "venue", order=order)
    return pm.withColumn(
        "venue_avg_runs", F.coalesce(F.avg("runs_scored").over(prior), F.lit(0.0))
    )


PLAYER_FEATURE_COLUMNS = [
    "match_id", "date", "match_format", "batter", "batting_team", "bowling_team", "venue",
    "runs_scored", "balls_faced", "boundaries", "batting_position", "career_runs_avg",
    "career_balls_faced", "career_total_runs", "career_strike_rate", "career_matches",
    "ema_form", "recent_form_5", "form_momentum", "consistency", "scored_50", "career_50_rate",
    "career_boundary_rate", "quick_out", "career_quick_out_rate", "venue_avg_runs", "is_t20",
    "is_odi", "opp_attack_hist_runs", "opp_attack_hist_balls", "opp_attack_hist_dismiss",
    "opp_attack_hist_sr",
]


def player_features(clean: DataFrame, milestone: int = 50, order: DataFrame | None = None) -> DataFrame:
    """The 32-column point-in-time player table, one row per player-match.

    ``order`` gives the batting positions where ``clean`` lacks the other batters.

    Histories come from windows over the per-match totals, so the table is
    built with one exchange on ``batter`` (format and venue histories share
    it) plus the per-match joins of batting order and attack history.
    """
    pm = player_match_totals(clean, milestone).repartition("batter")
    feats = with_venue_average(with_form(with_career_stats(pm)))
    order = batting_order(clean) if order is None else order
    attack = attack_history(matchup_history(clean))
    joined = (
        feats.join(order, ["match_id", "batter"], "left")
        .join(attack, ["match_id", "batter"], "left")
        .fillna({"batting_position": DEFAULT_POSITION})
        .fillna(0, subset=["opp_attack_hist_runs", "opp_attack_hist_balls",
                           "opp_attack_hist_dismiss"])
        .fillna(0.0, subset=["opp_attack_hist_sr"])
    )
    return joined.select(*PLAYER_FEATURE_COLUMNS)


SNAPSHOT_COLUMNS = [
    "batter", "match_id", "date", "match_format", "batting_team", "career_runs_avg",
    "career_strike_rate", "career_matches", "ema_form", "recent_form_5", "form_momentum",
    "consistency", "batting_position", "venue_avg_runs", "career_50_rate",
    "career_boundary_rate", "career_quick_out_rate", "opp_attack_hist_dismiss",
    "opp_attack_hist_sr", "opp_attack_hist_runs",
]


def player_snapshot(features: DataFrame) -> DataFrame:
    """Each batter's latest feature row, whatever its format.

    A grouped ``max_by`` combines map-side, so a batter with a huge history
    still reduces to one small row per task before the shuffle.
    """
    rest = [c for c in SNAPSHOT_COLUMNS if c != "batter"]
    latest = features.groupBy("batter").agg(
        F.max_by(F.struct(*rest), F.struct(*HISTORY_ORDER)).alias("_row")
    )
    return latest.select("batter", *[F.col(f"_row.{c}").alias(c) for c in rest])


def per_innings_player_rows(clean: DataFrame) -> DataFrame:
    """One row per innings batted, each carrying the whole match's totals."""
    rows = clean.where(F.col("venue").isNotNull() & F.col("batter").isNotNull())
    totals = rows.groupBy("match_id", "batter").agg(
        F.sum("runs_batter").cast("long").alias("runs_scored"),
        F.count(F.lit(1)).alias("balls_faced"),
        F.count_if(F.col("runs_batter").isin(4, 6)).alias("boundaries"),
    )
    innings = rows.select("match_id", "batter", "innings").distinct()
    pos = innings_positions(clean)
    return innings.join(totals, ["match_id", "batter"]).join(
        pos, ["match_id", "innings", "batter"], "left"
    ).select("match_id", "batter", "innings", "runs_scored", "balls_faced", "boundaries",
             "batting_position")


def roster_strength(features: DataFrame) -> DataFrame:
    """Strength of each side's batters in a match from their pre-match features."""
    return features.groupBy("match_id", "batting_team").agg(
        F.sum("career_runs_avg").alias("career"),
        F.sum("ema_form").alias("form"),
        F.sum("form_momentum").alias("momentum"),
        F.sum("career_matches").cast("long").alias("exp"),
        F.avg("career_strike_rate").alias("sr"),
        F.avg("consistency").alias("consistency"),
        F.avg("career_50_rate").alias("rate_50"),
    )


# Reference SQL (DuckDB) over the raw ``deliveries`` view; each query
# starts from the clean-table CTE of the cleaning module.
def _w(keys: str, frame: str = "", order: str = "date, match_id, batting_team") -> str:
    return f"(PARTITION BY {keys} ORDER BY {order} {frame})"


_PRIOR = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

PLAYER_MATCH_TOTALS_CTE = """pm AS (
  SELECT *, (runs_scored >= 50)::INT AS scored_50,
         (runs_scored < 10 AND balls_faced <= 10)::INT AS quick_out,
         (contains(match_format, 'T20') OR contains(match_format, 'IPL'))::INT AS is_t20,
         contains(match_format, 'ODI')::INT AS is_odi
  FROM (
    SELECT match_id, date, match_format, batter, batting_team, bowling_team, venue,
           sum(runs_batter)::BIGINT AS runs_scored, count(*)::BIGINT AS balls_faced,
           count_if(runs_batter IN (4, 6))::BIGINT AS boundaries
    FROM clean WHERE venue IS NOT NULL AND batter IS NOT NULL
    GROUP BY ALL))"""

BATTING_ORDER_CTE = """positions AS (
  SELECT match_id, innings, batter,
         row_number() OVER (PARTITION BY match_id, innings ORDER BY first_over, batter)::INT
           AS batting_position
  FROM (SELECT match_id, innings, batter, min("over") AS first_over
        FROM clean GROUP BY ALL)),
batting_order AS (
  SELECT match_id, batter, arg_min(batting_position, innings) AS batting_position
  FROM positions GROUP BY ALL)"""

MATCHUP_CTE = f"""matchups AS (
  SELECT *,
    coalesce(sum(runs) OVER {_w('batter, bowler', _PRIOR, 'date, match_id')}, 0)::BIGINT AS hist_runs,
    coalesce(sum(balls) OVER {_w('batter, bowler', _PRIOR, 'date, match_id')}, 0)::BIGINT AS hist_balls,
    coalesce(sum(dismissals) OVER {_w('batter, bowler', _PRIOR, 'date, match_id')}, 0)::BIGINT AS hist_dismiss
  FROM (
    SELECT match_id, date, batter, bowler, sum(runs_batter)::BIGINT AS runs,
           count(*)::BIGINT AS balls, count(player_out)::BIGINT AS dismissals
    FROM clean GROUP BY ALL)),
attack AS (
  SELECT match_id, batter, sum(hist_runs)::BIGINT AS opp_attack_hist_runs,
         sum(hist_balls)::BIGINT AS opp_attack_hist_balls,
         sum(hist_dismiss)::BIGINT AS opp_attack_hist_dismiss,
         CASE WHEN sum(hist_balls) > 0 THEN 100.0 * sum(hist_runs) / sum(hist_balls) ELSE 0 END
           AS opp_attack_hist_sr
  FROM matchups GROUP BY ALL)"""

_BF = "batter, match_format"
CAREER_CTE = f"""career AS (
  SELECT *,
    CASE WHEN career_balls_faced > 0 THEN 100.0 * career_total_runs / career_balls_faced ELSE 0 END
      AS career_strike_rate,
    CASE WHEN career_balls_faced > 0 THEN prior_bounds / career_balls_faced ELSE 0 END
      AS career_boundary_rate
  FROM (
    SELECT *,
      (row_number() OVER {_w(_BF)} - 1)::INT AS career_matches,
      coalesce(sum(runs_scored) OVER {_w(_BF, _PRIOR)}, 0)::BIGINT AS career_total_runs,
      coalesce(sum(balls_faced) OVER {_w(_BF, _PRIOR)}, 0)::BIGINT AS career_balls_faced,
      coalesce(sum(boundaries) OVER {_w(_BF, _PRIOR)}, 0)::DOUBLE AS prior_bounds,
      coalesce(avg(runs_scored) OVER {_w(_BF, _PRIOR)}, 0) AS career_runs_avg,
      coalesce(avg(scored_50) OVER {_w(_BF, _PRIOR)}, 0) AS career_50_rate,
      coalesce(avg(quick_out) OVER {_w(_BF, _PRIOR)}, 0) AS career_quick_out_rate,
      list(runs_scored::DOUBLE) OVER {_w(_BF, 'ROWS BETWEEN 350 PRECEDING AND 1 PRECEDING')} AS hist,
      coalesce(avg(runs_scored) OVER {_w(_BF, 'ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING')}, 0)
        AS recent_form_5,
      count(runs_scored) OVER {_w(_BF, 'ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING')} AS c10,
      avg(runs_scored) OVER {_w(_BF, 'ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING')} AS m10,
      stddev_samp(runs_scored) OVER {_w(_BF, 'ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING')} AS s10,
      coalesce(avg(runs_scored) OVER {_w('batter, venue', _PRIOR)}, 0) AS venue_avg_runs
    FROM pm))"""


def _ema_sql(alpha: float) -> str:
    r = 1.0 - alpha
    return (
        f"coalesce(list_sum(list_transform(hist, lambda x, i: x * pow({r}, len(hist) - i))) / "
        f"nullif(list_sum(list_transform(hist, lambda x, i: pow({r}, len(hist) - i))), 0), 0)"
    )


FORM_CTE = f"""form AS (
  SELECT *, {_ema_sql(0.3)} AS ema_form,
         {_ema_sql(0.5)} - {_ema_sql(0.1)} AS form_momentum,
         CASE WHEN c10 < 3 THEN 1.0 / 31 WHEN m10 = 0 THEN 1.0 / 3 ELSE 1.0 / (1 + s10 / m10) END
           AS consistency
  FROM career)"""


def _player_sql(select: str, extra_ctes: tuple[str, ...] = ()) -> str:
    from wicketline.operators.clean import CLEAN_DELIVERIES_CTE

    ctes = ",\n".join((CLEAN_DELIVERIES_CTE, PLAYER_MATCH_TOTALS_CTE) + extra_ctes)
    return f"WITH {ctes}\n{select}"


PLAYER_MATCH_TOTALS_SQL = _player_sql("SELECT * FROM pm")
BATTING_ORDER_SQL = _player_sql("SELECT * FROM batting_order", (BATTING_ORDER_CTE,))
MATCHUP_HISTORY_SQL = _player_sql("SELECT * FROM matchups", (MATCHUP_CTE,))
ATTACK_HISTORY_SQL = _player_sql("SELECT * FROM attack", (MATCHUP_CTE,))
BATTER_CAREER_STATS_SQL = _player_sql(
    """SELECT match_id, batter, match_format, career_matches, career_total_runs,
       career_balls_faced, career_runs_avg, career_strike_rate, career_boundary_rate,
       career_50_rate, career_quick_out_rate FROM career""", (CAREER_CTE,))
EMA_FORM_SQL = _player_sql(
    "SELECT match_id, batter, match_format, ema_form FROM form", (CAREER_CTE, FORM_CTE))
FORM_MOMENTUM_SQL = _player_sql(
    "SELECT match_id, batter, match_format, form_momentum FROM form", (CAREER_CTE, FORM_CTE))
RECENT_FORM_SQL = _player_sql(
    "SELECT match_id, batter, match_format, recent_form_5 FROM career", (CAREER_CTE,))
BATTING_CONSISTENCY_SQL = _player_sql(
    "SELECT match_id, batter, match_format, consistency FROM form", (CAREER_CTE, FORM_CTE))
BATTER_VENUE_AVERAGE_SQL = _player_sql(
    "SELECT match_id, batter, match_format, venue_avg_runs FROM career", (CAREER_CTE,))

PLAYER_FEATURES_CTES = (BATTING_ORDER_CTE, MATCHUP_CTE, CAREER_CTE, FORM_CTE, """features AS (
  SELECT f.match_id, f.date, f.match_format, f.batter, f.batting_team, f.bowling_team, f.venue,
    f.runs_scored, f.balls_faced, f.boundaries, coalesce(o.batting_position, 7) AS batting_position,
    f.career_runs_avg, f.career_balls_faced, f.career_total_runs, f.career_strike_rate,
    f.career_matches, f.ema_form, f.recent_form_5, f.form_momentum, f.consistency, f.scored_50,
    f.career_50_rate, f.career_boundary_rate, f.quick_out, f.career_quick_out_rate,
    f.venue_avg_runs, f.is_t20, f.is_odi,
    coalesce(a.opp_attack_hist_runs, 0)::BIGINT AS opp_attack_hist_runs,
    coalesce(a.opp_attack_hist_balls, 0)::BIGINT AS opp_attack_hist_balls,
    coalesce(a.opp_attack_hist_dismiss, 0)::BIGINT AS opp_attack_hist_dismiss,
    coalesce(a.opp_attack_hist_sr, 0) AS opp_attack_hist_sr
  FROM form f
  LEFT JOIN batting_order o USING (match_id, batter)
  LEFT JOIN attack a USING (match_id, batter))""")

BUILD_PLAYER_FEATURES_SQL = _player_sql("SELECT * FROM features", PLAYER_FEATURES_CTES)

SNAPSHOT_CTE = """snapshot AS (
  SELECT batter, match_id, date, match_format, batting_team, career_runs_avg,
         career_strike_rate, career_matches, ema_form, recent_form_5, form_momentum,
         consistency, batting_position, venue_avg_runs, career_50_rate, career_boundary_rate,
         career_quick_out_rate, opp_attack_hist_dismiss, opp_attack_hist_sr, opp_attack_hist_runs
  FROM (SELECT *, row_number() OVER (
          PARTITION BY batter ORDER BY date DESC, match_id DESC, batting_team DESC) AS rn
        FROM features) WHERE rn = 1)"""

PLAYER_SNAPSHOT_SQL = _player_sql("SELECT * FROM snapshot", PLAYER_FEATURES_CTES + (SNAPSHOT_CTE,))

ROSTER_STRENGTH_SQL = _player_sql(
    """SELECT match_id, batting_team, sum(career_runs_avg) AS career, sum(ema_form) AS form,
       sum(form_momentum) AS momentum, sum(career_matches)::BIGINT AS exp,
       avg(career_strike_rate) AS sr, avg(consistency) AS consistency,
       avg(career_50_rate) AS rate_50
       FROM features GROUP BY ALL""", PLAYER_FEATURES_CTES)

PER_INNINGS_PLAYER_ROWS_SQL = _player_sql(
    """SELECT i.match_id, i.batter, i.innings, t.runs_scored, t.balls_faced, t.boundaries,
              p.batting_position
       FROM (SELECT DISTINCT match_id, batter, innings FROM clean
             WHERE venue IS NOT NULL AND batter IS NOT NULL) i
       JOIN (SELECT match_id, batter, sum(runs_batter)::BIGINT AS runs_scored,
                    count(*)::BIGINT AS balls_faced,
                    count_if(runs_batter IN (4, 6))::BIGINT AS boundaries
             FROM clean WHERE venue IS NOT NULL AND batter IS NOT NULL GROUP BY ALL) t
         USING (match_id, batter)
       LEFT JOIN positions p USING (match_id, innings, batter)""", (BATTING_ORDER_CTE,))
