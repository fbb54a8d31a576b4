"""Venue lookup tables: par, phase profile, toss and chase rates.

All are grouped aggregates over decided matches.  Spark combines them
map-side, so the venue that hosts a tenth of all matches costs one partial
row per map task.  The tables themselves have one row per venue (and
format flags) and are small enough to broadcast into scoring joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.operators.history import prior_totals
from wicketline.operators.matches import PHASES, headers_with_innings

VF = ["venue", "is_t20", "is_odi"]


def venue_par(headers: DataFrame, figures: DataFrame) -> DataFrame:
    """Mean first-innings total of decided matches per venue and format flags."""
    hm = headers_with_innings(headers, figures.select("match_id", "fi_runs"))
    return hm.where(F.col("venue").isNotNull()).groupBy(*VF).agg(
        F.avg("fi_runs").alias("venue_avg_first_innings")
    )


def venue_phase_profile(headers: DataFrame, figures: DataFrame) -> DataFrame:
    """Means of per-match phase figures and shares; unplayed phases count as 0."""
    cols = [f"{p}_{m}" for p in PHASES for m in ("runs", "wkts", "rr")] + ["boundary_pct", "dot_pct"]
    hm = headers_with_innings(headers, figures.select("match_id", *cols))
    return hm.where(F.col("venue").isNotNull()).groupBy(*VF).agg(
        *[F.avg(c).alias(f"v_{c}") for c in cols]
    )


def venue_toss_rate(headers: DataFrame) -> DataFrame:
    """Share of decided matches at each venue won by the toss winner."""
    return headers.where(F.col("venue").isNotNull()).groupBy("venue").agg(
        F.avg("toss_won_match").alias("venue_toss_win_rate_final")
    )


def venue_chase_rate(headers: DataFrame) -> DataFrame:
    """Share of decided matches at each venue won by the side batting second."""
    return headers.where(F.col("venue").isNotNull()).groupBy("venue").agg(
        F.avg("chased_won").alias("venue_chase_win_rate_final")
    )


def venue_prior_rates(headers: DataFrame, default: float = 0.5) -> DataFrame:
    """The venue's toss-winner and chasing shares over strictly earlier matches.

    Uses the skew-safe two-level prefix scan, since one venue can hold a
    large share of all matches.
    """
    h = headers.where(F.col("venue").isNotNull()).select(
        "match_id", "date", "venue", "toss_won_match", "chased_won")
    p = prior_totals(h, ["venue"], ["toss_won_match", "chased_won"])
    share = lambda c: F.when(F.col("prior_n") > 0, F.col(f"prior_{c}") / F.col("prior_n")).otherwise(
        F.lit(default))
    return p.select(
        "match_id",
        share("toss_won_match").alias("venue_toss_wr"),
        share("chased_won").alias("venue_chase_wr"),
    )


def venue_report(headers: DataFrame, par: DataFrame, profile: DataFrame,
                 toss: DataFrame, chase: DataFrame) -> DataFrame:
    """One row per par row with match count, phase rates and toss and chase rates."""
    counts = headers.where(F.col("venue").isNotNull()).groupBy(*VF).agg(
        F.count(F.lit(1)).alias("matches"))
    out = (
        par.join(counts, VF, "left")
        .join(profile, VF, "left")
        .join(toss, "venue", "left")
        .join(chase, "venue", "left")
    )
    return out.select(
        *VF, F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
        F.col("venue_avg_first_innings").alias("par"),
        F.col("v_pp_rr").alias("pp_rr"), F.col("v_mo_rr").alias("mo_rr"),
        F.col("v_do_rr").alias("do_rr"), F.col("v_boundary_pct").alias("boundary_pct"),
        F.col("v_dot_pct").alias("dot_pct"),
        F.col("venue_toss_win_rate_final").alias("toss_rate"),
        F.col("venue_chase_win_rate_final").alias("chase_rate"),
    )


# Reference SQL (DuckDB) over the raw ``deliveries`` view.
def _venue_sql(select: str, extra: tuple[str, ...] = ()) -> str:
    from wicketline.operators.matches import _match_sql

    return _match_sql(select, extra)


VENUE_PAR_SQL = """
SELECT venue, is_t20, is_odi, avg(fi_runs) AS venue_avg_first_innings
FROM hm WHERE venue IS NOT NULL GROUP BY ALL"""
VENUE_PAR_SQL = _venue_sql(VENUE_PAR_SQL)

_PHASE_MEANS = ", ".join(
    f"avg({p}_{m}) AS v_{p}_{m}" for p in ("pp", "mo", "do") for m in ("runs", "wkts", "rr"))
VENUE_PHASE_PROFILE_SQL = _venue_sql(f"""
SELECT venue, is_t20, is_odi, {_PHASE_MEANS}, avg(boundary_pct) AS v_boundary_pct,
       avg(dot_pct) AS v_dot_pct
FROM hm WHERE venue IS NOT NULL GROUP BY ALL""")

VENUE_TOSS_RATE_SQL = _venue_sql("""
SELECT venue, avg(toss_won_match) AS venue_toss_win_rate_final
FROM headers WHERE venue IS NOT NULL GROUP BY venue""")

VENUE_CHASE_RATE_SQL = _venue_sql("""
SELECT venue, avg(chased_won) AS venue_chase_win_rate_final
FROM headers WHERE venue IS NOT NULL GROUP BY venue""")

VENUE_PRIOR_RATES_SQL = _venue_sql("""
SELECT match_id,
  coalesce(avg(toss_won_match) OVER w, 0.5) AS venue_toss_wr,
  coalesce(avg(chased_won) OVER w, 0.5) AS venue_chase_wr
FROM headers WHERE venue IS NOT NULL
WINDOW w AS (PARTITION BY venue ORDER BY date, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")

VENUE_REPORT_SQL = _venue_sql(f"""
SELECT p.venue, p.is_t20, p.is_odi, coalesce(c.matches, 0)::BIGINT AS matches,
       p.venue_avg_first_innings AS par, v.v_pp_rr AS pp_rr, v.v_mo_rr AS mo_rr,
       v.v_do_rr AS do_rr, v.v_boundary_pct AS boundary_pct, v.v_dot_pct AS dot_pct,
       t.toss_rate, t.chase_rate
FROM par p
LEFT JOIN (SELECT venue, is_t20, is_odi, count(*) AS matches FROM headers
           WHERE venue IS NOT NULL GROUP BY ALL) c USING (venue, is_t20, is_odi)
LEFT JOIN (SELECT venue, is_t20, is_odi, {_PHASE_MEANS}, avg(boundary_pct) AS v_boundary_pct,
                  avg(dot_pct) AS v_dot_pct FROM hm WHERE venue IS NOT NULL GROUP BY ALL) v
  USING (venue, is_t20, is_odi)
LEFT JOIN (SELECT venue, avg(toss_won_match) AS toss_rate, avg(chased_won) AS chase_rate
           FROM headers WHERE venue IS NOT NULL GROUP BY venue) t USING (venue)""",
    ("""par AS (SELECT venue, is_t20, is_odi, avg(fi_runs) AS venue_avg_first_innings
        FROM hm WHERE venue IS NOT NULL GROUP BY ALL)""",))
