"""Find different spellings of one ground and pool its par, toss and chase rates.

A venue text is a name and, after a comma, a place.  Spellings that differ only in
case, spaces or punctuation are the same.  A name without a place joins the one ground
of that name; where grounds in several places share a name, it stays apart.

Matches are first summed per venue text and format flags, so everything that
compares spellings works on rows of venues, not of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketline.operators.matches import _match_sql, headers_with_innings
from wicketline.operators.venues import VF


def _letters(text: F.Column) -> F.Column:
    """Letters and digits of a text in lower case."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]", "")


def pool_ground_spellings(headers: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per venue text and format flags with the figures of its whole ground.

    ``ground`` is the spelling with most matches.  ``matches`` and ``par`` count the
    ground's matches with the same flags, the rates all of its matches.
    """
    hm = headers_with_innings(headers, figures.select("match_id", "fi_runs")).where(F.col("venue").isNotNull())
    venues = hm.groupBy(*VF).agg(F.count("*").alias("_n"), F.sum("fi_runs").alias("_runs"),
                                 F.sum("toss_won_match").alias("_toss"), F.sum("chased_won").alias("_chased"))
    parts = F.split("venue", ",")
    place = _letters(F.coalesce(F.get(parts, F.lit(1)), F.lit("")))
    named = venues.withColumns({"_name": _letters(parts[0]), "_place": F.when(place != "", place)})
    same_name = Window.partitionBy("_name")
    several = F.min("_place").over(same_name) < F.max("_place").over(same_name)
    grounds = named.withColumn("_place", F.when(several, F.col("_place")))
    ground = Window.partitionBy("_name", "_place")
    flags = Window.partitionBy("_name", "_place", "is_t20", "is_odi")
    spelling = F.struct((-F.sum("_n").over(Window.partitionBy("venue"))).alias("n"), "venue")
    total = F.sum("_n").over(ground)
    return grounds.withColumn("_spelling", spelling).select(
        *VF, F.min("_spelling").over(ground)["venue"].alias("ground"), F.sum("_n").over(flags).alias("matches"),
        (F.sum("_runs").over(flags) / F.sum("_n").over(flags)).alias("par"),
        (F.sum("_toss").over(ground) / total).alias("toss_rate"),
        (F.sum("_chased").over(ground) / total).alias("chase_rate"))


# Reference SQL (DuckDB) over the raw ``deliveries`` view.
POOL_GROUND_SPELLINGS_SQL = _match_sql(r"""
SELECT v.venue, v.is_t20, v.is_odi, any_value(b.ground) AS ground, count(*) FILTER (same)::BIGINT AS matches,
       avg(m.fi_runs) FILTER (same) AS par, avg(m.toss_won_match) AS toss_rate, avg(m.chased_won) AS chase_rate
FROM (SELECT DISTINCT venue, is_t20, is_odi, id FROM played) v JOIN best b USING (id)
JOIN (SELECT * FROM played) m USING (id), LATERAL (SELECT m.is_t20 = v.is_t20 AND m.is_odi = v.is_odi AS same)
GROUP BY v.venue, v.is_t20, v.is_odi""", (r"""texts AS (
  SELECT DISTINCT venue, regexp_replace(lower(split_part(venue, ',', 1)), '[^\p{L}\p{Nd}]', '', 'g') AS name,
         regexp_replace(lower(split_part(venue, ',', 2)), '[^\p{L}\p{Nd}]', '', 'g') AS place
  FROM headers WHERE venue IS NOT NULL)""", """places AS (
  SELECT name, count(DISTINCT nullif(place, '')) AS places FROM texts GROUP BY name)""", """played AS (
  SELECT hm.*, CASE WHEN places > 1 THEN name || ',' || place ELSE name END AS id
  FROM hm JOIN texts USING (venue) JOIN places USING (name))""", """best AS (
  SELECT id, venue AS ground FROM played GROUP BY id, venue
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, venue) = 1)"""))
