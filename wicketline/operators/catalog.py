"""Name catalogs and label vocabularies.

Both are distinct-name tables, one row per batter, team or venue; their
size follows the population of names, not the number of deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketline.operators.teams import team_universe


def entity_catalog(clean: DataFrame) -> DataFrame:
    """Sorted distinct batters, teams and venues: the choices for name resolution."""
    names = clean.select(
        F.explode(F.array(
            F.struct(F.lit("batter").alias("kind"), F.col("batter").alias("name")),
            F.struct(F.lit("team").alias("kind"), F.col("batting_team").alias("name")),
            F.struct(F.lit("team").alias("kind"), F.col("bowling_team").alias("name")),
            F.struct(F.lit("team").alias("kind"), F.col("toss_winner").alias("name")),
            F.struct(F.lit("team").alias("kind"), F.col("match_won_by").alias("name")),
            F.struct(F.lit("venue").alias("kind"), F.col("venue").alias("name")),
        )).alias("_e")
    ).select("_e.*").where(F.col("name").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy("name")
    return names.select("kind", "name", F.row_number().over(w).cast("int").alias("rank"))


def encode_labels(headers: DataFrame, players: DataFrame) -> DataFrame:
    """(vocabulary, label, code) for teams, venues and batters, sorted binary.

    Teams share one vocabulary of team1, team2 and winner names; venues are
    the non-null venues of decided matches; batters come from the player
    table.  All are fitted on the whole data before any split.
    """
    teams = team_universe(headers).select(
        F.lit("team").alias("vocabulary"), F.col("team").alias("label"), "code")
    labels = headers.select(F.lit("venue").alias("vocabulary"), F.col("venue").alias("label")).union(
        players.select(F.lit("batter").alias("vocabulary"), F.col("batter").alias("label"))
    ).where(F.col("label").isNotNull()).distinct()
    w = Window.partitionBy("vocabulary").orderBy("label")
    coded = labels.select("vocabulary", "label",
                          (F.row_number().over(w) - 1).cast("int").alias("code"))
    return teams.unionByName(coded)


# Reference SQL (DuckDB) over the raw ``deliveries`` view.
def _catalog_sql(select: str, extra: tuple[str, ...] = ()) -> str:
    from wicketline.operators.matches import _match_sql

    return _match_sql(select, extra)


ENTITY_CATALOG_CTE = """catalog AS (
  SELECT kind, name, row_number() OVER (PARTITION BY kind ORDER BY name)::INT AS rank
  FROM (
    SELECT DISTINCT kind, name FROM (
      SELECT 'batter' AS kind, batter AS name FROM clean
      UNION ALL SELECT 'team', batting_team FROM clean
      UNION ALL SELECT 'team', bowling_team FROM clean
      UNION ALL SELECT 'team', toss_winner FROM clean
      UNION ALL SELECT 'team', match_won_by FROM clean
      UNION ALL SELECT 'venue', venue FROM clean)
    WHERE name IS NOT NULL))"""

ENTITY_CATALOG_SQL = _catalog_sql("SELECT * FROM catalog", (ENTITY_CATALOG_CTE,))

ENCODE_LABELS_SQL = None  # set below, needs the player CTEs


def _encode_sql() -> str:
    from wicketline.operators.players import PLAYER_MATCH_TOTALS_CTE

    return _catalog_sql("""
SELECT vocabulary, label, (row_number() OVER (PARTITION BY vocabulary ORDER BY label) - 1)::INT AS code
FROM (
  SELECT DISTINCT 'team' AS vocabulary, t AS label FROM (
    SELECT team1 AS t FROM headers UNION ALL SELECT team2 FROM headers
    UNION ALL SELECT winner FROM headers) WHERE t IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'venue', venue FROM headers WHERE venue IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'batter', batter FROM pm)""", (PLAYER_MATCH_TOTALS_CTE,))


ENCODE_LABELS_SQL = _encode_sql()
