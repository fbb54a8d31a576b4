"""Name-resolution jobs over typed names and the delivery catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.operators.resolve import resolve_names, resolve_rosters
from wicketline.plans.features import name_catalog
from wicketline.sources.tables import read_typed_names

NAME_KINDS = ("batter", "team", "venue")


def name_resolution_job(spark: SparkSession, src: str, threshold: float = 3.0) -> DataFrame:
    """Resolve typed batter, team and venue names against the catalog."""
    typed = read_typed_names(spark, src).where(F.col("kind").isin(*NAME_KINDS))
    return resolve_names(typed, name_catalog(spark, src), threshold).select(
        "entry_id", "kind", "match", "score")


def roster_resolution_job(spark: SparkSession, src: str, cap: int | None = None) -> DataFrame:
    """Turn pasted rosters into ordered lists of known batters."""
    typed = read_typed_names(spark, src).where(F.col("kind") == "roster")
    batters = name_catalog(spark, src).where(F.col("kind") == "batter")
    return resolve_rosters(typed, batters, cap=cap)
