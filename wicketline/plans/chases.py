"""Chase jobs: the course of every past chase, and the saved model for live matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.ml.chase import ChaseModel, chase_states, fit_chase_model, score_past_chases, with_chase_features
from wicketline.plans.features import MatchTables, clean, derived
from wicketline.sources import storage


def chase_table(spark: SparkSession, src: str) -> DataFrame:
    """State and features after each over of every chase, written once per source."""
    tables = MatchTables(spark, src)
    return derived(spark, src, "chases", lambda: with_chase_features(
        chase_states(clean(spark, src), tables.headers, tables.figures)))


def saved_chase_model(spark: SparkSession, src: str) -> ChaseModel | None:
    """The model of all chases, fitted and saved on first use; None unless chases were both won and lost."""
    root = storage.job_dir(spark, "chase_model", src)
    saved = [v for v in storage.list_subdirs(spark, root) if storage.is_complete(spark, f"{root}/{v}/spec")]
    if saved:
        return ChaseModel.load(spark, f"{root}/{saved[-1]}")
    rows = chase_table(spark, src)
    if rows.select("chased_won").distinct().count() < 2:
        return None
    model = fit_chase_model(rows)
    model.save(spark, f"{root}/{storage.new_version()}")
    return model


def chase_win_probability_job(spark: SparkSession, src: str) -> DataFrame:
    """Save the model for live matches and return how each past chase stood after every over."""
    saved_chase_model(spark, src)
    return score_past_chases(chase_table(spark, src)).select(
        "match_id", F.col("overs").cast("int").alias("overs"), "target", "runs", "wickets", "win_prob")
