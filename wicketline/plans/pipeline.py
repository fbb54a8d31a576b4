"""Whole jobs: publish feature tables, export deliveries, build and score.

Every stage writes to the shared storage folder and the next stage reads
the written table back, which cuts the lineage so that a lost executor
recomputes one stage, not the whole build, and a stopped run resumes from
its last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.operators import players as P
from wicketline.operators import teams as T
from wicketline.operators.catalog import encode_labels
from wicketline.plans import ingest as I
from wicketline.plans import training as TR
from wicketline.plans.features import (
    MILESTONE, MatchTables, clean, label_codes, player_features_table)
from wicketline.plans.requests import ScoringTables
from wicketline.sources import storage
from wicketline.sources.schemas import DELIVERIES, FEATURE_TABLE_SCHEMAS
from wicketline.sources.tables import read_requests

PUBLISHED = ("player_snapshot", "venue_par", "venue_phase_profile", "venue_toss_rate",
             "venue_chase_rate", "team_win_rates", "head_to_head")
CSV_ORDER = ["date", "match_id", "innings", "over", "ball"]


def tables_dir(spark: SparkSession, src: str, build: str = "") -> str:
    """Folder of the published tables: of the source, or of one ``build`` with ingested matches."""
    return storage.job_dir(spark, "feature_tables", src) + (f"_{build}" if build else "")


def feature_tables(t: MatchTables, features: DataFrame) -> dict[str, DataFrame]:
    return {
        "player_snapshot": P.player_snapshot(features),
        "venue_par": t.par,
        "venue_phase_profile": t.phase_profile,
        "venue_toss_rate": t.toss,
        "venue_chase_rate": t.chase,
        "team_win_rates": T.team_win_rates(t.headers),
        "head_to_head": T.head_to_head(t.headers),
    }


def publish_feature_tables(spark: SparkSession, src: str, tables: MatchTables | None = None,
                           features: DataFrame | None = None, build: str = "") -> DataFrame:
    """Write the seven tables as one new version; report their row counts."""
    found = feature_tables(tables or MatchTables(spark, src),
                           player_features_table(spark, src) if features is None else features)
    declared = {name: df.select(*FEATURE_TABLE_SCHEMAS[name].fieldNames()) for name, df in found.items()}
    return storage.publish_set(declared, tables_dir(spark, src, build))


def read_feature_table(spark: SparkSession, src: str, name: str) -> DataFrame:
    """The table in the newest complete set, with its declared schema; empty when absent."""
    path, schema = storage.latest_set(spark, tables_dir(spark, src)), FEATURE_TABLE_SCHEMAS[name]
    if path is None or not storage.is_complete(spark, f"{path}/{name}"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{name}")


def published_scoring_tables(spark: SparkSession, src: str) -> ScoringTables:
    """Scoring tables read from the published versions (codes from the store)."""
    t = {name: read_feature_table(spark, src, name) for name in PUBLISHED}
    return ScoringTables(t["player_snapshot"], t["venue_par"], t["venue_phase_profile"],
                         t["venue_toss_rate"], t["venue_chase_rate"], t["team_win_rates"],
                         t["head_to_head"], label_codes(spark, src))


def publish_feature_tables_job(spark: SparkSession, src: str) -> DataFrame:
    return publish_feature_tables(spark, src)


def export_deliveries_csv(spark: SparkSession, src: str) -> DataFrame:
    """Headed CSV of the clean deliveries in chronological order; read back.

    A range partition on the order keeps the sort distributed; part files
    are in key order, so reading them in name order is chronological.
    """
    out = f"{storage.job_dir(spark, 'deliveries_csv', src)}/{storage.new_version()}"
    ordered = clean(spark, src).orderBy(*CSV_ORDER)
    ordered.write.option("header", True).option("dateFormat", "yyyy-MM-dd").csv(out)
    back = spark.read.schema(DELIVERIES).option("header", True).option(
        "dateFormat", "yyyy-MM-dd").csv(out)
    written, read = clean(spark, src).count(), back.count()
    if written != read:
        raise RuntimeError(f"CSV round trip lost rows: wrote {written}, read {read}")
    return back


def planned_fixture_forecast(spark: SparkSession, src: str) -> DataFrame:
    """Score every request with the saved models and published tables.

    Writes the forecasts keyed by request_id (a new version replaces the
    previous one for readers), unscoreable requests with their reason, and
    returns them read back.
    """
    from wicketline.plans.requests import RequestLookups

    if storage.latest_set(spark, tables_dir(spark, src)) is None:
        publish_feature_tables(spark, src)
    tables = published_scoring_tables(spark, src)
    requests = read_requests(spark, src)
    winners, batters = TR.score_requests(spark, src, requests, tables)
    top = TR.top_batters(batters).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "batter"))).alias("_t"))
    planned = RequestLookups(requests, tables).prematch.select("request_id", "planned")
    out = (winners.join(planned, "request_id").join(top, "request_id", "left")
           .select("request_id", "planned", "par", "prob_t1", "prob_t2", "reason",
                   F.coalesce(F.col("_t.batter"), F.array().cast("array<string>"))
                   .alias("top_batters")))
    path = storage.publish(out, storage.job_dir(spark, "forecasts", src, ("deliveries", "match_requests")))
    return spark.read.parquet(path)


def train_and_score_end_to_end(spark: SparkSession, src: str) -> DataFrame:
    """Ingest (when new members exist), clean, build, publish, train, evaluate.

    Each stage is written once; a rerun reuses the stored clean table,
    feature tables and models.  The store only ever gains rows, so its row
    count names the build: newly ingested matches lead to a new one.
    """
    I.ingest_match_archives(spark, src)
    store = I.read_store(spark, src)
    build = f"build{store.count()}"
    root = storage.job_dir(spark, build, src)
    from wicketline.operators.clean import clean_deliveries

    clean_path = storage.write_stage(clean_deliveries(store), f"{root}/clean")
    c = spark.read.schema(DELIVERIES).parquet(clean_path)
    feats_path = storage.write_stage(P.player_features(c, MILESTONE), f"{root}/player_features")
    feats = spark.read.parquet(feats_path)
    tables = MatchTables(spark, src, c, root)
    codes = spark.read.parquet(storage.write_stage(encode_labels(tables.headers, feats), f"{root}/label_codes"))
    publish_feature_tables(spark, src, tables, feats, build)
    data = TR.Datasets(spark, src, tables, feats, codes)
    winner = TR.train_match_winner_job(spark, src, data, tag=build).first()
    runs = TR.train_player_runs_job(spark, src, data, tag=build).first()
    quick = TR.train_quick_out_job(spark, src, data, tag=build).first()
    TR.model_roundtrip_job(spark, src, data, tag=build)
    rows = [
        ("winner_accuracy", float(winner["accuracy"])),
        ("runs_mae", float(runs["mae"])),
        ("quick_out_accuracy", float(quick["accuracy"])),
        ("clean_rows", float(c.count())),
        ("player_rows", float(feats.count())),
        ("match_rows", float(tables.headers.count())),
    ]
    return spark.createDataFrame(rows, "metric string, value double")
