"""Feature jobs over the delivery store, each taking ``(spark, source_dir)``.

``source_dir`` holds the landed tables (``deliveries.parquet`` and so on).
Jobs that persist write under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`wicketline.sources.storage`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.operators import careers as K
from wicketline.operators import clean as C
from wicketline.operators import grounds as G
from wicketline.operators import matches as M
from wicketline.operators import players as P
from wicketline.operators import scorecards as S
from wicketline.operators import teams as T
from wicketline.operators import venues as V
from wicketline.operators.catalog import encode_labels, entity_catalog
from wicketline.sources import storage
from wicketline.sources.schemas import DELIVERIES
from wicketline.sources.tables import read_deliveries, read_requests, read_source

# Milestone used for the 50-rate in the published feature table.
MILESTONE = 50


def raw(spark: SparkSession, src: str) -> DataFrame:
    return read_deliveries(spark, src)


def clean(spark: SparkSession, src: str) -> DataFrame:
    """The clean fact table, written once per source and read back.

    Every job downstream scans the written table instead of repeating the
    dedup shuffle over the raw store, and its lineage starts at the scan.
    """
    path = storage.write_stage(C.clean_deliveries(raw(spark, src)),
                               storage.job_dir(spark, "clean_deliveries", src))
    return storage.read_stage(spark, path, DELIVERIES)


def derived(spark: SparkSession, src: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` of a source, built and written on first use and read back."""
    root = f"{storage.job_dir(spark, 'derived', src)}/{name}"
    path = storage.latest_version(spark, root) or storage.publish(build(), root)
    return spark.read.parquet(path)


class MatchTables:
    """The match-level tables of one source.

    Headers and first-innings figures hold one row per match.  For a source
    folder they are written once, so that par, rates and features scan them
    instead of the deliveries; for given ``deliveries`` they are written below
    ``stage_dir`` or, without one, stay lazy.
    """

    def __init__(self, spark: SparkSession, src: str, deliveries: DataFrame | None = None,
                 stage_dir: str | None = None):
        if deliveries is None:
            self.headers = derived(spark, src, "match_headers",
                                   lambda: M.match_headers(clean(spark, src)))
            self.figures = derived(spark, src, "first_innings_figures",
                                   lambda: M.first_innings_figures(clean(spark, src)))
        else:
            self.headers = M.match_headers(deliveries)
            self.figures = M.first_innings_figures(deliveries)
            if stage_dir is not None:
                self.headers = spark.read.parquet(storage.write_stage(self.headers, f"{stage_dir}/match_headers"))
                self.figures = spark.read.parquet(storage.write_stage(self.figures, f"{stage_dir}/first_innings_figures"))

    @property
    def par(self) -> DataFrame:
        return V.venue_par(self.headers, self.figures)

    @property
    def phase_profile(self) -> DataFrame:
        return V.venue_phase_profile(self.headers, self.figures)

    @property
    def toss(self) -> DataFrame:
        return V.venue_toss_rate(self.headers)

    @property
    def chase(self) -> DataFrame:
        return V.venue_chase_rate(self.headers)

    @property
    def team_rates(self) -> DataFrame:
        return T.team_win_rates(self.headers)

    @property
    def h2h(self) -> DataFrame:
        return T.head_to_head(self.headers)


def name_catalog(spark: SparkSession, src: str) -> DataFrame:
    """Known batters, teams and venues: the choices for name resolution."""
    return derived(spark, src, "name_catalog", lambda: entity_catalog(clean(spark, src)))


def label_codes(spark: SparkSession, src: str) -> DataFrame:
    """Vocabularies of teams, venues and batters."""
    return derived(spark, src, "label_codes", lambda: encode_labels(
        MatchTables(spark, src).headers, P.player_match_totals(clean(spark, src))))


# --- cleaning and audits -------------------------------------------------

def parse_match_dates_job(spark: SparkSession, src: str) -> DataFrame:
    return C.parse_match_dates(raw(spark, src))


def clean_deliveries_job(spark: SparkSession, src: str) -> DataFrame:
    """Clean the store, write the fact table and return it read back."""
    return clean(spark, src)


def duplicate_load_report_job(spark: SparkSession, src: str) -> DataFrame:
    return C.duplicate_load_report(raw(spark, src))


def innings_audit_job(spark: SparkSession, src: str) -> DataFrame:
    return C.innings_audit(raw(spark, src))


def innings_preview_job(spark: SparkSession, src: str) -> DataFrame:
    return C.innings_preview(raw(spark, src))


def entity_catalog_job(spark: SparkSession, src: str) -> DataFrame:
    return name_catalog(spark, src)


# --- player features ------------------------------------------------------

def player_match_totals_job(spark: SparkSession, src: str) -> DataFrame:
    return P.player_match_totals(clean(spark, src))


def batting_order_job(spark: SparkSession, src: str) -> DataFrame:
    return P.batting_order(clean(spark, src))


def matchup_history_job(spark: SparkSession, src: str) -> DataFrame:
    return P.matchup_history(clean(spark, src))


def attack_history_job(spark: SparkSession, src: str) -> DataFrame:
    return P.attack_history(P.matchup_history(clean(spark, src)))


def _pm(spark: SparkSession, src: str) -> DataFrame:
    return P.player_match_totals(clean(spark, src)).repartition("batter")


def batter_career_stats_job(spark: SparkSession, src: str) -> DataFrame:
    return P.with_career_stats(_pm(spark, src)).select(
        "match_id", "batter", "match_format", "career_matches", "career_total_runs",
        "career_balls_faced", "career_runs_avg", "career_strike_rate", "career_boundary_rate",
        "career_50_rate", "career_quick_out_rate")


def ema_form_job(spark: SparkSession, src: str) -> DataFrame:
    return P.with_form(_pm(spark, src)).select("match_id", "batter", "match_format", "ema_form")


def form_momentum_job(spark: SparkSession, src: str) -> DataFrame:
    return P.with_form(_pm(spark, src)).select(
        "match_id", "batter", "match_format", "form_momentum")


def recent_form_job(spark: SparkSession, src: str) -> DataFrame:
    return P.with_form(_pm(spark, src)).select(
        "match_id", "batter", "match_format", "recent_form_5")


def batting_consistency_job(spark: SparkSession, src: str) -> DataFrame:
    return P.with_form(_pm(spark, src)).select(
        "match_id", "batter", "match_format", "consistency")


def batter_venue_average_job(spark: SparkSession, src: str) -> DataFrame:
    return P.with_venue_average(_pm(spark, src)).select(
        "match_id", "batter", "match_format", "venue_avg_runs")


def per_innings_player_rows_job(spark: SparkSession, src: str) -> DataFrame:
    return P.per_innings_player_rows(clean(spark, src))


def per_innings_player_features_job(spark: SparkSession, src: str) -> DataFrame:
    return K.per_innings_player_features(clean(spark, src))


def bowler_career_stats_job(spark: SparkSession, src: str) -> DataFrame:
    return K.bowler_career_stats(clean(spark, src), read_source(spark, src, "delivery_details"))


def batter_phase_strike_rates_job(spark: SparkSession, src: str) -> DataFrame:
    return K.batter_phase_strike_rates(clean(spark, src))


def request_attack_history_job(spark: SparkSession, src: str) -> DataFrame:
    return K.request_attack_history(read_requests(spark, src), clean(spark, src))


def batting_scorecards_job(spark: SparkSession, src: str) -> DataFrame:
    return S.batting_scorecards(clean(spark, src), read_source(spark, src, "delivery_details"))


def batting_partnerships_job(spark: SparkSession, src: str) -> DataFrame:
    return S.batting_partnerships(clean(spark, src), read_source(spark, src, "delivery_details"))


def projection_backtest_job(spark: SparkSession, src: str) -> DataFrame:
    return S.projection_backtest(clean(spark, src))


def player_tables(spark: SparkSession, src: str) -> tuple[str, str]:
    """Write the player feature table and the snapshot; return their paths."""
    root = storage.job_dir(spark, "player_features", src)
    feats_path = storage.write_stage(P.player_features(clean(spark, src), MILESTONE),
                                     f"{root}/features")
    feats = spark.read.parquet(feats_path)
    snap_path = storage.write_stage(P.player_snapshot(feats), f"{root}/snapshot")
    return feats_path, snap_path


def player_features_table(spark: SparkSession, src: str) -> DataFrame:
    """The written player feature table of a source (built on first use)."""
    return spark.read.parquet(player_tables(spark, src)[0])


def build_player_features_job(spark: SparkSession, src: str) -> DataFrame:
    """Whole player-feature job: write features and snapshot, return features."""
    feats_path, _ = player_tables(spark, src)
    return spark.read.parquet(feats_path)


def player_snapshot_job(spark: SparkSession, src: str) -> DataFrame:
    return spark.read.parquet(player_tables(spark, src)[1])


def roster_strength_job(spark: SparkSession, src: str) -> DataFrame:
    return P.roster_strength(player_features_table(spark, src))


# --- match and venue tables ----------------------------------------------

def match_headers_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).headers


def first_innings_summary_job(spark: SparkSession, src: str) -> DataFrame:
    return M.first_innings_summary(clean(spark, src))


def phase_summary_job(spark: SparkSession, src: str) -> DataFrame:
    return M.phase_summary(clean(spark, src))


def venue_par_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).par


def venue_phase_profile_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).phase_profile


def venue_toss_rate_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).toss


def venue_chase_rate_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).chase


def venue_prior_rates_job(spark: SparkSession, src: str) -> DataFrame:
    return V.venue_prior_rates(MatchTables(spark, src).headers)


def venue_report_job(spark: SparkSession, src: str) -> DataFrame:
    t = MatchTables(spark, src)
    return V.venue_report(t.headers, t.par, t.phase_profile, t.toss, t.chase)


def pool_ground_spellings_job(spark: SparkSession, src: str) -> DataFrame:
    t = MatchTables(spark, src)
    return G.pool_ground_spellings(t.headers, t.figures)


def team_win_rates_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).team_rates


def head_to_head_job(spark: SparkSession, src: str) -> DataFrame:
    return MatchTables(spark, src).h2h


def team_universe_job(spark: SparkSession, src: str) -> DataFrame:
    return T.team_universe(MatchTables(spark, src).headers)


def match_par_job(spark: SparkSession, src: str) -> DataFrame:
    t = MatchTables(spark, src)
    return M.match_par(t.headers, t.figures, t.par)


def match_team_rates_job(spark: SparkSession, src: str) -> DataFrame:
    t = MatchTables(spark, src)
    return M.match_team_rates(t.headers, t.team_rates, t.h2h)


def point_in_time_team_rates_job(spark: SparkSession, src: str) -> DataFrame:
    return T.point_in_time_team_rates(MatchTables(spark, src).headers)


def encode_labels_job(spark: SparkSession, src: str) -> DataFrame:
    return label_codes(spark, src)


def match_feature_table(t: MatchTables, features: DataFrame, codes: DataFrame,
                        point_in_time: bool = False) -> DataFrame:
    """The 49-feature match table; ``point_in_time`` uses prior-only rates."""
    roster = P.roster_strength(features)
    # Venue rates are prior means in both variants; team rates and the
    # head-to-head share cover the whole data unless ``point_in_time``.
    venue_rates = V.venue_prior_rates(t.headers)
    if point_in_time:
        team_rates = T.point_in_time_team_rates(t.headers).withColumn(
            "wr_diff", F.col("t1_wr") - F.col("t2_wr"))
    else:
        team_rates = M.match_team_rates(t.headers, t.team_rates, t.h2h)
    return M.match_features(t.headers, t.figures, roster, t.par, venue_rates, team_rates, codes)


def build_match_features_job(spark: SparkSession, src: str) -> DataFrame:
    return match_feature_table(MatchTables(spark, src), player_features_table(spark, src),
                               label_codes(spark, src))
