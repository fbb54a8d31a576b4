"""Request lookup jobs: every lookup a scoring request needs, as tables.

:class:`ScoringTables` holds the dimension tables a request is scored
against.  Built from a source folder it derives them from the
delivery store once and reads the written copies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wicketline.operators import requests as R
from wicketline.plans.features import (
    MatchTables, derived, label_codes, player_features_table, player_tables)
from wicketline.sources.tables import read_requests


@dataclass
class ScoringTables:
    snapshot: DataFrame
    par: DataFrame
    phase_profile: DataFrame
    toss: DataFrame
    chase: DataFrame
    team_rates: DataFrame
    h2h: DataFrame
    codes: DataFrame

    @classmethod
    def from_source(cls, spark: SparkSession, src: str) -> "ScoringTables":
        t = MatchTables(spark, src)
        return cls(
            snapshot=spark.read.parquet(player_tables(spark, src)[1]),
            par=derived(spark, src, "venue_par", lambda: t.par),
            phase_profile=derived(spark, src, "venue_phase_profile", lambda: t.phase_profile),
            toss=derived(spark, src, "venue_toss_rate", lambda: t.toss),
            chase=derived(spark, src, "venue_chase_rate", lambda: t.chase),
            team_rates=derived(spark, src, "team_win_rates", lambda: t.team_rates),
            h2h=derived(spark, src, "head_to_head", lambda: t.h2h),
            codes=label_codes(spark, src),
        )


class RequestLookups:
    """All per-request lookups of one request table against one set of tables."""

    def __init__(self, requests: DataFrame, tables: ScoringTables):
        self.requests, self.t = requests, tables

    @property
    def par(self) -> DataFrame:
        return R.request_par_lookup(self.requests, self.t.par)

    @property
    def rates(self) -> DataFrame:
        t = self.t
        return R.request_rates_lookup(self.requests, t.toss, t.chase, t.team_rates, t.h2h)

    @property
    def phase(self) -> DataFrame:
        return R.request_phase_profile(self.requests, self.t.phase_profile)

    @property
    def rosters(self) -> DataFrame:
        return R.request_roster_strength(self.requests, self.t.snapshot)

    @property
    def prematch(self) -> DataFrame:
        return R.prematch_requests(self.requests, self.par)

    @property
    def quality(self) -> DataFrame:
        return R.request_quality_check(self.requests, self.t.codes, self.t.snapshot)

    @property
    def match_features(self) -> DataFrame:
        return R.request_match_features(self.requests, self.prematch, self.par, self.rates,
                                        self.phase, self.rosters, self.t.codes, self.quality)

    @property
    def batter_features(self) -> DataFrame:
        return R.batter_request_features(self.requests, self.t.snapshot, self.quality)

    @property
    def legacy_features(self) -> DataFrame:
        return R.legacy_request_features(self.requests, self.prematch, self.par, self.rates,
                                         self.t.snapshot, self.t.codes, self.quality)


def lookups(spark: SparkSession, src: str) -> RequestLookups:
    return RequestLookups(read_requests(spark, src), ScoringTables.from_source(spark, src))


def request_par_lookup_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).par


def request_rates_lookup_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).rates


def request_phase_profile_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).phase


def request_roster_strength_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).rosters


def prematch_requests_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).prematch


def request_quality_check_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).quality


def request_match_features_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).match_features


def batter_request_features_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).batter_features


def legacy_request_features_job(spark: SparkSession, src: str) -> DataFrame:
    return lookups(spark, src).legacy_features


def filter_known_job(spark: SparkSession, src: str) -> DataFrame:
    return R.filter_known(player_features_table(spark, src), label_codes(spark, src)).select("match_id", "batter", "batting_team")
