"""Streaming job that scores every live match as scoreboard polls land.

It runs the board stream of :mod:`wicketline.streaming.live_board` and,
after each micro-batch, scores the matches whose polls the batch touched:
team and venue names are resolved at the loose live threshold, the innings
is projected from the run rate, and the match is scored as T20 with the
projection (or the current runs when it is 0) as the first-innings total.

A side plays with its newest pasted roster; a side without one plays with
its batters in the player snapshot.  Models, rosters and lookup tables are
prepared once, when the stream starts.  Forecasts are appended with the
batch id, so the current forecast of a match is its newest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.operators import live as L
from wicketline.plans import training as TR
from wicketline.plans.features import derived, name_catalog
from wicketline.plans.live import resolve_board
from wicketline.plans.requests import ScoringTables
from wicketline.plans.resolution import roster_resolution_job
from wicketline.sources import storage
from wicketline.streaming import live_board


def team_rosters(pasted: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(team, roster): who bats for each team.

    ``pasted`` holds (entry_id, players).  A pasted roster belongs to the team
    most of its players last batted for, ties going to the first name; of
    several for one team the largest ``entry_id`` counts.
    """
    last_team = snapshot.select(F.col("batter").alias("player"), F.col("batting_team").alias("team"))
    votes = (pasted.select("entry_id", F.explode("players").alias("player"))
             .join(last_team, "player").groupBy("entry_id", "team").count())
    owners = votes.groupBy("entry_id").agg(F.min_by("team", F.struct(-F.col("count"), "team")).alias("team"))
    newest = pasted.join(owners, "entry_id").groupBy("team").agg(
        F.max_by(F.array_distinct("players"), "entry_id").alias("pasted"))
    known = snapshot.groupBy(F.col("batting_team").alias("team")).agg(
        F.array_sort(F.collect_list("batter")).alias("known"))
    return known.join(newest, "team", "left").select("team", F.coalesce("pasted", "known").alias("roster"))


def live_requests(board: DataFrame, resolved: DataFrame, projection: DataFrame,
                  rosters: DataFrame) -> DataFrame:
    """One scoring request per board match."""
    def side(n: int) -> DataFrame:
        return rosters.select(F.col("team").alias(f"team{n}_known"), F.col("roster").alias(f"t{n}_roster"))

    req = (board.where(F.col("status") == "ok").select("name", "poll_id", "runs", "wickets")
           .join(resolved, "name").join(projection.select("name", "projected", "par"), "name", "left")
           .join(side(1), "team1_known").join(side(2), "team2_known"))
    return req.select(
        "name", "poll_id", "projected", "par", F.xxhash64("name").alias("request_id"),
        F.col("venue_known").alias("venue"), F.col("team1_known").alias("team1"),
        F.col("team2_known").alias("team2"), "t1_roster", "t2_roster",
        F.lit(1).alias("is_t20"), F.lit(0).alias("is_odi"),
        F.when(F.col("projected") > 0, F.col("projected")).otherwise(F.col("runs"))
        .cast("double").alias("first_runs"),
        F.col("wickets").cast("double").alias("first_wks"),
    )


class BoardScorer:
    """Scores live boards with what the stream prepares once."""

    def __init__(self, spark: SparkSession, src: str):
        self.spark, self.src = spark, src
        self.tables = ScoringTables.from_source(spark, src)
        self.catalog = name_catalog(spark, src)
        self.rosters = derived(spark, src, "team_rosters", lambda: team_rosters(
            roster_resolution_job(spark, src), self.tables.snapshot))
        self.models = TR.trained_models(spark, src)

    def forecasts(self, board: DataFrame, scratch: str) -> DataFrame:
        """One forecast per match of ``board``; steps are written below ``scratch``."""
        resolved = resolve_board(board, self.catalog)
        # Written because two joins read it and name scoring is the costly part.
        resolved = self.spark.read.schema(resolved.schema).parquet(
            storage.publish(resolved, f"{scratch}/resolved"))
        requests = live_requests(board, resolved, L.live_projection(board, resolved, self.tables.par),
                                 self.rosters)
        requests = self.spark.read.schema(requests.schema).parquet(storage.publish(requests, f"{scratch}/requests"))
        winners, batters = TR.score_requests(
            self.spark, self.src, requests.drop("name", "poll_id", "projected", "par"), self.tables, self.models)
        top = TR.top_batters(batters).groupBy("request_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "batter"))).alias("_t"))
        return (requests.select("name", "poll_id", "projected", "par", "request_id")
                .join(winners.select("request_id", "prob_t1", "prob_t2", "reason"), "request_id")
                .join(top, "request_id", "left")
                .select("name", "poll_id", "prob_t1", "prob_t2", "reason", "projected", "par",
                        F.coalesce(F.col("_t.batter"), F.array().cast("array<string>")).alias("top_batters")))


def run_live_forecast(spark: SparkSession, src: str, landing_dir: str, state_dir: str,
                      checkpoint_dir: str, processing_time: str | None = None):
    """Start the forecast stream; lookup tables, rosters and models are prepared first."""
    scorer = BoardScorer(spark, src)

    def on_batch(_: SparkSession, batch_id: int, touched: int) -> None:
        # Scored in the caller's session: the one of a micro-batch plans without
        # adaptive execution, which leaves these small joins with many empty tasks.
        names = live_board.touched_names(spark, state_dir, batch_id)
        board = live_board.read_board(spark, state_dir).join(names, "name", "left_semi")
        board = spark.read.schema(board.schema).parquet(storage.publish(board, f"{state_dir}/boards"))
        scorer.forecasts(board, f"{state_dir}/scoring").withColumn(
            "batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{state_dir}/forecasts")

    return live_board.run_live_board(spark, landing_dir, state_dir, checkpoint_dir,
                                     processing_time=processing_time, on_batch=on_batch)


def read_forecasts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest forecast of each live match."""
    path = f"{state_dir}/forecasts"
    if not (storage.exists(spark, path) and storage.is_complete(spark, path)):
        return spark.createDataFrame(
            [], "name string, poll_id long, batch_id long, prob_t1 double, prob_t2 double, "
                "reason string, projected long, par double, top_batters array<string>")
    f = spark.read.parquet(path)
    w = Window.partitionBy("name").orderBy(F.desc("batch_id"), F.desc("poll_id"))
    return f.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
