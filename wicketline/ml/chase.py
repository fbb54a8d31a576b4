"""How likely the side batting second is to win after each over of a chase.

A logistic model reads the state of the chase: runs still needed, overs left and
wickets lost.  Past chases are scored by models of other matches only: matches are
dealt to folds by a seeded hash, and each fold is scored by a model of the others.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.ml.split import seeded_hash

FOLDS = 5
SEED = 42
REGULARISATION = 0.001
CHASE_FEATURES = ["needed", "overs_left", "wickets_lost", "pace", "pace_wickets", "needed_wickets", "reached", "failed"]


def chase_states(clean: DataFrame, headers: DataFrame, figures: DataFrame) -> DataFrame:
    """match_id, overs, target, runs, wickets, is_odi and chased_won after each over of innings 2.

    Only decided limited-overs matches in which both sides batted are chases.
    """
    games = headers.where((F.col("is_t20") == 1) | (F.col("is_odi") == 1)).join(figures, "match_id").select(
        "match_id", (F.col("fi_runs") + 1).alias("target"), "is_odi", "chased_won")
    overs = clean.where(F.col("innings") == 2).groupBy("match_id", "over").agg(
        F.sum("runs_total").alias("_runs"), F.count("player_out").alias("_wickets"))
    so_far = Window.partitionBy("match_id").orderBy("over")
    states = overs.select("match_id", (F.col("over") + 1).alias("overs"), F.sum("_runs").over(so_far).alias("runs"),
                          F.sum("_wickets").over(so_far).alias("wickets"))
    return states.join(games, "match_id").select(
        "match_id", "overs", "target", "runs", "wickets", "is_odi", "chased_won")


def with_chase_features(states: DataFrame) -> DataFrame:
    """Add ``CHASE_FEATURES``; they depend on the target and on play so far only."""
    innings = F.when(F.col("is_odi") == 1, 50).otherwise(20)
    left = F.greatest(innings - F.col("overs"), F.lit(0))
    need = F.greatest(F.col("target") - F.col("runs"), F.lit(0))
    lost = F.least(F.col("wickets") / 10, F.lit(1.0))
    pace = F.least(need / (left + 1) / 6, F.lit(6.0))
    return states.withColumns({
        "needed": need / F.col("target"), "overs_left": left / innings, "wickets_lost": lost, "pace": pace,
        "pace_wickets": pace * lost, "needed_wickets": need / F.col("target") * lost,
        "reached": (need == 0).cast("double"),
        "failed": ((need > 0) & ((left == 0) | (lost == 1))).cast("double")})


@dataclass
class ChaseModel:
    """A fitted logistic model and its ordered feature list."""

    features: list[str]
    model: LogisticRegressionModel

    def win_probability(self) -> Column:
        """The probability as an expression over the feature columns."""
        weights = self.model.coefficients.toArray().tolist()
        margin = reduce(add, (F.col(c) * w for c, w in zip(self.features, weights)), F.lit(self.model.intercept))
        return 1 / (1 + F.exp(-margin))

    def save(self, spark: SparkSession, path: str) -> None:
        """The feature list is written last and marks the folder as complete."""
        self.model.write().save(f"{path}/model")
        spec = json.dumps({"features": self.features})
        spark.createDataFrame([(spec,)], "spec string").coalesce(1).write.text(f"{path}/spec")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChaseModel":
        features = json.loads(spark.read.text(f"{path}/spec").first()[0])["features"]
        return cls(features, LogisticRegressionModel.load(f"{path}/model"))


def fit_chase_model(rows: DataFrame) -> ChaseModel:
    """``rows`` hold the features and ``chased_won``, with both outcomes among them."""
    x = VectorAssembler(inputCols=CHASE_FEATURES, outputCol="_x").transform(rows)
    estimator = LogisticRegression(featuresCol="_x", labelCol="chased_won", regParam=REGULARISATION, maxIter=100)
    return ChaseModel(CHASE_FEATURES, estimator.fit(x))


def score_past_chases(rows: DataFrame, folds: int = FOLDS, parallelism: int = 4) -> DataFrame:
    """Add ``win_prob`` from models that never saw the row's match.

    ``rows`` come from ``with_chase_features``, best from a written table, as each fit
    scans them.  Where the other folds know one outcome only, or none, their smoothed
    share of won chases takes the place of a model.
    """
    rows = rows.withColumn("_fold", F.pmod(seeded_hash(["match_id"], SEED), F.lit(folds)))
    counts = {r["_fold"]: (r["n"], r["won"]) for r in rows.groupBy("_fold").agg(
        F.count("*").alias("n"), F.sum("chased_won").alias("won")).collect()}

    def probability(fold: int) -> Column:
        n, won = (sum(c[i] for f, c in counts.items() if f != fold) for i in (0, 1))
        if 0 < won < n:
            return fit_chase_model(rows.where(F.col("_fold") != fold)).win_probability()
        return F.lit((won + 1) / (n + 2))

    with ThreadPoolExecutor(parallelism) as pool:
        scores = dict(zip(counts, pool.map(probability, counts)))
    by_fold = [F.when(F.col("_fold") == fold, score) for fold, score in scores.items()]
    return rows.withColumn("win_prob", F.coalesce(*by_fold, F.lit(0.5))).drop("_fold")
