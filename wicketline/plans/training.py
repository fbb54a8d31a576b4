"""Training, evaluation, model storage and batch scoring jobs.

Models are MLlib estimators trained as distributed jobs.  Each trained
model is saved under the shared storage folder in a new version folder;
a later job on the same source reuses the newest complete version, so the
three models are trained once per source and every scoring job reads the
saved models.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.ml.split import assign_test
from wicketline.ml.stacking import StackConfig, StackedModel, WeightedBoost, fit_stack, fit_weighted_boost
from wicketline.operators import matches as M
from wicketline.operators import requests as R
from wicketline.plans.features import MatchTables, label_codes, match_feature_table, player_features_table
from wicketline.plans.requests import RequestLookups, ScoringTables
from wicketline.sources import storage
from wicketline.sources.tables import read_requests

TEST_SHARE, SEED = 0.2, 42
CODES = "vocabulary string, label string, code int"
RUNS_FEATURES = [
    "batter_enc", "bat_enc", "bowl_enc", "ven_enc", "career_runs_avg", "career_strike_rate",
    "career_matches", "ema_form", "recent_form_5", "form_momentum", "consistency",
    "batting_position", "venue_avg_runs", "career_50_rate", "career_boundary_rate",
    "career_quick_out_rate", "opp_attack_hist_dismiss", "opp_attack_hist_sr",
    "opp_attack_hist_runs", "is_t20", "is_odi",
]
QUICK_OUT_FEATURES = [
    "batter_enc", "bat_enc", "bowl_enc", "ven_enc", "career_quick_out_rate", "ema_form",
    "recent_form_5", "form_momentum", "consistency", "batting_position", "career_strike_rate",
    "career_runs_avg", "opp_attack_hist_dismiss", "opp_attack_hist_sr", "is_t20", "is_odi",
]
# Older model generation: the same codes, fewer figures.
LEGACY_RUNS_FEATURES = RUNS_FEATURES[:4] + R.LEGACY_RUNS_FEATURES[4:]
LEGACY_QUICK_OUT_FEATURES = QUICK_OUT_FEATURES[:4] + R.LEGACY_QUICK_OUT_FEATURES[4:]
FEATURE_LISTS = {"winner": M.WINNER_FEATURES, "runs": RUNS_FEATURES, "quick_out": QUICK_OUT_FEATURES}
PLAYER_KEY = ["match_id", "batter", "batting_team"]
KEYS = {"winner": ["match_id"], "runs": PLAYER_KEY, "quick_out": PLAYER_KEY}
DEFAULT_CONFIG = StackConfig()


# --- datasets ------------------------------------------------------------

def with_codes(df: DataFrame, codes: DataFrame, batter: str, bat: str, bowl: str,
               venue: str) -> DataFrame:
    """Attach batter, batting-team, bowling-team and venue codes."""
    def vocab(name: str, col: str, out: str) -> DataFrame:
        return codes.where(F.col("vocabulary") == name).select(
            F.col("label").alias(col), F.col("code").alias(out))

    return (df.join(vocab("batter", batter, "batter_enc"), batter, "left")
            .join(vocab("team", bat, "bat_enc"), bat, "left")
            .join(vocab("team", bowl, "bowl_enc"), bowl, "left")
            .join(vocab("venue", venue, "ven_enc"), venue, "left")
            .fillna(-1, subset=["batter_enc", "bat_enc", "bowl_enc", "ven_enc"]))


class Datasets:
    """Training tables of one source, or of the tables given.

    Training reads these tables many times, so they should be written ones.
    """

    def __init__(self, spark: SparkSession, src: str, tables: MatchTables | None = None,
                 features: DataFrame | None = None, codes: DataFrame | None = None):
        self.spark, self.src = spark, src
        self.tables = tables or MatchTables(spark, src)
        self.features = player_features_table(spark, src) if features is None else features
        self.codes = label_codes(spark, src) if codes is None else codes

    def players(self) -> DataFrame:
        known = R.filter_known(self.features, self.codes)
        return with_codes(known, self.codes, "batter", "batting_team", "bowling_team", "venue")

    def winner(self, point_in_time: bool = False) -> DataFrame:
        return match_feature_table(self.tables, self.features, self.codes, point_in_time)


def split_part(data: Datasets, dataset: str) -> DataFrame:
    """(dataset, match_id, batter, is_test) for one of the three training sets."""
    if dataset == "winner":
        h = data.tables.headers.select("match_id", "target")
        rows = assign_test(h, KEYS[dataset], TEST_SHARE, SEED, "target")
        batter = F.lit(None).cast("string").alias("batter")
    else:
        known = R.filter_known(data.features, data.codes).select(*PLAYER_KEY, "quick_out")
        stratum = "quick_out" if dataset == "quick_out" else None
        rows, batter = assign_test(known, KEYS[dataset], TEST_SHARE, SEED, stratum), F.col("batter")
    return rows.select(F.lit(dataset).alias("dataset"), "match_id", batter, "is_test")


def split_table(data: Datasets) -> DataFrame:
    """(dataset, match_id, batter, is_test) for the three training sets."""
    return split_part(data, "winner").unionByName(split_part(data, "runs")).unionByName(split_part(data, "quick_out"))


def class_weights(players: DataFrame, label: str = "quick_out") -> DataFrame:
    """Positive weight = negatives / positives (1 with no positives)."""
    c = players.agg(F.count_if(F.col(label) == 1).alias("positives"),
                    F.count_if(F.col(label) == 0).alias("negatives"))
    return c.select("positives", "negatives",
                    F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))
                    .otherwise(F.lit(1.0)).alias("weight"))


# --- model storage -------------------------------------------------------

def model_dir(spark: SparkSession, src: str, name: str, tag: str = "",
              cfg: StackConfig = DEFAULT_CONFIG) -> str:
    """A model's folder: one for each state of the source and each configuration."""
    root = storage.job_dir(spark, 'models' + (f'_{tag}' if tag else ''), src)
    return f"{root}/{name}-{storage.source_key(repr(cfg))}"


def _latest_model(spark: SparkSession, root: str) -> str | None:
    versions = [v for v in storage.list_subdirs(spark, root)
                if storage.exists(spark, f"{root}/{v}/spec/_SUCCESS")]
    return f"{root}/{versions[-1]}" if versions else None


def _read_model(spark: SparkSession, name: str, path: str):
    return WeightedBoost.load(spark, path) if name == "quick_out" else StackedModel.load(spark, path)


def load_model(spark: SparkSession, src: str, name: str, tag: str = "",
               cfg: StackConfig = DEFAULT_CONFIG):
    path = _latest_model(spark, model_dir(spark, src, name, tag, cfg))
    return None if path is None else _read_model(spark, name, path)


def saved_codes(spark: SparkSession, src: str, name: str = "winner", tag: str = "") -> DataFrame:
    """The vocabularies that a saved model was trained with."""
    return spark.read.schema(CODES).parquet(f"{_latest_model(spark, model_dir(spark, src, name, tag))}/vocabularies")


def _fitted(spark: SparkSession, src: str, name: str, tag: str, cfg: StackConfig, data: Datasets,
            test: DataFrame, fit: Callable):
    """The saved model of ``name``; without one it is fitted and saved.

    Beside the model lie its vocabularies and what the fitted model predicts for the
    test part.  The feature list is written last and marks the folder as complete.
    """
    model = load_model(spark, src, name, tag, cfg)
    if model is None:
        model = fit()
        path = f"{model_dir(spark, src, name, tag, cfg)}/{storage.new_version()}"
        data.codes.select("vocabulary", "label", "code").write.parquet(f"{path}/vocabularies")
        model.transform(test).select(*KEYS[name], "prediction").write.parquet(f"{path}/test_predictions")
        model.save(spark, path)
    return model


# --- training ------------------------------------------------------------

def _staged(spark: SparkSession, src: str, build: Callable[[], DataFrame], dataset: str, tag: str = ""):
    """Write the flagged training table once, read it back and cut it in two.

    Every fit, count and evaluation then scans the written table instead of
    recomputing the feature plan, and a lost executor costs one scan.  ``build``
    is called only while the table isn't written, as splitting counts rows.
    """
    root = f"{storage.job_dir(spark, 'training' + (f'_{tag}' if tag else ''), src)}/{dataset}"
    staged = spark.read.parquet(storage.latest_version(spark, root) or storage.publish(build(), root))
    return staged.where(F.col("is_test") == 0), staged.where(F.col("is_test") == 1)


def _split_parts(data: Datasets, dataset: str, tag: str = ""):
    """Training and test part of one of the three training sets."""
    def build() -> DataFrame:
        split = split_part(data, dataset).drop("dataset")
        if dataset == "winner":
            return data.winner().join(split.drop("batter"), "match_id")
        return data.players().join(split, ["match_id", "batter"])

    return _staged(data.spark, data.src, build, dataset, tag)


def _majority(train: DataFrame, test: DataFrame, label: str) -> float:
    major = train.groupBy(label).count().orderBy(F.desc("count"), label).first()
    if major is None:
        return 0.0
    return test.agg(F.avg((F.col(label) == major[label]).cast("double"))).first()[0] or 0.0


def _accuracy(scored: DataFrame, label: str) -> float:
    return scored.agg(F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double"))
                      ).first()[0] or 0.0


def latest_share(df: DataFrame, share: float) -> DataFrame:
    """Flag the latest ``floor(share * n)`` rows by (date, match_id) as test.

    Rows are counted per day (days are few), the cut-off day is found from
    those counts, and only that one day's matches are ranked.
    """
    days = df.groupBy("date").agg(F.count(F.lit(1)).alias("_c"))
    k = int(df.count() * share)
    later = Window.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_after", F.coalesce(F.sum("_c").over(later), F.lit(0)))
    rows = df.join(F.broadcast(days), "date")
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.desc("match_id")))
    flag = (F.when(F.col("_after") + F.col("_c") <= k, F.lit(1))
            .when(F.col("_after") >= k, F.lit(0))
            .otherwise((rank <= F.lit(k) - F.col("_after")).cast("int")))
    return rows.withColumn("is_test", flag).drop("_c", "_after")


def train_winner(spark: SparkSession, src: str, cfg: StackConfig = DEFAULT_CONFIG,
                 point_in_time: bool = False, data: Datasets | None = None, tag: str = ""):
    data = data or Datasets(spark, src)
    if point_in_time:
        train, test = _staged(spark, src, lambda: latest_share(data.winner(True), TEST_SHARE), "winner_by_date", tag)
    else:
        train, test = _split_parts(data, "winner", tag)

    def fit() -> StackedModel:
        return fit_stack(train, M.WINNER_FEATURES, "target", KEYS["winner"], "classifier", cfg)

    model = fit() if point_in_time else _fitted(spark, src, "winner", tag, cfg, data, test, fit)
    return model, train, test


def train_match_winner_job(spark: SparkSession, src: str, data: Datasets | None = None,
                           tag: str = "") -> DataFrame:
    """Train (or reuse) the stacked winner model; report held-out accuracy."""
    model, train, test = train_winner(spark, src, data=data, tag=tag)
    acc = _accuracy(model.transform(test), "target")
    row = (train.count(), test.count(), float(acc), float(_majority(train, test, "target")))
    return spark.createDataFrame([row], "train_rows long, test_rows long, accuracy double, "
                                        "majority double")


def point_in_time_winner_evaluation_job(spark: SparkSession, src: str) -> DataFrame:
    """Winner model with prior-only rates and a date split, without leakage from rates."""
    model, train, test = train_winner(spark, src, point_in_time=True)
    acc = _accuracy(model.transform(test), "target")
    row = (train.count(), test.count(), float(acc), float(_majority(train, test, "target")))
    return spark.createDataFrame([row], "train_rows long, test_rows long, accuracy double, "
                                        "majority double")


def train_runs(spark: SparkSession, src: str, cfg: StackConfig = DEFAULT_CONFIG,
               data: Datasets | None = None, tag: str = "", features: list[str] = RUNS_FEATURES):
    data = data or Datasets(spark, src)
    train, test = _split_parts(data, "runs", tag)
    model = _fitted(spark, src, "runs", tag, cfg, data, test, lambda: fit_stack(
        train, features, "runs_scored", PLAYER_KEY, "regressor", cfg))
    return model, train, test


def train_player_runs_job(spark: SparkSession, src: str, data: Datasets | None = None,
                          tag: str = "") -> DataFrame:
    """Train (or reuse) the stacked runs regressor; report held-out MAE."""
    model, train, test = train_runs(spark, src, data=data, tag=tag)
    scored = model.transform(test)
    mae = scored.agg(F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("runs_scored")))
                     ).first()[0] or 0.0
    median = train.agg(F.percentile("runs_scored", 0.5)).first()[0] or 0.0
    med_mae = test.agg(F.avg(F.abs(F.lit(float(median)) - F.col("runs_scored")))).first()[0] or 0.0
    row = (train.count(), test.count(), float(mae), float(med_mae))
    return spark.createDataFrame([row], "train_rows long, test_rows long, mae double, "
                                        "median_mae double")


def train_quick(spark: SparkSession, src: str, cfg: StackConfig = DEFAULT_CONFIG,
                data: Datasets | None = None, tag: str = "", features: list[str] = QUICK_OUT_FEATURES):
    data = data or Datasets(spark, src)
    train, test = _split_parts(data, "quick_out", tag)
    # Weighted on the whole player table, before the split.
    model = _fitted(spark, src, "quick_out", tag, cfg, data, test, lambda: fit_weighted_boost(
        train, features, "quick_out", PLAYER_KEY, class_weights(data.players()).first()["weight"], cfg))
    return model, train, test


def train_quick_out_job(spark: SparkSession, src: str, data: Datasets | None = None,
                        tag: str = "") -> DataFrame:
    """Train (or reuse) the class-weighted quick-out classifier; report accuracy."""
    model, train, test = train_quick(spark, src, data=data, tag=tag)
    acc = _accuracy(model.transform(test), "quick_out")
    row = (train.count(), test.count(), float(acc), float(_majority(train, test, "quick_out")))
    return spark.createDataFrame([row], "train_rows long, test_rows long, accuracy double, "
                                        "majority double")


def train_test_split_job(spark: SparkSession, src: str) -> DataFrame:
    return split_table(Datasets(spark, src))


def class_weights_job(spark: SparkSession, src: str) -> DataFrame:
    return class_weights(Datasets(spark, src).players())


def model_roundtrip_job(spark: SparkSession, src: str, data: Datasets | None = None,
                        tag: str = "") -> DataFrame:
    """Reload each saved model and compare it with what it predicted before it was saved."""
    data = data or Datasets(spark, src)
    rows = []
    for name, trainer in (("winner", train_winner), ("runs", train_runs), ("quick_out", train_quick)):
        test = trainer(spark, src, data=data, tag=tag)[2]
        path = _latest_model(spark, model_dir(spark, src, name, tag))
        before = spark.read.parquet(f"{path}/test_predictions")
        again = _read_model(spark, name, path)
        after = again.transform(test).select(*before.columns)
        same = before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
        rows.append((name, len(again.features), int(same)))
    return spark.createDataFrame(rows, "model string, features int, identical int")


# --- batch scoring -------------------------------------------------------

def trained_model(spark: SparkSession, src: str, name: str):
    """The latest saved model of ``name``, training it first when none is saved."""
    model = load_model(spark, src, name)
    if model is None:
        train = {"winner": train_winner, "runs": train_runs, "quick_out": train_quick}[name]
        model = train(spark, src)[0]
    return model


def trained_models(spark: SparkSession, src: str) -> dict:
    """The three models by name, and under ``codes`` the vocabularies they were trained with."""
    models = {name: trained_model(spark, src, name) for name in FEATURE_LISTS}
    return models | {"codes": saved_codes(spark, src)}


def winner_scores(model: StackedModel, look: RequestLookups) -> DataFrame:
    """request_id, prob_t1, prob_t2 in percent, for the requests that can be scored."""
    share = (vector_to_array("probability")[1] * 100.0).alias("prob_t1")
    return model.transform(look.match_features).select("request_id", share).withColumn(
        "prob_t2", 100.0 - F.col("prob_t1"))


def batter_scores(look: RequestLookups, codes: DataFrame, runs: StackedModel, quick_out: WeightedBoost) -> DataFrame:
    """request_id, batter, expected_runs, quick_out for every known batter of the first side."""
    bf = with_codes(look.batter_features, codes, "batter", "team1", "team2", "venue")
    expected = runs.transform(bf).select(
        "request_id", "batter", F.greatest(F.col("prediction"), F.lit(0.0)).alias("expected_runs"))
    flags = quick_out.transform(bf).select(
        "request_id", "batter", F.col("prediction").cast("int").alias("quick_out"))
    return expected.join(flags, ["request_id", "batter"])


def score_requests(spark: SparkSession, src: str, requests: DataFrame | None = None,
                   tables: ScoringTables | None = None,
                   models: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """(winner scores, batter scores) for a request table.

    ``models`` takes loaded models by name, for callers that score repeatedly.
    """
    models = models or trained_models(spark, src)
    requests = requests if requests is not None else read_requests(spark, src)
    tables = replace(tables or ScoringTables.from_source(spark, src), codes=models["codes"])
    look = RequestLookups(requests, tables)
    base = R.distinct_requests(requests).select("request_id").join(look.par, "request_id").join(
        look.quality.select("request_id", "reason"), "request_id")
    winners = base.join(winner_scores(models["winner"], look), "request_id", "left").select(
        "request_id", "prob_t1", "prob_t2", "par", "reason")
    return winners, batter_scores(look, tables.codes, models["runs"], models["quick_out"])


def top_batters(scores: DataFrame, k: int = 7) -> DataFrame:
    """Per request, the k highest expected scores; ties by batter name."""
    w = Window.partitionBy("request_id").orderBy(F.desc("expected_runs"), "batter")
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k).select("request_id", "rank", "batter", "expected_runs", "quick_out")


def score_match_winner_job(spark: SparkSession, src: str) -> DataFrame:
    return score_requests(spark, src)[0]


def score_batters_job(spark: SparkSession, src: str) -> DataFrame:
    return score_requests(spark, src)[1]


def top_batters_job(spark: SparkSession, src: str) -> DataFrame:
    return top_batters(score_requests(spark, src)[1])


def score_legacy_batters_job(spark: SparkSession, src: str) -> DataFrame:
    """Score batters with models of the older 14- and 12-feature layouts, trained on first use."""
    data = Datasets(spark, src)
    runs = train_runs(spark, src, data=data, tag="legacy", features=LEGACY_RUNS_FEATURES)[0]
    quick_out = train_quick(spark, src, data=data, tag="legacy", features=LEGACY_QUICK_OUT_FEATURES)[0]
    codes = saved_codes(spark, src, "runs", "legacy")
    tables = replace(ScoringTables.from_source(spark, src), codes=codes)
    return batter_scores(RequestLookups(read_requests(spark, src), tables), codes, runs, quick_out)


def score_legacy_multiclass_job(spark: SparkSession, src: str) -> DataFrame:
    """Team probabilities read from a model whose classes are team codes.

    A multinomial logistic model is fitted on the match table with the
    winner's team code as the class; each request reads team1's and
    team2's class probabilities (0 for a class the model never saw),
    without rescaling them to 100.
    """
    data = Datasets(spark, src)
    team_codes = data.codes.where(F.col("vocabulary") == "team").select(
        F.col("label").alias("_w"), F.col("code").alias("winner_code"))
    hist = data.winner().join(data.tables.headers.select("match_id", F.col("winner").alias("_w")),
                              "match_id").join(team_codes, "_w")
    x = VectorAssembler(inputCols=M.WINNER_FEATURES, outputCol="_x").transform(
        hist.withColumn("winner_code", F.col("winner_code").cast("double")))
    model = LogisticRegression(featuresCol="_x", labelCol="winner_code", family="multinomial",
                               maxIter=50, regParam=0.01).fit(x)
    look = RequestLookups(read_requests(spark, src), ScoringTables.from_source(spark, src))
    feats = VectorAssembler(inputCols=M.WINNER_FEATURES, outputCol="_x").transform(look.match_features)
    scored = model.transform(feats).withColumn("_p", vector_to_array("probability"))
    def prob(code: str) -> F.Column:
        return F.coalesce(F.get(F.col("_p"), F.col(code)), F.lit(0.0)) * 100.0

    return scored.select("request_id", prob("t1_enc").alias("prob_t1"), prob("t2_enc").alias("prob_t2"))
