"""Win probabilities of chases: their laws, and the saved model."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir, duck
from wicketline.ml.chase import score_past_chases, with_chase_features
from wicketline.operators.matches import _match_sql
from wicketline.plans.chases import chase_table, chase_win_probability_job, saved_chase_model

STATES_SQL = _match_sql("""
SELECT o.match_id, o.overs, f.fi_runs + 1 AS target, sum(c.runs_total) AS runs, count(c.player_out) AS wickets
FROM (SELECT DISTINCT match_id, "over" + 1 AS overs FROM clean WHERE innings = 2) o
JOIN headers h USING (match_id) JOIN figures f USING (match_id)
JOIN clean c ON c.match_id = o.match_id AND c.innings = 2 AND c."over" < o.overs
WHERE h.is_t20 = 1 OR h.is_odi = 1 GROUP BY ALL""")


def test_chases_are_complete_and_beat_their_mean(spark):
    src = data_dir("sf0.01")
    found = chase_win_probability_job(spark, src)
    rows = found.collect()
    assert {tuple(r)[:5] for r in rows} == set(duck(src).sql(STATES_SQL).fetchall()) and all(0 <= r.win_prob <= 1 for r in rows)
    won = {r.match_id: r.chased_won for r in chase_table(spark, src).collect()}
    assert len(won) >= 100
    mean = sum(won[r.match_id] for r in rows) / len(rows)
    error = sum((r.win_prob - won[r.match_id]) ** 2 for r in rows) / len(rows)
    assert error < 0.9 * mean * (1 - mean)


def test_own_result_does_not_matter(spark):
    rows = chase_table(spark, data_dir("sf0.01"))
    match = rows.agg(F.min("match_id")).first()[0]
    own = F.col("match_id") == match
    turned = rows.withColumn("chased_won", F.when(own, 1 - F.col("chased_won")).otherwise(F.col("chased_won")))
    before, after = ([r.win_prob for r in score_past_chases(t).where(own).orderBy("overs").collect()] for t in (rows, turned))
    assert before and max(abs(a - b) for a, b in zip(before, after)) < 1e-6


def test_saved_model_is_read_back(spark):
    src = data_dir("sf0.01")
    fitted, again = saved_chase_model(spark, src), saved_chase_model(spark, src)
    assert fitted.features == again.features and fitted.model.coefficients == again.model.coefficients


def test_few_or_no_chases(spark):
    """Made-up states: one match, then none."""
    states = spark.createDataFrame([(1, 1, 100, 5, 0, 0, 1), (1, 2, 100, 9, 1, 0, 1)],
                                   "match_id long, overs int, target long, runs long, wickets long, is_odi int, chased_won int")
    assert [r.win_prob for r in score_past_chases(with_chase_features(states)).collect()] == [0.5, 0.5]
    assert score_past_chases(with_chase_features(states.limit(0))).count() == 0
