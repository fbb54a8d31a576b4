"""Form over long careers: right means at a cost that doesn't grow with the career."""

import datetime

import pytest
from pyspark.sql import functions as F

from wicketline.functions.columns import adjusted_ema
from wicketline.operators.players import with_form

SCORES = "match_id long, date date, match_format string, batter string, batting_team string, runs_scored long"


def test_form_follows_every_earlier_score_of_a_long_career(spark):
    first = datetime.date(1990, 1, 1)
    scores = [None if i % 97 == 5 else (i * 37) % 101 for i in range(1100)]
    rows = [(i, first + datetime.timedelta(days=i), "T20", "A", "X", s) for i, s in enumerate(scores)]
    form = with_form(spark.createDataFrame(rows, SCORES))
    assert "collect_list" not in form._jdf.queryExecution().optimizedPlan().toString()

    found = {r.match_id: r for r in form.collect()}
    some = [0, 1, 2, 6, 349, 350, 351, 353, 354, 355, 700, 708, 1099]
    means = spark.createDataFrame([(i, [s for s in scores[:i] if s is not None]) for i in some], "i long, h array<long>")
    for r in means.select("i", *[adjusted_ema(F.col("h"), a).alias(c) for c, a in (("form", 0.3), ("fast", 0.5), ("slow", 0.1))]).collect():
        assert found[r.i].ema_form == pytest.approx(r.form, abs=1e-9)
        assert found[r.i].form_momentum == pytest.approx(r.fast - r.slow, abs=1e-9)


def test_equal_scores_have_no_momentum(spark):
    rows = [(i, datetime.date(2020, 1, 1 + i), "T20", "A", "X", 61) for i in range(9)]
    found = with_form(spark.createDataFrame(rows, SCORES)).where("match_id > 0").select("ema_form", "form_momentum").distinct()
    assert [tuple(r) for r in found.collect()] == [(61.0, 0.0)]
