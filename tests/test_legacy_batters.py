"""Batters scored with the older feature layouts."""

from __future__ import annotations

from tests.conftest import data_dir
from wicketline.plans import training as TR
from wicketline.plans.requests import batter_request_features_job


def test_older_layouts_score_the_same_batters(spark):
    src = data_dir("sf0.001")
    rows = TR.score_legacy_batters_job(spark, src).collect()
    wanted = batter_request_features_job(spark, src).collect()
    assert rows and sorted((r.request_id, r.batter) for r in rows) == sorted((r.request_id, r.batter) for r in wanted)
    assert all(r.expected_runs >= 0 and r.quick_out in (0, 1) for r in rows)
    assert len({round(r.expected_runs, 6) for r in rows}) > 1
    for name, size in (("runs", 14), ("quick_out", 12)):
        assert len(TR.load_model(spark, src, name, "legacy").features) == size
        assert TR.saved_codes(spark, src, name, "legacy").count() > 0
    scored, seen = {(r.request_id, r.batter): r for r in rows}, {}
    for r in wanted:  # equal features, equal predictions
        score = scored[r.request_id, r.batter]
        assert seen.setdefault(tuple(r)[1:], (score.expected_runs, score.quick_out)) == (score.expected_runs, score.quick_out)
