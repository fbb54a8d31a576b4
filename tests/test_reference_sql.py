"""Each deterministic job equals its reference SQL run by DuckDB.

Runs on the small scale and on the ``odd`` tables (nulls, repeated rows
and repeated keys).
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from wicketline.operators import catalog, matches, players
from wicketline.plans import features as J


REQUEST_CASES = {
    "request_par_lookup": "REQUEST_PAR_LOOKUP_SQL",
    "request_rates_lookup": "REQUEST_RATES_LOOKUP_SQL",
    "request_phase_profile": "REQUEST_PHASE_PROFILE_SQL",
    "request_roster_strength": "REQUEST_ROSTER_STRENGTH_SQL",
    "prematch_requests": "PREMATCH_REQUESTS_SQL",
    "request_quality_check": "REQUEST_QUALITY_CHECK_SQL",
    "batter_request_features": "BATTER_REQUEST_FEATURES_SQL",
    "filter_known": "FILTER_KNOWN_SQL",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REQUEST_CASES))
def test_request_job_equals_reference_sql(spark, name, scale):
    from wicketline.operators import requests as R
    from wicketline.plans import requests as RJ

    job = getattr(RJ, f"{name}_job")
    src = data_dir(scale)
    assert_same_rows(job(spark, src), duck(src).sql(getattr(R, REQUEST_CASES[name])))


def test_per_innings_features(spark):
    src = data_dir("sf0.01")
    rows = J.per_innings_player_features_job(spark, src)
    # Who never batted twice in a match has the values of the per-match table.
    twice = rows.groupBy("match_id", "batter").count().where("count > 1").select("batter").distinct()
    names = [c for c in rows.columns if c != "innings"]
    once, known = rows.join(twice, "batter", "left_anti"), J.build_player_features_job(spark, src)
    plain = known.join(twice, "batter", "left_anti").select(*names)
    assert once.count() and once.select(*names).exceptAll(plain).isEmpty() and plain.exceptAll(once.select(*names)).isEmpty()


def test_second_innings_knows_the_first(spark):
    """A made-up batter with 60 runs over innings 1 and 3 of a first match, then another match."""
    from wicketline.operators.careers import per_innings_player_features

    balls = [(1, "2026-01-01", i, b, 6) for i in (1, 3) for b in range(5)] + [(2, "2026-01-09", 1, 0, 1)]
    clean_rows = spark.createDataFrame(balls, "match_id long, date string, innings int, ball int, runs_batter int").selectExpr(
        "*", "'Test' match_format", "'V' venue", "'A' batter", "0 over").withColumn("date", F.to_date("date"))
    rows = {(r.match_id, r.innings): r for r in per_innings_player_features(clean_rows).collect()}
    assert [rows[k].career_runs_avg for k in ((1, 1), (1, 3))] == [0, 60] and rows[2, 1].career_matches == 2
