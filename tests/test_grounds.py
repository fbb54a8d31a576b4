"""Spellings of one ground are pooled, grounds in several places are not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from wicketline.operators.grounds import POOL_GROUND_SPELLINGS_SQL, pool_ground_spellings
from wicketline.plans.features import pool_ground_spellings_job


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pooled_grounds_equal_reference_sql(spark, scale):
    src = data_dir(scale)
    assert_same_rows(pool_ground_spellings_job(spark, src), duck(src).sql(POOL_GROUND_SPELLINGS_SQL))


@pytest.mark.parametrize("venues,grounds", [
    (["A.B. Park", "AB Park", "AB Park", "AB Park, Velden"], {"AB Park"}),
    (["A.B. Park", "AB Park", "AB Park, Velden", "AB Park, Tolle"], {"A.B. Park", "AB Park, Velden", "AB Park, Tolle"}),
    (["AB Park, ", "ab park,Velden, North", None], {"AB Park, "}),
])
def test_worked_spellings(spark, venues, grounds):
    headers = spark.createDataFrame(list(enumerate(venues)), "match_id long, venue string").selectExpr(
        "*", "1 is_t20", "0 is_odi", "cast(match_id = 0 as int) toss_won_match", "1 chased_won")
    figures = headers.where("match_id > 0").select("match_id", F.lit(100).cast("long").alias("fi_runs"))
    rows = pool_ground_spellings(headers, figures).collect()
    assert {r.ground for r in rows} == grounds and len(rows) == len(set(venues) - {None})
    first = next(r for r in rows if r.venue == venues[0])
    assert first.par == 100 * (first.matches - 1) / first.matches and first.toss_rate == 1 / first.matches
