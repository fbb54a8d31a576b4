"""Column expressions checked on small rows built here, odd ones included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wicketline.functions.columns import adjusted_ema, is_odi, is_t20, parse_date_text, project_total, ratio
from wicketline.operators.clean import clean_deliveries
from wicketline.sources.schemas import DELIVERIES_RAW


def test_project_total(spark):
    rows = [(85.0, 10.3), (101.0, 20.1), (0.0, 0.0), (40.0, None), (250.0, 45.0), (12.0, 0.4)]
    df = spark.createDataFrame(rows, "runs double, overs double")
    crr, projected = project_total("runs", "overs")
    got = [(r.crr, r.projected) for r in df.select(crr.alias("crr"), projected.alias("projected")).collect()]
    assert got[0][1] == 165 and math.isclose(got[0][0], 85 / 10.3)
    assert got[1][1] == 251
    assert got[2] == (0.0, 0)
    assert got[3] == (0.0, 0)
    assert got[4][1] == math.floor(250 / 45 * 50)
    assert got[5][1] == math.floor(12 / 0.4 * 20)


def test_format_flags_are_case_sensitive(spark):
    df = spark.createDataFrame([("T20",), ("IT20",), ("t20",), ("ODI",), ("Test",), ("IPL",)], "f string")
    got = [(r.a, r.b) for r in df.select(is_t20("f").alias("a"), is_odi("f").alias("b")).collect()]
    assert got == [(1, 0), (1, 0), (0, 0), (0, 1), (0, 0), (1, 0)]


def test_ratio_defaults_on_zero(spark):
    df = spark.createDataFrame([(3.0, 0.0), (3.0, 2.0), (None, 2.0)], "n double, d double")
    got = [r.x for r in df.select(ratio("n", "d").alias("x")).collect()]
    assert got[0] == 0.0 and got[1] == 1.5


def test_parse_date_text(spark):
    texts = ["2019-04-07", "07/04/2019", "2019/04/07", "Apr 07, 2019", "2019-04-07 00:00:00",
             "", "TBC", "31/02/2019"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date_text("t").alias("d")).collect()]
    assert all(str(d) == "2019-04-07" for d in got[:5])
    assert got[5:] == [None, None, None]


def test_adjusted_ema_matches_brute_force(spark):
    history = [[], [10.0], [10.0, 0.0], [5.0, 60.0, 12.0, 0.0]]
    df = spark.createDataFrame([(h,) for h in history], "h array<double>")
    got = [r.e for r in df.select(adjusted_ema(F.col("h"), 0.3).alias("e")).collect()]

    def brute(xs):
        # newest score is last; weights (1 - alpha)^j with j = 0 for the newest
        if not xs:
            return None
        w = [(0.7) ** j for j in range(len(xs))][::-1]
        return sum(a * b for a, b in zip(w, xs)) / sum(w)

    for g, h in zip(got, history):
        b = brute(h)
        assert (g is None and b is None) or (g is None and not h) or math.isclose(g or 0.0, b or 0.0)


def test_cleaning_reads_each_date_once_after_the_exchange(spark):
    """Reading dates is the dearest part of cleaning, and files may be few."""
    raw = spark.range(9).selectExpr(*[f"cast(id as {f.dataType.simpleString()}) as {f.name}" for f in DELIVERIES_RAW])
    plan = clean_deliveries(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1
    assert plan.index("regexp_replace(") < plan.index("RepartitionByExpression")
