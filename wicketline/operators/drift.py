"""How far features have moved: the greatest gap between two cumulative distributions.

Equal values are counted before anything is ordered.  The distinct values of a feature
are then cut into ranges, which are summed up on their own and put together by the
totals of the ranges before them, so no task orders all values of a feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000
DECIMALS = 6


def value_counts(rows: DataFrame, features: list[str], is_new: str) -> DataFrame:
    """feature, value, old, new: how many old and new rows have each value, rounded to ``DECIMALS``."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), DECIMALS).alias("value"))
                       for c in features])
    return rows.select(F.col(is_new).alias("_new"), F.explode(values).alias("_v")).groupBy("_v.feature", "_v.value").agg(
        F.count_if(~F.col("_new")).alias("old"), F.count_if("_new").alias("new"))


def feature_drift(counts: DataFrame, features: list[str], ranges: int = RANGES) -> DataFrame:
    """feature, old_rows, new_rows, drift for each of ``features``.

    ``drift`` is the greatest difference, over all x, between the shares of old and of
    new rows with a value of at most x; null without old or without new rows.  Null
    values count as rows that lie below no x.  ``ranges`` does not change the result.
    """
    totals = counts.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                           F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"))
    share = F.try_divide(F.col("value") - F.col("_lo"), F.col("_hi") - F.col("_lo"))
    placed = counts.where(F.col("value").isNotNull()).join(F.broadcast(totals), "feature").withColumn(
        "_range", F.coalesce(F.floor(share * ranges), F.lit(0)))
    earlier = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("feature", "_range").agg(F.sum("old").alias("_old"), F.sum("new").alias("_new")).select(
        "feature", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("_old", "_new")])
    inside = Window.partitionBy("feature", "_range").orderBy("value")
    reached = placed.withColumns({"old": F.sum("old").over(inside), "new": F.sum("new").over(inside)}).join(
        F.broadcast(before), ["feature", "_range"])
    gap = F.abs(F.try_divide(F.col("old") + F.col("_old"), "old_rows") - F.try_divide(F.col("new") + F.col("_new"), "new_rows"))
    gaps = reached.groupBy("feature").agg(F.max(gap).alias("_gap"))
    names = counts.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in features])).alias("feature"))
    rows = names.join(totals, "feature", "left").join(gaps, "feature", "left").fillna(0, ["old_rows", "new_rows"])
    both = (F.col("old_rows") > 0) & (F.col("new_rows") > 0)
    return rows.select("feature", "old_rows", "new_rows", F.when(both, F.coalesce("_gap", F.lit(0.0))).alias("drift"))
