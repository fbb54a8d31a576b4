"""Skew-safe prior totals for keys that can hold a large share of all rows.

A plain ``sum().over(partitionBy(key).orderBy(date, ...))`` sends every row
of a key to one task.  A venue can host a tenth of all matches, so venue
and team histories use a two-level prefix scan instead:

1. aggregate per ``(key, date)`` (partial aggregation splits a hot key
   across map tasks);
2. a running sum over the per-day totals of each key, whose rows are
   bounded by the number of calendar days, not by the number of matches;
3. a running sum within each ``(key, date)`` ordered by the tie column;
4. join 2 and 3 on ``(key, date)``, which spreads a hot key over its days.

The result equals the single-window prefix exactly (integer sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_totals(
    df: DataFrame,
    keys: list[str],
    measures: list[str],
    date_col: str = "date",
    tie_cols: tuple[str, ...] = ("match_id",),
    prefix: str = "prior_",
) -> DataFrame:
    """Add ``prior_<m>`` sums over strictly earlier rows and ``prior_n``.

    Rows are ordered by ``(date_col, *tie_cols)`` within each key; the tie
    columns must make that order total.  Rows with a null key are kept with
    zero history.
    """
    day = df.groupBy(*keys, date_col).agg(
        *[F.sum(m).alias(f"_d_{m}") for m in measures], F.count(F.lit(1)).alias("_d_n")
    )
    before = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    day = day.select(
        *keys, date_col,
        *[F.coalesce(F.sum(f"_d_{m}").over(before), F.lit(0)).alias(f"_b_{m}") for m in measures],
        F.coalesce(F.sum("_d_n").over(before), F.lit(0)).alias("_b_n"),
    )
    within = Window.partitionBy(*keys, date_col).orderBy(*tie_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = df.select(
        "*",
        *[F.coalesce(F.sum(m).over(within), F.lit(0)).alias(f"_w_{m}") for m in measures],
        F.coalesce(F.count(F.lit(1)).over(within), F.lit(0)).alias("_w_n"),
    )
    cond = [rows[k].eqNullSafe(day[k]) for k in keys + [date_col]]
    joined = rows.join(day, cond, "left")
    out = joined.select(
        *[rows[c] for c in df.columns],
        *[(F.col(f"_w_{m}") + F.coalesce(F.col(f"_b_{m}"), F.lit(0))).alias(f"{prefix}{m}")
          for m in measures],
        (F.col("_w_n") + F.coalesce(F.col("_b_n"), F.lit(0))).alias(f"{prefix}n"),
    )
    return out
