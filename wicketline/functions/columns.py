"""Column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered date patterns of the delivery store; the first that parses wins.
DATE_PATTERNS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy",
    "yyyy/MM/dd",
    "MMM dd, yyyy",
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """``num / den`` as a double, ``default`` when the denominator is 0 or null."""
    n, d = col_(num), col_(den)
    return F.when(d != 0, F.try_divide(n.cast("double"), d.cast("double"))).otherwise(
        F.lit(float(default))
    )


# Loose shape of each pattern: every text a pattern can read matches its
# shape, so a shape check first skips parse attempts that would only fail
# (a failed parse is far costlier than a regular-expression test).
DATE_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]+-[0-9]+-[0-9]+$",
    "yyyy-MM-dd HH:mm:ss": r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+$",
    "dd/MM/yyyy": r"^[0-9]+/[0-9]+/[0-9]+$",
    "yyyy/MM/dd": r"^[0-9]+/[0-9]+/[0-9]+$",
    "MMM dd, yyyy": r"^[A-Za-z]+ [0-9]+, [0-9]+$",
}


def trimmed(c: str | Column) -> Column:
    """The text without white space around it."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def parse_trimmed_date(text: Column, patterns=DATE_PATTERNS) -> Column:
    """Date read by the first matching pattern; else null."""
    return F.coalesce(*[
        F.when(text.rlike(DATE_SHAPES[p]), F.try_to_date(text, p)) if p in DATE_SHAPES
        else F.try_to_date(text, p)
        for p in patterns
    ])


def parse_date_text(c: str | Column, patterns=DATE_PATTERNS) -> Column:
    """Date read by the first matching pattern, after trimming; else null."""
    return parse_trimmed_date(trimmed(c), patterns)


def is_t20(fmt: str | Column) -> Column:
    """1 when the format text contains ``T20`` or ``IPL`` (case-sensitive)."""
    f = col_(fmt)
    return F.coalesce((f.contains("T20") | f.contains("IPL")).cast("int"), F.lit(0))


def is_odi(fmt: str | Column) -> Column:
    """1 when the format text contains ``ODI`` (case-sensitive)."""
    f = col_(fmt)
    return F.coalesce(f.contains("ODI").cast("int"), F.lit(0))


def flag_eq(a: str | Column, b: str | Column) -> Column:
    """1 when both sides are equal and non-null, else 0."""
    return F.coalesce((col_(a) == col_(b)).cast("int"), F.lit(0))


def empty_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(x == "", F.lit(None).cast("string")).otherwise(x)


def pair_key(a: str | Column, b: str | Column) -> tuple[Column, Column]:
    """The two names in binary order: (lesser, greater)."""
    return F.least(col_(a), col_(b)), F.greatest(col_(a), col_(b))


def ema_frame_rows(alpha: float, tol: float = 1e-16) -> int:
    """Rows after which the weight (1 - alpha)^j drops below ``tol``."""
    return int(math.ceil(math.log(tol) / math.log(1.0 - alpha)))


def adjusted_ema(history: Column, alpha: float) -> Column:
    """Adjusted exponential mean of an array ordered oldest first.

    Returns sum((1-a)^j x_j) / sum((1-a)^j) with j = 0 for the last element,
    folding n <- (1-a) n + x and d <- (1-a) d + 1 so that long histories
    never overflow.  An empty array gives 0.
    """
    decay = F.lit(1.0 - alpha)
    folded = F.aggregate(
        history,
        F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("d")),
        lambda acc, x: F.struct(
            (acc["n"] * decay + x.cast("double")).alias("n"),
            (acc["d"] * decay + F.lit(1.0)).alias("d"),
        ),
        lambda acc: F.when(acc["d"] > 0, acc["n"] / acc["d"]).otherwise(F.lit(0.0)),
    )
    return folded


def project_total(runs: str | Column, overs: str | Column) -> tuple[Column, Column]:
    """Current run rate and projected total from runs and decimal overs.

    ``crr = runs / overs``; the projection is ``floor(crr * 50)`` past 20
    overs, else ``floor(crr * 20)``; both are 0 at zero overs.
    """
    r, o = col_(runs).cast("double"), col_(overs).cast("double")
    crr = F.when(o > 0, r / o).otherwise(F.lit(0.0))
    projected = F.when(
        o > 0, F.floor(crr * F.when(o > 20, F.lit(50.0)).otherwise(F.lit(20.0)))
    ).otherwise(F.lit(0)).cast("long")
    return crr, projected
