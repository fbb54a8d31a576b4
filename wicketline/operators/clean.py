"""Cleaning and data-quality operators over the raw delivery store.

The raw store holds dates as mixed-format text, whole matches loaded twice
and single deliveries re-sent with changed runs.  :func:`clean_deliveries`
turns it into the fact table keyed by ``(match_id, innings, over, ball)``.

Every operator here is keyed by match: one hash exchange on ``match_id``
serves the dedup window and any per-match aggregate that follows, and a
match holds at most a few thousand deliveries, so no task ever sees an
unbounded group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketline.functions.columns import empty_to_null, parse_date_text, parse_trimmed_date, trimmed
from wicketline.sources.schemas import DELIVERIES, DELIVERY_KEY

CONTENT_COLUMNS = [f.name for f in DELIVERIES.fields if f.name != "match_id"]


def parse_match_dates(raw: DataFrame) -> DataFrame:
    """One row per distinct date text with the date it parses to (or null)."""
    texts = raw.select(F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", parse_date_text("date_text").alias("parsed"))


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """Parse dates, drop undated rows and keep one row per delivery key.

    Per key the row with the earliest date, then the smallest
    ``source_order``, wins, so the result depends neither on file order nor
    on repeated loads.  An empty ``match_won_by`` becomes null.
    """
    # Reading dates is the dearest part.  It follows the exchange, as few files with many
    # rows would leave it to few tasks.  Each text is trimmed once, in a step of its own,
    # and read once: undated rows sort last and go after the window, as a filter before it
    # would read every date again.
    by_match = raw.repartition("match_id").withColumn("date", trimmed("date"))
    first = Window.partitionBy(*DELIVERY_KEY).orderBy(F.asc_nulls_last("date"), "source_order")
    kept = (
        by_match.withColumn("date", parse_trimmed_date(F.col("date")))
        .withColumn("_rn", F.row_number().over(first))
        .where((F.col("_rn") == 1) & F.col("date").isNotNull())
        .withColumn("match_won_by", empty_to_null("match_won_by"))
    )
    return kept.select(*[f.name for f in DELIVERIES.fields])


def duplicate_load_report(raw: DataFrame) -> DataFrame:
    """Per match: raw rows, distinct keys, repeats and conflicting keys.

    A key conflicts when its rows differ in any column other than
    ``source_order``; ``bad_date`` flags a match whose date text does not
    parse.
    """
    content = [c for c in raw.columns if c not in ("source_order",)]
    by_match = raw.repartition("match_id")
    variants = (
        by_match.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("_variants"))
        .groupBy("match_id").agg(
            F.count(F.lit(1)).alias("keys"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
        )
    )
    rows = by_match.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.max(parse_date_text("date").isNull().cast("int")).alias("bad_date"),
    )
    return rows.join(variants, "match_id").select(
        "match_id",
        "raw_rows",
        "keys",
        (F.col("raw_rows") - F.col("keys")).alias("repeat_rows"),
        "conflicting_keys",
        "bad_date",
    )


def busiest_venue(raw: DataFrame, fmt: str = "T20", innings: int = 1) -> DataFrame:
    """One-row frame naming the venue with most matches in the audit slice."""
    slice_ = raw.where(
        F.col("venue").isNotNull() & F.col("match_format").contains(fmt)
        & (F.col("innings") == innings)
    )
    counts = slice_.groupBy("venue").agg(F.count_distinct("match_id").alias("_m"))
    return counts.orderBy(F.desc("_m"), "venue").limit(1).select("venue")


def innings_audit(
    raw: DataFrame, venue: str | None = None, fmt: str = "T20", innings: int = 1
) -> DataFrame:
    """Raw row counts and runs per match for one venue, format text and innings.

    Works on the raw, undeduplicated rows, so repeated loads show up as
    ``raw_rows`` above ``distinct_keys``.  Without a venue the busiest venue
    of the slice is audited.
    """
    slice_ = raw.where(F.col("match_format").contains(fmt) & (F.col("innings") == innings))
    if venue is None:
        slice_ = slice_.join(F.broadcast(busiest_venue(raw, fmt, innings)), "venue", "left_semi")
    else:
        slice_ = slice_.where(F.col("venue") == venue)
    return slice_.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum("runs_total").cast("long").alias("runs"),
        F.count_distinct("over", "ball").alias("distinct_keys"),
    )


def innings_preview(
    raw: DataFrame, match_id: int | None = None, innings: int = 1, n: int = 15
) -> DataFrame:
    """First ``n`` deliveries of one innings of one match, as loaded.

    Without a match id the smallest match id that has the innings is shown.
    """
    rows = raw.where(F.col("innings") == innings)
    if match_id is None:
        first = rows.agg(F.min("match_id").alias("match_id"))
        rows = rows.join(F.broadcast(first), "match_id", "left_semi")
    else:
        rows = rows.where(F.col("match_id") == match_id)
    return (
        rows.orderBy("over", "ball", "source_order")
        .limit(n)
        .select("source_order", "over", "ball", "batter", "bowler", "runs_total")
    )


# Reference SQL (DuckDB) over the raw ``deliveries`` view.
PARSE_DATE_SQL = """coalesce(
  try_strptime(trim({c}), '%Y-%m-%d'),
  try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S'),
  try_strptime(trim({c}), '%d/%m/%Y'),
  try_strptime(trim({c}), '%Y/%m/%d'),
  try_strptime(trim({c}), '%b %d, %Y'))::DATE"""

CLEAN_DELIVERIES_CTE = f"""clean AS (
  SELECT match_id, date, match_format, batting_team, bowling_team, innings, "over", ball,
         batter, bowler, runs_batter, runs_total, player_out, venue, city,
         nullif(match_won_by, '') AS match_won_by, toss_winner, toss_decision
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id, innings, "over", ball ORDER BY date, source_order) AS rn
    FROM (SELECT * REPLACE ({PARSE_DATE_SQL.format(c='date')} AS date) FROM deliveries)
    WHERE date IS NOT NULL)
  WHERE rn = 1)"""

CLEAN_DELIVERIES_SQL = f"WITH {CLEAN_DELIVERIES_CTE} SELECT * FROM clean"

PARSE_MATCH_DATES_SQL = f"""
SELECT date_text, {PARSE_DATE_SQL.format(c='date_text')} AS parsed
FROM (SELECT DISTINCT date AS date_text FROM deliveries)"""

DUPLICATE_LOAD_REPORT_SQL = f"""
WITH variants AS (
  SELECT match_id, innings, "over", ball, count(*) AS n FROM (
    SELECT DISTINCT * EXCLUDE (source_order) FROM deliveries)
  GROUP BY ALL),
k AS (
  SELECT match_id, count(*)::BIGINT AS keys, count_if(n > 1)::BIGINT AS conflicting_keys
  FROM variants GROUP BY match_id),
r AS (
  SELECT match_id, count(*)::BIGINT AS raw_rows,
         max(CASE WHEN {PARSE_DATE_SQL.format(c='date')} IS NULL THEN 1 ELSE 0 END)::INT AS bad_date
  FROM deliveries GROUP BY match_id)
SELECT r.match_id, raw_rows, keys, raw_rows - keys AS repeat_rows, conflicting_keys, bad_date
FROM r JOIN k USING (match_id)"""

INNINGS_AUDIT_SQL = """
WITH slice AS (
  SELECT * FROM deliveries WHERE contains(match_format, 'T20') AND innings = 1),
v AS (
  SELECT venue FROM slice WHERE venue IS NOT NULL GROUP BY venue
  ORDER BY count(DISTINCT match_id) DESC, venue LIMIT 1)
SELECT match_id, count(*)::BIGINT AS raw_rows, sum(runs_total)::BIGINT AS runs,
       count(DISTINCT ("over", ball))::BIGINT AS distinct_keys
FROM slice WHERE venue = (SELECT venue FROM v)
GROUP BY match_id"""

INNINGS_PREVIEW_SQL = """
SELECT source_order, "over", ball, batter, bowler, runs_total
FROM deliveries
WHERE innings = 1 AND match_id = (SELECT min(match_id) FROM deliveries WHERE innings = 1)
ORDER BY "over", ball, source_order LIMIT 15"""
