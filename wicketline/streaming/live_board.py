"""Structured Streaming job that keeps the live board current.

Landed feed lines are read as a stream with a declared schema.  Each
micro-batch (``foreachBatch``):

1. appends its lines to a line log partitioned by poll bucket;
2. re-reads only the buckets of the polls it touched (partition pruning),
   so a late primary or secondary line for an earlier poll rebuilds that
   poll's merged event list;
3. appends each touched poll's per-name contributions, stamped with the
   batch id, to a contribution log;
4. appends its failed lines to the rejects log.

The board is then, per match name, the newest poll among each poll's
latest contributions.  Logs are append-only, so a replayed batch after a
restart only adds identical rows, a late file can never replace a newer
poll, and progress lives in the stream checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketline.operators import live as L
from wicketline.sources import storage
from wicketline.sources.schemas import SCOREBOARD_POLLS

POLL_BUCKET = 1024


def _log(state_dir: str, name: str) -> str:
    return f"{state_dir}/{name}"


def _has_data(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, path) and storage.is_complete(spark, path)


def read_lines(spark: SparkSession, state_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """The line log, pruned to the given poll buckets."""
    path = _log(state_dir, "lines")
    schema = T.StructType(SCOREBOARD_POLLS.fields + [T.StructField("pbucket", T.LongType())])
    if not _has_data(spark, path):
        return spark.createDataFrame([], schema)
    lines = spark.read.schema(schema).parquet(path)
    if buckets is not None:
        lines = lines.where(F.col("pbucket").isin(buckets))
    return lines


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> int:
    """Log one micro-batch and rebuild the contributions of its polls.

    Every write appends: a committed append is never half visible, and a
    batch replayed after a restart only adds identical rows, which readers
    drop.  Returns the number of poll buckets touched (0 for an empty batch).
    """
    # Gathered by bucket: otherwise every task would write a file into every bucket.
    lines = L.distinct_lines(batch).withColumn(
        "pbucket", F.floor(F.col("poll_id") / POLL_BUCKET).cast("long")).repartition("pbucket").persist()
    try:
        lines.write.mode("append").partitionBy("pbucket").parquet(_log(state_dir, "lines"))
        # Only the bucket numbers reach the driver (for partition pruning);
        # the touched polls stay a DataFrame however large the batch.
        buckets = sorted(r["pbucket"] for r in lines.select("pbucket").distinct().collect())
        touched = len(buckets)
        if touched:
            polls = lines.select("poll_id").distinct()
            history = read_lines(spark, state_dir, buckets).join(polls, "poll_id", "left_semi")
            contrib = L.poll_contributions(history.drop("pbucket")).withColumn(
                "batch_id", F.lit(batch_id).cast("long"))
            contrib.write.mode("append").parquet(_log(state_dir, "contrib"))
            L.live_feed_rejects(lines.drop("pbucket")).write.mode("append").parquet(
                _log(state_dir, "rejects"))
    finally:
        lines.unpersist()
    return touched


def read_board(spark: SparkSession, state_dir: str) -> DataFrame:
    """The live board from the contribution log."""
    path = _log(state_dir, "contrib")
    if not _has_data(spark, path):
        return L.live_latest_board(spark.createDataFrame([], SCOREBOARD_POLLS))
    contrib = spark.read.parquet(path)
    latest = contrib.groupBy("poll_id").agg(F.max("batch_id").alias("_b"))
    current = contrib.join(latest, "poll_id").where(F.col("batch_id") == F.col("_b")).drop(
        "_b", "batch_id").dropDuplicates(["poll_id", "name"])
    return L.board_from_contributions(current)


def touched_names(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """Matches named by any version of the polls that a batch touched."""
    contrib = spark.read.parquet(_log(state_dir, "contrib")).select("poll_id", "name", "batch_id")
    polls = contrib.where(F.col("batch_id") == batch_id).select("poll_id")
    return contrib.join(polls, "poll_id", "left_semi").select("name").distinct()


def read_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    path = _log(state_dir, "rejects")
    if not _has_data(spark, path):
        return spark.createDataFrame([], "poll_id long, feed_rank int, reason string")
    return spark.read.parquet(path).dropDuplicates(["poll_id", "feed_rank"])


def run_live_board(spark: SparkSession, landing_dir: str, state_dir: str,
                   checkpoint_dir: str, landing_format: str = "parquet",
                   processing_time: str | None = None, on_batch=None):
    """Start the board stream over ``landing_dir``.

    With ``processing_time`` unset the stream processes everything landed
    so far and stops (``availableNow``); otherwise it keeps polling, as the
    scoreboard does every 60 seconds.  Returns the streaming query.
    """
    stream = spark.readStream.schema(SCOREBOARD_POLLS).format(landing_format).load(landing_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = process_batch(batch.sparkSession, batch, batch_id, state_dir)
        if on_batch is not None and touched:
            on_batch(batch.sparkSession, batch_id, touched)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=True)
    return writer.start()
