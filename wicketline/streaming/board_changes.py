"""Structured Streaming job that reports what each landed poll file changes on the live board.

The result does not depend on how files fall into micro-batches.  A poll counts
from the file that brings its primary line; if its secondary line lands later,
the poll counts again from there with both.  Per match, these versions of polls
are ordered by the file that made them, and a running maximum by poll time is the
board after each file.

Each micro-batch keeps its lines, the changes and the whole board under its batch
id and reads only what earlier batches kept.  So a batch that is repeated after a
stop writes the same rows again, which readers drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wicketline.operators import live as L
from wicketline.sources import storage
from wicketline.sources.schemas import POLL_FILES

#: Polls whose lines share a folder; lines of one poll mostly land close together.
POLL_GROUP = 1024
BOARD = ("name string, poll_id long, event_id string, team1 string, team2 string, venue string, "
         "runs int, wickets int, overs double, status string")
_LINES = T.StructType([*POLL_FILES.fields, T.StructField("batch", T.LongType()), T.StructField("poll_group", T.LongType())])


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    found = storage.exists(spark, path) and storage.is_complete(spark, path)
    return spark.read.schema(schema).parquet(path) if found else spark.createDataFrame([], schema)


def poll_versions(lines: DataFrame, batch: int) -> DataFrame:
    """The lines of each poll as known when it changed: version (file_id) and the line's columns.

    ``lines`` holds each line once with the ``batch`` it first came in; only versions
    that a line of ``batch`` made are returned.
    """
    def landed(rank: int) -> F.Column:
        return F.min(F.when(F.col("feed_rank") == rank, F.struct("file_id", "batch")))

    polls = lines.groupBy("poll_id").agg(landed(0).alias("first"), landed(1).alias("second")).where("first is not null")
    later = F.when(F.col("second.file_id") > F.col("first.file_id"), F.col("second"))
    versions = polls.select("poll_id", F.explode(F.array_compact(F.array("first", later))).alias("made"))
    versions = versions.where(F.col("made.batch") == batch).select("poll_id", F.col("made.file_id").alias("version"))
    return lines.join(versions, "poll_id").where(F.col("file_id") <= F.col("version"))


def board_changes(lines: DataFrame, board: DataFrame, batch: int) -> DataFrame:
    """file_id, poll_at and the new board row of each match that a file of ``batch`` changes.

    ``board`` holds the rows of earlier batches with their poll_at.
    """
    versions = poll_versions(lines, batch).withColumn("poll_id", F.struct("poll_id", "version"))
    seen = L.poll_contributions(versions)
    times = seen.select(F.col("poll_id.version").alias("file_id"), "name", "poll_at", F.col("poll_id").alias("of"))
    rows = L.score_state(seen).withColumn("of", F.col("poll_id")).withColumn("poll_id", F.col("of.poll_id"))
    columns = [c for c in board.columns if c not in ("name", "poll_at")]
    new = rows.join(times, ["name", "of"]).select("file_id", "name", "poll_at", *columns)
    known = board.join(new.select("name").distinct(), "name", "left_semi")
    ordered = new.unionByName(known.withColumn("file_id", F.lit(-1).cast("long")))
    # The newest poll of each file, then the newest so far; of one poll its later version.
    newest = F.max(F.struct("poll_at", "poll_id", "file_id", F.struct(*columns).alias("row")))
    files = ordered.groupBy("name", "file_id").agg(newest.alias("best"))
    by_file = Window.partitionBy("name").orderBy("file_id")
    after = files.withColumn("best", F.max("best").over(by_file))
    changed = after.withColumn("before", F.lag("best").over(by_file)).where(
        (F.col("file_id") >= 0) & ~F.col("best.row").eqNullSafe(F.col("before.row")))
    return changed.select("file_id", "name", "best.poll_at", "best.row.*")


def _board_before(spark: SparkSession, state_dir: str, batch: int) -> DataFrame:
    earlier = [b for b in storage.list_subdirs(spark, f"{state_dir}/boards") if int(b) < batch]
    # A batch's folder is empty if it stopped before its board was written; then it is repeated.
    path = storage.latest_version(spark, f"{state_dir}/boards/{earlier[-1]}") if earlier else None
    schema = f"{BOARD}, poll_at timestamp"
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def process_files(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add the lines of one micro-batch and write what they change."""
    group = F.floor(F.col("poll_id") / POLL_GROUP).cast("long")
    # Gathered by group: otherwise every task could write a file into every group.
    batch.withColumn("batch", F.lit(batch_id).cast("long")).withColumn("poll_group", group).repartition(
        "poll_group").write.mode("append").partitionBy("batch", "poll_group").parquet(f"{state_dir}/lines")
    logged = _read(spark, f"{state_dir}/lines", _LINES).where(F.col("batch") <= batch_id)
    own = logged.where(F.col("batch") == batch_id)
    groups = [r[0] for r in own.select("poll_group").distinct().collect()]
    touched = logged.where(F.col("poll_group").isin(groups)).join(own.select("poll_id").distinct(), "poll_id", "left_semi")
    # A line that lands again is ignored.
    first = touched.groupBy("poll_id", "feed_rank").agg(F.min_by(F.struct("batch", "file_id", "fetched_at", "payload"),
                                                                 F.struct("batch", "file_id")).alias("line"))
    lines = first.select("poll_id", "feed_rank", "line.*")
    board = _board_before(spark, state_dir, batch_id)
    changes = board_changes(lines, board, batch_id)
    changes = spark.read.schema(changes.schema).parquet(storage.publish(changes, f"{state_dir}/changes/{batch_id:019d}"))
    newest = changes.groupBy("name").agg(F.max_by(F.struct(*[c for c in board.columns if c != "name"]), "file_id").alias("row"))
    now = board.join(newest, "name", "left_anti").unionByName(newest.select("name", "row.*"))
    storage.publish(now, f"{state_dir}/boards/{batch_id:019d}")


def read_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """All changes so far: file_id and the board row, once for each file and match."""
    root = f"{state_dir}/changes"
    paths = [storage.latest_version(spark, f"{root}/{b}") for b in storage.list_subdirs(spark, root)]
    schema = f"file_id long, {BOARD}"
    paths = [p for p in paths if p]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_board(spark: SparkSession, state_dir: str) -> DataFrame:
    """The board after the last file."""
    return _board_before(spark, state_dir, 1 << 62).drop("poll_at")


def run_board_changes(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                      processing_time: str | None = None, files_per_batch: int | None = None):
    """Start the stream over ``landing_dir``, whose files must land in the order of their ids.

    Without ``processing_time`` it takes in what has landed and stops.
    """
    reader = spark.readStream.schema(POLL_FILES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_files(batch.sparkSession, batch, batch_id, state_dir)

    writer = reader.parquet(landing_dir).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
