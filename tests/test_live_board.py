"""The line log of the board stream gets one file for each bucket of polls that a batch touches."""

from __future__ import annotations

from pathlib import Path

from wicketline.sources.schemas import SCOREBOARD_POLLS
from wicketline.streaming.live_board import POLL_BUCKET, process_batch, read_lines


def test_one_file_for_each_bucket(spark, tmp_path):
    # Empty feeds made up for the test, dealt over more partitions than one.
    rows = [(poll, None, rank, '{"events": []}') for poll in range(0, 3 * POLL_BUCKET, 64) for rank in (0, 1)]
    order = ["poll_id", "fetched_at", "feed_rank", "payload"]
    polls = spark.createDataFrame([dict(zip(order, row)) for row in rows], SCOREBOARD_POLLS).repartition(8)
    state = f"file://{tmp_path}/state"
    assert process_batch(spark, polls, 0, state) == 3
    for bucket in range(3):
        assert len(list(Path(tmp_path, "state", "lines", f"pbucket={bucket}").glob("*.parquet"))) == 1
    assert read_lines(spark, state).count() == len(rows)
