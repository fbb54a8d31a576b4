"""Stages follow their source: reused while it is unchanged, rebuilt once it has changed."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from wicketline.plans.features import clean_deliveries_job
from wicketline.sources import storage
from wicketline.sources.tables import read_deliveries


def test_stages_follow_the_source(spark, tmp_path):
    source = f"file://{tmp_path}/source"
    rows = read_deliveries(spark, data_dir("sf0.001"))
    rows.filter(F.col("match_id") % 2 == 0).write.parquet(f"{source}/deliveries.parquet")
    half = clean_deliveries_job(spark, source).count()
    before = storage.job_dir(spark, "clean_deliveries", source)
    assert storage.job_dir(spark, "clean_deliveries", source) == before
    assert clean_deliveries_job(spark, source).count() == half
    assert len(storage.list_subdirs(spark, before)) == 1
    rows.filter(F.col("match_id") % 2 != 0).write.mode("append").parquet(f"{source}/deliveries.parquet")
    assert clean_deliveries_job(spark, source).count() == clean_deliveries_job(spark, data_dir("sf0.001")).count() > half


def test_new_requests_rebuild_nothing(spark, tmp_path):
    source = f"file://{tmp_path}/source"
    spark.range(1).write.parquet(f"{source}/deliveries.parquet")
    before = storage.job_dir(spark, "models", source), storage.job_dir(spark, "forecasts", source, ("match_requests",))
    spark.range(1).write.parquet(f"{source}/match_requests.parquet")
    assert storage.job_dir(spark, "models", source) == before[0]
    assert storage.job_dir(spark, "forecasts", source, ("match_requests",)) != before[1]


def test_many_files_are_listed_without_a_call_for_each(spark, tmp_path, monkeypatch):
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda command, *args, **kwargs: (
        calls.append(command) or send(command, *args, **kwargs)))

    def calls_for(files: int) -> int:
        folder = tmp_path / f"{files}" / "deliveries.parquet"
        (folder / "day=1").mkdir(parents=True)
        for i in range(files):
            (folder / "day=1" / f"part-{i}.parquet").write_text(f"{i}")
        calls.clear()
        found = storage.source_files(spark, f"file://{tmp_path}/{files}", ("deliveries", "absent"))
        assert len(found) == files and all(path.endswith(".parquet") and size > 0 for path, size, _ in found)
        return sum(command.startswith("c\n") for command in calls)  # others only free objects of earlier tests

    assert calls_for(200) < calls_for(2) + 50
