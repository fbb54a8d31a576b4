"""ZIP archives, the delivery store and sets of tables; all matches are made up."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from wicketline.sources import storage


def _document(runs: int, competition: str | None = "IPL") -> str:
    deliveries = [{"batter": "A", "bowler": "B", "runs": {"batter": runs, "total": runs}}] * 2
    info = {"gender": "male", "teams": ["X", "Y"], "match_type": "T20", "competition": competition, "dates": ["2026-01-01"]}
    return json.dumps({"info": info, "innings": [{"team": "X", "overs": [{"over": 0, "deliveries": deliveries}]}]})


def _archive(members: dict[str, str | bytes], damaged: str | None = None) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        for name, body in members.items():
            archive.writestr(name, body)
    content = file.getvalue()
    if damaged:  # one byte of the stored body is changed, so that its checksum fails
        place = content.index(members[damaged].encode()) + 5
        content = content[:place] + b"#" + content[place + 1 :]
    return content


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    first = {"1.json": _document(1), "2.json": _document(2), "README.txt": "notes", "3.json": _document(3)[:-20], "4.json": b"\xff{}"}
    (folder / "01-a.zip").write_bytes(_archive(first, damaged="2.json"))
    (folder / "02-b.zip").write_bytes(_archive({"1.json": _document(4), "2.json": _document(2), "5.json": _document(5, "Other")}))
    (folder / "03-cut.zip").write_bytes(_archive({"6.json": _document(6)})[:-30])
    (folder / "04-text.zip").write_text("no archive")
    return folder


def test_unfinished_table_sets_are_not_read(spark, tmp_path):
    root, numbers = f"file://{tmp_path}/tables", spark.range(3)
    report = storage.publish_set({"a": numbers, "b": numbers.limit(1)}, root)
    assert sorted(map(tuple, report.collect())) == [("a", 3), ("b", 1)]
    complete = storage.latest_set(spark, root)
    numbers.write.parquet(f"{root}/{storage.new_version()}/a")  # as if a job had stopped here
    assert storage.latest_set(spark, root) == complete
