"""Open landed ZIP archives and turn their members into rows.

Archives are read as binary files.  One archive becomes many rows, a damaged
member only a row with the reason, so nothing else of its archive is lost.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Archives that a task opens together, in bytes; a larger one is a task's only one.
TASK_BYTES = 64_000_000
#: Opened members that are passed on together, in bytes.
BATCH_BYTES = 16_000_000
MEMBERS = "file_id struct<archive: string, position: int>, archive string, member string, body string, error string"
_TYPES = [pa.struct([("archive", pa.string()), ("position", pa.int32())]), *[pa.string()] * 4]
_DAMAGED = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError, RuntimeError, NotImplementedError)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """path, length, content of every file below a folder."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", "length", "content")


def archive_members(path: str, content: bytes) -> Iterator[tuple]:
    """A row of ``MEMBERS`` for each ``.json`` member, or one for an archive that can't be opened.

    The order of members is that of the archive's directory.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _DAMAGED as error:
        yield {"archive": path, "position": -1}, path, None, None, f"not a readable archive: {error}"
        return
    for position, member in enumerate(archive.infolist()):
        if not member.filename.endswith(".json"):
            continue
        body = error = None
        try:
            body = archive.read(member).decode("utf-8")
        except UnicodeDecodeError:
            error = "not UTF-8"
        except _DAMAGED as damage:
            error = f"damaged member: {damage}"
        yield {"archive": path, "position": position}, path, member.filename, body, error


def open_archives(archives: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The ``.json`` members of archives (path, length, content): file_id, archive, member, body, error.

    ``error`` says why a member has no body.  Large and small archives are dealt to
    as many tasks as their total size asks for.
    """
    total = archives.agg(F.sum("length")).first()[0] or 0

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(_TYPES)
            names = ["file_id", "archive", "member", "body", "error"]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, _TYPES)], names)

        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                for row in archive_members(path.as_py(), content.as_py() or b""):
                    rows.append(row)
                    size += len(row[3] or "")
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        yield batch_of(rows)

    spread = archives.select("path", "content").repartition(int(total // task_bytes) + 1, "path")
    return spread.mapInArrow(unpack, MEMBERS)
