"""Token ids in files: frequency-ranked, byte-aligned, with separate control bytes.

Frequent ids get small ranks, so most take one byte.  Each control byte holds
the lengths of four ranks, two bits each; the ranks' bytes follow in a column of
their own.  Readers turn control bytes into lengths by table lookup and copy all
bytes of a document at once.

The files are Parquet.  A row holds a block of documents in ascending doc_id
order and can be decoded by itself: ``ids`` lists the block's ids by frequency.
``part`` numbers the files in order of their documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.llm.bpe import vocabulary_path
from wicketline.llm.tables import read_table
from wicketline.llm.token_counts import VOCABULARY, encoder
from wicketline.sources.storage import new_version, storage_root

END_ID = 2
BLOCK_TOKENS = 2_000_000
SCHEMA = (
    "part int, start long, doc_ids array<long>, lengths array<long>, ids binary, control binary, data binary"
)
FIELDS = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("ids", pa.binary()),
        ("control", pa.binary()),
        ("data", pa.binary()),
    ]
)
BYTE = np.arange(4)
#: The four lengths, from 1 to 4 bytes, that each control byte stands for.
LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    codes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = codes
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[codes[:, None] >= BYTE]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ranks that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    padded = np.zeros((count, 4), np.uint8)
    padded[lengths[:, None] > BYTE] = np.frombuffer(data, np.uint8)
    return padded.view("<u4").reshape(-1)


class Block:
    """Documents gathered for one row."""

    def __init__(self):
        self.doc_ids: list[int | None] = []
        self.coded: list[bytes] = []
        self.size = 0

    def add(self, doc_id: int | None, coded: bytes) -> None:
        self.doc_ids.append(doc_id)
        self.coded.append(coded)
        self.size += len(coded) // 4

    def row(self, part: int, start: int) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(self.coded), "<u4")
        times = np.bincount(tokens)
        ids = np.argsort(-times, kind="stable")[: np.count_nonzero(times)].astype("<u4")
        rank_of = np.zeros(len(times), "<u4")
        rank_of[ids] = np.arange(len(ids))
        lengths = [len(c) // 4 for c in self.coded]
        values = (part, start, self.doc_ids, lengths, ids.tobytes(), *pack(rank_of[tokens]))
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, FIELDS.types)], schema=FIELDS)


def write_token_files(docs: DataFrame, path: str, end_id: int = END_ID, folder: str | None = None) -> None:
    """Encode every text of ``docs``, append ``end_id`` and write the ids to ``path``.

    A null text counts as empty and keeps its end id.  Rows with equal doc_id are
    ordered by text, null doc_ids come first, other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(vocabulary_path(folder, VOCABULARY)), TaskContext.get().partitionId()
        block, start = Block(), 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                block.add(doc_id, coder.encode(text or "") + end)
                if block.size >= BLOCK_TOKENS:
                    yield block.row(part, start)
                    block, start = Block(), start + block.size
        if block.size:
            yield block.row(part, start)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens, ids (binary, little-endian unsigned 32-bit), ids_crc32.

    ``start`` is the number of ids of all documents before this one.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ranks = unpack(row["control"], row["data"], int(lengths.sum()))
                coded = np.frombuffer(row["ids"], "<u4")[ranks].tobytes()
                ends = np.cumsum(lengths)
                found = [coded[4 * i : 4 * j] for i, j in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(found), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + ends - lengths),
                        pa.array(lengths),
                        pa.array(found, pa.binary()),
                        pa.array(list(map(zlib.crc32, found)), pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                )

    decoded = rows.mapInArrow(
        decode, "part int, doc_id long, start long, n_tokens long, ids binary, ids_crc32 long"
    )
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.select(F.col("part").alias("of_part"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("tokens"))
    starts = (  # one row per file
        parts.groupBy("of_part")
        .agg(F.sum("tokens").alias("tokens"))
        .select("of_part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    )
    return decoded.join(starts, F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"), "n_tokens", "ids", "ids_crc32"
    )


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents' ids below the shared folder and describe them from the files."""
    path = f"{storage_root(spark)}/corpus/token-files/{new_version()}"
    write_token_files(read_table(spark, source_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
