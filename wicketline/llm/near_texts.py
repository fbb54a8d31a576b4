"""Join documents whose sets of word n-grams are similar.

MinHash signatures are cut into bands; documents that agree in all rows of a
band meet in a bucket.  Bands and rows follow from the least similarity and the
share of such pairs that has to be found.  Pairs that meet are verified on their
full n-gram sets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm.linking import count_links
from wicketline.llm.tables import keep_documents, read_table, written

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 100
SEED = 11
WORD = re.compile(r"\w+")
COLUMNS_AT_ONCE = 20_000


def bands_and_rows(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The most selective banding that finds ``recall`` of the pairs at ``similarity``."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - similarity)), 1)
    for rows in range(2, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def ngram_hashes(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams of lower-case words; a shorter text is one n-gram."""
    found = WORD.findall(text.lower())
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = max(1, len(found) - words + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(min(words, len(found))):
        grams = (grams ^ hashes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def _signatures(docs: DataFrame, words: int, bands: int, rows: int, seed: int) -> DataFrame:
    """doc_id, text_sha256, ngrams (digest of the set), bytes, buckets."""
    random = np.random.default_rng(seed)
    factors = random.integers(0, 2**63, (bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    places = np.arange(bands, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, buckets = [], [], []
            for text in batch.column("text").to_pylist():
                grams = ngram_hashes(text or "", words)
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                sizes.append(grams.nbytes)
                if not len(grams):
                    buckets.append([])
                    continue
                # Blocks keep the product small for a very long text.
                least = np.min([(grams[i : i + 4096] * factors).min(axis=1) for i in range(0, len(grams), 4096)], axis=0)
                codes = places.copy()
                for row in least.reshape(bands, rows).T:
                    codes = (codes ^ row) * np.uint64(0x9E3779B97F4A7C15)
                    codes ^= codes >> np.uint64(32)
                buckets.append(codes.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_sha256"),
                    pa.array(digests, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(buckets, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_sha256", "ngrams", "bytes", "buckets"],
            )

    texts = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return texts.mapInArrow(
        sign, "doc_id long, text_sha256 string, ngrams binary, bytes long, buckets array<long>"
    )


def join_similar(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS, recall: float = RECALL, seed: int = SEED
) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links, component_id, kept, text_sha256.

    ``class_id`` is the smallest doc_id with the same set of n-grams, ``n_links``
    the number of other rows whose set has a Jaccard similarity of at least
    ``similarity``, and ``component_id`` the smallest doc_id that links lead to.
    The document with that id is kept; rows that repeat its doc_id and text are
    all marked.  Null, empty and wordless texts link with nothing and are kept.  Null
    doc_ids come before all others.  Other columns are ignored.
    """
    bands, rows = bands_and_rows(similarity, recall)
    signed = written(_signatures(docs, words, bands, rows, seed), "signatures")
    worded = signed.filter("bytes > 0")
    classes = written(
        worded.groupBy("ngrams")
        .agg(
            F.min(F.struct("doc_id", "text_sha256")).alias("least"),
            F.count("*").alias("copies"),
            F.first("bytes").alias("bytes"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("id", F.monotonically_increasing_id()),
        "ngram-classes",
    )

    def payloads(needed: DataFrame) -> DataFrame:
        wanted = needed.join(classes, "id").select("id", "least.*")
        texts = docs.select(
            F.col("doc_id").alias("of_doc"), "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("of_text")
        )
        found = texts.join(
            wanted, F.col("of_doc").eqNullSafe(F.col("doc_id")) & (F.col("of_text") == F.col("text_sha256"))
        ).select("id", "text")

        def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [ngram_hashes(text, words).tobytes() for text in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "payload"])

        return written(found.mapInArrow(hash_texts, "id long, payload binary"), "ngram-sets").dropDuplicates(["id"])

    def linked(payloads: np.ndarray) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint64) for p in payloads]
        sizes = np.array(list(map(len, sets)))
        _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owners, shared = np.repeat(np.arange(len(sets)), sizes), times[columns] > 1
        columns, owners = columns[shared], owners[shared]
        columns = np.unique(columns, return_inverse=True)[1]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(columns.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
            inside = (columns >= start) & (columns < start + COLUMNS_AT_ONCE)
            block = np.zeros((len(sets), int(columns[inside].max()) - start + 1), np.float32)
            block[owners[inside], columns[inside] - start] = 1
            both += block @ block.T
        return both >= similarity * (sizes[:, None] + sizes[None, :] - both) - 1e-6

    found = count_links(classes.select("id", "copies", "bytes", "buckets"), payloads, linked)
    found = written(found.withColumnRenamed("id", "linked_id"), "linked-texts")
    grouped = written(
        classes.join(found, classes["id"] == found["linked_id"], "left").select(
            "ngrams",
            "least",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        ),
        "linked-classes",
    )
    first = written(grouped.groupBy("component").agg(F.min("least").alias("keep")), "text-groups")
    described = written(grouped.join(first, "component").drop("component"), "described-classes")
    placed = worded.join(described, "ngrams").select(
        "doc_id",
        F.col("least.doc_id").alias("class_id"),
        "n_links",
        F.col("keep.doc_id").alias("component_id"),
        F.struct("doc_id", "text_sha256").eqNullSafe(F.col("keep")).alias("kept"),
        "text_sha256",
    )
    alone = signed.filter("bytes = 0").select(
        "doc_id", F.col("doc_id"), F.lit(0).cast("long"), F.col("doc_id"), F.lit(True), "text_sha256"
    )
    return placed.union(alone)


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group that links connect."""
    kept = join_similar(docs, **options).filter("kept").groupBy("doc_id", "text_sha256")
    return keep_documents(docs, kept.agg(F.count("*").alias("copies")))


def join_similar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return join_similar(read_table(spark, source_dir, "documents"))
