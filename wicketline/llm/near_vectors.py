"""Near-duplicate vectors by cross-polytope hashing.

A fast Hadamard transform with random signs, done three times, turns a vector
in a random direction at little cost.  The axis that it then lies nearest to is
its hash.  Several hashes together name a bucket; since a near copy may fall to
the second-nearest axis, each vector goes to all buckets of its two nearest axes.
Vectors of equal label that share a bucket are compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm.linking import count_links
from wicketline.llm.tables import read_table, written

SIMILARITY = 0.93
#: More hashes in a table make buckets smaller, and need more tables to find as many pairs.
HASHES = 3
#: Share of the pairs at the least similarity that has to be found; closer pairs are found more often.
RECALL = 0.995
TRIALS = 4000
SEED = 7
USABLE = """
    vec_id is not null and label is not null and size(embedding) > 0
    and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < float('infinity'))
    and exists(embedding, x -> x <> 0)
"""


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pad to a power of two, then flip signs and apply the Hadamard transform for each row of ``signs``."""
    size = signs.shape[-1]
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors
    for flips in signs:
        turned *= flips
        step = 1
        while step < size:
            halves = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2)
            turned = turned.reshape(len(vectors), size)
            step *= 2
        turned /= np.sqrt(size)
    return turned


def buckets(vectors: np.ndarray, labels: np.ndarray, hashes: int, tables: int, seed: int) -> np.ndarray:
    """The buckets of each vector, 2**hashes in each table, as 64-bit numbers."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    random = np.random.default_rng(seed)
    found = []
    for table in range(tables):
        nearest = []
        for _ in range(hashes):
            turned = rotate(vectors, random.choice([-1.0, 1.0], (3, size)))
            axes = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            below = np.take_along_axis(turned, axes, axis=1) < 0
            nearest.append((2 * axes + below).astype(np.uint64))
        for choice in product((0, 1), repeat=hashes):
            code = labels.astype(np.uint64) * np.uint64(tables) + np.uint64(table)
            # Spread first, as axes only change the last bits: labels and lengths must not meet.
            code = (code ^ (np.uint64(vectors.shape[1]) << np.uint64(40))) * np.uint64(0xC2B2AE3D27D4EB4F)
            code ^= code >> np.uint64(32)
            for axes, place in zip(nearest, choice):
                code = (code ^ axes[:, place]) * np.uint64(0x9E3779B97F4A7C15)
                code ^= code >> np.uint64(29)
            found.append(code.view(np.int64))
    return np.stack(found, axis=1)


@lru_cache(maxsize=64)
def tables_needed(length: int, similarity: float, hashes: int, recall: float, seed: int) -> int:
    """How many tables find ``recall`` of the pairs of vectors at ``similarity``.

    One table is tried on random pairs with exactly that cosine.  Tables are
    independent, so what one misses tells how many are needed.
    """
    random = np.random.default_rng(seed)
    first, other = random.normal(size=(2, TRIALS, length))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    size = np.linalg.norm(other, axis=1, keepdims=True)
    near = similarity * first + np.sqrt(1 - similarity**2) * other / np.where(size > 1e-9, size, 1)
    codes = [buckets(v, np.zeros(TRIALS, np.int64), hashes, 1, seed) for v in (first, near)]
    missed = 1 - (codes[0][:, :, None] == codes[1][:, None, :]).any(axis=(1, 2)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(missed, 1e-6)))) if missed < 1 else 1


def link_vectors(
    vectors: DataFrame,
    similarity: float = SIMILARITY,
    hashes: int = HASHES,
    recall: float = RECALL,
    seed: int = SEED,
) -> DataFrame:
    """vec_id, n_links, component_id, kept: one row for each vector.

    Vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``similarity``.  Vectors or labels that are null, and
    vectors that are empty, zero or hold a null or non-finite component link with
    nothing.  Vectors of different lengths are never linked.  Rows that repeat a
    vec_id count as vectors of their own.  Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    usable = F.coalesce(F.expr(USABLE), F.lit(False))
    keyed = written(vectors.filter(usable).withColumn("key", F.sha2(F.to_json(F.struct("label", "embedding")), 256)), "vectors")
    distinct = keyed.groupBy("key").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    distinct = written(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = pa.compute.list_value_length(lists).to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                matrix = part.column("embedding").flatten().to_numpy().reshape(-1, length).astype(np.float64)
                matrix /= np.abs(matrix).max(axis=1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                tables = tables_needed(int(length), similarity, hashes, recall, seed)
                codes = buckets(matrix, part.column("label").to_numpy(), hashes, tables, seed + int(length))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        part.column("copies"),
                        pa.array(list(codes), pa.list_(pa.int64())),
                        pa.array([row.tobytes() for row in matrix], pa.binary()),
                    ],
                    ["id", "copies", "buckets", "payload"],
                )

    def linked(payloads: np.ndarray) -> np.ndarray:
        sizes, found = np.array(list(map(len, payloads))), np.zeros((len(payloads), len(payloads)), bool)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            matrix = np.frombuffer(b"".join(payloads[rows])).reshape(len(rows), -1)
            found[np.ix_(rows, rows)] = matrix @ matrix.T >= similarity
        return found

    first = keyed.join(distinct, "key").filter("vec_id = least").dropDuplicates(["key"])
    items = written(
        first.select("id", "copies", "label", "embedding").mapInArrow(
            hash_vectors, "id long, copies long, buckets array<long>, payload binary"
        ),
        "hashed-vectors",
    )
    sized = items.withColumn("bytes", F.length("payload"))
    found = written(count_links(sized, lambda needed: items.select("id", "payload"), linked).withColumnRenamed("id", "linked_id"), "linked-vectors")
    groups = written(
        distinct.join(found, distinct["id"] == found["linked_id"], "left").select(
            "key",
            "least",
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        ),
        "vector-groups",
    )
    smallest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = written(groups.join(smallest, "component"), "named-vector-groups")
    placed = keyed.join(groups, "key").select("vec_id", "n_links", "component_id")
    alone = vectors.filter(~usable)
    return placed.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def link_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_vectors(read_table(spark, source_dir, "embeddings"))
