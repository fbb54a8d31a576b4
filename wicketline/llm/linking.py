"""Count links inside buckets of likely partners, without a row for each pair.

Items are put in buckets by some hash.  Members of a bucket are compared with
each other inside one task, as a matrix.  Large buckets are cut into chunks and
each pair of chunks is a unit of work of its own, so no task gets more than two
chunks at once.  Two items that share several buckets are counted in the first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.llm.components import components
from wicketline.llm.tables import written

CHUNK_ITEMS = 128
CHUNK_BYTES = 4_000_000
#: Units that one call of the Python function gets together, on average.
UNIT_ROWS = 2000


def _useful_buckets(items: DataFrame) -> DataFrame:
    """bucket, chunks: buckets with several members, one for each set of members.

    Near copies often meet in many buckets with the same members.  Sums of two
    hashes of the members tell such buckets apart from others; the first stays.
    """
    members = items.select(F.explode("buckets").alias("bucket"), "id", "bytes")
    stats = members.groupBy("bucket").agg(
        F.count("*").alias("items"),
        F.sum("bytes").alias("bytes"),
        F.expr("bit_xor(xxhash64(id))").alias("first_hash"),
        F.expr("bit_xor(xxhash64(id, 1))").alias("second_hash"),
        F.min("id").alias("least"),
    )
    chunks = F.ceil(F.greatest(F.col("items") / CHUNK_ITEMS, F.col("bytes") / CHUNK_BYTES)).cast("int")
    return (
        stats.filter("items > 1")
        .groupBy("items", "least", "first_hash", "second_hash")
        .agg(F.min("bucket").alias("bucket"), F.max("bytes").alias("bytes"))
        .select("bucket", chunks.alias("chunks"))
    )


def _together_before(shared: np.ndarray, bucket: int) -> np.ndarray:
    """True for pairs that also share a bucket smaller than this one."""
    sizes = [len(s) for s in shared]
    hashes, places = np.unique(np.concatenate(shared), return_inverse=True)
    inside = np.zeros((len(shared), len(hashes)), np.float32)
    inside[np.repeat(np.arange(len(shared)), sizes), places] = 1
    inside = inside[:, hashes < bucket]
    return inside @ inside.T > 0


def _forest(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each item the position of the smallest id that it is linked to, over any number of links."""
    order = np.argsort(ids)
    place = np.argsort(order)
    left, right, root = place[left], place[right], np.arange(len(ids))
    while True:
        before = root.copy()
        least = np.minimum(root[left], root[right])
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        root = root[root]
        if (root == before).all():
            return order[root[place]]


def count_links(
    items: DataFrame,
    payloads: Callable[[DataFrame], DataFrame],
    linked: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """id, n_links, component: one row for each item that is linked to another.

    ``items`` has id, copies (how many rows the item stands for), buckets (array
    of hashes) and bytes (the size of its payload).  ``payloads`` gets a table of
    the ids to be compared and returns their id and payload (binary).  ``linked``
    gets an array of payloads and returns a matrix that is true where two of them
    are to be linked.
    """
    useful = written(_useful_buckets(items), "buckets")
    members = items.select("id", F.explode("buckets").alias("bucket"))
    placed = written(members.join(useful, "bucket"), "bucket-members")
    # An item's list is no longer than its array of hashes.
    shared = placed.groupBy("id").agg(F.collect_set("bucket").alias("shared"))
    needed = written(items.select("id", "copies").join(shared, "id"), "linkable-items")
    described = needed.join(payloads(needed.select("id")), "id")
    chunk = F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks")).cast("int")
    units = placed.select("id", "bucket", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("with"))
    work = units.join(described, "id").withColumn(
        "unit", F.struct("bucket", F.least("chunk", "with").alias("a"), F.greatest("chunk", "with").alias("b"))
    )
    shards = F.lit(max(1, units.count() // UNIT_ROWS + 1))

    def count(frame: pd.DataFrame) -> pd.DataFrame:
        keys = frame[["bucket", "a", "b"]].to_numpy()
        order = np.lexsort(keys.T)
        starts = np.flatnonzero(np.any(np.diff(keys[order], axis=0, prepend=keys[order][:1] - 1), axis=1))
        columns = {c: frame[c].to_numpy() for c in ("id", "copies", "payload", "shared", "chunk")}
        results = []
        for rows in np.split(order, starts[1:]):
            if len(rows) < 2:
                continue
            bucket, a, b = keys[rows[0]]
            ids, copies, payloads, shared, chunks = (c[rows] for c in columns.values())
            found = np.triu(linked(payloads), 1)
            if a != b:
                found &= chunks[:, None] != chunks[None, :]
            if found.any():
                found &= ~_together_before(shared, bucket)
            left, right = np.nonzero(found)
            if len(left):
                links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
                root = ids[_forest(ids, left, right)]
                results.append(np.stack([ids, links.astype(np.int64), root])[:, links > 0])
        return pd.DataFrame(np.concatenate([np.zeros((3, 0), np.int64), *results], axis=1).T, columns=["id", "links", "root"])

    counted = written(
        work.select("id", "copies", "payload", "shared", "chunk", "unit.*", F.pmod(F.xxhash64("unit"), shards).alias("shard"))
        .groupBy("shard")
        .applyInPandas(count, "id long, links long, root long"),
        "link-counts",
    )
    groups = components(counted.select("id", "root"))
    totals = counted.groupBy("id").agg(F.sum("links").alias("n_links"))
    return totals.join(groups, totals["id"] == groups["node"], "left").select(
        "id", "n_links", F.coalesce("component", "id").alias("component")
    )
