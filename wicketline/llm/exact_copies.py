"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of fixed size.  Equal blocks get the same integer
name, different blocks different names; then adjacent names are paired and each
distinct pair gets a name of its own, again and again, until one name is left
of each document.  Two documents end with the same name only if all of their
bytes agree, whatever the length of the texts.

A block's digest serves only to look its name up without moving the text a
second time.  The names come from the sorted blocks themselves, and the step
fails if one digest stood for two blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm.tables import keep_documents, read_table, written

BLOCK_BYTES = 8192


def _blocks(text, size: int):
    """Array of the consecutive blocks of a binary text; one empty block for an empty text."""
    last = F.greatest(F.lit(0), F.floor((F.length(text) - 1) / size)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _address(block):
    return F.unhex(F.sha2(block, 256))


def _block_names(texts: DataFrame, size: int) -> DataFrame:
    """address, name: an integer for each distinct block, in sorted order within a partition."""
    blocks = texts.select(F.explode(_blocks(F.col("bytes"), size)).alias("block"))
    distinct = blocks.select(_address(F.col("block")).alias("address"), "block").distinct()
    names = written(
        distinct.sortWithinPartitions("block").select(
            "address", F.monotonically_increasing_id().alias("name")
        ),
        "block-names",
    )
    total, addresses = names.agg(F.count("*"), F.countDistinct("address")).first()
    if total != addresses:
        raise RuntimeError("two different blocks have the same digest")
    return names


def name_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: row, doc_id, text_sha256, blocks, name.

    ``blocks`` and ``name`` together are equal exactly for equal texts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    parts = written(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2("bytes", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("bytes"), block_bytes), _address).alias("addresses"),
        ),
        "block-addresses",
    )
    blocks = parts.select("row", F.size("addresses").alias("left"), F.posexplode("addresses").alias("pos", "address"))
    level = blocks.join(_block_names(texts, block_bytes), "address").select("row", "left", "pos", "name")
    most = parts.agg(F.max(F.size("addresses"))).first()[0] or 1
    done = [level.filter("left = 1").select("row", "name")]
    level = level.filter("left > 1")
    while most > 1:
        pairs = written(
            level.groupBy("row", "left", F.floor(F.col("pos") / 2).alias("pos")).agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
            ),
            "name-pairs",
        )
        names = written(
            pairs.select("first", "second").distinct().withColumn("name", F.monotonically_increasing_id()),
            "pair-names",
        )
        most = (most + 1) // 2
        named = pairs.join(names, ["first", "second"]).select(
            "row", F.ceil(F.col("left") / 2).alias("left"), "pos", "name"
        )
        done.append(named.filter("left = 1").select("row", "name"))
        level = named.filter("left > 1")
    names = done[0]
    for more in done[1:]:
        names = names.union(more)
    return parts.select("row", "doc_id", "text_sha256", F.size("addresses").alias("blocks")).join(names, "row")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents with identical text; the row with the largest doc_id stays.

    Returns one row per row of ``docs``: doc_id, keep_id, group_size, kept,
    text_sha256.  A null text counts as empty, and a null doc_id as smaller
    than any other.  Of repeated rows with the same doc_id and text exactly one
    is kept.  An empty table gives an empty result; other columns are ignored.
    """
    named = written(name_documents(docs, block_bytes), "document-names")
    groups = written(
        named.groupBy("blocks", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
        ),
        "copy-groups",
    )
    return named.join(groups, ["blocks", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of identical texts."""
    groups = exact_copies(docs)
    kept = groups.groupBy("doc_id", "text_sha256").agg(
        F.count("*").alias("copies"), F.max("kept").alias("kept")
    )
    return keep_documents(docs, kept.filter("kept"))


def exact_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_copies(read_table(spark, source_dir, "documents"))
