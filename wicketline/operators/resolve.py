"""Resolve loosely typed names to known batters, teams and venues.

The exact best match needs every choice of a kind to be scored against a
typed name, but no (name, choice) pair is ever materialised as a row:

1. the catalog of a kind is cut, in catalog order, into chunks held as
   arrays (``chunk_size`` names each);
2. the distinct typed names are gathered in blocks of about ``BLOCK_NAMES``, and each
   block meets each chunk of its kind once.  An Arrow-batched UDF indexes the chunk
   and returns its first best choice for every name of the block;
3. a grouped ``max_by`` per name keeps the best score, ties going to the
   earlier chunk, so the winner is the first best choice overall.

The chunk table is as large as the catalog itself.  It is broadcast when a
size check says it fits (``broadcast_bytes``); otherwise blocks meet chunks in
a join on the chunk and a salt, so no task holds all names or all choices of
a kind.  Scoring costs far more than its bytes suggest, so there are at least as
many blocks as partitions, which adaptive execution does not merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketline.functions.similarity import best_in_chunk

DEFAULT_THRESHOLD = 3.0
CHUNK_SIZE = 2000
BROADCAST_BYTES = 256 * 1024 * 1024
BLOCK_NAMES = 1000
BLOCKS_PER_SALT = 200


def normalise(text) -> F.Column:
    col = F.col(text) if isinstance(text, str) else text
    return F.lower(F.trim(col))


def catalog_chunks(choices: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """(kind, chunk, names) arrays in catalog order; ``choices`` has kind, name, rank."""
    chunked = choices.withColumn("chunk", ((F.col("rank") - 1) / chunk_size).cast("int"))
    return chunked.groupBy("kind", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("_ranked")
    ).select("kind", "chunk", F.col("_ranked.name").alias("names"))


def best_matches(names: DataFrame, choices: DataFrame, chunk_size: int = CHUNK_SIZE,
                 broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Best choice and score for each distinct (kind, n).

    ``names`` holds (kind, n) with ``n`` already normalised; ``choices``
    holds (kind, name, rank) with rank the 1-based catalog order.
    """
    spark = names.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    distinct = names.where(F.col("n").isNotNull()).select("kind", "n").distinct()
    total = max(distinct.count() // BLOCK_NAMES + 1, parts)
    block = F.pmod(F.xxhash64("n"), F.lit(total)).alias("block")
    blocks = distinct.groupBy("kind", block).agg(F.collect_list("n").alias("block_names")).repartition(parts, "kind", "block")
    chunks = catalog_chunks(choices, chunk_size)
    size = choices.agg(F.coalesce(F.sum(F.length("name") + 16), F.lit(0)).alias("b")).collect()[0]["b"]
    if size <= broadcast_bytes:
        pairs = blocks.join(F.broadcast(chunks), "kind")
    else:
        salts = total // BLOCKS_PER_SALT + 1
        salted = blocks.withColumn("_salt", F.pmod("block", F.lit(salts)))
        counts = choices.groupBy("kind").agg(((F.max("rank") - 1) / chunk_size).cast("int").alias("_last"))
        met = salted.join(F.broadcast(counts), "kind").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("_last"))))
        spread = chunks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        pairs = met.join(spread, ["kind", "chunk", "_salt"])
    scored = pairs.select("kind", "chunk", F.explode(best_in_chunk("block_names", "names")).alias("b")).select(
        "kind", "chunk", "b.n", "b")
    best = scored.groupBy("kind", "n").agg(
        F.max_by(F.col("b"), F.struct(F.col("b.score"), -F.col("chunk"))).alias("b"))
    return best.select("kind", "n", F.col("b.choice").alias("choice"), F.col("b.score").alias("score"))


def resolve_names(entries: DataFrame, choices: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  text_col: str = "text") -> DataFrame:
    """Per entry: the best choice of its kind if its score beats ``threshold``.

    ``entries`` holds (entry_id, kind, text).  An empty text scores 0 and
    resolves to nothing.
    """
    e = entries.withColumn("n", normalise(text_col))
    best = best_matches(e.select("kind", "n"), choices)
    out = e.join(best, ["kind", "n"], "left")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return out.select(
        "entry_id", "kind",
        F.when(score > threshold, F.col("choice")).alias("match"),
        F.greatest(score, F.lit(0.0)).alias("score"),
    )


def resolve_rosters(entries: DataFrame, batters: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    cap: int | None = None) -> DataFrame:
    """Comma-separated rosters into ordered lists of known batter names.

    Misses and empty parts are dropped, repeats kept; ``cap`` keeps the
    first ``cap`` names.  A roster is one entry's own text, so collecting
    its parts stays within one bounded row.
    """
    parts = entries.select(
        "entry_id", F.posexplode(F.split(F.coalesce(F.col("text"), F.lit("")), ",")).alias("pos", "part")
    ).withColumn("n", normalise("part")).withColumn("kind", F.lit("batter"))
    best = best_matches(parts.where(F.col("n") != "").select("kind", "n"), batters)
    hits = parts.join(best, ["kind", "n"], "left").where(
        F.col("score").isNotNull() & (F.col("score") > threshold))
    lists = hits.groupBy("entry_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "choice"))).alias("_p"))
    players = F.col("_p.choice")
    if cap is not None:
        players = F.slice(players, 1, cap)
    resolved = lists.select("entry_id", players.alias("players"))
    return entries.select("entry_id").join(resolved, "entry_id", "left").select(
        "entry_id", F.coalesce(F.col("players"), F.array().cast("array<string>")).alias("players"))
