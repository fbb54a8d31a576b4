"""Mix sources to target weights.

Each source gets a share of the mix by its weight.  A source's repetition rate
is its target over its size; a document is taken floor(rate) times, and once
more with a probability equal to the fraction, decided by a hash of the
document, so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.llm.tables import read_table, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """source, source_size, target: one row per source.

    Sources take the weights in turn, in order of their code points with null
    last.  A target stops at ``most_repeats`` times the source's size; what is
    over is shared among the others by weight until none is above.  That fixed
    point is found directly: sources are ordered by the level (target per unit
    of weight) at which they fill up, and the first that the level left for it
    and all after it does not fill sets the level of those.  The windows run
    over one row per source, not over documents.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = (
        per_source.withColumn("place", place)
        .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * most_repeats)
        .withColumn("fills_at", F.struct((F.col("most") / F.col("weight")).alias("level"), "place"))
    )
    order = Window.orderBy("fills_at")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn(
        "level", (F.sum("source_size").over(everything) * total_share - before) / waiting
    )
    first_open = F.when(F.col("fills_at.level") > F.col("level"), F.col("fills_at"))
    level = F.min_by("level", first_open).over(everything)
    return levels.select(
        "source", "source_size", F.least("most", level * F.col("weight")).alias("target")
    )


def copies(rate: Column, *key: Column, seed: int = SEED) -> Column:
    """floor(rate), plus one with a probability equal to the fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(2**53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def _rate() -> Column:
    return F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """doc_id, size, source_size, target, taken: one row per row of ``docs``.

    A null text has size 0, a null source is a source of its own, and repeated
    rows are taken alike.  Sources without any word have target 0.  Words are counted
    twice rather than written between, so that rows keep the order of ``docs``.
    """
    sizes = _sized(docs)
    targets = written(source_targets(sizes, **options), "source-targets").withColumnRenamed("source", "of")
    joined = sizes.join(targets, sizes["source"].eqNullSafe(targets["of"]))
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies(_rate(), F.col("doc_id"), F.col("size"))).alias("taken"),
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it.

    Null texts and texts without a word count as size 0 and are taken at the rate of
    their source.  Repeated rows are taken alike.
    """
    targets = written(source_targets(_sized(docs), **options), "source-targets").select("source", _rate().alias("rate"))
    rows = docs.select(F.struct("*").alias("row"))  # so that no name of ``docs`` can clash
    times = copies(F.col("rate"), F.col("row.doc_id"), word_count(F.col("row.text")))
    return (
        rows.join(targets, F.col("row.source").eqNullSafe(F.col("source")))
        .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
        .select("row.*")
    )


def mix_sizes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mix_sizes(read_table(spark, source_dir, "documents"))
