"""Group spelling variants: words that differ from a far more frequent one by a single edit.

One edit leaves either the first or the last half of a word as it was.  So words
meet in tiles of equal length (give or take one) and equal first or last half.
In a tile, words are rows of a matrix of code points, padded on the right to
compare beginnings and on the left to compare ends.  Two words are one edit apart
if their common beginning and common end together reach the longer length minus
one.  Large tiles are cut into chunks, and each pair of chunks is a unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm.tables import read_table, written

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_TIMES = 7, 2
#: How much more frequent a word must be to be the form of another.
RATIO = 10
#: One letter in so many words, chosen by a hash, is left out while words are counted.
SLIP = 31
CHUNK = 1024
#: Pairs of words that one call of the Python function compares, on average.
PAIRS_AT_ONCE = 1 << 24


def slipped_words(docs: DataFrame, least_length: int = LEAST_LENGTH, slip: int = SLIP) -> DataFrame:
    """word: each run of letters with A-Z in lower case, some with one letter left out.

    A run loses a letter if the CRC-32 of ``<doc_id>:<run>`` is divisible by ``slip``.
    That makes misspellings whose correct form is known.  Runs that end up shorter
    than ``least_length`` are left out.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(runs).alias("run"))
    run = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    hashed = words.select(run.alias("run"), F.crc32(F.concat("doc", F.lit(":"), run).cast("binary")).alias("hash"))
    place = (F.col("hash") % F.length("run")).cast("int")
    without = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    word = F.when(F.col("hash") % slip == 0, without).otherwise(F.col("run"))
    return hashed.select(word.alias("word")).filter(F.length("word") >= least_length)


def common_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of rows the number of columns before the first that differs."""
    same = np.ones((len(left), len(right)), bool)
    length = np.zeros(same.shape, np.uint8 if left.shape[1] < 256 else np.int32)
    for a, b in zip(left.T, right.T):
        same &= a[:, None] == b[None, :]
        if not same.any():
            break
        length += same
    return length


def code_points(words: np.ndarray, width: int) -> np.ndarray:
    """A row of code points for each word, padded with 0 on the right."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether each word of ``left`` is exactly one inserted, deleted or replaced code point off each of ``right``."""
    sizes = np.array(list(map(len, left))), np.array(list(map(len, right)))
    width = int(max(sizes[0].max(), sizes[1].max()))
    longer = np.maximum(sizes[0][:, None], sizes[1][None, :])
    close = np.abs(sizes[0][:, None] - sizes[1][None, :]) <= 1
    ends = [np.array([w[::-1] for w in words], object) for words in (left, right)]
    # Padding agrees with padding, so what two words share stops at the shorter length.
    shorter = np.minimum(sizes[0][:, None], sizes[1][None, :])
    first = np.minimum(common_lengths(code_points(left, width), code_points(right, width)), shorter)
    last = np.minimum(common_lengths(*(code_points(w, width) for w in ends)), shorter)
    return close & (first.astype(np.int64) + last >= longer - 1) & ~((sizes[0][:, None] == sizes[1]) & (first == longer))


def _tiles(words: DataFrame) -> DataFrame:
    """tile, half, word, n: each word in the tiles where it can meet words one edit away.

    A tile holds words of length ``m`` and ``m + 1`` that share their first or last
    m // 2 code points, so each word is in four.
    """
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("m")
    sized = words.select("word", "n", shorter).withColumn("half", F.floor(F.col("m") / 2).cast("int"))
    sides = F.array(
        F.concat(F.lit("<"), F.substring("word", F.lit(1), F.col("half"))),
        F.concat(F.lit(">"), F.substring("word", F.length("word") - F.col("half") + 1, F.col("half"))),
    )
    return sized.select("word", "n", "m", "half", F.explode(sides).alias("side"))


def near_words(words: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """word, n_near, best: the number of words one edit away, and the most frequent of them (n, word).

    ``words`` has word and n, each word once.  Words without such a neighbour are left
    out.  Of equally frequent neighbours the smallest in code-point order is ``best``.
    """
    tiles = written(_tiles(words), "tiles")
    sizes = tiles.groupBy("m", "side").agg(F.count("*").alias("members")).filter("members > 1")
    chunks = F.ceil(F.col("members") / chunk).cast("int")
    sizes = written(sizes.select(F.col("m").alias("of_m"), F.col("side").alias("of_side"), "members", chunks.alias("chunks")), "tile-sizes")
    pairs = sizes.agg(F.sum(F.pow("members", F.lit(2)))).first()[0] or 0
    shards = int(pairs // PAIRS_AT_ONCE) + 1
    placed = tiles.join(sizes, (tiles["m"] == sizes["of_m"]) & (tiles["side"] == sizes["of_side"]))
    own = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    units = placed.select(
        "word", "n", "m", "half", "side", own.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    ).withColumn("a", F.least("chunk", "other")).withColumn("b", F.greatest("chunk", "other"))
    dealt = units.withColumn("shard", F.pmod(F.xxhash64("m", "side", "a", "b"), F.lit(shards)))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        results = []
        for (m, side, a, b), unit in frame.groupby(["m", "side", "a", "b"], sort=False):
            words, n, chunks = (unit[c].to_numpy() for c in ("word", "n", "chunk"))
            half = int(unit["half"].iloc[0])
            left, right = (np.flatnonzero(chunks == a), np.flatnonzero(chunks == b))
            if not len(left) or not len(right):
                continue
            found = one_edit(words[left], words[right])
            lengths = np.array(list(map(len, words)))
            # Two words of length m + 1 meet in the tile of that length, and words
            # that share both halves are counted where they share the first.
            found &= np.minimum.outer(lengths[left], lengths[right]) == m
            if side[0] == ">":
                starts = np.unique([w[:half] for w in words], return_inverse=True)[1]
                found &= starts[left][:, None] != starts[right]
            one, other = np.nonzero(found)
            one, other = left[one], right[other]
            if a != b:
                one, other = np.concatenate([one, other]), np.concatenate([other, one])
            if len(one):
                results.append(_best(words, n, one, other))
        return pd.concat(results) if results else pd.DataFrame({"word": [], "n_near": [], "best_n": [], "best": []})

    found = dealt.groupBy("shard").applyInPandas(compare, "word string, n_near long, best_n long, best string")
    # The negative count makes the smallest struct the most frequent word.
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best")
    )


def _best(words: np.ndarray, n: np.ndarray, one: np.ndarray, other: np.ndarray) -> pd.DataFrame:
    """For each word in ``one`` the number of its partners and the most frequent of them."""
    order = np.lexsort((words[other].astype(str), -n[other], one))
    one, other = one[order], other[order]
    starts = np.flatnonzero(np.diff(one, prepend=-1))
    times = np.diff(starts, append=len(one))
    return pd.DataFrame({"word": words[one[starts]], "n_near": times, "best_n": n[other[starts]], "best": words[other[starts]]})


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """word, root: where the forms lead to from each word that has one."""
    roots = forms.select("word", F.col("form").alias("root"))
    covered = 1
    while covered < steps:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        covered *= 2
    return roots


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near, form_n: one row for each row of ``words`` (word, n).

    ``form`` is the most frequent word one edit away if it is at least ``ratio`` times
    as frequent, ``root`` the word that following the forms ends at.
    """
    words = written(words, "words")
    near = written(near_words(words).withColumnRenamed("word", "near_word"), "near-words")
    has_form = F.col("best.n") >= F.col("n") * ratio
    placed = written(
        words.join(near, F.col("word") == F.col("near_word"), "left").select(
            "word",
            F.when(has_form, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # Each form is ``ratio`` times as frequent as the word before it, which bounds the steps.
    steps, most = 1, words.agg(F.max("n")).first()[0] or 1
    while ratio**steps <= most:
        steps += 1
    roots = _roots(placed.filter("form is not null"), steps).withColumnRenamed("word", "formed")
    return placed.join(roots, F.col("word") == F.col("formed"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, least_times: int = LEAST_TIMES, ratio: int = RATIO, **options) -> DataFrame:
    """Variants among the words of ``docs`` that occur at least ``least_times``; see ``slipped_words``.

    Null texts have no words, and a null doc_id counts as empty text.  Repeated rows
    count as often as they occur.  Other columns are ignored.
    """
    counted = slipped_words(docs, **options).groupBy("word").agg(F.count("*").alias("n"))
    return group_variants(counted.filter(F.col("n") >= least_times), ratio)


def spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return spelling_variants(read_table(spark, source_dir, "documents"))
