"""Mine collocations: phrases whose words follow each other more often than their parts suggest.

Phrases are counted in suffix trees that are cut off at the longest phrase's
length.  No tree of the whole text is built.  Its suffixes are dealt to groups by
their first word; where a word starts more suffixes than the memory of a task is
meant for, by their first two words, and so on.  Each group's part of the tree is
built on its own from the sorted suffixes, and the number of leaves below a node
says how often the node's phrase occurs.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.llm.tables import BLOCKS_PER_FILE, read_table, written

LONGEST = 3
LEAST_TIMES = 10
#: A phrase is dropped if a longer one makes up at least this percentage of its occurrences.
COVERED = 50
MOST_PHRASES = 2000
#: Parts in which the candidates of a language are ranked before the best of all parts meet in one task.
RANKING_PARTS = 256
#: Suffixes that a group is meant to have.
GROUP_SUFFIXES = 2_000_000
BLOCK_WORDS = 1 << 18
#: Text that is taken apart at once.
TEXT_BYTES = 1 << 20
END = b"\n"
#: A-Z becomes a-z, what ends a piece becomes END, a tab a space; all other bytes stay.
FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)
)
TOKEN, SPACE = re.compile(rb"\n|[^ \n]+"), re.compile(rb"[ \n]")
COUNTS = "lang string, phrase string, times long"


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text and an END after each piece, in lists of limited size."""
    text, start = text.translate(FOLDED), 0
    while start < len(text):
        space = SPACE.search(text, start + TEXT_BYTES)
        stop = space.start() if space else len(text)
        yield TOKEN.findall(text, start, stop)
        start = stop
    yield [END]


def _token_blocks(docs: DataFrame, longest: int, block_words: int) -> DataFrame:
    """lang, words, ids, suffixes, size: coded stretches of text of one language.

    ``words`` are the distinct words, END first, and ``ids`` the text in their
    numbers.  Only the first ``suffixes`` places start a suffix here; those after
    them are repeated by the next block.  ``size`` counts the words among them.
    """

    def block(lang: str, found: list[bytes], suffixes: int) -> pa.RecordBatch:
        coded = pa.array([END, *found], pa.binary()).dictionary_encode()
        ids = coded.indices.to_numpy()[1:]
        columns = [lang], [coded.dictionary.to_pylist()], [ids.tolist()], [suffixes], [int(np.count_nonzero(ids[:suffixes]))]
        types = pa.string(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.int32(), pa.int64()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["lang", "words", "ids", "suffixes", "size"]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                waiting: list[bytes] = []
                for place in np.flatnonzero(langs == lang).tolist():
                    for found in tokens(batch.column("text")[place].as_py() or b""):
                        waiting += found
                        if len(waiting) >= block_words + longest:
                            yield block(lang, waiting, len(waiting) - longest + 1)
                            waiting = waiting[len(waiting) - longest + 1 :]
                yield block(lang, waiting, len(waiting))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    schema = "lang string, words array<binary>, ids array<int>, suffixes int, size long"
    return written(texts.mapInArrow(cut, schema), "token-blocks", BLOCKS_PER_FILE)


class Suffixes:
    """Sorted distinct suffixes, cut off at a given length, and how often each occurs."""

    def __init__(self, columns: list[np.ndarray], times: np.ndarray, words: np.ndarray):
        order = np.lexsort(columns[::-1])
        self.columns, self.times, self.words = [c[order] for c in columns], times[order], words
        starts, self.times = self.nodes(len(columns), inner=False)
        self.columns = [c[starts] for c in self.columns]

    @classmethod
    def of_text(cls, ids: np.ndarray, suffixes: int, longest: int, words: np.ndarray) -> Suffixes:
        padded = np.concatenate([ids, np.zeros(longest, ids.dtype)])
        starts = np.flatnonzero(ids[:suffixes])
        columns = [padded[starts]]
        for k in range(1, longest):
            columns.append(np.where(columns[-1] > 0, padded[starts + k], 0))
        return cls(columns, np.ones(len(starts), np.int64), words)

    def nodes(self, depth: int, inner: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """First suffix below each node at a depth, and how often the node's phrase occurs."""
        new = np.zeros(len(self.times), bool)
        new[:1] = True
        for column in self.columns[:depth]:
            new[1:] |= column[1:] != column[:-1]
        starts = np.flatnonzero(new)
        times = np.add.reduceat(self.times, starts) if len(starts) else self.times
        whole = self.columns[depth - 1][starts] > 0 if inner else np.ones(len(starts), bool)
        return starts[whole], times[whole]

    def phrases(self, starts: np.ndarray, depth: int) -> list[bytes]:
        return [b" ".join(p) for p in zip(*(self.words[c[starts]].tolist() for c in self.columns[:depth]))]

    def large(self, known: set[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each depth the nodes whose phrase is among ``known``, their times, and the suffixes below them."""
        size = len(self.times)
        below = np.ones(size, bool)
        for depth in range(1, len(self.columns)):
            starts, times = self.nodes(depth, inner=False)
            asked = np.flatnonzero(below[starts])
            found = asked[np.array([p in known for p in self.phrases(starts[asked], depth)], bool)]
            below = np.repeat(np.isin(np.arange(len(starts)), found), np.diff(starts, append=size))
            yield depth, starts[found], times[found], below


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[str, Suffixes]]:
    for batch in batches:
        for i in range(len(batch)):
            lang, words, ids, suffixes = (batch.column(c)[i] for c in ("lang", "words", "ids", "suffixes"))
            words = np.array(words.as_py(), object)
            yield lang.as_py(), Suffixes.of_text(ids.values.to_numpy(), suffixes.as_py(), longest, words)


def _counts(lang: str, phrases: list[bytes], times: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(times)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "times"])


def _large_prefixes(blocks: DataFrame, longest: int, most: int) -> DataFrame:
    """lang, phrase, times: all beginnings of more than ``most`` suffixes, and none of half as many.

    Blocks report what occurs there often enough to matter.  What they leave out
    adds up to less than half of ``most``, so no large prefix is missed.
    """
    least = most / 2 / max(blocks.count(), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, suffixes in _blocks(batches, longest):
            for depth in range(1, longest):
                starts, times = suffixes.nodes(depth)
                often = times >= least
                yield _counts(lang, suffixes.phrases(starts[often], depth), times[often])

    reported = blocks.mapInArrow(count, COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return reported.filter(F.col("times") > most / 2).select("lang", "phrase")


def count_phrases(
    docs: DataFrame,
    longest: int = LONGEST,
    least_times: int = LEAST_TIMES,
    group_suffixes: int = GROUP_SUFFIXES,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Two tables: lang, phrase, times of all phrases that occur often enough, and lang, n (words).

    ``longest`` bounds the words of a phrase.  Null texts count as empty, null
    languages as ``und``.  ``group_suffixes`` and ``block_words`` bound memory and do
    not change the result.
    """
    spark = docs.sparkSession
    blocks = _token_blocks(docs, longest, block_words)
    sizes = written(blocks.groupBy("lang").agg(F.sum("size").alias("n")).filter("n > 0"), "word-totals")
    groups = int((sizes.agg(F.sum("n")).first()[0] or 0) // group_suffixes) + 1
    # No more than 2 * longest * groups prefixes are that large.
    large: dict[str, set[bytes]] = {}
    for row in _large_prefixes(blocks, longest, group_suffixes).collect():
        large.setdefault(row.lang, set()).add(row.phrase.encode())
    large = spark.sparkContext.broadcast(large)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes of each block, by the group of their shortest beginning that isn't too large."""
        for lang, suffixes in _blocks(batches, longest):
            size = len(suffixes.times)
            if not size:
                continue
            hashes = np.fromiter((zlib.crc32(w) for w in suffixes.words), np.uint64, len(suffixes.words))
            route = hashes[suffixes.columns[0]]
            for depth, _, _, below in suffixes.large(large.value.get(lang, set())):
                mixed = (route * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[suffixes.columns[depth]]
                route = np.where(below, mixed ^ (mixed >> np.uint64(31)), route)
            group = (route % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            group, times = group[order], suffixes.times[order]
            ids = np.stack(suffixes.columns, axis=1)[order]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            # Each group gets a word list of its own: the distinct pairs of group and word.
            pairs, places = np.unique(np.repeat(group, longest) * len(hashes) + ids.ravel(), return_inverse=True)
            first = np.searchsorted(pairs, group[starts] * len(hashes))
            own = places - np.repeat(first, np.diff(starts, append=size) * longest)
            words = pa.array(suffixes.words, pa.binary()).take(pa.array(pairs % len(hashes)))
            ends = np.append(starts, size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(group[starts]),
                    pa.array([lang] * len(starts), pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.append(first, len(pairs)), pa.int32()), words),
                    pa.ListArray.from_arrays(pa.array(ends * longest, pa.int32()), pa.array(own.astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(times.astype(np.int32))),
                ],
                ["group", "lang", "words", "ids", "times"],
            )

    def build(table: pa.Table) -> pa.Table:
        """Count the phrases of one group from its part of the tree."""
        table, counted = table.combine_chunks(), []
        for lang in sorted(set(table["lang"].to_pylist())):
            own = table.filter(pa.compute.equal(table["lang"], lang)).combine_chunks()
            words, ids = (own[c].combine_chunks() for c in ("words", "ids"))
            # END comes first, so that its number is 0.
            coded = pa.concat_arrays([pa.array([END], pa.binary()), words.flatten()]).dictionary_encode()
            number = coded.indices.to_numpy()[1:]
            sizes = pa.compute.list_value_length(words).to_numpy()
            before = np.repeat(np.cumsum(sizes) - sizes, pa.compute.list_value_length(ids).to_numpy())
            columns = number[ids.flatten().to_numpy() + before].reshape(-1, longest)
            times = own["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            vocabulary = np.array(coded.dictionary.to_pylist(), object)
            suffixes, known = Suffixes(list(columns.T), times, vocabulary), large.value.get(lang, set())
            for depth in range(1, longest + 1):
                starts, times = suffixes.nodes(depth)
                often = times >= least_times
                phrases = suffixes.phrases(starts[often], depth)
                whole = np.array([p not in known for p in phrases], bool)
                phrases = [p for p, kept in zip(phrases, whole) if kept]
                counted.append(_counts(lang, phrases, times[often][whole]))
        return pa.Table.from_batches(counted)

    def count_large(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prefixes that are spread over several groups are counted where they occur."""
        for lang, suffixes in _blocks(batches, longest):
            for depth, starts, times, _ in suffixes.large(large.value.get(lang, set())):
                yield _counts(lang, suffixes.phrases(starts, depth), times)

    dealt = blocks.mapInArrow(deal, "group long, lang string, words array<binary>, ids array<int>, times array<int>")
    inside = dealt.groupBy("group").applyInArrow(build, COUNTS)
    spread = blocks.mapInArrow(count_large, COUNTS).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    counts = written(inside.union(spread.filter(F.col("times") >= least_times)), "phrase-counts")
    return counts, sizes


def rank_phrases(
    counts: DataFrame, sizes: DataFrame, covered: int = COVERED, most_phrases: int = MOST_PHRASES
) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score of the best phrases of each language.

    ``a`` is how often the phrase occurs.  Cut in two, its parts occur ``l`` and
    ``r`` times; the score is a * a / (l * r) in millionths, at the cut where it is
    lowest.  A phrase inside a longer one is dropped if that makes up ``covered``
    percent of its occurrences.
    """
    words = F.split("phrase", " ")
    phrases = counts.filter(F.size(words) > 1).select("lang", "phrase", F.col("times").alias("a"), words.alias("words"))
    k = F.col("k")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang",
        "phrase",
        "a",
        "k",
        F.array_join(F.slice("words", F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice("words", k + 1, F.size("words") - k), " ").alias("rest"),
    )
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    # Decimals of 38 digits hold the products exactly; the quotient is at most a million.
    score = F.expr("(cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = (
        cuts.join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = (
        phrases.filter(F.size("words") > 2)
        .select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("m"))
        .select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("m") + 1)).alias("s"))
        .groupBy("lang", F.array_join(F.slice("words", F.col("s"), F.col("m")), " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)
    )
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # A language's candidates grow with the corpus.  Only the best of each part reach the task that ranks them all.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    within = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    leading = kept.withColumn("place", within).filter(F.col("place") <= most_phrases)
    overall = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ranked = leading.withColumn("rank", overall.cast("long")).filter(F.col("rank") <= most_phrases)
    return ranked.join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )


def mine_collocations(docs: DataFrame, covered: int = COVERED, most_phrases: int = MOST_PHRASES, **options) -> DataFrame:
    """The best collocations of each language in ``docs``; see ``count_phrases`` and ``rank_phrases``."""
    return rank_phrases(*count_phrases(docs, **options), covered, most_phrases)


def mine_collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mine_collocations(read_table(spark, source_dir, "documents"))
