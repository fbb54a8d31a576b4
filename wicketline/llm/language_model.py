"""Stupid-backoff scores of documents under a bigram model of all others.

A word that follows another in some other document scores the share of those
pairs among the first word's occurrences; otherwise the model backs off to the
word's own share, times a penalty.  A document's own pairs are taken off, as every
text would know itself.

Every word has a count of its own, under a 64-bit hash.  Only so many words can
each make up a given share of all text.  These common words are broadcast; the
counts of all others stay in a written table and are joined to the documents.

Pairs of two very frequent words are few for the same reason, and their counts
are broadcast.  All other pairs are exploded, gathered by their key and counted,
so no pair brings more than that share of the rows to a task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketline.llm.tables import read_table, written

BACKOFF = 0.4
#: A word is common if it makes up at least one in so many words, so there are no more than these.
COMMON = 1 << 22
#: The same for very frequent words.
FREQUENT = 500
#: Words that a worker remembers, and documents that it takes together.
REMEMBERED, TOGETHER = 300_000, 100
#: Stands for words that a worker doesn't remember; larger than any rank.
UNSEEN = 1 << 62
WORD = re.compile(r"\w+")


def word_hashes(words: list[str]) -> np.ndarray:
    """Hashes of words, all negative."""
    found = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return (found | np.uint64(1 << 63)).view(np.int64)


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of numbers."""
    code = (first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ second.view(np.uint64)
    code = (code ^ (code >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return code ^ (code >> np.uint64(29))


class Vocabulary:
    """Numbers of words: their rank if they are common, else their hash, which is negative."""

    def __init__(self, hashes: np.ndarray, times: np.ndarray, total: int):
        ranked = np.lexsort((hashes, -times))
        self.shares = np.log10(times[ranked] / total)
        self.frequent = int((times >= total / FREQUENT).sum())
        self.ranks = np.argsort(hashes[ranked])
        self.hashes = hashes[ranked][self.ranks]
        self.known: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words one after another, and the text that each belongs to."""
        found = [WORD.findall((text or "").lower()) for text in texts]
        words = list(chain.from_iterable(found))
        numbers = np.fromiter(map(self.known.get, words, repeat(UNSEEN)), np.int64, len(words))
        unseen = np.flatnonzero(numbers == UNSEEN)
        new = [words[i] for i in unseen]
        hashes = word_hashes(new)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            hashes = np.where(self.hashes[place] == hashes, self.ranks[place], hashes)
        numbers[unseen] = hashes
        if len(self.known) > REMEMBERED:
            self.known = {}
        self.known.update((word, number) for word, number in zip(new, hashes.tolist()) if number >= 0)
        return numbers, np.repeat(np.arange(len(texts)), [len(words) for words in found])

    def neighbours(self, numbers: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and second word of each pair, its text, and whether both words are very frequent."""
        inside = owners[:-1] == owners[1:]
        first, second = numbers[:-1][inside], numbers[1:][inside]
        frequent = (first >= 0) & (first < self.frequent) & (second >= 0) & (second < self.frequent)
        return first, second, owners[1:][inside], frequent

    def shares_of(self, numbers: np.ndarray) -> np.ndarray:
        """Logarithms of the words' shares, 0 for those that are not common."""
        found = np.zeros(len(numbers))
        found[numbers >= 0] = self.shares[numbers[numbers >= 0]]
        return found


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TOGETHER):
            yield batch.slice(start, TOGETHER)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        times = pa.array(np.fromiter(counts.values(), np.int64, len(counts)))
        return pa.RecordBatch.from_arrays([pa.array(word_hashes(list(counts))), times], ["number", "times"])

    counts: Counter = Counter()
    for part in _parts(batches):
        for text in part.column("text").to_pylist():
            counts.update(WORD.findall((text or "").lower()))
        if len(counts) > REMEMBERED:
            yield counted()
            counts.clear()
    yield counted()


def _summed(counts: DataFrame, name: str) -> DataFrame:
    return written(counts.groupBy("number").agg(F.sum("times").alias("times")), name)


def _arrays(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = counts.toArrow()
    return table["number"].to_numpy(), table["times"].to_numpy()


def score_documents(docs: DataFrame, backoff: float = BACKOFF, common: int = COMMON) -> DataFrame:
    """doc_id, n_words, score: the mean log10 score of a document's words.

    One row per doc_id; rows that share one are scored as parts of one document.
    A null or wordless text has 0 words and a null score.  ``common`` bounds the
    words that are broadcast and does not change the scores.  Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    counted = _summed(docs.select("text").mapInArrow(_count_words, "number long, times long"), "word-counts")
    total = max(counted.agg(F.sum("times")).first()[0] or 0, 1)
    is_common = F.col("times") >= total / common
    words = Vocabulary(*_arrays(counted.filter(is_common)), total)
    size, frequent, penalty = len(words.shares), words.frequent, float(np.log10(backoff))
    vocabulary = context.broadcast(words)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, words = np.zeros(frequent**2, np.int64), vocabulary.value
        for part in _parts(batches):
            first, second, _, both = words.neighbours(*words.numbers(part.column("text").to_pylist()))
            totals += np.bincount(first[both] * frequent + second[both], minlength=frequent**2)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["number", "times"])

    numbers, times = _arrays(_summed(docs.select("text").mapInArrow(count_pairs, "number long, times long"), "pair-counts"))
    totals = np.zeros(frequent**2, np.int64)
    totals[numbers] = times
    pairs = context.broadcast(totals)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, each of its words that are not common, and each pair not counted yet.

        A pair of common words is named by one number in ``first``, all others by both words.
        """
        words = vocabulary.value
        for part in _parts(batches):
            texts = part.column("text").to_pylist()
            numbers, owners = words.numbers(texts)
            first, second, inside, both = words.neighbours(numbers, owners)
            # As if no other pair were known; pairs that are add their difference.
            score = np.bincount(owners, words.shares_of(numbers), len(texts)) + np.bincount(inside, minlength=len(texts)) * penalty
            found, times = np.unique(inside[both] * frequent**2 + first[both] * frequent + second[both], return_counts=True)
            if len(found):
                owner, found = np.divmod(found, frequent**2)
                others = pairs.value[found] - times
                gain = np.log10(np.maximum(others, 1) / total) - words.shares[found // frequent] - words.shares[found % frequent] - penalty
                score += np.bincount(owner, np.where(others > 0, gain * times, 0.0), len(texts))
            rare = (first < 0) | (second < 0)
            common_pairs = ~rare & ~both
            found, found_times = np.unique(
                inside[common_pairs] * size**2 + first[common_pairs] * size + second[common_pairs], return_counts=True
            )
            found_owner, found = np.divmod(found, max(size, 1) ** 2)
            first, second, inside = first[rare], second[rare], inside[rare]
            _, place, times = np.unique(mixed(mixed(first, second).view(np.int64), inside), return_index=True, return_counts=True)
            single = numbers < 0
            _, word, uses = np.unique(mixed(numbers[single], owners[single]), return_index=True, return_counts=True)
            # The document's own row travels under a hash of the text.
            own = word_hashes([text or "" for text in texts]) & (UNSEEN - 1)
            parts = [
                (np.arange(len(texts)), 0, np.bincount(owners[~single], minlength=len(texts)), score, 0, own),
                (found_owner, found_times, 0, 0.0, 0, found),
                (inside[place], times, 0, 0.0, second[place], first[place]),
                (owners[single][word], 0, uses, 0.0, 0, numbers[single][word]),
            ]
            columns = [np.concatenate(c) for c in zip(*(np.broadcast_arrays(*p) for p in parts))]
            order = np.argsort(columns[0], kind="stable")  # rows of a document side by side take less room
            owner, times, count, score, second, first = (c[order] for c in columns)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(owner)),
                    pa.array(times.astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    pa.array(score),
                    pa.array(second),
                    pa.array(first),
                ],
                ["doc_id", "times", "words", "score", "second", "first"],
            )

    def add_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What each row adds to its document's score, and how often the share of a word that is not common counts."""
        words = vocabulary.value
        for batch in batches:
            times, count, score, second, first, others = (c.to_numpy() for c in batch.columns[1:])
            score, pair, rare = score.copy(), times > 0, (first < 0) | (second < 0)
            one, other = np.divmod(first, max(size, 1))
            one, other = np.where(rare, first, one)[pair], np.where(rare, second, other)[pair]
            shares = words.shares_of(one) + words.shares_of(other)
            score[pair] = times[pair] * (np.log10(others[pair] / total) - shares - penalty)
            single, left, right = np.flatnonzero(~pair & rare), np.flatnonzero(pair)[one < 0], np.flatnonzero(pair)[other < 0]
            more = np.concatenate([single, left, right])
            none = np.zeros(len(more), np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column("doc_id"), batch.column("doc_id").take(pa.array(more))]),
                    pa.array(np.concatenate([count, none])),
                    pa.array(np.concatenate([score, none])),
                    pa.concat_arrays([pa.nulls(len(batch), pa.int64()), pa.array(np.concatenate([first[single], first[left], second[right]]))]),
                    pa.array(np.concatenate([np.zeros(len(batch), np.int32), count[single], -times[left], -times[right]])),
                ],
                ["doc_id", "words", "score", "word", "uses"],
            )

    exploded = docs.select("doc_id", "text").mapInArrow(
        explode, "doc_id long, times int, words int, score double, second long, first long"
    )
    others = F.sum("times").over(Window.partitionBy("first", "second")) - F.col("times")
    known = exploded.withColumn("others", others).filter("others > 0 or times = 0")
    gains = known.mapInArrow(add_gains, "doc_id long, words int, score double, word long, uses int")
    sums = gains.groupBy("doc_id", "word").agg(*(F.sum(c).alias(c) for c in ("words", "score", "uses")))
    rare = counted.filter(~is_common).select("number", F.log10(F.col("times") / total).alias("share"))
    # Rows without a word match nothing; a positive hash spreads them over the tasks.
    number = F.coalesce("word", F.xxhash64("doc_id").bitwiseAND((1 << 63) - 1))
    scored = sums.withColumn("of_number", number).join(rare, F.col("of_number") == F.col("number"), "left")
    gain = F.col("score") + F.coalesce(F.col("uses") * F.col("share"), F.lit(0.0))
    sums = scored.groupBy("doc_id").agg(F.sum("words").alias("n_words"), F.sum(gain).alias("total"))
    return sums.select(
        "doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("score")
    )


def score_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_documents(read_table(spark, source_dir, "documents"))
