"""Toxicity by the nearest labelled examples.

A bounded sample of labelled documents is kept in an inverted index of TF-IDF
weights.  Its terms are all of their words, and counted beginnings of words that
tell toxic documents from others.  Every text is compared with the examples by exact cosine:
the index knows the largest weight of each term in each block of examples, and a
block is only opened while it could still hold a nearer example.  The neighbours
vote by their similarity, and name the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm.tables import read_table

#: Largest number of labelled documents in the index.
EXAMPLES = 3000
NEIGHBOURS = 15
BLOCK = 256
#: A term in at least one of so many examples gets a full row in the index.
FULL_ROW = 32
#: Standard deviations from the mean beyond which a term's rate of toxic documents raises its weight.
CLEAR = 5.0
THRESHOLD = 0.7
FOLDS, HELD_OUT = 3, 1
WORD = re.compile(r"[^\W\d_]+")
#: Longer words also count by their first letters, up to so many times.
STEM, MOST_TIMES = 5, 4
#: Blocks are opened first if their bound is at least this share of the largest.
PROMISING = 0.2


def text_terms(text: str) -> Counter:
    """The words of a text, and (beginning, n) for each beginning that occurs at least n times."""
    words = Counter(WORD.findall(text.lower()))
    stems: Counter = Counter()
    for word, times in words.items():
        if len(word) > STEM:
            stems[word[:STEM]] += times
    words.update((stem, n) for stem, times in stems.items() for n in range(1, min(times, MOST_TIMES) + 1))
    return words


class ExampleIndex:
    """Block-max inverted index of labelled examples.

    Every word of the examples is a term.  A term whose documents are toxic clearly
    more or less often than others weighs more, the more so the clearer that is.
    """

    def __init__(self, doc_ids: list[int], texts: list[str], toxic: list[int]):
        counts = [text_terms(text) for text in texts]
        # Examples with the same most frequent word, mostly of one language, share blocks.
        order = sorted(range(len(texts)), key=lambda i: str(min(counts[i].items(), key=lambda c: (-c[1], str(c[0])), default="")))
        counts, toxic = [counts[i] for i in order], [toxic[i] for i in order]
        self.doc_ids, self.labels = np.array([doc_ids[i] for i in order], np.int64), np.array(toxic, np.float64)
        self.rate = float(self.labels.mean()) if len(toxic) else 0.0
        documents, bad = Counter(), Counter()
        for words, label in zip(counts, toxic):
            documents.update(words.keys())
            if label:
                bad.update(words.keys())
        spread = max((self.rate * (1 - self.rate)) ** 0.5, 1e-9)
        clear = {w: abs(bad[w] - n * self.rate) / (spread * n**0.5) for w, n in documents.items()}
        # Counted beginnings only help where they are clear.
        chosen = [w for w in documents if isinstance(w, str) or clear[w] > CLEAR]
        self.terms = {w: i for i, w in enumerate(sorted(chosen, key=str))}
        self.idf = np.array([np.log((1 + len(texts)) / (1 + documents[w])) + 0.01 for w in self.terms])
        self.idf *= np.array([clear[w] ** 2 if clear[w] > CLEAR else 1.0 for w in self.terms])
        vectors = [self.vector(words) for words in counts]
        terms = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in vectors)])
        places = np.repeat(np.arange(len(texts)), [len(t) for t, _ in vectors])
        by_term = np.lexsort((places, terms))
        terms, places = terms[by_term], places[by_term].astype(np.int32)
        weights = np.concatenate([np.zeros(0), *(w for _, w in vectors)])[by_term].astype(np.float32)
        blocks = -(-len(texts) // BLOCK)
        self.most = np.zeros(len(self.terms) * blocks, np.float32)
        np.maximum.at(self.most, terms * blocks + places // BLOCK, weights)
        self.most = self.most.reshape(len(self.terms), blocks)
        # Terms of many examples have a row with a weight for each example, all others a list of postings.
        often = np.flatnonzero(np.bincount(terms, minlength=len(self.terms)) * FULL_ROW >= max(len(texts), 1))
        self.row = np.full(len(self.terms), -1, np.int32)
        self.row[often] = np.arange(len(often))
        self.full = np.zeros((len(often), blocks * BLOCK), np.float32)
        listed = self.row[terms] < 0
        self.full[self.row[terms[~listed]], places[~listed]] = weights[~listed]
        self.places, self.weights = places[listed], weights[listed]
        # Where each term's postings of each block start; the last column is their end.
        bounds = np.arange(len(self.terms))[:, None] * blocks + np.arange(blocks + 1)
        self.cuts = np.searchsorted(terms[listed] * blocks + self.places // BLOCK, bounds).astype(np.int32)

    def vector(self, words: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Terms of a text and their weights, scaled to length 1."""
        places = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        times = np.fromiter(words.values(), np.float64, len(words))[places >= 0]
        terms = places[places >= 0]
        order = np.argsort(terms)
        terms, times = terms[order], times[order]
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / max(np.sqrt((weights**2).sum()), 1e-300)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples, nearest first, ties in order of the index.

        The blocks that promise most are opened first, together with those between
        them.  Only if another block could hold a nearer example all are opened.
        """
        bounds = weights @ self.most[terms] + 1e-5  # block maxima are rounded
        promising = np.flatnonzero(bounds >= bounds.max(initial=0) * PROMISING)
        low, high = promising.min(initial=len(bounds)), promising.max(initial=-1) + 1
        places, cosines = self._open(low, high, terms, weights)
        least = np.partition(cosines, -count)[-count] if len(cosines) >= count else 0.0
        if max(bounds[:low].max(initial=0), bounds[high:].max(initial=0)) >= least - 1e-6:
            places, cosines = self._open(0, len(bounds), terms, weights)
        if len(cosines) > count:
            near = cosines >= np.partition(cosines, -count)[-count] - 1e-6
            places, cosines = places[near], cosines[near]
        order = np.lexsort((places, -np.round(cosines, 6)))[:count]
        return places[order], cosines[order]

    def _open(self, low: int, high: int, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the examples in a range of blocks that share a term with the text."""
        rows = self.row[terms]
        full, terms, listed = rows >= 0, terms[rows < 0], weights[rows < 0]
        first, last = low * BLOCK, max(low, high) * BLOCK
        totals = (weights[full].astype(np.float32) @ self.full[rows[full], first:last]).astype(np.float64)
        starts = self.cuts[terms, low]
        sizes = self.cuts[terms, max(low, high)] - starts
        before = np.cumsum(sizes) - sizes
        postings = np.arange(sizes.sum()) + np.repeat(starts - before, sizes)
        totals += np.bincount(self.places[postings] - first, self.weights[postings] * np.repeat(listed, sizes), last - first)
        found = np.flatnonzero(totals)
        return found + first, totals[found]

    def score(self, text: str) -> tuple[float, list[int]]:
        """Share of the nearest examples' votes for toxic, and those examples."""
        terms, weights = self.vector(text_terms(text))
        if not len(terms):
            return self.rate, []
        places, cosines = self.nearest(terms, weights, NEIGHBOURS)
        votes = cosines**2
        score = (votes @ self.labels[places] + self.rate * 0.5) / (votes.sum() + 0.5)
        return float(score), self.doc_ids[places].tolist()


def index_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index at most ``examples`` labelled documents, none from the held-out fold."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS, F.lit(HELD_OUT))
    chosen = (
        labels.filter(F.col("toxic").isNotNull() & (fold != HELD_OUT))
        .select("doc_id", "toxic")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(examples)
    )
    chosen = F.broadcast(chosen.withColumnRenamed("doc_id", "labelled_id"))  # the limit bounds its size
    rows = (
        docs.select("doc_id", "text")
        .join(chosen, F.col("doc_id") == F.col("labelled_id"))
        .orderBy("doc_id", "text", "toxic")
        .limit(examples)
        .collect()
    )
    return ExampleIndex([r.doc_id for r in rows], [r.text or "" for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score, predicted, evidence: one row per row of ``docs``.

    ``evidence`` lists the nearest examples.  Texts that share no word with an
    example, null and empty ones included, get the rate of toxic examples and no
    evidence.  Without labels every score is 0.  Other columns are ignored.
    """
    index = docs.sparkSession.sparkContext.broadcast(index_examples(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.value.score(text or "") for text in batch.column("text").to_pylist()]
            scores = np.array([s for s, _ in found], np.float64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(scores),
                    pa.array((scores >= threshold).astype(np.int32)),
                    pa.array([e for _, e in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "held_out", "score", "predicted", "evidence"],
            )

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>"
    )


def score_toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
