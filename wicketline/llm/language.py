"""Language identification with a linear-chain conditional random field.

Each word of a sentence gets a language.  A word's evidence comes from its
n-grams of letters, those at its ends (affixes) and the word itself; learned
transitions say how likely the language changes between neighbours.  The
forward-backward algorithm gives each word's probabilities, so text that
switches languages is labelled word by word.  A document takes the language with
the largest mean probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.llm.tables import read_table

#: Documents of each language that the model is fitted on, about.
EXAMPLES = 300
FEATURE_BITS = 18
LONGEST_NGRAM = 4
EPOCHS = 2
BATCH = 200
RATE = 0.2
REMEMBERED = 250_000
#: Characters that are labelled together, which bounds a worker's memory.
TOGETHER = 1_000_000
#: Floor of a word's evidence for a language against the likeliest, as a logarithm.
LEAST_EVIDENCE = -20.0
FOLDS, HELD_OUT = 5, 0
UNKNOWN = "und"
#: Signs such as a half or a circled two count as word characters, but they are neither letters nor digits.
NUMBER_SIGNS = frozenset(c for c in map(chr, range(0x110000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
BLANKED = dict.fromkeys(map(ord, NUMBER_SIGNS), " ")
WORD_OR_END = re.compile(r"[^\W\d_]+|[.!?\n]")
ENDS = (".", "!", "?", "\n")
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words one after another, and the word that each belongs to."""
    letters = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words])
    owner, place = np.repeat(np.arange(len(words)), sizes), np.arange(len(letters))
    last = np.repeat(np.cumsum(sizes), sizes)
    features, owners, code = [], [], np.zeros(len(letters), np.uint64)
    for n in range(1, LONGEST_NGRAM + 1):
        code[: len(letters) - n + 1] += letters[n - 1 :] * FACTORS[n - 1]
        inside = place + n <= last
        features.append(code[inside] + np.uint64(n))
        owners.append(owner[inside])
    order = np.cumsum(np.ones(len(letters), np.uint64)) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint64)
    whole = np.add.reduceat((letters + order * FACTORS[1]) * (letters + FACTORS[2]), np.cumsum(sizes) - sizes)
    features.append(whole)
    owners.append(np.arange(len(words)))
    mixed = np.concatenate(features) * FACTORS[0]
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def words_and_ends(text: str) -> list[str]:
    """Runs of letters and the signs that end a sentence, in order.

    Number signs are blanked where a text has any: as part of the pattern, which would
    try hundreds of them at each letter, they take most of the time.
    """
    if not text.isascii() and not NUMBER_SIGNS.isdisjoint(text):
        text = text.translate(BLANKED)
    return WORD_OR_END.findall(text)


class Sentences:
    """Many sentences side by side: first words first, longest sentence first.

    Each step of the forward-backward algorithm then covers one stretch of rows.
    ``at`` lists the places of the words in that order.
    """

    def __init__(self, words: np.ndarray):
        """``words`` holds -1 at the end of every sentence."""
        ends = np.flatnonzero(words < 0)
        starts = np.concatenate([[0], ends[:-1] + 1])
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
        self.at = np.concatenate([np.zeros(0, np.int64), *(starts[:n] + t for t, n in enumerate(alive))])
        self.steps = list(zip(np.cumsum(alive) - alive, alive))

    def probabilities(self, evidence: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each word, and the expected transitions."""
        change = change.astype(evidence.dtype)
        total = np.ones(change.shape, change.dtype)  # a product with it puts the sum in every column
        forward, backward = evidence.copy(), np.ones_like(evidence)
        for t, (start, alive) in enumerate(self.steps):
            now = forward[start : start + alive]
            if t:
                now *= forward[before : before + alive] @ change
            now /= now @ total
            before = start
        expected = np.zeros_like(change)
        for (before, _), (start, alive) in zip(self.steps[-2::-1], self.steps[:0:-1]):
            ahead = evidence[start : start + alive] * backward[start : start + alive]
            ahead /= ahead @ total
            both = backward[before : before + alive] = ahead @ change.T
            here = forward[before : before + alive]
            expected += change * ((here / ((here * both) @ total)).T @ ahead)
        joint = forward * backward
        return joint / (joint @ total), expected


class LanguageModel:
    def __init__(self, languages: list[str]):
        self.languages = languages
        self.weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
        self.transitions = np.zeros((len(languages), len(languages)))
        self.known: dict[str, int] = {}
        self.evidence = np.zeros((0, len(languages)), np.float32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "evidence": self.evidence[:0]}

    def fit(self, texts: list[str], languages: list[str], seed: int = 3) -> None:
        """Raise the likelihood of each document's language at all of its words, by adaptive gradient steps."""
        number = {w: i for i, w in enumerate(self.languages)}
        random = np.random.default_rng(seed)
        sentences = [
            (words, number[language])
            for text, language in zip(texts, languages)
            for words in map(re.compile(r"[^\W\d_]+").findall, re.split(r"[.!?\n]", text.lower()))
            if words
        ]
        squares, change_squares = np.full(self.weights.shape, 1e-2, np.float32), np.full(self.transitions.shape, 1.0)
        for _ in range(EPOCHS):
            order = random.permutation(len(sentences))
            for start in range(0, len(order), BATCH):
                part = [sentences[i] for i in order[start : start + BATCH]]
                vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in part for w in words))}
                features, owners = word_features(list(vocabulary))
                places = np.array([i for words, _ in part for i in [*map(vocabulary.get, words), -1]])
                truth = np.repeat([language for _, language in part], [len(words) + 1 for words, _ in part])
                scores = np.stack([np.bincount(owners, c, len(vocabulary)) for c in self.weights[features].T], axis=1)
                side_by_side = Sentences(places)
                places, truth = places[side_by_side.at], truth[side_by_side.at]
                evidence = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), LEAST_EVIDENCE))[places]
                found, expected = side_by_side.probabilities(evidence, np.exp(self.transitions))
                error = -found
                error[np.arange(len(places)), truth] += 1
                by_word = np.stack([np.bincount(places, c, len(vocabulary)) for c in error.T], axis=1)
                touched, columns = np.unique(features, return_inverse=True)
                step = np.stack([np.bincount(columns, c[owners], len(touched)) for c in by_word.T], axis=1) / len(part)
                squares[touched] += step**2
                self.weights[touched] += RATE * step / np.sqrt(squares[touched])
                same = np.bincount([language for words, language in part for _ in words[1:]], minlength=len(self.languages))
                step = (np.diag(same) - expected) / len(part)
                change_squares += step**2
                self.transitions += RATE * step / np.sqrt(change_squares)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The row of ``evidence`` for each word; sentence ends are -1."""
        new = list(set(words).difference(self.known, ENDS))
        if len(self.known) + len(new) > REMEMBERED or not self.known:
            self.known = dict.fromkeys(ENDS, -1)
            self.evidence = self.evidence[:0]
            new = list(set(words).difference(ENDS))
        if new:
            features, owners = word_features(new)
            scores = np.stack([np.bincount(owners, c, len(new)) for c in self.weights[features].T], axis=1)
            count = len(self.known) - len(ENDS)
            self.known.update(zip(new, range(count, count + len(new))))
            if count + len(new) > len(self.evidence):
                larger = np.zeros((2 * (count + len(new)), len(self.languages)), np.float32)
                larger[:count] = self.evidence[:count]
                self.evidence = larger
            self.evidence[count : count + len(new)] = np.exp(
                np.maximum(scores - scores.max(axis=1, keepdims=True), LEAST_EVIDENCE)
            )
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; without a letter ``und`` and 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        ends = np.cumsum([len(text or "") for text in texts]) // TOGETHER
        parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1)
        found = [self._label([texts[i] for i in part]) for part in parts if len(part)]
        scores = [scores for _, scores in found]
        return [language for languages, _ in found for language in languages], np.concatenate([np.zeros(0), *scores])

    def _label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        words, sizes = [], []
        for text in texts:
            found = words_and_ends((text or "").lower())
            words += found
            words.append("\n")
            sizes.append(len(found) + 1)
        places = self._numbers(words)
        side_by_side = Sentences(places)
        found, _ = side_by_side.probabilities(self.evidence[places[side_by_side.at]], np.exp(self.transitions))
        owners = np.repeat(np.arange(len(texts)), sizes)[side_by_side.at]
        sums = np.stack([np.bincount(owners, c, len(texts)) for c in found.T], axis=1)
        count = np.bincount(owners, minlength=len(texts))
        best = sums.argmax(axis=1)
        score = np.where(count, sums.max(axis=1) / np.maximum(count, 1), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, count)], np.minimum(score, 1.0)


def fold(doc_id: str = "doc_id", folds: int = FOLDS):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(-1))


def train(docs: DataFrame, examples: int = EXAMPLES) -> LanguageModel:
    """Fit a model on about ``examples`` documents of each language, never on the held-out fold."""
    usable = docs.filter(F.col("lang").isNotNull() & (fold() != HELD_OUT) & F.col("text").rlike(r"\p{L}"))
    counts = usable.groupBy("lang").agg(F.count("*").alias("documents"))
    share = counts.select(F.col("lang").alias("of_lang"), (F.lit(float(examples)) / F.col("documents")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1e6
    rows = (
        usable.select("doc_id", "lang", "text")
        .join(F.broadcast(share), F.col("lang") == F.col("of_lang"))
        .filter(draw < F.col("share"))
        .orderBy("doc_id", "text")
        .select("lang", "text")
        .collect()
    )
    model = LanguageModel(sorted({r.lang for r in rows}))
    model.fit([r.text for r in rows], [r.lang for r in rows])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred, score: one row per row of ``docs``.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if no row has a language to learn from.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or train(docs))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(languages, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    rows = docs.select("doc_id", (fold() == HELD_OUT).alias("held_out"), "text")
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """``docs`` without texts that have no language; ``lang`` becomes the language found.

    If no row has a language to learn from, every text with a letter stays and keeps its ``lang``.
    """
    model = model or train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("lang")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, _ = shared.value.predict(batch.column("text").to_pylist())
            batch = batch.set_column(place, batch.schema.field(place).name, pa.array(languages, pa.string()))
            yield batch.filter(pa.array([language != UNKNOWN for language in languages], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def identify_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return identify_languages(read_table(spark, source_dir, "documents"))
