"""Byte-pair encoding and decoding of word-end vocabularies.

A word starts as a doubly linked list of symbols.  A priority queue holds the
merge rank of every adjacent pair; the best pair is merged in place and its new
neighbours are queued.  Entries whose symbols have changed since are skipped.
Words repeat, so each Python worker remembers those it has encoded, up to a
fixed number.

The tokenizer file states lower case, composed characters (NFC) and words that
never contain white space, so each stretch between white space is encoded by
itself.  Decoding joins the vocabulary's strings by a space, as the file names
no decoder.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from wicketline.llm.tables import read_table

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 300_000
WHITE_SPACE = regex.compile(r"\s+")
# Python's split() also splits at these four control characters, which are no white space in Unicode.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(shifted)) for b in range(256)]


class BytePairCodec:
    """Encode texts to ids and ids to text with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.byte_ids = [ids[c] for c in byte_characters()]
        self.last_byte_ids = [ids[c + end] for c in byte_characters()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        strings = {i: s for s, i in {**ids, **self.special}.items()}
        self.strings = pa.array([strings.get(i, "") + " " for i in range(max(strings) + 1)], pa.large_string())
        self.known_words: dict[str, bytes] = {}
        self.known_stretches: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word after all merges, lowest rank and leftmost first."""
        data = word.encode()
        symbols = [self.byte_ids[b] for b in data]
        symbols[-1] = self.last_byte_ids[data[-1]]
        count, ranks = len(symbols), self.ranks
        following, previous = list(range(1, count + 1)), list(range(-1, count - 1))
        # The rank now valid for the pair that starts at each symbol; a queued entry with another is stale.
        valid = [ranks.get(pair, -1) for pair in zip(symbols, symbols[1:])]
        valid.append(-1)
        queue = [rank << 32 | i for i, rank in enumerate(valid) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            if valid[i] != rank:
                continue
            merged = symbols[i] = self.merged[rank]
            j = following[i]
            symbols[j] = valid[j] = -1
            k = following[i] = following[j]
            valid[i] = -1
            if k < count:
                previous[k] = i
                rank = valid[i] = ranks.get((merged, symbols[k]), -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | i)
            h = previous[i]
            if h >= 0:
                rank = valid[h] = ranks.get((symbols[h], merged), -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> bytes:
        found = self.known_words.get(word)
        if found is None:
            if len(self.known_words) >= REMEMBERED:
                self.known_words.clear()
            found = array("I", self.merge(word)).tobytes()
            self.known_words[word] = found
        return found

    def _plain(self, text: str) -> bytes:
        """Ids of text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would turn a final one to ς
        text = text.lower()
        known, word = self.known_stretches, self._word
        if len(known) >= REMEMBERED:
            known.clear()
        stretches = WHITE_SPACE.split(text) if SEPARATORS.search(text) else text.split()
        for stretch in set(stretches).difference(known):
            known[stretch] = b"".join(map(word, self.words.findall(stretch)))
        return b"".join(map(known.__getitem__, stretches))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; a special token's string in it becomes that token."""
        if "<|" not in text:
            return np.frombuffer(self._plain(text), "<u4")
        parts = self.special_pattern.split(text)
        coded = [
            np.uint32(self.special[p]).tobytes() if p in self.special else self._plain(p) for p in parts
        ]
        return np.frombuffer(b"".join(coded), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of the ids, joined by a space."""
        if not len(ids):
            return ""
        _, ends, characters = self.strings.take(pa.array(ids)).buffers()
        length = np.frombuffer(ends, np.int64)[len(ids)] - 1
        return str(characters[:length], "utf-8")


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, ids (binary, little-endian unsigned 32-bit): one row per row of ``docs``.

    A null or blank text has no ids.  Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary_path(folder, VOCABULARY))
        for batch in batches:
            ids = [coder.encode(text or "").tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, text: the texts that the ids of ``encode_texts`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary_path(folder, VOCABULARY))
        for batch in batches:
            texts = [coder.decode(np.frombuffer(ids, "<u4")) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts)], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256: each text encoded and decoded again.

    Both directions run in one pass, so that neither ids nor decoded texts leave
    the worker.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(vocabulary_path(folder, VOCABULARY))
        for batch in batches:
            counts, coded, decoded = [], [], []
            for text in batch.column("text"):
                ids = coder.encode(text.as_py() or "")
                counts.append(len(ids))
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(coded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return round_trip_digests(read_table(spark, source_dir, "documents"))
