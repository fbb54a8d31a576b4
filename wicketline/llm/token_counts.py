"""Token counts of whole texts, with huge documents encoded in overlapping chunks.

Encoding starts afresh at each chunk, so tokens near a cut can differ from those
of the whole text.  Neighbouring chunks overlap; both are encoded with the
offsets of their tokens, and the count moves from one to the next at an offset
where both have a token boundary that no context can change.  If the overlap
holds none, it is widened until it does or reaches the end of the text.

Such a boundary lies before a space between two characters that are not white
space: the vocabulary's split pattern always starts a new word there, and merges
never cross words.  Stretches between such boundaries repeat a lot, so each
worker remembers their lengths in tokens.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wicketline.llm.bpe import byte_characters, vocabulary_path
from wicketline.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
CHUNK = 50_000
OVERLAP = 200
LIMIT = 1024
REMEMBERED = 500_000
# The split pattern that the vocabulary was made with.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STABLE = regex.compile(r"(?<=\S)(?= \S)")
DOUBLE_SPACE = regex.compile(r"\s\s")


class StretchEncoder:
    """Ids of the stretches between stable boundaries.

    The vocabulary file is one of the tokenizers library; tiktoken applies its
    merges, which gives the same ids in less time.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.get, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special
        )
        sizes = {i: len(s) for s, i in ranks.items()} | {i: len(s) for s, i in special.items()}
        self.sizes = np.array([sizes.get(i, 0) for i in range(max(sizes) + 1)], np.int64)
        self.known: dict[str, bytes] = {}
        self.path = path

    def _ids(self, text: str) -> np.ndarray:
        try:
            return np.asarray(self.encoding.encode_to_numpy(text, allowed_special="all"), "<u4")
        except ValueError:  # hundreds of thousands of white spaces in a row are too many for its pattern
            ids = Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4")

    def _stretches(self, text: str) -> list[str]:
        """``text`` cut at every stable boundary, without the space that each later stretch starts with."""
        if text[:1] == " " or text[-1:] == " " or DOUBLE_SPACE.search(text):
            first, *rest = STABLE.split(text)
            return [first, *[s[1:] for s in rest]]
        return text.split(" ")

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches together and take the ids apart by the lengths of their bytes."""
        found = set(stretches).difference(self.known)
        if len(self.known) + len(found) > REMEMBERED:
            self.known.clear()
            found = set(stretches)
        alone = [s for s in found if s[-1:].isspace()]
        self.known.update((s, self._ids(" " + s).tobytes()) for s in alone)
        new = list(found.difference(alone))
        if new:
            ids = self._ids(" " + " ".join(new))
            ends = np.cumsum([len(s.encode()) + 1 for s in new])
            cuts = [0, *(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1).tolist()]
            self.known.update((s, ids[i:j].tobytes()) for s, i, j in zip(new, cuts, cuts[1:]))

    def _coded(self, stretches: list[str]) -> list[bytes]:
        later = stretches[1:]
        try:
            return [self._ids(stretches[0]).tobytes(), *map(self.known.__getitem__, later)]
        except KeyError:
            self._learn(later)
            return [self._ids(stretches[0]).tobytes(), *map(self.known.__getitem__, later)]

    def encode(self, text: str) -> bytes:
        """Ids of a text, little-endian unsigned 32-bit."""
        return b"".join(self._coded(self._stretches(text)))

    def offsets(self, text: str, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Offsets in the whole document at which stretches end, and the tokens up to there."""
        stretches = self._stretches(text)
        lengths = np.fromiter(map(len, stretches), np.int64) + 1
        tokens = np.fromiter(map(len, self._coded(stretches)), np.int64) // 4
        return start - 1 + np.cumsum(lengths), np.cumsum(tokens)

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        total = start = 0
        while len(text) - start > chunk:
            end, width = start + chunk, overlap
            while True:
                stop = min(end + width, len(text))
                left, tokens = self.offsets(text[start:stop], start)
                right, _ = self.offsets(text[end:stop], end)
                shared = np.flatnonzero(np.isin(left[:-1], right[:-1]))
                if len(shared):
                    total, start = total + int(tokens[shared[0]]), int(left[shared[0]])
                    break
                if stop == len(text):
                    return total + int(tokens[-1])
                width *= 2
        return total + len(self.encode(text[start:])) // 4


@lru_cache(maxsize=4)
def encoder(path: str) -> StretchEncoder:
    return StretchEncoder(path)


def count_tokens(
    docs: DataFrame, limit: int = LIMIT, chunk: int = CHUNK, overlap: int = OVERLAP, folder: str | None = None
) -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit: one row per row of ``docs``.

    A null text counts as empty, with no token.  Special tokens' strings in a
    text count as one token, as the library takes them.  Other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary_path(folder, VOCABULARY))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = np.array([coder.count(t, chunk, overlap) if t else 0 for t in texts], np.int64)
            sizes = pa.compute.binary_length(batch.column("text")).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )


def count_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_tokens(read_table(spark, source_dir, "documents"))
