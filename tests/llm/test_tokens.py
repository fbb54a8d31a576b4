"""Token operators against the tokenizers library, on odd texts made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wicketline.llm.bpe import codec, decode_ids, encode_texts, vocabulary_path
from wicketline.llm.token_counts import count_tokens, encoder
from wicketline.llm.token_files import pack, read_token_files, unpack, write_token_files

TEXTS = [
    None, "", " ", "a", "Two  words\n\n and\ttabs ", "don't DON'T", "ΑΣ σς İ ǅ", "é ẛ̣", "日本語 12３ ½",
    "x<|endoftext|> y<|startoftext|>", "<|ENDOFTEXT|>", "a\x1cb\x1d c", "👍🏽 ok", "word " * 300, "nospace" * 200,
]


def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_codec_equals_library(spark, docs):
    library = _library("word_bpe_49k.json")
    encoded = encode_texts(docs)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    texts = {r.doc_id: r.text for r in decode_ids(encoded).collect()}
    for i, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == expected
        assert texts[i] == library.decode(expected, skip_special_tokens=False)


def test_merges_skip_stale_entries():
    coder = codec(vocabulary_path(None, "word_bpe_49k.json"))
    for word in ("aaaaaaa", "banananana", "ininin"):
        expected = _library("word_bpe_49k.json").encode(word, add_special_tokens=False).ids
        assert coder.merge(word) == expected


def test_counts_do_not_depend_on_chunks(spark, docs):
    library = _library("byte_bpe_50k.json")
    for chunk, overlap in ((50_000, 200), (20, 3)):
        rows = {r.doc_id: r for r in count_tokens(docs, limit=100, chunk=chunk, overlap=overlap).collect()}
        for i, text in enumerate(TEXTS):
            expected = len(library.encode(text or "", add_special_tokens=False).ids)
            assert (rows[i].n_tokens, rows[i].n_bytes) == (expected, len((text or "").encode()))
            assert rows[i].over_limit == (expected > 100)


def test_encoder_equals_library_for_random_texts():
    random, letters = np.random.default_rng(1), list("ab .,\n\t é1'") + [" the", "  "]
    library, coder = _library("byte_bpe_50k.json"), encoder(vocabulary_path(None, "byte_bpe_50k.json"))
    for _ in range(500):
        text = "".join(random.choice(letters, random.integers(0, 40)))
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_round_trip():
    for ranks in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1]):
        ranks = np.array(ranks, "<u4")
        assert unpack(*pack(ranks), len(ranks)).tolist() == ranks.tolist()


def test_token_files(spark, docs, tmp_path):
    write_token_files(docs.orderBy(docs.doc_id.desc()), f"file://{tmp_path}/ids")
    library, start = _library("byte_bpe_50k.json"), 0
    for row in read_token_files(spark, f"file://{tmp_path}/ids").orderBy("start").collect():
        expected = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(expected), zlib.crc32(row.ids))
        start += len(expected)


@pytest.mark.parametrize("space", [" ", "\t", "\n"])
def test_long_white_space(space):
    library, coder = _library("byte_bpe_50k.json"), encoder(vocabulary_path(None, "byte_bpe_50k.json"))
    text = "a b" + space * 400_000 + "c d"
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(coder.encode(text), "<u4").tolist() == expected and coder.count(text) == len(expected)
