"""Prepare a text corpus for training: identify, deduplicate, mix and tokenize.

Each stage gets what the one before it kept.  ``run`` writes every stage as
Parquet below the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketline.llm.bpe import round_trip_digests
from wicketline.llm.exact_copies import drop_exact_copies
from wicketline.llm.language import keep_identified
from wicketline.llm.mixing import mix_documents
from wicketline.llm.near_texts import drop_similar
from wicketline.llm.tables import read_table, written


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts in no language and name the language of the others."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with identical text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that n-gram similarity connects."""
    return drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources come near their target weights."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return round_trip_digests(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
