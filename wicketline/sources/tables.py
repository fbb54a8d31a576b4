"""Readers for the landed source tables.

Every source is one Parquet dataset per table under a root folder
(``<root>/<name>.parquet``).  Reads always pass the declared schema so that
Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wicketline.sources.schemas import SOURCE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(root, name))


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "deliveries")


def read_match_files(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "match_files")


def read_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "scoreboard_polls")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "match_requests")


def read_typed_names(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "typed_names")
