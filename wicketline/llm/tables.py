"""Readers of the text tables and storage of intermediate results.

Intermediate results are written below the shared folder that the cluster
names in ``spark.checkpoint.dir`` and read back.  That cuts the lineage: an
executor lost later costs the current step only, and values such as row
numbers stay as they were first written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketline.sources.storage import new_version, storage_root
from wicketline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


#: Rows of a file where each row is a whole block of text.
BLOCKS_PER_FILE = 16


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    A task reads thousands of rows of a file at once, whatever their size.  Tables
    whose rows take megabytes therefore limit ``rows_per_file``; 0 sets no limit.
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/corpus/{name}/{new_version()}"
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by ``doc_id`` and ``text_sha256``.

    ``copies`` in ``kept`` says how many rows share both values.  Of such
    repeated rows one stays; all others pass without another shuffle.
    """
    key = kept.select("doc_id", "text_sha256", "copies")
    rows = docs.select(F.struct("*").alias("row"))  # so that no name of ``docs`` can clash
    digest = F.sha2(F.coalesce("row.text", F.lit("")), 256)
    joined = rows.join(key, F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (digest == F.col("text_sha256")))
    once = joined.filter("copies = 1").select("row.*")
    return once.unionByName(joined.filter("copies > 1").dropDuplicates(["doc_id", "text_sha256"]).select("row.*"))
