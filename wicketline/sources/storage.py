"""Shared storage for job stages and published tables.

All writes go under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system such as HDFS or an object store), never a
machine-local temporary folder.

Published tables are *versioned*: each publish writes a new version folder
and readers take the newest complete one (a folder holding ``_SUCCESS``).
Replacing a table therefore never deletes files, a reader never sees a
half-written version, and an executor lost mid-write leaves only an
incomplete folder that is ignored.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PACKAGE_FOLDER = "wicketline"


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: jobs must not fall back to a local
    temporary folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return f"{root.rstrip('/')}/{PACKAGE_FOLDER}"


def source_key(source_dir: str, files: tuple = ()) -> str:
    """Short stable id of a source folder and the state of its files."""
    return hashlib.sha1(repr((source_dir.rstrip("/"), *files)).encode()).hexdigest()[:12]


def source_files(spark: SparkSession, source_dir: str, tables: tuple[str, ...]) -> tuple:
    """Path, size and modification time of every file of some source tables."""
    found = []
    for table in tables:
        path = f"{source_dir.rstrip('/')}/{table}.parquet"
        if exists(spark, path):
            # One query for all files, as asking for each file by itself takes long for large tables.
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            found += files.select("path", "length", F.unix_micros("modificationTime")).collect()
    return tuple(sorted(tuple(file) for file in found))


def job_dir(spark: SparkSession, job: str, source_dir: str, tables: tuple[str, ...] = ("deliveries",)) -> str:
    """Folder of what a job derives from some source tables as they are now.

    Stages, tables and models there are reused only while no file of ``tables``
    has changed; new or replaced files lead to a fresh folder.  Other tables of
    the source, such as new requests, change nothing.
    """
    return f"{storage_root(spark)}/{job}/{source_key(source_dir, source_files(spark, source_dir, tables))}"


def lasting_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Folder of what a job gathers over time, whatever lands in the source."""
    return f"{storage_root(spark)}/{job}/{source_key(source_dir)}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A Spark output folder is complete once its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(
        st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()
    )


def new_version() -> str:
    """Sortable version id: zero-padded epoch milliseconds plus a random tag."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    complete = [
        v for v in list_subdirs(spark, table_dir)
        if v.startswith("v") and is_complete(spark, f"{table_dir}/{v}")
    ]
    return f"{table_dir}/{complete[-1]}" if complete else None


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``."""
    path = f"{table_dir}/{new_version()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_published(
    spark: SparkSession, table_dir: str, schema: T.StructType
) -> DataFrame:
    """Newest complete version with its declared schema; empty if absent."""
    path = latest_version(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish_set(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write several tables as one version and report their rows: table, rows.

    The report is written last.  Readers take the newest version that has one,
    so a job stopped between two tables leaves them on the previous set.
    """
    path = f"{root}/{new_version()}"
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, spark.read.schema(df.schema).parquet(f"{path}/{name}").count()) for name, df in tables.items()]
    spark.createDataFrame(rows, "table string, rows long").coalesce(1).write.parquet(f"{path}/report")
    return spark.read.schema("table string, rows long").parquet(f"{path}/report")


def latest_set(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete set of tables."""
    complete = [v for v in list_subdirs(spark, root) if is_complete(spark, f"{root}/{v}/report")]
    return f"{root}/{complete[-1]}" if complete else None


def write_stage(df: DataFrame, stage_dir: str) -> str:
    """Write one job stage once and return its path.

    A complete earlier version of the stage is reused, so a job stopped
    half-way resumes from its last written stage; an incomplete attempt is
    left alone and a fresh version is written beside it.
    """
    spark = df.sparkSession
    done = latest_version(spark, stage_dir)
    if done is not None:
        return done
    return publish(df, stage_dir)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
