"""Session helpers.

On a cluster the session comes from ``spark-submit`` and its settings win;
:func:`build_session` is for local runs and tests.  Only settings that are
unset are filled in, so a cluster's ``spark.checkpoint.dir`` is never
replaced.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "wicketline",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    ``checkpoint_dir`` is the shared folder where jobs write their stages and
    published tables; pass it only where the environment does not already
    name one in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # In local mode the driver JVM runs every task, so it needs the memory.
    conf["spark.driver.memory"] = driver_memory
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
