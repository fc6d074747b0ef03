"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "surveyscope") -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect.

    Adaptive execution stays on so shuffle partitions coalesce at run time and
    skewed partitions are split; the web UI stays off.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below this folder, which on a
    cluster must be on shared storage.  The setting is read from the session
    (or the SparkContext); it is never invented here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        try:
            opt = spark.sparkContext.getCheckpointDir()
        except Exception:
            opt = None
        value = opt
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for "
            "checkpoints and job state before running this job")
    return str(value).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when none is configured."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)
