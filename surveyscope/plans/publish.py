"""Publishing tables: plain overwrite, partitioned export and versioned tables.

Output folders live on shared storage; by default below the folder named by
``spark.checkpoint.dir``.  A *versioned table* keeps each published version in
its own folder and a small pointer file naming the current one, so a reader
sees the old or the new version and never a half-written mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from surveyscope.session import checkpoint_dir
from surveyscope.sources import storage

POINTER = "_CURRENT"


def default_output(spark: SparkSession, name: str) -> str:
    """``<spark.checkpoint.dir>/<name>``: where jobs write unless told otherwise."""
    return f"{checkpoint_dir(spark)}/{name}"


def new_output(spark: SparkSession, name: str) -> str:
    """A folder of its own for each run, so that results read from an earlier one stay."""
    return default_output(spark, f"{name}/{uuid.uuid4().hex}")


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its original schema and column order.

    Partition columns come back with their declared types (no inference), so
    values such as '001' or 'true' stay strings.
    """
    return spark.read.schema(schema).parquet(path).select(*[f"`{n}`" for n in schema.names])


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` (optionally partitioned) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df.schema)


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version of a versioned table, or None if none yet."""
    name = storage.read_text(spark, f"{root.rstrip('/')}/{POINTER}")
    return f"{root.rstrip('/')}/{name.strip()}" if name else None


def read_versioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    path = current_version(spark, root)
    return read_back(spark, path, schema) if path else None


def publish_version(df: DataFrame, root: str, version: str,
                    partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as version ``version`` of the table at ``root`` and make it current.

    The data is written completely (Spark's commit writes ``_SUCCESS``) before
    the pointer is switched, so a stop leaves the previous version current.
    Writing a version that is already committed is skipped, which makes a
    replay of the same step a no-op.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    path = f"{root}/{version}"
    if not storage.is_committed(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    storage.write_text(spark, f"{root}/{POINTER}", version)
    return path
