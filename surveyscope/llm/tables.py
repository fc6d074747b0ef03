"""Helpers shared by the corpus operators: stored steps and task-local files."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.sources.storage import new_folder, stored

__all__ = ["new_folder", "open_file", "part_starts", "partitions", "read", "stored"]


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def partitions(spark: SparkSession, rows: int, rows_each: int) -> int:
    """Number of groups that holds about ``rows_each`` rows in each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_each))


def part_starts(rows: DataFrame, size: str) -> DataFrame:
    """(part, base) for each partition: the sum of ``size`` over all partitions before it.

    One total a partition comes to the driver, however many rows there are.
    """
    totals = sorted(tuple(r) for r in rows.groupBy("part").agg(F.sum(size)).collect())
    bases = list(accumulate((n for _, n in totals), initial=0))
    return rows.sparkSession.createDataFrame([(part, base) for (part, _), base in zip(totals, bases)], "part int, base long")


def open_file(folder: str, name: str) -> pa.NativeFile:
    store, root = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{root}/{name}")
