"""Taking export workbooks into a typed response table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyscope.plans.publish import new_output, write_table
from surveyscope.sources.workbooks import read_workbooks


def ingest_workbooks(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write the rows of all workbooks below ``folder`` as one typed table and read it back.

    Each row keeps its file name and row number, which are the same on every run.
    """
    return write_table(read_workbooks(spark, folder), output_dir or new_output(spark, "ingested_workbooks"))
