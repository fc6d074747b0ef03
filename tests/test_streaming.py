"""Streaming jobs end equal to the batch reports, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from surveyscope.operators.responses import current_responses
from surveyscope.spec import CONFIG_TABLES
from surveyscope.streaming import words
from tests.compare import diff
from tests.conftest import data_root
from tests.helpers import  responses

N_IDS = 150
N_FILES = 4


@pytest.fixture(scope="module")
def stream_dir(tmp_path_factory):
    """A table folder whose export is a folder of files, in export order.

    The export keeps every version and copy of the first responses of the odd
    test table, so edits and repeated rows arrive across files.
    """
    root = str(tmp_path_factory.mktemp("stream"))
    odd = data_root() / "odd"
    for name in CONFIG_TABLES:
        shutil.copy(odd / f"{name}.parquet", os.path.join(root, f"{name}.parquet"))
    table = pq.read_table(odd / "survey_responses.parquet")
    ids = sorted(set(table.column("response_id").to_pylist()))[:N_IDS]
    table = table.filter(pc.is_in(table.column("response_id"), value_set=pa.array(ids)))
    chunk = -(-table.num_rows // N_FILES)
    parts = [table.slice(i * chunk, chunk) for i in range(N_FILES)]
    return root, parts


def _write_parts(root: str, parts, upto: int) -> None:
    export = os.path.join(root, "survey_responses.parquet")
    os.makedirs(export, exist_ok=True)
    for i in range(upto):
        path = os.path.join(export, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(parts[i], path)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _write_batch(spark, root, name, rows):
    export = os.path.join(root, "survey_responses.parquet")
    os.makedirs(export, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(responses(spark, rows).toPandas(), schema=pq.read_schema(data_root() / "odd" / "survey_responses.parquet"),
                                        preserve_index=False), os.path.join(export, name))


def test_frequent_words_move_few_places(spark):
    """However often a word is used, a task passes on only its first places, not one row per use."""
    used = spark.range(999).selectExpr("CAST(id % 2 AS INT) AS _sign", "named_struct('region', CAST(id AS STRING)) AS at", "CAST(id AS STRING) AS word", "CAST(id AS DECIMAL(38,0)) AS place")
    known = spark.createDataFrame([], "at struct<region: string>, word string, n long, places array<decimal(38,0)>")
    plan = words.changed_counts(known, used)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("place#" in line for line in exchanges)
    assert "WindowGroupLimit" in plan
