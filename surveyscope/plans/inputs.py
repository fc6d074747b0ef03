"""Shared input handling for the jobs: tables, survey spec and current responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from surveyscope.operators.responses import current_responses
from surveyscope.sources.tables import read_responses, read_table, table_path
from surveyscope.spec import CONFIG_TABLES, SurveySpec, load_spec

# Specs already read in this process, keyed by application, folder and the
# size and modification time of every configuration file, so a changed
# configuration is read again.
_SPECS: dict[tuple, SurveySpec] = {}


def _config_stamp(spark: SparkSession, tables_dir: str) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in CONFIG_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = p.getFileSystem(conf)
        total, latest = 0, 0
        for st in fs.listStatus(p):
            total += st.getLen()
            latest = max(latest, st.getModificationTime())
        stamp.append((name, total, latest))
    return tuple(stamp)


def cached_spec(spark: SparkSession, tables_dir: str) -> SurveySpec:
    """``load_spec`` once per configuration state of ``tables_dir``."""
    key = (spark.sparkContext.applicationId, tables_dir, _config_stamp(spark, tables_dir))
    spec = _SPECS.get(key)
    if spec is None:
        spec = _SPECS[key] = load_spec(spark, tables_dir)
    return spec


class SurveyInputs:
    """The tables of one survey folder, read lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    @cached_property
    def spec(self) -> SurveySpec:
        return cached_spec(self.spark, self.tables_dir)

    @cached_property
    def raw(self) -> DataFrame:
        return read_responses(self.spark, self.tables_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def current(self, columns: Sequence[str] | None = None, with_counts: bool = False) -> DataFrame:
        """Current responses carrying only ``columns`` (all when ``None``)."""
        return current_responses(self.raw, self.spec, columns, with_counts)

    # column sets -----------------------------------------------------------
    def rating_columns(self) -> list[str]:
        s = self.spec
        qs = [q.name for q in s.questions(self.raw.columns)]
        base = [s.region_column, s.site_column, s.mode_column, s.submitted_column,
                s.satisfaction_column, s.nps_column, s.confidence_column]
        return base + [q for q in qs if q not in base]

    def headline_columns(self, *extra: str) -> list[str]:
        """Columns of the three headline means, the region and ``extra`` columns."""
        s = self.spec
        cols = [s.region_column, *extra, s.satisfaction_column, s.nps_column, s.confidence_column]
        return [c for c in dict.fromkeys(cols) if c in self.raw.columns]

    def text_columns(self, *extra: str) -> list[str]:
        """Region, the channels' text and sentiment columns, and ``extra`` columns."""
        s = self.spec
        cols = [s.region_column, *extra]
        for c in s.channels:
            cols += [c.text_column, c.sentiment_column]
        return [c for c in dict.fromkeys(cols) if c in self.raw.columns]
