"""The stored survey: responses, verbatims and reports that later runs build on.

A store is a folder with one versioned table for the current responses, one for
their verbatims, the list of erased responses, the quarantined versions and the
dashboard reports. Exports are loaded into it, and responses are erased from it.

Every table switches to a new version in one step, and the pointers to past
versions are kept. They tell a repeated run how far a stopped one came. One
job at a time may change a store; any number may read it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyscope.operators.quality import issue_list
from surveyscope.operators.responses import current_responses, merge_current
from surveyscope.operators.verbatims import verbatims_long
from surveyscope.plans.publish import POINTER, current_version, publish_version, read_versioned
from surveyscope.plans.reports import publish_reports
from surveyscope.sources import storage
from surveyscope.sources.tables import RESPONSE_SCHEMA
from surveyscope.sources.workbooks import read_workbooks
from surveyscope.spec import SurveySpec

OUTCOMES = ("inserted", "replaced", "skipped")
ERASED = "_ERASED"


class SurveyStore:
    """The stored survey below ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: SurveySpec, schema: T.StructType = RESPONSE_SCHEMA):
        self.spark, self.root, self.spec, self.schema = spark, root.rstrip("/"), spec, schema
        self.id_schema = T.StructType([schema[spec.id_column]])

    # reading -----------------------------------------------------------------
    def responses(self) -> DataFrame:
        """The current version of every stored response."""
        stored = read_versioned(self.spark, f"{self.root}/responses", self.schema)
        return self.spark.createDataFrame([], self.schema) if stored is None else stored

    def verbatims(self) -> DataFrame:
        """The free-text answers of the stored responses, one row per channel."""
        self._write_verbatims()
        return read_versioned(self.spark, f"{self.root}/verbatims", verbatims_long(self.responses(), self.spec).schema)

    def erased(self) -> DataFrame:
        """The ids of all responses erased so far."""
        listed = read_versioned(self.spark, f"{self.root}/erased", self.id_schema)
        return self.spark.createDataFrame([], self.id_schema) if listed is None else listed

    def quarantined(self) -> DataFrame:
        """Every loaded version that breaks a value rule, with its issues."""
        parts = [f"{self.root}/quarantine/{v}" for v in self._history() if v.startswith("load-")]
        schema = T.StructType([self.schema[self.spec.id_column], self.schema[self.spec.updated_column],
                               T.StructField("issues", T.ArrayType(T.StringType())), T.StructField("n_issues", T.IntegerType())])
        flagged = self.spark.read.schema(schema).parquet(*parts).distinct() if parts else self.spark.createDataFrame([], schema)
        return flagged.join(self.erased(), self.spec.id_column, "left_anti")

    def _history(self) -> list[str]:
        """The versions that the response table has had, oldest first."""
        return storage.read_texts(self.spark, f"{self.root}/responses/{POINTER}")

    # changing ----------------------------------------------------------------
    def merge(self, batch: DataFrame, version: str | None = None) -> None:
        """Insert new responses of ``batch`` and replace older stored versions.

        Erased responses stay out, however often a batch brings them. Rows
        without a response id are passed over. Merging a batch again changes nothing.
        """
        rid = self.spec.id_column
        allowed = batch.where(F.col(rid).isNotNull()).join(self.erased(), rid, "left_anti").select(*self.schema.names)
        merged = merge_current(self.responses(), allowed, self.spec) if self._history() else current_responses(allowed, self.spec)
        self._publish(merged, version or f"merge-{uuid.uuid4().hex}")

    def _publish(self, responses: DataFrame, version: str) -> None:
        publish_version(responses.select(*self.schema.names), f"{self.root}/responses", version)
        self._write_verbatims()

    def _write_verbatims(self) -> None:
        """Bring the verbatims to the version of the responses, unless they are there."""
        wanted = (current_version(self.spark, f"{self.root}/responses") or "none").rpartition("/")[2]
        if storage.read_text(self.spark, f"{self.root}/verbatims/{POINTER}") != wanted:
            publish_version(verbatims_long(self.responses(), self.spec), f"{self.root}/verbatims", wanted)

    def erase(self, ids: DataFrame) -> None:
        """Erase the responses named in the id column of ``ids`` for good.

        The list is stored first, so that merges keep the responses out from
        then on. Then responses, verbatims and, if there are any, reports are
        written anew without them, and all older versions are replaced by empty
        tables: no stored file holds an erased answer afterwards. If it stops
        on the way, run it again.
        """
        rid = self.spec.id_column
        listed = ids.select(F.col(rid).cast(self.id_schema[rid].dataType)).where(F.col(rid).isNotNull())
        publish_version(self.erased().union(listed).distinct(), f"{self.root}/erased", f"list-{uuid.uuid4().hex}")
        if self._history():
            self._publish(self.responses().join(self.erased(), rid, "left_anti"), f"erasure-{uuid.uuid4().hex}")
        if storage.read_text(self.spark, f"{self.root}/reports/{POINTER}"):
            self.refresh_reports()
        for table in ("responses", "verbatims", "reports", "exports"):
            kept = storage.read_text(self.spark, f"{self.root}/{table}/{POINTER}")
            for name in storage.list_names(self.spark, f"{self.root}/{table}"):
                if name != kept and not name.startswith((POINTER, ".")):
                    self._empty(f"{self.root}/{table}/{name}")

    def _empty(self, version: str) -> None:
        """Replace a version that nothing points to by an empty table."""
        if not storage.read_text(self.spark, f"{version}/{ERASED}"):
            self.spark.createDataFrame([], self.id_schema).write.mode("overwrite").parquet(version)
            storage.write_text(self.spark, f"{version}/{ERASED}", "erased")

    def refresh_reports(self) -> DataFrame:
        """Write the dashboard reports of the stored responses; return one row per report."""
        version = self._history()[-1]
        return publish_reports(self.spark, f"{self.root}/reports", version, self.spec, self.responses)

    def load(self, folder: str, load_id: str) -> DataFrame:
        """Load the workbooks of an export below ``folder`` and account for every row.

        Returns (outcome, n_rows, n_flagged) for each of ``inserted``,
        ``replaced`` and ``skipped``. Rows that break a value rule are merged all
        the same and listed in the quarantine. ``load_id`` names the load: after
        a stop, the same call goes on where it is needed and loads nothing twice;
        once finished, it returns the same account again. Under another id the
        same workbooks are a new load, which skips every row.
        """
        if not re.fullmatch(r"\w+(-\w+)*", load_id):
            raise ValueError("a load id holds letters, digits and single dashes only")
        history = self._history()
        # The number of earlier changes names the state that the outcomes are told against.
        version = next((v for v in history if re.fullmatch(f"load-{load_id}-[0-9]+", v)), None)
        if version is None:
            erasures = storage.read_texts(self.spark, f"{self.root}/erased/{POINTER}")
            version = f"load-{load_id}-{len(history) + len(erasures)}"
            staged = f"{self.root}/exports/{uuid.uuid4().hex}"
            read_workbooks(self.spark, folder, self.schema).write.parquet(staged)
            export = self.spark.read.parquet(staged)
            self._tell_outcomes(export, version)
            self.merge(export, version)
            self._empty(staged)
        self._write_verbatims()
        self.refresh_reports()
        rows = self.load_rows(version)
        counts = rows.groupBy("outcome").agg(F.count("*").alias("n_rows"), F.count_if("flagged").alias("n_flagged"))
        every = self.spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
        return every.join(counts, "outcome", "left").select("outcome", *(F.coalesce(n, F.lit(0)).alias(n) for n in ("n_rows", "n_flagged")))

    def load_rows(self, version: str) -> DataFrame:
        """(source_file, row_number, response id, outcome, flagged) of every row of a load."""
        return self.spark.read.parquet(f"{self.root}/loads/{version}")

    def _tell_outcomes(self, export: DataFrame, version: str) -> None:
        """Write what becomes of each row of ``export``, and the versions that break value rules."""
        rid, upd = self.spec.id_column, self.spec.updated_column
        checked = export.select(rid, upd, "source_file", "row_number", issue_list(export, self.spec).alias("issues"))
        place = F.struct("source_file", "row_number")
        # Of several copies of an id's latest version, the last one in the export counts.
        latest = checked.groupBy(rid).agg(F.max(F.struct(F.col(upd), place.alias("place"))).alias("latest"))
        known = self.responses().select(rid, F.col(upd).alias("stored"))
        change = F.when(F.col("stored").isNull(), "inserted").when(F.col(f"latest.{upd}") > F.col("stored"), "replaced")
        changed = latest.where(F.col(rid).isNotNull()).join(self.erased(), rid, "left_anti").join(known, rid, "left") \
            .select(F.col("latest.place").alias("place"), change.alias("change")).where("change is not null")
        rows = checked.select(rid, place.alias("place"), (F.size("issues") > 0).alias("flagged")).join(changed, "place", "left")
        rows.select("place.*", rid, F.coalesce("change", F.lit("skipped")).alias("outcome"), "flagged") \
            .write.mode("overwrite").parquet(f"{self.root}/loads/{version}")
        checked.where(F.size("issues") > 0).select(rid, upd, "issues").distinct().withColumn("n_issues", F.size("issues")) \
            .write.mode("overwrite").parquet(f"{self.root}/quarantine/{version}")
