"""Data-quality jobs: validation with quarantine, profiling, revisions, mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyscope.operators import insights as I
from surveyscope.operators import quality as Q
from surveyscope.plans.inputs import SurveyInputs
from surveyscope.plans.publish import default_output, new_output, write_table


def response_validation(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Flag rule-breaking response versions and write them to a quarantine table.

    The response table itself is left unchanged; the quarantine table is
    replaced on each run and the rows read back from it are returned.
    """
    s = SurveyInputs(spark, tables_dir)
    flagged = Q.response_validation(s.raw, s.spec)
    path = output_dir or default_output(spark, "quarantine")
    return write_table(flagged, path)


def column_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return Q.column_quality_profile(s.raw, s.spec)


def late_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    return Q.late_responses(s.current([sp.mode_column, sp.submitted_column]), sp)


def response_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return Q.response_revisions(s.raw, s.spec)


def region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    return Q.region_mismatch(s.current([sp.site_column, sp.region_column]), s.table("sites"), sp)


def region_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current responses with a known region each; return what was typed and what it became.

    The written table has every column of the responses; the response table
    itself stays as it is.
    """
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    repaired = write_table(I.region_repair(s.current(), s.table("sites"), sp), output_dir or new_output(spark, "repaired_responses"))
    return repaired.select(sp.id_column, sp.site_column, "typed_region", sp.region_column, "origin")
