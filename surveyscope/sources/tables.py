"""Reading the survey tables and conforming a response table to its schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_COLUMNS = (
    "q_trust_relationship", "q_emotional_security", "q_site_security",
    "q_confidence_level", "q_incident_handling", "q_child_health", "q_free_play",
    "q_play_activities", "q_sleep_quality", "q_child_rhythm", "q_development",
    "q_special_needs", "q_language_acquisition", "q_socialisation",
    "q_handover_quality", "q_handover_quality_2", "q_family_information",
    "q_parenting_support", "q_family_events", "q_communication_tools",
)

# The declared layout of the raw response export, in table order.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("sat_overall", T.StringType()),
        T.StructField("nps_score", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATING_COLUMNS]
    + [
        T.StructField("likert_listening", T.StringType()),
        T.StructField("likert_involvement", T.StringType()),
        T.StructField("text_experience", T.StringType()),
        T.StructField("text_reco", T.StringType()),
        T.StructField("text_suggest", T.StringType()),
        T.StructField("sent_experience", T.StringType()),
        T.StructField("sent_reco", T.StringType()),
        T.StructField("sent_suggest", T.StringType()),
    ]
)

RESPONSE_COLUMNS = tuple(f.name for f in RESPONSE_SCHEMA.fields)
REQUIRED_COLUMNS = ("response_id", "sat_overall", "nps_score")

ABSENT_KEY = "absent"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw response export, conformed to the declared schema."""
    return conform_schema(read_table(spark, tables_dir, "survey_responses"))


class MissingColumnError(ValueError):
    """A required column is absent from a survey table."""


def conform_schema(df: DataFrame, schema: T.StructType = RESPONSE_SCHEMA,
                   required: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Bring ``df`` to the declared column order and types.

    Absent optional columns become typed nulls whose column metadata carries
    ``{"absent": true}`` so later filters on them are skipped rather than
    applied to nulls (see ``is_absent``).  Columns not in the schema are
    dropped.  A missing required column raises ``MissingColumnError`` while
    the plan is built, before any data is read.
    """
    present = set(df.columns)
    missing_required = [c for c in required if c not in present]
    if missing_required:
        raise MissingColumnError(
            "required column(s) absent from the survey table: " + ", ".join(missing_required))
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name, metadata={ABSENT_KEY: True}))
    return df.select(*cols)


def absent_columns(df: DataFrame) -> list[str]:
    """Names of the columns that ``conform_schema`` filled because they were absent."""
    return [f.name for f in df.schema.fields if f.metadata.get(ABSENT_KEY)]


def is_absent(df: DataFrame, name: str) -> bool:
    return name not in df.columns or bool(df.schema[name].metadata.get(ABSENT_KEY))
