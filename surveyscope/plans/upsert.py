"""Upserting export batches into a stored current-response table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from surveyscope.operators.responses import current_responses, merge_current
from surveyscope.plans.publish import publish_version, read_versioned
from surveyscope.sources.tables import RESPONSE_SCHEMA
from surveyscope.spec import SurveySpec


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, spec: SurveySpec,
                 schema=RESPONSE_SCHEMA) -> DataFrame:
    """Merge ``batch`` (raw rows) into the versioned current-response table at ``root``.

    The merged table is written under a name of its own and then made current,
    so a stop at any point leaves the previous table in place and no later
    merge can mistake an abandoned version for its own.  Merging
    the same batch again gives an identical table.
    """
    stored = read_versioned(spark, root, schema)
    merged = current_responses(batch, spec) if stored is None else merge_current(stored, batch, spec)
    publish_version(merged.select(*schema.names), root, f"v-{uuid.uuid4().hex}")
    return read_versioned(spark, root, schema)
