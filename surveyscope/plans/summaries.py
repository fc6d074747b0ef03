"""Summary jobs: model calls for every verbatim slice, plain or resumable, refreshes after a new export, and site briefs."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyscope.operators import briefs as B

from surveyscope.operators import samples as S
from surveyscope.operators import summaries as M
from surveyscope.operators import verbatims as V
from surveyscope.plans.inputs import SurveyInputs
from surveyscope.plans.publish import default_output, new_output, publish_version, read_back, read_versioned, write_table
from surveyscope.spec import SurveySpec


def _prompts(s: SurveyInputs) -> DataFrame:
    return S.summary_prompts(S.summary_sample(s.raw, s.spec, versions=True), s.spec)


def slice_summaries(spark: SparkSession, tables_dir: str,
                    model: M.Model = M.extractive_model) -> DataFrame:
    """A summary (or the error of its call) for every non-empty verbatim slice."""
    return M.slice_summaries(_prompts(SurveyInputs(spark, tables_dir)), model)


def summary_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                model: M.Model = M.extractive_model) -> DataFrame:
    """Generate and store every slice's summary; a rerun resumes where it stopped."""
    root = output_dir or default_output(spark, "summaries")
    return M.summary_run(_prompts(SurveyInputs(spark, tables_dir)), model, root)


def summary_refresh(raw: DataFrame, spec: SurveySpec, root: str, model: M.Model = M.extractive_model) -> DataFrame:
    """Bring the summaries stored below ``root`` up to date with the export ``raw``; return what became of every slice.

    A slice is ``new``, ``removed``, ``kept`` if its list of sampled texts is
    the stored one, or ``changed``. The model is called for new and changed
    slices, and again for those whose last call failed. Every finished call is
    stored at once and the refreshed table ``<root>/summaries`` replaces the
    old one at the end, so a stop repeats no finished call and loses no status.
    Removed slices have no summary in the new table.
    """
    keys, spark, root = S.SLICE_KEYS, raw.sparkSession, root.rstrip("/")
    sample = S.summary_sample(raw, spec, versions=True)
    prompts = S.summary_prompts(sample, spec, with_digest=True).checkpoint()
    results = M.summary_run(prompts, model, f"{root}/calls")
    slices = prompts.select(*keys, "n_sample", "sample_digest")
    schema = T.StructType([*slices.schema, *M.SUMMARY_FIELDS, T.StructField("status", T.StringType())])
    before = read_versioned(spark, f"{root}/summaries", schema)
    old = spark.createDataFrame([], schema) if before is None else before.where("status <> 'removed'")
    # Each slice has at most one row of either side, whose keys can be null; grouping takes nulls as equal.
    side = lambda df, digest, n: df.select(*keys, n.alias("n_sample"), *(F.col("sample_digest").alias(c) if c == digest else F.lit(None).cast("string").alias(c) for c in ("now", "old")))
    met = side(slices, "now", F.col("n_sample")).unionAll(side(old, "old", F.lit(0))).groupBy(*keys).agg(*(F.max(c).alias(c) for c in ("n_sample", "now", "old")))
    status = F.when(F.col("old").isNull(), "new").when(F.col("now").isNull(), "removed").when(F.col("now") == F.col("old"), "kept").otherwise("changed")
    told = met.select(*keys, "n_sample", F.col("now").alias("sample_digest"), status.alias("status"))
    key = F.to_json(F.struct(*keys)).alias("_key")
    written = told.select("*", key).join(results.select(key, "summary", "error"), "_key", "left").select(*schema.names)
    path = publish_version(written, f"{root}/summaries", f"v{time.time_ns():020d}")
    return read_back(spark, path, schema).select(*keys, "status", "n_sample")


def site_briefs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a brief for every site's director, each site in a folder of its own, and read them back."""
    s = SurveyInputs(spark, tables_dir)
    site = s.spec.site_column
    verbatims = V.verbatims_long(s.current(s.text_columns(site)), s.spec, extra=(site,))
    briefs = B.site_briefs(s.current(s.rating_columns()), verbatims, s.table("sites"), s.spec)
    return write_table(briefs.repartition(site), output_dir or new_output(spark, "site_briefs"), [site])
