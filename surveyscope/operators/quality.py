"""Data-quality checks on the raw export: validation, profiling, revisions.

The value rules of a response version:

* ``sat_overall`` and ``nps_score``: non-null text that is not a number is
  ``unparseable``;
* ``sat_overall`` and every ``q_`` rating outside 0 to 10 is ``out_of_range``
  (the recommendation score has no range check);
* a non-null ``likert_`` answer that is not exactly a scale label is
  ``unmapped``;
* a non-null ``sent_`` value that is not exactly a scale sentiment is
  ``unknown``;
* a null region is ``region:missing``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyscope.functions.expressions import parse_number
from surveyscope.operators.responses import response_versions
from surveyscope.spec import SurveySpec

WHITESPACE_ONLY = r"(?U)^\s*$"


def _prefixed(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def issue_list(df: DataFrame, spec: SurveySpec) -> Column:
    """Sorted array of ``column:kind`` strings for the rules a row breaks."""
    checks: list[tuple[str, Column]] = []
    lo, hi = F.lit(0.0), F.lit(spec.max_rating)
    for c in (spec.satisfaction_column, spec.nps_column):
        if c in df.columns:
            raw = F.col(f"`{c}`")
            checks.append((f"{c}:unparseable", raw.isNotNull() & parse_number(raw).isNull()))
    if spec.satisfaction_column in df.columns:
        v = parse_number(spec.satisfaction_column)
        checks.append((f"{spec.satisfaction_column}:out_of_range", (v < lo) | (v > hi)))
    for c in _prefixed(df, "q_"):
        v = F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
        checks.append((f"{c}:out_of_range", (v < lo) | (v > hi)))
    labels = [label for label, _ in spec.likert]
    for c in _prefixed(df, "likert_"):
        raw = F.col(f"`{c}`")
        known = raw.isin(*labels) if labels else F.lit(False)
        checks.append((f"{c}:unmapped", raw.isNotNull() & ~known))
    values = [s.value for s in spec.sentiments]
    for c in _prefixed(df, "sent_"):
        raw = F.col(f"`{c}`")
        known = raw.isin(*values) if values else F.lit(False)
        checks.append((f"{c}:unknown", raw.isNotNull() & ~known))
    if spec.region_column in df.columns:
        checks.append((f"{spec.region_column}:missing", F.col(spec.region_column).isNull()))
    checks.sort(key=lambda x: x[0])
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                     for name, cond in checks]))


def response_validation(raw: DataFrame, spec: SurveySpec) -> DataFrame:
    """Flagged versions (one per distinct response_id, updated_at) and their issues."""
    versions = response_versions(raw, spec)
    return validate_versions(versions, spec)


def validate_versions(versions: DataFrame, spec: SurveySpec) -> DataFrame:
    """Issues of already distinct versions; rows without issues are dropped."""
    flagged = versions.select(spec.id_column, spec.updated_column,
                              issue_list(versions, spec).alias("issues"))
    return (flagged.where(F.size("issues") > 0)
            .withColumn("n_issues", F.size("issues").cast("int")))


def late_responses(current: DataFrame, spec: SurveySpec, hours: float = 48.0) -> DataFrame:
    """Current responses saved more than ``hours`` after they were completed."""
    micros = F.timestamp_diff("MICROSECOND", F.col(spec.submitted_column), F.col(spec.updated_column))
    delay = micros / F.lit(3_600_000_000.0)
    return (current.select(spec.id_column, spec.mode_column, spec.submitted_column,
                           spec.updated_column, delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(hours))))


def response_revisions(raw: DataFrame, spec: SurveySpec) -> DataFrame:
    """Edited responses: version count, first and last save, changed columns.

    One aggregation per response keeps the first and last version whole
    (``min``/``max`` of a struct led by ``updated_at``), partial on the map
    side; the comparison then runs on those two structs.
    """
    rid, upd = spec.id_column, spec.updated_column
    versions = response_versions(raw, spec)
    cols = [c for c in versions.columns if c not in (rid, upd)]
    row = F.struct(F.col(upd), *[F.col(f"`{c}`") for c in cols])
    per_id = versions.groupBy(rid).agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min(row).alias("_first"), F.max(row).alias("_last"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("_first").getField(c).eqNullSafe(F.col("_last").getField(c)), F.lit(c))
        for c in sorted(cols)])) if cols else F.array().cast("array<string>")
    return (per_id.where(F.col("n_versions") >= 2)
            .select(rid, "n_versions", F.col(f"_first.{upd}").alias("first_updated_at"),
                    F.col(f"_last.{upd}").alias("last_updated_at"),
                    changed.alias("changed_columns")))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def region_mismatch(current: DataFrame, sites: DataFrame, spec: SurveySpec) -> DataFrame:
    """Current responses whose typed region differs from their site's region.

    ``formatting_only`` tells case and surrounding-blank slips from real
    mismatches.  The site list is a dimension table; Spark broadcasts it when
    its size estimate is under the broadcast threshold and shuffles otherwise.
    """
    rid, region, site = spec.id_column, spec.region_column, spec.site_column
    typed = current.select(rid, F.col(site).alias("site_id"), region).where(F.col(region).isNotNull())
    listed = sites.select("site_id", F.col("region").alias("site_region"))
    joined = typed.join(listed, "site_id", "left")
    mismatch = joined.where(F.col("site_region").isNull() | (F.col(region) != F.col("site_region")))
    same = F.lower(_strip(F.col(region))) == F.lower(_strip(F.col("site_region")))
    return mismatch.select(rid, "site_id", region, "site_region",
                           F.when(F.col("site_region").isNull(), F.lit(None).cast("boolean"))
                           .otherwise(same).alias("formatting_only"))


def column_quality_profile(raw: DataFrame, spec: SurveySpec) -> DataFrame:
    """Nulls, blanks, unparseable, out-of-range and distinct values per column.

    The counts come from one wide aggregation.  Exact distinct counts come
    from a (column, value) de-duplication that is partial on the map side and
    then counted per column.
    """
    cols = raw.columns
    types = {f.name: f.dataType for f in raw.schema.fields}
    lo, hi = F.lit(0.0), F.lit(spec.max_rating)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(f"`{c}`")
        aggs.append(F.count_if(x.isNull()).alias(f"_null{i}"))
        if isinstance(types[c], T.StringType):
            aggs.append(F.count_if(x.isNotNull() & x.rlike(WHITESPACE_ONLY)).alias(f"_blank{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_blank{i}"))
        if c in (spec.satisfaction_column, spec.nps_column):
            aggs.append(F.count_if(x.isNotNull() & parse_number(x).isNull()).alias(f"_bad{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_bad{i}"))
        if c.startswith("q_") or c == spec.satisfaction_column:
            v = parse_number(x) if c == spec.satisfaction_column else \
                F.nanvl(x.cast("double"), F.lit(None).cast("double"))
            aggs.append(F.count_if((v < lo) | (v > hi)).alias(f"_oor{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_oor{i}"))
    counts = raw.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    per_column = counts.select("n_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null{i}").alias("n_null"),
                 F.col(f"_blank{i}").alias("n_blank"), F.col(f"_bad{i}").alias("n_unparseable"),
                 F.col(f"_oor{i}").alias("n_out_of_range"))
        for i, c in enumerate(cols)])))
    def as_text(c: str) -> Column:
        x = F.col(f"`{c}`")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            x = x + F.lit(0.0)  # -0.0 and 0.0 are one value
        return x.cast("string")

    values = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in cols])))
    distinct = (values.where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    out = per_column.join(distinct, "column_name", "left")
    return out.select("column_name", "n_rows", "n_null", "n_blank", "n_unparseable",
                      "n_out_of_range", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))
