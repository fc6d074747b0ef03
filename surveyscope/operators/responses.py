"""Response-level operators: current versions, recoding, unpivots and checks.

The raw export holds one row per saved version of a response, with exact
copies when exports overlap.  *Current responses* keep, per ``response_id``,
the version with the greatest ``updated_at``.  Reports that only need a few
columns ask for just those, so the version pick shuffles narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyscope.functions.expressions import likert_score, parse_number
from surveyscope.spec import SurveySpec

VERSION_COUNT = "n_versions"
ROW_COUNT = "n_rows"


def _keep_metadata(df: DataFrame, name: str, expr: Column) -> Column:
    meta = df.schema[name].metadata if name in df.columns else {}
    return expr.alias(name, metadata=meta) if meta else expr.alias(name)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` dealt out by ``key`` if their files give fewer tasks than there are cores.

    One small file can be a single task, whatever is computed from its texts.
    The version pick that follows needs this partitioning anyway.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, key) if rows._jdf.toJavaRDD().getNumPartitions() < cores else rows


def response_versions(raw: DataFrame, spec: SurveySpec,
                      columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct (response_id, updated_at); copies count once.

    Copies of a version are equal rows, so a hash-based ``distinct`` (partial
    on the map side) collapses them before the shuffle.
    """
    rid, upd = spec.id_column, spec.updated_column
    cols = [c for c in (columns if columns is not None else raw.columns) if c not in (rid, upd)]
    return raw.select(rid, upd, *[F.col(f"`{c}`") for c in cols]).distinct()


def current_responses(raw: DataFrame, spec: SurveySpec,
                      columns: Sequence[str] | None = None,
                      with_counts: bool = False) -> DataFrame:
    """The current version of every response.

    ``columns`` limits the carried columns (``response_id`` and ``updated_at``
    are always kept); by default every column of ``raw`` is kept in its order.
    With ``with_counts`` the result adds ``n_versions`` (distinct
    ``updated_at`` values) and ``n_rows`` (raw rows, copies included).

    The latest version is the ``max`` of a struct led by ``updated_at``: one
    aggregation, partial on the map side, so a response repeated very many
    times collapses in every map task before the shuffle and never lands
    whole in one task.  Copies of one version are equal, so which copy wins
    does not matter.  The counts come from a separate aggregation over two
    fixed-width columns (hash-based, also partial) joined on the id.
    """
    rid, upd = spec.id_column, spec.updated_column
    order = list(columns) if columns is not None else list(raw.columns)
    if rid not in order:
        order.insert(0, rid)
    if upd not in order:
        order.insert(1, upd)
    rest = [c for c in order if c not in (rid, upd)]
    latest = F.max(F.struct(F.col(upd), *[F.col(f"`{c}`") for c in rest])).alias("_cur")
    cur = raw.groupBy(rid).agg(latest)
    out = []
    for c in order:
        out.append(F.col(rid) if c == rid else _keep_metadata(raw, c, F.col("_cur").getField(c)))
    cur = cur.select(*out)
    if not with_counts:
        return cur
    counts = (raw.groupBy(rid, upd).agg(F.count(F.lit(1)).alias("_copies"))
              .groupBy(rid).agg(F.count(F.lit(1)).cast("int").alias(VERSION_COUNT),
                                F.sum("_copies").cast("int").alias(ROW_COUNT)))
    return cur.join(counts, rid).select(*[F.col(f"`{c}`") for c in order],
                                        VERSION_COUNT, ROW_COUNT)


def numeric_coerce(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """``sat_overall`` and ``nps_score`` parsed into doubles (null when unparseable)."""
    return current.select(
        spec.id_column,
        parse_number(spec.satisfaction_column).alias(spec.satisfaction_column),
        parse_number(spec.nps_column).alias(spec.nps_column))


def likert_columns(spec: SurveySpec, available: Sequence[str]) -> list[str]:
    return [q.name for q in spec.questions(list(available)) if q.scale == "likert"]


def likert_recode(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Each agreement-scale question scored by exact label match, as ``<col>_num``."""
    cols = likert_columns(spec, current.columns)
    return current.select(
        spec.id_column, *[likert_score(c, spec).alias(f"{c}_num") for c in cols])


def rating_value(spec: SurveySpec, question) -> Column:
    """The numeric answer of a question: its value, or its agreement score."""
    if question.scale == "likert":
        return likert_score(F.col(f"`{question.name}`"), spec).cast("double")
    return F.nanvl(F.col(f"`{question.name}`").cast("double"), F.lit(None).cast("double"))


def answers_long(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per (response, question) with a non-null answer."""
    qs = spec.questions(current.columns)
    if not qs:
        return current.select(
            spec.id_column, spec.region_column,
            F.lit(None).cast("string").alias("question"),
            F.lit(None).cast("double").alias("value")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(q.name).alias("question"),
                               rating_value(spec, q).alias("value")) for q in qs])
    return (current.select(spec.id_column, spec.region_column, F.inline_outer(pairs))
            .where(F.col("value").isNotNull()))


def merge_current(stored: DataFrame, batch: DataFrame, spec: SurveySpec) -> DataFrame:
    """Upsert a batch of raw rows into a current-response table.

    For each response of the batch, its latest version replaces the stored
    row when it is strictly newer, and is inserted when the response is
    absent; an older or equal version never replaces the stored one.  Only
    the batch's responses are compared: the stored table is read once and
    joined on ``response_id`` (Spark broadcasts the batch side at run time
    when it is small).
    """
    rid, upd = spec.id_column, spec.updated_column
    cols = stored.columns
    latest = current_responses(batch.select(*[F.col(f"`{c}`") for c in cols]), spec)
    stored_keys = stored.select(rid, F.col(upd).alias("_stored_upd"))
    newer = (latest.join(stored_keys, rid, "left")
             .where(F.col("_stored_upd").isNull() | (F.col(upd) > F.col("_stored_upd")))
             .drop("_stored_upd"))
    kept = stored.join(newer.select(rid), rid, "left_anti")
    return kept.unionByName(newer.select(*[F.col(f"`{c}`") for c in cols]))
