"""Per-slice samples: most relevant verbatims, summary samples and prompts.

Verbatims are ranked without their texts.  ``row_number() <= k`` lets Spark
keep only the first ``k`` rows of each group per map task before the shuffle.
That is done twice: first for every cell of one region, channel, theme and
sentiment, then for the slices, which are unions of cells.  So only the first
rows of each cell are fanned out to the slices they belong to (region slices,
the all sentiment option and the verbatim's own known sentiment), and only the
rows that remain are given their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.operators.slices import explode_region_slices, explode_sentiment_options
from surveyscope.operators.verbatims import display_label, explode_themes, polarity, scored_verbatims, verbatims_long
from surveyscope.spec import SurveySpec

SLICE_KEYS = ["region", "channel", "theme", "sentiment"]
SAMPLE_SEPARATOR = "\n---\n"
ALL_SENTIMENTS_LABEL = "Tous"


def _first_k(rows: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def _first_of_slices(rows: DataFrame, spec: SurveySpec, order: list[Column], k: int, versions: bool) -> DataFrame:
    """The first ``k`` verbatims of every slice, with rank, relevance and text.

    ``rows`` are current verbatims or, with ``versions``, the raw export or
    current responses with their relevances.
    ``sentiment`` is the slice's sentiment option (null for all) and
    ``raw_sentiment`` the verbatim's own value.  At most ``k`` rows a slice
    remain before the texts are read, so they are sent to every task.
    """
    rid, region, updated = spec.id_column, spec.region_column, spec.updated_column
    known = [s.value for s in spec.sentiments]
    scored = scored_verbatims(rows, spec) if versions else rows
    cells = explode_themes(scored, spec).select(
        rid, region, "channel", F.col("sentiment").alias("raw_sentiment"), "theme", "relevance",
        F.when(F.col("sentiment").isin(known), F.col("sentiment")).alias("_known"))
    cells = _first_k(cells, [region, "channel", "theme", "_known"], order, k).drop("rank", "_known")
    slices = explode_sentiment_options(explode_region_slices(cells, region), known, sentiment="raw_sentiment", out="sentiment")
    top = _first_k(slices, SLICE_KEYS, order, k)

    texts = verbatims_long(rows, spec, extra=(updated,)) if versions else rows.withColumn(updated, F.lit(None))
    texts = texts.select(F.col(rid).alias("_id"), F.col("channel").alias("_channel"), F.struct(updated, "text").alias("_text"))
    found = texts.join(F.broadcast(top), F.col("_id").eqNullSafe(F.col(rid)) & (F.col("_channel") == F.col("channel")))
    return found.groupBy(*top.columns).agg(F.max("_text").alias("_text")).select(*top.columns, "_text.text")


def top_verbatims(verbatims: DataFrame, spec: SurveySpec, k: int = 50, versions: bool = False) -> DataFrame:
    """The ``k`` most relevant verbatims of every slice, with sentiment labels.

    With ``versions`` the rows are the raw export, or current responses with their relevances.
    """
    rid = spec.id_column
    top = _first_of_slices(verbatims, spec, [F.desc("relevance"), F.asc(rid)], k, versions)
    raw = F.col("raw_sentiment")
    return top.select(*SLICE_KEYS, F.col("rank").cast("int").alias("rank"), rid,
                      F.col("relevance").cast("int").alias("relevance"), "text",
                      display_label(raw, spec).alias("display_label"),
                      polarity(raw, spec).alias("polarity"))


def summary_sample(verbatims: DataFrame, spec: SurveySpec, k: int = 80, versions: bool = False) -> DataFrame:
    """The first ``k`` verbatims of every slice in response order.

    With ``versions`` the rows are the raw export.
    """
    rid = spec.id_column
    top = _first_of_slices(verbatims, spec, [F.asc(rid)], k, versions)
    return top.select(*SLICE_KEYS, F.col("rank").cast("int").alias("rank"), rid, "text")


# The request sent to the language model for one slice.  It restricts the
# model to the supplied answers and asks for a fixed five-part structure.
PROMPT_HEAD = (
    "You are analysing free-text answers from a parent-satisfaction survey of a "
    "childcare network.\n"
    "Theme: {theme}\n"
    "Sentiment filter: {label}\n"
    "Number of answers supplied: {n}\n\n"
    "Use only the answers below. Do not invent facts, figures or quotes that they "
    "do not contain. Write the summary in five parts:\n"
    "1. Overall trend: one or two sentences.\n"
    "2. Strengths: 2 to 4 bullet points.\n"
    "3. Problems: 2 to 4 bullet points.\n"
    "4. Priority action: one concrete action.\n"
    "5. Confidence level: low, medium or high, given how many answers there are and "
    "how consistent they are.\n\n"
    "Answers, separated by ---:\n"
)


def prompt_text(theme: Column, label: Column, n: Column, sample_text: Column) -> Column:
    """Fill the summary request with the slice's theme, label, size and sample."""
    head = PROMPT_HEAD
    parts: list[Column] = []
    for piece, value in (("{theme}", theme), ("{label}", label), ("{n}", n.cast("string"))):
        before, head = head.split(piece, 1)
        parts += [F.lit(before), value]
    parts += [F.lit(head), sample_text]
    return F.concat(*parts)


def summary_prompts(sample: DataFrame, spec: SurveySpec, with_digest: bool = False) -> DataFrame:
    """One summary request per non-empty slice, from its ordered sample.

    Each slice gathers at most ``k`` rows (the sample size), so the grouped
    list is bounded. ``with_digest`` adds ``sample_digest``, which is equal for
    equal lists of texts only.
    """
    grouped = sample.groupBy(*SLICE_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_sample"),
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_items"))
    joined = F.array_join(F.transform("_items", lambda x: F.coalesce(x["text"], F.lit(""))),
                          SAMPLE_SEPARATOR)
    label = F.when(F.col("sentiment").isNull(), F.lit(ALL_SENTIMENTS_LABEL)).otherwise(
        display_label(F.col("sentiment"), spec))
    out = grouped.select(*SLICE_KEYS, label.alias("sentiment_label"), "n_sample",
                         joined.alias("sample_text"),
                         *([F.sha2(F.to_json(F.col("_items.text")), 256).alias("sample_digest")] if with_digest else []))
    return out.withColumn("prompt", prompt_text(F.col("theme"), F.col("sentiment_label"),
                                                F.col("n_sample"), F.col("sample_text")))
