"""Word reports: content-word tokens, word counts per slice, top words.

Tokenising is a regular-expression extraction evaluated in the JVM
(``regexp_extract_all`` then ``posexplode_outer``; the outer form stops the
optimizer from adding a ``size(...) > 0`` filter that would run the
extraction twice).  Word counts are aggregated in
two levels: first per (region, channel, raw sentiment, set of matched themes,
word), which collapses repeated words on the map side, then the small result is
fanned out to its themes, region slices and sentiment options and summed again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.functions.expressions import (
    CONTENT_WORD_PATTERN,
    WORD_PATTERN,
    fold,
    folded,
    lower_text,
    marked_themes,
    sql_string,
    theme_marks,
    word_tokens,
)
from surveyscope.operators.slices import (
    aggregate_by_region_slices,
    explode_region_slices,
    explode_sentiment_options,
)
from surveyscope.spec import SurveySpec

SLICE_KEYS = ["region", "channel", "theme", "sentiment"]


def is_content_word(spec: SurveySpec, stop_words: bool = True):
    """Whether the column ``word`` is a content word."""
    cond = F.col("word").rlike(CONTENT_WORD_PATTERN)
    if stop_words and spec.stop_words:
        # One SQL text, as thousands of separate literals are slow to build.
        cond = cond & ~F.expr(f"word IN ({', '.join(map(sql_string, spec.stop_words))})")
    return cond


def tokens(verbatims: DataFrame, spec: SurveySpec, *extra: str,
           drop_stop_words: bool = True, lowered: str | None = None) -> DataFrame:
    """Content-word occurrences of each verbatim with their 1-based position.

    ``lowered`` names a column already holding the lower-cased text.
    """
    rid = spec.id_column
    words_of = (F.regexp_extract_all(F.col(lowered), F.lit(WORD_PATTERN), 0) if lowered
                else word_tokens("text"))
    toks = verbatims.select(rid, "channel", *extra,
                            F.posexplode_outer(words_of).alias("_pos", "word"))
    return (toks.where(is_content_word(spec, drop_stop_words))
            .select(rid, "channel", (F.col("_pos") + 1).cast("int").alias("position"), "word",
                    *extra))


def words(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Every word of at least four letters a to z, stop words included."""
    return tokens(verbatims, spec, drop_stop_words=False).select(
        spec.id_column, "channel", "position", "word")


def text_tokens(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per content-word occurrence: response, channel, position, word."""
    return tokens(verbatims, spec).select(spec.id_column, "channel", "position", "word")


# The first occurrence (response_id, position) is packed into one decimal,
# response_id * 10**10 + position, which orders like the pair and keeps the
# aggregation buffer fixed-width, so Spark aggregates with a hash map instead
# of sorting the token rows.
_PACK = 10 ** 10


def place_of(rid, pos):
    return rid.cast("decimal(38,0)") * F.lit(_PACK).cast("decimal(38,0)") + pos.cast("decimal(38,0)")


def word_counts(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Occurrences and first occurrence of every word in every verbatim slice.

    Verbatims that bring their theme relevances along are not matched again.
    """
    rid, region = spec.id_column, spec.region_column
    tagged = verbatims.withColumn("_lt", lower_text("text"))
    if "_tc" in verbatims.columns:
        marks = [F.when(F.col("_tc")[i]["relevance"] > 0, "1").otherwise("0") for i in range(len(spec.themes))]
        tagged = tagged.withColumn("_themes", F.concat(F.lit(""), *marks)).where(F.contains("_themes", F.lit("1")))
    else:
        tagged = tagged.withColumn("_themes", theme_marks("_lt", spec))
    toks = tokens(tagged, spec, region, "sentiment", "_themes", lowered="_lt")
    fine = (toks.groupBy(region, "channel", "sentiment", "_themes", "word")
            .agg(F.count(F.lit(1)).alias("n"), F.min(place_of(F.col(rid), F.col("position"))).alias("_first")))
    return slice_word_counts(fine, spec)


def slice_word_counts(fine: DataFrame, spec: SurveySpec) -> DataFrame:
    """Word counts of every slice from counts per region, channel, sentiment and set of matched themes."""
    region = spec.region_column
    fine = (fine.withColumn("theme", F.explode_outer(marked_themes("_themes", spec)))
            .where(F.col("theme").isNotNull()).drop("_themes"))
    known = [s.value for s in spec.sentiments]
    fanned = explode_sentiment_options(explode_region_slices(fine, region), known,
                                       sentiment="sentiment", out="_opt")
    rolled = (fanned.groupBy(region, "channel", "theme", "_opt", "word")
              .agg(F.sum("n").alias("n"), F.min("_first").alias("_first")))
    packed = F.col("_first")
    first_rid = F.floor(packed / F.lit(_PACK)).cast("long")
    first_pos = (packed - first_rid.cast("decimal(38,0)") * F.lit(_PACK).cast("decimal(38,0)")).cast("int")
    return rolled.select(region, "channel", "theme", F.col("_opt").alias("sentiment"), "word", "n",
                         first_rid.alias("first_response_id"), first_pos.alias("first_position"))


def top_words(counts: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most frequent words of each slice; ties go to the earliest word.

    ``row_number() <= n`` lets Spark apply a partial per-slice limit before
    the shuffle, so a huge slice sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*SLICE_KEYS).orderBy(
        F.desc("n"), F.asc("first_response_id"), F.asc("first_position"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*SLICE_KEYS, F.col("rank").cast("int").alias("rank"), "word", "n")


def approx_top_words(verbatims: DataFrame, spec: SurveySpec, n: int = 100) -> DataFrame:
    """The ``n`` most frequent content words per channel.

    Counts are exact (a distributed hash aggregation with map-side combining
    is already one pass over the tokens), so they meet any error bound.
    """
    toks = tokens(verbatims, spec)
    counts = toks.groupBy("channel", "word").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("channel").orderBy(F.desc("n"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("channel", F.col("rank").cast("int").alias("rank"), "word", "n"))


def approx_distinct_words(verbatims: DataFrame, spec: SurveySpec, rsd: float = 0.01) -> DataFrame:
    """Word occurrences and estimated vocabulary size per region slice and channel.

    The vocabulary size is a HyperLogLog++ estimate (``approx_count_distinct``)
    with relative standard deviation ``rsd``; its sketch merges across map
    tasks, so no word list is ever gathered in one place.
    """
    region = spec.region_column
    toks = tokens(verbatims, spec, region)
    aggs = [F.count(F.lit(1)).alias("n_words"),
            F.approx_count_distinct("word", rsd).alias("n_distinct")]
    return (aggregate_by_region_slices(toks, region, ["channel"], aggs)
            .select(region, "channel", "n_words", "n_distinct"))


def folded_word_counts(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Content words per region slice and channel with accents folded, stop words too.

    ``n_accented`` counts the occurrences that plain counting drops. Words are
    counted as spelt first, so each spelling is folded once per region.
    """
    region = spec.region_column
    runs = F.regexp_extract_all(lower_text("text"), F.lit(r"[\p{L}\p{N}_\p{Mn}]+"), 0)
    spelt = verbatims.select(region, "channel", F.explode_outer(runs).alias("spelt")).groupBy(region, "channel", "spelt").agg(F.count("*").alias("n"))
    stop_words = replace(spec, stop_words=tuple(sorted({fold(w.lower()) for w in spec.stop_words})))
    words = spelt.withColumn("word", folded("spelt")).where(is_content_word(stop_words))
    aggs = [F.sum("n").alias("n"), F.sum(F.when(F.col("spelt") != F.col("word"), F.col("n")).otherwise(0)).alias("n_accented")]
    return aggregate_by_region_slices(words, region, ["channel", "word"], aggs).select(region, "channel", "word", "n", "n_accented")
