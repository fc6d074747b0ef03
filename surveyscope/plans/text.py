"""Free-text jobs: verbatims, theme tagging, mentions, sentiments, words, samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.operators import clusters as C
from surveyscope.operators import insights as I
from surveyscope.operators import samples as S
from surveyscope.operators import search as Q
from surveyscope.operators import sentiment_model as SM
from surveyscope.operators import topics as T
from surveyscope.operators import verbatims as V
from surveyscope.operators import words as W
from surveyscope.functions.expressions import lower_text
from surveyscope.plans.inputs import SurveyInputs
from surveyscope.sources.tables import is_absent


# Questions that no theme covers well, searched unless others are given.
SEARCHES = ("porte ouverte, sécurité", "sieste trop courte, dortoir bruyant", "changement de direction")


def _verbatims(s: SurveyInputs, extra: tuple[str, ...] = ()) -> DataFrame:
    return V.verbatims_long(s.current(s.text_columns(*extra)), s.spec, extra=extra)


def _channel_verbatims(s: SurveyInputs, channel: str) -> DataFrame:
    """The verbatims of one channel; the other channels' columns are not read."""
    one = replace(s.spec, channels=(s.spec.channel(channel) or s.spec.channels[0],))
    ch = one.channels[0]
    return V.verbatims_long(s.current([one.region_column, ch.text_column, ch.sentiment_column]), one)


def verbatims_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null free-text answer of every current response, with its sentiment."""
    return _verbatims(SurveyInputs(spark, tables_dir))


def verbatim_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.verbatim_labels(_verbatims(s), s.spec)


def verbatim_slice(spark: SparkSession, tables_dir: str,
                   theme: str = "2. Freedom of movement", channel: str = "experience",
                   region: str = "DR Paris Centre", sentiment_label: str = "Positif") -> DataFrame:
    """The verbatims of one dashboard selection (theme, channel, region, sentiment label)."""
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    ch = sp.channel(channel) or sp.channels[0]
    return V.verbatim_slice(_channel_verbatims(s, ch.name), sp, theme, ch.name, region, sentiment_label,
                            region_absent=is_absent(s.raw, sp.region_column),
                            sentiment_absent=is_absent(s.raw, ch.sentiment_column))


def theme_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.theme_tagging(V.scored_verbatims(s.raw, s.spec), s.spec)


def keyword_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.keyword_relevance(V.scored_verbatims(s.raw, s.spec), s.spec)


def untagged_verbatims(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.untagged_verbatims(_verbatims(s), s.spec)


def sentiment_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    cols = [c.sentiment_column for c in s.spec.channels]
    return V.sentiment_options(s.current(cols), s.spec)


def theme_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.theme_mentions(s.raw, s.spec, versions=True)


def theme_mentions_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.theme_mentions_by_site(s.raw, s.spec, versions=True)


def theme_mentions_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.theme_mentions_by_month(s.raw, s.spec, versions=True)


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.sentiment_counts(V.scored_verbatims(s.raw, s.spec), s.spec)


def sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.sentiment_shares(s.raw, s.spec, versions=True)


def slice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.slice_report(s.raw, s.spec, versions=True)


def keyword_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.keyword_hits(s.raw, s.spec, versions=True)


def theme_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.theme_cooccurrence(s.raw, s.spec, versions=True)


def text_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.text_length_stats(s.raw, s.spec)


def duplicate_verbatims(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.duplicate_verbatims(_verbatims(s), s.spec)


def site_negative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return V.site_negative_share(_verbatims(s, (s.spec.site_column,)), s.spec, s.spec.site_column)


def sentiment_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    cols = s.text_columns() + [sp.satisfaction_column, sp.nps_column]
    return V.sentiment_rating_profile(s.current(cols), sp)


def text_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return W.text_tokens(_verbatims(s), s.spec)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return W.word_counts(_verbatims(s), s.spec)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return W.top_words(W.word_counts(_verbatims(s), s.spec))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return W.approx_top_words(_verbatims(s), s.spec)


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return W.approx_distinct_words(_verbatims(s), s.spec)


def top_verbatims(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return S.top_verbatims(s.raw, s.spec, versions=True)


def summary_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return S.summary_sample(s.raw, s.spec, versions=True)


def summary_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return S.summary_prompts(S.summary_sample(s.raw, s.spec, versions=True), s.spec)


def duplicate_response_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses linked through shared long answers, grouped into clusters."""
    s = SurveyInputs(spark, tables_dir)
    return C.duplicate_response_clusters(_verbatims(s), s.spec)


def sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sentiment of every verbatim whose sentiment is missing or unknown."""
    s = SurveyInputs(spark, tables_dir)
    return SM.sentiment_model(_verbatims(s), s.spec)


def channel_select(spark: SparkSession, tables_dir: str, channel: str = "experience") -> DataFrame:
    """The text and sentiment of one channel for every current response.

    An unknown channel name falls back to the first configured channel.
    """
    s = SurveyInputs(spark, tables_dir)
    ch = s.spec.channel(channel) or s.spec.channels[0]
    return (s.current([s.spec.region_column, ch.text_column, ch.sentiment_column])
            .select(s.spec.id_column, s.spec.region_column,
                    F.col(f"`{ch.text_column}`").alias("text"),
                    F.col(f"`{ch.sentiment_column}`").alias("sentiment")))


def theme_filter(spark: SparkSession, tables_dir: str, theme: str = "2. Freedom of movement",
                 channel: str = "experience") -> DataFrame:
    """Verbatims of one channel whose text matches one theme (an unknown theme keeps all)."""
    s = SurveyInputs(spark, tables_dir)
    return V.verbatim_slice(_channel_verbatims(s, channel), s.spec, theme, channel, None, None)


def sentiment_filter(spark: SparkSession, tables_dir: str, sentiment_label: str = "Positif",
                     channel: str = "experience") -> DataFrame:
    """Verbatims of one channel with the sentiment behind one display label."""
    s = SurveyInputs(spark, tables_dir)
    ch = s.spec.channel(channel) or s.spec.channels[0]
    return V.verbatim_slice(_channel_verbatims(s, ch.name), s.spec, None, ch.name, None, sentiment_label,
                            sentiment_absent=is_absent(s.raw, ch.sentiment_column))


def region_filter(spark: SparkSession, tables_dir: str, region: str = "DR Paris Centre") -> DataFrame:
    """Current responses of one region; the filter is skipped when the table has no region."""
    s = SurveyInputs(spark, tables_dir)
    current = s.current()
    if region in (None, "all") or is_absent(s.raw, s.spec.region_column):
        return current
    return current.where(F.col(s.spec.region_column) == F.lit(region))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of four or more letters a to z in every verbatim, stop words kept."""
    s = SurveyInputs(spark, tables_dir)
    return W.words(_verbatims(s), s.spec)


def text_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lower-cased text of every verbatim (null read as empty), as matched against keywords."""
    s = SurveyInputs(spark, tables_dir)
    return _verbatims(s).select(s.spec.id_column, "channel",
                                lower_text(F.col("text")).alias("normalized_text"))


def keyword_hits_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword hits per month and channel, to see which lexicon terms rise or fade."""
    s = SurveyInputs(spark, tables_dir)
    return V.keyword_hits_by_month(s.raw, s.spec, versions=True)


def folded_theme_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme mentions with and without regard to accents, to see what unaccented keywords miss."""
    s = SurveyInputs(spark, tables_dir)
    return V.theme_mentions(s.raw, s.spec, versions=True, fold_accents=True)


def folded_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content words with their accents folded, which plain word counts drop."""
    s = SurveyInputs(spark, tables_dir)
    return W.folded_word_counts(_verbatims(s), s.spec)


def complaint_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set negative verbatims apart from positive ones, per channel."""
    s = SurveyInputs(spark, tables_dir)
    return I.complaint_words(_verbatims(s), s.spec)


def verbatim_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every verbatim outside the lexicon, with the topic's most typical words."""
    s = SurveyInputs(spark, tables_dir)
    return T.verbatim_topics(V.untagged_verbatims(_verbatims(s), s.spec), s.spec)


def verbatim_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """The verbatims that best answer questions typed in free text."""
    s = SurveyInputs(spark, tables_dir)
    return Q.verbatim_search(_verbatims(s), s.spec, searches)


def keyword_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probable misspellings of theme keywords, with the verbatims that they hide."""
    s = SurveyInputs(spark, tables_dir)
    return Q.keyword_near_misses(_verbatims(s), s.spec)
