"""Rating jobs: headline indicators, question statistics, theme scores and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyscope.operators import insights as I
from surveyscope.operators import movements as M
from surveyscope.operators import ratings as R
from surveyscope.operators import responses as P
from surveyscope.plans.inputs import SurveyInputs
from surveyscope.plans.publish import new_output, write_table


def current_responses(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current version of every response, with version and row counts, and read it back."""
    s = SurveyInputs(spark, tables_dir)
    return write_table(s.current(with_counts=True), output_dir or new_output(spark, "current_responses"))


def numeric_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Satisfaction and recommendation scores of every current response as numbers."""
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    return P.numeric_coerce(s.current([sp.satisfaction_column, sp.nps_column]), sp)


def likert_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement-scale answers of every current response as scores."""
    s = SurveyInputs(spark, tables_dir)
    cols = P.likert_columns(s.spec, s.raw.columns)
    return P.likert_recode(s.current(cols), s.spec)


def answers_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every answered rating question of every current response, one row each."""
    s = SurveyInputs(spark, tables_dir)
    return P.answers_long(s.current(s.rating_columns()), s.spec)


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.headline_kpis(s.current(s.headline_columns()), s.spec)


def headline_kpis_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.headline_kpis_by_site(s.current(s.headline_columns(s.spec.site_column)),
                                   s.table("sites"), s.spec)


def headline_kpis_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.headline_kpis_by_month(s.current(s.headline_columns(s.spec.submitted_column)), s.spec)


def headline_kpis_by_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.headline_kpis_by_mode(s.current(s.headline_columns(s.spec.mode_column)), s.spec)


def question_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.question_stats(s.current(s.rating_columns()), s.spec)


def theme_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.theme_score(s.current(s.rating_columns()), s.spec)


def theme_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.theme_scorecard(s.current(s.rating_columns()), s.spec)


def theme_scores_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.theme_scores_by_site(s.current(s.rating_columns()), s.spec)


def theme_scores_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.theme_scores_by_month(s.current(s.rating_columns()), s.spec)


def theme_score_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.theme_score_trend(s.current(s.rating_columns()), s.spec)


def question_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.question_ranking(s.current(s.rating_columns()), s.spec)


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.report_labels(s.current(s.rating_columns()), s.spec)


def region_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.region_options(s.current([s.spec.region_column]), s.spec)


def weakest_question_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.weakest_question_by_region(s.current(s.rating_columns()), s.spec)


def question_gap_vs_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.question_gap_vs_all(s.current(s.rating_columns()), s.spec)


def region_theme_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.region_theme_ranking(s.current(s.rating_columns()), s.spec)


def nps_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.nps_standard(s.current([s.spec.region_column, s.spec.nps_column]), s.spec)


def satisfaction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.satisfaction_distribution(
        s.current([s.spec.region_column, s.spec.satisfaction_column]), s.spec)


def question_driver_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.question_driver_correlation(s.current(s.rating_columns()), s.spec)


def site_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    return R.site_league_table(s.current([sp.site_column, sp.satisfaction_column]),
                               s.table("sites"), sp)


def approx_question_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SurveyInputs(spark, tables_dir)
    return R.approx_question_quantiles(s.current(s.rating_columns()), s.spec)


def score_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rounded score and performance band of every theme in every region slice."""
    s = SurveyInputs(spark, tables_dir)
    return R.theme_scorecard(s.current(s.rating_columns()), s.spec).select(
        s.spec.region_column, "theme", "score", "band")


def question_theme_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid questions of every region slice next to the themes they belong to."""
    s = SurveyInputs(spark, tables_dir)
    return R.question_themes(R.question_stats(s.current(s.rating_columns()), s.spec), s.spec)


def site_theme_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theme scores of every site against its directorate's, to find lagging sites."""
    s = SurveyInputs(spark, tables_dir)
    return R.site_theme_gap(s.current(s.rating_columns()), s.table("sites"), s.spec)


def score_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's theme scores as published at its end and as late forms and edits left them."""
    s = SurveyInputs(spark, tables_dir)
    return I.score_restatement(s.raw, s.spec)


def satisfaction_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of overall satisfaction that go with a point more on each theme alone."""
    s = SurveyInputs(spark, tables_dir)
    return I.satisfaction_drivers(s.current(s.rating_columns()), s.spec)


def site_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent sites, responses per place and satisfaction by size, per directorate and over all."""
    s = SurveyInputs(spark, tables_dir)
    return I.site_participation(s.current([s.spec.site_column, s.spec.satisfaction_column]), s.table("sites"), s.spec)


def satisfaction_change_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly changes in satisfaction: did the sites change, or which sites answered?"""
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    return M.satisfaction_change_split(s.current([sp.site_column, sp.submitted_column, sp.satisfaction_column]), s.table("sites"), sp)


def site_turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each site's satisfaction turned, to link it to what happened there."""
    s = SurveyInputs(spark, tables_dir)
    sp = s.spec
    return M.site_turning_points(s.current([sp.site_column, sp.submitted_column, sp.satisfaction_column]), sp)
