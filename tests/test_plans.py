"""Physical plans have the intended shape: pruned scans, no Python, partial limits."""

from __future__ import annotations

import pytest

from surveyscope.plans import quality, ratings, text
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonMapInArrow")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

REPORTS = [
    (ratings, "headline_kpis"), (ratings, "question_stats"), (ratings, "theme_scorecard"),
    (ratings, "question_ranking"), (ratings, "report_labels"), (ratings, "question_gap_vs_all"),
    (ratings, "site_league_table"), (text, "theme_mentions"), (text, "sentiment_shares"),
    (text, "slice_report"), (text, "keyword_hits"), (text, "theme_cooccurrence"),
    (text, "word_counts"), (text, "top_words"), (text, "top_verbatims"),
    (text, "summary_prompts"), (text, "duplicate_verbatims"), (quality, "column_quality_profile"),
    (quality, "region_mismatch"), (quality, "response_revisions"),
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", REPORTS)
def test_reports_stay_in_the_jvm_and_never_pair_rows(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, str(data_root() / "odd")))
    for node in PYTHON_NODES + PAIR_JOINS:
        assert node not in plan, f"{name} plan contains {node}"


def test_headline_scan_reads_only_the_columns_it_needs(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = ratings.headline_kpis(spark, str(data_root() / "odd"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan.split("ReadSchema: ", 1)[1].splitlines()[0]
    assert "text_experience" not in schema and "q_child_health" not in schema
    assert "sat_overall" in schema


@pytest.mark.parametrize("name", ["top_words", "top_verbatims", "summary_sample"])
def test_top_k_reports_limit_each_slice_before_the_shuffle(spark, name):
    plan = plan_text(getattr(text, name)(spark, str(data_root() / "odd")))
    lines = plan.splitlines()
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert limits and exchanges
    # the partial limit sits below (after, in the printed tree) the window's exchange
    assert any(i > exchanges[0] for i in limits)


def test_word_counts_aggregate_with_hash_maps(spark):
    plan = plan_text(text.word_counts(spark, str(data_root() / "odd")))
    assert plan.count("HashAggregate") >= 4


@pytest.mark.parametrize("name", [
    "theme_mentions", "theme_mentions_by_site", "theme_mentions_by_month", "keyword_hits", "keyword_hits_by_month",
    "theme_cooccurrence", "sentiment_shares", "slice_report", "sentiment_counts", "text_length_stats",
    "theme_tagging", "keyword_relevance", "top_verbatims", "summary_sample", "summary_prompts"])
def test_counts_and_tags_pick_the_current_version_without_texts(spark, name):
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        plan = plan_text(getattr(text, name)(spark, str(data_root() / "odd")))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    picks = [line for line in plan.splitlines() if "partial_max(struct(updated_at" in line]
    assert picks and not any("text_" in line for line in picks)


@pytest.mark.parametrize("name", ["verbatim_slice", "theme_filter", "sentiment_filter"])
def test_single_channel_reports_read_one_channel(spark, name):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = plan_text(getattr(text, name)(spark, str(data_root() / "odd")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan.split("ReadSchema: ", 1)[1].splitlines()[0]
    assert "text_experience" in schema and "text_reco" not in schema and "text_suggest" not in schema
