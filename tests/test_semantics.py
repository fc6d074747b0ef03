"""Hand-built edge cases for the exact semantics of the reports."""

# The answers, workbooks and texts in these tests are made up for the tests.

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from surveyscope.functions.expressions import band, format_tenth, parse_number, round_half_even
from surveyscope.operators import ratings as R
from surveyscope.operators import responses as P
from surveyscope.operators import samples as S
from surveyscope.operators import summaries as M
from surveyscope.operators import verbatims as V
from surveyscope.operators import words as W
from surveyscope.sources.tables import MissingColumnError, absent_columns, conform_schema
from tests.helpers import T0, make_spec, responses


def test_number_rule(spark):
    values = [" 8 ", "1e1", "8,5", "8d", "NaN", "", "inf", "1_0", "+8", ".5", "8.", "\t7\t",
              "N/A", None, "20", "-3", "1e", "e1", "1.2.3"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [8.0, 10.0, None, None, None, None, None, None, 8.0, 0.5, 8.0, 7.0,
                   None, None, 20.0, -3.0, None, None, None]


def test_range_guard_is_judged_per_slice(spark):
    spec = make_spec()
    raw = responses(spark, [
        {"region": "A", "q_trust_relationship": 8.0}, {"region": "A", "q_trust_relationship": 9.0},
        {"region": "B", "q_trust_relationship": 7.0}, {"region": "B", "q_trust_relationship": 11.0}])
    cur = P.current_responses(raw, spec)
    stats = {r["region"]: r["mean"] for r in R.question_stats(cur, spec).collect()}
    assert stats == {"A": 8.5}
    scores = {r["region"]: (r["score"], r["n_questions"]) for r in R.theme_score(cur, spec).collect()}
    assert scores == {"A": (8.5, 1), "B": (None, 0), None: (None, 0)}


def test_theme_score_is_mean_of_question_means(spark):
    spec = make_spec(questions={"1. Trust": [("q_trust_relationship", "numeric"),
                                             ("q_site_security", "numeric")]})
    raw = responses(spark, [{"region": "A", "q_trust_relationship": 10.0, "q_site_security": 4.0},
                            {"region": "A", "q_trust_relationship": 10.0},
                            {"region": "A", "q_trust_relationship": 10.0}])
    rows = R.theme_score(P.current_responses(raw, spec), spec).where("region = 'A'").collect()
    assert rows[0]["score"] == 7.0 and rows[0]["n_questions"] == 2


def test_bands_use_the_rounded_score(spark):
    spec = make_spec()
    df = spark.createDataFrame([(8.46,), (6.94,), (0.0,), (None,), (7.0,)], "x double")
    got = [r[0] for r in df.select(band(round_half_even(F.col("x")), spec)).collect()]
    assert got == ["high", "low", "low", "unmeasured", "medium"]


def test_keywords_match_as_substrings_without_folding_accents(spark):
    spec = make_spec(keywords={"3. Nature": ["air", "securite"]})
    raw = responses(spark, [{"text_experience": "FAIRE"}, {"text_experience": "sécurité"},
                            {"text_experience": None}, {"text_experience": "   "}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    tags = [(r["response_id"], r["theme"]) for r in V.theme_tagging(verb, spec).collect()]
    assert tags == [(1, "3. Nature")]
    untagged = sorted(r["response_id"] for r in V.untagged_verbatims(verb, spec).collect())
    assert untagged == [2]


def test_tokens_drop_words_with_accents_digits_and_underscores(spark):
    spec = make_spec(stop_words=["dans"])
    raw = responses(spark, [{"text_experience": "l'équipe éducative accueil repas2 bien_etre jardin"}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    got = [(r["position"], r["word"]) for r in W.text_tokens(verb, spec).orderBy("position").collect()]
    assert got == [(4, "accueil"), (7, "jardin")]


def test_relevance_counts_distinct_keywords_nested_ones_included(spark):
    spec = make_spec(keywords={"6. Family": ["transmission", "transmissions"]})
    raw = responses(spark, [{"text_experience": "Transmissions transmissions"}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    assert [r["relevance"] for r in V.keyword_relevance(verb, spec).collect()] == [2]


def test_sentiment_shares_round_each_share_half_to_even(spark):
    spec = make_spec()
    labels = ["Positive"] + ["Neutral"] * 3 + ["Unknown"] * 4 + [None] * 2
    raw = responses(spark, [{"region": "A", "text_experience": "confiance", "sent_experience": s}
                            for s in labels])
    rows = (V.sentiment_shares(P.current_responses(raw, spec), spec)
            .where("region = 'A' AND channel = 'experience'").collect())
    assert [(r["n_labelled"], r["positive_pct"], r["negative_pct"], r["mixed_pct"]) for r in rows] \
        == [(8, 12, 0, 0)]


def test_nps_is_a_plain_mean_without_range_guard(spark):
    spec = make_spec()
    raw = responses(spark, [{"region": "A", "nps_score": v} for v in ("10", "10", "0", "20")])
    rows = R.headline_kpis(P.current_responses(raw, spec), spec).where("region = 'A'").collect()
    assert rows[0]["nps_mean"] == 10.0
    std = R.nps_standard(P.current_responses(raw, spec), spec).where("region = 'A'").collect()[0]
    assert (std["n_valid"], std["promoters"], std["detractors"], std["nps"]) == (3, 2, 1, 100 / 3)


def test_word_ties_go_to_the_earliest_occurrence(spark):
    spec = make_spec(keywords={"1. Trust": ["zebra"]})
    raw = responses(spark, [{"region": "A", "text_experience": "zebra apple"},
                            {"region": "A", "text_experience": "apple zebra"}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    top = (W.top_words(W.word_counts(verb, spec))
           .where("region IS NULL AND sentiment IS NULL").orderBy("rank").collect())
    assert [(r["rank"], r["word"], r["n"]) for r in top] == [(1, "zebra", 2), (2, "apple", 2)]


def test_scores_round_the_scaled_value_and_headlines_the_binary_value(spark):
    spec = make_spec()
    raw = responses(spark, [{"region": "A", "q_trust_relationship": 8.0, "sat_overall": "8"},
                            {"region": "A", "q_trust_relationship": 8.7, "sat_overall": "8.7"}])
    cur = P.current_responses(raw, spec)
    score = R.theme_score(cur, spec).where("region = 'A'").collect()[0]["score"]
    labels = R.report_labels(cur, spec).where("region = 'A'").collect()[0]
    assert score == 8.4
    assert labels["score_text"] == "8.4/10" and labels["sat_text"] == "8.3/10"
    df = spark.createDataFrame([(None,), (10.0,), (0.0,)], "x double")
    assert [r[0] for r in df.select(format_tenth(F.col("x"))).collect()] == [None, "10.0", "0.0"]


def test_null_region_responses_count_in_the_all_slice_only(spark):
    spec = make_spec()
    raw = responses(spark, [{"region": "A", "sat_overall": "6"}, {"region": None, "sat_overall": "10"}])
    got = {r["region"]: (r["n_responses"], r["sat_mean"])
           for r in R.headline_kpis(P.current_responses(raw, spec), spec).collect()}
    assert got == {"A": (1, 6.0), None: (2, 8.0)}


def test_current_version_wins_and_copies_count_once(spark):
    spec = make_spec()
    later = T0 + dt.timedelta(days=3)
    raw = responses(spark, [
        {"response_id": 7, "sat_overall": "5"}, {"response_id": 7, "sat_overall": "5"},
        {"response_id": 7, "sat_overall": "9", "updated_at": later},
        {"response_id": 8, "sat_overall": "6"}])
    cur = P.current_responses(raw, spec, with_counts=True)
    got = {r["response_id"]: (r["sat_overall"], r["n_versions"], r["n_rows"]) for r in cur.collect()}
    assert got == {7: ("9", 2, 3), 8: ("6", 1, 1)}
    again = P.current_responses(P.current_responses(raw, spec), spec)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, P.current_responses(raw, spec).collect()))
    shuffled = P.current_responses(raw.repartition(3).orderBy(F.rand(7)), spec)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, P.current_responses(raw, spec).collect()))


def test_merge_never_replaces_with_an_older_version(spark):
    spec = make_spec()
    later = T0 + dt.timedelta(days=3)
    stored = P.current_responses(responses(spark, [
        {"response_id": 1, "sat_overall": "9", "updated_at": later},
        {"response_id": 2, "sat_overall": "4"}]), spec)
    batch = responses(spark, [
        {"response_id": 1, "sat_overall": "1"},
        {"response_id": 2, "sat_overall": "7", "updated_at": later},
        {"response_id": 3, "sat_overall": "8"}])
    merged = P.merge_current(stored, batch, spec)
    got = {r["response_id"]: r["sat_overall"] for r in merged.collect()}
    assert got == {1: "9", 2: "7", 3: "8"}
    twice = P.merge_current(merged, batch, spec)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merged.collect()))


def test_missing_required_column_fails_with_its_name(spark):
    raw = responses(spark, [{"sat_overall": "8"}]).drop("nps_score")
    with pytest.raises(MissingColumnError, match="nps_score"):
        conform_schema(raw)


def test_absent_optional_columns_are_recorded_and_filters_skip_them(spark):
    spec = make_spec()
    raw = responses(spark, [{"region": "A", "text_experience": "confiance", "sent_experience": "Positive"}])
    conformed = conform_schema(raw.drop("region").select(*reversed(raw.drop("region").columns)))
    assert absent_columns(conformed) == ["region"]
    assert conformed.columns == raw.columns
    verb = V.verbatims_long(P.current_responses(conformed, spec), spec)
    rows = V.verbatim_slice(verb, spec, "1. Trust", "experience", "A", "Positif",
                            region_absent=True).collect()
    assert len(rows) == 1


def test_verbatim_slice_unknown_parameters_remove_their_filter(spark):
    spec = make_spec()
    raw = responses(spark, [
        {"region": "A", "text_experience": "confiance", "sent_experience": "Positive"},
        {"region": "B", "text_experience": "rien", "sent_experience": "Negative"}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    assert V.verbatim_slice(verb, spec, "1. Trust", "experience", "A", "Positif").count() == 1
    assert V.verbatim_slice(verb, spec, "no such theme", "experience", "all", "Inconnu").count() == 2


def test_sample_keeps_the_first_80_in_response_order(spark):
    spec = make_spec(keywords={"1. Trust": ["confiance"]})
    rows = [{"region": "A", "text_experience": "confiance"} for _ in range(80)]
    rows.append({"region": "A", "text_experience": "confiance confiance tres grande"})
    verb = V.verbatims_long(P.current_responses(responses(spark, rows), spec), spec)
    prompts = S.summary_prompts(S.summary_sample(verb, spec), spec)
    p = prompts.where("region = 'A' AND sentiment IS NULL").collect()[0]
    assert p["n_sample"] == 80 and "grande" not in p["sample_text"]
    assert p["sentiment_label"] == "Tous"
    for part in (p["theme"], p["sentiment_label"], str(p["n_sample"]), p["sample_text"]):
        assert part in p["prompt"]


def _model_failing_on_region_b(prompt: str, max_tokens: int) -> str:
    if "B-only" in prompt:
        raise RuntimeError("service unavailable")
    return "summary"


def test_a_failed_model_call_only_affects_its_slice(spark):
    spec = make_spec()
    raw = responses(spark, [{"region": "A", "text_experience": "confiance"},
                            {"region": "B", "text_experience": "confiance B-only"}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    prompts = S.summary_prompts(S.summary_sample(verb, spec), spec)
    out = M.slice_summaries(prompts, _model_failing_on_region_b).collect()
    by_region = {}
    for r in out:
        by_region.setdefault(r["region"], set()).add((r["summary"], r["error"] is not None))
    assert by_region["A"] == {("summary", False)}
    assert by_region["B"] == {(None, True)}
    assert by_region[None] == {(None, True)}


def test_sentiment_options_list_only_known_values_in_scale_order(spark):
    spec = make_spec()
    raw = responses(spark, [{"sent_experience": v} for v in ("Positive", "Unknown", "positive", "Mixed")])
    rows = (V.sentiment_options(P.current_responses(raw, spec), spec)
            .where("channel = 'experience'").orderBy("sort_order").collect())
    assert [(r["sentiment"], r["display_label"]) for r in rows] == [("Positive", "Positif"),
                                                                     ("Mixed", "Mixte")]


def test_long_stop_word_list(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    many = ["dans" + a + b + c for a in letters for b in letters for c in letters] + ["dans", "l'avis"]
    spec = make_spec(stop_words=many)
    verb = V.verbatims_long(P.current_responses(responses(spark, [{"text_experience": "dans dansabc jardin"}]), spec), spec)
    assert [r["word"] for r in W.text_tokens(verb, spec).collect()] == ["jardin"]


def test_a_line_break_after_digits_is_no_number(spark):
    df = spark.createDataFrame([("8\n",), (" 8\t",), ("8",)], "x string")
    assert [r[0] for r in df.select(parse_number("x")).collect()] == [None, 8.0, 8.0]


def test_unknown_channel_falls_back_to_the_first_channel(spark):
    spec = make_spec()
    raw = responses(spark, [{"region": "A", "text_experience": "confiance", "text_reco": "confiance"}])
    verb = V.verbatims_long(P.current_responses(raw, spec), spec)
    rows = V.verbatim_slice(verb, spec, "1. Trust", "no such channel", "A", None).collect()
    assert [r["response_id"] for r in rows] == [1]
    assert V.verbatim_slice(verb, spec, None, "recommendation", "all", None).count() == 1
