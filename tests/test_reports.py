"""Reports of ratings and verbatims with their expected rows written out by hand."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pytest

from surveyscope.operators import clusters as C
from surveyscope.operators import ratings as R
from surveyscope.operators import responses as P
from surveyscope.operators import samples as S
from surveyscope.operators import verbatims as V
from surveyscope.plans import text
from surveyscope.spec import CONFIG_TABLES
from tests.conftest import data_root
from tests.helpers import make_spec, responses

LONG = "q_trust_relationship"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def answered(spark):
    return responses(spark, [
        {"region": "A", "q_trust_relationship": 8.0, "q_site_security": 6.0, "q_free_play": 9.0, "likert_listening": "Plutôt d'accord"},
        {"region": "A", "q_trust_relationship": 8.5, "q_site_security": 6.5, "q_free_play": 99.0, "likert_listening": "plutôt d'accord"},
        {"region": None, "q_trust_relationship": 1.0, "q_site_security": None, "likert_listening": "Pas du tout d'accord"},
    ])


SPEC = make_spec({"1. Trust": ["confiance"], "2. Play": ["jeux", "jeu"]},
                 {"1. Trust": [("q_site_security", "numeric"), ("q_trust_relationship", "numeric"), ("likert_listening", "likert")],
                  "2. Play": [("q_free_play", "numeric"), ("q_site_security", "numeric"), ("q_absent", "numeric")]})


def test_questions_rank_worst_first_by_rounded_mean(spark):
    # 8.25 rounds to 8.2; the question above the scale is not valid where 99 was answered.
    ranked = [(r["region"], r["theme"], r["rank"], r["question"], r["mean"], r["n_answers"], r["band"]) for r in R.question_ranking(answered(spark), SPEC).collect()]
    assert sorted(ranked, key=repr) == sorted([
        ("A", "1. Trust", 1, "q_site_security", 6.2, 2, "low"), ("A", "1. Trust", 2, "likert_listening", 7.0, 1, "medium"),
        ("A", "1. Trust", 3, "q_trust_relationship", 8.2, 2, "medium"), ("A", "2. Play", 1, "q_site_security", 6.2, 2, "low"),
        (None, "1. Trust", 1, "likert_listening", 4.0, 2, "low"), (None, "1. Trust", 2, "q_trust_relationship", 5.8, 3, "low"),
        (None, "1. Trust", 3, "q_site_security", 6.2, 2, "low"), (None, "2. Play", 1, "q_site_security", 6.2, 2, "low")], key=repr)


def test_equal_rounded_means_keep_the_configured_order(spark):
    current = responses(spark, [{"q_site_security": 7.04, "q_trust_relationship": 6.96, "likert_listening": "Plutôt d'accord"}])
    ranked = {r["question"]: r["rank"] for r in R.question_ranking(current, SPEC).where("theme = '1. Trust'").collect()}
    assert ranked == {"q_site_security": 1, "q_trust_relationship": 2, "likert_listening": 3}


def test_agreement_labels_match_exactly(spark):
    assert [r["likert_listening_num"] for r in P.likert_recode(answered(spark), SPEC).orderBy("response_id").collect()] == [7, None, 1]


def test_questions_stand_next_to_each_of_their_themes(spark):
    joined = R.question_themes(R.question_stats(answered(spark), SPEC), SPEC).where("region = 'A'")
    assert rows(joined.select("theme", "question", "question_order", "n_answers", "mean")) == [
        ("1. Trust", "likert_listening", 3, 1, 7.0), ("1. Trust", "q_site_security", 1, 2, 6.2), ("1. Trust", "q_trust_relationship", 2, 2, 8.2),
        ("2. Play", "q_site_security", 2, 2, 6.2)]


def spoken(spark):
    told = [("Confiance et jeux", "Negative", "A"), ("les JEUX", "odd", "A"), ("un jeu", None, None), ("", "Positive", "A"), (None, "Mixed", "A"), ("confiance", "Mixed", "B")]
    return responses(spark, [{"text_reco": t, "sent_reco": s, "region": r} for t, s, r in told])


def test_labels_of_known_unknown_and_missing_sentiments(spark):
    labels = rows(V.verbatim_labels(V.verbatims_long(spoken(spark), SPEC), SPEC))
    assert labels == sorted([(1, "recommendation", "Negative", "Négatif", "negative"), (2, "recommendation", "odd", "odd", "neutral"), (3, "recommendation", None, "", "neutral"),
                             (4, "recommendation", "Positive", "Positif", "positive"), (6, "recommendation", "Mixed", "Mixte", "mixed")], key=repr)


def test_raw_sentiments_are_counted_per_theme(spark):
    counts = V.sentiment_counts(V.verbatims_long(spoken(spark), SPEC), SPEC).drop("channel")
    assert rows(counts) == sorted([("A", "1. Trust", "Negative", 1), ("A", "2. Play", "Negative", 1), ("A", "2. Play", "odd", 1), ("B", "1. Trust", "Mixed", 1),
                                   (None, "1. Trust", "Negative", 1), (None, "1. Trust", "Mixed", 1), (None, "2. Play", "Negative", 1), (None, "2. Play", "odd", 1)], key=repr)


def test_most_relevant_verbatims_come_first(spark):
    current = responses(spark, [{"text_reco": t, "sent_reco": s} for t, s in [("un jeu", "Mixed"), ("les jeux", None), ("jeux", "odd"), ("rien", None), ("jeu", "Mixed")]])
    top = S.top_verbatims(V.verbatims_long(current, SPEC), SPEC, k=3).select("sentiment", "rank", "response_id", "relevance", "text", "display_label")
    # "jeux" holds both keywords, "jeu" one of them.
    assert rows(top) == sorted([(None, 1, 2, 2, "les jeux", ""), (None, 2, 3, 2, "jeux", "odd"), (None, 3, 1, 1, "un jeu", "Mixte"),
                                ("Mixed", 1, 1, 1, "un jeu", "Mixte"), ("Mixed", 2, 5, 1, "jeu", "Mixte")], key=repr)


@pytest.fixture()
def tables(spark, scratch):
    for name in CONFIG_TABLES:
        shutil.copy(data_root() / "odd" / f"{name}.parquet", scratch)
    spoken(spark).write.parquet(os.path.join(scratch, "survey_responses.parquet"))
    return scratch


def test_channel_and_region_selections(spark, tables):
    assert rows(text.channel_select(spark, tables, "recommendation").drop("region"))[:2] == [(1, "Confiance et jeux", "Negative"), (2, "les JEUX", "odd")]
    assert rows(text.channel_select(spark, tables, "nonsense").select("text")) == [(None,)] * 6
    assert [r["response_id"] for r in text.region_filter(spark, tables, "B").collect()] == [6]
    assert text.region_filter(spark, tables, "all").count() == 6 and text.region_filter(spark, tables, "C").count() == 0


def test_clusters_reach_over_long_chains_and_hot_texts(spark):
    copied = "z" * 120
    chain = [{"response_id": 100 + i, "text_experience": f"{i:0100d}", "text_reco": f"{i + 1:0100d}"} for i in range(40)]
    hot = [{"response_id": i, "text_suggest": copied if i % 2 else copied.upper()} for i in range(1, 60)]
    alone = [{"response_id": 900, "text_reco": "y" * 100, "text_experience": "y" * 100}, {"response_id": 901, "text_reco": "short"}, {"response_id": 902, "text_reco": "short"}]
    found = C.duplicate_response_clusters(V.verbatims_long(responses(spark, chain + hot + alone), SPEC), SPEC)
    assert rows(found) == sorted([(100 + i, 100, 40) for i in range(40)] + [(i, 1, 59) for i in range(1, 60)], key=repr)


def test_keywords_are_counted_as_plain_substrings():
    """Keywords may overlap, hold each other, or hold marks that mean something in patterns."""
    keywords = ["jeu", "jeux", "a.b", "(é", "x"]
    texts = ["jeux", "axb", "a.b (été) jeu", "", "jeu jeu", "xx"]  # made up for the test
    assert V.keyword_counts(pa.array(texts), keywords).tolist() == [sum(k in t for k in keywords) for t in texts]


def test_texts_are_normalised_once_for_all_links(spark):
    """Links are told from stored keys, so that no text is read again, and short texts are no links."""
    answers = ["Tout va bien. " * 9, "tout  va\u00a0bien. " * 9, "court", "\u0130" * 60]  # made up for the test
    current = responses(spark, [{"text_experience": a} for a in [*answers, answers[3]]])
    links = C.text_links(V.verbatims_long(current, SPEC), SPEC)
    assert "text_experience" not in links._jdf.queryExecution().optimizedPlan().toString()
    # The capital I with a dot has two characters in lower case, so 60 of them are long enough.
    assert sorted(r["response_id"] for r in links.collect()) == [1, 2, 4, 5]
