"""Properties: results do not depend on partitioning, and roll-ups agree with single slices."""

# The answers in these tests are made up for the tests.

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveyscope.operators import ratings as R
from surveyscope.operators import responses as P
from surveyscope.operators import verbatims as V
from surveyscope.plans.inputs import SurveyInputs
from tests.compare import diff
from tests.conftest import data_root
from tests.helpers import make_spec, responses

TEXTS = ["confiance", "jeux et confiance", "rien", "", "   ", None, "JEUX", "sécurité"]
SENTIMENTS = ["Positive", "Negative", "Unknown", "positive", None]
REGIONS = ["A", "B", "A ", None]

row = st.fixed_dictionaries({
    "response_id": st.integers(1, 12),
    "region": st.sampled_from(REGIONS),
    "sat_overall": st.sampled_from(["8", " 7 ", "NSP", "9,5", None, "11"]),
    "q_trust_relationship": st.sampled_from([None, 3.0, 8.0, 10.0, 99.0]),
    "text_experience": st.sampled_from(TEXTS),
    "sent_experience": st.sampled_from(SENTIMENTS),
})

SPEC = make_spec(keywords={"1. Trust": ["confiance"], "2. Play": ["jeux"]})


def _rows(df):
    return [tuple(r) for r in df.collect()]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), parts=st.integers(1, 5))
def test_reports_do_not_depend_on_partitioning_or_row_order(spark, rows, parts):
    raw = responses(spark, rows)
    shuffled = raw.repartition(parts).orderBy(F.rand(parts))
    for build in (lambda r: R.theme_scorecard(P.current_responses(r, SPEC), SPEC),
                  lambda r: V.theme_mentions(P.current_responses(r, SPEC), SPEC),
                  lambda r: V.sentiment_shares(P.current_responses(r, SPEC), SPEC)):
        assert not diff(_rows(build(raw)), _rows(build(shuffled)))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_relevance_is_positive_exactly_when_the_theme_matches(spark, rows):
    verb = V.verbatims_long(P.current_responses(responses(spark, rows), SPEC), SPEC)
    relevance = {(r["response_id"], r["theme"]): r["relevance"]
                 for r in V.keyword_relevance(verb, SPEC).collect()}
    for theme in SPEC.themes:
        matched = {r["response_id"] for r in
                   V.verbatim_slice(verb, SPEC, theme.name, "experience", None, None).collect()}
        with_relevance = {rid for (rid, t), n in relevance.items() if t == theme.name and n > 0}
        assert matched == with_relevance


def test_slice_counts_equal_single_slice_selections(spark):
    s = SurveyInputs(spark, str(data_root() / "odd"))
    cur = s.current(s.text_columns())
    verb = V.verbatims_long(cur, s.spec)
    report = {(r["region"], r["channel"], r["theme"], r["sentiment"]): r["n_verbatims"]
              for r in V.slice_report(cur, s.spec).collect()}
    checks = [("DR Paris Centre", "experience", "2. Freedom of movement", "Positif"),
              (None, "suggestion", "6. Family involvement", None),
              ("DR Nord", "recommendation", "1. Safety and trust", "Négatif")]
    for region, channel, theme, label in checks:
        n = V.verbatim_slice(verb, s.spec, theme, channel, region, label).count()
        sentiment = s.spec.sentiment_by_label(label).value if label else None
        assert report[(region, channel, theme, sentiment)] == n
    # roll-up laws: all sentiments >= sum of the six; all regions >= sum of named ones
    for (region, channel, theme, sentiment), n in report.items():
        if sentiment is None:
            parts = sum(v for (r2, c2, t2, s2), v in report.items()
                        if (r2, c2, t2) == (region, channel, theme) and s2 is not None)
            assert n >= parts
        if region is None:
            named = sum(v for (r2, c2, t2, s2), v in report.items()
                        if r2 is not None and (c2, t2, s2) == (channel, theme, sentiment))
            assert n >= named
