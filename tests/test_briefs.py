"""Site briefs and refreshed summaries, with expected rows written out."""

from __future__ import annotations

from surveyscope.operators import briefs as B
from surveyscope.operators import verbatims as V
from surveyscope.plans import summaries as P
from surveyscope.plans.publish import current_version
from tests.helpers import make_spec, responses

QUESTIONS = {"1. Trust": [("q_trust_relationship", "numeric"), ("q_site_security", "numeric")], "2. Play": [("q_free_play", "numeric")], "3. Text": []}


def test_briefs_name_the_theme_that_lags_most_and_its_complaints(spark):
    spec = make_spec({"1. Trust": ["confiance", "porte"], "2. Play": ["jeux"]}, QUESTIONS)
    current = responses(spark, [
        {"site_id": 1, "q_trust_relationship": 4.0, "q_free_play": 8.0, "text_reco": "La porte", "sent_reco": "Negative", "text_suggest": "jeux", "sent_suggest": "Negative"},
        {"site_id": 1, "q_trust_relationship": 4.0, "q_site_security": 99.0, "text_reco": "porte, confiance", "sent_reco": "Very Negative", "text_suggest": "porte", "sent_suggest": "Mixed"},
        # As far below the network on both themes: the first one counts.
        {"site_id": 2, "q_trust_relationship": 10.0, "q_free_play": 12.0},
        {"site_id": 3, "text_reco": "porte", "sent_reco": "Negative"},
        {"site_id": 9, "q_trust_relationship": 6.0},
    ])
    sites = spark.createDataFrame([(1, "Les Lutins"), (2, "Petits Pas"), (3, "Muette"), (4, "Vide")], "site_id long, site_name string")
    verbatims = V.verbatims_long(current, spec, extra=("site_id",))
    found = sorted(tuple(r) for r in B.site_briefs(current, verbatims, sites, spec).collect())
    # The network's trust mean is 6; play and security hold an answer off the scale.
    assert found == [(1, "Les Lutins", 2, "1. Trust", -2.0, 2, ["porte, confiance", "La porte"]),
                     (2, "Petits Pas", 1, "1. Trust", 4.0, 0, []), (3, "Muette", 1, None, None, 0, [])]
    one = B.site_briefs(current, verbatims, sites, spec, k=1).where("site_id = 1").first()
    assert (one["n_complaints"], one["complaints"]) == (2, ["porte, confiance"])


def test_refresh_calls_the_model_for_new_changed_and_failed_slices_only(spark, scratch):
    spec = make_spec({"1. Trust": ["porte"]})
    calls = spark.sparkContext.accumulator(0)

    def model(prompt: str, max_tokens: int) -> str:
        calls.add(1)
        if "porte cassée" in prompt:
            raise RuntimeError("no answer")
        return f"about {len(prompt)}"

    def refresh(table):
        start = calls.value
        raw = responses(spark, [{"response_id": i, "region": r, "text_reco": t} for i, r, t in table])
        rows = {(r["region"], r["status"], r["n_sample"]) for r in P.summary_refresh(raw, spec, scratch, model).collect()}
        return rows, calls.value - start

    first = [(1, "A", "porte"), (2, "B", "porte"), (3, "C", "porte")]
    assert refresh(first) == ({("A", "new", 1), ("B", "new", 1), ("C", "new", 1), (None, "new", 3)}, 4)
    # The same texts from other responses; one changes, one goes, one is new and fails, with the slice of all regions.
    second = [(7, "A", "porte"), (8, "B", "La porte"), (9, "D", "porte cassée")]
    assert refresh(second) == ({("A", "kept", 1), ("B", "changed", 1), ("C", "removed", 0), ("D", "new", 1), (None, "changed", 3)}, 3)
    stored = spark.read.parquet(current_version(spark, f"{scratch}/summaries"))
    assert {r["region"] for r in stored.where("summary is null").collect()} == {"C", "D", None}
    assert refresh(second) == ({("A", "kept", 1), ("B", "kept", 1), ("D", "kept", 1), (None, "kept", 3)}, 2)
