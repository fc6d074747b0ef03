"""Restated months, satisfaction drivers, complaints, folding, regions and participation, with expected rows written out."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

import numpy as np
import pytest

from surveyscope.functions.expressions import folded
from surveyscope.operators import insights as I
from surveyscope.operators import verbatims as V
from surveyscope.operators import words as W
from tests.helpers import make_spec, responses

QUESTIONS = {"1. Trust": [("q_trust_relationship", "numeric"), ("q_site_security", "numeric")], "2. Play": [("q_free_play", "numeric")], "3. Gone": [("q_no_column", "numeric")]}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_months_as_published_and_as_they_stand(spark):
    spec = make_spec({"4. Text only": ["air"]}, QUESTIONS)
    at = dt.datetime
    raw = responses(spark, [
        # On time, then edited after the month's end.
        {"response_id": 1, "submitted_at": at(2025, 9, 3), "updated_at": at(2025, 9, 4), "q_trust_relationship": 4.0, "q_site_security": 8.0},
        {"response_id": 1, "submitted_at": at(2025, 9, 3), "updated_at": at(2025, 10, 1), "q_trust_relationship": 10.0, "q_site_security": 8.0},
        # A late paper form, twice in the export.
        {"response_id": 2, "submitted_at": at(2025, 9, 30), "updated_at": at(2025, 10, 9), "q_trust_relationship": 9.0},
        {"response_id": 2, "submitted_at": at(2025, 9, 30), "updated_at": at(2025, 10, 9), "q_trust_relationship": 9.0},
        # Moved to another month by an edit within the first one, and out of a month afterwards.
        {"response_id": 3, "submitted_at": at(2025, 8, 31), "updated_at": at(2025, 9, 1), "q_free_play": 1.0},
        {"response_id": 3, "submitted_at": at(2025, 9, 1), "updated_at": at(2025, 9, 30, 23, 59), "q_free_play": 7.0},
        {"response_id": 4, "submitted_at": at(2025, 7, 1), "updated_at": at(2025, 7, 2), "q_free_play": 99.0},
        {"response_id": 4, "submitted_at": at(2025, 9, 1), "updated_at": at(2025, 10, 2), "q_free_play": 5.0},
    ])
    july, september = dt.date(2025, 7, 1), dt.date(2025, 9, 1)
    assert rows(I.score_restatement(raw, spec)) == sorted([
        (july, "1. Trust", 1, 0, None, None), (july, "2. Play", 1, 0, None, None), (july, "3. Gone", 1, 0, None, None),
        (september, "1. Trust", 2, 4, 6.0, (9.5 + 8.0) / 2), (september, "2. Play", 2, 4, 7.0, 6.0), (september, "3. Gone", 2, 4, None, None),
    ], key=repr)


def test_drivers_recover_planted_slopes(spark):
    rng, spec = random.Random(1), make_spec({}, QUESTIONS)
    table = []
    for i in range(60):
        trust, play = rng.choice([2.0, 4.0, 6.0]), rng.choice([1.0, 5.0, 9.0])
        # The second question is missing or off the scale, so the first one alone is the theme's score.
        table.append({"response_id": i, "q_trust_relationship": trust, "q_site_security": rng.choice([None, 99.0]), "q_free_play": play,
                      "sat_overall": f"{1 + 0.5 * trust + 0.25 * play}"})
    odd = [{"response_id": 100, "sat_overall": "99", "q_trust_relationship": 1.0, "q_free_play": 1.0}, {"response_id": 101, "sat_overall": "1", "q_free_play": 1.0}]
    found = {r["theme"]: r for r in I.satisfaction_drivers(responses(spark, table + odd), spec).collect()}
    assert set(found) == {"1. Trust", "2. Play"} and {r["n_responses"] for r in found.values()} == {60}
    assert np.allclose([found["1. Trust"]["coefficient"], found["2. Play"]["coefficient"]], [0.5, 0.25])


@pytest.mark.parametrize("table", [
    [(5.0, 5.0, 5.0)] * 9,
    [(float(i), float(i), 10.0 - i) for i in range(9)],
    [(1.0, 2.0, 3.0), (3.0, 1.0, 2.0)],
    [(5.0, None, 1.0), (5.0, 1.0, None)],
])
def test_drivers_are_null_where_themes_cannot_be_told_apart(spark, table):
    current = responses(spark, [{"sat_overall": str(s), "q_trust_relationship": a, "q_free_play": b} for s, a, b in table])
    found = rows(I.satisfaction_drivers(current, make_spec({}, QUESTIONS)))
    n = sum(None not in r for r in table)
    assert found == [("1. Trust", None, n), ("2. Play", None, n)]
    assert I.satisfaction_drivers(current.where("false"), make_spec({}, QUESTIONS)).count() == 0


def test_complaint_words(spark):
    table = [("Retard, retard", "Negative"), ("retard accueil", "Very Negative"), ("Accueil", "Positive"), ("ok", "Positive"), ("retard", "Neutral"), ("retard", None), (None, "Negative")]
    current = responses(spark, [{"text_experience": t, "sent_experience": s} for t, s in table])
    found = rows(I.complaint_words(V.verbatims_long(current, make_spec()), make_spec()))
    assert found == [("experience", "accueil", 1, 1, 1.0), ("experience", "retard", 2, 0, (2.5 / 0.5) / (0.5 / 2.5))]


def test_folding_ignores_accents_however_encoded(spark):
    texts = ["sécurité", "Œuvre", "İzmir ñandú ǻ ΐ й", "été", "", "한국"]
    df = spark.createDataFrame([(t.lower(), ) for t in texts], "t string")
    assert [r[0] for r in df.select(folded("t")).collect()] == ["securite", "œuvre", "izmir nandu a ι и", "ete", "", "한국"]
    decomposed = unicodedata.normalize("NFD", "La Sécurité, la fête. Très bien Où")
    current = responses(spark, [{"region": "R", "text_experience": "La SÉCURITÉ, la fete. TRÈS bien"}, {"region": "R", "text_experience": decomposed},
                                {"text_experience": "securite"}, {"text_experience": None}, {"text_experience": " "}])
    spec = make_spec({"1. Trust": ["securite"]}, stop_words=["très"])
    cells = [r for r in rows(V.theme_mentions(current, spec, fold_accents=True)) if r[2] == "experience"]
    assert cells == [("R", "1. Trust", "experience", 0, 2), (None, "1. Trust", "experience", 1, 3)]
    assert [r for r in rows(V.theme_mentions(current, spec)) if r[2] == "experience"] == [r[:4] for r in cells]
    assert rows(W.folded_word_counts(V.verbatims_long(current, spec), spec)) == sorted([
        ("R", "experience", "bien", 2, 0), ("R", "experience", "fete", 2, 1), ("R", "experience", "securite", 2, 2),
        (None, "experience", "bien", 2, 0), (None, "experience", "fete", 2, 1), (None, "experience", "securite", 3, 2)], key=repr)


def sites(spark):
    return spark.createDataFrame([(1, "DR Nord", 10), (2, "DR Sud", 30), (3, "dr sud", 0), (4, "DR Est", 20)], "site_id long, region string, capacity int")


def test_regions_become_known_ones(spark):
    typed = [("DR Nord", 2), (" dr NORD ", 2), ("dr sud", 1), ("DR SUD", 1), ("DR Süd", 4), (None, 3), ("x", 9), ("", 2)]
    current = responses(spark, [{"region": r, "site_id": s, "text_reco": "kept"} for r, s in typed])
    spec = make_spec()
    repaired = I.region_repair(current, sites(spark), spec)
    found = [(r["region"], r["origin"], r["typed_region"]) for r in repaired.orderBy("response_id").collect()]
    wanted = [("DR Nord", "typed"), ("DR Nord", "typed"), ("dr sud", "typed"), ("DR Sud", "typed"), ("DR Est", "site"), ("dr sud", "site"), (None, "none"), ("DR Sud", "site")]
    assert found == [(*w, t) for w, (t, _) in zip(wanted, typed)]
    assert repaired.columns == [*current.columns, "typed_region", "origin"]
    again = I.region_repair(repaired.select(*current.columns), sites(spark), spec)
    assert rows(again.select("response_id", "region")) == rows(repaired.select("response_id", "region"))


def test_site_participation(spark):
    current = responses(spark, [{"site_id": 1, "sat_overall": "8", "region": "typed"}, {"site_id": 1, "sat_overall": "NSP"}, {"site_id": 2, "sat_overall": "4"},
                                {"site_id": 2, "sat_overall": "6"}, {"site_id": 3, "sat_overall": "1"}, {"site_id": 99, "sat_overall": "1"}])
    assert rows(I.site_participation(current, sites(spark), make_spec())) == sorted([
        ("DR Nord", 1, 0, 10, 2, 0.2, 8.0, 8.0), ("DR Sud", 1, 0, 30, 2, 2 / 30, 5.0, 5.0), ("dr sud", 1, 0, 0, 1, None, 1.0, None),
        ("DR Est", 1, 1, 20, 0, 0.0, None, None), (None, 4, 1, 60, 5, 5 / 60, 19 / 4, (80 + 150) / 40)], key=repr)


def test_numbers_are_right_without_reused_exchanges(spark):
    from surveyscope.operators.slices import number_in_order

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(20_000).selectExpr("lpad(cast((id * 7919) % 20000 as string), 6, '0') k").repartition(7)
        assert number_in_order(df, "k").where("position <> cast(k as int) + 1").isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
