"""Changes of satisfaction, turning points, drift, search and near misses, with expected rows written out."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from surveyscope.operators import movements as M
from surveyscope.operators import search as S
from surveyscope.operators import verbatims as V
from tests.helpers import make_spec, responses

SEPTEMBER, OCTOBER, DECEMBER = dt.datetime(2025, 9, 30, 23, 59), dt.datetime(2025, 10, 1), dt.datetime(2025, 12, 5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def rated(spark, table):
    return responses(spark, [{"site_id": site, "submitted_at": at, "sat_overall": value} for site, at, value in table])


def test_a_change_comes_from_opinions_or_from_the_mix_of_sites(spark):
    sites = spark.createDataFrame([(1, "Nord"), (2, "Nord"), (3, "Sud"), (4, "Est")], "site_id long, region string")
    current = rated(spark, [
        # Both sites keep their means, but the happier one answers more.
        (1, SEPTEMBER, "8"), (2, SEPTEMBER, "4"), (1, OCTOBER, "8"), (1, OCTOBER, " 8.0 "), (1, OCTOBER, "8"), (2, OCTOBER, "4"),
        # One site alone changes its mind; another answers only once, two months later.
        (3, SEPTEMBER, "5"), (3, OCTOBER, "7"), (4, DECEMBER, "1"),
        # Not on the scale, not a number, not a listed site.
        (1, OCTOBER, "20"), (1, OCTOBER, "8,5"), (1, OCTOBER, None), (9, OCTOBER, "0")])
    opinion = (1 / 3 + 1 / 5) / 2 * 2
    before, now = 17 / 3, 35 / 5
    assert rows(M.satisfaction_change_split(current, sites, make_spec())) == sorted([
        ("Nord", OCTOBER.date(), 6.0, 7.0, 0.0, 1.0), ("Sud", OCTOBER.date(), 5.0, 7.0, 2.0, 0.0),
        (None, OCTOBER.date(), before, now, round(opinion, 6), round(now - before - opinion, 6))], key=repr)
    assert M.satisfaction_change_split(current.where("false"), sites, make_spec()).count() == 0


def test_turning_points(spark):
    day = lambda d: dt.datetime(2025, 9, d, 8)
    current = rated(spark, [
        (1, day(1), "8"), (1, day(2), "8"), (1, day(5), "2"), (1, day(5), "2"), (1, day(9), "2"),
        # Two splits are equally good, all answers are equal, there is one day only.
        (2, day(1), "4"), (2, day(2), "6"), (2, day(3), "4"), (3, day(3), "7"), (3, day(4), "7"), (3, day(6), "7"), (4, day(1), "1"), (4, day(1), "9"), (5, day(1), "1"), (5, day(2), "NSP")])
    found = rows(M.site_turning_points(current, make_spec()))
    assert found == [(1, day(5).date(), 2, 3, 8.0, 2.0, 1.0), (2, day(2).date(), 1, 2, 4.0, 5.0, 0.25), (3, day(4).date(), 1, 2, 7.0, 7.0, 0.0)]


def test_drift_between_exports(spark):
    spec = make_spec()
    stored = responses(spark, [{"region": r, "q_free_play": q, "text_reco": "a"} for r, q in [("A", 0.0), ("A", float("nan")), (None, 3.0), ("B", None)]])
    new = responses(spark, [{"region": r, "q_free_play": q, "text_reco": "b"} for r, q in [("A", -0.0), ("a", float("nan"))]])
    found = {r["column_name"]: tuple(r)[1:] for r in M.export_drift(stored, new, spec).collect()}
    assert found["region"] == (4, 2, 0.5, 1) and found["q_free_play"] == (4, 2, 0.5, 0) and found["mode"] == (4, 2, 0.0, 0)
    assert not {"response_id", "site_id", "submitted_at", "updated_at", "text_reco"} & set(found)
    back = {r["column_name"]: r for r in M.export_drift(new, stored, spec).collect()}
    assert all(back[c]["drift"] == pytest.approx(drift) for c, (_, _, drift, _) in found.items()) and back["region"]["new_values"] == 1
    nothing = M.export_drift(stored, new.where("false"), spec)
    assert nothing.where("drift is null and n_stored = 4 and n_new = 0 and new_values = 0").count() == len(found)
    assert M.export_drift(stored.where("false"), new.where("false"), spec).where("drift is null and n_new = 0").count() == len(found)


def test_search_ranks_rare_words_and_short_texts_first(spark):
    texts = ["La SIESTE est courte", "sieste", "Siéste, sieste avec bruit", "repas", None, "", "siestes"]
    verbatims = V.verbatims_long(responses(spark, [{"text_reco": t} for t in texts]), make_spec())
    found = S.verbatim_search(verbatims, make_spec(), ["courte sieste", "Sieste COURTÉ", "avec", "absent"]).collect()
    # 6 texts hold 8 words in all: 'avec' is a stop word, 'est' too short.
    rarity = lambda d: math.log(1 + (6 - d + 0.5) / (d + 0.5))
    part = lambda d, f, length: rarity(d) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (8 / 6)))
    wanted = [(1, part(3, 1, 2) + part(1, 1, 2)), (3, part(3, 2, 3)), (2, part(3, 1, 1))]
    wanted.sort(key=lambda w: -w[1])
    for search in ("courte sieste", "Sieste COURTÉ"):
        mine = [(r["rank"], r["response_id"], r["score"]) for r in found if r["search"] == search]
        assert sorted(mine) == [(i, rid, pytest.approx(score, abs=1e-6)) for i, (rid, score) in enumerate(wanted, 1)]
    assert {r["search"] for r in found} == {"courte sieste", "Sieste COURTÉ"}
    assert [r["response_id"] for r in S.verbatim_search(verbatims, make_spec(), ["sieste"], k=1).collect()] == [2]
    assert S.verbatim_search(verbatims, make_spec(), ["avec"]).count() == 0 == S.verbatim_search(verbatims.where("false"), make_spec(), ["sieste"]).count()


def test_near_misses_of_keywords(spark):
    spec = make_spec({"1. Trust": ["sécurité", "jardin"], "2. Play": ["jardins", "air libre"]})
    texts = ["la SECURTÉ, securte", "securte au jardin", "jardins", "jardinz", "airlibre", "securite", "scurte", None]
    found = rows(S.keyword_near_misses(V.verbatims_long(responses(spark, [{"text_reco": t} for t in texts]), spec), spec))
    # 'jardin' and 'jardinz' are one letter from 'jardins', which only the second theme looks for.
    assert found == [("1. Trust", "sécurité", "securte", 2, 1), ("2. Play", "air libre", "airlibre", 1, 1), ("2. Play", "jardins", "jardin", 1, 1), ("2. Play", "jardins", "jardinz", 1, 1)]
