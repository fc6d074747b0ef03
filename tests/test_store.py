"""The stored survey: erasure, loads that stop midway, and an account of every row."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surveyscope.plans import store as stores
from surveyscope.plans.store import SurveyStore
from tests.helpers import T0, make_spec, responses

DAY = dt.timedelta(days=1)


def row(i, day=0, text="confiance", **more):
    return {"response_id": i, "updated_at": T0 + day * DAY, "text_experience": text, **more}


def kept(store):
    return sorted((r["response_id"], r["text_experience"]) for r in store.responses().collect())


def stored_words(root):
    """Every string in every stored Parquet file."""
    found = set()
    for path in Path(root).rglob("*.parquet"):
        for column in pq.ParquetFile(path).read().to_pydict().values():
            found |= {v for v in column if isinstance(v, str)}
    return found


class Stop(Exception):
    """Stands for a job that is stopped."""


def stopping(monkeypatch, at):
    """Let the given call of ``publish_version`` fail, before or after it has published."""
    calls, publish = [0], stores.publish_version

    def run(*args):
        calls[0] += 1
        if calls[0] == at and at % 2:
            raise Stop
        publish(*args)
        if calls[0] == at:
            raise Stop

    monkeypatch.setattr(stores, "publish_version", run)


def test_erased_responses_leave_every_file_and_stay_out(spark, scratch):
    store = SurveyStore(spark, scratch, make_spec())
    first = responses(spark, [row(1, text="secret one"), row(2, text="two"), row(3, text="secret three", text_reco="secret too")])
    store.merge(first)
    store.merge(responses(spark, [row(1, 1, "secret one again"), row(4, text="four")]))
    assert len(stored_words(scratch) & {"secret one", "secret one again", "secret three", "secret too"}) == 4
    listed = spark.createDataFrame([(1,), (3,), (9,), (None,), (1,)], "response_id long")
    for _ in range(2):
        store.erase(listed)
        assert kept(store) == [(2, "two"), (4, "four")]
        assert not [w for w in stored_words(scratch) if "secret" in w]
    later = responses(spark, [row(1, 5, "secret back"), row(9, text="secret new"), row(2, 5, "two again")])
    for batch in (first, later, first):
        store.merge(batch)
    assert kept(store) == [(2, "two again"), (4, "four")]
    assert sorted(r["text"] for r in store.verbatims().collect()) == ["four", "two again"]
    assert not [w for w in stored_words(scratch) if "secret" in w]


@pytest.mark.parametrize("at", range(1, 7))
def test_a_stopped_erasure_can_be_run_again(spark, scratch, monkeypatch, at):
    store = SurveyStore(spark, scratch, make_spec())
    store.merge(responses(spark, [row(1, text="secret"), row(2, text="two")]))
    listed = spark.createDataFrame([(1,)], "response_id long")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stopping(patch, at)
        store.erase(listed)
        raise Stop
    store.erase(listed)
    assert kept(store) == [(2, "two")] and "secret" not in stored_words(scratch)


def exported(spark, monkeypatch, rows):
    """Let ``load`` find these rows in the workbooks of its folder."""
    export = responses(spark, rows).coalesce(1).withColumn("source_file", F.lit("w.xlsx")).withColumn("row_number", F.monotonically_increasing_id() + 1)
    monkeypatch.setattr(stores, "read_workbooks", lambda *_: export)


EXPORT = [row(1, 2, "new one"), row(1, 1, "superseded"), row(2, 0), row(5, 3, "five", region="R"), row(5, 3, "five", region="R"),
          row(6, 1, None, sat_overall="many"), row(7, 1, "secret"), {"response_id": None}]


def prepared(spark, root):
    store = SurveyStore(spark, root, make_spec())
    store.merge(responses(spark, [row(1), row(2), row(3)]))
    store.erase(spark.createDataFrame([(7,)], "response_id long"))
    return store


def test_a_load_accounts_for_every_row(spark, scratch, monkeypatch):
    store = prepared(spark, scratch)
    exported(spark, monkeypatch, EXPORT)
    account = sorted(tuple(r) for r in store.load("", "march").collect())
    # No region is a broken rule, so all rows but the two copies of response 5 are flagged.
    assert account == [("inserted", 2, 1), ("replaced", 1, 1), ("skipped", 5, 4)]
    assert sorted(tuple(r) for r in store.load("", "march").collect()) == account
    assert sorted(tuple(r)[:2] for r in store.load("", "march-2").collect()) == [("inserted", 0), ("replaced", 0), ("skipped", 8)]
    assert kept(store) == [(1, "new one"), (2, "confiance"), (3, "confiance"), (5, "five"), (6, None)]
    issues = {r["response_id"]: r["issues"] for r in store.quarantined().where(F.col("updated_at") > F.lit(T0)).collect() if r["response_id"] != 1}
    assert issues == {6: ["region:missing", "sat_overall:unparseable"]}
    reports = {r["report"]: r["row_count"] for r in store.refresh_reports().collect()}
    assert len(reports) == 9 and reports["headline_kpis"] == 2
    assert "secret" not in stored_words(scratch)


@pytest.mark.parametrize("between", ["nothing", "load", "erasure"])
@pytest.mark.parametrize("at", [1, 2, 3])
def test_a_stopped_load_goes_on_and_loses_nothing(spark, scratch, monkeypatch, at, between):
    store = prepared(spark, scratch)
    monkeypatch.setattr(SurveyStore, "refresh_reports", lambda self: None)
    exported(spark, monkeypatch, EXPORT)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stopping(patch, at)
        store.load("", "march")
        raise Stop
    done = at > 1
    if between == "load":
        exported(spark, monkeypatch, [row(8), row(5, 9, "later five")])
        store.load("", "april")
        exported(spark, monkeypatch, EXPORT)
    if between == "erasure":
        store.erase(spark.createDataFrame([(3,)], "response_id long"))
    account = {r["outcome"]: r["n_rows"] for r in store.load("", "march").collect()}
    assert account == ({"inserted": 1, "replaced": 1, "skipped": 6} if between == "load" and not done else {"inserted": 2, "replaced": 1, "skipped": 5})
    texts = dict(kept(store))
    assert set(texts) == {"nothing": {1, 2, 3, 5, 6}, "load": {1, 2, 3, 5, 6, 8}, "erasure": {1, 2, 5, 6}}[between]
    assert texts[5] == ("later five" if between == "load" else "five")
