"""Jobs checked against brute force, round trips and held-out accuracy."""

# The answers, workbooks and texts in these tests are made up for the tests.

from __future__ import annotations

import math
import os
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from surveyscope.operators import clusters as C
from surveyscope.operators import ratings as R
from surveyscope.operators import responses as P
from surveyscope.operators import samples as S
from surveyscope.operators import sentiment_model as SM
from surveyscope.operators import summaries as M
from surveyscope.operators import verbatims as V
from surveyscope.plans.inputs import SurveyInputs
from surveyscope.sources import storage
from surveyscope.sources import workbooks
from surveyscope.sources.workbooks import read_workbooks
from surveyscope.sources.tables import RESPONSE_SCHEMA
from tests.compare import diff
from tests.conftest import data_root
from tests.helpers import make_spec, responses

# --------------------------------------------------------------------------
# workbook ingest on generated workbooks
# --------------------------------------------------------------------------

SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _xlsx(path: str, sheet1_rows: str, strings: list[str]) -> None:
    """A minimal workbook: shared strings, a first sheet and a second sheet."""
    sst = "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in strings)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook {SHEET_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                   '2006/relationships"><sheets><sheet name="a" sheetId="1" r:id="rA"/>'
                   '<sheet name="b" sheetId="2" r:id="rB"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rB" Target="worksheets/other.xml" Type="ws"/>'
                   '<Relationship Id="rA" Target="worksheets/first.xml" Type="ws"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {SHEET_NS}>{sst}</sst>")
        z.writestr("xl/worksheets/first.xml", f"<worksheet {SHEET_NS}><sheetData>{sheet1_rows}"
                                              "</sheetData></worksheet>")
        z.writestr("xl/worksheets/other.xml", f"<worksheet {SHEET_NS}><sheetData><row r=\"1\">"
                                              "<c r=\"A1\"><v>99</v></c></row></sheetData></worksheet>")


def test_plain_sheets_are_read_without_a_tree(monkeypatch, scratch):
    """Plain rows are read by pattern; rows with anything else in them come out as the XML parser reads them."""
    plain = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"/></row><row r="3"><c r="AB3" t="inlineStr"><is><t>a &amp;lt; b</t></is></c><c r="C3"><v>1.5</v></c></row>'
    odd = ['<row r="4"/>', '<row r="4"><c r="A4" t="b"><v>1</v></c></row>', '<row r="4"><c r="A4" t="inlineStr"><is><t><![CDATA[<c>]]></t></is></c></row>',
           '<!--<row r="4"><c r="A4"><v>1</v></c></row>-->', '<row r="4"><c r="A4" t="inlineStr"><is><t>x&#233;\r\n</t></is></c></row>',
           '<row r="4"><c><v>7</v></c><c r="B4" t="str"><f>A4</f><v>NA</v></c></row>']
    parsed, book = workbooks._parsed_rows, os.path.join(scratch, "w.xlsx")
    monkeypatch.setattr(workbooks, "PIECE", 50)
    for extra in odd:
        _xlsx(book, plain + extra + plain, ["name"])
        with zipfile.ZipFile(book) as z, z.open("xl/worksheets/first.xml") as sheet, open(book, "rb") as f:
            assert list(workbooks.iter_sheet_rows(f.read())) == list(parsed(sheet, ["name"])), extra
    _xlsx(book, plain, ["name"])
    monkeypatch.setattr(workbooks, "_parsed_rows", None)
    with open(book, "rb") as f:
        assert list(workbooks.iter_sheet_rows(f.read())) == [(1, {0: "name", 1: None}), (3, {27: "a &lt; b", 2: "1.5"})]


def test_plain_cells_come_as_one_column_of_values(scratch):
    """Numbers, shared and inline texts of a plain piece share one Arrow array; a repeated cell counts last."""
    book = os.path.join(scratch, "w.xlsx")
    _xlsx(book, '<row r="9" spans="1:3"><c r="A9" s="2"><v>7</v></c><c r="ZZ9" s="1" t="s"><v>1</v></c></row>'  # made up for the test
                '<row r="10"><c r="B10" t="inlineStr"><is><t>&amp;amp; "&lt;é"</t></is></c><c r="C10"><v></v></c><c r="B10" t="s"><v>0</v></c></row>', ["N/A", "b"])
    with open(book, "rb") as f:
        data = f.read()
    cells, = workbooks.iter_sheet_cells(data)
    assert cells.values.take(pa.array(cells.place)).to_pylist() == ["7", "b", '&amp; "<é"', None, None]
    assert list(workbooks.iter_sheet_rows(data)) == [(9, {0: "7", 701: "b"}), (10, {1: None, 2: None})]


def test_workbooks_first_sheet_gaps_and_missing_markers(spark, scratch):
    header = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
              '<c r="C1" t="inlineStr"><is><t>text_experience</t></is></c>'
              '<c r="D1" t="inlineStr"><is><t>région</t></is></c></row>')
    rows = ('<row r="2"><c r="A2"><v>11</v></c><c r="B2" t="s"><v>2</v></c>'
            '<c r="C2" t="inlineStr"><is><t>Très bien </t></is></c></row>'
            '<row r="3"><c r="A3"><v>12</v></c><c r="B3" t="s"><v>3</v></c>'
            '<c r="D3" t="inlineStr"><is><t>ignored</t></is></c></row>')
    _xlsx(os.path.join(scratch, "w0001.xlsx"), header + rows,
          ["response_id", "sat_overall", " 8 ", "N/A"])
    _xlsx(os.path.join(scratch, "w0002.xlsx"), header + rows.replace(">11<", ">21<").replace(">12<", ">22<"),
          ["response_id", "sat_overall", "NSP", ""])
    out = read_workbooks(spark, scratch, RESPONSE_SCHEMA)
    got = sorted((r["source_file"], r["row_number"], r["response_id"], r["sat_overall"],
                  r["text_experience"], r["region"]) for r in out.collect())
    assert got == [("w0001.xlsx", 1, 11, " 8 ", "Très bien ", None),
                   ("w0001.xlsx", 2, 12, None, None, None),
                   ("w0002.xlsx", 1, 21, "NSP", "Très bien ", None),
                   ("w0002.xlsx", 2, 22, None, None, None)]
    again = sorted(tuple(r) for r in read_workbooks(spark, scratch, RESPONSE_SCHEMA).collect())
    assert again == sorted(tuple(r) for r in out.collect())


# --------------------------------------------------------------------------
# clusters against union-find
# --------------------------------------------------------------------------

def _union_find(links: list[tuple[int, str]]) -> dict[int, tuple[int, int]]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_text: dict[str, list[int]] = {}
    for rid, key in links:
        by_text.setdefault(key, []).append(rid)
    for rids in by_text.values():
        for r in rids[1:]:
            a, b = find(rids[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[int, list[int]] = {}
    for r in parent:
        groups.setdefault(find(r), []).append(r)
    return {r: (min(g), len(g)) for g in groups.values() if len(g) > 1 for r in g}


def test_clusters_equal_union_find(spark):
    spec = make_spec()
    long_a = "a" * 120
    long_b = "b " * 60
    rows = [{"response_id": 1, "text_experience": long_a},
            {"response_id": 2, "text_reco": long_a.upper()},
            {"response_id": 3, "text_experience": long_b, "text_reco": "short"},
            {"response_id": 4, "text_suggest": "  " + long_b + " "},
            {"response_id": 5, "text_experience": "short"},
            {"response_id": 6, "text_experience": "short"},
            {"response_id": 7, "text_reco": long_b, "text_experience": "c" * 100},
            {"response_id": 8, "text_experience": "c" * 100},
            {"response_id": 9, "text_experience": "d" * 99},
            {"response_id": 10, "text_experience": "d" * 99}]
    verb = V.verbatims_long(P.current_responses(responses(spark, rows), spec), spec)
    got = {r["response_id"]: (r["cluster_id"], r["cluster_size"])
           for r in C.duplicate_response_clusters(verb, spec).collect()}
    links = [(r["response_id"], r["text_key"]) for r in C.text_links(verb, spec).collect()]
    assert got == _union_find(links)
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 4), 4: (3, 4), 7: (3, 4), 8: (3, 4)}


# --------------------------------------------------------------------------
# approximate quantiles within their rank bound
# --------------------------------------------------------------------------

def test_quantiles_lie_within_the_rank_bound(spark):
    tables = str(data_root() / "odd")
    s = SurveyInputs(spark, tables)
    cur = s.current(s.rating_columns())
    approx = {(r["region"], r["question"]): r for r in R.approx_question_quantiles(cur, s.spec).collect()}
    answers = P.answers_long(cur, s.spec)
    values: dict[tuple, list[float]] = {}
    for r in answers.collect():
        for region in {r["region"], None}:
            values.setdefault((region, r["question"]), []).append(r["value"])
    valid = {(r["region"], r["question"]) for r in R.question_stats(cur, s.spec).collect()}
    assert set(approx) == valid
    for key in valid:
        xs = sorted(values[key])
        n = len(xs)
        row = approx[key]
        assert row["n_answers"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[name]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (key, name)


# --------------------------------------------------------------------------
# summaries: resumable run
# --------------------------------------------------------------------------

class CountingModel:
    """Records each call as a file so calls made on executors can be counted."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, prompt: str, max_tokens: int) -> str:
        import uuid
        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
        return M.extractive_model(prompt, max_tokens)


def test_summary_run_builds_each_prompt_once(spark, scratch):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def prompt(theme):
        built.add(1)
        return f"about {theme}"

    slices = spark.createDataFrame([(None, "reco", f"theme {i}", None) for i in range(5)],
                                   "region string, channel string, theme string, sentiment string")
    done = M.summary_run(slices.withColumn("prompt", prompt("theme")), lambda p, n: p.upper(), scratch)
    assert sorted(r["summary"] for r in done.collect()) == [f"ABOUT THEME {i}" for i in range(5)]
    assert built.value == 5


def test_summary_run_resumes_without_repeating_calls(spark, scratch):
    spec = make_spec(keywords={"1. Trust": ["confiance"], "2. Play": ["jeux"]})
    rows = [{"region": r, "text_experience": t, "sent_experience": s}
            for r in ("A", "B") for t in ("confiance", "jeux et confiance")
            for s in ("Positive", "Negative")]
    verb = V.verbatims_long(P.current_responses(responses(spark, rows), spec), spec)
    prompts = S.summary_prompts(S.summary_sample(verb, spec), spec)
    n_slices = prompts.count()
    calls = os.path.join(scratch, "calls")
    os.makedirs(calls)
    root = os.path.join(scratch, "store")
    first = M.summary_run(prompts.where("region = 'A'"), CountingModel(calls), root, chunk_size=3)
    done_first = first.count()
    assert len(os.listdir(calls)) == done_first
    full = M.summary_run(prompts, CountingModel(calls), root, chunk_size=3)
    assert full.count() == n_slices
    assert len(os.listdir(calls)) == n_slices
    M.summary_run(prompts, CountingModel(calls), root, chunk_size=3)
    assert len(os.listdir(calls)) == n_slices


# --------------------------------------------------------------------------
# sentiment model: held-out accuracy
# --------------------------------------------------------------------------

def test_sentiment_model_beats_the_majority_class_on_held_out_rows(spark):
    s = SurveyInputs(spark, str(data_root() / "sf0.01"))
    verb = V.verbatims_long(s.current(s.text_columns()), s.spec)
    data = SM.labelled(verb, s.spec).withColumn("_h", F.xxhash64("response_id", "channel") % 5)
    train, test = data.where("_h != 0").drop("_h"), data.where("_h = 0").drop("_h")
    labels, model = SM.train_sentiment_model(train, s.spec)
    scored = SM.predict_sentiment(labels, model, test)
    accuracy = scored.select(F.avg((F.col("predicted_sentiment") == F.col("sentiment")).cast("double"))).first()[0]
    majority = test.groupBy("sentiment").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.05


# --------------------------------------------------------------------------
# publishing: exact round trip and resumable refresh
# --------------------------------------------------------------------------


def test_site_theme_gap_agrees_with_site_and_region_scores(spark):
    tables = str(data_root() / "odd")
    s = SurveyInputs(spark, tables)
    cur = s.current(s.rating_columns())
    sites = {r["site_id"]: r["region"] for r in s.table("sites").collect()}
    site_scores = {(r["site_id"], r["theme"]): r["score"]
                   for r in R.theme_scores_by_site(cur, s.spec).collect()}
    region_scores = {(r["region"], r["theme"]): r["score"]
                     for r in R.theme_score(cur, s.spec).collect() if r["region"] is not None}
    rows = R.site_theme_gap(cur, s.table("sites"), s.spec).collect()
    expected_keys = {k for k in site_scores if k[0] in sites}
    assert {(r["site_id"], r["theme"]) for r in rows} == expected_keys
    for r in rows:
        site = site_scores[(r["site_id"], r["theme"])]
        region = region_scores.get((sites[r["site_id"]], r["theme"]))
        assert r["site_score"] == site and r["region_score"] == region
        if site is None or region is None:
            assert r["gap"] is None
        else:
            assert abs(r["gap"] - round(site - region, 1)) < 0.051


def test_distributed_numbering_is_dense_and_ordered(spark):
    from surveyscope.operators.slices import number_in_order

    values = [f"v{(i * 7919) % 1000:04d}" for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(7)
    got = sorted((r["position"], r["k"]) for r in number_in_order(df, "k").collect())
    assert got == list(enumerate(sorted(values), start=1))


def test_upserting_batches_in_any_order_converges_to_the_current_table(spark, scratch):
    from surveyscope.plans.publish import publish_version
    from surveyscope.plans.upsert import upsert_batch

    s = SurveyInputs(spark, str(data_root() / "odd"))
    raw, spec = s.raw, s.spec
    cutoff = F.lit("2025-11-01 00:00:00").cast("timestamp_ntz")
    late = raw.where(F.col("updated_at") >= cutoff)
    first, second = late.where(F.col("response_id") % 2 == 0), late.where(F.col("response_id") % 2 == 1)
    expected = [tuple(r) for r in P.current_responses(raw, spec).collect()]
    for name, batches in (("one", [late, late]), ("ab", [first, second]), ("ba", [second, first, second])):
        root = os.path.join(scratch, name)
        publish_version(P.current_responses(raw.where(F.col("updated_at") < cutoff), spec), root, "v000000")
        for batch in batches:
            table = upsert_batch(spark, root, batch, spec)
        assert not diff([tuple(r) for r in table.collect()], expected), name


def test_a_stopped_merge_loses_no_later_batch(spark, scratch, monkeypatch):
    from surveyscope.plans import publish
    from surveyscope.plans.upsert import upsert_batch

    spec = make_spec()
    batches = [responses(spark, [{"response_id": i, "region": r}]) for i, r in ((1, "A"), (2, "B"), (3, "C"), (4, "D"))]
    upsert_batch(spark, scratch, batches[0], spec)

    def stop(*args):
        raise OSError("stopped")

    with monkeypatch.context() as m:  # after the data is written, before it is made current
        m.setattr(publish.storage, "write_text", stop)
        with pytest.raises(OSError, match="stopped"):
            upsert_batch(spark, scratch, batches[1], spec)
    assert [r["response_id"] for r in upsert_batch(spark, scratch, batches[2], spec).collect()].count(3) == 1
    # While the pointer changes: its new file is not complete yet.
    with open(os.path.join(scratch, "_CURRENT.abc.part"), "w") as f:
        f.write("v-un")
    table = upsert_batch(spark, scratch, batches[3], spec)
    assert sorted(r["response_id"] for r in table.collect()) == [1, 3, 4]


class FailingOnce:
    """Fails for every prompt as long as the marker file is missing."""

    def __init__(self, marker: str):
        self.marker = marker

    def __call__(self, prompt: str, max_tokens: int) -> str:
        if not os.path.exists(self.marker):
            raise RuntimeError("no answer")
        return "summary"


def test_failed_summaries_are_tried_again(spark, scratch):
    spec = make_spec()
    verb = V.verbatims_long(P.current_responses(responses(spark, [{"region": "A", "text_experience": "confiance"}]), spec), spec)
    prompts = S.summary_prompts(S.summary_sample(verb, spec), spec)
    marker, root = os.path.join(scratch, "up"), os.path.join(scratch, "store")
    first = M.summary_run(prompts, FailingOnce(marker), root).collect()
    assert first and all(r["error"] and r["summary"] is None for r in first)
    open(marker, "w").close()
    second = M.summary_run(prompts, FailingOnce(marker), root).collect()
    assert len(second) == len(first) and all(r["error"] is None and r["summary"] == "summary" for r in second)
