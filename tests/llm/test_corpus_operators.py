"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from surveyscope.llm import (decontamination, license_scan, main_text, packing, quality, repeats, simhash, token_files, tokens,
                             vector_links, warc)
from surveyscope.llm.components import components
from surveyscope.llm.tables import new_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, component_id string, score string"
WORDS = "the river runs past an old mill where grain was ground for bread and beer until it closed".split()


def documents(spark, texts):
    """Documents with columns whose names clash with those of the results."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def odd_texts(n=60, seed=5):
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " today", None, "", " \n", "a", "é" * 300, "word " * 20_000, "$$ ,, !!", "it's  two\n\n gaps"]
    return texts


def smallest_reachable(near):
    label = np.arange(len(near))
    while True:
        new = np.array([min(label[i], label[row].min(initial=len(near))) for i, row in enumerate(near)])
        if (new == label).all():
            return label
        label = new


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 300)] + [(5, 5), (None, 3), (3, 4), (4, 3)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 300)} | {4: 3}


def test_lookups_reach_every_near_fingerprint():
    rng = random.Random(1)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        assert any((a >> s & m) ^ flip == b >> s & m for _, s, m, flip in simhash.probes(4, 3))


@pytest.mark.parametrize("block", [4096, 2])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    texts = odd_texts()
    rows = sorted(simhash.near_duplicates(documents(spark, texts)).collect())
    prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    assert [r[0] for r in rows] == list(range(len(texts)))
    assert [int(r[1], 16) for r in rows] == prints.tolist()
    assert [r[2] for r in rows] == smallest_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 4).tolist()


def covered(texts, length):
    """What each text keeps, from a table of all its strings of ``length`` bytes."""
    places = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - length + 1):
            places.setdefault(t[i:i + length], []).append((d, i))
    gone = [np.zeros(len(t), bool) for t in texts]
    for found in places.values():
        for d, i in found if len(found) > 1 else ():
            gone[d][i:i + length] = True
    return [(len(t), int(g.sum()), int((np.diff(np.append(0, g.astype(int))) == 1).sum()), bytes(np.frombuffer(t, np.uint8)[~g]))
            for t, g in zip(texts, gone)]


@pytest.mark.parametrize("crowd", [8192, 2])
def test_repeats_equal_a_table_of_all_strings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "REGIONS", crowd)
    rng = random.Random(3)
    shared = ["".join(rng.choices("ab c", k=rng.randint(20, 90))) for _ in range(12)]
    texts = ["".join(rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=20)) for _ in range(rng.randint(0, 8)))
             for _ in range(80)] + ["a" * 100, "ab" * 60, None, "", "é" * 50]
    rows = repeats.without_repeats(documents(spark, texts), 40).orderBy("row.doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == covered([(t or "").encode() for t in texts], 40)


def test_regions_are_found_without_a_pandas_copy_of_the_texts(spark):
    plan = repeats._regions(documents(spark, ["a" * 500]), 400)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "Pandas" not in plan


def test_passages_of_over_fifty_words_go_however_short_the_words(spark):
    rng = random.Random(8)
    short = " ".join(rng.choices("abcdefghij", k=51))
    long, more = (" ".join(f"{rng.choice(WORDS)}{rng.randrange(10**9)}" for _ in range(n)) for n in (50, 30))
    han, thai = ("".join(chr(rng.randrange(a, a + 40)) for _ in range(n)) for a, n in ((0x4E00, 102), (0xE01, 204)))
    texts = [f"One ({short}). End", f"Two {short}, last", f"x {long} y", f"z {long} {more} w", f"u {more} v", f"é{han}", f"ü {han}",
             f"p {han[:98]} q", f"1 {thai}", f"2 {thai}!", f"{short[:-2]} k", None, "", "same same " * 40]
    rows = repeats.without_passages(documents(spark, texts), 50).orderBy("row.doc_id").collect()
    kept = ["One (). End", "Two , last", *texts[2:5], "é", "ü ", texts[7], "1 ", "2 !", texts[10], "", "", " "]
    assert [r["kept"] for r in rows] == kept
    cut = corpus_pipeline.cut_passages(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [(r["text"], r["n_chars"]) for r in cut] == [(t, len(t)) for t in kept]


def test_passages_of_many_texts_are_found_and_hashed_together():
    # Texts made up for the test: marks around and between words, and scripts without blanks.
    texts = ["(One) two-three -- four.", "", "x One) two-three -- four", "One)  two-three -- four", "中文。กั ฿ -฿- ก"]
    found = repeats.passages(texts, 2)
    joined = "".join(t + "\n" for t in texts)
    units = [joined[a:b] for a, b in zip(found.starts, found.ends)]
    assert units == ["One", "two-three", "--", "four", "x", "One", "two-three", "--", "four", "One", "two-three", "--", "four",
                     "中", "文", "ก", "ั", "฿", "-฿-", "ก"]
    _, hashes = repeats._hashes(found)
    seen = {}
    for i in found.whole.nonzero()[0]:
        seen.setdefault(hashes[i], set()).add(joined[found.starts[i]:found.ends[found.last[i]]])
    assert sorted(s for (s,) in seen.values()) == sorted(
        {"One) two-three --", "two-three -- four", "x One) two-three", "One)  two-three --", "中文。กั ฿ -฿-", "文。กั ฿ -฿-"})


def test_cut_passages_leave_replacement_characters(spark):
    # Deliberately damaged text, made up for the test.
    passage = " ".join(f"é{i}" for i in range(60))
    texts = ["caf\ufffd at the mill", f"\ufffd {passage} one", f"a\ufffd {passage} two"]
    rows = corpus_pipeline.cut_passages(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "\ufffd  one", "a\ufffd  two"]


def test_page_text_by_markup_and_difference(spark):
    frame = "<div>Site of the mill</div><div>Call us</div>{}<div>Terms apply</div>"
    pages = [
        (1, "http://a.example/x/1", '<nav>Menu<article><h1>One &amp; two</h1><p>Text<b>ual</b>\n body</article><footer>End</footer>'),
        (2, "http://b.example/x/1", frame.format("<p>The first story is a long one about grain and bread and beer and the old mill</p>")),
        (3, "http://b.example/x/2", frame.format("<p>The second story is another long one about the river that runs past the mill</p>")),
        (4, "http://b.example/x/2", frame.format("<p>The second story is another long one about the river that runs past the mill</p>")),
        (5, None, None), (6, "", ""), (None, "http://c.example", "plain"), (8, "http://d.example", '<p>a</p><div class="ad">buy</div><script>"<p>"</script>'),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(df).collect()}
    assert found[1] == "One & two Textual body"
    assert found[5] == found[6] == "" and found[None] == "plain" and found[8] == "a"
    assert "story" in found[2] and "story" in found[3] and found[3] == found[4]


def test_short_articles_lose_a_large_frame_and_copies_stay(spark):
    frame = "".join(f"<div>Line {i} of what every page of the mill says</div>" for i in range(20))
    stories = ["Grain came by boat", "Bread was sold at dawn", "Bread was sold at dawn", "The river froze", "Beer was brewed", "The mill closed"]
    pages = [(i, f"http://a.example/{i}", f"{frame}<p>{s}</p><div>Page {i}</div>") for i, s in enumerate(stories)]
    pages += [(10 + i, f"http://b.example/{i}", f"{frame}<p>{stories[0]}</p><div>Page {i}</div>") for i in range(2)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in main_text.main_texts(df).collect()}
    assert {i: found[i] for i in range(6)} == {i: f"{s} Page {i}" for i, s in enumerate(stories)}
    assert all("Line 7" in found[i] and stories[0] in found[i] for i in (10, 11))


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        places = sorted(main_text.shared_lines(a, b))
        rest = iter(b)
        assert len(places) == table[-1][-1] and all(a[i] in rest for i in places)


def test_vector_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 6))
    vectors = [(c + rng.normal(size=6) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.3, 0.6)]
    vectors += [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6, [float("inf")] * 6, (centres[0] * 1e200).tolist()]
    table = np.zeros((len(vectors), 6))
    for i, v in enumerate(vectors):
        if v and None not in v and np.isfinite(v).all() and any(v):
            table[i] = np.array(v) / np.abs(v).max()
            table[i] /= np.linalg.norm(table[i])
    near = table @ table.T >= 0.9
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    rows = sorted(tuple(r) for r in vector_links.vector_groups(df).collect())
    group = smallest_reachable(near).tolist()
    assert rows == [(i, int(near[i].sum()), group[i], group[i] == i) for i in range(len(vectors))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    rng = random.Random(2)
    bits = ["a", "B ", "don't", " ", "  ", "\n", ",", "_", "1", "é", "é", "İ", ".", "$$", ":", "a, b", "\t", "'s", "\xa0", "漢", "½", "<|endoftext|>", "\x1c"]
    words = tokens.Encoder(tokens.vocabulary(name))
    plain = Tokenizer.from_file(tokens.vocabulary(name))
    for _ in range(6000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        assert words.ids(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def token_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(tokens.vocabulary(name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]


def test_token_files_give_back_every_document(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 500)
    texts, folder, path = odd_texts(), new_folder(spark, "files"), tokens.vocabulary("byte_bpe_50k.json")
    index, shares = token_files.write_token_files(documents(spark, texts), folder, path)
    rows = sorted(tuple(r) for r in token_files.read_token_files(index, folder, shares).collect())
    ids = token_ids("byte_bpe_50k.json", texts, 0)
    starts = np.cumsum([0] + [len(i) for i in ids])
    assert rows == [(d, starts[d], len(i), i.tobytes()) for d, i in enumerate(ids)]


def test_damaged_block_is_noticed():
    ids = np.arange(3000, dtype="<u4") % 7
    shares = token_files.frequencies(np.bincount(ids))
    block = bytearray(token_files.pack_block([1], [ids], shares))
    slots = np.repeat(np.arange(7, dtype="<u4"), shares)
    assert (token_files.unpack_block(bytes(block), shares, slots)[1][0] == ids).all()
    block[-5] ^= 1
    with pytest.raises(ValueError):
        token_files.unpack_block(bytes(block), shares, slots)


def test_packing_is_gapless_and_whole(spark):
    texts = odd_texts()
    rows = packing.packed(documents(spark, texts), tokens.vocabulary("word_bpe_49k.json"), length=64).collect()
    parts, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        parts[r["doc_id"]] = parts.get(r["doc_id"], b"") + r["ids"]
    assert [parts[d] for d in range(len(texts))] == [i.tobytes() for i in token_ids("word_bpe_49k.json", texts, 1)]
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert set(list(ends.values())[:-1]) == {64} and sorted(ends) == list(range(len(ends)))


def test_licences(spark):
    texts = ["MIT License", "mit license mit license", "x MIT  License, apache license", "", None, "...",
             "the MIT License.\nSPDX-License-Identifier: GPL-2.0-only", "Licensed under CC BY-NC 4.0.", "license",
             "GNU Lesser General Public License", "É MIT License", "SMIT license"]
    rows = license_scan.licences(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["mit", "mit", "apache,mit", "", "", "", "gpl,mit", "cc-by-nc", "", "gpl,lgpl", "mit", ""]
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [i for p in license_scan.PHRASES for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
        assert tuple(row)[1:5] == (len(words), len(at), min(at, default=None), max(at, default=None))


def test_licences_granted_without_the_word_licence(spark):
    texts = {"Released under the GNU GPL v3": "gpl", "It is available under CC BY 4.0.": "cc-by", "shared under the terms of the CC BY-NC-SA 4.0": "cc-by-nc-sa",
             "Distributed under MIT; parts are subject to Apache-2.0, see LGPL": "apache,lgpl,mit", "covered by BSD 3-Clause": "bsd-3-clause",
             "See the Python manual, see Apache, see MIT": "", "available under X11 and Ruby": "", "subject to general public comment": "",
             "nobody may sublicense it": "", "see " * 30 + "the GPL": "gpl"}
    rows = license_scan.licences(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(texts.values())
    assert rows[0]["score"] == 0.75


def test_licences_declared_by_name_or_by_their_own_text(spark):
    texts = {"Licence: MIT": "mit", "License: ISC": "isc", "license = BSD-3-Clause": "bsd-3-clause", "License: Python is fun": "",
             "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software": "mit",
             "Redistribution and use in source and binary forms, with or without modification": "bsd",
             "Permission to use, copy, modify, and/or distribute this software for any purpose": "isc",
             "This is free and unencumbered software released into the public domain.": "public-domain,unlicense",
             "The author has placed it in the public domain": "public-domain", "public domain books": "", "Permission is hereby granted to park": "",
             "see the GPL mailing list": "", "see the GPL for details": "gpl", "please see the LGPL.": "lgpl"}
    rows = license_scan.licences(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(texts.values())


def test_closest_passage_equals_a_full_table():
    rng = random.Random(1)
    for _ in range(300):
        item, text = "".join(rng.choices("abc", k=rng.randint(1, 12))), "".join(rng.choices("abc", k=rng.randint(0, 20)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.closest(item, text)[0] == min(row)


def test_leaks_with_and_without_edits(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    item, other = "The old mill by the river ground grain for bread until the year it closed.", "A second question that nothing answers at all."
    edited = item.replace("old", "odd").replace("grain", "grains")
    texts = [f"Intro. {item.upper()} Outro.", f"x {edited} y", item[:40], None, "", item.replace(" ", "\n ")]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    found = {tuple(r) for r in decontamination.leaks(documents(spark, texts), items).collect()}
    assert found == {(0, 1, 0), (1, 1, 2), (5, 1, 0)}


def test_leak_with_equal_pieces_and_edits_at_its_beginning():
    rng = random.Random(9)
    parts = ["".join(rng.choices("abcdefghijklmnop", k=19)) for _ in range(12)]
    parts[3] = parts[0]
    item = "".join(parts)
    edited = "".join(p[:9] + "z" + p[10:] if i < 3 else p for i, p in enumerate(parts))
    block = decontamination.Items([(1, item)], 0.05)
    for before in range(30):
        assert list(block.search("y" * before + edited + " and more")) == [(1, 3)]
        assert list(block.search("y" * before + "z" * 8 + item[11:] + "y" * 40)) == [(1, 11)]


def test_archives_give_back_every_page(spark):
    big = "<p>" + "mill " * 300
    pages = [(1, "http://a.example/ä b", big), (2, None, big), (3, "http://a.example", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "a\r\n\r\nb" * 400)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, sha1 string")
    raw, final = new_folder(spark, "crawl"), new_folder(spark, "warc")
    rows = {r["page_id"]: r for r in warc.read_records(warc.normalise(warc.write_archives(df, raw), raw, final), final).collect()}
    assert {i: rows[i]["refers_to"] for i in rows} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert rows[page_id]["html"] == (None if page_id == 1 else html or "")


def test_quality_of_unseen_documents(spark):
    rng = random.Random(6)
    good = [" ".join(rng.choices(WORDS, k=60)) for _ in range(150)]
    bad = [" ".join(w + rng.choice(["$$$", "###"]) for w in rng.choices(WORDS, k=60)) for _ in range(75)] + [" ".join(w for w in rng.choices(WORDS, k=9) for _ in range(6)) for _ in range(75)]
    texts = good + bad + [None, ""]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(300, None), (None, 1)], "doc_id long, quality int")
    rows = quality.document_quality(documents(spark, texts), labels).collect()
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for r in rows)
    assert len(rows) == len(texts) and np.mean([r["predicted"] == (r["doc_id"] < 150) for r in unseen]) > 0.95


def test_quality_of_texts_without_blanks_depends_on_all_of_them():
    rng = random.Random(7)
    start = "".join(chr(rng.randrange(0x4E00, 0x4E80)) for _ in range(40))
    good, bad = ([start + "".join(chr(rng.randrange(a, a + 60)) for _ in range(200)) for _ in range(40)] for a in (0x5000, 0x6000))
    pulls, bias = quality.train(good[:30] + bad[:30], [1] * 30 + [0] * 30)
    words = quality.Words(pulls)
    assert min(quality.score(words, bias, t) for t in good[30:]) > 0.5 > max(quality.score(words, bias, t) for t in bad[30:])
    assert not words and quality.score(words, bias, "mill") and list(words) == [b"mill"]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_folder(spark, "none")
    index, shares = token_files.write_token_files(docs, folder, tokens.vocabulary("byte_bpe_50k.json"))
    results = [simhash.near_duplicates(docs), repeats.without_repeats(docs), main_text.main_texts(pages), license_scan.licences(docs),
               vector_links.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               token_files.read_token_files(index, folder, shares), packing.packed(docs, tokens.vocabulary("word_bpe_49k.json")),
               decontamination.leaks(docs, spark.createDataFrame([], "item_id long, text string")),
               warc.read_records(warc.normalise(warc.write_archives(pages, folder), folder, folder), folder),
               quality.document_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).cache()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] < sizes[0]
