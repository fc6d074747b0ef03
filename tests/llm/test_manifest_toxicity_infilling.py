"""Dataset manifests, toxicity scores and infilling texts against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from surveyscope.llm import infilling, manifest, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The last node over ``nodes``, and for each of them its siblings level by level."""
    groups, siblings = [[i] for i in range(len(nodes))], ["" for _ in nodes]
    steps = [[] for _ in nodes]
    while len(nodes) > 1:
        up, above = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for j in range(len(run)):
                for i in groups[k + j]:
                    siblings[i] += "".join(run[:j] + run[j + 1:])
                    steps[i].append((run[:j], run[j + 1:]))
            up.append(sha(*run))
            above.append([i for g in groups[k:k + 8] for i in g])
        nodes, groups = up, above
    return nodes[0], siblings, steps


def expected_manifest(rows, found):
    by_lang, out = {}, []
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted(by_lang[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1])))
        trees[lang] = own, *tree([leaf_of(r, r[1]) for r in own])
    root, over, tops = tree([trees[lang][1] for lang in langs])
    for k, lang in enumerate(langs):
        own, subroot, siblings, steps = trees[lang]
        for row, below, path in zip(own, siblings, steps):
            node = leaf_of(row, found(row))
            for before, after in path + tops[k]:
                node = sha(*before, node, *after)
            out.append((row[0], leaf_of(row, row[1]), subroot, root, sha(below + over[k]), node, node == root))
    return out


def order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("broadcast", [4000, 0])
def test_manifest_equals_a_tree_built_by_hand(spark, monkeypatch, broadcast):
    monkeypatch.setattr(manifest, "BROADCAST_ROWS", broadcast)
    rng = random.Random(4)
    langs = ["en"] * 200 + ["fr"] * 64 + ["de"] * 9 + ["é", "", "zz", None, None] + [f"x{i}" for i in range(6)]
    rows = [(i * 3, rng.choice(["Text", "text", "", None, "Ünï A"]) , lang, rng.choice(["a", None]), i % 7 or None, "x") for i, lang in enumerate(langs)]
    rows += [rows[5]] * 3 + [(None, "no id", "en", None, 1, "x"), (None, None, None, None, None, None)]
    rng.shuffle(rows)
    touched = lambda r: r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0
    lower = lambda r: r[1] and re.sub("[A-Z]", lambda m: m[0].lower(), r[1]) if touched(r) else r[1]
    df = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    later = "case when crc32(cast(cast(doc_id as string) as binary)) % 3 = 0 then translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') else text end"
    assert order(manifest.manifest(df, manifest.F.expr(later)).collect()) == order(expected_manifest(rows, lower))


def test_manifest_of_one_and_of_no_document(spark):
    row = (7, "only", "en", "web", 4, None)
    df = spark.createDataFrame([row], DOCUMENTS)
    assert [tuple(r) for r in manifest.manifest(df).collect()] == [(7, *[leaf_of(row, "only")] * 3, sha(""), leaf_of(row, "only"), True)]
    assert manifest.manifest(df.where("false")).count() == 0


def made_up_documents(rng, words, insults):
    """Made-up prose; half of the texts hold a few made-up insults."""
    for i in range(400):
        text = rng.choices(words, k=rng.randint(30, 400))
        for _ in range(len(text) // 30 * (i % 2)):
            text[rng.randrange(len(text))] = rng.choice(insults)
        yield i, " ".join(text).capitalize(), i % 2


def test_toxicity_of_unseen_documents(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 9))) for _ in range(500)]
    rows = list(made_up_documents(rng, words, ["grobnik", "Plozzer", "vunkhead"]))
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows] + [(400, None, 0), (401, "", 0), (402, "ab", 0), (None, rows[1][1], 0), rows[3]], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(400, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.document_toxicity(docs, labels).collect()
    assert len(found) == 405 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    unseen = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in unseen]) > 0.95
    none = toxicity.document_toxicity(docs, labels.where("false"))
    assert {r["score"] for r in none.collect()} == {0.5} and toxicity.document_toxicity(docs.where("false"), labels).count() == 0


def test_grams_do_not_depend_on_slices(monkeypatch):
    text = "".join(random.Random(1).choices("abc \n", k=900))
    whole = toxicity.grams(text)
    monkeypatch.setattr(toxicity, "SLICE", 64)
    assert all((a == b).all() for a, b in zip(whole, toxicity.grams(text)))
    assert abs((whole[1] ** 2).sum() - 1) < 1e-9 and not len(toxicity.grams(None)[0])


def units(text):
    return re.findall("[A-Za-z]+|[^A-Za-z]", text)


@pytest.mark.parametrize("container", [1 << 16, 64, 256])
def test_boundaries_equal_a_list_of_units(monkeypatch, container):
    monkeypatch.setattr(infilling, "CONTAINER", container)
    rng, kinds = random.Random(2), set()
    texts = ["", "a", "漢字" * 300, "ab" * 400, "\U0001f600x" * 90, "a b " * 200] + ["".join(rng.choices("ab\n é7漢", weights=[9, 9, 1, 2, 1, 1, rng.choice([0, 9])], k=rng.randint(1, 900))) for _ in range(60)]
    for text in texts:
        places, parts = infilling.Boundaries(text), units(text)
        kinds |= {type(c) for c in places.containers}
        assert len(places) == len(parts)
        assert [places.offset(k) for k in range(len(parts) + 1)] == [len("".join(parts[:k])) for k in range(len(parts) + 1)]
    assert infilling.Listed in kinds and infilling.Runs in kinds and (infilling.Bitmap in kinds or container > 256)


def test_infilling_texts_follow_their_draws_and_can_be_restored(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["word", " ", "é", "\n", "<", ">", "S", "P>", "<M"], k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "has <S> inside", "x" * 70000 + " 漢" * 70000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b c", "x")], "doc_id long, text string, output string")
    rows = infilling.infilling_texts(docs).withColumn("again", infilling.restored(infilling.F.col("output"), infilling.F.col("form"))).collect()
    forms = set()
    for r in rows:
        text = "a b c" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        parts, digest = units(text), sha("1:", "" if r["doc_id"] is None else str(r["doc_id"]))
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(parts) + 1), h[1] % (len(parts) + 1)))
        before, middle, after = ("".join(p) for p in (parts[:a], parts[a:b], parts[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            wanted = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            wanted = ("spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}")
        else:
            wanted = ("psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}")
        forms.add(wanted[0])
        assert tuple(r)[1:] == (len(parts), *wanted, text)
    assert len(rows) == 305 and forms == {"plain", "psm", "spm"}
    assert infilling.infilling_texts(docs.where("false")).count() == 0
