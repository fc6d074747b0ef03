"""Licence statements in texts, found with ordered signature rules in SQL functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import read

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label: a word that the name always holds: the name as a pattern over lower-cased words.
NAMES = """
0bsd: 0bsd: 0bsd
afl: academic: academic free( license)?
agpl: affero: (gnu )?affero general public( license)?
agpl: agpl: agpl( ?v?[0-9])?
apache: apache: apache( software)?( license)?( version)?( 2( 0)?)?
apache-1.1: apache: apache( software)?( license)?( version)? 1 1
apsl: apple: apple public source( license)?
artistic: artistic: (perl )?artistic( license)?( 2( 0)?)?
blueoak: blue: blue oak model( license)?
bsd: bsd: bsd( style)?( license)?
bsd-2-clause: bsd: (simplified bsd|bsd 2 clause|2 clause bsd|freebsd)( license)?
bsd-3-clause: bsd: ((new|revised|modified) bsd|bsd 3 clause|3 clause bsd)( license)?
bsd-4-clause: bsd: (original bsd|bsd 4 clause|4 clause bsd)( license)?
bsl: boost: boost( software)?( license)?( 1 0)?
bigscience-rail: rail: (bigscience )?(open )?rail( m)?( license)?
busl: business: business source( license)?( 1 1)?
cc0: cc0: cc0( 1 0)?
cc-by: cc: (cc|creative commons) by( [1-4] [05])?
cc-by: attribution: creative commons attribution( [1-4] [05])?
cc-by-nc: nc: (cc|creative commons) by nc( [1-4] [05])?
cc-by-nc: noncommercial: (creative commons )?attribution noncommercial( [1-4] [05])?
cc-by-nc-nd: nd: (cc|creative commons) by nc nd( [1-4] [05])?
cc-by-nc-sa: sa: (cc|creative commons) by nc sa( [1-4] [05])?
cc-by-nd: nd: (cc|creative commons) by nd( [1-4] [05])?
cc-by-sa: sa: (cc|creative commons) by sa( [1-4] [05])?
cc-by-sa: sharealike: (creative commons )?attribution sharealike( [1-4] [05])?
cddl: cddl: cddl( 1 [01])?
cddl: distribution: common development and distribution( license)?
cecill: cecill: cecill( [bc])?( [12] [01])?
cpl: common: common public( license)?
ecl: educational: educational community( license)?
epl: eclipse: eclipse public( license)?( v?[12]( 0)?)?
epl: epl: epl( [12] 0)?
eupl: eupl: eupl( v?1 [12])?
eupl: european: european union public( license| licence)?
gfdl: documentation: (gnu )?free documentation( license)?
gpl: gnu: gnu general public( license)?( v(ersion )?[123])?
gpl: gpl: (gnu )?gpl( ?v?[123])?( or later| only)?
gpl: general: general public( license)?( version [123])?
isc: isc: isc( license)?
lgpl: lesser: (gnu )?(lesser|library) general public( license)?
lgpl: lgpl: (gnu )?lgpl( ?v?[23])?( 1)?
llama: llama: (meta )?llama( [234])?( community)?( license)?
lppl: latex: latex project public( license)?
mit: mit: (the )?mit( x11| expat)?( license)?
mit-0: attribution: mit no attribution( license)?
mpl: mozilla: mozilla public( license)?( v(ersion )?)?( ?[12]( [01])?)?
mpl: mpl: mpl( v?[12]( [01])?)?
ms-pl: microsoft: microsoft public( license)?
ms-rl: reciprocal: microsoft reciprocal( license)?
ncsa: ncsa: (university of illinois )?ncsa( open source)?( license)?
odbl: database: open (data commons open )?database( license)?
odc-by: commons: open data commons attribution( license)?
ofl: font: (sil )?open font( license)?( 1 1)?
openssl: openssl: openssl( license)?
osl: open: open software( license)?( [123] 0)?
php: php: php( license)?( 3 01?)?
postgresql: postgresql: postgresql( license)?
psf: python: python( software foundation)?( license)?
ruby: ruby: ruby( license)?
sspl: server: server side public( license)?
unlicense: unlicense: unlicense
upl: universal: universal permissive( license)?
vim: vim: vim( license)?
w3c: w3c: w3c( software)?( notice)?( license)?
wtfpl: wtfpl: wtfpl
x11: x11: x11( license)?
zlib: zlib: zlib( libpng)?( license)?
zpl: zope: zope public( license)?
"""

# How surely a form of words grants the licence it names, the surest first.
FORMS = [
    (4, "spdx license identifier {}"),
    (3, "(licensed|released|distributed|available|published|shared) under (the )?(terms of )?(the )?{}"),
    (3, "licen[cs]e {}"),
    (2, "(subject to|governed by|covered by) (the )?{}"),
    (2, "see (the )?{}"),
    (1, "{}( license| licence)"),
]
DECLARED, SEE = FORMS[2][1], FORMS[4][1]

# label: words that the sentence always holds: a sentence of the licence's own text as a pattern.
SENTENCES = """
mit: any person obtaining: permission is hereby granted free of charge to any person obtaining a copy
bsl: person or organization: permission is hereby granted free of charge to any person or organization
isc: copy modify: permission to use copy modify and( or)? distribute this software for any purpose
bsd: source and binary: redistribution and use in source and binary forms
unlicense: unencumbered: free and unencumbered software
zlib: express or implied: this software is provided as is without any express or implied warranty in no event
public-domain: public domain: (is|are) in the public domain
public-domain: public domain: (dedicated|released|placed|put) (it |this |them )?(to|into|in) the public domain
"""
AROUND = 14

# How a grant starts. A name may follow it without the word licence anywhere near.
GRANT = "(licensed|released|distributed|available|published|shared) under |see |subject to |governed by |covered by "
# How the sentences start.
TEXT = ("permission (is hereby|to use) |redistribution and use in |free and unencumbered |this software is provided as is |"
        "(is|are) in the public |(dedicated|released|placed|put) (it |this |them )?(to|into|in) the public ")
# Keywords of names that platforms and ordinary phrases bear too: these need the word licence.
SHARED = set("common general llama openssl php postgresql python rail ruby vim x11".split())
# Keywords of names that only licences bear. After "see" and the like, any other name needs the word licence or a version.
OWN = set("0bsd affero agpl attribution cc cc0 cddl cecill eupl gnu gpl lesser lgpl mpl nc nd noncommercial sa sharealike wtfpl".split())


def table(lines: str) -> list[list[str]]:
    return [line.split(": ") for line in lines.strip().splitlines()]


def rules() -> list[tuple[str, str, int, str]]:
    """(label, keyword, rank, pattern) of every rule: each name in each form.

    Right after the word licence, names that other things bear too do not count.
    """
    return [(label, word, rank, f" {form.format(f'({name})')}(?= )") for rank, form in FORMS for label, word, name in table(NAMES)
            if form != DECLARED or word not in SHARED]


def grant_rules() -> list[tuple[str, str, int, str]]:
    """The rules that hold after the start of a grant without the word licence, and the licences' own sentences.

    What to see must be the licence itself, not something named after it.
    """
    found = [(label, word, 4, f" {sentence}(?= )") for label, word, sentence in table(SENTENCES)]
    for rank, form in FORMS:
        for label, word, name in table(NAMES):
            if rank in (2, 3) and form != DECLARED and word not in SHARED:
                whole = rank == 3 or word in OWN
                end = "(?= +$| for | and | or | file | text )" if form == SEE and whole else "(?= )" if whole else "(?<=[0-9]|clause)(?= )"
                found.append((label, word, rank, f" {form.format(f'({name})')}{end}"))
    return found


def spaced_words(text: Column) -> Column:
    """The words of a text, each with a blank on either side.

    Only A-Z is lower-cased; ASCII letters, digits and all other characters
    beyond ASCII make words.
    """
    upper = "".join(map(chr, range(65, 91)))
    words = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), r"[\x00-/:-`{-\x7f]+", "  ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _statements(words: Column) -> Column:
    """The words around each mention of a licence, blanks single."""
    parts = F.split(F.replace(words, F.lit("  "), F.lit(" ")), " (?=licen[cs]|unlicen[cs])")
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part, i: F.concat(
        F.lit(" "), F.substring_index(F.element_at(parts, i + 1), " ", -AROUND), F.lit(" "),
        F.substring_index(part, " ", AROUND), F.lit(" ")))


def _grants(words: Column) -> Column:
    """The words from each start of a grant or of a licence's text on, blanks single."""
    parts = F.split(F.replace(words, F.lit("  "), F.lit(" ")), f" (?={GRANT}|{TEXT})")
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.concat(F.lit(" "), F.substring_index(part, " ", AROUND), F.lit(" ")))


def _detections(statement: Column, rules: list[tuple[str, str, int, str]]) -> Column:
    """What the rules find in one statement, less what a surer or longer find covers."""
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("label", "word", "rank", "pattern"), r))) for r in rules))
    likely = F.filter(table, lambda r: F.contains(statement, r["word"]))
    found = F.transform(likely, lambda r: F.struct(
        r["label"].alias("label"), r["rank"].alias("rank"), F.regexp_instr(statement, r["pattern"]).alias("start"),
        F.length(F.regexp_substr(statement, r["pattern"])).alias("size")))
    found = F.filter(found, lambda d: d["start"] > 0)

    def covers(o: Column, d: Column) -> Column:
        ends, end = o["start"] + o["size"], d["start"] + d["size"]
        overlap = (o["start"] < end) & (d["start"] < ends)
        inside = (o["start"] <= d["start"]) & (ends >= end) & (o["size"] > d["size"])
        return (overlap & (o["rank"] > d["rank"]) & (o["size"] >= d["size"])) | inside

    return F.filter(found, lambda d: ~F.exists(found, lambda o: covers(o, d)))


def licences(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence labels of every row of ``docs``, without a shuffle.

    ``phrases`` are searched for word by word in the whole text: n_base counts
    the places, first_word and last_word are the smallest and largest word they
    start at, base_labels names them. ``labels`` adds what the signature rules
    find around each mention of a licence, after each grant and in the licences'
    own texts. ``score`` is the rank of the surest find over the highest rank, at
    least 0.25 with a phrase, 0 without any.
    Null and empty texts have no words and no labels; repeated rows are judged
    alike; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), spaced_words(F.col("text").cast("string")).alias("words"))
    words = F.col("words")
    counts, firsts, lasts, names = [], [], [], []
    n_words = F.when(words == "  ", 0).otherwise(F.floor(_blanks(words) / 2))
    for phrase, label in phrases.items():
        spaced = " " + phrase.replace(" ", "  ") + " "
        here = F.contains(words, F.lit(spaced))
        counts.append(F.when(here, F.floor((F.length(words) - F.length(F.replace(words, F.lit(spaced), F.lit("")))) / len(spaced))).otherwise(0))
        firsts.append(F.when(here, F.floor(_blanks(F.substring_index(words, spaced, 1)) / 2)))
        lasts.append(F.when(here, n_words - F.floor(_blanks(F.substring_index(words, spaced, -1)) / 2) - len(phrase.split())))
        names.append(F.when(here, F.lit(label)))
    found = F.flatten(F.concat(F.transform(_statements(words), lambda s: _detections(s, rules())),
                               F.transform(_grants(words), lambda s: _detections(s, grant_rules()))))
    rows = rows.select(
        "doc_id", n_words.cast("long").alias("n_words"), reduce(Column.__add__, counts).cast("long").alias("n_base"),
        F.array_min(F.array(*firsts)).cast("long").alias("first_word"), F.array_max(F.array(*lasts)).cast("long").alias("last_word"),
        F.array_distinct(F.array_compact(F.array(*names))).alias("base"),
        found.alias("found"))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    rank = F.coalesce(F.array_max(F.col("found.rank")), F.lit(0)) / F.lit(float(FORMS[0][0]))
    return rows.select("doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
                       joined(F.array_union("base", "found.label")).alias("labels"),
                       F.greatest(rank, F.when(F.size("base") > 0, 0.25).otherwise(0.0)).alias("score"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document."""
    return licences(read(spark, tables_dir, "documents"))
