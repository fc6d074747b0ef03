"""Finding verbatims by words: ranked free-text search, and misspellings that hide verbatims from a theme."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.functions.expressions import fold, folded, lower_text, theme_marks
from surveyscope.operators.words import is_content_word
from surveyscope.spec import SurveySpec

# In folded text: four letters a to z or more that no other letter, digit or '_' touches.
FOLDED_WORD = r"(?<![\p{L}\p{N}_])[a-z]{4,}(?![\p{L}\p{N}_])"
# Okapi BM25: how soon repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _folded_spec(spec: SurveySpec) -> SurveySpec:
    """``spec`` with keywords and stop words in lower case and without accents."""
    plain = lambda words: tuple(dict.fromkeys(fold(w.lower()) for w in words))
    return replace(spec, stop_words=plain(spec.stop_words), themes=tuple(replace(t, keywords=plain(t.keywords)) for t in spec.themes))


def folded_content_words(text: Column | str, spec: SurveySpec) -> Column:
    """All content words of a text, accents folded, repeats included."""
    words = F.regexp_extract_all(folded(lower_text(text)), F.lit(FOLDED_WORD), 0)
    stop_words = _folded_spec(spec).stop_words
    return F.filter(words, lambda w: ~w.isin(*stop_words)) if stop_words else words


def verbatim_search(verbatims: DataFrame, spec: SurveySpec, searches: Sequence[str], k: int = 50) -> DataFrame:
    """The ``k`` verbatims that answer each search best, by BM25 over content words.

    Accents, case and the order of a search's words do not matter. The first
    pass brings one count per searched word to the driver, so the second one
    scores every verbatim where it is read and moves only each search's best.
    """
    rid, spark = spec.id_column, verbatims.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    terms = {r[0]: r[1] for r in asked.select("search", F.array_distinct(folded_content_words("search", spec))).collect()}
    known = sorted({t for words in terms.values() for t in words})
    if not known:
        return verbatims.where("false").select(F.lit("").alias("search"), F.lit(0).alias("rank"), rid, "channel", F.lit(0.0).alias("score"), "text")
    rows = verbatims.select(rid, "channel", "text", folded_content_words("text", spec).alias("_words"))
    total, length, *holding = rows.agg(F.count("*"), F.avg(F.size("_words")), *(F.count_if(F.array_contains("_words", t)) for t in known)).first()
    rarity = {t: math.log(1 + (total - d + 0.5) / (d + 0.5)) for t, d in zip(known, holding)}
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.size("_words") / (length or 1.0))

    def part(term: str) -> Column:
        n = F.size("_words") - F.size(F.array_remove("_words", term))
        return F.when(n > 0, rarity[term] * (SATURATION + 1) * n / (n + held_back)).otherwise(0.0)

    scores = [F.struct(F.lit(s).alias("search"), sum(map(part, words), F.lit(0.0)).alias("_score")) for s, words in terms.items()]
    found = rows.where(F.arrays_overlap("_words", F.array(*map(F.lit, known)))) \
        .select(rid, "channel", "text", F.inline(F.array(*scores))).where("_score > 0").withColumn("score", F.round("_score", 6))
    best = Window.partitionBy("search").orderBy(F.desc("score"), rid, "channel")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("search", "rank", rid, "channel", "score", "text")


def keyword_near_misses(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Words one letter away from a theme's keyword, and the verbatims that they hide from the theme.

    ``n_verbatims`` counts the verbatims with the word, ``n_hidden`` those of
    them in which the theme's keywords do not occur. A word that contains a
    keyword of the theme is found already and is no near miss.

    Verbatims are counted per word and set of matched themes first, so the
    keywords are compared with the vocabulary, not with the texts.
    """
    plain = _folded_spec(spec)
    near = [F.struct(F.lit(t.name).alias("theme"), F.lit(i).alias("place"), F.lit(k).alias("keyword"), F.lit(fold(k.lower())).alias("plain"))
            for i, t in enumerate(spec.themes, 1) for k in t.keywords]
    keywords = F.array(*near).cast("array<struct<theme:string,place:int,keyword:string,plain:string>>")
    texts = verbatims.select(folded(lower_text("text")).alias("_text")).select("_text", theme_marks("_text", plain).alias("_themes"))
    words = texts.select("_themes", F.explode_outer(F.array_distinct(F.regexp_extract_all("_text", F.lit(FOLDED_WORD), 0))).alias("word"))
    counts = words.where(is_content_word(plain)).groupBy("word", "_themes").agg(F.count("*").alias("n"))
    one_off = counts.select("*", F.inline(F.filter(keywords, lambda k: F.levenshtein("word", k["plain"], 1) == 1))).withColumn("_own", theme_marks("word", plain))
    hidden = F.when(F.expr("substring(_themes, place, 1) = '0'"), F.col("n")).otherwise(0)
    return one_off.where("substring(_own, place, 1) = '0'").groupBy("theme", "keyword", "word").agg(F.sum("n").alias("n_verbatims"), F.sum(hidden).alias("n_hidden"))
