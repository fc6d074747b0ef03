"""Reports that look behind the scores: restated months, drivers of satisfaction, complaints, unheard sites."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.functions.expressions import parse_number, word_tokens
from surveyscope.operators.ratings import theme_long, wide_question_aggregates
from surveyscope.operators.responses import rating_value
from surveyscope.operators.words import is_content_word
from surveyscope.spec import SurveySpec

# Scores are counted from the middle of the scale, which keeps their sums small and exact.
MIDDLE = 5.0
# Themes whose scores can be told from each other's to less than this share have no slopes of their own.
LEAST_SHARE = 1e-9


def score_restatement(raw: DataFrame, spec: SurveySpec) -> DataFrame:
    """Theme scores of each month as they stood at its end and as they stand now.

    A version belongs to the month it was submitted in. It stood at the month's
    end if it was the latest one saved by then, and it stands now if no later
    one follows. So one pass over the versions, each with the time of the next
    one, gives both views of every month. Scores are not rounded.
    """
    rid, upd = spec.id_column, spec.updated_column
    qs = spec.questions(raw.columns)
    answers = [rating_value(spec, q).alias(f"_q{i}") for i, q in enumerate(qs)]
    month = F.trunc(F.col(spec.submitted_column).cast("date"), "month")
    versions = raw.select(rid, upd, month.alias("month"), *answers).dropDuplicates([rid, upd]) \
        .withColumn("next", F.lead(upd).over(Window.partitionBy(rid).orderBy(upd)))
    end = F.add_months("month", 1).cast("timestamp_ntz")
    published = (F.col(upd) < end) & (F.col("next").isNull() | (F.col("next") >= end))
    views = F.array_compact(F.array(F.when(published, "published"), F.when(F.col("next").isNull(), "final")))
    rows = versions.withColumn("view", F.explode(views))
    wide = wide_question_aggregates(rows, len(qs), ["month", "view"])
    long = theme_long(wide, qs, ["month", "view"], spec, extra=["n_responses"], rounded=False)
    asked = [t.name for t in spec.themes if t.questions]
    out = long.where(F.col("theme").isin(asked)).groupBy("month", "theme")
    cell = lambda view, name: F.max(F.when(F.col("view") == view, F.col(name)))
    counts = [F.coalesce(cell(v, "n_responses"), F.lit(0)).cast("long").alias(f"{v}_responses") for v in ("published", "final")]
    return out.agg(*counts, *(cell(v, "score").alias(f"{v}_score") for v in ("published", "final")))


def _theme_means(current: DataFrame, spec: SurveySpec) -> tuple[DataFrame, list[str]]:
    """(y, x0, x1...) of every response: its satisfaction and theme scores, null where missing."""
    on_scale = lambda value: F.when(value.between(0.0, spec.max_rating), value)
    asked = [t for t in spec.themes if any(q.name in current.columns for q in t.questions)]
    columns = []
    for i, theme in enumerate(asked):
        values = [on_scale(rating_value(spec, q)) for q in theme.questions if q.name in current.columns]
        given = sum((v.isNotNull().cast("int") for v in values), F.lit(0))
        total = sum((F.coalesce(v, F.lit(0.0)) for v in values), F.lit(0.0))
        columns.append(F.when(given > 0, total / given).alias(f"x{i}"))
    return current.select(on_scale(parse_number(spec.satisfaction_column)).alias("y"), *columns), [t.name for t in asked]


def satisfaction_drivers(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """How much overall satisfaction moves with each theme while the others are held fixed.

    Least squares over all complete responses needs only the sums of the scores
    and of their products, one small matrix however many responses there are.
    Slopes are null if the responses do not settle them.
    """
    spark = current.sparkSession
    rows, themes = _theme_means(current, spec)
    counts = rows.agg(F.count(F.lit(1)), *(F.count(f"x{i}") for i in range(len(themes)))).first()[1:]
    used = [i for i, n in enumerate(counts) if n]
    columns = ["y", *(f"x{i}" for i in used)]
    complete = rows.dropna(subset=columns).select(*((F.col(c) - MIDDLE).alias(c) for c in columns))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    sums = complete.agg(F.count(F.lit(1)), *(F.sum(c) for c in columns), *(F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs)).first()
    slopes = least_squares(sums[0], sums[1:1 + len(columns)], pairs, sums[1 + len(columns):]) if sums[0] else None
    found = [(themes[i], None if slopes is None else float(slopes[k]), sums[0]) for k, i in enumerate(used)]
    return spark.createDataFrame(found, "theme string, coefficient double, n_responses long")


def least_squares(n: int, totals: list[float], pairs: list[tuple[int, int]], products: list[float]) -> np.ndarray | None:
    """Slopes of the first variable on the others from sums and sums of products, or None if they are not unique."""
    matrix = np.zeros((len(totals), len(totals)))
    for (i, j), value in zip(pairs, products):
        matrix[i, j] = matrix[j, i] = value
    means = np.array(totals) / n
    spread = matrix / n - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))[1:]
    if not len(scale) or scale.min() < LEAST_SHARE ** 0.5:
        return None
    shares = spread[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(shares)[0] < LEAST_SHARE:
        return None
    return np.linalg.solve(shares, spread[1:, 0] / scale) / scale


def complaint_words(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Content words of negative and positive verbatims with their odds ratio.

    Each verbatim counts once for a word. Half a verbatim is added everywhere,
    so that a word of one side only has a finite ratio.
    """
    side = {p: F.col("sentiment").isin(spec.polarity_values(p)) for p in ("negative", "positive")}
    told = verbatims.select("channel", "text", side["negative"].alias("negative"), side["positive"].alias("positive")).where("negative or positive")
    # One row per channel.
    sizes = told.groupBy("channel").agg(F.count_if("negative").alias("_negative"), F.count_if("positive").alias("_positive"))
    words = told.select("channel", "negative", "positive", F.explode_outer(F.array_distinct(word_tokens("text"))).alias("word")).where(is_content_word(spec))
    counts = words.groupBy("channel", "word").agg(F.count_if("negative").alias("n_negative"), F.count_if("positive").alias("n_positive"))
    odds = lambda n, total: (F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5)
    return counts.join(F.broadcast(sizes), "channel") \
        .select("channel", "word", "n_negative", "n_positive", (odds("n_negative", "_negative") / odds("n_positive", "_positive")).alias("odds_ratio"))


def site_participation(current: DataFrame, sites: DataFrame, spec: SurveySpec) -> DataFrame:
    """How well each directorate's sites are heard, and all sites together (region null).

    Responses count for the region of their site, whatever was typed.
    """
    value = parse_number(spec.satisfaction_column)
    heard = current.groupBy(spec.site_column).agg(F.count("*").alias("n"), F.count(value).alias("rated"), F.sum(value).alias("total"))
    rows = sites.select(spec.site_column, F.col("region").alias("site_region"), "capacity").join(heard, spec.site_column, "left")
    share = lambda a, b: F.when(b != 0, a / b)
    rated = F.col("rated") > 0
    places, n = F.sum("capacity"), F.coalesce(F.sum("n"), F.lit(0))
    aggregates = [F.count("*").alias("n_sites"), F.count_if(F.col("n").isNull()).alias("n_silent_sites"), places.cast("long").alias("places"),
                  n.alias("n_responses"), share(n, places).alias("responses_per_place"), share(F.sum("total"), F.sum("rated")).alias("sat_mean"),
                  share(F.sum(F.when(rated, F.col("total") / F.col("rated") * F.col("capacity"))), F.sum(F.when(rated, F.col("capacity")))).alias("sat_mean_by_places")]
    return rows.groupBy("site_region").agg(*aggregates).union(rows.agg(*aggregates).select(F.lit(None).cast("string"), "*"))


def region_key(region: Column) -> Column:
    """A region without white space around it and in lower case; accents stay."""
    return F.lower(F.regexp_replace(region, r"(?U)^\s+|\s+$", ""))


def region_repair(current: DataFrame, sites: DataFrame, spec: SurveySpec) -> DataFrame:
    """``current`` with a region that is always one of the sites' regions, and ``typed_region`` and ``origin`` after it.

    A typed region stands if it equals a known one, exactly or but for case and
    surrounding blanks (of several, the first one by code points). Otherwise
    the region of the response's site counts, if that site is listed.
    """
    region, site = spec.region_column, spec.site_column
    known = sites.where("region is not null").select("region").distinct()
    exact = known.select(F.col("region").alias("_exact"))
    alike = known.groupBy(region_key(F.col("region")).alias("_key")).agg(F.min("region").alias("_alike"))
    own = sites.groupBy(F.col(site).alias("_site")).agg(F.min("region").alias("_own"))
    typed = F.coalesce("_exact", "_alike")
    joined = current.join(exact, F.col(region) == F.col("_exact"), "left").join(alike, region_key(F.col(region)) == F.col("_key"), "left") \
        .join(own, F.col(site) == F.col("_site"), "left")
    columns = [F.coalesce(typed, "_own").alias(c) if c == region else F.col(f"`{c}`") for c in current.columns]
    origin = F.when(typed.isNotNull(), "typed").when(F.col("_own").isNotNull(), "site").otherwise("none")
    return joined.select(*columns, F.col(region).alias("typed_region"), origin.alias("origin"))
