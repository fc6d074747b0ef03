"""Rating reports: headline indicators, question statistics and theme scores.

Ratings are aggregated *wide*: one pass over the current responses computes,
per group, the count, mean and maximum of every question next to the headline
means.  Long outputs are unpivoted from that small aggregated frame, so the
per-response data is never multiplied by the number of questions.  Theme
scores, rankings and labels are derived from the same wide row with column
arithmetic, which keeps every theme in every group without joins.

A question is *valid* in a group when it has at least one answer and none
above the maximum rating (10).  A theme score is the plain mean of the valid
questions' unrounded means, rounded once half to even to one decimal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.functions.expressions import (
    band,
    format_score,
    format_tenth,
    month_of,
    parse_number,
    round_half_even,
    short_label,
    MISSING_FIGURE,
)
from surveyscope.operators.responses import rating_value
from surveyscope.operators.slices import aggregate_by_region_slices, number_in_order
from surveyscope.spec import SurveySpec

HEADLINE = ["n_responses", "sat_mean", "nps_mean", "confidence_mean"]


# ---------------------------------------------------------------------------
# wide aggregation
# ---------------------------------------------------------------------------

def _input(current: DataFrame, spec: SurveySpec, groups: dict[str, Column],
           headline: bool, questions: bool) -> tuple[DataFrame, list]:
    qs = spec.questions(current.columns) if questions else []
    cols = [expr.alias(name) for name, expr in groups.items()]
    if headline:
        cols += [parse_number(spec.satisfaction_column).alias("_sat"),
                 parse_number(spec.nps_column).alias("_nps"),
                 F.nanvl(F.col(spec.confidence_column).cast("double"),
                         F.lit(None).cast("double")).alias("_conf")]
    cols += [rating_value(spec, q).alias(f"_q{i}") for i, q in enumerate(qs)]
    return current.select(*cols), qs


def _aggs(qs: list, headline: bool) -> list[Column]:
    aggs: list[Column] = []
    if headline:
        aggs += [F.count(F.lit(1)).alias("n_responses"),
                 F.avg("_sat").alias("sat_mean"),
                 F.avg("_nps").alias("nps_mean"),
                 F.avg("_conf").alias("confidence_mean")]
    for i, _ in enumerate(qs):
        c = F.col(f"_q{i}")
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"), F.max(c).alias(f"_x{i}")]
    return aggs


def group_aggregates(current: DataFrame, spec: SurveySpec,
                     keys: dict[str, Column] | None = None,
                     headline: bool = True, questions: bool = True) -> tuple[DataFrame, list, list[str]]:
    """Wide per-group aggregates of the headline means and every question.

    ``keys`` maps output names to grouping expressions; ``None`` means the
    region slices.  Returns ``(frame, questions, key_names)``; question ``i``
    has columns ``_n{i}`` (answers), ``_m{i}`` (mean) and ``_x{i}`` (max).
    """
    if keys is None:
        region = spec.region_column
        frame, qs = _input(current, spec, {region: F.col(region)}, headline, questions)
        out = aggregate_by_region_slices(frame, region, [], _aggs(qs, headline))
        return out, qs, [region]
    frame, qs = _input(current, spec, keys, headline, questions)
    return frame.groupBy(*keys.keys()).agg(*_aggs(qs, headline)), qs, list(keys.keys())


def wide_question_aggregates(answers: DataFrame, n_questions: int, keys: list[str]) -> DataFrame:
    """Rows, and count, mean and maximum of the answers ``_q0``, ``_q1``..., per group."""
    return answers.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_responses"), *_aggs(range(n_questions), False))


def _valid(i: int, spec: SurveySpec) -> Column:
    return (F.col(f"_n{i}") > 0) & (F.col(f"_x{i}") <= F.lit(spec.max_rating))


def _question_structs(qs: list, spec: SurveySpec) -> Column:
    return F.array(*[
        F.struct(F.lit(q.name).alias("question"),
                 F.col(f"_n{i}").alias("n_answers"),
                 F.col(f"_m{i}").alias("mean_raw"),
                 _valid(i, spec).alias("_valid"))
        for i, q in enumerate(qs)])


def question_long(wide: DataFrame, qs: list, keys: list[str], spec: SurveySpec) -> DataFrame:
    """Valid (group, question) rows: n_answers, mean_raw and rounded mean."""
    if not qs:
        return wide.select(*keys, F.lit(None).cast("string").alias("question"),
                           F.lit(0).cast("long").alias("n_answers"),
                           F.lit(None).cast("double").alias("mean_raw"),
                           F.lit(None).cast("double").alias("mean")).where(F.lit(False))
    return (wide.select(*keys, F.inline(F.filter(_question_structs(qs, spec), lambda s: s["_valid"])))
            .select(*keys, "question", "n_answers", "mean_raw",
                    round_half_even(F.col("mean_raw")).alias("mean")))


def _theme_columns(qs: list, spec: SurveySpec, rounded: bool = True) -> list[Column]:
    """Per theme: ``struct(theme, label, score, n_questions)`` from a wide row."""
    index = {q.name: i for i, q in enumerate(qs)}
    out = []
    for t in spec.themes:
        ids = [index[q.name] for q in t.questions if q.name in index]
        if ids:
            n = None
            total = None
            for i in ids:
                v = _valid(i, spec).cast("int")
                m = F.when(_valid(i, spec), F.col(f"_m{i}")).otherwise(F.lit(0.0))
                n = v if n is None else n + v
                total = m if total is None else total + m
            score = F.when(n > 0, round_half_even(total / n) if rounded else total / n)
        else:
            n = F.lit(0)
            score = F.lit(None).cast("double")
        out.append(F.struct(F.lit(t.name).alias("theme"), F.lit(t.label).alias("label"),
                            score.cast("double").alias("score"),
                            n.cast("int").alias("n_questions")))
    return out


def theme_long(wide: DataFrame, qs: list, keys: list[str], spec: SurveySpec,
               extra: Sequence[str] = (), rounded: bool = True) -> DataFrame:
    """Every (group, theme): label, score and number of valid questions."""
    return wide.select(*keys, *extra, F.inline(F.array(*_theme_columns(qs, spec, rounded))))


# ---------------------------------------------------------------------------
# headline indicators
# ---------------------------------------------------------------------------

def headline_kpis(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Mean satisfaction, recommendation score and confidence per region slice."""
    wide, _, keys = group_aggregates(current, spec, None, headline=True, questions=False)
    return wide.select(*keys, *HEADLINE)


def headline_kpis_by(current: DataFrame, spec: SurveySpec, keys: dict[str, Column]) -> DataFrame:
    """The three headline means per arbitrary group (site, month, mode...)."""
    wide, _, names = group_aggregates(current, spec, keys, headline=True, questions=False)
    return wide.select(*names, *HEADLINE)


def headline_kpis_by_site(current: DataFrame, sites: DataFrame, spec: SurveySpec) -> DataFrame:
    """Headline means per site, with the site's name and current region.

    Responses are aggregated per site first; only the small per-site result
    is joined to the site list.
    """
    per_site = headline_kpis_by(current, spec, {"site_id": F.col(spec.site_column)})
    names = sites.select(F.col("site_id"), F.col("site_name"), F.col("region").alias("site_region"))
    return (per_site.join(names, "site_id", "left")
            .select("site_id", "site_name", "site_region", *HEADLINE))


def headline_kpis_by_month(current: DataFrame, spec: SurveySpec) -> DataFrame:
    return headline_kpis_by(current, spec, {"month": month_of(spec.submitted_column)})


def headline_kpis_by_mode(current: DataFrame, spec: SurveySpec) -> DataFrame:
    return headline_kpis_by(current, spec, {"mode": F.col(spec.mode_column)})


# ---------------------------------------------------------------------------
# question statistics and theme scores
# ---------------------------------------------------------------------------

def question_stats(current: DataFrame, spec: SurveySpec,
                   keys: dict[str, Column] | None = None) -> DataFrame:
    """Valid questions per group (region slices by default) with their means."""
    wide, qs, names = group_aggregates(current, spec, keys, headline=False)
    return question_long(wide, qs, names, spec)


def theme_score(current: DataFrame, spec: SurveySpec,
                keys: dict[str, Column] | None = None) -> DataFrame:
    """Every theme in every group: score and number of valid questions."""
    wide, qs, names = group_aggregates(current, spec, keys, headline=False)
    return theme_long(wide, qs, names, spec).select(*names, "theme", "score", "n_questions")


def theme_scorecard(current: DataFrame, spec: SurveySpec,
                    keys: dict[str, Column] | None = None) -> DataFrame:
    """Every theme in every group with its label, score and band."""
    wide, qs, names = group_aggregates(current, spec, keys, headline=False)
    t = theme_long(wide, qs, names, spec)
    return t.select(*names, "theme", "label", "score", band(F.col("score"), spec).alias("band"),
                    "n_questions")


def theme_scores_by_site(current: DataFrame, spec: SurveySpec) -> DataFrame:
    return theme_score(current, spec, {"site_id": F.col(spec.site_column)})


def theme_scores_by_month(current: DataFrame, spec: SurveySpec) -> DataFrame:
    return theme_score(current, spec, {"month": month_of(spec.submitted_column)})


def question_ranking(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Each theme's valid questions ranked worst first by rounded mean.

    The ranking is an array sort inside each slice's wide row (no shuffle);
    equal rounded means keep the configured question order.
    """
    wide, qs, names = group_aggregates(current, spec, None, headline=False)
    index = {q.name: i for i, q in enumerate(qs)}
    per_theme = []
    for t in spec.themes:
        items = [F.struct(round_half_even(F.col(f"_m{index[q.name]}")).alias("mean"),
                          F.lit(q.order).alias("question_order"),
                          F.lit(q.name).alias("question"),
                          F.col(f"_n{index[q.name]}").alias("n_answers"),
                          _valid(index[q.name], spec).alias("_valid"))
                 for q in t.questions if q.name in index]
        if not items:
            continue
        ranked = F.array_sort(F.filter(F.array(*items), lambda s: s["_valid"]))
        per_theme.append(F.struct(F.lit(t.name).alias("theme"), ranked.alias("items")))
    if not per_theme:
        return wide.select(*names, F.lit(None).cast("string").alias("theme"),
                           F.lit(None).cast("string").alias("question"),
                           F.lit(None).cast("int").alias("rank"),
                           F.lit(None).cast("string").alias("question_label"),
                           F.lit(None).cast("double").alias("mean"),
                           F.lit(None).cast("long").alias("n_answers"),
                           F.lit(None).cast("string").alias("band")).where(F.lit(False))
    themes = wide.select(*names, F.inline(F.array(*per_theme)))
    rows = themes.select(*names, "theme", F.posexplode("items").alias("pos", "item"))
    return rows.select(
        *names, "theme", F.col("item.question").alias("question"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        short_label(F.col("item.question")).alias("question_label"),
        F.col("item.mean").alias("mean"),
        F.col("item.n_answers").alias("n_answers"),
        band(F.col("item.mean"), spec).alias("band"))


def report_labels(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Display texts per (region slice, theme) from one aggregation pass."""
    wide, qs, names = group_aggregates(current, spec, None, headline=True)
    t = theme_long(wide, qs, names, spec, extra=["sat_mean", "nps_mean", "confidence_mean"])

    def figure(x: Column, suffix: str) -> Column:
        text = format_tenth(x)
        if suffix:
            text = F.concat(text, F.lit(suffix))
        return F.when(x.isNull(), F.lit(MISSING_FIGURE)).otherwise(text)

    return t.select(*names, "theme", "label", format_score(F.col("score")).alias("score_text"),
                    figure(F.col("sat_mean"), "/10").alias("sat_text"),
                    figure(F.col("confidence_mean"), "/10").alias("confidence_text"),
                    figure(F.col("nps_mean"), "").alias("nps_text"))


def weakest_question_by_region(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per region slice, the valid question with the lowest unrounded mean."""
    wide, qs, names = group_aggregates(current, spec, None, headline=False)
    if not qs:
        return question_long(wide, qs, names, spec).select(
            *names, "question", "mean_raw", "mean", "n_answers")
    items = F.filter(F.array(*[
        F.struct(F.col(f"_m{i}").alias("mean_raw"), F.lit(q.name).alias("question"),
                 F.col(f"_n{i}").alias("n_answers"), _valid(i, spec).alias("_valid"))
        for i, q in enumerate(qs)]), lambda s: s["_valid"])
    best = wide.select(*names, F.array_min(items).alias("w")).where(F.col("w").isNotNull())
    return best.select(*names, F.col("w.question").alias("question"),
                       F.col("w.mean_raw").alias("mean_raw"),
                       round_half_even(F.col("w.mean_raw")).alias("mean"),
                       F.col("w.n_answers").alias("n_answers"))


def question_gap_vs_all(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Regional mean minus all-regions mean, per named region and question."""
    stats = question_stats(current, spec)
    region = spec.region_column
    named = stats.where(F.col(region).isNotNull())
    # One row per configured question at most: bounded by the configuration.
    overall = F.broadcast(stats.where(F.col(region).isNull())
                          .select("question", F.col("mean_raw").alias("all_mean")))
    return (named.join(overall, "question")
            .select(region, "question", F.col("mean_raw").alias("region_mean"), "all_mean",
                    (F.col("mean_raw") - F.col("all_mean")).alias("gap")))


def region_theme_ranking(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Named regions ranked on every theme by score (descending, then region)."""
    region = spec.region_column
    scores = theme_score(current, spec).where(
        F.col(region).isNotNull() & F.col("score").isNotNull())
    w = Window.partitionBy("theme").orderBy(F.desc("score"), F.asc(region))
    return scores.select("theme", region, F.row_number().over(w).cast("int").alias("rank"), "score")


def theme_score_trend(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Month-over-month change of each theme's score.

    The previous month is the calendar month before (a gap month breaks the
    chain), found with ``lag`` over the few monthly rows of each theme.
    """
    monthly = theme_scores_by_month(current, spec)
    w = Window.partitionBy("theme").orderBy("month")
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), -1),
                               "yyyy-MM")
    with_prev = monthly.select(
        "month", "theme", "score",
        F.lag("month").over(w).alias("_pm"), F.lag("score").over(w).alias("_ps"))
    prev = F.when(F.col("_pm") == prev_month, F.col("_ps"))
    return with_prev.select(
        "month", "theme", "score", prev.alias("prev_score"),
        round_half_even(F.col("score") - prev).alias("delta"))


# ---------------------------------------------------------------------------
# other rating reports
# ---------------------------------------------------------------------------

def region_options(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Distinct non-null regions, numbered in code-point order.

    Binary string order is code-point order.  The numbering is distributed
    (range partitions plus per-partition offsets), so no single task holds
    all values.
    """
    region = spec.region_column
    distinct = current.select(region).where(F.col(region).isNotNull()).distinct()
    return number_in_order(distinct, region).select(region, "position")


def nps_standard(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Standard net promoter score per region slice, next to its counts."""
    region = spec.region_column
    v = parse_number(spec.nps_column)
    frame = current.select(region, F.when((v >= 0) & (v <= spec.max_rating), v).alias("_v"))
    aggs = [F.count("_v").alias("n_valid"),
            F.count_if(F.col("_v") >= 9).alias("promoters"),
            F.count_if((F.col("_v") > 6) & (F.col("_v") < 9)).alias("passives"),
            F.count_if(F.col("_v") <= 6).alias("detractors")]
    out = aggregate_by_region_slices(frame, region, [], aggs)
    nps = F.when(F.col("n_valid") > 0,
                 F.lit(100.0) * (F.col("promoters") - F.col("detractors")) / F.col("n_valid"))
    return out.select(region, "n_valid", "promoters", "passives", "detractors", nps.alias("nps"))


def satisfaction_distribution(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Distribution of parsed satisfaction values (null is a value) per region slice."""
    region = spec.region_column
    frame = current.select(region, parse_number(spec.satisfaction_column).alias("sat_value"))
    counts = aggregate_by_region_slices(frame, region, ["sat_value"], [F.count(F.lit(1)).alias("n")])
    # A few dozen values per slice: the slice total is a window over them.
    total = F.sum("n").over(Window.partitionBy(region))
    return counts.select(region, "sat_value", "n", (F.col("n") / total).alias("share"))


def question_driver_correlation(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Pearson correlation of each valid question with satisfaction, per region slice."""
    region = spec.region_column
    qs = spec.questions(current.columns)
    sat = parse_number(spec.satisfaction_column)
    cols = [F.col(region), F.when((sat >= 0) & (sat <= spec.max_rating), sat).alias("_s")]
    cols += [rating_value(spec, q).alias(f"_q{i}") for i, q in enumerate(qs)]
    frame = current.select(*cols)
    aggs = []
    for i, _ in enumerate(qs):
        q = F.col(f"_q{i}")
        pair = q.isNotNull() & F.col("_s").isNotNull() & (q >= 0) & (q <= spec.max_rating)
        aggs += [F.count(q).alias(f"_n{i}"), F.max(q).alias(f"_x{i}"),
                 F.count_if(pair).alias(f"_p{i}"),
                 F.covar_pop(F.when(pair, q), F.when(pair, F.col("_s"))).alias(f"_c{i}"),
                 F.var_pop(F.when(pair, q)).alias(f"_vq{i}"),
                 F.var_pop(F.when(pair, F.col("_s"))).alias(f"_vs{i}")]
    if not aggs:
        return frame.select(region, F.lit(None).cast("string").alias("question"),
                            F.lit(0).cast("long").alias("n_pairs"),
                            F.lit(None).cast("double").alias("correlation")).where(F.lit(False))
    wide = aggregate_by_region_slices(frame, region, [], aggs)
    items = []
    for i, q in enumerate(qs):
        ok = (F.col(f"_p{i}") >= 2) & (F.col(f"_vq{i}") > 0) & (F.col(f"_vs{i}") > 0)
        corr = F.when(ok, F.try_divide(F.col(f"_c{i}"),
                                       F.sqrt(F.col(f"_vq{i}") * F.col(f"_vs{i}"))))
        items.append(F.struct(F.lit(q.name).alias("question"), F.col(f"_p{i}").alias("n_pairs"),
                              corr.alias("correlation"), _valid(i, spec).alias("_valid")))
    return (wide.select(region, F.inline(F.filter(F.array(*items), lambda s: s["_valid"])))
            .select(region, "question", "n_pairs", "correlation"))


def site_league_table(current: DataFrame, sites: DataFrame, spec: SurveySpec,
                      min_answers: int = 20) -> DataFrame:
    """Sites ranked within their listed region by mean satisfaction.

    Only sites with at least ``min_answers`` parsed satisfaction answers are
    ranked.  Responses are aggregated per site before the join.
    """
    sat = parse_number(spec.satisfaction_column)
    per_site = (current.select(F.col(spec.site_column).alias("site_id"), sat.alias("_s"))
                .groupBy("site_id")
                .agg(F.count("_s").alias("n_sat"), F.avg("_s").alias("sat_mean"))
                .where(F.col("n_sat") >= min_answers))
    listed = sites.select("site_id", "region")
    joined = per_site.join(listed, "site_id")
    w = Window.partitionBy("region").orderBy(F.desc("sat_mean"), F.asc("site_id"))
    return joined.select("region", "site_id", F.row_number().over(w).cast("int").alias("position"),
                         "n_sat", "sat_mean")


def approx_question_quantiles(current: DataFrame, spec: SurveySpec,
                              accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentiles of every valid question per region slice.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    answers of a slice are never gathered in one place; its rank error is at
    most ``n / accuracy``.  The answer counts are exact.
    """
    region = spec.region_column
    frame, qs = _input(current, spec, {region: F.col(region)}, headline=False, questions=True)
    aggs = []
    for i, _ in enumerate(qs):
        c = F.col(f"_q{i}")
        aggs += [F.count(c).alias(f"_n{i}"), F.max(c).alias(f"_x{i}"),
                 F.percentile_approx(c, [0.1, 0.5, 0.9], accuracy).alias(f"_p{i}")]
    if not aggs:
        return frame.select(region, F.lit(None).cast("string").alias("question"),
                            F.lit(0).cast("long").alias("n_answers"),
                            *[F.lit(None).cast("double").alias(p) for p in ("p10", "p50", "p90")]
                            ).where(F.lit(False))
    wide = aggregate_by_region_slices(frame, region, [], aggs)
    items = F.array(*[
        F.struct(F.lit(q.name).alias("question"), F.col(f"_n{i}").alias("n_answers"),
                 F.col(f"_p{i}")[0].alias("p10"), F.col(f"_p{i}")[1].alias("p50"),
                 F.col(f"_p{i}")[2].alias("p90"), _valid(i, spec).alias("_valid"))
        for i, q in enumerate(qs)])
    return (wide.select(region, F.inline(F.filter(items, lambda s: s["_valid"])))
            .select(region, "question", "n_answers", "p10", "p50", "p90"))


def question_themes(stats: DataFrame, spec: SurveySpec) -> DataFrame:
    """Question statistics joined to their themes (a question may sit in two).

    The question-to-theme map comes from the configuration, so it is a
    literal array exploded next to each row rather than a join.
    """
    pairs: dict[str, list] = {}
    for t in spec.themes:
        for q in t.questions:
            pairs.setdefault(q.name, []).append(
                F.struct(F.lit(t.name).alias("theme"), F.lit(q.order).alias("question_order")))
    if not pairs:
        return stats.select(*stats.columns, F.lit(None).cast("string").alias("theme"),
                            F.lit(None).cast("int").alias("question_order")).where(F.lit(False))
    mapping = F.create_map(*[x for name, items in pairs.items()
                             for x in (F.lit(name), F.array(*items))])
    region = spec.region_column
    return (stats.select("*", F.inline_outer(F.element_at(mapping, F.col("question"))))
            .select(region, "theme", "question", "question_order", "n_answers", "mean_raw", "mean"))


def site_theme_gap(current: DataFrame, sites: DataFrame, spec: SurveySpec) -> DataFrame:
    """Each site's theme scores next to its listed region's scores, and the gap.

    Site scores and regional scores are both computed per group from the
    responses (no mean of means across groups); the site list only supplies
    each site's region.  Rows exist for sites listed in ``sites`` with
    responses; ``gap`` is null when either score is.
    """
    by_site = theme_score(current, spec, {"site_id": F.col(spec.site_column)})
    by_region = (theme_score(current, spec)
                 .where(F.col(spec.region_column).isNotNull())
                 .select(F.col(spec.region_column).alias("site_region"), "theme",
                         F.col("score").alias("region_score")))
    listed = sites.select("site_id", F.col("region").alias("site_region"))
    return (by_site.join(listed, "site_id")
            .join(by_region, ["site_region", "theme"], "left")
            .select("site_id", "site_region", "theme", F.col("score").alias("site_score"),
                    "region_score",
                    round_half_even(F.col("score") - F.col("region_score")).alias("gap")))
