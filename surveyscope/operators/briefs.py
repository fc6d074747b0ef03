"""A brief for every site's director: where the site lags the network, and what its parents complain about."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.operators.ratings import group_aggregates
from surveyscope.operators.verbatims import explode_themes
from surveyscope.spec import SurveySpec

# Gaps that differ by less than this are equal.
TIE = 1e-9


def _valid_mean(i: int, spec: SurveySpec) -> Column:
    return F.when(F.col(f"_x{i}") <= spec.max_rating, F.col(f"_m{i}"))


def priority_themes(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Responses of every site, and the theme with the lowest ``gap`` between the site and the whole network.

    A theme's gap is the mean difference over the questions that are valid on
    both sides; of equal gaps the first theme by name counts.
    """
    site = spec.site_column
    by_site, questions, _ = group_aggregates(current, spec, {site: F.col(site)})
    overall, _, _ = group_aggregates(current, spec, {})
    # One number per question.
    network = overall.select("n_responses", *(_valid_mean(i, spec) for i in range(len(questions)))).first()[1:]
    place = {q.name: i for i, q in enumerate(questions)}
    gaps = {}
    for theme in sorted(spec.themes, key=lambda t: t.name):
        known = [i for i in (place.get(q.name) for q in theme.questions) if i is not None and network[i] is not None]
        apart = [_valid_mean(i, spec) - network[i] for i in known]
        n = sum((a.isNotNull().cast("int") for a in apart), F.lit(0))
        gaps[theme.name] = F.when(n > 0, sum((F.coalesce(a, F.lit(0.0)) for a in apart), F.lit(0.0)) / n)
    # One row per site and theme, then a list as long as the themes: a wide row's code would be too long to compile.
    rows = by_site.select(site, "n_responses", F.inline(F.array(*(F.struct(F.lit(name).alias("priority_theme"), gap.alias("gap")) for name, gap in gaps.items()))))
    themes = rows.groupBy(site, "n_responses").agg(F.min("gap").alias("_lowest"), F.array_sort(F.collect_list(F.struct("priority_theme", "gap"))).alias("_themes"))
    first = F.get(F.filter("_themes", lambda t: t["gap"] <= F.col("_lowest") + TIE), F.lit(0))
    return themes.select(site, "n_responses", first.alias("_first")).select(site, "n_responses", "_first.priority_theme", F.round("_first.gap", 6).alias("gap"))


def site_briefs(current: DataFrame, verbatims: DataFrame, sites: DataFrame, spec: SurveySpec, k: int = 50) -> DataFrame:
    """One brief per listed site with responses: its priority theme and the ``k`` most relevant complaints about it.

    ``verbatims`` carry the site. Complaints are verbatims with a negative
    sentiment that hold a keyword of the theme; all of them are counted.
    """
    site, rid = spec.site_column, spec.id_column
    briefs = priority_themes(current, spec).join(sites.select(site, "site_name"), site)
    negative = verbatims.where(F.col("sentiment").isin(*spec.polarity_values("negative")))
    told = explode_themes(negative, spec).select(site, F.col("theme").alias("priority_theme"), "relevance", rid, "channel", "text")
    complaints = told.join(briefs.select(site, "priority_theme"), [site, "priority_theme"])
    counts = complaints.groupBy(site).agg(F.count("*").alias("n_complaints"))
    order = Window.partitionBy(site).orderBy(F.desc("relevance"), rid, "channel")
    best = complaints.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .groupBy(site).agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).getField("text").alias("complaints"))
    return briefs.join(counts, site, "left").join(best, site, "left").select(
        site, "site_name", "n_responses", "priority_theme", "gap", F.coalesce("n_complaints", F.lit(0)).cast("long").alias("n_complaints"),
        F.coalesce("complaints", F.array().cast("array<string>")).alias("complaints"))
