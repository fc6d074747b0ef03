"""What moved: monthly satisfaction split into its causes, turning points of sites, drift between two exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyscope.functions.expressions import parse_number
from surveyscope.operators.slices import explode_region_slices
from surveyscope.spec import SurveySpec

# Gains of two splits that differ by less than this are equal.
TIE = 1e-9


def _rated(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Site, day and satisfaction of every response with a satisfaction on the scale."""
    value = parse_number(spec.satisfaction_column)
    day = F.col(spec.submitted_column).cast("date")
    return current.select(spec.site_column, day.alias("day"), value.alias("value")).where(F.col("value").between(0.0, spec.max_rating))


def satisfaction_change_split(current: DataFrame, sites: DataFrame, spec: SurveySpec) -> DataFrame:
    """Each month's change in mean satisfaction, by site region and over all sites (region null).

    ``opinion_change`` is what the sites heard in both months account for by
    their own means, each weighted with the average of its shares of the two
    months' answers. ``mix_change`` is the rest: other sites answered, or the
    same ones in other proportions.

    Responses are summed per site and month first; only these sums are joined
    to the sites and laid next to the sums of the month before.
    """
    site = spec.site_column
    months = _rated(current, spec).groupBy(site, F.trunc("day", "month").alias("month")).agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    listed = months.join(sites.select(site, F.col("region").alias("site_region")), site)
    nothing = [F.lit(0).cast("long"), F.lit(0.0)]
    own, names = [F.col("n"), F.col("total")], ["n0", "total0", "n1", "total1"]
    beside = lambda month, values: F.struct(month.alias("month"), *(v.alias(name) for v, name in zip(values, names)))
    pairs = F.inline(F.array(beside(F.col("month"), nothing + own), beside(F.add_months("month", 1), own + nothing)))
    by_site = listed.select(site, "site_region", pairs).groupBy(site, "site_region", "month").agg(*(F.sum(name).alias(name) for name in names))
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    moved = by_site.withColumn("moved", F.when(both, F.col("total1") / F.col("n1") - F.col("total0") / F.col("n0")).otherwise(0.0))
    sums = explode_region_slices(moved, "site_region").groupBy("site_region", "month").agg(
        *(F.sum(name).alias(name) for name in names), *(F.sum(F.col(n) * F.col("moved")).alias(f"moved_{n}") for n in ("n0", "n1"))).where(both)
    previous, now = F.col("total0") / F.col("n0"), F.col("total1") / F.col("n1")
    opinion = (F.col("moved_n0") / F.col("n0") + F.col("moved_n1") / F.col("n1")) / 2
    return sums.select("site_region", "month", previous.alias("previous_mean"), now.alias("current_mean"),
                       F.round(opinion, 6).alias("opinion_change"), F.round(now - previous - opinion, 6).alias("mix_change"))


def site_turning_points(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """The day that best separates each site's earlier from its later satisfaction answers.

    The best split leaves the least squared deviation within its two sides; of
    equal ones the earliest counts. Sites with answers on one day have none.

    Answers are summed per site and day first, so that a site is never more
    rows than the survey has days, however many answer for it.
    """
    site = spec.site_column
    middle = spec.max_rating / 2
    centred = (F.col("value") - middle) * (F.col("value") - middle)
    days = _rated(current, spec).groupBy(site, "day").agg(
        F.count("*").alias("n"), F.sum("value").alias("total"), F.sum(centred).alias("squares"), F.min("value").alias("low"), F.max("value").alias("high"))
    every_day = Window.partitionBy(site)
    earlier = every_day.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        site, "day", F.sum("n").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("before"),
        *(F.sum(c).over(every_day).alias(c) for c in ("n", "total", "squares")), F.min("low").over(every_day).alias("low"), F.max("high").over(every_day).alias("high"),
    ).where("n_before > 0")
    n_after = F.col("n") - F.col("n_before")
    means = splits.select("*", n_after.alias("n_after"), (F.col("before") / F.col("n_before")).alias("mean_before"),
                          ((F.col("total") - F.col("before")) / n_after).alias("mean_after"))
    # Sums of what exceeds the middle of the scale are small, and exact for the usual ratings.
    over = lambda total, n: F.col(total) - middle * F.col(n)
    apart = F.col("n") * over("before", "n_before") - F.col("n_before") * over("total", "n")
    explained = apart * apart / (F.col("n_before") * F.col("n_after"))
    deviation = F.col("n") * F.col("squares") - over("total", "n") * over("total", "n")
    gains = means.withColumn("gain", explained / F.col("n"))
    share = F.when(F.col("low") == F.col("high"), 0.0).otherwise(F.round(explained / deviation, 6))
    best = gains.withColumn("best", F.max("gain").over(every_day)).where(F.col("gain") >= F.col("best") - TIE)
    columns = ["n_before", "n_after", "mean_before", "mean_after"]
    first = F.min(F.struct(F.col("day").alias("turning_day"), *columns, share.alias("share_explained")))
    return best.groupBy(site).agg(first.alias("split")).select(site, "split.*")


def _as_text(df: DataFrame, column: str) -> Column:
    """A value as text that is equal for equal values only; both zeros are one number."""
    kind = df.schema[column].dataType.typeName()
    value = F.col(f"`{column}`")
    return (value + 0.0 if kind in ("double", "float") else value).cast("string").alias(column)


def export_drift(stored: DataFrame, new: DataFrame, spec: SurveySpec) -> DataFrame:
    """How far the answers of ``new`` responses are from the ``stored`` ones, column by column.

    ``drift`` is the total variation distance between the two distributions of
    a column's values, null included: 0 for equal ones, 1 for disjoint ones,
    null if a side has no responses. ``new_values`` counts values that no
    stored response has. Ids, times and free texts are left out.
    """
    skipped = {spec.id_column, spec.site_column, spec.submitted_column, spec.updated_column, *(c.text_column for c in spec.channels)}
    columns = [c for c in stored.columns if c not in skipped]
    side = lambda df, is_new: df.select(F.lit(is_new).alias("_new"), *(_as_text(df, c) for c in columns))
    values = side(stored, False).unionAll(side(new, True)).unpivot("_new", [f"`{c}`" for c in columns], "column_name", "value")
    counts = values.groupBy("column_name", "value").agg(F.count_if(~F.col("_new")).alias("n0"), F.count_if("_new").alias("n1"))
    # One row per column.
    sizes = counts.groupBy("column_name").agg(F.sum("n0").alias("n_stored"), F.sum("n1").alias("n_new"))
    apart = F.abs(F.try_divide("n0", "n_stored") - F.try_divide("n1", "n_new"))
    fresh = F.count_if((F.col("n0") == 0) & F.col("value").isNotNull())
    drift = counts.join(F.broadcast(sizes), "column_name").groupBy("column_name", "n_stored", "n_new").agg((F.sum(apart) / 2).alias("drift"), fresh.alias("new_values"))
    names = stored.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(drift, "column_name", "left").select("column_name", number("n_stored"), number("n_new"), "drift", number("new_values"))
