"""Free-text reports: verbatims, theme tagging, mentions and sentiment mixes.

A *verbatim* is one non-null free-text answer of one channel.  A text
*matches* a theme when its lower-cased form contains at least one of the
theme's keywords as a plain substring (accents are not folded).  Theme
matching is a set of ``contains`` tests evaluated in generated code on each
row, so tagging a verbatim with all themes needs no join and no shuffle.

Counts per region slice are computed *wide*: one pass over the current
responses sums a flag per (channel, theme, ...) cell with map-side partial
aggregation, then the small result is unpivoted.  Every cell of every slice
exists, zeros included, without joining against a grid of themes.

Reports that need no text in their result can start from the raw export
(``versions=True``): each row's texts are first reduced to flags, packed into
integers, and only those few bytes are shuffled to pick the current version.

When several reports are made of the same responses, ``with_relevances`` matches
their texts with the themes once; the reports then read the relevances it adds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyscope.functions.expressions import (
    fold,
    folded,
    lower_text,
    theme_candidates,
    month_of,
    parse_number,
    sql_name,
    sql_string,
    theme_match,
    theme_match_sql,
)
from surveyscope.operators.responses import current_responses, spread
from surveyscope.operators.slices import aggregate_by_region_slices
from surveyscope.spec import SurveySpec

BLANK_PATTERN = r"^\s*$"


def is_blank(text: Column) -> Column:
    """True for texts holding only Unicode white space, or nothing."""
    return F.coalesce(text, F.lit("")).rlike("(?U)" + BLANK_PATTERN)


# ---------------------------------------------------------------------------
# long verbatims
# ---------------------------------------------------------------------------

def verbatims_long(current: DataFrame, spec: SurveySpec,
                   extra: Sequence[str] = (), keep_null_text: bool = False) -> DataFrame:
    """One row per (response, channel) with non-null text.

    Columns: ``response_id, region, channel, text, sentiment`` plus ``extra``
    columns of the response.
    """
    items = F.array(*[
        F.struct(F.lit(c.name).alias("channel"),
                 F.col(f"`{c.text_column}`").cast("string").alias("text"),
                 F.col(f"`{c.sentiment_column}`").cast("string").alias("sentiment"))
        for c in spec.channels])
    out = current.select(spec.id_column, spec.region_column, *extra, F.inline(items))
    if not keep_null_text:
        out = out.where(F.col("text").isNotNull())
    return out.select(spec.id_column, spec.region_column, "channel", "text", "sentiment", *extra)


def explode_themes(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per (verbatim, matched theme) with ``theme`` and ``relevance``.

    The lower-cased text is computed once per row; the per-theme relevance
    sums are plain code-generated expressions, exploded and filtered.  The
    outer explode keeps the optimizer from inferring a ``size(...) > 0``
    filter that would evaluate every keyword test a second time.  The rows of
    ``scored_verbatims`` bring their relevances along and hold no text.
    """
    if "_tc" in verbatims.columns:
        rows = verbatims.withColumn("_tc", F.explode_outer("_tc"))
    else:
        lowered = verbatims.withColumn("_lt", lower_text("text"))
        rows = lowered.withColumn("_tc", F.explode_outer(theme_candidates("_lt", spec))).drop("_lt")
    return (rows.where(F.col("_tc.relevance") > 0)
            .withColumn("theme", F.col("_tc.theme"))
            .withColumn("relevance", F.col("_tc.relevance").cast("int"))
            .drop("_tc"))


def theme_tagging(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """One row per (response, channel, theme) the text matches."""
    return explode_themes(verbatims, spec).select(spec.id_column, "channel", "theme",
                                                  spec.region_column)


def keyword_relevance(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Number of the theme's distinct keywords in the text, per matched theme."""
    return explode_themes(verbatims, spec).select(spec.id_column, "channel", "theme", "relevance")


def untagged_verbatims(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Non-blank verbatims that match no theme."""
    lowered = verbatims.withColumn("_lt", lower_text("text"))
    any_theme = F.expr(" OR ".join(["false"] + [theme_match_sql("_lt", t) for t in spec.themes]))
    return (lowered.where(~is_blank(F.col("text")) & ~any_theme)
            .select(spec.id_column, "channel", spec.region_column, "text", "sentiment"))


def _label_maps(spec: SurveySpec) -> tuple[Column, Column, Column]:
    labels, polarity, order = [], [], []
    for s in spec.sentiments:
        labels += [F.lit(s.value), F.lit(s.display_label)]
        polarity += [F.lit(s.value), F.lit(s.polarity)]
        order += [F.lit(s.value), F.lit(s.sort_order)]
    empty = F.create_map().cast("map<string,string>")
    return ((F.create_map(*labels) if labels else empty),
            (F.create_map(*polarity) if polarity else empty),
            (F.create_map(*order) if order else F.create_map().cast("map<string,int>")))


def display_label(sentiment: Column, spec: SurveySpec) -> Column:
    """Display label of a sentiment: the scale's label, the raw value, or ''."""
    labels, _, _ = _label_maps(spec)
    return F.when(sentiment.isNull(), F.lit("")).otherwise(
        F.coalesce(F.try_element_at(labels, sentiment), sentiment))


def polarity(sentiment: Column, spec: SurveySpec) -> Column:
    """Polarity class of a sentiment; unknown and null values are neutral."""
    _, pol, _ = _label_maps(spec)
    return F.when(sentiment.isNull(), F.lit("neutral")).otherwise(
        F.coalesce(F.try_element_at(pol, sentiment), F.lit("neutral")))


def verbatim_labels(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    s = F.col("sentiment")
    return verbatims.select(spec.id_column, "channel", "sentiment",
                            display_label(s, spec).alias("display_label"),
                            polarity(s, spec).alias("polarity"))


def verbatim_slice(verbatims: DataFrame, spec: SurveySpec, theme: str | None,
                   channel: str | None, region: str | None,
                   sentiment_label: str | None, region_absent: bool = False,
                   sentiment_absent: bool = False) -> DataFrame:
    """The verbatims of one dashboard slice.

    An unknown theme or sentiment label removes that filter, as does the
    region ``'all'`` (or ``None``) and a region or sentiment column that was
    absent from the source table.  An unknown channel falls back to the first
    configured channel.
    """
    ch = spec.channel(channel) if channel else None
    ch = ch or spec.channels[0]
    out = verbatims.where(F.col("channel") == F.lit(ch.name))
    if region not in (None, "all") and not region_absent:
        out = out.where(F.col(spec.region_column) == F.lit(region))
    t = spec.theme(theme) if theme else None
    if t is not None:
        out = out.where(theme_match(lower_text("text"), t))
    s = spec.sentiment_by_label(sentiment_label) if sentiment_label else None
    if s is not None and not sentiment_absent:
        out = out.where(F.col("sentiment") == F.lit(s.value))
    return out.select(spec.id_column, spec.region_column, "text", "sentiment")


def sentiment_options(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Per channel, the known sentiments occurring in it, in scale order."""
    labels, _, order = _label_maps(spec)
    known = F.array(*[F.lit(s.value) for s in spec.sentiments]) if spec.sentiments \
        else F.array().cast("array<string>")
    items = F.array(*[F.struct(F.lit(c.name).alias("channel"),
                               F.col(f"`{c.sentiment_column}`").cast("string").alias("sentiment"))
                      for c in spec.channels])
    present = (current.select(F.inline(items))
               .where(F.array_contains(known, F.col("sentiment")))
               .distinct())
    return present.select("channel", "sentiment",
                          F.element_at(labels, F.col("sentiment")).alias("display_label"),
                          F.element_at(order, F.col("sentiment")).cast("int").alias("sort_order"))


# ---------------------------------------------------------------------------
# wide per-slice counts
# ---------------------------------------------------------------------------

FLAGS_PER_LONG = 62


def keyword_counts(lowered: pa.Array, keywords: Sequence[str]) -> np.ndarray:
    """How many of the keywords each lower-cased text contains.

    One pass finds the texts with any of them; only those are searched for
    either half of the keywords, and so on down to single ones.
    """
    counts = np.zeros(len(lowered), np.int32)
    if len(lowered) and keywords:
        hit = np.flatnonzero(pc.match_substring_regex(lowered, "|".join(map(re.escape, keywords))).to_numpy(zero_copy_only=False))
        half = len(keywords) // 2
        if half:
            some = lowered.take(pa.array(hit))
            counts[hit] = keyword_counts(some, keywords[:half]) + keyword_counts(some, keywords[half:])
        else:
            counts[hit] = 1
    return counts


def _relevance(channel: int, theme: int) -> str:
    return f"_relevance{channel}_{theme}"


def with_relevances(responses: DataFrame, spec: SurveySpec) -> DataFrame:
    """``responses`` with the relevance of each channel's text to each theme, 0 where it does not match."""
    if not spec.channels or not spec.themes:
        return responses
    names = [_relevance(ci, ti) for ci in range(len(spec.channels)) for ti in range(len(spec.themes))]
    themes = [t.keywords for t in spec.themes]

    @F.arrow_udf(f"struct<{', '.join(f'{n}: int' for n in names)}>")
    def run(*texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(keyword_counts(text, keywords)) for text in texts for keywords in themes], names)

    found = run(*(lower_text(F.col(f"`{c.text_column}`")) for c in spec.channels))
    return responses.select("*", found.alias("_found")).select(*(f"`{c}`" for c in responses.columns), "_found.*")


def has_relevances(responses: DataFrame) -> bool:
    return _relevance(0, 0) in responses.columns


def _matches(responses: DataFrame, spec: SurveySpec, channel: int, theme: int) -> str:
    """SQL for ``_text_flags``: the channel's text matches the theme."""
    return f"{_relevance(channel, theme)} > 0" if has_relevances(responses) else _any_keyword(f"_lt{channel}", spec.themes[theme].keywords)


def _any_keyword(lowered: str, keywords: Sequence[str]) -> str:
    """SQL: the text contains one of the keywords, as a loop over them.

    Hundreds of separate tests in one generated method are more than the JVM
    compiles, so each row would run in its bytecode interpreter.
    """
    return f"exists(array({', '.join(map(sql_string, keywords))}), k -> contains({lowered}, k))" if keywords else "false"


def _reduced(df: DataFrame, kept: Sequence[str], computed: dict[str, str]) -> DataFrame:
    """The ``kept`` columns and the ``computed`` SQL expressions of every row.

    The outer ``inline`` of one struct keeps the optimizer from moving the
    expressions into a later aggregation, which would then sort whole texts.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in computed.items())
    return df.selectExpr(*map(sql_name, dict.fromkeys(kept)), *([f"inline_outer(array(named_struct({fields})))"] if computed else []))


def _text_flags(responses: DataFrame, spec: SurveySpec, keys: dict[str, Column], flags: dict[str, str],
                versions: bool, with_folded: bool = False) -> tuple[DataFrame, dict[str, str]]:
    """The keys and flags of every current response, and the SQL test of each flag.

    ``flags`` maps names to SQL conditions over each channel's text ``_t0``,
    ``_t1``..., its lower-cased form ``_lt0``... and its sentiment ``_s0``...,
    and with ``with_folded`` its form without accents ``_ft0``...
    They are packed into long columns before the current version is picked.
    """
    ids = [spec.id_column, spec.updated_column] if versions else []
    cols = [F.col(c) for c in ids] + [e.alias(n) for n, e in keys.items() if n not in ids]
    if versions:
        responses = spread(responses, spec.id_column)
    for ci, c in enumerate(spec.channels):
        cols.append(F.col(f"`{c.text_column}`").cast("string").alias(f"_t{ci}"))
        cols.append(lower_text(F.col(f"`{c.text_column}`")).alias(f"_lt{ci}"))
        cols.append(F.col(f"`{c.sentiment_column}`").cast("string").alias(f"_s{ci}"))
        if with_folded:
            cols.append(folded(lower_text(F.col(f"`{c.text_column}`"))).alias(f"_ft{ci}"))
        if has_relevances(responses):
            cols += [F.col(_relevance(ci, ti)) for ti in range(len(spec.themes))]
    packed, tests = [[] for _ in range(0, len(flags), FLAGS_PER_LONG)], {}
    for i, (name, condition) in enumerate(flags.items()):
        word, bit = divmod(i, FLAGS_PER_LONG)
        packed[word].append(f"if({condition}, {1 << bit}L, 0L)")
        tests[name] = f"((_w{word} & {1 << bit}L) <> 0L)"
    rows = _reduced(responses.select(*cols), [*ids, *keys], {f"_w{w}": " | ".join(bits) for w, bits in enumerate(packed)})
    return (current_responses(rows, spec) if versions else rows), tests


def scored_verbatims(raw: DataFrame, spec: SurveySpec) -> DataFrame:
    """The verbatims of the current responses with their theme relevances in place of their text.

    Takes the raw export: a row's texts are reduced to one bit per channel and
    keyword before the current version is picked. Current responses that have
    their relevances already are taken as they are.
    """
    if has_relevances(raw):
        return relevant_verbatims(raw, spec)
    keywords = spec.keywords()
    flags = {f"_g{ci}": f"_t{ci} IS NOT NULL" for ci in range(len(spec.channels))}
    flags |= {f"_k{ci}_{ki}": _any_keyword(f"_lt{ci}", [kw])
              for ci in range(len(spec.channels)) for ki, kw in enumerate(keywords)}
    keys = {spec.region_column: F.col(spec.region_column)}
    keys |= {f"_sent{ci}": F.col(f"`{c.sentiment_column}`").cast("string") for ci, c in enumerate(spec.channels)}
    rows, has = _text_flags(raw, spec, keys, flags, versions=True)
    index = {kw: i for i, kw in enumerate(keywords)}
    cells = []
    for ci, c in enumerate(spec.channels):
        scores = ", ".join(
            f"named_struct('theme', {sql_string(t.name)}, 'relevance', "
            + (" + ".join(f"CAST({has[f'_k{ci}_{index[kw]}']} AS INT)" for kw in t.keywords) or "0") + ")"
            for t in spec.themes)
        cells.append(f"named_struct('channel', {sql_string(c.name)}, 'sentiment', _sent{ci}, '_given', {has[f'_g{ci}']}, "
                     f"'_tc', CAST(array({scores}) AS ARRAY<STRUCT<theme: STRING, relevance: INT>>))")
    return (rows.select(spec.id_column, spec.region_column, _cells(cells))
            .where("_given").drop("_given"))


def relevant_verbatims(responses: DataFrame, spec: SurveySpec, with_text: bool = False) -> DataFrame:
    """The verbatims of responses from ``with_relevances``, with their theme relevances, and their text only if asked for."""
    cells = []
    for ci, c in enumerate(spec.channels):
        scores = ", ".join(f"named_struct('theme', {sql_string(t.name)}, 'relevance', {_relevance(ci, ti)})" for ti, t in enumerate(spec.themes))
        text = f"CAST({sql_name(c.text_column)} AS STRING)"
        cells.append(f"named_struct('channel', {sql_string(c.name)}, 'sentiment', CAST({sql_name(c.sentiment_column)} AS STRING), "
                     f"'_given', {text} IS NOT NULL, '_tc', CAST(array({scores}) AS ARRAY<STRUCT<theme: STRING, relevance: INT>>)" + f", 'text', {text}" * with_text + ")")
    return responses.select(spec.id_column, spec.region_column, _cells(cells)).where("_given").drop("_given")


def _grouped(frame: DataFrame, spec: SurveySpec, keys: list[str] | None,
             aggs: list[Column]) -> tuple[DataFrame, list[str]]:
    """The counts ``aggs`` per group, or per region slice without ``keys``."""
    if keys is None:
        region = spec.region_column
        # Each row is counted once, for its region; the slices add up regions.
        regions = frame.groupBy(region).agg(*aggs)
        sums = [F.sum(f"`{c}`").alias(c) for c in regions.columns if c != region]
        return aggregate_by_region_slices(regions, region, [], sums), [region]
    return frame.groupBy(*keys).agg(*aggs), list(keys)


def _keys(spec: SurveySpec, keys: dict[str, Column] | None) -> dict[str, Column]:
    return {spec.region_column: F.col(spec.region_column)} if keys is None else keys


def _cells(items: list[str]) -> Column:
    """``inline`` over an array of named structs given as SQL text."""
    return F.expr("inline(array(" + ", ".join(items) + "))")


def _count_if(cond_sql: str, name: str) -> Column:
    return F.expr(f"count_if({cond_sql}) AS {sql_name(name)}")


def theme_mentions(current: DataFrame, spec: SurveySpec,
                   keys: dict[str, Column] | None = None,
                   with_text_counts: bool = False, versions: bool = False, fold_accents: bool = False) -> DataFrame:
    """Responses whose channel text mentions each theme, per group.

    ``keys`` defaults to the region slices.  With ``with_text_counts`` each
    cell also counts the group's responses with non-blank channel text.
    With ``versions`` the rows are the raw export. With ``fold_accents`` each
    cell also has ``folded_mentions``, where accents do not matter.
    """
    flags = {}
    for ci, _ in enumerate(spec.channels):
        for ti, t in enumerate(spec.themes):
            flags[f"_m{ci}_{ti}"] = _matches(current, spec, ci, ti)
            if fold_accents:
                flags[f"_f{ci}_{ti}"] = _any_keyword(f"_ft{ci}", [fold(k.lower()) for k in t.keywords])
        if with_text_counts:
            flags[f"_nt{ci}"] = f"_t{ci} IS NOT NULL AND NOT _t{ci} RLIKE {sql_string('(?U)' + BLANK_PATTERN)}"
    rows, has = _text_flags(current, spec, _keys(spec, keys), flags, versions, fold_accents)
    wide, names = _grouped(rows, spec, keys and list(keys), [_count_if(test, name) for name, test in has.items()])
    cells = []
    for ci, c in enumerate(spec.channels):
        for ti, t in enumerate(spec.themes):
            extra = f", 'n_texts', _nt{ci}" if with_text_counts else ""
            extra += f", 'folded_mentions', _f{ci}_{ti}" if fold_accents else ""
            cells.append(f"named_struct('theme', {sql_string(t.name)}, 'channel', {sql_string(c.name)}, "
                         f"'mentions', _m{ci}_{ti}{extra})")
    out_cols = ["theme", "channel", "mentions"] + ["n_texts"] * with_text_counts + ["folded_mentions"] * fold_accents
    return wide.select(*names, _cells(cells)).select(*names, *out_cols)


def _in_list(values: list[str]) -> str:
    return "(" + ", ".join(sql_string(v) for v in values) + ")"


def sentiment_shares(current: DataFrame, spec: SurveySpec, versions: bool = False) -> DataFrame:
    """Whole-number positive, negative and mixed shares per slice, channel and theme."""
    groups = {p: spec.polarity_values(p) for p in ("positive", "negative", "mixed")}
    flags, aggs = {}, []
    for ci, _ in enumerate(spec.channels):
        flags[f"_l{ci}"] = f"_s{ci} IS NOT NULL"
        for p, values in groups.items():
            flags[f"_{p}{ci}"] = f"_s{ci} IN {_in_list(values)}" if values else "false"
        for ti, _ in enumerate(spec.themes):
            flags[f"_f{ci}_{ti}"] = _matches(current, spec, ci, ti)
    rows, has = _text_flags(current, spec, _keys(spec, None), flags, versions)
    for ci, _ in enumerate(spec.channels):
        for ti, _ in enumerate(spec.themes):
            for kind in ("l", *groups):
                aggs.append(_count_if(f"{has[f'_f{ci}_{ti}']} AND {has[f'_{kind}{ci}']}", f"_{kind}{ci}_{ti}"))
    wide, names = _grouped(rows, spec, None, aggs)

    def pct(n: str, total: str) -> str:
        return f"CAST(CASE WHEN {total} > 0 THEN rint(({n} / {total}) * 100.0) ELSE 0 END AS INT)"

    cells = []
    for ci, c in enumerate(spec.channels):
        for ti, t in enumerate(spec.themes):
            total = f"_l{ci}_{ti}"
            cells.append(
                f"named_struct('channel', {sql_string(c.name)}, 'theme', {sql_string(t.name)}, "
                f"'n_labelled', {total}, "
                f"'positive_pct', {pct(f'_positive{ci}_{ti}', total)}, "
                f"'negative_pct', {pct(f'_negative{ci}_{ti}', total)}, "
                f"'mixed_pct', {pct(f'_mixed{ci}_{ti}', total)})")
    return (wide.select(*names, _cells(cells))
            .select(*names, "channel", "theme", "n_labelled", "positive_pct", "negative_pct",
                    "mixed_pct"))


def slice_report(current: DataFrame, spec: SurveySpec, versions: bool = False) -> DataFrame:
    """Verbatim count of every verbatim slice, zero slices and roll-ups included."""
    options = [None] + [s.value for s in spec.sentiments]
    flags, aggs = {}, []
    for ci, _ in enumerate(spec.channels):
        for oi, opt in enumerate(options):
            flags[f"_o{ci}_{oi}"] = f"_t{ci} IS NOT NULL" + ("" if opt is None else f" AND _s{ci} = {sql_string(opt)}")
        for ti, _ in enumerate(spec.themes):
            flags[f"_f{ci}_{ti}"] = _matches(current, spec, ci, ti)
    rows, has = _text_flags(current, spec, _keys(spec, None), flags, versions)
    for ci, _ in enumerate(spec.channels):
        for ti, _ in enumerate(spec.themes):
            for oi, _ in enumerate(options):
                aggs.append(_count_if(f"{has[f'_f{ci}_{ti}']} AND {has[f'_o{ci}_{oi}']}", f"_n{ci}_{ti}_{oi}"))
    wide, names = _grouped(rows, spec, None, aggs)
    cells = []
    for ci, c in enumerate(spec.channels):
        for ti, t in enumerate(spec.themes):
            for oi, opt in enumerate(options):
                value = "CAST(NULL AS STRING)" if opt is None else sql_string(opt)
                cells.append(f"named_struct('channel', {sql_string(c.name)}, 'theme', {sql_string(t.name)}, "
                             f"'sentiment', {value}, 'n_verbatims', _n{ci}_{ti}_{oi})")
    return (wide.select(*names, _cells(cells))
            .select(*names, "channel", "theme", "sentiment", "n_verbatims"))


def keyword_hits(current: DataFrame, spec: SurveySpec,
                 keys: dict[str, Column] | None = None, versions: bool = False) -> DataFrame:
    """Verbatims hit by each keyword of each theme, per group (region slices by default) and channel."""
    keywords = spec.keywords()
    flags = {f"_h{ci}_{ki}": _any_keyword(f"_lt{ci}", [kw])
             for ci in range(len(spec.channels)) for ki, kw in enumerate(keywords)}
    rows, has = _text_flags(current, spec, _keys(spec, keys), flags, versions)
    wide, names = _grouped(rows, spec, keys and list(keys), [_count_if(test, name) for name, test in has.items()])
    index = {kw: i for i, kw in enumerate(keywords)}
    cells = [f"named_struct('channel', {sql_string(c.name)}, 'theme', {sql_string(t.name)}, "
             f"'keyword', {sql_string(kw)}, 'hits', _h{ci}_{index[kw]})"
             for ci, c in enumerate(spec.channels) for t in spec.themes for kw in t.keywords]
    if not cells:
        return wide.select(*names, F.lit(None).cast("string").alias("channel"),
                           F.lit(None).cast("string").alias("theme"),
                           F.lit(None).cast("string").alias("keyword"),
                           F.lit(0).cast("long").alias("hits")).where(F.lit(False))
    return (wide.select(*names, _cells(cells))
            .select(*names, "channel", "theme", "keyword", "hits"))


def keyword_hits_by_month(current: DataFrame, spec: SurveySpec, versions: bool = False) -> DataFrame:
    """Keyword hits per calendar month of submission and channel, zeros included."""
    return keyword_hits(current, spec, {"month": month_of(spec.submitted_column)}, versions)


def theme_cooccurrence(current: DataFrame, spec: SurveySpec, versions: bool = False) -> DataFrame:
    """Verbatims matching both themes of every theme pair, per slice and channel."""
    region = spec.region_column
    themes = sorted(spec.themes, key=lambda t: t.name)
    pairs = [(a, b) for a in range(len(themes)) for b in range(a + 1, len(themes))]
    if not pairs:
        return current.select(region, F.lit(None).cast("string").alias("channel"),
                            F.lit(None).cast("string").alias("theme_a"),
                            F.lit(None).cast("string").alias("theme_b"),
                            F.lit(0).cast("long").alias("n_both")).where(F.lit(False))
    flags = {f"_f{ci}_{ti}": _any_keyword(f"_lt{ci}", t.keywords)
             for ci in range(len(spec.channels)) for ti, t in enumerate(themes)}
    rows, has = _text_flags(current, spec, _keys(spec, None), flags, versions)
    aggs = [_count_if(f"{has[f'_f{ci}_{a}']} AND {has[f'_f{ci}_{b}']}", f"_c{ci}_{a}_{b}")
            for ci in range(len(spec.channels)) for a, b in pairs]
    wide, names = _grouped(rows, spec, None, aggs)
    cells = [f"named_struct('channel', {sql_string(c.name)}, 'theme_a', {sql_string(themes[a].name)}, "
             f"'theme_b', {sql_string(themes[b].name)}, 'n_both', _c{ci}_{a}_{b})"
             for ci, c in enumerate(spec.channels) for a, b in pairs]
    return (wide.select(*names, _cells(cells))
            .select(*names, "channel", "theme_a", "theme_b", "n_both"))


def theme_mentions_by_site(current: DataFrame, spec: SurveySpec, versions: bool = False) -> DataFrame:
    return theme_mentions(current, spec, {"site_id": F.col(spec.site_column)}, versions=versions)


def theme_mentions_by_month(current: DataFrame, spec: SurveySpec, versions: bool = False) -> DataFrame:
    return theme_mentions(current, spec, {"month": month_of(spec.submitted_column)},
                          with_text_counts=True, versions=versions)


# ---------------------------------------------------------------------------
# long per-slice counts
# ---------------------------------------------------------------------------

def sentiment_counts(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Raw sentiment values among each (slice, channel, theme)'s verbatims."""
    rows = explode_themes(verbatims.where(F.col("sentiment").isNotNull()), spec)
    return (aggregate_by_region_slices(rows, spec.region_column, ["channel", "theme", "sentiment"],
                                       [F.count(F.lit(1)).alias("n")])
            .select(spec.region_column, "channel", "theme", "sentiment", "n"))


def text_length_stats(raw: DataFrame, spec: SurveySpec) -> DataFrame:
    """Answer counts, blank answers, mean and longest length per slice and channel.

    Takes the raw export; texts are measured before the current version is picked.
    """
    blank, sizes, cells = sql_string("(?U)" + BLANK_PATTERN), {}, []
    for ci, c in enumerate(spec.channels):
        text = f"CAST({sql_name(c.text_column)} AS STRING)"
        sizes |= {f"_len{ci}": f"char_length({text})", f"_blank{ci}": f"{text} RLIKE {blank}"}
        cells.append(f"named_struct('channel', {sql_string(c.name)}, '_len', _len{ci}, '_blank', _blank{ci})")
    rows = current_responses(_reduced(raw, [spec.id_column, spec.updated_column, spec.region_column], sizes), spec)
    frame = rows.select(spec.region_column, _cells(cells)).where("_len IS NOT NULL")
    aggs = [F.count(F.lit(1)).alias("n_texts"), F.count_if("_blank").alias("n_blank"),
            F.avg("_len").alias("mean_chars"), F.max("_len").cast("int").alias("max_chars")]
    return (aggregate_by_region_slices(frame, spec.region_column, ["channel"], aggs)
            .select(spec.region_column, "channel", "n_texts", "n_blank", "mean_chars", "max_chars"))


def normalized_text(text: Column) -> Column:
    """Lower-cased text with white-space runs collapsed and ends trimmed."""
    collapsed = F.regexp_replace(F.lower(text), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def duplicate_verbatims(verbatims: DataFrame, spec: SurveySpec) -> DataFrame:
    """Normalised texts given by at least two distinct responses, any channels.

    A single aggregation on the normalised text, partial on the map side, so
    a templated answer repeated by a third of all respondents still spreads
    its work over every map task.
    """
    rid = spec.id_column
    norm = verbatims.select(rid, normalized_text(F.col("text")).alias("norm_text")) \
        .where(F.col("norm_text") != "")
    per_response = norm.groupBy("norm_text", rid).agg(F.count(F.lit(1)).alias("_n"))
    out = per_response.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("n_responses"), F.sum("_n").alias("n_verbatims"),
        F.min(rid).alias("first_response_id"))
    return out.where(F.col("n_responses") >= 2)


def site_negative_share(verbatims: DataFrame, spec: SurveySpec, site: str = "site_id") -> DataFrame:
    """Share of labelled verbatims that are negative, per site and channel."""
    negative = spec.polarity_values("negative")
    labelled = verbatims.where(F.col("sentiment").isNotNull())
    out = labelled.groupBy(site, "channel").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count_if(F.col("sentiment").isin(*negative) if negative else F.lit(False))
        .alias("n_negative"))
    return out.select(site, "channel", "n_labelled", "n_negative",
                      (F.col("n_negative") / F.col("n_labelled")).alias("negative_share"))


def sentiment_rating_profile(current: DataFrame, spec: SurveySpec) -> DataFrame:
    """Mean satisfaction and recommendation per channel and raw sentiment value."""
    base = current.select(
        *[F.col(f"`{c}`") for c in dict.fromkeys(
            [spec.id_column, spec.region_column]
            + [x for ch in spec.channels for x in (ch.text_column, ch.sentiment_column)])],
        parse_number(spec.satisfaction_column).alias("_sat"),
        parse_number(spec.nps_column).alias("_nps"))
    v = verbatims_long(base, spec, extra=["_sat", "_nps"])
    return v.groupBy("channel", "sentiment").agg(
        F.count(F.lit(1)).alias("n_verbatims"), F.avg("_sat").alias("sat_mean"),
        F.avg("_nps").alias("nps_mean"))
