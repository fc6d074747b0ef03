"""Column expressions for parsing, matching, tokenising, rounding and labels.

Everything here builds Catalyst expressions from ``pyspark.sql.functions`` so
it runs inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveyscope.spec import SurveySpec, Theme

# A rating written as text: optional sign, digits with at most one '.', at
# least one digit, then an optional exponent.  Leading and trailing spaces and
# tabs are ignored; anything else (',' decimals, '_', words, 'NaN', 'inf') is
# not a number.  \z, unlike $, does not overlook a final line break.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A word is a maximal run of Unicode letters, Unicode digits and '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A content word consists only of the letters a to z, at least four of them.
CONTENT_WORD_PATTERN = r"^[a-z]{4,}$"

# Printed in place of a missing headline figure, and of a missing theme score.
MISSING_FIGURE = "—"
UNMEASURED_TEXT = "Non mesure"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Parse a rating typed as text into a double; unparseable text gives null.

    Numeric input columns pass through as doubles (NaN becomes null).
    """
    c = _col(c)
    trimmed = F.trim(c.cast("string"), F.lit(" \t"))
    parsed = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
    return F.nanvl(parsed, F.lit(None).cast("double"))


def likert_score(c: Column | str, spec: SurveySpec) -> Column:
    """Score of an agreement label by exact match; any other value gives null."""
    c = _col(c)
    if not spec.likert:
        return F.lit(None).cast("int")
    pairs = []
    for label, score in spec.likert:
        pairs += [F.lit(label), F.lit(int(score))]
    return F.when(c.isNotNull(), F.try_element_at(F.create_map(*pairs), c)).cast("int")


def lower_text(c: Column | str) -> Column:
    """Lower-cased text (Unicode), with null read as the empty string."""
    return F.lower(F.coalesce(_col(c).cast("string"), F.lit("")))


@lru_cache(1)
def accented_letters() -> tuple[str, str]:
    """All characters that are one other character with marks on it, and those other characters."""
    pairs = []
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        parts = unicodedata.decomposition(c)
        if parts and not parts.startswith("<"):
            plain = fold(c)
            if len(plain) == 1 and plain != c:
                pairs.append((c, plain))
    return "".join(c for c, _ in pairs), "".join(p for _, p in pairs)


def fold(text: str) -> str:
    """``text`` canonically decomposed, without nonspacing marks."""
    return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def folded(lowered: Column | str) -> Column:
    """Lower-cased text with its accents folded: 'sécurité' gives 'securite', however the accents are encoded.

    Ligatures and composed Hangul syllables stay as they are.
    """
    accented, plain = accented_letters()
    return F.regexp_replace(F.translate(_col(lowered), accented, plain), r"\p{Mn}+", "")


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def contains_keyword(lowered: Column, keyword: str) -> Column:
    """Plain substring test of one keyword in already lower-cased text."""
    return lowered.contains(F.lit(keyword))


# Large generated expressions (a test per keyword, per theme, per channel) are
# written as SQL text and parsed once on the JVM side, instead of being built
# node by node through the Python-to-JVM bridge.

def keyword_sql(lowered: str, keyword: str) -> str:
    return f"contains({sql_name(lowered)}, {sql_string(keyword)})"


def theme_match_sql(lowered: str, theme: Theme) -> str:
    """SQL: the lower-cased text column contains at least one keyword of the theme."""
    if not theme.keywords:
        return "false"
    return "(" + " OR ".join(keyword_sql(lowered, k) for k in theme.keywords) + ")"


def theme_relevance_sql(lowered: str, theme: Theme) -> str:
    """SQL: number of the theme's distinct keywords contained in the text."""
    if not theme.keywords:
        return "0"
    return "(" + " + ".join(f"CAST({keyword_sql(lowered, k)} AS INT)" for k in theme.keywords) + ")"


def theme_match(lowered: Column | str, theme: Theme) -> Column:
    """True when the lower-cased text contains at least one keyword of the theme.

    ``lowered`` is a column of lower-cased text, or the name of one.
    """
    if isinstance(lowered, str):
        return F.expr(theme_match_sql(lowered, theme))
    if not theme.keywords:
        return F.lit(False)
    cond = None
    for kw in theme.keywords:
        test = contains_keyword(lowered, kw)
        cond = test if cond is None else (cond | test)
    return cond


def theme_relevance(lowered: Column | str, theme: Theme) -> Column:
    """Number of the theme's distinct keywords present in the text."""
    if isinstance(lowered, str):
        return F.expr(theme_relevance_sql(lowered, theme))
    if not theme.keywords:
        return F.lit(0)
    total = None
    for kw in theme.keywords:
        hit = contains_keyword(lowered, kw).cast("int")
        total = hit if total is None else total + hit
    return total


def theme_candidates(lowered: str, spec: SurveySpec) -> Column:
    """Array of ``struct(theme, relevance)`` for every theme, matched or not.

    ``lowered`` names a column of lower-cased text.  Explode the array and
    keep ``relevance > 0`` to get the matched themes; there is no lambda
    function, so the whole expression is code-generated.
    """
    if not spec.themes:
        return F.array().cast("array<struct<theme:string,relevance:int>>")
    items = ", ".join(
        f"named_struct('theme', {sql_string(t.name)}, 'relevance', {theme_relevance_sql(lowered, t)})"
        for t in spec.themes)
    return F.expr(f"array({items})")


def theme_marks(lowered: str, spec: SurveySpec) -> Column:
    """One character per theme, '1' where the text matches it: a short grouping key."""
    marks = ", ".join(f"if({theme_match_sql(lowered, t)}, '1', '0')" for t in spec.themes)
    return F.expr(f"concat({marks})") if marks else F.lit("")


def marked_themes(marks: str, spec: SurveySpec) -> Column:
    """Array holding each marked theme's name and null for the others."""
    items = ", ".join(f"CASE WHEN substring({marks}, {i}, 1) = '1' THEN {sql_string(t.name)} END"
                      for i, t in enumerate(spec.themes, 1))
    return F.expr(f"CAST(array({items}) AS ARRAY<STRING>)")


def word_tokens(c: Column | str) -> Column:
    """All words of the lower-cased text, in order (positions count from 1)."""
    return F.regexp_extract_all(lower_text(c), F.lit(WORD_PATTERN), 0)


def round_half_even(x: Column, decimals: int = 1) -> Column:
    """Round the binary value of ``x * 10**decimals`` half to even."""
    if decimals == 0:
        return F.rint(x)
    scale = float(10 ** decimals)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def band(score: Column, spec: SurveySpec) -> Column:
    """Performance band of a rounded score: unmeasured, high, medium or low."""
    return (F.when(score.isNull(), F.lit("unmeasured"))
            .when(score >= F.lit(spec.high_band), F.lit("high"))
            .when(score >= F.lit(spec.medium_band), F.lit("medium"))
            .otherwise(F.lit("low")))


def short_label(name: Column | str, width: int = 45) -> Column:
    """The name, or its first ``width`` characters followed by '...' when longer."""
    name = _col(name)
    return F.when(F.char_length(name) > width,
                  F.concat(F.substring(name, 1, width), F.lit("..."))).otherwise(name)


def format_tenth(x: Column) -> Column:
    """One-decimal text of the exact binary value, rounded half to even."""
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def format_score(score: Column) -> Column:
    """Score text such as '8.4/10', or the unmeasured text when null."""
    return F.when(score.isNull(), F.lit(UNMEASURED_TEXT)).otherwise(
        F.concat(format_tenth(score), F.lit("/10")))


def month_of(ts: Column | str) -> Column:
    """Calendar month 'YYYY-MM' of a wall-clock timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")
