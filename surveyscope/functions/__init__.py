"""Column expressions shared by the reports (all JVM-side, no Python UDFs)."""

from surveyscope.functions.expressions import (
    band,
    contains_keyword,
    format_score,
    format_tenth,
    likert_score,
    lower_text,
    theme_marks,
    theme_candidates,
    month_of,
    parse_number,
    round_half_even,
    short_label,
    theme_match,
    theme_relevance,
    word_tokens,
)

__all__ = [
    "band", "contains_keyword", "format_score", "format_tenth", "likert_score",
    "lower_text", "theme_marks", "theme_candidates", "month_of", "parse_number", "round_half_even",
    "short_label", "theme_match", "theme_relevance", "word_tokens",
]
