"""The survey description: themes, questions, scales, channels and stop words.

A ``SurveySpec`` is the declarative description every report is planned from.
It is read from the small configuration tables that ship with a survey:

* ``theme_keywords(theme, keyword, keyword_order)``
* ``theme_questions(theme, question, question_order, scale)``
* ``likert_scale(answer_label, score)``
* ``sentiment_scale(sentiment, display_label, polarity, sort_order)``
* ``stop_words(word)``
* ``channels(channel, text_column, sentiment_column, channel_order)``

These tables shape the plan (which columns to read, which expressions to
build), so they are brought to the driver.  They are written by hand and do
not grow with the responses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONFIG_TABLES = ("theme_keywords", "theme_questions", "likert_scale",
                 "sentiment_scale", "stop_words", "channels")


@dataclass(frozen=True)
class Question:
    name: str
    order: int
    scale: str  # "numeric" or "likert"


@dataclass(frozen=True)
class Theme:
    name: str
    keywords: tuple[str, ...]
    questions: tuple[Question, ...]

    @property
    def label(self) -> str:
        """Short label: the second part of the name split on '. '."""
        parts = self.name.split(". ")
        return parts[1] if len(parts) > 1 else ""


@dataclass(frozen=True)
class Sentiment:
    value: str
    display_label: str
    polarity: str
    sort_order: int


@dataclass(frozen=True)
class Channel:
    name: str
    text_column: str
    sentiment_column: str
    order: int


@dataclass(frozen=True)
class SurveySpec:
    """Everything the reports need to know about one survey."""

    themes: tuple[Theme, ...]
    likert: tuple[tuple[str, int], ...]
    sentiments: tuple[Sentiment, ...]
    stop_words: tuple[str, ...]
    channels: tuple[Channel, ...]
    id_column: str = "response_id"
    region_column: str = "region"
    site_column: str = "site_id"
    mode_column: str = "mode"
    submitted_column: str = "submitted_at"
    updated_column: str = "updated_at"
    satisfaction_column: str = "sat_overall"
    nps_column: str = "nps_score"
    confidence_column: str = "q_confidence_level"
    max_rating: float = 10.0
    high_band: float = 8.5
    medium_band: float = 7.0
    required_columns: tuple[str, ...] = field(
        default=("response_id", "sat_overall", "nps_score"))

    # -- derived views -------------------------------------------------
    @property
    def theme_names(self) -> list[str]:
        return [t.name for t in self.themes]

    def questions(self, available: list[str] | None = None) -> list[Question]:
        """Distinct questions in theme order, optionally only existing columns.

        A question listed under two themes appears once (first listing wins).
        """
        seen: dict[str, Question] = {}
        for theme in self.themes:
            for q in theme.questions:
                if available is not None and q.name not in available:
                    continue
                seen.setdefault(q.name, q)
        return list(seen.values())

    def keywords(self) -> list[str]:
        """Distinct keywords over all themes, in theme then keyword order."""
        out: list[str] = []
        for theme in self.themes:
            for kw in theme.keywords:
                if kw not in out:
                    out.append(kw)
        return out

    def sentiment(self, value: str) -> Sentiment | None:
        for s in self.sentiments:
            if s.value == value:
                return s
        return None

    def sentiment_by_label(self, label: str) -> Sentiment | None:
        for s in self.sentiments:
            if s.display_label == label:
                return s
        return None

    def theme(self, name: str) -> Theme | None:
        for t in self.themes:
            if t.name == name:
                return t
        return None

    def channel(self, name: str) -> Channel | None:
        for c in self.channels:
            if c.name == name:
                return c
        return None

    def polarity_values(self, polarity: str) -> list[str]:
        return [s.value for s in self.sentiments if s.polarity == polarity]


def _collect_config(tables: dict[str, DataFrame]) -> dict[str, list[dict]]:
    """Bring every configuration table to the driver in a single Spark job.

    Each table is turned into JSON lines and unioned, so the six small scans
    share one job.
    """
    parts = [df.select(F.lit(name).alias("t"), F.to_json(F.struct("*")).alias("j"))
             for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    out: dict[str, list[dict]] = {name: [] for name in tables}
    for row in union.collect():
        out[row["t"]].append(json.loads(row["j"]))
    return out


def spec_from_tables(tables: dict[str, DataFrame]) -> SurveySpec:
    """Build a ``SurveySpec`` from the six configuration DataFrames."""
    return spec_from_rows(_collect_config({n: tables[n] for n in CONFIG_TABLES}))


def spec_from_rows(rows: dict[str, list[dict]]) -> SurveySpec:
    """Build a ``SurveySpec`` from configuration rows given as dicts."""
    kw_rows = rows["theme_keywords"]
    q_rows = rows["theme_questions"]
    theme_names = sorted({r["theme"] for r in kw_rows} | {r["theme"] for r in q_rows})

    keywords: dict[str, list[tuple[int, str]]] = {t: [] for t in theme_names}
    for r in kw_rows:
        entry = (int(r["keyword_order"]), r["keyword"])
        if r["keyword"] not in [k for _, k in keywords[r["theme"]]]:
            keywords[r["theme"]].append(entry)
    questions: dict[str, list[Question]] = {t: [] for t in theme_names}
    for r in q_rows:
        if r["question"] not in [q.name for q in questions[r["theme"]]]:
            questions[r["theme"]].append(
                Question(r["question"], int(r["question_order"]), r["scale"]))

    themes = tuple(
        Theme(name=t,
              keywords=tuple(k for _, k in sorted(keywords[t])),
              questions=tuple(sorted(questions[t], key=lambda q: (q.order, q.name))))
        for t in theme_names)

    likert = tuple(sorted(((r["answer_label"], int(r["score"])) for r in rows["likert_scale"]),
                          key=lambda x: (-x[1], x[0])))
    sentiments = tuple(sorted(
        (Sentiment(r["sentiment"], r["display_label"], r["polarity"], int(r["sort_order"]))
         for r in rows["sentiment_scale"]),
        key=lambda s: (s.sort_order, s.value)))
    stop_words = tuple(sorted({r["word"] for r in rows["stop_words"]}))
    channels = tuple(sorted(
        (Channel(r["channel"], r["text_column"], r["sentiment_column"], int(r["channel_order"]))
         for r in rows["channels"]),
        key=lambda c: (c.order, c.name)))
    return SurveySpec(themes=themes, likert=likert, sentiments=sentiments,
                      stop_words=stop_words, channels=channels)


def load_spec(spark: SparkSession, tables_dir: str) -> SurveySpec:
    """Read the configuration tables stored as ``<tables_dir>/<name>.parquet``."""
    tables = {name: spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
              for name in CONFIG_TABLES}
    return spec_from_tables(tables)
