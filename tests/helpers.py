"""Small hand-built surveys for unit tests.

Every row, answer text and configuration value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from surveyscope.sources.tables import RESPONSE_SCHEMA
from surveyscope.spec import SurveySpec, spec_from_rows

T0 = dt.datetime(2025, 9, 1, 10, 0, 0)


def make_spec(keywords: dict[str, list[str]] | None = None,
              questions: dict[str, list[tuple[str, str]]] | None = None,
              stop_words: list[str] | None = None) -> SurveySpec:
    """A spec with the usual scales and channels and the given themes."""
    keywords = keywords if keywords is not None else {"1. Trust": ["confiance"]}
    questions = questions if questions is not None else {"1. Trust": [("q_trust_relationship", "numeric")]}
    rows = {
        "theme_keywords": [{"theme": t, "keyword": k, "keyword_order": i + 1}
                           for t, ks in keywords.items() for i, k in enumerate(ks)],
        "theme_questions": [{"theme": t, "question": q, "question_order": i + 1, "scale": s}
                            for t, qs in questions.items() for i, (q, s) in enumerate(qs)],
        "likert_scale": [{"answer_label": "Tout à fait d'accord", "score": 10},
                         {"answer_label": "Plutôt d'accord", "score": 7},
                         {"answer_label": "Plutôt pas d'accord", "score": 4},
                         {"answer_label": "Pas du tout d'accord", "score": 1}],
        "sentiment_scale": [
            {"sentiment": "Very Positive", "display_label": "Très positif", "polarity": "positive", "sort_order": 1},
            {"sentiment": "Positive", "display_label": "Positif", "polarity": "positive", "sort_order": 2},
            {"sentiment": "Mixed", "display_label": "Mixte", "polarity": "mixed", "sort_order": 3},
            {"sentiment": "Neutral", "display_label": "Neutre", "polarity": "neutral", "sort_order": 4},
            {"sentiment": "Negative", "display_label": "Négatif", "polarity": "negative", "sort_order": 5},
            {"sentiment": "Very Negative", "display_label": "Très négatif", "polarity": "negative", "sort_order": 6},
        ],
        "stop_words": [{"word": w} for w in (stop_words or ["avec", "dans"])],
        "channels": [
            {"channel": "experience", "text_column": "text_experience",
             "sentiment_column": "sent_experience", "channel_order": 1},
            {"channel": "recommendation", "text_column": "text_reco",
             "sentiment_column": "sent_reco", "channel_order": 2},
            {"channel": "suggestion", "text_column": "text_suggest",
             "sentiment_column": "sent_suggest", "channel_order": 3},
        ],
    }
    return spec_from_rows(rows)


def responses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw response rows; unspecified columns are null, ids and times are filled in."""
    out = []
    for i, r in enumerate(rows):
        full = {f.name: None for f in RESPONSE_SCHEMA.fields}
        full.update({"response_id": i + 1, "site_id": 1, "mode": "web",
                     "submitted_at": T0, "updated_at": T0})
        full.update(r)
        out.append(tuple(full[f.name] for f in RESPONSE_SCHEMA.fields))
    return spark.createDataFrame(out, RESPONSE_SCHEMA)
