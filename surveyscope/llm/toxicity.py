"""Toxicity scores from character n-grams weighted by naive Bayes ratios.

A text is described by how often each character n-gram occurs in it. Every
n-gram is scaled by the log of how much more of it toxic than clean training
documents hold, so a few rare insults outweigh pages of ordinary prose; a
logistic regression then learns how far to trust each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import read

GRAM = 5
BUCKET_BITS = 20
SLICE = 1 << 20
SMOOTHING = 10.0
LEAST_RATIO = 1.0
STEPS = 300
RATE = 3.0
MOMENTUM = 0.9
TRAINING_ROWS = 4000
THRESHOLD = 0.3


def grams(text: str | None, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values) of the n-grams of a whole text.

    The value is the square root of an n-gram's share, so long and short texts
    weigh alike. Upper and lower case and all white space count alike. With
    ``known``, only buckets marked there are returned. Long texts are hashed
    in slices that overlap.
    """
    text, found = f" {(text or '').lower()} ", []
    total = len(text) - GRAM + 1
    for at in range(0, total, SLICE):
        points = np.frombuffer(text[at:at + SLICE + GRAM - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        points = np.where(points < 33, np.uint32(32), points)
        mixed = np.zeros(len(points) - GRAM + 1, np.uint32)
        for k in range(GRAM):
            mixed = mixed * np.uint32(0x9E3779B1) + points[k:k + len(mixed)]
        buckets = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS)
        found.append(buckets if known is None else buckets[known[buckets]])
    if not found:
        return np.empty(0, np.int32), np.empty(0)
    buckets, counts = np.unique(np.concatenate(found), return_counts=True)
    return buckets.astype(np.int32), np.sqrt(counts / total)


def train(rows: list[tuple[np.ndarray, np.ndarray]], classes: list[int]) -> tuple[np.ndarray, float]:
    """Fit the model; return each bucket's pull towards class 1 and the bias.

    N-grams about as frequent in either class get no pull. Smoothing follows
    the sizes of the classes, so n-grams seen once or twice say little.
    """
    size, target = 1 << BUCKET_BITS, np.asarray(classes, float)
    at = np.repeat(np.arange(len(rows)), [len(b) for b, _ in rows])
    buckets, values = (np.concatenate([r[k] for r in rows]) for k in range(2))
    share = (target.sum() + 1) / (len(rows) + 2)
    inside = np.bincount(buckets, values * target[at], size)
    outside = np.bincount(buckets, values, size) - inside
    smooth = SMOOTHING * values.mean() if len(values) else 1.0
    ratio = np.log((inside / share + smooth) / (outside / (1 - share) + smooth))
    ratio[np.abs(ratio) < LEAST_RATIO] = 0
    used = ratio[buckets] != 0
    at, (own, places) = at[used], np.unique(buckets[used], return_inverse=True)
    features = values[used] * ratio[own][places]
    scale = max(np.bincount(at, features ** 2, len(rows)).mean(), 1e-9)
    weights, speed, bias, drift = np.zeros(len(own)), np.zeros(len(own)), np.log(share / (1 - share)), 0.0
    for _ in range(STEPS):
        logits = np.bincount(at, features * weights[places], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - target) / len(rows)
        speed = MOMENTUM * speed - RATE / scale * np.bincount(places, features * error[at], len(own))
        drift = MOMENTUM * drift - RATE / 10 * error.sum()
        weights, bias = weights + speed, bias + drift
    pulls = np.zeros(size, np.float32)
    pulls[own] = weights * ratio[own]
    return pulls, float(bias)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``rows`` labelled documents outside the held-out quarter.

    The rows are those with the smallest hash of their doc_id, so the sample is
    even and the same on every run. Null labels and ids are passed over. Texts
    are reduced to n-grams in tasks; only those reach Spark's driver.
    """
    usable = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1)").where(~held_out())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grams(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "buckets": [b.tobytes() for b, _ in found],
                                "shares": [v.astype(np.float32).tobytes() for _, v in found]})

    described = texts.mapInPandas(describe, "doc_id long, toxic int, buckets binary, shares binary")
    sample = sorted(tuple(r) for r in described.toLocalIterator())
    if not sample:
        return np.zeros(1 << BUCKET_BITS, np.float32), 0.0
    return train([(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32)) for _, _, b, v in sample], [t for _, t, _, _ in sample])


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; ``predicted`` is 1 from ``threshold`` on.

    Each row is judged by its whole text alone, so repeated rows score alike.
    Null, empty and very short texts get the score that the bias stands for;
    without usable labels every score is 0.5. Other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pulls, bias = model.value
        known = pulls != 0
        for batch in batches:
            found = (grams(t, known) for t in batch)
            logits = np.array([pulls[buckets] @ values + bias for buckets, values in found], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))))

    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), score(F.col("text").cast("string")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return document_toxicity(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
