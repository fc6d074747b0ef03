"""Document quality scores from supervised subword embeddings.

A document is the average of learned vectors, one for each hashed word and
character n-gram; a softmax layer turns the average into class shares. The
model is trained by stochastic gradient descent on labelled documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.tables import read

BUCKETS = 1 << 17
DIMENSIONS = 8
GRAM = 3
STEPS = 600
RATE = 2.0
BATCH = 32
TRAINING_ROWS = 3000
THRESHOLD = 0.3
REPEATED = b"="
REMEMBERED = 500_000
REMEMBERED_BYTES = 100


def subwords(word: bytes) -> list[int]:
    """Hash buckets of a word and of its character n-grams, word ends marked."""
    marked = b"<" + word + b">"
    grams = {marked[i:i + GRAM] for i in range(len(marked) - GRAM + 1)}
    grams.add(marked)
    return [zlib.crc32(g) % BUCKETS for g in grams]


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; one that repeats the word before it reads "="."""
    words = (text or "").lower().encode().split()
    return words[:1] + [REPEATED if a == b else b for a, b in zip(words, words[1:])]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, shares) of a text; the shares sum to 1, an empty text has none."""
    counts = Counter(words_of(text))
    if not counts:
        return np.empty(0, np.int64), np.empty(0)
    own = [subwords(w) for w in counts]
    sizes = np.fromiter(map(len, own), np.int64)
    shares = np.repeat(np.fromiter(counts.values(), float) / sizes, sizes)
    buckets, at = np.unique(np.concatenate(own), return_inverse=True)
    return buckets, np.bincount(at, shares) / counts.total()


def train(texts: list[str | None], classes: list[int], seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit the model; return each bucket's pull towards class 1 and the bias.

    The score of a document is linear in its average vector up to the softmax,
    so embeddings and output layer fold into one number a bucket.
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    rows, target = [features(t) for t in texts], np.eye(2)[np.asarray(classes, int)]
    order = np.concatenate([rng.permutation(len(rows)) for _ in range(-(-STEPS * BATCH // len(rows)))])
    for step in range(STEPS):
        rate, some = RATE * (1 - step / STEPS), order[step * BATCH:(step + 1) * BATCH]
        mean = np.stack([rows[k][1] @ table[rows[k][0]] for k in some])
        logits = mean @ layer + bias
        share = np.exp(logits - logits.max(1, keepdims=True))
        error = share / share.sum(1, keepdims=True) - target[some]
        back = error @ layer.T
        layer -= rate * mean.T @ error / BATCH
        bias -= rate * error.mean(0)
        for k, g in zip(some, back):
            table[rows[k][0]] -= rate * rows[k][1][:, None] * g
    pull = layer[:, 1] - layer[:, 0]
    return (table @ pull).astype(np.float32), float(bias[1] - bias[0])


class Words(dict):
    """Each word's average pull, worked out once and remembered up to a fixed number.

    Long words, such as whole texts in scripts without blanks, are worked out anew each time.
    """

    def __init__(self, pulls: np.ndarray):
        super().__init__()
        self.pulls = pulls.tolist()

    def __missing__(self, word: bytes) -> float:
        own = subwords(word)
        value = sum(map(self.pulls.__getitem__, own)) / len(own)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def score(words: Words, bias: float, text: str | None) -> float:
    parts = words_of(text)
    mean = sum(map(words.__getitem__, parts)) / len(parts) if parts else 0.0
    return float(1 / (1 + np.exp(-(mean + bias))))


def score_column(spark: SparkSession, model: tuple[np.ndarray, float], text: Column) -> Column:
    """The score of a text column, each row judged by its whole text alone.

    Null and empty texts get the share of class 1 that the bias stands for.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, bias = Words(shared.value[0]), shared.value[1]
        for batch in batches:
            yield pd.Series([score(words, bias, t) for t in batch], dtype=float)

    return run(text.cast("string"))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``rows`` labelled documents outside the held-out fifth.

    The rows are those with the smallest hash of their doc_id, so the sample is
    even and the same on every run. Null labels and ids are passed over.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)").where(~held_out())
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample = sorted(((r["doc_id"], r["text"] or "", r["quality"]) for r in texts.toLocalIterator()))
    if not sample:
        return np.zeros(BUCKETS, np.float32), 0.0
    return train([t for _, t, _ in sample], [q for _, _, q in sample])


def document_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document; ``predicted`` is 1 from ``threshold`` on.

    Each row is judged by its text alone, repeated rows alike. Without usable
    labels every score is 0.5.
    """
    value = score_column(docs.sparkSession, fit(docs, labels), F.col("text"))
    return docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), value.alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns, that score at least ``threshold``."""
    return docs.where(score_column(docs.sparkSession, fit(docs, labels), F.col("text")) >= threshold)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return document_quality(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
