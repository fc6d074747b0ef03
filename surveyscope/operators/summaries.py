"""Model-written slice summaries: batch calls and a resumable stored run.

The language model is supplied by the caller as a picklable callable
``model(prompt: str, max_tokens: int) -> str``.  Calls run inside
``mapInPandas`` on the executors, one Arrow batch of prompts at a time; a
failing call only fills that slice's ``error`` column.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyscope.operators.samples import SAMPLE_SEPARATOR, SLICE_KEYS
from surveyscope.sources import storage

MAX_OUTPUT_TOKENS = 1200

Model = Callable[[str, int], str]

SUMMARY_FIELDS = [T.StructField("summary", T.StringType()), T.StructField("error", T.StringType())]


def _key_fields(prompts: DataFrame) -> list[T.StructField]:
    return [prompts.schema[k] for k in SLICE_KEYS]


def slice_summaries(prompts: DataFrame, model: Model, max_tokens: int = MAX_OUTPUT_TOKENS,
                    max_parallel_calls: int | None = None,
                    keys: list[str] | None = None) -> DataFrame:
    """Send every slice's prompt to ``model``; return a summary or an error per slice.

    ``max_parallel_calls`` bounds the number of partitions calling the model
    at once (to respect a service's rate limit).  ``keys`` are the columns
    passed through next to the summary (the slice keys by default).
    """
    keys = list(keys or SLICE_KEYS)
    schema = T.StructType([prompts.schema[k] for k in keys] + SUMMARY_FIELDS)

    def call_model(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            summaries, errors = [], []
            for prompt in pdf["prompt"]:
                try:
                    summaries.append(model(prompt, max_tokens))
                    errors.append(None)
                except Exception as exc:
                    summaries.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pdf[keys].copy()
            out["summary"] = summaries
            out["error"] = errors
            yield out

    source = prompts.select(*keys, "prompt")
    if max_parallel_calls:
        source = source.repartition(max_parallel_calls)
    return source.mapInPandas(call_model, schema)


def slice_key(df: DataFrame) -> DataFrame:
    """Adds ``slice_key``: a stable hash of the slice's key values and its prompt.

    A slice whose prompt changed (new answers arrived) gets a new key, so its
    summary is written again; an unchanged slice keeps its stored summary.
    """
    parts = [F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("-")) for k in SLICE_KEYS]
    return df.withColumn("slice_key", F.sha2(F.concat_ws("\u0001", *parts, F.col("prompt")), 256))


def summary_run(prompts: DataFrame, model: Model, root: str, chunk_size: int = 200,
                max_tokens: int = MAX_OUTPUT_TOKENS) -> DataFrame:
    """Summarise every slice and store the results below ``root``, resumably.

    Slices already summarised with the same prompt are skipped; a failed call
    is tried again, and its later result replaces the error.  The rest are
    processed in chunks of about ``chunk_size`` slices; each chunk is one
    committed write, so a stop loses at most the chunk in progress and a rerun
    repeats no finished call.  Returns the stored summary of every slice of
    ``prompts``.
    """
    spark = prompts.sparkSession
    root = root.rstrip("/")
    parts_dir = f"{root}/parts"
    keyed = slice_key(prompts).checkpoint(eager=True)
    out_schema = T.StructType(_key_fields(prompts) + [T.StructField("slice_key", T.StringType())]
                              + SUMMARY_FIELDS)
    done = _stored(spark, parts_dir, out_schema)
    todo = keyed if done is None else keyed.join(done.where("error IS NULL").select("slice_key"), "slice_key", "left_anti")
    todo = todo.checkpoint(eager=True)
    n = todo.count()
    if n:
        chunks = max(1, -(-n // chunk_size))
        todo = todo.withColumn("_chunk", F.pmod(F.xxhash64("slice_key"), F.lit(chunks)))
        run_id = f"{time.time_ns():020d}"
        for c in range(chunks):
            part = todo.where(F.col("_chunk") == c).drop("_chunk")
            result = slice_summaries(part, model, max_tokens, keys=[*SLICE_KEYS, "slice_key"])
            result.write.mode("overwrite").parquet(f"{parts_dir}/chunk-{run_id}-{c:05d}")
    stored = _stored(spark, parts_dir, out_schema)
    if stored is None:
        return spark.createDataFrame([], out_schema)
    return stored.join(keyed.select("slice_key"), "slice_key", "left_semi").select(*out_schema.names)


def _stored(spark: SparkSession, parts_dir: str, schema: T.StructType) -> DataFrame | None:
    names = [n for n in storage.list_names(spark, parts_dir)
             if n.startswith("chunk-") and storage.is_committed(spark, f"{parts_dir}/{n}")]
    if not names:
        return None
    paths = [f"{parts_dir}/{n}" for n in names]
    rows = spark.read.schema(schema).parquet(*paths)
    # The latest result of each slice: chunk names sort by the time of their run.
    latest = F.max_by(F.struct(*schema.names), F.col("_metadata.file_path"))
    return rows.groupBy("slice_key").agg(latest.alias("row")).select("row.*")


_WORD = re.compile(r"[^\W\d_]{5,}")


def extractive_model(prompt: str, max_tokens: int) -> str:
    """A small deterministic stand-in model that needs no service.

    It reads the answers after the last header line of the prompt and writes
    the five requested parts from them: the answer count, the most frequent
    long words as strengths and problems cues, and the first answer as the
    trend.  Output is cut to ``max_tokens`` words.
    """
    body = prompt.split("---:\n", 1)[-1]
    answers = [a.strip() for a in body.split(SAMPLE_SEPARATOR) if a.strip()]
    words = Counter(w.lower() for a in answers for w in _WORD.findall(a))
    top = [w for w, _ in words.most_common(8)]
    confidence = "high" if len(answers) >= 50 else "medium" if len(answers) >= 10 else "low"
    text = "\n".join([
        f"1. Overall trend: {answers[0] if answers else 'no answers'}",
        "2. Strengths: " + ", ".join(top[:4]),
        "3. Problems: " + ", ".join(top[4:8]),
        f"4. Priority action: follow up on '{top[0]}'" if top else "4. Priority action: none",
        f"5. Confidence level: {confidence} ({len(answers)} answers)",
    ])
    return " ".join(text.split(" ")[:max_tokens])
