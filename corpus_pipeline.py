"""From raw documents to packed training sequences, in five stored stages.

Each stage takes (spark, docs, tables folder) and works on all that the stage
before it kept. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm import decontamination, packing, quality, repeats, simhash
from surveyscope.llm.tables import read, stored
from surveyscope.llm.tokens import vocabulary

# Repeats of up to 50 words are common phrases, longer ones boilerplate.
PASSAGE_WORDS = 50


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; rejected ones go."""
    return quality.good_documents(docs, read(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    groups = simhash.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that other documents or places repeat."""
    cut = repeats.without_passages(docs, PASSAGE_WORDS)
    text = F.col("kept")
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(fresh.get(c, F.col(f"row.`{c}`") if c != "text" else text).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = decontamination.leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of a fixed length, one row per piece of a document."""
    return packing.packed(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages, each written and read back."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
