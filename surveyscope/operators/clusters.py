"""Clusters of responses linked by long identical free-text answers.

Two responses are linked when they share a normalised text of at least
``min_chars`` characters, in any channel. Every response that gave a text is
linked to the first one that did, which connects the same responses as all
pairs would. Clusters are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyscope.operators.components import components
from surveyscope.operators.verbatims import normalized_text
from surveyscope.sources.storage import stored
from surveyscope.spec import SurveySpec


def text_links(verbatims: DataFrame, spec: SurveySpec, min_chars: int = 100) -> DataFrame:
    """Distinct (response, text_key) pairs of long texts shared by two or more responses.

    ``text_key`` is the SHA-256 of the normalised text, so long texts are not
    shuffled around. The pairs are stored, as every later step starts from them.
    """
    rid = spec.id_column
    # Normalising only shortens a lower-cased text. The outer explode keeps it from being done once more for the filter.
    long = verbatims.where(F.char_length(F.lower("text")) >= min_chars)
    pairs = long.select(rid, F.explode_outer(F.array(normalized_text(F.col("text")))).alias("_n")).where(F.char_length("_n") >= min_chars) \
        .select(rid, F.sha2("_n", 256).alias("text_key")).distinct()
    pairs = stored(pairs, "text-keys")
    shared = pairs.groupBy("text_key").count().where("count > 1")
    return pairs.join(shared, "text_key", "left_semi")


def first_links(links: DataFrame, spec: SurveySpec) -> DataFrame:
    """(response, first): for each text of a response, the first response that gave it too.

    The first response is found by an aggregation that combines before its
    shuffle; joining it back is an ordinary join, whose hot keys Spark splits.
    """
    rid = spec.id_column
    first = links.groupBy("text_key").agg(F.min(rid).alias("first"))
    return links.join(first, "text_key").where(F.col(rid) != F.col("first")).select(rid, "first")


def duplicate_response_clusters(verbatims: DataFrame, spec: SurveySpec, min_chars: int = 100) -> DataFrame:
    """One row per response in a cluster of at least two: cluster_id and cluster_size.

    ``cluster_id`` is the smallest response id of the cluster.
    """
    found = components(first_links(text_links(verbatims, spec, min_chars), spec))
    # The component's own name is the one node that the pairs leave out.
    rows = found.union(found.select("component", "component").distinct()).toDF(spec.id_column, "cluster_id")
    sizes = rows.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return rows.join(sizes, "cluster_id").select(spec.id_column, "cluster_id", "cluster_size")
