"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.components import components, spanning
from surveyscope.llm.tables import partitions, read, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
BLOCK = 4096
PAIRS_AT_ONCE = 1 << 21
SLICE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, 0 for a text without words.

    Only A-Z is lower-cased and only ASCII white space separates words.
    Repeated shingles count each time; a shorter text is one shingle.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    words = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = np.concatenate([[0], ends[:-words]])
    stops = ends[words - 1:] - 1
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), SLICE):
        spans = zip(starts[i:i + SLICE].tolist(), stops[i:i + SLICE].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every row, the fingerprint as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, "doc_id long, bits long")


def probes(max_bits: int, segments: int) -> list[tuple[int, int, int, int]]:
    """(segment, shift, mask, flips) of every table lookup that a fingerprint makes.

    Of ``max_bits`` differing bits spread over the segments, either one of the
    first ``max_bits % segments + 1`` segments has at most
    ``max_bits // segments`` of them, or a later one has fewer than that.
    """
    cuts = [64 * i // segments for i in range(segments + 1)]
    found = []
    for s in range(segments):
        radius = max_bits // segments - (s > max_bits % segments)
        width, ball = cuts[s + 1] - cuts[s], {0} if radius >= 0 else set()
        for _ in range(max(radius, 0)):
            ball |= {x ^ (1 << b) for x in ball for b in range(width)}
        found += [(s, cuts[s], (1 << width) - 1, x) for x in sorted(ball)]
    return found


def _match(cell: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links between the probes and the table entries of one group of keys."""
    cell = cell.sort_values("key", kind="stable")
    probe, entry = cell[cell["probe"]], cell[~cell["probe"]]
    keys = entry["key"].to_numpy()
    first = np.searchsorted(keys, probe["key"].to_numpy(), "left")
    counts = np.searchsorted(keys, probe["key"].to_numpy(), "right") - first
    bits, ids = probe["bits"].to_numpy().view(np.uint64), probe["id"].to_numpy()
    other, other_ids = entry["bits"].to_numpy().view(np.uint64), entry["id"].to_numpy()
    ends = np.cumsum(counts)
    a = b = np.empty(0, np.int64)
    start = 0
    while start < len(counts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + PAIRS_AT_ONCE, "right")))
        some = counts[start:stop]
        left = np.repeat(np.arange(start, stop), some)
        right = np.arange(some.sum()) + np.repeat(first[start:stop] - (ends[start:stop] - some - done), some)
        near = (np.bitwise_count(bits[left] ^ other[right]) <= max_bits) & (ids[left] != other_ids[right])
        if near.any():
            a, b = spanning(np.concatenate([a, ids[left[near]]]), np.concatenate([b, other_ids[right[near]]]))
        start = stop
    return pd.DataFrame({"a": a, "b": b})


def links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links that connect all (id, bits) rows within ``max_bits`` differing bits.

    Each fingerprint is filed under its value in every segment and looks up a
    small Hamming ball around that value; whole distances decide. A table value
    shared by very many fingerprints is dealt out in blocks, and each block of
    comparisons returns at most one link per fingerprint, never all pairs.
    """
    spark = prints.sparkSession
    lookups = F.array(*(F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(("segment", "shift", "mask", "flip"), p)))
                        for p in probes(max_bits, segments)))
    rows = prints.select("id", "bits", F.explode(lookups).alias("at"))
    part = F.expr("shiftrightunsigned(bits, cast(at.shift as int)) & at.mask")
    key = lambda value: F.shiftleft(F.col("at.segment"), 60).bitwiseOR(value)
    probe = rows.select(key(part.bitwiseXOR(F.col("at.flip"))).alias("key"), "id", "bits", F.lit(True).alias("probe"))
    entry = rows.where("at.flip = 0").select(key(part).alias("key"), "id", "bits", F.lit(False).alias("probe"))
    hot = stored(entry.groupBy("key").count().where(F.col("count") > BLOCK)
                 .select("key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "hot-keys")
    both = probe.union(entry)
    if n := hot.count():
        both = both.join(F.broadcast(hot) if n <= 100_000 else hot, "key", "left")
    else:
        both = both.withColumn("blocks", F.lit(1))
    blocks = F.coalesce("blocks", F.lit(1))
    own, every = F.pmod(F.xxhash64("bits"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    both = both.select("key", "id", "bits", "probe", blocks.alias("blocks"), own.alias("own"), every.alias("other"))
    cell = F.when(F.col("probe"), F.col("own") * F.col("blocks") + F.col("other")).otherwise(F.col("other") * F.col("blocks") + F.col("own"))
    bins = partitions(spark, prints.count() * (len(probes(max_bits, segments)) + segments), 200_000)
    both = both.select(F.pmod(F.xxhash64("key", cell), F.lit(bins)).alias("bin"),
                       F.xxhash64("key", cell).alias("key"), "id", "bits", "probe")

    def match(cell: pd.DataFrame) -> pd.DataFrame:
        return _match(cell, max_bits)

    return both.groupBy("bin").applyInPandas(match, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id reachable over links. Null
    and empty texts have fingerprint 0 and link like any other. Rows that
    repeat a doc_id each get a row and count as linked; a null doc_id never
    names a component. Other columns are ignored.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(links(distinct.where("id is not null"), max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(stored(named, "groups"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, tables_dir, "documents"))
