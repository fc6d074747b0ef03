"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors within a cosine of ``c`` lie within ``sqrt(2 - 2c)`` of each
other. Sorted by grid cells of that width on the leading principal dimensions,
vectors form a sequence; two intervals of it can only hold links if their
bounding boxes come that close, so distant intervals are skipped whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyscope.llm.components import components, spanning
from surveyscope.llm.tables import new_folder, open_file, part_starts, partitions, read, stored
from surveyscope.sources.storage import write_file

COSINE = 0.9
LEADING = 8
BLOCK = 4096
STRIP = 512
FAN = 8


def unit(points: list[bytes]) -> np.ndarray:
    """Unit vectors, one a row; shorter vectors count as padded with zeros."""
    rows = [np.frombuffer(p, "<f8") for p in points]
    table = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, r in enumerate(rows):
        table[i, :len(r)] = r
    table /= np.abs(table).max(1, keepdims=True)
    return table / np.sqrt((table * table).sum(1, keepdims=True))


def _points(vectors: DataFrame) -> DataFrame:
    """(vec_id, point): the components as bytes, null for a vector that links with nothing."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [None if v is None else np.array([np.nan if x is None else x for x in v], "<f8") for v in batch["embedding"]]
            points = [r.tobytes() if r is not None and np.isfinite(r).all() and r.any() else None for r in rows]
            yield pd.DataFrame({"vec_id": batch["vec_id"], "point": points})

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id is not null") \
        .mapInPandas(run, "vec_id long, point binary")


def _axes(points: DataFrame) -> np.ndarray:
    """The leading principal directions, from sums over all points (one number per pair of dimensions)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((0, 0))
        for batch in batches:
            rows = unit(list(batch["point"]))
            own = rows.T @ rows
            if len(own) < len(total):
                own, total = total, own
            own[:len(total), :len(total)] += total
            total = own
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})

    sums = points.select("point").mapInPandas(run, "i int, j int, x double").groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
    size = max((r["i"] for r in sums), default=-1) + 1
    moments = np.zeros((size, size))
    for r in sums:
        moments[r["i"], r["j"]] = r["x"]
    return np.linalg.eigh(moments)[1][:, ::-1][:, :LEADING]


def _places(points: list[bytes], axes: np.ndarray) -> np.ndarray:
    rows = unit(points)
    return rows @ axes[:rows.shape[1]]


def _blocks(points: DataFrame, axes: np.ndarray, width: float, folder: str) -> DataFrame:
    """Write the sequence in grid order as files of ``BLOCK`` vectors; return their boxes."""
    dims = range(axes.shape[1])

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grid = np.floor(_places(list(batch["point"]), axes) / width + 0.5).astype(int)
            yield batch.assign(cell=list(grid))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, n = TaskContext.get().partitionId(), pd.DataFrame(), 0
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held) >= BLOCK:
                yield write(part, n, held[:BLOCK])
                held, n = held[BLOCK:], n + 1
        if len(held):
            yield write(part, n, held)

    def write(part: int, n: int, rows: pd.DataFrame) -> pd.DataFrame:
        name, points = f"{part:06d}-{n:06d}", list(rows["point"])
        vectors = unit(points)
        write_file(folder, name, [np.array([len(rows), vectors.shape[1]], "<i8").tobytes(), rows["id"].to_numpy("<i8").tobytes(),
                                  rows["n"].to_numpy("<i8").tobytes(), vectors.tobytes()])
        at = _places(points, axes)
        box = {f"lo{d}": at[:, d].min() for d in dims} | {f"hi{d}": at[:, d].max() for d in dims}
        return pd.DataFrame([{"part": part, "node": n, "one": 1, "file": name} | box])

    box = "".join(f", {k}{d} double" for k in ("lo", "hi") for d in dims)
    keyed = points.select("id", "n", "point").mapInPandas(cells, "id long, n long, point binary, cell array<int>")
    parts = max(1, points.count() // (8 * BLOCK))
    ordered = keyed.repartitionByRange(parts, "cell", "id").sortWithinPartitions("cell", "id").select("id", "n", "point")
    blocks = stored(ordered.mapInPandas(run, f"part int, node long, one int, file string{box}"), "vector-blocks")
    return blocks.join(F.broadcast(part_starts(blocks, "one")), "part").withColumn("node", F.col("base") + F.col("node")).drop("part", "base", "one")


def _near(boxes: DataFrame, dims: int, width: float) -> DataFrame:
    """(a, b) of all block pairs that can hold a link, by joining ever smaller intervals of the sequence."""
    spark, levels = boxes.sparkSession, [boxes]
    size = boxes.count()
    while size > FAN:
        ends = [f(f"{k}{d}").alias(f"{k}{d}") for k, f in (("lo", F.min), ("hi", F.max)) for d in range(dims)]
        levels.append(levels[-1].groupBy(F.floor(F.col("node") / FAN).alias("node")).agg(*ends))
        size = -(-size // FAN)

    def gap(d: int) -> Column:
        return F.pow(F.greatest(F.lit(0.0), F.col(f"a.lo{d}") - F.col(f"b.hi{d}"), F.col(f"b.lo{d}") - F.col(f"a.hi{d}")), F.lit(2))

    pairs = spark.createDataFrame(list(combinations_with_replacement(range(size), 2)), "a long, b long")
    for level, nodes in enumerate(reversed(levels)):
        if level:
            inner = lambda c: F.explode(F.sequence(F.col(c) * FAN, F.col(c) * FAN + FAN - 1)).alias(c)
            pairs = pairs.select(inner("a"), "b").select("a", inner("b")).where("a <= b")
        near = pairs.join(nodes.alias("a"), F.col("a.node") == pairs["a"]).join(nodes.alias("b"), F.col("b.node") == pairs["b"]) \
            .where(reduce(Column.__add__, map(gap, range(dims))) <= width * width)
        pairs = near.select(pairs["a"], pairs["b"], *([F.col("a.file").alias("left"), F.col("b.file").alias("right")] if nodes is boxes else []))
    return pairs


def _load(folder: str, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    with open_file(folder, name) as file:
        data = file.read()
    n, dims = np.frombuffer(data, "<i8", 2)
    return np.frombuffer(data, "<i8", n, 16), np.frombuffer(data, "<i8", n, 16 + 8 * n), \
        np.frombuffer(data, "<f8", n * dims, 16 + 16 * n).reshape(n, dims)


def _links(left: tuple, right: tuple, same: bool, cosine: float) -> pd.DataFrame:
    """(id, links, low) of the vectors of two blocks that link with each other."""
    (ids, n, x), (others, m, y) = left, right
    dims = min(x.shape[1], y.shape[1])
    links, back, a, b = np.zeros(len(ids), np.int64), np.zeros(len(others), np.int64), [], []
    for i in range(0, len(ids), STRIP):
        near = x[i:i + STRIP, :dims] @ y[:, :dims].T >= cosine
        if same:
            near[np.arange(len(near)), np.arange(i, i + len(near))] = False
        p, q = np.nonzero(near)
        links += np.bincount(i + p, m[q], len(ids)).astype(np.int64)
        if not same:
            back += np.bincount(q, n[i + p], len(others)).astype(np.int64)
        low = spanning(ids[i + p], others[q])
        a.append(low[0])
        b.append(low[1])
    nodes, lows = spanning(np.concatenate(a), np.concatenate(b))
    return pd.concat([pd.DataFrame({"id": ids, "links": links, "low": ids}), pd.DataFrame({"id": others, "links": back, "low": others}),
                      pd.DataFrame({"id": nodes, "links": 0, "low": lows})]).query("links > 0 or low != id")


def vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Vectors link at a cosine of at least ``cosine`` in double precision,
    whatever their other columns hold. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest vec_id reachable, and one
    vector of each component is kept. Null, empty and zero vectors and those
    with null or non-finite components link with nothing. Equal vectors are
    compared once and counted as often as they occur. Rows without a vec_id
    are left out; rows that repeat one each get a row.
    """
    spark, folder, width = vectors.sparkSession, new_folder(vectors.sparkSession, "vectors"), float(np.sqrt(2 - 2 * cosine)) + 1e-9
    points = stored(_points(vectors), "points")
    distinct = stored(points.where("point is not null").groupBy("point").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")), "distinct-points")
    axes = _axes(distinct)
    if not axes.size:
        return points.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    near = stored(_near(_blocks(distinct, axes, width, folder), axes.shape[1], width), "block-pairs")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, pairs in batch.groupby("left"):
                left = _load(folder, name)
                for other in pairs["right"]:
                    yield _links(left, left if other == name else _load(folder, other), other == name, cosine)

    spread = near.select("left", "right").repartition(partitions(spark, near.count(), 8))
    links = stored(spread.mapInPandas(run, "id long, links long, low long"), "vector-links")
    groups = components(links.select("id", "low"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .select("point", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    rows = points.join(stored(known, "vector-groups"), "point", "left")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                       (F.col("vec_id") == component).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and keep mark of every embedding."""
    return vector_groups(read(spark, tables_dir, "embeddings"))
