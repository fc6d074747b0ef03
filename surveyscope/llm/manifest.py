"""A Merkle tree over a dataset: one root hash that fixes every row.

Rows are leaves. In each language, runs of consecutive nodes hash to a parent,
level by level, until one node is left; the languages' last nodes form the top
of the tree in the same way. A level is built by a pivot: each parent is a row
with one column for each child's hash. Joined together the columns hash to the
parent, and all but one of them are the siblings that prove that child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyscope.llm.tables import read, stored

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BROADCAST_ROWS = 4000


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(text: Column) -> Column:
    """Hash of a whole row whose text is ``text``."""
    return digest(*(field(text if name == "text" else F.col(name)) for name in FIELDS))


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for a broadcast join if a count shows that it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``tree``, the place of its language, ``place`` in it and ``size``, its number of leaves.

    Rows are sorted across partitions, however many a language has; only the
    run of each language in each partition is counted and offset.
    """
    order = ["lang", "doc_id", "leaf", "row"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("row")
                  .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "sorted-leaves")
    runs = rows.groupBy("lang", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("lang")
    before = F.coalesce(F.sum("rows").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = stored(runs.select("lang", "part", "first", before.alias("before"), F.sum("rows").over(own).alias("size")), "runs")
    # A language begins where nothing is before it; those that begin in earlier partitions come first.
    begun = runs.where("before = 0").select("lang", F.col("part").alias("begins"))
    each = begun.groupBy("begins").agg(F.count("*").alias("n"))
    earlier = each.select("begins", F.coalesce(F.sum("n").over(Window.orderBy("begins").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    trees = begun.join(earlier, "begins") \
        .select(F.col("lang").alias("name"), (F.col("earlier") + F.row_number().over(Window.partitionBy("begins").orderBy("lang")) - 1).alias("tree"))
    runs = stored(runs.join(trees, F.col("lang").eqNullSafe(F.col("name"))).select(F.col("lang").alias("name"), F.col("part").alias("in"), "first", "before", "size", "tree"), "places")
    return rows.join(small(runs), (F.col("part") == F.col("in")) & F.col("lang").eqNullSafe(F.col("name"))) \
        .select("tree", (F.col("before") + F.col("at") - F.col("first")).alias("place"), "size", "doc_id", "leaf", "changed")


def parents(nodes: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """(tree, place, size, hash) of the next level, with the children's hashes in columns c0, c1 and so on.

    The only node of a tree is handed on as it is. ``carried`` columns of the
    children are pivoted in the same way.
    """
    slot = F.col("place") % FANOUT
    spread = [F.max(F.when(slot == i, F.col(name))).alias(f"{short}{i}") for name, short in (("hash", "c"), *((c, c) for c in carried)) for i in range(FANOUT)]
    rows = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(F.max("size").alias("children"), *spread)
    children = [f"c{i}" for i in range(FANOUT)]
    return rows.withColumn("hash", F.when(F.col("children") == 1, F.col("c0")).otherwise(F.sha2(F.concat_ws("", *children), 256))) \
        .withColumn("size", F.ceil(F.col("children") / FANOUT))


def proven(level: DataFrame, above: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The children of ``level``, each with its path: the siblings before and after it, then its parent's path."""
    others = lambda slots: F.concat_ws("", *(F.col(f"c{i}") for i in slots))
    slots = F.array(*(F.struct(F.lit(i).alias("slot"), F.col(f"c{i}").alias("hash"),
                               F.struct(others(range(i)).alias("before"), others(range(i + 1, FANOUT)).alias("after")).alias("step"),
                               *(F.col(f"{c}{i}").alias(c) for c in carried)) for i in range(FANOUT)))
    path = F.when(F.col("children") == 1, F.col("path")).otherwise(F.concat(F.array("step"), F.col("path")))
    kept = [c for c in above.columns if c not in ("tree", "place", "hash", "path")]
    return level.join(above.select("tree", "place", "path", *kept), ["tree", "place"]) \
        .select("tree", "place", "children", "path", *kept, F.inline(slots)).where("hash is not null") \
        .select("tree", (F.col("place") * FANOUT + F.col("slot")).alias("place"), "hash", path.alias("path"), *kept, *carried)


def proofs(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, changed, path, subroot, root) of (doc_id, lang, leaf, changed, row) leaves.

    ``path`` lists from the leaf up the siblings before and after each node.
    Every level is stored, so a lost executor costs running tasks only.
    """
    nodes, levels = numbered(leaves).withColumn("hash", F.col("leaf")), []
    carried, turn = ("doc_id", "changed"), 0
    while True:
        level = stored(parents(nodes, carried), "tree-level")
        levels.append((level, carried))
        nodes, carried = level.select("tree", "place", "size", "hash"), ()
        if level.where("size > 1").isEmpty():
            if turn:
                break
            turn = len(levels)
            nodes = nodes.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(level.count()).cast("long").alias("size"), "hash")
    step = "array<struct<before:string,after:string>>"
    above = nodes.select("tree", "place", "hash", F.array().cast(step).alias("path"), F.col("hash").alias("root"))
    for k in range(len(levels) - 1, -1, -1):
        if k == turn - 1:
            above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root", F.col("hash").alias("subroot"))
        level, carried = levels[k]
        above = proven(level, small(above), carried)
    return above.select("doc_id", F.col("hash").alias("leaf"), "changed", "path", "subroot", "root")


def folded(node: Column, path: Column) -> Column:
    """The root that a node and the siblings on its path give."""
    return F.aggregate(path, node, lambda found, step: digest(step["before"], found, step["after"]))


def lowered(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def manifest(docs: DataFrame, changed: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row of ``docs``.

    ``changed`` is the text as found at a later check, by default the text
    itself; ``verified`` says whether the row still folds to the root. Nulls in
    any column hash apart from empty texts, rows without a language form a tree
    of their own, and repeated rows are leaves each. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    rows = docs.select(*(text if name == "text" else F.col(name).cast("string" if name in ("source", "lang") else "long") for name in FIELDS),
                       (text if changed is None else changed).alias("found"))
    later = F.when(~F.col("found").eqNullSafe(F.col("text")), leaf(F.col("found")))
    leaves = stored(rows.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), later.alias("changed"),
                                F.monotonically_increasing_id().alias("row")), "leaves")
    if leaves.isEmpty():
        return leaves.selectExpr("doc_id", "leaf", "leaf subroot", "leaf root", "leaf proof_sha256", "leaf folded_root", "true verified")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return proofs(leaves).select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                                 folded(F.coalesce("changed", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))


def checked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which a third of the texts lost their capitals."""
    touched = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest(read(spark, tables_dir, "documents"), F.when(touched, lowered(F.col("text"))).otherwise(F.col("text")))
