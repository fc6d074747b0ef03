"""Region slices and verbatim slices.

Every report is computed for each *region slice*: one slice per distinct
non-null region value, plus the *all* slice (written with region null) that
holds every response, null-region ones included.  Verbatim reports add a
*sentiment option*: all (written null) or one exact value of the sentiment
scale.

Aggregates use grouping sets, so one pass with map-side partial aggregation
serves the named slices and the all slice together.  Row-level reports (top-k)
fan each row out to the slices it belongs to with ``inline`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_FLAG = "_all_regions"


def aggregate_by_region_slices(df: DataFrame, region: str, keys: Sequence[str],
                               aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``aggs`` per (region slice, *keys*) in a single pass.

    The null-region group that the (region, keys) grouping set produces is
    dropped: such rows belong to the all slice only.
    """
    keys = list(keys)
    grouped = df.groupingSets([[region, *keys], keys], region, *keys)
    out = grouped.agg(*aggs, F.grouping(region).alias(ALL_FLAG))
    return (out.where((F.col(ALL_FLAG) == 1) | F.col(region).isNotNull())
            .drop(ALL_FLAG))


def explode_region_slices(df: DataFrame, region: str = "region") -> DataFrame:
    """One row per (row, region slice): its named region if any, and the all slice."""
    slices = F.array(F.struct(F.lit(False).alias("_a"), F.col(region).alias("_r")),
                     F.struct(F.lit(True).alias("_a"), F.lit(None).cast("string").alias("_r")))
    return (df.withColumn("_slice_tmp", F.explode(slices))
            .where(F.col("_slice_tmp._a") | F.col("_slice_tmp._r").isNotNull())
            .withColumn(region, F.col("_slice_tmp._r")).drop("_slice_tmp"))


def explode_sentiment_options(df: DataFrame, known: Sequence[str],
                              sentiment: str = "sentiment",
                              out: str = "sentiment_option") -> DataFrame:
    """One row per (row, sentiment option): all (null) and, for a known value, itself."""
    opts = F.array(F.struct(F.lit(True).alias("_a"), F.lit(None).cast("string").alias("_s")),
                   F.struct(F.lit(False).alias("_a"), F.col(sentiment).alias("_s")))
    known_value = F.col("_sopt_tmp._s").isin(*known) if known else F.lit(False)
    return (df.withColumn("_sopt_tmp", F.explode(opts))
            .where(F.col("_sopt_tmp._a") | F.coalesce(known_value, F.lit(False)))
            .withColumn(out, F.col("_sopt_tmp._s")).drop("_sopt_tmp"))


def number_in_order(df: DataFrame, order_col: str, out: str = "position") -> DataFrame:
    """Number rows 1, 2, 3... in ascending order of ``order_col`` without one big task.

    Rows are range-partitioned and sorted within partitions; each row gets
    its rank inside its partition, and each partition the number of rows
    before it, from a table of per-partition counts (one row per partition,
    so bounded by the partition count rather than by the data). The ordered
    rows are stored first, since ranges that are drawn twice can differ.
    """
    ordered = (df.repartitionByRange(order_col).sortWithinPartitions(order_col)
               .withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper bits.
    ordered = ordered.withColumn("_part", F.shiftright("_rid", 33)) \
        .withColumn("_seq", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_seq") + 1).cast("int"))
            .drop("_rid", "_part", "_seq", "_offset"))
