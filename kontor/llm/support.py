"""Steps that several corpus operators share: settled tables, split running sums, components."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kontor.session import checkpoint_root

ROWS_PER_CELL = 1 << 13


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, so that later steps reread it.

    The lineage ends there: when an executor is lost, its rows are read again, not computed again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps that are settled.

    It does so once the driver's garbage is collected, which may otherwise come long after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def running_sum(df: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come before.

    The rows of a group stand in the order of (a hash of ``order``, ``order``), which is the same
    on every run. One group may hold most rows, so it is cut into cells of about ``ROWS_PER_CELL``
    rows by that hash; each cell is summed on its own and starts from the total of the cells
    before it. ``df`` is read twice, so it should be settled; ``order`` should be unique.
    """
    cells = df.count() // ROWS_PER_CELL + 1
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    carry = (dealt.groupBy(group, "_cell").agg(F.sum(value).alias("_held"))
             .select(F.col(group).alias("_group"), F.col("_cell").alias("_at"),
                     F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_carry")))
    inside = (Window.partitionBy(group, "_cell").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(carry, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_at")))
            .withColumn(name, F.col("_carry") + F.col("_inside"))
            .drop("_cell", "_inside", "_group", "_at", "_carry"))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, root) for each linked node.

    ``root`` is the smallest node that can be reached. Each turn links every node's larger
    neighbours to its smallest one, then its smaller ones, until nothing changes (alternating
    large and small stars). Links are merged before each shuffle and no component is gathered
    in one place; the turns grow with the logarithm of the longest chain.
    """
    links = settled(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct())
    mark = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x")
        ).select("x.*").where("a != b").distinct()
        links = settled(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now


def bytes_of(text: Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))
