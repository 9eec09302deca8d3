"""Keyed ordered scans: a fold over each key's rows in a fixed order.

Some ledger rules depend on every earlier decision of the same account (the
overdraft rule, fixed activation windows), so they cannot be written as window
sums. The scan hash-partitions by key, sorts within partitions (an external
sort that spills), and streams each partition's Arrow batches through a fold
that carries its state from batch to batch. Memory stays bounded however long
an account's history is: no group is ever collected into one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TASK_ROWS = 1 << 20

Fold = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def keyed_ordered_scan(df: DataFrame, keys: list[str], order: list[str], fold: Fold,
                       schema: T.StructType, num_partitions: int | None = None) -> DataFrame:
    """Run ``fold`` over ``df`` grouped by ``keys`` and sorted by ``keys + order``.

    Rows of one key arrive at the fold consecutively and in order; the fold
    sees a key change by comparing key values.
    """
    cols = [F.col(k) for k in keys]
    parts = df.repartition(num_partitions, *cols) if num_partitions else df.repartition(*cols)
    return parts.sortWithinPartitions(*keys, *order).mapInArrow(fold, schema)


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` to tasks of about ``TASK_ROWS`` each.

    Log positions shrink to a few bytes each in a shuffle. Tasks cut by shuffled size would hold
    millions of them, and need memory for all at once.
    """
    return df.repartition(tasks_for(df, rows), *keys)


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks share ``rows`` rows of ``df``: about ``TASK_ROWS`` each, and no fewer than can run at once."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def row_values(batch: pa.RecordBatch, columns: list[str], row: int) -> tuple:
    """The values of ``columns`` in one row."""
    return tuple(batch.column(c)[row].as_py() for c in columns)


def changes(batch: pa.RecordBatch, columns: list[str], last: tuple | None) -> np.ndarray:
    """For each row, whether ``columns`` differ from the row before; ``last`` is the row before the batch."""
    fresh = np.zeros(batch.num_rows, bool)
    for name in columns:
        codes = batch.column(name).dictionary_encode().indices.fill_null(-1).to_numpy()
        fresh[1:] |= codes[1:] != codes[:-1]
    fresh[0] = last is None or row_values(batch, columns, 0) != last
    return fresh


def batch_with(batch: pa.RecordBatch, names: list[str], extra: dict[str, pa.Array],
               keep: np.ndarray | None) -> pa.RecordBatch:
    """Pass-through columns of ``batch`` plus computed ones, optionally filtered."""
    arrays = [batch.column(n) for n in names] + list(extra.values())
    out = pa.RecordBatch.from_arrays(arrays, names=names + list(extra.keys()))
    if keep is not None and not keep.all():
        out = out.filter(pa.array(keep))
    return out


def ranged_running_count(df: DataFrame, keys: list[str], order: str, flag: F.Column, name: str,
                         range_size: int = 1 << 16) -> DataFrame:
    """Add ``name``: how many rows of the same ``keys`` up to this one (by ``order``) have ``flag``.

    A count is associative, so it need not run over a whole key in one task:
    rows are cut into ranges of ``range_size`` values of ``order``, counted
    inside each range by a window over that range only, and seeded with the
    total of all earlier ranges of the key (a window over one row per range).
    ``order`` must be an integer column, unique within a key.
    """
    flagged = df.withColumn("_flag", flag.cast("long")).withColumn(
        "_range", F.floor(F.col(order) / F.lit(range_size)))
    per_range = flagged.groupBy(*keys, "_range").agg(F.sum("_flag").alias("_in_range"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.withColumn("_carry", F.coalesce(F.sum("_in_range").over(earlier), F.lit(0))).drop("_in_range")
    inside = (Window.partitionBy(*keys, "_range").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = flagged.withColumn("_local", F.sum("_flag").over(inside))
    return (local.join(carry, keys + ["_range"])
            .withColumn(name, F.col("_carry") + F.col("_local"))
            .drop("_flag", "_range", "_carry", "_local"))
