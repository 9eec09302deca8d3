"""Vectors packed into blocks of rows, and the grid in which blocks meet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with components that are all finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.coalesce(F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def packed(vectors: DataFrame, group: str, rows: int) -> DataFrame:
    """Blocks (group, block, blocks, ids, data) of about ``rows`` vectors (group, id, weight, vector double).

    A group of any size is spread over ``blocks`` blocks by a hash of the id. ``data`` holds the vectors
    as doubles, one after the other, and ``ids`` their ids in ascending order.
    """
    counts = vectors.groupBy(group).agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    placed = vectors.join(counts, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))

    def pack(f: pd.DataFrame) -> pd.DataFrame:
        f = f.sort_values("id", kind="stable")
        return pd.DataFrame({
            group: f[group].iloc[:1], "block": f["block"].iloc[:1], "blocks": f["blocks"].iloc[:1],
            "ids": [f["id"].to_numpy(np.int64).tobytes()], "weights": [f["weight"].to_numpy(np.int64).tobytes()],
            "data": [np.concatenate(f["vector"].to_list()).astype(np.float64).tobytes()]})

    kind = dict(vectors.dtypes)[group]
    return placed.groupBy(group, "block").applyInPandas(
        pack, f"{group} {kind}, block int, blocks int, ids binary, weights binary, data binary")


def unpacked(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix of vectors of one block."""
    found = np.frombuffer(ids, np.int64)
    return found, np.frombuffer(data, np.float64).reshape(len(found), -1)


def each_row(frames: Iterator[pd.DataFrame]) -> Iterator:
    for f in frames:
        yield from f.itertuples(index=False)
