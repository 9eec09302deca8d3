"""Near-duplicate embeddings: all pairs above a cosine, found with 8-bit products and exact rechecks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.blocks import each_row, packed, unpacked, usable
from kontor.llm.linking import forest
from kontor.llm.support import components, settled

COSINE = 0.93
TILE_ROWS = 1 << 10
DENSE = 8


class Quantised(NamedTuple):
    """Unit vectors, their 8-bit form, the step of each vector and the length of what rounding lost."""

    unit: np.ndarray
    small: np.ndarray
    step: np.ndarray
    lost: np.ndarray


def quantise(matrix: np.ndarray) -> Quantised:
    """Scale rows to length 1 and round them to -127 .. 127 steps of their own."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / step[:, None])
    return Quantised(unit, small.astype(np.int8), step, np.linalg.norm(unit - small * step[:, None], axis=1))


def linked_pairs(a: Quantised, b: Quantised, cosine: float) -> np.ndarray:
    """Which rows of ``a`` have at least the given cosine with which rows of ``b``.

    With x = x' + e and y = y' + f, where x' and y' are the rounded vectors, x.y differs from x'.y' by
    x.f + e.y', at most |f| + |e| (1 + |f|). Only pairs that can reach the limit within this bound are computed
    again in double precision.
    """
    # Whole numbers up to 127 * 127 * length are exact in these types.
    kind = np.float32 if a.small.shape[1] < 1000 else np.float64
    rough = (a.small.astype(kind) @ b.small.astype(kind).T) * a.step[:, None] * b.step[None, :]
    bound = b.lost[None, :] + a.lost[:, None] * (1 + b.lost[None, :]) + 1e-6
    possible = rough >= cosine - bound
    rows, columns = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
    if not len(rows):
        return possible
    if possible.sum() * DENSE < len(rows) * len(columns):
        x, y = np.nonzero(possible)
        possible[x, y] = np.einsum("ij,ij->i", a.unit[x], b.unit[y]) >= cosine
    else:
        possible[np.ix_(rows, columns)] &= a.unit[rows] @ b.unit[columns].T >= cosine
    return possible


def link_vectors(vectors: DataFrame, cosine: float = COSINE, vector: str = "embedding", key: str = "vec_id",
                 label: str = "label", tile_rows: int = TILE_ROWS) -> DataFrame:
    """Link vectors of equal label with a cosine of at least ``cosine``: (key, n_links, component_id, kept).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest key that can be reached
    by links, and ``kept`` marks the vector that has it. Vectors without a label, and those that are null, zero or
    hold null or non-finite components, stay alone; so do vectors of different length.

    Equal vectors of a label are compared once and counted as often as they occur. The others are packed into tiles,
    and every two tiles of a label meet once. A meeting returns counts and the fewest links that hold its
    groups together, so no row is made for each pair.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    good = rows.where(F.col("label").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).withColumn(
        "group", F.concat_ws(":", F.size("vector"), "label"))
    # -0.0 and 0.0 are the same number but not the same bytes.
    alike = F.transform("vector", lambda x: x + F.lit(0.0))
    named = settled(good.select("id", "group", alike.alias("vector")).withColumn("same", F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256)))
    firsts = settled(named.groupBy("group", "same").agg(
        F.min("id").alias("first"), F.count("*").alias("weight"), F.first("vector").alias("vector")))
    tiles = settled(packed(firsts.select("group", F.col("first").alias("id"), "weight", "vector"), "group", tile_rows))
    left = tiles.withColumn("_with", F.explode(F.sequence(F.col("block"), F.col("blocks") - 1)))
    right = tiles.select("group", F.col("block").alias("_with"), *[F.col(c).alias(f"{c}2") for c in ("ids", "weights", "data")])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in each_row(frames):
            (a, x), (b, y) = unpacked(row.ids, row.data), unpacked(row.ids2, row.data2)
            linked = linked_pairs(quantise(x), quantise(y), cosine)
            same = row.block == row.other_block
            if same:
                np.fill_diagonal(linked, False)
            n = [(a, linked @ np.frombuffer(row.weights2, np.int64))]
            if not same:
                n.append((b, np.frombuffer(row.weights, np.int64) @ linked))
            c, d = forest(linked, a, b)
            out = pd.DataFrame({"id": np.concatenate([*(i for i, _ in n), c]),
                                "links": np.concatenate([*(m for _, m in n), np.zeros(len(c), np.int64)]),
                                "other": np.concatenate([*(i for i, _ in n), d])})
            yield out[(out["links"] > 0) | (out["id"] != out["other"])]

    met = left.join(right, ["group", "_with"]).repartition("group", "block", "_with")
    found = settled(met.select("ids", "data", "block", F.col("_with").alias("other_block"), "weights", "ids2", "weights2", "data2")
                    .mapInPandas(compare, "id long, links long, other long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    roots = components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "first")
    known = (named.select("id", "group", "same").join(firsts.drop("vector"), ["group", "same"])
             .join(links, "first", "left").join(roots, "first", "left")
             .select("id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("root", "first").alias("root")))
    root = F.coalesce("root", F.col("id"))
    return (rows.select("id").join(known, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), (F.col("id") == root).alias("kept")))
