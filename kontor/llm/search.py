"""Exact top-k search by inner product with MaxScore pruning.

Each component of a query is a term, and each block of vectors keeps, for every term, the list of its values and
their range. From the ranges follows the most that a term can add to a score. Terms that together can't reach the
score needed for the top k are non-essential: they are looked up only for vectors that can still
get there by the essential ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm.blocks import each_row, packed, unpacked, usable

BLOCK_ROWS = 1 << 14
SCALE = 64
STEP = 8


def top_of_block(query: np.ndarray, own: int, ids: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best vectors of a block for one query, ties to smaller ids: (places, scores).

    ``terms`` has a row for each term with its value in every vector; ``low`` and ``high`` are the rows' ranges.
    ``own`` is left out. All numbers are whole, so sums are exact in any order.
    """
    best = np.maximum(query * low, query * high)
    order = np.argsort(-best, kind="stable")
    alone = ids != own
    # The scores of a few vectors give a first bound on what the k-th best must reach.
    probe = np.flatnonzero(alone)[: 16 * k]
    if len(probe) <= k:
        return probe, query @ terms[:, probe]
    needed = np.partition(query @ terms[:, probe], -k)[-k]
    rest = best[order][::-1].cumsum()[::-1]
    essential = max(1, int(np.argmax(rest < needed)) if (rest < needed).any() else len(order))
    scores = query[order[:essential]] @ terms[order[:essential]]
    at = np.flatnonzero(alone & (scores + (rest[essential] if essential < len(order) else 0) >= needed))
    scores = scores[at]
    for done in range(essential, len(order), STEP):
        take = order[done: done + STEP]
        scores = scores + query[take] @ terms[np.ix_(take, at)]
        left = rest[done + STEP] if done + STEP < len(order) else 0
        if len(at) > k:
            needed = max(needed, np.partition(scores, -k)[-k] + least_rest(query, low, high, order[done + STEP:]))
        competitive = scores + left >= needed
        at, scores = at[competitive], scores[competitive]
    first = np.lexsort((ids[at], -scores))[:k]
    return at[first], scores[first]


def least_rest(query: np.ndarray, low: np.ndarray, high: np.ndarray, terms: np.ndarray) -> float:
    """The least that the given terms can add to any score."""
    return float(np.minimum(query[terms] * low[terms], query[terms] * high[terms]).sum())


def exact_type(largest_query: float, largest_value: float, terms: int) -> type:
    """The fastest number type in which sums of ``terms`` products of whole numbers stay exact."""
    top = largest_query * largest_value * terms
    return np.float32 if top < 2 ** 24 else np.float64 if top < 2 ** 53 else object


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding", key: str = "vec_id",
          block_rows: int = BLOCK_ROWS, scale: int = SCALE) -> DataFrame:
    """For each row that ``is_query`` marks, the k best other rows by inner product: (query_id, rank, key, score).

    Components x count as floor(scale * x), so scores are whole numbers; ties go to smaller keys. Vectors that are
    null, empty or hold null or non-finite components take no part, and only vectors of equal length are compared.

    Queries and vectors are packed into blocks; every block of queries meets every block of vectors once, by an
    equi-join on the pair of block numbers. Each meeting returns at most k rows for a query; these are merged.
    """
    good = vectors.where(usable(F.col(vector))).select(
        F.col(key).alias("id"), F.lit(1).alias("weight"), F.size(vector).alias("length"), is_query.alias("query"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    shards = packed(good, "length", block_rows)
    asked = packed(good.where("query"), "length", block_rows)
    grid = (shards.join(asked.groupBy("length").agg(F.first("blocks").alias("_asked")), "length")
            .withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_asked") - 1))))
    pairs = grid.join(asked.select("length", F.col("block").alias("_with"), F.col("ids").alias("query_ids"), F.col("data").alias("queries")),
                      ["length", "_with"])
    # Half a block of queries in each row keeps all cores busy when there are few blocks.
    parts = 16
    spread = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition("length", "_with", "block", "part")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in each_row(frames):
            ids, matrix = unpacked(row.ids, row.data)
            query_ids, queries = (x[row.part::parts] for x in unpacked(row.query_ids, row.queries))
            if not len(queries):
                continue
            kind = exact_type(np.abs(queries).max(), np.abs(matrix).max(), matrix.shape[1])
            if kind is object:
                matrix, queries = (np.vectorize(int, otypes=[object])(x) for x in (matrix, queries))
            terms, queries = np.ascontiguousarray(matrix.T.astype(kind)), queries.astype(kind)
            low, high = terms.min(axis=1), terms.max(axis=1)
            out = [top_of_block(q, own, ids, terms, low, high, k) for q, own in zip(queries, query_ids)]
            yield pd.DataFrame({
                "query_id": np.repeat(query_ids, [len(at) for at, _ in out]), "id": np.concatenate([ids[at] for at, _ in out]),
                "score": np.concatenate([s for _, s in out]).astype(np.int64)})

    found = spread.select("part", "ids", "data", "query_ids", "queries").mapInPandas(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
