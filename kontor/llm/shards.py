"""Cut a corpus into shards of nearly equal bytes without parting equal texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.support import bytes_of, running_sum, settled

ROW_OVERHEAD = 16
CELLS_PER_SHARD = 1 << 12


def cut_points(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First group of each shard when ordered groups are dealt so that the largest shard is smallest.

    A binary search finds the smallest capacity for which greedy filling needs no more than ``shards``
    shards. Groups are never parted, so one large group can set the capacity. Within it, each shard then ends
    as near as possible to an equal share of what is left, so that the other shards stay alike too. No shard is
    empty while another holds several groups; with too few groups the last shards start past the last one.
    """
    sizes = np.asarray(sizes, np.int64)
    filled = np.flatnonzero(sizes)
    ends = np.append(0, np.cumsum(sizes[filled]))
    groups, total = len(filled), int(ends[-1])

    def next_starts(capacity: int) -> np.ndarray:
        return np.searchsorted(ends, ends[:-1] + capacity, "right") - 1

    def needed(capacity: int) -> int:
        after, at, n = next_starts(capacity), 0, 0
        while at < groups and n <= shards:
            at, n = int(after[at]), n + 1
        return n

    low, high = max(int(np.max(sizes, initial=0)), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if needed(middle) <= shards:
            high = middle
        else:
            low = middle + 1

    after = next_starts(low)
    short = np.zeros(groups + 1, np.int64)  # shards needed from each group on
    for at in range(groups - 1, -1, -1):
        short[at] = short[after[at]] + 1
    starts, at = [], 0
    for left in range(shards - 1, -1, -1):
        starts.append(at)
        if at < groups:
            first = max(at + 1, int(np.searchsorted(-short, -left)))  # from there on the shards left suffice
            last = max(first, min(int(after[at]), groups - left))
            share = ends[at] + (total - ends[at]) / (left + 1)
            best = int(np.searchsorted(ends, share))
            if best > 0 and share - ends[best - 1] <= ends[min(best, groups)] - share:
                best -= 1
            at = min(max(best, first), last)
    return np.append(filled, len(sizes))[starts] if groups else np.full(shards, len(sizes))


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id",
                    cells: int | None = None) -> DataFrame:
    """Deal documents into ``shards`` shards: (key, size, text_crc32, shard, slot).

    Equal texts share a shard. Texts are ordered by a hash and grouped into ``cells`` ranges of it, 4,096 for each
    shard, the atomic groups of the partition; their sizes, ``cells`` numbers whatever the corpus holds,
    are all that reaches the driver. ``slot`` numbers the documents of a shard from 0 without gaps.
    A document's size is its UTF-8 bytes plus ``ROW_OVERHEAD``. A null text counts as empty and an
    empty table gives no rows. Other columns are left out.
    """
    cells = cells or shards * CELLS_PER_SHARD
    raw = bytes_of(F.col(text))
    sized = settled(docs.select(
        F.col(key), (F.octet_length(raw) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.pmod(F.xxhash64(raw), F.lit(cells)).alias("_cell_of_text")))
    held = np.zeros(cells, np.int64)
    for row in sized.groupBy("_cell_of_text").agg(F.sum("size").alias("size")).collect():
        held[row["_cell_of_text"]] = row["size"]
    starts = cut_points(held, shards)[1:]
    shard = sum(((F.col("_cell_of_text") >= int(s)).cast("int") for s in starts), F.lit(0))
    dealt = sized.withColumn("shard", shard).withColumn("_one", F.lit(1).cast("long"))
    return running_sum(dealt, "shard", key, "_one", "slot").select(key, "size", "text_crc32", "shard", "slot")
