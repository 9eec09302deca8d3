"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.support import running_sum, settled

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
OUTPUT_SHARDS = 256
MOST_PASSES = 3
ROUNDS = 4


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> np.ndarray:
    """Share out the sum of ``sizes`` by weight; no share exceeds ``most`` times its own size.

    What a capped source can't take goes to the others by weight, until no share is too large.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), sizes > 0
    left = sizes.sum()
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        over = open_ & (share > most * sizes)
        if not over.any():
            return targets + share
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        open_ &= ~over
    return targets


def shard_counts(quotas: np.ndarray, shard_blocks: int, seed: int) -> list[np.ndarray]:
    """Blocks of each source for one output shard after the other.

    Each shard's counts are a multinomial draw by what is left of the quotas, so the last shard
    ends exactly at them.
    """
    rng, left, out = np.random.default_rng(seed), quotas.astype(np.int64).copy(), []
    while left.sum() > 0:
        size, counts = min(shard_blocks, int(left.sum())), np.zeros(len(left), np.int64)
        while (short := size - int(counts.sum())) > 0:
            rest = left - counts
            counts += np.minimum(rng.multinomial(short, rest / rest.sum()), rest)
        left -= counts
        out.append(counts)
    return out


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0..n-1 for each key, by a small Feistel network.

    Values that fall outside 0..n-1 are sent through again until they fall inside, which keeps it
    one to one. Nothing is stored, so an index of any size can be mapped anywhere.
    """
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(ROUNDS):
            f = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((f >> np.uint64(40)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo]]
    return out.astype(np.int64)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 17,
                block_words: int = BLOCK_WORDS, shard_blocks: int | None = None,
                text: str = "text", key: str = "doc_id", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Draw blocks of words from every source so that the mix meets its target weights.

    The words of a source stand in a row and are cut into blocks of ``block_words``. Sources by
    code point, null last, weigh ``weights`` in turn and share the words of the whole corpus;
    none is taken more than ``MOST_PASSES`` times over. Output shards draw how many blocks they take
    of each source (``shard_blocks`` each, by default so many that there are about 256 shards); slot by slot, these go through the source's own permutation of its blocks, a
    new one for each pass.

    Returns two tables. documents: (key, source, size, first_word, source_size, target), where
    first_word is the document's place in its source. blocks: (source, block, shard, slot, pass),
    one row for each block that the mix takes. Only totals by source come to the driver; there is
    one weight for each. Same rows and seed, same mix. A null text has no words and is never taken;
    an empty table gives two empty ones.
    """
    sizes = settled(docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"),
                                F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda r: (r["source"] is None, r["source"] or ""))
    held = np.array([r["size"] for r in totals], np.int64)
    targets = capped_targets(held, [weights[i % len(weights)] for i in range(len(totals))])
    blocks = -(-held // block_words)
    quotas = np.minimum(np.rint(targets * blocks / np.maximum(held, 1)), MOST_PASSES * blocks).astype(np.int64)
    spark = docs.sparkSession
    by_source = spark.createDataFrame(
        [(r["source"], int(h), float(t)) for r, h, t in zip(totals, held, targets)],
        "_of string, source_size long, target double")
    placed = (running_sum(sizes, "source", "doc_id", "size", "first_word")
              .join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
              .withColumnRenamed("doc_id", key))

    shard_blocks = shard_blocks or max(1, -(-int(quotas.sum()) // OUTPUT_SHARDS))
    drawn, taken = [], np.zeros(len(held), np.int64)
    for shard, counts in enumerate(shard_counts(quotas, shard_blocks, seed)):
        at = 0
        for i in np.flatnonzero(counts):
            drawn.append((totals[i]["source"], int(i), shard, at, int(taken[i]), int(counts[i]), int(blocks[i])))
            at += int(counts[i])
        taken += counts
    ranges = spark.createDataFrame(
        drawn, "source string, _i int, shard int, _slot long, _first long, _n long, _blocks long")

    def place(frames):
        for f in frames:
            turn = f["_first"].to_numpy() // np.maximum(f["_blocks"].to_numpy(), 1)
            seeds = f["_i"].to_numpy() * 1_000_003 + turn * 7919 + seed
            f["block"] = permuted(f["_first"].to_numpy() % f["_blocks"].to_numpy(), f["_blocks"].to_numpy(), seeds)
            f["pass"] = turn.astype(np.int32)
            yield f[["source", "block", "shard", "slot", "pass"]]

    slots = (ranges.repartition("source", "shard")
             .select("source", "_i", "shard", "_slot", "_first", "_blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("_k"))
             .select("source", "_i", "shard", "_blocks", (F.col("_slot") + F.col("_k")).alias("slot"),
                     (F.col("_first") + F.col("_k")).alias("_first")))
    return placed, slots.mapInPandas(place, "source string, block long, shard int, slot long, pass int")


def taken_parts(documents: DataFrame, blocks: DataFrame, key: str = "doc_id",
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document: (key, pass, start, end), words counted from the document's first.

    Documents are joined to the drawn blocks by source and block index.
    """
    first, last = F.col("first_word"), F.col("first_word") + F.col("size")
    spans = (documents.where("size > 0").select(
        F.col(key), F.col("source"), "size", "first_word",
        F.explode(F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words))).alias("block")))
    # The plan takes the drawn blocks for few, as they unfold from short ranges, and would broadcast them all.
    taken = blocks.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "pass").hint("merge")
    start = F.greatest(F.col("block") * block_words, first) - first
    end = F.least((F.col("block") + 1) * block_words, last) - first
    return (spans.join(taken, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
            .select(key, "pass", start.alias("start"), end.alias("end")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 17, text: str = "text",
                    key: str = "doc_id", source: str = "source", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents as the mix takes them, with all their columns: one row for each pass over a document.

    A document that the mix takes three times over comes three times, one that it doesn't take is left out. Where only
    some blocks of a document are taken, its text is cut to their words, white space between them included.
    """
    placed, blocks = mix_sources(docs, weights, seed, block_words, text=text, key=key, source=source)
    taken = (taken_parts(placed, blocks, key, block_words).groupBy(F.col(key).alias("_key"), "pass").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_parts"), F.sum(F.col("end") - F.col("start")).alias("_taken"))
        .drop("pass").join(placed.select(F.col(key).alias("_key"), F.col("size").alias("_size")), "_key"))
    content = F.col("_row")[text]
    words = F.regexp_extract_all(content, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(
        words, (p["start"] + 1).cast("int"), (p["end"] - p["start"]).cast("int")))), "")
    whole = F.when(F.col("_taken") == F.col("_size"), content).otherwise(cut)
    rows = docs.select(F.col(key).alias("_key"), F.struct(*docs.columns).alias("_row"))  # callers may use any column name
    return rows.join(taken, "_key").select(F.col("_row").withField(text, whole).alias("_row")).select("_row.*")
