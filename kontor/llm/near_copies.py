"""Near-duplicate documents: a Jaccard join of word n-gram sets by MinHash banding.

Band hashes decide which documents meet; whole n-gram sets decide whether they are linked. Documents that meet
are compared in tiles of bounded size, which return counts of links and the few links that hold a
group together. So a group of thousands of near copies costs no row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.linking import forest
from kontor.llm.support import components, settled
from kontor.llm.words import Words, mix, sums_by_text, text_slices, words

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_HASHES = 64
TILE_DOCS = 256
TILE_NGRAMS = 1 << 20
COLUMNS = 1 << 13


def bands_and_rows(similarity: float = SIMILARITY, recall: float = RECALL, most: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows for MinHash signatures of at most ``most`` hashes.

    A pair of the given similarity must share a band with probability ``recall``; more rows let fewer
    unlike pairs meet, so the highest number that leaves room for enough bands is taken.
    """
    for rows in range(most, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity ** rows)))) if similarity < 1 else 1
        if bands * rows <= most:
            return bands, rows
    raise ValueError("no banding reaches this recall; allow more hashes")


def ngrams(found: Words, n: int = NGRAM) -> Words:
    """Hashes of the word n-grams of each text; a text with fewer words has one, of all its words."""
    counts = np.where(found.counts > 0, np.maximum(found.counts - n + 1, 1), 0)
    first = np.cumsum(counts) - counts
    at = np.repeat(found.starts - first, counts) + np.arange(counts.sum())
    last = np.repeat(found.starts + found.counts, counts)
    padded = np.concatenate([found.hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for i in range(n):
        out = mix(out + np.where(at + i < last, padded[at + i], np.uint64(0)) + np.uint64(2 * i + 1))
    return Words(out, first, counts)


def signatures(found: Words, bands: int, rows: int) -> np.ndarray:
    """One hash for each text and band, from the minima of ``rows`` hash functions over its n-grams."""
    some = found.counts > 0
    out = np.zeros((len(found.counts), bands), np.uint64)
    if not some.any():
        return out
    rng = np.random.default_rng(5)
    starts = found.starts[some]
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for _ in range(rows):
            factor, shift = (rng.integers(1, 1 << 63, dtype=np.uint64) for _ in range(2))
            hashed = found.hashes * (factor | np.uint64(1)) + shift
            hashed >>= np.uint64(16)
            key = mix(key * np.uint64(31) + np.minimum.reduceat(hashed, starts))
        out[some, band] = key
    return out


def sketch(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Of each (id, text): (id, same, n, bands). ``same`` is equal for texts of equal words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(pc.utf8_lower(part.column("text")))
                order = np.arange(len(found.hashes), dtype=np.uint64) - np.repeat(found.starts, found.counts).astype(np.uint64)
                same = [sums_by_text(mix(found.hashes + mix(order * np.uint64(k))), found.starts, found.counts) for k in (3, 5)]
                grams = ngrams(found)
                keys = signatures(grams, bands, rows)
                ends = pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *[pa.array(s.view(np.int64)) for s in same], pa.array(grams.counts.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(keys.ravel().view(np.int64)))],
                    names=["id", "same", "same2", "n", "bands"])

    return docs.mapInArrow(run, "id long, same long, same2 long, n long, bands array<long>")


def shared_ngrams(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``a`` shares with each set of ``b``.

    Sets become rows of 0 and 1 over the n-grams that both sides have, multiplied block by block.
    """
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(flat_a, flat_b)
    out = np.zeros((len(a), len(b)), np.float32)

    def placed(flat: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(common, flat), max(len(common) - 1, 0))
        hit = common[at] == flat
        order = np.argsort(at[hit], kind="stable")
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[hit][order], at[hit][order]

    if len(common):
        sides = placed(flat_a, a), placed(flat_b, b)
        for low in range(0, len(common), COLUMNS):
            blocks = []
            for (row, column), sets in zip(sides, (a, b)):
                x, y = np.searchsorted(column, [low, low + COLUMNS])
                block = np.zeros((len(sets), min(COLUMNS, len(common) - low)), np.float32)
                block[row[x:y], column[x:y] - low] = 1
                blocks.append(block)
            out += blocks[0] @ blocks[1].T
    return out


def _compare(tile: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links inside one cell of a bucket: rows (id, links) and (id, other)."""
    side = tile["side"].to_numpy()
    band = int(tile["band"].iloc[0])
    parts = [tile[side == s] for s in (0, 1)]
    alone = tile["x"].iloc[0] == tile["y"].iloc[0]
    if alone:
        parts[1] = parts[0]
    if not len(parts[0]) or not len(parts[1]):  # a bucket of few long texts can have empty tiles
        return pd.DataFrame({"id": [], "links": [], "other": []})
    sets = [[np.frombuffer(x, np.int64) for x in p["grams"]] for p in parts]
    sizes = [np.array([len(s) for s in x], np.float64) for x in sets]
    shared = shared_ngrams(*sets).astype(np.float64)
    linked = shared >= similarity * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-9
    keys = [np.stack(p["bands"].to_list()) for p in parts]
    for earlier in range(band):  # a pair counts in the first band where it meets
        linked &= keys[0][:, earlier][:, None] != keys[1][:, earlier][None, :]
    if alone:
        np.fill_diagonal(linked, False)
    ids, weights = ([p[c].to_numpy() for p in parts] for c in ("id", "copies"))
    counted = [(ids[0], linked @ weights[1])] + ([] if alone else [(ids[1], weights[0] @ linked)])
    a, b = forest(linked, ids[0], ids[1])
    none = np.full(len(a), 0)
    return pd.DataFrame({
        "id": np.concatenate([*(i for i, _ in counted), a]), "links": np.concatenate([*(n for _, n in counted), none]),
        "other": np.concatenate([*(i for i, _ in counted), b])}).query("links > 0 or id != other")


def join_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", similarity: float = SIMILARITY,
                     recall: float = RECALL) -> DataFrame:
    """Link documents whose sets of five-word sequences have a Jaccard similarity of ``similarity`` or more.

    Returns one row for each document: (key, class_id, n_links, copy_of). ``n_links`` counts the other
    documents linked to it, ``class_id`` is the smallest key that can be reached by links, itself included,
    and ``copy_of`` the smallest key with the same words. Words are lower-cased and parted by white space; a
    text of fewer than five words is one sequence. Texts without words, null ones too, link with nothing.
    Keys are whole numbers; rows with the same key are one document, rows without a key stay alone.

    Pairs that meet in a band are always compared in full; a pair at the limit meets with probability
    ``recall``, a closer one more surely.
    """
    bands, rows = bands_and_rows(similarity, recall)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sketches = settled(sketch(texts, bands, rows))
    classes = (sketches.where("n > 0 and id is not null").groupBy("same", "same2")
               .agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies")))
    classes = settled(sketches.join(classes, ["same", "same2"])
                      .where("n > 0").select("id", "first", "copies", "n", F.when(F.col("id") == F.col("first"), F.col("bands")).alias("bands")))
    reps = classes.where("id = first").dropDuplicates(["id"])
    met = reps.select("id", "n", F.posexplode("bands").alias("band", "bucket"))
    buckets = (met.groupBy("band", "bucket").agg(
        F.count("*").alias("docs"), F.sum("n").alias("grams"), F.bit_xor(F.xxhash64("id")).alias("members"), F.min("id").alias("low"))
        .where("docs > 1"))
    # The same documents often meet in several bands; they need to be compared in one of them only.
    kept = (buckets.groupBy("docs", "members", "low").agg(F.min(F.struct("band", "bucket", "grams")).alias("b"))
            .select("b.band", "b.bucket", F.ceil(F.greatest(F.col("docs") / TILE_DOCS, F.col("b.grams") / TILE_NGRAMS)).cast("int").alias("tiles")))
    tile = F.pmod(F.xxhash64("id", "band"), F.col("tiles")).cast("int")
    cells = met.join(kept, ["band", "bucket"]).withColumn("tile", tile).select("id", F.struct(
        "band", "bucket", "tile", "tiles").alias("cell"))
    meetings = cells.groupBy("id").agg(F.collect_list("cell").alias("cells")).join(reps.select("id", "copies", "bands"), "id")
    wanted = texts.join(meetings, "id")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "copies", "bands", "cells"]
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = ngrams(words(pc.utf8_lower(part.column("text"))))
                sets = [np.unique(found.hashes[s: s + c]).tobytes() for s, c in zip(found.starts, found.counts)]
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], pa.array(sets, pa.binary())], names=[*names, "grams"])

    sets = wanted.mapInArrow(grams, "id long, copies long, bands array<long>, "
                             "cells array<struct<band:int,bucket:long,tile:int,tiles:int>>, grams binary")
    # Each tile of a bucket meets itself and every other tile once.
    placed = (sets.withColumn("cell", F.explode("cells")).drop("cells")
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("cell.tiles") - 1)))
              .select("id", "copies", "bands", "grams", "cell.band", "cell.bucket",
                      F.least("cell.tile", "with").alias("x"), F.greatest("cell.tile", "with").alias("y"),
                      (F.col("cell.tile") > F.col("with")).cast("int").alias("side")))
    found = settled(placed.groupBy("band", "bucket", "x", "y").applyInPandas(
        lambda tile: _compare(tile, similarity), "id long, links long, other long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    roots = components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "first")
    known = (classes.select("id", "first", "copies").distinct().join(links, "first", "left").join(roots, "first", "left")
             .select("id", F.coalesce("root", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.col("first").alias("copy_of")))
    return (docs.select(F.col(key)).join(known, F.col(key).cast("long") == known["id"], "left")
            .select(key, F.coalesce("class_id", F.col(key).cast("long")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("copy_of", F.col(key).cast("long")).alias("copy_of")))
