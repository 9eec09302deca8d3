"""Remove passages that occur earlier in the corpus, byte by byte, and keep the first copy.

A byte goes when a string of ``LENGTH`` bytes around it also starts earlier: when the longest previous factor at some
start reaches ``LENGTH``. For that question, suffixes need to be in order of their first ``LENGTH`` bytes only; suffixes
that agree there stand together by position, and each but the first has a smaller position before it.

Ordering every suffix would move the corpus a hundred times over. So starts are first taken in stretches that share an
anchor, the smallest hash of ``GRAM`` bytes within reach. Equal strings have equal anchors. A stretch that as
a whole equals an earlier one is settled at once, one whose anchor occurs nowhere else too. The rest, around the ends
of copied passages, is cut into pieces of ``PIECE`` starts that are judged in the same way by the bytes that all their
strings share, and only what is then left is ordered suffix by suffix.

A line that a third of all texts hold would bring their stretches together in one task. Such anchors are found first,
and their stretches meet only those they equal as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm.support import bytes_of, release_shuffles, settled
from kontor.llm.words import mix, prefix_sums, span_hashes, text_bytes, text_slices

LENGTH = 100
GRAM = 24
PIECE = 8
HOT_SHARE = 1024  # an anchor of more than one in so many stretches is hot


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, at: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of starts with a common anchor: (text, start, how many, bytes to the anchor, its hash, hash of all their bytes).

    ``at`` holds the bounds of the texts in ``data``; starts are counted in ``data``. No string leaves its text.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sums = prefix_sums(data)
    places = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(sums, places, places + GRAM)
    low = np.uint64((1 << int(len(data)).bit_length()) - 1)
    anchors = (window_minima(hashes & ~low | places.astype(np.uint64), length - GRAM + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(anchors)]
    opens = np.ones(len(anchors), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(opens)
    ends = np.minimum(np.append(starts[1:], len(anchors)), at[text[starts] + 1] - length + 1)
    whole = ends > starts
    starts, ends = starts[whole], ends[whole]
    return text[starts], starts, ends - starts, anchors[starts] - starts, hashes[anchors[starts]], span_hashes(sums, starts, ends + length - 1)


def pack(starts: np.ndarray, counts: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """A run as one number: where it starts in its text, how many starts it has, how far its anchor is from the first."""
    return starts << 16 | counts << 8 | reach


def starts_of(runs: pa.ListArray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every start of packed runs, one list for each text: (text, start in all data, bytes to the anchor)."""
    packed = runs.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    counts = packed >> 8 & 255
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    text = np.repeat(np.repeat(np.arange(len(runs)), np.diff(runs.offsets.to_numpy())), counts)
    return text, at[text] + np.repeat(packed >> 16, counts) + step, np.repeat(packed & 255, counts) - step


def scattered(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes of a slice repeat an earlier one, and all hashes, with one of its own for each repeat.

    Repeats are settled here, so that a common string leaves each slice once.
    """
    order = np.lexsort((places, docs, hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    own = mix(mix(docs.astype(np.uint64) + np.uint64(GRAM)) + places.astype(np.uint64))
    return again, np.where(again, own, hashes)


def run_rows(anchor: np.ndarray, same: np.ndarray, docs: np.ndarray, runs: np.ndarray, hot: np.ndarray) -> pa.RecordBatch:
    """Runs as ``sorted_out`` takes them: (anchor, same, doc, run), the lowest bit of ``run`` set for a known repeat.

    Repeats, and runs that are ``hot``, have their own hash for an anchor.
    """
    again, same = scattered(same, docs, runs)
    return pa.RecordBatch.from_arrays(
        [pa.array(x.view(np.int64)) for x in (np.where(again | hot, same, anchor), same, docs, runs * 2 + again)],
        names=["anchor", "same", "doc", "run"])


def hot_anchors(texts: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> np.ndarray:
    """The anchors, ``HOT_SHARE`` at most, that more than one in ``HOT_SHARE`` runs have, by what is frequent in each slice."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches):
            anchor, same = batch.column("anchor").to_numpy(), batch.column("same").to_numpy()
            found, n = np.unique(anchor[anchor != same], return_counts=True)
            often = (n >= 8) & (n * HOT_SHARE > batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array([None, *found[often].tolist()], pa.int64()),
                                              pa.array([batch.num_rows, *n[often].tolist()], pa.int64())], names=["anchor", "n"])

    top = (texts.mapInArrow(frequent, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n")).limit(HOT_SHARE + 1).collect())
    return np.array([r["anchor"] for r in top if r["anchor"] is not None and r["n"] * HOT_SHARE > top[0]["n"]], np.int64).view(np.uint64)


def sorted_out(runs: DataFrame) -> DataFrame:
    """Of the runs (anchor, same, doc, run), by doc: ``copied`` as a whole, or ``open`` as they may agree in part.

    Runs with their own hash for an anchor count as agreeing with others in part.
    """
    alike = Window.partitionBy("anchor", "same").orderBy("doc", "run")
    others = Window.partitionBy("anchor")
    return (runs.withColumn("again", (F.row_number().over(alike) > 1) | (F.col("run") % 2 == 1))
            .withColumn("mixed", (F.min("same").over(others) != F.max("same").over(others)) | (F.col("anchor") == F.col("same")))
            .where("again or mixed").withColumn("run", F.shiftright("run", 1))
            .groupBy("doc").agg(F.collect_list(F.when(F.col("again"), F.col("run"))).alias("copied"),
                                F.collect_list(F.when(~F.col("again"), F.col("run"))).alias("open")))


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Each text without the bytes that an earlier copy covers: (key, n_bytes, spans, kept).

    Earlier is a smaller key, or the same text further ahead. ``spans`` are the removed stretches (start, end) in
    bytes, ``kept`` the remaining bytes in a row, which may part a character. Whether a string is a repeat is judged on
    the texts as they came. Null texts count as empty. Keys are whole numbers that name one row each; rows without a
    key are returned whole.

    Strings are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), bytes_of(F.col(text)).alias("text"))

    def anchored(batches: Iterator[pa.RecordBatch], hot: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                text, starts, counts, reach, anchor, same = stretches(data, at, length)
                yield run_rows(anchor.view(np.uint64), same.view(np.uint64), part.column("doc").to_numpy()[text],
                               pack(starts - at[text], counts, reach), np.isin(anchor.view(np.uint64), hot))

    named = rows.where("doc is not null")
    schema = "anchor long, same long, doc long, run long"
    hot = hot_anchors(named, partial(anchored, hot=np.zeros(0, np.uint64)))
    marks = settled(sorted_out(named.mapInArrow(partial(anchored, hot=hot), schema)))
    release_shuffles(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                text, starts, reach = starts_of(part.column("open"), at)
                block = reach // PIECE
                first = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(starts + reach, prepend=-1) != 0))
                counts = np.diff(np.append(first, len(starts)))
                text, starts, reach, block = (x[first] for x in (text, starts, reach, block))
                sums, shared = prefix_sums(data), starts + reach - block * PIECE
                anchors = span_hashes(sums, starts + reach, starts + reach + GRAM)
                yield run_rows(span_hashes(sums, shared, shared + length - PIECE + 1), span_hashes(sums, starts, starts + counts + length - 1),
                               part.column("doc").to_numpy()[text], pack(starts - at[text], counts, reach), np.isin(anchors, hot))

    finer = sorted_out(named.join(marks.where(F.size("open") > 0).select("doc", "open"), "doc").mapInArrow(pieces, schema))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                text, starts, _ = starts_of(part.column("open"), at)
                hashes = span_hashes(prefix_sums(data), starts, starts + length)
                docs = part.column("doc").to_numpy()[text]
                again, hashes = scattered(hashes, docs, starts - at[text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(docs), pa.array((starts - at[text]) * 2 + again)], names=["suffix", "doc", "place"])

    ordered = Window.partitionBy("suffix").orderBy("doc", "place")
    found = (named.join(finer.where(F.size("open") > 0).select("doc", "open"), "doc")
             .mapInArrow(suffixes, "suffix long, doc long, place long")
             .withColumn("again", (F.row_number().over(ordered) > 1) | (F.col("place") % 2 == 1)).where("again")
             .groupBy("doc").agg(F.collect_list(F.floor(F.col("place") / 2)).alias("starts")))
    none = F.lit(None).cast("array<long>")
    copied = F.concat(F.coalesce("copied", F.array().cast("array<long>")), F.coalesce("more", F.array().cast("array<long>")))
    covered = (named.join(marks.select("doc", "copied"), "doc", "left").join(finer.select("doc", F.col("copied").alias("more")), "doc", "left")
               .join(found, "doc", "left").select("doc", "text", copied.alias("copied"), "starts")
               .unionByName(rows.where("doc is null").withColumns({"copied": none, "starts": none})))
    return _without(covered, key, length)


def _without(rows: DataFrame, key: str, length: int) -> DataFrame:
    """Cut what the starts in ``copied`` (runs) and ``starts`` cover out of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                kept, spans = [], []
                for text, runs, starts in zip(*[part.column(c) for c in ("text", "copied", "starts")]):
                    data = np.frombuffer(text.as_py(), np.uint8)
                    runs = np.asarray(runs.values if runs.is_valid else [], np.int64)
                    starts = np.asarray(starts.values if starts.is_valid else [], np.int64)
                    edges = np.bincount(np.concatenate([runs >> 16, starts]), minlength=len(data) + 1).astype(np.int64)
                    edges -= np.bincount(np.concatenate([(runs >> 16) + (runs >> 8 & 255) - 1, starts]) + length, minlength=len(data) + 1)
                    covered = np.cumsum(edges) > 0
                    kept.append(data[~covered[:-1]].tobytes())
                    bounds = np.flatnonzero(np.diff(covered, prepend=False))
                    spans.append([{"start": a, "end": b} for a, b in bounds.reshape(-1, 2).tolist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array([len(t) for t in part.column("text").to_pylist()], pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                    names=[key, "n_bytes", "spans", "kept"])

    return rows.select("doc", "text", "copied", "starts").mapInArrow(
        cut, f"`{key}` long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
