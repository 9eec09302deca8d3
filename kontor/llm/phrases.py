"""Frequent phrases of each language, and those whose words belong together.

Phrases of all lengths are counted side by side while the corpus is scanned shard by shard, in circles. A phrase is
counted from the moment on at which both phrases one word shorter inside it were seen often enough, and is complete
once it has been counted in every shard. Most rare word sequences are never counted that way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.llm import words as W
from kontor.session import fresh_dir

SHARDS = 3
FILTER_BITS = 26  # of the filter of frequent phrases: 8 MB whatever the corpus holds
SLICE_BYTES = 1 << 21
LINE_BYTES = 1 << 20
BLANK, BREAK = 0x20, 0x0A

_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\x0a\x0b\x0c\x0d")] = 2

LINES = "shard int, lang string, line binary"
COUNTS = "lang string, words int, phrase string, n long, since int"


def plain_lines(shards: int):
    """Texts in lower case (A-Z), one blank between words, one line break where a piece ends."""

    def run(batches):
        dealt = 0
        for batch in batches:
            for part in W.text_slices(batch, "text"):
                data, at = W.text_bytes(part.column("text"))
                data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
                kind = _KIND[data]
                inside = kind == 0
                gaps = np.flatnonzero(~inside[1:] & inside[:-1]) + 1  # every text ends in a line break
                kept = inside.copy()
                kept[gaps] = True
                breaks = np.flatnonzero(kind == 2)
                following = np.append(np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, len(data))
                following = following[np.searchsorted(following, gaps)]
                data[gaps] = np.where(np.searchsorted(breaks, following) > np.searchsorted(breaks, gaps), BREAK, BLANK)
                short = np.append(0, np.cumsum(kept))[at]
                lines, langs, plain = [], [], data[kept].tobytes()
                for lang, a, b in zip(part.column("lang").to_pylist(), short[:-1].tolist(), short[1:].tolist()):
                    while a < b:
                        to = b if b - a <= LINE_BYTES else plain.find(b"\n", a + LINE_BYTES, b) + 1
                        lines.append(plain[a:to])
                        langs.append(lang)
                        a = to
                shard = (np.arange(len(lines)) + dealt) % shards
                dealt += len(lines)
                yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), pa.array(langs, pa.string()),
                                                  pa.array(lines, pa.binary())], names=["shard", "lang", "line"])

    return run


def keys_of(phrases: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """One hash for a phrase in a language."""
    return W.mix(phrases ^ (langs * np.uint64(0x9E3779B97F4A7C15)))


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Hash of each whole text."""
    data, at = W.text_bytes(texts)
    return W.span_hashes(W.prefix_sums(data), at[:-1], at[1:])


def holds(filter_words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has each key. It knows all keys put in, and by chance a few others."""
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (filter_words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as a string."""
    sizes = ends - starts
    at = np.append(0, np.cumsum(sizes))
    taken = data[np.arange(at[-1], dtype=np.int64) + np.repeat(starts - at[:-1], sizes)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(at.astype(np.int32)), pa.py_buffer(taken))


def shard_counts(step: int, longest: int, known, before):
    """Count the phrases of a shard whose inner phrases are ``known`` to be frequent but weren't ``before``.

    ``before`` is the filter that the shard was last scanned with, or None on the first scan, which
    counts single words too. Row '' of a language holds the number of its words.
    """

    def run(batches):
        now, old = known.value, None if before is None else before.value
        for batch in batches:
            for part in W.text_slices(batch, "line", SLICE_BYTES):
                data, at = W.text_bytes(part.column("line"))
                stops = np.flatnonzero((data == BLANK) | (data == BREAK))
                if not len(stops):
                    continue
                starts = np.append(0, stops[:-1] + 1)
                row = np.searchsorted(at, starts, "right") - 1
                langs = text_hashes(part.column("lang"))[row]
                sums, more = W.prefix_sums(data), data[stops] == BLANK
                first, n = np.arange(len(stops)), 1
                counted_before = np.full(len(first), old is not None)
                while len(first) and n <= longest:
                    keys = keys_of(W.span_hashes(sums, starts[first], stops[first + n - 1]), langs[first])
                    new = ~counted_before
                    _, pick, counts = np.unique(keys[new], return_index=True, return_counts=True)
                    if len(pick):
                        chosen = first[new][pick]
                        yield counted(part.column("lang").take(pa.array(row[chosen])), n,
                                      spans(data, starts[chosen], stops[chosen + n - 1]), counts, step)
                    if n == 1 and old is None:
                        tokens = np.bincount(row, minlength=part.num_rows)
                        yield counted(part.column("lang"), 0, pa.array([""] * part.num_rows), tokens, step)
                    if n == longest:
                        break
                    # a longer phrase starts here if the next word follows and both phrases inside it are frequent
                    frequent = holds(now, keys)
                    place = np.full(len(stops) + 1, -1)
                    place[first] = np.arange(len(first))
                    other = place[first + 1]
                    longer = more[first + n - 1] & (other >= 0) & frequent & frequent[other]
                    if old is not None:
                        counted_before &= holds(old, keys)
                    counted_before = (counted_before & counted_before[other])[longer]
                    first, n = first[longer], n + 1

    return run


def counted(langs: pa.Array, n_words: int, phrases: pa.Array, counts: np.ndarray, step: int) -> pa.RecordBatch:
    rows = len(counts)
    return pa.RecordBatch.from_arrays(
        [langs, pa.array(np.full(rows, n_words, np.int32)), phrases, pa.array(counts.astype(np.int64)),
         pa.array(np.full(rows, step, np.int32))], names=["lang", "words", "phrase", "n", "since"])


def filter_bits(batches):
    """Which bits of the filter the given phrases set, as (word, bit)."""
    for batch in batches:
        at = keys_of(text_hashes(batch.column("phrase")), text_hashes(batch.column("lang"))) >> np.uint64(64 - FILTER_BITS)
        yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int32)), pa.array(
            (np.uint64(1) << (at & np.uint64(63))).view(np.int64))], names=["word", "bits"])


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text: str = "text", lang: str = "lang",
                     shards: int = SHARDS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns (lang, words, phrase, n), exact counts over all texts; words are joined by one blank.
    Row '' with 0 words holds the number of words of the language. A-Z count as lower case; phrases
    don't cross ``.,;:!?`` or line ends. A null text counts as empty, a null language as ``und``;
    repeated rows count each time, and other columns are ignored.

    Between scans only the filter of frequent phrases passes through the driver. Its size is fixed:
    phrases that share a bit with a frequent one are counted in vain and dropped when complete.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "phrases")
    whole = docs.select(F.concat(F.coalesce(F.col(text), F.lit("")), F.lit("\n")).alias("text"),
                        F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    whole.mapInArrow(plain_lines(shards), LINES).write.partitionBy("shard").parquet(f"{folder}/lines")
    lines = spark.read.schema(LINES).parquet(f"{folder}/lines")
    filter_words = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known, scanned, step, totals = spark.sparkContext.broadcast(filter_words), [None] * shards, 0, None
    while any(x is not known for x in scanned):
        shard = step % shards
        if scanned[shard] is not known:
            here = lines.where(F.col("shard") == shard).select("lang", "line")
            rows = here.mapInArrow(shard_counts(step, longest, known, scanned[shard]), COUNTS)
            rows = rows if totals is None else rows.unionAll(totals)
            merged = rows.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
            complete = F.col("since") <= step - shards + 1
            merged.where((F.col("n") >= least) | (F.col("words") == 0) | ~complete).write.parquet(f"{folder}/{step}")
            totals = spark.read.schema(COUNTS).parquet(f"{folder}/{step}")
            scanned[shard] = known
            inner = totals.where((F.col("n") >= least) & F.col("words").between(1, longest - 1)).select("lang", "phrase")
            found = (inner.mapInArrow(filter_bits, "word int, bits long").groupBy("word")
                     .agg(F.bit_or("bits").alias("bits")).toArrow())
            grown = filter_words.copy()
            grown[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
            if (grown != filter_words).any():
                filter_words, known = grown, spark.sparkContext.broadcast(grown)
        step += 1
    return totals.where((F.col("n") >= least) | (F.col("words") == 0)).select("lang", "words", "phrase", "n")


def collocations(phrases: DataFrame, top: int = 2000, scale: int = 2000000, covered: int = 80) -> DataFrame:
    """The phrases of each language whose words occur together most consistently.

    ``phrases`` is what ``frequent_phrases`` returns. A phrase with count a is cut in two parts
    with counts l and r; it scores floor(scale * a / (l + r)) at its lowest-scoring cut, the first of
    equal ones. Phrases inside a longer one that makes up ``covered`` percent of their occurrences
    are left out. Returns (lang, rank, phrase, a, l, r, n, score), at most ``top`` for each language;
    n is its number of words. Sums and products are decimals, so large counts stay exact.
    """
    big = "decimal(38,0)"
    split = F.split("phrase", " ")
    found = phrases.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = (found.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumn("left", F.array_join(F.slice(split, F.lit(1), F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ")))
    for side in ("left", "right"):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])), ["lang", side])
    scored = cuts.withColumn("score", F.expr(f"cast(a as {big}) * {scale} div (cast(l as {big}) + cast(r as {big}))"))
    lowest = (scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (found.where("words > 2").select("lang", "words", "a", split.alias("w"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
             .select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"))
             .agg(F.max("a").alias("outer")))
    free = lowest.join(inner, ["lang", "phrase"], "left").where(
        F.expr(f"outer is null or cast(outer as {big}) * 100 < cast(a as {big}) * {covered}"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = phrases.where("words = 0").select("lang", "n")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
