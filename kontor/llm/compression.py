"""Score texts by how well a model learned from the corpus predicts them, bit by bit.

Bytes are spelt in binary decisions. Several predictors each know a context, the word so far or the last few bytes,
and hold for every hashed (context, decision) how often a 1 and a 0 came next in the training texts. A logistic mixer
joins their opinions with weights chosen by the decision, and goes on adapting these weights along each text. What it
would take to store the text with these predictions is the text's probability.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.support import settled
from kontor.llm.words import prefix_sums, span_hashes, sums_by_text, text_bytes, text_slices, words

ORDERS = (2, 4, 6)
PREDICTORS = len(ORDERS) + 1
SLOT_BITS = 21
CHUNK = 1 << 16
PAD = 32
FIRST_BLOCK, BLOCK = 1 << 9, 1 << 12
SEGMENT = 1 << 15
RATE = 0.002
PRIOR = 0.2
FREQUENT = 500_000


class Code(NamedTuple):
    """A prefix code for bytes: frequent ones take few binary decisions.

    ``firsts`` and ``lengths`` say where a byte's decisions lie in ``nodes`` (what has been decided so far) and ``bits``.
    """

    firsts: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray


class Mixer(NamedTuple):
    """Each predictor's opinions by slot, and the mixer's first weights for each node of the code.

    While the weights are learned, ``tables`` has two opinions a slot: without one 0 and without one 1 of its counts.
    """

    code: Code
    tables: np.ndarray
    weights: np.ndarray


def prefix_code(counts: np.ndarray) -> Code:
    """The Huffman code of bytes that occur so often; bytes that don't occur get one too."""
    heap = [(int(n) + 1, i, (i,)) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in heap]
    for node in range(len(heap) - 1):
        for bit in (0, 1):
            n, order, members = heapq.heappop(heap)
            for byte in members:
                paths[byte].append((node, bit))
            both = (n, order, members) if not bit else (both[0] + n, 256 + node, both[2] + members)
        heapq.heappush(heap, both)
    lengths = np.array([len(p) for p in paths])
    nodes, bits = np.array([step for p in paths for step in reversed(p)]).T
    return Code(np.cumsum(lengths) - lengths, lengths, nodes, bits)


def contexts(padded: np.ndarray) -> list[np.ndarray]:
    """What each predictor knows before each byte, as a 32-bit hash. ``padded`` has ``PAD`` earlier bytes first."""
    n = len(padded) - PAD
    found, context = [word_so_far(padded)], np.zeros(n, np.uint32)
    for back in range(1, max(ORDERS) + 1):
        context = (context + padded[PAD - back: PAD - back + n] + np.uint32(1)) * np.uint32(0x9E3779B1)
        context ^= context >> np.uint32(15)
        if back in ORDERS:
            found.append(context)
    return found


def spelt(data: np.ndarray, code: Code) -> tuple[np.ndarray, np.ndarray]:
    """Places in the code of all decisions that spell the bytes, and how many each byte takes."""
    lengths = code.lengths[data]
    ends = np.cumsum(lengths)
    return np.arange(ends[-1]) + np.repeat(code.firsts[data] - ends + lengths, lengths), lengths


def slots_of(context: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Slots of decisions, from the context of their byte and their node."""
    spread = nodes.astype(np.uint32) * np.uint32(0x85EBCA6B)
    mixed = context ^ spread
    mixed *= np.uint32(0x27D4EB2F)
    mixed >>= np.uint32(32 - SLOT_BITS)
    return mixed.astype(np.intp)


class Stretch(NamedTuple):
    """Bytes that are handled together: each piece (text, first byte, end) has ``PAD`` earlier bytes before it."""

    pieces: list[tuple[int, int, int]]
    padded: np.ndarray


def stretches(data: np.ndarray, at: np.ndarray) -> Iterator[Stretch]:
    """Deal texts, which lie between the offsets ``at``, into stretches of about ``SEGMENT`` bytes.

    Short texts share one, long ones are cut. Zeros stand before the first byte of a text.
    """
    pieces, parts, size = [], [], 0
    for text, (first, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        for start in range(first, end, SEGMENT):
            to = min(start + SEGMENT, end)
            if size and size + to - start > SEGMENT:
                yield Stretch(pieces, np.concatenate(parts))
                pieces, parts, size = [], [], 0
            before = data[max(first, start - PAD): start]
            pieces.append((text, start, to))
            parts += [np.zeros(PAD - len(before), np.uint8), before, data[start:to]]
            size += to - start
    if pieces:
        yield Stretch(pieces, np.concatenate(parts))


def word_so_far(padded: np.ndarray) -> np.ndarray:
    """Before each byte a hash of the word it continues, lower-cased: what follows the last white space."""
    low = np.where((padded >= 65) & (padded <= 90), padded | 32, padded)
    opens = np.where(low <= 32, np.arange(1, len(low) + 1), 0)
    starts = np.maximum.accumulate(opens)[PAD - 1: -1]
    return (span_hashes(prefix_sums(low), starts, np.arange(PAD, len(low))) >> np.uint64(20)).astype(np.uint32)


def count_bits(texts: DataFrame, code: Code) -> np.ndarray:
    """Counts (predictor, slot, bit) over all texts of the column ``text``.

    Each task adds up its own texts; the sums of all tasks are added chunk by chunk, one after the other.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((PREDICTORS, 2 << SLOT_BITS), np.int32)
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                data, at = text_bytes(part.column("text"))
                padded = np.concatenate([x for lo, hi in zip(at[:-1], at[1:]) for x in (np.zeros(PAD, np.uint8), data[lo:hi])])
                own = np.ones(len(padded), bool)
                own[(at[:-1] + np.arange(len(part)) * PAD)[:, None] + np.arange(PAD)] = False
                for counts, context in zip(held, contexts(padded)):
                    # The same byte often follows the same context, so pairs are counted before they are spelt.
                    pairs, n = np.unique((context.astype(np.uint64) << np.uint64(8) | padded[PAD:])[own[PAD:]], return_counts=True)
                    if len(pairs):
                        places, lengths = spelt((pairs & np.uint64(255)).astype(np.intp), code)
                        slots = slots_of(np.repeat((pairs >> np.uint64(8)).astype(np.uint32), lengths), code.nodes[places])
                        np.add.at(counts, slots * 2 + code.bits[places], np.repeat(n, lengths).astype(np.int32))
        for i, counts in enumerate(held.reshape(-1, CHUNK)):
            some = np.flatnonzero(counts)
            if len(some):
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in (
                    some.astype(np.uint16), counts[some])]], names=["chunk", "places", "counts"])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, total = None, None
        for f in frames:
            for chunk, places, counts in zip(f["chunk"], f["places"], f["counts"]):
                if chunk != at:
                    if at is not None:
                        yield pd.DataFrame({"chunk": [at], "counts": [total.tobytes()]})
                    at, total = chunk, np.zeros(CHUNK, np.int64)
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.int32)
        if at is not None:
            yield pd.DataFrame({"chunk": [at], "counts": [total.tobytes()]})

    sums = (texts.mapInArrow(count, "chunk int, places binary, counts binary").repartition("chunk").sortWithinPartitions("chunk")
            .mapInPandas(add, "chunk int, counts binary"))
    out = np.zeros((PREDICTORS * (2 << SLOT_BITS) // CHUNK, CHUNK), np.float32)
    for row in sums.toLocalIterator():
        out[row["chunk"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(PREDICTORS, -1, 2)


def stretched(counts: np.ndarray) -> np.ndarray:
    """Each slot's opinion: the log odds of a 1."""
    return np.log((counts[..., 1] + PRIOR) / (counts[..., 0] + PRIOR)).astype(np.float32)


def decisions(stretch: Stretch, mixer: Mixer) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All decisions of a stretch: nodes, signs (-1 for a 1), opinions (predictor, decision), and where pieces start and end."""
    pieces, padded = stretch
    sizes = np.array([to - start for _, start, to in pieces])
    own = np.ones(len(padded) - PAD, bool)
    for end in np.cumsum(sizes + PAD)[:-1]:
        own[end - PAD: end] = False
    places, lengths = spelt(padded[PAD:][own], mixer.code)
    nodes, bits = mixer.code.nodes[places], mixer.code.bits[places]
    byte = np.repeat(np.flatnonzero(own), lengths)
    views = np.empty((PREDICTORS, len(nodes)), np.float32)
    for view, opinions, context in zip(views, mixer.tables, contexts(padded)):
        slots = slots_of(context.take(byte), nodes)
        if opinions.ndim == 2:
            slots = 2 * slots + bits
        opinions.ravel().take(slots, out=view, mode="clip")
    return nodes, (1 - 2 * bits).astype(np.float32), views, np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(sizes))]


def adapt(weights: np.ndarray, node: np.ndarray, sign: np.ndarray, views: np.ndarray) -> float:
    """Bits that a block of decisions takes with the weights (predictor, node), which then learn from it."""
    places = node + np.arange(0, weights.size, weights.shape[1])[:, None]
    odds = np.einsum("ij,ij->j", weights.take(places), views)
    against = np.exp(np.minimum(odds * sign, 60))
    missed = against + 1
    steps = views * (against / missed * sign * np.float32(-RATE))
    weights += np.bincount(places.ravel(), steps.ravel(), weights.size).reshape(weights.shape)
    return np.log2(missed).sum(dtype=np.float64)


def mixed_bits(data: np.ndarray, at: np.ndarray, mixer: Mixer, lasting: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each text takes (texts lie between the offsets ``at``), and the mixer's weights after the last one.

    Every text starts with the mixer's first weights or, if they are ``lasting``, with those after the text before.
    Each block of decisions is predicted with the weights learned before it; the first blocks are short, so that short
    texts adapt them too.
    """
    totals, text, weights, size = np.zeros(len(at) - 1), -1, mixer.weights.T.copy(), FIRST_BLOCK
    for stretch in stretches(data, at):
        nodes, signs, views, bounds = decisions(stretch, mixer)
        for (owner, _, _), first, end in zip(stretch.pieces, bounds[:-1].tolist(), bounds[1:].tolist()):
            if owner != text:
                text, size = owner, FIRST_BLOCK
                weights = weights if lasting else mixer.weights.T.copy()
            while first < end:
                cut = slice(first, min(first + size, end))
                first, size = cut.stop, min(2 * size, BLOCK)
                totals[text] += adapt(weights, nodes[cut], signs[cut], views[:, cut])
    return totals, weights.T


def byte_counts(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts in the column ``text``, and how often each byte occurs in them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = 0, np.zeros(256, np.int64)
        for batch in batches:
            rows += batch.num_rows
            for part in text_slices(batch, "text"):
                held += np.bincount(text_bytes(part.column("text"))[0], minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(257)), pa.array(np.append(held, rows))], names=["byte", "n"])

    out = np.zeros(257, np.int64)
    for byte, n in texts.mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect():
        out[byte] = n
    return int(out[256]), out[:256]


def first_weights(texts: DataFrame, code: Code, counts: np.ndarray) -> np.ndarray:
    """The mixer's weights (node, predictor) after all texts of the column ``text``, whose decisions ``counts`` holds.

    Each task learns along its own texts, and leaves each decision out of the opinions about it. The result is the mean
    over all tasks, by the bytes that each one has read.
    """
    start = np.full((len(code.lengths), PREDICTORS), 0.4, np.float32)
    without = np.stack([stretched(np.maximum(counts - one, 0)).astype(np.float16) for one in np.eye(2, dtype=np.float32)], -1)
    held = texts.sparkSession.sparkContext.broadcast(Mixer(code, without, start))
    names = [f"w{i}" for i in range(PREDICTORS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, n = held.value, 0
        mixer = mixer._replace(tables=mixer.tables.astype(np.float32))
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, at = text_bytes(part.column("text"))
                mixer, n = mixer._replace(weights=mixed_bits(data, at, mixer, lasting=True)[1]), n + len(data)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(start))), pa.array(np.full(len(start), n)), *[
                pa.array(w * float(n)) for w in mixer.weights.T.astype(float)]], names=["node", "n", *names])

    sums = texts.mapInArrow(learn, f"node long, n long, {', '.join(f'{w} double' for w in names)}").groupBy("node")
    for node, *means in sums.agg(*[F.sum(w) / F.sum("n") for w in names]).collect():
        start[node] = means
    held.destroy()
    return start


def fit_mixer(texts: DataFrame, n_bytes: np.ndarray) -> Mixer:
    """Learn code, opinions and first weights from all texts of the column ``text``, in which each byte occurs ``n_bytes`` times."""
    code = prefix_code(n_bytes)
    counts = count_bits(texts, code)
    return Mixer(code, stretched(counts).astype(np.float16), first_weights(texts, code, counts))


def token_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the column ``text``: (token, n), words as 64-bit hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", 1 << 20):
                found, n = np.unique(words(pc.ascii_lower(part.column("text"))).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, training, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Log10 probabilities of every whole text under two models learned from the rows that ``training`` marks.

    Returns (key, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte). ``score`` is the bit mixer's;
    after each byte it also says whether the text ends there, by how often the training texts do.
    ``base_score`` adds up log10((c + 0.5) / (N + 0.5 (V + 1))) over the words, parted by white space with A-Z
    lower-cased, and one end of text: c is the token's count in training, N the count of all, V of different ones.
    A null text counts as empty. Rows with equal keys count as one document.

    Words that make up at least one in ``FREQUENT`` are few enough to be sent to every task; the others are
    counted by a join.
    """
    spark: SparkSession = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training").select("id", "text")
    counts = settled(token_counts(learned.select("text")))
    n_docs, n_bytes = byte_counts(learned.select("text"))
    ends = (n_docs + 0.5) / (n_docs + int(n_bytes.sum()) + 1)  # how often a text ends where another byte could follow
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, kinds = sums["n"] + n_docs, sums["v"] + (n_docs > 0)
    least = total / FREQUENT
    frequent = counts.where(F.col("n") >= least).orderBy("token").toPandas()
    tokens = frequent["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    held = spark.sparkContext.broadcast((tokens[order], frequent["n"].to_numpy(np.int64)[order], fit_mixer(learned.select("text"), n_bytes)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, n, mixer = held.value
        mixer = mixer._replace(tables=mixer.tables.astype(np.float32))
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = words(pc.ascii_lower(part.column("text")))
                at = np.minimum(np.searchsorted(tokens, found.hashes), max(len(tokens) - 1, 0))
                known = tokens[at] == found.hashes if len(tokens) else np.zeros(len(at), bool)
                logs = np.where(known, np.log10(n[at] + 0.5), 0) if len(tokens) else np.zeros(len(at))
                rare = np.flatnonzero(~known)
                ends = np.searchsorted(rare, np.append(found.starts, len(found.hashes))).astype(np.int32)
                data, to = text_bytes(part.column("text"))
                bits = mixed_bits(data, to, mixer)[0]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(found.counts + 1), pa.array(sums_by_text(known.astype(np.int64), found.starts, found.counts)),
                     pa.array(sums_by_text(logs, found.starts, found.counts)), pa.array(bits), pa.array(np.diff(to)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.hashes[rare].view(np.int64)))],
                    names=["id", "n_tokens", "n_known", "logs", "bits", "bytes", "rare"])

    kind = dict(rows.dtypes)["id"]
    scored = settled(rows.select("id", "text").mapInArrow(
        run, f"id {kind}, n_tokens long, n_known long, logs double, bits double, bytes long, rare array<long>"))
    rare = (scored.select("id", F.explode("rare").alias("token")).join(counts.where(F.col("n") < least), "token", "left")
            .select("id", F.lit(0).alias("n_tokens"), F.col("n").isNotNull().cast("long").alias("n_known"),
                    F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("logs"), F.lit(0.0).alias("bits"), F.lit(0).alias("bytes")))
    end = F.log10(F.lit(n_docs + 0.5))
    summed = (scored.drop("rare").withColumn("logs", F.col("logs") + end).withColumn("n_known", F.col("n_known") + int(n_docs > 0))
              .unionByName(rare).groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "logs", "bits", "bytes")]))
    return summed.select(
        F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (kinds + 1)))).alias("base_score"),
        (-F.col("bits") * float(np.log10(2)) + F.col("bytes") * float(np.log10(1 - ends)) + float(np.log10(ends))).alias("score"),
        (F.col("bits") / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
