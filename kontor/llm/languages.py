"""Tell the language of a text with Kneser-Ney character models, one for each language.

Texts are reduced to lower-case letters and single gaps. A model holds the interpolated probability of
each character after the three before it. All languages share sorted arrays of 64-bit n-gram keys with one
column for each language, so one lookup scores a character in all of them.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.words import text_slices

ORDER = 4
SAMPLE_DOCS = 1500
SHARPNESS = 8.0
SLACK_BITS = 2.0
UNKNOWN = "und"


class Level(NamedTuple):
    """n-grams of one length: sorted keys with a probability for each language, and the weight that
    each context leaves to shorter ones."""

    keys: np.ndarray
    probs: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


class Model(NamedTuple):
    languages: list[str]
    levels: list[Level]
    floor: float
    limits: np.ndarray


@functools.cache
def letter_codes() -> np.ndarray:
    """For every code point its lower-case letter as a 16-bit code; 0 for anything but a letter."""
    out = np.zeros(sys.maxunicode + 1, np.uint64)
    for i in range(sys.maxunicode + 1):
        if (c := chr(i)).isalpha():
            out[i] = min(ord(c.lower()[0]), 0xFFFF)
    return out


def letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all texts, each text led by a gap, and where each text starts and ends."""
    points = np.frombuffer(" ".join(["", *texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = letter_codes()[points]
    opens = np.cumsum([0, *(len(t) + 1 for t in texts)])
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    keep[opens[:-1]] = True
    ends = np.concatenate([[0], np.cumsum(keep)])
    return codes[keep], ends[opens]


def grams(codes: np.ndarray, n: int) -> np.ndarray:
    """Keys of the n characters that end at each position; gaps stand before the first."""
    out = codes.copy()
    for back in range(1, n):
        out[back:] |= codes[:-back] << np.uint64(16 * back)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def probabilities(levels: list[Level], floor: float, keys: np.ndarray, n: int) -> np.ndarray:
    """Probability of the last character of each n-gram key after the others, for each language."""
    if n == 0:
        return np.full((len(keys), levels[0].probs.shape[1]), floor, np.float32)
    level = levels[n - 1]
    at, known = _find(level.keys, keys)
    out = level.probs[at]
    if not known.all():
        lost = np.flatnonzero(~known)
        shorter = keys[lost] & np.uint64((1 << (16 * (n - 1))) - 1)
        place, seen = _find(level.contexts, keys[lost] >> np.uint64(16))
        out[lost] = (np.where(seen[:, None], level.rest[place], np.float32(1))
                     * probabilities(levels, floor, shorter, n - 1))
    return out


def fit_levels(counts: pd.DataFrame, languages: list[str]) -> tuple[list[Level], float]:
    """Interpolated Kneser-Ney models from the counts (lang, gram, n) of the longest n-grams.

    Shorter n-grams count in how many different characters they follow. Each length has its own discount.
    """
    tables, table = [], counts
    for n in range(ORDER, 0, -1):
        tables.append(table)
        cut = np.uint64((1 << (16 * (n - 1))) - 1)
        table = (pd.DataFrame({"lang": table["lang"], "gram": table["gram"] & cut})
                 .groupby(["lang", "gram"], as_index=False).size().rename(columns={"size": "n"}))
    floor = 1 / (tables[-1]["gram"].nunique() + 1)
    levels: list[Level] = []
    for n, table in enumerate(reversed(tables), 1):
        keys = np.unique(table["gram"].to_numpy())
        contexts = np.unique(keys >> np.uint64(16))
        shape = len(languages)
        seen, rest = np.zeros((len(keys), shape)), np.ones((len(contexts), shape))
        context = np.searchsorted(contexts, keys >> np.uint64(16))
        for i, lang in enumerate(languages):
            own = table[table["lang"] == lang]
            at, c = np.searchsorted(keys, own["gram"].to_numpy()), own["n"].to_numpy(float)
            ones, twos = (c == 1).sum(), (c == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            total = np.bincount(context[at], c, len(contexts))
            kinds = np.bincount(context[at], minlength=len(contexts))
            full = total > 0
            rest[full, i] = discount * kinds[full] / total[full]
            seen[at, i] = (c - discount) / total[context[at]]
        below = np.full((len(keys), shape), floor) if n == 1 else probabilities(
            levels, floor, keys & np.uint64((1 << (16 * (n - 1))) - 1), n - 1)
        levels.append(Level(keys, (seen + rest[context] * below).astype(np.float32), contexts, rest.astype(np.float32)))
    return levels, floor


def cross_entropies(model: Model, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bits per character of each text in each language, and how many characters it was measured on."""
    codes, at = letters(texts)
    bits = -np.log2(probabilities(model.levels, model.floor, grams(codes, ORDER), ORDER))
    bits[at[:-1]] = 0
    sums = np.add.reduceat(bits, at[:-1], axis=0, dtype=np.float64) if len(texts) else bits[:0]
    lengths = np.diff(at) - 1
    return sums / np.maximum(lengths, 1)[:, None], lengths


def sample_by_language(docs: DataFrame, text: str, lang: str, key: str, size: int) -> DataFrame:
    """About ``size`` labelled documents of each language, (text, lang, part), the same on every run.

    Documents are picked by a hash of their key; ``part`` is 0 to 4, for setting some aside.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    held = {r[lang]: r["count"] for r in labelled.groupBy(lang).count().collect()}
    share: Column = F.lit(0.0)
    for value, n in sorted(held.items()):
        share = F.when(F.col(lang) == value, F.lit(min(1.0, size / n))).otherwise(share)
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000))
    return labelled.where(place < share * 1_000_000).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(5)).alias("part"))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  sample_docs: int = SAMPLE_DOCS) -> Model:
    """Learn one model for each language from about ``sample_docs`` labelled documents of it.

    n-grams are counted on the executors; the sample's size bounds what reaches the driver. A fifth of the
    sample is set aside to find how badly a text of a language may fit its model: its worst cross-entropy
    there, and ``SLACK_BITS`` more, is the limit for rejection. Without labelled rows there is no language.
    """
    sample = sample_by_language(docs, text, lang, key, sample_docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                for value, own in part.to_pandas().groupby("lang"):
                    codes, at = letters(own["text"].tolist())
                    found, n = np.unique(np.delete(grams(codes, ORDER), at[:-1]), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([value] * len(n), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = (sample.where("part > 0").select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    if not languages:
        return Model([], [], 1.0, np.zeros(0))
    counts["gram"] = counts["gram"].to_numpy(np.int64).view(np.uint64)
    levels, floor = fit_levels(counts, languages)
    model = Model(languages, levels, floor, np.full(len(languages), np.inf))
    aside = identify(sample.where("part = 0"), model, key="lang").where("lang = lang_pred")
    worst = {r["lang"]: r["worst"] for r in aside.groupBy("lang").agg(F.max("bits").alias("worst")).collect()}
    return model._replace(limits=np.array([worst.get(v, np.inf) + SLACK_BITS for v in languages]))


def identify(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The best language of every whole text: (key, lang_pred, score, bits, rejected).

    ``bits`` is the lowest cross-entropy per character over all languages, ``score`` how clearly it wins, 0
    to 1. ``rejected`` marks texts that fit no language: too many bits for the best one, or no letter at
    all. The latter, null and empty texts among them, are ``und`` with score 0.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for part in text_slices(batch, "_text", 1 << 18):
                texts = [t or "" for t in part.column("_text").to_pylist()]
                if model.languages:
                    bits, _ = cross_entropies(model, texts)
                    best = bits.argmin(axis=1)
                    lowest = bits[np.arange(len(best)), best]
                    score = 1 / np.exp2(SHARPNESS * (lowest[:, None] - bits)).sum(axis=1)
                    over = lowest > model.limits[best]
                    some = np.array([any(map(str.isalpha, t)) for t in texts], bool)
                else:
                    some = np.zeros(len(texts), bool)
                    best, lowest, score, over = np.zeros(len(texts), int), np.zeros(len(texts)), np.zeros(len(texts)), some
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[np.where(some, best, len(model.languages))], pa.string()),
                     pa.array(np.where(some, score, 0.0)), pa.array(np.where(some, lowest, 0.0)), pa.array(over | ~some)],
                    names=[key, "lang_pred", "score", "bits", "rejected"])

    schema = rows.select(key).schema.add("lang_pred", "string").add("score", "double").add("bits", "double").add("rejected", "boolean")
    return rows.mapInArrow(run, schema)
