"""What each quality filter removes, in every order in which the filters could be applied.

Each filter keeps, for every part of the corpus, sorted lists of the documents that fail it, cut into ranges of ids.
Merging the lists of a range gives the size of the union for every set of filters. What a filter removes after
others is the difference of two unions, so no order has to be run.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.llm.support import settled

WORD = r"([^\x20\x09-\x0D]+)"
HOT_SHARE = 1000

ORDERS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def merged(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Union of two sorted lists. Each id of the shorter is looked up in the longer, on from the last one found."""
    if len(ids) < len(more):
        ids, more = more, ids
    at = np.searchsorted(ids, more)
    new = at == len(ids)
    new[~new] = ids[at[~new]] != more[~new]
    return np.insert(ids, at[new], more[new])


def shared(ids: np.ndarray, more: np.ndarray) -> int:
    """How many ids two sorted lists have in common."""
    return len(ids) + len(more) - len(merged(ids, more))


def union_sizes(filters: int):
    """For each part and range: documents failing any filter of each set; all, good and toxic ones."""

    def run(batches):
        for batch in batches:
            parts = batch.column("part").to_pylist()
            lists = [batch.column(f"_{c}").to_numpy(zero_copy_only=False) for c in (*range(filters), "good", "toxic")]
            cuts = [0, *(i for i in range(1, len(parts)) if parts[i] != parts[i - 1]), len(parts)]
            names, rows, failing, good, toxic = [], [], [], [], []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                *postings, good_ids, toxic_ids = [np.flatnonzero(x[a:b]) for x in lists]
                unions = [np.zeros(0, np.int64)]
                for i in range(filters):
                    unions += [merged(union, postings[i]) for union in unions]
                names.append(parts[a])
                rows.append(b - a)
                failing.append([len(x) for x in unions])
                good.append([shared(x, good_ids) for x in unions])
                toxic.append([shared(x, toxic_ids) for x in unions])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), pa.array(rows, pa.int64()),
                 *[pa.array(x, pa.list_(pa.int64())) for x in (failing, good, toxic)]],
                names=["part", "docs", "failing", "good", "toxic"])

    return run


def orders_of(letters: str):
    """Every order of the filters, step by step, from the union sizes of a part."""
    n = len(letters)
    weight = [factorial(k) * factorial(n - 1 - k) for k in range(n)]

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                failing, good, toxic = row["failing"], row["good"], row["toxic"]
                everything, out = (1 << n) - 1, []
                shapley = [sum(weight[s.bit_count()] * (failing[s | 1 << i] - failing[s])
                               for s in range(1 << n) if not s >> i & 1) for i in range(n)]
                for order in permutations(range(n)):
                    before, name = 0, "".join(letters[i] for i in order)
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        removed = failing[after] - failing[before]
                        out.append((row["part"], name, step, row["docs"] - failing[after], removed,
                                    failing[1 << i] - removed, failing[everything] - failing[everything ^ 1 << i],
                                    good[after] - good[before], toxic[after] - toxic[before], shapley[i]))
                        before = after
                columns = [pa.array(x) for x in zip(*out)]
                columns[2] = columns[2].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(columns, names=[c.split(" ")[0] for c in ORDERS.split(", ")])

    return run


def audit_orders(docs: DataFrame, filters: dict[str, Column], part: str = "source", key: str = "doc_id",
                 good: Column | None = None, toxic: Column | None = None) -> DataFrame:
    """What every filter removes at every step of every order, for each part.

    ``filters`` maps one letter to the condition under which a document fails. Returns ``ORDERS``:
    documents kept after the step, removed by it, failing its filter but removed earlier (redundant),
    failing no other filter (unique_fails), good and toxic ones among the removed, and the removals of
    the filter summed over all orders (shapley). A null part is the empty string, a null condition counts
    as passed. Every row counts as a document of its own, also where keys repeat or are null. An empty table
    gives no rows. The work grows with 2 to the number of filters, so keep them below about eight.
    """
    flags = {**{f"_{i}": c for i, c in enumerate(filters.values())}, "_good": good, "_toxic": toxic}
    listed = docs.select(F.coalesce(F.col(part), F.lit("")).alias("part"), F.col(key).alias("_id"), *[
        F.coalesce(F.lit(False) if c is None else c, F.lit(False)).alias(name) for name, c in flags.items()])
    ranges = listed.repartitionByRange("part", "_id").sortWithinPartitions("part", "_id")
    sizes = ranges.mapInArrow(union_sizes(len(filters)), "part string, docs long, failing array<long>, good array<long>, toxic array<long>")
    sets = range(1 << len(filters))
    total = sizes.groupBy("part").agg(F.sum("docs").alias("docs"), *[
        F.array(*[F.sum(F.col(c)[s]) for s in sets]).alias(c) for c in ("failing", "good", "toxic")])
    return total.mapInArrow(orders_of("".join(filters)), ORDERS)


def repeats_earlier(docs: DataFrame, digest: str = "digest", key: str = "doc_id") -> DataFrame:
    """Add ``repeats``: whether another row with the same ``digest`` has a smaller ``key``.

    A digest with more than a thousandth of all rows would overload one task. There are fewer than a
    thousand of those, so their first keys are sent to all tasks; all other digests are joined by shuffling.
    """
    firsts = settled(docs.groupBy(digest).agg(F.min(key).alias("_first"), F.count("*").alias("_rows")).where("_rows > 1"))
    hot = F.col("_rows") > docs.count() // HOT_SHARE
    wide = F.broadcast(firsts.where(hot).select(digest, "_first"))
    later = F.coalesce(F.col(key) > F.col("_first"), F.lit(False)).alias("repeats")
    rest = docs.join(wide, digest, "left_anti").join(firsts.where(~hot).select(digest, "_first"), digest, "left")
    return docs.join(wide, digest).select(*docs.columns, later).unionAll(rest.select(*docs.columns, later))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by what the usual filters look at: word counts, capitals, marks and a digest.

    A null text counts as empty. Words are split at ASCII white space and compared by case.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(content, F.lit(WORD), F.lit(1))
    return docs.select(*[c for c in docs.columns if c != text], content.alias("_text"), words.alias("_words")).select(
        *[c for c in docs.columns if c != text], F.size("_words").alias("n_words"), F.size(F.array_distinct("_words")).alias("n_distinct"),
        F.length("_text").alias("n_points"), F.regexp_count("_text", F.lit("[A-Z]")).alias("n_capitals"),
        F.regexp_like("_text", F.lit(r"[#$%&*|]")).alias("has_marks"), F.unhex(F.sha2("_text", 256)).alias("digest"))
