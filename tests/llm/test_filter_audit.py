"""Filter interactions, compared with running every order. All texts are made up for these tests."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from kontor.llm import filter_audit


def plain_audit(docs, letters):
    """docs: (part, failed letters, good, toxic); every order is run step by step."""
    out, orders = {}, list(permutations(letters))
    for part in {d[0] for d in docs}:
        mine, removals = [d for d in docs if d[0] == part], dict.fromkeys(letters, 0)
        rows = {}
        for order in orders:
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                removals[letter] += len(gone)
                failing = [d for d in mine if letter in d[1]]
                rows["".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(d[1] == {letter} for d in failing),
                                              sum(d[2] for d in gone), sum(d[3] for d in gone))
        out |= {(part, order, step): (*row, removals[order[step - 1]]) for (order, step), row in rows.items()}
    return out


def test_audit_equals_running_every_order(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, i // 2]), rng.choice([None, "", "a", "a", "b"]), *[rng.choice([True, False, False, None]) for _ in range(6)])
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, x boolean, y boolean, z boolean, w boolean, part boolean, _0 boolean")
    filters = {c: F.col(n) for c, n in zip("XYZW", ("x", "y", "z", "w"))}
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:]
           for r in filter_audit.audit_orders(docs.repartition(5), filters, good=F.col("part"), toxic=F.col("_0")).collect()}
    assert got == plain_audit([(r[1] or "", {c for c, x in zip("XYZW", r[2:6]) if x}, r[6] or False, r[7] or False) for r in rows], "XYZW")
    assert filter_audit.audit_orders(docs.limit(0), filters).count() == 0


def test_only_later_copies_repeat(spark, monkeypatch):
    rows = [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, "b"), (3, "b"), (4, "c"), (9, "c"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, digest string")
    for share in (1000, 1):  # every copied digest is sent to all tasks, or none is
        monkeypatch.setattr(filter_audit, "HOT_SHARE", share)
        got = sorted((r["doc_id"] or 0, r["repeats"]) for r in filter_audit.repeats_earlier(docs).collect())
        assert got == [(0, False), (1, False), (2, True), (2, True), (3, False), (3, False), (4, False), (5, False), (9, True)]


def test_measures(spark):
    texts = ["a b\x0bA a\n", None, "É#É"]
    got = filter_audit.measured(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [(4, 3, 8, 1, False), (0, 0, 0, 0, False), (1, 1, 3, 0, True)]
