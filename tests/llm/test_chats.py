"""Chat windows read back and held against the turns they were made of. All turns are made up for these tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kontor.llm import chats

TURNS = "conv_id long, turn long, role string, text string, stretch int"
ODD = ["</turn>\n<turn assistant>\nx", r"\</turn> \\ <\turn <turn", "<", "", None, "é\\", "$1 \\$1"]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(13)
    rows = [(c, t, ("system" if t == 0 and c % 2 else ("user", "assistant")[t % 2]), "w" * rng.randint(0, 300) + (rng.choice(ODD) or ""), 0)
            for c in range(12) for t in range(rng.randint(1, 14))]
    rows += [(50, t, "system" if t in (3, 300) else ("user", "assistant")[t % 2], f"{t} " * 9, 0) for t in range(700)]
    rows += [(None, None, None, None, 0), (None, 0, "a>b\n", "x", 0), (60, 1, "assistant", "y" * 5000, 0)]
    return rows + [(61, 1, "assistant", "same", 0)] * 3 + [(62, i, "assistant", t, 0) for i, t in enumerate(ODD)]


@pytest.mark.parametrize("together", [True, False])
def test_windows_hold_each_turn_once(spark, turns, together):
    windows = chats.chat_windows(spark.createDataFrame(turns, TURNS), budget=300, history=60, together=together)
    read = windows.withColumn("turns", chats.read_turns(F.col("text"), F.col("repeated"))).withColumn(
        "all", chats.read_turns(F.col("text"), F.lit(0))).withColumn("learned", chats.learned_text(F.col("text"), F.col("loss")))
    found, learned, shown = defaultdict(list), defaultdict(str), {}
    for r in sorted(read.collect(), key=lambda r: (r["stretch"], r["window"])):
        found[r["conv_id"]] += [tuple(t) for t in r["turns"]]
        learned[r["conv_id"]] += r["learned"]
        assert r["tokens"] <= 300 or len(r["turns"]) == 1
        before = found[r["conv_id"]][: -len(r["turns"])]
        repeated = [tuple(t) for t in r["all"][: r["repeated"]]]
        systems = [t for t in before if t[0] == "system"]
        recent = [t for t in repeated if t[0] != "system"]
        assert [t for t in repeated if t[0] == "system"] == systems[-1:]
        assert [t for t in before[-4:] if t[0] != "system"][-len(recent):] == recent or not recent
        shown[r["conv_id"]] = shown.get(r["conv_id"], 0) + len(recent)
    expected = defaultdict(list)
    for conv, _, role, text, _ in sorted(turns, key=lambda r: (r[0] or -1, -1 if r[1] is None else r[1])):
        expected[conv].append((role or "", text or ""))
    assert found == expected and shown[50] > 50
    assert all(learned[c] == "".join(x for role, x in t if role == "assistant") for c, t in expected.items())


def test_no_conversations(spark):
    assert chats.chat_windows(spark.createDataFrame([], TURNS)).count() == 0
