"""Corpus operators on small rows, compared with plain Python. All texts and secrets are made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kontor.llm import (compression, languages, mixture, near_copies, near_vectors, repeats, search, secrets, shards,
                        support, tokens)

DOCS = "doc_id long, text string, lang string, source string, size int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    long = out[5] + " " + out[6] + " " + " ".join(rng.choices(words, k=80))
    return out + [long, long, long.replace(words[3], "zz"), long + " end", "", None, " \n", "é" * 150, "a" * 400, "\x00 b", "password=abc123def"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, (None, "a", "b", "a")[i % 4], i) for i, t in enumerate(texts)], DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_keep_equal_texts_together(docs, empty, texts):
    rows = shards.shard_documents(docs, 7).collect()
    assert len(rows) == len(texts)
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r["doc_id"]] or "", r["shard"]) == r["shard"]
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
    for shard in range(7):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.shard_documents(empty, 7).count() == 0


def test_cut_points_are_minimax():
    rng = np.random.default_rng(1)
    for _ in range(30):
        sizes = rng.integers(0, 20, 9)
        cuts = list(shards.cut_points(sizes, 3)) + [9]
        got = max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:]))
        assert got == min(max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum()) for a in range(10) for b in range(a, 10))
    for groups, count in ((40, 40), (45, 40), (3000, 40), (30, 40)):
        sizes = np.where(np.arange(4 * groups) % 4 == 1, rng.integers(1, 90, 4 * groups), 0)
        sizes[1] = 200
        cuts = [*shards.cut_points(sizes, count), len(sizes)]
        held = [np.count_nonzero(sizes[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert sum(held) == groups and (min(held) > 0 or max(held) == 1)


def test_one_large_group_leaves_the_other_shards_alike():
    sizes = np.full(4000, 10)
    sizes[0] = 9000
    cuts = [*shards.cut_points(sizes, 10), 4000]
    held = sorted(int(sizes[a:b].sum()) for a, b in zip(cuts, cuts[1:]))
    assert held[-1] == 9000 and held[-2] - held[0] <= 20


def test_mix_meets_targets(docs, empty):
    placed, blocks = mixture.mix_sources(docs, block_words=8)
    taken = mixture.taken_parts(placed, blocks, block_words=8)
    got = {r["source"]: r["n"] for r in taken.join(placed, "doc_id").groupBy("source").agg(F.sum(F.col("end") - F.col("start")).alias("n")).collect()}
    for r in placed.select("source", "target").distinct().collect():
        assert abs(got[r["source"]] - r["target"]) <= 24
    mixed = mixture.mixed_documents(docs, block_words=8)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixture.WORD)))).first()[0] == sum(got.values())
    assert mixture.mixed_documents(empty).count() == 0


def test_permutation_is_one_to_one():
    for n in (1, 2, 7, 1000):
        out = mixture.permuted(np.arange(n), np.full(n, n), np.full(n, 9))
        assert sorted(out) == list(range(n))


def secret_spans(found):
    return {r["doc_id"]: r["s"] for r in found.select("doc_id", secrets.listed(F.col("findings")).alias("s")).collect()}


def test_secrets_are_found_once_and_joined_to_all_rows(spark, empty, tmp_path):
    access, run = "AKIA" + "Q" * 16, "0123456789abcdef" * 2
    rows = [(1, f"é token: '{run}' x"), (2, f"é token: '{run}' x"), (3, f"{access} pass secret=ab"), (4, None), (5, "secret = token =abcdefgh"), (5, "")]
    versions, folder = spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "ledger")
    found = secrets.with_findings(versions, ledger=folder)
    assert secret_spans(found) == {1: "assign:2:42,hex:10:42", 2: "assign:2:42,hex:10:42", 3: "access:0:20", 4: "", 5: ""}
    scanned = spark.read.parquet(folder).count()
    assert scanned == 4 and found.count() == 6
    again = secrets.with_findings(versions, ledger=folder)
    assert secret_spans(again) == secret_spans(found) and spark.read.parquet(folder).count() == scanned
    clean = found.where("doc_id = 1").select(secrets.redacted(F.col("text"), F.col("findings"))).first()[0]
    assert clean == "é [secret]' x"
    assert secrets.with_findings(empty).count() == 0


def test_new_rule_versions_replace_old_findings(spark, tmp_path):
    versions, folder = spark.createDataFrame([(1, "aa bb"), (2, "bb")], "doc_id long, text string"), str(tmp_path / "ledger")
    first, second = (secrets.Rule("x", "a+"), secrets.Rule("y", "bb")), (secrets.Rule("y", "bb"), secrets.Rule("x", "b", version=2))
    assert secret_spans(secrets.with_findings(versions, ledger=folder, rules=first)) == {1: "x:0:2,y:3:5", 2: "y:0:2"}
    more = versions.unionAll(spark.createDataFrame([(3, "a b")], versions.schema))
    assert secret_spans(secrets.with_findings(more, ledger=folder, rules=second)) == {1: "y:3:5,x:3:4,x:4:5", 2: "y:0:2,x:0:1,x:1:2", 3: "x:2:3"}
    assert spark.read.parquet(folder).where("array_contains(rules, 'y:1')").count() == 3  # y was not run again


def test_time_grows_with_the_matches_of_a_text(spark):
    n = 40_000
    text = "é secret=abcdef12 " * n
    row = secrets.with_findings(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(r["start"], r["end"]) for r in row["findings"]] == [(18 * i + 2, 18 * i + 17) for i in range(n)]


def test_tokens_equal_those_of_whole_texts(spark, docs, texts, empty):
    tokenizer = tokens.Tokenizer.from_folder(spark)
    encode = tokens.encoder(tokenizer.ranks.value).encode_ordinary
    rows = tokens.decode_documents(tokens.encode_documents(docs, tokenizer, chunk=64, overlap=16), tokenizer).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == encode(text) and bytes(r["decoded"]) == text.encode()
    assert tokens.encode_documents(empty, tokenizer).count() == 0


def test_languages_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    kinds = {"x": ["ba", "ko", "ti", "mu"], "y": ["str", "eng", "olk", "ish"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(30)), k, None, 0) for i in range(200) for k in kinds]
    model = languages.fit_languages(spark.createDataFrame(rows[:300], DOCS))
    odd = [(900, None, None, None, 0), (901, "12 !", None, None, 0), (902, "щжцф юяэы щщжц " * 5, None, None, 0)]
    got = {r["doc_id"] if r["doc_id"] > 899 else (r["doc_id"], r["lang_pred"]): r
           for r in languages.identify(spark.createDataFrame(rows[300:] + odd, DOCS), model).collect()}
    assert all((i, k) in got and not got[i, k]["rejected"] for i, _, k, _, _ in rows[300:])
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and got[902]["rejected"]
    assert languages.identify(spark.createDataFrame(odd, DOCS), languages.fit_languages(empty)).where("rejected").count() == 3


def test_near_copies_equal_all_pairs(docs, texts, empty):
    sets = {}
    for i, t in enumerate(texts):
        if words := [w for w in (t or "").lower().replace("\n", " ").split(" ") if w]:
            sets[i] = {tuple(words[j: j + 5]) for j in range(max(1, len(words) - 4))}
    links = {i: [j for j in sets if j != i and i in sets and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8] for i in range(len(texts))}
    rows = {r["doc_id"]: r for r in near_copies.join_near_copies(docs).collect()}
    assert {i: r["n_links"] for i, r in rows.items()} == {i: len(x) for i, x in links.items()}
    assert all(rows[i]["class_id"] == rows[j]["class_id"] for i, x in links.items() for j in x)
    assert near_copies.join_near_copies(empty).count() == 0


def test_links_count_once_when_tiles_stay_empty(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_NGRAMS", 100)  # two texts of 96 and 97 sequences make two tiles
    rows = [(2 * i + j, " ".join(f"w{i}x{k}" for k in range(100 + j))) for i in range(12) for j in range(2)]
    got = near_copies.join_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == dict.fromkeys(range(24), 1)


def test_components_of_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 41), (50, 60), (7, 7)], "a long, b long")
    got = {r["node"]: r["root"] for r in support.components(edges).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {50: 41, 60: 41}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(80, 8))
    rows[40:50] = rows[0] + rng.normal(size=(10, 8)) * 0.05
    rows[50:53] = rows[1]
    data = [(i, [float(x) for x in v], i % 2 if i < 40 else 0) for i, v in enumerate(rows)]
    odd = [(80, None, 0), (81, [1.0, None], 0), (82, [float("nan")] * 8, 0), (83, [0.0] * 8, 0), (84, data[0][1], None), (85, [], 0)]
    return data, spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")


def test_search_equals_brute_force(vectors):
    data, table = vectors
    ids = [i for i, _, _ in data] + [83, 84]
    whole = np.floor(64 * np.array([v for _, v, _ in data] + [[0.0] * 8, data[0][1]]))
    got = {}
    for r in search.top_k(table, F.col("vec_id") % 20 == 0, 5, block_rows=30).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = whole @ whole.T
    assert got == {q: sorted(((i, int(s)) for i, s in zip(ids, scores[q]) if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in (0, 20, 40, 60)}


def test_near_copy_vectors_equal_brute_force(vectors):
    data, table = vectors
    unit = np.array([v for _, v, _ in data]) / np.linalg.norm([v for _, v, _ in data], axis=1, keepdims=True)
    label = np.array([x for _, _, x in data])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :]) & ~np.eye(len(data), dtype=bool)
    rows = {r["vec_id"]: r for r in near_vectors.link_vectors(table, tile_rows=16).collect()}
    assert [rows[i]["n_links"] for i in range(len(data))] == linked.sum(axis=1).tolist() and linked.any()
    assert all(rows[i]["kept"] and rows[i]["n_links"] == 0 for i in range(80, 86))


def first_copies(texts):
    """What is left of each text without strings of 100 bytes that started before."""
    seen = set()
    for t in texts:
        data, gone = (t or "").encode(), set()
        for s in range(len(data) - 99):
            if data[s: s + 100] in seen:
                gone |= set(range(s, s + 100))
            seen.add(data[s: s + 100])
        yield bytes(b for j, b in enumerate(data) if j not in gone)


def test_repeats_equal_brute_force(docs, texts, empty):
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    for i, kept in enumerate(first_copies(texts)):
        assert bytes(rows[i]["kept"]) == kept, i
    assert repeats.remove_repeats(empty).count() == 0


def test_common_lines_do_not_meet_in_one_task(spark, monkeypatch):
    # Made-up texts: a line of 130 letters that two thirds of them share, between words of their own.
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefghijklmnop", k=n))
    line = word(130)
    texts = [f"{word(150)}{line if i % 3 else word(130)}{word(150)}" for i in range(300)]
    largest = []

    def watched(runs, sorted_out=repeats.sorted_out):
        largest.append(runs.groupBy("anchor").count().agg(F.max("count")).first()[0])
        return sorted_out(runs)

    monkeypatch.setattr(repeats, "sorted_out", watched)
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert max(largest) <= 20
    assert [bytes(r["kept"]) for r in sorted(rows)] == list(first_copies(texts))


def test_scores(docs, texts, empty):
    rows = {r["doc_id"]: r for r in compression.score_documents(docs, F.col("doc_id") % 5 != 1).collect()}
    split = {i: [w for w in (t or "").replace("\n", " ").split(" ") if w] + [None] for i, t in enumerate(texts)}
    train = [w for i, ws in split.items() if i % 5 != 1 for w in ws]
    for i, ws in split.items():
        base = sum(math.log10((train.count(w) + 0.5) / (len(train) + 0.5 * (len(set(train)) + 1))) for w in ws)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0  # an empty text isn't certain either
    assert sum(r["score"] for r in rows.values()) > -sum(len((t or "").encode()) for t in texts) * math.log10(256) / 2
    assert compression.score_documents(empty, F.lit(True)).count() == 0


def plain_bits(text, code, opinions, first, rate):
    """The bits of one text, decision by decision. ``opinions``: functions of (byte's place, node) for each predictor."""
    decided = [(at, int(code.nodes[code.firsts[b] + i]), int(code.bits[code.firsts[b] + i]))
               for at, b in enumerate(text) for i in range(code.lengths[b])]
    weights, total, size = [list(w) for w in first], 0.0, compression.FIRST_BLOCK
    while decided:
        block, decided, size, steps = decided[:size], decided[size:], min(2 * size, compression.BLOCK), []
        for at, node, bit in block:
            views = [o(at, node) for o in opinions]
            one = 1 / (1 + math.exp(-sum(v * w for v, w in zip(views, weights[node]))))
            total -= math.log2(one if bit else 1 - one)
            steps.append((node, [rate * (bit - one) * v for v in views]))
        for node, step in steps:
            weights[node] = [w + s for w, s in zip(weights[node], step)]
    return total


def test_mixed_bits_equal_a_plain_mixer():
    rng = np.random.default_rng(9)
    texts = [rng.choice(list(b"abcd efg"), n).astype(np.uint8) for n in (900, 0, 1, 40, 2500)]
    code = compression.prefix_code(np.bincount(np.concatenate(texts), minlength=256))
    tables = rng.normal(size=(compression.PREDICTORS, 1 << compression.SLOT_BITS)).astype(np.float32)
    weights = rng.normal(size=(256, compression.PREDICTORS)).astype(np.float32)
    at = np.append(0, np.cumsum([len(t) for t in texts]))
    got, _ = compression.mixed_bits(np.concatenate(texts), at, compression.Mixer(code, tables, weights))
    for text, bits in zip(texts, got):
        known = compression.contexts(np.append(np.zeros(compression.PAD, np.uint8), text)) if len(text) else []
        opinions = [lambda i, node, c=c, t=t: float(t[compression.slots_of(c[i:i + 1], np.array([node]))[0]]) for c, t in zip(known, tables)]
        assert bits == pytest.approx(plain_bits(text, code, opinions, weights, compression.RATE), rel=1e-4)


def test_scores_know_six_bytes_back(spark):
    # Made-up texts: each digit follows from the letter five bytes before it, which is in an earlier word.
    rng = random.Random(6)
    rows = [(i, "".join(f"{'abcdefgh'[k]} xyz{k} " for k in rng.choices(range(8), k=400))) for i in range(40)]
    scored = compression.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") > 4)
    assert scored.where("doc_id <= 4").agg(F.max("bits_per_byte")).first()[0] < 4.5 / 7  # 3 of 7 for the letters


def test_mixer_learns_from_every_text(spark):
    # Made-up texts: each has a letter of its own, and the last one is longer than all others together.
    texts = [f"{chr(0x21 + i) * 9} and more" for i in range(90)] + ["~" * 5000]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    n, n_bytes = compression.byte_counts(table)
    assert n == len(texts) and n_bytes.tolist() == np.bincount(list("".join(texts).encode()), minlength=256).tolist()
    mixer = compression.fit_mixer(table, n_bytes)
    assert mixer.code.lengths[ord("~")] == 1
    places, _ = compression.spelt(np.flatnonzero(n_bytes), mixer.code)
    assert (mixer.weights[mixer.code.nodes[places]] != np.float32(0.4)).any(1).all()
