"""The jobs over a folder of tables, and each stage of the corpus pipeline, on small made-up tables."""

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from kontor.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, findings string, _key int, _hit int, row int"
SECRET = "api_key = abcdef123456"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(90)]
    return out + [out[3], out[3], out[4] + " " + SECRET, None, "", "É" * 40]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", (None, "a", "b")[i % 3], len(t or ""), "f", i, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).cache()


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.dropDuplicates(["doc_id"]).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_tables(spark, docs, name, stage):
    out = stage(spark, docs, None)
    assert stage(spark, docs.limit(0), None).count() == 0
    if name == "tokens":
        assert out.count() == docs.count()
    else:
        assert out.columns == docs.columns
        assert all(r["n_chars"] == len(r["text"] or "") and r["findings"] == "f" for r in out.collect())


def test_secret_stage_redacts(spark, docs):
    out = {r["doc_id"]: r["text"] for r in corpus_pipeline.redact_secrets(spark, docs, None).collect()}
    assert out[92].endswith(" [secret]") and len(out) == docs.count() - 1


def test_shards_by_bytes(spark, folder, texts):
    rows = jobs.shard_corpus(spark, folder).collect()
    assert len(rows) == len(texts) and {r["law"] for r in rows} == {"bytes"}
    sizes = [0] * jobs.SHARDS
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), None)
        sizes[r["shard"]] += r["size"]
    assert min(sizes) > 0


def test_secret_counts_and_digest(spark, folder, texts):
    for r in jobs.secret_findings(spark, folder).collect():
        at = (texts[r["doc_id"]] or "").find(SECRET)
        span = "" if at < 0 else f"assign:{at}:{at + len(SECRET)}"
        assert (r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) == (int(at >= 0), 0, 0, span)
        assert r["base_sha256"] == hashlib.sha256(span.encode()).hexdigest()


def test_mix_takes_its_targets(spark, folder, texts):
    rows = jobs.mix_corpus(spark, folder).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    for source in (None, "a", "b"):
        mine = [i for i in sizes if (None, "a", "b")[i % 3] == source]
        taken = sum(r["taken"] for r in rows if r["doc_id"] in mine)
        target = next(r["target"] for r in rows if r["doc_id"] in mine)
        assert abs(taken - target) < 2 * 256 and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) == pytest.approx(sum(sizes.values()))


def test_kept_bytes_digest(spark, folder, texts):
    seen, data = set(), {i: (t or "").encode() for i, t in enumerate(texts)}
    rows = {r["doc_id"]: r for r in jobs.first_copies(spark, folder).collect()}
    for i, text in data.items():
        gone = set()
        for s in range(len(text) - 99):
            if text[s: s + 100] in seen:
                gone |= set(range(s, s + 100))
            seen.add(text[s: s + 100])
        kept = bytes(b for j, b in enumerate(text) if j not in gone)
        runs = sum(j - 1 not in gone for j in gone)
        assert tuple(rows[i])[1:] == (len(text), len(gone), runs, hashlib.sha256(kept).hexdigest())
