"""Byte-level BPE over whole documents: encode to token ids, decode back to bytes.

A text is one row, but a very long one should not be one task's work. Long texts are cut into
overlapping chunks that are pre-tokenised in parallel. Where the pre-token ends of two neighbouring
chunks agree, the text is parted for good; the parts are encoded on their own and their ids joined.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm.support import settled
from kontor.llm.words import text_slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
CHUNK = 1 << 15
OVERLAP = 1 << 9


class Tokenizer:
    """A rank file that travels to the executors, where each worker builds its encoder once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self.ranks = spark.sparkContext.broadcast(f.read())

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | None = None) -> Tokenizer:
        """The tokenizer in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
        return cls(spark, os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@functools.lru_cache(maxsize=2)
def encoder(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> pa.Array:
    """The bytes of each token, by id."""
    table = parse_ranks(ranks)
    out = [b""] * (max(table.values()) + 1)
    for token, rank in table.items():
        out[rank] = token
    return pa.array(out, pa.large_binary())


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``ids`` to rows with a column ``text``, which is dropped."""
    kept = [f for f in texts.schema.fields if f.name != "text"]
    ranks = tokenizer.ranks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).encode_to_numpy
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [encode(t or "", disallowed_special=()) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(f.name) for f in kept] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    names=[f.name for f in kept] + ["ids"])

    return texts.mapInArrow(run, T.StructType([*kept, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def part_ends(text: str) -> np.ndarray:
    """Ends of pre-tokens at which a text may be parted: those that follow a visible character.

    White space is left with what comes after it, since how it splits depends on that. Near the end
    of a chunk a pre-token could go on, so the last two characters give no end.
    """
    return np.array([e for m in regex.finditer(PATTERN, text)
                     if (e := m.end()) <= len(text) - 2 and not text[e - 1].isspace()], np.int64)


def part_long_texts(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Part texts (blob, text) into (blob, part, text) so that encoding each part gives the whole's ids.

    Chunk i covers ``chunk`` characters and the next ``overlap``. Pre-tokens depend only on what follows
    their start, so once two neighbours share an end, they agree from there on, and the text is parted
    at the first such end. Neighbours that share none, as inside one very long word, stay together.
    """
    def ends(frames):
        for f in frames:
            found = [part_ends(t) for t in f["text"]]
            f["head"] = [(e[e < overlap] + i * chunk).tolist() for e, i in zip(found, f["i"])]
            f["tail"] = [(e[e >= chunk] + i * chunk).tolist() for e, i in zip(found, f["i"])]
            yield f[["blob", "i", "head", "tail"]]

    chunks = texts.select("blob", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("i"))
    cut = chunks.select("blob", "i", F.substring("text", F.col("i") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    seams = (cut.repartition("blob", "i").mapInPandas(ends, "blob string, i int, head array<long>, tail array<long>")
             .withColumn("before", F.lag("tail").over(Window.partitionBy("blob").orderBy("i")))
             .select("blob", F.array_min(F.array_intersect("head", "before")).alias("cut"))
             .groupBy("blob").agg(F.array_sort(F.collect_set("cut")).alias("cuts")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("cuts"))
    return (texts.join(seams, "blob").select("blob", "text", F.posexplode(F.arrays_zip(
        starts.alias("start"), F.col("cuts").alias("end")))).select(
        "blob", F.col("pos").alias("part"), F.substring(
            "text", (F.col("col.start") + 1).cast("int"),
            (F.coalesce("col.end", F.length("text")) - F.col("col.start")).cast("int")).alias("text")))


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text", key: str = "doc_id",
                     chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every whole text: (key, ids), the same as encoding the text in one go.

    Texts up to ``chunk`` characters are one part and are encoded where they are read. Longer ones
    are parted, encoded in parallel and put together again; copies of a long text are encoded once.
    A null text counts as empty and has no ids. Strings that look like special tokens are ordinary text.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), content.alias("text"))
    short = _encode(rows.where(F.length("text") <= chunk), tokenizer)
    long = rows.where(F.length("text") > chunk).withColumn("blob", F.sha2("text", 256))
    texts = settled(long.groupBy("blob").agg(F.first("text").alias("text")))
    parts = _encode(part_long_texts(texts, chunk, overlap).repartition("blob", "part"), tokenizer)
    whole = parts.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
    joined = long.select(key, "blob").join(whole, "blob").select(key, F.flatten("parts.ids").alias("ids"))
    return short.unionByName(joined)


def decode_documents(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``: the bytes of each row's ``ids``, joined."""
    ranks = tokenizer.ranks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(ranks.value)
        for batch in batches:
            ids = batch.column("ids")
            at = ids.offsets.to_numpy()
            raw = table.take(ids.values.slice(at[0], at[-1] - at[0]))
            ends = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:][at - at[0]].astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), raw.buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
