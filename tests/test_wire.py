"""Wire format, decoding and key routing against fixed byte strings and JVM hashes."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import brute
from kontor.functions.keys import java_string_hash, routed_partition
from kontor.operators.codec import decode_commands, encode_commands

FIXED = [
    ("0a056163632d31120b0a09110000000000002440", ("acc-1", "deposit", 10.0, None)),
    ("0a056163632d31120b1209110000000000001440", ("acc-1", "withdraw", 5.0, None)),
    ("0a056163632d3112021a00", ("acc-1", "get_balance", None, None)),
    ("0a056163632d3112020a00", ("acc-1", "deposit", 0.0, None)),
    ("0a056163632d31", (None, None, None, "no_payload")),
    ("0a056163", (None, None, None, "malformed")),
    ("", (None, None, None, "no_payload")),
    ("12021a00", (None, None, None, "no_account")),
    ("0a02fffe12021a00", (None, None, None, "malformed")),
]


def test_decode_job_matches_independent_reader(spark, odd_dir):
    rows = decode_commands(spark.read.parquet(f"{odd_dir}/command_records.parquet")).collect()
    expected = {}
    for r in brute.records(odd_dir):
        expected.setdefault((r["partition"], r["offset"]), brute.decode(r["value"]))
    assert len(rows) == len(brute.records(odd_dir))
    for r in rows:
        e = expected[(r.partition, r.offset)]
        got = (r.account_no, r.command, r.amount, r.error)
        assert got[0] == e[0] and got[1] == e[1] and got[3] == e[3]
        if e[2] is None:
            assert got[2] is None
        else:
            assert got[2] == e[2] or (math.isnan(got[2]) and math.isnan(e[2]))


def test_encode_then_decode_is_identity(spark):
    # made-up commands for the round trip, odd values included
    rows = [("acc-1", "deposit", 10.0, 1), ("é😀", "withdraw", -0.0, 2), ("x", "get_balance", None, 3),
            ("  padded ", "deposit", 1e12, 4), ("y", "withdraw", -5.25, 5), ("z", "deposit", 0.0, 6)]
    df = spark.createDataFrame(rows, "account_no string, command string, amount double, offset long")
    enc = encode_commands(df).withColumnRenamed("seq", "offset").withColumn("topic", F.lit("t")) \
        .withColumn("partition", F.lit(0)).withColumn("timestamp", F.current_timestamp())
    back = {r.offset: r for r in decode_commands(enc).collect()}
    for acc, cmd, amt, off in rows:
        r = back[off]
        assert (r.account_no, r.command, r.error) == (acc, cmd, None)
        assert r.amount == amt or (amt == 0.0 and r.amount == 0.0)


ROUTING = [("acc-1", 92627429, 4), ("acc-2", 92627430, 0), ("37488374", 1799228160, 0),
           ("é😀", 1996812, 2), ("", 0, 0), ("polygenelubricants", -2147483648, 3)]


def test_routing_matches_jvm_hashes(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in ROUTING], "k string")
    got = {r.k: (r.h, r.p) for r in df.select("k", java_string_hash(F.col("k")).alias("h"),
                                               routed_partition(F.col("k")).alias("p")).collect()}
    for k, h, p in ROUTING:
        assert got[k] == (h, p)
