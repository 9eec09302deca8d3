"""End-to-end jobs: resuming from the store, per-node consumers, stores and streams vs batch."""

import pytest
from pyspark.sql import functions as F

import brute
from kontor.operators import journal as jr
from kontor.operators.codec import decode_commands
from kontor.operators.ledger import apply_commands
from kontor.plans import desk_jobs, journal_jobs, ledger_jobs, stream_jobs
from kontor.plans.common import commands


def test_resume_equals_bruteforce(spark, odd_dir):
    rec = {r.account_no: (r.balance, r.seq_no, r.journal_seq, r.last_offset)
           for r in journal_jobs.recover_accounts(spark, odd_dir).collect()}
    expected = {(r["partition"], r["offset"]): r
                for r in brute.ledger(brute.valid_commands(odd_dir), opening=rec, stale_rule=True)}
    got = journal_jobs.resumed_ledger(spark, odd_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.partition, r.offset)]
        assert (r.event, r.balance, r.seq_no, r.journal_seq) == (e["event"], e["balance"], e["seq_no"],
                                                                  e["journal_seq"])


def test_append_journal_is_idempotent(spark, small_dir):
    appended = journal_jobs.append_journal(spark, small_dir)
    fresh = jr.as_stored_journal(journal_jobs.resumed_ledger(spark, small_dir))
    assert appended.count() == fresh.count()
    assert appended.select("persistence_id", "sequence_nr").distinct().count() == appended.count()


def test_merge_keeps_latest_snapshot(spark, small_dir):
    merged = journal_jobs.merge_latest_snapshots(spark, small_dir)
    assert merged.count() == merged.select("account_no").distinct().count()
    stored = spark.read.parquet(f"{small_dir}/account_snapshots.parquet")
    older = (stored.join(merged.select("account_no", F.col("sequence_nr").alias("kept")), "account_no")
             .where(F.col("sequence_nr") > F.col("kept")))
    assert older.count() == 0
    states = {(r.account_no, r.sequence_nr): (r.seq_no, r.balance) for r in stored.collect()}
    states |= {(r.account_no, r.journal_seq): (r.seq_no, r.balance)
               for r in journal_jobs.resumed_ledger(spark, small_dir).where("event != 'stale'").collect()}
    for r in merged.collect():
        assert (r.seq_no, r.balance) == states[(r.account_no, r.sequence_nr)]


def test_assigned_partitions_equal_per_node_batch(spark, small_dir):
    got = stream_jobs.consume_assigned_partitions(spark, small_dir)
    nodes = spark.read.parquet(f"{small_dir}/node_partitions.parquet").collect()
    cmds = commands(spark, small_dir)
    cols = ["node", "account_no", "partition", "offset", "event", "balance", "seq_no", "journal_seq"]
    expected = []
    for node in sorted({n.node for n in nodes}):
        parts = [(n.topic, n.partition) for n in nodes if n.node == node]
        cond = F.lit(False)
        for t, p in parts:
            cond = cond | ((F.col("topic") == t) & (F.col("partition") == p))
        led = apply_commands(cmds.where(cond)).withColumn("node", F.lit(node))
        expected += [tuple(r[c] for c in cols) for r in led.collect()]
    assert sorted(tuple(r[c] for c in cols) for r in got.collect()) == sorted(expected)


def test_upsert_state_equals_batch_state(spark, small_dir):
    got = stream_jobs.upsert_account_state(spark, small_dir)
    batch = ledger_jobs.account_state(spark, small_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.select(*got.columns).collect()))


def test_streaming_aggregates_equal_batch(spark, odd_dir):
    hv, bv = ({(r.hour, r.command): (r.n, r.amount_sum or 0.0) for r in job(spark, odd_dir).collect()}
              for job in (stream_jobs.streaming_hourly_volume, ledger_jobs.hourly_command_volume))
    assert hv.keys() == bv.keys()
    assert all(hv[k] == pytest.approx(bv[k], rel=1e-9) for k in bv)
    sp = stream_jobs.streaming_partition_progress(spark, odd_dir).collect()
    bp = ledger_jobs.partition_progress(spark, odd_dir).collect()
    assert sorted(map(tuple, sp)) == sorted(map(tuple, bp))


def test_produced_records_decode_to_accepted_entries(spark, small_dir):
    produced = desk_jobs.produce_console_commands(spark, small_dir)
    accepted = desk_jobs.validate_commands(spark, small_dir).where(F.col("reject_reason").isNull())
    assert produced.count() == accepted.count()
    key = ["topic", "partition", "offset"]
    dec = decode_commands(produced).select(*key, F.col("account_no").alias("a"), F.col("command").alias("c"),
                                           F.col("amount").alias("m"), "error")
    rt = produced.select("entry_id", *key).join(dec, key).join(accepted, "entry_id")
    assert rt.count() == accepted.count()
    wrong = rt.where(F.col("error").isNotNull() | (F.col("a") != F.col("account_no"))
                     | (F.col("c") != F.col("command")) | ~F.col("m").eqNullSafe(F.col("amount")))
    assert wrong.count() == 0
    ends = {(r.topic, r.partition): r.m for r in spark.read.parquet(f"{small_dir}/command_records.parquet")
            .groupBy("topic", "partition").agg(F.max("offset").alias("m")).collect()}
    for r in produced.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                         F.count("*").alias("n")).collect():
        assert r.lo == ends.get((r.topic, r.partition), -1) + 1 and r.hi - r.lo + 1 == r.n


def test_deposit_ledger_restart_law(spark, small_dir):
    replies = ledger_jobs.deposit_ledger_replies(spark, small_dir)
    deps = ledger_jobs.apply_deposits(spark, small_dir)
    replayed = (deps.where("journaled").groupBy("account_no").agg(F.sum("amount").alias("t")))
    got = {r.account_no: r.total for r in replies.collect()}
    for r in replayed.collect():
        assert abs(got[r.account_no] - r.t) <= 1e-6 * max(1.0, abs(r.t))
