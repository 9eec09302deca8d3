"""The pruned ledger store keeps exactly what recovery needs, however the log is split into batches."""

import os

import pytest
from pyspark.sql import functions as F

from kontor.operators import journal as jr
from kontor.operators.ledger import snapshot_accounts
from kontor.plans import journal_jobs, stream_jobs
from kontor.sources.log import CommandSource
from kontor.streaming import store


@pytest.mark.parametrize("parts,merge_every", [(1, 8), (7, 2)])
def test_pruned_store_recovers_every_account(spark, odd_dir, tmp_path, monkeypatch, parts, merge_every):
    monkeypatch.setattr(store, "MERGE_EVERY", merge_every)
    monkeypatch.setattr(store, "RING", 2 * merge_every)
    snapshots, journal = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("account_snapshots", "journal_events"))
    ledger = journal_jobs.resumed_ledger(spark, odd_dir).where("event != 'stale'").cache()
    whole = jr.distinct_journal(journal).unionByName(jr.as_stored_journal(ledger))
    columns = ["persistence_id", "account_no", "sequence_nr", "seq_no", "balance"]
    new = snapshot_accounts(ledger).select(F.concat(F.lit("ledger-"), F.col("account_no")).alias("persistence_id"), "account_no",
                                           F.col("journal_seq").alias("sequence_nr"), "seq_no", "balance")
    latest = (snapshots.select(*columns).unionByName(new).groupBy("persistence_id").agg(F.max("sequence_nr").alias("top")))
    expected = whole.join(latest, "persistence_id", "left").where("top is null or sequence_nr > top").drop("top")

    # the log arrives in parts, each with the account order's next offsets, and the job is started anew for each
    records, log, out = spark.read.parquet(f"{odd_dir}/command_records.parquet"), str(tmp_path / "log"), str(tmp_path / "store")
    ranked = records.join(records.select("offset").distinct().withColumn("part", F.ntile(parts).over(store_order())), "offset")
    for part in range(1, parts + 1):
        ranked.where(F.col("part") == part).drop("part").select(records.columns).coalesce(1).write.mode("append").parquet(log)
        left = stream_jobs.run_ledger_store(spark, CommandSource(path=log), snapshots, journal, out)
    kept = left.select(*expected.columns)
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, expected.collect()))

    archived = spark.read.parquet(f"{out}/archive").select(*expected.columns)
    gone = whole.join(latest, "persistence_id").where("sequence_nr <= top and event != 'balance'").drop("top")
    assert sorted(map(repr, archived.collect())) == sorted(map(repr, gone.collect()))
    assert len([f for f in os.listdir(f"{out}/journal") if f.startswith("place=")]) <= 2 * merge_every


def store_order():
    from pyspark.sql import Window

    return Window.orderBy("offset")
