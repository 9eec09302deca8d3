"""Disputed decisions, the repartitioned log and repaired IDs, against plain Python on the odd tables."""

import pytest
from pyspark.sql import functions as F

import brute
from kontor.functions.keys import routed_partition
from kontor.operators.codec import valid_commands
from kontor.operators.ids import free_ids, repair_issued_ids
from kontor.operators.ledger import apply_commands
from kontor.plans import id_jobs, ledger_jobs


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_disputed_withdrawals_equal_two_plain_ledgers(spark, data_root, folder):
    commands = brute.valid_commands(f"{data_root}/{folder}")
    # the plain ledger orders by offset, so ranks by time take the offsets' place
    by_time = sorted(commands, key=lambda c: (c["ts"], c["offset"], c["partition"]))
    ranked = brute.ledger([dict(c, offset=i, old=c["offset"]) for i, c in enumerate(by_time)])
    other = {(r["partition"], r["old"]): (r["event"], r["balance"]) for r in ranked}
    expected = sorted((r["partition"], r["offset"], r["event"], r["balance"], *other[r["partition"], r["offset"]])
                      for r in brute.ledger(commands)
                      if r["command"] == "withdraw" and r["event"] != other[r["partition"], r["offset"]][0])
    got = ledger_jobs.decisions_by_send_time(spark, f"{data_root}/{folder}")
    assert expected and expected == sorted(tuple(r) for r in got.select(
        "partition", "offset", "event", "balance", "event_by_time", "balance_by_time").collect())


def test_repartitioned_log_keeps_every_decision(spark, odd_dir):
    moved = ledger_jobs.repartition_command_log(spark, odd_dir)
    rows = moved.collect()
    source = spark.read.parquet(f"{odd_dir}/command_records.parquet")
    assert len(rows) == source.select("topic", "partition", "offset").distinct().count()
    places = {}
    for r in sorted(rows, key=lambda r: (r.offset, r.partition, r.topic)):
        places.setdefault(r.new_partition, []).append(r.new_offset)
    assert all(offsets == list(range(len(offsets))) for offsets in places.values())
    assert moved.where(F.col("key").isNotNull() & (F.col("new_partition") != routed_partition(F.col("key"), 30))).count() == 0
    decided = ["event", "balance", "seq_no", "journal_seq"]
    new = moved.select("key", "value", "topic", F.col("new_partition").alias("partition"),
                       F.col("new_offset").alias("offset"), "timestamp")
    after = apply_commands(valid_commands(new)).select(
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"), *decided)
    back = moved.join(after, ["new_partition", "new_offset"]).select("partition", "offset", *decided)
    before = ledger_jobs.apply_commands(spark, odd_dir).select("partition", "offset", *decided)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, before.collect()))


def test_repaired_ids_are_unique_and_keep_the_first_holder(spark, small_dir):
    requests = spark.read.parquet(f"{small_dir}/id_requests.parquet").collect()
    issued = spark.read.parquet(f"{small_dir}/issued_ids.parquet").collect()
    answers = {(r.request_id, r.batch_no, r.slot, r.entity_type): r.entity_id for r in issued}
    taken, held, expected = {(r.entity_type, r.entity_id) for r in issued}, set(), {}
    for r in sorted(requests, key=lambda r: r.request_id):
        for pos in range(max(r.n, 0)):
            answer = answers.get((r.request_id, pos // 8, pos % 8, r.entity_type))
            status = "missing" if answer is None else "duplicate" if (r.entity_type, answer) in held else "kept"
            held.add((r.entity_type, answer))
            expected[r.request_id, pos] = (answer, status)
    rows = id_jobs.repair_issued_ids(spark, small_dir).collect()
    assert {(r.request_id, r.pos): (r.issued_id, r.status) for r in rows} == expected and len(rows) == len(expected)
    assert len({(r.entity_type, r.entity_id) for r in rows}) == len(rows)
    for r in rows:
        assert r.entity_id == r.issued_id if r.status == "kept" else (r.entity_type, r.entity_id) not in taken


def test_free_ids_skip_those_in_use(spark):
    wanted = spark.createDataFrame([("market", 3), ("selection", 2)], "entity_type string, n long")
    used = spark.createDataFrame([("market", 1), ("market", 3), ("market", -7)], "entity_type string, entity_id int")
    got = sorted(map(tuple, free_ids(wanted, used).where("_k <= 3").collect()))
    assert got[:3] == [("market", 1, 2), ("market", 2, 4), ("market", 3, 5)]
    assert got[3:] == [("selection", 1, 1), ("selection", 2, 2)]


def test_repair_without_requests_or_ids(spark):
    requests = spark.createDataFrame([(1, "market", 2), (2, "market", 0)], "request_id long, entity_type string, n int")
    issued = spark.createDataFrame([], "request_id long, batch_no int, slot int, entity_type string, entity_id int")
    rows = sorted((r.pos, r.status, r.entity_id) for r in repair_issued_ids(requests, issued).collect())
    assert rows == [(0, "missing", 1), (1, "missing", 2)]
    assert repair_issued_ids(requests.where("n > 5"), issued).count() == 0
