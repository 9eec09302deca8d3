"""ID allocation and assignment, and the log audits, against plain-Python versions."""

import brute
from pyspark.sql import functions as F

from kontor.operators import audits, ids
from kontor.plans import id_jobs, ledger_jobs


def read(data_dir, name):
    return brute.table(data_dir, name)


def _assign(ents, id_rows):
    pairs = {}
    for k, (e, i) in enumerate(zip(ents, id_rows)):
        pairs[(e["entity_type"], e["id"], e["name"])] = (e["list_pos"], i)
    return pairs


def test_assign_ids_per_type(spark, odd_dir):
    ents, issued = read(odd_dir, "entities"), read(odd_dir, "issued_ids")
    expected = {}
    for t in {e["entity_type"] for e in ents} | {i["entity_type"] for i in issued}:
        e_t = sorted((e for e in ents if e["entity_type"] == t), key=lambda e: e["list_pos"])
        i_t = sorted((i for i in issued if i["entity_type"] == t),
                     key=lambda i: (i["request_id"], i["batch_no"], i["slot"]))
        for key, (pos, i) in _assign(e_t, i_t).items():
            expected[key] = (pos, i["entity_id"])
    got = {(r.entity_type, r.id, r.name): (r.list_pos, r.entity_id)
           for r in id_jobs.assign_ids(spark, odd_dir).collect()}
    assert got == expected


def test_assign_entity_ids_concatenated(spark, odd_dir):
    ents, issued = read(odd_dir, "entities"), read(odd_dir, "issued_ids")
    order = {"market": 1, "selection": 2}
    e_all = sorted((e for e in ents if e["entity_type"] in order),
                   key=lambda e: (order[e["entity_type"]], e["list_pos"]))
    i_all = sorted((i for i in issued if i["entity_type"] in order),
                   key=lambda i: (order[i["entity_type"]], i["request_id"], i["batch_no"], i["slot"]))
    expected = {k: (pos, i["entity_id"], i["entity_type"]) for k, (pos, i) in _assign(e_all, i_all).items()}
    got = {(r.entity_type, r.id, r.name): (r.list_pos, r.entity_id, r.id_type)
           for r in id_jobs.assignments(spark, odd_dir).collect()}
    assert got == expected
    union = id_jobs.union_entities(spark, odd_dir).orderBy("position").collect()
    assert [r.list_pos for r in union] == [e["list_pos"] for e in e_all]
    assert [r.position for r in union] == list(range(1, len(e_all) + 1))


def test_positions_do_not_depend_on_partition_count(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/entities.parquet")
    a = ids.with_position(df, ["list_pos"], ["entity_type"], num_partitions=1)
    b = ids.with_position(df.repartition(7), ["list_pos"], ["entity_type"], num_partitions=5)
    cols = ["entity_type", "list_pos", "position"]
    assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_allocate_ids(spark):
    # made-up requests, including empty and negative ones
    req = spark.createDataFrame([(1, "market", 12), (2, "selection", 0), (3, "Market", -3), (4, "selection", 17)],
                                "request_id long, entity_type string, n int")
    got = ids.allocate_ids(req, seed=7).collect()
    assert sorted((r.request_id, r.pos) for r in got) == [(1, p) for p in range(12)] + [(4, p) for p in range(17)]
    assert all(r.batch_no == r.pos // 8 and r.slot == r.pos % 8 and 1 <= r.entity_id <= 30000 for r in got)
    again = {(r.request_id, r.pos): r.entity_id for r in ids.allocate_ids(req, seed=7).collect()}
    assert again == {(r.request_id, r.pos): r.entity_id for r in got}


def test_shortfall_and_collisions(spark, odd_dir):
    reqs, issued = read(odd_dir, "id_requests"), read(odd_dir, "issued_ids")
    got = {r.request_id: r for r in id_jobs.id_shortfall_report(spark, odd_dir).collect()}
    for q in reqs:
        mine = [i for i in issued if i["request_id"] == q["request_id"]]
        wanted = max(q["n"], 0)
        r = got[q["request_id"]]
        assert (r.wanted, r.n_issued, r.batches_issued) == (wanted, len(mine), len({i["batch_no"] for i in mine}))
        assert r.batches_expected == -(-wanted // 8) and r.short == (len(mine) < wanted)
    counts = {}
    for i in issued:
        counts.setdefault((i["entity_type"], i["entity_id"]), []).append(i["request_id"])
    expected = {k: (len(v), len(set(v)), min(v)) for k, v in counts.items() if len(v) >= 2}
    got = {(r.entity_type, r.entity_id): (r.n_issued, r.n_requests, r.first_request)
           for r in id_jobs.id_collision_report(spark, odd_dir).collect()}
    assert got == expected


def test_offset_gaps_and_lateness(spark, odd_dir):
    recs = read(odd_dir, "command_records")
    by_part = {}
    for r in recs:
        by_part.setdefault((r["topic"], r["partition"]), {})[r["offset"]] = r["timestamp"]
    gaps, late = set(), {}
    for (t, p), offs in by_part.items():
        keys = sorted(offs)
        for a, b in zip(keys, keys[1:]):
            if b > a + 1:
                gaps.add((t, p, a + 1, b - 1, b - a - 1))
        high = None
        for o in keys:
            if high is not None and offs[o] < high:
                late[(t, p, o)] = (high - offs[o]).total_seconds()
            high = offs[o] if high is None else max(high, offs[o])
    df = spark.read.parquet(f"{odd_dir}/command_records.parquet")
    got_gaps = {tuple(r) for r in audits.offset_gap_report(df, bucket_size=1 << 16).collect()}
    assert got_gaps == gaps
    got_late = {(r.topic, r.partition, r.offset): r.lateness_seconds
                for r in audits.late_record_report(df, bucket_size=1 << 16).collect()}
    assert got_late.keys() == late.keys()
    assert all(abs(got_late[k] - v) < 1e-6 for k, v in late.items())


def test_partition_progress(spark, odd_dir):
    recs = read(odd_dir, "command_records")
    got = {(r.topic, r.partition): r for r in ledger_jobs.partition_progress(spark, odd_dir).collect()}
    for key in {(r["topic"], r["partition"]) for r in recs}:
        mine = [r for r in recs if (r["topic"], r["partition"]) == key]
        offs = [r["offset"] for r in mine]
        g = got[key]
        assert (g.n_records, g.n_distinct, g.first_offset, g.last_offset) == \
               (len(mine), len(set(offs)), min(offs), max(offs))
        assert g.last_ts == max(r["timestamp"] for r in mine)


def test_routing_audit_counts(spark, small_dir):
    routed = ledger_jobs.route_commands(spark, small_dir)
    audit = {(r.topic, r.partition): r for r in ledger_jobs.partition_routing_audit(spark, small_dir).collect()}
    assert routed.where(F.col("key").isNull()).count() == 0
    assert sum(r.n_keyed + r.n_unkeyed for r in audit.values()) == \
        spark.read.parquet(f"{small_dir}/command_records.parquet").select("topic", "partition", "offset").distinct().count()


def test_allocate_ids_with_own_generator(spark):
    # made-up requests; the generator numbers IDs from the request and position
    req = spark.createDataFrame([(1, "market", 3), (2, "selection", 9)], "request_id long, entity_type string, n int")
    got = ids.allocate_ids(req, generator=lambda pdf: pdf["request_id"] * 100 + pdf["pos"]).collect()
    assert sorted(r.entity_id for r in got) == [100, 101, 102] + [200 + p for p in range(9)]
