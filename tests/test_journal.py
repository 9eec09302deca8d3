"""Replay, recovery and retention of the stored journal, against a plain-Python replay."""

import brute
from pyspark.sql import functions as F

from kontor.operators import journal as jr
from kontor.plans import journal_jobs
from kontor.plans.common import commands


def load(data_dir):
    j = brute.table(data_dir, "journal_events")
    s = brute.table(data_dir, "account_snapshots")
    return j, s


def brute_recover(journal, snapshots):
    rows = {}
    for r in journal:
        rows[(r["persistence_id"], r["sequence_nr"])] = r
    latest = {}
    for s in snapshots:
        if s["persistence_id"] not in latest or s["sequence_nr"] > latest[s["persistence_id"]]["sequence_nr"]:
            latest[s["persistence_id"]] = s
    pids = {p for p, _ in rows} | set(latest)
    out = {}
    for pid in pids:
        snap = latest.get(pid)
        bal, seq_no, pos = (snap["balance"], snap["seq_no"], snap["sequence_nr"]) if snap else (0.0, 0, 0)
        jseq = pos
        mine = sorted((r for (p, _), r in rows.items() if p == pid), key=lambda r: r["sequence_nr"])
        for r in mine:
            if r["sequence_nr"] <= pos:
                continue
            if r["event"] == "credited":
                bal += r["amount"] if r["amount"] is not None else 0.0
            elif r["event"] == "debited":
                bal -= r["amount"] if r["amount"] is not None else 0.0
            if r["event"] in ("credited", "debited", "declined"):
                seq_no += 1
            jseq = max(jseq, r["sequence_nr"])
        offs = [r["source_offset"] for r in mine if r["source_offset"] is not None]
        out[pid] = (bal, seq_no, jseq, max(offs) if offs else None)
    return out


def test_recover_equals_bruteforce(spark, odd_dir):
    j, s = load(odd_dir)
    expected = brute_recover(j, s)
    got = {r.persistence_id: (r.balance, r.seq_no, r.journal_seq, r.last_offset)
           for r in journal_jobs.recover_accounts(spark, odd_dir).collect()}
    assert got == expected


def test_recovery_after_compaction_is_unchanged(spark, odd_dir):
    snaps = spark.read.parquet(f"{odd_dir}/account_snapshots.parquet")
    journal = spark.read.parquet(f"{odd_dir}/journal_events.parquet")
    compacted, latest, archive = jr.compact_journal(snaps, journal)
    before = jr.recover_accounts(snaps, journal).select("persistence_id", "balance", "seq_no", "journal_seq")
    after = jr.recover_accounts(latest, compacted).select("persistence_id", "balance", "seq_no", "journal_seq")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    kept = compacted.join(latest.select("persistence_id", F.col("sequence_nr").alias("snap")), "persistence_id")
    assert kept.where(F.col("sequence_nr") <= F.col("snap")).count() == 0
    assert archive.where(F.col("event") == "balance").count() == 0


def test_running_balance_equals_bruteforce(spark, odd_dir):
    j, s = load(odd_dir)
    rows = {(r["persistence_id"], r["sequence_nr"]): r for r in j}
    snaps = {(x["persistence_id"], x["sequence_nr"]): x for x in s}
    expected = {}
    for pid in {p for p, _ in rows}:
        mine = sorted((r for (p, _), r in rows.items() if p == pid), key=lambda r: r["sequence_nr"])
        first = mine[0]["sequence_nr"]
        if first == 1:
            bal, seq_no = 0.0, 0
        elif (pid, first - 1) in snaps:
            bal, seq_no = snaps[(pid, first - 1)]["balance"], snaps[(pid, first - 1)]["seq_no"]
        else:
            continue
        for r in mine:
            if r["event"] == "credited":
                bal += r["amount"] if r["amount"] is not None else 0.0
            elif r["event"] == "debited":
                bal -= r["amount"] if r["amount"] is not None else 0.0
            if r["event"] in ("credited", "debited", "declined"):
                seq_no += 1
            expected[(pid, r["sequence_nr"])] = (bal, seq_no)
    got = {(r.persistence_id, r.sequence_nr): (r.balance, r.seq_no)
           for r in journal_jobs.running_balance(spark, odd_dir).collect()}
    assert got == expected


def test_integrity_check_counts(spark, odd_dir):
    j, s = load(odd_dir)
    got = {r.persistence_id: r for r in journal_jobs.journal_integrity_check(spark, odd_dir).collect()}
    for pid in {r["persistence_id"] for r in j}:
        seqs = [r["sequence_nr"] for r in j if r["persistence_id"] == pid]
        distinct = set(seqs)
        snap = max((x["sequence_nr"] for x in s if x["persistence_id"] == pid), default=None)
        r = got[pid]
        assert (r.first_seq, r.last_seq, r.n_rows) == (min(seqs), max(seqs), len(seqs))
        assert r.n_duplicates == len(seqs) - len(distinct)
        assert r.n_missing == max(seqs) - min(seqs) + 1 - len(distinct)
        assert r.snapshot_seq == snap
        assert r.n_undeleted == (sum(1 for q in distinct if q <= snap) if snap is not None else 0)


def signed(event, amount):
    return amount if event == "credited" else -amount if event == "debited" else 0.0


def test_snapshot_consistency(spark, odd_dir):
    _, snapshots = load(odd_dir)
    expected = {}
    for s in snapshots:
        total = 0.0
        for t in reversed(s["transactions"]):
            total += signed(t["event"], t["amount"])
        fits = len(s["transactions"]) == s["seq_no"] and abs(total - s["balance"]) <= 1e-6 * max(1.0, abs(s["balance"]))
        expected[(s["persistence_id"], s["sequence_nr"])] = (len(s["transactions"]), total, fits)
    got = {(r.persistence_id, r.sequence_nr): (r.n_transactions, r.list_balance, r.consistent)
           for r in journal_jobs.snapshot_consistency_check(spark, odd_dir).collect()}
    assert got == expected


def test_stored_statements_hold_the_full_history(spark, odd_dir):
    j, snapshots = load(odd_dir)
    rows = {(r["persistence_id"], r["sequence_nr"]): r for r in j}
    expected = []
    for pid in {p for p, _ in rows}:
        mine = sorted((r for (p, _), r in rows.items() if p == pid), key=lambda r: r["sequence_nr"])
        older = [s for s in snapshots if s["persistence_id"] == pid and s["sequence_nr"] < mine[0]["sequence_nr"]]
        last = max(older, key=lambda s: s["sequence_nr"], default={"transactions": []})
        txns = [(None, t["event"], t["amount"]) for t in reversed(last["transactions"])]
        for r in mine:
            if r["event"] == "balance":
                lines = txns[:-11:-1]
                expected += [(pid, r["sequence_nr"], n, *t) for n, t in enumerate(lines, 1)]
                if not lines:
                    expected.append((pid, r["sequence_nr"], None, None, None, None))
            else:
                txns.append((r["sequence_nr"], r["event"], r["amount"]))
    got = [(r.persistence_id, r.enquiry_seq, r.line_no, r.txn_seq, r.txn_event, r.txn_amount)
           for r in journal_jobs.stored_statements(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert any(g[2] and g[3] is None for g in got)


def test_stored_statements_survive_compaction(spark, odd_dir):
    snaps = spark.read.parquet(f"{odd_dir}/account_snapshots.parquet")
    journal = spark.read.parquet(f"{odd_dir}/journal_events.parquet")
    compacted, latest, _ = jr.compact_journal(snaps, journal)
    kept = compacted.select("persistence_id", F.col("sequence_nr").alias("enquiry_seq"))
    cols = ["persistence_id", "enquiry_seq", "line_no", "txn_event", "txn_amount"]
    full = jr.stored_statements(journal, snaps, last_n=4).join(kept, ["persistence_id", "enquiry_seq"])
    after = jr.stored_statements(compacted, latest, last_n=4)
    a, b = (sorted(map(tuple, x.select(*cols).collect()), key=repr) for x in (full, after))
    assert a == b and len(b) > 0


def test_ranged_running_count_equals_plain_count(spark, odd_dir):
    from kontor.operators.scan import ranged_running_count

    j = jr.distinct_journal(spark.read.parquet(f"{odd_dir}/journal_events.parquet"))
    flag = F.col("event").isin("credited", "debited", "declined")
    tiny = ranged_running_count(j, ["persistence_id"], "sequence_nr", flag, "k", range_size=3)
    whole = ranged_running_count(j, ["persistence_id"], "sequence_nr", flag, "k", range_size=1 << 40)
    key = ["persistence_id", "sequence_nr", "k"]
    assert sorted(map(tuple, tiny.select(key).collect())) == sorted(map(tuple, whole.select(key).collect()))


def test_account_history_has_no_gaps_and_gives_daily_funds(spark, odd_dir):
    rows = journal_jobs.restore_account_history(spark, odd_dir).withColumn("us", F.unix_micros("ts")).collect()
    own = {}
    for r in rows:
        own.setdefault(r.account_no, []).append(r)
    for mine in own.values():
        assert sorted(r.seq_no for r in mine) == list(range(1, len(mine) + 1))
        assert [r.source for r in sorted(mine, key=lambda r: r.seq_no)] == sorted(
            (r.source for r in mine), key=["snapshot", "journal", "live"].index)
    assert {r.source for r in rows} == {"snapshot", "journal", "live"}

    length = 86_400_000_000
    days = [r.us // length for r in rows if r.us is not None]
    got = {r.n: r for r in journal_jobs.customer_funds_by_day(spark, odd_dir).withColumn("n", F.unix_date("day")).collect()}
    assert sorted(got) == list(range(min(days), max(days) + 1))
    for day, r in got.items():
        balances = [round(sum(signed(t.event, t.amount or 0.0) for t in mine if t.us is None or t.us // length <= day), 2)
                    for mine in own.values()]
        assert (r.n_in_credit, r.n_overdrawn) == (sum(b > 0 for b in balances), sum(b < 0 for b in balances))
        assert abs(r.held - sum(b for b in balances if b > 0)) < 0.05
        assert abs(r.overdrawn - sum(b for b in balances if b < 0)) < 0.05


def test_reconciliation_equals_bruteforce(spark, odd_dir):
    known = {(c.topic, c.partition, c.offset): c for c in commands(spark, odd_dir).collect()}
    events = {}
    for e in sorted(brute.table(odd_dir, "run_journal"), key=lambda e: e["event_no"]):
        events.setdefault((e["source_topic"], e["source_partition"], e["source_offset"]), []).append(e)
    kinds = {"deposit": ["credited"], "withdraw": ["debited", "declined"], "get_balance": ["balance"]}
    expected = {}
    for at in known.keys() | events.keys():
        c, es = known.get(at), events.get(at, [])
        if c is None:
            status = "unexpected"
        elif len(es) != 1:
            status = "repeated" if es else "missing"
        elif (es[0]["account_no"], es[0]["amount"]) != (c.account_no, c.amount) or es[0]["event"] not in kinds[c.command]:
            status = "different"
        else:
            continue
        booked = 0.0
        for e in es:
            booked += signed(e["event"], e["amount"] or 0.0)
        expected[at] = (status, *((c.account_no, c.command, c.amount) if c else (None,) * 3), len(es), booked)
    rows = journal_jobs.reconcile_run_journal(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    assert {(r.topic, r.partition, r.offset): tuple(r)[3:] for r in rows} == expected
    assert {e[0] for e in expected.values()} == {"unexpected", "missing", "repeated", "different"}
