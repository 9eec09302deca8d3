"""More jobs against plain-Python versions, and the sketches against their accuracy bounds."""

import math
from collections import Counter, defaultdict

import pytest

import brute
from kontor.plans import alert_jobs, desk_jobs, id_jobs, journal_jobs, ledger_jobs, sketch_jobs


@pytest.fixture(scope="module")
def cmds(odd_dir):
    return brute.valid_commands(odd_dir)


def test_deposit_ledger_equals_bruteforce(spark, odd_dir, cmds):
    by_acc = defaultdict(list)
    for c in cmds:
        by_acc[c["account_no"]].append(c)
    expected = {}
    for rows in by_acc.values():
        total = 0.0
        for c in sorted(rows, key=lambda c: (c["offset"], c["partition"])):
            if c["command"] == "deposit":
                total += c["amount"]
            expected[(c["partition"], c["offset"])] = (total, c["command"] == "deposit")
    got = {(r.partition, r.offset): (r.balance, r.journaled) for r in ledger_jobs.apply_deposits(spark, odd_dir).collect()}
    assert got == expected


def test_activation_windows_equal_bruteforce(spark, odd_dir, cmds):
    for c in cmds:
        c["us"] = int(c["ts"].timestamp() * 1_000_000) if c["ts"].tzinfo else \
            int((c["ts"] - c["ts"].__class__(1970, 1, 1)).total_seconds() * 1_000_000)
    expected = sorted((a, s, n) for a, s, n in brute.windows(cmds))
    got = sorted((r.account_no, r.window_start, r.n_commands) for r in alert_jobs.activation_windows(spark, odd_dir).collect())
    assert [(a, n) for a, _, n in got] == [(a, n) for a, _, n in expected]
    epoch = got[0][1].__class__(1970, 1, 1)
    assert [round((s - epoch).total_seconds() * 1_000_000) for _, s, _ in got] == [s for _, s, _ in expected]


def test_command_reports_equal_bruteforce(spark, odd_dir, cmds):
    hourly = Counter((c["ts"].replace(minute=0, second=0, microsecond=0), c["command"]) for c in cmds)
    got = {(r.hour, r.command): r.n for r in ledger_jobs.hourly_command_volume(spark, odd_dir).collect()}
    assert got == dict(hourly)
    per_acc = Counter(c["account_no"] for c in cmds)
    hot = {a: n for a, n in per_acc.items() if n / len(cmds) >= 0.005}
    got = {r.account_no: r for r in ledger_jobs.hot_account_report(spark, odd_dir).collect()}
    assert {a: r.n_commands for a, r in got.items()} == hot
    for a, r in got.items():
        assert r.n_partitions == len({c["partition"] for c in cmds if c["account_no"] == a})


def test_record_audits_equal_bruteforce(spark, odd_dir):
    records = {}
    for r in brute.records(odd_dir):
        records[(r["topic"], r["partition"], r["offset"])] = r
    bad, mismatch = {}, {}
    for key, r in records.items():
        acc, _, amt, err = brute.decode(r["value"])
        if err is not None:
            bad[key] = err
        elif amt is not None and not math.isfinite(amt):
            bad[key] = "non_finite_amount"
        if err is None and (r["key"] is None or r["key"] != acc):
            mismatch[key] = "null_key" if r["key"] is None else (
                "near" if r["key"].strip().lower() == acc.strip().lower() else "different")
    got = {(r.topic, r.partition, r.offset): r.reason for r in ledger_jobs.quarantine_bad_records(spark, odd_dir).collect()}
    assert got == bad
    got = {(r.topic, r.partition, r.offset): r.kind for r in ledger_jobs.key_mismatch_audit(spark, odd_dir).collect()}
    assert got == mismatch
    dedup = {(r.topic, r.partition, r.offset): r.n_copies for r in ledger_jobs.dedupe_command_records(spark, odd_dir).collect()}
    assert dedup == dict(Counter((r["topic"], r["partition"], r["offset"]) for r in brute.records(odd_dir)))


def test_stale_commands_equal_bruteforce(spark, odd_dir, cmds):
    last = {}
    for j in brute.table(odd_dir, "journal_events"):
        if j["source_offset"] is not None:
            last[j["account_no"]] = max(last.get(j["account_no"], j["source_offset"]), j["source_offset"])
    expected = {(c["partition"], c["offset"]) for c in cmds if c["account_no"] in last and c["offset"] <= last[c["account_no"]]}
    got = {(r.partition, r.offset) for r in journal_jobs.stale_command_report(spark, odd_dir).collect()}
    assert got == expected


def test_console_audit_counts_every_entry(spark, odd_dir):
    audit = desk_jobs.console_entry_audit(spark, odd_dir).collect()
    checked = desk_jobs.validate_commands(spark, odd_dir).collect()
    assert sum(r.n for r in audit) == len(checked)
    by_outcome = Counter(r.reject_reason or "accepted" for r in checked)
    got = Counter()
    for r in audit:
        got[r.outcome] += r.n
    assert got == by_outcome


def test_entity_groupings_follow_assignments(spark, odd_dir):
    assigned = id_jobs.assignments(spark, odd_dir).collect()
    by_type = {r.id_type: r for r in id_jobs.entities_by_type(spark, odd_dir).collect()}
    assert {t: r.n for t, r in by_type.items()} == dict(Counter(a.id_type for a in assigned))
    assert {t: r.n_mismatched for t, r in by_type.items()} == \
        {t: sum(1 for a in assigned if a.id_type == t and a.entity_type != t) for t in by_type}
    members = defaultdict(list)
    for a in assigned:
        members[(a.id_type, a.entity_id)].append((a.entity_type, a.id))
    got = {(r.id_type, r.entity_id): [tuple(m) for m in r.members] for r in id_jobs.entities_by_id(spark, odd_dir).collect()}
    assert got == {k: sorted(v) for k, v in members.items()}


def test_delivery_counts_and_replay(spark, small_dir):
    counts = {r.alert_id: r.n_recipients for r in alert_jobs.alert_delivery_counts(spark, small_dir).collect()}
    delivered = Counter(r.alert_id for r in alert_jobs.deliveries(spark, small_dir).collect())
    assert set(counts) == {a["alert_id"] for a in brute.table(small_dir, "alerts")}
    assert all(counts[a] == delivered.get(a, 0) for a in counts)
    cols = ["account_no", "partition", "offset", "event", "balance", "seq_no", "journal_seq"]
    replay = sorted(tuple(r[c] for c in cols) for r in ledger_jobs.replay_commands(spark, small_dir).collect())
    direct = sorted(tuple(r[c] for c in cols) for r in ledger_jobs.apply_commands(spark, small_dir).collect())
    assert replay == direct


def test_sketches_within_bounds(spark, odd_dir, cmds):
    exact = defaultdict(set)
    for c in cmds:
        exact[(c["topic"], c["partition"])].add(c["account_no"])
    for r in sketch_jobs.approx_distinct_accounts(spark, odd_dir).collect():
        n = len(exact[(r.topic, r.partition)])
        assert abs(r.est_accounts - n) <= 0.05 * n
        assert r.n_commands == sum(1 for c in cmds if (c["topic"], c["partition"]) == (r.topic, r.partition))
    daily = defaultdict(set)
    for c in cmds:
        daily[c["ts"].date()].add(c["account_no"])
    for r in sketch_jobs.approx_daily_active_accounts(spark, odd_dir).collect():
        assert abs(r.est_active - len(daily[r.day])) <= 0.02 * len(daily[r.day])
    for r in sketch_jobs.approx_amount_quantiles(spark, odd_dir).collect():
        values = sorted(c["amount"] for c in cmds if c["command"] == r.command)
        assert r.n == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(values))
            assert min(abs(i + 1 - target) for i, x in enumerate(values) if x == v) <= 0.01 * len(values)
    total = len(cmds)
    per_acc = Counter(c["account_no"] for c in cmds)
    got = {r.account_no: r.est_commands for r in sketch_jobs.heavy_hitter_accounts(spark, odd_dir).collect()}
    assert {a for a, n in per_acc.items() if n >= 0.01 * total} <= set(got)
    assert all(per_acc[a] >= 0.009 * total and abs(got[a] - per_acc[a]) <= 0.001 * total for a in got)
