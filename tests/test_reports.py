"""Reports over the ledger journal, against the same reports computed in plain Python."""

import datetime as dt
from collections import defaultdict

import pytest

import brute
from kontor.plans import ledger_jobs


@pytest.fixture(scope="module")
def events(odd_dir):
    return brute.ledger(brute.valid_commands(odd_dir))


def close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def last_by_jseq(rows):
    return max(rows, key=lambda r: r["journal_seq"])


def test_summary_and_invariants(spark, odd_dir, events):
    by_acc = defaultdict(list)
    for e in events:
        by_acc[e["account_no"]].append(e)
    summary = {r.account_no: r for r in ledger_jobs.account_balance_summary(spark, odd_dir).collect()}
    checks = {r.account_no: r for r in ledger_jobs.ledger_invariant_check(spark, odd_dir).collect()}
    assert set(summary) == set(by_acc) == set(checks)
    for acc, rows in by_acc.items():
        s, c = summary[acc], checks[acc]
        count = lambda ev: sum(1 for r in rows if r["event"] == ev)
        assert s.balance == last_by_jseq(rows)["balance"]
        assert (s.n_credited, s.n_debited, s.n_declined, s.n_enquiries) == \
               (count("credited"), count("debited"), count("declined"), count("balance"))
        assert close(s.declined_amount, sum(r["amount"] for r in rows if r["event"] == "declined"))
        net = sum(r["amount"] for r in rows if r["event"] == "credited") - \
            sum(r["amount"] for r in rows if r["event"] == "debited")
        assert close(c.net_flow, net)
        assert c.n_negative == sum(1 for r in rows if r["balance"] < 0)


def test_daily_reports(spark, odd_dir, events):
    by_day = defaultdict(list)
    for e in events:
        by_day[(e["account_no"], e["ts"].date())].append(e)
    turnover = {(r.account_no, r.day): r for r in ledger_jobs.daily_account_turnover(spark, odd_dir).collect()}
    closing = {(r.account_no, r.day): r for r in ledger_jobs.daily_closing_balances(spark, odd_dir).collect()}
    assert set(turnover) == set(by_day) == set(closing)
    for key, rows in by_day.items():
        t = turnover[key]
        assert close(t.credited, sum(r["amount"] for r in rows if r["event"] == "credited"))
        assert close(t.debited, sum(r["amount"] for r in rows if r["event"] == "debited"))
        assert (t.n_declined, t.n_events) == (sum(1 for r in rows if r["event"] == "declined"), len(rows))
        assert closing[key].closing_balance == last_by_jseq(rows)["balance"]


def test_point_in_time_and_rankings(spark, odd_dir, events):
    cut = dt.datetime(2026, 3, 5, 12, 0, 0)
    before = defaultdict(list)
    for e in events:
        if e["ts"] < cut:
            before[e["account_no"]].append(e)
    got = {r.account_no: r for r in ledger_jobs.balance_as_of(spark, odd_dir).collect()}
    assert set(got) == set(before)
    for acc, rows in before.items():
        last = last_by_jseq(rows)
        assert (got[acc].balance, got[acc].seq_no, got[acc].last_offset) == (last["balance"], last["seq_no"],
                                                                              last["offset"])
    volume = defaultdict(float)
    for e in sorted(events, key=lambda e: (e["account_no"], e["journal_seq"])):
        if e["event"] in ("credited", "debited"):
            volume[e["account_no"]] += abs(e["amount"])
        else:
            volume[e["account_no"]] += 0.0
    ranked = sorted(volume.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    top = ledger_jobs.top_accounts_by_volume(spark, odd_dir).orderBy("rank").collect()
    assert [r.account_no for r in top] == [a for a, _ in ranked]
    assert [r.rank for r in top] == list(range(1, len(ranked) + 1))


def test_declines(spark, odd_dir, events):
    declined = {(e["partition"], e["offset"]): e for e in events if e["event"] == "declined"}
    got = {(r.partition, r.offset): r for r in ledger_jobs.declined_withdrawals_report(spark, odd_dir).collect()}
    assert set(got) == set(declined)
    for k, e in declined.items():
        assert got[k].shortfall == e["amount"] - e["balance"]
    per_hour = defaultdict(lambda: [0, 0])
    for e in events:
        if e["event"] in ("debited", "declined"):
            h = e["ts"].replace(minute=0, second=0, microsecond=0)
            per_hour[h][0] += 1
            per_hour[h][1] += e["event"] == "declined"
    rates = {r.hour: r for r in ledger_jobs.decline_rate_by_hour(spark, odd_dir).collect()}
    assert set(rates) == set(per_hour)
    for h, (n, d) in per_hour.items():
        assert (rates[h].n_withdrawals, rates[h].n_declined) == (n, d) and close(rates[h].decline_rate, d / n)


def test_reports_ignore_session_time_zone(spark, small_dir):
    from pyspark.sql import functions as F

    def snapshot():
        turnover = ledger_jobs.daily_account_turnover(spark, small_dir).select(
            "account_no", F.unix_date("day").alias("d"), "n_events").collect()
        hourly = ledger_jobs.hourly_command_volume(spark, small_dir).select(
            F.unix_micros("hour").alias("h"), "command", "n").collect()
        as_of = ledger_jobs.balance_as_of(spark, small_dir).select("account_no", "seq_no").collect()
        return sorted(map(tuple, turnover)), sorted(map(tuple, hourly)), sorted(map(tuple, as_of))

    zone = spark.conf.get("spark.sql.session.timeZone")
    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
