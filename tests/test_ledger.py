"""The ledger fold and the views over it, against worked examples and a brute-force replay."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from kontor.operators import ledger as L
from kontor.operators.codec import valid_commands
from kontor.plans import ledger_jobs

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def commands_df(spark, rows, account="acc-1"):
    """Commands (seq, command, amount) for one account; seq doubles as the offset."""
    data = [(account, "ledger.commands", 0, seq, T0 + dt.timedelta(seconds=seq), cmd, amt)
            for seq, cmd, amt in rows]
    return spark.createDataFrame(
        data, "account_no string, topic string, partition int, offset long, ts timestamp, "
              "command string, amount double")


def events(df):
    return [(r.event, r.balance, r.seq_no, r.journal_seq) for r in df.orderBy("offset").collect()]


def test_account_scenario(spark):
    rows = [(1, "deposit", 10.0), (2, "get_balance", None), (3, "deposit", 12.0), (4, "get_balance", None),
            (5, "get_balance", None), (6, "get_balance", None), (7, "withdraw", 5.0),
            (8, "withdraw", 50.0), (9, "get_balance", None)]
    got = events(L.apply_commands(commands_df(spark, rows)))
    assert got == [("credited", 10.0, 1, 1), ("balance", 10.0, 1, 2), ("credited", 22.0, 2, 3),
                   ("balance", 22.0, 2, 4), ("balance", 22.0, 2, 5), ("balance", 22.0, 2, 6),
                   ("debited", 17.0, 3, 7), ("declined", 17.0, 4, 8), ("balance", 17.0, 4, 9)]


@pytest.mark.parametrize("rows,last", [
    ([(1, "deposit", 10.0), (2, "withdraw", 10.0)], ("debited", 0.0)),
    ([(1, "deposit", 10.0), (2, "withdraw", 50.0), (3, "withdraw", 5.0)], ("debited", 5.0)),
    ([(1, "deposit", 0.3), (2, "withdraw", 0.1), (3, "withdraw", 0.2)], ("declined", 0.3 - 0.1)),
    ([(1, "withdraw", -5.0)], ("debited", 5.0)),
    ([(1, "get_balance", None)], ("balance", 0.0)),
])
def test_edge_cases(spark, rows, last):
    got = events(L.apply_commands(commands_df(spark, rows)))
    assert got[-1][:2] == last


def test_copies_are_applied_once(spark):
    rows = [(1, "deposit", 10.0), (1, "deposit", 10.0), (2, "withdraw", 3.0)]
    got = events(L.apply_commands(commands_df(spark, rows)))
    assert got == [("credited", 10.0, 1, 1), ("debited", 7.0, 2, 2)]


def test_deposit_only_ledger(spark):
    rows = [(1, "deposit", 30.0), (2, "withdraw", 5.0), (3, "get_balance", None)]
    got = [(r.event, r.balance, r.journaled) for r in
           L.apply_deposits(commands_df(spark, rows, "37488374")).orderBy("offset").collect()]
    assert got == [("credited", 30.0, True), ("rejected", 30.0, False), ("balance", 30.0, False)]


def test_statements(spark):
    rows = [(1, "get_balance", None), (2, "deposit", 10.0), (3, "withdraw", 50.0), (4, "get_balance", None)]
    st = L.balance_statements(L.apply_commands(commands_df(spark, rows)))
    got = sorted((r.enquiry_offset, r.line_no, r.txn_offset) for r in st.collect())
    assert got == [(1, None, None), (4, 1, 3), (4, 2, 2)]
    last1 = L.balance_statements(L.apply_commands(commands_df(spark, rows)), last_n=1)
    assert sorted((r.enquiry_offset, r.line_no) for r in last1.collect()) == [(1, None), (4, 1)]


def test_snapshots_include_enquiries_at_zero(spark):
    rows = [(1, "get_balance", None)] + [(i, "deposit", 1.0) for i in range(2, 12)] + [(12, "get_balance", None)]
    snaps = L.snapshot_accounts(L.apply_commands(commands_df(spark, rows)))
    assert sorted((r.journal_seq, r.seq_no) for r in snaps.collect()) == [(1, 0), (11, 10), (12, 10)]


def _keyed(rows):
    return {(r["partition"], r["offset"]): r for r in rows}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_ledger_equals_bruteforce(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _keyed(brute.ledger(brute.valid_commands(data_dir)))
    got = ledger_jobs.apply_commands(spark, data_dir).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.partition, r.offset)]
        assert (r.account_no, r.command, r.event, r.seq_no, r.journal_seq) == \
               (e["account_no"], e["command"], e["event"], e["seq_no"], e["journal_seq"])
        assert r.balance == e["balance"]


def test_ledger_ignores_input_partitioning(spark, small_dir):
    cmds = valid_commands(spark.read.parquet(f"{small_dir}/command_records.parquet"))
    a = L.apply_commands(cmds).select("partition", "offset", "balance", "event").collect()
    b = L.apply_commands(cmds.repartition(3, "offset").sortWithinPartitions(F.desc("offset")),
                         num_partitions=5).select("partition", "offset", "balance", "event").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_account_state_matches_last_rows(spark, small_dir):
    rows = brute.ledger(brute.valid_commands(small_dir))
    last = {}
    for r in rows:
        if r["account_no"] not in last or r["journal_seq"] > last[r["account_no"]]["journal_seq"]:
            last[r["account_no"]] = r
    got = {r.account_no: r for r in ledger_jobs.account_state(spark, small_dir).collect()}
    assert set(got) == set(last)
    for acc, e in last.items():
        assert got[acc].balance == e["balance"] and got[acc].last_offset == e["offset"]
        assert got[acc].n_declined == sum(1 for r in rows if r["account_no"] == acc and r["event"] == "declined")


def test_non_negative_amounts_never_overdraw(spark, small_dir):
    j = ledger_jobs.apply_commands(spark, small_dir)
    bad_accounts = j.where(F.col("amount") < 0).select("account_no").distinct()
    neg = j.join(bad_accounts, "account_no", "left_anti").where(F.col("balance") < 0).count()
    assert neg == 0


def test_bounded_statements_equal_join_form(spark, odd_dir):
    cmds = valid_commands(spark.read.parquet(f"{odd_dir}/command_records.parquet"))
    joined = L.balance_statements(L.apply_commands(cmds), last_n=3)
    folded = L.bounded_statements(cmds, last_n=3)
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, joined.collect()), key=repr)
