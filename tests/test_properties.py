"""Property tests: the ledger equals a sequential replay for any commands and any partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from kontor.operators.ledger import apply_commands

T0 = dt.datetime(2026, 3, 2)

# made-up commands: a few accounts, small offsets (so copies and shared offsets occur), odd amounts
command = st.tuples(
    st.sampled_from(["a", "b", "c "]),
    st.integers(0, 4),
    st.integers(0, 40),
    st.sampled_from(["deposit", "withdraw", "get_balance"]),
    st.one_of(st.floats(-50, 200, allow_nan=False, allow_infinity=False), st.sampled_from([0.0, -0.0, 0.1, 0.2, 0.3])),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(command, min_size=1, max_size=40), st.integers(1, 6))
def test_ledger_matches_sequential_replay(spark, rows, parts):
    seen, data = {}, []
    for acc, part, off, cmd, amt in rows:
        key = ("t", part, off)
        if key in seen:
            data.append(seen[key])
            continue
        row = (acc, "t", part, off, T0 + dt.timedelta(seconds=off), cmd, None if cmd == "get_balance" else amt)
        seen[key] = row
        data.append(row)
    df = spark.createDataFrame(data, "account_no string, topic string, partition int, offset long, "
                                     "ts timestamp, command string, amount double").repartition(parts)
    got = {(r.partition, r.offset): (r.event, r.balance, r.seq_no, r.journal_seq)
           for r in apply_commands(df, num_partitions=parts).collect()}
    cmds = [dict(account_no=r[0], topic=r[1], partition=r[2], offset=r[3], ts=r[4], command=r[5], amount=r[6])
            for r in seen.values()]
    expected = {(e["partition"], e["offset"]): (e["event"], e["balance"], e["seq_no"], e["journal_seq"])
                for e in brute.ledger(cmds)}
    assert got == expected
    if all(r[6] is None or r[6] >= 0 for r in seen.values()):
        assert all(v[1] >= 0 for v in got.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.floats(allow_nan=False, allow_infinity=False, width=64),
                          st.sampled_from(["", " ", "\t"]), st.sampled_from(["", "d", "F"]),
                          st.sampled_from(["g", "x", ",", "_", "+-"])), min_size=1, max_size=30))
def test_desk_amounts_parse_like_doubles(spark, cases):
    from kontor.operators.validate import validate_commands

    # made-up desk entries: each float written plainly (accepted) and with a stray mark (rejected)
    rows = []
    for i, (value, pad, suffix, junk) in enumerate(cases):
        text = repr(value)
        rows.append((2 * i, "acc", "1", f"{pad}{text}{suffix}{pad}"))
        rows.append((2 * i + 1, "acc", "1", f"{text}{junk}"))
    df = spark.createDataFrame(rows, "entry_id long, account_no string, option string, amount string")
    got = {r.entry_id: r for r in validate_commands(df).collect()}
    for i, (value, *_) in enumerate(cases):
        assert got[2 * i].reject_reason is None and got[2 * i].amount == value
        assert got[2 * i + 1].reject_reason == "bad_amount"
