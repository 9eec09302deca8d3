"""Hot accounts split into ranges decide exactly as one task would."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kontor.operators.hot_accounts import apply_commands_split, hot_accounts
from kontor.operators.ledger import apply_commands, apply_deposits, deposit_ledger_replies
from kontor.operators.scan import TASK_ROWS
from kontor.plans.common import commands
from kontor.sources.tables import read_command_records

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def busy(spark):
    """6,000 made-up commands; account h has half of them, k a tenth. Some records arrive twice."""
    rng = random.Random(5)
    rows = []
    for i in range(6000):
        account = rng.choices(["h", "k", f"a{i % 90}"], (50, 10, 40))[0]
        command = rng.choice(["deposit", "withdraw", "withdraw", "get_balance"])
        amount = None if command == "get_balance" else rng.choice([rng.random() * 90, 0.1, -0.7, 0.0])
        rows += [(account, "t", rng.randint(0, 1), i // 2, T0, command, amount)] * rng.choice([1, 1, 1, 3])
    return spark.createDataFrame(rows, "account_no string, topic string, partition int, offset long, ts timestamp, "
                                       "command string, amount double").dropDuplicates(["account_no", "partition", "offset", "command"]).cache()


@pytest.mark.parametrize("ranges", [None, 1, 13])
def test_split_accounts_equal_one_task(busy, ranges):
    twice = busy.unionAll(busy.where("offset % 7 = 0"))
    split = apply_commands_split(twice, ["h", "k", "absent"], ranges=ranges)
    expected = apply_commands(twice)
    assert split.columns == expected.columns
    assert sorted(map(repr, split.collect())) == sorted(map(repr, expected.collect()))


def test_split_accounts_go_on_from_earlier_runs(spark, busy):
    opening = spark.createDataFrame([("h", 17.3, 5, 9, 1400, 1), ("k", -0.0, 2, 2, 5000, None), ("a1", 3.0, 1, 1, None, None)],
                                    "account_no string, open_balance double, open_seq_no long, open_journal_seq long, "
                                    "open_last_offset long, open_last_partition int")
    split = apply_commands_split(busy, ["h", "k"], opening, ranges=9).collect()
    assert sorted(map(repr, split)) == sorted(map(repr, apply_commands(busy, opening=opening).collect()))
    assert {r["event"] for r in split if r["account_no"] == "k"} == {"stale"}


def test_hot_accounts_are_found_by_key(spark, small_dir):
    records = read_command_records(spark, small_dir)
    counts = {r["key"]: r["count"] for r in records.groupBy("key").count().collect() if r["key"] is not None}
    limit = max(20, records.count() // 100)
    hot = hot_accounts(records, least=20)
    assert sorted(hot) == sorted(k for k, n in counts.items() if n > limit) and hot
    assert hot_accounts(records) == []
    split = apply_commands_split(commands(spark, small_dir), hot)
    assert split.exceptAll(apply_commands(commands(spark, small_dir))).count() == 0


def test_ranges_share_the_work(busy):
    """No task gets more than a few of an account's ranges' rows."""
    dealt = busy.where(F.col("account_no") == "h").repartitionByRange(13, "offset").groupBy(F.spark_partition_id()).count()
    assert dealt.agg(F.max("count")).first()[0] < busy.where("account_no = 'h'").count() / 6


def test_deposits_of_split_accounts_equal_one_task(busy):
    split = apply_deposits(busy, lambda passive: apply_commands_split(passive, ["h", "k"], ranges=5))
    assert sorted(map(repr, split.collect())) == sorted(map(repr, apply_deposits(busy).collect()))


def test_long_logs_are_dealt_by_their_number_of_commands(busy):
    """Every task gets about a million commands, however little space they take in the shuffle."""
    for hot in ([], ["h"]):
        split = apply_commands_split(busy, hot, rows=20 * TASK_ROWS)
        assert split.rdd.getNumPartitions() >= 20
        assert sorted(map(repr, split.collect())) == sorted(map(repr, apply_commands(busy).collect()))


def test_deposit_totals_are_hashed_by_account(spark, capsys):
    rows = [("a", "t", p, o, "credited", 1.0, b, True) for p, o, b in ((1, 5, 3.0), (0, 5, 2.0), (None, 5, 1.5), (4, 4, 1.0))]
    rows += [("b", "t", *r, "balance", None, b, False) for *r, b in ((None, None, 7.0), (-5, None, 8.0), (None, -(1 << 63), 9.0))]
    replies = deposit_ledger_replies(spark.createDataFrame(
        rows, "account_no string, topic string, partition int, offset long, event string, amount double, balance double, journaled boolean"))
    assert sorted(map(tuple, replies.collect())) == [("a", 3.0, 4, 0, 0), ("b", 9.0, 0, 3, 0)]
    replies.explain()
    assert "SortAggregate" not in capsys.readouterr().out
