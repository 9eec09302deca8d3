"""The ledger for accounts that hold a large share of the log, split across tasks.

An account's balance depends on all of its earlier commands in order, but only on their kind and amount.
So a hot account is cut into ranges of its order. Each range is boiled down to nine bytes a command, one
task a hot account runs over these alone and notes the state that each range opens with, and then
all ranges are decided side by side, each from its own opening state. Balances are the same
doubles, added in the same order, as if one task had read the whole account.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.rules import decide_run
from kontor.operators.ledger import (JOURNAL_FIELDS, OPEN_TYPES, RECORD, AccountState, apply_commands, encoded,
                                     ledger_fold, passed_rows, signed)
from kontor.operators.scan import TASK_ROWS, changes, row_values, tasks_for
from kontor.schemas import COMMAND_COLUMNS
from kontor.session import checkpoint_root

HOT_ROWS = 1 << 20
MOST_HOT = 100
BLOCK = 1024

_BLOCKS = "account_no string, range int, block int, commands int, signs binary, amounts binary"
_STATES = "account_no string, range int, balance double, seq_no long, journal_seq long"


def hot_accounts(records: DataFrame, key: str = "key", least: int = HOT_ROWS) -> list[str]:
    """Accounts with more than ``least`` records and more than a hundredth of the log: under a hundred of them.

    Records are counted by their key, which is read without decoding anything. Keys that differ from
    the account inside a record only make the split less even, never wrong.
    """
    total = records.count()
    if total <= least:
        return []
    counts = records.where(F.col(key).isNotNull()).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") > max(least, total // MOST_HOT)).collect()]


def _blocks(opened: dict[str, AccountState]):
    """Signs and amounts of the commands that each range applies, ``BLOCK`` at a time."""

    def run(batches):
        account, record, number = None, None, 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            fresh = changes(batch, ["account_no"], account)
            keep = fresh | changes(batch, RECORD, record)
            signs, amounts = signed(batch), batch.column("amount").to_numpy(zero_copy_only=False)
            bounds = sorted({0, *np.flatnonzero(fresh).tolist(), batch.num_rows})
            rows = []
            for at, to in zip(bounds, bounds[1:]):
                name = batch.column("account_no")[at].as_py()
                applied = keep[at:to] & ~passed_rows(batch.slice(at, to - at), encoded(opened.get(name, AccountState())))
                mine = np.flatnonzero(applied) + at
                for i in range(0, max(1, len(mine)), BLOCK):  # a range without any still needs its state
                    chosen = mine[i:i + BLOCK]
                    rows.append((name, batch.column("range")[at].as_py(), number, len(chosen), signs[chosen].tobytes(),
                                 amounts[chosen].tobytes()))
                    number += 1
            account, record = row_values(batch, ["account_no"], batch.num_rows - 1), row_values(batch, RECORD, batch.num_rows - 1)
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("account_no", "range", "block", "commands", "signs", "amounts"), r)) for r in rows],
                pa.schema([("account_no", pa.string()), ("range", pa.int32()), ("block", pa.int32()), ("commands", pa.int32()),
                           ("signs", pa.binary()), ("amounts", pa.binary())]))

    return run


def _range_states(opened: dict[str, AccountState]):
    """The state that each account's ranges open with, from their blocks in order."""

    def run(batches):
        place, state = (None, None), AccountState()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if (row["account_no"], row["range"]) != place:
                    if row["account_no"] != place[0]:
                        state = opened.get(row["account_no"], AccountState())
                    place = row["account_no"], row["range"]
                    out.append((*place, *state[:3]))
                signs = np.frombuffer(row["signs"], np.int8)
                balances, _ = decide_run(state.balance, signs, np.frombuffer(row["amounts"]))
                state = state._replace(balance=float(balances[-1]) if len(balances) else state.balance, seq_no=state.seq_no + int(np.count_nonzero(signs)),
                                       journal_seq=state.journal_seq + row["commands"])
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()))],
                names=["account_no", "range", "balance", "seq_no", "journal_seq"])

    return run


def apply_commands_split(commands: DataFrame, hot: list[str], opening: DataFrame | None = None,
                         ranges: int | None = None, rows: int = 0) -> DataFrame:
    """``apply_commands`` with the accounts named in ``hot`` cut into ranges that run in parallel.

    The result is the same, bit for bit. ``ranges`` is how many ranges all hot accounts are cut into;
    by default Spark chooses them by size. Commands of hot accounts are written to the checkpoint folder once.

    ``rows`` is about how many commands there are. Commands take little space in a shuffle and much more while they are
    sorted, so a log of more than ``TASK_ROWS`` is dealt by their number, and a task's memory doesn't grow with the log.
    """
    tasks = tasks_for(commands, rows) if rows > TASK_ROWS else None
    if not hot:
        return apply_commands(commands, opening=opening, num_partitions=tasks)
    ranges = ranges or tasks
    spark, chosen = commands.sparkSession, F.coalesce(F.col("account_no").isin(hot), F.lit(False))
    opened = {}
    if opening is not None:
        columns = [(F.col(c) if c in opening.columns else F.lit(None)).cast(t).alias(c) for c, t in OPEN_TYPES.items()]
        opened = {r["account_no"]: AccountState(*tuple(r)[1:]) for r in opening.where(chosen).select("account_no", *columns).collect()}
        opening = opening.where(~chosen)
    order = ["account_no", *RECORD]
    dealt = commands.where(chosen).select(*COMMAND_COLUMNS)
    dealt = dealt.repartitionByRange(ranges, *order) if ranges else dealt.repartitionByRange(*order)
    checkpoint_root(spark)
    dealt = dealt.sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()).checkpoint()

    blocks = dealt.mapInArrow(_blocks(opened), _BLOCKS).repartition("account_no").sortWithinPartitions("account_no", "range", "block")
    states = {(r["account_no"], r["range"]): opened.get(r["account_no"], AccountState())._replace(
        balance=r["balance"], seq_no=r["seq_no"], journal_seq=r["journal_seq"])
        for r in blocks.mapInArrow(_range_states(opened), _STATES).collect()}
    fold = ledger_fold(["account_no", "range"], COMMAND_COLUMNS, states=states)
    schema = T.StructType([dealt.schema[c] for c in COMMAND_COLUMNS] + JOURNAL_FIELDS)
    return apply_commands(commands.where(~chosen), opening=opening, num_partitions=tasks).unionAll(dealt.mapInArrow(fold, schema))
