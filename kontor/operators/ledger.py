"""The account ledger: ordered folds of commands into events, and views over them.

``apply_commands`` is the core: it turns every applicable command into one
event, in account order (offset, then partition), with the overdraft rule of
``kontor.functions.rules``. It needs exactly one shuffle, on the account key;
copies of a record (same topic, partition, offset) arrive next to each other
after the sort and are dropped inside the fold, so no separate dedupe shuffle
is needed.

``bounded_statements`` runs the same fold and writes each enquiry's latest
transactions from a ring buffer. Everything else in this module is a plain
DataFrame window, aggregation or join over the resulting journal.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.rules import decide, decide_runs
from kontor.operators import history
from kontor.operators.scan import batch_with, changes, keyed_ordered_scan, row_values
from kontor.schemas import (BALANCE, COMMAND_COLUMNS, CREDITED, DEBITED, DECLINED, DEPOSIT,
                            GET_BALANCE, REJECTED, STALE, WITHDRAW)

OPEN_TYPES = {"open_balance": "double", "open_seq_no": "long", "open_journal_seq": "long",
               "open_last_offset": "long", "open_last_partition": "int"}
JOURNAL_FIELDS = [T.StructField("event", T.StringType()), T.StructField("balance", T.DoubleType()),
                  T.StructField("seq_no", T.LongType()), T.StructField("journal_seq", T.LongType())]


class AccountState(NamedTuple):
    """What the ledger knows of an account: its balance, its counters, and where an earlier run stopped."""

    balance: float = 0.0
    seq_no: int = 0
    journal_seq: int = 0
    last_offset: int | None = None
    last_partition: int | None = None


RECORD = ["offset", "partition", "topic"]
_EVENTS = pa.array([BALANCE, CREDITED, DEBITED, DECLINED, STALE])


def signed(batch: pa.RecordBatch) -> np.ndarray:
    """1 for each deposit of a batch, -1 for each withdrawal, 0 for each enquiry."""
    command = batch.column("command")
    return (pc.equal(command, DEPOSIT).cast("int8").fill_null(0).to_numpy()
            - pc.equal(command, WITHDRAW).cast("int8").fill_null(0).to_numpy())


_STATE = np.dtype([("balance", "f8"), ("seq_no", "i8"), ("journal_seq", "i8"), ("offset", "i8"), ("partition", "i8")])
_BEFORE_ALL, _AFTER_ALL = -1 << 62, 1 << 40


def encoded(state: AccountState) -> np.void:
    """A state as one element of an array; (offset, partition) is the first place that wasn't passed yet."""
    offset = _BEFORE_ALL if state.last_offset is None else state.last_offset
    partition = _AFTER_ALL if state.last_partition is None else state.last_partition
    return np.array([(*state[:3], offset, partition)], _STATE)[0]


def opening_states(batch: pa.RecordBatch, rows: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The states that accounts starting in ``rows`` open with: their opening row's where ``opens``, else nothing."""
    out = np.full(len(rows), encoded(AccountState()), _STATE)
    given = np.flatnonzero(opens[rows])
    if len(given):
        defaults = (0.0, 0, 0, _BEFORE_ALL, _AFTER_ALL)
        for name, column, default in zip(_STATE.names, OPEN_TYPES, defaults):
            values = batch.column(column).take(pa.array(rows[given]))
            out[name][given] = (values if name == "balance" else values.cast("int64")).fill_null(default).to_numpy()
    return out


def passed_rows(batch: pa.RecordBatch, states: np.ndarray) -> np.ndarray:
    """Which rows an earlier run has passed: those before the offset and partition in their account's state."""
    offset = batch.column("offset").fill_null(0).to_numpy()
    partition = batch.column("partition").fill_null(0).to_numpy()
    return (offset < states["offset"]) | ((offset == states["offset"]) & (partition < states["partition"]))


def ledger_fold(keys: list[str], pass_cols: list[str], with_opening: bool = False,
                states: dict[tuple, AccountState] | None = None):
    """Fold over sorted command batches; see ``apply_commands``.

    Keys open with their entry in ``states``, or with their opening row where there is one.
    """

    def run(batches):
        key, record, state = None, None, encoded(AccountState())
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            fresh = changes(batch, keys, key)
            keep = fresh | changes(batch, RECORD, record)
            signs = signed(batch)
            amounts = batch.column("amount").to_numpy(zero_copy_only=False)
            opens = (batch.column("_rank").to_numpy() == 0) if with_opening else np.zeros(n, bool)
            keep[1:] |= opens[:-1]
            keep[opens] = False
            starts = np.flatnonzero(fresh | opens)
            goes_on = not len(starts) or starts[0] > 0
            bounds = np.concatenate(([0] if goes_on else [], starts, [n])).astype(np.int64)
            opened = opening_states(batch, bounds[:-1], opens)
            if states is not None:
                for i in np.flatnonzero(fresh[bounds[:-1]]).tolist():
                    opened[i] = encoded(states.get(row_values(batch, keys, int(bounds[i])), AccountState()))
            if goes_on:
                opened[0] = state
            sizes = np.diff(bounds)
            applied = keep & ~passed_rows(batch, np.repeat(opened, sizes))
            moves = signs * applied
            balances, declined = decide_runs(bounds, opened["balance"], moves, amounts)
            events = np.where(moves > 0, 1, np.where(moves < 0, 2 + declined, np.where(applied, 0, 4)))
            counts = []
            for name, counted in (("seq_no", moves != 0), ("journal_seq", applied)):
                so_far = np.append(0, np.cumsum(counted))
                counts.append(so_far[1:] + np.repeat(opened[name] - so_far[bounds[:-1]], sizes))
            seq_nos, journal_seqs = counts
            state = opened[-1].copy()
            state["balance"], state["seq_no"], state["journal_seq"] = balances[-1], seq_nos[-1], journal_seqs[-1]
            key = row_values(batch, keys, n - 1)
            record = None if opens[-1] else row_values(batch, RECORD, n - 1)
            extra = {"event": _EVENTS.take(pa.array(events)), "balance": pa.array(balances),
                     "seq_no": pa.array(seq_nos), "journal_seq": pa.array(journal_seqs)}
            yield batch_with(batch, pass_cols, extra, keep)

    return run


def apply_commands(commands: DataFrame, keys: list[str] | None = None,
                   opening: DataFrame | None = None, num_partitions: int | None = None,
                   order: tuple[str, ...] = ("offset", "partition", "topic")) -> DataFrame:
    """Decide every command in account order and return one journal row per distinct record.

    ``commands`` holds applicable commands (``account_no, topic, partition,
    offset, ts, command, amount``), copies allowed. ``keys`` are the state
    keys, ``["account_no"]`` unless a caller runs separate ledgers side by
    side (for instance one per consumer node). ``opening`` optionally gives a
    starting state per key: ``open_balance, open_seq_no, open_journal_seq,
    open_last_offset, open_last_partition``. A record that an earlier run
    passed already, being before that offset and partition in account order,
    yields ``stale`` and changes nothing. Where the partition is null or left
    out, records at the offset itself are stale too, whatever their partition.

    ``order`` is account order unless a caller asks what another order would
    have decided; it must end in a record's offset, partition and topic.

    Output columns: the keys, ``topic, partition, offset, ts, command, amount,
    event, balance, seq_no, journal_seq``.
    """
    keys = keys or ["account_no"]
    pass_cols = keys + [c for c in COMMAND_COLUMNS if c not in keys]
    df = commands.select(*pass_cols)
    if opening is not None:
        df = df.withColumn("_rank", F.lit(1))
        for c, t in OPEN_TYPES.items():
            df = df.withColumn(c, F.lit(None).cast(t))
        opened = opening.select(*keys, *[(F.col(c) if c in opening.columns else F.lit(None)).cast(t).alias(c)
                                         for c, t in OPEN_TYPES.items()])
        for c in pass_cols:
            if c not in keys:
                opened = opened.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
        opened = opened.withColumn("_rank", F.lit(0))
        df = df.unionByName(opened)
        order = ("_rank", *order)
    out_schema = T.StructType([df.schema[c] for c in pass_cols] + JOURNAL_FIELDS)
    fold = ledger_fold(keys, pass_cols, opening is not None)
    return keyed_ordered_scan(df, keys, list(order), fold, out_schema, num_partitions)


def decisions_by_send_time(commands: DataFrame) -> DataFrame:
    """Withdrawals that would have been decided otherwise had commands arrived in the order they were sent.

    The ledger runs twice over the same shuffled commands, in account order and
    by timestamp; only withdrawals meet in the join, on their record key.
    """
    rec = ["topic", "partition", "offset"]
    actual = apply_commands(commands).where(F.col("command") == WITHDRAW)
    by_time = apply_commands(commands, order=("ts", "offset", "partition", "topic")).where(
        F.col("command") == WITHDRAW).select(*rec, F.col("event").alias("event_by_time"),
                                             F.col("balance").alias("balance_by_time"))
    return actual.join(by_time, rec).where(F.col("event") != F.col("event_by_time")).select(
        "account_no", *rec, "ts", "amount", "event", "balance", "event_by_time", "balance_by_time")


def apply_deposits(commands: DataFrame, run: Callable[[DataFrame], DataFrame] = apply_commands) -> DataFrame:
    """Deposit-only ledger: deposits are credited and journaled, enquiries answered, withdrawals rejected.

    It is the ledger over commands whose withdrawals change nothing. ``run`` is how the ledger
    runs over these; ``hot_accounts.apply_commands_split`` spreads busy accounts over tasks.
    """
    command = F.col("command")
    passive = commands.withColumn("command", F.when(command == WITHDRAW, F.lit(REJECTED)).otherwise(command))
    return run(passive).select(
        "account_no", "topic", "partition", "offset",
        F.when(command == DEPOSIT, F.lit(CREDITED)).when(command == GET_BALANCE, F.lit(BALANCE))
         .otherwise(F.lit(REJECTED)).alias("event"),
        "amount", "balance", (command == DEPOSIT).alias("journaled"))


def deposit_ledger_replies(deposits: DataFrame) -> DataFrame:
    """Per account: the total, journaled deposits, enquiries and rejected withdrawals.

    Account order is one number here. By a pair, Spark would sort all rows instead of hashing their accounts.
    A missing offset or partition comes first.
    """
    offset = F.coalesce(F.col("offset").cast("decimal(20,0)"), F.expr("-9223372036854775809"))
    partition = F.coalesce(F.col("partition").cast("long"), F.lit(-(1 << 31) - 1))
    place = offset * F.lit(1 << 33).cast("decimal(10,0)") + partition
    return deposits.groupBy("account_no").agg(
        F.max_by("balance", place).alias("total"),
        F.count_if(F.col("event") == CREDITED).alias("n_journaled"),
        F.count_if(F.col("event") == BALANCE).alias("n_enquiries"),
        F.count_if(F.col("event") == REJECTED).alias("n_rejected"))


def account_state(journal: DataFrame) -> DataFrame:
    """Each account's state after its last event: balance, counters, last offset, declines.

    The last event is the one with the largest ``journal_seq``; one ``max_by``
    per fixed-width column keeps the aggregation hash-based.
    """
    last = F.col("journal_seq")
    return journal.groupBy("account_no").agg(
        F.max_by("balance", last).alias("balance"), F.max_by("seq_no", last).alias("seq_no"),
        F.max(last).alias("journal_seq"), F.max_by("offset", last).alias("last_offset"),
        F.max_by("partition", last).alias("last_partition"),
        F.count_if(F.col("event") == DECLINED).alias("n_declined"))


def account_balance_summary(journal: DataFrame) -> DataFrame:
    """Per account: final balance, counts of each event kind and the declined amount."""
    ev = F.col("event")
    return journal.groupBy("account_no").agg(
        F.max_by("balance", "journal_seq").alias("balance"),
        F.count_if(ev == CREDITED).alias("n_credited"),
        F.count_if(ev == DEBITED).alias("n_debited"),
        F.count_if(ev == DECLINED).alias("n_declined"),
        F.count_if(ev == BALANCE).alias("n_enquiries"),
        F.coalesce(F.sum(F.when(ev == DECLINED, F.col("amount"))), F.lit(0.0)).alias("declined_amount"))


def balance_statements(journal: DataFrame, last_n: int | None = None) -> DataFrame:
    """Each balance enquiry with the account's earlier transactions, newest first.

    Output grows with the square of an account's length, so single lines are never
    shuffled. Enquiries meet the account's transactions in blocks, and a block is
    listed only where it has met its enquiry. Enquiries are first spread on their own
    record key, so a hot account's are matched by all tasks.
    An enquiry before any transaction gives one row with null line columns.
    """
    asked = history.enquiries(journal).repartition("enquiry_partition", "enquiry_offset")
    return history.stored_statements(history.history_blocks(journal), asked, last_n)


STATEMENT_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()), T.StructField("enquiry_partition", T.IntegerType()),
    T.StructField("enquiry_offset", T.LongType()), T.StructField("balance", T.DoubleType()),
    T.StructField("line_no", T.LongType()), T.StructField("txn_partition", T.IntegerType()),
    T.StructField("txn_offset", T.LongType()), T.StructField("txn_event", T.StringType()),
    T.StructField("txn_amount", T.DoubleType()),
])


def _statement_fold(last_n: int):
    """Ledger fold that emits each enquiry's ``last_n`` latest transactions from a ring buffer."""

    arrow_types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}

    def flush(cols):
        arrays = [pa.array(cols[f.name], type=arrow_types[f.dataType.simpleString()])
                  for f in STATEMENT_SCHEMA.fields]
        return pa.RecordBatch.from_arrays(arrays, names=[f.name for f in STATEMENT_SCHEMA.fields])

    def run(batches):
        from collections import deque

        nothing = object()
        current, bal, seq_no, last_rec, recent = nothing, 0.0, 0, None, deque(maxlen=last_n)
        cols = {f.name: [] for f in STATEMENT_SCHEMA.fields}
        for batch in batches:
            accs = batch.column("account_no").to_pylist()
            off = batch.column("offset").to_pylist()
            part = batch.column("partition").to_pylist()
            topic = batch.column("topic").to_pylist()
            cmd = batch.column("command").to_pylist()
            amt = batch.column("amount").to_pylist()
            for i in range(batch.num_rows):
                if accs[i] != current:
                    current, bal, seq_no, last_rec = accs[i], 0.0, 0, None
                    recent.clear()
                rec = (off[i], part[i], topic[i])
                if rec == last_rec:
                    continue
                last_rec = rec
                event, bal, inc = decide(bal, cmd[i], amt[i])
                if inc:
                    seq_no += 1
                    recent.appendleft((part[i], off[i], event, amt[i]))
                    continue
                lines = list(recent) or [(None, None, None, None)]
                for line_no, (tp, to, te, ta) in enumerate(lines, 1):
                    cols["account_no"].append(current)
                    cols["enquiry_partition"].append(part[i])
                    cols["enquiry_offset"].append(off[i])
                    cols["balance"].append(bal)
                    cols["line_no"].append(line_no if recent else None)
                    cols["txn_partition"].append(tp)
                    cols["txn_offset"].append(to)
                    cols["txn_event"].append(te)
                    cols["txn_amount"].append(ta)
            if len(cols["account_no"]) >= 65536:
                yield flush(cols)
                cols = {f.name: [] for f in STATEMENT_SCHEMA.fields}
        if cols["account_no"]:
            yield flush(cols)

    return run


def bounded_statements(commands: DataFrame, last_n: int = 10,
                       num_partitions: int | None = None) -> DataFrame:
    """Each enquiry with its ``last_n`` latest earlier transactions, straight from the commands.

    The same ordered fold as ``apply_commands`` keeps each account's last
    ``last_n`` transactions in a ring buffer and writes an enquiry's lines as it
    passes: one shuffle, no self-join, memory bounded by ``last_n`` however
    long an account is. Equal to ``balance_statements(apply_commands(...), last_n)``.
    """
    df = commands.select(*COMMAND_COLUMNS)
    return keyed_ordered_scan(df, ["account_no"], ["offset", "partition", "topic"],
                              _statement_fold(last_n), STATEMENT_SCHEMA, num_partitions)


def snapshot_accounts(journal: DataFrame, every: int = 10) -> DataFrame:
    """Account state after every event whose transaction count is a multiple of ``every``."""
    return (journal.where((F.col("event") != STALE) & (F.col("seq_no") % every == 0))
            .select("account_no", "journal_seq", "seq_no", "balance", "partition", "offset"))
