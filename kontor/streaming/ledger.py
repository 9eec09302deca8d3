"""The ledger as a Structured Streaming job.

Each micro-batch runs the batch ledger, ``apply_commands``, on its own
commands, opened with the state that earlier batches left for their accounts.
A stream and a replay therefore decide alike, and no task holds more than one
Arrow batch of an account at a time, however large the micro-batch is.

Redelivered copies within a batch are dropped by the ledger itself. Those of
earlier batches are found by the positions that each batch notes in a table, so
no record is held in memory to recognise its copies. A
different record that reaches a later batch although it precedes the account's
last applied one in account order is journaled as ``stale`` and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators.codec import is_applicable, with_decoded
from kontor.operators.hot_accounts import apply_commands_split, hot_accounts
from kontor.operators.ledger import account_state
from kontor.schemas import COMMAND_COLUMNS, JOURNAL_COLUMNS, STALE
from kontor.sources.tables import rewritten
from kontor.streaming.publication import Publication
from kontor.streaming.state import StateTable

REC_KEY = ["topic", "partition", "offset"]
ACCOUNT_STATE_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()), T.StructField("balance", T.DoubleType()),
    T.StructField("seq_no", T.LongType()), T.StructField("journal_seq", T.LongType()),
    T.StructField("last_offset", T.LongType()), T.StructField("last_partition", T.IntegerType()),
    T.StructField("n_declined", T.LongType()),
])


def decoded_stream(records: DataFrame, keep_value: bool = True) -> DataFrame:
    """Decoded records of a record stream: the record columns plus account, command, amount, error."""
    keep = [c for c in records.columns if c != "timestamp"]
    return with_decoded(records.select(*keep, F.col("timestamp").alias("ts")), keep_value=keep_value)


def applicable_stream(records: DataFrame) -> DataFrame:
    """Distinct applicable commands of a record stream, copies removed across batches.

    Copies are dropped before decoding: the dedupe shuffle spreads the records
    over all shuffle partitions, so decoding runs wide even when the source
    has few partitions, and no copy is ever decoded.
    """
    distinct = records.select(*REC_KEY, "timestamp", "value").dropDuplicates(REC_KEY)
    return decoded_stream(distinct, keep_value=False).where(is_applicable()).select(*COMMAND_COLUMNS)


def command_stream(records: DataFrame) -> DataFrame:
    """Applicable commands of a record stream, copies still present: ``new_records`` removes those of earlier batches."""
    return decoded_stream(records.select(*REC_KEY, "timestamp", "value"), keep_value=False).where(is_applicable()).select(*COMMAND_COLUMNS)


def new_records(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The rows of a batch whose records no earlier batch held. They can be read until the next batch comes.

    Each batch notes the positions of its records under ``path``, a repeated one replaces its own note. Only notes from
    the batch's first offset on are read. Copies within the batch stay. The rows themselves lie beside ``path``,
    where the next batch's replace them.
    """
    rows = rewritten(batch, f"{path}_batch")
    rows.select(*REC_KEY).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    if batch_id == 0:
        return rows
    first = rows.agg(F.min("offset")).first()[0]
    earlier = batch.sparkSession.read.schema("topic string, partition int, offset long, batch_id long").parquet(path).where(
        (F.col("batch_id") < batch_id) & (F.col("offset") >= F.lit(first)))
    return rewritten(rows.join(earlier.select(*REC_KEY), REC_KEY, "left_anti").select(*batch.columns), f"{path}_new")


def account_table(out: str) -> StateTable:
    """The account states that a streaming ledger with output folder ``out`` keeps."""
    return StateTable(f"{out}/accounts", ACCOUNT_STATE_SCHEMA)


def event_table(out: str) -> Publication:
    """The events that a streaming ledger with output folder ``out`` publishes."""
    return Publication(f"{out}/events")


def decided_batch(commands: DataFrame, known: DataFrame | None) -> DataFrame:
    """The ledger over a batch whose accounts are in the states ``known``, if any; busy accounts are split across tasks."""
    opening = None if known is None else known.select("account_no", *[F.col(c).alias(f"open_{c}") for c in (
        "balance", "seq_no", "journal_seq", "last_offset", "last_partition")])
    return apply_commands_split(commands, hot_accounts(commands, "account_no"), opening, rows=commands.count())


def _after(known: DataFrame, events: DataFrame) -> DataFrame:
    """Account states once ``events`` are added to the ``known`` ones."""
    last = F.col("journal_seq")
    return known.unionByName(account_state(events)).groupBy("account_no").agg(
        *[F.max_by(c, last).alias(c) for c in ("balance", "seq_no", "last_offset", "last_partition")],
        F.max(last).alias("journal_seq"), F.sum("n_declined").alias("n_declined"))


def ledger_writer(out: str, with_stale: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that decides a batch of applicable commands.

    Journal rows are published in ``event_table(out)``, account states go to
    ``account_table(out)``. A retried batch starts from the same states and
    replaces what it had not finished, so each command has one row in the end.
    """
    accounts, published = account_table(out), event_table(out)

    def step(batch: DataFrame, batch_id: int) -> None:
        commands = new_records(batch, batch_id, f"{out}/seen")
        known = accounts.before(commands, batch_id)
        events = decided_batch(commands, known if batch_id > 0 else None).select(*JOURNAL_COLUMNS)
        rows = published.publish(events if with_stale else events.where(F.col("event") != STALE), batch_id)
        decided = rows.where(F.col("event") != STALE)
        accounts.write(_after(known, decided), batch_id)

    return step
