"""The ledger on top of its stored journal and snapshots, pruned while the stream runs.

An account's events up to its latest snapshot are no longer needed to recover it. Each batch saves the snapshots that
its events reach, keeps only what lies above them and moves the transactions below to the archive. What is kept of
the journal lies in a ring of folders, one for each batch. Every ``MERGE_EVERY`` batches one of them takes over all rows that still
count, and folders behind it are overwritten by later batches, so the journal takes up
bounded space however long the stream runs. Input tables are never changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.operators import journal as jr
from kontor.operators.ledger import account_state, snapshot_accounts
from kontor.schemas import BALANCE, PERSISTENCE_PREFIX, STALE, STORED_JOURNAL_COLUMNS, STORED_JOURNAL_SCHEMA
from kontor.sources.tables import read_if_present, rewritten
from kontor.streaming.ledger import ACCOUNT_STATE_SCHEMA, decided_batch, new_records
from kontor.streaming.state import StateTable

MERGE_EVERY = 8
RING = 2 * MERGE_EVERY

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()), T.StructField("persistence_id", T.StringType()),
    T.StructField("sequence_nr", T.LongType()), T.StructField("seq_no", T.LongType()), T.StructField("balance", T.DoubleType()),
])


class LedgerStore:
    """Account states, latest snapshots, the journal above them and the archive, in the folder ``out``.

    The store opens with ``snapshots`` and ``journal`` as an earlier run left them; they are read when it is first used.
    """

    def __init__(self, out: str, snapshots: DataFrame, journal: DataFrame):
        self.out, self.spark = out, snapshots.sparkSession
        self.accounts = StateTable(f"{out}/accounts", ACCOUNT_STATE_SCHEMA)
        self.snapshots = StateTable(f"{out}/snapshots", SNAPSHOT_SCHEMA)
        if read_if_present(self.spark, f"{out}/opened") is None:
            kept, latest, archive = jr.compact_journal(snapshots, journal)
            kept.write.mode("overwrite").parquet(f"{out}/journal/opening")
            archive.write.mode("overwrite").parquet(f"{out}/archive/batch=-1")
            latest.select(SNAPSHOT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{out}/opening_snapshots")
            states = jr.recover_accounts(snapshots, journal).select(
                "account_no", "balance", "seq_no", "journal_seq", "last_offset", F.lit(None).cast("int").alias("last_partition"),
                F.lit(0).cast("long").alias("n_declined"))
            states.write.mode("overwrite").parquet(f"{out}/opened")  # written last: it marks the opening as complete

    def states_before(self, commands: DataFrame, batch_id: int) -> DataFrame:
        """The states that the accounts of ``commands`` open with."""
        known = self.accounts.before(commands, batch_id)
        opened = (self.spark.read.parquet(f"{self.out}/opened").join(commands.select("account_no"), "account_no", "left_semi")
                  .join(known.select("account_no"), "account_no", "left_anti"))
        return known.unionByName(opened)

    def latest_snapshots(self, batch_id: int) -> DataFrame:
        """Each account's latest snapshot before batch ``batch_id``."""
        new = self.snapshots.rows_before(self.spark, batch_id)
        old = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{self.out}/opening_snapshots")
        return old.join(new.select("account_no"), "account_no", "left_anti").unionByName(new)

    def journal_before(self, batch_id: int) -> DataFrame:
        """The journal above the latest snapshots before batch ``batch_id``."""
        merged = batch_id // MERGE_EVERY * MERGE_EVERY - 1
        paths = [f"{self.out}/journal/place={n % RING}" for n in range(max(merged, 0), batch_id)]
        if merged < 0:
            paths.append(f"{self.out}/journal/opening")
        return above(self.spark.read.schema(STORED_JOURNAL_SCHEMA).parquet(*paths), self.latest_snapshots(batch_id))

    def write(self, events: DataFrame, known: DataFrame, batch_id: int) -> None:
        """Add the events that batch ``batch_id`` decided, from accounts that were in the states ``known``."""
        last = F.col("journal_seq")
        reached = snapshot_accounts(events).groupBy("account_no").agg(
            F.max(last).alias("sequence_nr"), *[F.max_by(c, last).alias(c) for c in ("seq_no", "balance")]).withColumn(
            "persistence_id", F.concat(F.lit(PERSISTENCE_PREFIX), F.col("account_no")))
        # Events meet their account's snapshot before they take the journal's shape, which names the account twice.
        marked = events.join(reached.select("account_no", F.col("sequence_nr").alias("_snap")), "account_no", "left")
        before = self.journal_before(batch_id)
        snap = reached.select("persistence_id", F.col("sequence_nr").alias("_snap"))
        (before.join(snap, "persistence_id").where((F.col("sequence_nr") <= F.col("_snap")) & (F.col("event") != BALANCE))
         .select(*STORED_JOURNAL_COLUMNS).unionByName(jr.as_stored_journal(marked.where((last <= F.col("_snap")) & (F.col("event") != BALANCE))))
         .write.mode("overwrite").parquet(f"{self.out}/archive/batch={batch_id}"))
        rows = jr.as_stored_journal(marked.where(F.col("_snap").isNull() | (last > F.col("_snap"))))
        if (batch_id + 1) % MERGE_EVERY == 0:
            rows = rows.unionByName(above(before, reached))
        rows.write.mode("overwrite").parquet(f"{self.out}/journal/place={batch_id % RING}")
        self.snapshots.write(reached, batch_id)
        states = known.unionByName(account_state(events)).groupBy("account_no").agg(
            *[F.max_by(c, last).alias(c) for c in ("balance", "seq_no", "last_offset", "last_partition")],
            F.max(last).alias("journal_seq"), F.sum("n_declined").alias("n_declined"))
        self.accounts.write(states, batch_id)


def above(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Journal rows past their account's snapshot, all rows of accounts without one."""
    snap = snapshots.select("persistence_id", F.col("sequence_nr").alias("_snap"))
    return (journal.join(snap, "persistence_id", "left").where(F.col("_snap").isNull() | (F.col("sequence_nr") > F.col("_snap")))
            .select(*STORED_JOURNAL_COLUMNS))


def store_writer(store: LedgerStore) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that decides a batch of applicable commands on top of ``store``.

    A repeated batch opens with the same states and overwrites what it wrote before.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        commands = new_records(batch, batch_id, f"{store.out}/seen")
        known = store.states_before(commands, batch_id).persist()
        events = rewritten(decided_batch(commands, known).where(F.col("event") != STALE), f"{store.out}/decided")
        store.write(events, known, batch_id)
        known.unpersist()

    return step
