"""The stored journal and snapshot store: replay, recovery, retention and checks.

The journal (``persistence_id, sequence_nr, account_no, event, amount,
written_at, source_offset``) holds decided events; nothing here decides
anything again. Credits add, debits subtract, declines and enquiries leave the
balance alone; credits, debits and declines count as transactions.

Sums that must equal a sequential replay are running window sums in
``sequence_nr`` order, seeded with the snapshot balance as the first term;
Spark adds such a frame one row at a time, in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.scan import ranged_running_count
from kontor.schemas import (BALANCE, CREDITED, DEBITED, DECLINED, PERSISTENCE_PREFIX, STALE,
                            STORED_JOURNAL_COLUMNS)

_TXN = [CREDITED, DEBITED, DECLINED]


def distinct_journal(journal: DataFrame) -> DataFrame:
    """Journal rows with duplicate writes (same persistence_id, sequence_nr) counted once.

    Duplicate writes are identical rows, so ``distinct`` removes them.
    """
    return journal.select(*STORED_JOURNAL_COLUMNS).distinct()


def _delta() -> F.Column:
    ev, amt = F.col("event"), F.col("amount")
    return (F.when(ev == CREDITED, amt).when(ev == DEBITED, -amt).otherwise(F.lit(0.0)))


def _txn_inc() -> F.Column:
    return F.col("event").isin(_TXN).cast("long")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per persistence_id, the snapshot with the largest sequence_nr."""
    best = F.max_by(F.struct("sequence_nr", "account_no", "seq_no", "balance"), F.col("sequence_nr"))
    return (snapshots.groupBy("persistence_id").agg(best.alias("s"))
            .select("persistence_id", F.col("s.sequence_nr").alias("snap_seq"),
                    F.col("s.account_no").alias("snap_account"),
                    F.col("s.seq_no").alias("snap_seq_no"), F.col("s.balance").alias("snap_balance")))


def _replay(rows: DataFrame) -> DataFrame:
    """Running balance and transaction count over ``delta``/``inc`` rows in sequence_nr order.

    An opening row (``_open`` true) sorts first and seeds both sums.
    """
    w = (Window.partitionBy("persistence_id").orderBy("sequence_nr", F.col("_open").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.withColumn("balance", F.sum("delta").over(w)).withColumn("seq_no", F.sum("inc").over(w))


def running_balance(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Balance and transaction count after every stored event, per persistence_id.

    A journal that starts at sequence 1 opens at zero; one that starts later
    opens from the snapshot taken just before its first event, and is left out
    when there is none.
    """
    j = distinct_journal(journal)
    first = j.groupBy("persistence_id").agg(F.min("sequence_nr").alias("first_seq"))
    snaps = snapshots.select("persistence_id", F.col("sequence_nr").alias("snap_seq"),
                             F.col("seq_no").alias("snap_seq_no"),
                             F.col("balance").alias("snap_balance")).distinct()
    opened = (first.join(snaps, (first.persistence_id == snaps.persistence_id)
                         & (snaps.snap_seq == first.first_seq - 1), "left")
              .select(first.persistence_id, "first_seq", "snap_seq_no", "snap_balance")
              .where((F.col("first_seq") == 1) | F.col("snap_balance").isNotNull()))
    openings = opened.select(
        "persistence_id", (F.col("first_seq") - 1).alias("sequence_nr"),
        F.lit(None).cast("string").alias("account_no"), F.lit(None).cast("string").alias("event"),
        F.lit(None).cast("double").alias("amount"),
        F.coalesce("snap_balance", F.lit(0.0)).alias("delta"),
        F.coalesce("snap_seq_no", F.lit(0)).cast("long").alias("inc"), F.lit(True).alias("_open"))
    events = (j.join(opened.select("persistence_id"), "persistence_id", "left_semi")
              .select("persistence_id", "sequence_nr", "account_no", "event", "amount",
                      _delta().alias("delta"), _txn_inc().alias("inc"), F.lit(False).alias("_open")))
    return (_replay(events.unionByName(openings)).where(~F.col("_open"))
            .select("persistence_id", "account_no", "sequence_nr", "event", "amount", "balance",
                    "seq_no"))


def recover_accounts(snapshots: DataFrame, journal: DataFrame) -> DataFrame:
    """Each account's state from its latest snapshot plus the journal events after it.

    Without a snapshot an account starts from zero. ``journal_seq`` is the
    largest sequence number seen among the snapshot and the applied events;
    ``last_offset`` the largest source offset anywhere in the account's journal.
    """
    j = distinct_journal(journal)
    snap = latest_snapshots(snapshots)
    offsets = j.groupBy("persistence_id").agg(
        F.max("source_offset").alias("last_offset"), F.first("account_no").alias("j_account"))
    tail = (j.join(snap.select("persistence_id", "snap_seq"), "persistence_id", "left")
            .where(F.col("sequence_nr") > F.coalesce(F.col("snap_seq"), F.lit(0)))
            .select("persistence_id", "sequence_nr", _delta().alias("delta"), _txn_inc().alias("inc"),
                    F.lit(False).alias("_open")))
    openings = snap.select("persistence_id", F.col("snap_seq").alias("sequence_nr"),
                           F.col("snap_balance").alias("delta"),
                           F.col("snap_seq_no").cast("long").alias("inc"), F.lit(True).alias("_open"))
    replayed = _replay(tail.unionByName(openings))
    final = replayed.groupBy("persistence_id").agg(
        F.max_by(F.struct("balance", "seq_no"), F.struct("sequence_nr", ~F.col("_open"))).alias("s"),
        F.max("sequence_nr").alias("journal_seq"))
    return (final.join(offsets, "persistence_id", "full").join(
        snap.select("persistence_id", "snap_account"), "persistence_id", "left")
        .select("persistence_id",
                F.coalesce("snap_account", "j_account").alias("account_no"),
                F.coalesce(F.col("s.balance"), F.lit(0.0)).alias("balance"),
                F.coalesce(F.col("s.seq_no"), F.lit(0)).cast("long").alias("seq_no"),
                F.coalesce(F.col("journal_seq"), F.lit(0)).cast("long").alias("journal_seq"),
                "last_offset"))


def compact_journal(snapshots: DataFrame, journal: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retention: (compacted journal, latest snapshots, archived transactions).

    The compacted journal keeps the distinct events after each account's latest
    snapshot (the event at the snapshot's own position goes too); accounts
    without a snapshot keep everything. The archive holds the removed credits,
    debits and declines, so statements can still be answered after compaction.
    """
    j = distinct_journal(journal)
    snap = latest_snapshots(snapshots).select("persistence_id", "snap_seq")
    marked = j.join(snap, "persistence_id", "left").withColumn(
        "_kept", F.col("snap_seq").isNull() | (F.col("sequence_nr") > F.col("snap_seq")))
    compacted = marked.where("_kept").select(*STORED_JOURNAL_COLUMNS)
    archive = marked.where(~F.col("_kept") & F.col("event").isin(_TXN)).select(*STORED_JOURNAL_COLUMNS)
    keep_snap = (snapshots.withColumn("_max", F.max("sequence_nr").over(Window.partitionBy("persistence_id")))
                 .where(F.col("sequence_nr") == F.col("_max")).drop("_max")
                 .dropDuplicates(["persistence_id", "sequence_nr"]))
    return compacted, keep_snap, archive


def journal_integrity_check(journal: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per journal: range, duplicate writes, sequence gaps, events left at or before the snapshot."""
    per_seq = journal.groupBy("persistence_id", "sequence_nr").agg(F.count("*").alias("n"))
    snap = snapshots.select("persistence_id", "sequence_nr").dropDuplicates()
    latest = snap.groupBy("persistence_id").agg(F.max("sequence_nr").alias("snapshot_seq"))
    stats = (per_seq.join(latest, "persistence_id", "left").groupBy("persistence_id").agg(
        F.min("sequence_nr").alias("first_seq"), F.max("sequence_nr").alias("last_seq"),
        F.sum("n").alias("n_rows"), F.count("*").alias("n_distinct"),
        F.first("snapshot_seq").alias("snapshot_seq"),
        F.count_if(F.col("sequence_nr") <= F.col("snapshot_seq")).alias("n_undeleted")))
    anchor = snap.select("persistence_id", (F.col("sequence_nr") + 1).alias("first_seq"),
                         F.lit(True).alias("_anchor"))
    return (stats.join(anchor, ["persistence_id", "first_seq"], "left").select(
        "persistence_id", "first_seq", "last_seq", F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_duplicates"),
        (F.col("last_seq") - F.col("first_seq") + 1 - F.col("n_distinct")).cast("long").alias("n_missing"),
        "snapshot_seq", F.col("n_undeleted").cast("long").alias("n_undeleted"),
        ((F.col("first_seq") == 1) | F.col("_anchor").isNotNull()).alias("anchored")))


def snapshot_consistency_check(snapshots: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Each snapshot against its own transaction list: the count and the replayed balance.

    The list is newest first, so it is replayed reversed, oldest first, with a
    higher-order ``aggregate`` that stays in the JVM.
    """
    list_balance = F.aggregate(
        F.reverse("transactions"), F.lit(0.0),
        lambda acc, t: acc + F.when(t["event"] == CREDITED, t["amount"])
        .when(t["event"] == DEBITED, -t["amount"]).otherwise(F.lit(0.0)))
    out = snapshots.select("persistence_id", "sequence_nr", "seq_no",
                           F.size("transactions").alias("n_transactions"), "balance",
                           list_balance.alias("list_balance"))
    return out.withColumn("consistent", (F.col("n_transactions") == F.col("seq_no")) & (
        F.abs(F.col("list_balance") - F.col("balance"))
        <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("balance")))))


def last_applied_offsets(journal: DataFrame) -> DataFrame:
    """Per account_no, the largest source offset its stored journal records."""
    return (journal.where(F.col("source_offset").isNotNull())
            .groupBy("account_no").agg(F.max("source_offset").alias("last_applied")))


def stale_commands(commands: DataFrame, journal: DataFrame) -> DataFrame:
    """Live commands already applied by the earlier run: offset at or below the last applied one."""
    distinct = commands.distinct()
    return (distinct.join(last_applied_offsets(journal), "account_no", "inner")
            .where(F.col("offset") <= F.col("last_applied"))
            .select("account_no", "topic", "partition", "offset", "command", "amount", "last_applied"))


def opening_state(snapshots: DataFrame, journal: DataFrame) -> DataFrame:
    """Recovered state per account, shaped as the opening rows of ``apply_commands``."""
    rec = recover_accounts(snapshots, journal)
    return rec.select("account_no", F.col("balance").alias("open_balance"),
                      F.col("seq_no").alias("open_seq_no"),
                      F.col("journal_seq").alias("open_journal_seq"),
                      F.col("last_offset").alias("open_last_offset"))


def as_stored_journal(ledger: DataFrame) -> DataFrame:
    """Ledger rows (not stale) in the stored journal's shape."""
    return ledger.where(F.col("event") != STALE).select(
        F.concat(F.lit(PERSISTENCE_PREFIX), F.col("account_no")).alias("persistence_id"),
        F.col("journal_seq").alias("sequence_nr"), "account_no", "event",
        F.when(F.col("event") == BALANCE, F.lit(None).cast("double")).otherwise(F.col("amount")).alias("amount"),
        F.col("ts").alias("written_at"), F.col("offset").alias("source_offset"))


def merge_latest_snapshots(stored: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """One snapshot per account: the one with the largest sequence_nr among stored and new ones."""
    cols = ["persistence_id", "account_no", "sequence_nr", "seq_no", "balance"]
    both = stored.select(*cols).unionByName(new_snapshots.select(*cols))
    best = F.max_by(F.struct(*cols), F.col("sequence_nr"))
    return both.groupBy("account_no").agg(best.alias("s")).select(*[F.col(f"s.{c}").alias(c) for c in cols])


def stored_statements(journal: DataFrame, snapshots: DataFrame, last_n: int = 10) -> DataFrame:
    """Statements answered from the store: each enquiry with its ``last_n`` latest earlier transactions.

    Transactions are numbered per account. The snapshot taken last before the journal's first event gives the
    number to start from, and the transactions older than the journal; those have no ``txn_seq``. So
    a compacted journal with its snapshots gives the same lines as the full one, for the enquiries it holds.
    The journal is counted over ranges of sequence numbers, so a long one is split. Every
    enquiry is expanded into the numbers of its lines and joined on ``(persistence_id, number)``. An
    enquiry with no earlier transaction gives one row with null line columns.
    """
    j = distinct_journal(journal)
    first = j.groupBy("persistence_id").agg(F.min("sequence_nr").alias("_first"))
    state = F.struct("seq_no", F.slice("transactions", 1, last_n).alias("lines"))
    opened = (snapshots.join(first, "persistence_id").where(F.col("sequence_nr") < F.col("_first"))
              .groupBy("persistence_id").agg(F.max_by(state, F.col("sequence_nr")).alias("s"))
              .select("persistence_id", F.col("s.seq_no").alias("_open"), F.col("s.lines").alias("_lines")))
    numbered = (ranged_running_count(j, ["persistence_id"], "sequence_nr", F.col("event").isin(_TXN), "_k")
                .join(opened.select("persistence_id", "_open"), "persistence_id", "left")
                .withColumn("_k", F.col("_k") + F.coalesce("_open", F.lit(0))))
    enq = (numbered.where(F.col("event") == BALANCE)
           .select("persistence_id", "account_no", F.col("sequence_nr").alias("enquiry_seq"), "_k")
           .repartition("persistence_id", "enquiry_seq"))
    lo = F.greatest(F.lit(1), F.col("_k") - F.lit(last_n - 1))
    lines = enq.withColumn("_txn_k", F.explode_outer(F.when(F.col("_k") > 0, F.sequence(F.col("_k"), lo))))
    txns = numbered.where(F.col("event").isin(_TXN)).select(
        "persistence_id", F.col("_k").alias("_txn_k"), F.col("sequence_nr").alias("txn_seq"),
        F.col("event").alias("txn_event"), F.col("amount").alias("txn_amount"))
    older = opened.select("persistence_id", "_open", F.posexplode("_lines").alias("_back", "_line")).select(
        "persistence_id", (F.col("_open") - F.col("_back")).alias("_txn_k"), F.lit(None).cast("long").alias("txn_seq"),
        F.col("_line.event").alias("txn_event"), F.col("_line.amount").alias("txn_amount"))
    return (lines.join(txns.unionByName(older), ["persistence_id", "_txn_k"], "left")
            .select("persistence_id", "account_no", "enquiry_seq",
                    (F.col("_k") - F.col("_txn_k") + 1).alias("line_no"),
                    "txn_seq", "txn_event", "txn_amount"))


def account_history(snapshots: DataFrame, journal: DataFrame, live: DataFrame) -> DataFrame:
    """Every transaction of every account, numbered without gaps, from the three places that hold them.

    The latest snapshot lists the oldest ones, the journal after it continues, and ``live``, the ledger rows
    decided on top of both, ends the history. Enquiries and stale records are no transactions.
    """
    tail, latest, _ = compact_journal(snapshots, journal)
    listed = latest.select("account_no", "seq_no", F.posexplode("transactions").alias("_back", "_t")).select(
        "account_no", (F.col("seq_no") - F.col("_back")).alias("seq_no"), F.lit("snapshot").alias("source"),
        "_t.event", "_t.amount", "_t.ts")
    counted = ranged_running_count(tail, ["persistence_id"], "sequence_nr", F.col("event").isin(_TXN), "_k")
    stored = (counted.where(F.col("event").isin(_TXN))
              .join(latest.select("persistence_id", F.col("seq_no").alias("_open")), "persistence_id", "left")
              .select("account_no", (F.col("_k") + F.coalesce("_open", F.lit(0))).alias("seq_no"),
                      F.lit("journal").alias("source"), "event", "amount", F.col("written_at").alias("ts")))
    decided = live.where(F.col("event").isin(_TXN)).select(
        "account_no", "seq_no", F.lit("live").alias("source"), "event", "amount", "ts")
    return listed.unionByName(stored).unionByName(decided)


def funds_by_day(history: DataFrame) -> DataFrame:
    """Customer money at the end of each UTC day over all accounts, from ``account_history`` rows.

    Only days on which an account moves are computed for it: each gives the change from its balance before to
    its balance after, in cents, so the changes of all accounts add up exactly (balances up to 1e28). A running sum over the
    days, one row each, then gives every day's totals. Rows without a time count from the first day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int"))
    moves = history.select("account_no", day.alias("day"), F.coalesce(_delta(), F.lit(0.0)).alias("delta"))
    span = history.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    daily = (moves.groupBy("account_no", "day").agg(F.sum("delta").alias("delta"))
             .join(F.broadcast(span.select("first")))
             .groupBy("account_no", F.coalesce("day", "first").alias("day")).agg(F.sum("delta").alias("delta")))
    run = Window.partitionBy("account_no").orderBy("day")
    money = F.round(F.sum("delta").over(run.rowsBetween(Window.unboundedPreceding, 0)), 2).cast("decimal(30,2)")
    after = daily.select("account_no", "day", money.alias("after"))
    both = after.select("day", "after", F.coalesce(F.lag("after").over(run), F.lit(0).cast("decimal(30,2)")).alias("before"))

    def change(of):
        return F.sum(of(F.col("after")) - of(F.col("before")))

    changes = both.groupBy("day").agg(
        change(lambda b: F.greatest(b, F.lit(0))).alias("held"), change(lambda b: F.least(b, F.lit(0))).alias("overdrawn"),
        change(lambda b: (b > 0).cast("long")).alias("n_in_credit"), change(lambda b: (b < 0).cast("long")).alias("n_overdrawn"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    kinds = {"held": "double", "overdrawn": "double", "n_in_credit": "long", "n_overdrawn": "long"}
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])
