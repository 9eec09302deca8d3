"""Jobs over the stored journal and snapshot store, and resuming the ledger from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators import journal as jr
from kontor.operators import run_audit
from kontor.operators.audits import reconcile_journal
from kontor.operators.hot_accounts import apply_commands_split, hot_accounts
from kontor.operators.ledger import account_state, snapshot_accounts
from kontor.plans.common import commands, output_dir, table, write_table
from kontor.schemas import JOURNAL_COLUMNS, PERSISTENCE_PREFIX, STALE
from kontor.sources.sinks import append_journal as append_to_journal
from kontor.sources.tables import read_command_records


def _store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "account_snapshots"), table(spark, data_dir, "journal_events")


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, journal = _store(spark, data_dir)
    return jr.running_balance(journal, snaps)


def recover_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, journal = _store(spark, data_dir)
    return jr.recover_accounts(snaps, journal)


def compact_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compacted journal in a new location, with the latest snapshots and an archive beside it."""
    snaps, journal = _store(spark, data_dir)
    compacted, latest, archive = jr.compact_journal(snaps, journal)
    out = output_dir(spark, "compact_journal")
    write_table(latest, f"{out}/snapshots")
    write_table(archive, f"{out}/archive")
    return write_table(compacted, f"{out}/journal")


def journal_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps, journal = _store(spark, data_dir)
    return jr.journal_integrity_check(journal, snaps)


def snapshot_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.snapshot_consistency_check(table(spark, data_dir, "account_snapshots"))


def stale_command_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.stale_commands(commands(spark, data_dir), table(spark, data_dir, "journal_events"))


def resumed_ledger(spark: SparkSession, data_dir: str, opening: DataFrame | None = None) -> DataFrame:
    """The live log applied on top of each account's recovered state, stale commands marked."""
    if opening is None:
        snaps, journal = _store(spark, data_dir)
        opening = jr.opening_state(snaps, journal)
    records = read_command_records(spark, data_dir)
    return apply_commands_split(commands(spark, data_dir), hot_accounts(records), opening, rows=records.count()).select(*JOURNAL_COLUMNS)


def _new_snapshots(ledger: DataFrame) -> DataFrame:
    snaps = snapshot_accounts(ledger)
    return snaps.select(F.concat(F.lit(PERSISTENCE_PREFIX), F.col("account_no")).alias("persistence_id"),
                        "account_no", F.col("journal_seq").alias("sequence_nr"), "seq_no", "balance")


def resume_ledger_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the store: returns the decided rows; appends journal, snapshots and state.

    The given journal stays as the store's base table; new events go to an
    appended part in a fresh folder, so the input tables are never changed and
    never copied. The recovered state is computed once and serves both as the
    ledger's opening and for accounts without live commands.
    """
    out = output_dir(spark, "resume_ledger_from_store")
    snaps, journal = _store(spark, data_dir)
    opening = write_table(jr.opening_state(snaps, journal), f"{out}/opening")
    ledger = write_table(resumed_ledger(spark, data_dir, opening), f"{out}/ledger")
    append_to_journal(jr.as_stored_journal(ledger), f"{out}/journal_appended", materialize=False)
    write_table(_new_snapshots(ledger), f"{out}/snapshots")
    live = account_state(ledger.where(F.col("event") != STALE)).select(
        "account_no", "balance", "seq_no", "journal_seq", "last_offset")
    idle = opening.join(live.select("account_no"), "account_no", "left_anti").select(
        "account_no", F.col("open_balance").alias("balance"), F.col("open_seq_no").alias("seq_no"),
        F.col("open_journal_seq").alias("journal_seq"), F.col("open_last_offset").alias("last_offset"))
    write_table(live.unionByName(idle), f"{out}/state")
    return ledger


def append_journal(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """New events appended to the journal store; the rows that were appended.

    The given journal is the store's base table; appended events go to the part in ``store``, a fresh folder
    by default. Another run with the same folder appends only what is not there yet.
    """
    out = output_dir(spark, "append_journal")
    fresh = jr.as_stored_journal(write_table(resumed_ledger(spark, data_dir), f"{out}/ledger"))
    return append_to_journal(fresh, store or f"{out}/journal_appended")


def merge_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot store after merging new snapshots: the latest one per account, written anew."""
    out = output_dir(spark, "merge_latest_snapshots")
    stored = table(spark, data_dir, "account_snapshots")
    new = _new_snapshots(resumed_ledger(spark, data_dir).where(F.col("event") != STALE))
    return write_table(jr.merge_latest_snapshots(stored, new), f"{out}/snapshots")


def stored_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored enquiry with its ten latest earlier transactions, from the journal and the snapshots."""
    snaps, journal = _store(spark, data_dir)
    return jr.stored_statements(journal, snaps, last_n=10)


def restore_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's transactions across snapshot, journal and live log, from which enquiries are answered."""
    snaps, journal = _store(spark, data_dir)
    return jr.account_history(snaps, journal, resumed_ledger(spark, data_dir))


def customer_funds_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer money held, and overdrawn, at the end of each day over all accounts."""
    history = write_table(restore_account_history(spark, data_dir), f"{output_dir(spark, 'customer_funds_by_day')}/history")
    return jr.funds_by_day(history)


def reconcile_run_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands that the live run lost, applied twice or journaled wrongly, and its events without a command."""
    return reconcile_journal(commands(spark, data_dir), table(spark, data_dir, "run_journal"))


def find_restart_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a crashed consumer must read each partition again, written as its new progress."""
    found = run_audit.restart_offsets(read_command_records(spark, data_dir), commands(spark, data_dir), table(spark, data_dir, "run_journal"))
    return write_table(found, f"{output_dir(spark, 'find_restart_offsets')}/progress")


def correct_run_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of the live run's balances, written as a table beside its events."""
    found = run_audit.run_corrections(commands(spark, data_dir), table(spark, data_dir, "run_journal"))
    return write_table(found, f"{output_dir(spark, 'correct_run_journal')}/corrections")


def audit_run_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opening balances that explain each account's withdrawals in the live run, and where none does."""
    return run_audit.unexplained_decisions(table(spark, data_dir, "run_journal"))
