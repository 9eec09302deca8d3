"""Jobs over the command log and the ledger it drives.

Each job takes a session and the folder holding the tables and returns a
DataFrame; jobs that keep results write them to a fresh folder in the shared
work area first and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.operators import audits, history, ledger, reports
from kontor.operators.codec import decode_commands, encode_commands
from kontor.operators.hot_accounts import apply_commands_split, hot_accounts
from kontor.plans.common import commands, journal, materialized, output_dir, write_table
from kontor.schemas import JOURNAL_COLUMNS
from kontor.sources.sinks import repartitioned_log
from kontor.sources.tables import read_command_records

AS_OF = dt.datetime(2026, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)


def apply_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicable command decided in account order, with running balances."""
    return journal(spark, data_dir).select(*JOURNAL_COLUMNS)


def replay_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch replay of the whole log into a new journal table; no progress, nothing published."""
    out = output_dir(spark, "replay_commands")
    return write_table(journal(spark, data_dir).select(*JOURNAL_COLUMNS), f"{out}/journal")


def decode_commands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed commands, one per record, with the reason a record cannot be decoded."""
    return decode_commands(read_command_records(spark, data_dir))


def encode_commands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical wire records for every decodable command of the log."""
    dec = decode_commands(read_command_records(spark, data_dir)).where(F.col("error").isNull())
    return encode_commands(dec)


def route_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partition a keyed producer would pick for each keyed record."""
    return audits.route_commands(read_command_records(spark, data_dir))


def apply_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deposit-only ledger over the log; accounts with a large share of it are split across tasks."""
    records = read_command_records(spark, data_dir)
    hot, rows = hot_accounts(records), records.count()
    return ledger.apply_deposits(commands(spark, data_dir), lambda passive: apply_commands_split(passive, hot, rows=rows))


def deposit_ledger_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the deposit-only ledger; its journaled deposits are written to a journal table."""
    out = output_dir(spark, "deposit_ledger_replies")
    deps = write_table(apply_deposits(spark, data_dir), f"{out}/replies")
    write_table(deps.where("journaled"), f"{out}/journal")
    return ledger.deposit_ledger_replies(deps)


def account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.account_state(journal(spark, data_dir))


def account_balance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.account_balance_summary(journal(spark, data_dir))


def balance_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enquiry with all earlier transactions; the ledger is computed once and read twice."""
    return ledger.balance_statements(materialized(journal(spark, data_dir)))


def statements_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enquiry with its ten latest earlier transactions, written by the ledger fold itself."""
    return ledger.bounded_statements(commands(spark, data_dir), last_n=10)


def statement_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every enquiry's whole statement adds up to, from a history that stores each transaction once."""
    out = output_dir(spark, "statement_totals")
    history.store_history(materialized(journal(spark, data_dir)), out)
    return history.statement_totals(*history.read_history(spark, out))


def snapshot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots at every tenth transaction, written to a snapshots table."""
    out = output_dir(spark, "snapshot_accounts")
    return write_table(ledger.snapshot_accounts(journal(spark, data_dir)), f"{out}/snapshots")


def ledger_invariant_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ledger_invariant_check(journal(spark, data_dir))


def daily_account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_account_turnover(journal(spark, data_dir))


def decisions_by_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputed withdrawals: those decided otherwise if commands had arrived in the order they were sent."""
    return ledger.decisions_by_send_time(commands(spark, data_dir))


def repartition_command_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command log moved to 30 partitions, each account in one of them, written by partition."""
    moved = repartitioned_log(read_command_records(spark, data_dir), 30)
    return write_table(moved, f"{output_dir(spark, 'repartition_command_log')}/records", ["new_partition"]).select(
        *moved.columns)


def balance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.balance_as_of(journal(spark, data_dir), AS_OF)


def daily_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_closing_balances(journal(spark, data_dir))


def top_accounts_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_accounts_by_volume(journal(spark, data_dir))


def decline_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.decline_rate_by_hour(journal(spark, data_dir))


def declined_withdrawals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.declined_withdrawals_report(journal(spark, data_dir))


def hourly_command_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_command_volume(commands(spark, data_dir))


def hot_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hot_account_report(commands(spark, data_dir))


def dedupe_command_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with redelivered copies collapsed, written to a new table."""
    out = output_dir(spark, "dedupe_command_records")
    return write_table(audits.dedupe_command_records(read_command_records(spark, data_dir)), f"{out}/records")


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the ledger cannot apply, written to a quarantine table."""
    out = output_dir(spark, "quarantine_bad_records")
    return write_table(audits.quarantine_bad_records(read_command_records(spark, data_dir)), f"{out}/quarantine")


def key_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.key_mismatch_audit(read_command_records(spark, data_dir))


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.offset_gap_report(read_command_records(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_record_report(read_command_records(spark, data_dir))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.partition_progress(read_command_records(spark, data_dir))


def partition_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.partition_routing_audit(read_command_records(spark, data_dir))
