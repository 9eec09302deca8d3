"""Jobs over commands typed at operator desks: validation, audit and publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.functions.keys import utc_day
from kontor.operators.codec import valid_commands
from kontor.operators.hot_accounts import apply_commands_split, hot_accounts
from kontor.operators.reports import split_accounts
from kontor.operators.validate import validate_commands as validate
from kontor.plans.common import output_dir, table, write_table
from kontor.sources.sinks import publish_commands
from kontor.sources.tables import read_command_records


def validate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(table(spark, data_dir, "console_entries"))


def console_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected entries per terminal, UTC day and reason."""
    entries = table(spark, data_dir, "console_entries")
    checked = validate(entries).join(entries.select("entry_id", "terminal", "entered_at"), "entry_id")
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return checked.groupBy("terminal", utc_day(F.col("entered_at")).alias("day"),
                           outcome.alias("outcome")).agg(F.count("*").alias("n"))


def _produced(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Accepted entries published after the log's end under ``out``; the receipts."""
    entries = table(spark, data_dir, "console_entries")
    checked = validate(entries).join(entries.select("entry_id", "entered_at"), "entry_id")
    write_table(checked.where(F.col("reject_reason").isNotNull())
                .select("entry_id", "account_no", "reject_reason"), f"{out}/rejects")
    return publish_commands(checked.where(F.col("reject_reason").isNull()), read_command_records(spark, data_dir),
                            f"{out}/records", seq_col="entry_id", ts_col="entered_at")


def produce_console_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted desk entries as wire records appended after the log's end, per partition.

    Rejects are written with their reason; accepted entries are published
    after the log's current end (see ``kontor.sources.sinks.publish_commands``)
    and the returned receipts say where each entry landed.
    """
    return _produced(spark, data_dir, output_dir(spark, "produce_console_commands"))


def _extended_ledger(spark: SparkSession, data_dir: str, out: str) -> tuple[DataFrame, DataFrame]:
    """(receipts of the desk entries, ledger over the logged commands and these entries)."""
    receipts = _produced(spark, data_dir, out)
    records = read_command_records(spark, data_dir)
    log = records.unionByName(receipts.select(*records.columns))
    return receipts, apply_commands_split(valid_commands(log), hot_accounts(log), rows=log.count())


def apply_console_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each desk entry with its outcome: rejected with a reason, or written to the log and decided by the ledger."""
    receipts, ledger = _extended_ledger(spark, data_dir, output_dir(spark, "apply_console_entries"))
    entries = table(spark, data_dir, "console_entries")
    place = ["topic", "partition", "offset"]
    decided = receipts.select("entry_id", *place).join(ledger.select(*place, "event", "balance", "seq_no"), place).drop(*place)
    return (validate(entries).join(entries.select("entry_id", "terminal"), "entry_id").join(decided, "entry_id", "left")
            .select("entry_id", "terminal", "account_no", "command", "amount", "reject_reason", "event", "balance", "seq_no"))


def reunite_split_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that exist only because a desk typed a customer's account in another case or with spaces."""
    _, ledger = _extended_ledger(spark, data_dir, output_dir(spark, "reunite_split_accounts"))
    return split_accounts(ledger)
