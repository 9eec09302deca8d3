"""Readers and writers of the ledger's tables and command log."""

from kontor.sources.tables import load_table, read_command_records
from kontor.sources.log import read_command_stream, read_command_partitions, CommandSource
from kontor.sources.sinks import append_journal, publish_commands

__all__ = ["load_table", "read_command_records", "read_command_stream",
           "read_command_partitions", "CommandSource", "append_journal", "publish_commands"]
