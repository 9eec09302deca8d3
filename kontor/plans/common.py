"""Shared steps of the ready-made jobs: reading inputs and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators.codec import valid_commands
from kontor.operators.hot_accounts import apply_commands_split, hot_accounts
from kontor.session import checkpoint_root, fresh_dir
from kontor.sources.tables import load_table, read_command_records


def commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicable commands decoded from the command log (copies still present)."""
    return valid_commands(read_command_records(spark, data_dir))


def journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger over the whole command log: one event per distinct applicable record."""
    records = read_command_records(spark, data_dir)
    return apply_commands_split(commands(spark, data_dir), hot_accounts(records), rows=records.count())


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for jobs that read it twice.

    A reliable checkpoint also cuts the lineage, so a lost executor costs a
    re-read, not a replay of the ledger.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` in the shared work area."""
    return fresh_dir(spark, job)
