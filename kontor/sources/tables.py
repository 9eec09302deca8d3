"""Batch access to the ledger's parquet tables.

Each table is one parquet dataset named ``<name>.parquet`` in a data folder.
Readers select columns early so that Catalyst prunes the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kontor.schemas import RECORD_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_command_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command log as consumed: key, value, topic, partition, offset, timestamp."""
    return load_table(spark, data_dir, "command_records").select(
        *[f.name for f in RECORD_SCHEMA.fields])


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None when there is no such path. Any other error is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def rewritten(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, in place of what was there, and read back: computed once, and read column by column.

    Unlike a cached frame it takes no memory, however large it is.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
