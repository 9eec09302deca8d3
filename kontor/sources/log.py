"""The command log as a stream.

A ``CommandSource`` names where records come from: a Kafka topic (the live
log) or a folder of parquet files with the same columns (a landed copy of it).
Streams always start from the earliest offset; progress lives in the writer's
checkpoint, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.schemas import RECORD_SCHEMA, TOPIC


@dataclass(frozen=True)
class CommandSource:
    """Where command records are read from.

    ``fmt`` is ``"kafka"`` or a file format such as ``"parquet"``; ``path`` is
    the folder (or file glob) for file formats; ``options`` go to the reader
    unchanged (``kafka.bootstrap.servers``, ``maxFilesPerTrigger``, ...).
    """

    path: str | None = None
    fmt: str = "parquet"
    topic: str = TOPIC
    options: dict = field(default_factory=dict)


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("key").cast("string").alias("key"), "value", "topic",
                     "partition", "offset", "timestamp")


def read_command_stream(spark: SparkSession, source: CommandSource) -> DataFrame:
    """All partitions of the command log, from the earliest offset, as a stream."""
    if source.fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest"))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())
    reader = spark.readStream.format(source.fmt).schema(RECORD_SCHEMA)
    for k, v in source.options.items():
        reader = reader.option(k, v)
    return reader.load(source.path).select(*[f.name for f in RECORD_SCHEMA.fields])


def read_command_partitions(spark: SparkSession, source: CommandSource,
                            partitions: list[int]) -> DataFrame:
    """Only the named partitions of the log, as a manually assigned consumer reads them.

    Kafka is given an explicit ``assign``; file sources get a partition filter,
    which prunes directories when the landed log is partitioned by ``partition``.
    """
    parts = sorted({int(p) for p in partitions})
    if source.fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("assign", json.dumps({source.topic: parts}))
                  .option("startingOffsets", "earliest"))
        for k, v in source.options.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())
    return read_command_stream(spark, source).where(F.col("partition").isin(parts))
