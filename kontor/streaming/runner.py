"""Running a streaming query to completion over the input available now.

Jobs in this library are written as ordinary streaming queries; the
``availableNow`` trigger processes everything present in the source (in as
many micro-batches as the source's rate options ask for) and stops, so a job
can run on a schedule and resume from its checkpoint next time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kontor.sources.tables import read_if_present

BATCH_BYTES, UNLIMITED = "spark.sql.execution.arrow.maxBytesPerBatch", str((1 << 31) - 1)


def start_available(stream: DataFrame, checkpoint: str, sink: str | None = None,
                    mode: str = "append", foreach_batch: Callable | None = None,
                    fmt: str = "parquet", partition_by: list[str] | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Start ``stream`` over all available input into a file sink or a batch function.

    Log rows are short, so the stream cuts its Arrow batches by rows alone; by default Spark
    also adds up a batch's bytes after every row, which takes longer than writing it.
    """
    writer = (stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", sink)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    conf = stream.sparkSession.conf
    before = conf.get(BATCH_BYTES)
    conf.set(BATCH_BYTES, UNLIMITED)
    try:
        return writer.start()  # the stream runs in a copy of the session, with the settings of this moment
    finally:
        conf.set(BATCH_BYTES, before)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started together; if one fails, stop the others and fail."""
    try:
        for query in queries:
            query.awaitTermination()
    except Exception:
        for query in queries:
            if query.isActive:
                query.stop()
        raise
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_available(stream: DataFrame, checkpoint: str, sink: str | None = None,
                  mode: str = "append", foreach_batch: Callable | None = None,
                  fmt: str = "parquet", partition_by: list[str] | None = None,
                  name: str | None = None) -> None:
    """Run ``stream`` over all available input into a file sink or a batch function."""
    await_all([start_available(stream, checkpoint, sink, mode, foreach_batch, fmt, partition_by, name)])


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written to ``path/batch_id=<id>`` folders, without the batch column."""
    written = read_if_present(spark, path, schema)
    if written is None:
        return spark.createDataFrame([], schema or T.StructType())
    return written.drop("batch_id")


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest version of a table kept as ``path/v=<batch id>`` folders."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("v")).scalar()
    return table.where(F.col("v") == newest).drop("v")
