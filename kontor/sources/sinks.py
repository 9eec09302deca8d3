"""Idempotent writes into the ledger's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.schemas import STORED_JOURNAL_COLUMNS, TOPIC, TOPIC_PARTITIONS
from kontor.session import checkpoint_root
from kontor.sources.tables import read_if_present


def append_journal(events: DataFrame, path: str, materialize: bool = True) -> DataFrame | None:
    """Append events to the journal part at ``path``, skipping any already there.

    A journal store is its base table plus parts appended by later runs.
    Appended events continue each account's sequence numbers past the
    recovered state, so they can only collide with earlier appends of the same
    events: matching on ``(persistence_id, sequence_nr)`` against ``path``
    makes a rerun append nothing, and the base table is never copied or read
    here. The rows to append are checkpointed before the write, because they
    are compared against the folder they go into; ``materialize=False`` skips
    that when ``events`` is already read from a written table. Returns the
    rows appended, or None without ``materialize`` (the lazy rows would be
    compared again with the folder after the write).
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    rows = events.select(*STORED_JOURNAL_COLUMNS)
    existing = read_if_present(spark, path)
    if existing is not None:
        rows = rows.join(existing.select("persistence_id", "sequence_nr"), ["persistence_id", "sequence_nr"], "left_anti")
    if not materialize:
        rows.write.mode("append").parquet(path)
        return None
    fresh = rows.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def repartitioned_log(records: DataFrame, partitions: int) -> DataFrame:
    """Each distinct record with its ``new_partition`` and ``new_offset`` in a log of ``partitions`` partitions.

    Records are keyed by the account inside them, so all commands of an account
    share a partition and keep their account order. Undecodable records keep
    their key; those without any are dealt by their old partition. New offsets
    count from 0 without gaps, numbered by ranges of records, never a whole
    partition in one task.
    """
    from kontor.functions.keys import routed_partition
    from kontor.operators.audits import REC_KEY, dedupe_command_records
    from kontor.operators.codec import with_decoded
    from kontor.operators.ids import with_position

    distinct = dedupe_command_records(records).drop("n_copies")
    key = F.when(F.col("error").isNull(), F.col("account_no")).otherwise(F.col("key"))
    keyed = with_decoded(distinct).withColumn("key", key)
    routed = keyed.withColumn("new_partition", F.when(F.col("key").isNull(), F.col("partition") % partitions)
                              .otherwise(routed_partition(F.col("key"), partitions)).cast("int"))
    moved = with_position(routed.select(*REC_KEY, "key", "value", "timestamp", "new_partition"),
                          ["offset", "partition", "topic"], ["new_partition"], "_k")
    return moved.select(*REC_KEY, "key", "value", "timestamp", "new_partition",
                        (F.col("_k") - 1).alias("new_offset"))


def publish_commands(commands: DataFrame, log: DataFrame, path: str, seq_col: str = "seq",
                     ts_col: str = "ts", topic: str = TOPIC, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Write typed commands as wire records after the end of ``log``; return the receipts.

    Each command (``account_no, command, amount`` plus ``seq_col`` for its
    order and ``ts_col`` for its time) is encoded, keyed by account and routed
    to the partition a keyed producer picks. Within each partition, commands in
    ``seq_col`` order take the offsets after the partition's largest offset in
    ``log``; a distributed positional index numbers them, so a busy partition
    is never numbered in one task. Records are written under ``path``
    partitioned by ``partition``. Receipts: ``seq_col, key, value, topic,
    partition, offset, timestamp``.
    """
    from kontor.functions.keys import routed_partition
    from kontor.operators.codec import encoded_value
    from kontor.operators.ids import with_position

    routed = (commands.select(seq_col, F.col("account_no").alias("key"), encoded_value().alias("value"),
                              F.col(ts_col).alias("timestamp"))
              .withColumn("partition", routed_partition(F.col("key"), partitions))
              .withColumn("topic", F.lit(topic)))
    numbered = with_position(routed, [seq_col], ["topic", "partition"], "_k")
    ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
    records = (numbered.join(ends, ["topic", "partition"], "left")
               .select(seq_col, "key", "value", "topic", "partition",
                       (F.coalesce(F.col("_end"), F.lit(-1)) + F.col("_k")).alias("offset"), "timestamp"))
    records.write.mode("errorifexists").partitionBy("partition").parquet(path)
    written = commands.sparkSession.read.parquet(path)
    return written.select(seq_col, "key", "value", "topic", F.col("partition").cast("int"), "offset", "timestamp")
