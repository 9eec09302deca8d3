"""Codec jobs: binary command records to typed commands and back.

Decoding and encoding are per-record work, so they run map-side before any
shuffle, one Arrow batch at a time: decoding as a ``mapInArrow`` step that
appends the decoded columns, encoding as an ``arrow_udf`` column.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions import wire

_DECODED = T.StructType([
    T.StructField("account_no", T.StringType()),
    T.StructField("command", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def _decode_partition(value_col: str, keep_value: bool):
    def run(batches):
        for batch in batches:
            decoded = wire.decode_array(batch.column(value_col))
            kept = [n for n in batch.schema.names if keep_value or n != value_col]
            arrays = [batch.column(n) for n in kept] + [decoded.field(i) for i in range(decoded.type.num_fields)]
            names = kept + [f.name for f in decoded.type]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


@F.arrow_udf(T.BinaryType())
def _encode(accounts: pa.Array, commands: pa.Array, amounts: pa.Array) -> pa.Array:
    return wire.encode_arrays(accounts, commands, amounts)


def with_decoded(records: DataFrame, value_col: str = "value", keep_value: bool = True) -> DataFrame:
    """``records`` plus the decoded ``account_no, command, amount, error`` of ``value_col``.

    Decoding is a ``mapInArrow`` step: one pass over Arrow batches that appends
    the decoded columns. As a plan node rather than an expression it is never
    copied into later filters, and equal plans above it can share exchanges.
    Without ``keep_value`` the raw bytes are not sent back from Python.
    """
    fields = [f for f in records.schema.fields if keep_value or f.name != value_col]
    out = T.StructType(fields + _DECODED.fields)
    return records.mapInArrow(_decode_partition(value_col, keep_value), out)


def decode_commands(records: DataFrame) -> DataFrame:
    """One typed row per record: topic, partition, offset, ts, account_no, command, amount, error.

    ``error`` is null on success, else ``null_value``, ``malformed``,
    ``no_payload`` or ``no_account`` (the first that applies), and the command
    columns are then null. The record key is ignored; copies are kept.
    """
    d = with_decoded(records.select("topic", "partition", "offset",
                                    F.col("timestamp").alias("ts"), "value"), keep_value=False)
    return d.select("topic", "partition", "offset", "ts", "account_no", "command", "amount", "error")


def is_applicable() -> F.Column:
    """Rows the ledger can apply: decoded, with a finite amount or none."""
    amount = F.col("amount")
    return F.col("error").isNull() & (amount.isNull() | ~(F.isnan(amount) | (F.abs(amount) == float("inf"))))


def valid_commands(records: DataFrame) -> DataFrame:
    """Decoded, applicable commands; copies are still present (the ledger drops them)."""
    return decode_commands(records).where(is_applicable()).drop("error")


def encoded_value(account: str = "account_no", command: str = "command",
                  amount: str = "amount") -> F.Column:
    """The canonical wire bytes of the command in the given columns."""
    return _encode(F.col(account), F.col(command), F.col(amount))


def encode_commands(commands: DataFrame, key_col: str = "account_no", seq_col: str = "offset") -> DataFrame:
    """Wire records ``key, value, seq`` for typed commands.

    The value is the canonical proto3 encoding (fields in number order,
    positive-zero amounts omitted), so equal commands give equal bytes and
    decoding gives the command back.
    """
    return commands.select(F.col(key_col).alias("key"), encoded_value().alias("value"),
                           F.col(seq_col).cast("long").alias("seq"))
