"""Fixed schemas of the ledger tables and the names used in them."""

from __future__ import annotations

from pyspark.sql import types as T

TOPIC = "ledger.commands"
TOPIC_PARTITIONS = 5

# Command names, as in the typed command table.
DEPOSIT, WITHDRAW, GET_BALANCE = "deposit", "withdraw", "get_balance"
# Event names of the ledger journal; "stale" marks a redelivered command that is not applied.
CREDITED, DEBITED, DECLINED, BALANCE, STALE = "credited", "debited", "declined", "balance", "stale"
# Event name of the deposit-only ledger for a withdrawal it cannot take.
REJECTED = "rejected"

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

DECODED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("account_no", T.StringType()),
    T.StructField("command", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("error", T.StringType()),
])

COMMAND_COLUMNS = ["account_no", "topic", "partition", "offset", "ts", "command", "amount"]

JOURNAL_SCHEMA = T.StructType([
    T.StructField("account_no", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("command", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("event", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("seq_no", T.LongType()),
    T.StructField("journal_seq", T.LongType()),
])
JOURNAL_COLUMNS = [f.name for f in JOURNAL_SCHEMA.fields]

STORED_JOURNAL_SCHEMA = T.StructType([
    T.StructField("persistence_id", T.StringType()),
    T.StructField("sequence_nr", T.LongType()),
    T.StructField("account_no", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("source_offset", T.LongType()),
])
STORED_JOURNAL_COLUMNS = [f.name for f in STORED_JOURNAL_SCHEMA.fields]

PERSISTENCE_PREFIX = "ledger-"
