"""Audits of the raw command log: copies, bad records, keys, offsets and lateness.

These read the records as consumed. A log has few partitions and one of them
may hold a large share of all records, so per-partition scans (gaps,
lateness) work on offset ranges and carry only one row per range across
range boundaries. Records equal in (topic, partition, offset) are whole
copies, so ``distinct`` over the columns a report needs removes them with a
hash aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.keys import MICROS_PER_SECOND, routed_partition
from kontor.operators.codec import with_decoded
from kontor.schemas import BALANCE, CREDITED, DEBITED, DECLINED, DEPOSIT, GET_BALANCE, WITHDRAW

REC_KEY = ["topic", "partition", "offset"]
NON_FINITE = "non_finite_amount"


def dedupe_command_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its key, value, timestamp and number of copies."""
    return records.groupBy(*REC_KEY).agg(
        F.first("key").alias("key"), F.first("value").alias("value"),
        F.first("timestamp").alias("timestamp"), F.count("*").alias("n_copies"))


def quarantine_reason() -> F.Column:
    """The reason a decoded record cannot be applied, or null."""
    amt = F.col("amount")
    non_finite = amt.isNotNull() & (F.isnan(amt) | (F.abs(amt) == float("inf")))
    return F.when(F.col("error").isNotNull(), F.col("error")).when(non_finite, F.lit(NON_FINITE))


def quarantine_bad_records(records: DataFrame) -> DataFrame:
    """Every distinct record the ledger cannot apply, with the reason and its raw bytes."""
    distinct = records.select(*REC_KEY, "timestamp", "value").distinct()
    bad = with_decoded(distinct).withColumn("reason", quarantine_reason())
    return bad.where(F.col("reason").isNotNull()).select(*REC_KEY, "timestamp", "value", "reason")


def _loose(text: F.Column) -> F.Column:
    """Text with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def key_mismatch_audit(records: DataFrame) -> DataFrame:
    """Decodable records whose key is missing or differs from the account inside the value."""
    distinct = records.select(*REC_KEY, "key", "value").distinct()
    dec = with_decoded(distinct).where(F.col("error").isNull())
    key, acc = F.col("key"), F.col("account_no")
    kind = (F.when(key.isNull(), F.lit("null_key"))
            .when(_loose(key) == _loose(acc), F.lit("near"))
            .otherwise(F.lit("different")))
    return (dec.where(key.isNull() | (key != acc))
            .select(*REC_KEY, "key", "account_no", kind.alias("kind"),
                    routed_partition(acc).alias("routed_partition")))


def partition_progress(records: DataFrame) -> DataFrame:
    """Per topic partition: records (copies included), distinct offsets, offset range, last time.

    Offsets are first counted per (topic, partition, offset), a shuffle that
    spreads evenly; only one partial row per offset then meets at its topic
    partition, so a busy partition is never counted distinct in one task.
    """
    per_offset = records.groupBy(*REC_KEY).agg(F.count("*").alias("n"),
                                               F.max("timestamp").alias("ts"))
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("n").alias("n_records"), F.count("*").alias("n_distinct"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.max("ts").alias("last_ts"))


def _bucketed(df: DataFrame, bucket_size: int) -> DataFrame:
    return df.withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_size)))


def offset_gap_report(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Ranges of missing offsets between consecutive offsets of each topic partition.

    Offsets are cut into ranges of ``bucket_size``: gaps inside a range come
    from a window over that range only, gaps across ranges from each range's
    lowest and highest offset. A topic partition can hold a large share of the
    log; no task ever sees more than one range of it.
    """
    offsets = _bucketed(records.select(*REC_KEY).distinct(), bucket_size)
    inner_w = Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
    inner = (offsets.withColumn("next", F.lead("offset").over(inner_w))
             .select("topic", "partition", "offset", "next"))
    ends = offsets.groupBy("topic", "partition", "_bucket").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    cross_w = Window.partitionBy("topic", "partition").orderBy("_bucket")
    cross = (ends.withColumn("next", F.lead("lo").over(cross_w))
             .select("topic", "partition", F.col("hi").alias("offset"), "next"))
    pairs = inner.where(F.col("next").isNotNull()).unionByName(cross.where(F.col("next").isNotNull()))
    return (pairs.where(F.col("next") > F.col("offset") + 1)
            .select("topic", "partition", (F.col("offset") + 1).alias("first_missing"),
                    (F.col("next") - 1).alias("last_missing"),
                    (F.col("next") - F.col("offset") - 1).alias("n_missing")))


def late_record_report(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Records older than a record at a smaller offset of the same partition, and by how much.

    The high-water timestamp is a running max. It is computed inside offset
    ranges and seeded with the max of all earlier ranges of the partition (a
    window over one row per range), which is exact because max is associative.
    """
    distinct = _bucketed(records.select(*REC_KEY, "timestamp").distinct(), bucket_size)
    per_bucket = distinct.groupBy("topic", "partition", "_bucket").agg(F.max("timestamp").alias("bmax"))
    carry_w = (Window.partitionBy("topic", "partition").orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.withColumn("carry", F.max("bmax").over(carry_w)).drop("bmax")
    w = (Window.partitionBy("topic", "partition", "_bucket").orderBy("offset")
         .rowsBetween(Window.unboundedPreceding, -1))
    local = distinct.withColumn("local_high", F.max("timestamp").over(w))
    high = local.join(carry, ["topic", "partition", "_bucket"]).withColumn(
        "high", F.greatest("local_high", "carry"))
    late = high.where(F.col("timestamp") < F.col("high"))
    return late.select(*REC_KEY, "timestamp", (
        (F.unix_micros("high") - F.unix_micros("timestamp")) / F.lit(float(MICROS_PER_SECOND)))
        .alias("lateness_seconds"))


def route_commands(records: DataFrame, n: int = 5) -> DataFrame:
    """Keyed records with the partition a keyed producer would pick, and whether it matches."""
    routed = records.where(F.col("key").isNotNull()).select(
        "key", "partition", "offset", routed_partition(F.col("key"), n).alias("partition_routed"))
    return routed.withColumn("matches", F.col("partition_routed") == F.col("partition"))


def partition_routing_audit(records: DataFrame, n: int = 5) -> DataFrame:
    """Per topic partition over distinct records: keyed, unkeyed and misplaced counts."""
    key = F.col("key")
    routed = records.select(*REC_KEY, "key").distinct().select(
        "topic", "partition", key.isNotNull().alias("_keyed"),
        F.when(key.isNotNull(), routed_partition(key, n)).alias("_routed"))
    keyed = F.col("_keyed")
    return routed.groupBy("topic", "partition").agg(
        F.count_if(keyed).alias("n_keyed"),
        F.count_if(~keyed).alias("n_unkeyed"),
        F.count_if(keyed & (F.col("_routed") != F.col("partition"))).alias("n_misplaced"))


def reconcile_journal(commands: DataFrame, events: DataFrame) -> DataFrame:
    """Log positions where valid commands and the events of a live run don't match one to one.

    ``status`` is the first that applies: ``unexpected`` (no valid command), ``missing`` (no event), ``repeated``
    (several events) or ``different`` (other account, amount or kind). ``booked`` is what the position's events
    added to balances. Both sides shuffle once, on the position; only a position's own events are gathered.
    """
    ev, amount = F.col("event"), F.coalesce("amount", F.lit(0.0))
    booked = F.when(ev == CREDITED, amount).when(ev == DEBITED, -amount).otherwise(F.lit(0.0))
    source = [F.col(f"source_{c}").alias(c) for c in REC_KEY]
    journaled = (events.select(*source, F.struct(
        "event_no", booked.alias("booked"), F.col("account_no").alias("account"), "event", "amount").alias("e"))
        .groupBy(*REC_KEY).agg(F.array_sort(F.collect_list("e")).alias("es")))
    valid = commands.select(*REC_KEY, "account_no", "command", "amount").distinct().withColumn("_valid", F.lit(True))
    first = F.col("es")[0]
    fits = (((F.col("command") == DEPOSIT) & (first["event"] == CREDITED))
            | ((F.col("command") == WITHDRAW) & first["event"].isin(DEBITED, DECLINED))
            | ((F.col("command") == GET_BALANCE) & (first["event"] == BALANCE)))
    same = fits & first["account"].eqNullSafe(F.col("account_no")) & first["amount"].eqNullSafe(F.col("amount"))
    status = (F.when(F.col("_valid").isNull(), "unexpected").when(F.col("es").isNull(), "missing")
              .when(F.size("es") > 1, "repeated").when(~same, "different"))
    return (valid.join(journaled, REC_KEY, "full").withColumn("status", status).where("status is not null")
            .select(*REC_KEY, "status", "account_no", "command", "amount",
                    F.when(F.col("es").isNull(), 0).otherwise(F.size("es")).cast("long").alias("n_events"),
                    F.aggregate(F.coalesce("es.booked", F.array().cast("array<double>")), F.lit(0.0), lambda a, x: a + x).alias("booked")))
