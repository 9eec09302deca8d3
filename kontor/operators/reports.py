"""Business reports over the ledger journal and the decoded command log.

All of these are grouped aggregations with map-side partial aggregation:
the shuffle carries one partial row per group and task, not the events.
Day and hour buckets are computed from epoch microseconds, so they are UTC
whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.functions.keys import utc_day, utc_hour
from kontor.schemas import CREDITED, DEBITED, DECLINED, GET_BALANCE

def _ev() -> F.Column:
    return F.col("event")


def ledger_invariant_check(journal: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per account: final balance against credits minus debits, and negative balances."""
    amt = F.col("amount")
    agg = journal.groupBy("account_no").agg(
        F.max_by("balance", "journal_seq").alias("balance"),
        (F.coalesce(F.sum(F.when(_ev() == CREDITED, amt)), F.lit(0.0))
         - F.coalesce(F.sum(F.when(_ev() == DEBITED, amt)), F.lit(0.0))).alias("net_flow"),
        F.count_if(F.col("balance") < 0).alias("n_negative"),
        F.coalesce(F.bool_or(_ev().isin(CREDITED, DEBITED) & (amt < 0)), F.lit(False)).alias("has_negative_amount"))
    ok = (F.abs(F.col("balance") - F.col("net_flow"))
          <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("balance"))))
    return agg.withColumn("consistent", ok & ((F.col("n_negative") == 0) | F.col("has_negative_amount")))


def daily_account_turnover(journal: DataFrame) -> DataFrame:
    """Per account and UTC day: money credited and debited, declines and events."""
    amt = F.col("amount")
    return journal.groupBy("account_no", utc_day(F.col("ts")).alias("day")).agg(
        F.coalesce(F.sum(F.when(_ev() == CREDITED, amt)), F.lit(0.0)).alias("credited"),
        F.coalesce(F.sum(F.when(_ev() == DEBITED, amt)), F.lit(0.0)).alias("debited"),
        F.count_if(_ev() == DECLINED).alias("n_declined"),
        F.count("*").alias("n_events"))


def balance_as_of(journal: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each account's balance from its last event (account order) with ts before ``as_of``."""
    cut = F.lit(as_of).cast("timestamp")
    last = F.col("journal_seq")
    return journal.where(F.col("ts") < cut).groupBy("account_no").agg(
        F.max_by("balance", last).alias("balance"), F.max_by("seq_no", last).alias("seq_no"),
        F.max_by("offset", last).alias("last_offset"))


def daily_closing_balances(journal: DataFrame) -> DataFrame:
    """Per account and UTC day with events: the balance after that day's last event."""
    return journal.groupBy("account_no", utc_day(F.col("ts")).alias("day")).agg(
        F.max_by("balance", "journal_seq").alias("closing_balance"),
        F.count("*").alias("n_events"))


def top_accounts_by_volume(journal: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` accounts by money moved (|amount| of credits and debits).

    The ranking window has no partition key, but it runs over one row per
    account after a partial aggregation and Spark plans it as a top-k
    (``WindowGroupLimit``), so each task forwards only its own best rows.
    """
    per = journal.groupBy("account_no").agg(
        F.coalesce(F.sum(F.when(_ev().isin(CREDITED, DEBITED), F.abs(F.col("amount")))), F.lit(0.0)).alias("volume"),
        F.count_if(_ev().isin(CREDITED, DEBITED, DECLINED)).alias("n_transactions"))
    w = Window.orderBy(F.col("volume").desc(), F.col("account_no").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "account_no", "volume", "n_transactions"))


def decline_rate_by_hour(journal: DataFrame) -> DataFrame:
    """Per UTC hour with withdrawals: how many there were and the share declined."""
    agg = (journal.where(_ev().isin(DEBITED, DECLINED))
           .groupBy(utc_hour(F.col("ts")).alias("hour"))
           .agg(F.count("*").alias("n_withdrawals"), F.count_if(_ev() == DECLINED).alias("n_declined")))
    return agg.withColumn("decline_rate", F.col("n_declined") / F.col("n_withdrawals"))


def declined_withdrawals_report(journal: DataFrame) -> DataFrame:
    """Every declined withdrawal with the balance it met and the shortfall."""
    return journal.where(_ev() == DECLINED).select(
        "account_no", "partition", "offset", "ts", "amount", "balance",
        (F.col("amount") - F.col("balance")).alias("shortfall"))


def distinct_commands(commands: DataFrame, *cols: str) -> DataFrame:
    """Commands with redelivered copies (same topic, partition, offset) counted once.

    Copies are identical in every column, so a plain ``distinct`` over the
    record key and the columns a report needs removes them; unlike a keyed
    dedupe it needs no string aggregation buffers and runs as a hash
    aggregation, and only the needed columns are shuffled.
    """
    if cols:
        keep = ["topic", "partition", "offset"] + [c for c in cols if c not in ("topic", "partition", "offset")]
        commands = commands.select(*keep)
    return commands.distinct()


def hourly_command_volume(commands: DataFrame) -> DataFrame:
    """Per UTC hour of producer time and command: count and money asked for."""
    return distinct_commands(commands, "ts", "command", "amount").groupBy(
        utc_hour(F.col("ts")).alias("hour"), "command").agg(
        F.count("*").alias("n"),
        F.coalesce(F.sum(F.when(F.col("command") != GET_BALANCE, F.col("amount"))), F.lit(0.0)).alias("amount_sum"))


def hot_account_report(commands: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Accounts holding at least ``min_share`` of all commands, with the partitions they sit in.

    Counting runs as a partial aggregation per (account, partition); the total
    is a scalar subquery over the same per-account counts, whose exchanges the
    main query shares, so the log is decoded once.
    """
    d = distinct_commands(commands, "account_no")
    per = d.groupBy("account_no", "partition").agg(F.count("*").alias("n"))
    acc = per.groupBy("account_no").agg(F.sum("n").alias("n_commands"),
                                        F.count("*").alias("n_partitions"))
    total = acc.agg(F.sum("n_commands")).scalar()
    return (acc.withColumn("share", F.col("n_commands") / total)
            .where(F.col("share") >= min_share)
            .select("account_no", F.col("n_commands").cast("long"), "share",
                    F.col("n_partitions").cast("long")))


def split_accounts(journal: DataFrame) -> DataFrame:
    """Accounts of a customer beside the main one, with the balance to move to it.

    Accounts are one customer's if they differ only in outer spaces and the case of A to Z. The main account
    has the most events; of equal ones it is the smallest. Accounts of spaces only belong to nobody.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    accounts = journal.groupBy("account_no").agg(
        F.max_by("balance", "journal_seq").alias("balance"), F.count("*").alias("n_events"),
        F.count_if(F.col("event") == DECLINED).alias("n_declined")).withColumn(
        "_customer", F.translate(F.trim("account_no"), upper, lower)).where("_customer != ''")
    main = accounts.groupBy("_customer").agg(F.min(F.struct(-F.col("n_events"), "account_no")).alias("_main"), F.count("*").alias("_n"))
    return (accounts.join(main.where("_n > 1").select("_customer", F.col("_main.account_no").alias("main_account_no")), "_customer")
            .where("account_no != main_account_no")
            .select("account_no", "main_account_no", "balance", "n_events", "n_declined"))
