"""What a run's own events tell about it: where to restart, what to correct, which decisions cannot be right.

A run journal holds one row per event (``event_no``, ``account_no``, ``event``, ``amount``) with the log position
that caused it (``source_topic``, ``source_partition``, ``source_offset``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.scan import dealt
from kontor.schemas import CREDITED, DEBITED, DECLINED, DEPOSIT, WITHDRAW

POSITION = ["topic", "partition", "offset"]


def _finite(amount: Column) -> Column:
    """The amount if it is a finite number, else null."""
    return F.when(~F.isnan(amount) & (F.abs(amount) < float("inf")), amount)


def _booked() -> Column:
    """What an event adds to its account's balance."""
    amount, event = F.coalesce(_finite(F.col("amount")), F.lit(0.0)), F.col("event")
    return F.when(event == CREDITED, amount).when(event == DEBITED, -amount).otherwise(F.lit(0.0))


def _positions(events: DataFrame) -> list[Column]:
    return [F.col(f"source_{c}").alias(c) for c in POSITION]


def restart_offsets(records: DataFrame, commands: DataFrame, events: DataFrame) -> DataFrame:
    """Per topic partition, the offset from which a crashed consumer must read again so that nothing is lost.

    That is the first valid command without an event, or the end of the log. ``n_lost`` counts the commands
    without an event, ``n_again`` the later ones that have one and must be skipped when read again.
    """
    places = (commands.select(*POSITION, F.lit(True).alias("_valid"), F.lit(False).alias("_done"))
              .unionAll(events.select(*_positions(events), F.lit(False), F.lit(True))))
    marked = (dealt(places, records.count() + events.count(), *POSITION).groupBy(*POSITION)
              .agg(F.max("_valid").alias("_valid"), F.max("_done").alias("_done")).where("_valid"))
    lost = marked.where(~F.col("_done")).groupBy("topic", "partition").agg(
        F.min("offset").alias("_first_lost"), F.count("*").alias("n_lost"))
    # one row per partition of the topic
    again = (marked.where("_done").join(F.broadcast(lost), ["topic", "partition"]).where("offset >= _first_lost")
             .groupBy("topic", "partition").agg(F.count("*").alias("n_again")))
    ends = records.groupBy("topic", "partition").agg(F.max("offset").alias("_end"))
    return (ends.join(lost, ["topic", "partition"], "left").join(again, ["topic", "partition"], "left").select(
        "topic", "partition", F.coalesce("_first_lost", F.col("_end") + 1).alias("next_offset"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lost", "n_again")]))


def run_corrections(commands: DataFrame, events: DataFrame) -> DataFrame:
    """Money to book to each account because a command was lost, applied twice or journaled wrongly.

    ``due`` is what a log position should have booked: a deposit's amount, or minus a withdrawal's if the run
    paid it out. ``booked`` is what the account's events at the position added, in the order of ``event_no``.
    """
    placed = events.select(*_positions(events), "account_no", "event", F.struct("event_no", _booked().alias("booked")).alias("e"))
    booked = placed.groupBy(*POSITION, "account_no").agg(F.array_sort(F.collect_list("e")).alias("es")).select(
        *POSITION, "account_no", F.aggregate("es.booked", F.lit(0.0), lambda total, x: total + x).alias("booked"))
    paid = placed.where(F.col("event") == DEBITED).select(*POSITION).distinct().withColumn("_paid", F.lit(True))
    command = F.col("command")
    due = (commands.select(*POSITION, "account_no", "command", "amount").distinct().join(paid, POSITION, "left").select(
        *POSITION, "account_no", F.when(command == DEPOSIT, F.col("amount"))
        .when((command == WITHDRAW) & F.col("_paid"), -F.col("amount")).otherwise(F.lit(0.0)).alias("due")))
    both = due.join(booked, [*POSITION, "account_no"], "full").select(
        *POSITION, "account_no", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("due", "booked")])
    return both.where("due != booked").withColumn("correction", F.col("due") - F.col("booked"))


def unexplained_decisions(events: DataFrame) -> DataFrame:
    """Which opening balances explain an account's paid and declined withdrawals, and where none does any more.

    With ``net`` the money booked before an event, a paid withdrawal needs an opening balance of at least
    ``amount - net``, a declined one less than that. ``lowest`` is the largest such need of paid ones,
    ``highest`` the smallest of declined ones, and ``first_conflict`` the first event at which they cross.
    """
    order = Window.partitionBy("account_no").orderBy("event_no")
    before, so_far = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, 0)
    event = F.col("event")
    net = F.coalesce(F.sum(_booked()).over(before), F.lit(0.0))
    needs = events.select("account_no", "event_no", "event", (_finite(F.col("amount")) - net).alias("_need"))
    crossed = needs.select(
        "*", F.max(F.when(event == DEBITED, F.col("_need"))).over(so_far).alias("_lowest"),
        F.min(F.when(event == DECLINED, F.col("_need"))).over(so_far).alias("_highest"))
    return crossed.groupBy("account_no").agg(
        F.count_if(event.isin(DEBITED, DECLINED)).alias("n_withdrawals"), F.max("_lowest").alias("lowest"),
        F.min("_highest").alias("highest"), F.min(F.when(F.col("_lowest") >= F.col("_highest"), F.col("event_no"))).alias("first_conflict")
    ).where("n_withdrawals > 0")
