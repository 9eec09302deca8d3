"""Cheap, mergeable summaries of the command log.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both aggregate
partially in every task and merge small sketches, so their cost does not
depend on how skewed the accounts are. Heavy hitters are counted exactly with
a partial aggregation, which is one pass over the data as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.functions.keys import utc_day
from kontor.operators.reports import distinct_commands
from kontor.schemas import DEPOSIT, WITHDRAW


def approx_distinct_accounts(commands: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic partition: estimated distinct accounts and the exact number of commands."""
    return distinct_commands(commands, "account_no").groupBy("topic", "partition").agg(
        F.approx_count_distinct("account_no", rsd).alias("est_accounts"),
        F.count("*").alias("n_commands"))


def approx_daily_active_accounts(commands: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC day: estimated distinct active accounts and the exact number of commands."""
    return distinct_commands(commands, "account_no", "ts").groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("account_no", rsd).alias("est_active"),
        F.count("*").alias("n_commands"))


def approx_amount_quantiles(commands: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of deposit and withdrawal amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = (distinct_commands(commands, "command", "amount").where(F.col("command").isin(DEPOSIT, WITHDRAW))
           .groupBy("command").agg(F.count("*").alias("n"), q.alias("q")))
    return agg.select("command", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_hitter_accounts(commands: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts sending at least ``share`` of all commands, with their command counts."""
    counts = distinct_commands(commands, "account_no").groupBy("account_no").agg(F.count("*").alias("est_commands"))
    total = counts.agg(F.sum("est_commands")).scalar()
    return counts.where(F.col("est_commands") >= F.lit(share) * total)
