"""Jobs for account lifetimes and alert delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import alerts as al
from kontor.operators.hot_accounts import hot_accounts
from kontor.plans.common import commands, output_dir, table
from kontor.sources.tables import read_command_records

LIFETIME_SECONDS = 60


def activation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live windows of every account; accounts with a large share of the log are split at their silences."""
    hot = hot_accounts(read_command_records(spark, data_dir))
    return al.activation_windows(commands(spark, data_dir), LIFETIME_SECONDS, hot=hot)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = activation_windows(spark, data_dir)
    return al.fan_out_alerts(table(spark, data_dir, "alerts"), windows, LIFETIME_SECONDS)


def fan_out_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert deliveries to live accounts, written to a deliveries table."""
    out = output_dir(spark, "fan_out_alerts")
    al.write_deliveries(deliveries(spark, data_dir), f"{out}/deliveries")
    return spark.read.parquet(f"{out}/deliveries")


def alert_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alert_delivery_counts(table(spark, data_dir, "alerts"), deliveries(spark, data_dir))


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.dedupe_alerts(table(spark, data_dir, "alerts"))
