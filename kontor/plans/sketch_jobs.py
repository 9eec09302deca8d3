"""Approximate monitoring jobs over the command log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kontor.operators import sketches
from kontor.plans.common import commands


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_accounts(commands(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(commands(spark, data_dir))


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_accounts(commands(spark, data_dir))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_active_accounts(commands(spark, data_dir))
