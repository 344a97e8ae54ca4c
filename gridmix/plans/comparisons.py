"""Jobs that mend the monthly table and compare years, plants and seasons fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.operators import comparisons, repair
from gridmix.operators.marts import calendar_grid
from gridmix.operators.register import latest_snapshot
from gridmix.plans.assets import register_table
from gridmix.plans.feed import feed_dedup_latest
from gridmix.plans.generation import fact_table, raw_monthly


def monthly_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair.monthly_repair(raw_monthly(spark, root), latest_snapshot(register_table(spark, root)))


def monthly_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    return repair.monthly_gap_fill(fact_table(spark, root))


def like_for_like_growth(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.like_for_like_growth(fact_table(spark, root))


def plant_performance(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.plant_performance(feed_dedup_latest(spark, root), latest_snapshot(register_table(spark, root)))


def seasonal_complementarity(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.seasonal_complementarity(calendar_grid(fact_table(spark, root)))
