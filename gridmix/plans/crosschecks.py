"""Jobs that hold the tables against each other, against climate and against the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.operators import climate, crosschecks, forecast, load
from gridmix.operators.feed import plant_monthly_generation
from gridmix.operators.marts import calendar_grid
from gridmix.operators.register import latest_snapshot
from gridmix.operators.register import register_history as history_of
from gridmix.plans.assets import daily_load, register_table
from gridmix.plans.feed import feed_dedup_latest
from gridmix.plans.generation import fact_table
from gridmix.tables import CLIMATE_MONTHLY, read_table


def hydro_climate_correlation(spark: SparkSession, root: str) -> DataFrame:
    return climate.hydro_climate_correlation(fact_table(spark, root), read_table(spark, root, CLIMATE_MONTHLY))


def drought_thermal_response(spark: SparkSession, root: str) -> DataFrame:
    return climate.drought_thermal_response(fact_table(spark, root), read_table(spark, root, CLIMATE_MONTHLY))


def load_schedule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return load.schedule_accuracy(daily_load(spark, root))


def hourly_profile_by_source(spark: SparkSession, root: str) -> DataFrame:
    return crosschecks.hourly_profile(feed_dedup_latest(spark, root))


def monthly_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return crosschecks.monthly_reconciliation(fact_table(spark, root), plant_monthly_generation(feed_dedup_latest(spark, root)))


def plant_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    register = register_table(spark, root)
    return crosschecks.plant_consistency(feed_dedup_latest(spark, root), history_of(register), latest_snapshot(register))


def monthly_generation_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_forecast(calendar_grid(fact_table(spark, root)))
