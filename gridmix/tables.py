"""Reading the input tables of a table directory (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

GENERATION_FEED = "generation_feed"
MONTHLY_GENERATION = "monthly_generation"
PLANT_REGISTER = "plant_register"
LOAD_FEED = "load_feed"
DASHBOARD_REQUESTS = "dashboard_requests"
CLIMATE_MONTHLY = "climate_monthly"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
