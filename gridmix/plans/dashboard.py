"""Dashboard jobs: figures of one slice and answers to the logged requests.

``WET_SEASON_VIEW`` is the example view used by the single-slice jobs:
years 2016 to 2023, the wet-season months October to March (given as text,
as the month selector sends them) and every source but biomass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.functions.labels import HYDRO, SOLAR, WIND
from gridmix.operators import requests as req
from gridmix.operators import slices
from gridmix.operators.slices import Slice
from gridmix.plans.generation import fact_table
from gridmix.tables import DASHBOARD_REQUESTS, read_table

WET_SEASON_VIEW = Slice(
    2016,
    2023,
    ("1", "2", "3", "10", "11", "12"),
    (HYDRO, WIND, SOLAR, "Termelétrica", "Nuclear"),
)


def sliced_fact(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_filter(fact_table(spark, root), selection)


def slice_filter(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return sliced_fact(spark, root, selection)


def slice_annual(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_annual(sliced_fact(spark, root, selection))


def slice_composition(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_composition(sliced_fact(spark, root, selection))


def slice_mix_trend(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_mix_trend(sliced_fact(spark, root, selection))


def slice_seasonality(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_seasonality(sliced_fact(spark, root, selection))


def slice_latest_totals(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_latest_totals(sliced_fact(spark, root, selection), selection)


def endpoint_growth(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.endpoint_growth(sliced_fact(spark, root, selection), selection)


def total_change(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.total_change(sliced_fact(spark, root, selection), selection)


def leading_source(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.leading_source(sliced_fact(spark, root, selection), selection)


def slice_summary(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.slice_summary(sliced_fact(spark, root, selection), selection)


def dashboard_refresh(spark: SparkSession, root: str, selection: Slice = WET_SEASON_VIEW) -> DataFrame:
    return slices.dashboard_refresh(fact_table(spark, root), selection)


def dashboard_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DASHBOARD_REQUESTS)


def dashboard_request_batch(spark: SparkSession, root: str) -> DataFrame:
    return req.request_figures(fact_table(spark, root), dashboard_requests(spark, root))


def dashboard_request_texts(spark: SparkSession, root: str) -> DataFrame:
    return req.request_texts(fact_table(spark, root), dashboard_requests(spark, root))

