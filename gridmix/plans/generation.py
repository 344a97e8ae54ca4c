"""Jobs over the monthly generation table: the fact table, its marts and reports.

Each job takes a session and the directory holding the input tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmix.operators import analysis, marts, prepare, reports
from gridmix.session import work_dir
from gridmix.tables import MONTHLY_GENERATION, read_table


def raw_monthly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, MONTHLY_GENERATION)


def fact_table(spark: SparkSession, root: str) -> DataFrame:
    return prepare.clean_and_enrich(raw_monthly(spark, root))


def annual_table(spark: SparkSession, root: str) -> DataFrame:
    return marts.annual_by_source(fact_table(spark, root))


def drop_invalid(spark: SparkSession, root: str) -> DataFrame:
    return prepare.drop_invalid(raw_monthly(spark, root))


def calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    return prepare.calendar_columns(raw_monthly(spark, root))


def classify_source(spark: SparkSession, root: str) -> DataFrame:
    return prepare.classify_source(raw_monthly(spark, root))


def power_to_energy(spark: SparkSession, root: str) -> DataFrame:
    return prepare.power_to_energy(raw_monthly(spark, root))


def clean_and_enrich(spark: SparkSession, root: str) -> DataFrame:
    return fact_table(spark, root)


def clean_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    return prepare.clean_drop_counts(raw_monthly(spark, root))


def annual_by_source(spark: SparkSession, root: str) -> DataFrame:
    return annual_table(spark, root)


def renewable_mix(spark: SparkSession, root: str) -> DataFrame:
    return marts.renewable_mix(fact_table(spark, root))


def monthly_yoy(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_yoy(fact_table(spark, root))


def monthly_share(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_share(fact_table(spark, root))


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_period(fact_table(spark, root))


def calendar_grid(spark: SparkSession, root: str) -> DataFrame:
    return marts.calendar_grid(fact_table(spark, root))


def month_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return marts.month_gap_report(marts.calendar_grid(fact_table(spark, root)))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    return marts.filter_domains(fact_table(spark, root))


def slice_cube(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Write the cube as a Parquet table partitioned by year and read it back."""
    out_path = out_path or work_dir(spark, "slice_cube")
    marts.slice_cube(fact_table(spark, root)).write.mode("overwrite").partitionBy("year").parquet(out_path)
    cube = spark.read.parquet(out_path)
    return cube.select(cube["year"].cast("int").alias("year"), "month", "source", "source_type", "is_renewable", "gwh", "rows")


def subsystem_annual_share(spark: SparkSession, root: str) -> DataFrame:
    return marts.subsystem_annual_share(fact_table(spark, root))


def semester_totals(spark: SparkSession, root: str) -> DataFrame:
    return marts.semester_totals(fact_table(spark, root))


def monthly_renewable_share(spark: SparkSession, root: str) -> DataFrame:
    return marts.monthly_renewable_share(fact_table(spark, root))


def source_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.source_share(annual_table(spark, root))


def renewable_split(spark: SparkSession, root: str) -> DataFrame:
    return reports.renewable_split(annual_table(spark, root))


def annual_yoy(spark: SparkSession, root: str) -> DataFrame:
    return reports.annual_yoy(annual_table(spark, root))


def subset_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.subset_share(annual_table(spark, root))


def latest_ranking(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_ranking(annual_table(spark, root))


def bucket_sources(spark: SparkSession, root: str) -> DataFrame:
    return reports.bucket_sources(annual_table(spark, root))


def category_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_ratio(annual_table(spark, root))


def seasonality_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonality_stats(fact_table(spark, root))


def regional_new_renewables_growth(spark: SparkSession, root: str) -> DataFrame:
    return analysis.regional_new_renewables_growth(fact_table(spark, root))


def source_crossover(spark: SparkSession, root: str) -> DataFrame:
    return analysis.source_crossover(annual_table(spark, root))


def source_trend_projection(spark: SparkSession, root: str) -> DataFrame:
    return analysis.source_trend_projection(annual_table(spark, root))


def approx_monthly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_monthly_quantiles(fact_table(spark, root))


def plant_generation_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analysis.plant_generation_anomalies(fact_table(spark, root))
