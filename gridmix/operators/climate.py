"""Relating generation to climate measurements of each subsystem."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import HYDRO, THERMAL
from gridmix.functions.numeric import dbl, dsum, exact, growth_pct

LAG_MONTHS = 12
MEASURE_SCALE = 6


def _measured(c: str, most: float = float("inf")) -> Column:
    """A measurement, or NULL where it is missing, not a number, infinite, negative or above ``most``."""
    v = F.col(c)
    return F.when((v >= 0) & (v <= most) & (v < float("inf")), exact(v, MEASURE_SCALE))


def _month(c: str = "period") -> Column:
    return F.trunc(c, "month")


def monthly_climate(climate: DataFrame) -> DataFrame:
    """Mean rainfall and reservoir level per subsystem and month; exact repeated rows count once."""
    valid = climate.where("period is not null and subsystem is not null").distinct()
    return valid.groupBy("subsystem", _month().alias("period")).agg(
        F.avg(_measured("rainfall_mm")).alias("rain"), F.avg(_measured("reservoir_pct", 100.0)).alias("level")
    )


def hydro_climate_correlation(fact: DataFrame, climate: DataFrame, lag_months: int = LAG_MONTHS) -> DataFrame:
    """How monthly hydro energy goes with the rain and reservoir levels of up to ``lag_months`` months earlier.

    Both sides are reduced to one row per subsystem and month before they
    are paired.
    """
    hydro = (
        fact.where((F.col("source") == HYDRO) & F.col("period").isNotNull() & F.col("subsystem").isNotNull())
        .groupBy("subsystem", _month().alias("month"))
        .agg(dbl(dsum("gwh")).alias("hydro"))
    )
    lagged = hydro.withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(lag_months)))).withColumn(
        "period", F.add_months("month", -F.col("lag_months"))
    )
    pairs = lagged.join(monthly_climate(climate), ["subsystem", "period"], "left")
    figures = []
    for name in ("rain", "level"):
        x, y = F.when(F.col(name).isNotNull(), F.col("hydro")), dbl(name)
        varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        figures += [F.count(name).alias(f"{name}_pairs"), F.when(varied, correlation).alias(f"{name}_corr")]
    return pairs.groupBy("subsystem", "lag_months").agg(*figures)


def drought_thermal_response(fact: DataFrame, climate: DataFrame) -> DataFrame:
    """Yearly rain, hydro and thermal energy per subsystem, and how far each lies from its usual level.

    Only years with rain measured in all twelve months and with generation
    are compared. Rank 1 is the driest year.
    """
    rain = (
        monthly_climate(climate)
        .where("rain is not null")
        .groupBy("subsystem", F.year("period").alias("year"))
        .agg(F.count("*").alias("months"), F.sum("rain").alias("rain_mm"))
        .where("months = 12")
    )
    energy = (
        fact.where("subsystem is not null and year is not null")
        .groupBy("subsystem", "year")
        .agg(
            *(
                F.coalesce(F.sum(F.when(F.col("source") == source, exact("gwh"))), F.lit(0)).alias(name)
                for source, name in ((HYDRO, "hydro_gwh"), (THERMAL, "thermal_gwh"))
            )
        )
    )
    years = Window.partitionBy("subsystem")
    return rain.join(energy, ["subsystem", "year"]).select(
        "subsystem",
        "year",
        *(dbl(c).alias(c) for c in ("rain_mm", "hydro_gwh", "thermal_gwh")),
        *(
            growth_pct(c, F.avg(dbl(c)).over(years)).alias(name)
            for c, name in (("rain_mm", "rain_dev_pct"), ("hydro_gwh", "hydro_dev_pct"), ("thermal_gwh", "thermal_dev_pct"))
        ),
        F.rank().over(years.orderBy("rain_mm")).alias("dryness_rank"),
    )
