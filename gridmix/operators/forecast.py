"""Forecasts of monthly energy, tested on the last year before they are made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["source", "subsystem"]


def _latest(known: Column) -> Column:
    """The latest known energy of the calendar month."""
    return F.max(F.when(known, F.struct("period", "gwh")))["gwh"]


def _learned(known: Column, target_year: Column) -> Column:
    """Halfway between the calendar month's latest value and its trend over the years; never below zero."""
    value, year = F.when(known, F.col("gwh")), F.year("period")
    trend = F.regr_slope(value, year) * target_year + F.regr_intercept(value, year)
    return F.when(F.count(value) > 0, F.greatest((F.coalesce(trend, F.avg(value)) + _latest(known)) / 2, F.lit(0.0)))


def monthly_forecast(grid: DataFrame) -> DataFrame:
    """Energy of each series in the twelve months after the calendar grid ends.

    Each calendar month is forecast from its own history. The same method
    first forecasts the grid's last twelve months from earlier ones; a series
    in which it does worse there than repeating the latest known value gets
    the repeated value. A calendar month that was never observed gets the
    mean of the series' other months, or zero.
    """
    last = F.max("period").over(Window.partitionBy(*SERIES))
    ahead = F.when(F.col("period") == F.col("last"), F.expr("sequence(last, add_months(last, 12), interval 1 month)"))
    months = grid.select(*SERIES, "period", "gwh", last.alias("last")).withColumn("at", F.explode(F.coalesce(ahead, F.array("period"))))
    months = months.select(*SERIES, F.col("at").alias("period"), F.when(F.col("at") <= F.col("last"), F.col("gwh")).alias("gwh"), "last")
    observed, tested = F.col("gwh").isNotNull(), F.col("period") > F.add_months("last", -12)
    next_year = F.max(F.year("period"))
    cells = months.groupBy(*SERIES, F.month("period").alias("month")).agg(
        F.max("period").alias("period"),
        F.max(F.when(tested, F.col("gwh"))).alias("actual"),
        _latest(observed & ~tested).alias("naive_then"),
        _learned(observed & ~tested, next_year - 1).alias("learned_then"),
        _latest(observed).alias("naive"),
        _learned(observed, next_year).alias("learned"),
    )
    series = Window.partitionBy(*SERIES)
    missed, naive_missed = (F.abs(F.col("actual") - F.col(c)) for c in ("learned_then", "naive_then"))
    scored = cells.withColumns(
        {
            "learned_mae": F.avg(missed).over(series),
            "naive_mae": F.avg(naive_missed).over(series),
            "tested_months": F.count(naive_missed).over(series),
        }
    )
    chosen = F.when(F.col("learned_mae") > F.col("naive_mae"), F.col("naive")).otherwise(F.col("learned"))
    return scored.select(
        *SERIES,
        "period",
        F.coalesce(chosen, F.avg("learned").over(series), F.lit(0.0)).alias("forecast_gwh"),
        F.least("learned_mae", "naive_mae").alias("model_mae"),
        "naive_mae",
        "tested_months",
    )
