"""Further analyses over the fact and annual tables.

Regional expansion of new renewables, source crossovers, trend projection,
approximate quantiles and plant-level anomaly flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import NEW_RENEWABLES_GROUP
from gridmix.functions.numeric import dbl, dsum, half_even, mean_of


def regional_new_renewables_growth(fact: DataFrame, group: str = NEW_RENEWABLES_GROUP) -> DataFrame:
    """Per subsystem: new-renewables energy in the first and last year of the fact table and the growth.

    ``share_of_growth_pct`` is the subsystem's part of the summed growth of
    all subsystems. The fact table is reduced to years and subsystems once;
    year bounds and the summed growth are windows over those few rows.
    """
    in_group, every = F.col("source_group") == group, Window.partitionBy()
    cells = fact.groupBy("year", "subsystem").agg(
        dsum(F.when(in_group, F.col("gwh"))).alias("_g"), F.count(F.when(in_group, 1)).alias("_n")
    )
    cells = cells.withColumns({"first_year": F.min("year").over(every), "last_year": F.max("year").over(every)})
    zero = F.lit(0).cast("decimal(28,2)")
    per = (
        cells.where((F.col("_n") > 0) & F.col("subsystem").isNotNull() & F.col("year").isNotNull())
        .groupBy("subsystem", "first_year", "last_year")
        .agg(*(F.coalesce(F.sum(F.when(F.col("year") == F.col(y), F.col("_g"))), zero).alias(c) for y, c in (("first_year", "_f"), ("last_year", "_l"))))
    )
    total_growth = F.sum(F.col("_l") - F.col("_f")).over(Window.partitionBy())
    f, l = dbl("_f"), dbl("_l")
    return per.select(
        "subsystem",
        "first_year",
        "last_year",
        f.alias("first_gwh"),
        l.alias("last_gwh"),
        half_even((F.try_divide(l, f) - 1.0) * 100.0, 1).alias("growth_pct"),
        half_even(F.try_divide(l - f, dbl(total_growth)) * 100.0, 1).alias("share_of_growth_pct"),
    )


def source_crossover(annual: DataFrame) -> DataFrame:
    """For each ordered pair of sources, the first year one overtakes the other.

    The annual table is already reduced to one row per year and source, so
    pairing the sources of a year joins a few dozen rows per year; the raw
    data never meets this join. A crossover in year Y: a's energy exceeds
    b's in Y but not in the previous year both have a row.
    """
    per = annual.groupBy("year", "source").agg(dsum("total_gwh").alias("_g"))
    a = per.select("year", F.col("source").alias("source_a"), F.col("_g").alias("_ga"))
    b = per.select("year", F.col("source").alias("source_b"), F.col("_g").alias("_gb"))
    pairs = a.join(b, "year").where(F.col("source_a") != F.col("source_b"))
    ahead = F.col("_ga") > F.col("_gb")
    w = Window.partitionBy("source_a", "source_b").orderBy("year")
    marked = pairs.withColumn("_prev_ahead", F.lag(ahead).over(w))
    crossings = marked.where(ahead & (F.col("_prev_ahead") == F.lit(False)))
    first = crossings.groupBy("source_a", "source_b").agg(
        F.min(F.struct("year", "_ga", "_gb")).alias("_c")
    )
    return first.select(
        "source_a",
        "source_b",
        F.col("_c.year").cast("int").alias("crossover_year"),
        dbl("_c._ga").alias("a_gwh"),
        dbl("_c._gb").alias("b_gwh"),
    )


def source_trend_projection(
    annual: DataFrame, first_year: int = 2025, last_year: int = 2030, min_years: int = 3
) -> DataFrame:
    """Project each source's annual energy from its log-linear least-squares trend.

    Fits ln(total_gwh) = a + b * year over years with positive energy, for
    sources with at least ``min_years`` such years; the fit is a pair of
    built-in regression aggregates per source.
    """
    per = annual.groupBy("year", "source").agg(dbl(dsum("total_gwh")).alias("_g")).where(F.col("_g") > 0)
    x, y = dbl("year"), F.log(F.col("_g"))
    fits = per.groupBy("source").agg(
        F.count(F.lit(1)).alias("_n"), F.regr_slope(y, x).alias("_b"), F.regr_intercept(y, x).alias("_a")
    ).where(F.col("_n") >= min_years)
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year")
    projected = fits.select("source", "_a", "_b", years)
    return projected.select(
        "source",
        F.col("year").cast("int").alias("year"),
        F.exp(F.col("_a") + F.col("_b") * dbl("year")).alias("projected_gwh"),
        ((F.exp(F.col("_b")) - 1.0) * 100.0).alias("annual_growth_pct"),
    )


def approx_monthly_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of plant-month energy per source and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most 1/accuracy of the group's rows) and merges sketches map-side.
    """
    q = F.percentile_approx("gwh", [0.5, 0.9], accuracy)
    stats = fact.where(F.col("month").isNotNull()).groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return stats.select(
        "source", "month", "rows", F.col("_q")[0].alias("p50_gwh"), F.col("_q")[1].alias("p90_gwh")
    )


def plant_generation_anomalies(fact: DataFrame, min_rows: int = 3, threshold: float = 3.0) -> DataFrame:
    """Plant-months far (more than ``threshold`` deviations) from the plant's usual level for that month.

    The baseline is an aggregate per (plant, calendar month), joined back to
    the rows by an equi-join; a very large plant spreads over twelve
    baseline keys and the join's skew handling splits its partitions.
    """
    rows = fact.where(F.col("month").isNotNull())
    base = rows.groupBy("id_usina", "month").agg(
        dsum("gwh").alias("_s"), F.count(F.lit(1)).alias("_n"), F.stddev_samp("gwh").alias("baseline_std")
    ).where(F.col("_n") >= min_rows).select(
        "id_usina", "month", mean_of("_s", "_n").alias("baseline_mean"), "baseline_std"
    )
    joined = rows.join(base, ["id_usina", "month"])
    dev = F.col("gwh") - F.col("baseline_mean")
    return joined.where((F.col("baseline_std") > 0) & (F.abs(dev) > threshold * F.col("baseline_std"))).select(
        "id_usina",
        "period",
        "source",
        "gwh",
        "baseline_mean",
        "baseline_std",
        (dev / F.col("baseline_std")).alias("z_score"),
    )
