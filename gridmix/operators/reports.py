"""The seven reports over the annual and fact tables, rounded as SQL rounds.

Each report reads ``annual`` (year x source, already aggregated) except the
seasonality report, which reads ``fact``. Roundings are half away from zero
and divide in SQL order (``x * 100 / total``). Every function also sorts its
output in the report's order; the sort runs on a handful of aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import (
    HYDRO,
    HYDRO_BUCKET,
    NEW_RENEWABLES_BUCKET,
    OTHER_BUCKET,
    RENEWABLE_TYPE,
    SOLAR,
    WIND,
)
from gridmix.functions.numeric import dbl, dsum, half_up, mean_of, pct_of


def source_share(annual: DataFrame) -> DataFrame:
    """Energy per year and source (0 decimals) with its share of the year (2 decimals)."""
    agg = annual.groupBy("year", "source", "source_type", "source_group").agg(dsum("total_gwh").alias("_s"))
    year_total = F.sum("_s").over(Window.partitionBy("year"))
    return agg.select(
        "year",
        "source",
        "source_type",
        "source_group",
        half_up(dbl("_s"), 0).alias("gwh"),
        half_up(pct_of("_s", year_total), 2).alias("share_pct"),
        F.col("_s"),
    ).orderBy("year", F.desc("gwh"), "source").drop("_s")


def renewable_split(annual: DataFrame) -> DataFrame:
    """Per year: total, renewable and non-renewable energy with both shares.

    One scan with conditional sums replaces the report's join of two
    aggregates; years without a renewable row are absent, as with the inner join.
    Non-renewable is the remainder, so nuclear and unknown sources count in it.
    """
    by_year = annual.groupBy("year").agg(
        dsum("total_gwh").alias("_t"),
        dsum(F.when(F.col("source_type") == RENEWABLE_TYPE, F.col("total_gwh"))).alias("_r"),
    )
    t, r = dbl("_t"), dbl("_r")
    return (
        by_year.where(F.col("_r").isNotNull())
        .select(
            "year",
            half_up(t, 0).alias("total_gwh"),
            half_up(r, 0).alias("renewable_gwh"),
            half_up(pct_of(r, t), 2).alias("renewable_pct"),
            half_up(t - r, 0).alias("non_renewable_gwh"),
            half_up(pct_of(t - r, t), 2).alias("non_renewable_pct"),
        )
        .orderBy("year")
    )


def annual_yoy(annual: DataFrame) -> DataFrame:
    """Growth of each source's annual energy against its previous year present (1 decimal)."""
    agg = annual.groupBy("year", "source").agg(dsum("total_gwh").alias("_s"))
    prev = F.lag("_s").over(Window.partitionBy("source").orderBy("year"))
    with_prev = agg.withColumn("_p", prev).where(F.col("_p").isNotNull())
    s, p = dbl("_s"), dbl("_p")
    return with_prev.select(
        "year",
        "source",
        half_up(s, 0).alias("gwh"),
        half_up(p, 0).alias("prev_gwh"),
        half_up(F.try_divide((s - p) * 100.0, F.when(p != 0, p)), 1).alias("growth_pct"),
    ).orderBy("year", F.desc_nulls_last("growth_pct"), "source")


def subset_share(annual: DataFrame, sources: tuple[str, ...] = (SOLAR, WIND)) -> DataFrame:
    """Energy of a subset of sources per year with each one's share of the subset (3 decimals)."""
    agg = annual.where(F.col("source").isin(*sources)).groupBy("year", "source").agg(dsum("total_gwh").alias("_s"))
    subset_total = F.sum("_s").over(Window.partitionBy("year"))
    return agg.select(
        "year",
        "source",
        half_up(dbl("_s"), 0).alias("gwh"),
        half_up(pct_of("_s", subset_total), 3).alias("share_of_subset_pct"),
    ).orderBy("year", "source")


def latest_ranking(annual: DataFrame) -> DataFrame:
    """Sources of the latest year ranked by energy; ties share a rank and leave a gap."""
    latest = annual.withColumn("_latest", F.max("year").over(Window.partitionBy())).where("year = _latest")
    agg = latest.groupBy("source", "source_type").agg(dsum("total_gwh").alias("_s"))
    # one row per source of a single year: the total and the ranking run over those few rows
    grand_total = F.sum("_s").over(Window.partitionBy())
    ranked = agg.withColumn("rank", F.rank().over(Window.orderBy(F.desc("_s"))))
    return ranked.select(
        "source",
        "source_type",
        half_up(dbl("_s"), 0).alias("gwh"),
        half_up(pct_of("_s", grand_total), 2).alias("share_pct"),
        F.col("rank").cast("int").alias("rank"),
    ).orderBy("rank", "source")


def bucket_column(source_col: str = "source"):
    s = F.col(source_col)
    return (
        F.when(s == HYDRO, F.lit(HYDRO_BUCKET))
        .when(s.isin(SOLAR, WIND), F.lit(NEW_RENEWABLES_BUCKET))
        .otherwise(F.lit(OTHER_BUCKET))
    )


def bucket_sources(annual: DataFrame) -> DataFrame:
    """Each annual row in one of three categories: traditional hydro, new renewables, others."""
    return annual.select("year", "source", bucket_column().alias("category"), "total_gwh")


def category_ratio(annual: DataFrame) -> DataFrame:
    """Per year: hydro and new-renewables energy (0 decimals) and new as % of hydro (1 decimal).

    The pivot is a pair of conditional sums in one aggregate; sums are
    rounded before dividing, as the report does.
    """
    bucketed = bucket_sources(annual)
    by_year = bucketed.groupBy("year").agg(
        dsum(F.when(F.col("category") == HYDRO_BUCKET, F.col("total_gwh"))).alias("_h"),
        dsum(F.when(F.col("category") == NEW_RENEWABLES_BUCKET, F.col("total_gwh"))).alias("_n"),
    )
    hydro, new = half_up(dbl("_h"), 0), half_up(dbl("_n"), 0)
    return by_year.select(
        "year",
        hydro.alias("hydro_gwh"),
        new.alias("new_renewables_gwh"),
        half_up(F.try_divide(new * 100.0, F.when(hydro != 0, hydro)), 1).alias("ratio_pct"),
    ).orderBy("year")


def seasonality_stats(fact: DataFrame, sources: tuple[str, ...] = (HYDRO, WIND, SOLAR)) -> DataFrame:
    """Mean, max, min and sample deviation of monthly energy rows per month and source (0 decimals).

    Rows are averaged as they are (plant-months), not summed per month first.
    """
    rows = fact.where(F.col("source").isin(*sources) & F.col("month").isNotNull())
    stats = rows.groupBy("month", "source").agg(
        dsum("gwh").alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
        F.max("gwh").alias("_max"),
        F.min("gwh").alias("_min"),
        F.stddev_samp("gwh").alias("_sd"),
    )
    return stats.select(
        "month",
        "source",
        half_up(mean_of("_sum", "_n"), 0).alias("avg_gwh"),
        half_up(F.col("_max"), 0).alias("max_gwh"),
        half_up(F.col("_min"), 0).alias("min_gwh"),
        half_up(F.col("_sd"), 0).alias("stddev_gwh"),
    ).orderBy("source", "month")
