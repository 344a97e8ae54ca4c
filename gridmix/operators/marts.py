"""Summary tables built from the fact table.

The scale rule throughout: aggregate first (partial aggregation happens
map-side, so hot keys cost one partial row per task), then apply windows on
the reduced rows. Sums of gwh are exact DECIMALs; shares divide those exact
sums in double precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import NEW_RENEWABLES_GROUP, RENEWABLE_TYPE
from gridmix.functions.numeric import dbl, dsum, growth_pct, half_even, ratio_pct

ENERGY = "gwh"


def share_of_group(df: DataFrame, value_col: str, group_cols: list[str], out_col: str, decimals: int = 2) -> DataFrame:
    """Add ``value / sum(value) over group * 100`` rounded half to even.

    ``df`` must already be aggregated, so each window partition holds a few
    rows per group key rather than raw rows.
    """
    total = F.sum(F.col(value_col)).over(Window.partitionBy(*group_cols))
    return df.withColumn(out_col, half_even(ratio_pct(F.col(value_col), total), decimals))


def annual_by_source(fact: DataFrame) -> DataFrame:
    """Total energy per year and source, with the source's share of the year (2 decimals).

    Rows with a null year are left out. This output is the *annual* table.
    """
    annual = (
        fact.where(F.col("year").isNotNull())
        .groupBy("year", "source", "source_type", "source_group")
        .agg(dsum(ENERGY).alias("_total"))
    )
    return share_of_group(annual, "_total", ["year"], "share_pct").select(
        "year",
        "source",
        "source_type",
        "source_group",
        dbl("_total").alias("total_gwh"),
        "share_pct",
        (F.col("source_type") == RENEWABLE_TYPE).alias("is_renewable"),
    )


def renewable_mix(fact: DataFrame, decimals: int = 2) -> DataFrame:
    """Renewable energy per year and its share of the year's total.

    A year with no renewable row is absent, not 0. This output is the *mix* table.
    """
    by_year = (
        fact.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(dsum(F.when(F.col("is_renewable"), F.col(ENERGY))).alias("_ren"), dsum(ENERGY).alias("_total"))
    )
    return by_year.where(F.col("_ren").isNotNull()).select(
        "year",
        dbl("_ren").alias("renewable_gwh"),
        half_even(ratio_pct("_ren", "_total"), decimals).alias("renewable_pct"),
    )


def monthly_yoy(fact: DataFrame, group: str = NEW_RENEWABLES_GROUP, lag_rows: int = 12) -> DataFrame:
    """Monthly energy of one source group per source, with growth against 12 rows earlier.

    The lag counts rows, not months: after a missing month the comparison
    shifts. Each window partition is one source's monthly series.
    """
    monthly = (
        fact.where((F.col("source_group") == group) & F.col("year_month").isNotNull())
        .groupBy("year_month", "year", "month", "source")
        .agg(dsum(ENERGY).alias("_gwh"))
    )
    earlier = F.lag("_gwh", lag_rows).over(Window.partitionBy("source").orderBy("year_month"))
    return monthly.select(
        "year_month",
        "year",
        "month",
        "source",
        dbl("_gwh").alias("gwh"),
        half_even(growth_pct("_gwh", earlier), 2).alias("yoy_pct"),
    )


def grouped_share(
    fact: DataFrame, keys: list[str], share_keys: list[str], not_null: list[str], decimals: int = 2
) -> DataFrame:
    """Energy per ``keys`` with its share of the total per ``share_keys``."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    agg = fact.where(cond).groupBy(*keys).agg(dsum(ENERGY).alias("_gwh"))
    return share_of_group(agg, "_gwh", share_keys, "share_pct", decimals).select(
        *keys, dbl("_gwh").alias("gwh"), "share_pct"
    )


def monthly_share(fact: DataFrame) -> DataFrame:
    """Each source's share of its (year, month) total."""
    return grouped_share(fact, ["year", "month", "source"], ["year", "month"], ["year", "month"])


def subsystem_annual_share(fact: DataFrame) -> DataFrame:
    """Energy per year, subsystem and source, with the share of the subsystem's year."""
    return grouped_share(fact, ["year", "subsystem", "source"], ["year", "subsystem"], ["year", "subsystem"])


def semester_totals(fact: DataFrame) -> DataFrame:
    """Energy per year, half-year and source, with the share of the half-year."""
    return grouped_share(fact, ["year", "half", "source"], ["year", "half"], ["year"])


def monthly_renewable_share(fact: DataFrame) -> DataFrame:
    """Total and renewable energy per month and the renewable share of the month."""
    by_month = (
        fact.where(F.col("year_month").isNotNull())
        .groupBy("year_month")
        .agg(dsum(ENERGY).alias("_total"), dsum(F.when(F.col("is_renewable"), F.col(ENERGY))).alias("_ren"))
    )
    ren = F.coalesce(dbl("_ren"), F.lit(0.0))
    return by_month.select(
        "year_month",
        dbl("_total").alias("total_gwh"),
        ren.alias("renewable_gwh"),
        half_even(ratio_pct(ren, "_total"), 2).alias("renewable_pct"),
    )


def latest_period(fact: DataFrame, year_col: str = "year") -> DataFrame:
    """Keep the rows of the greatest non-null year.

    A semi-join against a one-row aggregate: the build side is a single row,
    and on a table partitioned by year it prunes partitions dynamically.
    """
    latest = fact.agg(F.max(year_col).alias("_latest"))
    return fact.join(F.broadcast(latest), F.col(year_col) == F.col("_latest"), "left_semi")


def calendar_grid(fact: DataFrame) -> DataFrame:
    """One row per calendar month and (source, subsystem) series; NULL gwh where unobserved.

    The months run from the smallest to the largest period of the input. The
    input is reduced to one row per series first, which carries its observed
    months along, so the only window over all rows has one row per series.
    """
    obs = fact.where(F.col("period").isNotNull() & F.col("source").isNotNull() & F.col("subsystem").isNotNull())
    cells = obs.groupBy("period", "source", "subsystem").agg(dsum(ENERGY).alias("_gwh"))
    series = cells.groupBy("source", "subsystem").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "_gwh"))).alias("_known"),
        F.min("period").alias("_lo"),
        F.max("period").alias("_hi"),
    )
    every = Window.partitionBy()
    months = F.sequence(F.min("_lo").over(every), F.max("_hi").over(every), F.expr("INTERVAL 1 MONTH"))
    return series.withColumn("_months", months).select("source", "subsystem", "_known", F.explode("_months").alias("period")).select(
        "period", "source", "subsystem", dbl(F.try_element_at("_known", F.col("period"))).alias("gwh")
    )


def month_gap_report(grid: DataFrame) -> DataFrame:
    """Per series of a calendar grid: months expected, months missing, first and last gap."""
    missing = F.col("gwh").isNull()
    return grid.groupBy("source", "subsystem").agg(
        F.count(F.lit(1)).alias("months_expected"),
        F.count(F.when(missing, F.lit(1))).alias("months_missing"),
        F.min(F.when(missing, F.col("period"))).alias("first_missing"),
        F.max(F.when(missing, F.col("period"))).alias("last_missing"),
    )


def filter_domains(fact: DataFrame) -> DataFrame:
    """The dashboard's default slice as (dimension, value) rows.

    Distinct years and sources (as stored), months 1 to 12, and the year
    bounds, all unfolded from one row that holds the few distinct labels.
    """
    labels = fact.agg(F.collect_set("year").alias("years"), F.collect_set("source").alias("sources"))

    def entries(dimension: str, values: str) -> str:
        return f"transform({values}, v -> struct('{dimension}' as dimension, cast(v as string) as value))"

    domains = {
        "year": "years", "source": "sources", "month": "sequence(1, 12)",
        "first_year": "array_compact(array(array_min(years)))", "last_year": "array_compact(array(array_max(years)))",
    }
    return labels.selectExpr(f"inline(concat({', '.join(entries(*d) for d in domains.items())}))")


def slice_cube(fact: DataFrame) -> DataFrame:
    """Energy and row count per (year, month, source): any dashboard slice is a sum of cells."""
    return (
        fact.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "source", "source_type", "is_renewable")
        .agg(dbl(dsum(ENERGY)).alias("gwh"), F.count(F.lit(1)).alias("rows"))
    )
