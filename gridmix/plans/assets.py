"""Jobs over the plant register and the load feed, and those that join them to generation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.numeric import half_even, half_even_exact, ratio_pct
from gridmix.operators import feed as feed_ops
from gridmix.operators import load as load_ops
from gridmix.operators import register as reg
from gridmix.plans.feed import feed_dedup_latest
from gridmix.plans.generation import fact_table
from gridmix.session import work_dir
from gridmix.sources.tables_io import appended, write_table
from gridmix.tables import LOAD_FEED, PLANT_REGISTER, read_table

log = logging.getLogger(__name__)


def register_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLANT_REGISTER)


def load_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAD_FEED)


def upsert_plant_dimension(spark: SparkSession, register: DataFrame, path: str) -> DataFrame:
    """Merge a register delivery into the plant dimension at ``path`` and return the new dimension.

    Deliveries are only ever added; the newest snapshot of each plant is
    picked on reading, so a stop midway loses no plant.
    Logs how many rows carry a capacity or date that cannot be read.
    """
    counts = reg.unreadable_counts(register).first()
    if counts is not None and (counts["unreadable_capacity"] or counts["unreadable_date"]):
        log.warning(
            "register rows with unreadable capacity: %s, unreadable operation date: %s",
            counts["unreadable_capacity"],
            counts["unreadable_date"],
        )
    return reg.newest_per_plant(appended(reg.latest_snapshot(register), path))


def plants(spark: SparkSession, root: str) -> DataFrame:
    return reg.latest_snapshot(register_table(spark, root))


def register_latest_snapshot(spark: SparkSession, root: str, dimension: str | None = None) -> DataFrame:
    dimension = dimension or work_dir(spark, "plant_dimension")
    return upsert_plant_dimension(spark, register_table(spark, root), dimension)


def register_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Add the register's snapshots to the history of every plant's status and capacity at ``out`` and return it."""
    return extend_register_history(spark, register_table(spark, root), out or work_dir(spark, "register_history"))


def extend_register_history(spark: SparkSession, register: DataFrame, path: str) -> DataFrame:
    """Add the snapshots of ``register`` to those stored at ``path`` and return the intervals of them all."""
    return reg.validity_intervals(appended(reg.register_snapshots(register), path))


def capacity_by_source_state(spark: SparkSession, root: str) -> DataFrame:
    return reg.capacity_by_source_state(plants(spark, root))


def capacity_additions_by_year(spark: SparkSession, root: str) -> DataFrame:
    return reg.capacity_additions_by_year(plants(spark, root))


def plant_capacity_factor(spark: SparkSession, root: str) -> DataFrame:
    monthly = feed_ops.plant_monthly_generation(feed_dedup_latest(spark, root))
    return reg.plant_capacity_factor(monthly, plants(spark, root))


def capacity_weighted_output(spark: SparkSession, root: str) -> DataFrame:
    """Fleet output over installed capacity per year and registered source."""
    return reg.capacity_weighted_output(plant_capacity_factor(spark, root), plants(spark, root))


def daily_load(spark: SparkSession, root: str) -> DataFrame:
    return load_ops.daily_clean(load_table(spark, root))


def load_daily_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rejected load records to a quarantine table; return the clean daily load."""
    out = out or work_dir(spark, "load_daily_clean")
    load = load_table(spark, root)
    write_table(load_ops.rejected_load(load), f"{out}/quarantine")
    return load_ops.daily_clean(load)


def load_monthly(spark: SparkSession, root: str) -> DataFrame:
    return load_ops.monthly_load(daily_load(spark, root))


def load_annual_growth(spark: SparkSession, root: str) -> DataFrame:
    return load_ops.annual_load_growth(load_monthly(spark, root))


def load_peak_day(spark: SparkSession, root: str) -> DataFrame:
    return load_ops.peak_day(daily_load(spark, root))


def generation_load_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly generated power minus load per subsystem (full outer equi-join)."""
    rollup = feed_ops.monthly_rollup(feed_dedup_latest(spark, root))
    gen = rollup.groupBy("period", "subsystem").agg(F.sum(F.col("mwmed").cast("decimal(18,2)")).alias("_g"))
    load = load_monthly(spark, root).select("period", "subsystem", F.col("load_mwmed").alias("load_mw"))
    joined = gen.join(load, ["period", "subsystem"], "full_outer")
    g = F.col("_g").cast("double")
    return joined.select(
        "period", "subsystem", g.alias("generation_mw"), "load_mw", (g - F.col("load_mw")).alias("balance_mw")
    )


def renewable_coverage_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Share of each subsystem's yearly load its renewable generation could cover."""
    fact = fact_table(spark, root)
    ren = (
        fact.where(F.col("is_renewable") & F.col("year").isNotNull() & F.col("subsystem").isNotNull())
        .groupBy("year", "subsystem")
        .agg(F.sum(F.col("gwh").cast("decimal(18,2)")).cast("double").alias("renewable_gwh"))
    )
    load = load_annual_growth(spark, root).select("year", "subsystem", "load_gwh")
    joined = ren.join(load, ["year", "subsystem"])
    return joined.select(
        "year", "subsystem", "renewable_gwh", "load_gwh",
        half_even(ratio_pct("renewable_gwh", "load_gwh"), 2).alias("coverage_pct"),
    )



def subsystem_exchange_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per year and subsystem: how much energy the subsystem exported (positive) or imported.

    From the monthly balance of feed generation minus load, over the months
    where both are known: months, exporting months, the mean balance in MW
    and the net energy in GWh (each month counted as 720 hours, 2 decimals).
    """
    balance = generation_load_balance(spark, root).where(F.col("balance_mw").isNotNull())
    per = balance.groupBy(F.year("period").alias("year"), "subsystem").agg(
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(F.col("balance_mw") > 0, 1)).alias("exporting_months"),
        F.sum(F.col("balance_mw").cast("decimal(20,2)")).alias("_b"),
    )
    return per.select(
        "year",
        "subsystem",
        "months",
        "exporting_months",
        (F.col("_b").cast("double") / F.col("months")).alias("mean_balance_mw"),
        half_even_exact(F.col("_b") * 720 / 1000, 2).alias("net_export_gwh"),
    )
