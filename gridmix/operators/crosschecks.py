"""Checks of the generation feed against the other tables, and the shape of its days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numeric import dbl, exact, exact_mean, ratio_pct
from gridmix.operators.feed import READING_SCALE, UTC_DAY

UTC_HOUR = "cast(pmod(floor(unix_seconds(instant) / 3600), 24) as int)"


def hourly_profile(latest: DataFrame) -> DataFrame:
    """Average output per hour of the day for each year, subsystem and source.

    Plants are averaged first and then added up, so a plant that reports more
    often doesn't weigh more. ``peak_pct`` compares an hour with the group's
    strongest one.
    """
    group = ["year", "subsystem", "source"]
    plant_hours = latest.groupBy(
        "id_usina", F.year(F.expr(UTC_DAY)).alias("year"), "subsystem", "source", F.expr(UTC_HOUR).alias("hour")
    ).agg(F.sum(exact("mw", READING_SCALE)).alias("_s"), F.count(F.lit(1)).alias("_n"))
    hours = plant_hours.groupBy(*group, "hour").agg(
        dbl(F.sum(exact_mean("_s", "_n"))).alias("avg_mw"),
        F.count(F.lit(1)).alias("plants"),
        F.sum("_n").alias("readings"),
    )
    return hours.withColumn("peak_pct", ratio_pct("avg_mw", F.max("avg_mw").over(Window.partitionBy(*group))))


def monthly_reconciliation(fact: DataFrame, plant_monthly: DataFrame) -> DataFrame:
    """How far the delivered monthly table and the hourly feed differ per plant and month.

    Months that only one side has are kept, with null differences. Repeated
    fact rows count once.
    """
    table = (
        fact.where("period is not null")
        .distinct()
        .groupBy("id_usina", F.trunc("period", "month").alias("period"))
        .agg(F.sum(exact("mwmed", READING_SCALE)).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .select("id_usina", "period", dbl(exact_mean("_s", "_n")).alias("table_mw"))
    )
    feed = plant_monthly.select("id_usina", "period", F.col("avg_mw").alias("feed_mw"), "readings")
    diff = F.col("feed_mw") - F.col("table_mw")
    return table.join(feed, ["id_usina", "period"], "full_outer").select(
        "id_usina",
        "period",
        "table_mw",
        "feed_mw",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        diff.alias("diff_mw"),
        ratio_pct(diff, "table_mw").alias("diff_pct"),
    )


def plant_consistency(latest: DataFrame, history: DataFrame, plants: DataFrame) -> DataFrame:
    """Plants whose readings contradict the register, with one row for each kind of contradiction.

    A reading is held against the capacity registered at its time, or the
    first one registered if it is older. The few snapshots of a plant travel
    as one array, so each reading meets one row and the readings of a large
    plant need no window.
    """
    terms = history.groupBy("id_usina").agg(F.sort_array(F.collect_list(F.struct("valid_from", "capacity_mw"))).alias("terms"))
    registered = terms.join(plants.select("id_usina", "operation_date"), "id_usina", "left")
    capacity = F.expr("coalesce(try_element_at(filter(terms, t -> t.valid_from <= instant), -1), terms[0]).capacity_mw")
    issues = F.array_compact(
        F.array(
            F.when(F.col("terms").isNull(), "unregistered"),
            F.when(F.col("mw") > capacity, "above_capacity"),
            F.when(F.expr(UTC_DAY) < F.col("operation_date"), "before_operation"),
        )
    )
    checked = latest.select("id_usina", "instant", "mw").join(registered, "id_usina", "left")
    return (
        checked.select("id_usina", "instant", "mw", F.explode(issues).alias("issue"))
        .groupBy("id_usina", "issue")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("instant").alias("first_instant"),
            F.max("instant").alias("last_instant"),
            F.max("mw").alias("max_mw"),
        )
    )
