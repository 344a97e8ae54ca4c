"""Mending the monthly table: misspelt labels, lost dates and missing months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import SOURCE_TAXONOMY, SUBSYSTEM_CODES, fold_label, lookup


def listed_name(text: Column, names: list[str]) -> Column:
    """The one of ``names`` that ``text`` equals apart from case, accents and surrounding spaces, or NULL."""
    plain = fold_label(F.regexp_replace(text, r"\p{M}+", ""))
    return lookup(plain, {name.upper().translate(str.maketrans("ÁÉÍÓÚÂÊÔÃÕÇ", "AEIOUAEOAOC")): name for name in names})


def monthly_repair(raw: DataFrame, plants: DataFrame) -> DataFrame:
    """The raw monthly table with its sources, subsystems and dates restored where that is possible.

    A source that can't be read comes from the register (``plants``, one row
    for each), a subsystem from what most of the plant's rows say, a date from
    the delivered year and month. What stays unknown is left as delivered.
    """
    named = raw.withColumns(
        {
            "listed_source": listed_name(F.col("source"), list(SOURCE_TAXONOMY)),
            "listed_subsystem": listed_name(F.col("subsystem"), list(SUBSYSTEM_CODES.values())),
        }
    )
    counted = named.where("listed_subsystem is not null").groupBy("id_usina", F.col("listed_subsystem").alias("name")).count()
    usual = counted.groupBy("id_usina").agg(F.min(F.struct(-F.col("count"), "name"))["name"].alias("usual_subsystem"))
    registered = plants.where(F.col("source").isin(*SOURCE_TAXONOMY)).select("id_usina", F.col("source").alias("registered_source"))
    known = named.join(usual, "id_usina", "left").join(registered, "id_usina", "left")
    dated = F.col("year").between(1, 9999) & F.col("month").between(1, 12)
    mended = {
        "source": F.coalesce("listed_source", "registered_source", "source"),
        "subsystem": F.coalesce("listed_subsystem", "usual_subsystem", "subsystem"),
        "period": F.coalesce("period", F.when(dated, F.make_date("year", "month", F.lit(1)))),
    }
    repaired = known.select(
        "id_usina", "mwmed", *(value.alias(c) for c, value in mended.items()), *(F.col(c).alias(f"delivered_{c}") for c in mended)
    )
    return repaired.select(
        "period",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        F.quarter("period").alias("quarter"),
        "source",
        "subsystem",
        "id_usina",
        "mwmed",
        *((~F.col(c).eqNullSafe(F.col(f"delivered_{c}"))).alias(f"{c}_repaired") for c in mended),
    )


def monthly_gap_fill(fact: DataFrame) -> DataFrame:
    """Each plant's months from its first to its last one, with estimates for those that are missing.

    The simple estimate is the mean of the nearest observed months before and
    after, the other one that of the same calendar month in the plant's other
    years. Both are tested on the observed months; a plant keeps the one with
    the smaller error.
    """
    plant = Window.partitionBy("id_usina")
    months = (
        fact.where("period is not null")
        .distinct()
        .groupBy("id_usina", F.trunc("period", "month").alias("period"))
        .agg(F.avg("mwmed").alias("observed_mw"))
    )
    until = F.coalesce(F.add_months(F.lead("period").over(plant.orderBy("period")), -1), "period")
    every = months.withColumn("stretch", F.sequence("period", until, F.expr("interval 1 month"))).select(
        "id_usina", "observed_mw", F.col("period").alias("start"), F.explode("stretch").alias("period")
    )
    every = every.withColumn("observed_mw", F.when(F.col("period") == F.col("start"), F.col("observed_mw")))

    def nearest(order: Column) -> Column:
        before = plant.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("observed_mw", ignorenulls=True).over(before)

    near = every.withColumn("naive", nearest(F.col("period")) / 2 + nearest(F.desc("period")) / 2)
    same_month, value = Window.partitionBy("id_usina", F.month("period")), F.coalesce("observed_mw", F.lit(0.0))
    other_years = F.count("observed_mw").over(same_month) - F.col("observed_mw").isNotNull().cast("int")
    seasonal = F.try_divide(F.coalesce(F.sum("observed_mw").over(same_month), F.lit(0.0)) - value, other_years)
    # sums can leave a trace below zero
    seasonal = F.when(F.col("naive").isNotNull(), F.greatest(F.coalesce(seasonal, "naive"), F.lit(0.0)))
    scored = near.withColumn("seasonal", seasonal)
    missed, naive_missed = (F.abs(F.col("observed_mw") - F.col(c)) for c in ("seasonal", "naive"))
    scored = scored.withColumns(
        {
            "tested_months": F.count(naive_missed).over(plant),
            "naive_mae": F.avg(naive_missed).over(plant),
            "seasonal_mae": F.avg(missed).over(plant),
        }
    )
    estimate = F.when(F.col("seasonal_mae") < F.col("naive_mae"), F.col("seasonal")).otherwise(F.col("naive"))
    return scored.select(
        "id_usina",
        "period",
        "observed_mw",
        F.coalesce("observed_mw", estimate).alias("filled_mw"),
        "tested_months",
        "naive_mae",
        F.least("seasonal_mae", "naive_mae").alias("model_mae"),
    )
