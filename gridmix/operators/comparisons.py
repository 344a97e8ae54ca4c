"""Fair comparisons: of years with the same plants, of plants with their peers, and of seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.numeric import dbl, dsum, exact, ratio_pct
from gridmix.operators.feed import plant_months


def like_for_like_growth(fact: DataFrame) -> DataFrame:
    """Each source's yearly change in energy, split into plants that ran before, new plants and gaps in the data.

    Calendar months of a plant are compared with those of the source's
    previous year. A month that only one of the years has counts as new if the
    plant hadn't started by then, else as a gap.
    """
    dated = fact.where("period is not null")
    months = dated.groupBy("source", "id_usina", F.year("period").alias("year"), F.month("period").alias("month")).agg(
        F.coalesce(dsum("gwh"), F.lit(0)).alias("gwh")
    )
    at = F.col("year") * 12 + F.col("month")
    months = months.withColumn("started", F.min(at).over(Window.partitionBy("id_usina")))
    by_year = Window.partitionBy("source").orderBy("year")
    years = (
        dated.select("source", F.year("period").alias("year"))
        .distinct()
        .withColumns({"before": F.lag("year").over(by_year), "after": F.lead("year").over(by_year)})
    )
    none = F.lit(None).cast("decimal(28,2)")
    # every month stands once in its own year's row and once in the next year's
    now = F.struct(F.col("year").alias("to_year"), F.col("before").alias("prev_year"), F.col("gwh").alias("now"), none.alias("then"))
    later = F.struct(F.col("after").alias("to_year"), F.col("year").alias("prev_year"), none.alias("now"), F.col("gwh").alias("then"))
    pairs = (
        months.join(years, ["source", "year"])
        .select("source", "id_usina", "month", "started", F.inline(F.array(now, later)))
        .where("to_year is not null and prev_year is not null")
        .groupBy("source", "to_year", "prev_year", "id_usina", "month", "started")
        .agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    )
    both = F.col("now").isNotNull() & F.col("then").isNotNull()
    new = F.col("then").isNull() & (F.col("prev_year") * 12 + F.col("month") < F.col("started"))
    change = F.coalesce("now", F.lit(0)) - F.coalesce("then", F.lit(0))
    kinds = {"change_gwh": F.lit(True), "same_gwh": both, "new_gwh": new, "gap_gwh": ~both & ~new}
    sums = pairs.groupBy("source", "to_year", "prev_year").agg(
        *(F.coalesce(F.sum(F.when(kind, change)), F.lit(0)).alias(name) for name, kind in kinds.items()),
        F.sum(F.when(both, F.col("then"))).alias("base"),
    )
    return sums.select(
        "source", F.col("to_year").alias("year"), "prev_year", *(dbl(c).alias(c) for c in kinds), ratio_pct("same_gwh", "base").alias("same_pct")
    )


def plant_performance(latest: DataFrame, plants: DataFrame) -> DataFrame:
    """Yearly capacity factor of each plant beside the median of its peers in the same months.

    Peers share source and subsystem, so season and weather are the same for
    all. Months in which a plant has no other peer are left out.
    """
    capacity = plants.where("capacity_mw > 0").select("id_usina", "capacity_mw")
    factors = plant_months(latest).join(capacity, "id_usina").withColumn("factor", dbl("plant_mw") / F.col("capacity_mw"))
    peers = ["source", "subsystem", "period"]
    norms = factors.groupBy(*peers).agg(F.median("factor").alias("norm"), F.count("*").alias("peers")).where("peers > 1")
    years = factors.join(norms, peers).groupBy("id_usina", "source", "subsystem", F.year("period").alias("year"))
    return years.agg(
        F.count("*").alias("months"),
        F.min("peers").alias("fewest_peers"),
        F.avg("factor").alias("capacity_factor"),
        F.avg("norm").alias("norm_factor"),
    ).withColumn("performance_pct", ratio_pct("capacity_factor", "norm_factor"))


def seasonal_complementarity(grid: DataFrame) -> DataFrame:
    """How the seasons of any two series of a calendar grid go together.

    Months are measured against their year's mean, so growth over the years
    doesn't count; only complete years do. A negative correlation means that
    one series is strong while the other is weak. Series meet year by year,
    each with its twelve months in one row.
    """
    month = F.struct(F.month("period").alias("month"), exact("gwh").alias("gwh"))
    years = (
        grid.where("gwh is not null")
        .groupBy("source", "subsystem", F.year("period").alias("year"))
        .agg(F.sort_array(F.collect_list(month)).alias("months"), dsum("gwh").alias("total"))
        .where("size(months) = 12 and total > 0")
    )
    # both sides as exact decimals: a month at its year's mean has a level of exactly 1
    levels = F.transform("months", lambda m: F.struct(dbl(m.gwh * 12) / dbl(F.col("total")), m.gwh * 12 < F.col("total")))
    years = years.select("year", F.struct("source", "subsystem").alias("series"), levels.cast("array<struct<level:double,low:boolean>>").alias("levels"))
    a, b = (years.select("year", F.col("series").alias(s), F.col("levels").alias(f"levels_{s}")) for s in "ab")
    both = a.join(b, "year").where("a < b").select("a", "b", F.explode(F.arrays_zip("levels_a", "levels_b")).alias("m"))
    x, y = F.col("m.levels_a.level"), F.col("m.levels_b.level")
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pairs = both.groupBy("a", "b").agg(
        F.count("*").alias("months"),
        F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("level_corr"),
        F.count(F.when(F.col("m.levels_a.low") & F.col("m.levels_b.low"), 1)).alias("both_low_months"),
    )
    names = [F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("source", "subsystem")]
    return pairs.select(*names, "months", "level_corr", "both_low_months")
