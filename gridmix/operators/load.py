"""The landed verified-load feed: daily values per load area and their rollups.

Each load area belongs to one subsystem. A day of an area may be delivered
more than once; the value landed last (then the greater) wins, which is an
algebraic ``max(struct(...))`` per (area, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import SUBSYSTEM_CODES, fold_label, lookup
from gridmix.functions.numeric import dbl, exact, exact_mean, growth_pct, half_even, half_even_exact, mean_of, ratio_pct
from gridmix.operators.prepare import energy_gwh

DAILY_COLUMNS = ["cod_areacarga", "day", "subsystem", "load_mw", "scheduled_mw", "landed_at"]
LOAD_SCALE = 12


def parse_day(text: Column) -> Column:
    """``yyyy-MM-dd`` or ``yyyy-MM-ddT00:00:00``."""
    t = F.trim(text)
    return F.coalesce(
        F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd"))),
        F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
    )


def with_parsed(load: DataFrame) -> DataFrame:
    parsed = load.withColumns(
        {
            "day": parse_day(F.col("din_instante")),
            "subsystem": lookup(fold_label(F.col("id_subsistema")), SUBSYSTEM_CODES),
        }
    )
    v = F.col("val_cargaenergiamwmed")
    reason = (
        F.when(F.col("day").isNull(), F.lit("bad_day"))
        .when(v.isNull() | F.isnan(v), F.lit("missing_load"))
        .when(v < 0, F.lit("negative_load"))
    )
    return parsed.withColumn("reason", reason)


def rejected_load(load: DataFrame) -> DataFrame:
    """Load records that fail validation, unchanged, with the reason."""
    return with_parsed(load).where(F.col("reason").isNotNull()).select(*load.columns, "reason")


def daily_clean(load: DataFrame) -> DataFrame:
    """One value per (area, day) among valid records: the last landed, then the greatest."""
    return daily_from_parsed(with_parsed(load))


def daily_from_parsed(parsed: DataFrame) -> DataFrame:
    """As :func:`daily_clean`, from records already parsed by :func:`with_parsed`."""
    valid = parsed.where(F.col("reason").isNull())
    best = valid.groupBy("cod_areacarga", "day").agg(
        F.max(
            F.struct(
                F.col("landed_at"),
                F.col("val_cargaenergiamwmed").alias("load_mw"),
                F.col("val_cargaprogramada").alias("scheduled_mw"),
                F.col("subsystem"),
            )
        ).alias("_b")
    )
    return best.select(
        "cod_areacarga", "day", "_b.subsystem", "_b.load_mw", "_b.scheduled_mw", "_b.landed_at"
    ).select(*DAILY_COLUMNS)


def monthly_load(daily: DataFrame) -> DataFrame:
    """Per month and subsystem: the sum over areas of each area's mean daily load (2 decimals)."""
    period = F.to_date(F.date_trunc("month", F.col("day")))
    area_months = daily.groupBy("cod_areacarga", period.alias("period"), "subsystem").agg(
        F.sum(exact("load_mw", LOAD_SCALE)).alias("_s"), F.count(F.lit(1)).alias("_days")
    ).withColumn("_area_mw", exact_mean("_s", "_days"))
    per = area_months.groupBy("period", "subsystem").agg(
        F.sum("_area_mw").alias("_mw"),
        F.count(F.lit(1)).alias("areas"),
        F.sum("_days").alias("days"),
    )
    return per.select(
        "period", "subsystem", half_even_exact("_mw", 2).alias("load_mwmed"), "areas", F.col("days").cast("bigint")
    )


def annual_load_growth(monthly: DataFrame) -> DataFrame:
    """Yearly load energy per subsystem and its growth over the previous year present (1 decimal)."""
    per = monthly.groupBy(F.year("period").alias("year"), "subsystem").agg(
        F.sum(exact(energy_gwh(F.col("load_mwmed")))).alias("_g")
    )
    prev = F.lag("_g").over(Window.partitionBy("subsystem").orderBy("year"))
    return per.select("year", "subsystem", dbl("_g").alias("load_gwh"), half_even(growth_pct("_g", prev), 1).alias("yoy_pct"))


def peak_day(daily: DataFrame) -> DataFrame:
    """The day of highest total load per year and subsystem; ties go to the earliest day."""
    per_day = daily.groupBy("day", "subsystem").agg(
        F.sum(exact("load_mw", LOAD_SCALE)).alias("_l"), F.count(F.lit(1)).alias("areas")
    )
    best = per_day.groupBy(F.year("day").alias("year"), "subsystem").agg(
        F.min(F.struct((-F.col("_l")).alias("neg"), F.col("day"), F.col("areas"))).alias("_b")
    )
    return best.select(
        "year", "subsystem", F.col("_b.day").alias("peak_day"), dbl(-F.col("_b.neg")).alias("peak_mw"), F.col("_b.areas").alias("areas")
    )


def schedule_accuracy(daily: DataFrame) -> DataFrame:
    """How well the scheduled load foresaw the verified load, per year and subsystem.

    Area-days without both values count on neither side. The bias is positive
    when too much was scheduled; the error adds up misses in both directions.
    """
    usable = F.col("subsystem").isNotNull()
    for c in ("load_mw", "scheduled_mw"):
        usable &= (F.col(c) >= 0) & (F.col(c) < float("inf"))
    load, scheduled = exact("load_mw", LOAD_SCALE), exact("scheduled_mw", LOAD_SCALE)
    per = daily.where(usable).groupBy(F.year("day").alias("year"), "subsystem").agg(
        F.count(F.lit(1)).alias("area_days"),
        F.sum(load).alias("_l"),
        F.sum(scheduled).alias("_s"),
        F.sum(F.abs(scheduled - load)).alias("_e"),
    )
    return per.select(
        "year",
        "subsystem",
        "area_days",
        mean_of("_l", "area_days").alias("load_mw"),
        mean_of("_s", "area_days").alias("scheduled_mw"),
        ratio_pct(F.col("_s") - F.col("_l"), "_l").alias("bias_pct"),
        ratio_pct("_e", "_l").alias("error_pct"),
    )
