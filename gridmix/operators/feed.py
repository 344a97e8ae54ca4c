"""The landed generation feed: validation, quarantine, upsert and monthly rollup.

Feed records arrive as text: one per plant-hour reading, with label
variants, decimal commas, missing values, exact repeats and later
corrections. All parsing is built-in column expressions, so it stays in
whole-stage code generation.

Deduplication keeps, per (plant, instant), the reading landed last and
among those the greatest value. It is written as ``max(struct(landed_at,
mw, ...))`` per key: an algebraic aggregate that Spark combines map-side,
so repeated and corrected rows of a very large plant are reduced in every
task before the shuffle, and the choice never depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import FEED_SOURCE_LABELS, SUBSYSTEM_CODES, SUBSYSTEM_NAMES, folded_lookup
from gridmix.functions.numeric import dbl, exact, exact_mean, half_even_exact

#: The instant comes first because rows are sorted by it faster: few readings share one, while a plant has thousands.
READING_KEYS, READING_ORDER = ["instant", "id_usina"], ["landed_at", "mw"]
READING_COLUMNS = ["id_usina", "instant", "source", "subsystem", "mw", "ano", "landed_at"]
FEED_COLUMNS = [
    "id_usina",
    "ceg",
    "nom_usina",
    "din_instante",
    "id_subsistema",
    "nom_subsistema",
    "nom_tipousina",
    "val_geracao",
    "ano",
    "landed_at",
]
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
INSTANT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
READING_SCALE = 12
#: Readings of this many MW or more are damaged text, not measurements.
ABSURD_MW = 1e16
#: The day an instant falls on in UTC, whatever the session's time zone.
UTC_DAY = "date_from_unix_date(cast(floor(unix_seconds(instant) / 86400) as int))"


def parse_instant(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or with ``T`` as separator, read as a UTC wall-clock time.

    The shape is checked with a pattern; the cast then reads the text with
    an explicit UTC zone, so the session time zone does not matter.
    """
    t = F.trim(text)
    return F.when(t.rlike(INSTANT_SHAPE), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def parse_plain_decimal(text: Column) -> Column:
    """A plain decimal with ``.`` and an optional leading ``-``; anything else is NULL."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def canonical_source(label: Column) -> Column:
    return folded_lookup(label, FEED_SOURCE_LABELS)


def canonical_subsystem(code: Column, name: Column) -> Column:
    """The subsystem from its code; from its name only when the code is missing."""
    by_code = folded_lookup(code, SUBSYSTEM_CODES)
    by_name = folded_lookup(name, SUBSYSTEM_NAMES)
    return F.when(code.isNotNull(), by_code).otherwise(by_name)


def with_parsed(feed: DataFrame) -> DataFrame:
    """Feed columns plus the parsed reading and the first rejection reason (NULL when valid)."""
    value = parse_plain_decimal(F.col("val_geracao"))
    parsed = feed.withColumns(
        {
            "instant": parse_instant(F.col("din_instante")),
            "mw": F.when(F.abs(value) < ABSURD_MW, value),
            "source": canonical_source(F.col("nom_tipousina")),
            "subsystem": canonical_subsystem(F.col("id_subsistema"), F.col("nom_subsistema")),
        }
    )
    reason = (
        F.when(F.col("din_instante").isNull(), F.lit("missing_instant"))
        .when(F.col("instant").isNull(), F.lit("bad_instant"))
        .when(F.col("mw").isNull(), F.lit("bad_value"))
        .when(F.col("mw") < 0, F.lit("negative_value"))
        .when(F.col("source").isNull(), F.lit("unknown_source"))
        .when(F.col("subsystem").isNull(), F.lit("unknown_subsystem"))
    )
    return parsed.withColumn("reason", reason)


def clean_readings(feed: DataFrame) -> DataFrame:
    """Valid feed records as typed readings; repeats are kept.

    A record has no rejection reason exactly if all of these hold, which
    takes half the time of working the reason out.
    """
    valid = "instant is not null and mw >= 0 and source is not null and subsystem is not null"
    return with_parsed(feed).where(valid).select(*READING_COLUMNS)


def quarantine(feed: DataFrame) -> DataFrame:
    """Rejected feed records, unchanged, with the first reason that applies."""
    return with_parsed(feed).where(F.col("reason").isNotNull()).select(*FEED_COLUMNS, "reason")


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (then by the remaining columns)."""
    rest = [c for c in columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *columns
    )


def dedup_latest(readings: DataFrame) -> DataFrame:
    """Upsert semantics: one reading per (plant, instant), the last landed, then the greatest value."""
    return latest_per_key(readings, READING_KEYS, READING_ORDER, READING_COLUMNS)


def with_month(readings: DataFrame) -> DataFrame:
    return readings.withColumn("period", F.trunc(F.expr(UTC_DAY), "month"))


def plant_months(latest: DataFrame) -> DataFrame:
    """Mean output per plant, month, source and subsystem, and its reading count.

    The mean divides an exact DECIMAL sum by the count, so it does not
    depend on how readings are spread over tasks.
    """
    return (
        with_month(latest)
        .groupBy("id_usina", "period", "source", "subsystem")
        .agg(F.sum(exact("mw", READING_SCALE)).alias("_s"), F.count(F.lit(1)).alias("readings"))
        .withColumn("plant_mw", exact_mean("_s", "readings"))
        .drop("_s")
    )


def monthly_rollup(latest: DataFrame) -> DataFrame:
    """Hourly plant readings -> the raw monthly table (average MW per month, source and subsystem).

    Two aggregation levels: plant-months first, then their sum per group.
    Plant means are DECIMAL quotients and their sum is rounded as a
    DECIMAL, so the total is the same however plants are partitioned and an
    exact tie rounds to even.
    """
    pm = plant_months(latest)
    agg = pm.groupBy("period", "source", "subsystem").agg(
        F.sum("plant_mw").alias("_mw"),
        F.count(F.lit(1)).alias("plants"),
        F.sum("readings").alias("readings"),
    )
    p = F.col("period")
    return agg.select(
        "period",
        F.year(p).alias("year"),
        F.month(p).alias("month"),
        F.quarter(p).alias("quarter"),
        "source",
        "subsystem",
        half_even_exact("_mw", 2).alias("mwmed"),
        F.col("plants").cast("bigint").alias("plants"),
        F.col("readings").cast("bigint").alias("readings"),
    )


def plant_monthly_generation(latest: DataFrame) -> DataFrame:
    """Per plant and month: readings, average and peak output.

    A plant with a large share of all readings is still split over many
    (plant, month) keys, and the aggregate is combined map-side.
    """
    per = with_month(latest).groupBy("id_usina", "period").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(exact("mw", READING_SCALE)).alias("_s"),
        F.max("mw").alias("max_mw"),
    )
    return per.select("id_usina", "period", "readings", dbl(exact_mean("_s", "readings")).alias("avg_mw"), "max_mw")


def top_plants(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` plants with the most energy per year and source.

    Monthly energy is the plant's mean MW times 720 hours. The rank filter
    lets Spark keep only the top ``k`` rows of each group in every task
    before the shuffle (a partial window group limit).
    """
    pm = (
        with_month(latest)
        .groupBy("id_usina", "source", "period")
        .agg(F.sum(exact("mw", READING_SCALE)).alias("_s"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_gwh_month", dbl(exact_mean("_s", "_n")) * 24 * 30 / 1000)
    )
    per_year = pm.groupBy(F.year("period").alias("year"), "source", "id_usina").agg(
        F.sum(F.col("_gwh_month").cast("decimal(30,12)")).alias("_e")
    )
    w = Window.partitionBy("year", "source").orderBy(F.desc("_e"), "id_usina")
    ranked = per_year.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "source", F.col("rank").cast("int").alias("rank"), "id_usina", dbl("_e").alias("gwh"))


def reporting_plants(readings: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct plants and exact reading count per month and source.

    HyperLogLog++ sketches (``approx_count_distinct``) merge map-side and
    have a fixed size per group, so a month with very many plants costs no
    more memory than a small one.
    """
    return readings.groupBy(F.date_format("instant", "yyyy-MM").alias("year_month"), "source").agg(
        F.approx_count_distinct("id_usina", relative_error).cast("bigint").alias("plants"),
        F.count(F.lit(1)).alias("readings"),
    )


def landing_quality(feed: DataFrame, late_after_days: int = 400) -> DataFrame:
    """Data-quality report per landing window year.

    records, rejected (any validation reason), repeated_records (copies of
    an identical record beyond the first), corrected_keys (plant-instants
    whose valid readings carry more than one value), late_readings (valid
    readings landed more than ``late_after_days`` after their instant) and
    mean_delay_days (mean days from instant to landing over valid readings).

    Identical records are combined map-side, then grouped by plant and instant,
    then by year; the feed is read once. The texts of a record are compared by
    128 bits of hashes, so a task holds numbers only.
    """
    # hashes skip nulls, so where they stand is hashed as well
    texts = [F.col(c) for c in FEED_COLUMNS if c not in READING_COLUMNS]
    texts += [c.isNull() for c in texts]
    records = with_parsed(feed).select(
        "ano", "id_usina", "instant", "landed_at", "mw", F.col("reason").isNull().alias("_valid"),
        F.xxhash64(*texts).alias("_h1"), F.xxhash64(F.lit(1), *reversed(texts)).alias("_h2"),
    )
    copies = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    valid, n = F.col("_valid"), F.col("_n")
    delay_days = (F.unix_micros("landed_at") - F.unix_micros("instant")) / 86_400_000_000.0
    late = F.col("landed_at") > F.col("instant") + F.expr(f"INTERVAL {late_after_days} DAYS")
    keys = copies.groupBy("ano", "id_usina", "instant", "_valid").agg(
        F.sum(n).alias("_records"),
        F.sum(n - 1).alias("_repeated"),
        F.sum(F.when(late, n)).alias("_late"),
        F.sum(delay_days * n).alias("_delay"),
        (F.min("mw") < F.max("mw")).alias("_corrected"),
    )
    report = keys.groupBy("ano").agg(
        F.sum("_records").alias("records"),
        F.coalesce(F.sum(F.when(~valid, F.col("_records"))), F.lit(0)).alias("rejected"),
        F.sum("_repeated").alias("repeated_records"),
        F.count(F.when(valid & F.col("_corrected"), 1)).alias("corrected_keys"),
        F.coalesce(F.sum(F.when(valid, F.col("_late"))), F.lit(0)).alias("late_readings"),
        F.try_divide(F.sum(F.when(valid, F.col("_delay"))), F.sum(F.when(valid, F.col("_records")))).alias("mean_delay_days"),
    )
    return report.select(
        "ano",
        F.col("records").cast("bigint"),
        F.col("rejected").cast("bigint"),
        F.col("repeated_records").cast("bigint"),
        F.col("corrected_keys").cast("bigint"),
        F.col("late_readings").cast("bigint"),
        "mean_delay_days",
    )
