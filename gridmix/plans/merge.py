"""Upserts into month-partitioned tables keyed by (entity, time).

A merge only ever adds files: the latest row per key of the incoming rows is
appended to its month's folder, and readers pick the latest row per key
(the last landing wins, then the greater value). Nothing is deleted or
rewritten, so a merge that stops midway loses no earlier row, and a batch
merged again, in part or in whole, changes no result. The cost of a merge
follows the batch, not the months it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators import feed as feed_ops
from gridmix.operators import load as load_ops
from gridmix.operators.feed import READING_KEYS, READING_ORDER, latest_per_key
from gridmix.session import unique_name
from gridmix.sources.tables_io import append_partitions, recorded

PERIOD = "period"
LOAD_KEYS, LOAD_ORDER = ["cod_areacarga", "day"], ["landed_at", "load_mw"]
VERSIONS_SCHEMA = "number int, path string"
READINGS_SCHEMA = (
    "id_usina bigint, instant timestamp, source string, subsystem string, mw double, ano int, landed_at timestamp, period date"
)


def merge_latest(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    keys: list[str],
    order: list[str],
    columns: list[str],
    then: Callable[[DataFrame], None] | None = None,
) -> list:
    """Upsert ``incoming`` (with a ``period`` column) into ``target``; returns the touched months.

    ``then`` receives the current rows of the touched months (all of them,
    not just the incoming ones), e.g. to refresh a rollup of those months.
    """
    fresh = latest_per_key(incoming.select(*columns, PERIOD), keys, order, [*columns, PERIOD])
    append_partitions(fresh, target, [PERIOD])
    months = sorted(r[PERIOD] for r in incoming.select(PERIOD).distinct().collect())
    if then is not None and months:
        stored = spark.read.schema(fresh.schema).parquet(target).where(F.col(PERIOD).isin(months))
        then(latest_per_key(stored, keys, order, [*columns, PERIOD]))
    return months


def merge_readings(
    spark: SparkSession, readings: DataFrame, target: str, then: Callable[[DataFrame], None] | None = None
) -> list:
    """Upsert generation readings keyed by (plant, instant) into ``target``."""
    return merge_latest(
        spark,
        feed_ops.with_month(readings),
        target,
        READING_KEYS,
        READING_ORDER,
        feed_ops.READING_COLUMNS,
        then,
    )


def merge_daily_load(
    spark: SparkSession, daily: DataFrame, target: str, then: Callable[[DataFrame], None] | None = None
) -> list:
    """Upsert clean daily load keyed by (area, day) into ``target``."""
    with_period = daily.withColumn(PERIOD, F.to_date(F.date_trunc("month", F.col("day"))))
    return merge_latest(
        spark,
        with_period,
        target,
        LOAD_KEYS,
        LOAD_ORDER,
        load_ops.DAILY_COLUMNS,
        then,
    )


def merge_window(spark: SparkSession, feed_batch: DataFrame, target: str) -> list:
    """Merge one landed window of the generation feed into the clean readings table at ``target``."""
    return merge_readings(spark, feed_ops.clean_readings(feed_batch), target)


def clean_readings_table(spark: SparkSession, target: str) -> DataFrame:
    """The latest reading per plant and instant of the table at ``target``."""
    stored = spark.read.schema(READINGS_SCHEMA).parquet(target)
    return latest_per_key(stored, READING_KEYS, READING_ORDER, feed_ops.READING_COLUMNS)


def current_readings(spark: SparkSession, store: str) -> str:
    """The folder that holds the readings table of ``store`` now: the first one, or the last compacted one."""
    versions = recorded(spark, f"{store}/versions", VERSIONS_SCHEMA)
    return max(versions, default=(0, f"{store}/readings"))[1]


def compact_readings(spark: SparkSession, store: str) -> DataFrame:
    """Replace the readings table of ``store`` by one without repeated and superseded readings.

    The compacted table is written beside the old one, and one appended line
    then makes it the current one, so a stop midway leaves the old table in
    place. No file is deleted. Returns per year of the reading how many rows
    there were and are, and how many went as repeats of the reading that stays
    (same landing and value) or as superseded ones.
    """
    old = current_readings(spark, store)
    number = 1 + len(recorded(spark, f"{store}/versions", VERSIONS_SCHEMA))
    new = f"{store}/{unique_name(f'readings-{number}')}"
    stored = spark.read.schema(READINGS_SCHEMA).parquet(old)
    rest = [c for c in feed_ops.READING_COLUMNS if c not in READING_KEYS + READING_ORDER]
    # copies are counted in each task before the shuffle
    alike = stored.groupBy(*READING_KEYS, *READING_ORDER).agg(F.max(F.struct(*rest)).alias("rest"), F.count("*").alias("copies"))
    kept = alike.groupBy(*READING_KEYS).agg(
        F.max(F.struct(*READING_ORDER, "rest", "copies")).alias("kept"), F.sum("copies").alias("versions")
    )
    # each reading is stored with the rows it stands for, so the report needs no second pass over the old table
    latest = kept.select(*READING_KEYS, "kept.*", "versions").select("*", "rest.*").drop("rest")
    append_partitions(feed_ops.with_month(latest), new, [PERIOD])
    spark.createDataFrame([(number, new)], VERSIONS_SCHEMA).write.mode("append").parquet(f"{store}/versions")
    compacted = spark.read.schema(f"{READINGS_SCHEMA}, copies bigint, versions bigint").parquet(new)
    return compacted.groupBy(F.year(PERIOD).alias("year")).agg(
        F.sum("versions").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.sum(F.col("copies") - 1).alias("repeats_removed"),
        F.sum(F.col("versions") - F.col("copies")).alias("superseded_removed"),
    )
