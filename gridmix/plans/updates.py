"""Republishing the annual table after each delivery of the feed, with a log of every revised figure.

A step is one delivery. It writes its readings, the monthly table, the annual
table and the figures that changed to a folder of its own; one line appended to
the list of steps then publishes it. After a stop, steps that are listed are
skipped and the one that was cut off starts again, so no row is lost or logged
twice. Only months that a delivery touches are rolled up again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators import feed as ops
from gridmix.operators.marts import annual_by_source
from gridmix.operators.prepare import clean_and_enrich
from gridmix.plans.merge import PERIOD, READINGS_SCHEMA
from gridmix.session import unique_name, use_utc
from gridmix.sources.tables_io import append_partitions, recorded, written

STEPS_SCHEMA = "step int, path string"
RAW_COLUMNS = ["period", "year", "month", "quarter", "source", "subsystem", "mwmed"]
REVISIONS_SCHEMA = (
    "delivery int, year int, source string, old_gwh double, new_gwh double, old_share_pct double, new_share_pct double"
)


def revisions(before: DataFrame | None, after: DataFrame, delivery: int) -> DataFrame:
    """The (year, source) rows whose energy or share differs between two annual tables; a side that lacks the row is NULL."""

    def figures(annual: DataFrame, side: str) -> DataFrame:
        return annual.select("year", "source", F.col("total_gwh").alias(f"{side}_gwh"), F.col("share_pct").alias(f"{side}_share_pct"))

    old = figures(after.limit(0) if before is None else before, "old")
    both = old.join(figures(after, "new"), ["year", "source"], "full")
    same = F.col("old_gwh").eqNullSafe(F.col("new_gwh")) & F.col("old_share_pct").eqNullSafe(F.col("new_share_pct"))
    return both.where(~same).select(
        F.lit(delivery).alias("delivery"), "year", "source", "old_gwh", "new_gwh", "old_share_pct", "new_share_pct"
    )


def published(spark: SparkSession, store: str) -> DataFrame | None:
    """The annual table as of the last complete delivery."""
    steps = recorded(spark, f"{store}/steps", STEPS_SCHEMA)
    return spark.read.parquet(f"{max(steps).path}/annual") if steps else None


def update(spark: SparkSession, deliveries: Sequence[tuple[int, DataFrame]], store: str) -> DataFrame:
    """Take in feed deliveries in order, each with its number, and return the whole revision log of ``store``."""
    use_utc(spark)
    paths = [step.path for step in sorted(recorded(spark, f"{store}/steps", STEPS_SCHEMA))]
    for step, (delivery, feed) in list(enumerate(deliveries))[len(paths) :]:
        path = f"{store}/{unique_name(f'step-{step}')}"
        # repeated readings are sorted out once, when their months are rolled up
        append_partitions(ops.with_month(ops.clean_readings(feed)), f"{path}/readings", [PERIOD])
        fresh = spark.read.schema(READINGS_SCHEMA).parquet(f"{path}/readings")
        months = [row[0] for row in fresh.select(PERIOD).distinct().collect()]
        touched = fresh
        for earlier in paths:
            touched = touched.union(spark.read.schema(READINGS_SCHEMA).parquet(f"{earlier}/readings"))
        touched = touched.where(F.col(PERIOD).isin(months)).select(*ops.READING_COLUMNS)
        monthly = ops.monthly_rollup(ops.dedup_latest(touched)).select(*RAW_COLUMNS)
        if paths:
            monthly = monthly.union(spark.read.parquet(f"{paths[-1]}/monthly").where(~F.col(PERIOD).isin(months)).select(*RAW_COLUMNS))
        monthly = written(spark, monthly, f"{path}/monthly")
        annual = written(spark, annual_by_source(clean_and_enrich(monthly)), f"{path}/annual")
        before = spark.read.parquet(f"{paths[-1]}/annual") if paths else None
        revisions(before, annual, delivery).write.parquet(f"{path}/revisions")
        spark.createDataFrame([(step, path)], STEPS_SCHEMA).write.mode("append").parquet(f"{store}/steps")
        paths.append(path)
    if not paths:
        return spark.createDataFrame([], REVISIONS_SCHEMA)
    return spark.read.schema(REVISIONS_SCHEMA).parquet(*(f"{path}/revisions" for path in paths))
