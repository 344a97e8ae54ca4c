"""Jobs over the landed generation feed.

The checked feed is written once, partitioned by outcome, so validation
reads the raw feed a single time and both the clean readings and the
quarantine come from that one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators import feed as ops
from gridmix.operators.marts import annual_by_source
from gridmix.operators.prepare import clean_and_enrich
from gridmix.session import use_utc, work_dir
from gridmix.sources.tables_io import folders_open_at_once, written
from gridmix.tables import GENERATION_FEED, read_table

RAW_TEXT_COLUMNS = [c for c in ops.FEED_COLUMNS if c not in ops.READING_COLUMNS]


def feed_table(spark: SparkSession, root: str) -> DataFrame:
    """The landed generation feed. Its text times are UTC wall-clock times, so
    the session is set to UTC: months and years derived from reading instants
    then fall where the text says."""
    use_utc(spark)
    return read_table(spark, root, GENERATION_FEED)


def check_feed(spark: SparkSession, feed: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate the feed in one pass; returns (clean readings, quarantine), both read back.

    Rejected rows keep their original text; valid rows keep only the parsed
    reading (their raw text columns are stored as NULL).
    """
    tagged = ops.with_parsed(feed)
    rejected = F.col("reason").isNotNull()
    checked = tagged.select(
        *ops.READING_COLUMNS,
        *[F.when(rejected, F.col(c)).alias(c) for c in RAW_TEXT_COLUMNS],
        "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("valid")).alias("outcome"),
    )
    with folders_open_at_once(spark, 2):
        checked.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    readings = stored.where(F.col("outcome") == "valid").select(*ops.READING_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "rejected").select(*ops.FEED_COLUMNS, "reason")
    return readings, quarantine


def feed_clean_readings(spark: SparkSession, root: str) -> DataFrame:
    return ops.clean_readings(feed_table(spark, root))


def feed_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the clean readings and the quarantine; return the quarantine."""
    _, quarantine = check_feed(spark, feed_table(spark, root), out or work_dir(spark, "feed_quarantine"))
    return quarantine


def feed_dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedup_latest(ops.clean_readings(feed_table(spark, root)))


def feed_monthly_rollup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the monthly raw table rolled up from the latest readings and return it."""
    out = out or work_dir(spark, "feed_monthly_rollup")
    rollup = ops.monthly_rollup(feed_dedup_latest(spark, root))
    return written(spark, rollup, f"{out}/monthly_raw")


def feed_annual_by_source(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """From the landed feed to annual energy and shares per source, writing every stage.

    Writes the checked feed (readings and quarantine), the monthly raw
    table, the fact table (partitioned by year) and the annual table.
    """
    out = out or work_dir(spark, "feed_annual_by_source")
    readings, _ = check_feed(spark, feed_table(spark, root), out)
    monthly = written(spark, ops.monthly_rollup(ops.dedup_latest(readings)), f"{out}/monthly_raw")
    raw = monthly.select("period", "year", "month", "quarter", "source", "subsystem", "mwmed")
    fact = written(spark, clean_and_enrich(raw), f"{out}/fact", ["year"])
    return written(spark, annual_by_source(fact), f"{out}/annual")


def plant_monthly_generation(spark: SparkSession, root: str) -> DataFrame:
    return ops.plant_monthly_generation(feed_dedup_latest(spark, root))


def top_plants_by_generation(spark: SparkSession, root: str) -> DataFrame:
    return ops.top_plants(feed_dedup_latest(spark, root))


def approx_reporting_plants(spark: SparkSession, root: str) -> DataFrame:
    return ops.reporting_plants(ops.clean_readings(feed_table(spark, root)))


def feed_landing_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landing window year: rejected, repeated, corrected and late feed records."""
    return ops.landing_quality(feed_table(spark, root))
