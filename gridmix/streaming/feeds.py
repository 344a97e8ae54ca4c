"""Structured Streaming upkeep of the feed tables.

Feed files landing in a folder are read as a stream and each micro-batch
is merged into month-partitioned tables with ``foreachBatch``:

* readings: the latest reading per (plant, instant), an idempotent upsert;
* monthly: the monthly rollup, recomputed for the months a batch touched;
* late and quarantine side outputs, written per batch id with overwrite.

Progress lives in the checkpoint location. Merges only add rows and readers
pick the latest per key; rollups and side outputs are rebuilt by the batch
that wrote them. A batch replayed after a failure therefore neither loses
nor double-counts rows, and the final tables do not depend on how
the stream was cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators import feed as feed_ops
from gridmix.operators import load as load_ops
from gridmix.plans.merge import clean_readings_table, merge_daily_load, merge_readings
from gridmix.sources.tables_io import overwrite_partitions

LATE_AFTER_DAYS = 400


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream, with the schema of the files already there."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in micro-batches, then stop; progress is saved in ``checkpoint``.

    Handlers persist the parsed rows of a micro-batch while they write its
    outputs, so each batch is read and parsed once however many outputs it feeds.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _side_output(df: DataFrame, path: str, batch_id: int) -> None:
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


def refresh_monthly(merged_months: DataFrame, target: str) -> None:
    """Recompute the monthly rollup of the months whose merged readings are given."""
    rows = merged_months.select(*feed_ops.READING_COLUMNS)
    overwrite_partitions(feed_ops.monthly_rollup(rows), target, ["period"])


def stream_feed_monthly(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None,
    late_after_days: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Keep the monthly rollup of the feed up to date; returns the rollup after catching up.

    Readings landed more than ``late_after_days`` after their instant go to
    ``out/late`` and are not counted.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        readings = feed_ops.clean_readings(batch).persist()
        try:
            late = F.col("landed_at") > F.col("instant") + F.expr(f"INTERVAL {late_after_days} DAYS")
            _side_output(readings.where(late), f"{out}/late", batch_id)
            merge_readings(
                s, readings.where(~late), f"{out}/readings", then=lambda rows: refresh_monthly(rows, f"{out}/monthly")
            )
        finally:
            readings.unpersist()

    run_until_caught_up(file_stream(spark, source, files_per_batch), handle, checkpoint)
    columns = ["period", "year", "month", "quarter", "source", "subsystem", "mwmed", "plants", "readings"]
    return spark.read.parquet(f"{out}/monthly").select(*columns)


def stream_feed_dedup(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Upsert feed readings into ``out/readings`` as they arrive; invalid rows go to ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = feed_ops.with_parsed(batch).persist()
        try:
            rejected = parsed.where(F.col("reason").isNotNull()).select(*feed_ops.FEED_COLUMNS, "reason")
            _side_output(rejected, f"{out}/quarantine", batch_id)
            valid = parsed.where(F.col("reason").isNull()).select(*feed_ops.READING_COLUMNS)
            merge_readings(s, valid, f"{out}/readings")
        finally:
            parsed.unpersist()

    run_until_caught_up(file_stream(spark, source, files_per_batch), handle, checkpoint)
    return clean_readings_table(spark, f"{out}/readings")


def stream_load_monthly(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep monthly subsystem load up to date as load records arrive; corrections replace values."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        parsed = load_ops.with_parsed(batch).persist()
        try:
            rejected = parsed.where(F.col("reason").isNotNull()).select(*batch.columns, "reason")
            _side_output(rejected, f"{out}/quarantine", batch_id)
            def refresh(rows: DataFrame) -> None:
                daily = rows.select(*load_ops.DAILY_COLUMNS)
                overwrite_partitions(load_ops.monthly_load(daily), f"{out}/monthly", ["period"])

            merge_daily_load(s, load_ops.daily_from_parsed(parsed), f"{out}/daily", then=refresh)
        finally:
            parsed.unpersist()

    run_until_caught_up(file_stream(spark, source, files_per_batch), handle, checkpoint)
    return spark.read.parquet(f"{out}/monthly").select("period", "subsystem", "load_mwmed", "areas", "days")
