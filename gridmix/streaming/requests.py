"""Answering dashboard requests continuously as they arrive.

The fact table is fixed during a run, so its month profile is computed
once and staged as a table; each micro-batch of requests is answered against it and
written to the answers table under its batch id with overwrite. A batch
replayed after a failure replaces its own answers, so every request is
answered exactly once in the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.operators.requests import answer_requests, energy_cube, month_profile
from gridmix.sources.tables_io import overwrite_partitions, staged
from gridmix.streaming.feeds import file_stream, run_until_caught_up


def stream_request_answers(
    spark: SparkSession, fact: DataFrame, source: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    profile, _ = staged(month_profile(energy_cube(fact)), "request-month-profile")

    def handle(batch: DataFrame, batch_id: int) -> None:
        answers = answer_requests(profile, batch).withColumn("batch_id", F.lit(batch_id))
        overwrite_partitions(answers, f"{out}/answers", ["batch_id"])

    run_until_caught_up(file_stream(spark, source, files_per_batch), handle, checkpoint)
    return spark.read.parquet(f"{out}/answers").drop("batch_id")
