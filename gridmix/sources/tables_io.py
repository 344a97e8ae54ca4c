"""Parquet table writes used by the jobs: overwrite, partitioned overwrite and upsert.

A job that writes a table reads it back before going on, which cuts the
lineage: a lost executor then recomputes from the written files, not from
the raw input. Upserts append only, so no stop midway can lose stored rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession

from gridmix.session import work_dir

log = logging.getLogger(__name__)


def rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The ``rebalance`` hint lets adaptive execution merge small output
    partitions and split skewed ones, so each table partition gets a few
    files of reasonable size instead of one file per task.
    """
    return df.hint("rebalance", *partition_by)


@contextmanager
def folders_open_at_once(spark: SparkSession, most: int) -> Iterator[None]:
    """Partitioned writes inside keep up to ``most`` folders open, so that no task must hold and sort its rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, "0")
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite the table at ``path`` (never append)."""
    if partition_by:
        rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; others stay as they are."""
    rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).parquet(path)


def append_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Add rows to their partitions; nothing that is stored is touched."""
    rebalanced(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def appended(df: DataFrame, path: str) -> DataFrame:
    """Add ``df`` to the table at ``path`` and return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the table read back, columns in ``df``'s order."""
    columns, schema = df.columns, df.schema
    write_table(df, path, partition_by)
    return spark.read.schema(schema).parquet(path).select(*columns)


def recorded(spark: SparkSession, path: str, schema: str) -> list[Row]:
    """The rows of a small log table at ``path``; none if nothing was ever appended to it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        return []
    return spark.read.schema(schema).parquet(path).collect()


def staged(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once to a new folder under the shared checkpoint root and read it back.

    The result has no lineage back to the inputs of ``df``, so it can
    replace the table it was computed from. Returns the rows and the folder.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    schema = df.schema
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path), path


def remove_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that :func:`staged` created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
