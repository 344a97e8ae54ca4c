"""Shared steps of the corpus operators: row keys, membership bitmaps and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmix.sources.tables_io import staged

BITMAP_WORDS = 1 << 16
#: Rows reach Python tasks in batches of this size at most; a number of rows alone doesn't bound the memory of long texts.
BATCH_BYTES = 1 << 23


def bound_batches(spark: SparkSession) -> None:
    """Sets BATCH_BYTES for the session, unless it has a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a key that tells rows apart even where ids are null or repeated."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that later steps don't repeat its work."""
    bound_batches(df.sparkSession)
    return staged(df, name)[0]


def bitmap_of(keys: DataFrame, column: str) -> DataFrame:
    """A bitmap of 4 million slots in which the slot of every key is set, as a table of 65,536 words at most.

    It doesn't grow with the table of keys, so it can always be broadcast; a
    fuller bitmap lets more rows pass, so it may only stand before an exact join.
    """
    slot = F.col(column).bitwiseAND(BITMAP_WORDS * 64 - 1)
    return (
        keys.select(F.shiftright(slot, 6).alias("bitmap_word"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
        .groupBy("bitmap_word")
        .agg(F.bit_or("bit").alias("bitmap_bits"))
    )


def words_of_bitmap(bitmap: DataFrame) -> np.ndarray:
    """The bitmap as an array of 512 KB, for tasks in Python."""
    words = np.zeros(BITMAP_WORDS, dtype=np.int64)
    for word, bits in bitmap.collect():
        words[word] = bits
    return words


def possible_members(df: DataFrame, column: str, bitmap: DataFrame, members: bool = True) -> DataFrame:
    """Rows whose key may be in the bitmap's table, or with ``members=False`` the rest, which certainly isn't.

    Either way rows are told apart before any shuffle.
    """
    word = F.shiftright(F.col(column).bitwiseAND(BITMAP_WORDS * 64 - 1), 6)
    held = (word == F.col("bitmap_word")) & (F.expr(f"getbit(bitmap_bits, cast({column} & 63 as int))") == 1)
    return df.join(F.broadcast(bitmap), held, "left_semi" if members else "left_anti")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``a``-``b``: each node with the smallest node of its component.

    Alternates the large-star and small-star steps, which keep one row for
    each link and never gather a component; every round is written down.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written_once(small.union(lowest).distinct(), "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        seen = state


def numbered(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """``df`` with ``place``: its row's number from 0 in the order of ``columns``.

    Rows are dealt out by ranges and written, which fixes them; the only
    window over the whole table has one row for each partition.
    """
    ordered = df.repartitionByRange(*columns).sortWithinPartitions(*columns)
    ordered = written_once(
        ordered.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), name
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return ordered.join(F.broadcast(starts), "part").withColumn("place", F.col("first") + F.col("at")).drop("part", "at", "first")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs``, all columns as they are, without the rows that have one of ``keys`` (see :func:`keyed`)."""
    name = "key_of_dropped_row"
    keys = written_once(keys.select(F.col("row_key").alias(name)).distinct(), "dropped")
    named, bitmap = docs.withColumn(name, F.xxhash64("doc_id", "text")), bitmap_of(keys, name)
    checked = possible_members(named, name, bitmap).join(keys, name, "left_anti")
    return possible_members(named, name, bitmap, members=False).union(checked.select(*named.columns)).drop(name)
