"""Reading the raw table from a priority list of candidate paths, and unions of batches."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmix.operators.prepare import energy_gwh

log = logging.getLogger(__name__)


def _scan(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame | None:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_first_available(spark: SparkSession, candidates: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Scan the first candidate that exists, even if it holds no rows; raise when none exists."""
    for path in candidates:
        df = _scan(spark, path, schema)
        if df is not None:
            log.info("reading raw table from %s", path)
            return df
    raise FileNotFoundError(f"none of the candidate paths exists: {list(candidates)}")


def conform_energy_calendar(df: DataFrame, decimals: int = 1) -> DataFrame | None:
    """Give every row gwh, month and year, or None when the table has neither gwh nor mwmed.

    A missing gwh is derived from mwmed (720-hour months, ``decimals``
    decimals, ties to even) and takes mwmed's place; a missing month and
    year are derived from period. Month and year are integers.
    """
    cols = df.columns
    if "gwh" not in cols:
        if "mwmed" not in cols:
            return None
        df = df.select(*[energy_gwh(F.col("mwmed"), decimals).alias("gwh") if c == "mwmed" else F.col(c) for c in cols])
    if "month" not in df.columns and "period" in df.columns:
        p = F.to_date(F.col("period"))
        df = df.withColumns({"month": F.month(p), "year": F.year(p)})
    return df.withColumns({"month": F.col("month").cast("int"), "year": F.col("year").cast("int")})


def read_conformed(spark: SparkSession, candidates: Sequence[str]) -> DataFrame:
    """The dashboard loader: the first existing candidate with energy or power, conformed."""
    for path in candidates:
        df = _scan(spark, path, None)
        if df is None:
            continue
        conformed = conform_energy_calendar(df)
        if conformed is None:
            log.info("skipping %s: it has neither gwh nor mwmed", path)
            continue
        return conformed
    raise FileNotFoundError(f"no usable candidate among {list(candidates)}")


def union_by_name(batches: Iterable[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union all batches aligned by column name; a column a batch lacks is NULL in its rows.

    Duplicates stay. ``columns`` fixes the output order (by default the
    order in which columns first appear).
    """
    frames = list(batches)
    if not frames:
        raise ValueError("no batches to union")
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.select(*columns) if columns else union
