"""Cleaned generation as a star for business-intelligence tools: a fact table with month, source and plant dimensions.

Every table is written as Parquet and as comma-separated text with a header.
The export fails if a key of the fact table doesn't have exactly one row in its
dimension, since tools would then drop or double energy without a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.functions.labels import OTHER
from gridmix.functions.numeric import dbl, dsum
from gridmix.operators.prepare import calendar_columns, classify_source
from gridmix.plans.assets import plants
from gridmix.plans.generation import fact_table
from gridmix.session import work_dir
from gridmix.sources.tables_io import written

MONTH_COLUMNS = ["year", "month", "quarter", "half", "year_month"]


def month_key() -> Column:
    return F.coalesce(F.year("period") * 100 + F.month("period"), F.lit(0)).alias("month_key")


def generation_facts(fact: DataFrame) -> DataFrame:
    """Energy per month, source, subsystem and plant. A missing month has key 0, a missing subsystem is ``Outro``."""
    keys = [month_key(), F.col("source"), F.coalesce("subsystem", F.lit(OTHER)).alias("subsystem"), F.col("id_usina")]
    return fact.groupBy(*keys).agg(dbl(dsum("gwh")).alias("gwh"), F.count("*").alias("fact_rows"))


def month_dimension(fact: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last one with generation, and key 0 for rows without a month."""
    ends = fact.agg(F.min("period").alias("first"), F.max("period").alias("last"))
    months = ends.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH"))).alias("period"))
    none = fact.sparkSession.range(1).select(F.lit(None).cast("date").alias("period"))
    return calendar_columns(months.union(none)).select(month_key(), *MONTH_COLUMNS)


def source_dimension(fact: DataFrame) -> DataFrame:
    return classify_source(fact.select("source").distinct()).select("source", "source_type", "source_group", "is_renewable")


def plant_dimension(fact: DataFrame, register: DataFrame) -> DataFrame:
    """One row for each plant that generates or is registered; what the register doesn't know is NULL."""
    return fact.select("id_usina").union(register.select("id_usina")).distinct().join(register, "id_usina", "left")


def check_keys(facts: DataFrame, dimension: DataFrame, key: str) -> None:
    """Raise unless every ``key`` of ``facts`` has exactly one row in ``dimension``."""
    rows = dimension.groupBy(F.col(key).alias("held")).agg(F.count("*").alias("n"))
    keys = facts.select(key).distinct()
    wrong = keys.join(rows, F.col(key).eqNullSafe(F.col("held")), "left").where("coalesce(n, 0) != 1").select(key).limit(5).collect()
    if wrong:
        raise ValueError(f"no single row in the dimension for {key} {[row[0] for row in wrong]}")


def export_star(spark: SparkSession, fact: DataFrame, register: DataFrame, out: str) -> DataFrame:
    """Write the four tables below ``out`` and return the fact table as written."""
    tables = {
        "generation": generation_facts(fact),
        "months": month_dimension(fact),
        "sources": source_dimension(fact),
        "plants": plant_dimension(fact, register),
    }
    tables = {name: written(spark, table, f"{out}/{name}") for name, table in tables.items()}
    for name, key in (("months", "month_key"), ("sources", "source"), ("plants", "id_usina")):
        check_keys(tables["generation"], tables[name], key)
    # keys keep their spaces, or they would no longer match in the text files
    text = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name, table in tables.items():
        table.write.mode("overwrite").options(**text).csv(f"{out}/{name}_csv")
    return tables["generation"]


def bi_star_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return export_star(spark, fact_table(spark, root), plants(spark, root), out or work_dir(spark, "star_export"))
