"""Landing yearly feed payloads: one JSON array of records per ``year=YYYY`` folder.

The generation and load feeds are delivered as one payload per calendar
year. The reader scans the payload root once; the year range becomes a
filter on the ``year`` partition column, so folders outside it are never
listed for reading. Payloads that are not valid JSON yield no rows
(``DROPMALFORMED``) and do not stop the job; years in the range that land
no rows are logged. A multi-line JSON file is parsed by one task, so large
years should arrive as several files in their folder.

The landed table is written partitioned by the window year with dynamic
partition overwrite, so a rerun replaces each landed year without
duplicating rows and leaves the other years as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from gridmix.sources.tables_io import folders_open_at_once

log = logging.getLogger(__name__)

GENERATION_PAYLOAD_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in [
            "id_usina",
            "ceg",
            "nom_usina",
            "din_instante",
            "id_subsistema",
            "nom_subsistema",
            "nom_tipousina",
            "val_geracao",
            "landed_at",
        ]
    ]
)
GENERATION_COLUMNS = [
    "id_usina",
    "ceg",
    "nom_usina",
    "din_instante",
    "id_subsistema",
    "nom_subsistema",
    "nom_tipousina",
    "val_geracao",
    "landed_at",
    "ano",
]
LOAD_TYPES = {
    "cod_areacarga": "string",
    "id_subsistema": "string",
    "nom_subsistema": "string",
    "din_instante": "string",
    "val_cargaenergiamwmed": "double",
    "val_cargaprogramada": "double",
}
LOAD_COLUMNS = list(LOAD_TYPES) + ["landed_at", "ano"]


def parse_landing_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` as a UTC instant."""
    t = F.concat(F.trim(text), F.lit(" +0000"))
    return F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS Z")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def read_yearly_payloads(
    spark: SparkSession, root: str, first_year: int, last_year: int, schema: StructType | None = None
) -> DataFrame:
    """All records of readable payloads under ``root/year=YYYY`` for an inclusive year range.

    With ``schema`` the records are read with it; without, the schema is
    inferred from every payload and fields are merged by name, so a field
    that appears only in later years is NULL in earlier ones.
    """
    reader = spark.read.option("multiLine", True).option("mode", "DROPMALFORMED")
    if schema is not None:
        reader = reader.schema(StructType([*schema.fields, StructField("year", IntegerType())]))
    records = reader.json(root)
    if "year" not in records.columns:
        return records.withColumn("ano", F.lit(None).cast("int")).where(F.lit(False))
    return records.where(F.col("year").between(first_year, last_year)).withColumn("ano", F.col("year").cast("int")).drop("year")


def conform(records: DataFrame, types: dict[str, str], columns: list[str]) -> DataFrame:
    """Cast known fields leniently, add the missing ones as NULL, parse the landing time and keep further fields as text."""
    present = set(records.columns)
    typed = [
        (F.col(c).try_cast(t) if c in present else F.lit(None).cast(t)).alias(c) for c, t in types.items()
    ]
    landed = parse_landing_time(F.col("landed_at")) if "landed_at" in present else F.lit(None).cast("timestamp")
    further = sorted(present - set(columns))
    kept = [F.to_json(c).alias(c) if isinstance(records.schema[c].dataType, StructType) else F.col(c).cast("string") for c in further]
    return records.select(*typed, landed.alias("landed_at"), F.col("ano"), *kept).select(*columns, *further)


def land_generation_payloads(spark: SparkSession, root: str, first_year: int, last_year: int) -> DataFrame:
    """Generation feed records of the range, fields as delivered, tagged with the window year."""
    records = read_yearly_payloads(spark, root, first_year, last_year, GENERATION_PAYLOAD_SCHEMA)
    types = {f.name: "string" for f in GENERATION_PAYLOAD_SCHEMA.fields if f.name != "landed_at"} | {"id_usina": "bigint"}
    return conform(records, types, GENERATION_COLUMNS)


def land_load_payloads(spark: SparkSession, root: str, first_year: int, last_year: int) -> DataFrame:
    """Load feed records of the range; the column set is the union of fields seen in any year."""
    return conform(read_yearly_payloads(spark, root, first_year, last_year), LOAD_TYPES, LOAD_COLUMNS)


def land(spark: SparkSession, landed: DataFrame, target: str, first_year: int, last_year: int) -> DataFrame:
    """Write the landed records to ``target`` (one partition per window year) and read them back.

    Years of the range that land no rows, being unreadable or empty, are
    logged. What an earlier run landed for them stays in ``target``, but is
    not among the rows returned.
    """
    columns, schema, years = landed.columns, landed.schema, range(first_year, last_year + 1)
    seen = Observation("landed years")
    observed = landed.observe(seen, *[F.max((F.col("ano") == y).cast("int")).alias(str(y)) for y in years])
    with folders_open_at_once(spark, len(years)):
        observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ano").parquet(target)
    found = [y for y in years if seen.get.get(str(y))]
    for year in sorted(set(years) - set(found)):
        log.warning("payload for %s landed no rows: unreadable or empty, skipped", year)
    return spark.read.schema(schema).parquet(target).where(F.col("ano").isin(found)).select(*columns)
