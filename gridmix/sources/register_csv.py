"""Reading the plant register: a ``;``-separated Latin-1 CSV with a header line.

Lines longer than the header are dropped and short lines are padded with
NULL. Spark's permissive reader pads short lines itself but flags both
kinds as malformed in the corrupt-record column, so the fields of a
flagged line are counted outside quoted text: more fields than the
header means the line is dropped, fewer means it is kept padded. This
also catches a surplus field that is empty. Quoted separators stay inside
their field; empty fields read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

REGISTER_COLUMNS = [
    "id_usina",
    "ceg",
    "nom_empreendimento",
    "sig_uf",
    "sig_tipo_geracao",
    "dsc_origem",
    "dsc_situacao",
    "mda_potencia_kw",
    "dat_entrada_operacao",
    "dat_atualizacao",
]
CORRUPT = "_malformed_line"
SEP = ";"
QUOTED = r'"([^"]|"")*"'
CSV_OPTIONS = {"sep": SEP, "encoding": "ISO-8859-1", "header": "true", "quote": '"', "escape": '"'}


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the file's header line (only the first line is read)."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def field_count(line: F.Column) -> F.Column:
    """Number of fields of a CSV line, not counting separators inside quotes."""
    outside = F.regexp_replace(line, QUOTED, "")
    return F.length(outside) - F.length(F.regexp_replace(outside, SEP, "")) + 1


def read_register_csv(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Register rows of the CSV at ``path``; a missing file raises an error.

    Columns are named by the header line unless ``columns`` is given; all
    are text except ``id_usina`` (integer) and ``dat_atualizacao`` (a UTC
    timestamp) when present.
    """
    columns = columns or header_columns(spark, path)
    schema = StructType([StructField(c, StringType()) for c in columns] + [StructField(CORRUPT, StringType())])
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
        .csv(path)
    )
    kept = raw.where(F.col(CORRUPT).isNull() | (field_count(F.col(CORRUPT)) < len(columns)))
    typed = []
    for c in columns:
        if c == "id_usina":
            typed.append(F.trim(F.col(c)).try_cast("bigint").alias(c))
        elif c == "dat_atualizacao":
            stamp = F.concat(F.trim(F.col(c)), F.lit(" +0000"))
            typed.append(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss Z")).alias(c))
        else:
            typed.append(F.col(c))
    return kept.select(*typed)
