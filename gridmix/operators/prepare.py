"""Cleaning the raw monthly table into the fact table.

Every step is a narrow transformation (no shuffle): parse, drop invalid
rows, recompute the calendar, classify the source and convert power to
energy. ``clean_and_enrich`` chains them; the result is called *fact*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType

from gridmix.functions.labels import OTHER, RENEWABLE_TYPE, SOURCE_TAXONOMY, lookup
from gridmix.functions.numeric import half_even

HOURS_PER_MONTH_FACTOR = (24, 30, 1000)


def strict_date(c: Column, name: str) -> Column:
    """Parse text to a date; non-null text that is not a date raises an error."""
    parsed = c.try_cast("date")
    return F.when(c.isNull(), F.lit(None).cast("date")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable date in column {name}: "), c)).cast("date")
    )


#: Decimal text as the measure is delivered; Spark's cast alone would also take Java's type suffixes, as in ``5d``.
MEASURE_TEXT = r"(?i)^\s*[+-]?(nan|inf(inity)?|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)\s*$"


def coerce_types(df: DataFrame, date_col: str = "period", measure_col: str = "mwmed") -> DataFrame:
    """Parse the date strictly and the measure leniently (bad text -> NULL).

    Decimal text, ``NaN`` and ``Infinity`` parse as such; any other text
    (``n/a``, a decimal comma) becomes NULL. No row is dropped.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    updates = {}
    if not isinstance(fields[date_col], DateType):
        source = F.col(date_col).cast("string") if not isinstance(fields[date_col], StringType) else F.col(date_col)
        updates[date_col] = strict_date(source, date_col)
    if not isinstance(fields[measure_col], DoubleType):
        text = F.col(measure_col).cast("string")
        updates[measure_col] = F.when(text.rlike(MEASURE_TEXT), text.try_cast("double"))
    return df.withColumns(updates) if updates else df


def valid_measure(m: Column) -> Column:
    """Not null, not NaN, not negative and finite; zero is valid."""
    return m.isNotNull() & ~F.isnan(m) & (m >= 0) & (m < float("inf"))


def drop_invalid(df: DataFrame, measure_col: str = "mwmed", source_col: str = "source") -> DataFrame:
    """Drop rows with a missing, NaN, negative or infinite measure or a missing source.

    Zeros, unknown sources and repeated rows are kept.
    """
    return df.where(valid_measure(F.col(measure_col)) & F.col(source_col).isNotNull())


def calendar_columns(df: DataFrame, date_col: str = "period") -> DataFrame:
    """Replace year, month and quarter by those of the date; add year_month and half."""
    d = F.col(date_col)
    month = F.month(d)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": month,
            "quarter": F.quarter(d),
            "year_month": F.date_format(d, "yyyy-MM"),
            "half": F.when(month <= 6, F.lit(1)).when(month > 6, F.lit(2)),
        }
    )


def classify_source(
    df: DataFrame, source_col: str = "source", taxonomy: dict[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Attach source_type, source_group and is_renewable by exact match; default ``Outro``."""
    taxonomy = taxonomy or SOURCE_TAXONOMY
    s = F.col(source_col)
    source_type = lookup(s, {k: v[0] for k, v in taxonomy.items()}, F.lit(OTHER))
    source_group = lookup(s, {k: v[1] for k, v in taxonomy.items()}, F.lit(OTHER))
    return df.withColumns(
        {"source_type": source_type, "source_group": source_group}
    ).withColumn("is_renewable", F.col("source_type") == F.lit(RENEWABLE_TYPE))


def energy_gwh(mwmed: Column, decimals: int = 2) -> Column:
    """Average MW over a month to GWh, counting every month as 720 hours.

    Evaluated as ``mwmed * 24 * 30 / 1000`` in that order, then rounded half to even.
    """
    hours, days, per_giga = HOURS_PER_MONTH_FACTOR
    return half_even(mwmed * hours * days / per_giga, decimals)


def power_to_energy(df: DataFrame, measure_col: str = "mwmed", out_col: str = "gwh") -> DataFrame:
    return df.withColumn(out_col, energy_gwh(F.col(measure_col)))


def clean_and_enrich(raw: DataFrame) -> DataFrame:
    """The raw monthly table -> the fact table."""
    return (
        raw.transform(coerce_types)
        .transform(drop_invalid)
        .transform(calendar_columns)
        .transform(classify_source)
        .transform(power_to_energy)
    )


DROP_REASONS = ["missing_measure", "infinite_measure", "negative_measure", "missing_source", "kept"]


def drop_reason(measure_col: str = "mwmed", source_col: str = "source") -> Column:
    m = F.col(measure_col)
    return (
        F.when(m.isNull() | F.isnan(m), F.lit("missing_measure"))
        .when(F.abs(m) == float("inf"), F.lit("infinite_measure"))
        .when(m < 0, F.lit("negative_measure"))
        .when(F.col(source_col).isNull(), F.lit("missing_source"))
        .otherwise(F.lit("kept"))
    )


def clean_drop_counts(raw: DataFrame) -> DataFrame:
    """Rows per cleaning outcome, plus ``kept_repeats``: kept rows that copy an earlier kept row.

    One shuffle: rows are grouped by all their columns (map-side combined, so
    a heavily repeated row costs one partial count per task), then a global
    aggregate is unpivoted so that every reason is present, even at 0.
    """
    tagged = coerce_types(raw).withColumn("_reason", drop_reason())
    copies = tagged.groupBy(*tagged.columns).agg(F.count(F.lit(1)).alias("_n"))
    sums = [F.coalesce(F.sum(F.when(F.col("_reason") == r, F.col("_n"))), F.lit(0)).alias(r) for r in DROP_REASONS]
    repeats = F.coalesce(F.sum(F.when(F.col("_reason") == "kept", F.col("_n") - 1)), F.lit(0)).alias("kept_repeats")
    totals = copies.agg(*sums, repeats)
    names = DROP_REASONS + ["kept_repeats"]
    stack = "stack({n}, {pairs}) as (reason, rows)".format(
        n=len(names), pairs=", ".join(f"'{r}', cast(`{r}` as bigint)" for r in names)
    )
    return totals.selectExpr(stack)
