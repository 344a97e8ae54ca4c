"""The plant capacity register: parsing, latest snapshot, history and capacity reports.

Register text keeps Brazilian number and date formats: capacity in kW with
``.`` for thousands and ``,`` for decimals, dates as ``dd/MM/yyyy``. A plant
has a few snapshots over time; (plant, snapshot time) fixes the whole row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import REGISTER_ORIGIN_TO_SOURCE, lookup
from gridmix.functions.numeric import dbl
from gridmix.operators.feed import PLAIN_DECIMAL

IN_OPERATION = "Operação"
CAPACITY_SCALE = 5


def parse_capacity_mw(text: Column) -> Column:
    """``18.599,15`` kW -> 18.59915 MW; NULL when missing or unreadable."""
    plain = F.translate(F.regexp_replace(F.trim(text), r"\.", ""), ",", ".")
    return F.when(plain.rlike(PLAIN_DECIMAL), plain.try_cast("double") / 1000.0)


def parse_register_date(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(F.trim(text), F.lit("dd/MM/yyyy")))


def parsed_register(register: DataFrame) -> DataFrame:
    """Register rows with parsed capacity, operation date, state and source."""
    origin = F.col("dsc_origem")
    return register.withColumns(
        {
            "capacity_mw": parse_capacity_mw(F.col("mda_potencia_kw")),
            "operation_date": parse_register_date(F.col("dat_entrada_operacao")),
            "uf": F.upper(F.trim(F.col("sig_uf"))),
            "source": lookup(origin, REGISTER_ORIGIN_TO_SOURCE, origin),
        }
    )


def unreadable_counts(register: DataFrame) -> DataFrame:
    """Rows whose capacity or operation date is present but cannot be read (for logging)."""
    p = parsed_register(register)

    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")

    return p.agg(
        F.count(F.when(present("mda_potencia_kw") & F.col("capacity_mw").isNull(), 1)).alias("unreadable_capacity"),
        F.count(F.when(present("dat_entrada_operacao") & F.col("operation_date").isNull(), 1)).alias("unreadable_date"),
    )


PLANT_COLUMNS = ["id_usina", "ceg", "name", "uf", "source", "status", "capacity_mw", "operation_date", "updated_at"]


def latest_snapshot(register: DataFrame) -> DataFrame:
    """One row per plant from its latest snapshot: the plant dimension.

    ``max(struct(dat_atualizacao, ...))`` per plant is combined map-side;
    repeated snapshot rows collapse because they are equal.
    """
    p = parsed_register(register).select(
        "id_usina",
        F.col("dat_atualizacao").alias("updated_at"),
        "ceg",
        F.col("nom_empreendimento").alias("name"),
        "uf",
        "source",
        F.col("dsc_situacao").alias("status"),
        "capacity_mw",
        "operation_date",
    )
    return newest_per_plant(p)


def newest_per_plant(rows: DataFrame) -> DataFrame:
    """The row of each plant's newest snapshot, among plant rows of any number of deliveries."""
    fields = ["updated_at"] + [c for c in PLANT_COLUMNS if c not in ("id_usina", "updated_at")]
    best = rows.groupBy("id_usina").agg(F.max(F.struct(*fields)).alias("_b"))
    return best.select("id_usina", *[F.col(f"_b.{c}").alias(c) for c in fields]).select(*PLANT_COLUMNS)


def register_snapshots(register: DataFrame) -> DataFrame:
    """Status and capacity of each plant at each snapshot, copies included."""
    return parsed_register(register).select(
        "id_usina", F.col("dat_atualizacao").alias("valid_from"), F.col("dsc_situacao").alias("status"), "capacity_mw"
    )


def validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Validity intervals of each plant's status and capacity.

    A window per plant orders its few snapshots; ``valid_to`` is the next
    snapshot time, NULL for the current one. A snapshot delivered again
    changes nothing.
    """
    snaps = snapshots.groupBy("id_usina", "valid_from").agg(F.max(F.struct("status", "capacity_mw")).alias("_s"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("id_usina").orderBy("valid_from"))
    return snaps.withColumn("valid_to", valid_to).select(
        "id_usina", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "_s.status", "_s.capacity_mw"
    )


def register_history(register: DataFrame) -> DataFrame:
    return validity_intervals(register_snapshots(register))


def capacity_by_source_state(plants: DataFrame) -> DataFrame:
    """Plants, known capacity and plants of unknown capacity per source, state and status."""
    cap = F.col("capacity_mw")
    return plants.groupBy("source", "uf", "status").agg(
        F.count(F.lit(1)).alias("plants"),
        dbl(F.coalesce(F.sum(cap.cast(f"decimal(24,{CAPACITY_SCALE})")), F.lit(0))).alias("capacity_mw"),
        F.count(F.when(cap.isNull(), 1)).alias("unknown_capacity"),
    )


def capacity_additions_by_year(plants: DataFrame) -> DataFrame:
    """Capacity entering operation per year and source, with the running total per source."""
    operating = plants.where((F.col("status") == IN_OPERATION) & F.col("operation_date").isNotNull())
    per = operating.groupBy(F.year("operation_date").alias("year"), "source").agg(
        F.count(F.lit(1)).alias("plants"),
        F.sum(F.coalesce(F.col("capacity_mw"), F.lit(0.0)).cast(f"decimal(24,{CAPACITY_SCALE})")).alias("_mw"),
    )
    running = F.sum("_mw").over(
        Window.partitionBy("source").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per.select("year", "source", "plants", dbl("_mw").alias("added_mw"), dbl(running).alias("cumulative_mw"))


def plant_capacity_factor(plant_monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Per plant and year: mean monthly output over installed capacity.

    Plants missing from the register are left out (inner equi-join on the
    plant id); the planner broadcasts the register side when its measured
    size is small enough.
    """
    per_year = plant_monthly.groupBy("id_usina", F.year("period").alias("year")).agg(
        F.count(F.lit(1)).alias("months"), F.avg("avg_mw").alias("avg_mw")
    )
    joined = per_year.join(plants.select("id_usina", "capacity_mw"), "id_usina")
    return joined.select(
        "id_usina",
        "year",
        "months",
        "avg_mw",
        "capacity_mw",
        F.try_divide(F.col("avg_mw"), F.col("capacity_mw")).alias("capacity_factor"),
    )


def capacity_weighted_output(plant_factors: DataFrame, plants: DataFrame) -> DataFrame:
    """Per year and registered source: how hard the fleet with known capacity is used.

    Over plants with a positive registered capacity: plants, the sum of their
    mean output in the year, the sum of their capacity, and the fleet
    capacity factor (output over capacity). Reads the per-plant factors, so
    the feed is reduced to one row per plant and year before this join.
    """
    known = plant_factors.where(F.col("capacity_mw") > 0).join(plants.select("id_usina", "source"), "id_usina")
    per = known.groupBy("year", "source").agg(
        F.count(F.lit(1)).alias("plants"),
        F.sum("avg_mw").alias("output_mw"),
        F.sum(F.col("capacity_mw").cast(f"decimal(24,{CAPACITY_SCALE})")).cast("double").alias("capacity_mw"),
    )
    return per.select(
        "year", "source", "plants", "output_mw", "capacity_mw",
        F.try_divide(F.col("output_mw"), F.col("capacity_mw")).alias("capacity_factor"),
    )
