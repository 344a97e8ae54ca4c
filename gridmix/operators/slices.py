"""Dashboard slices: filter the fact table by a selection and compute its figures.

A :class:`Slice` is an inclusive year range, a set of months and a set of
sources (empty means all). Its predicate touches stored columns only, so it
is pushed into the Parquet scan. Every figure is computed from one
aggregate, energy per (year, source, source_type, is_renewable), which has at
most years x sources rows whatever the size of the fact table.

The headline figures (latest totals, endpoint growth, total change and the
leading source) are written once over *keyed* slices so that a single
slice and a whole log of dashboard requests share the same code: a single
slice has no key columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmix.functions.labels import SOLAR, WIND, month_label
from gridmix.functions.numeric import dbl, dsum, guarded_growth_pct, half_even, mean_of, ratio_pct
from gridmix.functions.text import fixed, signed
from gridmix.sources.tables_io import staged


@dataclass(frozen=True)
class Slice:
    first_year: int
    last_year: int
    months: tuple = ()
    sources: tuple = ()

    @classmethod
    def of(cls, year_range: Sequence[int], months: Iterable | None = None, sources: Iterable | None = None) -> "Slice":
        return cls(int(year_range[0]), int(year_range[1]), tuple(months or ()), tuple(sources or ()))

    @property
    def month_numbers(self) -> tuple[int, ...]:
        return tuple(int(str(m).strip()) for m in self.months)

    def predicate(self) -> Column:
        cond = F.col("year").between(self.first_year, self.last_year)
        if self.months:
            cond = cond & F.col("month").isin(*self.month_numbers)
        if self.sources:
            cond = cond & F.col("source").isin(*self.sources)
        return cond


def slice_filter(fact: DataFrame, selection: Slice) -> DataFrame:
    """Fact rows inside the slice; rows with a null year or month never match.

    The fact table's year is derived from ``period``, so the year range is
    also stated as a ``period`` range: that form reaches the Parquet scan as
    a pushed filter and skips row groups outside the years.
    """
    cond = selection.predicate()
    if "period" in fact.columns:
        lo = F.make_date(F.lit(selection.first_year), F.lit(1), F.lit(1))
        hi = F.make_date(F.lit(selection.last_year + 1), F.lit(1), F.lit(1))
        cond = cond & (F.col("period") >= lo) & (F.col("period") < hi)
    return fact.where(cond)


ANNUAL_KEYS = ["year", "source", "source_type", "is_renewable"]
CELL_KEYS = ["year", "month", "source", "source_type", "is_renewable"]


def slice_cells(sliced: DataFrame) -> DataFrame:
    """Exact energy and row count per (year, month, source) of the slice.

    Every panel of the dashboard is a further sum over these cells, so a
    refresh reduces the slice's rows once; the panels only touch the cells.
    """
    return sliced.groupBy(*CELL_KEYS).agg(dsum("gwh").alias("_g"), F.count(F.lit(1)).alias("_n"))


def _annual_exact(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact energy per key, year and source, from slice cells."""
    return cells.groupBy(*keys, *ANNUAL_KEYS).agg(F.sum("_g").alias("_g"))


def _shares(annual: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    year_total = F.sum("_g").over(Window.partitionBy(*keys, "year"))
    return annual.withColumn("share_pct", half_even(ratio_pct("_g", year_total), 2))


def annual_panel(cells: DataFrame) -> DataFrame:
    return _shares(_annual_exact(cells)).select(*ANNUAL_KEYS, dbl("_g").alias("gwh"), "share_pct")


def composition_panel(cells: DataFrame) -> DataFrame:
    by_source = cells.groupBy("source").agg(F.sum("_g").alias("_g"))
    # one row per source: the grand total is a window over those few rows
    total = F.sum("_g").over(Window.partitionBy())
    return by_source.select("source", dbl("_g").alias("gwh"), half_even(ratio_pct("_g", total), 2).alias("share_pct"))


def mix_panel(cells: DataFrame) -> DataFrame:
    by_year = cells.groupBy("year").agg(
        F.sum(F.when(F.col("is_renewable"), F.col("_g"))).alias("_r"), F.sum("_g").alias("_t")
    )
    return by_year.where(F.col("_r").isNotNull()).select(
        "year", half_even(ratio_pct("_r", "_t"), 1).alias("renewable_pct")
    )


def seasonality_panel(cells: DataFrame) -> DataFrame:
    stats = cells.groupBy("month", "source").agg(F.sum("_g").alias("_s"), F.sum("_n").alias("_n"))
    return stats.select(
        "month", month_label(F.col("month")).alias("month_label"), "source", mean_of("_s", "_n").alias("avg_gwh")
    ).orderBy("month", "source")


def slice_annual(sliced: DataFrame) -> DataFrame:
    """Energy per year and source in the slice, with the share of the slice's year."""
    return annual_panel(slice_cells(sliced))


def slice_composition(sliced: DataFrame) -> DataFrame:
    """Each source's energy and share over the whole selected period."""
    return composition_panel(slice_cells(sliced))


def slice_mix_trend(sliced: DataFrame) -> DataFrame:
    """Renewable share per year at one decimal; years with no renewable row are absent."""
    return mix_panel(slice_cells(sliced))


def slice_seasonality(sliced: DataFrame) -> DataFrame:
    """Unrounded mean energy of slice rows per calendar month and source, with the month label."""
    return seasonality_panel(slice_cells(sliced))


def _with_latest_year(annual: DataFrame, keys: Sequence[str]) -> DataFrame:
    # without keys this is one window over a few annual rows, which saves a second scan of the fact table
    return annual.withColumn("_latest", F.max("year").over(Window.partitionBy(*keys)))


def headline_figures(annual: DataFrame, keys: Sequence[str], start_year: Column) -> DataFrame:
    """One row per key: the slice's latest-year totals, growths and leader.

    ``annual`` is the exact aggregate per key, year and source; ``start_year``
    is the requested first year (a column, so each request can bring its own).
    A single grouped aggregate with conditional sums computes every figure.
    """
    a = _with_latest_year(annual, keys).withColumn("_start", start_year)
    at_end = F.col("year") == F.col("_latest")
    at_start = F.col("year") == F.col("_start")

    def total_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_g")))

    figures = a.groupBy(*keys).agg(
        F.max("_latest").alias("latest_year"),
        F.max("_start").alias("start_year"),
        total_where(at_end).alias("_end_total"),
        total_where(at_end & F.col("is_renewable")).alias("_end_ren"),
        total_where(at_start).alias("_start_total"),
        total_where(at_start & (F.col("source") == SOLAR)).alias("_solar0"),
        total_where(at_end & (F.col("source") == SOLAR)).alias("_solar1"),
        total_where(at_start & (F.col("source") == WIND)).alias("_wind0"),
        total_where(at_end & (F.col("source") == WIND)).alias("_wind1"),
        # largest energy first; among equals the source that sorts first
        F.min(F.when(at_end, F.struct((-F.col("_g")).alias("neg"), F.col("source").alias("source")))).alias("_lead"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    end_total, end_ren = dbl("_end_total"), F.coalesce(dbl("_end_ren"), F.lit(0.0))
    start_total = F.coalesce(dbl("_start_total"), F.lit(0.0))
    lead_gwh = dbl(-F.col("_lead.neg"))
    return figures.select(
        *keys,
        F.col("latest_year").cast("int").alias("latest_year"),
        F.col("start_year").cast("int").alias("start_year"),
        end_total.alias("total_gwh"),
        (F.try_divide(end_ren, end_total) * 100.0).alias("renewable_pct"),
        guarded_growth_pct(F.coalesce("_solar1", zero), F.coalesce("_solar0", zero)).alias("solar_growth_pct"),
        guarded_growth_pct(F.coalesce("_wind1", zero), F.coalesce("_wind0", zero)).alias("wind_growth_pct"),
        start_total.alias("start_gwh"),
        end_total.alias("end_gwh"),
        guarded_growth_pct(end_total, start_total).alias("change_pct"),
        F.col("_lead.source").alias("leader"),
        half_even(ratio_pct(lead_gwh, end_total), 2).alias("leader_share_pct"),
    )


def _single(sliced: DataFrame, selection: Slice) -> DataFrame:
    return _headline_from_cells(slice_cells(sliced), selection)


def _headline_from_cells(cells: DataFrame, selection: Slice) -> DataFrame:
    return headline_figures(_annual_exact(cells), [], F.lit(selection.first_year))


def slice_latest_totals(sliced: DataFrame, selection: Slice) -> DataFrame:
    """The slice's latest year, its energy and its unrounded renewable share (0 if none)."""
    h = _single(sliced, selection)
    return h.where(F.col("latest_year").isNotNull()).select("latest_year", "total_gwh", "renewable_pct")


def endpoint_growth(sliced: DataFrame, selection: Slice) -> DataFrame:
    """Growth of every source between the requested first year and the latest year present.

    0.0 unless the start is positive; a source present at the start but not
    at the end gives -100. Neither annual nor compounded.
    """
    annual = _annual_exact(slice_cells(sliced))
    a = _with_latest_year(annual, [])
    start = selection.first_year
    per_source = a.groupBy("source").agg(
        F.max("_latest").alias("end_year"),
        F.coalesce(F.sum(F.when(F.col("year") == start, F.col("_g"))), F.lit(0).cast("decimal(28,2)")).alias("_s0"),
        F.coalesce(F.sum(F.when(F.col("year") == F.col("_latest"), F.col("_g"))), F.lit(0).cast("decimal(28,2)")).alias("_s1"),
    )
    return per_source.select(
        "source",
        F.lit(start).cast("int").alias("start_year"),
        F.col("end_year").cast("int").alias("end_year"),
        dbl("_s0").alias("start_gwh"),
        dbl("_s1").alias("end_gwh"),
        guarded_growth_pct("_s1", "_s0").alias("growth_pct"),
    )


def total_change(sliced: DataFrame, selection: Slice) -> DataFrame:
    """Change of total energy between the requested first year and the latest year present."""
    h = _single(sliced, selection)
    return h.where(F.col("latest_year").isNotNull()).select(
        "start_year", F.col("latest_year").alias("end_year"), "start_gwh", "end_gwh", "change_pct"
    )


def leading_source(sliced: DataFrame, selection: Slice) -> DataFrame:
    """The largest source of the slice's latest year and its share; ties go to the first name."""
    h = _single(sliced, selection)
    return h.where(F.col("latest_year").isNotNull()).select(
        F.col("latest_year").alias("year"), F.col("leader").alias("source"), F.col("leader_share_pct").alias("share_pct")
    )


def headline_texts(figures: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Four KPI cards and five insight sentences per key, as (kind, position, text) rows.

    Numbers are rounded half to even on their exact binary value and signed
    where the card or sentence is a growth.
    """
    start, end = F.col("start_year").cast("string"), F.col("latest_year").cast("string")

    def row(kind: str, pos: int, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(pos).alias("position"), text.alias("text"))

    between = F.concat(F.lit(" between "), start, F.lit(" and "), end)
    rows = F.array(
        row("kpi", 1, F.concat(fixed(F.col("total_gwh") / 1000.0, 0), F.lit(" TWh"))),
        row("kpi", 2, F.concat(fixed(F.col("renewable_pct"), 1), F.lit("%"))),
        row("kpi", 3, F.concat(signed(F.col("solar_growth_pct"), 0), F.lit("%"))),
        row("kpi", 4, F.concat(signed(F.col("wind_growth_pct"), 0), F.lit("%"))),
        row("insight", 1, F.concat(F.col("leader"), F.lit(" leads "), end, F.lit(" with "),
                                   fixed(F.col("leader_share_pct"), 1), F.lit("% of generation."))),
        row("insight", 2, F.concat(F.lit("Solar grew "), signed(F.col("solar_growth_pct"), 0), F.lit("%"), between, F.lit("."))),
        row("insight", 3, F.concat(F.lit("Wind grew "), signed(F.col("wind_growth_pct"), 0), F.lit("%"), between, F.lit("."))),
        row("insight", 4, F.concat(F.lit("Renewable share reached "), fixed(F.col("renewable_pct"), 1), F.lit("% in "), end, F.lit("."))),
        row("insight", 5, F.concat(F.lit("Total generation changed "), signed(F.col("change_pct"), 0), F.lit("%"), between,
                                   F.lit(" ("), fixed(F.col("start_gwh") / 1000.0, 0), F.lit(" → "),
                                   fixed(F.col("end_gwh") / 1000.0, 0), F.lit(" TWh)."))),
    )
    return figures.where(F.col("latest_year").isNotNull()).select(*keys, F.inline(rows))


def slice_summary(sliced: DataFrame, selection: Slice) -> DataFrame:
    """The slice's KPI cards and insight sentences; an empty slice gives no rows."""
    return headline_texts(_single(sliced, selection))


def dashboard_refresh(fact: DataFrame, selection: Slice) -> DataFrame:
    """One dashboard interaction: KPI cards, four chart series and the insights of a slice.

    Rows are (panel, series, x, value, text): ``kpi`` and ``insight`` rows
    carry text; ``annual`` (energy per year and source, with the share in
    ``annual_share`` rows), ``composition``, ``renewable_mix`` and
    ``seasonality`` carry chart points. The slice is reduced once to cells
    of (year, month, source), which are staged as a small table; every panel
    is built from those cells, so the fact table is scanned once per refresh
    rather than once per panel.
    """
    cells, _ = staged(slice_cells(slice_filter(fact, selection)), "dashboard-cells")
    texts = headline_texts(_headline_from_cells(cells, selection)).select(
        F.col("kind").alias("panel"),
        F.col("position").cast("string").alias("series"),
        F.lit(None).cast("string").alias("x"),
        F.lit(None).cast("double").alias("value"),
        "text",
    )

    def points(df: DataFrame, panel: str, series: Column, x: Column, value: Column) -> DataFrame:
        return df.select(
            F.lit(panel).alias("panel"), series.cast("string").alias("series"), x.cast("string").alias("x"),
            value.cast("double").alias("value"), F.lit(None).cast("string").alias("text"),
        )

    annual = annual_panel(cells)
    return (
        texts.unionByName(points(annual, "annual", F.col("source"), F.col("year"), F.col("gwh")))
        .unionByName(points(annual, "annual_share", F.col("source"), F.col("year"), F.col("share_pct")))
        .unionByName(points(composition_panel(cells), "composition", F.col("source"), F.lit(None), F.col("share_pct")))
        .unionByName(points(mix_panel(cells), "renewable_mix", F.lit("renewable"), F.col("year"), F.col("renewable_pct")))
        .unionByName(points(seasonality_panel(cells), "seasonality", F.col("source"), F.col("month_label"), F.col("avg_gwh")))
    )
