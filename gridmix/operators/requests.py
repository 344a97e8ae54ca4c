"""Answering logged dashboard requests in bulk.

Each request names a year range, months and sources. Instead of filtering
the fact table once per request (or theta-joining requests to rows), the
fact table is first reduced to a month profile: one row per (year,
source) with its exact energy in each of the twelve months. Its size
depends on the calendar and the source list, not on the number of plants
or readings, and it is written once as a table. Each request expands to
the years it selects, clamped to the years present, meets the profile in
an equi-join on year and sums its months from the array with
built-in higher-order functions. The figures per request are then the
keyed headline aggregate shared with single slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmix.functions.numeric import dsum
from gridmix.operators.slices import ANNUAL_KEYS, headline_figures, headline_texts
from gridmix.sources.tables_io import staged

REQUEST_FIGURES = [
    "latest_year",
    "total_gwh",
    "renewable_pct",
    "solar_growth_pct",
    "wind_growth_pct",
    "change_pct",
    "leader",
    "leader_share_pct",
]


def energy_cube(fact: DataFrame) -> DataFrame:
    """Exact energy per (year, month, source, source_type, is_renewable)."""
    return (
        fact.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "source", "source_type", "is_renewable")
        .agg(dsum("gwh").alias("_g"))
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """request_id, first_year, last_year, month numbers (all when none) and sources (all when empty)."""
    months = F.col("months")
    month_numbers = F.when(months.isNull() | (F.size(months) == 0), F.sequence(F.lit(1), F.lit(12))).otherwise(
        F.transform(months, lambda m: F.trim(m).try_cast("int"))
    )
    sources = F.coalesce(F.col("sources"), F.array().cast("array<string>"))
    return requests.select(
        "request_id",
        F.try_element_at("year_range", F.lit(1)).cast("int").alias("first_year"),
        F.try_element_at("year_range", F.lit(2)).cast("int").alias("last_year"),
        month_numbers.alias("month_numbers"),
        sources.alias("source_list"),
    )


# The month profile is broadcast up to this size; a row takes PROFILE_ROW_BYTES besides its labels.
BROADCAST_PROFILE_BYTES = 32 << 20
PROFILE_ROW_BYTES = 400
ZERO = "CAST(0 AS DECIMAL(38,2))"


def month_profile(cube: DataFrame) -> DataFrame:
    """One row per (year, source) with its exact energy in each calendar month (NULL when absent).

    Built from the energy cube; each group gathers at most twelve cells.
    """
    cells = F.map_from_entries(F.collect_list(F.struct("month", "_g")))
    grouped = cube.groupBy("year", "source", "source_type", "is_renewable").agg(cells.alias("_cells"))
    months = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda m: F.try_element_at(F.col("_cells"), m))
    return grouped.select("year", "source", "source_type", "is_renewable", months.alias("_months"))


def request_annual(parsed: DataFrame, profile: DataFrame) -> DataFrame:
    """Exact energy per request, year and source inside each request's slice.

    ``profile`` should be materialised (a staged table): its year bounds and
    size in bytes are read in one small job. Up to BROADCAST_PROFILE_BYTES it
    is broadcast; beyond that Spark chooses the join. Requested years are clamped to the
    years present, so a range such as [1900, 3000] expands to the data's
    years only. Each (request, year) meets the profile rows of that year in
    an equi-join. A request without a first or last year selects nothing, nor
    does a month outside 1 to 12. The selected months are then summed from the month array, and a source
    with no row in any selected month is left out.
    """
    size = F.sum(F.octet_length(F.concat_ws("", "source", "source_type")) + PROFILE_ROW_BYTES)
    bounds = profile.agg(F.min("year").alias("lo"), F.max("year").alias("hi"), F.count("year").alias("n"), size.alias("size")).first()
    if bounds is None or bounds["n"] == 0:
        return parsed.select(
            "request_id", "first_year", *[F.lit(None).alias(c) for c in ANNUAL_KEYS], F.lit(None).alias("_g")
        ).where(F.lit(False))
    lo = F.greatest(F.col("first_year"), F.lit(bounds["lo"]))
    hi = F.least(F.col("last_year"), F.lit(bounds["hi"]))
    whole = F.col("first_year").isNotNull() & F.col("last_year").isNotNull()
    years = F.when(whole & (lo <= hi), F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    wanted = parsed.select("request_id", "first_year", "source_list", "month_numbers", F.explode(years).alias("year"))
    side = F.broadcast(profile) if bounds["size"] <= BROADCAST_PROFILE_BYTES else profile
    joined = wanted.join(side, "year").where(
        (F.size("source_list") == 0) | F.array_contains("source_list", F.col("source"))
    )
    picked = F.filter(
        F.transform(F.filter(F.array_distinct("month_numbers"), lambda m: m.between(1, 12)), lambda m: F.try_element_at(F.col("_months"), m)),
        lambda v: v.isNotNull(),
    )
    total = F.aggregate(picked, F.expr(ZERO), lambda acc, v: acc + v)
    return joined.where(F.size(picked) > 0).select("request_id", "first_year", *ANNUAL_KEYS, total.alias("_g"))


def staged_profile(fact: DataFrame) -> DataFrame:
    """The month profile written once as a table, so every use reads the same small file."""
    profile, _ = staged(month_profile(energy_cube(fact)), "request-month-profile")
    return profile


def request_figures(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request with the headline figures of its slice, NULL when the slice is empty."""
    return answer_requests(staged_profile(fact), requests)


def answer_requests(profile: DataFrame, requests: DataFrame) -> DataFrame:
    """As :func:`request_figures`, from a materialised month profile."""
    figures = headline_figures(request_annual(parse_requests(requests), profile), ["request_id"], F.col("first_year"))
    answered = requests.select("request_id").join(figures, "request_id", "left")
    return answered.select("request_id", F.col("latest_year").isNotNull().alias("matched"), *REQUEST_FIGURES)


def request_texts(fact: DataFrame, requests: DataFrame) -> DataFrame:
    """The KPI and insight texts of every request whose slice has rows."""
    figures = headline_figures(request_annual(parse_requests(requests), staged_profile(fact)), ["request_id"], F.col("first_year"))
    return headline_texts(figures, ["request_id"])
