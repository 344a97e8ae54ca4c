"""Reports, marts and dashboard slices with rows worked out by hand: energy is 0.72 times the average power."""

import datetime as dt

import pytest

from gridmix.operators import marts, prepare, reports, slices

RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"
ANNUAL = "year int, source string, source_type string, source_group string, total_gwh double, share_pct double, is_renewable boolean"


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(2020, 1, "Solar", "Sul", 100.0), (2020, 1, "Hidráulica", "Sul", 300.0), (2020, 7, "Nuclear", "Norte", 100.0)]
    rows += [(2021, 2, "Solar", "Norte", 50.0), (2021, 2, "Eólica", "Norte", 25.0)]
    raw = [(dt.date(year, month, 1), 0, 0, 0, source, subsystem, 1, mw) for year, month, source, subsystem, mw in rows]
    return prepare.clean_and_enrich(spark.createDataFrame(raw, RAW)).persist()


@pytest.fixture(scope="module")
def annual(spark):
    rows = [(2020, "Hidráulica", 60.5), (2020, "Solar", 20.25), (2020, "Eólica", 19.25), (2021, "Hidráulica", 1.0), (2021, "Solar", 2.0)]
    return spark.createDataFrame([(year, source, "t", "g", gwh, 0.0, True) for year, source, gwh in rows], ANNUAL)


def rows(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_source_share_rounds_a_tie_up(annual):
    assert rows(reports.source_share(annual), "year", "source", "gwh", "share_pct") == {
        (2020, "Hidráulica", 61.0, 60.5), (2020, "Solar", 20.0, 20.25), (2020, "Eólica", 19.0, 19.25),
        (2021, "Solar", 2.0, 66.67), (2021, "Hidráulica", 1.0, 33.33),
    }


def test_subset_share_leaves_other_sources_out(annual):
    assert rows(reports.subset_share(annual), "year", "source", "gwh", "share_of_subset_pct") == {
        (2020, "Solar", 20.0, 51.266), (2020, "Eólica", 19.0, 48.734), (2021, "Solar", 2.0, 100.0),
    }


def test_bucket_sources(annual, spark):
    other = spark.createDataFrame([(2020, "solar", "t", "g", 1.0, 0.0, True), (2020, None, "t", "g", 1.0, 0.0, True)], ANNUAL)
    assert rows(reports.bucket_sources(annual.where("year = 2020").union(other)), "source", "category") == {
        ("Hidráulica", "Hídrica tradicional"), ("Solar", "Novas renováveis"), ("Eólica", "Novas renováveis"), ("solar", "Outras"), (None, "Outras"),
    }


def test_shares_of_month_subsystem_and_half_year(fact):
    assert rows(marts.monthly_share(fact), "year", "month", "source", "gwh", "share_pct") == {
        (2020, 1, "Hidráulica", 216.0, 75.0), (2020, 1, "Solar", 72.0, 25.0), (2020, 7, "Nuclear", 72.0, 100.0),
        (2021, 2, "Solar", 36.0, 66.67), (2021, 2, "Eólica", 18.0, 33.33),
    }
    assert rows(marts.subsystem_annual_share(fact).where("year = 2020"), "subsystem", "source", "gwh", "share_pct") == {
        ("Sul", "Hidráulica", 216.0, 75.0), ("Sul", "Solar", 72.0, 25.0), ("Norte", "Nuclear", 72.0, 100.0),
    }
    assert rows(marts.semester_totals(fact).where("year = 2020"), "half", "source", "gwh", "share_pct") == {
        (1, "Hidráulica", 216.0, 75.0), (1, "Solar", 72.0, 25.0), (2, "Nuclear", 72.0, 100.0),
    }


def test_nuclear_energy_is_not_renewable(fact):
    assert rows(marts.monthly_renewable_share(fact), "year_month", "total_gwh", "renewable_gwh", "renewable_pct") == {
        ("2020-01", 288.0, 288.0, 100.0), ("2020-07", 72.0, 0.0, 0.0), ("2021-02", 54.0, 54.0, 100.0),
    }


def test_latest_period_and_domains(fact):
    assert rows(marts.latest_period(fact), "source", "gwh") == {("Solar", 36.0), ("Eólica", 18.0)}
    domains = rows(marts.filter_domains(fact).where("dimension != 'month'"), "dimension", "value")
    assert domains == {("first_year", "2020"), ("last_year", "2021"), ("year", "2020"), ("year", "2021")} | {
        ("source", s) for s in ("Solar", "Hidráulica", "Nuclear", "Eólica")
    }


def test_slice_cube_counts_rows(fact):
    assert (2020, 1, "Solar", 144.0, 2) in rows(marts.slice_cube(fact.union(fact)), "year", "month", "source", "gwh", "rows")


def test_slice_panels(fact):
    cut = slices.slice_filter(fact, slices.Slice.of([2020, 2021]))
    # 414 GWh in all; of 360 GWh in 2020, 288 are renewable
    assert rows(slices.slice_composition(cut), "source", "gwh", "share_pct") == {
        ("Hidráulica", 216.0, 52.17), ("Solar", 108.0, 26.09), ("Nuclear", 72.0, 17.39), ("Eólica", 18.0, 4.35),
    }
    assert rows(slices.slice_mix_trend(cut), "year", "renewable_pct") == {(2020, 80.0), (2021, 100.0)}
    assert ("Jan", "Solar", 72.0) in rows(slices.slice_seasonality(cut), "month_label", "source", "avg_gwh")
