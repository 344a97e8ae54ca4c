import datetime as dt

import pytest

from gridmix.operators import climate, crosschecks, forecast, load

D, T = dt.date, dt.datetime
READING = "id_usina bigint, instant timestamp, source string, subsystem string, mw double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_correlation_pairs_each_month_with_earlier_rain(spark):
    fact = spark.createDataFrame(
        [("Hidráulica", "Sul", D(2020, m, 1), g) for m, g in ((1, 5.0), (2, 1.0), (3, 2.0), (4, 3.0))] + [("Solar", "Sul", D(2020, 1, 1), 9.0)],
        "source string, subsystem string, period date, gwh double",
    )
    wet = [(1, "Sul", D(2020, m, 1), r, 50.0) for m, r in ((1, 10.0), (2, 20.0), (3, 30.0))]
    odd = [(2, "Sul", D(2020, 1, 1), -9999.0, 101.0), (2, "Sul", D(2020, 2, 1), float("nan"), None), (2, None, D(2020, 2, 1), 1.0, 1.0)]
    table = spark.createDataFrame(wet + wet + odd, "station_id long, subsystem string, period date, rainfall_mm double, reservoir_pct double")
    found = {r.lag_months: r for r in climate.hydro_climate_correlation(fact, table).collect()}
    assert len(found) == 13
    assert found[1].rain_pairs == 3 and found[1].rain_corr == pytest.approx(1.0)
    assert found[1].level_pairs == 3 and found[1].level_corr is None  # the level never changes
    assert (found[3].rain_pairs, found[3].rain_corr, found[12].rain_pairs, found[12].rain_corr) == (1, None, 0, None)


def test_drought_years_are_ranked_and_compared_with_the_usual_level(spark):
    fact = spark.createDataFrame(
        [("Hidráulica", "Sul", 2020, 10.0), ("Termelétrica", "Sul", 2020, 3.0), ("Hidráulica", "Sul", 2021, 30.0), ("Hidráulica", "Sul", 2022, 1.0)],
        "source string, subsystem string, year int, gwh double",
    )
    months = [(1, "Sul", D(y, m, 1), mm, None) for y, mm in ((2020, 1.0), (2021, 3.0), (2022, 9.0)) for m in range(1, 13) if (y, m) != (2022, 5)]
    table = spark.createDataFrame(months, "station_id long, subsystem string, period date, rainfall_mm double, reservoir_pct double")
    assert rows(climate.drought_thermal_response(fact, table), "year") == [
        ("Sul", 2020, 12.0, 10.0, 3.0, -50.0, -50.0, 100.0, 1),
        ("Sul", 2021, 36.0, 30.0, 0.0, 50.0, 50.0, -100.0, 2),
    ]


def test_schedule_accuracy_leaves_out_days_without_both_values(spark):
    days = [("A", D(2020, 1, 1), "Sul", 100.0, 110.0), ("A", D(2020, 1, 2), "Sul", 100.0, 80.0), ("A", D(2020, 1, 3), "Sul", 5.0, None)]
    days += [("A", D(2020, 1, 4), "Sul", 5.0, float("nan")), ("B", D(2020, 1, 1), None, 5.0, 5.0), ("C", D(2021, 1, 1), "Sul", 0.0, 5.0)]
    daily = spark.createDataFrame(days, "cod_areacarga string, day date, subsystem string, load_mw double, scheduled_mw double")
    assert rows(load.schedule_accuracy(daily), "year") == [(2020, "Sul", 2, 100.0, 95.0, -5.0, 15.0), (2021, "Sul", 1, 0.0, 5.0, None, None)]


def test_hourly_profile_averages_plants_before_adding_them(spark):
    latest = [(1, T(2020, 1, 1, 12), 2.0), (1, T(2020, 1, 2, 12), 4.0), (2, T(2020, 1, 1, 12), 7.0), (1, T(2020, 12, 31, 23, 30), 5.0)]
    latest = spark.createDataFrame([(p, t, "Solar", "Sul", mw) for p, t, mw in latest], READING)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        found = rows(crosschecks.hourly_profile(latest), "hour")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [(2020, "Sul", "Solar", 12, 10.0, 2, 3, 100.0), (2020, "Sul", "Solar", 23, 5.0, 1, 1, 50.0)]


def test_reconciliation_keeps_months_of_one_side(spark):
    fact = [(1, D(2020, 1, 1), 10.0), (1, D(2020, 1, 1), 10.0), (1, D(2020, 1, 1), 20.0), (2, D(2020, 1, 1), 0.0), (3, D(2020, 1, 1), 1.0), (3, None, 1.0)]
    feed = [(1, D(2020, 1, 1), 18.0, 5), (2, D(2020, 1, 1), 1.0, 1), (4, D(2020, 1, 1), 2.0, 3)]
    found = crosschecks.monthly_reconciliation(
        spark.createDataFrame(fact, "id_usina long, period date, mwmed double"),
        spark.createDataFrame(feed, "id_usina long, period date, avg_mw double, readings long"),
    )
    day = D(2020, 1, 1)
    assert rows(found, "id_usina") == [
        (1, day, 15.0, 18.0, 5, 3.0, 20.0), (2, day, 0.0, 1.0, 1, 1.0, None), (3, day, 1.0, None, 0, None, None), (4, day, None, 2.0, 3, None, None),
    ]


def test_readings_are_held_against_the_capacity_of_their_time(spark):
    latest = [(1, T(2019, 1, 1), 6.0), (1, T(2020, 6, 1), 6.0), (1, T(2021, 6, 1), 6.0), (2, T(2020, 1, 1), 0.0), (3, T(2020, 1, 1), 99.0)]
    latest = spark.createDataFrame([(p, t, "Solar", "Sul", mw) for p, t, mw in latest], READING)
    history = spark.createDataFrame(
        [(1, T(2020, 1, 1), 5.0), (1, T(2021, 1, 1), 10.0), (3, T(2020, 1, 1), None)], "id_usina long, valid_from timestamp, capacity_mw double"
    )
    plants = spark.createDataFrame([(1, D(2019, 1, 2)), (3, None)], "id_usina long, operation_date date")
    assert rows(crosschecks.plant_consistency(latest, history, plants), "id_usina", "issue") == [
        (1, "above_capacity", 2, T(2019, 1, 1), T(2020, 6, 1), 6.0),
        (1, "before_operation", 1, T(2019, 1, 1), T(2019, 1, 1), 6.0),
        (2, "unregistered", 1, T(2020, 1, 1), T(2020, 1, 1), 0.0),
    ]


def test_forecast_is_never_worse_in_its_test_than_repeating_the_last_year(spark):
    months = [D(y, m, 1) for y in range(2017, 2022) for m in range(1, 13)]
    grid = [("Solar", "Sul", d, 10.0 * (d.year - 2016)) for d in months] + [("Eólica", "Sul", d, 8.0 if d.year > 2018 else 2.0) for d in months]
    grid += [("Biomassa", "Sul", d, 4.0 if d == D(2021, 3, 1) else None) for d in months]
    found = forecast.monthly_forecast(spark.createDataFrame(grid, "source string, subsystem string, period date, gwh double")).collect()
    assert {r.period for r in found} == {D(2022, m, 1) for m in range(1, 13)} and len(found) == 36
    by = {(r.source, r.period.month): r for r in found}
    solar, wind, biomass = by["Solar", 1], by["Eólica", 1], by["Biomassa", 7]
    assert (solar.forecast_gwh, solar.model_mae, solar.naive_mae, solar.tested_months) == (pytest.approx(55.0), pytest.approx(5.0), 10.0, 12)
    assert (wind.forecast_gwh, wind.model_mae, wind.naive_mae) == (8.0, 0.0, 0.0)
    assert (biomass.forecast_gwh, biomass.model_mae, biomass.naive_mae, biomass.tested_months) == (4.0, None, None, 0)
