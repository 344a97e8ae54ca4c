import datetime as dt

import pytest

from gridmix.operators import comparisons, repair

D, T = dt.date, dt.datetime
RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_repair_restores_labels_and_dates_and_changes_nothing_the_second_time(spark):
    # misspelt on purpose
    raw = [
        (D(2020, 5, 1), 1999, 0, 0, " EOLICA ", "sul", 1, 1.0),
        (None, 2020, 2, 9, "Geotérmica", "Norte", 1, 2.0),
        (None, 2020, 13, 1, None, "?", 1, 3.0),
        (D(2020, 1, 1), 2020, 1, 1, "vento", None, 2, None),
        (D(2020, 1, 1), 2020, 1, 1, None, None, None, 4.0),
    ]
    plants = spark.createDataFrame([(1, "Solar"), (2, "Vento")], "id_usina long, source string")
    once = repair.monthly_repair(spark.createDataFrame(raw, RAW), plants)
    assert {tuple(r) for r in once.collect()} == {
        (D(2020, 5, 1), 2020, 5, 2, "Eólica", "Sul", 1, 1.0, True, True, False),
        (D(2020, 2, 1), 2020, 2, 1, "Solar", "Norte", 1, 2.0, True, False, True),
        (None, None, None, None, "Solar", "Norte", 1, 3.0, True, True, False),
        (D(2020, 1, 1), 2020, 1, 1, "vento", None, 2, None, False, False, False),
        (D(2020, 1, 1), 2020, 1, 1, None, None, None, 4.0, False, False, False),
    }
    again = repair.monthly_repair(once.select(*[f.split()[0] for f in RAW.split(", ")]), plants)
    assert again.where("source_repaired or subsystem_repaired or period_repaired").count() == 0
    assert {tuple(r)[:8] for r in again.collect()} == {tuple(r)[:8] for r in once.collect()}


def test_missing_months_follow_the_plants_own_season(spark):
    season = [10.0, 30.0, 5.0, 20.0, 8.0, 40.0, 2.0, 25.0, 9.0, 33.0, 1.0, 15.0]
    months = [(1, D(y, m, 1), season[m - 1]) for y in range(2015, 2021) for m in range(1, 13) if (y, m) != (2018, 6)]
    months += [(2, D(2020, 1, 1), 4.0), (2, D(2020, 1, 1), 4.0), (2, D(2020, 4, 1), 8.0), (3, None, 1.0), (4, D(2020, 1, 1), 0.0)]
    found = repair.monthly_gap_fill(spark.createDataFrame(months, "id_usina long, period date, mwmed double"))
    first = {r.period: r for r in found.where("id_usina = 1").collect()}
    assert len(first) == 72
    gap = first[D(2018, 6, 1)]
    assert gap.observed_mw is None and gap.filled_mw == pytest.approx(40.0)  # as in the other years; its neighbours have 8 and 2
    assert gap.tested_months == 69 and gap.model_mae == pytest.approx(0.0) and gap.naive_mae > 10
    assert rows(found.where("id_usina != 1"), "id_usina", "period") == [
        (2, D(2020, 1, 1), 4.0, 4.0, 0, None, None), (2, D(2020, 2, 1), None, 6.0, 0, None, None),
        (2, D(2020, 3, 1), None, 6.0, 0, None, None), (2, D(2020, 4, 1), 8.0, 8.0, 0, None, None),
        (4, D(2020, 1, 1), 0.0, 0.0, 0, None, None),
    ]


def test_errors_are_those_of_months_estimated_without_themselves(spark):
    values = {(y, m): float((y * 31 + m * m * 17) % 23) for y in range(2017, 2021) for m in range(1, 13) if (y + m) % 7}
    table = spark.createDataFrame([(1, D(y, m, 1), v) for (y, m), v in values.items()], "id_usina long, period date, mwmed double")
    whole = repair.monthly_gap_fill(table).first()
    inner, errors = sorted(values)[1:-1], []
    for y, m in inner:
        at = sorted(values).index((y, m))
        before, after = (values[sorted(values)[at + step]] for step in (-1, 1))
        errors.append(abs(values[y, m] - (before + after) / 2))
    assert whole.tested_months == len(inner) and whole.naive_mae == pytest.approx(sum(errors) / len(errors))
    assert whole.model_mae <= whole.naive_mae


def test_growth_is_split_into_same_plants_new_plants_and_gaps(spark):
    fact = [
        ("Solar", 1, D(2018, 1, 1), 10.0), ("Solar", 1, D(2018, 2, 1), 5.0), ("Solar", 1, D(2020, 1, 1), 6.0), ("Solar", 1, D(2020, 1, 1), 6.0),
        ("Solar", 2, D(2020, 1, 1), 3.0), ("Solar", 3, D(2020, 3, 1), 4.0), ("Nuclear", 3, D(2017, 1, 1), 1.0), ("Solar", 4, None, 99.0),
    ]
    found = comparisons.like_for_like_growth(spark.createDataFrame(fact, "source string, id_usina long, period date, gwh double"))
    # plant 3 ran before under another source, so its month is a gap, as is plant 1's lost February
    assert rows(found, "year") == [("Solar", 2020, 2018, 4.0, 2.0, 3.0, -1.0, 20.0)]


def test_plants_are_held_against_the_median_of_their_peers(spark):
    readings = [(1, 1, 2.0), (1, 1, 4.0), (2, 1, 1.0), (3, 1, 20.0), (1, 2, 9.0), (2, 3, 5.0), (3, 3, 0.0), (9, 3, 5.0)]
    latest = spark.createDataFrame(
        [(p, T(2020, m, 1, i), "Solar", "Sul", mw) for i, (p, m, mw) in enumerate(readings)],
        "id_usina bigint, instant timestamp, source string, subsystem string, mw double",
    )
    plants = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 10.0), (9, 0.0)], "id_usina long, capacity_mw double")
    assert rows(comparisons.plant_performance(latest, plants), "id_usina") == [
        (1, "Solar", "Sul", 2020, 1, 3, 0.3, 0.3, 100.0),
        (2, "Solar", "Sul", 2020, 2, 2, pytest.approx(0.3), pytest.approx(0.275), pytest.approx(0.3 / 0.275 * 100)),
        (3, "Solar", "Sul", 2020, 2, 2, pytest.approx(1.0), pytest.approx(0.275), pytest.approx(1 / 0.275 * 100)),
    ]


def test_series_that_make_up_for_each_other(spark):
    wet = [("Hidráulica", "Sul", y, m, (2.0 if m <= 6 else 1.0) * (y - 2018)) for y in (2019, 2020) for m in range(1, 13)]
    wind = [("Eólica", "Sul", 2020, m, 0.1 if m <= 6 else 0.3) for m in range(1, 13)] + [("Eólica", "Sul", 2019, 1, 1.0)]
    flat = [("Nuclear", "Sul", y, m, 0.1 * (y - 2018)) for y in (2019, 2020) for m in range(1, 13)]
    grid = spark.createDataFrame([(D(y, m, 1), s, r, g) for s, r, y, m, g in wet + wind + flat], "period date, source string, subsystem string, gwh double")
    found = {(r.source_a, r.source_b): (r.months, r.level_corr, r.both_low_months) for r in comparisons.seasonal_complementarity(grid).collect()}
    assert found == {
        ("Hidráulica", "Nuclear"): (24, None, 0), ("Eólica", "Hidráulica"): (12, pytest.approx(-1.0), 0), ("Eólica", "Nuclear"): (12, None, 0),
    }
