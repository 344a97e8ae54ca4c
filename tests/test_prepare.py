import datetime as dt
import math

import pytest

from gridmix.operators import prepare

RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW)


def test_lenient_measure_and_strict_date(spark):
    # made-up measure texts, unreadable on purpose for the test
    df = spark.createDataFrame(
        [("2020-02-01", "n/a"), (None, None), ("2020-03-01", "NaN"), ("2020-04-01", "inf"), ("2020-05-01", "1,5"), ("2020-06-01", "-1"), ("2020-07-01", "0")],
        "period string, mwmed string",
    )
    out = prepare.coerce_types(df).collect()
    assert out[0].mwmed is None and out[1].period is None and math.isnan(out[2].mwmed)
    assert out[3].mwmed == float("inf") and out[4].mwmed is None and out[5].mwmed == -1.0 and out[6].mwmed == 0.0
    bad = spark.createDataFrame([("not a date", "1")], "period string, mwmed string")
    with pytest.raises(Exception):
        prepare.coerce_types(bad).collect()


def test_only_zero_survives_invalid_measures(spark):
    d = dt.date(2020, 1, 1)
    rows = [(d, 2020, 1, 1, "Solar", "Sul", 1, v) for v in [None, float("nan"), float("inf"), -1.0, 0.0]]
    rows.append((d, 2020, 1, 1, None, "Sul", 1, 5.0))
    kept = prepare.drop_invalid(raw(spark, rows)).collect()
    assert [r.mwmed for r in kept] == [0.0]


def test_null_date_kept_with_null_calendar(spark):
    fact = prepare.clean_and_enrich(raw(spark, [(None, 2019, 0, 9, "Solar", "Sul", 1, 10.0)])).first()
    assert fact.year is None and fact.month is None and fact.half is None and fact.year_month is None


def test_calendar_recomputed_from_period(spark):
    r = prepare.calendar_columns(raw(spark, [(dt.date(2021, 7, 1), 1999, 0, 1, "Solar", "Sul", 1, 1.0)])).first()
    assert (r.year, r.month, r.quarter, r.year_month, r.half) == (2021, 7, 3, "2021-07", 2)


def test_unknown_and_variant_sources_are_other(spark):
    d = dt.date(2020, 1, 1)
    rows = [(d, 2020, 1, 1, s, "Sul", 1, 1.0) for s in ["Geotérmica", "SOLAR", "Solar ", "Nuclear", "Eólica"]]
    out = prepare.classify_source(raw(spark, rows)).collect()
    assert [(r.source_type, r.source_group, r.is_renewable) for r in out] == [
        ("Outro", "Outro", False), ("Outro", "Outro", False), ("Outro", "Outro", False),
        ("Baixo carbono", "Nuclear", False), ("Renovável", "Novas renováveis", True),
    ]


def test_every_month_counts_720_hours(spark):
    r = prepare.power_to_energy(raw(spark, [(dt.date(2020, 2, 1), 2020, 2, 1, "Solar", "Sul", 1, 1000.0)])).first()
    assert r.gwh == 720.0


def test_drop_counts_cover_every_row(spark):
    d = dt.date(2020, 1, 1)
    rows = [(d, 2020, 1, 1, "Solar", "Sul", 1, v) for v in [None, float("nan"), float("-inf"), -2.0, 3.0, 3.0, 3.0]]
    rows.append((d, 2020, 1, 1, None, "Sul", 1, 1.0))
    counts = {r.reason: r.rows for r in prepare.clean_drop_counts(raw(spark, rows)).collect()}
    assert counts == {"missing_measure": 2, "infinite_measure": 1, "negative_measure": 1, "missing_source": 1, "kept": 3, "kept_repeats": 2}
