"""Files that the batch jobs write, tables that the readers choose, and register reports, worked out by hand."""

import datetime as dt

import pytest

from gridmix.operators import feed, load, register
from gridmix.sources import candidates
from gridmix.sources.tables_io import folders_open_at_once

RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_the_first_existing_table_is_read_even_if_it_is_empty(spark, scratch):
    spark.createDataFrame([], "a int").write.parquet(f"{scratch}/empty")
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{scratch}/full")
    assert candidates.read_first_available(spark, [f"{scratch}/none", f"{scratch}/empty", f"{scratch}/full"]).count() == 0
    with pytest.raises(FileNotFoundError, match="none of the candidate paths"):
        candidates.read_first_available(spark, [f"{scratch}/none"])


def test_tables_without_energy_or_power_are_skipped(spark, scratch):
    day = dt.date(2021, 4, 1)
    spark.createDataFrame([(day,)], "period date").write.parquet(f"{scratch}/dates")
    spark.createDataFrame([(day, 62.5, "x")], "period date, mwmed double, note string").write.parquet(f"{scratch}/power")
    found = candidates.read_conformed(spark, [f"{scratch}/none", f"{scratch}/dates", f"{scratch}/power"])
    assert found.columns == ["period", "gwh", "note", "month", "year"]
    assert rows(found, "period") == [(day, 45.0, "x", 4, 2021)]
    with pytest.raises(FileNotFoundError, match="no usable candidate"):
        candidates.read_conformed(spark, [f"{scratch}/dates"])


def test_union_fills_missing_columns_and_keeps_repeats(spark):
    a, b = spark.createDataFrame([(1, "x"), (1, "x")], "a int, b string"), spark.createDataFrame([(2.5, 3)], "c double, a int")
    assert sorted(map(tuple, candidates.union_by_name([a, b]).collect()), key=str) == [(1, "x", None), (1, "x", None), (3, None, 2.5)]
    assert candidates.union_by_name([a, b], ["c", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError, match="no batches"):
        candidates.union_by_name([])


def test_register_reports(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    snapshots = [
        (1, "Fóssil", "Construção", "1.000,5", None, "sp", early), (1, "Fóssil", "Operação", "2.000", "31/12/2019", "sp", late),
        (1, "Fóssil", "Operação", "2.000", "31/12/2019", "sp", late), (2, "Hídrica", "Operação", "500", "01/02/2018", "MG", early),
        (3, "Hídrica", "Operação", "n/d", "00/00/0000", "MG", early), (4, "Hídrica", "Operação", "1.500", "05/05/2020", "MG", early),
    ]
    table = spark.createDataFrame(
        [(p, "c", "n", *rest) for p, *rest in snapshots],
        "id_usina long, ceg string, nom_empreendimento string, dsc_origem string, dsc_situacao string, mda_potencia_kw string, "
        "dat_entrada_operacao string, sig_uf string, dat_atualizacao timestamp",
    )
    plants = register.latest_snapshot(table)
    assert rows(plants.select("id_usina", "uf", "source", "status", "capacity_mw", "operation_date"), "id_usina") == [
        (1, "SP", "Termelétrica", "Operação", 2.0, dt.date(2019, 12, 31)), (2, "MG", "Hidráulica", "Operação", 0.5, dt.date(2018, 2, 1)),
        (3, "MG", "Hidráulica", "Operação", None, None), (4, "MG", "Hidráulica", "Operação", 1.5, dt.date(2020, 5, 5)),
    ]
    assert rows(register.capacity_by_source_state(plants), "source") == [
        ("Hidráulica", "MG", "Operação", 3, 2.0, 1), ("Termelétrica", "SP", "Operação", 1, 2.0, 0),
    ]
    assert rows(register.capacity_additions_by_year(plants), "year") == [
        (2018, "Hidráulica", 1, 0.5, 0.5), (2019, "Termelétrica", 1, 2.0, 2.0), (2020, "Hidráulica", 1, 1.5, 2.0),
    ]
    monthly = [(1, dt.date(2021, 1, 1), 1.0), (1, dt.date(2021, 2, 1), 2.0), (3, dt.date(2021, 1, 1), 1.0), (9, dt.date(2021, 1, 1), 1.0)]
    factors = register.plant_capacity_factor(spark.createDataFrame(monthly, "id_usina long, period date, avg_mw double"), plants)
    assert rows(factors, "id_usina") == [(1, 2021, 2, 1.5, 2.0, 0.75), (3, 2021, 1, 1.0, None, None)]
    assert rows(register.capacity_weighted_output(factors, plants), "year") == [(2021, "Termelétrica", 1, 1.5, 2.0, 0.75)]


def test_plant_reports(spark):
    readings = [(1, 1, 0, 1000.0), (1, 1, 1, 3000.0), (1, 2, 0, 1000.0), (2, 1, 0, 3000.0), (3, 1, 0, 5.0)]
    latest = spark.createDataFrame(
        [(p, dt.datetime(2020, m, 1, h), "Solar", "Sul", mw) for p, m, h, mw in readings],
        "id_usina bigint, instant timestamp, source string, subsystem string, mw double",
    )
    january, february = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert rows(feed.plant_monthly_generation(latest), "id_usina", "period") == [
        (1, january, 2, 2000.0, 3000.0), (1, february, 1, 1000.0, 1000.0), (2, january, 1, 3000.0, 3000.0), (3, january, 1, 5.0, 5.0),
    ]
    # both plants have 2160 GWh, so the smaller id comes first
    assert rows(feed.top_plants(latest, 2), "rank") == [(2020, "Solar", 1, 1, 2160.0), (2020, "Solar", 2, 2, 2160.0)]


def test_load_grows_over_the_previous_year_present(spark):
    monthly = [(2018, 1, 100.0), (2018, 2, 100.0), (2020, 1, 250.0)]
    monthly = spark.createDataFrame([(dt.date(y, m, 1), "Sul", mw) for y, m, mw in monthly], "period date, subsystem string, load_mwmed double")
    assert rows(load.annual_load_growth(monthly), "year") == [(2018, "Sul", 144.0, None), (2020, "Sul", 180.0, 25.0)]


def test_folders_open_at_once_spare_the_sort(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, "0")
    with folders_open_at_once(spark, 2):
        spark.range(10).selectExpr("id", "id % 2 as part").write.partitionBy("part").parquet(f"{scratch}/rows")
        assert spark.conf.get(setting) == "2"
    assert spark.conf.get(setting) == before
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/rows").collect())) == [(i, i % 2) for i in range(10)]
