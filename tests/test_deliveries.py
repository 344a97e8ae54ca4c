"""Deliveries with odd content, worked out by hand. All rows are made up for the tests."""

import json
import os
from datetime import datetime

import pytest

from gridmix.operators import marts, prepare, reports
from gridmix.operators import requests as req
from gridmix.plans import assets, merge
from gridmix.sources import landing


def payload(root, year, text):
    os.makedirs(f"{root}/year={year}")
    with open(f"{root}/year={year}/part.json", "w") as out:
        out.write(text if isinstance(text, str) else json.dumps(text))


def reading(plant, value="1.5"):
    return {"id_usina": plant, "ceg": "c", "din_instante": "2020-01-01 00:00:00", "val_geracao": value, "landed_at": "2020-02-01 00:00:00"}


def test_a_mistyped_record_does_not_drop_its_year(spark, scratch):
    payload(f"{scratch}/in", 2020, [reading(1), reading("one"), reading(3)])
    rows = landing.land(spark, landing.land_generation_payloads(spark, f"{scratch}/in", 2019, 2021), f"{scratch}/out", 2019, 2021)
    assert sorted((r.id_usina or 0, r.ano) for r in rows.collect()) == [(0, 2020), (1, 2020), (3, 2020)]


def test_a_rerun_returns_only_what_it_landed(spark, scratch):
    for run, second in (("a", [reading(2)]), ("b", "not json")):
        payload(f"{scratch}/{run}", 2020, [reading(1)])
        payload(f"{scratch}/{run}", 2021, second)
    first, again = (
        landing.land(spark, landing.land_generation_payloads(spark, f"{scratch}/{run}", 2020, 2021), f"{scratch}/out", 2020, 2021).count()
        for run in ("a", "b")
    )
    assert (first, again) == (2, 1)


def test_new_load_fields_are_kept(spark, scratch):
    payload(f"{scratch}/in", 2020, [{"cod_areacarga": "A", "val_cargaenergiamwmed": 5.0, "landed_at": "2020-02-01 00:00:00"}])
    payload(f"{scratch}/in", 2021, [{"cod_areacarga": "A", "val_cargaenergiamwmed": 6.0, "val_nova": 7, "landed_at": "2021-02-01 00:00:00"}])
    rows = landing.land_load_payloads(spark, f"{scratch}/in", 2020, 2021).orderBy("ano").collect()
    assert [(r.val_cargaenergiamwmed, r.val_nova) for r in rows] == [(5.0, None), (6.0, "7")]


def test_measure_text_with_a_type_suffix_is_null(spark):
    texts = ["5", "-5.5", "5d", "5f", "1e3", "NaN", "12,5"]
    df = spark.createDataFrame([("2020-01-01", t) for t in texts], "period string, mwmed string")
    values = [r.mwmed for r in prepare.coerce_types(df).collect()]
    assert values[:5] == [5.0, -5.5, None, None, 1000.0] and values[5] != values[5] and values[6] is None


def test_bad_requests_match_nothing_beside_a_good_one(spark):
    profile = spark.createDataFrame(
        [(2020, "Solar", "Renovável", True, 1, 10.0), (2020, "Solar", "Renovável", True, 12, 5.0)],
        "year int, source string, source_type string, is_renewable boolean, month int, gwh double",
    )
    asked = [(1, [2020, 2020], ["1"]), (2, [], None), (3, [None, 2020], None), (4, [2020, 2020], ["0"]), (5, [2020, 2020], ["-1", "13"])]
    requests = spark.createDataFrame([(*r, None) for r in asked], "request_id long, year_range array<int>, months array<string>, sources array<string>")
    answers = {r.request_id: (r.matched, r.total_gwh) for r in req.request_figures(profile, requests).collect()}
    assert answers == {1: (True, 10.0), **dict.fromkeys((2, 3, 4, 5), (False, None))}


def test_a_merge_that_stopped_midway_loses_nothing_when_repeated(spark, scratch):
    names = "id_usina long, instant timestamp, source string, subsystem string, mw double, ano int, landed_at timestamp"

    def readings(*rows):
        return spark.createDataFrame([(p, datetime(2020, m, 1), "Solar", "Sul", mw, 2020, datetime(2021, 1, day)) for p, m, mw, day in rows], names)

    target = f"{scratch}/readings"
    merge.merge_readings(spark, readings((1, 1, 5.0, 1), (2, 1, 6.0, 1)), target)
    batch = readings((1, 1, 7.0, 2), (3, 2, 8.0, 2))
    # made-up interruption: only one month of the batch was stored before the stop
    merge.merge_readings(spark, batch.where("id_usina = 1"), target)
    seen = []
    months = merge.merge_readings(spark, batch, target, then=lambda rows: seen.extend((r.id_usina, r.mw) for r in rows.collect()))
    assert [m.month for m in months] == [1, 2] and sorted(seen) == [(1, 7.0), (2, 6.0), (3, 8.0)]
    assert sorted((r.id_usina, r.mw) for r in merge.clean_readings_table(spark, target).collect()) == sorted(seen)


def test_a_merge_of_no_rows_leaves_an_empty_table(spark, scratch):
    rows = spark.createDataFrame([], merge.READINGS_SCHEMA).drop("period")
    assert merge.merge_readings(spark, rows, f"{scratch}/readings") == []
    assert merge.clean_readings_table(spark, f"{scratch}/readings").count() == 0


def test_a_second_delivery_closes_the_open_interval(spark, scratch):
    names = "id_usina long, dsc_origem string, dsc_situacao string, mda_potencia_kw string, dat_entrada_operacao string, sig_uf string, dat_atualizacao timestamp"
    first, second = (
        spark.createDataFrame([(1, "Solar", status, "1.000", None, "SP", datetime(year, 1, 1))], names)
        for year, status in ((2020, "Construção"), (2021, "Operação"))
    )
    for delivery in (first, second, second):
        history = assets.extend_register_history(spark, delivery, f"{scratch}/history")
    rows = [(r.valid_from.year, r.valid_to and r.valid_to.year, r.is_current, r.status) for r in history.orderBy("valid_from").collect()]
    assert rows == [(2020, 2021, False, "Construção"), (2021, None, True, "Operação")]


def test_split_and_ratio_of_one_year(spark):
    raw = [("2020-01-01", "Hidráulica", 100.0), ("2020-01-01", "Solar", 20.0), ("2020-01-01", "Eólica", 30.0), ("2020-01-01", "Nuclear", 50.0)]
    df = spark.createDataFrame(raw, "period string, source string, mwmed double").selectExpr("cast(period as date) as period", "source", "mwmed")
    annual = marts.annual_by_source(prepare.clean_and_enrich(df))
    # 720 hours: 72, 14.4, 21.6 and 36 GWh
    split = reports.renewable_split(annual).first()
    assert (split.total_gwh, split.renewable_gwh, split.renewable_pct, split.non_renewable_gwh, split.non_renewable_pct) == (144, 108, 75.0, 36, 25.0)
    ratio = reports.category_ratio(annual).first()
    assert (ratio.hydro_gwh, ratio.new_renewables_gwh, ratio.ratio_pct) == (72, 36, 50.0)
