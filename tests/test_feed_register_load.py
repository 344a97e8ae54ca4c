import datetime as dt

from gridmix.operators import feed, load, register
from gridmix.sources.register_csv import read_register_csv

FEED = (
    "id_usina bigint, ceg string, nom_usina string, din_instante string, id_subsistema string, nom_subsistema string, "
    "nom_tipousina string, val_geracao string, ano int, landed_at timestamp"
)
T0 = dt.datetime(2021, 1, 5, 0, 0)
T1 = dt.datetime(2021, 2, 5, 0, 0)


def rec(plant, instant, code, name, kind, value, landed=T0):
    return (plant, "UHE.PH.MG.000000001-1.01", "Usina", instant, code, name, kind, value, 2020, landed)


def test_reasons_follow_their_order(spark):
    # made-up feed records, broken on purpose for the test
    rows = [
        rec(1, None, "SE", None, "HIDRAULICA", "1.0"),
        rec(1, "--", "SE", None, "HIDRAULICA", "1.0"),
        rec(1, "2020-01-01 00:00:00", "SE", None, "HIDRAULICA", "12,5"),
        rec(1, "2020-01-01 00:00:00", "SE", None, "HIDRAULICA", "NaN"),
        rec(1, "2020-01-01 00:00:00", "SE", None, "HIDRAULICA", "-0.5"),
        rec(1, "2020-01-01 00:00:00", "SE", None, "GEOTERMICA", "1.0"),
        rec(1, "2020-01-01 00:00:00", "XX", "SUL", "HIDRAULICA", "1.0"),
        rec(1, "2020-01-01T00:00:00", None, " sul ", " eólica ", " 0 "),
    ]
    df = spark.createDataFrame(rows, FEED)
    reasons = [r.reason for r in feed.quarantine(df).collect()]
    assert reasons == ["missing_instant", "bad_instant", "bad_value", "bad_value", "negative_value", "unknown_source", "unknown_subsystem"]
    ok = feed.clean_readings(df).collect()
    assert [(r.source, r.subsystem, r.mw, r.instant) for r in ok] == [("Eólica", "Sul", 0.0, dt.datetime(2020, 1, 1))]


def test_latest_landing_wins_then_greater_value(spark):
    rows = [
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "1.0", T0),
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "3.0", T1),
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "2.0", T1),
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "2.0", T1),
        rec(2, "2020-01-01 00:00:00", "S", None, "SOLAR", "4.0", T0),
        rec(2, "2020-01-01 00:00:00", "S", None, "SOLAR", "4.0", T0),
    ]
    latest = feed.dedup_latest(feed.clean_readings(spark.createDataFrame(rows, FEED))).orderBy("id_usina").collect()
    assert [(r.id_usina, r.mw) for r in latest] == [(1, 3.0), (2, 4.0)]


def test_monthly_rollup_sums_plant_means(spark):
    rows = [
        rec(1, "2020-01-01 00:00:00", "S", None, "SOLAR", "1.0"),
        rec(1, "2020-01-02 00:00:00", "S", None, "SOLAR", "2.0"),
        rec(2, "2020-01-01 00:00:00", "S", None, "SOLAR", "10.0"),
    ]
    r = feed.monthly_rollup(feed.dedup_latest(feed.clean_readings(spark.createDataFrame(rows, FEED)))).first()
    assert (r.mwmed, r.plants, r.readings, r.period) == (11.5, 2, 3, dt.date(2020, 1, 1))


def test_register_parsing(spark):
    df = spark.createDataFrame(
        [("18.599,15", "12/08/2016", " es ", "Hídrica"), ("850", "00/00/0000", "SP", "Fóssil"), ("n/d", "", "RJ", "Solar"), (None, None, "MG", "Eólica")],
        "mda_potencia_kw string, dat_entrada_operacao string, sig_uf string, dsc_origem string",
    )
    out = register.parsed_register(df).collect()
    assert [r.capacity_mw for r in out] == [18.59915, 0.85, None, None]
    assert [r.operation_date for r in out] == [dt.date(2016, 8, 12), None, None, None]
    assert [r.uf for r in out] == ["ES", "SP", "RJ", "MG"]
    assert [r.source for r in out] == ["Hidráulica", "Termelétrica", "Solar", "Eólica"]


def test_register_csv_drops_long_lines_and_pads_short_ones(spark, scratch):
    path = f"{scratch}/register.csv"
    # made-up register lines; after the header and one good line, two are too long and one too short on purpose
    lines = [
        "id_usina;ceg;nom_empreendimento;sig_uf;sig_tipo_geracao;dsc_origem;dsc_situacao;mda_potencia_kw;dat_entrada_operacao;dat_atualizacao",
        '1;C1;"São; Usina ""A""";SP;UHE;Hídrica;Operação;1.000,5;01/02/2003;2020-01-01 10:00:00',
        "2;C2;Long;SP;UHE;Hídrica;Operação;10;01/02/2003;2020-01-01 10:00:00;extra",
        "3;C3;Trailing;SP;UHE;Hídrica;Operação;10;01/02/2003;2020-01-01 10:00:00;",
        "4;C4;Short;SP;UHE;Hídrica;Operação;;01/02/2003",
    ]
    with open(path, "w", encoding="latin-1") as f:
        f.write("\n".join(lines) + "\n")
    out = read_register_csv(spark, path).orderBy("id_usina").collect()
    assert [r.id_usina for r in out] == [1, 4]
    assert out[0].nom_empreendimento == 'São; Usina "A"' and out[0].dat_atualizacao == dt.datetime(2020, 1, 1, 10, 0)
    assert out[1].mda_potencia_kw is None and out[1].dat_atualizacao is None


def test_load_daily_keeps_latest_and_months_average_days(spark):
    rows = [
        ("A1", "SE", "SUDESTE", "2020-01-01", 10.0, None, 2020, T0),
        ("A1", "SE", "SUDESTE", "2020-01-01T00:00:00", 12.0, None, 2020, T1),
        ("A1", "SE", "SUDESTE", "2020-01-02", 20.0, None, 2020, T0),
        ("A2", "SE", "SUDESTE", "2020-01-01", 5.0, 6.0, 2020, T0),
        ("A2", "SE", "SUDESTE", "2020-01-03", -5.0, 6.0, 2020, T0),
        ("A2", "SE", "SUDESTE", None, 5.0, 6.0, 2020, T0),
    ]
    df = spark.createDataFrame(rows, "cod_areacarga string, id_subsistema string, nom_subsistema string, din_instante string, val_cargaenergiamwmed double, val_cargaprogramada double, ano int, landed_at timestamp")
    daily = load.daily_clean(df)
    assert daily.count() == 3 and load.rejected_load(df).count() == 2
    m = load.monthly_load(daily).first()
    assert (m.load_mwmed, m.areas, m.days, m.subsystem) == (21.0, 2, 3, "Sudeste/Centro-Oeste")
    peak = load.peak_day(daily).first()
    assert (peak.peak_day, peak.peak_mw, peak.areas) == (dt.date(2020, 1, 2), 20.0, 1)


def test_landing_quality_counts(spark):
    late_landing = dt.datetime(2021, 3, 1)
    rows = [
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "1.0", T0),
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "1.0", T0),
        rec(1, "2020-01-01 00:00:00", "SE", None, "SOLAR", "2.0", T1),
        rec(2, "2020-01-01 00:00:00", "SE", None, "SOLAR", "n/a", T0),
        rec(3, "2020-01-01 00:00:00", "SE", None, "SOLAR", "4.0", late_landing),
    ]
    r = feed.landing_quality(spark.createDataFrame(rows, FEED)).first()
    # T1 and the last landing are both more than 400 days after 2020-01-01
    assert (r.ano, r.records, r.rejected, r.repeated_records, r.corrected_keys, r.late_readings) == (2020, 5, 1, 1, 1, 2)
    delays = [(T0 - dt.datetime(2020, 1, 1)).days] * 2 + [(T1 - dt.datetime(2020, 1, 1)).days, (late_landing - dt.datetime(2020, 1, 1)).days]
    assert abs(r.mean_delay_days - sum(delays) / 4) < 1e-9


def test_landing_quality_holds_no_texts_and_tells_records_apart_by_where_nulls_stand(spark):
    rows = [rec(1, "2020-01-01 00:00:00", "S", None, "SOLAR", "1.0", T0), rec(1, "2020-01-01 00:00:00", None, "S", "SOLAR", "1.0", T0)]
    report = feed.landing_quality(spark.createDataFrame(rows, FEED))
    assert report.first().repeated_records == 0
    exchanges = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert exchanges and not any("nom_usina" in line for line in exchanges)


def test_clean_readings_are_those_without_a_reason(spark):
    labels = ["SOLAR", " solar ", "Eólica", "HIDRÁULICA", "?", None]
    rows = [
        rec(i, instant, code, "SUL", label, value, T0)
        for i, label in enumerate(labels)
        for instant in ("2020-01-01 00:00:00", "2020-13-01 00:00:00", None)
        for code in ("S", " s", "X", None)
        for value in ("1.0", "-0", "-1", "1,0", None)
    ]
    df = spark.createDataFrame(rows, FEED)
    expected = feed.with_parsed(df).where("reason is null").select(*feed.READING_COLUMNS)
    assert sorted(feed.clean_readings(df).collect()) == sorted(expected.collect()) and expected.count() == 4 * 3 * 2
