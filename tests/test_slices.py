import datetime as dt

from gridmix.operators import prepare, requests, slices
from gridmix.operators.slices import Slice

RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"


def fact_of(spark, rows):
    return prepare.clean_and_enrich(spark.createDataFrame(rows, RAW))


def row(y, m, source, mw, plant=1):
    return (dt.date(y, m, 1), 0, 0, 0, source, "Sul", plant, mw)


def test_slice_with_only_solar_has_full_shares(spark):
    fact = fact_of(spark, [row(2020, 1, "Solar", 10.0), row(2020, 1, "Nuclear", 10.0)])
    s = Slice(2020, 2020, ("1",), ("Solar",))
    sliced = slices.slice_filter(fact, s)
    assert slices.slice_annual(sliced).first().share_pct == 100.0
    assert slices.slice_latest_totals(sliced, s).first().renewable_pct == 100.0


def test_requested_start_before_data_and_source_missing_at_end(spark):
    fact = fact_of(spark, [row(2020, 1, "Solar", 10.0), row(2020, 1, "Eólica", 10.0), row(2021, 1, "Eólica", 20.0)])
    s = Slice(2019, 2021)
    growth = {r.source: r.growth_pct for r in slices.endpoint_growth(slices.slice_filter(fact, s), s).collect()}
    assert growth == {"Solar": 0.0, "Eólica": 0.0}
    s2 = Slice(2020, 2021)
    growth2 = {r.source: r.growth_pct for r in slices.endpoint_growth(slices.slice_filter(fact, s2), s2).collect()}
    assert growth2 == {"Solar": -100.0, "Eólica": 100.0}


def test_tie_for_leader_goes_to_first_name(spark):
    fact = fact_of(spark, [row(2020, 1, "Solar", 10.0), row(2020, 1, "Eólica", 10.0)])
    s = Slice(2020, 2020)
    lead = slices.leading_source(slices.slice_filter(fact, s), s).first()
    assert (lead.source, lead.share_pct) == ("Eólica", 50.0)


def test_empty_slice_gives_no_rows(spark):
    fact = fact_of(spark, [row(2020, 1, "Solar", 10.0)])
    s = Slice(2030, 2031)
    sliced = slices.slice_filter(fact, s)
    assert slices.slice_summary(sliced, s).count() == 0
    assert slices.total_change(sliced, s).count() == 0
    assert slices.leading_source(sliced, s).count() == 0


def test_summary_texts(spark):
    fact = fact_of(spark, [row(2020, 1, "Solar", 1000.0), row(2021, 1, "Solar", 876.0), row(2021, 1, "Nuclear", 1000.0)])
    s = Slice(2020, 2021)
    texts = {(r.kind, r.position): r.text for r in slices.slice_summary(slices.slice_filter(fact, s), s).collect()}
    assert texts[("kpi", 1)] == "1 TWh"
    assert texts[("kpi", 3)] == "-12%"
    assert texts[("kpi", 4)] == "+0%"
    assert texts[("insight", 1)] == "Nuclear leads 2021 with 53.3% of generation."
    assert texts[("insight", 5)].startswith("Total generation changed +88% between 2020 and 2021")


def test_request_batch_handles_reversed_wide_and_unknown(spark):
    fact = fact_of(spark, [row(2020, 1, "Solar", 10.0), row(2021, 2, "Eólica", 20.0)])
    reqs = spark.createDataFrame(
        [(1, [2021, 2020], None, None), (2, [1900, 3000], [" 2 "], []), (3, [2020, 2021], None, ["Nope", "Nope"]), (4, [2020, 2021], [], ["Solar", "Solar"])],
        "request_id bigint, year_range array<int>, months array<string>, sources array<string>",
    )
    out = {r.request_id: r for r in requests.request_figures(fact, reqs).collect()}
    assert not out[1].matched and out[1].latest_year is None
    assert out[2].matched and out[2].leader == "Eólica" and out[2].latest_year == 2021
    assert not out[3].matched
    assert out[4].matched and out[4].latest_year == 2020 and out[4].total_gwh == 7.2
