import datetime as dt

from pyspark.sql import functions as F

from gridmix.operators import analysis, marts, prepare, reports

RAW = "period date, year int, month int, quarter int, source string, subsystem string, id_usina bigint, mwmed double"


def fact_of(spark, rows):
    return prepare.clean_and_enrich(spark.createDataFrame(rows, RAW))


def month(y, m):
    return dt.date(y, m, 1)


def test_lag_counts_rows_not_months(spark):
    # 14 consecutive months of solar with the second removed: month 14 meets month 1
    months = [month(2020 + (i // 12), i % 12 + 1) for i in range(14) if i != 1]
    rows = [(d, 0, 0, 0, "Solar", "Sul", 1, 100.0 + i) for i, d in enumerate(months)]
    growth = marts.monthly_yoy(fact_of(spark, rows)).orderBy("year_month").collect()
    assert [r.yoy_pct is None for r in growth] == [True] * 12 + [False]
    assert growth[-1].year_month == "2021-02"


def test_zero_base_growth_is_null(spark):
    rows = [(month(2020, 1), 0, 0, 0, "Solar", "Sul", 1, 0.0), (month(2021, 1), 0, 0, 0, "Solar", "Sul", 1, 5.0)]
    annual = marts.annual_by_source(fact_of(spark, rows))
    assert reports.annual_yoy(annual).first().growth_pct is None


def test_year_with_only_nuclear_has_no_mix_row(spark):
    rows = [(month(2020, 1), 0, 0, 0, "Nuclear", "Sul", 1, 10.0), (month(2021, 1), 0, 0, 0, "Solar", "Sul", 2, 10.0)]
    fact = fact_of(spark, rows)
    assert [r.year for r in marts.renewable_mix(fact).collect()] == [2021]
    assert [r.year for r in reports.renewable_split(marts.annual_by_source(fact)).collect()] == [2021]


def test_shares_add_up_and_totals_match_fact(spark, data_root):
    fact = prepare.clean_and_enrich(spark.read.parquet(f"{data_root}/sf0.01/monthly_generation.parquet"))
    annual = marts.annual_by_source(fact)
    per_year = annual.groupBy("year").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100) < 0.1 for r in per_year)
    fact_total = fact.where("year is not null").agg(F.sum(F.col("gwh").cast("decimal(18,2)"))).first()[0]
    annual_total = annual.agg(F.sum(F.col("total_gwh").cast("decimal(18,2)"))).first()[0]
    assert fact_total == annual_total


def test_mix_agrees_with_split(spark, data_root):
    fact = prepare.clean_and_enrich(spark.read.parquet(f"{data_root}/sf0.01/monthly_generation.parquet"))
    mix = {r.year: r.renewable_gwh for r in marts.renewable_mix(fact).collect()}
    split = {r.year: r.renewable_gwh for r in reports.renewable_split(marts.annual_by_source(fact)).collect()}
    assert mix.keys() == split.keys()
    assert all(abs(round(mix[y]) - split[y]) <= 1 for y in mix)


def test_same_result_in_one_and_seven_partitions(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/monthly_generation.parquet")
    one = marts.annual_by_source(prepare.clean_and_enrich(raw.repartition(1))).collect()
    seven = marts.annual_by_source(prepare.clean_and_enrich(raw.repartition(7))).collect()
    assert sorted(one) == sorted(seven)


def test_single_row_group_has_null_deviation(spark):
    rows = [(month(2020, 1), 0, 0, 0, "Solar", "Sul", 1, 10.0)]
    assert reports.seasonality_stats(fact_of(spark, rows)).first().stddev_gwh is None


def test_ranking_ties_share_rank_and_leave_gap(spark):
    rows = [(month(2020, 1), 0, 0, 0, s, "Sul", 1, v) for s, v in [("Solar", 10.0), ("Eólica", 10.0), ("Nuclear", 5.0)]]
    ranks = {r.source: r.rank for r in reports.latest_ranking(marts.annual_by_source(fact_of(spark, rows))).collect()}
    assert ranks == {"Eólica": 1, "Solar": 1, "Nuclear": 3}


def test_category_ratio_keeps_year_without_hydro(spark):
    rows = [(month(2020, 1), 0, 0, 0, "Solar", "Sul", 1, 10.0)]
    r = reports.category_ratio(marts.annual_by_source(fact_of(spark, rows))).first()
    assert r.year == 2020 and r.hydro_gwh is None and r.ratio_pct is None


def test_calendar_grid_fills_gaps_with_null(spark):
    rows = [(month(2020, 1), 0, 0, 0, "Solar", "Sul", 1, 1.0), (month(2020, 3), 0, 0, 0, "Solar", "Sul", 1, 0.0)]
    grid = marts.calendar_grid(fact_of(spark, rows)).orderBy("period").collect()
    assert [r.gwh for r in grid] == [0.72, None, 0.0]
    gaps = marts.month_gap_report(marts.calendar_grid(fact_of(spark, rows))).first()
    assert (gaps.months_expected, gaps.months_missing, gaps.first_missing) == (3, 1, month(2020, 2))


def test_crossover_needs_a_previous_common_year(spark):
    rows = [
        (month(2020, 1), 0, 0, 0, "Solar", "Sul", 1, 1.0), (month(2020, 1), 0, 0, 0, "Eólica", "Sul", 2, 5.0),
        (month(2021, 1), 0, 0, 0, "Solar", "Sul", 1, 9.0), (month(2021, 1), 0, 0, 0, "Eólica", "Sul", 2, 5.0),
    ]
    out = analysis.source_crossover(marts.annual_by_source(fact_of(spark, rows))).collect()
    assert [(r.source_a, r.source_b, r.crossover_year) for r in out] == [("Solar", "Eólica", 2021)]


def test_trend_projection_recovers_exact_growth(spark):
    rows = [(month(y, 1), 0, 0, 0, "Solar", "Sul", 1, round(100.0 * 1.1 ** (y - 2015), 2)) for y in range(2015, 2020)]
    out = analysis.source_trend_projection(marts.annual_by_source(fact_of(spark, rows))).collect()
    assert len(out) == 6 and all(abs(r.annual_growth_pct - 10.0) < 0.01 for r in out)
